"""String cleaning and normalization for names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_replace,
    str_to_map,
    substring,
    translate,
    try_element_at,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only the ASCII space.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# The state suffix that the source appends to a place name, as in "Alfa - MT" or "Alfa (MT)".
STATE_SUFFIX = r"(?U)\s*[-(]\s*[A-Z]{2}\)?\z"
_COMMON_SUFFIX = r"\A (?:- [A-Z]{2}|\([A-Z]{2}\))\z"
_COMMON_SUFFIX_BYTES = 5


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_if_padded(text: Column) -> Column:
    """Trim whitespace like ``strip``, but several times faster when few values are padded."""
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(strip(text))


def strip_state_suffix(name: Column) -> Column:
    """Trim a place name and remove one state suffix, preserving internal hyphens."""
    name_bytes = name.cast("binary")
    suffix = substring(name_bytes, -_COMMON_SUFFIX_BYTES, _COMMON_SUFFIX_BYTES).cast(
        "string"
    )
    base_name = substring(
        name_bytes, 1, octet_length(name) - _COMMON_SUFFIX_BYTES
    ).cast("string")
    # Fast path: a regex search over every full name would cost more than parsing all the other fields combined.
    return when(suffix.rlike(_COMMON_SUFFIX), strip_if_padded(base_name)).otherwise(
        regexp_replace(strip(name), STATE_SUFFIX, "")
    )


def look_up(key: Column, mapping: dict) -> Column:
    """Look up a key in a small dict, returning a string or null. Entries must not contain ``,`` or ``:``."""
    lookup_map = str_to_map(lit(",".join(f"{k}:{v}" for k, v in mapping.items())))
    return try_element_at(lookup_map, key.cast("string"))


def map_by_prefix(label: Column, prefix_map: dict[str, str]) -> Column:
    """Return the value for the first prefix matching the trimmed label, or null. Case- and accent-sensitive."""

    def match_prefix(text: Column) -> Column:
        return coalesce(
            *(
                when(text.startswith(prefix), value)
                for prefix, value in prefix_map.items()
            )
        )

    # Nearly all labels match without trimming, so try that first to skip the more expensive strip.
    return coalesce(match_prefix(label), match_prefix(strip(label)))


def comparable_name(name: Column) -> Column:
    """Normalize a name to lowercase, unaccented letters and digits so spelling variants match."""
    unaccented = translate(
        lower(name), "áàâãäçéèêëíìîïñóòôõöúùûü", "aaaaaceeeeiiiinooooouuuu"
    )
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")
