"""Format-preserving pseudonymization of personal data in text.

Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates and e-mail addresses are validated
and then permuted among the valid values of their kind (see ``identifiers``). The permutation depends only on the
key, so equal values get equal pseudonyms in every document, task and run, without a lookup table or a shuffle.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from cropstar.llm.batches import make_text_udf
from cropstar.llm.feistel import KeyedPermutation
from cropstar.llm.identifiers import KINDS

_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in KINDS.items()
}
_ANY_KIND = re.compile(
    r"(?<!\w)(?:{})".format("|".join(pattern for pattern, _ in KINDS.values())),
    re.ASCII,
)
_PREFILTER_PATTERN = "[0-9@]"
_REWRITE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"


def _match_identifier_at(
    text: str, start: int, permutation: KeyedPermutation
) -> tuple[str, int, str] | None:
    """Return (kind, end, pseudonym) for a valid identifier at ``start``, or None.

    A space-separated identifier may be followed by another number, so invalid matches are retried without their
    last group.
    """
    for kind, (_, rewrite) in KINDS.items():
        match = _PATTERNS[kind].match(text, start)
        while match:
            if pseudonym := rewrite(match[0], permutation):
                return kind, match.end(), pseudonym
            match = _PATTERNS[kind].fullmatch(
                text, start, start + max(0, match[0].rfind(" "))
            )
    return None


def rewrite_text(
    text: str, permutation: KeyedPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute all identifiers and return the rewritten text with their (kind, start, end) spans in it."""
    parts = []
    spans = []
    start = -1
    cursor = 0
    offset = 0
    while match := _ANY_KIND.search(text, max(cursor, start + 1)):
        start = match.start()
        if identifier := _match_identifier_at(text, start, permutation):
            kind, end, pseudonym = identifier
            parts += [text[cursor:start], pseudonym]
            spans.append((kind, start + offset, start + offset + len(pseudonym)))
            cursor = end
            offset = offset + len(pseudonym) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _rewrite_documents(docs: DataFrame, permutation: KeyedPermutation) -> DataFrame:
    if not permutation.key:
        raise ValueError("The key must not be empty.")
    rewrite_udf = make_text_udf(
        lambda texts: [rewrite_text(text, permutation) for text in texts],
        _REWRITE_SCHEMA,
    )
    # Prefilter in the JVM so that only texts that may contain an identifier are sent to Python.
    docs = docs.withColumn(
        "pseudonyms",
        rewrite_udf(when(col("text").rlike(_PREFILTER_PATTERN), col("text"))),
    )
    new_text = when(size("pseudonyms.spans") > 0, col("pseudonyms.text")).otherwise(
        col("text")
    )
    return docs.withColumns({"text": new_text, "pseudonyms": col("pseudonyms.spans")})


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` and add ``pseudonyms``, an array of (kind, start, end) spans in code points.

    Each pseudonym is valid, differs from the original and preserves its format; only dates can change length.
    Invalid values, such as a card number with a wrong check digit or 30 February, are left unchanged. Dates are
    detected for the years 1900 to 2099. Names and street addresses are not detected. Keep ``key`` secret: it
    reverses the pseudonymization.

    Texts are not truncated. Null and empty texts pass through with no pseudonyms. All rows and columns are preserved,
    except that an existing ``pseudonyms`` column is overwritten. Empty input produces empty output.
    """
    return _rewrite_documents(docs, KeyedPermutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize``. Restored dates may have different leading zeros or a spelled-out month."""
    return _rewrite_documents(docs, KeyedPermutation(key, step=-1))
