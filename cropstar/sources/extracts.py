"""Read self-describing JSON extracts.

An extract is a JSON array. Its first element is a header that maps keys (``V``, ``D1C``, ``D1N``, ...) to
labels, and the rest are records. The meaning of a ``D`` key varies between files, so Spark's JSON reader, which
merges identical keys across files, would mix up columns. Instead, each file is parsed as a single value and its
keys are resolved by label. The source limits an extract to 50,000 records, so a file easily fits in one task.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    map_entries,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    try_validate_utf8,
    when,
    xxhash64,
)

from cropstar.errors import BadExtractError, NoDataError
from cropstar.schema import RECORD_FIELDS, RECORD_KEY
from cropstar.session import run_in_parallel, once_per_application
from cropstar.sources.downloads import Inbox, Listing, list_files
from cropstar.storage import materialize

log = logging.getLogger(__name__)

# For each column: the suffix of its key (C for code, N for name) and the keywords to match in its label,
# in order of preference.
ROLES = {
    "ano": ("C", ["ano"]),
    "cod_local": ("C", ["município", "unidade da federação"]),
    "nome_local": ("N", ["município", "unidade da federação"]),
    "produto": ("N", ["produto"]),
    "variavel": ("N", ["variável"]),
}
VALUE_KEY = "V"
SUFFIX = ".json"

AUDIT_COLUMNS = ("src_file", "status", "records", "missing_roles")

_STATUS_MESSAGES = {
    "empty": "has a header but no records",
    "malformed": "is not one JSON array of objects",
    "unresolved": "has no label for {missing_roles}",
}
_MAX_UNREADABLE_FILES_LOGGED = 20
_WRAPPER_DDL = "documents array<array<map<string,string>>>, broken string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _find_dimension_key(labels: Column, suffix: str, keywords: list[str]) -> Column:
    """Return the first ``D`` key, in header order, that ends in ``suffix`` and whose label contains a keyword."""

    def find_first_match(keyword: str) -> Column:
        matches = F.filter(
            labels,
            lambda entry: entry.key.like(f"D%{suffix}")
            & lower(entry.value).contains(keyword),
        )
        return get(matches, 0).key

    return coalesce(*map(find_first_match, keywords))


@once_per_application
def _parsing_steps() -> dict[str, Column]:
    """Return the column expressions that parse and audit a file's text, in dependency order."""
    # By itself, from_json accepts a bare object and ignores content after the array. Wrapping the text in two sentinels
    # forces it to parse everything. The sentinels contain the text's hash, so the text cannot spoof them.
    sentinel = concat(lit('[{"seal":"'), col("seal"), lit('"}]'))
    body = try_validate_utf8("body")
    wrapped = concat(
        lit('{"documents":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    is_json = col("src_file").endswith(SUFFIX)
    parsed, elements, keys, status = map(col, ("parsed", "elements", "keys", "status"))
    leading, document, trailing = (get(parsed.documents, index) for index in range(3))
    sentinels_match = (get(leading, 0)["seal"] == col("seal")) & (
        get(trailing, 0)["seal"] == col("seal")
    )
    is_single_array = (
        sentinels_match & parsed.broken.isNull() & (size(parsed.documents) == 3)
    )
    contains_objects = (size(document) > 0) & forall(document, isnotnull)
    labels = map_entries(get(elements, 0))
    missing_roles = concat_ws(",", *(when(keys[role].isNull(), role) for role in ROLES))
    return {
        "seal": xxhash64("body").cast("string"),
        "parsed": from_json(when(is_json, wrapped), _WRAPPER_DDL, _STRICT_JSON),
        "elements": when(is_single_array & contains_objects, document),
        "keys": struct(
            *(
                _find_dimension_key(labels, *rule).alias(role)
                for role, rule in ROLES.items()
            )
        ),
        "status": (
            when(~is_json, "ignored")
            .when(elements.isNull(), "malformed")
            .when(size(elements) == 1, "empty")
            .when(missing_roles != "", "unresolved")
            .otherwise("ok")
        ),
        "records": when(~status.isin("ignored", "malformed"), size(elements) - 1).cast(
            "bigint"
        ),
        "missing_roles": when(status == "unresolved", missing_roles),
    }


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Add the parsing columns. Don't filter on them: predicate pushdown would parse each file again."""
    for name, expr in _parsing_steps().items():
        files_df = files_df.withColumn(name, expr)
    return files_df


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return the parse status of each file (``src_file``, ``body``). Files are validated independently.

    ``status`` is ``ignored`` (no .json suffix), ``malformed`` (not a single JSON array of objects), ``empty``
    (header only), ``unresolved`` (no label for the ``missing_roles``) or ``ok``.
    """
    return _parse_files(files_df).select(*AUDIT_COLUMNS)


def resolve_keys(files_df: DataFrame) -> DataFrame:
    """Return each file's JSON key for every role, or null if no label matches or the file cannot be parsed."""
    return _parse_files(files_df).select("src_file", "keys.*")


@dataclass(frozen=True)
class Extracts:
    """Parsed extracts: the ``audit`` of every file and the long-format ``records`` of the valid ones."""

    audit: DataFrame
    records: DataFrame


def parse_extracts(files_df: DataFrame) -> Extracts:
    """Parse files (``src_file``, ``body``) once to produce both the audit and the records."""
    keys = {role: col(f"keys.{role}") for role in ROLES} | {"v": lit(VALUE_KEY)}
    elements = posexplode_outer(when(col("status") == "ok", col("elements")))
    exploded_df = (
        _parse_files(files_df)
        .select(*AUDIT_COLUMNS, "keys", elements.alias("position", "record"))
        .select(
            *AUDIT_COLUMNS,
            coalesce("position", lit(0)).cast("bigint").alias("src_pos"),
            *(
                try_element_at("record", keys[name]).alias(name)
                for name in RECORD_FIELDS
            ),
        )
    )
    exploded_df = materialize(exploded_df, "extracts")
    # Every file has exactly one row at position 0: its header, or a placeholder if it cannot be read.
    return Extracts(
        audit=exploded_df.filter(col("src_pos") == 0).select(*AUDIT_COLUMNS),
        records=exploded_df.filter(col("src_pos") > 0).select(
            *RECORD_KEY, *RECORD_FIELDS
        ),
    )


def report_files(audit: DataFrame, strict: bool = False) -> None:
    """Log a warning for each header-only file and for the first few unreadable files.

    In strict mode, an unreadable file raises ``BadExtractError`` instead. The complete list is in the audit,
    which the jobs persist.
    """
    unreadable_df = audit.filter(col("status").isin("malformed", "unresolved"))
    files_to_log = unreadable_df.orderBy("src_file").take(_MAX_UNREADABLE_FILES_LOGGED)
    for file in chain(
        files_to_log,
        audit.filter(col("status") == "empty").hint("rebalance").toLocalIterator(),
    ):
        reason = _STATUS_MESSAGES[file.status].format(missing_roles=file.missing_roles)
        if strict and file.status != "empty":
            raise BadExtractError(f"{file.src_file} {reason}.")
        log.warning("Skipping %s, which %s.", file.src_file, reason)
    if len(files_to_log) == _MAX_UNREADABLE_FILES_LOGGED:
        log.warning("In all, %s files cannot be read.", unreadable_df.count())


def read_extract_folder(
    spark: SparkSession, inbox: Inbox, strict: bool = False
) -> Extracts:
    """Read a folder of UTF-8 extracts and report those without records. Raise if no file has any records."""
    extracts = parse_extracts(Listing.of(list_files(spark, inbox)).read(inbox, SUFFIX))
    _, is_empty = run_in_parallel(
        spark, [partial(report_files, extracts.audit, strict), extracts.records.isEmpty]
    )
    if is_empty:
        raise NoDataError(f"No .json file in {inbox} has records.")
    return extracts


def union_extracts(*batches: DataFrame) -> DataFrame:
    """Union batches of long-format records, keeping duplicates. File name and position still define their order."""
    return reduce(
        DataFrame.unionByName,
        (batch.select(*RECORD_KEY, *RECORD_FIELDS) for batch in batches),
    )
