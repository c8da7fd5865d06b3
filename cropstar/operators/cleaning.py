"""Cast and deduplicate raw long-format records into one typed record per measurement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnull,
    struct,
    unix_micros,
    when,
)

from cropstar.errors import NoDataError
from cropstar.functions.geography import derive_state
from cropstar.functions.parsing import parse_amount, parse_whole_number
from cropstar.functions.text import map_by_prefix, strip_if_padded, strip_state_suffix
from cropstar.operators.spreading import Spread, sample_for_skew_detection
from cropstar.schema import (
    CELL_KEY,
    MEASUREMENT_KEY,
    HARVESTED_AREA,
    PLANTED_AREA,
    RECORD_KEY,
    TONNES,
    PRODUCTION_VALUE,
)
from cropstar.session import once_per_application
from cropstar.storage import materialize

# Maps the prefix of each source variable label to its measure.
VARIABLES = {
    "Área plantada": PLANTED_AREA,
    "Área colhida": HARVESTED_AREA,
    "Quantidade produzida": TONNES,
    "Valor da produção": PRODUCTION_VALUE,
}

CLEAN_COLUMNS = (*MEASUREMENT_KEY, "valor", "uf", "municipio", *RECORD_KEY)

NO_USABLE_RECORDS_MESSAGE = f"No record has a code, a year, a crop and one of the variables {', '.join(VARIABLES)}."


@once_per_application
def _numeric_key_columns() -> dict[str, Column]:
    return {
        "cod_local": parse_whole_number(col("cod_local"), "bigint"),
        "ano": parse_whole_number(col("ano"), "int"),
    }


@once_per_application
def _typed_value_columns() -> dict[str, Column]:
    return {
        "valor": parse_amount(col("v")),
        "uf": derive_state(col("cod_local")),
        "municipio": strip_state_suffix(col("nome_local")),
    }


def _with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but use a single-row generator to block predicate pushdown.

    Otherwise every filter on these columns would be pushed down with its own copy of the parsing expressions,
    and the generated method would be too large for the JVM to compile.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(values))
    )


def cast_records(
    records: DataFrame, variables: dict[str, str] = VARIABLES
) -> DataFrame:
    """Parse the place code, year and crop columns, and add ``campo``, ``valor``, ``uf`` and ``municipio``.

    No rows are dropped: unparseable values become null. Other columns pass through unchanged.
    """
    typed_df = _with_columns_no_pushdown(
        records,
        campo=map_by_prefix(col("variavel"), variables),
        produto=strip_if_padded(col("produto")),
    )
    # Each step gets its own generated method; parsing both keys in one step would make that method too large.
    for name, parsed in _numeric_key_columns().items():
        typed_df = _with_columns_no_pushdown(typed_df, **{name: parsed})
    return typed_df.withColumns(_typed_value_columns())


def has_cell_key() -> Column:
    """Return whether a typed record has a non-null place code, year and crop."""
    return (
        col("cod_local").isNotNull()
        & col("ano").isNotNull()
        & col("produto").isNotNull()
    )


def is_usable() -> Column:
    """Return whether a typed record has a complete measurement key. Its value may still be null."""
    return col("campo").isNotNull() & has_cell_key()


def usable_records(
    records: DataFrame, variables: dict[str, str] = VARIABLES
) -> DataFrame:
    """Cast records and keep the usable ones, without deduplicating."""
    return cast_records(records, variables).filter(is_usable())


def partition_usable_records(
    records: DataFrame, variables: dict[str, str] = VARIABLES, also: Sequence[str] = ()
) -> DataFrame:
    """Return ``usable_records``, partitioned so that deduplication sorts a bounded number of rows per task.

    The result has ``CLEAN_COLUMNS`` plus the columns in ``also``. Exact duplicates may already be dropped.
    ``records`` is counted first and should be materialized. A stream cannot be counted and is not repartitioned.
    """
    usable_df = usable_records(records, variables).select(*CLEAN_COLUMNS, *also)
    if records.isStreaming:
        return usable_df
    return Spread.of(
        records, CELL_KEY, lambda sample_df: usable_records(sample_df, variables)
    ).deal(usable_df, RECORD_KEY)


def partition_dedup_candidates(
    records: DataFrame,
    variables: dict[str, str] = VARIABLES,
    columns: Sequence[Column | str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Partition like ``partition_usable_records``, for keep-first deduplication. Later duplicates may be pruned.

    A record that sorts after a sampled record of the same measurement cannot be the first. Pruning these leaves few
    rows per hot key, however severe the skew, which avoids salting and the second shuffle and sort it requires. The
    sample only affects how many duplicates are pruned early: the first record is always retained.

    ``columns`` must include the measurement key and the record key. As in ``deduplicate_keep_first``, the remaining
    columns break ties in order.
    """

    def select_usable(rows: DataFrame) -> DataFrame:
        return usable_records(rows, variables).select(*columns)

    candidates = select_usable(records)
    if records.isStreaming:
        return candidates
    partitioner = Spread.of(records, CELL_KEY, select_usable)
    if partitioner.hot:
        sample_df = partitioner.deal(
            select_usable(sample_for_skew_detection(records)).filter(
                partitioner.is_hot()
            ),
            RECORD_KEY,
        )
        candidates = _prune_duplicates(
            candidates, materialize(deduplicate_keep_first(sample_df), "leaders")
        )
    return Spread(CELL_KEY, partitioner.tasks).deal(candidates)


def _prune_duplicates(typed_df: DataFrame, cutoff_df: DataFrame) -> DataFrame:
    """Drop rows that sort after or duplicate their measurement's record in ``cutoff_df`` (at most one per key)."""
    sort_key = struct(*RECORD_KEY, *_payload_columns(typed_df, MEASUREMENT_KEY))
    joined_df = typed_df.join(
        broadcast(cutoff_df.select(*MEASUREMENT_KEY, sort_key.alias("_lead"))),
        list(MEASUREMENT_KEY),
        "left",
    )
    pruned_df = joined_df.filter(isnull("_lead") | (sort_key < col("_lead")))
    return pruned_df.select(*typed_df.columns).unionByName(cutoff_df)


def _payload_columns(records: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in records.columns if name not in (*key, *RECORD_KEY)]


def first_delivered(*columns: str, where: Column | None = None) -> Column:
    """Return an aggregate that selects the first record by file name and position, as a struct with ``columns``.

    Partial aggregation reduces a measurement's duplicates before the shuffle, however many there are.
    """
    record = struct(*RECORD_KEY, *columns)
    return F.min(record if where is None else when(where, record))


def last_fetched(*columns: str) -> Column:
    """Return an aggregate that selects the most recently fetched record, as a struct with ``columns``.

    Ties resolve to the first record by file name and position.
    """
    return F.min(
        struct((-unix_micros("fetched_at")).alias("age"), *RECORD_KEY, *columns)
    )


def deduplicate_keep_first(
    records: DataFrame, key: Sequence[str] = MEASUREMENT_KEY
) -> DataFrame:
    """Keep the first record per key, ordered by file name and position, even if its value is null."""
    deduplicated_df = records.groupBy(*key).agg(
        first_delivered(*_payload_columns(records, key)).alias("_first")
    )
    return deduplicated_df.select(*key, "_first.*").select(*records.columns)


def clean_records(records: DataFrame) -> DataFrame:
    """Cast records, drop unusable ones and keep the first per measurement. Missing-value markers become null."""
    return deduplicate_keep_first(partition_dedup_candidates(records))


def clean_and_validate_records(records: DataFrame) -> DataFrame:
    """Return the cleaned records, or raise ``NoDataError`` if there are none."""
    if usable_records(records).isEmpty():
        raise NoDataError(NO_USABLE_RECORDS_MESSAGE)
    return clean_records(records)
