"""Data quality checks and ingestion audits for the long-format source records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from cropstar.functions.arithmetic import ratio, roundable_ratio, total
from cropstar.functions.dates import utc_month
from cropstar.functions.parsing import missing_reason
from cropstar.operators.cells import draft_cells, is_valid_cell, kept_record
from cropstar.operators.cleaning import (
    VARIABLES,
    partition_dedup_candidates,
    first_delivered,
    has_cell_key,
    deduplicate_keep_first,
    last_fetched,
    cast_records,
    partition_usable_records,
    usable_records,
)
from cropstar.operators.ordering import global_window
from cropstar.operators.spreading import Spread
from cropstar.schema import (
    AREA_FLAG,
    CELL_KEY,
    MEASUREMENT_KEY,
    HARVESTED_AREA,
    MEASURES,
    RECORD_FIELDS,
    RECORD_KEY,
    TONNES,
)
from cropstar.storage import materialize

PROFILED_COLUMNS = (
    "cod_local",
    "municipio",
    "uf",
    "ano",
    "produto",
    *MEASURES,
    AREA_FLAG,
)

# Label prefix of the yield variable published by the source, in kg/ha.
PUBLISHED_YIELD = "Rendimento médio"


def null_profile(df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Return the percentage of nulls (``pct_nulos``) per column (``coluna``). Defaults to the cell columns."""
    counts = df.agg(
        count("*").alias("_rows"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    null_pct = roundable_ratio(col("nulls") * 100, "_rows")
    return counts.unpivot("_rows", list(columns), "coluna", "nulls").select(
        "coluna", bround(null_pct, 2).cast("double").alias("pct_nulos")
    )


def count_inconsistent_area(cells: DataFrame) -> DataFrame:
    """Return one row with the count ``n`` of cells or facts whose harvested area exceeds the planted area."""
    return cells.agg(count_if(AREA_FLAG).alias("n"))


def ingest_audit(records: DataFrame) -> DataFrame:
    """Compute audit counts (``n``) per ``metric`` and ``item``, covering every record of an ingestion run."""
    return build_ingest_audit(
        records.groupBy("src_file").count(),
        draft_cells(partition_dedup_candidates(records)),
    )


def build_ingest_audit(file_counts: DataFrame, drafts: DataFrame) -> DataFrame:
    """Build the ``ingest_audit`` result from each file's record ``count`` and the ``draft_cells`` output.

    Each file and crop emits partial counts for several metrics, which are then summed. This way the
    records are cleaned only once for all metrics.
    """

    def build_metric(metric: str, n: Column, item: Column | None = None) -> Column:
        item = lit("all") if item is None else item
        return struct(
            lit(metric).alias("metric"), item.alias("item"), n.cast("bigint").alias("n")
        )

    def explode_metrics(counts: DataFrame, *metrics: Column) -> DataFrame:
        return counts.select(inline(array(*metrics)))

    raw_count = col("count")
    clean_count = sum(map(col, MEASURES))
    file_metrics = explode_metrics(
        file_counts,
        build_metric("file_records", raw_count, col("src_file")),
        build_metric("raw_rows", raw_count),
        build_metric("discarded_rows", raw_count),
    )
    crop_counts = drafts.groupBy("produto").agg(
        *(count(kept_record(measure)).alias(measure) for measure in MEASURES),
        count_if(is_valid_cell()).alias("cells"),
        count_if(is_valid_cell() & col(AREA_FLAG)).alias("flagged"),
    )
    crop_metrics = explode_metrics(
        crop_counts,
        *(build_metric("variable", col(measure), lit(measure)) for measure in MEASURES),
        build_metric("crop", clean_count, col("produto")),
        build_metric("clean_rows", clean_count),
        build_metric("discarded_rows", -clean_count),
        build_metric("cells", col("cells")),
        build_metric("flagged_cells", col("flagged")),
    )
    required_metrics = (
        "raw_rows",
        "clean_rows",
        "discarded_rows",
        "cells",
        "flagged_cells",
    )
    defaults = explode_metrics(
        drafts.sparkSession.range(0, 1, numPartitions=1),
        *(build_metric(name, lit(0)) for name in required_metrics),
    )
    totals = (
        file_metrics.union(crop_metrics)
        .union(defaults)
        .groupBy("metric", "item")
        .agg(F.sum("n").alias("n"))
    )
    return totals.filter((col("n") > 0) | col("metric").isin(*required_metrics))


def file_report(audit: DataFrame, records: DataFrame, drafts: DataFrame) -> DataFrame:
    """Count ``records`` by ingestion outcome for each file in ``audit``, using their ``draft_cells`` output.

    A record is unusable, a duplicate, dropped (invalid cell or missing name) or used. ``n_facts`` counts the cells
    that use at least one record from the file. ``variables`` and ``crops`` cover its dropped and used records.
    """
    measurements = array(
        *(kept_record(measure).withField("campo", lit(measure)) for measure in MEASURES)
    )
    source_files = transform(
        measurements,
        lambda x: when(is_valid_cell() & x.municipio.isNotNull(), x.src_file),
    )
    deduplicated = drafts.select(
        "produto",
        source_files.alias("suppliers"),
        posexplode(measurements).alias("place", "figure"),
    )
    is_first_occurrence = (
        array_position("suppliers", col("figure.src_file")) == col("place") + 1
    )
    outcomes = (
        deduplicated.filter("figure IS NOT NULL")
        .groupBy("figure.src_file")
        .agg(
            count("*").alias("n_kept"),
            count(get("suppliers", "place")).alias("n_used"),
            count_if(is_first_occurrence).alias("n_facts"),
            collect_set("figure.campo").alias("variables"),
            collect_set("produto").alias("crops"),
        )
    )
    usable_counts = (
        usable_records(records).groupBy("src_file").agg(count("*").alias("n_usable"))
    )
    files = audit.withColumn("n_records", when(col("status") == "ok", col("records")))
    files = (
        files.join(usable_counts, "src_file", "left")
        .join(outcomes, "src_file", "left")
        .fillna(0)
    )
    return files.select(
        "src_file",
        "status",
        "n_records",
        (col("n_records") - col("n_usable")).alias("n_unusable"),
        (col("n_usable") - col("n_kept")).alias("n_duplicate"),
        (col("n_kept") - col("n_used")).alias("n_dropped"),
        "n_used",
        "n_facts",
        *(
            coalesce(sort_array(name), array()).alias(name)
            for name in ("variables", "crops")
        ),
        "missing_roles",
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return each distinct record not used in any cell, with its raw fields and the rejection ``reason``.

    The records that survive deduplication are found by aggregation and joined back on file and position. This
    avoids the skew that a heavily duplicated measurement would cause in a window partitioned by measurement.
    """
    survivor = col("kept")
    survivor_reject_reason = (
        when(col("uf").isNull(), "unknown_state")
        .when(survivor.municipio.isNull(), "no_name")
        .when(~is_valid_cell(), "empty_cell")
    )
    deduplicated = (
        draft_cells(partition_dedup_candidates(records))
        .withColumn("kept", explode(array(*map(kept_record, MEASURES))))
        .filter(survivor.isNotNull())
        .select(
            "kept.src_file",
            "kept.src_pos",
            lit(True).alias("won"),
            survivor_reject_reason.alias("kept_reason"),
        )
    )
    distinct_records = records.select(*RECORD_KEY, *RECORD_FIELDS).dropDuplicates(
        list(RECORD_KEY)
    )
    reason = (
        when(col("won"), col("kept_reason"))
        .when(col("campo").isNull(), "unknown_variable")
        .when(~has_cell_key(), "bad_key")
        .otherwise("duplicate")
    )
    rejected = (
        distinct_records.join(deduplicated, list(RECORD_KEY), "left")
        .filter(col("won").isNull() | col("kept_reason").isNotNull())
        .withColumn("delivered", struct(*RECORD_FIELDS))
    )
    return cast_records(rejected).select(
        *RECORD_KEY, "delivered.*", reason.alias("reason")
    )


def quarantine_records(records: DataFrame, folder: str) -> DataFrame:
    """Write rejected records to ``<folder>/rejected_records.parquet`` for auditing, and return that table."""
    rejected = rejected_records(records)
    path = f"{folder}/rejected_records.parquet"
    rejected.write.parquet(path, mode="overwrite")
    return records.sparkSession.read.schema(rejected.schema).parquet(path)


def count_value_kinds(records: DataFrame) -> DataFrame:
    """Count deduplicated measurements per year, crop, measure and ``kind`` (number, zero or missing-value reason)."""
    value = col("valor")
    kind = (
        when(value == 0, "zero")
        .when(value.isNotNull(), "number")
        .otherwise(missing_reason(col("v")))
    )
    measurements = deduplicate_keep_first(
        partition_dedup_candidates(
            records, columns=(*MEASUREMENT_KEY, *RECORD_KEY, kind.alias("kind"))
        )
    )
    return measurements.groupBy("ano", "produto", "campo", "kind").agg(
        count("*").alias("n")
    )


def find_conflicting_duplicates(records: DataFrame) -> DataFrame:
    """Find measurements with conflicting values, where keep-first deduplication determines the result."""
    typed = materialize(
        usable_records(records).select(*MEASUREMENT_KEY, *RECORD_KEY, "valor"),
        "typed-records",
    )
    # Conflicts are rare, so find them with a cheap aggregation before running the expensive distinct counts.
    is_partly_null = count("valor").between(1, count("*") - 1)
    has_conflict = (F.min("valor") < F.max("valor")) | is_partly_null
    partitioned = Spread.of(typed, MEASUREMENT_KEY).deal(typed, RECORD_KEY)
    conflicting_keys = (
        partitioned.groupBy(*MEASUREMENT_KEY)
        .agg(has_conflict.alias("differs"))
        .filter("differs")
    )
    return (
        typed.join(
            materialize(conflicting_keys, "conflicting"),
            list(MEASUREMENT_KEY),
            "left_semi",
        )
        .distinct()
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            count("*").alias("n_records"),
            count_distinct("src_file").alias("n_files"),
            (count_distinct("valor") + F.max(isnull("valor").cast("int"))).alias(
                "n_values"
            ),
            first_delivered("valor").valor.alias("kept_valor"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
        )
    )


def compute_production_vintages(records: DataFrame) -> DataFrame:
    """Compute tonnes per crop and year as of the end of each month (``vintage``) in which tonnes were fetched.

    Each measurement is reduced to month-over-month deltas. These are summed per crop and year before being
    carried forward, which avoids replicating individual measurements into later months.
    """
    usable = partition_usable_records(records, also=["fetched_at"])
    production = usable.filter((col("campo") == TONNES) & col("uf").isNotNull())
    month_end_values = production.groupBy(
        *CELL_KEY, utc_month(col("fetched_at")).alias("month")
    ).agg(last_fetched("valor").valor.alias("valor"))
    metrics = {
        "places": lit(1),
        "known": isnotnull("valor").cast("int"),
        "tonnes": coalesce("valor", lit(0)),
    }
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("month")
    deltas = (
        month_end_values.withColumns(metrics)
        .withColumns(
            {
                name: col(name) - coalesce(lag(name).over(cell_window), lit(0))
                for name in metrics
            }
        )
        .groupBy("produto", "ano", "month")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return (
        deltas.withColumn("vintages", collect_set("month").over(global_window()))
        .withColumn("vintage", explode("vintages"))
        .filter(col("vintage") >= col("month"))
        .groupBy("vintage", "produto", "ano")
        .agg(
            F.sum("places").alias("n_places"),
            when(F.sum("known") > 0, total("tonnes")).alias("producao_t"),
        )
    )


def check_published_yields(records: DataFrame, tolerance_kg_ha: int = 1) -> DataFrame:
    """Compare each cell's computed yield with the source's published yield, which ingestion drops."""
    typed = partition_dedup_candidates(
        records, VARIABLES | {PUBLISHED_YIELD: "published"}
    )
    yield_inputs = typed.filter(col("campo").isin(TONNES, HARVESTED_AREA, "published"))
    published_yield = kept_record("published").valor
    production_kg = col(TONNES) * 1000
    area = col(HARVESTED_AREA)
    return (
        draft_cells(yield_inputs, (*MEASURES, "published"))
        .filter(
            is_valid_cell()
            & published_yield.isNotNull()
            & production_kg.isNotNull()
            & (area > 0)
        )
        .select(
            *CELL_KEY,
            published_yield.alias("published_kg_ha"),
            ratio(production_kg, area).alias("computed_kg_ha"),
            (
                F.abs(production_kg - published_yield * area) <= area * tolerance_kg_ha
            ).alias("agrees"),
        )
    )
