"""Query wrappers that run the batch jobs on a folder of tables.

Each runs its job end to end against temporary files and a temporary warehouse, and returns the output.
This allows testing a job on production data without modifying production tables.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from cropstar.analytics.panel import totals
from cropstar.functions.dates import utc_month
from cropstar.operators.cells import build_cells
from cropstar.plans import backfill, ingest, revise, slices
from cropstar.plans.analyse import analyse_warehouse
from cropstar.plans.findings import write_findings
from cropstar.plans.incremental import load_new_extracts
from cropstar.plans.load import load_with_quarantine
from cropstar.plans.rebuild import Rebuild
from cropstar.quality.queries import link_recoded_municipalities
from cropstar.schema import FACT_KEY, FACT_VALUES, FACT_PRODUCTION, TONNES
from cropstar.session import run_in_parallel
from cropstar.sources.downloads import RestoredFolder
from cropstar.sources.extracts import parse_extracts
from cropstar.sources.star_csv import read_facts_csv, read_flat_csv, write_star_csv
from cropstar.sources.tables import (
    read_archive,
    read_flat,
    read_observations,
    read_staged_star,
    read_star,
    read_table,
    restore_downloads,
)
from cropstar.sources.warehouse import Warehouse
from cropstar.storage import materialize, create_scratch_folder

_DESCRIPTION = ("cod_municipio", "municipio", "uf", "regiao", "produto", "ano")
_ANALYSIS_COLUMNS = (
    "analysis position municipio uf produto ano dimensao producao_t area_colhida_ha rendimento_t_ha "
    "producao_ano_anterior variacao_pct plantada_ha colhida_ha perda_pct orfas"
).split()


def ingest_extracts_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the downloads and return the written facts joined to their dimensions."""
    output_folder = create_scratch_folder(spark, "star-csv")
    ingest.ingest_extracts(spark, restore_downloads(spark, folder), output_folder)
    return read_flat_csv(spark, output_folder).select(
        *FACT_KEY, *_DESCRIPTION, *FACT_VALUES
    )


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the downloads and return the report of what each file contained and how much of it was loaded."""
    output_folder = create_scratch_folder(spark, "star-csv")
    ingest.ingest_extracts(spark, restore_downloads(spark, folder), output_folder)
    return spark.read.parquet(f"{output_folder}/{ingest.FILE_REPORT}").drop(
        "missing_roles"
    )


def ingest_observations_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the observations and return the written facts."""
    output_folder = create_scratch_folder(spark, "star-csv")
    ingest.ingest_records(read_observations(spark, folder), output_folder)
    return read_facts_csv(spark, output_folder)


def warehouse_load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged delivery's valid rows and return the loaded facts with their dimension attributes."""
    with Warehouse.temporary(spark) as warehouse:
        load_with_quarantine(
            read_staged_star(spark, folder),
            warehouse,
            create_scratch_folder(spark, "quarantine"),
        )
        return materialize(
            warehouse.star()
            .flat()
            .select(*FACT_PRODUCTION.columns, *_DESCRIPTION, "data_referencia"),
            "loaded",
        )


def analyse_loaded_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged delivery's valid rows and return the union of the four analysis outputs."""
    with Warehouse.temporary(spark) as warehouse:
        load_with_quarantine(
            read_staged_star(spark, folder),
            warehouse,
            create_scratch_folder(spark, "quarantine"),
        )
        results = analyse_warehouse(
            Warehouse.existing(spark, warehouse.namespace),
            create_scratch_folder(spark, "analyses"),
        )
    labelled = (df.withColumn("analysis", lit(name)) for name, df in results.items())
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).select(*_ANALYSIS_COLUMNS)


def findings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema to CSV and write the five findings from the exported files."""
    csv_folder = create_scratch_folder(spark, "star-csv")
    write_star_csv(read_star(spark, folder), csv_folder)
    return write_findings(spark, csv_folder, f"{csv_folder}/findings.md", markdown=True)


def rebuild_from_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the downloads and reconcile the CSV totals with the warehouse totals."""
    downloads = restore_downloads(spark, folder)
    output_folder = create_scratch_folder(spark, "rebuild")
    with Warehouse.temporary(spark) as warehouse:
        return Rebuild(downloads, output_folder, warehouse).run()


def upsert_dim_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the observed places into a copy of the star schema and return the full place dimension."""
    prior_key = when(col("action") != "inserted", col("sk_municipio")).alias("prior_sk")
    with Warehouse.temporary(spark) as warehouse:
        warehouse.replace(read_star(spark, folder))
        places = revise.upsert_places(
            warehouse, build_cells(read_observations(spark, folder))
        )
        columns = (
            "cod_municipio",
            prior_key,
            "sk_municipio",
            "municipio",
            "uf",
            "regiao",
            "action",
        )
        return materialize(places.select(*columns), "places")


def merge_revisions_into_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the observations into a copy of the star schema and return each fact with its merge action."""
    prior_key = when(~col("new_place"), col("sk_municipio")).alias("prior_sk")
    with Warehouse.temporary(spark) as warehouse:
        warehouse.replace(read_star(spark, folder))
        merged = revise.merge_revisions(
            warehouse, build_cells(read_observations(spark, folder))
        )
        return materialize(
            merged.select(
                "cod_municipio", prior_key, "produto", "ano", *FACT_VALUES, "action"
            ),
            "facts",
        )


def backfill_early_harvests(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill historical harvests into a copy of the star schema under current codes, then summarize each series."""
    harvests = read_table(spark, folder, "early_harvests")
    with Warehouse.temporary(spark) as warehouse:
        copy_star = partial(warehouse.replace, read_star(spark, folder))
        links, _ = run_in_parallel(
            spark, [partial(link_recoded_municipalities, spark, folder), copy_star]
        )
        backfilled_keys = backfill.backfill(
            warehouse, harvests, links, create_scratch_folder(spark, "backfill")
        )
        return materialize(
            backfill.summarize_backfilled_series(
                warehouse.star().flat(), backfilled_keys
            ),
            "series",
        )


def replace_crop_year_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the downloaded crop and year partitions in a copy of the history, then summarize the result."""
    history_folder = create_scratch_folder(spark, "history")
    slices.replace_slices(read_flat(spark, folder), history_folder, origin="warehouse")
    cells = build_cells(parse_extracts(read_archive(spark, folder)).records)
    slices.replace_slices(
        cells.withColumnRenamed("cod_local", "cod_municipio"),
        history_folder,
        origin="extracts",
    )
    grouped = slices.read_history(spark, history_folder).groupBy(
        "produto", "ano", "uf", "origin"
    )
    return grouped.agg(count("*").alias("linhas"), *totals(TONNES))


def incremental_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive through the incremental load in monthly batches and return the counts for each run."""
    archive = read_table(spark, folder, "raw_extracts")
    fetch_month = utc_month(col("fetched_at"))
    inbox = RestoredFolder(create_scratch_folder(spark, "downloads"), archive)
    store_folder = create_scratch_folder(spark, "records")

    def load_month(month_start: date | None) -> DataFrame:
        inbox.restore(fetch_month == month_start)
        return load_new_extracts(spark, inbox, store_folder).select(
            lit(month_start).cast("date").alias("run_month"), "*"
        )

    months = sorted(
        month_start
        for (month_start,) in archive.select(fetch_month).distinct().collect()
    )
    return (
        reduce(DataFrame.unionByName, map(load_month, months))
        if months
        else load_month(None).limit(0)
    )
