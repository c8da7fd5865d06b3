"""The jobs on the command line. Folders may be on any file system that Spark can reach."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cropstar.catalog import named_queries
from cropstar.errors import CropstarError
from cropstar.operators.cells import build_cells
from cropstar.plans.analyse import analyse_warehouse
from cropstar.plans.backfill import backfill
from cropstar.plans.findings import write_findings
from cropstar.plans.incremental import load_new_extracts
from cropstar.plans.ingest import ingest_extracts, ingest_records
from cropstar.plans.load import full_refresh, load_csv_with_quarantine
from cropstar.plans.rebuild import Rebuild
from cropstar.plans.revise import merge_revisions, upsert_places
from cropstar.quality.identity import link_municipalities
from cropstar.session import build_session
from cropstar.sources.extracts import read_extract_folder
from cropstar.sources.sample import (
    inject_markers_and_duplicates,
    generate_sample_places,
    generate_sample_records,
)
from cropstar.sources.tables import SCHEMAS
from cropstar.sources.warehouse import Warehouse
from cropstar.storage import read_text
from cropstar.streaming.extracts import start_cell_stream

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 1000


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of JSON extracts into the star's CSV files."""
    ingest_extracts(spark, args.extracts, args.star, args.strict)


def _sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest synthetic records, to try the jobs without downloads."""
    records = generate_sample_records(
        generate_sample_places(spark, args.places), seed=args.seed
    )
    ingest_records(inject_markers_and_duplicates(records, seed=args.seed), args.star)


def _findings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write five findings about the star's CSV files."""
    write_findings(spark, args.star, args.output, args.markdown)
    print(read_text(spark, args.output))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse by the star's CSV files."""
    if args.quarantine:
        warehouse = Warehouse(spark, args.namespace, args.location, args.buckets)
        load_csv_with_quarantine(args.star, warehouse, args.quarantine)
        return
    report = full_refresh(spark, args.star, args.namespace, args.location, args.buckets)
    report.control_totals.show(_MAX_DISPLAY_ROWS)
    if report.violations:
        raise CropstarError(
            "The delivery breaks the warehouse's rules and was not loaded."
        )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the four analyses on a loaded warehouse, and write and show their results."""
    for name, rows in analyse_warehouse(
        Warehouse.existing(spark, args.namespace, args.location), args.output
    ).items():
        print(name)
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingestion, load, findings and reports, or finish a run that was stopped."""
    warehouse = Warehouse(spark, args.namespace, args.location, args.buckets)
    Rebuild(args.extracts, args.output, warehouse, args.strict).run().orderBy(
        "uf", "ano"
    ).show(_MAX_DISPLAY_ROWS)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of newer extracts into the warehouse."""
    cells = build_cells(read_extract_folder(spark, args.extracts, args.strict).records)
    merge_revisions(Warehouse(spark, args.namespace, args.location), cells)


def _places(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the new and renamed municipalities of a folder of extracts into the warehouse."""
    cells = build_cells(read_extract_folder(spark, args.extracts, args.strict).records)
    upsert_places(
        Warehouse.existing(spark, args.namespace, args.location), cells
    ).groupBy("action").count().show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extend the warehouse with early harvests, which may be filed under former codes."""
    warehouse = Warehouse.existing(spark, args.namespace, args.location)
    harvests = spark.read.schema(SCHEMAS["early_harvests"]).parquet(args.harvests)
    backfill(
        warehouse,
        harvests,
        link_municipalities(None, warehouse.star().flat(), harvests),
        args.output,
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the extracts that are new since the last run to a table of clean records."""
    load_new_extracts(spark, args.extracts, args.output).show()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table of cells current as extracts arrive."""
    start_cell_stream(spark, args.extracts, args.output, args.every).finish()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of Parquet tables; --help lists them."""
    result = named_queries()[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cropstar", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if it isn't configured elsewhere"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    queries = named_queries()
    options = {
        "name": {
            "choices": list(queries),
            "metavar": "name",
            "help": "one of the queries below",
        },
        "tables": {"help": "folder of Parquet tables"},
        "--save": {
            "metavar": "FOLDER",
            "help": "write the whole result to a new Parquet folder",
        },
        "extracts": {"help": "folder of JSON extracts"},
        "star": {"help": "folder of the star's CSV files"},
        "output": {"help": "where to write the result"},
        "namespace": {"help": "the warehouse's namespace in the catalog"},
        "--location": {
            "help": "the warehouse's folder, if the catalog doesn't know it yet"
        },
        "--buckets": {
            "type": int,
            "default": 0,
            "help": "bucket a new warehouse's places and facts",
        },
        "harvests": {"help": "Parquet table of early harvests"},
        "--strict": {
            "action": "store_true",
            "help": "stop at a file that cannot be read",
        },
        "--markdown": {
            "action": "store_true",
            "help": "write Markdown instead of a numbered list",
        },
        "--quarantine": {
            "metavar": "FOLDER",
            "help": "load the sound rows and set the others aside here",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, e.g. '10 minutes'; else end when caught up",
        },
        "--places": {"type": int, "default": 60, "help": "number of municipalities"},
        "--seed": {"type": int, "default": 42, "help": "seed of the random draws"},
    }

    def command(job: Callable, *names: str, epilog: str | None = None) -> None:
        subparser = commands.add_parser(
            job.__name__.lstrip("_"),
            help=job.__doc__,
            description=job.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for name in names:
            subparser.add_argument(name, **options[name])

    command(_ingest, "extracts", "star", "--strict")
    command(_sample, "star", "--places", "--seed")
    command(_findings, "star", "output", "--markdown")
    command(_load, "star", "namespace", "--location", "--buckets", "--quarantine")
    command(_analyse, "namespace", "output", "--location")
    command(
        _rebuild,
        "extracts",
        "output",
        "namespace",
        "--location",
        "--buckets",
        "--strict",
    )
    command(_merge, "extracts", "namespace", "--location", "--strict")
    command(_places, "extracts", "namespace", "--location", "--strict")
    command(_backfill, "harvests", "namespace", "output", "--location")
    command(_update, "extracts", "output")
    command(_watch, "extracts", "output", "--every")
    purposes = "\n".join(f"{name:34}{query.__doc__}" for name, query in queries.items())
    command(_query, "name", "tables", "--save", epilog=purposes)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if a guard stopped it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cropstar").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(args.master), args)
    except CropstarError as error:
        log.error("%s", error)
        return 1
    return 0
