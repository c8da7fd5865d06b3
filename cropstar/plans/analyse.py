"""Post-load job that runs the four standard warehouse analyses."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cropstar.analytics.area_loss import area_loss_by_state_product
from cropstar.analytics.production import production_yoy, top_municipalities
from cropstar.operators.star import Star
from cropstar.quality.warehouse import orphan_counts
from cropstar.session import run_in_parallel
from cropstar.sources.warehouse import Warehouse

Analysis = Callable[[Star], DataFrame]

ANALYSES: dict[str, Analysis] = {
    "top_soy_municipalities": top_municipalities,
    "production_yoy_by_state": production_yoy,
    "area_loss_by_state_product": area_loss_by_state_product,
    "orphan_counts": orphan_counts,
}


def analyse_warehouse(
    warehouse: Warehouse, output_folder: str, analyses: dict[str, Analysis] = ANALYSES
) -> dict[str, DataFrame]:
    """Run each analysis on the same snapshot, overwrite its Parquet folder and return the written results."""
    star = warehouse.star()

    def write_analysis(name: str) -> DataFrame:
        result = analyses[name](star)
        folder = f"{output_folder}/{name}"
        result.write.parquet(folder, mode="overwrite")
        return star.spark.read.schema(result.schema).parquet(folder)

    return dict(
        zip(
            analyses,
            run_in_parallel(
                star.spark, (partial(write_analysis, name) for name in analyses)
            ),
        )
    )
