"""Analysis job that reads the star schema's CSV files and writes five findings as text."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropstar.analytics.findings import build_findings
from cropstar.sources.star_csv import read_flat_csv
from cropstar.storage import scratch_scope, write_text

log = logging.getLogger(__name__)


def render_findings(sentences: Sequence[str], markdown: bool = False) -> str:
    """Format the sentences as a numbered list or a Markdown section."""
    if markdown:
        return "## Findings\n\n" + "".join(f"- {sentence}\n" for sentence in sentences)
    return "".join(
        f"{number}. {sentence}\n" for number, sentence in enumerate(sentences, start=1)
    )


def write_findings(
    spark: SparkSession, csv_folder: str, output_file: str, markdown: bool = False
) -> DataFrame:
    """Write the findings that can be computed, log a warning for each skipped one, and return all five rows."""
    with scratch_scope(spark):
        findings = build_findings(read_flat_csv(spark, csv_folder))
    rows = findings.collect()
    for row in rows:
        if row.status == "skipped":
            log.warning(
                "The finding on %s cannot be computed from these data.", row.finding
            )
    write_text(
        spark,
        output_file,
        render_findings([row.text for row in rows if row.status == "ok"], markdown),
    )
    return findings
