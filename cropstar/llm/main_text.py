"""Main text extraction from web pages using shallow features of flat text blocks (Kohlschütter et al., 2010).

A decision tree classifies each block by its word count and link density, those of the previous and next blocks,
and a few hints from the surrounding markup. Pages are never shuffled.
"""

from collections.abc import Callable
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

from cropstar.llm.batches import make_text_udf
from cropstar.llm.decision_tree import Tree, predict_tree, fit_tree
from cropstar.llm.html_blocks import BLOCK_TYPE, text_blocks

_HINTS = ("furniture", "outside", "inside", "heading")
_MEASURES = ("link_density", "words")
_NEIGHBOURS = {"previous": -1, "next": 1}


def _extract_blocks(html_col: str) -> Column:
    return make_text_udf(
        lambda pages: list(map(text_blocks, pages)), f"array<{BLOCK_TYPE}>"
    )(html_col)


def _with_features(
    blocks_col: str, func: Callable[[Column, dict[str, Column]], Column]
) -> Callable[..., Column]:
    """Return a (block, index) callback over ``blocks_col`` that calls ``func`` with the block and its features."""

    def apply(block: Column, index: Column) -> Column:
        features = {name: block[name] for name in _HINTS + _MEASURES}
        for prefix, offset in _NEIGHBOURS.items():
            features |= {
                f"{prefix}_{name}": get(blocks_col, index + offset)[name]
                for name in _MEASURES
            }
        return func(
            block,
            {
                name: coalesce(value.cast("double"), lit(0.0))
                for name, value in features.items()
            },
        )

    return apply


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the small bundled set of hand-labelled pages as (html, main_text)."""
    pages = []
    for page in (
        files("cropstar.llm")
        .joinpath("data", "labelled_pages.txt")
        .read_text("utf-8")
        .split("\n\n")[1:]
    ):
        lines = page.splitlines()
        main_lines = (
            block.text
            for line in lines
            if line.startswith("+")
            for block in text_blocks(line[1:])
        )
        pages.append(
            {
                "html": "".join(line[1:] for line in lines),
                "main_text": "\n".join(main_lines),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(pages))


def train_block_tree(
    training_pages: DataFrame, max_training_blocks: int = 100_000, max_depth: int = 7
) -> Tree:
    """Train the block classifier on at most ``max_training_blocks`` blocks from (html, main_text) rows.

    A block is labelled as main content if it equals a line of ``main_text``. Nulls are treated as empty strings.
    With no training blocks, the tree never predicts main content.
    """
    lines = split(coalesce("main_text", lit("")), "\n")
    pages = training_pages.select(
        _extract_blocks("html").alias("blocks"), lines.alias("lines")
    )

    def build_example(block: Column, features: dict[str, Column]) -> Column:
        is_main = array_contains("lines", block["text"])
        return struct(
            is_main.alias("main"),
            *(value.alias(name) for name, value in features.items()),
        )

    examples = pages.select(
        inline(transform("blocks", _with_features("blocks", build_example)))
    )
    examples = (
        examples.orderBy(xxhash64(*examples.columns))
        .limit(max_training_blocks)
        .toArrow()
    )
    features = {name: np.array(examples[name]) for name in examples.column_names}
    return fit_tree(features, features.pop("main"), max_depth, min_leaf=2)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main content, one per line in document order.

    Pages are parsed in full and in linear time, even if malformed. Null pages, empty pages and pages without main
    content yield an empty string. Duplicate blocks are retained. All rows and columns are preserved, except that
    an existing ``text`` column is overwritten. Empty input returns an empty result.
    """
    main_blocks = F.filter(
        "text", _with_features("text", lambda _, features: predict_tree(tree, features))
    )
    return pages.withColumn("text", _extract_blocks("html")).withColumn(
        "text", array_join(main_blocks["text"], "\n")
    )
