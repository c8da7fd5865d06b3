"""Warehouse constraint checks. Parquet does not enforce constraints, so they are validated before loading.

Rules are named ``not_null:<column>``, ``width:<column>``, ``primary_key`` and ``foreign_key:<column>``.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    to_json,
    when,
)

from cropstar.operators.skew import join_keys
from cropstar.operators.staging import build_cast_columns
from cropstar.operators.star import Star
from cropstar.schema import DIMENSIONS, FACT_PRODUCTION, STAR_TABLES, Table
from cropstar.session import run_in_parallel
from cropstar.storage import materialize


def _field_rules(table: Table) -> dict[str, Column]:
    """Map each row-level rule name to its violation condition."""
    not_null_rules = {
        f"not_null:{f.name}": col(f.name).isNull() for f in table.fields if f.required
    }
    return not_null_rules | {
        f"width:{f.name}": length(f.name) > f.width for f in table.fields if f.width
    }


def _join_parent_keys(
    df: DataFrame,
    parents: dict[Table, DataFrame],
    join_fn: Callable[..., DataFrame] = DataFrame.join,
) -> tuple[DataFrame, dict[str, Column]]:
    """Left-join each parent table's distinct keys and return the result with the foreign key rules."""
    rules = {}
    for table, parent_keys in parents.items():
        (key,) = table.key
        df = join_fn(
            df, parent_keys.select(key, lit(True).alias(f"_has_{key}")), [key], "left"
        )
        rules[f"foreign_key:{key}"] = col(key).isNotNull() & col(f"_has_{key}").isNull()
    return df, rules


def _count_table_violations(star: Star, table: Table) -> DataFrame:
    field_rules = _field_rules(table)
    # Pre-aggregate by key so that a heavily duplicated key is reduced to one row.
    key_counts = (
        star[table]
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("copies"),
            *(
                count_if(is_violated).alias(rule)
                for rule, is_violated in field_rules.items()
            ),
        )
    )
    parents = {
        parent: star[parent].select(*parent.key).distinct() for parent in table.parents
    }
    key_counts, key_rules = _join_parent_keys(key_counts, parents)
    has_complete_key = reduce(
        lambda left, right: left & right, (col(key).isNotNull() for key in table.key)
    )
    key_rules["primary_key"] = has_complete_key & (col("copies") > 1)
    violation_counts = {rule: col(rule) for rule in field_rules}
    violation_counts |= {
        rule: when(is_violated, col("copies"))
        for rule, is_violated in key_rules.items()
    }
    return (
        key_counts.agg(
            *(
                coalesce(F.sum(count), lit(0)).alias(rule)
                for rule, count in violation_counts.items()
            )
        )
        .unpivot([], list(violation_counts), "rule", "violations")
        .select(lit(table.name).alias("tabela"), "rule", "violations")
    )


def count_violations(star: Star) -> DataFrame:
    """Count the violating rows for each table and rule of a typed star schema, including zero counts."""
    return reduce(
        DataFrame.unionByName,
        (_count_table_violations(star, table) for table in STAR_TABLES),
    )


def _validate_staged_rows(
    staged_df: DataFrame, table: Table, parents: dict[Table, DataFrame]
) -> DataFrame:
    """Cast and validate staged rows. Invalid rows list their violated rules in ``reasons`` and keep their raw text."""
    # Null or duplicate keys can cause skew, and entire rows may be identical, so materialize a row ID to salt by.
    helper_columns = struct(*table.columns).alias(
        "_text"
    ), monotonically_increasing_id().alias("_row")
    df = materialize(
        staged_df.select(*build_cast_columns(table), *helper_columns), "converted"
    )
    join_fn = partial(join_keys, spread_by=["_row"])
    duplicate_keys = (
        df.groupBy(*table.key)
        .agg(F.count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    df, key_rules = _join_parent_keys(
        join_fn(df, duplicate_keys, table.key, "left"), parents, join_fn
    )
    rules = (
        _field_rules(table) | {"primary_key": col("_copies").isNotNull()} | key_rules
    )
    reasons = nullif(
        concat_ws(
            ",", *(when(is_violated, rule) for rule, is_violated in rules.items())
        ),
        lit(""),
    )
    raw_json = when(
        col("reasons").isNotNull(), to_json("_text", {"ignoreNullFields": "false"})
    )
    validated_df = df.withColumn("reasons", reasons).select(
        *table.columns, "reasons", raw_json.alias("staged_row")
    )
    return materialize(validated_df, table.name)


def _filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reasons").isNull()).drop("reasons", "staged_row")


def split_valid_and_rejected(staged: Star) -> tuple[Star, DataFrame]:
    """Split staged tables into a typed star schema that satisfies all constraints, and the rejected rows.

    All rows with a duplicate key are rejected, as are facts that reference rejected dimension rows. Each rejected
    row has its table (``tabela``), the rules it violates (``reasons``) and its raw text as JSON (``staged_row``).
    """
    dimensions = run_in_parallel(
        staged.spark,
        (
            partial(_validate_staged_rows, staged[table], table, {})
            for table in DIMENSIONS
        ),
    )
    validated = dict(zip(DIMENSIONS, dimensions))
    validated[FACT_PRODUCTION] = _validate_staged_rows(
        staged.facts,
        FACT_PRODUCTION,
        {table: _filter_valid_rows(validated[table]) for table in DIMENSIONS},
    )
    rejected_dfs = (
        df.filter(col("reasons").isNotNull()).select(
            lit(table.name).alias("tabela"), "reasons", "staged_row"
        )
        for table, df in validated.items()
    )
    return Star.of(lambda table: _filter_valid_rows(validated[table])), reduce(
        DataFrame.unionByName, rejected_dfs
    )
