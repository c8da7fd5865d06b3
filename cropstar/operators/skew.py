"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from cropstar.storage import materialize_measured

SALT = "_salt"
# With a few integer columns, this many rows produce a hash table of tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a salt column with one value per shuffle partition. Hashing keeps it deterministic across task retries."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT, pmod(xxhash64(*spread_by), lit(num_salts)))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a salt to distribute hot or null keys across all tasks.

    A lookup row is replicated only for the salts that occur with its key, so ordinary keys need no extra copies.
    ``how`` must be an inner join or any left join type. ``rows`` is read twice and should be materialized.
    """
    salted_df = with_salt(rows, spread_by)
    salted_lookup_df = salted_df.select(*on, SALT).distinct().join(lookup_df, list(on))
    return salted_df.join(salted_lookup_df.hint("merge"), [*on, SALT], how).drop(SALT)


def join_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to ``keys``, a table of a few fixed-width columns that is materialized and counted first.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling ``rows``. Larger tables use a shuffle join,
    which is salted if ``spread_by`` is given.
    """
    keys, (count,) = materialize_measured(keys, "keys", F.count("*"))
    if count <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), list(on), how)
    return (
        salted_join(rows, keys, on, spread_by, how)
        if spread_by
        else rows.join(keys, list(on), how)
    )
