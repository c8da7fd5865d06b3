"""Bin packing of document chunks into as few training sequences as possible, with a lower bound on the optimum.

Chunks are hashed into partitions of bounded size. Each partition runs best-fit decreasing and compares its sequence
count with a lower bound. If it meets the bound, it is optimal and marks only its least-filled sequence for repacking;
otherwise it marks all sequences that are not full. Marked sequences are repartitioned and repacked, and the new
packing is accepted unless it is worse. Packing uses only lengths; the other columns are joined back once at the end.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cropstar.llm.batches import materialize_in_small_batches
from cropstar.llm.bins import best_fit_decreasing, lower_bound
from cropstar.llm.groups import with_group_totals
from cropstar.storage import materialize

_PLACEMENT_SCHEMA = (
    "key long, lot long, length long, sequence_id long, offset long, offered boolean"
)
# A sequence id combines the partition id (high bits, unique across rounds) with the local bin index (low bits).
_SEQUENCE_BITS = 24


@dataclass(frozen=True)
class PackingResult:
    """Chunks with their assigned ``sequence_id`` and ``offset``. No packing has fewer than ``lower_bound`` sequences."""

    pieces: DataFrame
    sequences: int
    lower_bound: int


def _repack(chunks: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition and set ``offered`` on the sequences to repack in the next round."""
    chunks = chunks.sort_by("lot")
    lengths, sequence_ids, offsets = (
        chunks[name].to_numpy() for name in ("length", "sequence_id", "offset")
    )
    bins, new_offsets = best_fit_decreasing(lengths, capacity)
    if bins.max() < np.count_nonzero(offsets == 0):
        sequence_ids = bins + (chunks["partition"][0].as_py() << _SEQUENCE_BITS)
        offsets = new_offsets

    _, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    loads = np.bincount(sequence_indices, lengths)
    needs_repack = loads < capacity
    if len(loads) == lower_bound(*np.unique(lengths, return_counts=True), capacity):
        needs_repack &= np.arange(len(loads)) == loads.argmin()
    placement = {
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": offsets,
        "offered": needs_repack[sequence_indices],
    }
    return pa.table({"key": chunks["key"], "lot": chunks["lot"], **placement})


def _init_singleton_sequences(keyed_chunks: DataFrame) -> DataFrame:
    """Assign each chunk its own sequence. The ``lot`` hash determines its partition and differs for duplicate rows."""
    hashed = keyed_chunks.select(
        "key",
        col("length").cast("long"),
        xxhash64("doc_id", "piece", "length").alias("name"),
    )
    hashed = with_group_totals(hashed, ["name"], ["key"], first=(F.min, "key"))
    shuffle_key = xxhash64("name", when(col("key") > col("first"), col("key")))
    return hashed.select(
        "key",
        shuffle_key.alias("lot"),
        "length",
        shuffle_key.alias("sequence_id"),
        lit(0).alias("offset"),
    )


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    partition_sequences: int = 2048,
    max_exchanges: int = 4,
) -> PackingResult:
    """Pack (doc_id, piece, length, ...) rows contiguously into sequences of at most ``capacity`` tokens.

    Each partition fills about ``partition_sequences`` sequences. Repacking stops when the global lower bound is met,
    when a round saves no sequences, or after ``max_exchanges`` repacking rounds. Every chunk is placed regardless.

    Ties are broken by a hash of id and piece, so the order of distinct rows does not matter. Duplicate rows and rows
    with a null id are all placed. Empty input yields no sequences. Raises ``ValueError`` if a length is null or outside
    1 to ``capacity``. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    rows = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    materialized_rows = materialize_in_small_batches(
        rows.withColumn("key", monotonically_increasing_id()), "pieces"
    )
    keyed_chunks = materialized_rows.select(
        "key", "row.doc_id", "row.piece", "row.length"
    )
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    lengths, counts = (
        np.array(
            sorted(keyed_chunks.groupBy(length_or_zero).count().collect()), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    if 0 in lengths:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    bound = lower_bound(lengths, counts, capacity)

    finalized = []
    pending = _init_singleton_sequences(keyed_chunks)
    partition_offset = 0
    num_sequences = int(counts.sum())
    pending_sequences = int(counts.sum())
    pending_tokens = int(lengths @ counts)
    for iteration in count():
        num_partitions = max(
            1, math.ceil(pending_tokens / (capacity * partition_sequences))
        )
        partition_id = partition_offset + pmod(
            xxhash64("sequence_id", lit(iteration)), lit(num_partitions)
        )
        groups = pending.withColumn("partition", partition_id).groupBy("partition")
        packed = materialize(
            groups.applyInArrow(
                lambda rows: _repack(rows, capacity), _PLACEMENT_SCHEMA
            ),
            "placed",
        )
        finalized.append(packed.filter("NOT offered"))
        pending = packed.filter("offered")
        partition_offset = partition_offset + num_partitions

        agg_exprs = (
            "count_if(offset = 0)",
            "count_if(offered AND offset = 0)",
            "ifnull(sum(length * int(offered)), 0)",
        )
        packed_sequences, remaining_sequences, pending_tokens = packed.selectExpr(
            *agg_exprs
        ).first()
        saved_sequences = pending_sequences - packed_sequences
        pending_sequences = remaining_sequences
        num_sequences -= saved_sequences
        if num_sequences == bound or saved_sequences == 0 or iteration == max_exchanges:
            break
    placements = reduce(DataFrame.union, finalized, pending)
    return PackingResult(
        materialized_rows.join(placements, "key").select(
            "row.*", "sequence_id", "offset"
        ),
        num_sequences,
        bound,
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, lengths): each sequence's concatenated tokens and chunk lengths for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts.length").alias("lengths")
    )
