"""Benchmark contamination detection that tolerates word substitutions, insertions and deletions.

Benchmark items are indexed by hashes of their random-walk embeddings (see ``cgk``). The index is broadcast, so
documents are scanned once and never shuffled. Every document window that collides with an item is verified by
exact edit distance. Windows that share too few word trigrams with the benchmark to match any item are skipped
before embedding; by the q-gram lemma, this filter causes no false negatives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cropstar.llm.batches import (
    broadcast,
    materialize_in_small_batches,
    iter_text_slices,
)
from cropstar.llm.cgk import WindowHasher
from cropstar.llm.edit_distance import find_closest_substring
from cropstar.llm.lookup import HashLookup
from cropstar.llm.words import PlainWords, ngram_hashes, sorted_distinct

# Each item uses the largest window size that does not exceed its word count.
_WINDOW_SIZES = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 35, 45, 55, 65])
# Zero padding between texts, wide enough that a window plus its edits never spans two texts.
_GAP = 2 * int(_WINDOW_SIZES[-1])
_SLICE_BYTES = 1 << 20
_PASSAGE_COLUMNS = ("doc_id", "item_id", "edits", "start", "end")


def _split_into_chunks(hasher: WindowHasher, starts: np.ndarray) -> list[np.ndarray]:
    return [
        starts[i : i + hasher.windows_at_once]
        for i in range(0, len(starts), hasher.windows_at_once)
    ]


@dataclass(frozen=True)
class _WindowSignatures:
    """Signatures of all item windows of one size, with each window's item and its offset within that item."""

    hasher: WindowHasher
    edits: int
    signatures: HashLookup
    items: np.ndarray
    offsets: np.ndarray

    def _intact_grams(self, ngram_size: int) -> int:
        return self.hasher.size - ngram_size + 1 - ngram_size * self.edits

    @property
    def gram(self) -> int:
        """Largest n-gram size, up to 3, for which at least two n-grams remain intact after the edits."""
        return next(
            (
                ngram_size
                for ngram_size in (3, 2)
                if self._intact_grams(ngram_size) >= 2
            ),
            1,
        )

    def collisions(
        self, symbols: np.ndarray, cumulative_hits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield colliding items and their implied start positions, encoded as ``item * len(symbols) + start``."""
        span = self.hasher.size + self.edits
        is_candidate = cumulative_hits[span:] - cumulative_hits[
            :-span
        ] >= self._intact_grams(self.gram)
        for starts in _split_into_chunks(self.hasher, np.flatnonzero(is_candidate)):
            query_idx, entry_idx = self.signatures.matches(
                self.hasher.signatures(symbols, starts).ravel()
            )
            window_idx = entry_idx % len(self.items)
            item_starts = np.maximum(
                starts[query_idx % len(starts)] - self.offsets[window_idx], 0
            )
            yield sorted_distinct(self.items[window_idx] * len(symbols) + item_starts)


class _ItemIndex:
    """A search index over one bounded-size shard of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        edit_rate: float,
        min_words: int,
        get_hasher: Callable[..., WindowHasher],
    ):
        words = PlainWords(
            [
                text
                for _, texts in iter_text_slices(items["text"].combine_chunks())
                for text in texts
            ]
        )
        self._ids = items["item_id"].to_pylist()
        self._symbols, positions = words.spaced_hashes(1)
        self._firsts = np.cumsum(words.counts + 1) - words.counts
        self._lengths = words.counts
        self._max_edits = np.floor(words.counts * edit_rate + 1e-9).astype(int)
        eligible = np.flatnonzero(words.counts >= max(min_words, 1))
        sizes = _WINDOW_SIZES[
            _WINDOW_SIZES.searchsorted(words.counts[eligible], side="right") - 1
        ]
        self._windows = [
            self._cover(eligible[sizes == size], int(size), get_hasher)
            for size in np.unique(sizes)
        ]
        self._grams = {
            ngram_size: HashLookup(
                sorted_distinct(ngram_hashes(self._symbols, ngram_size)[positions])
            )
            for ngram_size in {windows.gram for windows in self._windows}
        }

    def _cover(
        self, items: np.ndarray, size: int, get_hasher: Callable[..., WindowHasher]
    ) -> _WindowSignatures:
        """Index each item as consecutive non-overlapping windows, plus a final window aligned with its end."""
        # By the pigeonhole principle, some non-overlapping window has at most the average number of edits.
        edits = int((self._max_edits[items] // (self._lengths[items] // size)).max())
        last_offsets = zip(items, self._lengths[items] - size)
        items, offsets = np.array(
            [
                (item, i)
                for item, last in last_offsets
                for i in (*range(0, last, size), last)
            ]
        ).T
        hasher = get_hasher(size, edits)
        chunks = _split_into_chunks(hasher, self._firsts[items] + offsets)
        signatures = np.hstack(
            [hasher.signatures(self._symbols, starts) for starts in chunks]
        )
        return _WindowSignatures(
            hasher, edits, HashLookup(signatures.ravel()), items, offsets
        )

    def _candidates(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return (item, start, end) spans around hash collisions, merging overlapping spans of the same item."""
        cumulative_hits = {}
        for ngram_size, lookup in self._grams.items():
            ngram_hits = np.zeros(len(symbols) + 1, np.int32)
            ngram_hits[lookup.matches(ngram_hashes(symbols, ngram_size))[0] + 1] = 1
            cumulative_hits[ngram_size] = np.cumsum(ngram_hits, dtype=np.int32)
        matches = [
            chunk
            for sigs in self._windows
            for chunk in sigs.collisions(symbols, cumulative_hits[sigs.gram])
        ]
        items, item_starts = np.divmod(
            sorted_distinct(np.concatenate([np.empty(0, int), *matches])), len(symbols)
        )
        margin = 2 * self._max_edits[items]
        starts = item_starts - margin
        ends = item_starts + self._lengths[items] + margin
        boundaries = np.flatnonzero(
            (items[1:] != items[:-1]) | (starts[1:] > ends[:-1])
        )
        first_idx = np.append(0, boundaries + 1)
        last_idx = np.append(boundaries, -1)
        return (
            zip(items[first_idx], starts[first_idx], ends[last_idx])
            if len(items)
            else iter(())
        )

    def search(self, texts: list[str]) -> list[tuple]:
        """Return (text index, item id, edits, start, end) for the best match of each item in each text."""
        words = PlainWords(texts)
        symbols, positions = words.spaced_hashes(_GAP)
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item, start, end in self._candidates(symbols):
            pattern = self._symbols[self._firsts[item] :][
                : self._lengths[item]
            ].tolist()
            word_idx = np.arange(*positions.searchsorted([start, end]))
            for span in np.split(
                word_idx, np.flatnonzero(np.diff(words.owners[word_idx])) + 1
            ):
                if match := find_closest_substring(
                    pattern, symbols[positions[span]].tolist(), self._max_edits[item]
                ):
                    edits = match[0]
                    first_word = span[match[1]]
                    last_word = span[match[2] - 1]
                    text_idx = words.owners[first_word]
                    text_start = words.text_starts[text_idx]
                    passage = (
                        edits,
                        words.starts[first_word] - text_start,
                        words.ends[last_word] - text_start,
                    )
                    best_matches[text_idx, item] = min(
                        passage, best_matches.get((text_idx, item), passage)
                    )
        return [
            (text_idx, self._ids[item], *passage)
            for (text_idx, item), passage in best_matches.items()
        ]


def _search(docs: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = broadcast(docs.sparkSession, index)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                if passages := broadcast_index.value.search(texts):
                    text_idx, *match_cols = (
                        pa.array(column, pa.int64()) for column in zip(*passages)
                    )
                    yield pa.record_batch(
                        [batch["doc_id"][rows].take(text_idx), *match_cols],
                        list(_PASSAGE_COLUMNS),
                    )

    return docs.mapInArrow(
        search_batches, ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    min_words: int = 4,
    index_bytes: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, item_id, edits, start, end) for each item (item_id, text) found in a document (doc_id, text).

    Texts are compared word by word, ignoring case and punctuation (see ``PlainWords``). A passage matches if its
    word-level edit distance is at most ``edit_rate`` times the item's word count. ``start`` and ``end`` are the
    code point offsets of the closest passage, taking the earliest on ties. Exact matches are always found, matches
    at the maximum edit distance are found with a probability of about ``recall``, and there are no false positives.
    The benchmark is indexed and broadcast in shards of about ``index_bytes`` of text, and the documents are scanned
    once per shard.

    Texts are not truncated, and null or empty texts never match. Items with fewer than ``min_words`` words are
    skipped because they could match by chance. Duplicate rows count once, null ids are reported as null, the result
    is empty if either input is empty, and extra columns are ignored.
    """
    if not (0 <= edit_rate <= 0.3 and 0 < recall < 1):
        raise ValueError(
            "The edit rate must be from 0 to 0.3, and the recall between 0 and 1."
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / index_bytes
        ),
    )
    get_hasher = cache(partial(WindowHasher.for_recall, recall=recall, seed=seed))

    def search_shard(shard_id: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        index = _ItemIndex(shard_items, edit_rate, min_words, get_hasher)
        return materialize_in_small_batches(_search(docs, index), "passages")

    return reduce(
        DataFrame.unionByName, map(search_shard, range(num_shards))
    ).distinct()


def flag_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return (doc_id, contaminated, n_items, passages) for every document.

    Rows that share an id, including a null id, get the same result.
    """
    passages_by_doc = passages.groupBy(col("doc_id").alias("found_id")).agg(
        sort_array(collect_list(struct(*_PASSAGE_COLUMNS[1:]))).alias("passages")
    )
    hits = coalesce("passages", array())
    joined = docs.select("doc_id").join(
        passages_by_doc, col("doc_id").eqNullSafe(col("found_id")), "left"
    )
    return joined.select(
        "doc_id",
        (F.size(hits) > 0).alias("contaminated"),
        F.size(hits).alias("n_items"),
        hits.alias("passages"),
    )
