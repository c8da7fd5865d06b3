"""Document tokenization and chunking into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cropstar.llm.batches import ranges, iter_text_slices

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 8 << 20
_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 128
# Byte-level BPE always starts a new token at whitespace after non-whitespace, and at punctuation after a letter.
_SPACES, _MARKS = b" \n", b".,"


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            byte in token["content"].encode()
            for token in added_tokens
            for byte in _SPACES + _MARKS
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _word_starts(text: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that are guaranteed token boundaries.

    Relies on the fact that two-byte characters from U+00C0 onwards are never whitespace.
    """
    offsets = np.flatnonzero(text[2:] <= max(_SPACES + _MARKS))
    prev2 = text[offsets]
    prev = text[1:][offsets]
    current = text[2:][offsets]
    follows_non_space = (prev > ord(" ")) & (prev < 0x7F) | (prev2 >= 0xC3) & (
        prev2 <= 0xDF
    )
    follows_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    is_space, is_punctuation = (
        np.any([current == byte for byte in kind], axis=0) for kind in (_SPACES, _MARKS)
    )
    return offsets[is_space & follows_non_space | is_punctuation & follows_letter] + 2


def _split_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into an Arrow binary array without copying it."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def _concat_parts(parts: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and bounds of ``parts``. This is the inverse of ``_split_buffer``."""
    _, offsets, data = parts.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, parts.offset + len(parts) + 1)[parts.offset :]
        // dtype.itemsize
    )
    return np.frombuffer(data, dtype, bounds[-1])[bounds[0] :], bounds - bounds[0]


class TextEncoder:
    """Tokenizer wrapper that produces identical ids, caching them per word if the model is a plain byte-level BPE."""

    def __init__(self, tokenizer_json: str):
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are concatenated into batches in which each still starts a new token."""
        text, bounds = _concat_parts(words, np.dtype(np.uint8))
        is_batch_start = ~np.isin(bounds, _word_starts(text), kind="table")
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = (
            self._ids(text[start:end].tobytes().decode())
            for start, end in pairwise(bounds[is_batch_start])
        )
        ids = np.concatenate([np.empty(0, _TOKEN_ID_DTYPE), *batches])
        return _split_buffer(
            ids, np.cumsum(self._token_bytes[ids]).searchsorted(bounds, side="right")
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the text boundaries."""
        if self._token_bytes is None:
            return _concat_parts(
                pa.array(
                    [self._ids(text).tobytes() for text in texts], pa.large_binary()
                ),
                _TOKEN_ID_DTYPE,
            )
        text, text_bounds = _concat_parts(
            pa.array(texts, pa.large_binary()), np.dtype(np.uint8)
        )
        word_bounds = np.sort(np.append(_word_starts(text), text_bounds), kind="stable")
        if self._known_words.nbytes > _CACHE_BYTES:
            self._forget()
        # Dictionary encoding orders words by first occurrence, so cached words keep their indices.
        n_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, _split_buffer(text, word_bounds)]
        ).dictionary_encode()
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.dictionary[n_cached:])]
        )
        self._known_words = words.dictionary
        ids, id_bounds = _concat_parts(
            self._known_ids.take(words.indices[n_cached:]), _TOKEN_ID_DTYPE
        )
        return ids, id_bounds[word_bounds.searchsorted(text_bounds)]


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each (doc_id, text) row, append ``eos_id`` and return (doc_id, piece, start, length, ids) rows.

    Only documents longer than ``max_length`` tokens are split; every piece is full length except possibly the first.
    ``start`` is the token offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_file`` uses the JSON format of the ``tokenizers`` library and is only needed on the driver.

    Texts are not truncated. A null or empty text yields just ``eos_id``. Every row is tokenized, including duplicates
    and rows with a null id. Empty input produces empty output, and other columns are ignored.
    """
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def build_pieces(doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        ids, bounds = encoder.encode(texts)
        ids = np.insert(ids, bounds[1:], eos_id)
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // max_length)
        doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
        piece_idx = ranges(0, piece_counts)
        ends = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
        )
        lengths = np.minimum(ends, max_length)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
        }
        ids_by_piece = _split_buffer(ids, np.append(0, np.cumsum(lengths))).cast(
            pa.binary()
        )
        return pa.record_batch(columns | {"length": lengths, "ids": ids_by_piece})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield build_pieces(batch["doc_id"][rows], texts)
            # Arrow's memory pool would otherwise retain the freed word hash tables, about 100 MB per worker.
            pa.default_memory_pool().release_unused()

    docs = docs.select(col("doc_id").cast("long"), "text")
    return docs.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
