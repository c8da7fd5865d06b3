"""Vectorised tokenisation and word hashing for batches of texts."""

import unicodedata
from collections.abc import Callable

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_ASCII_SPACE = " \t\n\v\f\r"


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padding past the end."""
    ngrams = hashes.copy()
    for offset in range(1, size):
        ngrams *= _BASE
        ngrams[:-offset] += hashes[offset:]
    return mix(ngrams)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class Words:
    """The words in a batch of texts, split on ASCII whitespace, ASCII-lowercased and stored in flat arrays.

    ``starts`` and ``ends`` are each word's character offsets in the concatenated texts, ``owners`` is the index
    of its source text, and ``counts`` is the word count of each text.
    """

    def __init__(self, texts: list[str]):
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._code_points))

        symbols = self.map_characters(self._symbol, np.uint64)
        in_word = symbols != 0
        word_continues = self._continued(in_word)
        self.starts = np.flatnonzero(in_word & ~np.append(False, word_continues))
        self.ends = np.flatnonzero(in_word & ~np.append(word_continues, False)) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        # Polynomial rolling hash: a word's hash is the difference of two prefix sums, shifted to offset zero.
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(_BASE, len(symbols)), out=self._sums[1:])
        self._shifts = _powers(pow(_BASE, -1, 1 << 64), len(symbols))[self.starts]

    @staticmethod
    def _symbol(character: str) -> int:
        """Return a case-normalised code for a word character, or zero for a delimiter."""
        return (
            0
            if character in _ASCII_SPACE
            else 1 + ord(character.lower() if character.isascii() else character)
        )

    def _continued(self, in_word: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters belongs to the same word."""
        return in_word[:-1] & in_word[1:]

    def map_characters(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Apply ``function`` to every character, including the newline appended to each text."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup_table[self._alphabet] = [
            function(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table.take(self._code_points)

    def hashes(self, stem: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem`` characters."""
        ends = self.ends if stem is None else np.minimum(self.ends, self.starts + stem)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._shifts)

    def spaced_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes with ``padding`` zeros around each text, and each word's index in that array."""
        positions = np.arange(len(self.owners)) + padding * (self.owners + 1)
        padded = np.zeros(
            len(self.owners) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[positions] = self.hashes()
        return padded, positions

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct ``size``-word shingle hashes. Fewer words form a single shingle."""
        padded, _ = self.spaced_hashes(size)
        ngrams = ngram_hashes(padded, size).view(np.int64)
        offsets = np.cumsum(self.counts + size) - self.counts
        shingle_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return [
            sorted_distinct(ngrams[start : start + count])
            for start, count in zip(offsets.tolist(), shingle_counts.tolist())
        ]


class PlainWords(Words):
    """Words tokenised as case-folded runs of letters, digits and combining marks. Each ideograph is its own word."""

    @staticmethod
    def _symbol(character: str) -> int:
        in_word = character.isalnum() or unicodedata.category(character).startswith("M")
        casefolded = character.casefold()
        return (
            ord(casefolded if len(casefolded) == 1 else character.lower()[0])
            if in_word
            else 0
        )

    def _continued(self, in_word: np.ndarray) -> np.ndarray:
        is_joinable = self.map_characters(
            lambda character: unicodedata.east_asian_width(character) != "W", np.bool_
        )
        return super()._continued(in_word & is_joinable)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on 64-bit hashes."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
