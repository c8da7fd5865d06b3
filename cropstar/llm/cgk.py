"""Locality-sensitive hashing of word windows under edit distance, using the CGK embedding.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit derived from the step and the symbol decides whether to advance. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming distance.
Sampling a few positions of the embedding then gives a locality-sensitive hash.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from cropstar.llm.words import mix

_SAMPLES_PER_WALK = 8
_POSITIONS_PER_SAMPLE = 4
_WALKS_PER_TRIAL = 4
_TRIAL_WINDOWS = 400


@dataclass(frozen=True)
class WindowHasher:
    """Hashes windows of ``size`` symbols using independent random walks, with several position samples per walk."""

    size: int
    coins: np.ndarray
    sampled_steps: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(cls, size: int, walk_ids: range, seed: int) -> "WindowHasher":
        """Build a hasher for the given walks. Each walk is determined by ``size``, ``seed`` and its id."""
        # A walk averages two steps per symbol. Each sample takes one position from each quarter of the steps.
        num_steps = 2 * size
        shape = (_SAMPLES_PER_WALK, _POSITIONS_PER_SAMPLE)
        coins, sampled_steps, multipliers = [], [], []
        for rng in (
            np.random.default_rng([seed, size, walk_id]) for walk_id in walk_ids
        ):
            coins.append(rng.integers(1 << 64, size=num_steps, dtype=np.uint64) | 1)
            sampled_steps.append(
                (
                    (np.arange(shape[1]) + rng.random(shape)) * num_steps / shape[1]
                ).astype(int)
            )
            multipliers.append(rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1)
        return cls(
            size, np.array(coins), np.array(sampled_steps), np.array(multipliers)
        )

    @classmethod
    def for_recall(
        cls, size: int, edits: int, recall: float, seed: int
    ) -> "WindowHasher":
        """Build a hasher with enough walks to reach ``recall`` on simulated windows with ``edits`` random edits."""
        originals, texts = _generate_edited_windows(
            size, edits, np.random.default_rng([seed, size])
        )
        shifts = np.arange(2 * edits + 1)
        missed = np.arange(_TRIAL_WINDOWS)
        for num_walks in count(_WALKS_PER_TRIAL, _WALKS_PER_TRIAL):
            hasher = cls.draw(
                size, range(num_walks - _WALKS_PER_TRIAL, num_walks), seed
            )
            expected = hasher.signatures(originals.ravel(), missed * size)
            actual = hasher.signatures(
                texts.ravel(), (missed[:, None] * texts.shape[1] + shifts).ravel()
            )
            missed = missed[
                ~(actual.reshape(*expected.shape, -1) == expected[:, :, None]).any(
                    axis=(0, 2)
                )
            ]
            if len(missed) <= (1 - recall) * _TRIAL_WINDOWS:
                return cls.draw(size, range(num_walks), seed)

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return zero-padded embeddings of the windows at ``starts``, with shape (walks, steps, windows)."""
        num_walks, num_steps = self.coins.shape
        windows = np.zeros((len(starts), self.size + 1), np.uint64)
        windows[:, :-1] = symbols[starts[:, None] + np.arange(self.size)]
        positions = np.tile(np.arange(len(starts)) * (self.size + 1), (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, len(starts)), np.uint64)
        for step_output, coins in zip(embeddings, self.coins.T):
            windows.take(positions, out=step_output, mode="clip")
            positions += ((step_output * coins[:, None]) >> 63).view(np.int64)
        return embeddings.transpose(1, 0, 2)

    def signatures(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return hashes of the sampled embedding positions, with shape (walks * samples per walk, windows)."""
        embeddings = self.embed(symbols, starts)
        sampled = embeddings[
            np.arange(len(embeddings))[:, None, None], self.sampled_steps
        ]
        return (
            ((sampled + 1) * self.multipliers[..., None])
            .sum(axis=2)
            .reshape(-1, len(starts))
        )

    @property
    def windows_at_once(self) -> int:
        """Number of windows per chunk that keeps the embeddings at about 8 MB."""
        return max(1, (1 << 20) // self.coins.size)


def _generate_edited_windows(
    size: int, edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate windows of distinct symbols, and copies with ``edits`` random edits and ``edits`` prefix symbols."""
    symbol_ids = count(1)
    originals, texts = [], []
    for _ in range(_TRIAL_WINDOWS):
        originals.append([next(symbol_ids) for _ in range(size)])
        text = originals[-1].copy()
        for pos in sorted(rng.choice(size, edits, replace=False), reverse=True):
            text[pos : pos + 1] = (
                [],
                [next(symbol_ids)],
                [next(symbol_ids), text[pos]],
            )[rng.integers(3)]
        text = [next(symbol_ids) for _ in range(edits)] + text
        texts.append(
            text + [next(symbol_ids) for _ in range(size + 2 * edits - len(text))]
        )
    return mix(np.array(originals, np.uint64)), mix(np.array(texts, np.uint64))
