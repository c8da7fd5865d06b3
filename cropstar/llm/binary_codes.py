"""Binary quantization of unit vectors and inner product estimation (based on RaBitQ; Gao and Long, 2024).

A code stores the sign bits of a randomly rotated vector. Its correction factor is the inner product of the vector
with the unit vector that the code represents; dividing by it makes the reconstruction unbiased. Each vector has
two codes from independent rotations, so the inner product of one vector's first reconstruction and another's
second is an unbiased estimate that requires neither original vector.
"""

import math

import numpy as np

# Shorter vectors are zero-padded to this many dimensions, which reduces the variance of the estimates.
_MIN_BITS = 256


class Quantizer:
    """Binary quantizer that applies two random rotations to vectors of a fixed dimension."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions = dimensions
        self._bits = max(_MIN_BITS, 8 * math.ceil(dimensions / 8))
        gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
            (2, self._bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode n unit vectors as binary codes of shape (n, 2 * bits) and correction factors of shape (n, 2)."""
        rotated = (unit_vectors @ self._rotations.transpose(0, 2, 1)).transpose(1, 0, 2)
        return (rotated > 0).reshape(len(unit_vectors), -1), np.abs(rotated).sum(
            axis=2
        ) / math.sqrt(self._bits)

    def estimates(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return the symmetric matrix of unbiased pairwise inner product estimates."""
        signs = (
            (codes.astype(np.float32) * 2 - 1)
            .reshape(len(codes), 2, -1)
            .transpose(1, 0, 2)
        )
        decoded_a, decoded_b = (
            signs @ self._rotations / (factors.T[:, :, None] * math.sqrt(self._bits))
        )
        inner_products = decoded_a @ decoded_b.T
        return (inner_products + inner_products.T) / 2

    def deviations(self, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Return the estimates' standard deviations at this cosine similarity. They are lower for closer pairs.

        The reconstruction error is orthogonal to its vector, isotropic in that subspace, and has a known norm.
        """
        variance = (1 / factors**2 - 1).mean(axis=1) / (self._bits - 1)
        signal_noise_term = (variance[:, None] + variance) * (1 - cosine**2)
        noise_noise_term = np.outer(variance, variance * (self._dimensions - 1))
        return np.sqrt((signal_noise_term + noise_noise_term) / 2)


class Bands:
    """LSH bands of randomly sampled code bits. Vectors are compared only if they match on all bits of some band."""

    def __init__(self, width: int, cosine: float, miss_rate: float, seed: int):
        """Sample enough ``width``-bit bands to keep the false negative rate at ``cosine`` within ``miss_rate``."""
        num_bits = 2 * _MIN_BITS
        p_flip = math.acos(cosine) / math.pi
        distances = range(num_bits + 1)
        pmf = np.array(
            [
                math.comb(num_bits, k) * p_flip**k * (1 - p_flip) ** (num_bits - k)
                for k in distances
            ]
        )
        p_band_miss = np.array(
            [
                1 - math.comb(num_bits - k, width) / math.comb(num_bits, width)
                for k in distances
            ]
        )
        num_bands = 1
        while pmf @ p_band_miss**num_bands > miss_rate:
            num_bands += 1
        rng = np.random.default_rng(seed)
        self._chosen = np.array(
            [rng.choice(num_bits, width, replace=False) for _ in range(num_bands)]
        )

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Pack each vector's bits in each band into an integer bucket key."""
        return codes[:, self._chosen] @ (1 << np.arange(self._chosen.shape[1]))
