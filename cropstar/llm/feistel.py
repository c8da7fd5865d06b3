"""Keyed permutations of any finite range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

_ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """Shifts each value ``step`` positions along a key-derived cycle over its whole range, leaving no fixed points.

    Use the same key with the negated step to invert the permutation.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def _network(self, value: int, size: int, tweak: str, forward: bool) -> int:
        """Encrypt or decrypt over the smallest square domain covering the range, cycle walking until back in range."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = blake2b(
            f"{tweak}/{size}/".encode(), key=blake2b(self.key).digest()
        )

        def round_function(round_number: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(f"{round_number}/{half}".encode())
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(_ROUNDS):
                if forward:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
                else:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < size:
                return value

    def of_index(self, value: int, size: int, tweak: str) -> int:
        """Permute an integer in ``range(size)``. Each ``tweak`` selects an independent permutation."""
        position = self._network(value, size, tweak, forward=True)
        return self._network((position + self.step) % size, size, tweak, forward=False)

    def of_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several values jointly, keeping each within its domain, such as a range or an alphabet."""
        index = 0
        for value, domain in zip(values, domains, strict=True):
            index = index * len(domain) + domain.index(value)
        index = self.of_index(index, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            index, position = divmod(index, len(domain))
            permuted.append(domain[position])
        return permuted[::-1]
