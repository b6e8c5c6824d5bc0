"""A keyed permutation of an arbitrary finite integer domain, using a Feistel network and cycle walking.

Based on Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Callable

_ROUNDS = 10


class FeistelPermutation:
    """A keyed cyclic ordering of ``range(size)``. Each ``tweak`` gives an independent ordering."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._key = hmac.digest(key, f"{tweak}:{size}".encode(), "sha256")

    def neighbour(
        self, value: int, is_allowed: Callable[[int], bool], step: int
    ) -> int:
        """Return the next allowed value in the cycle, or the previous one if ``step`` is -1.

        The two directions are inverse permutations of the allowed values. Neither has a fixed point
        unless only one value is allowed.
        """
        position = self._encrypt(value)
        while True:
            position = (position + step) % self._side**2
            if (candidate := self._decrypt(position)) < self._size and is_allowed(
                candidate
            ):
                return candidate

    def _encrypt(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in range(_ROUNDS):
            left, right = right, (left + self._mask(round_index, right)) % self._side
        return left * self._side + right

    def _decrypt(self, position: int) -> int:
        left, right = divmod(position, self._side)
        for round_index in reversed(range(_ROUNDS)):
            left, right = (right - self._mask(round_index, left)) % self._side, left
        return left * self._side + right

    def _mask(self, round_index: int, half: int) -> int:
        digest = hashlib.shake_256(self._key + b"%d:%d" % (round_index, half)).digest(
            self._side.bit_length() // 8 + 16
        )
        return int.from_bytes(digest)
