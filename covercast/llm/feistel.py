"""A keyed permutation over an integer range of any size."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10
# Extra digest bytes beyond the size of a Feistel half, to make modulo bias negligible.
_EXTRA_DIGEST_BYTES = 16


class FeistelCipher:
    """A Feistel network with arbitrarily sized halves and keyed SHAKE-256 as the round function.

    Each ``tweak`` selects an independent permutation. Set ``inverse`` to apply the inverse permutation.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._direction = -1 if inverse else 1

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(domain_size)``.

        The network operates on the smallest near-square grid that covers the domain, and uses cycle walking until the
        result is in range.
        """
        num_rows = math.isqrt(domain_size - 1) + 1
        moduli = (num_rows, -(-domain_size // num_rows))
        context = (
            self._key + hashlib.sha256(f"{domain_size:x} {tweak}".encode()).digest()
        )
        digest_size = num_rows.bit_length() // 8 + _EXTRA_DIGEST_BYTES
        while True:
            halves = list(divmod(value, moduli[1]))
            for round_idx in range(ROUNDS)[:: self._direction]:
                side = round_idx % 2
                shift = int.from_bytes(
                    hashlib.shake_256(
                        b"%b%x %x" % (context, round_idx, halves[1 - side])
                    ).digest(digest_size)
                )
                halves[side] = (halves[side] + self._direction * shift) % moduli[side]
            value = halves[0] * moduli[1] + halves[1]
            if value < domain_size:
                return value

    def permute_items(
        self, items: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute the items jointly as one mixed-radix number. Each item stays within its own alphabet."""
        value = 0
        for item, alphabet in zip(items, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(item)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]
