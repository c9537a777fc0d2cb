"""Keyed permutations over integer domains of any size (Black and Rogaway, "Ciphers with Arbitrary Finite Domains")."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

ROUNDS = 10
MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class Feistel:
    """A Feistel network with keyed BLAKE2b as its round function. Set `inverse` to apply the inverse permutation.

    Each `tweak` selects an independent permutation.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not MIN_KEY_BYTES <= len(self.key) <= hashlib.blake2b.MAX_KEY_SIZE:
            raise ValueError(
                f"a key has {MIN_KEY_BYTES} to {hashlib.blake2b.MAX_KEY_SIZE} bytes"
            )

    def permute(
        self,
        number: int,
        bound: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute `number` within the integers in `[0, bound)` that satisfy `is_valid`. The input must be one of them.

        The network permutes a slightly larger domain, so cycle walking reapplies it until the result is in range and valid.
        """
        left_modulus = math.isqrt(bound - 1) + 1
        moduli = (left_modulus, -(-bound // left_modulus))
        base_hash = hashlib.blake2b(f"{bound}:{tweak}:".encode(), key=self.key)
        rounds, sign = (range(ROUNDS)[::-1], -1) if self.inverse else (range(ROUNDS), 1)
        halves = list(divmod(number, moduli[1]))
        while True:
            for round_index in rounds:
                side = round_index % 2
                round_hash = base_hash.copy()
                round_hash.update(f"{round_index}:{halves[1 - side]}".encode())
                halves[side] = (
                    halves[side] + sign * int.from_bytes(round_hash.digest())
                ) % moduli[side]
            number = halves[0] * moduli[1] + halves[1]
            if number < bound and is_valid(number):
                return number

    def permute_fields[T](
        self, values: Sequence[T], domains: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute a record's fields jointly, keeping each value within its field's domain."""
        number = 0
        for value, domain in zip(values, domains, strict=True):
            number = number * len(domain) + domain.index(value)
        number = self.permute(number, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def permute_digits(
        self, digits: str, tweak: str, is_valid: Callable[[str], bool] = lambda _: True
    ) -> str:
        """Map a decimal digit string to one of the same length that satisfies `is_valid`."""
        width = len(digits)
        return f"{self.permute(int(digits), 10**width, tweak, lambda number: is_valid(f'{number:0{width}}')):0{width}}"
