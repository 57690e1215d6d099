"""Format-preserving encryption of integer ranges (Black and Rogaway, "Ciphers with Arbitrary Finite Domains")."""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Callable, Sequence

DIGITS = (string.digits,)
LETTERS_AND_DIGITS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

_ROUNDS = 10


class FeistelCipher:
    """Ten-round Feistel network over a square domain, with cycle walking to keep the result in range."""

    def __init__(self, key: bytes) -> None:
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.sha256(key).digest()

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map `value` to an integer in `[0, size)` that satisfies `is_valid`. `value` must satisfy it too.

        Each `tweak` selects an independent permutation. A value maps to itself only if no other value is valid.
        """
        position = self._walk(value, size, tweak, forward=True)
        while True:
            # Take the successor in the keyed order. This forms a single cycle, so there are no fixed points.
            position = (position + 1) % size
            if is_valid(candidate := self._walk(position, size, tweak, forward=False)):
                return candidate

    def permute_text(
        self,
        text: str,
        alphabets: Sequence[str],
        tweak: str,
        is_valid: Callable[[str], bool] = lambda _: True,
    ) -> str:
        """Permute the characters found in `alphabets` as one mixed-radix number, keeping each in its alphabet."""
        slots = [
            (pos, alphabet)
            for pos, char in enumerate(text)
            for alphabet in alphabets
            if char in alphabet
        ]
        value, size = 0, 1
        for pos, alphabet in slots:
            value = value * len(alphabet) + alphabet.index(text[pos])
            size = size * len(alphabet)

        def to_text(number: int) -> str:
            chars = list(text)
            for pos, alphabet in reversed(slots):
                number, digit = divmod(number, len(alphabet))
                chars[pos] = alphabet[digit]
            return "".join(chars)

        return to_text(
            self.permute(value, size, tweak, lambda number: is_valid(to_text(number)))
        )

    def _walk(self, value: int, size: int, tweak: str, forward: bool) -> int:
        modulus = math.isqrt(size - 1) + 1
        prefix = self._key + f"{tweak}/{size:x}/".encode()
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(prefix + b"%d/%x" % (round_index, half)).digest(
                    digest_size
                ),
                "big",
            )

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                if forward:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
                else:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < size:
                return value
