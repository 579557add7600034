"""A keyed permutation of mixed-radix numbers, implemented as a Feistel network of Spark expressions.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    transform,
    xxhash64,
)

from tallyframe.llm.frames import let

N_PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by a secret `key` and a public `tweak`. Set `inverse` to decrypt."""

    key: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def __call__(self, symbols: Column, radices: Column) -> Column:
        """Encrypt or decrypt an array of two or more integers, each below its radix, preserving that format.

        The two halves are the even and odd positions. Each round adds offsets to one half, element-wise and modulo the
        radix, derived from a SHA-256 digest of the key and the other half. Decryption subtracts them in reverse order.
        """
        rounds = sequence(lit(1), lit(N_PASSES))

        def apply_round(state: Column, round_num: Column, moduli: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 0)
            message = concat_ws(
                "|",
                lit(self.tweak),
                round_num,
                moduli.cast("string"),
                fixed_half.cast("string"),
            )

            def shift_symbol(symbol: Column, i: Column, digest: Column) -> Column:
                shift = pmod(xxhash64(digest, i), moduli[i]) * ((i + round_num) % 2)
                return pmod(
                    symbol - shift if self.inverse else symbol + shift, moduli[i]
                ).cast("int")

            keyed_hash = sha2(
                concat(lit(self.key), sha2(concat(lit(self.key), message), 256)), 256
            )
            return let(
                keyed_hash,
                lambda digest: transform(
                    state, lambda symbol, i: shift_symbol(symbol, i, digest)
                ),
            )

        order = reverse(rounds) if self.inverse else rounds
        initial = symbols.cast("array<int>")
        return let(
            radices,
            lambda moduli: aggregate(
                order, initial, lambda state, n: apply_round(state, n, moduli)
            ),
        )
