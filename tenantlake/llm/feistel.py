"""A keyed permutation of mixed-radix numbers, as a Spark expression."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from tenantlake.llm.frames import let

FEISTEL_ROUNDS = 10


def feistel_permute(
    symbols: Column, radices: Column, tweak: Column, secret: str, inverse: bool = False
) -> Column:
    """Bijectively map an array of ``symbols``, each less than its radix, to another such array.

    This is an alternating Feistel network whose halves are the even and the odd positions. Each
    round adds a keyed hash of one half to the other, element-wise and modulo the radix, so it is
    invertible and the result stays within the domain. Each ``tweak`` selects a different
    permutation. The structure follows the standard format-preserving encryption ciphers, with
    SHA-256 as the round function, but this is not a standard cipher.
    """
    key = lit(hashlib.sha256(secret.encode()).hexdigest())
    rounds = sequence(lit(0), lit(FEISTEL_ROUNDS - 1))

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 1).cast(
            "array<string>"
        )

        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            digest = sha2(concat_ws(":", seed, i), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(symbol - shift if inverse else symbol + shift, radices[i])
            return when((i + round_num) % 2 == 0, shifted.cast("int")).otherwise(symbol)

        return let(
            sha2(concat_ws(":", key, tweak, size(state), round_num, fixed_half), 256),
            lambda seed: transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    return aggregate(
        reverse(rounds) if inverse else rounds, symbols.cast("array<int>"), apply_round
    )
