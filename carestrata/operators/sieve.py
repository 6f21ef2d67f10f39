"""Bloom filtering to avoid shuffling rows whose keys are not needed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.joins import BROADCAST_BYTES
from carestrata.sources.scratch import stored

_BYTES_PER_WORD = 32
_MIN_WORDS = 1024


class KeyBloomFilter:
    """A Bloom filter over the keys of roughly `count` rows, stored as a broadcast table of 64-bit words.

    Its size is capped at `max_bytes`. Exceeding its capacity only increases the false positive rate.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        count: int,
        max_bytes: int = BROADCAST_BYTES,
    ):
        num_words = min(max(count // 2, _MIN_WORDS), max_bytes // _BYTES_PER_WORD) or 1
        bits_per_key = min(4, math.ceil(math.log(2) * 64 * num_words / max(count, 1)))
        hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(bits_per_key)
        )
        self._word = F.expr(f"pmod(shiftright({hash_sql}, 24), {num_words})")
        self._mask = F.expr(" | ".join(bit_exprs))
        self._words = stored(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._mask).alias("_bits")
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Rows with the same key stay together."""
        probed_df = df.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(self._mask) == self._mask
        return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
            ~might_match
        ).drop("_word", "_bits")
