"""A Bloom filter in built-in functions, for turning rows away before they are shuffled to a join."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

from starhouse.llm.tables import stage

# A block is four 64-bit words, and a key sets two bits in each.
_WORDS_PER_BLOCK = 4


class BlockedBloomFilter:
    """A Bloom filter of a ``key`` column in which all bits of a key lie in one 256-bit block, one row per block.

    It has ``bits_per_key`` for each key but at most ``max_blocks``, which bounds the broadcast. Beyond that it lets
    more false positives through, and still never misses a key.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_blocks: int = 1 << 20
    ):
        self._size = min(
            keys.count() * bits_per_key // (64 * _WORDS_PER_BLOCK) + 1, max_blocks
        )
        words = [bit_or(mask).alias(name) for name, mask in self._masks().items()]
        self._blocks = stage(keys.groupBy(self._block().alias("block")).agg(*words))

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``key`` may be in the filter."""
        present = reduce(
            and_,
            (
                col(name).bitwiseAND(mask) == mask
                for name, mask in self._masks().items()
            ),
        )
        return rows.join(
            broadcast(self._blocks),
            (self._block() == col("block")) & present,
            "left_semi",
        )

    def _block(self) -> Column:
        return pmod(F.hash("key"), lit(self._size))

    @staticmethod
    def _masks() -> dict[str, Column]:
        bits = [
            f"shiftleft(1L, CAST(shiftright(xxhash64(key), {6 * n}) & 63 AS int))"
            for n in range(2 * _WORDS_PER_BLOCK)
        ]
        return {
            f"word_{word}": expr(f"{bits[word]} | {bits[word + _WORDS_PER_BLOCK]}")
            for word in range(_WORDS_PER_BLOCK)
        }
