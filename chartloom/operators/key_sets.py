"""Key sets for filtering rows, with a Bloom filter that drops non-matching rows before the shuffle.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight words and sets
one bit in each. Blocks are stored as rows, so building the filter is an aggregation and probing it is a broadcast join.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, LongType, StringType

from chartloom.functions.columns import ColumnOrName, col
from chartloom.operators.sizing import get_broadcast_threshold, fits_broadcast
from chartloom.sources.storage import stage

# Session config for the maximum Bloom filter size in bytes, which bounds its broadcast.
KEY_FILTER_BYTES = "spark.chartloom.keyFilterBytes"
_DEFAULT_FILTER_BYTES = 128 * 1024 * 1024

_WORDS_PER_BLOCK = 8

# The false positive rate is about 0.1% at 32 keys per block, and exceeds 50% beyond 160.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 32, 160

# Size of a key in a broadcast hash table, which is many times its size in Parquet.
_BROADCAST_BYTES_PER_KEY = 64

# Up to this many rows per key, a Bloom filter saves little relative to the keys the exact join shuffles anyway.
_UNFILTERED_ROWS_PER_KEY = 4


def _get_hash_input_types(df: DataFrame) -> list[DataType]:
    return [
        LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        for field in df.schema
    ]


class KeySet:
    """A set of distinct, non-null keys that is lazily staged, counted and hashed, each at most once."""

    def __init__(self, keys: DataFrame, stored: bool = False):
        self.keys = (
            keys.toDF(*[f"key{index}" for index in range(len(keys.columns))])
            .dropna()
            .distinct()
        )
        self._is_stored = False
        if stored:
            self.stored()

    def stored(self) -> Self:
        """Materialise the keys so that Spark knows their size and never recomputes them, and return this set."""
        if not self._is_stored:
            self.keys, self._is_stored = stage(self.keys), True
        return self

    def screen(self, df: DataFrame, key_cols: Sequence[ColumnOrName]) -> DataFrame:
        """Prefilter ``df`` without a shuffle, keeping every row whose key is in the set plus any false positives.

        The Bloom filter is skipped if the keys themselves can be broadcast.
        """
        return (
            df if fits_broadcast(self.stored().keys) else self.divide(df, key_cols)[0]
        )

    def join_side(self) -> DataFrame:
        """Return the keys to use in the exact join."""
        return self.keys

    def divide(
        self, df: DataFrame, key_cols: Sequence[ColumnOrName]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that pass the Bloom filter and rows whose key is definitely not in the set.

        All rows pass if there are too many keys for the largest filter, or if the key types do not guarantee equal hashes.
        """
        key_types = _get_hash_input_types(self.stored().keys)
        is_hash_compatible = key_types == _get_hash_input_types(
            df.select(*key_cols)
        ) and set(key_types) <= {LongType(), StringType(), DateType()}
        if not is_hash_compatible or not self._blocks:
            return df, df.limit(0)
        block, masks = self._place(key_cols)
        conditions = [
            block == F.col("_block"),
            *(
                F.col(f"_word{index}").bitwiseAND(mask) != 0
                for index, mask in enumerate(masks)
            ),
        ]
        candidate_df, unmatched_df = (
            df.join(F.broadcast(self._filter), conditions, how)
            for how in ("left_semi", "left_anti")
        )
        return candidate_df, unmatched_df

    @cached_property
    def _count(self) -> int:
        return self.stored().keys.count()

    @cached_property
    def _blocks(self) -> int:
        """The number of Bloom filter blocks, or 0 if even the largest allowed filter would be ineffective."""
        max_blocks = int(
            self.keys.sparkSession.conf.get(
                KEY_FILTER_BYTES, str(_DEFAULT_FILTER_BYTES)
            )
        ) // (8 * _WORDS_PER_BLOCK)
        key_count = self._count
        return (
            min(key_count // _KEYS_PER_BLOCK + 1, max_blocks)
            if key_count <= max_blocks * _MOST_KEYS_PER_BLOCK
            else 0
        )

    @cached_property
    def _filter(self) -> DataFrame:
        block, masks = self._place(self.keys.columns)
        words = [
            F.bit_or(mask).alias(f"_word{index}") for index, mask in enumerate(masks)
        ]
        return stage(self.keys.groupBy(block.alias("_block")).agg(*words))

    def _place(self, key_cols: Sequence[ColumnOrName]) -> tuple[Column, list[Column]]:
        """Return a key's block index and its bit mask for each word."""
        key_hash = F.xxhash64(
            *[
                col(key_col).cast(dtype)
                for key_col, dtype in zip(
                    key_cols, _get_hash_input_types(self.keys), strict=True
                )
            ]
        )
        bit_offsets = [
            F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(_WORDS_PER_BLOCK)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in bit_offsets
        ]
        return F.pmod(F.xxhash64(key_hash), self._blocks), masks


class SharedKeySet(KeySet):
    """A key set reused by many joins. It limits broadcasts, since each join would send its own through the driver.

    The keys are broadcast only if their hash table fits the session's broadcast threshold. The Bloom filter is
    broadcast only for tables with several times as many rows as there are keys.
    """

    def screen(self, df: DataFrame, key_cols: Sequence[ColumnOrName]) -> DataFrame:
        if (
            self._fits_broadcast()
            or df.count() <= _UNFILTERED_ROWS_PER_KEY * self._count
        ):
            return df
        return self.divide(df, key_cols)[0]

    def join_side(self) -> DataFrame:
        return self.keys if self._fits_broadcast() else self.keys.hint("merge")

    def _fits_broadcast(self) -> bool:
        return self._count * _BROADCAST_BYTES_PER_KEY <= get_broadcast_threshold(
            self.keys
        )
