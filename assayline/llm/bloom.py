"""Fixed-size Bloom filters that drop non-matching rows before a shuffle join.

There are no false negatives. False positives increase as the filter fills, but the subsequent join is still exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The low bits of a 64-bit hash select a slot, and the six bits at each offset select a bit within that slot.
_SLOTS = 1 << 20
_OFFSETS = (32, 38, 44, 50)


@dataclass(frozen=True)
class BloomFilter:
    """An 8 MB Bloom filter of 64-bit hashes, for membership tests in Python workers."""

    slots: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame, hash_col: Column) -> BloomFilter:
        populated = _build_slots(df, hash_col).toArrow()
        slots = np.zeros(_SLOTS, np.int64)
        slots[populated["__slot"].to_numpy()] = populated["__bits"].to_numpy()
        return cls(slots)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> offset & 63) for offset in _OFFSETS]
        )
        return (self.slots[hashes % _SLOTS] & masks) == masks


def bloom_prefilter(df: DataFrame, members_df: DataFrame, join_key: str) -> DataFrame:
    """Keep the rows whose ``join_key`` is in ``members_df``, plus some false positives, without shuffling ``df``."""
    # Cast to a common type, since equal keys of different types hash differently.
    common_type = (
        df.select(join_key).union(members_df.select(join_key)).schema[0].dataType
    )
    hash_col = F.xxhash64(F.col(join_key).cast(common_type))
    may_match = (_slot_index(hash_col) == F.col("__slot")) & (
        F.col("__bits").bitwiseAND(_bit_mask(hash_col)) == _bit_mask(hash_col)
    )
    return df.join(
        F.broadcast(_build_slots(members_df, hash_col)), may_match, "left_semi"
    )


def _build_slots(df: DataFrame, hash_col: Column) -> DataFrame:
    return df.groupBy(_slot_index(hash_col).alias("__slot")).agg(
        F.bit_or(_bit_mask(hash_col)).alias("__bits")
    )


def _slot_index(hash_col: Column) -> Column:
    return F.pmod(hash_col, F.lit(_SLOTS)).cast("int")


def _bit_mask(hash_col: Column) -> Column:
    positions = (
        F.shiftright(hash_col, offset).bitwiseAND(63).cast("int") for offset in _OFFSETS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
