"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose key hashes share a prefix. Starting from a single bucket, any bucket
over the byte limit is split on its next bit until all fit. A directory indexed by hash prefix
then maps each key to its shard. As the corpus grows, shards are only ever split.

A prefix is encoded as an integer with a leading sentinel 1 bit, so a right shift gives its parent.
The directory is paged: the first page is deep enough for evenly sized rows, and deeper pages exist
only for slots still over the limit, so a few very large rows cannot double the whole directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.operators.skew import broadcast_if_small, union_by_name
from assayline.runtime import truncate_lineage

SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_PAGE_BITS = 8


@dataclass(frozen=True)
class ShardDirectory:
    """Shard lookup table. ``slots`` maps each non-empty hash prefix, at one of the ``page_depths``, to its shard."""

    slots: DataFrame
    page_depths: tuple[int, ...]

    def shards(self) -> DataFrame:
        """Return one row per ``shard`` ("p" plus its prefix bits) with ``depth``, ``shard_bytes`` and ``oversized``."""
        return self.slots.drop("slot").distinct()

    def assign(self, df: DataFrame, key: str) -> DataFrame:
        """Add or replace the ``shard`` column. ``df`` must be the data the directory was built from."""
        prefixes = F.array(
            *(_prefix(_key_hash(key), depth) for depth in self.page_depths)
        )
        probes = df.select(
            F.struct("*").alias("row"), F.explode(prefixes).alias("slot")
        )
        matched = probes.join(
            broadcast_if_small(self.slots.select("slot", "shard"), 64), "slot"
        )
        return matched.select(
            *(F.col("row")[name].alias(name) for name in df.drop("shard").columns),
            "shard",
        )


def build_directory(
    df: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES
) -> ShardDirectory:
    """Build a shard directory by splitting buckets until each one's total ``size`` is at most ``limit``.

    Only per-prefix aggregates are shuffled. A null size counts as 0. Rows with the same key, including
    null, share a shard: a key that exceeds the limit on its own gets a dedicated shard flagged as
    ``oversized``. Empty buckets produce no shards, so an empty table has none.
    """
    if limit < 1:
        raise ValueError("the byte limit must be positive")
    row_sizes = df.select(
        _key_hash(key).alias("hash"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("bytes"),
    )
    pending = truncate_lineage(row_sizes)
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    depths = range(min((total_bytes // limit).bit_length() + 2, _HASH_BITS + 1))
    pages = {}
    while True:
        page = pages[depths[-1]] = truncate_lineage(
            _directory_page(pending, depths, limit)
        )
        overflow_slots = page.filter(F.col("bucket").isNull()).select("slot")
        if overflow_slots.isEmpty():
            break
        in_slot = _prefix(F.col("hash"), depths[-1]) == F.col("slot")
        pending = truncate_lineage(
            pending.join(broadcast_if_small(overflow_slots), in_slot, "left_semi")
        )
        depths = range(depths.stop, min(depths.stop + _PAGE_BITS, _HASH_BITS + 1))

    prefix_bits = F.substring(F.bin("bucket"), 2, _HASH_BITS)
    slots = union_by_name(*pages.values()).dropna(subset="bucket")
    entries = slots.select(
        "slot",
        F.concat(F.lit("p"), prefix_bits).alias("shard"),
        F.length(prefix_bits).alias("depth"),
        "shard_bytes",
        (F.col("shard_bytes") > limit).alias("oversized"),
    )
    return ShardDirectory(entries, tuple(pages))


def write_shards(
    df: DataFrame, key: str, directory: ShardDirectory, path: str
) -> DataFrame:
    """Write one Parquet file per shard, sorted by key, under a new ``path``, and return the written rows.

    The directory is written last, as ``_directory``, so it also serves as a completion marker.
    """
    assigned = directory.assign(df, key)
    partitioned = assigned.repartition("shard").sortWithinPartitions("shard", key)
    partitioned.write.partitionBy("shard").parquet(path, compression="zstd")
    directory.slots.write.parquet(f"{path}/_directory")
    return df.sparkSession.read.schema(assigned.schema).parquet(path)


def _directory_page(row_sizes: DataFrame, depths: range, limit: int) -> DataFrame:
    """Map each prefix at the last depth to its shallowest enclosing ``bucket`` that needs no split, or null."""
    slots = row_sizes.groupBy(_prefix(F.col("hash"), depths[-1]).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    ancestors = F.array(*(F.shiftright("slot", depths[-1] - depth) for depth in depths))
    slot_ancestors = slots.withColumn("bucket", F.explode(ancestors))
    eligible_buckets = (
        slot_ancestors.groupBy("bucket")
        .agg(
            F.sum("bytes").alias("shard_bytes"),
            (F.min("lowest") == F.max("highest")).alias("indivisible"),
        )
        .filter((F.col("shard_bytes") <= limit) | F.col("indivisible"))
    )
    shallowest = F.min(F.when(F.col("shard_bytes").isNotNull(), F.col("bucket")))
    return (
        slot_ancestors.join(eligible_buckets, "bucket", "left")
        .groupBy("slot")
        .agg(shallowest.alias("bucket"), F.max("shard_bytes").alias("shard_bytes"))
    )


def _key_hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def _prefix(key_hash: Column, depth: int) -> Column:
    return F.shiftright(key_hash, _HASH_BITS - depth)
