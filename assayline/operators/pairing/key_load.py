"""Estimate row counts per join key to detect skew and choose a join strategy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from assayline.operators.pairing.sides import Side, Sides
from assayline.operators.skew import get_shuffle_partitions, union_by_name
from assayline.runtime import truncate_lineage

# Size hot-key blocks so that this many fit in an average shuffle partition, which balances the load.
_BLOCKS_PER_PARTITION = 16
# Prefiltering silver by bronze's keys is worthwhile once silver is this many times larger.
_FILTER_RATIO = 4
_ROLES = ("source", "target")


@dataclass(frozen=True)
class JoinThresholds:
    """Thresholds at which a plain join becomes too expensive. They affect the plan, never the result."""

    # A key with fewer rows than this on each side is never salted.
    hot_rows: int = 20_000
    # A key with more pairs per input row than this is high-fanout (``is_crowded``).
    pairs_per_row: int = 64
    # High-fanout keys are still joined directly if there are few and none has more pairs than this.
    pairs_per_key: int = 1_000_000
    # Maximum number of keys to broadcast.
    broadcast_keys: int = 1_000_000
    # Fraction of rows sampled to estimate the row count per key.
    probe_share: float = 1 / 64


@dataclass(frozen=True)
class KeySplit:
    """Exact row counts for both sides, the rows to join directly, and any rows with high-fanout keys."""

    source_count: int
    target_count: int
    ordinary: Sides
    crowded: Sides | None


def probe_keys(
    side: Side, keys: Sequence[str], thresholds: JoinThresholds
) -> DataFrame:
    """Sample join keys, nulling those of unsampled rows. Each row has a count of 1 in the ``side.role`` column."""
    flagged_df = side.rows.selectExpr(
        *keys, f"rand({_ROLES.index(side.role)}) < {thresholds.probe_share} AS probed"
    )
    return flagged_df.selectExpr(
        *[f"if(probed, {key}, NULL) AS {key}" for key in keys], f"1L AS {side.role}"
    )


def split_keys(
    sides: Sides, thresholds: JoinThresholds, target_sample: DataFrame | None = None
) -> KeySplit:
    """Split rows by join strategy, scanning the keys once to count rows and again to list any hot or high-fanout keys.

    Pass an earlier :func:`probe_keys` result for the same silver data as ``target_sample`` to avoid rescanning it.
    """
    key_counts = _estimate_key_counts(
        sides,
        thresholds,
        target_sample or probe_keys(sides.target, sides.keys, thresholds),
    )
    stats = key_counts.selectExpr(
        "coalesce(sum(source_count), 0) AS source_count",
        "coalesce(sum(target_count), 0) AS target_count",
        "coalesce(max(greatest(source_rows, target_rows)) FILTER (WHERE NOT is_crowded), 0) AS most_rows",
        "coalesce(max(pairs) FILTER (WHERE is_crowded), 0) AS most_pairs",
        "coalesce(sum(pairs) FILTER (WHERE is_crowded), 0) AS crowded_pairs",
    ).collect()[0]
    total_rows = stats.source_count + stats.target_count

    regular_sides, high_fanout_sides = sides, None
    max_total_pairs = thresholds.pairs_per_key + thresholds.pairs_per_row * total_rows
    if (
        stats.most_pairs > thresholds.pairs_per_key
        or stats.crowded_pairs > max_total_pairs
    ):
        regular_sides, high_fanout_sides = _split_by_keys(
            sides, key_counts.filter("is_crowded").select(sides.keys), thresholds
        )

    is_source_much_smaller = stats.source_count * _FILTER_RATIO <= stats.target_count
    if is_source_much_smaller and thresholds.broadcast_keys < stats.target_count:
        regular_sides = _prefilter_target(regular_sides, stats.source_count, thresholds)

    # Every hot key has more than one block of rows, so there are fewer than ``max_blocks`` hot keys.
    max_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(key_counts),
        thresholds.broadcast_keys,
    )
    rows_per_block = max(thresholds.hot_rows, total_rows / max(max_blocks, 1))
    if stats.most_rows > rows_per_block:
        block_counts = key_counts.filter(
            f"NOT is_crowded AND greatest(source_rows, target_rows) > {rows_per_block}"
        ).selectExpr(
            *sides.keys,
            *[
                f"ceil({role}_rows / {rows_per_block}) AS {role}_blocks"
                for role in _ROLES
            ],
        )
        regular_sides = replace(
            regular_sides, blocks=F.broadcast(truncate_lineage(block_counts))
        )
    return KeySplit(
        stats.source_count, stats.target_count, regular_sides, high_fanout_sides
    )


def _estimate_key_counts(
    sides: Sides, thresholds: JoinThresholds, target_sample: DataFrame
) -> DataFrame:
    """Estimate ``source_rows``, ``target_rows``, ``pairs`` and the ``is_crowded`` flag for each sampled key.

    Unsampled rows are aggregated under the null key, which has no estimates. This includes them
    in ``source_count`` and ``target_count`` without shuffling them.
    """
    counts = (
        union_by_name(probe_keys(sides.source, sides.keys, thresholds), target_sample)
        .groupBy(sides.keys)
        .agg(*[F.expr(f"coalesce(sum({role}), 0) AS {role}_count") for role in _ROLES])
    )
    estimates = [
        f"if({sides.has_key}, greatest({role}_count / double({thresholds.probe_share}), 1), NULL) AS {role}_rows"
        for role in _ROLES
    ]
    return counts.selectExpr("*", *estimates).selectExpr(
        "*",
        "source_rows * target_rows AS pairs",
        f"source_rows * target_rows > {thresholds.pairs_per_row} * (source_rows + target_rows) AS is_crowded",
    )


def _split_by_keys(
    sides: Sides, keys_df: DataFrame, thresholds: JoinThresholds
) -> tuple[Sides, Sides]:
    """Split both sides into rows whose key is not in ``keys_df`` and rows whose key is."""
    lookup_df = truncate_lineage(keys_df)
    if lookup_df.count() <= thresholds.broadcast_keys:
        lookup_df = F.broadcast(lookup_df)
    return (
        sides.narrowed(lambda df: df.join(lookup_df, sides.keys, "left_anti")),
        sides.narrowed(
            lambda df: df.join(lookup_df, sides.keys, "left_semi")
        ).per_context(),
    )


def _prefilter_target(
    sides: Sides, source_count: int, thresholds: JoinThresholds
) -> Sides:
    """Filter out unmatched silver rows at read time, so that no batch size requires shuffling all of silver.

    The batch's key range is pushed down to the scan. A small key set is broadcast directly. A large
    one is broadcast as a fixed-size bitmap of key hashes, which allows some false positives.
    """
    source_keys_df = sides.source.rows.select(sides.keys)
    target_df = sides.target.rows
    key_schema = source_keys_df.union(target_df.select(sides.keys)).schema
    first_key = F.col(key_schema[0].name).cast(key_schema[0].dataType)
    if isinstance(key_schema[0].dataType, (IntegralType, StringType)):
        target_df = target_df.filter(
            first_key.between(
                *map(
                    F.lit,
                    source_keys_df.agg(F.min(first_key), F.max(first_key)).first(),
                )
            )
        )
    if source_count <= thresholds.broadcast_keys:
        target_df = target_df.join(
            F.broadcast(source_keys_df.distinct()), sides.keys, "left_semi"
        )
    else:
        num_words = max(thresholds.broadcast_keys, 1)
        key_hash = F.xxhash64(
            *[F.col(key.name).cast(key.dataType) for key in key_schema]
        )
        word_index = F.pmod(F.shiftright(key_hash, 6), num_words)
        bit_index = F.pmod(key_hash, 64).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        bitmap = source_keys_df.groupBy(word_index.alias("__word")).agg(
            F.bit_or(bit_mask).alias("__bits")
        )
        is_bit_set = (word_index == F.col("__word")) & (
            F.getbit("__bits", bit_index) == 1
        )
        target_df = target_df.join(F.broadcast(bitmap), is_bit_set, "left_semi")
    return replace(sides, target=replace(sides.target, rows=target_df))
