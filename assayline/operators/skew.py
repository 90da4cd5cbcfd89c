"""Join and window helpers that keep tasks small when the data is skewed on a key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.expressions import col_by_name

BROADCAST_BYTES = 32 << 20

_SALT_RANGE = 1 << 20


def fits_broadcast(table: DataFrame, row_bytes: Column | int = 32) -> bool:
    """Return whether ``table`` is small enough to broadcast. Triggers a Spark job."""
    return (table.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def max_broadcast_rows(row_bytes: int) -> int:
    """Return how many rows of the given size fit within the broadcast threshold."""
    return BROADCAST_BYTES // row_bytes


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Broadcast ``table`` if its measured size allows; otherwise let it shuffle as in :func:`lookup_join`."""
    return (
        F.broadcast(table)
        if fits_broadcast(table, row_bytes)
        else table.coalesce(_SALT_RANGE)
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to an aggregated lookup ``table`` of any size.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small, and otherwise splits the skewed
    partitions of ``rows``. Splitting requires both sides to come directly from a shuffle, which is not
    the case for an aggregate on the join keys. Coalescing to more partitions than exist moves no data,
    but discards the aggregate's output partitioning and so forces a new shuffle.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(table.coalesce(_SALT_RANGE), join_keys, how)


def salted_block_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 1024
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, spreading a hot key's cross product across tasks.

    Each side of a key is salted into blocks of about ``block_rows`` rows, and each pair of blocks is joined separately.
    """
    tagged_keys = union_by_name(
        left.select(*keys, F.lit(1).alias("left")),
        right.select(*keys, F.lit(1).alias("right")),
    )
    block_aggs = [
        F.ceil(F.count(side) / block_rows).alias(f"__{side}_blocks")
        for side in ("left", "right")
    ]
    block_counts = (
        tagged_keys.groupBy(*keys)
        .agg(*block_aggs)
        .filter("__left_blocks * __right_blocks > 1")
    )
    join_keys = [*keys, "__left_block", "__right_block"]

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.coalesce(f"__{side}_blocks", F.lit(1)) for side in (this_side, other_side)
        )
        hashable_cols = [
            col_by_name(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salted = lookup_join(rows, block_counts, keys).select(
            *map(col_by_name, rows.columns),
            F.pmod(row_salt(hashable_cols), num_blocks).alias(f"__{this_side}_block"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"__{other_side}_block"
            ),
        )
        return repartition_for_fanout(salted, *join_keys)

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), join_keys)
        .drop(*join_keys[len(keys) :])
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Column,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous`` (``values`` lagged by one row per key, in time order) and an ``is_latest`` flag.

    A window partitioned by key alone would sort a hot key's entire history in one task. Instead, the
    lag is first computed per key and hour. A second window then groups only the first and last row
    of each hour to fill in the lag across hour boundaries.
    """
    order = [time_col, *tie_breakers]
    hour_bucket = F.unix_date(F.to_date(time_col)) * 24 + F.hour(time_col)
    hour_window = Window.partitionBy(*keys, hour_bucket).orderBy(*order)
    lagged = rows.withColumns(
        {
            "previous": F.lag(values).over(hour_window),
            "opens_hour": F.lag(time_col).over(hour_window).isNull(),
            "closes_hour": F.lead(time_col).over(hour_window).isNull(),
        }
    )
    non_boundary_bucket = F.when(
        ~F.col("opens_hour") & ~F.col("closes_hour"), hour_bucket
    )
    boundary_window = Window.partitionBy(*keys, non_boundary_bucket).orderBy(*order)
    return lagged.withColumns(
        {
            "previous": F.when(
                F.col("opens_hour"), F.lag(values).over(boundary_window)
            ).otherwise(F.col("previous")),
            "is_latest": F.col("closes_hour")
            & F.lead(time_col).over(boundary_window).isNull(),
        }
    ).drop("opens_hour", "closes_hour")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``position``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union can be partially aggregated before the shuffle, whereas a join shuffles every row of a hot key.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``rows`` across all shuffle partitions before a step with high fan-out.

    An explicit partition count stops AQE from coalescing partitions that are still small at this point.
    """
    return rows.repartition(get_shuffle_partitions(rows), *columns)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_salt(columns: Sequence[Column | str]) -> Column:
    """Return a salt for distributing the rows of a hot key across tasks.

    Hashes the given columns with the input partition ID, so exact duplicates in different partitions get
    different salts. Unlike a random salt, it is stable across task retries, so no rows are lost or duplicated.
    """
    return F.xxhash64(F.spark_partition_id(), *columns)
