"""Control the physical layout of written data through range partitioning and sorting."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from assayline.functions.expressions import col_by_name
from assayline.operators.skew import row_salt, get_shuffle_partitions

log = logging.getLogger(__name__)

_SALT = "__salt"
# Enough salt buckets to split a hot value finely, but few enough to compress well in the shuffle.
_SALTS_PER_PARTITION = 4
_CHEAP_TO_HASH = (NumericType, DateType, TimestampType, TimestampNTZType)


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` so that each output file holds one ascending range of ``columns``.

    This enables data skipping based on Parquet statistics. A salt is appended to the partitioning
    columns, so a hot value is spread over adjacent files instead of overloading one task.
    """
    if not columns:
        return df
    sort_columns = [col_by_name(column) for column in columns]
    salt = row_salt(
        [
            col_by_name(field.name)
            for field in df.schema
            if isinstance(field.dataType, _CHEAP_TO_HASH)
        ]
    )
    salted_df = df.withColumn(
        _SALT, salt % (_SALTS_PER_PARTITION * get_shuffle_partitions(df))
    )
    return (
        salted_df.repartitionByRange(*sort_columns, _SALT)
        .drop(_SALT)
        .sortWithinPartitions(*sort_columns)
    )


def resolve_cluster_columns(
    requested: Sequence[str],
    available: Sequence[str],
    renames: Iterable[tuple[str, str]] = (),
) -> list[str]:
    """Resolve the ``requested`` columns to this layer's names, using ``renames`` to map from the other layer's.

    Bronze and silver share one list of clustering columns. Columns with no match in this layer are skipped.
    """
    available_lookup = {name.lower(): name for name in available}
    rename_lookup = {
        alias.lower(): available_lookup[name.lower()]
        for alias, name in reversed(list(renames))
        if name.lower() in available_lookup
    }
    column_lookup = {**rename_lookup, **available_lookup}
    skipped = [name for name in requested if name.lower() not in column_lookup]
    if skipped:
        log.warning(
            "not clustering by %s: no such column among %s",
            ", ".join(skipped),
            ", ".join(available),
        )
    return list(
        dict.fromkeys(
            column_lookup[name.lower()]
            for name in requested
            if name.lower() in column_lookup
        )
    )
