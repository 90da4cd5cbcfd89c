"""Sample mismatched records for each column without sorting all mismatches.

Samples are the mismatched pairs with the lowest key ranks. The join that counts mismatches also
records the minimum mismatch rank per key bucket and column. This limits the candidates to a small
subset of both tables, and only that subset is joined again to fetch the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from assayline.operators.pairing import crowded_keys
from assayline.operators.pairing.key_load import KeySplit
from assayline.operators.skew import top_n_per_group, union_by_name

# Use a prime so that evenly spaced keys are still distributed across all buckets.
_BUCKETS = 1021
_LOWEST_RANK, _HIGHEST_RANK = -(2**63), 2**63 - 1


class MismatchSampler:
    """Samples up to ``limit`` mismatched pairs per compared column."""

    def __init__(self, split: KeySplit, limit: int):
        self._split, self._limit = split, limit
        sides = split.ordinary
        key_schema = (
            sides.source.rows.select(sides.keys)
            .union(sides.target.rows.select(sides.keys))
            .schema
        )
        # Use an integer key directly as the rank, so Parquet statistics can skip most of the second scan.
        if len(key_schema) == 1 and isinstance(key_schema[0].dataType, IntegralType):
            self._rank = f"bigint({sides.keys[0]})"
        else:
            cast_exprs = [
                f"CAST({key.name} AS {key.dataType.simpleString()})"
                for key in key_schema
            ]
            self._rank = f"xxhash64({', '.join(cast_exprs)})"
        self.bucket = f"pmod({self._rank}, {_BUCKETS})"

    @property
    def per_bucket(self) -> list[str]:
        """SQL aggregates for each column's minimum mismatch rank within a ``bucket``."""
        mismatch_conditions = self._split.ordinary.differs
        return [
            f"min(if({condition}, {self._rank}, NULL)) AS lowest_{index}"
            for index, condition in enumerate(mismatch_conditions)
        ]

    @property
    def leads(self) -> str:
        """SQL aggregate for each column's candidate ranks: the ``limit`` lowest per-bucket minimums."""
        column_indices = range(len(self._split.ordinary.cells))
        rank_arrays = [
            f"slice(sort_array(collect_list(lowest_{index})), 1, {self._limit})"
            for index in column_indices
        ]
        return f"array({', '.join(rank_arrays)}) AS leads"

    def fetch(self, candidate_ranks: Sequence[Sequence[int]]) -> DataFrame:
        """Return the samples with the key columns, ``cell``, ``source_value`` and ``target_value``."""
        # Columns without candidate ranks have no mismatches and do not need to be read again.
        column_indices = [index for index, ranks in enumerate(candidate_ranks) if ranks]
        candidate_filter = self._may_be_sample(candidate_ranks)
        candidates = self._split.ordinary.with_cells(column_indices).narrowed(
            lambda df: df.filter(candidate_filter)
        )

        pairs_df = candidates.differing_pairs()
        key_order = [F.expr(self._rank), *candidates.keys]
        if candidates.blocks is not None:
            # A hot key may have a low rank. Only the first ``limit`` pairs per mismatch pattern can be samples.
            mismatch_pattern = F.concat(
                *[
                    F.expr(f"if({condition}, 'x', '-')")
                    for condition in candidates.differs
                ]
            )
            pairs_df = top_n_per_group(
                pairs_df.withColumn("__pattern", mismatch_pattern),
                ["__pattern"],
                key_order,
                self._limit,
            )
        mismatches_df = candidates.differing_cells(pairs_df).withColumn(
            "cell", F.lit(column_indices).cast("array<int>")[F.col("cell")]
        )
        if self._split.crowded and candidate_ranks:
            mismatches_df = union_by_name(
                mismatches_df,
                crowded_keys.differing_cells(self._split.crowded, self._limit),
            )
        return top_n_per_group(
            mismatches_df,
            ["cell"],
            [*key_order, "source_value", "target_value"],
            self._limit,
        )

    def _may_be_sample(self, candidate_ranks: Sequence[Sequence[int]]) -> str:
        """Build a SQL predicate that selects the rows that could be samples.

        A column's samples are in the buckets of its candidate ranks. If it has ``limit`` candidate
        ranks, the last one is an upper bound on the rank of its samples.
        """
        if not any(candidate_ranks):
            return "false"
        upper_bounds = [_LOWEST_RANK] * _BUCKETS
        for ranks in candidate_ranks:
            upper_bound = ranks[-1] if len(ranks) == self._limit else _HIGHEST_RANK
            for rank in ranks:
                upper_bounds[rank % _BUCKETS] = max(
                    upper_bounds[rank % _BUCKETS], upper_bound
                )
        # One string literal plans much faster than a thousand numeric ones and is constant-folded to the same array.
        bucket_upper_bound = f"CAST(split('{','.join(map(str, upper_bounds))}', ',') AS array<bigint>)[int({self.bucket})]"
        return f"{self._rank} <= {max(upper_bounds)}L AND {self._rank} <= {bucket_upper_bound}"
