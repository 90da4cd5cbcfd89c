"""Bronze-to-silver reconciliation: counts of joined row pairs, mismatched pairs and mismatches per column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from assayline.functions.expressions import as_bigint, share
from assayline.operators.pairing import crowded_keys
from assayline.operators.pairing.key_load import (
    KeySplit,
    JoinThresholds,
    probe_keys,
    split_keys,
)
from assayline.operators.pairing.samples import MismatchSampler
from assayline.operators.pairing.sides import prepare_sides
from assayline.operators.skew import union_by_name
from assayline.runtime import truncate_lineage
from assayline.spec import ColumnRule, KeyPair

SAMPLES_PER_COLUMN = 25


class Comparison:
    """Row-level comparison of a bronze and a silver DataFrame.

    A pair is any bronze row and silver row with equal, non-null join keys, so duplicate keys
    fan out. One join serves any number of compared columns. On first use the key columns
    are scanned for hot keys that would skew the join; see :mod:`assayline.operators.pairing`.

    ``carry`` names bronze columns to pass through, for grouping results or including in the output pairs.
    """

    def __init__(
        self,
        bronze: DataFrame,
        silver: DataFrame,
        keys: Sequence[KeyPair],
        columns: Sequence[ColumnRule],
        carry: Sequence[str] = (),
        limits: JoinThresholds | None = None,
        silver_probe: DataFrame | None = None,
    ):
        self.sides = prepare_sides(bronze, silver, keys, columns, carry)
        self._limits = limits or JoinThresholds()
        self._silver_probe = silver_probe
        self._per_cell = [
            f"mismatches_{index}" for index in range(len(self.sides.cells))
        ]
        self._tallies = ["pairs", "differing_pairs", *self._per_cell]

    @property
    def key(self) -> Column:
        """The first join key column, from the bronze side."""
        return F.col(self.sides.keys[0])

    @property
    def flags(self) -> list[Column]:
        """A boolean mismatch flag for each compared column."""
        return [F.expr(is_mismatch) for is_mismatch in self.sides.differs]

    @property
    def differs(self) -> Column:
        """Whether any compared column differs in a pair."""
        return F.expr(self.sides.any_differs)

    @property
    def column_names(self) -> Column:
        """An array literal of the compared silver column names."""
        return F.lit([rule.target for rule in self.sides.cells]).cast("array<string>")

    @cached_property
    def split(self) -> KeySplit:
        return split_keys(self.sides, self._limits, self._silver_probe)

    def probe_silver(self) -> DataFrame:
        """Eagerly scan silver's keys, so comparisons against the same table can reuse the result as ``silver_probe``."""
        key_counts = probe_keys(self.sides.target, self.sides.keys, self._limits)
        return truncate_lineage(
            key_counts.groupBy(self.sides.keys).agg(F.sum("target").alias("target"))
        )

    def summary(self) -> DataFrame:
        """Return one row with both tables' row counts, the comparison counts and the match rates.

        The comparison counts are ``pairs``, ``differing_pairs`` and ``mismatches``, an array with a count per column.
        """
        return self._with_row_counts(self._tally(by=()))

    def pair_counts(self, by: Sequence[str]) -> DataFrame:
        """Return ``pairs`` and ``differing_pairs`` for each group of bronze rows with at least one pair."""
        return self._tally(by).select(*by, "pairs", "differing_pairs")

    def breakdown(self, by: Sequence[str]) -> DataFrame:
        """Return ``source_count``, ``unmatched_rows``, comparison counts and match rates per group of bronze rows."""
        regular_sides = self.split.ordinary
        hot_sides = self.split.crowded
        # Matched rows are those with a non-null key, minus those with no match in the left join.
        source_aggs = [
            "count(*) AS source_count",
            f"count_if({regular_sides.has_key}) AS matched_rows",
        ]
        unmatched_adjustment = "-count_if(paired IS NULL) AS matched_rows"
        partial_counts = [
            _aggregate(regular_sides.source.rows, by, source_aggs),
            _aggregate(
                regular_sides.left_joined(),
                by,
                [unmatched_adjustment, *self._tally_sums("paired")],
            ),
        ]
        if hot_sides:
            partial_counts += [
                _aggregate(hot_sides.source.rows, by, ["count(*) AS source_count"]),
                crowded_keys.count_matched_rows(hot_sides, by),
                crowded_keys.count_pairs_and_mismatches(hot_sides, by),
            ]
        totals = _sum_counts(
            partial_counts, by, ["source_count", "matched_rows", *self._tallies]
        )
        unmatched_count = F.expr("source_count - matched_rows AS unmatched_rows")
        return self._with_rates(totals, [*by, "source_count", unmatched_count])

    def mismatches_by_column(self) -> DataFrame:
        """Explode the summary into one row per ``column_name``, with that column's ``mismatches``."""
        summary = self.summary()
        other_cols = [name for name in summary.columns if name != "mismatches"]
        return summary.select(
            F.inline(
                F.arrays_zip(self.column_names.alias("column_name"), "mismatches")
            ),
            *other_cols,
        )

    def report(self, limit: int = SAMPLES_PER_COLUMN) -> tuple[Row, DataFrame]:
        """Return the collected summary and up to ``limit`` sample mismatches per column, with key and both values."""
        sampler = MismatchSampler(self.split, limit)
        bucket_aggs = [*self._tally_sums("1"), *sampler.per_bucket]
        buckets = _aggregate(
            self.split.ordinary.joined(), [F.expr(sampler.bucket)], bucket_aggs
        )
        totals = _sum_counts(
            [buckets, *self._crowded_tally(by=())], (), self._tallies, sampler.leads
        )
        summary = self._with_row_counts(totals, "leads").collect()[0]
        return summary, sampler.fetch(summary.leads).select(
            F.concat_ws(
                "|", *[F.col(key).cast("string") for key in self.sides.keys]
            ).alias("key_value"),
            self.column_names[F.col("cell")].alias("column_name"),
            "source_value",
            "target_value",
        )

    def pairs(
        self,
        columns: Sequence[Column | str],
        where: Column | None = None,
        shows_values: bool = False,
    ) -> DataFrame:
        """Select ``columns`` from every pair, optionally filtered by ``where``.

        Set ``shows_values`` if the columns include the compared values. It narrows the shuffle without changing results.
        """

        def filter_and_select(pairs: DataFrame, *extra_cols: str) -> DataFrame:
            return (pairs if where is None else pairs.filter(where)).select(
                *columns, *extra_cols
            )

        regular_pairs = filter_and_select(self.split.ordinary.joined(shows_values))
        if not self.split.crowded:
            return regular_pairs
        return regular_pairs.union(
            crowded_keys.repeated(
                filter_and_select(
                    crowded_keys.build_weighted_pairs(self.split.crowded), "copies"
                )
            )
        )

    def diff_relation(self, key_name: str) -> DataFrame:
        """Return each pair's key and, per column, a 0/1 ``diff_*`` flag and both values in ``srcv_*`` and ``tgtv_*``."""
        sides = self.sides
        columns = [self.key.alias(key_name)]
        for rule, is_mismatch, source, target in zip(
            sides.cells, sides.differs, sides.source.values, sides.target.values
        ):
            columns += [
                F.expr(f"int({is_mismatch})").alias(f"diff_{rule.target}"),
                F.expr(f"string({source})").alias(f"srcv_{rule.target}"),
                F.expr(f"string({target})").alias(f"tgtv_{rule.target}"),
            ]
        return self.pairs(columns, shows_values=True)

    def _tally_sums(self, weight: str) -> list[str]:
        conditions = ["true", self.sides.any_differs, *self.sides.differs]
        return [
            f"sum(if({condition}, {weight}, 0)) AS {name}"
            for name, condition in zip(self._tallies, conditions)
        ]

    def _tally(self, by: Sequence[str]) -> DataFrame:
        regular_counts = _aggregate(
            self.split.ordinary.joined(), by, self._tally_sums("1")
        )
        return _sum_counts(
            [regular_counts, *self._crowded_tally(by)], by, self._tallies
        )

    def _crowded_tally(self, by: Sequence[str]) -> list[DataFrame]:
        return (
            [crowded_keys.count_pairs_and_mismatches(self.split.crowded, by)]
            if self.split.crowded
            else []
        )

    def _with_row_counts(self, totals: DataFrame, *extra_cols: str) -> DataFrame:
        count_exprs = [
            f"{self.split.source_count}L AS source_count",
            f"{self.split.target_count}L AS target_count",
        ]
        return self._with_rates(
            totals.selectExpr("*", *count_exprs),
            [*extra_cols, "source_count", "target_count"],
        )

    def _with_rates(
        self, totals: DataFrame, leading_cols: Sequence[Column | str]
    ) -> DataFrame:
        pair_count = F.col("pairs")
        mismatches_sql = f"array({', '.join(self._per_cell)})"
        row_rate = attr_rate = F.lit(1.0)
        if self._per_cell:
            cell_count = pair_count.cast("double") * len(self._per_cell)
            row_rate = share(pair_count - F.col("differing_pairs"), pair_count)
            attr_rate = share(
                cell_count
                - F.expr(f"aggregate({mismatches_sql}, 0D, (sum, cell) -> sum + cell)"),
                cell_count,
            )
        return totals.select(
            *leading_cols,
            as_bigint("pairs").alias("pairs"),
            as_bigint("differing_pairs").alias("differing_pairs"),
            F.transform(F.expr(mismatches_sql), lambda count: as_bigint(count)).alias(
                "mismatches"
            ),
            share(pair_count, F.col("source_count")).alias("key_match_rate"),
            row_rate.alias("row_match_rate"),
            attr_rate.alias("attr_match_rate"),
        )


def _aggregate(
    df: DataFrame, by: Sequence[Column | str], aggregates: Sequence[str]
) -> DataFrame:
    return df.groupBy(*by).agg(*map(F.expr, aggregates))


def _sum_counts(
    partial_counts: Sequence[DataFrame],
    by: Sequence[str],
    count_cols: Sequence[str],
    *extra_aggs: str,
) -> DataFrame:
    """Sum the partial counts per group, coalescing null to 0, and compute any ``extra_aggs``."""
    return _aggregate(
        union_by_name(*partial_counts),
        by,
        [*[f"coalesce(sum({name}), 0) AS {name}" for name in count_cols], *extra_aggs],
    )
