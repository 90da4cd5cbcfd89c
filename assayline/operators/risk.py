"""Model the risk that a bronze record has a mismatch in silver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import total
from assayline.operators.comparison import Comparison
from assayline.operators.pairing import crowded_keys
from assayline.operators.skew import lookup_join, union_by_name
from assayline.runtime import truncate_lineage

# Smoothing pseudocount: the prior has the same weight as this many observed pairs.
PRIOR_PAIRS = 2.0
# Broadcast models with at most this many segments to avoid a shuffle when scoring.
MAX_BROADCAST_SEGMENTS = 100_000


@dataclass(frozen=True)
class RiskModel:
    """Mismatch rates per segment, where a segment is one combination of the categorical ``features``.

    Each feature value adds an offset to the log-odds of the base rate. Together the offsets give a
    segment's prior, which is the score for an unseen segment and has less weight as more pairs are
    observed. Parameters are stored as DataFrames, so features can have any cardinality.
    """

    features: Sequence[str]
    base_rate: float
    segments: DataFrame
    segment_count: int

    @classmethod
    def fit(cls, comparison: Comparison, features: Sequence[str]) -> RiskModel:
        """Fit the model to a comparison that includes the ``features``, counting pairs without materializing them."""
        return cls.from_counts(comparison.pair_counts(features), features)

    @classmethod
    def from_counts(cls, counts: DataFrame, features: Sequence[str]) -> RiskModel:
        """Fit the model from each segment's ``pairs`` and ``differing_pairs`` counts."""
        segments_df = truncate_lineage(counts)
        base_rate_expr = _smooth_rate(
            total("differing_pairs"), total("pairs"), F.lit(0.5)
        )
        base_rate, segment_count = segments_df.agg(
            base_rate_expr, F.count("*")
        ).collect()[0]
        return cls(features, base_rate, segments_df, segment_count)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a mismatch in silver. ``df`` must contain the bronze feature columns."""
        scored_df, base_rate = df, F.lit(self.base_rate)
        log_odds = _logit(base_rate)
        for index, feature in enumerate(self.features):
            rate = _smooth_rate(F.sum("differing_pairs"), F.sum("pairs"), base_rate)
            offsets_df = self.segments.groupBy(feature).agg(
                (_logit(rate) - _logit(base_rate)).alias(f"__shift{index}")
            )
            scored_df = self._joined(scored_df, offsets_df, [feature])
            log_odds += F.coalesce(f"__shift{index}", F.lit(0.0))

        observed_counts = self.segments.select(
            *self.features, F.struct("pairs", "differing_pairs").alias("__seen")
        )
        prior = 1 / (1 + F.exp(-log_odds))
        risk = F.coalesce(
            _smooth_rate(F.col("__seen.differing_pairs"), F.col("__seen.pairs"), prior),
            prior,
        )
        return self._joined(scored_df, observed_counts, self.features).select(
            *df.columns, risk.alias("risk")
        )

    def _joined(
        self, df: DataFrame, parameters_df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        # Wrap the features in a struct to make the join null-safe.
        join_key = F.struct(*features)
        lookup_df = parameters_df.withColumn("__values", join_key).drop(*features)
        if self.segment_count <= MAX_BROADCAST_SEGMENTS:
            lookup_df = F.broadcast(lookup_df)
        return lookup_join(
            df.withColumn("__values", join_key), lookup_df, "__values"
        ).drop("__values")


def score_recent_pairs(
    comparison: Comparison,
    features: Sequence[str],
    history_flag_col: str,
    key_name: str,
) -> DataFrame:
    """Fit a model on historical pairs and return the key, ``differs`` and ``risk`` for recent pairs.

    The comparison must include the ``features`` and ``history_flag_col``, which marks historical bronze
    rows. A single join, materialized with only the required columns, is reused for fitting and scoring.
    """
    regular_sides = comparison.split.ordinary
    high_fanout_sides = comparison.split.crowded
    selected_columns = [
        comparison.key.alias(key_name),
        comparison.differs.alias("differs"),
        *features,
    ]
    pairs_df = truncate_lineage(
        regular_sides.joined().select(*selected_columns, history_flag_col)
    )
    counts = pairs_df.filter(history_flag_col).withColumns(
        {"pairs": F.lit(1), "differing_pairs": F.col("differs").cast("int")}
    )
    recent_df = pairs_df.filter(~F.col(history_flag_col)).drop(history_flag_col)
    if high_fanout_sides:
        period_dfs = (
            high_fanout_sides.source.rows.filter(
                F.col(history_flag_col) == is_historical
            )
            for is_historical in (True, False)
        )
        historical_sides, recent_sides = (
            replace(
                high_fanout_sides, source=replace(high_fanout_sides.source, rows=df)
            )
            for df in period_dfs
        )
        counts = union_by_name(
            counts, crowded_keys.count_pairs_and_mismatches(historical_sides, features)
        )
        recent_df = union_by_name(
            recent_df,
            crowded_keys.repeated(
                crowded_keys.build_weighted_pairs(recent_sides).select(
                    *selected_columns, "copies"
                )
            ),
        )
    segments_df = counts.groupBy(*features).agg(
        *(F.sum(name).alias(name) for name in ("pairs", "differing_pairs"))
    )
    return RiskModel.from_counts(segments_df, features).score(recent_df).drop(*features)


def _smooth_rate(mismatch_count: Column, pair_count: Column, prior: Column) -> Column:
    return (mismatch_count + PRIOR_PAIRS * prior) / (pair_count + PRIOR_PAIRS)


def _logit(rate: Column) -> Column:
    return F.log(rate) - F.log1p(-rate)
