"""Low-cost estimates to run before or between full reconciliations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from assayline.functions.comparable import to_orderable
from assayline.functions.expressions import any_of, col_by_name, quote_identifier
from assayline.operators.key_reports import count_rows_per_side
from assayline.operators.pairing.sides import Side, Sides
from assayline.operators.skew import union_by_name
from assayline.spec import KeyPair

# Log2 of the sketch sizes, giving standard errors of 0.4% and 0.8% respectively.
KEY_SKETCH_SIZE = 16
COLUMN_SKETCH_SIZE = 14


def sampled_match_rates(
    sides: Sides, sample_fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the fractions of bronze keys that are ``found`` and ``clean`` in silver from a deterministic sample.

    Both sides are sampled by key hash before any shuffle. A key is clean if it is found and has no
    mismatched row pairs. This is checked without a join, using the min and max of each column with a
    tolerance and of a hash of the remaining columns.
    """
    key_hash = F.xxhash64(
        F.lit(seed), *[F.col(key).cast("string") for key in sides.keys]
    )
    sample = sides.narrowed(
        lambda df: df.filter(sides.has_key).filter(
            key_hash / 2.0**64 + 0.5 < sample_fraction
        )
    )
    tolerances = {
        index: cell.tolerance
        for index, cell in enumerate(sides.cells)
        if cell.tolerance is not None
    }

    def select_comparison_columns(side: Side) -> DataFrame:
        # Hashing skips nulls, so include a null flag with each normalized value.
        exact_columns = [
            F.struct(
                F.col(column).isNull().alias("is_null"), F.col(column).alias("form")
            ).alias(f"cell{index}")
            for index, column in enumerate(side.forms)
            if index not in tolerances
        ]
        tolerance_columns = [side.forms[index] for index in tolerances]
        return side.rows.select(
            *sides.keys,
            F.struct(F.lit(0), *exact_columns).alias("exact"),
            *tolerance_columns,
        )

    tolerance_violations = [
        _max_gap(sides.source.forms[index], sides.target.forms[index]) > tolerance
        for index, tolerance in tolerances.items()
    ]
    row_hash = F.xxhash64("exact")
    has_mismatch = any_of(
        [F.min(row_hash) != F.max(row_hash), *tolerance_violations]
    ).alias("differs")
    key_counts_df = count_rows_per_side(
        select_comparison_columns(sample.source),
        select_comparison_columns(sample.target),
        sides.keys,
        has_mismatch,
    ).filter("source_rows > 0")
    rates_df = key_counts_df.agg(
        F.count("*").alias("sampled_keys"),
        F.expr("avg(int(target_rows > 0)) AS found"),
        F.expr("avg(int(target_rows > 0 AND NOT differs)) AS clean"),
    )
    return rates_df.unpivot(
        "sampled_keys", ["found", "clean"], "metric", "estimate"
    ).select("metric", "sampled_keys", "estimate")


def key_overlap(bronze: DataFrame, silver: DataFrame, key: KeyPair) -> DataFrame:
    """Return exact row counts and approximate distinct key counts for each side, their union and intersection.

    Uses Theta sketches, so no keys are shuffled.
    """
    combined_df = union_by_name(
        bronze.select(
            sketch_hash(col_by_name(key.source)).alias("source"),
            F.lit(1).alias("source_row"),
        ),
        silver.select(
            sketch_hash(col_by_name(key.target)).alias("target"),
            F.lit(1).alias("target_row"),
        ),
    )
    sketches_df = combined_df.agg(
        F.count("source_row").alias("source_count"),
        F.count("target_row").alias("target_count"),
        F.theta_sketch_agg("source", KEY_SKETCH_SIZE).alias("source"),
        F.theta_sketch_agg("target", KEY_SKETCH_SIZE).alias("target"),
    )
    source_keys = F.theta_sketch_estimate("source")
    target_keys = F.theta_sketch_estimate("target")
    shared_keys = F.theta_sketch_estimate(F.theta_intersection("source", "target"))
    return sketches_df.select(
        "source_count",
        "target_count",
        source_keys.alias("source_keys"),
        target_keys.alias("target_keys"),
        F.theta_sketch_estimate(
            F.theta_union("source", "target", KEY_SKETCH_SIZE)
        ).alias("all_keys"),
        F.least(shared_keys, source_keys, target_keys).alias("shared_keys"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count, exact max string length and approximate distinct count in one pass."""

    def profile_column(field: StructField) -> Column:
        value = col_by_name(field.name)
        max_length = (
            F.max(F.length(value))
            if isinstance(field.dataType, StringType)
            else F.lit(None)
        )
        value_hash = F.when(
            value.isNotNull(),
            F.xxhash64(
                F.expr(to_orderable(quote_identifier(field.name), field.dataType))
            ),
        )
        distinct_estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg(value_hash, COLUMN_SKETCH_SIZE)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            max_length.cast("int").alias("max_length"),
            F.least(distinct_estimate, F.count(value)).alias("distinct_estimate"),
        )

    return df.agg(F.array(*map(profile_column, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def sketch_hash(value: Column) -> Column:
    """Hash a value for use in a sketch, preserving nulls.

    Without this, sketches would skip empty strings and treat 1 and '1' as distinct.
    """
    return F.when(value.isNotNull(), F.xxhash64(value.cast("string")))


def _max_gap(source: str, target: str) -> Column:
    return F.greatest(
        F.abs(F.max(source) - F.min(target)), F.abs(F.max(target) - F.min(source))
    )
