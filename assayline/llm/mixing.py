"""Mix data sources into a curriculum whose weights change over the course of training.

A source's schedule lists its weights at evenly spaced points from the start to the end of training,
with linear interpolation in between. The integral of the schedule is the source's overall weight and
determines its token target. The cumulative integral is its cumulative token demand. Documents are
read in a shuffled order, repeated each epoch, and each is positioned where that demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.errors import AssaylineError
from assayline.operators.skew import broadcast_if_small, get_shuffle_partitions
from assayline.runtime import truncate_lineage

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class MixBudget:
    """Token budget of ``share`` times the corpus size, with each document used at most ``max_epochs`` times."""

    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]], source: str = "source"
) -> DataFrame:
    """Return (source, weights), assigning ``schedules`` round-robin to sources in code point order, nulls last."""
    sources_df = (
        documents.select(F.col(source).alias("source"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    indexed_df = truncate_lineage(
        sources_df.withColumn("serial", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("part", F.shiftright("serial", _ROW_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    schedule_index = (F.col("earlier") + F.col("serial") % (1 << _ROW_BITS)) % len(
        schedules
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return indexed_df.join(broadcast_if_small(offsets_df), "part").select(
        "source", schedule_array[schedule_index].alias("weights")
    )


def assign_training_positions(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    budget: MixBudget = MixBudget(),
) -> DataFrame:
    """Return each input row as the struct ``row``, with ``size``, ``source_size``, ``target`` and ``positions``.

    ``positions`` holds one training position from 0 to 1 for each time the document is sampled.
    Documents are never split, so a source can miss its target by up to half a document. Targets are capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight.

    Null is treated as a regular source, and a source without a schedule gets target 0. A null or
    negative size counts as 0, and documents of size 0 are never sampled. Duplicate rows and null keys count
    as separate documents. The result depends on the keys and the seed, not on the partitioning.
    """
    sort_hash = F.xxhash64(F.col(key), F.lit(budget.seed))
    segmented_df = documents.select(
        F.struct("*").alias("row"),
        _source_key(source),
        F.greatest(size, F.lit(0)).cast("bigint").alias("size"),
        sort_hash.alias("draw"),
        F.shiftright(
            sort_hash, 62 - get_shuffle_partitions(documents).bit_length()
        ).alias("stretch"),
    )
    sizes_df = truncate_lineage(segmented_df.drop("row"))
    # Attach per-source values to the segments, so documents are never joined on the skew-prone source key alone.
    segments_df = truncate_lineage(
        _segment_offsets(sizes_df).join(
            _compute_token_targets(sizes_df, _integrate_schedules(schedules), budget),
            "source",
        )
    )
    offsets_df = _with_queue_offsets(
        segmented_df, _with_last_epoch_fill(segments_df, sizes_df)
    )

    full_epoch_offsets = F.transform(
        F.array_repeat("offset", F.col("epochs")),
        lambda offset, epoch: epoch * F.col("source_size") + offset,
    )
    last_epoch_offset = F.when(_fits_in_remainder(), F.col("offset")).when(
        F.col("offset") == F.col("closer"), F.col("filled")
    )
    start_offsets = F.array_compact(
        F.array_append(
            full_epoch_offsets,
            F.col("epochs") * F.col("source_size") + last_epoch_offset,
        )
    )
    positions = F.transform(
        start_offsets,
        lambda start: _inverse_cumulative_demand(
            (start + F.col("size") / 2) / F.col("target")
        ),
    )
    sampled_positions = F.when(F.col("size") > 0, positions).otherwise(F.array())
    return offsets_df.select(
        "row", "size", "source_size", "target", sampled_positions.alias("positions")
    )


def build_curriculum(
    positioned_documents: DataFrame, position: str | None = "position"
) -> DataFrame:
    """Range-sort the rows sampled by :func:`assign_training_positions` into training order, including repeats.

    ``position`` names the output position column, replacing any existing column of that name. Pass None to omit it.
    """
    sorted_df = positioned_documents.select(
        "row", F.explode("positions").alias("position")
    ).orderBy("position")
    row = (
        F.col("row").withField(position, F.col("position"))
        if position
        else F.col("row")
    )
    return sorted_df.select(row.alias("row")).select("row.*")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return (source, weights, areas, weight) with each schedule's cumulative integral per point and its mean."""
    raw_weights = F.col("weights").cast("array<double>")
    is_valid = (F.size(raw_weights) > 0) & F.forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validation_df = schedules.groupBy("source").agg(
        ((F.count("*") > 1) | (F.count_if(is_valid) == 0)).alias("faulty")
    )
    if invalid_row := validation_df.filter("faulty").first():
        raise AssaylineError(
            f"source {invalid_row.source} needs exactly one schedule of finite weights, none below 0"
        )
    padded_weights = F.when(
        F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)
    ).otherwise(raw_weights)
    weights = F.col("weights")
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, F.element_at(acc, -1) + (weights[i - 1] + weights[i]) / 2
        ),
    )
    integrated_df = schedules.select(
        _source_key("source"), padded_weights.alias("weights")
    ).withColumn("areas", areas)
    return integrated_df.withColumn(
        "weight", F.element_at("areas", -1) / (F.size(weights) - 1)
    )


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Invert the cumulative integral to find the training position where a source reaches ``fraction`` of its target."""
    weights, areas = F.col("weights"), F.col("areas")
    target_area = F.least(fraction, F.lit(1.0)) * F.element_at(areas, -1)
    interval = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    start_weight = weights[interval]
    slope = weights[interval + 1] - weights[interval]
    remaining_area = target_area - areas[interval]
    interval_offset = (
        2
        * remaining_area
        / (
            start_weight
            + F.sqrt(
                F.greatest(
                    start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
                )
            )
        )
    )
    return (interval + F.least(interval_offset, F.lit(1.0))) / (F.size(weights) - 1)


def _compute_token_targets(
    sizes: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute each source's token ``target``, split into full ``epochs`` and a ``remainder``.

    Uses water-filling: tokens per unit of weight increase until no more sources reach their cap.
    Each iteration runs one aggregation.
    """
    totals_df = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = truncate_lineage(
        totals_df.join(schedules, "source", "left").fillna({"weight": 0.0})
    )
    token_cap = F.col("source_size") * float(budget.max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= tokens_per_weight * F.col("weight")
        remaining_tokens = F.sum("source_size") * budget.share - F.sum(
            F.when(is_capped, token_cap).otherwise(0.0)
        )
        next_tokens_per_weight = sources_df.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return (
        sources_df.withColumn(
            "target", F.least(token_cap, tokens_per_weight * F.col("weight"))
        )
        .withColumn("epochs", epochs.cast("int"))
        .withColumn(
            "remainder",
            F.round(F.col("target") - F.col("epochs") * F.col("source_size")),
        )
    )


def _segment_offsets(sizes: DataFrame) -> DataFrame:
    """Compute each segment's (``stretch``) token offset in its source. Segments spread a large source over all tasks."""
    totals_df = sizes.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    return totals_df.select(
        "source",
        "stretch",
        _preceding_tokens(["source"], ["stretch"]).alias("stretch_offset"),
    )


def _with_queue_offsets(documents: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each document to its segment and add ``offset``, its token offset in the source's shuffled order."""
    local_offsets_df = documents.withColumn(
        "offset", _preceding_tokens(["source", "stretch"], ["draw", "size"])
    )
    joined_df = local_offsets_df.join(
        broadcast_if_small(segments, F.octet_length(F.to_json(F.struct("*")))),
        ["source", "stretch"],
    )
    return joined_df.withColumn("offset", F.col("offset") + F.col("stretch_offset"))


def _with_last_epoch_fill(segments: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the columns that describe each source's final, partial epoch.

    ``filled`` is the token count of the documents that fit in the remainder, and ``closer`` is the
    offset of the extra document that best covers the shortfall.
    """
    filled_tokens = F.sum(
        F.when(_fits_in_remainder(), F.col("size")).otherwise(0)
    ).alias("filled")
    segments = truncate_lineage(
        segments.join(
            _with_queue_offsets(sizes, segments).groupBy("source").agg(filled_tokens),
            "source",
        )
    )
    shortfall = F.col("remainder") - F.col("filled")
    fill_error = F.abs(F.col("size") - shortfall)
    candidates_df = _with_queue_offsets(sizes, segments).filter(
        ~_fits_in_remainder() & (fill_error < shortfall)
    )
    best_fit_df = candidates_df.groupBy("source").agg(
        F.min(F.struct(fill_error, "offset"))["offset"].alias("closer")
    )
    return truncate_lineage(segments.join(best_fit_df, "source", "left"))


def _fits_in_remainder() -> Column:
    return F.col("offset") + F.col("size") <= F.col("remainder")


def _preceding_tokens(partition_cols: list[str], order_cols: list[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(cumulative_window) - F.col("size")


def _source_key(source: str) -> Column:
    """Wrap the source column in a struct to make it a null-safe join key."""
    return F.struct(F.col(source).cast("string").alias("name")).alias("source")
