"""Verify candidate pairs by banded alignment of their shingle sequences."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.near_duplicates.sketches import OrderMinHash, hash_occurrences
from assayline.llm.workers import iter_slices
from assayline.operators.skew import get_shuffle_partitions

# Prevents floating-point error from rejecting a similarity that exactly equals the threshold.
ROUNDING_TOLERANCE = 1e-9


def aligned_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash, threshold: float
) -> DataFrame:
    """Return the ``pairs`` (pivot, id) whose ``texts`` (id, text) satisfy :func:`is_similar`.

    Each pivot's candidates are salted across all partitions. Each salt group is streamed against one copy
    of the pivot's text, so no task holds or receives all the candidates of a hot pivot.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(get_shuffle_partitions(pairs)))
    salted_df = pairs.select(
        "pivot", salt.alias("salt"), F.explode(F.array("pivot", "id")).alias("id")
    ).distinct()
    pivots_first_df = (
        salted_df.join(texts.select("id", "text"), "id")
        .repartition("pivot", "salt")
        .sortWithinPartitions("pivot", "salt", F.col("id") != F.col("pivot"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group, pivot_sequences = None, []
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            match_mask = []
            for row, sequence in zip(
                chunk.drop_columns("text").to_pylist(), method.shingles(chunk["text"])
            ):
                if (row["pivot"], row["salt"]) != current_group:
                    current_group, pivot_sequences = (row["pivot"], row["salt"]), []
                is_pivot = row["id"] == row["pivot"]
                if is_pivot:
                    pivot_sequences.append(sequence)
                match_mask.append(
                    not is_pivot
                    and any(
                        is_similar(pivot_sequence, sequence, threshold)
                        for pivot_sequence in pivot_sequences
                    )
                )
            yield chunk.select(["pivot", "id"]).filter(pa.array(match_mask))

    return pivots_first_df.mapInArrow(
        verify_candidates, pivots_first_df.select("pivot", "id").schema
    )


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether matches / (len(left) + len(right) - matches) reaches ``threshold`` in the optimal alignment."""
    min_matches = ceil(
        (len(left) + len(right)) * threshold / (1 + threshold) - ROUNDING_TOLERANCE
    )
    shared_kmers = np.intersect1d(
        hash_occurrences(left), hash_occurrences(right), assume_unique=True
    )
    return (
        len(shared_kmers) >= min_matches
        and count_banded_matches(left.tolist(), right.tolist(), min_matches)
        >= min_matches
    )


def count_banded_matches(
    rows: Sequence[int], columns: Sequence[int], min_matches: int
) -> int:
    """Return the longest common subsequence (LCS) length if it reaches ``min_matches``, else a value below that.

    Only the diagonal band that such an alignment can reach is computed, one column at a time.
    Each column is stored as a bit vector of the rows where the LCS length does not increase (Hyyro, 2004).
    """
    upper_bandwidth = len(columns) - min_matches
    lower_bandwidth = len(rows) - min_matches
    match_masks: dict[int, tuple[int, int]] = {}
    band_start = band_end = zero_deltas = matches_above_band = 0

    def get_match_mask(symbol: int) -> tuple[int, int]:
        """Return the symbol's rows in the band as (offset, bitmask), which keeps masks short even for long texts."""
        offset, mask = match_masks.get(symbol, (band_end, 0))
        return (
            (offset, mask)
            if offset >= band_start
            else (band_start, mask >> (band_start - offset))
        )

    for column, symbol in enumerate(columns):
        while band_end < len(rows) and band_end <= column + lower_bandwidth:
            offset, mask = get_match_mask(rows[band_end])
            match_masks[rows[band_end]] = (
                (offset, mask | 1 << (band_end - offset)) if mask else (band_end, 1)
            )
            zero_deltas |= 1 << (band_end - band_start)
            band_end += 1
        if band_start < column - upper_bandwidth:
            matches_above_band += 1 - (zero_deltas & 1)
            zero_deltas, band_start = zero_deltas >> 1, band_start + 1
        offset, mask = get_match_mask(symbol)
        match_bits = zero_deltas & mask << (offset - band_start)
        zero_deltas = ((zero_deltas + match_bits) | (zero_deltas - match_bits)) & (
            (1 << (band_end - band_start)) - 1
        )
    return matches_above_band + band_end - band_start - zero_deltas.bit_count()
