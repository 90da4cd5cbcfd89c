"""Tests for Order MinHash, banded alignment and near-duplicate clustering."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayline.llm.near_duplicates import (
    OrderMinHash,
    classes,
    drop_near_duplicates,
    near_duplicate_classes,
)
from assayline.llm.near_duplicates.alignment import aligned_pairs, count_banded_matches
from assayline.llm.near_duplicates.components import connected_components
from tests.llm.corpus import (
    collect_column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for j, right_symbol in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_symbol == right_symbol
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_duplicate_classes(texts):
    tokenized = [text.split() for text in texts]
    shingles = [
        [tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))]
        for tokens in tokenized
    ]

    def is_near_duplicate(left, right):
        num_matches = lcs_length(left, right) if set(left) & set(right) else 0
        return Fraction(num_matches, len(left) + len(right) - num_matches) >= Fraction(
            4, 5
        )

    pairs = combinations(range(len(texts)), 2)
    return reference_connected_components(
        len(texts),
        [(i, j) for i, j in pairs if is_near_duplicate(shingles[i], shingles[j])],
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return edited


def make_near_duplicate_texts(seed):
    """Return a shuffled mix of successively edited texts, texts sharing a passage, and repetitive texts."""
    rng, texts = random.Random(seed), []
    for _ in range(6):
        variants = [words(rng, rng.randint(9, 90))]
        for _ in range(9):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 2))
            )
        texts += variants
    shared_passage = words(rng, 60)
    texts += [
        words(rng, rng.randint(0, 16)) + shared_passage + words(rng, rng.randint(0, 16))
        for _ in range(40)
    ]
    texts += [["la", "di"] * length for length in (10, 12, 14, 30, 36, 60)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``aligned_pairs`` call."""
    pair_counts = []

    def aligned_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("pivot", "id").distinct().count())
        return aligned_pairs(pairs_df, *args)

    monkeypatch.setattr(classes, "aligned_pairs", aligned_pairs_spy)
    return pair_counts


@given(SEQUENCES, SEQUENCES, st.data())
def test_banded_alignment_matches_lcs_when_threshold_is_met(left, right, data):
    min_matches = data.draw(st.integers(1, min(len(left), len(right))))
    expected = lcs_length(left, right)
    actual = count_banded_matches(left, right, min_matches)
    assert actual == expected if expected >= min_matches else actual <= expected


def test_sketches_are_sensitive_to_shingle_order_and_repetition():
    rng = random.Random(1)
    minhash = OrderMinHash(tables=400)
    parts = [random_text(rng, 200) for _ in range(8)]
    texts = [
        " ".join(parts),
        "\n".join(parts).upper() + "!",
        " ".join(reversed(parts)),
        " ".join(parts * 2),
    ]
    baseline, *variants = (
        minhash.buckets(sequence) for sequence in minhash.shingles(pa.array(texts))
    )
    reformatted, reordered, doubled = (
        np.mean(baseline == buckets) for buckets in variants
    )
    assert reformatted == 1 and reordered < 0.06 and 0.06 < doubled < 0.2


def test_classes_match_brute_force_alignment(spark):
    texts = make_near_duplicate_texts(2)
    assert collect_column(
        near_duplicate_classes(make_documents_df(spark, texts)), "class_id"
    ) == brute_force_duplicate_classes(texts)


def test_finds_all_near_duplicates_within_bucket(spark):
    # With samples=0, all texts hash to one bucket, and few of them are similar to its pivot.
    texts = make_near_duplicate_texts(3)
    single_bucket_minhash = OrderMinHash(samples=0, tables=1)
    classes_df = near_duplicate_classes(
        make_documents_df(spark, texts), method=single_bucket_minhash
    )
    assert collect_column(classes_df, "class_id") == brute_force_duplicate_classes(
        texts
    )


def test_large_classes_and_boilerplate_require_few_alignments(spark, aligned):
    rng = random.Random(4)
    original = words(rng, 150)
    boilerplate = words(rng, 100)
    duplicates = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(600)]
    unrelated = [" ".join(boilerplate + words(rng, 40)) for _ in range(600)]
    class_ids = collect_column(
        near_duplicate_classes(
            make_documents_df(spark, duplicates + unrelated + duplicates[:1] * 600)
        ),
        "class_id",
    )
    assert class_ids == [0] * 600 + list(range(600, 1200)) + [0] * 600
    assert sum(aligned) < 10 * len(class_ids)


def test_templated_texts_cluster_correctly_with_few_alignments(spark, aligned):
    # Text lengths span the 128-shingle boundary, where the bitmaps double in width.
    rng, texts = random.Random(7), []
    for _ in range(500):
        edited_positions = rng.sample(range(128), 4)
        texts.append(
            " ".join(
                f"{'ab'[pos in edited_positions]}{pos}"
                for pos in range(rng.randint(128, 136))
            )
        )
    # Shingles are unique and keep their positions, so every shared shingle can be aligned.
    shingles = [
        set(zip(*(text.split()[start:] for start in range(5)))) for text in texts
    ]
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    class_ids = collect_column(
        near_duplicate_classes(make_documents_df(spark, texts)), "class_id"
    )
    assert edges and class_ids == reference_connected_components(len(texts), edges)
    assert aligned[-1] < 10 * len(texts)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(5)
    long_doc_words = words(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        "two words",
        "Two  words!",
        "two more",
        "?!",
        " ".join(long_doc_words),
        " ".join(apply_random_edits(rng, long_doc_words, 99)),
    ]
    edge_case_rows = [
        *enumerate(texts),
        (5, "two more"),
        (5, "under a repeated key"),
        (None, "two words"),
        (None, "two words"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, "doc_id bigint, text string", edge_case_rows)
    )
    assert collect_column(near_duplicate_classes(docs_df), "class_id") == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        7,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [edge_case_rows[i] for i in (0, 3, 5, 6, 7, 11, 12)],
    )


def test_empty_input_produces_no_classes(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("links_at_once", [1000, 20])
def test_connected_components_handles_long_chains_and_random_edges(
    spark, links_at_once
):
    rng = random.Random(6)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)),
    ]
    expected = [
        (label, node)
        for node, label in enumerate(reference_connected_components(400, edges))
        if label != node
    ]
    assert_same_rows(
        connected_components(frame(spark, "pivot int, id int", edges), links_at_once),
        expected,
    )
