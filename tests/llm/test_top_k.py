"""Tests that the threshold algorithm matches brute-force top-k search."""

import math
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from assayline.llm.queries import nearest_embeddings
from assayline.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from assayline.llm.top_k import SortedLists, quantise, top_k
from tests.llm.corpus import collect_column, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, frame

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def rank_candidates(query_id, query):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in candidates
            if key != query_id
        ]
        return [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], start=1)
        ]

    return [row for query in queries for row in rank_candidates(*query)]


@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.integers(1, 6),
)
def test_early_stopping_preserves_results_and_ties(vectors, k):
    ids = np.arange(len(vectors))
    matrix = np.array(vectors)
    actual = SortedLists(ids, matrix).search(ids[:2], matrix[:2], k)
    rows = list(enumerate(vectors))
    assert actual.tolist() == [
        [query, key, score]
        for query, _, key, score in brute_force_top_k(rows[:2], rows, k)
    ]


def test_threshold_prunes_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    sorted_lists = SortedLists(np.arange(len(vectors)), vectors)
    sorted_lists.search(np.array([0]), vectors[:1], 5)
    assert sorted_lists.scored < len(vectors) / 4


def test_merged_block_results_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (key, [rng.randint(-4, 4) for _ in range(rng.choice([0, 3, 6, 6, 6]))])
        for key in range(-20, 150)
    ]
    rows += [(key, [4] * 6) for key in range(200, 280)] + [
        (300, [2**40 + 1, 2**55 + 1])
    ]
    vectors_df = with_conflicting_columns(
        frame(
            spark,
            VECTORS_SCHEMA,
            [*rows, *rows[:30], (400, None), (410, [1, None]), (None, [9])],
        )
    )
    queries = [row for row in rows if row[0] % 5 == 0 and row[0] != 300]
    actual_df = top_k(
        vectors_df.filter("vec_id % 5 = 0 AND vec_id != 300"),
        vectors_df,
        k=4,
        block_rows=32,
    )
    assert_same_rows(actual_df, brute_force_top_k(queries, rows, 4))


def test_handles_few_candidates_score_overflow_and_empty_inputs(spark):
    df = frame(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [4]), (3, [-4])])
    assert_same_rows(
        top_k(df.filter("vec_id = 1"), df, k=5),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))],
    )
    assert (
        top_k(df, df.limit(0), k=5).isEmpty() and top_k(df.limit(0), df, k=5).isEmpty()
    )


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.001, 0.999], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = frame(spark, "doc_id int, embedding array<float>", enumerate(vectors))
    assert collect_column(df, quantise("embedding")) == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_matches_reference_sql(spark, small_folders):
    assert_matches_sql(spark, small_folders, nearest_embeddings, TOP_INNER_PRODUCTS_SQL)
