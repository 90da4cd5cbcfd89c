"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

SYLLABLES_BY_LANGUAGE = {
    "aa": ["ta", "ko", "mi", "ra", "ne", "su", "ki", "no"],
    "bb": ["sch", "ung", "ber", "ein", "keit", "ö", "lich", "en"],
    "cc": ["жи", "ра", "ско", "вой", "ле", "ть", "на", "ый"],
}
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = "id row size score shard slot bucket pivot class_id offset position tokens host verdict vector".split()


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of texts with a zero-based ``doc_id`` and extra columns with conflicting names."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.create_map(F.lit(name), F.lit(1))
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def collect_column(
    df: DataFrame, column: Column | str, order_by: str = "doc_id"
) -> Sequence:
    return [
        value
        for _, value in sorted(
            df.select(order_by, column).collect(), key=lambda row: row[0]
        )
    ]
