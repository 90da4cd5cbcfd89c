"""Tests for hyperdimensional language identification."""

import random
import re
from collections import Counter
from hashlib import shake_128

import numpy as np
import pytest

from assayline.errors import AssaylineError
from assayline.llm import language
from assayline.llm.language import ProfileSpace, fit_languages
from assayline.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES_BY_LANGUAGE,
    collect_column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_folder, frame

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 80, lang), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for _ in range(10)
    ]
    return with_conflicting_columns(
        frame(
            spark,
            EXAMPLES_SCHEMA,
            [*rows, rows[0], (None, "aa"), ("123", "dd"), ("tako", None)],
        )
    )


def reference_profile(text, space):
    """Compute a reference profile by binding and bundling bipolar (+1/-1) vectors one n-gram at a time."""

    def encode_letter(letter):
        digest = shake_128(f"{space.seed}:{ord(letter)}".encode()).digest(
            space.dimensions // 8
        )
        return 1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int)

    normalized = "".join(
        f" {word}" for word in re.findall(r"[^\W\d_]+", text.lower())
    ) + " " * (space.order - 1)
    ngram_counts = Counter(
        normalized[start : start + space.order]
        for start in range(len(normalized) - space.order + 1)
    )
    profile = np.zeros(space.dimensions, int)
    for ngram, count in ngram_counts.items():
        rotated = [
            np.roll(encode_letter(letter), 8 * position)
            for position, letter in enumerate(ngram)
        ]
        profile += round(count**0.5) * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("order", [2, 3, 4])
def test_profiles_match_reference_implementation(order):
    space = ProfileSpace(dimensions=256, order=order)
    random_chars = "".join(
        random.Random(2).choices("abcdefghijklmnopqrstuvwxyzäöü .", k=4000)
    )
    texts = ["Abba, abba; ABBA!", "", "x", "12 - 3", "Жили были", random_chars]
    expected = np.array([reference_profile(text, space) for text in texts])
    assert (space.bundle(texts, np.arange(6)) == expected).all()
    assert (space.bundle(texts, np.zeros(6, int)) == expected.sum(axis=0)).all()


def test_identifies_language_of_short_and_long_unseen_texts(spark, examples):
    rng = random.Random(3)
    model = fit_languages(examples)
    # The last text begins in one language, but is mostly in another.
    texts = [
        *(random_text(rng, 6, lang) for lang in SYLLABLES_BY_LANGUAGE),
        f"{random_text(rng, 2000)} {random_text(rng, 200_000, 'bb')}",
    ]
    predictions = collect_column(
        make_documents_df(spark, texts), model.identify("text")
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [prediction.lang for prediction in predictions] == ["aa", "bb", "cc", "bb"]
    assert all(0.2 < prediction.score <= 1 for prediction in predictions)


def test_texts_without_letters_are_undetermined(spark, examples):
    predictions = collect_column(
        make_documents_df(spark, [None, "", " \n", "12 + 3 = 15", "😀"]),
        fit_languages(examples).identify("text"),
    )
    assert set(predictions) == {("und", 0.0)}


def test_prototypes_do_not_depend_on_partitioning(examples):
    assert (
        fit_languages(examples.repartition(5)).prototypes
        == fit_languages(examples.coalesce(1)).prototypes
    ).all()


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_df = frame(
        spark, EXAMPLES_SCHEMA, [("same words", "zz"), ("same words", "yy")]
    )
    assert collect_column(
        make_documents_df(spark, ["same"]),
        fit_languages(tied_df).identify("text")["lang"],
    ) == ["yy"]
    assert collect_column(
        make_documents_df(spark, ["same"]),
        fit_languages(tied_df.limit(0)).identify("text")["lang"],
    ) == ["und"]


def test_rejects_high_cardinality_language_column(examples, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(AssaylineError, match="does not hold languages"):
        fit_languages(examples)


def test_held_out_accuracy_meets_threshold(spark):
    folder = data_folder("sf0.01")
    predictions_df = document_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )
