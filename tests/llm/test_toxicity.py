"""Tests for class-conditional Kneser-Ney scoring. All toxic words are synthetic."""

import math
import random
from collections import Counter
from pathlib import Path

import pytest

from assayline.llm import toxicity
from assayline.llm.queries import document_toxicity
from assayline.llm.toxicity import SmoothingConfig, fit_toxicity
from assayline.operators import skew
from tests.llm.corpus import collect_column, make_documents_df, random_text, words
from tests.support import (
    assert_same_rows,
    data_folder,
    frame,
    override_spark_conf,
    measure_shuffle_bytes,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
SMOOTHING = SmoothingConfig(order=4)


def random_toxic_text(rng, count):
    return " ".join(
        f"grok{word}" if index % 15 == 0 else word
        for index, word in enumerate(words(rng, count))
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [(random_toxic_text(rng, 60), 1) for _ in range(15)] + [
        (random_text(rng, 60), 0) for _ in range(60)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [
        *enumerate(label for _, label in examples),
        (0, 0),
        (20, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, [text for text, _ in examples])
    return fit_toxicity(
        docs_df, frame(spark, LABELS_SCHEMA, labels), smoothing=SMOOTHING
    )


def char_ngrams(word):
    padded = f"^{word}$"
    return [
        padded[max(end - SMOOTHING.order, 0) : end] for end in range(2, len(padded) + 1)
    ]


def reference_model(examples):
    """Return a function computing P(last character of an n-gram | context, class) by the recursive definition."""
    class_counts = [Counter(), Counter()]
    for text, label in examples:
        class_counts[label].update(
            ngram for word in set(text.split()) for ngram in char_ngrams(word)
        )
    pooled = class_counts[0] + class_counts[1]
    suffixes = {ngram[start:] for ngram in pooled for start in range(len(ngram) - 1)}
    continuations = Counter(suffix[1:] for suffix in suffixes)
    adjusted_counts = [dict(pooled), dict(pooled)]
    for ngram, total in pooled.items():
        scaled = [
            counts[ngram] * pooled.total() / counts.total() for counts in class_counts
        ]
        g_statistic = 2 * sum(
            counts[ngram] * math.log(n / total)
            for counts, n in zip(class_counts, scaled)
            if n
        )
        if scaled[1] > scaled[0]:
            ratio_weight = (
                min((scaled[1] / scaled[0] - 1) / (SMOOTHING.min_ratio - 1), 1)
                if scaled[0]
                else 1
            )
            weight = (
                ratio_weight * min(g_statistic / SMOOTHING.min_evidence, 1)
            ) ** SMOOTHING.shrinkage
            adjusted_counts[0][ngram], adjusted_counts[1][ngram] = (
                weight * n + (1 - weight) * total for n in scaled
            )

    def probability(ngram, counts):
        backoff_prob = (
            probability(ngram[1:], continuations) if len(ngram) > 1 else 1 / 0x110000
        )
        context_counts = [
            count
            for other, count in counts.items()
            if other[:-1] == ngram[:-1] and count
        ]
        discounted = max(counts.get(ngram, 0) - SMOOTHING.discount, 0)
        backoff_mass = sum(min(count, SMOOTHING.discount) for count in context_counts)
        return (
            (discounted + backoff_mass * backoff_prob) / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return lambda ngram, label: probability(ngram, adjusted_counts[label])


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_log_ratios_match_reference_model(
    spark, examples, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    prob = reference_model(examples)
    texts = ["grokta komi", "tako tako grok", "gry xyz é", "tako tako grok"]

    def log_ratio_per_word(text):
        ngrams = [ngram for word in text.split() for ngram in char_ngrams(word)]
        return sum(math.log(prob(ngram, 1) / prob(ngram, 0)) for ngram in ngrams) / len(
            text.split()
        )

    actual = collect_column(
        model.score(make_documents_df(spark, [*texts, None, "", "?!"])),
        "log_ratio",
        "row.doc_id",
    )
    assert actual == pytest.approx([*map(log_ratio_per_word, texts), 0, 0, 0])


def test_detects_unseen_toxic_words_anywhere_in_text(spark, model):
    rng = random.Random(2)
    toxic_texts = [
        f"{random_text(rng, 20)} GROKZUZU!",
        f"{random_text(rng, 50_000)} {random_toxic_text(rng, 200_000)}",
    ]
    docs_df = make_documents_df(
        spark, [*toxic_texts, random_text(rng, 5), random_text(rng, 5000), None, ""]
    )
    scored_df = model.score(docs_df)
    assert [
        score >= 0.5 for score in collect_column(scored_df, "score", "row.doc_id")
    ] == [True] * 2 + [False] * 4
    assert_same_rows(scored_df.select("row.*"), docs_df.collect())


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_single_class_predicts_that_class_and_no_labels_predicts_non_toxic(
    spark, labels, is_toxic
):
    df = make_documents_df(spark, ["tako", None])
    scores = collect_column(
        fit_toxicity(df, frame(spark, LABELS_SCHEMA, labels)).score(df),
        "score",
        "row.doc_id",
    )
    assert (
        all(0.5 < score <= 1 if is_toxic else score == 0 for score in scores)
        and len(scores) == 2
    )


def test_classifies_held_out_documents(spark):
    folder = data_folder("sf0.1")
    predictions_df = (
        document_toxicity(spark, folder)
        .filter("held_out")
        .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


def test_rare_toxic_word_log_ratio_increases_with_each_example(spark):
    rng = random.Random(3)
    toxic_words = ["qjx", "wvq", "xfj"]
    texts = [
        f"{random_text(rng, 60)} {' '.join(toxic_words[doc_id:])}"
        for doc_id in range(75)
    ]
    labels_df = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 15)) for doc_id in range(75)]
    )
    scored_df = fit_toxicity(make_documents_df(spark, texts), labels_df).score(
        make_documents_df(spark, toxic_words)
    )
    seen_once, seen_twice, seen_three_times = collect_column(
        scored_df, "log_ratio", "row.doc_id"
    )
    assert 0 < seen_once < seen_twice < seen_three_times and seen_three_times > 1


def test_higher_order_ngrams_match_reference_model(spark, examples, monkeypatch):
    monkeypatch.setitem(globals(), "SMOOTHING", SmoothingConfig())
    examples = [*examples, ("größtako 𐐨𐐩takomi", 1), ("größtami", 0)]
    labels_df = frame(
        spark, LABELS_SCHEMA, list(enumerate(label for _, label in examples))
    )
    fitted_model = fit_toxicity(
        make_documents_df(spark, [text for text, _ in examples]), labels_df
    )
    prob = reference_model(examples)
    texts = [*examples[0][0].split()[::5], "größtako", "größtami", "𐐨𐐩takomi"]
    expected = [
        sum(math.log(prob(ngram, 1) / prob(ngram, 0)) for ngram in char_ngrams(word))
        for word in texts
    ]
    actual = collect_column(
        fitted_model.score(make_documents_df(spark, texts)), "log_ratio", "row.doc_id"
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 600, 1500])
def test_scores_are_independent_of_broadcast_threshold(
    spark, model, monkeypatch, broadcast_bytes
):
    rng = random.Random(4)
    texts = [random_toxic_text(rng, 30) for _ in range(20)]
    docs_df = make_documents_df(
        spark, [*texts, *texts[:3], "grokxyz é", None, "", "?!"]
    )
    expected = model.score(docs_df).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    assert model.ratios.count() * 12 > broadcast_bytes
    assert_same_rows(model.score(docs_df), expected)


def test_unlabelled_texts_are_not_shuffled_when_labels_and_model_exceed_broadcast_threshold(
    spark, examples, tmp_path, monkeypatch
):
    rng = random.Random(5)
    filler = ["".join(rng.choices("!#%&()*+,-./:;<=>@", k=20_000)) for _ in range(200)]
    texts = [
        *(text for text, _ in examples),
        *(f"{random_toxic_text(rng, 5)} {symbols}" for symbols in filler),
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents"))
    df = spark.read.parquet(str(tmp_path / "documents"))
    labels_df = frame(
        spark, "doc_id int, toxic int", enumerate(label for _, label in examples)
    )

    def fit_and_score():
        return (
            fit_toxicity(df, labels_df, smoothing=SMOOTHING)
            .score(df)
            .select("row.doc_id", "score")
            .collect()
        )

    expected = fit_and_score()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1500)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(
                spark, lambda: assert_same_rows(fit_and_score(), expected)
            )
            < sum(map(len, texts)) / 4
        )


@pytest.mark.parametrize("shard_rows", [20, 100])
def test_scores_are_independent_of_shard_and_batch_size(
    spark, model, monkeypatch, shard_rows
):
    rng = random.Random(6)
    texts = [random_toxic_text(rng, 30) for _ in range(20)]
    docs_df = make_documents_df(
        spark, [*texts, *texts[:3], "grokxyz é 𐐨", None, "", "?!"]
    )
    expected = model.score(docs_df).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 600)
    monkeypatch.setattr(toxicity, "_SHARD_ROWS", shard_rows)
    assert model.ratios.count() > 50 + shard_rows
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(model.score(docs_df), expected)


def test_rare_ngrams_are_shuffled_in_batches(spark, model, monkeypatch):
    rng = random.Random(7)
    texts = [f"{random_toxic_text(rng, 30)} " * 20 for _ in range(300)]
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = model.score(make_documents_df(spark, texts)).select(
            "row.doc_id", "score"
        )
        assert measure_shuffle_bytes(spark, scored_df.collect) < sum(map(len, texts))


def test_job_does_not_shuffle_text_when_model_exceeds_broadcast_threshold(
    spark, examples, tmp_path, monkeypatch
):
    rng = random.Random(8)
    filler = ["".join(rng.choices("!#%&()*+,-./:;<=>@", k=60_000)) for _ in range(200)]
    texts = [
        *(text for text, _ in examples),
        *(f"{random_toxic_text(rng, 5)} {symbols}" for symbols in filler),
    ]
    docs_df = make_documents_df(spark, texts).repartition(
        spark.sparkContext.defaultParallelism
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame(
        spark, LABELS_SCHEMA, enumerate(label for _, label in examples)
    ).write.parquet(f"{tmp_path}/labels.parquet")
    expected = document_toxicity(spark, str(tmp_path)).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1500)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: assert_same_rows(document_toxicity(spark, str(tmp_path)), expected),
        )
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_fit_cleans_up_shuffle_files(spark, examples):
    docs_df = make_documents_df(spark, [text for text, _ in examples])
    labels_df = frame(spark, LABELS_SCHEMA, enumerate(label for _, label in examples))
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: fit_toxicity(docs_df, labels_df)
    )
    assert (
        sum(
            path.stat().st_size
            for path in list_shuffle_files() - files_before
            if path.exists()
        )
        < shuffle_bytes / 20
    )
    assert spark.conf.get(conf_key) == "false"
