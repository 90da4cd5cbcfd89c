"""Per-stage and end-to-end tests for the corpus pipeline. The toxic terms are synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from assayline.llm import workers
from assayline.llm.queries import held_out
from assayline.llm.toxicity import fit_toxicity
from assayline.operators import skew
from assayline.runtime import truncate_lineage
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    frame,
    override_spark_conf,
    measure_shuffle_bytes,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
CLEAN = range(60)
UNKNOWN = range(60, 64)
TOXIC = range(100, 130)
COPIES = range(200, 202)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, random_text(rng, 80, lang), lang, rng.choice(["web", None]))
        for doc_id, lang in zip(CLEAN, ["aa", "bb"] * 30)
    ]
    rows += [
        (doc_id, text, None, "web")
        for doc_id, text in zip(
            UNKNOWN, [None, "", "12 34", random_text(rng, 80, "cc")]
        )
    ]
    rows += [
        (doc_id, f"{random_text(rng, 40)} grokta grokmi", "aa", "web")
        for doc_id in TOXIC
    ]
    rows += [
        (200, rows[0][1], "aa", "web"),
        (201, f"{rows[1][1]} ung", None, None),
        rows[2],
    ]
    with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        str(path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN[:50], *TOXIC[:20])]
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids_by_stage = [{*CLEAN, *TOXIC, *COPIES}, {*CLEAN, *COPIES}, set(CLEAN)]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        filtered_df = truncate_lineage(stage(spark, docs_df, folder))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in filtered_df.collect()} == expected
        )
        docs_df = filtered_df
    mix_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    assert docs_df.count() == len(CLEAN) and mix_df.dtypes == docs_df.dtypes


def test_language_filter_drops_long_gibberish_and_keeps_single_words(spark, folder):
    rng = random.Random(2)
    gibberish = " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(300))
    unlabelled = [
        (300 + i, text, None, None) for i, text in enumerate([gibberish, "ta", "ein"])
    ]
    base_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang", "source"
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, base_df.union(frame(spark, DOCUMENTS_SCHEMA, unlabelled)), folder
    )
    assert_same_rows(filtered_df.filter("doc_id >= 300"), unlabelled[1:])


def test_end_to_end_run_returns_tokenized_mix(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == pytest.approx(1.5 * len(CLEAN), abs=1)
    assert all(
        row.doc_id in CLEAN
        and row.decodes_to_text
        and row.n_tokens == len(row.token_ids) > 0
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:4])
def test_task_retries_do_not_change_stage_output(spark, folder, name, stage):
    @F.udf("string")
    def fail_on_first_attempt(text):
        if text == "12 34" and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")
        return text

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    flaky_df = docs_df.withColumn("text", fail_on_first_attempt("text"))
    assert_same_rows(
        stage(spark, flaky_df, folder), stage(spark, docs_df, folder).collect()
    )


def test_tokenize_preserves_order_of_stored_mix(spark, folder, tmp_path):
    # Later files are larger, so Spark reads them first.
    mix_df = spark.range(0, 400, 1, 20).selectExpr(
        "id AS doc_id", "'web' AS source", "repeat(md5(string(id)), id) AS text"
    )
    mix_df.write.parquet(str(tmp_path / "mix"))
    encoded = corpus_pipeline.tokenize(
        spark, spark.read.parquet(str(tmp_path / "mix")), folder
    ).collect()
    assert [
        row.doc_id for row in sorted(encoded, key=lambda row: row.training_order)
    ] == list(range(400))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_all_null_rows(spark, folder, name, stage):
    assert stage(spark, frame(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()
    output_rows = stage(
        spark, frame(spark, DOCUMENTS_SCHEMA, [(None,) * 4]), folder
    ).collect()
    assert len(output_rows) == (0 if name in ("language_id", "mixing") else 1)


def test_slices_cover_all_texts_within_row_and_byte_limits(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    monkeypatch.setattr(workers, "SLICE_ROWS", 3)
    texts = pa.array(["", "", "", "", "12345", "123456", "x" * 50, "é"])
    assert [(batch.start, batch.stop) for batch in workers.iter_slices(texts)] == [
        (0, 3),
        (3, 5),
        (5, 6),
        (6, 7),
        (7, 8),
    ]


def test_shuffle_size_is_bounded_when_toxicity_model_exceeds_broadcast_limit(
    spark, folder, tmp_path, monkeypatch
):
    rng = random.Random(3)
    unlabelled = [(1000 + i, random_text(rng, 300), None, None) for i in range(4000)]
    base_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang", "source"
    )
    base_df.union(frame(spark, DOCUMENTS_SCHEMA, unlabelled)).write.parquet(
        str(tmp_path / "documents")
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents"))

    def collect_non_toxic():
        return corpus_pipeline.drop_toxic(spark, docs_df, folder).collect()

    expected = collect_non_toxic()
    model = fit_toxicity(
        docs_df, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 12 * model.ratios.count() - 1)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: assert_same_rows(collect_non_toxic(), expected)
        )
    assert shuffle_bytes < 1.5 * sum(len(text) for _, text, *_ in unlabelled)
