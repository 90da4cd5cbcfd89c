"""Pipeline that turns raw documents into token IDs in training order.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. An empty input produces
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.bpe import Tokenizer
from assayline.llm.language import fit_languages
from assayline.llm.mixing import (
    build_curriculum,
    assign_schedules_round_robin,
    assign_training_positions,
    word_count,
)
from assayline.llm.near_duplicates import drop_near_duplicates
from assayline.llm.queries import SOURCE_SCHEDULES, TOXICITY_THRESHOLD, held_out
from assayline.llm.toxicity import fit_toxicity
from assayline.llm.workers import ensure_parallelism
from assayline.runtime import new_scratch_path
from assayline.sources.table_folder import TableFolder

# Long random strings reach a cosine similarity of about 0.1 with any language that shares their alphabet. Short
# texts score low even in their own language, so their threshold is scaled by the square root of their length.
MIN_LANGUAGE_SCORE = 0.15
LONG_TEXT_CHARS = 1000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labelled in ``docs``.

    A null ``lang`` only excludes a document from model fitting. With no labels, all texts with a letter are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    length_factor = F.sqrt(F.least(F.length("text") / LONG_TEXT_CHARS, F.lit(1.0)))
    return docs.filter(
        model.identify("text")["score"] > MIN_LANGUAGE_SCORE * length_factor
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts are kept. With no toxic labels, nothing is dropped."""
    model = fit_toxicity(
        docs, TableFolder(spark, sf_dir).read("labels").filter(~held_out())
    )
    return model.score(docs).filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id``. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the curriculum in training order, with one row per document occurrence.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    positioned_df = assign_training_positions(
        docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES), word_count("text")
    )
    return build_curriculum(positioned_df, position=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether it round-trips. Null and empty texts have no tokens.

    Spark does not guarantee file read order, so ``training_order`` records each row's position in the stored mix.
    """
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("bigint")
    sort_key = F.array(
        part_number, F.input_file_block_start(), F.monotonically_increasing_id()
    )
    positioned_df = docs.select(
        "doc_id", "source", "text", sort_key.alias("training_order")
    )
    return positioned_df.withColumn(
        "tokens", Tokenizer(spark).round_trip("text")
    ).select(
        "doc_id",
        "source",
        "training_order",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch folder."""
    docs = ensure_parallelism(TableFolder(spark, sf_dir).read("documents"))
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
