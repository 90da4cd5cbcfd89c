"""Prebuilt corpus jobs. Each applies one operator to a full table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.bpe import Tokenizer
from assayline.llm.extraction import extract_main_text, infer_wrappers
from assayline.llm.language import fit_languages
from assayline.llm.mixing import (
    assign_schedules_round_robin,
    assign_training_positions,
    word_count,
)
from assayline.llm.near_duplicates import near_duplicate_classes
from assayline.llm.sharding import build_directory, write_shards
from assayline.llm.top_k import quantise, top_k
from assayline.llm.toxicity import fit_toxicity
from assayline.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    apply_listed_rules,
    mine_rules,
    create_rule_list,
)
from assayline.llm.workers import ensure_parallelism
from assayline.operators.skew import broadcast_if_small
from assayline.runtime import truncate_lineage, new_scratch_path
from assayline.sources.table_folder import TableFolder

TOXICITY_THRESHOLD = 0.5
# Weights at the start and the end of training, with means 5, 2 and 1: the mix evens out over time.
SOURCE_SCHEDULES = ([6, 4], [2, 2], [0.5, 1.5])
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def held_out(key: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    documents = _read_table(spark, folder)
    model = fit_languages(documents.filter(~held_out()))
    predictions = documents.select(
        "doc_id", held_out().alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to size-bounded shards and return each written document's shard metadata."""
    documents = TableFolder(spark, folder).read("documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    directory = build_directory(documents, "doc_id", size)
    written = write_shards(
        documents, "doc_id", directory, new_scratch_path(spark, "shards")
    )
    assignments = written.select("doc_id", size.alias("n_bytes"), "shard")
    with_metadata = assignments.join(
        broadcast_if_small(directory.shards(), 96), "shard"
    )
    return with_metadata.select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes", "oversized"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class, with ``keep`` set for the class representative."""
    classes = near_duplicate_classes(_read_table(spark, folder))
    return classes.select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("keep")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using wrappers inferred from all pages on the same host."""
    pages = _read_table(spark, folder, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    documents = _read_table(spark, folder)
    return documents.select(
        "doc_id", Tokenizer(spark).round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding by quantised inner product, excluding itself."""
    vectors = (
        TableFolder(spark, folder)
        .read("embeddings")
        .select("vec_id", quantise("embedding").alias("vector"))
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model fitted on the training split's labels."""
    documents = _read_table(spark, folder).select("doc_id", "text")
    model = fit_toxicity(
        documents, TableFolder(spark, folder).read("labels").filter(~held_out())
    )
    # Project each column once, before any other use, so Spark can prune the text column right after scoring.
    scored = model.score(documents).select("row.doc_id", "score", "log_ratio")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "log_ratio",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every page as allowed or blocked. URLs matched by the rule list are training labels for the rest."""
    pages = TableFolder(spark, folder).read("pages")
    listed_rules = create_rule_list(spark, URL_RULES)
    return classify_urls(
        pages, listed_rules, mine_rules(apply_listed_rules(pages, listed_rules))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and training positions in the curriculum, ordered by first use."""
    documents = TableFolder(spark, folder).read("documents")
    sizes = truncate_lineage(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    scheduled = assign_training_positions(
        sizes, assign_schedules_round_robin(sizes, SOURCE_SCHEDULES), F.col("size")
    )
    sampled_words = F.col("size") * F.size("positions")
    mix = scheduled.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "row.source",
        "positions",
    )
    return mix.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def _read_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return ensure_parallelism(TableFolder(spark, folder).read(table))
