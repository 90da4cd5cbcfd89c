"""Tests for size-bounded sharding with extendible hashing."""

import random

import pytest
from pyspark.sql import functions as F

from assayline.llm.queries import document_shards
from assayline.llm.sharding import build_directory, write_shards
from assayline.operators import skew
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, data_folder, frame


def reference_shard_assignments(rows, max_bytes, prefix=""):
    """Map (key, size, hash bits) rows to (key, shard), recursively splitting oversized buckets on the next bit."""
    if (
        sum(size or 0 for _, size, _ in rows) <= max_bytes
        or len({bits for *_, bits in rows}) == 1
    ):
        return [(key, f"p{prefix}") for key, _, _ in rows]
    child_buckets = {
        prefix + bit: [row for row in rows if row[2].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        assignment
        for child_prefix, child_rows in child_buckets.items()
        for assignment in reference_shard_assignments(
            child_rows, max_bytes, child_prefix
        )
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_only_oversized_buckets_split(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    sizes = [(key, rng.choice([0, 1, 5, 10, 20, 90, None])) for key in range(400)]
    sizes_df = frame(
        spark,
        "key int, bytes int",
        [*sizes, (1000, 500), *[(1001, 30)] * 5, (None, 7), (None, 7)],
    )
    input_df = with_conflicting_columns(sizes_df)
    hashed_rows = [
        (key, size, f"{key_hash % 2**64:064b}")
        for key, size, key_hash in sizes_df.select("*", F.xxhash64("key")).collect()
    ]

    directory = build_directory(input_df, "key", F.col("bytes"), limit=100)
    assert len(directory.page_depths) > 1
    assert_same_rows(
        directory.assign(input_df, "key").select("key", "shard"),
        reference_shard_assignments(hashed_rows, 100),
    )
    oversized_df = directory.shards().filter("oversized OR shard_bytes > 100")
    assert_same_rows(
        oversized_df.select("shard_bytes", "oversized"), [(500, True), (150, True)]
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, ["x" * 50] * 40 + [None, "", "y" * 100_000])
    directory = build_directory(docs_df, "doc_id", F.octet_length("text"), limit=400)
    written_df = write_shards(docs_df, "doc_id", directory, str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard"), docs_df.drop("shard").collect())
    partition_dirs = [
        file.parent.name for file in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert sorted(partition_dirs) == sorted(
        f"shard={row.shard}" for row in directory.shards().collect()
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    directory = build_directory(empty_df, "doc_id", F.octet_length("text"))
    assert (
        directory.shards().isEmpty()
        and write_shards(
            empty_df, "doc_id", directory, str(tmp_path / "none")
        ).isEmpty()
    )


def test_document_shards_lists_every_stored_document(spark):
    folder = data_folder("sf0.001")
    expected_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.octet_length("text")
    )
    assert_same_rows(
        document_shards(spark, folder).select("doc_id", "n_bytes"),
        expected_df.collect(),
    )
