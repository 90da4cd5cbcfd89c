"""Cluster documents into classes of near duplicates.

Buckets are never expanded into all pairs or truncated:

1. Exact duplicates are reduced to the document with the smallest ID, and only that one is searched.
2. Each text is aligned with the pivot (smallest ID) of each of its Order MinHash buckets.
   This resolves a group of near duplicates of any size in linear time.
3. A bucket that still spans several classes may contain matches that do not involve its pivot. Its texts
   are indexed by their rare k-mers (prefix filtering), which rules out those that only share boilerplate
   without pairing them. The rest are aligned with the most central text for each k-mer, also in linear time.
4. All remaining cross-class candidates from this exact index are aligned too, unless their parity
   bitmaps already prove that they cannot reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.near_duplicates.alignment import ROUNDING_TOLERANCE, aligned_pairs
from assayline.llm.near_duplicates.components import connected_components
from assayline.llm.near_duplicates.sketches import OrderMinHash
from assayline.llm.workers import sanitize_text
from assayline.operators.skew import (
    broadcast_if_small,
    top_n_per_group,
    lookup_join,
    repartition_for_fanout,
    union_by_name,
)
from assayline.runtime import truncate_lineage

SIMILARITY_THRESHOLD = 0.8

_TEXTS_PER_SALT = 256
_INDEX_ENTRY_COLUMNS = ("id", "class_id", "rank", "size")


def near_duplicate_classes(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = SIMILARITY_THRESHOLD,
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest key in its connected component.

    Two documents match if the shingles matched by aligning their full texts make up at least
    ``threshold`` of the union of their shingles. This edit similarity equals the Jaccard similarity
    when shared passages appear in the same order, and is lower otherwise.

    Texts shorter than a shingle only match exact duplicates, and null, empty and blank texts form one
    class. Rows with the same key are one document, which can match through any of its texts; ``n_rows``
    counts those rows. Rows with a null key are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    corpus_df = documents.select(
        F.col(key).alias("id"), F.col(text).alias("text")
    ).dropna(subset="id")
    sketches_df = truncate_lineage(
        corpus_df.select("id", method.sketch("text").alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    unique_sketches_df = sketches_df.groupBy("digest").agg(
        F.min("id").alias("pivot"), F.first("buckets").alias("buckets")
    )

    members_df = truncate_lineage(_shared_buckets(unique_sketches_df))
    texts_df = truncate_lineage(
        corpus_df.join(
            broadcast_if_small(members_df.select("id").distinct()), "id", "left_semi"
        )
        .select(
            "id",
            F.xxhash64("text").alias("version"),
            sanitize_text("text").alias("text"),
        )
        .dropDuplicates(["id", "version"])
    )
    pivot_pairs_df = members_df.filter(F.col("id") != F.col("pivot"))
    components_df = connected_components(
        aligned_pairs(pivot_pairs_df, texts_df, method, threshold)
    )
    unresolved_df = texts_df.join(
        _texts_in_mixed_buckets(members_df, components_df), "id"
    )
    hashed_df = unresolved_df.withColumn("hashes", method.kmers("text")).select(
        "id", "version", "class_id", "hashes.*"
    )
    hashed_df = truncate_lineage(hashed_df.withColumn("size", F.size("kmers")))
    index_df = truncate_lineage(_rare_kmers(hashed_df, threshold))
    centre_matches_df = aligned_pairs(
        _pairs_with_centres(index_df, threshold), texts_df, method, threshold
    )
    components_df = connected_components(
        union_by_name(components_df, centre_matches_df)
    )
    relabelled_index_df = truncate_lineage(
        _with_class_id(index_df.drop("class_id"), components_df)
    )
    cross_class_pairs_df = _filter_by_bitmap_distance(
        _pairs_across_classes(relabelled_index_df, threshold), hashed_df, threshold
    )
    cross_class_matches_df = aligned_pairs(
        cross_class_pairs_df, texts_df, method, threshold
    )

    classes_df = connected_components(
        union_by_name(components_df, cross_class_matches_df, _copies(sketches_df))
    )
    row_counts_df = sketches_df.groupBy("id").agg(F.count("*").alias("n_rows"))
    return row_counts_df.join(classes_df, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("pivot", "id").alias("class_id"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = SIMILARITY_THRESHOLD,
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Deduplicate to one row per class from :func:`near_duplicate_classes`, preserving all columns.

    Keeps the row with the smallest key, breaking ties by text in ascending order.
    All rows with a null key are kept.
    """
    classes_df = near_duplicate_classes(documents, key, text, threshold, method)
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicates_df = truncate_lineage(
        classes_df.filter(~is_canonical | (F.col("n_rows") > 1))
    )
    keyed_df = documents.select(F.col(key).alias("doc_id"), F.struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    tied_keys_df = duplicates_df.filter(is_canonical).select("doc_id")
    if not tied_keys_df.isEmpty():
        tied_rows_df = keyed_df.join(
            broadcast_if_small(tied_keys_df), "doc_id", "left_semi"
        )
        deduplicated_df = union_by_name(
            deduplicated_df,
            top_n_per_group(
                tied_rows_df, ["doc_id"], [F.col("row")[text].asc_nulls_last()], 1
            ),
        )
    return deduplicated_df.select("row.*")


def _copies(sketches: DataFrame) -> DataFrame:
    """Return (pivot, id) edges from each exact duplicate to the smallest ID with the same digest."""
    groups_df = sketches.groupBy("digest").agg(
        F.min("id").alias("pivot"), F.count("*").alias("copies")
    )
    duplicate_groups_df = broadcast_if_small(
        truncate_lineage(groups_df.filter(F.col("copies") > 1)), 64
    )
    return sketches.join(duplicate_groups_df, "digest").select("pivot", "id")


def _shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return (bucket, id, pivot, members) for buckets that contain more than one text."""
    entries_df = unique_sketches.select(
        F.col("pivot").alias("id"), F.explode("buckets").alias("bucket")
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("members")
    )
    return entries_df.join(
        broadcast_if_small(truncate_lineage(buckets_df.filter(F.col("members") > 1))),
        "bucket",
    )


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = rows.join(broadcast_if_small(components), "id", "left")
    return joined_df.select(*rows.columns, F.coalesce("pivot", "id").alias("class_id"))


def _texts_in_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (id, class_id) for texts sharing a bucket with another class. Buckets of two are already fully compared."""
    labelled_df = _with_class_id(
        members.filter(F.col("members") > 2).select("bucket", "id"), components
    )
    mixed_buckets_df = (
        labelled_df.groupBy("bucket")
        .agg((F.min("class_id") != F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(labelled_df, mixed_buckets_df, "bucket", "left_semi")
        .select("id", "class_id")
        .distinct()
    )


def _pairs_with_centres(kmer_index: DataFrame, threshold: float) -> DataFrame:
    """Return (pivot, id) candidates pairing each text with the centre of each of its rare k-mers.

    A k-mer's centre is the text with the highest proportion of more frequent k-mers.
    """
    centres_df = kmer_index.groupBy("kmer").agg(
        F.max(F.struct(F.col("rank") / F.col("size"), *_INDEX_ENTRY_COLUMNS)).alias(
            "holder"
        )
    )
    probes_df = kmer_index.select(
        "kmer", F.struct(*_INDEX_ENTRY_COLUMNS).alias("seeker")
    )
    return _candidate_pairs(
        lookup_join(probes_df, centres_df, "kmer", "inner"), threshold
    )


def _pairs_across_classes(kmer_index: DataFrame, threshold: float) -> DataFrame:
    """Return (pivot, id) for every cross-class pair of texts that could reach the threshold.

    Texts in a k-mer's most frequent class are left off the probe side, so a large group of duplicates
    is never joined with itself. An entry is also pruned if it could not match even the shortest text
    for that k-mer. Frequent k-mers are salted.
    """
    kmer_stats_df = (
        kmer_index.groupBy("kmer", "class_id")
        .agg(F.count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("kmer")
        .agg(
            F.max(F.struct("count", "class_id"))["class_id"].alias("commonest"),
            F.ceil(F.sum("count") / _TEXTS_PER_SALT).alias("salts"),
            F.min("size").alias("shortest"),
        )
    )
    eligible_df = lookup_join(kmer_index, kmer_stats_df, "kmer", "inner").filter(
        F.col("rank") >= _min_shared_kmers("size", "shortest", threshold)
    )
    entry = F.struct(*_INDEX_ENTRY_COLUMNS)
    probes_df = eligible_df.filter(F.col("class_id") != F.col("commonest")).select(
        "kmer",
        entry.alias("seeker"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
    )
    postings_df = eligible_df.select(
        "kmer",
        entry.alias("holder"),
        F.pmod(F.xxhash64("id"), F.col("salts")).alias("salt"),
    )
    joined_df = repartition_for_fanout(probes_df, "kmer", "salt").join(
        repartition_for_fanout(postings_df, "kmer", "salt"), ["kmer", "salt"]
    )
    return _candidate_pairs(joined_df, threshold)


def _candidate_pairs(joined_entries: DataFrame, threshold: float) -> DataFrame:
    """Return (pivot, id) for joined index entries from different classes whose ranks allow enough shared k-mers."""
    return (
        joined_entries.filter(F.col("seeker.class_id") != F.col("holder.class_id"))
        .filter(
            F.least("seeker.rank", "holder.rank")
            >= _min_shared_kmers("seeker.size", "holder.size", threshold)
        )
        .select(
            F.least("seeker.id", "holder.id").alias("pivot"),
            F.greatest("seeker.id", "holder.id").alias("id"),
        )
    )


def _filter_by_bitmap_distance(
    pairs: DataFrame, hashed_texts: DataFrame, threshold: float
) -> DataFrame:
    """Keep the ``pairs`` (pivot, id) whose bitmap distance allows enough shared k-mers, with no false negatives."""
    bitmaps_df = hashed_texts.select("id", F.struct("size", "parities"))
    joined_df = lookup_join(
        lookup_join(pairs.distinct(), bitmaps_df.toDF("pivot", "one"), "pivot"),
        bitmaps_df.toDF("id", "other"),
        "id",
    )
    distance = _hamming_distance(F.col("one.parities"), F.col("other.parities"))
    max_shared_kmers = (F.col("one.size") + F.col("other.size") - distance) / 2
    return joined_df.filter(
        max_shared_kmers >= _min_shared_kmers("one.size", "other.size", threshold)
    ).select("pivot", "id")


def _hamming_distance(left: Column, right: Column) -> Column:
    """Compute the Hamming distance between two bitmaps after XOR-folding the wider one to the narrower width."""
    width = F.least(F.size(left), F.size(right))

    def xor_fold(words: Column, start: Column) -> Column:
        indices = F.sequence(start, F.size(words) - 1, width)
        return F.aggregate(
            indices, F.lit(0).cast("bigint"), lambda acc, i: acc.bitwiseXOR(words[i])
        )

    def add_word_distance(acc: Column, i: Column) -> Column:
        return acc + F.bit_count(xor_fold(left, i).bitwiseXOR(xor_fold(right, i)))

    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_word_distance)


def _min_shared_kmers(left_size: str, right_size: str, threshold: float) -> Column:
    """Return the minimum number of k-mers that texts of these sizes must share to reach the threshold."""
    return (F.col(left_size) + F.col(right_size)) * (
        threshold / (1 + threshold)
    ) - ROUNDING_TOLERANCE


def _rare_kmers(hashed_texts: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix-filter index in which similar texts from different classes are guaranteed to share a k-mer.

    A text shares at least ``threshold`` of its k-mers with any similar text. When the k-mers that occur in several
    classes are ranked by descending frequency, the rarest shared one therefore has ``rank >= threshold * size``.
    """
    kmers_df = hashed_texts.select(
        "id", "version", "class_id", "size", F.explode("kmers").alias("kmer")
    )
    cross_class_kmers_df = (
        kmers_df.groupBy("kmer")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("class_id") != F.max("class_id")).alias("crosses"),
        )
        .filter("crosses")
    )
    rank = F.row_number().over(
        Window.partitionBy("id", "version").orderBy(F.desc("frequency"), "kmer")
    )
    ranked_df = lookup_join(kmers_df, cross_class_kmers_df, "kmer", "inner").select(
        "kmer", "id", "class_id", "size", rank.alias("rank")
    )
    return ranked_df.filter(
        F.col("rank") >= F.col("size") * threshold - ROUNDING_TOLERANCE
    )
