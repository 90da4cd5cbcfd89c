"""Toxicity scoring with two class-conditional Kneser-Ney language models.

One model is trained on words from toxic texts and the other on words from ordinary texts. Both are
character-level, so they generalise to unseen inflections and compounds. A text is scored by its
log-likelihood ratio per word.

Both models interpolate with shared lower orders, estimated from continuation counts over all examples.
The rarer an n-gram is, or the more evenly spread across classes, the more its counts shrink towards
the pooled counts. This keeps noise in the minority class from accumulating over a long text.
All counts are computed in Spark over the full training set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.bloom import BloomFilter, bloom_prefilter
from assayline.llm.workers import map_texts, sanitize_text
from assayline.operators.skew import (
    max_broadcast_rows,
    fits_broadcast,
    lookup_join,
    row_salt,
    union_by_name,
)
from assayline.runtime import truncate_lineage, eager_shuffle_cleanup

_WORD = re.compile(r"\w+")
# Sentinels for word start, word end and any character unseen after a context. None can occur in a word.
_START, _END, _UNSEEN = "^", "$", "?"
_CLASSES = ("toxic", "ordinary")
_NUM_CODE_POINTS = 0x110000
_WORD_CACHE_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Lookup key for an n-gram: the digest of its context and the code point of its last character.
_GRAM_KEY = "struct<context: bigint, character: bigint>"
_ARROW_GRAM_KEY = pa.struct({"context": pa.int64(), "character": pa.int64()})
_PACKED_GRAM_KEY = np.dtype([("context", "<i8"), ("character", "<i4")])
# Ratios that are not broadcast are split into shards of about this many rows. Each task loads one shard.
_SHARD_ROWS = 1 << 21
# N-grams are hash-bucketed by their stem: the last _STEM characters of their context.
_STEM, _BUCKETS = 3, 1024


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for n-grams of up to ``order`` characters, with an absolute ``discount``.

    An n-gram's per-class counts get full weight if it is ``min_ratio`` times as frequent in toxic texts
    and its G statistic reaches ``min_evidence`` (15 corresponds to p = 0.0001). Otherwise the weight is
    the product of the fractions of both thresholds reached, raised to the power of ``shrinkage``. N-grams
    typical of ordinary texts use pooled counts, so benign padding cannot offset toxic content.
    """

    order: int = 9
    discount: float = 0.75
    min_evidence: float = 15.0
    min_ratio: float = 20.0
    shrinkage: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic scorer over ``ratios``, which holds (gram, log_ratio, uses) wherever the two language models differ.

    ``uses`` is the frequency of the n-gram's context. It selects broadcast or sharded lookup and never affects scores.
    """

    ratios: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = float("-inf")

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Return each input row as the struct ``row``, with its per-word ``log_ratio`` and a ``score`` from 0 to 1.

        Texts that are null, empty or contain no words have log ratio 0, like any text without evidence.
        The most frequent contexts are broadcast, up to the size limit. The rest use an equivalent sharded lookup.
        """
        common, rare, num_shards = _split_common_and_rare(self.ratios)
        table = documents.sparkSession.sparkContext.broadcast(
            _RatioTable.collect(common, rare, num_shards, self.order)
        )
        sums = map_texts(
            text_col, lambda texts: table.value.sums(texts), _RatioTable.SUMS
        ).alias("sums")
        aliases = {f"column{i}": name for i, name in enumerate(documents.columns)}
        if num_shards:
            digest = F.unhex(F.md5(sanitize_text(text_col))).alias("digest")
            totals = _add_rare_gram_ratios(
                documents.select(digest, sums), rare, num_shards
            )
            with_totals = lookup_join(
                documents.select(digest, "*").toDF("digest", *aliases), totals, "digest"
            )
        else:
            with_totals = (
                documents.select(sums, "*")
                .toDF("sums", *aliases)
                .select(*aliases, "sums.*")
            )
        with_ratio = with_totals.select(
            *aliases,
            (F.col("total") / F.greatest("words", F.lit(1))).alias("log_ratio"),
        )
        logit = self.slope * _scale_log_ratio(F.col("log_ratio")) + self.intercept
        # Build the struct last so Spark can prune unused columns before the join.
        row = F.struct(*(F.col(alias).alias(name) for alias, name in aliases.items()))
        return with_ratio.select(
            row.alias("row"), "log_ratio", (1 / (1 + F.exp(-logit))).alias("score")
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> ToxicityModel:
    """Fit both language models and the logistic calibration of their log ratio on all labelled documents.

    ``labels`` maps keys to 1 (toxic) or 0. Null keys and labels are ignored, and a key with conflicting
    labels is toxic. With no toxic examples every score is 0; with only toxic examples it is above 0.5.
    """
    doc_labels = labels.select(
        F.col(key).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = truncate_lineage(
        doc_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    texts = documents.select(F.col(key).alias("id"), F.col(text_col).alias("text"))
    if fits_broadcast(doc_labels):
        doc_labels = F.broadcast(doc_labels)
        texts = texts.join(doc_labels, "id", "left_semi")
    else:
        texts = bloom_prefilter(texts, doc_labels, "id")
    with eager_shuffle_cleanup(documents.sparkSession):
        counts = truncate_lineage(
            _gram_counts(texts.join(doc_labels, "id"), smoothing.order)
        )
        model = ToxicityModel(
            truncate_lineage(_log_ratios(counts, smoothing)), smoothing.order
        )

        # The evidence is log-scaled, so rounding yields only a few hundred bins regardless of the number of examples.
        evidence = F.round(_scale_log_ratio(F.col("log_ratio")), 1)
        examples = (
            model.score(texts).select("row.id", "log_ratio").join(doc_labels, "id")
        )
        histogram = (
            examples.groupBy(evidence).agg(F.count_if("toxic"), F.count("*")).collect()
        )
    slope, intercept = _fit_logistic_curve(
        np.array(sorted(histogram), float).reshape(-1, 3)
    )
    return replace(model, slope=slope, intercept=intercept)


class _RatioIndex:
    """In-memory index of log ratios on a worker, sorted by 64-bit n-gram digest."""

    def __init__(self, rows: pa.Table):
        # Append a zero-ratio sentinel so that binary search always returns a valid index.
        digests = np.append(rows["key"].to_numpy(), np.iinfo(np.int64).max)
        ratios = np.append(rows["log_ratio"].to_numpy(), np.float32(0))
        sort_order = np.argsort(digests)
        self.digests = digests[sort_order]
        self.ratios = ratios[sort_order]

    @staticmethod
    def columns() -> list[Column]:
        return [
            F.col("context").bitwiseXOR(F.col("character")).alias("key"),
            F.col("log_ratio"),
        ]

    def rate(
        self, contexts: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's log ratio given its context, and the indices of unknown contexts (ratio 0)."""
        ratios, missing = self._find(contexts ^ characters)
        unseen = np.flatnonzero(missing)
        ratios[unseen], missing = self._find(contexts[unseen] ^ ord(_UNSEEN))
        return ratios, unseen[missing]

    def _find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's log ratio (0 if missing) and a mask of the missing n-grams."""
        distinct, inverse = np.unique(digests, return_inverse=True)
        indices = np.searchsorted(self.digests, distinct)[inverse]
        missing = self.digests[indices] != digests
        return np.where(missing, 0, self.ratios[indices]), missing


@dataclass
class _RatioTable:
    """Model state broadcast to every worker: the ``common`` ratios and a cache of recently scored words.

    ``rare_contexts`` is a Bloom filter that selects which remaining n-grams to look up in the ``shards``.
    """

    ROW_BYTES = 12
    SUMS = "struct<total: double, words: bigint, rare: array<binary>>"

    common: _RatioIndex
    rare_contexts: BloomFilter | None
    shards: int
    order: int
    by_word: dict[str, float] = field(default_factory=dict)
    rare_by_word: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def collect(
        cls, common: DataFrame, rare: DataFrame, num_shards: int, order: int
    ) -> _RatioTable:
        rare_contexts = (
            BloomFilter.collect(rare, F.col("context")) if num_shards else None
        )
        return cls(
            _RatioIndex(common.select(_RatioIndex.columns()).toArrow()),
            rare_contexts,
            num_shards,
            order,
        )

    def sums(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``total`` log ratio over common n-grams, its number of ``words`` and its ``rare`` n-grams."""
        if len(self.by_word) > _WORD_CACHE_SIZE:
            self.by_word.clear()
            self.rare_by_word.clear()
        word_lists = list(_split(texts))
        rare_cache = self.rare_by_word
        if uncached_words := list(set().union(*word_lists).difference(self.by_word)):
            self._rate_words(uncached_words)
        totals = pa.array(
            [sum(map(self.by_word.get, words)) for words in word_lists], pa.float64()
        )
        rare = [
            b"".join(filter(None, map(rare_cache.get, words))) if rare_cache else b""
            for words in word_lists
        ]
        columns = [
            totals,
            pa.array(map(len, word_lists), pa.int64()),
            self._by_shard(rare),
        ]
        return pa.StructArray.from_arrays(columns, ["total", "words", "rare"])

    def _by_shard(self, rare: list[bytes]) -> pa.Array:
        """Partition each text's packed n-grams into one lookup request per shard."""
        grams = np.frombuffer(b"".join(rare), _PACKED_GRAM_KEY)
        text_indices = np.repeat(
            np.arange(len(rare)), [len(packed) // grams.itemsize for packed in rare]
        )
        request_ids = text_indices * self.shards + grams["context"] % self.shards
        requests = _pack_gram_requests(grams, request_ids, len(rare) * self.shards)
        return pa.ListArray.from_arrays(
            np.arange(len(rare) + 1) * self.shards, pa.array(requests, pa.binary())
        )

    def _rate_words(self, words: list[str]) -> None:
        codes = _code_points(_START + (_END + _START).join(words) + _END)
        is_start = codes == ord(_START)
        starts = np.flatnonzero(is_start)
        positions = np.flatnonzero(~is_start)
        word_indices = np.cumsum(is_start)[positions] - 1
        contexts = _context_digests(
            codes,
            positions,
            np.minimum(positions - starts[word_indices], self.order - 1),
        )
        characters = codes[positions]
        ratios, unknown = self.common.rate(contexts, characters)
        if self.rare_contexts is not None:
            rare_indices = unknown[self.rare_contexts.may_hold(contexts[unknown])]
            grams = np.empty(len(rare_indices), _PACKED_GRAM_KEY)
            grams["context"], grams["character"] = (
                contexts[rare_indices],
                characters[rare_indices],
            )
            requests = zip(
                words,
                _pack_gram_requests(grams, word_indices[rare_indices], len(words)),
            )
            self.rare_by_word.update(
                (word, request) for word, request in requests if request
            )
        self.by_word.update(zip(words, np.bincount(word_indices, ratios).tolist()))


def _pack_gram_requests(
    grams: np.ndarray, request_ids: np.ndarray, count: int
) -> list[bytes]:
    """Group n-grams by request id and serialise them into ``count`` byte strings, one per request."""
    packed = grams[np.argsort(request_ids, kind="stable")].tobytes()
    ends = (
        np.cumsum(np.bincount(request_ids, minlength=count)) * grams.itemsize
    ).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


def _split_common_and_rare(ratios: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return (context, character, log_ratio) for the top contexts that fit a broadcast, the rest, and its shard count."""
    # Frequency bands are log-scaled, so there are only a few hundred regardless of model size.
    band = F.floor(8 * F.log1p("uses")).alias("band")
    key = map_texts("gram", _gram_keys, _GRAM_KEY).alias("key")

    def with_keys(rows: DataFrame) -> DataFrame:
        return rows.select(key, F.col("log_ratio").cast("float")).select(
            "key.*", "log_ratio"
        )

    band_sizes = sorted(ratios.groupBy(band).count().collect(), reverse=True)
    capacity = max_broadcast_rows(_RatioTable.ROW_BYTES)
    remaining = sum(size for _, size in band_sizes)
    for band_id, size in band_sizes:
        if size > capacity:
            return (
                with_keys(ratios.filter(band > band_id)),
                with_keys(ratios.filter(band <= band_id)),
                ceil(remaining / _SHARD_ROWS),
            )
        capacity = capacity - size
        remaining = remaining - size
    return with_keys(ratios), with_keys(ratios.limit(0)), 0


def _add_rare_gram_ratios(
    texts: DataFrame, rare: DataFrame, num_shards: int
) -> DataFrame:
    """Add the ``rare`` ratios to each text's partial ``sums`` and return (digest, total, words).

    Each text sends at most one lookup request per shard and gets one partial sum back. Shards are replicated
    to use all cores. Duplicate texts scale ``total`` and ``words`` equally, so their quotient is unchanged.
    """
    num_replicas = ceil(texts.sparkSession.sparkContext.defaultParallelism / num_shards)
    is_first_shard = F.col("shard") == 0
    exploded = texts.select(
        "digest",
        "sums.total",
        "sums.words",
        F.posexplode("sums.rare").alias("shard", "grams"),
    )
    requests = exploded.filter(is_first_shard | (F.length("grams") > 0)).select(
        "shard",
        F.pmod(row_salt(["digest"]), F.lit(num_replicas)).alias("replica"),
        "digest",
        "grams",
        *(
            F.when(is_first_shard, F.col(name)).otherwise(0).alias(name)
            for name in ("total", "words")
        ),
    )
    replicated_ratios = rare.select(
        F.pmod("context", F.lit(num_shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("replica"),
        *_RatioIndex.columns(),
    )
    partial_sums = (
        union_by_name(requests, replicated_ratios)
        .repartitionById(
            num_shards * num_replicas,
            (F.col("shard") * num_replicas + F.col("replica")).cast("int"),
        )
        .drop("shard", "replica")
        .sortWithinPartitions(F.col("key").isNull())
        .mapInArrow(_score_gram_requests, "digest binary, total double, words bigint")
    )
    return partial_sums.groupBy("digest").agg(
        *(F.sum(name).alias(name) for name in ("total", "words"))
    )


def _score_gram_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index a shard's ratios, which must come first, then stream the requests and add their ratios to their totals."""
    ratio_batches = []
    for batch in batches:
        ratio_batches.append(batch.select(["key", "log_ratio"]).drop_null())
        if batch["key"].null_count:
            break
    else:
        return
    index = _RatioIndex(pa.Table.from_batches(ratio_batches))
    ratio_batches.clear()
    for rows in chain([batch.filter(batch["key"].is_null())], batches):
        grams = np.frombuffer(b"".join(rows["grams"].to_pylist()), _PACKED_GRAM_KEY)
        row_indices = np.repeat(
            np.arange(len(rows)),
            pc.binary_length(rows["grams"]).to_numpy() // grams.itemsize,
        )
        ratios, _ = index.rate(grams["context"], grams["character"])
        totals = rows["total"].to_numpy() + np.bincount(row_indices, ratios, len(rows))
        yield pa.record_batch(
            {"digest": rows["digest"], "total": totals, "words": rows["words"]}
        )


def _gram_keys(grams: pa.Array) -> pa.Array:
    codes = _code_points("".join(grams.to_pylist()))
    lengths = pc.utf8_length(grams).to_numpy()
    last_positions = np.cumsum(lengths) - 1
    contexts = _context_digests(codes, last_positions, lengths - 1)
    return pa.StructArray.from_arrays(
        [contexts, codes[last_positions]], _ARROW_GRAM_KEY.names
    )


def _context_digests(
    codes: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit digest of the ``lengths[i]`` code points preceding each ``positions[i]``."""
    # A digest stays 0 until its context begins, so it does not depend on the lengths of the other contexts.
    digests = np.zeros(len(positions), np.uint64)
    for offset in range(lengths.max(), 0, -1):
        digests ^= (
            codes.take(positions - offset, mode="clip") * (offset <= lengths)
        ).view(np.uint64)
        for shift in (32, 29):
            digests *= _HASH_MULTIPLIER
            digests ^= digests >> shift
    return digests.view(np.int64)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _gram_counts(examples: DataFrame, order: int) -> DataFrame:
    """Return (gram, toxic, ordinary) counts, deduplicating words per example so one text cannot make a word toxic."""
    words = (
        examples.select("toxic", F.explode(_extract_words("text", set)).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
    )
    grams = words.select(
        F.explode(_char_ngrams("word", order)).alias("gram"), *_CLASSES
    )
    return grams.groupBy("gram").agg(*(F.sum(name).alias(name) for name in _CLASSES))


def _log_ratios(counts: DataFrame, smoothing: SmoothingConfig) -> DataFrame:
    """Compute log P(toxic) - log P(ordinary) for each character after a context in which the two models differ."""
    # A context has at most one row per character, so window partitions are bounded by the alphabet size.
    context_window = Window.partitionBy("context")
    context_frequency = F.sum("pooled").over(context_window).alias("uses")
    grams = (
        _class_counts(counts, smoothing)
        .withColumn("context", _context("gram"))
        .withColumn("differs", F.max("distinctive").over(context_window))
        .filter("differs")
        .select(
            "gram",
            "context",
            context_frequency,
            *(
                _discounted_probability(name, context_window, smoothing).alias(name)
                for name in _CLASSES
            ),
        )
    )
    grams = truncate_lineage(grams)
    p_toxic, p_ordinary = (
        F.col(name)["own"] + F.col(name)["spare"] * F.col("shared") for name in _CLASSES
    )
    seen = _shared_backoff_probabilities(grams, counts, smoothing).select(
        "gram", F.log(p_toxic / p_ordinary), "uses"
    )
    unseen = grams.groupBy(_unseen_gram(F.col("context"))).agg(
        F.log(F.max("toxic.spare") / F.max("ordinary.spare")), F.max("uses")
    )
    return union_by_name(
        seen.toDF("gram", "log_ratio", "uses"), unseen.toDF("gram", "log_ratio", "uses")
    )


def _class_counts(counts: DataFrame, smoothing: SmoothingConfig) -> DataFrame:
    """Scale class counts to the pooled total and shrink them towards the pooled counts; ``distinctive`` if they differ."""
    totals = counts.agg(*(F.sum(name) for name in _CLASSES)).first()
    pooled = F.col("toxic") + F.col("ordinary")
    if not all(totals):
        return counts.withColumns({"distinctive": F.lit(False), "pooled": pooled})
    scaled = {
        name: F.col(name) * (sum(totals) / total)
        for name, total in zip(_CLASSES, totals)
    }
    g_statistic = 2 * sum(
        F.coalesce(F.col(name) * F.log(scaled[name] / pooled), F.lit(0.0))
        for name in _CLASSES
    )
    excess = scaled["toxic"] - scaled["ordinary"]
    ratio_factor = F.least(
        F.try_divide(excess, max(smoothing.min_ratio - 1, 0) * scaled["ordinary"]),
        F.lit(1.0),
    )
    evidence_factor = F.least(
        F.try_divide(F.abs(g_statistic), F.lit(smoothing.min_evidence)), F.lit(1.0)
    )
    weight = F.when(
        excess > 0, (ratio_factor * evidence_factor) ** smoothing.shrinkage
    ).otherwise(0)
    weighted = counts.withColumn("weight", weight)
    shrunk_counts = [
        (pooled + F.col("weight") * (scaled[name] - pooled)).alias(name)
        for name in _CLASSES
    ]
    return weighted.select(
        "gram",
        (F.col("weight") > 0).alias("distinctive"),
        pooled.alias("pooled"),
        *shrunk_counts,
    )


def _shared_backoff_probabilities(
    grams: DataFrame, counts: DataFrame, smoothing: SmoothingConfig
) -> DataFrame:
    """Add ``shared`` to ``grams``: the probability of the last character, interpolated over all lower orders.

    Lower orders use continuation counts: the number of distinct preceding characters across all examples. An n-gram's
    long suffixes, and all others with the same context, share its stem, so they are counted in its bucket without a shuffle.
    """
    suffix = F.right("gram", F.lit(_STEM + 1))
    low_order = _low_order_probabilities(
        truncate_lineage(counts.select(suffix.alias("gram")).distinct()), smoothing
    ).toDF("tail", "lower")
    buckets = counts.select(
        "gram",
        F.pmod(F.xxhash64(F.left(suffix, F.lit(_STEM))), F.lit(_BUCKETS)).alias(
            "bucket"
        ),
    )
    high_order = buckets.groupBy("bucket").applyInArrow(
        lambda rows: _high_order_probabilities(
            rows["gram"].combine_chunks(), smoothing
        ),
        "gram string, own double, spare double",
    )
    joined = lookup_join(
        grams.join(high_order, "gram").withColumn("tail", suffix),
        low_order,
        "tail",
        "inner",
    )
    return joined.select(
        *grams.columns, (F.col("own") + F.col("spare") * F.col("lower")).alias("shared")
    )


def _high_order_probabilities(grams: pa.Array, smoothing: SmoothingConfig) -> pa.Table:
    """Interpolate the lower orders above the stem length into a probability (``own``) and backoff weight (``spare``)."""
    probs = np.zeros(len(grams))
    backoff = np.ones(len(grams))
    lengths = pc.utf8_length(grams).to_numpy()
    for length in range(_STEM + 1, lengths.max()):
        is_longer = lengths > length
        extensions = pc.utf8_slice_codeunits(
            grams.filter(is_longer), -length - 1
        ).dictionary_encode()
        suffixes = pc.utf8_slice_codeunits(extensions.dictionary, 1).dictionary_encode()
        contexts = (
            pc.utf8_slice_codeunits(suffixes.dictionary, 0, length - 1)
            .dictionary_encode()
            .indices.to_numpy()
        )
        continuations = np.bincount(suffixes.indices.to_numpy())
        suffix_ids = suffixes.indices.take(extensions.indices).to_numpy()
        total = np.bincount(contexts, continuations)[contexts[suffix_ids]]
        weight = (
            smoothing.discount * np.bincount(contexts)[contexts[suffix_ids]] / total
        )
        probs[is_longer] = (
            np.maximum(continuations[suffix_ids] - smoothing.discount, 0) / total
            + weight * probs[is_longer]
        )
        backoff[is_longer] *= weight
    return pa.table({"gram": grams, "own": probs, "spare": backoff})


def _low_order_probabilities(
    short_grams: DataFrame, smoothing: SmoothingConfig
) -> DataFrame:
    """Return (gram, shared) probabilities for short n-gram suffixes, whose counts span multiple buckets."""
    extensions = (
        short_grams.select(F.explode(_suffixes("gram", 1)).alias("ending"))
        .filter(F.length("ending") > 1)
        .distinct()
    )
    continuations = extensions.groupBy(
        F.substring("ending", 2, smoothing.order).alias("ending")
    ).count()
    discounted = _discounted_probability(
        "count", Window.partitionBy(_context("ending")), smoothing
    )
    suffixes = short_grams.select(
        "gram", F.explode(_suffixes("gram", 2)).alias("ending")
    )
    shortest_first = F.sort_array(
        F.collect_list(F.struct(F.length("ending"), "level"))
    )["level"]
    interpolated = F.aggregate(
        shortest_first,
        F.lit(1 / _NUM_CODE_POINTS),
        lambda acc, x: x["own"] + x["spare"] * acc,
    )
    suffix_probs = continuations.select("ending", discounted.alias("level"))
    return (
        lookup_join(suffixes, suffix_probs, "ending", "inner")
        .groupBy("gram")
        .agg(interpolated.alias("shared"))
    )


def _discounted_probability(
    count: str, context_window: Window, smoothing: SmoothingConfig
) -> Column:
    """Return a struct of an n-gram's discounted probability (``own``) and its context's backoff weight (``spare``)."""
    total = F.sum(count).over(context_window)
    prob = F.try_divide(
        F.greatest(F.col(count) - smoothing.discount, F.lit(0.0)), total
    )
    backoff = F.try_divide(
        F.sum(F.least(F.col(count), F.lit(smoothing.discount))).over(context_window),
        total,
    )
    return F.struct(
        F.coalesce(prob, F.lit(0.0)).alias("own"),
        F.coalesce(backoff, F.lit(1.0)).alias("spare"),
    )


def _fit_logistic_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept to (evidence, toxic count, total count) rows using Newton's method.

    A small L2 penalty keeps both finite when the classes are perfectly separable.
    """
    evidence, n_toxic, n_total = histogram.T
    if not n_toxic.any():
        return 0.0, float("-inf")
    features = np.column_stack([evidence, np.ones_like(evidence)])
    penalty = np.diag([0.1, 0.1])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (n_toxic - n_total * probs) - penalty @ coefficients
        step = np.linalg.solve(
            features.T * (n_total * probs * (1 - probs)) @ features + penalty, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _scale_log_ratio(log_ratio: Column) -> Column:
    """Rescale the log ratio so it is linear up to about 0.01 per word and logarithmic beyond."""
    return F.asinh(log_ratio * 100)


def _split(texts: pa.Array) -> Iterator[list[str]]:
    return (_WORD.findall(text.lower()) for text in texts.to_pylist())


def _extract_words(text_col: str, collection_type: type[list] | type[set]) -> Column:
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(collection_type(words)) for words in _split(texts)],
            pa.list_(pa.string()),
        )

    return map_texts(text_col, tokenize, "array<string>")


def _char_ngrams(word_col: str, order: int) -> Column:
    """Return one n-gram per character of the word and its end marker, with up to ``order - 1`` symbols of context."""
    padded = F.concat(F.lit(_START), word_col, F.lit(_END))
    lengths = F.filter(
        F.lit(list(range(2, order))).cast("array<int>"),
        lambda length: length <= F.length(padded),
    )
    full_order_grams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order}}}))."))
    return F.concat(
        F.transform(lengths, lambda length: F.left(padded, length)), full_order_grams
    )


def _suffixes(gram: str, min_start: int) -> Column:
    return F.transform(
        F.sequence(F.lit(min_start), F.length(gram)),
        lambda start: F.substr(gram, start),
    )


def _context(gram: str) -> Column:
    return F.left(gram, F.length(gram) - 1)


def _unseen_gram(context: Column) -> Column:
    return F.concat(context, F.lit(_UNSEEN))
