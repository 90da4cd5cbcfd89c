"""URL filtering by a list of host and path rules, and by association rules mined from labelled URLs.

FP-growth finds the URL token sets associated with a verdict. Non-redundant rules that meet the
support and confidence thresholds are matched through an inverted index.
Everything here is DataFrame code that runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.skew import (
    broadcast_if_small,
    lookup_join,
    get_shuffle_partitions,
    union_by_name,
)
from assayline.runtime import truncate_lineage

ALLOW, BLOCK = "allow", "block"

# Capture groups: the host, path and query of a URL, after its first "://".
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
# FP-growth enumerates every subset of a frequent itemset, which is tractable up to this many items.
_MAX_BASKET_WIDTH = 14
# Rules of up to this many tokens are generated even if shorter ones already classify every example.
_MAX_UNPRUNED_SIZE = 3


@dataclass(frozen=True)
class MiningConfig:
    """Rule thresholds: ``min_support`` (fraction of examples), ``min_examples`` (count) and ``min_confidence``.

    A rule can have any number of tokens, and is counted over all tokens of all examples.
    """

    min_support: float = 0.01
    min_examples: int = 3
    min_confidence: float = 0.9


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if absent."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return the distinct lower-cased alphanumeric tokens, prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(tokenize(1, "host:"), tokenize(2, "path:"), tokenize(3, "query:"))
    )


def create_rule_list(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a (rule, verdict) DataFrame from a small mapping such as ``{"example.org/ads/": "block"}``."""
    rules, values = (
        F.lit(list(items)).cast("array<string>")
        for items in (verdicts, verdicts.values())
    )
    return spark.range(1).select(
        F.explode(F.map_from_arrays(rules, values)).alias("rule", "verdict")
    )


def apply_listed_rules(
    pages: DataFrame, listed_rules: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Return (url, rule, verdict) for each distinct URL that matches one of ``listed_rules`` (rule, verdict).

    A rule is a host followed by a path prefix. It matches that host and its subdomains if the URL's
    path starts with the prefix. The longest rule takes precedence, and ties resolve to block.
    """
    rules = listed_rules.dropna().select(
        "rule",
        "verdict",
        F.substring_index("rule", "/", 1).alias("domain"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("path"),
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *(
            F.substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        )
    )
    return (
        _distinct_urls(pages, url_col)
        .withColumn("host", url_host("url"))
        .select("url", F.explode(F.array_distinct(domains)).alias("domain"))
        .join(broadcast_if_small(rules, 2 * F.octet_length("rule") + 64), "domain")
        .filter(F.startswith(url_path("url"), "path"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules (tokens, verdict, confidence, support, index_token) from ``examples`` (url, verdict).

    Examples are deduplicated, and those without a URL or a verdict of allow or block are ignored.
    A rule is pruned if removing one token gives a rule that is at least as confident.
    ``index_token`` is a rule's least frequent token.
    """
    valid_examples = (
        examples.select("url", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    valid_examples = truncate_lineage(valid_examples.distinct())
    example_count = valid_examples.count()
    min_count = max(ceil(config.min_support * example_count), config.min_examples, 1)
    token_rows = valid_examples.select(
        "url", "verdict", F.explode(url_tokens("url")).alias("token")
    )
    frequent_tokens = (
        token_rows.groupBy("token")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= min_count)
    )
    frequent_tokens = broadcast_if_small(
        truncate_lineage(frequent_tokens), F.octet_length("token") + 64
    )

    items = F.array_append(F.collect_list("token"), F.col("verdict")).alias("items")
    baskets = truncate_lineage(
        token_rows.join(frequent_tokens, "token")
        .groupBy("url", "verdict")
        .agg(items)
        .select("items")
    )
    if baskets.filter(F.size("items") > _MAX_BASKET_WIDTH).count() < min_count:
        verdict_counts = _verdict_counts(
            truncate_lineage(_frequent_itemsets(baskets, min_count))
        )
    else:
        verdict_counts = _levelwise_verdict_counts(baskets, min_count)
    confidence = F.col("hits") / F.col("freq")
    support = F.col("hits") / example_count
    rules = verdict_counts.select(
        "tokens", "verdict", confidence.alias("confidence"), support.alias("support")
    )
    return (
        _drop_redundant_rules(
            truncate_lineage(rules.filter(F.col("confidence") >= config.min_confidence))
        )
        .withColumn("token", F.explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy(*rules.columns)
        .agg(F.min(F.struct("uses", "token"))["token"].alias("index_token"))
    )


def apply_mined_rules(
    pages: DataFrame, mined_rules: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Return (url, tokens, verdict, confidence) for each distinct URL that contains all tokens of a mined rule.

    A URL is joined only to the rules indexed under one of its tokens. Matches are ranked by
    confidence, then support, and ties resolve to block.
    """
    rule_index = broadcast_if_small(
        truncate_lineage(mined_rules), 2 * F.octet_length(F.to_json("tokens")) + 64
    )
    return (
        _distinct_urls(pages, url_col)
        .withColumn("present", url_tokens("url"))
        .withColumn("index_token", F.explode("present"))
        .join(rule_index, "index_token")
        .filter(F.size(F.array_except("tokens", "present")) == 0)
        .groupBy("url")
        .agg(
            F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("best")
        )
        .select("url", "best.tokens", "best.verdict", "best.confidence")
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, mined_tokens and confidence for each input row.

    Listed rules take precedence over mined rules, and the default verdict is allow. Null
    URLs and those without ``://`` have no host, path or tokens and are allowed.
    """
    page_urls = pages.select(
        F.col(key_col).alias("page_id"), F.col(url_col).alias("url")
    )
    listed_matches = apply_listed_rules(page_urls, listed_rules).withColumnRenamed(
        "verdict", "listed"
    )
    is_unlisted = F.col("rule").isNull()
    return lookup_join(
        page_urls,
        listed_matches.join(apply_mined_rules(page_urls, mined_rules), "url", "full"),
        "url",
    ).select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        F.coalesce("listed", "verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(is_unlisted, F.array_join("tokens", " ")).alias("mined_tokens"),
        F.when(is_unlisted, F.col("confidence")).alias("confidence"),
    )


def _frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return (items, freq) for every itemset that occurs in at least ``min_count`` baskets."""
    basket_count = baskets.count()
    if basket_count < min_count:
        return baskets.withColumn("freq", F.lit(0).cast("bigint")).limit(0)
    # FPGrowth rounds the minimum count up, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=get_shuffle_partitions(baskets),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("items"), "freq"
    )


def _verdict_counts(itemsets: DataFrame) -> DataFrame:
    """Return (tokens, verdict, hits, freq) for each frequent itemset made up of tokens and a verdict."""
    verdicts = F.lit([ALLOW, BLOCK])
    labelled_itemsets = itemsets.select(
        F.array_except("items", verdicts).alias("tokens"),
        F.explode(F.array_intersect("items", verdicts)).alias("verdict"),
        F.col("freq").alias("hits"),
    )
    return labelled_itemsets.join(itemsets.toDF("tokens", "freq"), "tokens")


def _levelwise_verdict_counts(baskets: DataFrame, min_count: int) -> DataFrame:
    """Compute (tokens, verdict, hits, freq) by level-wise search, for baskets with too many subsets to enumerate.

    Each token must exclude a counterexample, or the itemset and all its supersets are redundant.
    The search stops when no candidates remain, or when every example matches a rule without counterexamples.
    In the latter case longer rules may exist, but none could have higher confidence for any example.
    """
    basket_tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK]))).alias(
        "present"
    )
    uncovered = truncate_lineage(
        baskets.groupBy(basket_tokens, F.element_at("items", -1).alias("label")).count()
    )
    candidates = uncovered.withColumn("tokens", F.array().cast("array<string>"))
    next_tokens = F.filter(
        "present", lambda token: token > F.coalesce(F.array_max("tokens"), F.lit(""))
    )
    extended_tokens = F.explode(
        F.transform(next_tokens, lambda token: F.array_append("tokens", token))
    )
    label_counts = (
        F.sum(F.when(F.col("label") == verdict, F.col("count")))
        for verdict in (ALLOW, BLOCK)
    )
    counts_by_verdict = F.map_from_arrays(
        F.lit([ALLOW, BLOCK]), F.array(*label_counts)
    ).alias("by_verdict")
    error_count = F.col("freq") - F.col("hits")
    levels = []
    while True:
        candidates = candidates.withColumn("tokens", extended_tokens)
        itemsets = candidates.groupBy("tokens").agg(
            counts_by_verdict, F.sum("count").alias("freq")
        )
        itemsets = itemsets.select(
            "tokens", F.explode("by_verdict").alias("verdict", "hits"), "freq"
        )
        itemsets = itemsets.filter(F.col("hits") >= min_count)
        if levels:
            parent_rules = levels[-1].select(
                F.col("tokens").alias("shorter"), "verdict", error_count.alias("known")
            )
            with_parents = lookup_join(
                itemsets.withColumn("shorter", _leave_one_out_subsets()),
                parent_rules,
                ["shorter", "verdict"],
                "inner",
            )
            improvement_counts = (
                with_parents.filter(error_count < F.col("known"))
                .groupBy(*itemsets.columns)
                .count()
            )
            itemsets = improvement_counts.filter(
                F.col("count") == F.size("tokens")
            ).drop("count")
        levels.append(truncate_lineage(itemsets))
        retained_itemsets = (
            levels[-1].groupBy("tokens").agg((F.min(error_count) == 0).alias("certain"))
        )
        candidates = candidates.join(
            broadcast_if_small(
                retained_itemsets, 2 * F.octet_length(F.to_json("tokens")) + 64
            ),
            "tokens",
        )
        covered = candidates.filter("certain").select("present").distinct()
        uncovered = truncate_lineage(uncovered.join(covered, "present", "left_anti"))
        if (
            retained_itemsets.filter("NOT certain").isEmpty()
            or len(levels) >= _MAX_UNPRUNED_SIZE
            and uncovered.isEmpty()
        ):
            return union_by_name(*levels)
        candidates = candidates.filter("NOT certain").drop("certain")


def _leave_one_out_subsets() -> Column:
    return F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_rules = rules.select(
        F.col("tokens").alias("shorter"), "verdict", F.col("confidence").alias("known")
    )
    with_parents = lookup_join(
        rules.withColumn("shorter", _leave_one_out_subsets()),
        parent_rules,
        ["shorter", "verdict"],
        "inner",
    )
    redundant = with_parents.filter(F.col("known") >= F.col("confidence")).select(
        "tokens", "verdict"
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _distinct_urls(pages: DataFrame, url_col: str) -> DataFrame:
    return pages.select(F.col(url_col).alias("url")).dropna().distinct()


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, group)
