"""Spark jobs that infer one wrapper per host from all its pages and apply the wrappers to extract text.

Inference never shuffles pages. Each task pre-aggregates its pages into partial wrappers, which are merged
first by host and salt and then by host, so a skewed host is spread across tasks. Each wrapper is stored in
full, split across rows as needed, and is sent to the tasks that apply it instead of being joined to every page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.extraction.main_text import main_text
from assayline.llm.extraction.markup import parse_page
from assayline.llm.extraction.wrappers import WrapperBuilder, Node
from assayline.llm.url_filter import url_host
from assayline.llm.workers import (
    SLICE_BYTES,
    SLICE_ROWS,
    prepare_workers,
    iter_slices,
    sanitize_text,
)
from assayline.operators.skew import (
    fits_broadcast,
    lookup_join,
    get_shuffle_partitions,
    union_by_name,
)
from assayline.runtime import truncate_lineage

_WRAPPER_SCHEMA = (
    "host string, part bigint, wrapper string, pages bigint, pattern string"
)
_PART_CHARS = 1 << 16
_NUM_SALTS = 64
# A task flushes its partial wrappers after this many pages from one host, to bound memory usage.
_PAGE_BATCH_SIZE = 4096


def infer_wrappers(
    pages_df: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Infer a ``wrapper`` for each ``host``, along with its ``pages`` count and a readable ``pattern``.

    Long wrappers and patterns are split across rows, numbered by ``part`` from 0.
    Pages whose URL is null or has no host are grouped under the empty host. Null HTML is treated as empty.
    """
    prepare_workers(pages_df.sparkSession)
    host_pages_df = pages_df.select(
        url_host(url_col).alias("host"), sanitize_text(html_col).alias("html")
    )
    wrappers_df = host_pages_df.mapInArrow(_generalise_pages, _WRAPPER_SCHEMA)
    for num_salts in (_NUM_SALTS, 1):
        salt_and_order_cols = (F.spark_partition_id() % num_salts).alias(
            "salt"
        ), F.monotonically_increasing_id().alias("written")
        salted_df = wrappers_df.select("host", "part", "wrapper", *salt_and_order_cols)
        sorted_df = salted_df.repartition("host", "salt").sortWithinPartitions(
            "host", "written"
        )
        wrappers_df = sorted_df.mapInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
    return truncate_lineage(wrappers_df)


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the full article with whitespace collapsed) for each input row.

    Removes scripts, styles, markup, fixed template text, slots outside the article,
    and elements marked as menus, adverts, comments or other boilerplate. Null or empty HTML
    produces empty text. If a host has no wrapper, extraction falls back to the page's own structure.
    """
    prepare_workers(pages_df.sparkSession)
    id_cols = F.col(key_col).alias("page_id"), F.col(url_col).alias("url")
    host_pages_df = pages_df.select(
        *id_cols, url_host(url_col).alias("host"), sanitize_text(html_col).alias("html")
    )
    parts_df = wrappers_df.select("host", "part", "wrapper")
    output_schema = host_pages_df.select(
        "page_id", "url", F.col("html").alias("text")
    ).schema
    if fits_broadcast(parts_df, F.octet_length(F.concat("host", "wrapper")) + 128):
        parts_by_host = groupby(sorted(parts_df.collect()), itemgetter("host"))
        broadcast_wrappers = pages_df.sparkSession.sparkContext.broadcast(
            {host: next(_reassemble_wrappers(parts)) for host, parts in parts_by_host}
        )
        return host_pages_df.mapInArrow(
            lambda batches: _extract_with_broadcast_wrappers(
                batches, broadcast_wrappers.value
            ),
            output_schema,
        )
    salted_df = host_pages_df.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("page_id", "url"), F.lit(get_shuffle_partitions(host_pages_df))
        ),
    )
    replicated_parts_df = lookup_join(
        salted_df.select("host", "salt").distinct(), parts_df, "host", "inner"
    )
    partitioned_df = union_by_name(salted_df, replicated_parts_df).repartition(
        "host", "salt"
    )
    return partitioned_df.sortWithinPartitions(
        "host", "salt", F.asc_nulls_last("part")
    ).mapInArrow(_extract_with_inline_wrappers, output_schema)


def _generalise_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    builders: dict[str, WrapperBuilder] = defaultdict(WrapperBuilder)
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page, _ = parse_page(html.as_py())
            builders[host].add(page)
            if len(builders) == SLICE_ROWS or builders[host].pages == _PAGE_BATCH_SIZE:
                yield from _as_batches(iter(builders.items()))
                builders.clear()
    yield from _as_batches(iter(builders.items()))


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_by_host() -> Iterator[tuple[str, WrapperBuilder]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for host, parts in groupby(rows, itemgetter("host")):
            builder = WrapperBuilder()
            for wrapper in _reassemble_wrappers(parts):
                builder.add(Node.loads(wrapper))
            yield host, builder

    return _as_batches(merge_by_host())


def _as_batches(
    host_builders: Iterator[tuple[str, WrapperBuilder]],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_chars = [], 0
    for host, builder in host_builders:
        node = builder.finish()
        texts = node.dumps(), node.pattern()
        for part, start in enumerate(range(0, max(map(len, texts)), _PART_CHARS)):
            wrapper, pattern = (text[start : start + _PART_CHARS] for text in texts)
            rows.append(
                dict(
                    host=host,
                    part=part,
                    wrapper=wrapper,
                    pages=node.pages,
                    pattern=pattern,
                )
            )
            buffered_chars += len(wrapper) + len(pattern)
            if buffered_chars >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_chars = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _reassemble_wrappers(rows: Iterator) -> Iterator[str]:
    """Concatenate consecutive parts into serialised wrappers, starting a new wrapper at each part 0."""
    parts = []
    for row in rows:
        if parts and row["part"] == 0:
            yield "".join(parts)
            parts = []
        parts.append(row["wrapper"])
    yield "".join(parts)


def _extract_with_broadcast_wrappers(
    batches: Iterator[pa.RecordBatch], wrappers: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(SLICE_ROWS)(
        lambda host: Node.loads(wrappers[host]) if host in wrappers else None
    )
    return _with_extracted_text(
        batches,
        lambda rows: [
            main_text(row["html"], load_wrapper(row["host"])) for row in rows
        ],
    )


def _extract_with_inline_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract text from rows sorted so that each host's wrapper parts, if any, directly precede its pages."""
    current_host, parts, wrapper = None, [], None

    def extract_texts(rows: list[dict]) -> Iterator[str]:
        nonlocal current_host, parts, wrapper
        for row in rows:
            if row["host"] != current_host or row["part"] == 0:
                current_host, parts, wrapper = row["host"], [], None
            if row["html"] is None:
                parts.append(row["wrapper"])
                continue
            if parts:
                parts, wrapper = [], Node.loads("".join(parts))
            yield main_text(row["html"], wrapper)

    return _with_extracted_text(batches, extract_texts)


def _with_extracted_text(
    batches: Iterator[pa.RecordBatch], extract: Callable
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["html"].fill_null(""))
    ):
        texts = pa.array(
            list(extract(rows.drop_columns(["page_id", "url"]).to_pylist())),
            pa.string(),
        )
        yield rows.select(["page_id", "url"]).filter(
            rows["html"].is_valid()
        ).append_column("text", texts)
