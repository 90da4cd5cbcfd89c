"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from assayline.llm.workers import prepare_workers
from assayline.operators.skew import lookup_join
from assayline.runtime import truncate_lineage

LINK_BATCH_SIZE = 250_000


def connected_components(
    edges: DataFrame, batch_size: int = LINK_BATCH_SIZE
) -> DataFrame:
    """Reduce ``edges`` (pivot, id) to a star forest with one row per non-root node.

    ``pivot`` is the root, the smallest node in the component. Each task first contracts its own edges,
    ``batch_size`` at a time. Then, until only stars remain, each node redirects the edge to its parent
    (its smallest neighbour) to its grandparent, which halves path lengths, and reattaches its other edges
    to its parent. The edge count never grows, and each iteration is materialized to shared storage.
    """
    prepare_workers(edges.sparkSession)

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for edge_batch in batched(pairs, batch_size):
            roots = _find_component_roots(edge_batch)
            yield pa.record_batch(
                [list(roots.values()), list(roots)], schema=arrow_schema
            )

    materialized_df = truncate_lineage(edges.select("pivot", "id"))
    arrow_schema = to_arrow_schema(materialized_df.schema)
    contracted_df = truncate_lineage(
        materialized_df.coalesce(materialized_df.count() // batch_size + 1).mapInArrow(
            contract_edges, materialized_df.schema
        )
    )
    while not _is_star_forest(contracted_df):
        parents_df = contracted_df.groupBy("id").agg(F.min("pivot").alias("parent"))
        joined_df = lookup_join(
            lookup_join(contracted_df, parents_df, "id"),
            parents_df.toDF("pivot", "onward"),
            "pivot",
        )
        new_endpoint = F.when(F.col("pivot") == F.col("parent"), F.col("id")).otherwise(
            F.col("parent")
        )
        contracted_df = truncate_lineage(
            _orient_edges(joined_df, new_endpoint, F.coalesce("onward", "pivot"))
        )
    return contracted_df


def _find_component_roots(edges: tuple[tuple[int, int], ...]) -> dict[int, int]:
    """Use union-find to map each non-root node to its root, the smallest node in its component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a pivot has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("pivot", "id")).alias("has_pivot", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("max(has_pivot) * count(*) AS links"))
        .where("links > 1")
        .count()
        == 0
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.least(src, dst).alias("pivot"), F.greatest(src, dst).alias("id")
    return edges.where(src != dst).select(*endpoints).distinct()
