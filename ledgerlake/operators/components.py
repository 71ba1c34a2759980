"""Connected components of a graph given as a DataFrame of edges.

Each partition first contracts its own edges. The partial components are then merged by alternating
large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014), which converge in few iterations even for long chains. To avoid skew, the edges of
high-degree nodes are aggregated before the shuffle and joined with a salted join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from ledgerlake.execution import materialize
from ledgerlake.operators.skew import salted_join, compute_salt, salt_bitmap_agg

# Approximate number of edges that a task buffers and contracts at a time.
MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's smallest node as ``root``; roots are omitted.

    ``input_edges`` has two columns of the same type. Co-locating a component's edges in one
    partition reduces the number of iterations but does not affect the result.
    """
    _, dtype = input_edges.dtypes[0]
    edges = materialize(
        input_edges.mapInArrow(_contract_partition, f"node {dtype}, root {dtype}")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def with_components(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's component and its ``size`` in rows (1 for an isolated row)."""
    roots = find_connected_components(edges).withColumnRenamed("node", key)
    members = df.join(roots, key, "left").withColumns(
        {"root": coalesce("root", key), "lane": compute_salt(key)}
    )
    sizes = members.groupBy("root").agg(count("*").alias("size"), salt_bitmap_agg())
    return salted_join(members, sizes, ["root"]).drop("lane")


def union_sets(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the sets of ``edges[0]`` and ``edges[1]``; ``roots`` holds each index's set minimum."""
    roots = roots.copy()
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        edge_roots = roots[edges]
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_TASK:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pa.chunked_array(edges[0].chunks + edges[1].chunks).unique().sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    roots = union_sets(np.arange(len(nodes)), endpoints)
    star_edges = pa.record_batch({"node": nodes, "root": nodes.take(roots)})
    return star_edges.filter(roots != np.arange(len(nodes)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each edge's larger endpoint to the minimum neighbour of its smaller endpoint."""
    salted = edges.select("node", col("root").alias("lesser"), compute_salt("node"))
    min_neighbours = edges.groupBy(col("node").alias("lesser")).agg(
        F.min("root").alias("least")
    )
    root_updates = (
        salted.groupBy("lesser").agg(salt_bitmap_agg()).join(min_neighbours, "lesser")
    )
    new_root = coalesce("least", "lesser").alias("root")
    return salted_join(salted, root_updates, ["lesser"]).select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    salted = edges.select("node", "root", compute_salt("root"))
    min_neighbours = salted.groupBy("node").agg(
        F.min("root").alias("least"), salt_bitmap_agg()
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    new_edges = salted_join(salted, min_neighbours, ["node"]).select(
        source_node, "least"
    )
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) as (name, has_root)"
    )
    is_shared = bool_or("has_root") & (count("*") > 1)
    return (
        endpoints.groupBy("name")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .isEmpty()
    )
