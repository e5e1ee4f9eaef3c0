"""Connected components over an edge list of integer ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.tasks import prepare_workers, scratch_tables
from spokeline.scratch import SizedCheckpoint, checkpoint_with_size

_EDGES_PER_FOREST = 1_000_000


def find_connected_components(edges_df: DataFrame) -> SizedCheckpoint:
    """Label each `id` in the edge list with its `component_id`, the smallest id in its component.

    `edges_df` has two id columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every component is a star centred on its smallest id. Minimums are aggregated map-side and joined back
    with joins that Spark can split, so the edges of a high-degree node never end up in a single task.
    """
    spark = edges_df.sparkSession
    prepare_workers(spark)
    edges_df = edges_df.toDF("high", "low")
    with scratch_tables(spark, "components") as materialize:
        while True:
            edges_df = materialize(
                edges_df.distinct().mapInArrow(
                    _build_spanning_forests, "high LONG, low LONG"
                )
            )
            nodes = checkpoint_with_size(
                edges_df.selectExpr("stack(2, high, low, low, high) AS (id, other)")
                .groupBy("id")
                .agg(
                    F.least("id", F.min("other")).alias("component_id"),
                    F.max("other").alias("last"),
                )
            )
            if nodes.rows.filter("component_id < id AND component_id < last").isEmpty():
                return nodes._replace(rows=nodes.rows.drop("last"))
            large_star_df = edges_df.join(
                nodes.hinted(), F.expr("low = id")
            ).selectExpr("high", "component_id AS low")
            min_neighbour_df = large_star_df.groupBy("high").agg(
                F.min("low").alias("lowest")
            )
            edges_df = large_star_df.join(
                min_neighbour_df.hint("rebalance"), "high"
            ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given nodes 0 to `num_nodes` - 1 and edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with a star forest of equal connectivity, to reduce iterations."""
    edge_buffer, num_buffered_edges = [], 0
    for batch in batches:
        edge_buffer.append(np.stack([ids.to_numpy() for ids in batch.columns]))
        num_buffered_edges += len(batch)
        if num_buffered_edges >= _EDGES_PER_FOREST:
            yield _build_star_edges(np.hstack(edge_buffer))
            edge_buffer, num_buffered_edges = [], 0
    if edge_buffer:
        yield _build_star_edges(np.hstack(edge_buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    ids, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = ids[find_local_roots(len(ids), *endpoint_indices.reshape(edges.shape))]
    return pa.record_batch({"high": ids[roots < ids], "low": roots[roots < ids]})
