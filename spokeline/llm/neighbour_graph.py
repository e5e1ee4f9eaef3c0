"""A nearest-neighbour graph of embeddings, built by NN-descent (Dong, Charikar and Li, 2011).

The graph is initialized randomly. A neighbour of a neighbour is likely to be a neighbour, so each
iteration compares all pairs in every node's neighbourhood (its forward and reverse neighbours, stored
in the `circle` column). This takes four joins: one builds the neighbourhoods, one looks up their members'
vectors, one attaches those vectors to the neighbourhoods, and one merges the candidates into the
neighbour lists. Nodes are partitioned into blocks of bounded size, and the data that one block sends to
another is packed into a single row for the shuffle.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    make_batch_udf,
    join_blocks,
    map_groups,
    scratch_tables,
)
from spokeline.llm.vectors import (
    DistinctVectors,
    to_normalized_matrix,
    select_valid_vectors,
)
from spokeline.operators.ordered import with_row_number
from spokeline.operators.ranking import top_n_per_group
from spokeline.scratch import materialize_to_parquet

# Sentinel below any cosine similarity: the score of an initial random edge, and the threshold of a non-full list.
_UNSCORED = -2.0

_NEIGHBOUR_LISTS_DDL = (
    "node LONG, code BINARY, neighbours ARRAY<LONG>, scores ARRAY<FLOAT>, replaced LONG"
)
_VECTOR_REQUESTS_DDL = "block LONG, nodes BINARY, host LONG"
_VECTOR_REPLIES_DDL = "block LONG, nodes BINARY, codes BINARY, bars BINARY"
_CANDIDATES_DDL = "block LONG, nodes BINARY, others BINARY, scores BINARY"
_NEIGHBOURHOODS_PER_MATMUL = 128
_MIN_DEGREE = 32
_TABLES = ("nodes", "circles", "members")
_METADATA_FIELDS = ("size", "dimensions", "blocks", "degree")


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index over the valid rows of a table. Rows with equal vectors share a node.

    `nodes` holds each `node`, numbered from 0 in id order, with its `vector` and half-precision `code`.
    `circles` holds each node's neighbourhood (`circle`): itself, its neighbours and its nearest reverse neighbours.
    `members` maps each row `id` to its `node`. Node n belongs to block n modulo `blocks`.
    """

    nodes: DataFrame
    circles: DataFrame
    members: DataFrame
    size: int
    dimensions: int
    blocks: int
    degree: int = _MIN_DEGREE


def build_graph(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int | None = None,
    max_iterations: int | None = None,
    convergence_threshold: float = 0.1,
    block_size: int = 4096,
) -> NeighbourGraph:
    """Build a graph linking each vector to its `degree` approximate nearest neighbours by cosine similarity.

    The default degree grows with the table size. NN-descent stops when an iteration replaces at most a
    `convergence_threshold` fraction of the edges, or after `max_iterations` if given. A task holds the
    neighbourhoods of at most `block_size` nodes, and a neighbourhood has at most twice `degree` other
    members, so hub nodes do not cause skew.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component,
    are dropped. Shorter vectors are treated as zero-padded. Duplicate rows are indexed once, other
    columns are ignored, and an empty table produces an empty graph.
    """
    spark = df.sparkSession
    vectors = select_valid_vectors(df, id_col, vector_col)
    with scratch_tables(spark, "descent") as materialize:
        distinct = DistinctVectors.of(vectors, materialize)
        numbered = with_row_number(distinct.rows, "node", ["id", "vector"]).withColumn(
            "node", F.col("node") - 1
        )
        nodes = materialize_to_parquet(
            numbered.select(
                "node", "vector", quantize_vector(spark, distinct.dimensions)
            ),
            "graph-nodes",
        )
        members = materialize_to_parquet(
            with_node_ids(vectors, nodes).select("node", "id").distinct(),
            "graph-members",
        )
        blocks = max(
            -(-distinct.size // block_size), spark.sparkContext.defaultParallelism
        )
        degree = degree or choose_degree(distinct.size)

        neighbour_lists = _init_random_neighbours(nodes, distinct.size, degree)
        for iteration in itertools.islice(itertools.count(1), max_iterations):
            # Score thresholds are low in early iterations, so cap the candidates per member of each neighbourhood.
            merged = _run_nn_descent_step(
                neighbour_lists,
                materialize(_build_neighbourhoods(neighbour_lists, degree)),
                blocks,
                degree,
                per_circle=iteration + 1,
            )
            metrics = Observation()
            neighbour_lists = materialize(
                merged.observe(metrics, F.sum("replaced").alias("replaced"))
            ).drop("replaced")
            if (
                not distinct.size
                or metrics.get["replaced"]
                <= convergence_threshold * degree * distinct.size
            ):
                break
        circles = materialize_to_parquet(
            _build_neighbourhoods(neighbour_lists, degree), "graph-circles"
        )
    return NeighbourGraph(
        nodes, circles, members, distinct.size, distinct.dimensions, blocks, degree
    )


def choose_degree(num_nodes: int) -> int:
    """Return the default degree: the minimum, plus four for each doubling of the node count beyond 65,536."""
    return _MIN_DEGREE + math.ceil(4 * math.log2(max(num_nodes / 65_536, 1)))


def write_graph(graph: NeighbourGraph, path: str) -> None:
    """Write a graph to the new directory `path`. Metadata is written last, so a partial write cannot be read."""
    for name in _TABLES:
        getattr(graph, name).write.parquet(f"{path}/{name}")
    metadata_cols = [
        F.lit(getattr(graph, name)).alias(name) for name in _METADATA_FIELDS
    ]
    graph.nodes.sparkSession.range(1).select(*metadata_cols).write.parquet(
        f"{path}/shape"
    )


def read_graph(spark: SparkSession, path: str) -> NeighbourGraph:
    """Load a graph saved by `write_graph`, so later applications can search it without rebuilding it."""
    metadata = spark.read.parquet(f"{path}/shape").first().asDict()
    return NeighbourGraph(
        **{name: spark.read.parquet(f"{path}/{name}") for name in _TABLES}, **metadata
    )


def with_node_ids(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the `node` matching each row's `vector`, or null if there is none.

    The join key starts with a hash because arrays are slow to sort.
    """
    df, nodes = (
        side.withColumn("digest", F.xxhash64("vector"))
        for side in (df, nodes.select("node", "vector"))
    )
    return df.join(nodes, ["digest", "vector"], "left").drop("digest")


def assign_blocks(df: DataFrame, blocks: int) -> DataFrame:
    return df.withColumn("block", F.col("node") % blocks)


def quantize_vector(spark: SparkSession, dimensions: int) -> Column:
    """Normalize the `vector` column and encode it as float16, cutting its shuffle size to a quarter."""

    def encode(vectors: pa.Array) -> pa.Array:
        return arrays.pack_rows(
            to_normalized_matrix(vectors, dimensions).astype(np.float16)
        )

    return make_batch_udf(spark, encode, "BINARY")("vector").alias("code")


def get_score_threshold(k: int) -> Column:
    """Return the score a candidate must exceed to enter the top `k` of `scores`, which is sorted descending."""
    return F.expr(f"coalesce(get(scores, {k - 1}), FLOAT({_UNSCORED})) AS bar")


def find_node_positions(block_nodes: pa.Array, nodes: np.ndarray) -> np.ndarray:
    """Return the index of each of `nodes` in `block_nodes`."""
    return pc.index_in(nodes, block_nodes).to_numpy()


def decode(codes: pa.Array, num_vectors: int | None = None) -> np.ndarray:
    """Decode float16 codes into unit vectors, by default one per array element.

    Vectors are renormalized so that rounding errors do not reorder close neighbours.
    """
    vectors = (
        _unpack_binaries(codes, np.float16)
        .reshape(num_vectors or len(codes), -1)
        .astype(np.float32)
    )
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _init_random_neighbours(nodes: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    """Give each node one random neighbour from each of `degree` id ranges, or all other nodes in a tiny graph."""
    num_others = max(num_nodes - 1, 1)
    num_neighbours = min(degree, num_others)
    offset_expr = f"k * {num_others}L DIV {num_neighbours} + pmod(xxhash64(node, k), {num_others // num_neighbours})"
    return nodes.selectExpr(
        "node",
        "code",
        f"transform(sequence(0, {num_neighbours - 1}), k -> (node + 1 + {offset_expr}) % {max(num_nodes, 1)}) AS neighbours",
        f"array_repeat(FLOAT({_UNSCORED}), {num_neighbours}) AS scores",
    )


def _build_neighbourhoods(neighbour_lists: DataFrame, degree: int) -> DataFrame:
    edges = neighbour_lists.selectExpr(
        "node AS chooser", "inline(arrays_zip(neighbours, scores)) AS (node, score)"
    )
    reverse_neighbours = (
        top_n_per_group(edges, ["node"], [F.desc("score"), "chooser"], degree)
        .groupBy("node")
        .agg(F.collect_list("chooser").alias("choosers"))
    )
    return neighbour_lists.join(reverse_neighbours, "node", "left").selectExpr(
        "node",
        "array_union(array_append(neighbours, node), coalesce(choosers, array())) AS circle",
    )


def _run_nn_descent_step(
    neighbour_lists: DataFrame,
    circles: DataFrame,
    blocks: int,
    degree: int,
    per_circle: int,
) -> DataFrame:
    """Run one iteration and return the updated neighbour lists, each with its count of `replaced` neighbours."""
    neighbour_lists = assign_blocks(neighbour_lists, blocks)
    circles = assign_blocks(circles, blocks)
    node_vectors = neighbour_lists.select(
        "block", "node", "code", get_score_threshold(degree)
    )
    requests = map_groups(
        circles, ["block"], partial(_request_vectors, blocks), _VECTOR_REQUESTS_DDL
    )
    replies = join_blocks(
        node_vectors,
        requests,
        blocks,
        _lookup_vectors,
        _VECTOR_REPLIES_DDL,
        streamed=True,
    )
    generate_candidates = partial(_generate_candidates, blocks, degree, per_circle)
    candidates = join_blocks(
        circles, replies, blocks, generate_candidates, _CANDIDATES_DDL
    )
    return join_blocks(
        neighbour_lists,
        candidates,
        blocks,
        partial(_merge_candidates, degree),
        _NEIGHBOUR_LISTS_DDL,
    )


def _request_vectors(blocks: int, circles: ArrowColumns) -> KernelOutput:
    """Request the vector of each distinct member of a block's neighbourhoods."""
    members = np.sort(arrays.lists_to_ragged(circles["circle"])[0])
    block_ids, nodes = _pack_by_block(blocks, members[arrays.run_offsets(members)[:-1]])
    yield block_ids, nodes, pa.repeat(circles["block"][0], len(block_ids))


def _lookup_vectors(node_vectors: ArrowColumns, requests: ArrowColumns) -> KernelOutput:
    """Look up each requested node's code and the score threshold that a new neighbour must exceed."""
    data, offsets = arrays.bytes_to_ragged(requests["nodes"])
    row_indices = find_node_positions(node_vectors["node"], data.view(np.int64))
    offsets = offsets // 8
    codes = arrays.unpack_rows(node_vectors["code"], np.float16)[row_indices]
    thresholds = arrays.to_binary_array(
        node_vectors["bar"].to_numpy()[row_indices], offsets
    )
    yield requests["host"], requests["nodes"], arrays.to_binary_array(
        codes.ravel(), offsets * codes.shape[1]
    ), thresholds


def _generate_candidates(
    blocks: int,
    degree: int,
    per_circle: int,
    circles: ArrowColumns,
    replies: ArrowColumns,
) -> KernelOutput:
    """Generate the top candidate neighbours for each member of a block's neighbourhoods."""
    nodes, order = np.unique(
        _unpack_binaries(replies["nodes"], np.int64), return_index=True
    )
    unit_vectors = decode(replies["codes"], len(nodes))[order]
    members, offsets = arrays.lists_to_ragged(circles["circle"])
    sizes = np.diff(offsets)
    member_indices = np.full((len(sizes), sizes.max()), -1)
    member_indices[np.arange(sizes.max()) < sizes[:, None]] = np.searchsorted(
        nodes, members
    )
    member_indices = member_indices[np.lexsort([circles["node"].to_numpy(), sizes])]
    pair_batches = _find_pairs_above_threshold(
        member_indices,
        unit_vectors,
        _unpack_binaries(replies["bars"], np.float32)[order],
        per_circle,
    )
    src, dst, scores = map(np.concatenate, zip(*pair_batches, strict=True))
    top_k = _select_top_k_distinct(src, dst, scores, degree)
    yield _pack_by_block(blocks, nodes[src[top_k]], nodes[dst[top_k]], scores[top_k])


def _find_pairs_above_threshold(
    member_indices: np.ndarray,
    unit_vectors: np.ndarray,
    thresholds: np.ndarray,
    per_circle: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each member's top pairs above its threshold within each row of `member_indices` (padded with -1)."""
    for start in range(0, len(member_indices), _NEIGHBOURHOODS_PER_MATMUL):
        batch = member_indices[start : start + _NEIGHBOURHOODS_PER_MATMUL]
        width = int((batch >= 0).sum(axis=1).max())
        batch = batch[:, :width]
        vectors = unit_vectors[batch]
        scores = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        scores.transpose(0, 2, 1)[batch < 0] = _UNSCORED
        scores[:, np.arange(width), np.arange(width)] = _UNSCORED
        kth = max(width - per_circle, 0)
        min_scores = np.maximum(
            np.partition(scores, kth, axis=2)[:, :, kth],
            np.nextafter(thresholds[batch], np.inf),
        )
        min_scores[batch < 0] = np.inf
        row, src, dst = np.unravel_index(
            np.flatnonzero(scores >= min_scores[:, :, None]), scores.shape
        )
        yield batch[row, src], batch[row, dst], scores[row, src, dst]


def _merge_candidates(
    degree: int, neighbour_lists: ArrowColumns, candidates: ArrowColumns
) -> KernelOutput:
    """Keep each node's top `degree` neighbours among its current ones and the candidates, and count the new ones."""
    current_neighbours, offsets = arrays.lists_to_ragged(neighbour_lists["neighbours"])
    row_indices = np.concatenate(
        [
            arrays.offsets_to_row_indices(offsets),
            find_node_positions(
                neighbour_lists["node"], _unpack_binaries(candidates["nodes"], np.int64)
            ),
        ]
    )
    neighbours = np.concatenate(
        [current_neighbours, _unpack_binaries(candidates["others"], np.int64)]
    )
    scores = np.concatenate(
        [
            arrays.lists_to_ragged(neighbour_lists["scores"])[0],
            _unpack_binaries(candidates["scores"], np.float32),
        ]
    )
    is_new = np.arange(len(row_indices)) >= len(current_neighbours)
    # When deduplicating, prefer an existing edge that has been scored, so that it is not counted as new.
    top_k = _select_top_k_distinct(
        row_indices, neighbours, scores, degree, is_new + 2 * (scores == _UNSCORED)
    )
    offsets = arrays.run_offsets(row_indices[top_k])
    top_k_lists = (
        arrays.to_list_array(values[top_k], offsets) for values in (neighbours, scores)
    )
    yield neighbour_lists["node"], neighbour_lists[
        "code"
    ], *top_k_lists, arrays.row_sums(is_new[top_k].astype(np.int64), offsets)


def _select_top_k_distinct(
    group_ids: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    k: int,
    dedup_rank: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the indices of each group's top `k` distinct neighbours, ordered by group and descending score."""
    pair_keys = group_ids * (neighbours.max(initial=0) + 1) + neighbours
    order = np.argsort(4 * pair_keys + dedup_rank)
    order = order[arrays.run_offsets(pair_keys[order])[:-1]]
    # Positive floats sort like their bit patterns, so one integer key sorts by group and then by distance.
    distances = (np.float32(1.5) - scores[order]).view(np.int32)
    order = order[np.argsort((group_ids[order] << 32) | distances, kind="stable")]
    offsets = arrays.run_offsets(group_ids[order])
    return order[arrays.ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


def _pack_by_block(blocks: int, nodes: np.ndarray, *payloads: np.ndarray) -> tuple:
    """Group `nodes` into one row per block: the block id, then its nodes and their payloads packed as binaries."""
    order = np.argsort(nodes % blocks)
    block_ids = nodes[order] % blocks
    offsets = arrays.run_offsets(block_ids)
    return block_ids[offsets[:-1]], *(
        arrays.to_binary_array(values[order], offsets) for values in (nodes, *payloads)
    )


def _unpack_binaries(binaries: pa.Array, dtype: type) -> np.ndarray:
    return arrays.bytes_to_ragged(binaries)[0].view(dtype)
