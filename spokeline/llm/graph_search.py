"""Batched approximate nearest neighbour search using beam search over a neighbour graph.

Each query keeps a beam of the best nodes seen so far. On each hop, a join looks up the neighbourhoods
of its best unvisited nodes, the neighbours are scored in the blocks that store them, and the top
candidates are merged into the beam. No task needs more than one block of the graph.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.neighbour_graph import (
    NeighbourGraph,
    get_score_threshold,
    quantize_vector,
    decode,
    assign_blocks,
    find_node_positions,
    with_node_ids,
)
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    Materializer,
    join_blocks,
    map_slices,
    scratch_tables,
)
from spokeline.llm.vectors import (
    cosine_similarity,
    to_normalized_matrix,
    select_valid_vectors,
)
from spokeline.operators.ranking import top_n_per_group
from spokeline.scratch import materialize_to_parquet

_BEAM_DDL = "query LONG, code BINARY, nodes ARRAY<LONG>, scores ARRAY<FLOAT>, visited ARRAY<BOOLEAN>, frontier ARRAY<LONG>"
_REQUEST_DDL = "block LONG, nodes ARRAY<LONG>, query LONG"
_REPLY_DDL = "query LONG, nodes ARRAY<LONG>"
_NUM_ENTRY_POINTS = 16
_MIN_BEAM_WIDTH = 512
_QUERY_SAMPLE_SIZE = 512
_QUERIES_PER_TASK = 512
_EDGES_PER_TASK = 2**21
_NEIGHBOURHOODS_PER_BATCH = 16_384
_RESCORED_PER_RESULT = 4


def search(
    graph: NeighbourGraph,
    df: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int | None = None,
    stride: int | None = None,
    min_recall: float = 0.9,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query in `df`.

    Returns `query_id`, a 1-based `rank`, the neighbour's id, and the cosine similarity as `score`.

    Each query visits up to `stride` nodes per hop and stops when its `beam` has few unvisited nodes left.
    By default both scale with the graph size. Nodes within rounding error of the top results are included
    when reranking in float64 on the original vectors, with ties broken by the smaller id. A query with
    more near-duplicates than the graph can distinguish falls back to brute-force search.

    Results for a sample of the queries are validated against `exact_search`. If estimated recall is below
    `min_recall`, the search is retried with double the beam width. Once the beam would cover the whole graph,
    all queries use exact search. Set `min_recall` to 0 to skip validation.

    Results exclude the row with the query's own id. Queries with a null id or an invalid vector return no rows,
    and queries are deduplicated by id. If fewer than `k` other rows exist, all of them are returned.
    """
    spark = df.sparkSession
    beam = max(beam or choose_beam_width(graph.size), k + 1)
    stride = stride or -(-beam // 4)
    with scratch_tables(spark, "graph-search") as materialize:
        queries_df = with_node_ids(
            _deduplicate_queries(df, id_col, vector_col), graph.nodes
        )
        queries_df = materialize(
            queries_df.select("*", quantize_vector(spark, graph.dimensions))
        )
        num_queries = queries_df.count()
        results_df = materialize(
            _run_beam_search(
                graph, queries_df, num_queries, k, beam, stride, materialize
            )
        )
        if num_queries and min_recall:
            sample_df = materialize(
                queries_df.orderBy(F.xxhash64("query"), "query").limit(
                    _QUERY_SAMPLE_SIZE
                )
            )
            exact_df = materialize(
                _rerank_candidates(
                    graph, sample_df, _find_exact_candidates(graph, sample_df, k), k
                )
            )
            while (
                _estimate_recall_lower_bound(results_df, exact_df, num_queries)
                < min_recall
            ):
                beam, stride = 2 * beam, 2 * stride
                if beam >= graph.size:
                    results_df = _rerank_candidates(
                        graph,
                        queries_df,
                        _find_exact_candidates(graph, queries_df, k),
                        k,
                    )
                    break
                results_df = materialize(
                    _run_beam_search(
                        graph, queries_df, num_queries, k, beam, stride, materialize
                    )
                )
        return materialize_to_parquet(results_df, "neighbours").withColumnRenamed(
            "id", id_col
        )


def choose_beam_width(num_nodes: int) -> int:
    """Return the initial beam width for a graph with `num_nodes` nodes."""
    return max(_MIN_BEAM_WIDTH, 2 * math.isqrt(num_nodes))


def exact_search(
    graph: NeighbourGraph,
    df: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Compute the ground truth for `search` by comparing the queries in `df` with every block of the graph."""
    queries_df = materialize_to_parquet(
        _deduplicate_queries(df, id_col, vector_col), "queries"
    )
    return _rerank_candidates(
        graph, queries_df, _find_exact_candidates(graph, queries_df, k), k
    ).withColumnRenamed("id", id_col)


def compute_recall(
    results_df: DataFrame, exact_df: DataFrame, id_col: str = "vec_id"
) -> float:
    """Return the fraction of `exact_search` rows that `search` also found, or 1 if `exact_df` is empty."""
    hits_df = exact_df.join(
        results_df.withColumn("hit", F.lit(1)), ["query_id", id_col], "left"
    )
    return hits_df.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]


def _estimate_recall_lower_bound(
    results_df: DataFrame, exact_df: DataFrame, num_queries: int
) -> float:
    """Return recall minus three standard errors, for a sample drawn from `num_queries` queries.

    A result that ties with a true neighbour counts as a hit.
    """
    expected_df = exact_df.groupBy("query_id").agg(
        F.count("*").alias("rows"), F.min("score").alias("least")
    )
    recall_df = (
        expected_df.join(results_df, "query_id", "left")
        .groupBy("query_id")
        .agg(F.expr("count_if(score >= least - 1e-15) / max(rows) AS share"))
    )
    sample_size, mean, variance = recall_df.agg(
        F.count("*"), F.avg("share"), F.var_pop("share")
    ).first()
    return (
        mean - 3 * math.sqrt(variance * (1 / sample_size - 1 / num_queries))
        if sample_size
        else 1.0
    )


def _run_beam_search(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    num_active: int,
    k: int,
    beam: int,
    stride: int,
    materialize: Materializer,
) -> DataFrame:
    """Run one search at a fixed beam width and return the ranked results."""
    beams_df = _init_beams(graph, queries_df, beam)
    finished_dfs = []
    # Assign fewer queries per task as the search widens, to keep task memory bounded.
    queries_per_task = min(
        max(_EDGES_PER_TASK // (stride * graph.degree), 1), _QUERIES_PER_TASK
    )
    while not finished_dfs or num_active:
        num_buckets = max(
            -(-num_active // queries_per_task),
            queries_df.sparkSession.sparkContext.defaultParallelism,
        )
        updated_df = _expand_frontiers(graph, beams_df, num_buckets, beam, stride)
        progress = Observation()
        updated_df = materialize(
            updated_df.observe(
                progress, F.expr("count_if(size(frontier) > 0) AS searching")
            )
        )
        finished_dfs.append(updated_df.filter("size(frontier) = 0"))
        beams_df = updated_df.filter("size(frontier) > 0")
        num_active = num_active and progress.get["searching"]
    shortlists_df = materialize(
        _select_rerank_candidates(graph, reduce(DataFrame.union, finished_dfs), k, beam)
    )
    candidates_df = shortlists_df.filter("NOT crowded").select(
        "query", F.explode("nodes").alias("node")
    )
    if not (fallback_df := shortlists_df.filter("crowded")).isEmpty():
        candidates_df = candidates_df.union(
            _find_exact_candidates(
                graph, queries_df.join(fallback_df, "query", "left_semi"), k
            )
        )
    return _rerank_candidates(graph, queries_df, candidates_df, k)


def _select_rerank_candidates(
    graph: NeighbourGraph, beams_df: DataFrame, k: int, beam_width: int
) -> DataFrame:
    """Select each beam's `nodes` that score above, or within rounding error of, the node at rank `k` + 1.

    A query is flagged as `crowded` if these near ties reach the end of its beam or could fill a neighbour list.
    In that case rounding determined the beam or the graph's edges, so closer nodes may lie outside the beam.
    """
    # Comparing two scores involves four float16 vectors, each with a small angular error; float32 adds score error.
    angle_error = 4 * (2.0**-11 + math.sqrt(graph.dimensions) * 2.0**-25)
    score_error = (graph.dimensions + 4) * 2.0**-23
    cutoff = f"coalesce(DOUBLE(get(scores, {k})), -1D)"
    bounds_df = beams_df.selectExpr(
        "*",
        f"cos(least(acos(greatest({cutoff} - {score_error}D, -1D)) + {angle_error}D, pi())) - {score_error}D AS low",
        f"cos(greatest(acos(least({cutoff} + {score_error}D, 1D)) - {angle_error}D, 0D)) + {score_error}D AS high",
    )
    num_selected, num_ties = (
        f"size(filter(scores, score -> score {predicate}))"
        for predicate in (">= low", "BETWEEN low AND high")
    )
    return bounds_df.selectExpr(
        "query",
        f"slice(nodes, 1, {num_selected}) AS nodes",
        f"{num_selected} >= {beam_width} OR {num_ties} >= {graph.degree} AS crowded",
    )


def _find_exact_candidates(
    graph: NeighbourGraph, queries_df: DataFrame, k: int
) -> DataFrame:
    """Return each query's top candidates as (`query`, `node`) pairs, scored by brute force in float64."""
    dimensions = graph.dimensions

    def score_block(block: ArrowColumns, queries: ArrowColumns) -> KernelOutput:
        order = np.argsort(block["node"].to_numpy())
        nodes = block["node"].to_numpy()[order]
        unit_vectors = to_normalized_matrix(block["vector"], dimensions)[order]
        for start in range(0, len(queries["query"]), _QUERIES_PER_TASK):
            query_ids, vectors = (
                queries[name][start : start + _QUERIES_PER_TASK]
                for name in ("query", "vector")
            )
            scores = to_normalized_matrix(vectors, dimensions) @ unit_vectors.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            yield np.repeat(query_ids, best.shape[1]), nodes[
                best
            ].ravel(), np.take_along_axis(scores, best, 1).ravel()

    replicated_df = queries_df.selectExpr(
        "query", "vector", f"explode(sequence(0, {graph.blocks - 1})) AS block"
    )
    vectors_df = assign_blocks(graph.nodes.drop("code"), graph.blocks)
    schema = "query LONG, node LONG, score DOUBLE"
    scored_df = join_blocks(
        vectors_df, replicated_df, graph.blocks, score_block, schema, streamed=True
    )
    candidates_df = top_n_per_group(
        scored_df, ["query"], [F.desc("score"), "node"], _RESCORED_PER_RESULT * (k + 1)
    )
    return candidates_df.select("query", "node")


def _deduplicate_queries(
    queries_df: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    deduplicated_df = (
        select_valid_vectors(queries_df, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector"))
    )
    return deduplicated_df.toDF("query", "vector")


def _init_beams(
    graph: NeighbourGraph, queries_df: DataFrame, beam_width: int
) -> DataFrame:
    """Create empty beams, seeding each frontier with evenly spaced nodes and the query's own `node` if indexed."""
    step = max(
        graph.size // (_NUM_ENTRY_POINTS * max(beam_width // _MIN_BEAM_WIDTH, 1)), 1
    )
    entry_points = (
        f"sequence(pmod(xxhash64(query), {step}), {max(graph.size - 1, 0)}, {step})"
    )
    return queries_df.selectExpr(
        "query",
        "code",
        "CAST(array() AS ARRAY<LONG>) AS nodes",
        "CAST(array() AS ARRAY<FLOAT>) AS scores",
        "CAST(array() AS ARRAY<BOOLEAN>) AS visited",
        f"array_compact(array_append({entry_points}, node)) AS frontier",
    )


def _expand_frontiers(
    graph: NeighbourGraph,
    beams_df: DataFrame,
    num_buckets: int,
    beam_width: int,
    stride: int,
) -> DataFrame:
    """Advance each beam by one hop, alternating between joins by graph block and joins by query bucket."""

    def join_by_node(
        nodes_df: DataFrame, requests_df: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        return join_blocks(
            assign_blocks(nodes_df, graph.blocks),
            requests_df,
            graph.blocks,
            kernel,
            schema,
            streamed=True,
        )

    def join_by_query(
        state_df: DataFrame, replies_df: DataFrame, kernel: Callable, schema: str
    ) -> DataFrame:
        bucketed_dfs = (
            df.withColumn("block", F.pmod(F.xxhash64("query"), num_buckets))
            for df in (state_df, replies_df)
        )
        return join_blocks(*bucketed_dfs, num_buckets, kernel, schema)

    visits_df = map_slices(
        beams_df.select("query", "frontier"),
        partial(_route_frontier_nodes, graph.blocks),
        _REQUEST_DDL,
        "frontier",
    )
    neighbours_df = join_by_node(
        graph.circles, visits_df, _lookup_neighbourhoods, _REPLY_DDL
    )
    beam_state_df = beams_df.select(
        "query", "code", "nodes", get_score_threshold(beam_width)
    )
    requests_df = join_by_query(
        beam_state_df,
        neighbours_df,
        partial(_request_scores, graph.blocks),
        f"{_REQUEST_DDL}, code BINARY, bar FLOAT",
    )
    candidates_df = join_by_node(
        graph.nodes.drop("vector"),
        requests_df,
        _score_candidates,
        f"{_REPLY_DDL}, scores ARRAY<FLOAT>",
    )
    return join_by_query(
        beams_df, candidates_df, partial(_update_beams, beam_width, stride), _BEAM_DDL
    )


def _route_frontier_nodes(blocks: int, beams: ArrowColumns) -> KernelOutput:
    yield _group_by_block(blocks, _split_list_rows(beams["frontier"]), beams["query"])


def _lookup_neighbourhoods(block: ArrowColumns, visits: ArrowColumns) -> KernelOutput:
    """Yield the neighbours of the nodes that each query visits in this block."""
    nodes, offsets = arrays.lists_to_ragged(visits["nodes"])
    positions = find_node_positions(block["node"], nodes)
    for batch_slice in arrays.bounded_slices(
        np.diff(offsets), _NEIGHBOURHOODS_PER_BATCH
    ):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        neighbours, neighbour_offsets = arrays.lists_to_ragged(
            block["circle"].take(positions[bounds[0] : bounds[-1]])
        )
        yield visits["query"][batch_slice], arrays.to_list_array(
            neighbours, neighbour_offsets[bounds - bounds[0]]
        )


def _request_scores(
    blocks: int, beams: ArrowColumns, replies: ArrowColumns
) -> KernelOutput:
    """Build scoring requests for each query's distinct neighbours that are not already in its beam."""
    new_nodes = []
    for neighbours, beam_nodes in zip(
        _gather_replies(beams, replies, "nodes"),
        _split_list_rows(beams["nodes"]),
        strict=True,
    ):
        neighbours = np.sort(neighbours)
        new_nodes.append(
            np.setdiff1d(
                neighbours[arrays.run_offsets(neighbours)[:-1]],
                beam_nodes,
                assume_unique=True,
            )
        )
    yield _group_by_block(
        blocks, new_nodes, beams["query"], beams["code"], beams["bar"]
    )


def _score_candidates(block: ArrowColumns, requests: ArrowColumns) -> KernelOutput:
    """Score the requested nodes and yield those above the score threshold of their query's beam."""
    nodes, offsets = arrays.lists_to_ragged(requests["nodes"])
    unit_vectors = decode(block["code"])
    positions = np.split(find_node_positions(block["node"], nodes), offsets[1:-1])
    scores = np.concatenate(
        [
            np.vecdot(unit_vectors[idx], query)
            for idx, query in zip(positions, decode(requests["code"]))
        ]
    )
    above_threshold = scores > np.repeat(requests["bar"].to_numpy(), np.diff(offsets))
    offsets = arrays.lengths_to_offsets(above_threshold)[offsets]
    yield requests["query"], arrays.to_list_array(
        nodes[above_threshold], offsets
    ), arrays.to_list_array(scores[above_threshold], offsets)


def _update_beams(
    beam_width: int, stride: int, beams: ArrowColumns, candidates: ArrowColumns
) -> KernelOutput:
    """Merge the scored candidates into each beam and select its next frontier."""
    updated_beams = []
    columns = [
        _split_list_rows(beams[name])
        for name in ("nodes", "scores", "visited", "frontier")
    ]
    columns += [
        _gather_replies(beams, candidates, name) for name in ("nodes", "scores")
    ]
    for nodes, scores, visited, frontier, candidate_nodes, candidate_scores in zip(
        *columns, strict=True
    ):
        visited = np.concatenate([visited, np.isin(candidate_nodes, frontier)])
        nodes = np.concatenate([nodes, candidate_nodes])
        scores = np.concatenate([scores, candidate_scores])
        best = np.lexsort([nodes, -scores])[:beam_width]
        nodes = nodes[best]
        scores = scores[best]
        visited = visited[best]
        frontier_indices = np.flatnonzero(~visited)[:stride]
        # Stop early: a few low-ranked unvisited nodes do not justify another hop.
        if (
            len(frontier_indices) <= stride // 2
            and frontier_indices.min(initial=beam_width) >= stride // 4
        ):
            frontier_indices = frontier_indices[:0]
        visited[frontier_indices] = True
        updated_beams.append((nodes, scores, visited, nodes[frontier_indices]))
    yield beams["query"], beams["code"], *map(list, zip(*updated_beams, strict=True))


def _rerank_candidates(
    graph: NeighbourGraph, queries_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    # k + 1 rows per node are enough, since at most one of them is the query itself.
    top_members_df = top_n_per_group(graph.members, ["node"], ["id"], k + 1).drop(
        "rank"
    )
    scored_df = (
        candidates_df.join(top_members_df, "node")
        .filter("id != query")
        .join(graph.nodes.select("node", "vector"), "node")
        .join(queries_df.selectExpr("query", "vector AS wanted"), "query")
        .groupBy("query", "id")
        .agg(F.max(cosine_similarity(F.col("wanted"), F.col("vector"))).alias("score"))
    )
    ranked_df = top_n_per_group(scored_df, ["query"], [F.desc("score"), "id"], k)
    return ranked_df.selectExpr("query AS query_id", "INT(rank) AS rank", "id", "score")


def _group_by_block(
    blocks: int, nodes_per_query: list[np.ndarray], *columns: pa.Array
) -> tuple:
    """Return one row per query and block: the block id, the query's nodes in that block, and its `columns`."""
    nodes = np.concatenate(
        [
            query_nodes[np.argsort(query_nodes % blocks)]
            for query_nodes in nodes_per_query
        ]
    )
    group_keys = (
        np.repeat(np.arange(len(nodes_per_query)), list(map(len, nodes_per_query)))
        * blocks
        + nodes % blocks
    )
    offsets = arrays.run_offsets(group_keys)
    query_indices, block_ids = np.divmod(group_keys[offsets[:-1]], blocks)
    return (
        block_ids,
        arrays.to_list_array(nodes, offsets),
        *(values.take(query_indices) for values in columns),
    )


def _gather_replies(
    beams: ArrowColumns, replies: ArrowColumns, col_name: str
) -> list[np.ndarray]:
    """For each beam, concatenate the list column `col_name` across all replies to its query."""
    beam_indices = find_node_positions(beams["query"], replies["query"].to_numpy())
    values, offsets = arrays.lists_to_ragged(
        replies[col_name].take(np.argsort(beam_indices, kind="stable"))
    )
    return np.split(
        values,
        offsets[
            np.cumsum(np.bincount(beam_indices, minlength=len(beams["query"])))[:-1]
        ],
    )


def _split_list_rows(lists: pa.Array) -> list[np.ndarray]:
    values, offsets = arrays.lists_to_ragged(lists)
    return np.split(values, offsets[1:-1])
