"""Near-duplicate detection for embeddings using a tiled similarity join along the principal axes.

Unit vectors are rotated so that their leading dimensions carry the most energy. After a prefix of the
dimensions, the remainder of a dot product is bounded by the product of the two suffix norms, so a pair is
pruned as soon as it cannot reach the threshold. Vectors are also bucketed into slabs along the first axis,
and blocks from distant slabs are never compared. Neither optimization causes false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.components import find_connected_components, find_local_roots
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    make_batch_udf,
    column,
    map_groups,
    map_partitions,
    scratch_tables,
)
from spokeline.llm.vectors import (
    DistinctVectors,
    to_normalized_matrix,
    select_valid_vectors,
)
from spokeline.scratch import broadcast_if_small, materialize_to_parquet

_SLABS_PER_RADIUS = 4
_MIN_SLAB_WIDTH = 1 / 256
_LEADING_ENERGY_FRACTION = 0.3
_DIMENSIONS_PER_STEP = 16
_PAIRS_PER_MATMUL = 1 << 18
# Well above float32 rounding error. Pairs this close to the threshold are rechecked in float64.
_TOLERANCE = 1e-4


def group_similar_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = 8192,
) -> DataFrame:
    """Return each input row's id, `n_links`, `component_id` (the smallest id in its group) and `kept` flag.

    Vectors match if their float64 cosine similarity is at least `threshold`. Identical vectors are
    deduplicated before comparison. Each task holds two blocks of about `block_size` vectors and
    emits a match count and one spanning edge per vector instead of every matching pair.

    Null, empty and zero vectors, and vectors with a null or non-finite element, match nothing.
    Shorter vectors are zero-padded. Ids are integers: rows that share an id belong to the same group and
    each get an output row, while a row with a null id has no matches, has a null component and is kept.
    Other columns are ignored, and empty input produces an empty result.
    """
    spark = df.sparkSession
    vectors_df = select_valid_vectors(df, id_col, vector_col)
    with scratch_tables(spark, "embedding-dedup") as materialize:
        distinct = DistinctVectors.of(vectors_df, materialize)
        comparison = TiledComparison.along_principal_axes(
            _compute_second_moments(distinct), threshold
        )
        slab = make_batch_udf(spark, comparison.slabs, "LONG")("vector")
        tiles_df = _assign_tiles(
            materialize(distinct.rows.withColumn("slab", slab)),
            comparison.slab_reach,
            block_size,
        )
        edges_df = materialize(
            map_groups(
                tiles_df,
                ["first", "second"],
                comparison.link_tile,
                "id LONG, links LONG, root LONG",
            )
        )

        components = find_connected_components(
            edges_df.filter("id != root").select("id", "root")
        )
        matched_df = (
            edges_df.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(components.hinted(), "id", "left")
        )
        assignments_df = (
            distinct.firsts(vectors_df)
            .join(
                broadcast_if_small(matched_df.withColumnRenamed("id", "first")),
                "first",
                "left",
            )
            .filter("links > 0 OR copies > 1")
            .groupBy("id")
            .agg(
                F.expr("max(coalesce(links, 0) + copies - 1) AS n_links"),
                F.expr("min(coalesce(component_id, first)) AS component_id"),
            )
        )
        result_df = (
            df.select(column(id_col).cast("long").alias("id"))
            .join(assignments_df, "id", "left")
            .selectExpr(
                "id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, id) AS component_id",
            )
            .withColumn("kept", F.expr("id <=> component_id"))
        )
        return materialize_to_parquet(result_df, "similar-vectors").withColumnRenamed(
            "id", id_col
        )


@dataclass(frozen=True)
class TiledComparison:
    """Pairwise cosine comparison within a tile (a pair of blocks).

    `axes` holds the principal axes as columns. The first `leading` are evaluated for every pair before pruning.
    """

    axes: np.ndarray
    leading: int
    threshold: float

    @classmethod
    def along_principal_axes(
        cls, moments: np.ndarray, threshold: float
    ) -> "TiledComparison":
        eigenvalues, axes = np.linalg.eigh(moments)
        cum_energy = np.cumsum(eigenvalues[::-1])
        return cls(
            axes[:, ::-1].copy(),
            int(np.argmax(cum_energy >= _LEADING_ENERGY_FRACTION * cum_energy[-1])) + 1,
            threshold,
        )

    @property
    def radius(self) -> float:
        """Upper bound on the difference between two matching unit vectors in any coordinate."""
        return math.sqrt(max(2 - 2 * self.threshold, 0)) + _TOLERANCE

    @property
    def slab_width(self) -> float:
        return max(self.radius / _SLABS_PER_RADIUS, _MIN_SLAB_WIDTH)

    @property
    def slab_reach(self) -> int:
        return math.ceil(self.radius / self.slab_width)

    def slabs(self, vectors: pa.Array) -> pa.Array:
        projections = to_normalized_matrix(vectors, len(self.axes)) @ self.axes[:, 0]
        return pa.array(np.floor(projections / self.slab_width).astype(np.int64))

    def link_tile(self, tile: ArrowColumns) -> KernelOutput:
        """Yield the id, match count and smallest connected id of each vector with a match in the tile."""
        order = np.argsort(tile["id"].to_numpy())
        ids, block_ids, copies = (
            tile[name].to_numpy()[order] for name in ("id", "block", "copies")
        )
        left, right = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("first", "second")
        )
        match_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for src, dst in self.linked_pairs(
            to_normalized_matrix(tile["vector"], len(self.axes))[order], left, right
        ):
            np.add.at(match_counts, src, copies[dst])
            np.add.at(match_counts, dst, copies[src])
            roots = find_local_roots(len(ids), roots[src], roots[dst])[roots]
        yield ids[match_counts > 0], match_counts[match_counts > 0], ids[
            roots[match_counts > 0]
        ]

    def linked_pairs(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching pairs of `left` and `right` rows in bounded batches. A self-join yields each pair once."""
        rotated = (unit_vectors @ self.axes).astype(np.float32)
        stops = [
            *range(self.leading, len(self.axes), _DIMENSIONS_PER_STEP),
            len(self.axes),
        ]
        suffix_norms = {
            stop: np.linalg.norm(rotated[:, stop:], axis=1) for stop in stops
        }
        # Append the suffix norm as an extra coordinate so one matrix product gives the upper bound.
        prefixes = np.column_stack(
            [rotated[:, : self.leading], suffix_norms[self.leading]]
        )
        right_prefixes = prefixes[right]
        is_self_join = np.array_equal(left, right)
        cutoff = self.threshold - _TOLERANCE
        batch_size = max(1, _PAIRS_PER_MATMUL // max(len(right), 1))
        for left_start in range(0, len(left), batch_size):
            right_start = left_start if is_self_join else 0
            bounds = (
                prefixes[left[left_start : left_start + batch_size]]
                @ right_prefixes[right_start:].T
            )
            candidates = np.flatnonzero(bounds >= cutoff)
            row, col = np.divmod(candidates, max(bounds.shape[1], 1))
            src = left[left_start + row]
            dst = right[right_start + col]
            bounds = bounds.ravel()[candidates]
            if is_self_join:
                src, dst, bounds = src[src < dst], dst[src < dst], bounds[src < dst]
            for start, stop in pairwise(stops):
                prev_norms = suffix_norms[start]
                next_norms = suffix_norms[stop]
                bounds += np.einsum(
                    "ij,ij->i", rotated[src, start:stop], rotated[dst, start:stop]
                )
                bounds += (
                    next_norms[src] * next_norms[dst]
                    - prev_norms[src] * prev_norms[dst]
                )
                src = src[bounds >= cutoff]
                dst = dst[bounds >= cutoff]
                bounds = bounds[bounds >= cutoff]
            is_match = bounds >= self.threshold + _TOLERANCE
            borderline = np.flatnonzero(~is_match)
            for idx in np.array_split(
                borderline, len(borderline) * len(self.axes) // _PAIRS_PER_MATMUL + 1
            ):
                is_match[idx] = (
                    np.einsum(
                        "ij,ij->i", unit_vectors[src[idx]], unit_vectors[dst[idx]]
                    )
                    >= self.threshold
                )
            if is_match.any():
                yield src[is_match], dst[is_match]


def _compute_second_moments(distinct: DistinctVectors) -> np.ndarray:
    """Sum the outer products of the unit vectors. They are not mean-centred, so rotation preserves cosines."""
    dimensions = distinct.dimensions

    def sum_outer_products(batches: Iterator[ArrowColumns]) -> KernelOutput:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit_vectors = to_normalized_matrix(batch["vector"], dimensions)
            total += unit_vectors.T @ unit_vectors
        yield np.arange(dimensions), arrays.to_list_array(
            total.ravel(), np.arange(dimensions + 1) * dimensions
        )

    entries = (
        map_partitions(
            distinct.rows.select("vector"),
            sum_outer_products,
            "row LONG, sums ARRAY<DOUBLE>",
            "vector",
        )
        .selectExpr("row", "posexplode(sums) AS (col, value)")
        .groupBy("row", "col")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    moments = np.zeros((dimensions, dimensions))
    moments[entries["row"].to_numpy(), entries["col"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return moments


def _assign_tiles(
    vectors_df: DataFrame, slab_radius: int, block_size: int
) -> DataFrame:
    """Hash-partition each slab into blocks, and pair each block with every block within `slab_radius` slabs."""
    # Safe to collect: coordinates lie in [-1, 1], so the slab count is bounded regardless of data size.
    slab_sizes = np.array(
        sorted(vectors_df.groupBy("slab").count().collect()), np.int64
    ).reshape(-1, 2)
    slabs = slab_sizes[:, 0]
    block_counts = -(-slab_sizes[:, 1] // block_size)
    block_offsets = arrays.lengths_to_offsets(block_counts)
    layout = {
        "slab": slabs,
        "start": block_offsets[:-1],
        "blocks": block_counts,
        "nearest": block_offsets[np.searchsorted(slabs, slabs - slab_radius)],
        "farthest": block_offsets[np.searchsorted(slabs, slabs + slab_radius, "right")]
        - 1,
    }
    return (
        vectors_df.join(
            F.broadcast(vectors_df.sparkSession.createDataFrame(pa.table(layout))),
            "slab",
        )
        .selectExpr(
            "id",
            "vector",
            "copies",
            "start + pmod(xxhash64(vector), blocks) AS block",
            "explode(sequence(nearest, farthest)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS first",
            "greatest(block, partner) AS second",
        )
    )
