"""Embedding vector utilities: validation, exact deduplication and cosine similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.tasks import Materializer, column
from spokeline.scratch import broadcast_if_small


class DistinctVectors(NamedTuple):
    """One row per distinct `vector`, with its minimum `id` and its occurrence count (`copies`)."""

    rows: DataFrame
    size: int
    dimensions: int

    @classmethod
    def of(cls, vectors: DataFrame, materialize: Materializer) -> "DistinctVectors":
        distinct_vectors = materialize(
            vectors.groupBy("vector").agg(
                F.min("id").alias("id"), F.count("*").alias("copies")
            )
        )
        size, dimensions = distinct_vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        return cls(distinct_vectors, size, dimensions or 1)

    def firsts(self, vectors: DataFrame) -> DataFrame:
        """Map each `id` in `vectors` to its vector's minimum id (`first`) and occurrence count (`copies`)."""
        duplicates = self.rows.filter("copies > 1").selectExpr(
            "vector", "id AS first", "copies"
        )
        return vectors.join(
            broadcast_if_small(duplicates), "vector", "left"
        ).selectExpr(
            "id", "coalesce(first, id) AS first", "coalesce(copies, 1) AS copies"
        )


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `id` and a double-precision `vector` from rows with a non-null id and a finite, non-zero vector norm."""
    vectors = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    squared_norm = _dot(F.col("vector"), F.col("vector"))
    has_no_nulls = F.forall("vector", lambda value: value.isNotNull())
    return vectors.filter(
        F.col("id").isNotNull()
        & has_no_nulls
        & (squared_norm > 0)
        & (squared_norm < float("inf"))
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two valid vectors. The shorter one is treated as zero-padded."""
    return _dot(left, right) / (F.sqrt(_dot(left, left)) * F.sqrt(_dot(right, right)))


def to_normalized_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize valid vectors and return their first `dimensions` components as a matrix."""
    values, offsets = arrays.lists_to_ragged(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions] / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
