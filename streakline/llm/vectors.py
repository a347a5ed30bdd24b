"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distances would overflow above this squared norm. No float32 vector reaches it.
_MAX_SQUARED_NORM = 1e300


def deduplicate_by_id(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``id``, ``embedding`` and ``extra_cols``, keeping the row that sorts last per ``vec_id``."""
    keyed_rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.struct("embedding", *extra_cols).alias("row"),
    )
    return (
        keyed_rows.dropna()
        .groupBy("id")
        .agg(F.max("row").alias("row"))
        .select("id", "row.*")
    )


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is a nonzero vector whose components are all finite."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return F.nullif(squared_norm, F.lit(0.0)) < _MAX_SQUARED_NORM


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length embeddings to a float64 matrix with one row per embedding."""
    return (
        np.asarray(pc.list_flatten(embeddings))
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def random_unit_vectors(dimensions: int, count: int, seed: int = 0) -> np.ndarray:
    """Return ``count`` random unit vectors as columns, orthogonal within each block of ``dimensions``."""
    rng, blocks = np.random.default_rng(seed), []
    for start in range(0, count, dimensions):
        samples = rng.normal(size=(dimensions, min(dimensions, count - start)))
        q, r = np.linalg.qr(samples)
        blocks.append(q * np.sign(np.diag(r)))
    return np.hstack(blocks)
