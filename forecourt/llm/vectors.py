"""Quantize embeddings to integer vectors and batch them into matrices of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    format_string,
    raise_error,
    struct,
    transform,
    when,
)

from forecourt.llm.batches import lengths

# The bigint range. Out-of-range scores are clamped to these bounds.
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1


def quantize(embeddings: DataFrame, *extra_columns: str, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to a ``vector`` of ``floor(scale * x)``, one per ``vec_id``.

    Rows are dropped if the id, the embedding or any of ``extra_columns`` is null, or if a
    component is null or non-finite. A finite component that overflows a bigint raises an error.
    Rows with the same id are deduplicated to the greatest vector. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    overflow = raise_error(
        format_string("Vector %s does not fit into bigints.", "vec_id")
    )
    vector = transform(
        scaled,
        lambda x: when((x >= -(2.0**63)) & (x < 2.0**63), floor(x)).otherwise(overflow),
    )
    valid = (
        embeddings.select("vec_id", "embedding", *extra_columns)
        .dropna()
        .filter(is_finite)
    )
    max_row = F.max(struct(vector.alias("vector"), *extra_columns)).alias("row")
    return (
        valid.groupBy("vec_id").agg(max_row).select(col("vec_id").cast("long"), "row.*")
    )


def checked_score(role: str, id_column: str) -> Column:
    """Return the ``score`` column, raising an error with the vector id on bigint overflow."""
    message = format_string(
        f"A score of {role} %s does not fit into a bigint.", id_column
    )
    score = when(F.abs("score") < HIGHEST, col("score")).otherwise(raise_error(message))
    return score.alias("score")


def batch_by_length(
    batch: pa.RecordBatch, max_cells: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most ``max_rows`` rows and ``max_cells`` matrix cells.

    Rows are bucketed by vector length, so lengths within a chunk differ by less than a factor of
    two, and each chunk preserves row order. A very long vector gets its own chunk instead of
    forcing all the others to be padded to its length.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(lengths(batch["vector"]), 1))).astype(
        np.int64
    )
    for width in np.unique(widths):
        bucket = batch.filter(widths == width)
        size = max(1, min(max_rows, max_cells // width))
        for offset in range(0, len(bucket), size):
            yield bucket.slice(offset, size)


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector and at least one column."""
    sizes = lengths(vectors)
    mask = np.arange(max(1, sizes.max())) < sizes[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix
