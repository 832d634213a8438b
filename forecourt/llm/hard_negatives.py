"""Hard negative mining for contrastive training, using exact integer inner products.

Anchors and candidate rows are hash-partitioned into blocks by id, regardless of label. Each pair of
blocks forms a bounded-size tile that one task scores with ``residues``. The first pass over the
tiles finds the positives, each of which defines a score window. The second pass finds the
top-scoring negatives in each window. Each tile emits only its local top-k candidates, which avoids
both a broadcast and materializing all pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.batches import lengths
from forecourt.llm.residues import ResidueMatrix, inner_products
from forecourt.llm.vectors import batch_by_length, as_matrix, checked_score
from forecourt.sources.scratch import materialize

_RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")

# Anchors and rows per matrix multiplication, sized so the scores fit in the CPU cache.
_STEP_ANCHORS, _STEP_ROWS = 32, 8_192
_STEP_COMPONENTS = 1 << 20

_EXCLUDED_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score: high
    enough to be hard, but not so high that it is likely a mislabeled positive. Each block holds
    about ``block_components`` vector components.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    block_components: int = 1 << 22


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    Both inputs need an integer ``label`` and come from ``quantize``, which handles nulls, duplicate
    ids and extra columns. Positives are the top-scoring other rows with the anchor's label.
    Negatives are the top-scoring rows with a different label in the positive's score window. Ties
    are broken by lowest id. A positive with a score below 0 has an empty window, and one whose
    score overflows a bigint raises an error. Shorter vectors are treated as zero-padded, regardless
    of the length difference. Empty inputs produce no triplets.
    """
    columns = ["vec_id", col("label").cast("long"), "vector"]
    vectors, anchors = (materialize(df.select(*columns)) for df in (vectors, anchors))
    grid = _grid_shape(vectors, anchors, config.block_components)

    one_percent = col("score").cast("decimal(19,0)") / 100
    positive_struct = struct(
        "rank",
        "vec_id",
        checked_score("anchor", "anchor_id"),
        ceil(one_percent * config.low_percent).cast("long").alias("low"),
        floor(one_percent * config.high_percent).cast("long").alias("high"),
    )
    positives_df = materialize(
        _top_k_candidates(
            vectors, anchors, grid, _positive_candidates, config.positives
        )
        .filter("score >= 0")
        .groupBy("anchor_id")
        .agg(sort_array(collect_list(positive_struct)).alias("positives"))
    )
    windows_df = positives_df.selectExpr(
        "anchor_id AS vec_id", "positives.low", "positives.high"
    )
    negatives_df = _top_k_candidates(
        vectors,
        anchors.join(windows_df, "vec_id"),
        grid,
        _negative_candidates,
        config.negatives,
    )
    matched_positive = col("positives")[col("window")]
    return negatives_df.join(positives_df, "anchor_id").select(
        "anchor_id",
        matched_positive.vec_id.alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        matched_positive.score.alias("positive_score"),
        col("score").alias("negative_score"),
    )


class _TileChunk:
    """A chunk of a tile's rows, prepared for matrix multiplication."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.matrix = ResidueMatrix(as_matrix(rows["vector"]))
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()


# Per window: candidate ids and an anchor-by-candidate score matrix, with excluded pairs masked.
Candidates = Iterator[tuple[np.ndarray, np.ndarray]]


def _positive_candidates(anchors: _TileChunk, rows: _TileChunk) -> Candidates:
    matching_idx = np.flatnonzero(np.isin(rows.labels, anchors.labels))
    ids = rows.ids[matching_idx]
    scores = inner_products(anchors.matrix, rows.matrix, matching_idx)
    eligible = (anchors.labels[:, None] == rows.labels[matching_idx]) & (
        anchors.ids[:, None] != ids
    )
    yield ids, np.where(eligible, scores, _EXCLUDED_SCORE)


def _negative_candidates(anchors: _TileChunk, rows: _TileChunk) -> Candidates:
    scores = inner_products(anchors.matrix, rows.matrix)
    scores[anchors.labels[:, None] == rows.labels] = _EXCLUDED_SCORE
    lower_bounds = as_matrix(anchors.rows["low"])
    upper_bounds = as_matrix(anchors.rows["high"])
    upper_bounds[
        np.arange(upper_bounds.shape[1]) >= lengths(anchors.rows["high"])[:, None]
    ] = -1
    for low, high in zip(lower_bounds.T[:, :, None], upper_bounds.T[:, :, None]):
        yield rows.ids, np.where(
            (low <= scores) & (scores <= high), scores, _EXCLUDED_SCORE
        )


def _grid_shape(
    vectors: DataFrame, anchors: DataFrame, block_components: int
) -> tuple[int, int]:
    """Return the number of anchor blocks and candidate blocks.

    Uses more candidate blocks than memory requires if that gives every task work, as long as the
    replicated anchors do not exceed the candidates in size.
    """
    size_expr = coalesce(F.sum(size("vector") + 2), lit(1))
    anchors_size, vectors_size = (
        df.agg(size_expr).first()[0] for df in (anchors, vectors)
    )
    height = -(-anchors_size // block_components)
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return height, max(
        -(-vectors_size // block_components),
        min(num_partitions // height, vectors_size // anchors_size),
    )


def _top_k_candidates(
    vectors: DataFrame,
    anchors: DataFrame,
    grid: tuple[int, int],
    candidate_fn: Callable[[_TileChunk, _TileChunk], Candidates],
    k: int,
) -> DataFrame:
    """Return the global top ``k`` candidates per anchor and window, with their ``rank``."""
    height, width = grid
    grid_row, grid_col = (pmod(xxhash64("vec_id"), num_blocks) for num_blocks in grid)
    num_partitions = min(
        height * width,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_tile(rows: DataFrame, tile_ids: Column) -> GroupedData:
        # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
        return (
            rows.withColumn("tile", explode(tile_ids))
            .repartition(num_partitions, "tile")
            .groupBy("tile")
        )

    grouped_anchors = group_by_tile(
        anchors, sequence(grid_row * width, (grid_row + 1) * width - 1)
    )
    grouped_vectors = group_by_tile(
        vectors, sequence(grid_col, lit(height * width - 1), lit(width))
    )
    candidates_df = grouped_anchors.cogroup(grouped_vectors).applyInArrow(
        lambda tile_anchors, rows: _search_tile(candidate_fn, k, tile_anchors, rows),
        ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        desc("score"), "vec_id"
    )
    return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _search_tile(
    candidate_fn: Callable[[_TileChunk, _TileChunk], Candidates],
    k: int,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    results = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
    anchor_chunks = list(_pieces(anchors, "label", _STEP_ANCHORS))
    for row_chunk in _pieces(rows, "vec_id", _STEP_ROWS):
        for anchor_chunk in anchor_chunks:
            for window, (ids, scores) in enumerate(
                candidate_fn(anchor_chunk, row_chunk)
            ):
                for anchor_idx, candidate_idx, top_scores in _iter_top_k(scores, k):
                    windows = np.full(len(anchor_idx), window)
                    results.append(
                        np.stack(
                            [
                                anchor_chunk.ids[anchor_idx],
                                windows,
                                ids[candidate_idx],
                                top_scores,
                            ]
                        )
                    )
    return pa.table(dict(zip(_RESULT_COLUMNS, np.hstack(results))))


def _pieces(table: pa.Table, sort_key: str, max_rows: int) -> Iterator[_TileChunk]:
    for batch in table.sort_by(sort_key).combine_chunks().to_batches():
        yield from map(_TileChunk, batch_by_length(batch, _STEP_COMPONENTS, max_rows))


def _iter_top_k(
    scores: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row's next-best (row, column, score) up to ``k`` times, leftmost first on ties."""
    row_idx = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        col_idx = scores.argmax(axis=1)
        top_scores = scores[row_idx, col_idx]
        scores[row_idx, col_idx] = _EXCLUDED_SCORE
        yield row_idx[top_scores > _EXCLUDED_SCORE], col_idx[
            top_scores > _EXCLUDED_SCORE
        ], top_scores[top_scores > _EXCLUDED_SCORE]
