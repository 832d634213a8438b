"""Exact top-k search by integer inner product over a bit-sliced index.

The index stores vectors in blocks. An equi-join pairs every index block with every query block,
so neither side is broadcast or collected. Each pair emits at most k rows per query.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from forecourt.llm.bit_slices import (
    top_k_mask,
    pack,
    read,
    slice_columns,
    weighted_sums,
)
from forecourt.llm.vectors import (
    HIGHEST,
    LOWEST,
    batch_by_length,
    as_matrix,
    checked_score,
)
from forecourt.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_BLOCK_COMPONENTS = 1 << 20
# Queries are scored in chunks, sized so that one bit slice of their sums is about this many words.
_WORDS_PER_STEP = 512


def build_index(vectors: DataFrame) -> DataFrame:
    """Build a bit-sliced index with one row per block of quantized vectors.

    Each row holds the vector ``ids``, the per-dimension minimums (``floors``) and the bit
    ``slices`` of the values relative to those minimums.
    """

    def build_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch_by_length(
                batch.sort_by("vec_id"), _BLOCK_COMPONENTS, len(batch)
            ):
                values = as_matrix(block["vector"])
                floors = values.min(axis=0)
                slices = (
                    slice_columns((values - floors).view(np.uint64))
                    .ravel()
                    .view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "ids": [block["vec_id"].to_numpy()],
                        "floors": [floors],
                        "slices": [slices],
                    }
                )

    return vectors.select("vec_id", "vector").mapInArrow(
        build_blocks, "ids array<long>, floors array<long>, slices array<long>"
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, block_size: int = 512
) -> DataFrame:
    """Return the top ``k`` rows per quantized query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded, whatever the length difference. Scores of any magnitude are ranked exactly, but a
    returned score that overflows a bigint raises an error. The result is empty if either input is
    empty. Queries are shuffled in blocks of about ``block_size``.
    """
    queries = materialize(queries.select("vec_id", "vector"))
    num_blocks = max(1, -(-queries.count() // block_size))
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt the join when query blocks are few: replicate them across lanes that split the index.
    num_lanes = -(-4 * num_partitions // num_blocks)

    query_blocks = (
        queries.groupBy(pmod(F.hash("vec_id"), num_blocks).alias("block"))
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_lanes - 1))))
    )
    index_blocks = index.withColumn(
        "lane", pmod(F.hash(col("ids")[0]), num_lanes)
    ).withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    # Force a sort-merge join: Spark's size estimates ignore the replication, so it might broadcast.
    keys = ["block", "lane"]
    pairs = index_blocks.repartition(num_partitions, *keys).join(
        query_blocks.hint("merge"), keys
    )
    candidates = pairs.mapInArrow(
        partial(_search_blocks, k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select(
        "query_id", "rank", "vec_id", checked_score("query", "query_id")
    )


def _search_blocks(k: int, batches: Batches) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            ids, floors, slices = (
                batch[name][row].values.to_numpy()
                for name in ("ids", "floors", "slices")
            )
            num_words = -(-len(ids) // 64)
            columns = slices.view(np.uint64).reshape(-1, len(floors), num_words)
            queries = pa.RecordBatch.from_struct_array(batch["queries"][row].values)
            chunk_size = -(-_WORDS_PER_STEP // num_words)
            for chunk in batch_by_length(queries, _BLOCK_COMPONENTS, chunk_size):
                query_ids = chunk["vec_id"].to_numpy()
                weights = as_matrix(chunk["vector"])[:, : len(floors)]
                shared_dims = slice(weights.shape[1])
                sums, constants = weighted_sums(columns[:, shared_dims], weights)
                constants += weights.astype(object) @ floors[shared_dims].astype(object)
                query, hits = np.nonzero(
                    top_k_mask(sums, pack(query_ids[:, None] != ids), k)
                )
                scores = (read(sums, query, hits) + constants[query]).clip(
                    LOWEST, HIGHEST
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids[query],
                        "vec_id": ids[hits],
                        "score": np.int64(scores),
                    }
                )
