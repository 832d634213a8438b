"""Prefix filtering to refine LSH buckets that are oversized because of shared boilerplate.

Define a text's *odds* relative to another text as the weight of its unshared shingles divided by
the weight of its shared ones. The pair's probability Jaccard similarity is at most
``1 / (1 + odds_a + odds_b)``. With shingles sorted rarest first, everything before the first
shared shingle is unshared, which gives a lower bound on both odds. Pages built from the same
template exhaust their odds budget (``allowance``) on unique content before reaching the template.

The bound holds for any ordering, so a short list of the most frequent shingles is sorted last
and sent to every task. For those beyond a text's allowance, tasks emit only the total weight.

Most other shingles occur in a single text and cannot produce a match. They are filtered out in
one shuffle of packed shingles into bounded-size partitions. Only shared shingles become rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from forecourt.llm.batches import (
    as_bytes,
    split_batches,
    from_bytes,
    offsets_from_sizes,
    mix64,
)
from forecourt.llm.probminhash import BATCH_BYTES, SimilarityConfig, shingle
from forecourt.operators.frames import prepare_skew_join
from forecourt.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-6
_LISTED_SHINGLES = 1 << 16
_UNLISTED_RANK = np.iinfo(np.int32).max
_SHINGLES_PER_PART = 1 << 19
_SHINGLE_DTYPE = np.dtype(
    [("bucket", "<i8"), ("node", "<i8"), ("share", "<f8"), ("rank", "<i4")]
)


def prefix_buckets(texts: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` to one ``bucket`` per prefix shingle of its ``text``.

    A prefix shingle is one that could be the first shared with a near duplicate. Every
    near-duplicate pair shares a bucket in which at least one of the two has ``is_central`` set.
    """
    odds = col("odds")
    allowance = 1 / nearness.threshold - 1 + _ROUNDING_TOLERANCE
    common, total_shingles = _find_common_shingles(texts, nearness)
    pack_batches = partial(
        _pack_shingle_batches,
        nearness,
        common,
        allowance,
        1 + total_shingles // _SHINGLES_PER_PART,
    )
    shared_df = (
        texts.mapInArrow(pack_batches, "part long, shingles binary")
        .groupBy("part")
        .applyInArrow(
            _shared, "bucket long, node long, share double, rank int, count long"
        )
    )
    suffix_window = Window.partitionBy("node").orderBy("rank", desc("count"), "bucket")
    suffix_weight = F.sum("share").over(suffix_window)
    prefixes_df = materialize(
        shared_df.select(
            "bucket", "node", (1 / suffix_weight - 1).alias("odds")
        ).filter(odds <= allowance)
    )
    min_odds_df = prefixes_df.groupBy("bucket").agg(F.min("odds").alias("lowest"))
    return (
        prefixes_df.join(prepare_skew_join(min_odds_df), "bucket")
        .filter(odds + col("lowest") <= allowance)
        .select("bucket", "node", (2 * odds <= allowance).alias("is_central"))
    )


def _find_common_shingles(
    texts: DataFrame, nearness: SimilarityConfig
) -> tuple[np.ndarray, int]:
    """Return a capped list of common shingles, most frequent first, and the total shingle count."""
    batch_counts_df = texts.select("text").mapInArrow(
        partial(_count_shared_shingles, nearness), "bucket long, n long"
    )
    totals_df = (
        batch_counts_df.groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .filter(f"n > {nearness.crowd}")
    )
    top_shingles = (
        totals_df.orderBy(desc("n"), "bucket").limit(1 + _LISTED_SHINGLES).toArrow()
    )
    return (
        top_shingles["bucket"].drop_null().to_numpy(),
        pc.max(top_shingles["n"]).as_py() or 0,
    )


def _count_shared_shingles(
    nearness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count shingles shared within each batch. A null ``bucket`` holds the count of all shingles."""
    for batch in split_batches(batches, BATCH_BYTES, "text"):
        hashes = shingle(batch["text"], nearness.shingle_words).hashes.view(np.int64)
        buckets, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"bucket": buckets[counts > 1], "n": counts[counts > 1]})
        yield pa.record_batch({"bucket": pa.nulls(1, pa.int64()), "n": [len(hashes)]})


def _pack_shingle_batches(
    nearness: SimilarityConfig,
    common: np.ndarray,
    allowance: float,
    parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack a task's ``shingles`` by ``part``, flushing when the buffer reaches the partition size."""
    buffer = []
    for batch in split_batches(batches, BATCH_BYTES, "text"):
        binary = (
            pa.large_binary()
            if pa.types.is_large_string(batch["text"].type)
            else pa.binary()
        )
        buffer.append(_ranked_shingles(nearness, common, allowance, batch))
        if sum(map(len, buffer)) >= _SHINGLES_PER_PART:
            yield _partition_shingles(np.concatenate(buffer), parts, binary)
            buffer = []
    if buffer:
        yield _partition_shingles(np.concatenate(buffer), parts, binary)


def _partition_shingles(
    shingles: np.ndarray, parts: int, binary: pa.DataType
) -> pa.RecordBatch:
    """Hash-partition shingles and pack each partition into a binary value.

    Common shingles are salted by node because they need no count and would cause skew.
    """
    key = shingles["bucket"] ^ np.where(
        shingles["rank"] == _UNLISTED_RANK, 0, shingles["node"]
    )
    partition_ids = (mix64(key.view(np.uint64)) % parts).view(np.int64)
    nonempty_partitions, sizes = np.unique(partition_ids, return_counts=True)
    data = shingles.take(np.argsort(partition_ids, kind="stable")).view(np.uint8)
    packed = from_bytes(data, offsets_from_sizes(sizes) * _SHINGLE_DTYPE.itemsize)
    return pa.record_batch(
        {"part": nonempty_partitions, "shingles": packed.cast(binary)}
    )


def _ranked_shingles(
    nearness: SimilarityConfig,
    common: np.ndarray,
    allowance: float,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return each text's shingles with their weight ``share`` and their ``rank`` in ``common``.

    Common shingles beyond the text's ``allowance`` are collapsed into the rarest of them, which
    carries their combined weight.
    """
    shingles = shingle(batch["text"], nearness.shingle_words)
    text_idx = np.repeat(np.arange(len(batch)), np.diff(shingles.offsets))
    bucket = shingles.hashes.view(np.int64)
    share = shingles.weights / np.bincount(text_idx, shingles.weights)[text_idx]
    rank = pc.index_in(bucket, pa.array(common)).fill_null(_UNLISTED_RANK).to_numpy()
    order = np.lexsort((rank, text_idx))
    bucket = bucket[order]
    share = share[order]
    rank = rank[order]

    cumulative_share = np.cumsum(share)
    suffix_weight = (
        cumulative_share - (cumulative_share - share)[shingles.offsets[text_idx]]
    )
    exceeds_allowance = (rank != _UNLISTED_RANK) & (suffix_weight * (1 + allowance) < 1)
    share = np.where(
        exceeds_allowance,
        np.bincount(text_idx, share * exceeds_allowance)[text_idx],
        share,
    )
    should_emit = np.append(
        ~exceeds_allowance[1:] | (text_idx[1:] != text_idx[:-1]), True
    )
    columns = bucket, batch["node"].to_numpy()[text_idx], share, rank
    return np.rec.fromarrays(
        [column[should_emit] for column in columns], dtype=_SHINGLE_DTYPE
    )


def _shared(parcels: pa.Table) -> pa.Table:
    """Unpack a partition and return its shared shingles with their per-partition ``count``."""
    shingles = as_bytes(parcels["shingles"].combine_chunks())[0].view(_SHINGLE_DTYPE)
    _, inverse, counts = np.unique(
        shingles["bucket"], return_inverse=True, return_counts=True
    )
    is_shared = (counts[inverse] > 1) | (shingles["rank"] != _UNLISTED_RANK)
    columns = {name: shingles[name][is_shared] for name in _SHINGLE_DTYPE.names}
    return pa.table({**columns, "count": counts[inverse[is_shared]]})
