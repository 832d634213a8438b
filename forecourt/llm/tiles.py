"""Compare the texts in a tile within a single task, without materializing all pairs.

A tile is a bounded array of structs in the ``texts`` column. Each struct has a ``node``, the
``root`` of its known cluster, and a ``sketch``. Texts flagged ``seeker`` (queries) are compared
against texts flagged ``sought`` (targets).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import as_bytes, split_batches, lengths, offsets_from_sizes
from forecourt.llm.probminhash import (
    BATCH_BYTES,
    SimilarityConfig,
    probability_jaccard,
    shingle,
)

Batches = Iterator[pa.RecordBatch]

_TEXTS_PER_CHUNK = 128
_ROUNDING_TOLERANCE = 1e-9


def promising_texts(nearness: SimilarityConfig, batches: Batches) -> Batches:
    """Yield one row per text whose sketch is similar to one from another cluster in its tile."""
    for batch in split_batches(batches, nearness.tile_size, "texts"):
        texts = batch["texts"].flatten()
        is_candidate = np.zeros(len(texts), bool)
        for query, candidates in _iter_candidates(
            batch["texts"], texts.field("root").to_numpy(), nearness
        ):
            is_candidate[query] = is_candidate[candidates] = True
        yield pa.RecordBatch.from_struct_array(texts.filter(is_candidate))


def spanning_links(nearness: SimilarityConfig, batches: Batches) -> Batches:
    """Yield a spanning forest of verified near-duplicate edges (``low``, ``high``) for each tile.

    The structs must also include ``text``. Candidates are verified best first and skipped once
    they are in the same cluster as the query.
    """
    for batch in split_batches(batches, _TEXTS_PER_CHUNK, "texts"):
        texts = batch["texts"].flatten()
        shingles = []
        for chunk in split_batches(
            [pa.RecordBatch.from_struct_array(texts)], BATCH_BYTES, "text"
        ):
            shingles += shingle(chunk["text"], nearness.shingle_words).by_text()

        root = texts.field("root").to_numpy().copy()
        edges = []
        for query, candidates in _iter_candidates(batch["texts"], root, nearness):
            step = 1
            while len(candidates):
                current, candidates = candidates[:step], candidates[step:]
                similarity = probability_jaccard(
                    shingles[query], [shingles[i] for i in current]
                )
                for neighbor in current[
                    similarity + _ROUNDING_TOLERANCE >= nearness.threshold
                ]:
                    if root[neighbor] != root[query]:
                        edges.append((query, neighbor))
                        root[root == root[neighbor]] = root[query]
                candidates = candidates[root[candidates] != root[query]]
                step = 8 * step
        endpoints = texts.field("node").to_numpy()[
            np.array(edges, np.int64).reshape(-1, 2)
        ]
        yield pa.record_batch(
            {"low": endpoints.min(axis=1), "high": endpoints.max(axis=1)}
        )


def _iter_candidates(
    tiles: pa.ListArray, root: np.ndarray, nearness: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and the indices of its candidates, best first.

    Candidates are targets in the same tile but another cluster that share enough sketch registers.
    """
    texts = tiles.flatten()
    offsets = offsets_from_sizes(lengths(tiles))
    min_shared = nearness.shared_registers
    sketches = as_bytes(texts.field("sketch"))[0].reshape(len(texts), -1)
    is_query, is_target = (np.array(texts.field(name)) for name in ("seeker", "sought"))
    for query in np.flatnonzero(is_query):
        next_tile = np.searchsorted(offsets, query, side="right")
        tile = slice(offsets[next_tile - 1], offsets[next_tile])
        targets = tile.start + np.flatnonzero(
            is_target[tile] & (root[tile] != root[query])
        )
        shared_counts = (sketches[targets] == sketches[query]).sum(axis=1)
        if count := np.count_nonzero(shared_counts >= min_shared):
            yield query, targets[np.argsort(-shared_counts)[:count]]
