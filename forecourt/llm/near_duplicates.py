"""Cluster near-duplicate documents using ProbMinHash signatures, LSH and exact verification.

Exact duplicates are collapsed first. The remaining texts are candidates if they share several
bands. Each text can therefore skip its largest buckets, which are dominated by boilerplate, and
still share a smaller bucket with every candidate.

Candidates are verified in three passes, each comparing only texts not yet known to be connected:
against a bucket's lowest node, within tiles of bounded size, and finally across tiles. The first
two are linear and connect most of a large cluster. The last finds the remaining texts' edges.
After the first pass, buckets that still span many clusters are replaced by ``prefix_buckets``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from forecourt.llm.batches import split_batches, from_bytes
from forecourt.llm.columns import pack_row, text_or_empty, unpack_row
from forecourt.llm.prefixes import prefix_buckets
from forecourt.llm.probminhash import (
    BATCH_BYTES,
    SimilarityConfig,
    band_keys,
    shingle,
    sign,
    truncate_signatures,
)
from forecourt.llm.tiles import promising_texts, spanning_links
from forecourt.operators.components import component_roots
from forecourt.operators.frames import filter_by_keys, null_safe_join, prepare_skew_join
from forecourt.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    releasing_shuffles,
)

Batches = Iterator[pa.RecordBatch]

_ROW_KEY = ["doc_id", "digest"]
_BATCH_ROWS = 2_000
_BYTES_PER_TILE_ROW = 4_096
_EDGE_SCHEMA = "low long, high long"
_OUTSIDE_LARGEST_CLASS = "root != arena"


def near_duplicate_classes(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``class_size`` for each row.

    ``class_id`` is the lowest id in the connected component, or null if all its ids are null.
    Case and whitespace are normalized, so null, empty and blank texts form one cluster. Rows are
    clustered on their full text, even if their ids are null or duplicated. Other columns are
    ignored, and empty input yields empty output.
    """
    return _assign_classes(docs, nearness).select(
        "doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the lowest id and preserving all columns."""
    canonical = (
        _assign_classes(docs, nearness)
        .filter(_canonical_sort_key() == col("first"))
        .select(*_ROW_KEY)
    )
    rows = pack_row(docs, **_row_key_columns())
    key = struct(*_ROW_KEY).alias("key")
    canonical_rows = rows.select("row", key).join(
        canonical.select(key), "key", "left_semi"
    )
    return unpack_row(canonical_rows.dropDuplicates(["key"]))


def _row_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "digest": unhex(md5(text_or_empty()))}


def _canonical_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("nameless"), *_ROW_KEY)


def _assign_classes(docs: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return each row's key with its cluster's canonical row (``first``) and ``class_size``."""
    rows = pack_row(
        docs, **_row_key_columns(), text=make_valid_utf8(text_or_empty())
    ).drop("row")
    with releasing_shuffles(docs.sparkSession):
        labelled = materialize_and_clean_up(_assign_roots, rows, nearness)
    clusters = labelled.groupBy("root").agg(
        F.min(_canonical_sort_key()).alias("first"), count("*").alias("class_size")
    )
    return labelled.join(prepare_skew_join(clusters), "root")


def _assign_roots(rows: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return each row's id and digest with the ``root`` node that identifies its cluster."""
    schema = "doc_id long, digest binary, buckets array<long>, sketch binary"
    signatures = materialize(
        rows.mapInArrow(partial(_compute_signatures, nearness), schema)
    )
    nodes = materialize(
        signatures.dropDuplicates(["digest"]).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    members = materialize(_bucket_members(nodes, nearness))
    candidate_nodes = filter_by_keys(nodes.drop("buckets"), members.select("node"))
    candidates = materialize(
        null_safe_join(rows, candidate_nodes, _ROW_KEY, "inner")
        .drop(*_ROW_KEY)
        .dropDuplicates(["node"])
    )

    roots = _connected_components(members, candidates, nearness)
    roots_by_digest = _with_roots(nodes.select("digest", "node"), roots).drop("node")
    return signatures.select(*_ROW_KEY).join(roots_by_digest, "digest")


def _compute_signatures(nearness: SimilarityConfig, batches: Batches) -> Batches:
    sliced_batches = (
        batch.slice(offset, _BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    )
    for batch in split_batches(sliced_batches, BATCH_BYTES, "text"):
        signatures = sign(
            shingle(batch["text"], nearness.shingle_words), nearness.registers
        )
        keys = band_keys(signatures, nearness.bands)
        offsets = np.arange(len(batch) + 1, dtype=np.int32)
        sketches = from_bytes(
            truncate_signatures(signatures).ravel(), offsets * nearness.registers
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "buckets": pa.ListArray.from_arrays(
                    offsets * nearness.bands, keys.ravel()
                ),
                "sketch": sketches.cast(batch["digest"].type),
            }
        )


def _bucket_members(nodes: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return each text's shared buckets, excluding its ``shared_bands - 1`` largest ones.

    If two texts share ``shared_bands`` buckets, both remain in the smallest of them.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    by_bucket_size = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    ranked = members.join(prepare_skew_join(shared_buckets), "bucket").withColumn(
        "place", row_number().over(by_bucket_size)
    )
    return ranked.filter(col("place") >= nearness.shared_bands).select("bucket", "node")


def _connected_components(
    members: DataFrame, candidates: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that has a verified edge."""
    edges = materialize(_edges_to_min_node(members, candidates, nearness))
    initial_roots = edges.selectExpr("high AS node", "low AS root")
    members = _prune_hot_buckets(members, candidates, initial_roots, nearness)
    pooled = _pool_unresolved_buckets(members, candidates, initial_roots, nearness)
    roots = component_roots(
        edges.union(_find_tile_edges(_assign_single_tile(pooled), candidates, nearness))
    )

    multi_tile_nodes = pooled.filter("width > 1").select("node")
    if multi_tile_nodes.isEmpty():
        return roots
    pooled = _pool_unresolved_buckets(
        filter_by_keys(members, multi_tile_nodes), candidates, roots, nearness
    )
    cross_tile_edges = materialize(
        _find_tile_edges(_replicate_across_tiles(pooled), candidates, nearness)
    )
    if cross_tile_edges.isEmpty():
        return roots
    return component_roots(cross_tile_edges.union(roots.select("root", "node")))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _edges_to_min_node(
    members: DataFrame, candidates: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Connect each text to the lowest node across its buckets, if the two are near duplicates."""
    min_nodes = members.groupBy("bucket").agg(F.min("node").alias("low"))
    higher_nodes = members.join(prepare_skew_join(min_nodes), "bucket").filter(
        "low < node"
    )
    pairs = higher_nodes.groupBy(col("node").alias("high")).agg(
        F.min("low").alias("low")
    )
    for side, is_probe in (("high", True), ("low", False)):
        struct_expr = (
            f"(node, node AS root, sketch, text, {is_probe} AS seeker, true AS sought)"
        )
        pairs = pairs.join(
            candidates.selectExpr(f"node AS {side}", f"{struct_expr} AS {side}_text"),
            side,
        )
    tiles = pairs.select(array("high_text", "low_text").alias("texts"))
    return tiles.mapInArrow(partial(spanning_links, nearness), _EDGE_SCHEMA)


def _prune_hot_buckets(
    members: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    nearness: SimilarityConfig,
) -> DataFrame:
    """Replace hot buckets with prefix buckets. Each matching pair has an ``is_central`` member."""
    clusters = _with_roots(members, roots).select("bucket", "root").distinct()
    hot_buckets = (
        clusters.groupBy("bucket").count().filter(col("count") > nearness.crowd)
    )
    hot_buckets = materialize(hot_buckets)
    members = members.withColumn("is_central", lit(True))
    if hot_buckets.isEmpty():
        return members
    hot_bucket_nodes = members.join(hot_buckets, "bucket", "left_semi").select("node")
    texts = filter_by_keys(candidates.select("node", "text"), hot_bucket_nodes)
    prefix_members = materialize_and_clean_up(prefix_buckets, texts, nearness)
    return members.join(hot_buckets, "bucket", "left_anti").unionByName(prefix_members)


def _pool_unresolved_buckets(
    members: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    nearness: SimilarityConfig,
) -> DataFrame:
    """Pool the texts of buckets that still span several clusters by each bucket's largest cluster.

    That cluster's root is the pool key, ``arena``. Pooling avoids comparing a pair once per band.
    Every missing edge has an endpoint outside that cluster and a central one, so the smaller set is
    the probe side (``seeks``). Probes fill ``height`` tile rows, and all texts ``width`` columns.
    """
    slots = ceil((octet_length("text") + 1) / _BYTES_PER_TILE_ROW).alias("places")
    cluster_sizes = _with_roots(members, roots).groupBy("bucket", "root").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        max_by("root", struct("count", "root")).alias("arena"),
        count("*").alias("classes"),
    )
    pool_members = (
        members.join(prepare_skew_join(buckets.filter("classes > 1")), "bucket")
        .groupBy("arena", "node")
        .agg(bool_or("is_central").alias("is_central"))
        .join(_with_roots(candidates.select("node", "sketch", slots), roots), "node")
    )
    pool_members = materialize(pool_members)
    outside_slots, central_slots = (
        expr(f"sum(IF({condition}, places, 0))")
        for condition in (_OUTSIDE_LARGEST_CLASS, "is_central")
    )
    grids = pool_members.groupBy("arena").agg(
        (central_slots < outside_slots).alias("from_centre"),
        ceil(least(central_slots, outside_slots) / nearness.tile_size).alias("height"),
        ceil(F.sum("places") / nearness.tile_size).alias("width"),
    )
    pooled = pool_members.join(prepare_skew_join(grids.filter("height > 0")), "arena")
    return pooled.withColumn(
        "seeks", expr(f"IF(from_centre, is_central, {_OUTSIDE_LARGEST_CLASS})")
    )


def _tile_index(dimension: str) -> Column:
    return pmod(xxhash64("arena", "node"), col(dimension))


def _assign_single_tile(pooled: DataFrame) -> DataFrame:
    """Assign each text to one tile of its pool."""
    roles = {"seeker": col("seeks"), "sought": lit(True)}
    return pooled.withColumns({"tile": _tile_index("width"), **roles})


def _replicate_across_tiles(pooled: DataFrame) -> DataFrame:
    """Replicate each probe across a row of the tile grid, and each text down a column as a target."""
    row = when(col("seeks"), _tile_index("height"))
    column = _tile_index("width")
    tile, width = col("tile"), col("width")
    col_tiles = sequence(column, col("height") * width - 1, width)
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    replicated = pooled.withColumn(
        "tile", explode(coalesce(array_union(col_tiles, row_tiles), col_tiles))
    )
    return replicated.withColumns(
        {
            "seeker": floor(tile / width).eqNullSafe(row),
            "sought": tile % width == column,
        }
    )


def _find_tile_edges(
    tiled: DataFrame, candidates: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Find edges within each tile, prefiltering on sketches to avoid shuffling dissimilar texts."""

    def group_by_tile(rows: DataFrame) -> DataFrame:
        texts = collect_list(struct(*rows.columns)).alias("texts")
        # Use a struct key, or Spark would reuse the arena partitioning and run a pool in one task.
        return rows.groupBy(struct("arena", "tile")).agg(texts).select("texts")

    sketches = tiled.select(
        "arena", "tile", "node", "root", "sketch", "seeker", "sought"
    )
    prefiltered = group_by_tile(sketches).mapInArrow(
        partial(promising_texts, nearness), sketches.schema
    )
    with_texts = prefiltered.join(candidates.select("node", "text"), "node")
    return group_by_tile(with_texts).mapInArrow(
        partial(spanning_links, nearness), _EDGE_SCHEMA
    )
