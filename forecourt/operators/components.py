"""Connected components of records that are transitively linked by shared values.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020) until no edges remain. Each pass merges every node into the
lowest-hash node it is known to be connected to, removing a constant fraction of the nodes in
expectation. Even one long chain therefore takes only O(log n) passes. A pass consists of
aggregations and joins, so high-degree nodes do not cause skew.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from forecourt.operators.frames import prepare_skew_join
from forecourt.sources.scratch import materialize


def connected_groups(member_values: DataFrame) -> DataFrame:
    """Transitively group the ``member`` ids that match on all other columns of ``member_values``.

    Returns ``member``, ``group_id`` (the group's lowest member) and ``group_size`` for groups of
    two or more. Rows containing a null create no edges.
    """
    roots = component_roots(_star_edges(member_values))
    groups = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return roots.join(prepare_skew_join(groups), "root").select(
        F.col("node").alias("member"), "group_id", "group_size"
    )


def with_singleton_groups(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Look up the group of each id in the single-column ``members``, defaulting to a singleton."""
    (id_column,) = members.columns
    return members.join(
        groups.withColumnRenamed("member", id_column), id_column, "left"
    ).select(
        id_column,
        coalesce("group_id", id_column).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its connected component.

    ``edges`` has the bigint node ids ``low`` and ``high``. A root is an arbitrary node of its
    component and identifies that component uniquely.
    """
    mappings = []
    for seed in count():
        edges = materialize(edges.select("low", "high").hint("rebalance", "low"))
        if edges.isEmpty():
            break
        mappings.append(materialize(_merge_targets(edges, seed)))
        edges = _contract_edges(edges, mappings[-1])

    roots = (mappings.pop() if mappings else edges).toDF("node", "root")
    for mapping in reversed(mappings):
        resolved = mapping.join(
            roots.withColumnRenamed("node", "target"), "target", "left"
        )
        roots = resolved.select("node", coalesce("root", "target").alias("root"))
    return materialize(roots) if mappings else roots


def _star_edges(member_values: DataFrame) -> DataFrame:
    """Link members that share a value to the lowest one, giving n - 1 edges, not all pairs."""
    value_columns = [name for name in member_values.columns if name != "member"]
    hubs = (
        member_values.groupBy(*value_columns)
        .agg(F.min("member").alias("low"), F.max("member").alias("last"))
        .filter("low < last")
    )
    spokes = member_values.join(prepare_skew_join(hubs), value_columns).filter(
        "member > low"
    )
    return spokes.select("low", F.col("member").alias("high")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``target``, the lowest-hash node it is connected to in any batch.

    Direct neighbours are always considered. Also following paths within a batch acts as a
    map-side combine: it needs no shuffle and reduces the number of passes.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_targets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, id_hashes = np.stack([column.to_numpy() for column in batch]).reshape(
                2, -1
            )
            hashes, indices, inverse = np.unique(
                id_hashes, return_index=True, return_inverse=True
            )
            nodes, (low, high) = ids[indices], inverse.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[low] != parent[high]).any():
                root_a, root_b = parent[low], parent[high]
                np.minimum.at(
                    parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": nodes, "target": nodes[parent], "hash": hashes[parent]}
            )

    hashed = edges.select(
        "low", "high", *(xxhash64(lit(seed), col) for col in ("low", "high"))
    )
    candidates = hashed.mapInArrow(
        find_local_targets, "node long, target long, hash long"
    )
    return candidates.groupBy("node").agg(min_by("target", "hash").alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("low", "one"), "low")
        .join(mapping.toDF("high", "other"), "high")
        .filter("one != other")
        .select(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .distinct()
    )
