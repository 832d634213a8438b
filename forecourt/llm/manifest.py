"""Merkle manifests with an inclusion proof for every row, using only built-in Spark functions.

Each group of rows, such as a language, has its own tree, and a top-level tree over their subroots
produces the root. Leaves are ranked globally, and every node is labelled with the interval
``[low, high)`` of the leaf ranks it covers. A leaf's ancestors are the nodes whose interval
contains its rank, and its proof consists of their children whose interval does not.

A digest is the SHA-256 of its concatenated inputs, in lower-case hex.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.operators.frames import null_safe_join, prepare_skew_join, union_all
from forecourt.operators.ordered import group_sum, row_position, with_window_measures
from forecourt.sources.scratch import materialize, materialize_and_clean_up
from forecourt.sources.store import Store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Maximum number of ranks per bucket in the range join. Wider nodes are replicated to every bucket
# they cover, so not even the root becomes a hot key.
_BUCKET_RANKS = 4_096

_CHILDREN = "array<struct<low:bigint,high:bigint,digest:string>>"


@dataclass(frozen=True)
class Manifest:
    """Merkle trees over the ``fields`` of a dataset. ``root`` is None for an empty dataset.

    ``leaves`` has ``doc_id``, ``leaf``, ``rank`` and ``run``, the first rank under the same parent.
    ``nodes`` has the ``level``, interval, ``digest``, ``children`` and ``is_subroot`` flag of every
    internal node. ``bucket_ranks`` is the range join's bucket width at each level.
    """

    root: str | None
    fields: Sequence[str]
    bucket_ranks: Sequence[int]
    leaves: DataFrame
    nodes: DataFrame

    def save(self, folder: str) -> None:
        """Commit the manifest as the next version of the store at ``folder``."""
        metadata = {
            "root": self.root,
            "fields": self.fields,
            "bucket_ranks": self.bucket_ranks,
        }
        store = Store(self.leaves.sparkSession, folder)
        store.commit(
            {"leaves": self.leaves, "nodes": self.nodes}, {"manifest": metadata}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        store = Store(spark, folder)
        return cls(
            **store.properties["manifest"], leaves=store["leaves"], nodes=store["nodes"]
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    fan_out: int = 8,
) -> Manifest:
    """Build a Merkle manifest with one leaf per row and up to ``fan_out`` children per node.

    Groups are sorted in byte order and their leaves by ``doc_id``, nulls first in both. Ties are
    broken by digest, and each duplicate row gets its own leaf. Null and empty fields hash
    differently, texts are hashed without truncation, and other columns are ignored.
    """
    if fan_out < 2:
        raise ValueError("A node must be allowed two children or more.")
    rows = docs.select(col(group_by).alias("group"), *_id_and_digest(fields, "digest"))
    leaves = materialize_and_clean_up(_leaf_nodes, rows)
    group_levels = _build_levels(leaves, fan_out)
    subroots = (
        union_all(group_levels).filter("width = 1").select("low", "high", "digest")
    )
    top_leaves = with_window_measures(
        subroots, ["low"], place=row_position(), width=group_sum(lit(1))
    )
    top_levels = _build_levels(
        materialize(top_leaves.withColumn("tree", lit(0))), fan_out
    )

    internal = [
        level.withColumn("is_subroot", col("width") == 1) for level in group_levels[1:]
    ]
    internal += [level.withColumn("is_subroot", lit(False)) for level in top_levels[1:]]
    columns = ["low", "high", "digest", "children", "is_subroot"]
    empty_nodes = leaves.limit(0).withColumns(
        {"children": lit(None).cast(_CHILDREN), "is_subroot": lit(False)}
    )
    nodes = union_all(
        level.select(lit(index).alias("level"), *columns)
        for index, level in enumerate(internal or [empty_nodes])
    )
    heights = [*range(1, len(group_levels)), *range(1, len(top_levels))]
    run = col("low") - (col("place") - 1) % fan_out
    return Manifest(
        root=top_levels[-1].agg(F.max("digest")).first()[0],
        fields=tuple(fields),
        bucket_ranks=[min(fan_out**height, _BUCKET_RANKS) for height in heights],
        leaves=leaves.select("doc_id", "digest", "low", run).toDF(
            "doc_id", "leaf", "rank", "run"
        ),
        nodes=nodes,
    )


def build_proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves`` (by default, all manifest leaves).

    For each ancestor from the bottom up, a proof lists the sibling digests to the ``left`` and
    ``right`` of the path to the leaf. In a single-leaf group, the leaf is its own subroot.
    """
    leaves = manifest.leaves if leaves is None else leaves
    # Leaves in the same run share their ancestors, so look up and shuffle each path once per run.
    paths = _ancestor_paths(manifest, leaves.select("run").distinct())
    path = coalesce("path", array())
    rank = col("rank")

    def get_siblings(ancestor: Column) -> Column:
        return struct(
            F.filter(ancestor.children, lambda child: child.high <= rank).digest.alias(
                "left"
            ),
            F.filter(ancestor.children, lambda child: child.low > rank).digest.alias(
                "right"
            ),
        )

    subroot = get(F.filter(path, lambda ancestor: ancestor.is_subroot).digest, 0)
    return leaves.join(paths.hint("merge"), "run", "left").select(
        *leaves.columns,
        coalesce(subroot, "leaf").alias("subroot"),
        lit(manifest.root).cast("string").alias("root"),
        when(rank.isNotNull(), transform(path, get_siblings)).alias("proof"),
    )


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row, returning its proof (see ``build_proofs``), ``folded_root`` and ``verified``.

    The root is recomputed from the row's digest and the proof of the first leaf with that digest,
    falling back to the first leaf with the same ``doc_id`` (null-safe). Unmatched rows have no leaf
    or proof and fail verification. Use ``find_missing_leaves`` to find rows absent from ``docs``.
    """
    rows = materialize(docs.select(*_id_and_digest(manifest.fields, "found")))
    row_counts = rows.groupBy(*rows.columns).count()

    def get_first_leaf(key: Column, name: str) -> DataFrame:
        first_leaf = F.min(struct("rank", "run", "leaf")).alias(name)
        return prepare_skew_join(manifest.leaves.groupBy(key).agg(first_leaf))

    by_digest = row_counts.join(
        get_first_leaf(col("leaf").alias("found"), "same"), "found", "left"
    )
    matched = null_safe_join(
        by_digest, get_first_leaf(col("doc_id"), "namesake"), ["doc_id"], "left"
    )
    resolved = matched.withColumn("own", coalesce("same", "namesake")).select(
        "doc_id",
        "found",
        "count",
        "own.leaf",
        "own.rank",
        # Salt unmatched rows with nonexistent runs; a null join key would send them to one task.
        coalesce("own.run", -1 - crc32("found")).alias("run"),
    )
    return (
        build_proofs(manifest, materialize(resolved))
        .withColumn("folded_root", root_from_proof(col("found"), col("proof")))
        .withColumn("verified", coalesce(col("folded_root") == col("root"), lit(False)))
        .transform(_replicate_rows)
        .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified")
    )


def find_missing_leaves(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the manifest leaves whose row is missing from ``docs`` or has been modified."""
    doc_digests = (
        docs.select(*_id_and_digest(manifest.fields, "leaf")).select("leaf").distinct()
    )
    return manifest.leaves.join(prepare_skew_join(doc_digests), "leaf", "left_anti")


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return aggregate(
        proof, leaf, lambda acc, step: digest(concat_ws("", step.left, acc, step.right))
    )


def digest(text: Column) -> Column:
    return sha2(text, 256)


def _id_and_digest(fields: Sequence[str], name: str) -> list[Column]:
    """Return a row's id and digest. Length prefixes keep field boundaries unambiguous."""
    values = [col(field).cast("string") for field in fields]
    length_prefixed = [
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    ]
    return [col("doc_id").cast("long"), digest(concat(*length_prefixed)).alias(name)]


def _leaf_nodes(rows: DataFrame) -> DataFrame:
    """Build leaf nodes, each with a 1-based ``place`` among its ``tree``'s ``width`` leaves."""
    # Duplicate rows are otherwise identical, so a nondeterministic tie-breaker is safe.
    with_tiebreaker = materialize(
        rows.withColumn("copy", monotonically_increasing_id())
    )
    ranked = with_window_measures(
        with_tiebreaker,
        ["group", "doc_id", "digest", "copy"],
        high=row_position(),
        place=row_position(within=["group"]),
        width=group_sum(lit(1), within=["group"]),
    )
    return ranked.selectExpr(
        "doc_id",
        "high - place AS tree",
        "place",
        "width",
        "high - 1 AS low",
        "high",
        "digest",
    )


def _build_levels(base_level: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build the levels of all trees from ``base_level`` up. Each tree ends at ``width`` 1."""
    levels = [base_level]
    max_width = base_level.agg(F.max("width")).first()[0] or 0
    parent_keys = [
        expr(f"({name} + {fan_out - 1}) div {fan_out}").alias(name)
        for name in ("place", "width")
    ]
    while fan_out ** (len(levels) - 1) < max_width:
        sibling_groups = levels[-1].filter("width > 1").groupBy("tree", *parent_keys)
        parents = sibling_groups.agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            sort_array(collect_list(struct("low", "high", "digest"))).alias("children"),
        )
        parent_digest = digest(concat_ws("", col("children.digest")))
        levels.append(materialize(parents.withColumn("digest", parent_digest)))
    return levels


def _ancestor_paths(manifest: Manifest, runs: DataFrame) -> DataFrame:
    """Return the ancestor ``path`` of each ``run``, using a range join on level and rank bucket."""
    widths = lit(list(manifest.bucket_ranks)).cast("array<long>")
    probes = runs.select("run", posexplode(widths).alias("level", "ranks")).selectExpr(
        "run", "level", "run div ranks AS bucket"
    )
    bucketed_nodes = manifest.nodes.withColumn(
        "ranks", get(widths, col("level"))
    ).withColumn(
        "bucket", explode(expr("sequence(low div ranks, (high - 1) div ranks)"))
    )
    ancestor = struct("level", "digest", "is_subroot", "children")
    return (
        probes.join(bucketed_nodes.hint("merge"), ["level", "bucket"])
        .filter("low <= run AND run < high")
        .groupBy("run")
        .agg(sort_array(collect_list(ancestor)).alias("path"))
    )


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, exploding in two steps to avoid large arrays."""
    offsets = sequence(lit(0), col("count") - 1, lit(_BUCKET_RANKS))
    chunk = sequence(lit(1), least(col("count") - col("first"), lit(_BUCKET_RANKS)))
    return rows.withColumn("first", explode(offsets)).withColumn("copy", explode(chunk))
