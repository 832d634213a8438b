"""Deletes along the declared foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forecourt.operators.frames import filter_by_keys, distinct_for_skew_join, union_all
from forecourt.operators.keys import parent_keys
from forecourt.schema.model import CASCADE, RESTRICT, ForeignKey, Table
from forecourt.schema.tables import DATA_TABLES, DEPENDENCY_TIERS
from forecourt.session import run_concurrently
from forecourt.sources.patches import Patch
from forecourt.sources.scratch import materialize


@dataclass(frozen=True)
class CascadeDeleteResult:
    """The rows of every table that a delete reaches, divided into those kept and removed.

    ``patches`` make the stored tables equal to the rows kept.
    """

    kept: dict[str, DataFrame]
    removed: dict[str, DataFrame]
    patches: dict[str, Patch]


def restricting_keys(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """The child tables and keys through which a row forbids the delete of its ``parent``."""
    return _foreign_keys_to(parent.name, RESTRICT)


def blocking_rows(
    tables: Mapping[str, DataFrame], parent: Table, ids: DataFrame
) -> DataFrame:
    """The rows that forbid deleting those ``ids`` that exist, in a parent with restricting keys."""
    targets = filter_by_keys(tables[parent.name], ids.toDF(parent.id_column))
    return union_all(
        filter_by_keys(tables[child.name], parent_keys(targets, key)).select(
            lit(parent.name).alias("parent_table"),
            col(key.columns[0]).alias("parent_id"),
            lit(child.name).alias("child_table"),
            col(child.id_column).alias("child_id"),
        )
        for child, key in restricting_keys(parent)
    )


def cascade_delete(
    tables: Mapping[str, DataFrame], ids: Mapping[str, DataFrame]
) -> CascadeDeleteResult:
    """Remove the rows with the given ids, by table name, and whatever cascades from them.

    The keys that go in one tier are written before the next is planned. Their size is then known,
    and for a delete of ordinary size the large child tables are filtered without a shuffle.
    """
    deletion = CascadeDeleteResult({}, {}, {})
    removed_keys: dict[str, DataFrame] = {}

    def write_keys(name: str) -> DataFrame:
        return materialize(
            deletion.removed[name].select(*_cascading_columns(name)).distinct()
        )

    for tier in DEPENDENCY_TIERS:
        for table in tier:
            causes = [
                parent_keys(removed_keys[key.parent], key)
                for key in table.foreign_keys
                if key.on_delete == CASCADE and key.parent in removed_keys
            ]
            if table.name in ids:
                causes.append(
                    distinct_for_skew_join(ids[table.name].toDF(table.id_column))
                )
            if causes:
                kept, removed = _split_kept_and_removed(tables[table.name], causes)
                deletion.kept[table.name], deletion.removed[table.name] = kept, removed
                deletion.patches[table.name] = _delete_patch(tables[table.name], causes)
        reached = [table.name for table in tier if table.name in deletion.removed]
        if parents := [name for name in reached if _cascading_columns(name)]:
            removed_keys |= run_concurrently(
                tables[parents[0]].sparkSession, write_keys, parents
            )
    return deletion


def _foreign_keys_to(parent: str, on_delete: str) -> list[tuple[Table, ForeignKey]]:
    return [
        (child, key)
        for child in DATA_TABLES.values()
        for key in child.foreign_keys
        if (key.parent, key.on_delete) == (parent, on_delete)
    ]


def _cascading_columns(parent: str) -> list[str]:
    """The parent's columns by which its children on cascading keys know it."""
    columns = set()
    for _, key in _foreign_keys_to(parent, CASCADE):
        columns.update(key.parent_columns, ["kind"] if key.kind else [])
    return sorted(columns)


def _delete_patch(rows: DataFrame, causes: list[DataFrame]) -> Patch:
    return Patch(rows, causes, lambda some: _split_kept_and_removed(some, causes)[0])


def _split_kept_and_removed(
    rows: DataFrame, causes: list[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    kept, removed = rows, []
    for keys in causes:
        removed.append(kept.join(keys, keys.columns, "left_semi"))
        kept = kept.join(keys, keys.columns, "left_anti")
    return kept.select(*rows.columns), union_all(removed)
