"""A versioned Parquet store with atomic multi-table commits.

Spark writes each table to a new folder, then a small manifest records which folders make up the
next version. A job that fails before committing leaves the previous version intact::

    <root>/<table>/<part id>/*.parquet
    <root>/_versions/<n>.json

A store supports one writer at a time. Files are never overwritten or deleted, so earlier versions
can be read safely while a job runs.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.operators.frames import (
    empty_frame,
    latest_per_key,
    null_safe_join,
    union_all,
)
from forecourt.session import run_concurrently
from forecourt.sources.files import SharedPath


@dataclass(frozen=True)
class Staged:
    """Data that is written but not yet committed; ``parts`` are paths relative to the root."""

    schema: StructType
    parts: tuple[str, ...]

    @classmethod
    def together(cls, staged_writes: Collection["Staged"]) -> "Staged":
        """Combine staged writes that share a schema into one table."""
        parts = tuple(part for staged in staged_writes for part in staged.parts)
        return cls(next(iter(staged_writes)).schema, parts)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table without rewriting it."""

    rows: DataFrame | Staged


@dataclass(frozen=True)
class Upsert:
    """Rows to insert or update by ``key``, which must be unique within ``rows``.

    If ``fold_into_base`` is false, compaction never rewrites the table's first (base) part.
    """

    rows: DataFrame
    key: Sequence[str]
    fold_into_base: bool = True


# A plain DataFrame or Staged value overwrites the table.
Change = DataFrame | Staged | Append | Upsert


class Store(Mapping[str, DataFrame]):
    """Committed tables under ``root``, keyed by name, as of ``version`` (latest by default)."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._latest_version() if version is None else version
        self._manifest = {"tables": {}, "properties": {}}
        if self.version:
            self._manifest = json.loads(self._manifest_path(self.version).read_text())

    @property
    def properties(self) -> Mapping[str, Any]:
        """Metadata committed with the tables, such as a job's read progress."""
        return self._manifest["properties"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __len__(self) -> int:
        return len(self._manifest["tables"])

    def __contains__(self, name: object) -> bool:
        return name in self._manifest["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        entry = self._manifest["tables"][name]
        if entry["key"]:
            return self._merged(entry, entry["parts"])
        return self.read(
            Staged(StructType.fromJson(entry["schema"]), tuple(entry["parts"]))
        )

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's Parquet folders or individual files, oldest first."""
        return [f"{self.root}/{part}" for part in self._parts(name)]

    def read(self, staged: Staged) -> DataFrame:
        if not staged.parts:
            return empty_frame(self.spark, staged.schema)
        folders = [f"{self.root}/{part}" for part in staged.parts]
        return self.spark.read.schema(staged.schema).parquet(*folders)

    def stage(self, name: str, rows: DataFrame, **options: Any) -> Staged:
        """Write rows to a new folder, passing ``options`` to the DataFrameWriter."""
        part = f"{name}/{uuid4().hex}"
        rows.write.save(f"{self.root}/{part}", "parquet", **options)
        return Staged(rows.schema, (part,))

    def stage_split(
        self, name: str, rows: DataFrame, keep: Column
    ) -> tuple[Staged, Staged]:
        """Stage rows in one pass, partitioned by ``keep``, and return (matching, non-matching)."""
        part = f"{name}/{uuid4().hex}"
        rows.withColumn("kept", keep).write.partitionBy("kept").parquet(
            f"{self.root}/{part}"
        )

        def get_partition(folder: str) -> Staged:
            exists = SharedPath(self.spark, f"{self.root}/{folder}").exists()
            return Staged(rows.schema, (folder,) if exists else ())

        return get_partition(f"{part}/kept=true"), get_partition(f"{part}/kept=false")

    def commit(
        self,
        changes: Mapping[str, Change],
        properties: Mapping[str, Any] | None = None,
        drop_tables: Collection[str] = (),
    ) -> None:
        """Write the changes and commit them atomically with ``properties`` as the next version.

        Tables named in ``drop_tables`` are not carried over to the new version.
        """
        entries = run_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), changes
        )
        retained = {
            name: self._manifest["tables"][name]
            for name in self
            if name not in drop_tables
        }
        manifest = {
            "tables": {**retained, **entries},
            "properties": {**self.properties, **(properties or {})},
        }
        temp_path = SharedPath(self.spark, f"{self.root}/_versions/draft-{uuid4().hex}")
        temp_path.write_text(json.dumps(manifest))
        temp_path.rename_to(self._manifest_path(self.version + 1))
        self.version += 1
        self._manifest = manifest

    def _write(self, name: str, change: Change) -> dict[str, Any]:
        """Write one change and return the table's next manifest entry."""
        if isinstance(change, Upsert):
            return self._upsert(name, change)
        retained_parts = self._parts(name) if isinstance(change, Append) else []
        rows = change.rows if isinstance(change, Append) else change
        staged = rows if isinstance(rows, Staged) else self.stage(name, rows)
        parts = [*retained_parts, *staged.parts]
        return {"schema": staged.schema.jsonValue(), "parts": parts, "key": []}

    def _upsert(self, name: str, change: Upsert) -> dict[str, Any]:
        """Add a part, compacting it with each preceding part up to twice the accumulated size.

        This keeps both the number of parts and the rewrites per row logarithmic.
        """
        entry = {"schema": change.rows.schema.jsonValue(), "key": list(change.key)}
        parts = [*self._parts(name), *self.stage(name, change.rows).parts]
        sizes = [SharedPath(self.spark, f"{self.root}/{part}").size() for part in parts]
        start = len(parts) - 1
        min_start = 0 if change.fold_into_base else 1
        while start > min_start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if len(parts[start:]) > 1:
            parts[start:] = self.stage(name, self._merged(entry, parts[start:])).parts
        return {**entry, "parts": parts}

    def _merged(self, entry: Mapping[str, Any], parts: Sequence[str]) -> DataFrame:
        """Return the latest row per key across ``parts``. The base part is not deduplicated."""
        schema = StructType.fromJson(entry["schema"])
        key_cols = entry["key"]
        base_df, *delta_dfs = (self.read(Staged(schema, (part,))) for part in parts)
        if not delta_dfs:
            return base_df
        updates_df = union_all(
            df.withColumn("_part", lit(i)) for i, df in enumerate(delta_dfs)
        )
        latest_df = latest_per_key(updates_df, key_cols, ["_part"]).drop("_part")
        return null_safe_join(
            base_df, latest_df.select(*key_cols), key_cols, "left_anti"
        ).unionByName(latest_df)

    def _parts(self, name: str) -> list[str]:
        return self._manifest["tables"][name]["parts"] if name in self else []

    def _manifest_path(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Gap-free numbering avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest_path(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
