"""Copy-on-write updates that rewrite only the files containing affected rows.

Affected files are found by scanning the key columns. The next table version references the
unchanged files alongside the new ones, so write volume scales with the change, not the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.operators.frames import filter_by_keys, union_all
from forecourt.sources.files import SharedPath
from forecourt.sources.store import Staged, Store


@dataclass(frozen=True)
class Patch:
    """An update to the ``rows`` that match any DataFrame in ``keys`` on all of its columns.

    ``apply`` is called once with a superset of the matching rows and returns their replacements.
    It must pass unmatched rows through unchanged and may insert new rows.
    """

    rows: DataFrame
    keys: Sequence[DataFrame]
    apply: Callable[[DataFrame], DataFrame]


def stage_patch(store: Store, name: str, patch: Patch) -> Staged:
    """Stage the patched table for commit, writing it in full if it is not yet in the store."""
    if not store.folders(name):
        return store.stage(name, patch.apply(patch.rows))
    table_df = store[name]
    with_file_df = table_df.withColumn("_file", col("_metadata.file_name"))
    matches = [
        filter_by_keys(with_file_df, keys_df).select("_file") for keys_df in patch.keys
    ]
    affected_files = (
        {file for (file,) in union_all(matches).distinct().collect()}
        if matches
        else set()
    )

    unchanged_parts, parts_to_rewrite = [], []
    for folder in store.folders(name):
        part = folder.removeprefix(f"{store.root}/")
        files = _list_data_files(SharedPath(store.spark, folder), part)
        if affected_files.isdisjoint(files):
            unchanged_parts.append(part)
        else:
            unchanged_parts += [
                path for file, path in files.items() if file not in affected_files
            ]
            parts_to_rewrite += [
                path for file, path in files.items() if file in affected_files
            ]
    staged = store.stage(
        name, patch.apply(store.read(Staged(table_df.schema, tuple(parts_to_rewrite))))
    )
    return Staged(table_df.schema, (*unchanged_parts, *staged.parts))


def _list_data_files(path: SharedPath, part: str) -> dict[str, str]:
    """Map data file names to relative paths for a part, which is a folder or a single file."""
    if not path.is_folder():
        return {part.rpartition("/")[2]: part}
    return {
        name: f"{part}/{name}" for name in path.names() if name.endswith(".parquet")
    }
