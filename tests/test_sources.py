from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from forecourt.sources import text_files
from forecourt.sources.scratch import materialize, scratch_scope, get_shared_folder
from forecourt.sources.store import Append, Store, Upsert
from tests.support.tables import to_multiset, to_tuples


def test_failed_commit_publishes_nothing(spark, out):
    Store(spark, out).commit({"a": spark.range(1), "b": spark.range(1)}, {"mark": 1})
    failing_df = spark.range(1).selectExpr("CAST(raise_error('stop') AS bigint) AS id")
    with pytest.raises(Exception, match="stop"):
        Store(spark, out).commit({"a": spark.range(5), "b": failing_df}, {"mark": 2})

    store = Store(spark, out)
    assert (store.version, store.properties, store["a"].count()) == (1, {"mark": 1}, 1)


def test_concurrent_commit_is_rejected(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.commit({}, {"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"writer": 2})


def test_store_opens_latest_version_and_supports_time_travel(spark, out):
    for version in range(1, 10):
        Store(spark, out).commit({"rows": Append(spark.range(1))})
        assert Store(spark, out).version == version
    assert Store(spark, out)["rows"].count() == 9
    assert Store(spark, out, version=3)["rows"].count() == 3


def test_upserts_replace_by_key_and_are_compacted(spark, out):
    store, expected = Store(spark, out), {}
    for step in range(6):
        updates_df = spark.range(step, 8, step + 1).selectExpr(
            "nullif(id, 5) AS key", f"{step} AS step"
        )
        store.commit({"table": Upsert(updates_df, ["key"])})
        expected.update(to_tuples(updates_df))
        assert to_multiset(store["table"]) == dict.fromkeys(expected.items(), 1)
        assert len(store.folders("table")) <= 3


def test_deltas_are_compacted_into_base_only_when_comparable_in_size(spark, out):
    store = Store(spark, out)
    for row_count, expected_folder_count in [
        (50_000, 1),
        (10, 2),
        (10, 2),
        (40_000, 1),
    ]:
        store.commit({"table": Upsert(spark.range(row_count), ["id"])})
        assert len(store.folders("table")) == expected_folder_count
    assert store["table"].count() == 50_000


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(1)))
        assert inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_file_round_trip_preserves_all_characters(spark, out, file_format):
    # Synthetic strings covering parser edge cases.
    values = [
        None,
        "",
        " ",
        '""',
        '"',
        "\\",
        "\\N",
        "\\n",
        "\\134",
        "#",
        "a,b",
        "\r\n",
        "﻿ 🚗",
    ]
    values += [f"{chr(code)}x{chr(code)}" for code in range(128)] + ["long " * 300_000]
    df = spark.createDataFrame(pa.table({"first": values, "last": values}))
    getattr(text_files, f"write_{file_format}")(df, out)
    assert to_multiset(
        getattr(text_files, f"read_{file_format}")(spark, out, df.schema)
    ) == to_multiset(df)
