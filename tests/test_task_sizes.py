"""Test that task counts on high-cardinality keys scale with rows regardless of session defaults."""

from uuid import uuid4

import pytest

from forecourt.jobs import JOBS, sql_definition
from forecourt.operators import sizing
from tests.support.tables import (
    to_multiset,
    make_cars,
    query_duckdb,
    write_landing_tables,
    settings,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_bounded_tasks_keeps_smaller_settings_and_restores_config_on_exit(spark):
    original_advisory_size = spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "1m"}):
        with pytest.raises(KeyError), sizing.bounded_tasks(
            spark.range(20 * sizing.TASK_ROWS)
        ):
            scoped_values = [
                spark.conf.get(key)
                for key in (
                    MAX_PARTITION_BYTES_KEY,
                    ADVISORY_PARTITION_SIZE_KEY,
                    INITIAL_PARTITION_NUM_KEY,
                )
            ]
            raise KeyError
    assert scoped_values == ["1m", str(sizing.TASK_BYTES), "20"]
    assert (
        spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        spark.conf.get(INITIAL_PARTITION_NUM_KEY, None),
    ) == (original_advisory_size, None)


@pytest.mark.parametrize(
    "name",
    [
        "check_primary_keys",
        "write_access_paths",
        "load_validated_database",
    ],
)
def test_task_count_scales_with_row_count(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    monkeypatch.setattr(sizing, "TASK_BYTES", 1_000)
    links = [{"car_id": n % 2_990, "feature_id": 1} for n in range(3_000)]
    lookups = [{"id": 1, "kind": "features", "name": "Sunroof"}]
    folder = write_landing_tables(
        tmp_path, cars=make_cars(*range(100)), car_links=links, lookups=lookups
    )
    context = spark.sparkContext
    job_group_id = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            result = to_multiset(JOBS[name](spark, folder))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)

    assert result == to_multiset(query_duckdb(folder, sql_definition(JOBS[name])))
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 30
