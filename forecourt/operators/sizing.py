"""Partition sizing that keeps per-task memory bounded as tables grow.

Spark sizes partitions by compressed bytes. A row of IDs compresses to ten bytes or fewer but takes
over a hundred in a hash table or sort, so by default a task on nearly unique keys uses gigabytes.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from forecourt.operators.frames import union_all

TASK_BYTES = 8 << 20
TASK_ROWS = 1_000_000

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily cap partition size and scale the partition count to the rows in ``tables``.

    Session settings that already specify smaller or more partitions are preserved. This triggers a
    count of the tables, which is cheap if they are materialized.
    """
    conf = tables[0].sparkSession.conf
    num_partitions = math.ceil(
        union_all(df.select() for df in tables).count() / TASK_ROWS
    )
    keys_to_cap = [
        key
        for key in _PARTITION_SIZE_KEYS
        if num_partitions > 1 and _parse_byte_size(conf.get(key)) > TASK_BYTES
    ]
    overrides = dict.fromkeys(keys_to_cap, TASK_BYTES)
    if num_partitions > int(
        conf.get(_INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = num_partitions
    original_conf = {key: conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
