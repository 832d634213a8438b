import random
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from forecourt.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    uses_python_udf,
)


def compute_minimax_load(sizes, shards):
    """Return the smallest maximum shard load over all contiguous splits, using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(shards - 1):
        best = [
            np.maximum(best[: n + 1], end - prefix_sums[: n + 1]).min()
            for n, end in enumerate(prefix_sums)
        ]
    return best[-1]


def verify_shard_loads(docs, shards, **options):
    """Assert that the assignment is complete, contiguous and minimax, and return bytes per shard."""
    plan = plan_shards(docs, shards, **options)
    assigned_df = assign_shards(docs, plan)
    rows = sorted(assigned_df.collect(), key=lambda row: (row.shard, row.slot))
    assert not uses_python_udf(assigned_df)
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in docs.collect()
    )
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)

    groups = [list(group) for _, group in groupby(rows, lambda row: row.text or "")]
    assert len(groups) == len({row.text or "" for row in rows})
    assert all(group[0].shard == group[-1].shard for group in groups)
    slots_by_shard = defaultdict(list)
    loads = [0] * shards
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    group_sizes = [sum(row.size for row in group) for group in groups]
    assert max(loads) == plan.capacity == compute_minimax_load(group_sizes, shards)
    return loads


@pytest.mark.parametrize(
    "seed, shards, detail", [(0, 24, 32), (1, 24, 1), (2, 5, 1), (3, 1, 2)]
)
def test_minimizes_max_shard_size(spark, as_on_a_cluster, seed, shards, detail):
    rng = random.Random(seed)
    texts = [f"{n} " + "é" * int(rng.lognormvariate(3, 1.5)) for n in range(1_500)]
    texts += rng.choices(texts[:30], k=400) + EDGE_CASE_TEXTS
    loads = verify_shard_loads(
        make_numbered_documents(spark, texts), shards, seed=seed, detail=detail
    )
    assert min(loads) > 0


def test_capacity_is_minimal_for_1000_shards(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat(id, repeat('x', int(pmod(hash(id), 200)))) AS text"
    )
    plan = plan_shards(docs, 1_000)
    sizes_df = docs.select(plan.key().alias("key"), (length("text") + 8).alias("size"))
    sorted_table = sizes_df.orderBy("key").toArrow()
    prefix_sums = np.cumsum([0, *sorted_table["size"].to_numpy()])
    boundaries = prefix_sums[
        np.searchsorted(sorted_table["key"].to_numpy(), plan.first_keys)
    ]
    assert len(boundaries) == 1_000 and boundaries[0] == 0
    assert np.diff(boundaries, append=prefix_sums[-1]).max() == plan.capacity

    packed_bytes = 0
    for _ in range(1_000):
        packed_bytes = prefix_sums[
            np.searchsorted(prefix_sums, packed_bytes + plan.capacity) - 1
        ]
    assert packed_bytes < prefix_sums[-1]


def test_large_duplicate_group_and_long_text_get_dedicated_shards(
    spark, as_on_a_cluster
):
    texts = (
        ["copy " * 20] * 1_000
        + ["long " * 200_000]
        + [f"text {n:04}" for n in range(2_200)]
    )
    assert verify_shard_loads(make_numbered_documents(spark, texts), 24) == [
        1_000_008,
        108_000,
        *[1_700] * 22,
    ]


def test_equal_sizes_leave_no_shard_empty(spark):
    loads = verify_shard_loads(
        make_numbered_documents(spark, [f"{n:02}" for n in range(25)]), 24
    )
    assert sorted(loads) == [10] * 23 + [20]


def test_handles_duplicate_rows_conflicting_columns_and_fewer_groups_than_shards(spark):
    docs = make_documents(
        spark, [(None, None), (None, None), (1, ""), (1, "a"), (1, "a")]
    )
    docs = docs.withColumns({"shard": lit("mine"), "copy": lit("mine"), "hash": lit(0)})
    assert verify_shard_loads(docs, 4) == [24, 18, 0, 0]
    assigned_df = assign_shards(docs, plan_shards(docs, 4), "copy")
    assert (
        assigned_df.columns == ["copy", "size", "shard", "slot"]
        and assigned_df.first().copy == "mine"
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert assign_shards(docs, plan_shards(docs, 24)).isEmpty()


def test_written_shards_are_in_slot_order(spark, as_on_a_cluster, out):
    docs = make_numbered_documents(spark, [f"text {n % 150}" for n in range(400)])
    plan = plan_shards(docs, 3)
    write_shards(docs, plan, out)
    written_rows = [
        (shard, row["doc_id"], row["text"])
        for shard in range(3)
        for file in sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assigned_df = assign_shards(docs, plan).orderBy("shard", "slot")
    assert written_rows == assigned_df.select("shard", "doc_id", "text").collect()
