from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, row_number

from forecourt.operators import ordered
from forecourt.operators.components import connected_groups
from forecourt.operators.frames import filter_by_keys, prepare_skew_join
from forecourt.operators.itemsets import frequent_itemsets
from tests.support.graphs import find_expected_components
from tests.support.tables import to_multiset, get_physical_plan, settings, to_tuples


def make_dataframe(spark, rows, *column_names):
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))))


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, half with key 0 and some with nulls in ``key`` or ``sparse``."""
    return spark.range(6000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, nullif(id % 97, 5)) AS key",
        "hash(id) % 100 AS value",
        "IF(id % 1499 = 0, id, NULL) AS sparse",
    )


def test_window_measures_match_native_windows_and_split_hot_key(
    skewed, as_on_a_cluster
):
    order_by = ["key", "id"]
    partition_by = ["key"]
    value = col("value")
    sliced_df = ordered.write_range_slices(skewed, order_by)
    actual_df = ordered.with_window_measures(
        skewed,
        order_by,
        overall=ordered.row_position(),
        so_far=ordered.running_sum(value, partition_by),
        whole=ordered.group_sum(value, partition_by),
        before=ordered.previous_value(col("sparse"), partition_by),
        after=ordered.next_value(value, partition_by),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        row_number().over(Window.orderBy(*order_by)),
        F.sum(value).over(window),
        F.sum(value).over(Window.partitionBy("key")),
        last("sparse", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lead(value).over(window),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert max(to_multiset(sliced_df.select(ordered.SLICE_COLUMN)).values()) < 2000


def test_join_with_aggregate_splits_skewed_partition(spark, skewed, as_on_a_cluster):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    }
    counts_df = skewed.groupBy("key").count()
    with settings(spark, skew_conf):
        assert "skew=true" not in get_physical_plan(
            skewed.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_physical_plan(
            skewed.join(prepare_skew_join(counts_df), "key", "left")
        )
        assert "skew=true" in get_physical_plan(
            filter_by_keys(skewed, skewed.select("key"))
        )


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_connected_components_handle_long_chains_and_hubs(
    spark, as_on_a_cluster, batch_rows
):
    random = Random(3)
    ids = random.sample(range(-(2**40), 2**40), 700)
    chain_edges = [
        (member, i + offset) for i, member in enumerate(ids[:200]) for offset in (0, 1)
    ]
    hub_edges = [(member, -1) for member in ids[200:450]]
    random_edges = [
        (member, random.choice([None, *range(1000, 1400)])) for member in ids[440:] * 2
    ]
    edges = chain_edges + hub_edges + random_edges

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        components_df = connected_groups(
            make_dataframe(spark, edges, "member", "value")
        )
    expected = [
        (member, *component)
        for member, component in find_expected_components(edges).items()
        if component[1] > 1
    ]
    assert to_multiset(components_df) == Counter(expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    random = Random(5)
    baskets = [
        (sorted(random.sample(range(12), random.randint(1, 9))), n % 3 + 1)
        for n in range(80)
    ]
    supports = Counter()
    for items, weight in baskets:
        supports.update(
            {
                subset: weight
                for size in (1, 2, 3)
                for subset in combinations(items, size)
            }
        )

    itemsets_df = frequent_itemsets(
        make_dataframe(spark, baskets, "items", "weight"), min_support=20, max_size=3
    )
    assert dict(to_tuples(itemsets_df)) == {
        subset: n for subset, n in supports.items() if n >= 20
    }
