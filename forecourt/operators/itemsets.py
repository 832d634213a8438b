"""Level-wise frequent itemset mining, based on Apriori (Agrawal and Srikant, VLDB 1994).

MLlib's FP-growth has no itemset size limit, so twenty co-occurring items would produce a million
itemsets. This implementation extends only frequent itemsets, and only up to the requested size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, posexplode

from forecourt.operators.frames import union_all
from forecourt.sources.scratch import materialize


def frequent_itemsets(baskets: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return each sorted ``itemset`` of up to ``max_size`` items with ``support >= min_support``.

    ``baskets`` has ``items``, an ascending array of distinct bigints, and ``weight``, the number
    of baskets the row represents.
    """
    prefixes = baskets.select(
        array().cast("array<bigint>").alias("itemset"),
        col("items").alias("rest"),
        "weight",
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = _extend_itemsets(prefixes)
        supports = candidates.groupBy("itemset").agg(F.sum("weight").alias("support"))
        levels.append(materialize(supports.filter(col("support") >= min_support)))
        prefixes = candidates.join(levels[-1], "itemset", "left_semi")
        if size < max_size - 1:
            prefixes = materialize(prefixes.filter("size(rest) > 0"))
    return union_all(levels)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("*", posexplode("rest").alias("place", "item")).select(
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
