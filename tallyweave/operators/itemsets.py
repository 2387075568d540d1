"""Frequent itemset mining."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    xxhash64,
)

from tallyweave.operators.skew import HotKeys, lookup_join_endpoints, lookup_join
from tallyweave.scratch import materialize, stage
from tallyweave.sizing import get_shuffle_partitions

_FIRST_ITEMS_PER_PART = 64


def find_frequent_itemsets(
    transactions: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the itemsets of up to `max_size` items that occur in at least `min_count` transactions.

    `transactions` has a unique `id` and distinct `elements`; the result has sorted `items` and their
    `count`. As in Apriori, sizes are counted level by level and only frequent itemsets are extended
    (Agrawal and Srikant, VLDB 1994). Unlike FP-growth this stops at `max_size`, so a large, heavily
    duplicated transaction does not generate all of its subsets.
    """
    transaction_items = transactions.select("id", explode("elements").alias("item_1"))
    frequent_items = materialize(
        transaction_items.groupBy("item_1").count().filter(col("count") >= min_count)
    )
    baskets = (
        lookup_join(
            transaction_items, frequent_items.drop("count"), "item_1", "left_semi"
        )
        .groupBy("id")
        .agg(sort_array(collect_list("item_1")).alias("basket"))
        .filter(F.size("basket") > 1)
        .groupBy("basket")
        .agg(count("*").alias("copies"))
    )
    # Baskets are much smaller than the itemsets they generate, so sizing by bytes gives too few tasks.
    # Long baskets are split across tasks, each generating itemsets from a subset of the first items.
    num_splits = ceil(F.size("basket") / _FIRST_ITEMS_PER_PART).cast("int")
    baskets = baskets.withColumn(
        "part", explode(sequence(lit(0), num_splits - 1))
    ).repartition(
        get_shuffle_partitions(transactions.sparkSession), xxhash64("basket", "part")
    )
    baskets = materialize(baskets) if max_size > 2 else baskets

    item_cols = ["item_1"]
    levels = [frequent_items.select(array(*item_cols).alias("items"), "count")]
    start_positions = sequence("part", F.size("basket") - 1, num_splits)
    prefixes = baskets.withColumn("position", explode(start_positions))
    prefixes = prefixes.withColumn("item_1", get("basket", col("position"))).drop(
        "part"
    )
    for size in range(2, max_size + 1):
        item_cols.append(f"item_{size}")
        next_positions = sequence(col("position") + 1, F.size("basket") - 1)
        candidates = (
            prefixes.filter(col("position") + 1 < F.size("basket"))
            .withColumn("position", explode(next_positions))
            .withColumn(item_cols[-1], get("basket", col("position")))
        )
        counts = candidates.groupBy(*item_cols).agg(
            F.sum("copies").alias("count"), count("*").alias("uses")
        )
        frequent = stage(counts.filter(col("count") >= min_count), uses=F.sum("uses"))
        if not frequent.count:
            break
        levels.append(frequent.rows.select(array(*item_cols).alias("items"), "count"))
        if size < max_size:
            hot_keys = HotKeys.among(
                frequent.rows, item_cols, col("uses") / frequent.metrics["uses"]
            )
            prefixes = lookup_join(
                candidates,
                frequent.rows.select(*item_cols),
                item_cols,
                "left_semi",
                hot_keys,
            )
    return reduce(DataFrame.union, levels)


def find_frequent_pairs(transactions: DataFrame, min_count: int) -> DataFrame:
    """Return each item pair `src < dst` that co-occurs in at least `min_count` transactions.

    `count` is the support count of the pair; `src_count` and `dst_count` are those of each item.
    """
    itemsets = find_frequent_itemsets(transactions, min_count, max_size=2)
    item_counts = itemsets.filter(F.size("items") == 1).selectExpr(
        "get(items, 0) AS id", "count"
    )
    pairs = itemsets.filter(F.size("items") == 2).selectExpr(
        "get(items, 0) AS src", "get(items, 1) AS dst", "count"
    )
    return lookup_join_endpoints(pairs, item_counts)
