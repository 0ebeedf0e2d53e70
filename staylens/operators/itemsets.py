"""Mine frequent pairs and triples level by level, as in Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no maximum itemset size, so a few identical 30-item baskets would produce a billion itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.workspace import materialize

DEFAULT_PAIR_LIMIT = 32


def frequent_pairs_and_triples(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    support_divisor: int,
    pair_limit: int = DEFAULT_PAIR_LIMIT,
) -> DataFrame:
    """Find 2- and 3-itemsets that occur in at least ``min_baskets`` baskets with support >= ``1 / support_divisor``.

    The columns are the sorted items ``a``, ``b`` and ``c`` (null for pairs), ``baskets``, ``support`` and ``lift``.
    """
    basket_items = materialize(
        df.select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("a")
        ).distinct()
    )
    num_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, -(-num_baskets // support_divisor))
    hot_keys = CrowdedKeys.measure(basket_items, ["a"])

    # At most support_divisor * (average basket size) items are frequent, which bounds the size of every basket below.
    frequent_items = materialize(
        basket_items.groupBy("a").count().where(F.col("count") >= min_count)
    )
    baskets = materialize(
        salted_join(basket_items, frequent_items.select("a"), ["a"], crowded=hot_keys)
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("a")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
    )
    pairs = materialize(_find_frequent_pairs(baskets, min_count, pair_limit, hot_keys))
    basket_pairs = _extend_itemsets(
        baskets.withColumn("a", F.explode("items")), pairs, "a", "b", hot_keys
    )
    triples = _count_frequent_itemsets(
        _extend_itemsets(basket_pairs, pairs, "b", "c", hot_keys),
        ["a", "b", "c"],
        min_count,
    )

    itemsets = pairs.unionByName(triples, allowMissingColumns=True).withColumn(
        "support", F.col("baskets") / num_baskets
    )
    lift = F.col("support")
    for column in ("a", "b", "c"):
        itemsets = itemsets.join(
            frequent_items.toDF(column, f"with_{column}"), column, "left"
        )
        lift = lift / F.coalesce(F.col(f"with_{column}") / num_baskets, F.lit(1.0))
    return itemsets.select("a", "b", "c", "baskets", "support", lift.alias("lift"))


def _find_frequent_pairs(
    baskets: DataFrame, min_count: int, pair_limit: int, hot_keys: CrowdedKeys
) -> DataFrame:
    """Generate candidate pairs from small baskets only, then add their occurrences in large baskets.

    This is exact while fewer than ``min_count`` baskets are large, as a frequent pair must then occur in a small one.
    """
    items = F.col("items")
    basket_size = F.size("items")
    num_large_baskets = 0
    for size, count in sorted(
        baskets.where(basket_size > pair_limit)
        .groupBy(basket_size)
        .sum("baskets")
        .collect(),
        reverse=True,
    ):
        if num_large_baskets + count >= min_count:
            pair_limit = size
            break
        num_large_baskets += count

    small_basket_items = baskets.where(basket_size <= pair_limit).select(
        "*", F.posexplode(items).alias("index", "a")
    )
    small_basket_pairs = small_basket_items.withColumn(
        "b", F.explode(F.slice(items, F.col("index") + 2, basket_size))
    )
    candidates = _count_frequent_itemsets(
        small_basket_pairs, ["a", "b"], min_count - num_large_baskets
    )
    if not num_large_baskets:
        return candidates
    large_basket_items = baskets.where(basket_size > pair_limit).withColumn(
        "a", F.explode(items)
    )
    large_basket_pairs = _extend_itemsets(
        large_basket_items, candidates, "a", "b", hot_keys
    ).drop("items")
    return _count_frequent_itemsets(
        candidates.unionByName(large_basket_pairs), ["a", "b"], min_count
    )


def _extend_itemsets(
    itemsets: DataFrame,
    pairs: DataFrame,
    last_col: str,
    next_col: str,
    hot_keys: CrowdedKeys,
) -> DataFrame:
    """Filter ``items`` to those that follow the ``last_col`` item in ``pairs``, and explode them into ``next_col``."""
    extensions = pairs.groupBy(F.col("a").alias(last_col)).agg(
        F.collect_list("b").alias("followers")
    )
    return (
        salted_join(
            itemsets, extensions, [last_col], crowded=hot_keys.renamed(last_col)
        )
        .withColumn("items", F.array_intersect("followers", "items"))
        .drop("followers")
        .withColumn(next_col, F.explode("items"))
    )


def _count_frequent_itemsets(
    itemsets: DataFrame, item_cols: list[str], min_count: int
) -> DataFrame:
    return (
        itemsets.groupBy(*item_cols)
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_count)
    )
