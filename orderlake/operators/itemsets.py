"""Apriori frequent itemset mining, extending itemsets by one item per pass.

An itemset can be frequent only if it remains frequent without either of its last two items
(Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", VLDB 1994). Unlike FP-growth,
this never needs a bulk basket in one row or a tree as deep as that basket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    size,
    sort_array,
)

from orderlake.operators.cooccurrence import Baskets, explode_item_pairs
from orderlake.operators.joins import lookup, matching
from orderlake.operators.rows import union_all
from orderlake.sources.scratch import materialize, successive


def frequent_itemsets(baskets: Baskets, min_support_count: int) -> DataFrame:
    """Return each frequent `itemset` of two or more items, sorted, with its count of `baskets`."""
    is_ascending = col("item") < col("other")
    pairs = materialize(baskets.frequent_pairs(min_support_count).filter(is_ascending))
    frequent_by_size = [
        pairs.select(
            array("item", "other").alias("itemset"), col("shared").alias("baskets")
        )
    ]

    # One row per basket and candidate itemset.
    ordinary_candidates = _generate_candidates(
        baskets.ordinary.withColumn("stem", array())
    )
    bulk_candidates = None
    if baskets.bulk is not None:
        bulk_candidates = _extend_bulk_itemsets(
            baskets.bulk.withColumn("itemset", array("item")), pairs, baskets
        )

    with successive() as checkpoint_ordinary, successive() as checkpoint_bulk:
        while not frequent_by_size[-1].isEmpty():
            prefix_groups = _group_by_prefix(
                matching(ordinary_candidates, frequent_by_size[-1], "itemset")
            )
            ordinary_candidates = _generate_candidates(
                checkpoint_ordinary(prefix_groups)
            )
            occurrences = ordinary_candidates.select("itemset")
            if bulk_candidates is not None:
                frequent = checkpoint_bulk(
                    matching(bulk_candidates, frequent_by_size[-1], "itemset")
                )
                bulk_candidates = _extend_bulk_itemsets(frequent, pairs, baskets)
                occurrences = occurrences.unionByName(bulk_candidates.select("itemset"))
            support_counts = occurrences.groupBy("itemset").agg(
                count("*").alias("baskets")
            )
            frequent_by_size.append(
                materialize(support_counts.filter(col("baskets") >= min_support_count))
            )
    return union_all(frequent_by_size)


def _extend_itemset(itemset_col: str, *item_cols: str) -> Column:
    return concat(itemset_col, array(*item_cols)).alias("itemset")


def _group_by_prefix(frequent: DataFrame) -> DataFrame:
    """Group each basket's frequent itemsets by prefix, collecting their last items as `items`."""
    prefix = F.slice("itemset", 1, size("itemset") - 1).alias("stem")
    last_items = sort_array(collect_list(element_at("itemset", -1))).alias("items")
    return frequent.groupBy("basket", prefix).agg(last_items).filter(size("items") > 1)


def _generate_candidates(prefix_groups: DataFrame) -> DataFrame:
    return explode_item_pairs(prefix_groups).select(
        "basket", _extend_itemset("stem", "item", "other")
    )


def _extend_bulk_itemsets(
    occurrences: DataFrame, pairs: DataFrame, baskets: Baskets
) -> DataFrame:
    """Extend each itemset by the items in its basket that form a frequent pair with its last `item`."""
    extended = lookup(occurrences, pairs, "item", "inner").select(
        "basket", col("other").alias("item"), _extend_itemset("itemset", "other")
    )
    return matching(extended, baskets.bulk, ["basket", "item"])
