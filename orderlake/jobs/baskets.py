"""Market basket analysis. A basket is the set of products in one order, with no size limit."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from orderlake.operators.centrality import basket_pagerank
from orderlake.operators.cooccurrence import Baskets
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.joins import lookup


def build_order_baskets(lines: DataFrame) -> Baskets:
    """Group order lines into baskets that all reports in this module can reuse."""
    return Baskets(lines, "order_item_order_id", "order_item_product_id")


def bought_together(baskets: Baskets, top_n: int = 5) -> DataFrame:
    """Rank the `top_n` most frequently co-purchased products for each product.

    `confidence` is the fraction of the product's baskets that also contain the other product.
    `lift` is the confidence divided by the other product's support across all baskets.
    """
    item_counts_df = baskets.item_counts()
    pairs_df = lookup(baskets.top_partners(top_n), item_counts_df, "item")
    confidence = col("shared") / col("baskets")
    return lookup(
        pairs_df, item_counts_df.toDF("other", "other_baskets"), "other"
    ).select(
        col("item").alias("product_id"),
        "rank_no",
        col("other").alias("other_product_id"),
        col("shared").alias("shared_orders"),
        confidence.alias("confidence"),
        (confidence / (col("other_baskets") / baskets.count())).alias("lift"),
    )


def compute_product_centrality(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. The scores sum to 1."""
    ranks_df = basket_pagerank(baskets, iterations, damping)
    return ranks_df.withColumnsRenamed(
        {"item": "product_id", "neighbours": "neighbour_count"}
    )


def find_bundle_candidates(
    baskets: Baskets, min_baskets: int = 5, support_denominator: int = 10_000
) -> DataFrame:
    """Find itemsets in at least `min_baskets` baskets with support >= 1 / `support_denominator`."""
    basket_count = baskets.count()
    min_support_count = max(min_baskets, math.ceil(basket_count / support_denominator))
    return frequent_itemsets(baskets, min_support_count).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("product_ids"),
        size("itemset").alias("set_size"),
        col("baskets").alias("basket_count"),
        (col("baskets") / basket_count).alias("support"),
    )
