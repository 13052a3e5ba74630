"""Recommend products that each customer has not purchased yet.

Customers are clustered into groups with similar preferences by label propagation on the bipartite
customer-product graph. A product's score is the share of the customer's group that purchased it,
smoothed towards its share among all customers. No product pairs are generated, so the cost is
linear in the number of purchases.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
)

from orderlake.operators.blocks import with_running_total
from orderlake.operators.joins import lookup
from orderlake.operators.rows import (
    max_row_per_key,
    one_per_id,
    top_n_per_key,
    drop_null_rows,
)
from orderlake.operators.sizing import repartition_by_key, tasks_for
from orderlake.operators.skew import (
    detect_hot_keys,
    salted_left_join,
    aggregate_skewed_by_key,
)
from orderlake.sources.scratch import materialize

CLUSTERING_ITERATIONS = 3

# Smooth each group with this many average pseudo-customers to stabilize scores in small groups.
PRIOR_CUSTOMERS = 5

# Pseudo-count added to a group's purchases so that one purchase of a rare product cannot dominate.
PRIOR_PURCHASES = 50

_RANKS_PER_ROW = 1024

# Applies a chain of aggregations, all grouped by the same key, to a DataFrame.
_KeyAggregator = Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]


def purchases(orders: DataFrame, lines: DataFrame, before: date) -> DataFrame:
    """Count purchases per customer and product as `times`, for orders before the given date."""
    past_orders = one_per_id(orders).filter(col("orders_date") < before)
    order_customers = past_orders.selectExpr(
        "orders_id", "order_customer_id AS customer_id"
    ).dropna()
    order_products = lines.selectExpr(
        "order_item_order_id AS orders_id", "order_item_product_id AS product_id"
    ).dropna()
    tasks = tasks_for(lines)
    hot_keys = detect_hot_keys(lines, "order_item_order_id", tasks)
    sales = salted_left_join(
        order_products, order_customers, "orders_id", hot_keys, True, tasks
    )
    return (
        repartition_by_key(
            drop_null_rows(sales, "customer_id"), tasks, "customer_id", "product_id"
        )
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("times"))
    )


def recommend(interactions: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top `count` unpurchased products, given the output of `purchases`.

    The ranking is exact over the whole catalogue. For a customer with n products, it is enough to
    consider the top n + `count` of their group's ranking and of the global ranking, which covers
    products that nobody in the group purchased.
    """
    interactions = materialize(interactions)
    assignments = materialize(cluster_customers(interactions))
    rankings = materialize(_rank_products_by_group(interactions, assignments))
    candidate_ranks = _get_candidate_ranks(assignments, rankings, count)
    tasks = tasks_for(candidate_ranks)
    hot_keys = detect_hot_keys(candidate_ranks, "place", tasks)
    score = (col("buyers") / (col("group_size") + PRIOR_CUSTOMERS)).alias("score")
    keys = ["customer_id", "product_id"]
    candidates = salted_left_join(
        candidate_ranks, rankings, "place", hot_keys, tasks=tasks
    ).select(*keys, score)
    purchased = interactions.select(*keys, lit(True).alias("is_owned"))

    def select_top_candidates(df: DataFrame) -> DataFrame:
        merged = df.groupBy(*keys).agg(
            F.max("score").alias("score"), F.max("is_owned").alias("is_owned")
        )
        eligible = merged.filter(isnull("is_owned"))
        return top_n_per_key(
            eligible, ["customer_id"], [desc("score"), "product_id"], count
        )

    combined = candidates.unionByName(purchased, allowMissingColumns=True)
    top_products = _make_key_aggregator(interactions, "customer_id", tasks)(
        combined, select_top_candidates
    )
    return top_products.select("customer_id", "rank_no", "product_id", "score")


def cluster_customers(interactions: DataFrame) -> DataFrame:
    """Assign each customer a `group` and count their distinct products as `owned`.

    Each product starts in its own group. Iterations alternate between assigning each customer to
    the group whose products they buy most in excess of the expected count, and assigning each
    product to the group that buys it most.
    """
    customer_stats = materialize(
        interactions.groupBy("customer_id").agg(
            F.sum("times").alias("purchases"), F.count("*").alias("owned")
        )
    )
    total_purchases = customer_stats.select(F.sum("purchases")).first()[0] or 1
    purchase_count = F.sum("times").alias("times")
    tasks = tasks_for(interactions)
    aggregate_by_customer = _make_key_aggregator(interactions, "customer_id", tasks)
    aggregate_by_product = _make_key_aggregator(interactions, "product_id", tasks)

    def select_group_by_affinity(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("customer_id", "group", "volume")
        expected = col("purchases") * (
            (col("volume") + PRIOR_PURCHASES) / total_purchases
        )
        affinity = (col("times") * log(col("times") / expected)).alias("pull")
        affinities = lookup(
            grouped.agg(purchase_count), customer_stats, "customer_id"
        ).select("customer_id", affinity, "group", "owned")
        return max_row_per_key(affinities, ["customer_id"])

    def select_group_by_purchases(df: DataFrame) -> DataFrame:
        group_counts = df.groupBy("product_id", "group").agg(purchase_count)
        return max_row_per_key(
            group_counts, ["product_id"], ["times"], sold=F.sum("times")
        )

    def assign_customers(products: DataFrame) -> DataFrame:
        volumes = products.groupBy("group").agg(F.sum("sold").alias("volume"))
        labels = materialize(lookup(products, volumes, "group").drop("times"))
        return aggregate_by_customer(
            lookup(interactions, labels, "product_id"), select_group_by_affinity
        )

    def assign_products(customers: DataFrame) -> DataFrame:
        labels = materialize(customers.select("customer_id", "group"))
        return aggregate_by_product(
            lookup(interactions, labels, "customer_id"), select_group_by_purchases
        )

    product_sales = interactions.groupBy("product_id").agg(F.sum("times").alias("sold"))
    assignments = assign_customers(product_sales.withColumn("group", col("product_id")))
    for _ in range(CLUSTERING_ITERATIONS - 1):
        assignments = assign_customers(materialize(assign_products(assignments)))
    return assignments.drop("pull")


def _make_key_aggregator(
    interactions: DataFrame, key: str, tasks: int | None
) -> _KeyAggregator:
    """Build a skew-aware aggregator over `tasks` tasks, using the hot keys of `interactions`."""
    if not tasks:
        return lambda df, agg_fn: agg_fn(df)
    hot_keys = detect_hot_keys(interactions, key, tasks)
    return lambda df, agg_fn: aggregate_skewed_by_key(df, key, hot_keys, agg_fn, tasks)


def _rank_products_by_group(
    interactions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Rank each group's products by smoothed `buyers`, with the global ranking under a null group.

    All rankings share one consecutive row number, `place`, so none is sorted in a single task.
    """
    prior = PRIOR_CUSTOMERS * F.count("*") / max(assignments.count(), 1)
    global_priors = interactions.groupBy("product_id").agg(prior.alias("buyers"))

    def smooth_buyer_counts(df: DataFrame) -> DataFrame:
        group_counts = df.groupBy("group", "product_id").count()
        return lookup(group_counts, global_priors, "product_id").select(
            "group", "product_id", (col("count") + col("buyers")).alias("buyers")
        )

    aggregate_by_product = _make_key_aggregator(
        interactions, "product_id", tasks_for(interactions)
    )
    smoothed = aggregate_by_product(
        lookup(interactions, assignments, "customer_id"), smooth_buyer_counts
    )
    combined = materialize(
        smoothed.unionByName(global_priors, allowMissingColumns=True)
    )
    return with_running_total(
        combined, ["group", desc("buyers"), "product_id"], lit(1), "place"
    )


def _get_candidate_ranks(
    assignments: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each customer's candidate positions from the top of the group and global rankings."""
    group_sizes = assignments.groupBy("group").agg(F.count("*").alias("group_size"))
    bounds = rankings.groupBy("group").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    group_and_global = explode(array("group", lit(None)))
    customer_groups = lookup(assignments, group_sizes, "group").withColumn(
        "group", group_and_global
    )
    last_rank = least("last", col("first") + col("owned") + count - 1)
    # Explode in two steps, since one customer may need more positions than fit in a single array.
    return (
        lookup(customer_groups, bounds, "group", nulls_match=True)
        .withColumn("from", explode(sequence("first", last_rank, lit(_RANKS_PER_ROW))))
        .withColumn("to", least(col("from") + _RANKS_PER_ROW - 1, last_rank))
        .select(
            "customer_id", "group_size", explode(sequence("from", "to")).alias("place")
        )
    )
