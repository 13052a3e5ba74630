"""Plans for market basket analysis, identity resolution and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import baskets, estimates, identity
from orderlake.jobs.gold import write_gold
from orderlake.operators.cooccurrence import Baskets
from orderlake.plans import shared_sql as sql
from orderlake.sources.dataset import read_sales, read_table
from orderlake.sources.lake import Lake

_BASKET_MEMBERS_CTE = """members AS (
    SELECT DISTINCT order_item_order_id AS basket, order_item_product_id AS product_id
    FROM order_items WHERE basket IS NOT NULL AND product_id IS NOT NULL)"""


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return baskets.build_order_baskets(read_table(spark, data_dir, "order_items"))


def gold_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's top five co-purchased products to Gold, with confidence and lift."""
    co_purchases_df = baskets.bought_together(_load_baskets(spark, data_dir))
    return write_gold(Lake.scratch(spark), "bought_together", co_purchases_df)


BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKET_MEMBERS_CTE},
held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members)
SELECT one.product_id,
    (row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id))
        ::INTEGER AS rank_no,
    other.product_id AS other_product_id, count(*) AS shared_orders,
    count(*) / one.baskets AS confidence,
    count(*) / one.baskets / (other.baskets / (SELECT count(DISTINCT basket) FROM members)) AS lift
FROM held AS one JOIN held AS other
    ON one.basket = other.basket AND one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.baskets, other.baskets
QUALIFY rank_no <= 5
"""


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products using 20 iterations of PageRank on the co-purchase graph."""
    return baskets.compute_product_centrality(_load_baskets(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets that occur in at least 5 orders with at least 0.01% support."""
    return baskets.find_bundle_candidates(_load_baskets(spark, data_dir))


FREQUENT_SETS_SQL = f"""
WITH RECURSIVE {_BASKET_MEMBERS_CTE},
size AS (SELECT count(DISTINCT basket) AS baskets FROM members),
found AS (
    SELECT basket, [product_id] AS products FROM members
    UNION ALL
    SELECT found.basket, list_append(products, product_id) AS grown
    FROM found JOIN members ON found.basket = members.basket AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, baskets / 10000) FROM size))
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
    count(*) AS basket_count, count(*) / (SELECT baskets FROM size) AS support
FROM found WHERE len(products) > 1 GROUP BY products
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked transitively by a matching name plus a shared address or order."""
    return identity.resolve_identities(read_table(spark, data_dir, "retail_customers"))


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE accounts AS (
    SELECT customer_id, customer_orderid,
        lower({sql.trimmed("COLUMNS(* EXCLUDE (customer_id, customer_orderid))")})
    FROM retail_customers WHERE customer_id IS NOT NULL),
links AS (
    SELECT one.customer_id, other.customer_id AS other_id
    FROM accounts AS one JOIN accounts AS other USING (customer_firstname, customer_lastname)
    WHERE one.customer_orderid = other.customer_orderid
        OR (one.customer_address = other.customer_address
            AND one.customer_citycode = other.customer_citycode)),
reached AS (
    SELECT customer_id, customer_id AS other_id FROM accounts
    UNION
    SELECT reached.customer_id, links.other_id
    FROM reached JOIN links ON reached.other_id = links.customer_id)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, with the overall count under a null product id."""
    return estimates.estimate_distinct_buyers(*read_sales(spark, data_dir))


def approx_subtotal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order line subtotal for each product."""
    return estimates.estimate_subtotal_quantiles(
        read_table(spark, data_dir, "order_items")
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for heavy hitters: products in about 1% or more of all order lines."""
    return estimates.find_frequent_products(read_table(spark, data_dir, "order_items"))
