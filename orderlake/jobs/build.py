"""Build a lake's Silver and Gold layers from its Bronze tables."""

from orderlake.concurrency import map_concurrently
from orderlake.jobs import assortment, baskets, gold, silver
from orderlake.sources.lake import Lake


def build_silver(lake: Lake) -> None:
    """Clean the orders, order lines, customers and products, and quarantine rejected rows."""
    for name in silver.CLEANING_SPECS:
        silver.write_silver(lake, name, lake.bronze(name).read())


def build_gold(lake: Lake) -> None:
    """Build the order and product reports, computing order totals only once.

    The reports read from Bronze because revenue includes the incomplete lines that Silver rejects.
    """
    orders, lines, customers, products = (
        lake.bronze(name).read()
        for name in ("orders", "order_items", "customers", "products")
    )
    totals = gold.write_gold(lake, "order_totals", gold.order_totals(orders, lines))
    reports = {
        "order_lines": gold.order_lines(orders, lines, customers, products),
        "daily_revenue": gold.daily_revenue(totals),
        "top_products": gold.top_products(orders, lines),
        "customer_value": gold.customer_value(totals),
        "city_revenue": gold.city_revenue(totals, customers),
        "cohort_retention": gold.cohort_retention(orders),
        "seller_scorecard": assortment.seller_scorecard(orders, lines, products),
        "product_classes": assortment.classify_products_abc(lines),
        "bought_together": baskets.bought_together(baskets.build_order_baskets(lines)),
    }
    map_concurrently(
        lake.spark, lambda name: gold.write_gold(lake, name, reports[name]), reports
    )
