"""Identity resolution: cluster the customer accounts that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower

from orderlake.functions.text import trim_to_null
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.operators.rows import distinct_values, union_all, drop_null_rows

_NAME_COLUMNS = ("customer_firstname", "customer_lastname")

# Two rows describe the same person if they match on all columns of at least one rule.
MATCH_RULES = (
    (*_NAME_COLUMNS, "customer_orderid"),
    (*_NAME_COLUMNS, "customer_address", "customer_citycode"),
)


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Label each account with the minimum id and size of its connected component of matches.

    Matching ignores case and surrounding whitespace, and empty values never match. Accounts link
    only to the minimum id in their match group, so even a key shared by millions of accounts
    produces just one edge per account.
    """
    string_columns = [name for name, dtype in customers.dtypes if dtype == "string"]
    normalized_customers = drop_null_rows(customers, "customer_id").withColumns(
        {name: lower(trim_to_null(name)) for name in string_columns}
    )
    components = connected_components(
        union_all(
            _build_match_edges(normalized_customers, rule) for rule in MATCH_RULES
        )
    )
    cluster_sizes = components.groupBy("root").agg(
        (count("*") + 1).alias("cluster_size")
    )
    accounts = (
        distinct_values(normalized_customers, "customer_id")
        .join(components, col("customer_id") == col("node"), "left")
        .select("customer_id", coalesce("root", "customer_id").alias("cluster_id"))
    )
    return lookup(accounts, cluster_sizes, {"cluster_id": "root"}).fillna(
        {"cluster_size": 1}
    )


def _build_match_edges(customers: DataFrame, match_columns: Sequence[str]) -> DataFrame:
    candidates = drop_null_rows(
        customers.select("customer_id", *match_columns), *match_columns
    )
    match_groups = (
        candidates.groupBy(*match_columns)
        .agg(
            F.min("customer_id").alias("least_id"),
            F.max("customer_id").alias("greatest_id"),
        )
        .filter(col("least_id") < col("greatest_id"))
    )
    return lookup(candidates, match_groups, match_columns, "inner").select(
        "customer_id", "least_id"
    )
