"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the graph's diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from orderlake.operators.joins import lookup
from orderlake.sources.scratch import materialize, successive


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in an edge list to its `root`, the minimum node in its component.

    Roots themselves, including isolated nodes, are omitted.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    distinct_edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct()
    )
    return (
        distinct_edges
        if _is_star_forest(distinct_edges)
        else _contract_to_stars(distinct_edges)
    ).toDF("node", "root")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    with successive() as checkpoint:
        while True:
            edges = checkpoint(_small_star(_large_star(edges)))
            if _is_star_forest(edges):
                return materialize(edges)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _get_min_neighbours(edges), {"low": "high"})
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _get_min_neighbours(edges), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
