"""PageRank over items, with edges weighted by the number of shared baskets."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from orderlake.operators.cooccurrence import Baskets
from orderlake.operators.joins import lookup
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize, successive

_CHECKPOINT_INTERVAL = 5
_NEIGHBOURS_PER_ROW = 256
_SCORES_PER_TASK = 2_000_000


def basket_pagerank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return each `item` with its PageRank `score` and its number of `neighbours`.

    In each iteration, an item distributes its score to its neighbours in proportion to shared
    baskets, or uniformly to all items if it has none. Contributions are summed once per bulk
    basket, so the cost stays linear in basket size. Edges are partitioned by item once, and only
    scores are shuffled. In every iteration, each partition emits a partial sum per destination
    item, so partitions are capped at the core count unless the number of items requires more.
    """
    pairs = materialize(baskets.ordinary_pairs())
    degrees = materialize(
        baskets.neighbour_counts(pairs).join(
            _compute_weighted_degrees(baskets, pairs), "item"
        )
    )
    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, get_shuffle_partitions(pairs.sparkSession)),
        math.ceil(degrees.count() / _SCORES_PER_TASK),
    )
    adjacency = materialize(_build_adjacency_lists(pairs, degrees)).repartition(
        num_partitions, "item"
    )
    items = baskets.item_counts().select("item").join(degrees, "item", "left")
    item_count, connected_count = items.select(count("*"), count("neighbours")).first()
    uniform_score = 1 / max(item_count, 1)

    # Isolated items have only the base score, which every item receives.
    base_score = uniform_score
    scores = degrees.select("item", lit(uniform_score).alias("score"))
    with _cached(adjacency), successive() as checkpoint:
        for iteration in range(1, iterations + 1):
            base_score = uniform_score * (
                1 - damping + damping * base_score * (item_count - connected_count)
            )
            contributions = _compute_edge_contributions(
                adjacency, scores.repartition(num_partitions, "item")
            )
            if baskets.bulk is not None:
                contributions = contributions.unionByName(
                    _compute_bulk_contributions(
                        baskets.bulk, scores.join(degrees, "item")
                    )
                )
            scores = contributions.groupBy("item").agg(
                (base_score + damping * F.sum("flow")).alias("score")
            )
            # With bulk baskets, scores are read several times, so checkpoint every iteration.
            if iteration == iterations:
                scores = materialize(scores)
            elif baskets.bulk is not None or iteration % _CHECKPOINT_INTERVAL == 0:
                scores = checkpoint(scores)

    return items.join(scores, "item", "left").select(
        "item",
        coalesce("score", lit(base_score)).alias("score"),
        coalesce("neighbours", lit(0)).alias("neighbours"),
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Cache `rows` within the context, preserving partitioning. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield
    finally:
        rows.unpersist()


def _compute_weighted_degrees(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Sum the edge weights of each item."""
    weights = pairs.select("item", "shared")
    if baskets.bulk is not None:
        bulk_weights = baskets.bulk.groupBy("basket").agg(
            (count("*") - 1).alias("shared")
        )
        weights = weights.unionByName(
            lookup(baskets.bulk, bulk_weights, "basket").drop("basket")
        )
    return weights.groupBy("item").agg(F.sum("shared").alias("strength"))


def _build_adjacency_lists(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Group edges into adjacency lists of bounded size, so each iteration joins far fewer rows."""
    salt = pmod(xxhash64("other"), ceil(col("neighbours") / _NEIGHBOURS_PER_ROW))
    return (
        lookup(pairs, degrees, "item", "inner")
        .groupBy("item", "strength", salt.alias("lane"))
        .agg(collect_list(struct("other", "shared")).alias("targets"))
        # Two numeric arrays take half the space of one array of structs.
        .selectExpr(
            "item", "strength", "targets.other AS others", "targets.shared AS weights"
        )
    )


def _compute_edge_contributions(adjacency: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each neighbour's contribution (`flow`) to an `item` through ordinary baskets."""
    score_per_weight = (col("score") / col("strength")).alias("share")
    scored_adjacency = adjacency.join(scores.hint("shuffle_hash"), "item").select(
        score_per_weight, "others", "weights"
    )
    edges = scored_adjacency.select(
        "share", "weights", posexplode("others").alias("place", "item")
    )
    return edges.selectExpr("item", "share * weights[place] AS flow")


def _compute_bulk_contributions(bulk: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the contribution (`flow`) to an `item` from the other items in each bulk basket."""
    scored_items = lookup(
        bulk, scores.selectExpr("item", "score / strength AS share"), "item", "inner"
    )
    basket_totals = scored_items.groupBy("basket").agg(F.sum("share").alias("pool"))
    return lookup(scored_items, basket_totals, "basket").selectExpr(
        "item", "pool - share AS flow"
    )
