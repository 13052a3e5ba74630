"""Exact item co-occurrence counts for baskets of any size.

An ordinary basket has a bounded number of lines, so generating its pairs is linear in the input.
A bulk basket may contain the whole catalogue and is never exploded into item pairs. Items that
appear in exactly the same bulk baskets are equivalent there, so they are grouped and only groups
are compared: a single huge basket is one group. Bulk baskets are split into tiers of similar
size, largest first, so that many medium baskets do not fragment the groups of a huge one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from orderlake.operators.joins import lookup, matching, not_matching
from orderlake.operators.rows import top_n_per_key, union_all, drop_null_rows
from orderlake.operators.sizing import repartition_by_key, tasks_for
from orderlake.operators.skew import detect_hot_keys, aggregate_skewed_by_key
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

MAX_REGULAR_BASKET_SIZE = 256
TIER_RATIO = 4.0


@dataclass(frozen=True)
class _BasketTier:
    """The bulk baskets in one size tier.

    `groups` maps each `item` to its `leader`, the minimum item with the same baskets in this and
    all larger tiers. `links` holds the leader pairs (`item`, `other`) that co-occur in this tier,
    including self-pairs. `shared` counts their common baskets in this and larger tiers, and
    `is_new` flags pairs that co-occur in no larger tier. Links are never materialized: they are
    ranked, filtered or summed in the task that counts them.
    """

    groups: DataFrame
    links: DataFrame

    def to_members(self, per_leader: DataFrame) -> DataFrame:
        """Replicate each leader's rows, keyed by `item`, for every member of its group."""
        return lookup(self.groups, per_leader, {"leader": "item"}, "inner").drop(
            "leader"
        )

    def links_to(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Replace the `other` leader of each link with the given members of its group."""
        group_members = members.select("leader", col("item").alias("member"))
        joined = lookup(links, group_members, {"other": "leader"}, "inner")
        return joined.select("item", col("member").alias("other"), "shared")


class Baskets:
    """Line items grouped into baskets. Nulls and duplicate lines are ignored.

    `ordinary` has one sorted array of `items` per `basket` of at most `max_ordinary_lines` lines.
    `bulk` has one row per `basket` and `item` for larger baskets, or is None if there are none.
    The threshold only selects the algorithm and does not affect results.
    """

    def __init__(
        self,
        lines: DataFrame,
        basket: str,
        item: str,
        max_ordinary_lines: int = MAX_REGULAR_BASKET_SIZE,
    ):
        num_tasks = tasks_for(lines)
        lines = drop_null_rows(
            lines.select(basket, item).toDF("basket", "item"), "basket", "item"
        )
        tier = floor(log(TIER_RATIO, col("count") / max_ordinary_lines)).alias("tier")
        oversized = (
            lines.groupBy("basket").count().filter(col("count") > max_ordinary_lines)
        )
        basket_tiers = materialize(oversized.select("basket", tier))
        tier_numbers = [
            row.tier for row in basket_tiers.select("tier").distinct().collect()
        ]

        self.bulk: DataFrame | None = None
        self._tiers: list[_BasketTier] = []
        if tier_numbers:
            bulk_items = materialize(
                lookup(lines, basket_tiers, "basket", "inner").distinct()
            )
            max_tier = max(tier_numbers)
            self._tiers = [
                _build_tier(bulk_items, tier_number, max_tier)
                for tier_number in tier_numbers
            ]
            self.bulk = bulk_items.drop("tier")
            lines = not_matching(lines, basket_tiers, "basket")
        items = sort_array(collect_set("item")).alias("items")
        self.ordinary = materialize(
            repartition_by_key(lines, num_tasks, "basket").groupBy("basket").agg(items)
        )

    def count(self) -> int:
        """Count the baskets."""
        bulk_count = (
            0 if self.bulk is None else self.bulk.select("basket").distinct().count()
        )
        return self.ordinary.count() + bulk_count

    def item_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `item`."""
        occurrences = self.ordinary.select(explode("items").alias("item"))
        if self.bulk is not None:
            occurrences = occurrences.unionByName(self.bulk.select("item"))
        return occurrences.groupBy("item").agg(F.count("*").alias("baskets"))

    def ordinary_pairs(self) -> DataFrame:
        """Count the ordinary baskets `shared` by each (`item`, `other`) pair, in both directions.

        Baskets are shuffled by item before being exploded into pairs. The task count scales with
        the number of pairs, and hot items are aggregated separately.
        """

        def count_pairs(item_baskets: DataFrame) -> DataFrame:
            pairs = item_baskets.select("item", explode("items").alias("other")).filter(
                "item != other"
            )
            return pairs.groupBy("item", "other").agg(F.count("*").alias("shared"))

        size = F.size("items").cast("bigint")
        multi_item = self.ordinary.filter(size > 1)
        num_tasks = tasks_for(
            multi_item, multi_item.select(F.sum(size * (size - 1))).first()[0] or 0
        )
        item_baskets = multi_item.select(explode("items").alias("item"), "items")
        return aggregate_skewed_by_key(
            item_baskets,
            "item",
            detect_hot_keys(item_baskets, "item", num_tasks),
            count_pairs,
            num_tasks,
        )

    def top_partners(self, n: int) -> DataFrame:
        """Rank the top `n` co-occurring items for each `item` by `shared` basket count.

        Ties go to the smallest `other`. A pair's count is exact in the smallest tier in which it
        occurs and an undercount in larger ones, so the per-tier top `n` cover the overall top `n`.
        """
        top_pairs = _get_top_pairs(
            _add_larger_tier_counts(self.ordinary_pairs(), self.bulk), n
        )
        if not self._tiers:
            return top_pairs
        candidates = [top_pairs]
        for tier in self._tiers:
            # Take one extra, since an item's candidates can include the item itself.
            smallest_members = top_n_per_key(tier.groups, ["leader"], ["item"], n + 1)
            top_links = _get_top_pairs(tier.links, n + 1)
            per_leader = _get_top_pairs(
                tier.links_to(smallest_members, top_links), n + 1
            )
            candidates.append(tier.to_members(per_leader))
        return _get_top_pairs(_merge_tier_counts(candidates), n)

    def frequent_pairs(self, min_support_count: int) -> DataFrame:
        """Return the (`item`, `other`) pairs with at least `min_support_count` `shared` baskets."""
        is_frequent = col("shared") >= min_support_count
        pairs_by_tier = [
            _add_larger_tier_counts(self.ordinary_pairs(), self.bulk).filter(
                is_frequent
            )
        ]
        for tier in self._tiers:
            pairs_by_tier.append(
                tier.to_members(
                    tier.links_to(tier.groups, tier.links.filter(is_frequent))
                )
            )
        return _merge_tier_counts(pairs_by_tier)

    def neighbour_counts(self, ordinary_pairs: DataFrame) -> DataFrame:
        """Count the co-occurring items (`neighbours`) of each `item`, omitting isolated items."""
        ordinary_only_pairs = _add_larger_tier_counts(ordinary_pairs, self.bulk).filter(
            "is_new"
        )
        counts = [ordinary_only_pairs.select("item", lit(1).alias("neighbours"))]
        for tier in self._tiers:
            group_sizes = materialize(tier.groups.groupBy("leader").count())
            is_self_pair = (col("item") == col("other")).cast("int")
            per_leader = (
                lookup(tier.links.filter("is_new"), group_sizes, {"other": "leader"})
                .groupBy("item")
                .agg(F.sum(col("count") - is_self_pair).alias("neighbours"))
            )
            counts.append(tier.to_members(per_leader.filter(col("neighbours") > 0)))
        return (
            union_all(counts)
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )


def explode_item_pairs(df: DataFrame) -> DataFrame:
    """Explode `items` into one row per pair, where `item` precedes `other` in the array."""
    exploded = df.select("*", posexplode("items").alias("place", "item"))
    remaining_items = F.slice("items", col("place") + 2, F.size("items"))
    return exploded.withColumn("other", explode(remaining_items)).drop("items", "place")


def _get_top_pairs(pairs: DataFrame, n: int) -> DataFrame:
    counts = pairs.select("item", "other", "shared")
    return top_n_per_key(counts, ["item"], [desc("shared"), "other"], n)


def _merge_tier_counts(pairs_by_tier: Sequence[DataFrame]) -> DataFrame:
    pairs = union_all(df.select("item", "other", "shared") for df in pairs_by_tier)
    non_self_pairs = pairs.filter(col("item") != col("other"))
    return non_self_pairs.groupBy("item", "other").agg(F.max("shared").alias("shared"))


def _add_larger_tier_counts(
    pairs: DataFrame, bulk_items: DataFrame | None
) -> DataFrame:
    """Add co-occurrences in `bulk_items` to `shared`, and flag pairs with none as `is_new`.

    Only the baskets of a pair's less frequent item are looked up, so hot items add no extra cost.
    """
    if bulk_items is None:
        return pairs.select("item", "other", "shared", lit(True).alias("is_new"))
    item_counts = materialize(bulk_items.groupBy("item").count())
    with_counts = lookup(
        lookup(pairs, item_counts, "item"),
        item_counts.toDF("other", "other_count"),
        "other",
    )
    is_rarer = coalesce("count", lit(0)) <= coalesce("other_count", lit(0))
    oriented_pairs = with_counts.select(
        *pairs.columns,
        when(is_rarer, col("item")).otherwise(col("other")).alias("rare"),
        when(is_rarer, col("other")).otherwise(col("item")).alias("common"),
    )
    rare_item_baskets = lookup(oriented_pairs, bulk_items, {"rare": "item"})
    flagged_items = bulk_items.withColumn("both", lit(True))
    joined = lookup(
        rare_item_baskets, flagged_items, {"common": "item", "basket": "basket"}
    )
    bulk_counts = joined.groupBy("item", "other", "shared").agg(
        F.count("both").alias("larger")
    )
    total_shared = (col("shared") + col("larger")).alias("shared")
    return bulk_counts.select(
        "item", "other", total_shared, (col("larger") == 0).alias("is_new")
    )


def _build_tier(bulk_items: DataFrame, tier_number: int, max_tier: int) -> _BasketTier:
    # Use a 128-bit fingerprint of each item's baskets, as there may be too many to collect.
    hashes = [bit_xor(xxhash64("basket", lit(seed))) for seed in (1, 2)]
    fingerprints = (
        bulk_items.filter(col("tier") >= tier_number)
        .groupBy("item")
        .agg(array(F.count("*"), *hashes).alias("baskets"))
    )
    leaders = fingerprints.groupBy("baskets").agg(F.min("item").alias("leader"))
    groups = materialize(lookup(fingerprints, leaders, "baskets").drop("baskets"))

    basket_leaders = matching(
        bulk_items.filter(col("tier") == tier_number), groups, {"item": "leader"}
    )
    # Salt each basket's leaders into small arrays, then shuffle those to each leader's partition.
    salt_counts = basket_leaders.groupBy("basket").agg(
        ceil(F.count("*") / MAX_REGULAR_BASKET_SIZE).alias("lanes")
    )
    basket_leaders = lookup(basket_leaders, salt_counts, "basket")
    num_partitions = get_shuffle_partitions(bulk_items.sparkSession)
    salt = pmod(xxhash64("item"), "lanes").alias("lane")
    leader_arrays = basket_leaders.groupBy("basket", salt).agg(
        collect_list("item").alias("others")
    )
    links = (
        basket_leaders.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .repartition(num_partitions, "basket", "lane")
        .join(leader_arrays.hint("merge"), ["basket", "lane"])
        .repartition(num_partitions, "item")
        .select("item", explode("others").alias("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )
    larger_tier_items = (
        bulk_items.filter(col("tier") > tier_number).drop("tier")
        if tier_number < max_tier
        else None
    )
    return _BasketTier(groups, _add_larger_tier_counts(links, larger_tier_items))
