"""Basket reports against brute force, with bulk baskets in no, one and several tiers."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.jobs.baskets import (
    bought_together,
    find_bundle_candidates,
    compute_product_centrality,
)
from orderlake.operators.cooccurrence import Baskets
from orderlake.plans import insights
from orderlake.sources.dataset import read_table
from tests.comparing import assert_rows_equal
from tests.datasets import make_df


def generate_baskets():
    rng = random.Random(11)
    sizes = [45, 40, 36, 14, 12, 9, 8, 6, 5, *[rng.randint(1, 3) for _ in range(40)]]
    baskets = [
        set(rng.sample(range(-2, 48 if size > 9 else 10), size)) for size in sizes
    ]
    return [*baskets, {100}, {101}, set(range(200, 209))]


BASKETS = generate_baskets()


@pytest.fixture(
    scope="module", params=[256, 20, 3], ids=["no tier", "one tier", "several tiers"]
)
def baskets(spark, request):
    order_items = [
        (order_id, item) for order_id, basket in enumerate(BASKETS) for item in basket
    ]
    duplicate_items = [(BASKETS.index({101}), 101)] * 60
    order_items += [
        *order_items[::7],
        *duplicate_items,
        (None, 1),
        (None, 2),
        (0, None),
        (-1, None),
    ]
    return Baskets(
        make_df(spark, "o bigint, p bigint", order_items), "o", "p", request.param
    )


def count_cooccurrences(baskets):
    cooccurrences = defaultdict(Counter)
    for basket in baskets:
        for item, other in permutations(basket, 2):
            cooccurrences[item][other] += 1
    return cooccurrences


def compute_pagerank(baskets, iterations):
    cooccurrences = count_cooccurrences(baskets)
    items = set().union(*baskets)
    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(iterations):
        dangling_mass = sum(scores[item] for item in items if not cooccurrences[item])
        contributions = dict.fromkeys(items, dangling_mass / len(items))
        for item in items:
            for neighbour, weight in cooccurrences[item].items():
                contributions[neighbour] += (
                    scores[item] * weight / cooccurrences[item].total()
                )
        scores = {
            item: 0.15 / len(items) + 0.85 * contributions[item] for item in items
        }
    return [(item, scores[item], len(cooccurrences[item])) for item in items]


def test_bought_together_matches_brute_force(baskets):
    item_counts = Counter(item for basket in BASKETS for item in basket)
    expected = []
    for item, pair_counts in count_cooccurrences(BASKETS).items():
        top_items = sorted(pair_counts, key=lambda other: (-pair_counts[other], other))[
            :5
        ]
        for rank, other in enumerate(top_items, start=1):
            confidence = pair_counts[other] / item_counts[item]
            lift = confidence * len(BASKETS) / item_counts[other]
            expected.append((item, rank, other, pair_counts[other], confidence, lift))
    assert_rows_equal(bought_together(baskets), expected)


def test_centrality_matches_reference_pagerank(baskets):
    assert_rows_equal(
        compute_product_centrality(baskets, iterations=6), compute_pagerank(BASKETS, 6)
    )


def test_bundle_candidates_match_reference_apriori(baskets):
    expected, frequent_itemsets = [], {(item,) for basket in BASKETS for item in basket}
    while frequent_itemsets:
        candidates = {
            (*a, b[-1])
            for a, b in combinations(sorted(frequent_itemsets), 2)
            if a[:-1] == b[:-1]
        }
        counts = {
            items: sum(basket.issuperset(items) for basket in BASKETS)
            for items in candidates
        }
        frequent_itemsets = {items for items in candidates if counts[items] >= 4}
        expected += [
            (
                ",".join(map(str, items)),
                len(items),
                counts[items],
                counts[items] / len(BASKETS),
            )
            for items in frequent_itemsets
        ]
    assert max(size for _, size, _, _ in expected) > 3
    assert_rows_equal(find_bundle_candidates(baskets, min_baskets=4), expected)


def test_centrality_plan_matches_reference_pagerank(spark, small_dir, empty_dir):
    order_items_df = read_table(spark, small_dir, "order_items")
    products_by_order = defaultdict(set)
    for order_id, product_id in (
        order_items_df.select(order_items_df.columns[1:3]).dropna().collect()
    ):
        products_by_order[order_id].add(product_id)
    assert_rows_equal(
        insights.product_centrality(spark, small_dir),
        compute_pagerank(products_by_order.values(), 20),
    )
    assert insights.product_centrality(spark, empty_dir).isEmpty()


def test_large_baskets_avoid_pairwise_explosion(spark):
    size = 100_000
    order_items_df = spark.range(size).selectExpr(
        "explode(if(id % 2 = 0, array(1, 2), array(1))) o", "id"
    )
    baskets = Baskets(order_items_df, "o", "id")
    partners_df = baskets.top_partners(2).filter(col("item").isin(0, size - 1))
    expected = [(0, 2, 2, 1), (0, 4, 2, 2), (size - 1, 0, 1, 1), (size - 1, 1, 1, 2)]
    assert_rows_equal(partners_df, expected)
    summary_df = compute_product_centrality(baskets, iterations=2).select(
        F.sum("score"), F.min("neighbour_count"), F.max("neighbour_count")
    )
    assert_rows_equal(summary_df, [(1.0, size - 1, size - 1)])
    assert find_bundle_candidates(baskets).isEmpty()
