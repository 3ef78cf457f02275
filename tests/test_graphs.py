"""Tests comparing graph jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pytest

from tests.support import (
    make_address,
    assert_results_equal,
    append_raw_tables,
    make_line_item,
    order,
    make_orders_df,
    sorted_rows,
    run_sql,
)
from tillstream.graphs import accounts, communities
from tillstream.operators import joins, ranking
from tillstream.plans import insights
from tillstream.plans.sql import load_statements

BASKETS_SQL = """
    SELECT list(DISTINCT product) FROM (
        SELECT transaction_id, unnest(products).product_id AS product FROM transaction_events
        WHERE transaction_type = 'purchase' AND status = 'completed'
    ) WHERE COLUMNS(*) IS NOT NULL GROUP BY transaction_id
"""


def baskets_to_orders(baskets):
    return [
        order(
            f"t{index}", products=[make_line_item(f"p{product}") for product in basket]
        )
        for index, basket in enumerate(baskets)
    ]


def copurchase_weights(data_dir):
    baskets = [basket for (basket,) in sorted_rows(run_sql(data_dir, BASKETS_SQL))]
    products = sorted({product for basket in baskets for product in basket})
    incidence = np.array([np.isin(products, basket) for basket in baskets], float)
    incidence = incidence.reshape(len(baskets), len(products))
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    return np.array(products, str), weights


def assert_solves_page_rank(spark, data_dir):
    products, weights = copurchase_weights(data_dir)
    has_edges = weights.sum(axis=0) > 0
    weights = weights[has_edges][:, has_edges]
    node_count = has_edges.sum()
    coefficients = np.eye(node_count) - 0.85 * weights / weights.sum(axis=0)
    expected_ranks = np.linalg.solve(
        coefficients, np.full(node_count, 0.15) / node_count
    )

    rank_rows = sorted_rows(insights.product_copurchase_rank(spark, data_dir))
    expected_degrees = zip(products[has_edges], (weights > 0).sum(axis=0), strict=True)
    assert [row[:2] for row in rank_rows] == list(expected_degrees)
    assert [row[2] for row in rank_rows] == pytest.approx(
        list(expected_ranks), rel=1e-3
    )
    assert sum(row[2] for row in rank_rows) == pytest.approx(expected_ranks.sum())


@pytest.fixture
def wholesale(tmp_path):
    """Write orders with large multi-block baskets, small baskets, a star graph and a path graph."""
    rng = random.Random(1)
    large = [rng.sample(range(300), size) for size in (200, 200, 65, 64, 33, 32)]
    small = [rng.sample(range(300), 3) for _ in range(100)]
    star = [("hub", f"spoke{n}") for n in range(20)]
    baskets = [*large, *small, *star, *pairwise(range(400, 440))]
    return append_raw_tables(tmp_path, transaction_events=baskets_to_orders(baskets))


def test_page_rank_matches_linear_system_solution(spark, data_dir):
    assert_solves_page_rank(spark, data_dir)


def test_page_rank_with_shuffle_joins_handles_large_baskets_and_slow_convergence(
    spark, wholesale, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_solves_page_rank(spark, wholesale)


def test_counts_all_pairs_in_large_baskets(spark, wholesale):
    expected = run_sql(wholesale, load_statements()["products_bought_together"])
    assert_results_equal(insights.products_bought_together(spark, wholesale), expected)


def test_long_chains_and_high_degree_addresses_form_connected_components(spark):
    users = [f"u{number:03}" for number in random.Random(1).sample(range(600), 600)]
    chain_users = users[:400]
    pickup_users = users[400:599]
    isolated_user = users[599]
    shipments = [
        (user, f"{n} Chain Rd")
        for n, pair in enumerate(pairwise(chain_users))
        for user in pair
    ]
    shipments += [(user, "Pick-up Point") for user in pickup_users] + [
        (isolated_user, ""),
        (chain_users[0], ""),
    ]
    orders = [
        order(user_id=user, shipping_address=make_address(street))
        for user, street in shipments
    ]
    components = chain_users, pickup_users, [isolated_user]
    expected = [
        (user, min(component), len(component))
        for component in components
        for user in component
    ]
    assert sorted_rows(
        accounts.linked_accounts(make_orders_df(spark, *orders))
    ) == sorted(expected)


def test_detects_planted_communities_despite_hub_product(spark):
    rng = random.Random(1)
    baskets = [
        [f"{cluster}-{n}" for n in rng.sample(range(12), 3)] + ["staple"] * (i % 3 == 0)
        for i in range(90)
        for cluster in "abcd"
    ]
    all_products = {product for basket in baskets for product in basket}
    orders_df = make_orders_df(
        spark, *baskets_to_orders([*baskets, all_products, ["alone"]])
    )

    detected = defaultdict(set)
    for product, community, _ in sorted_rows(
        communities.product_communities(orders_df)
    ):
        detected[community].add(product)
    assert all(label in members for label, members in detected.items())
    expected = [sorted(f"p{cluster}-{n}" for n in range(12)) for cluster in "abcd"] + [
        ["palone"]
    ]
    assert sorted(
        sorted(members - {"pstaple"}) for members in detected.values()
    ) == sorted(expected)


def test_no_single_node_move_or_community_merge_improves_modularity(spark):
    rng = random.Random(2)
    sizes = [50, *[2] * 40, *[4] * 15]
    edges = [
        (p, 80 + b) for b, size in enumerate(sizes) for p in rng.sample(range(80), size)
    ]
    edges += pairwise(range(200, 230))
    assignments = sorted_rows(
        communities.detect_communities(spark.createDataFrame(edges, "a long, b long"))
    )
    nodes, _, labels = map(np.array, zip(*assignments, strict=True))

    adjacency = np.zeros((len(nodes), len(nodes)), int)
    adjacency[*np.searchsorted(nodes, edges).T] = 1
    adjacency += adjacency.T
    modularity_matrix = adjacency * adjacency.sum() - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )
    np.fill_diagonal(modularity_matrix, 0)
    membership = labels[:, None] == np.unique(labels)
    node_gains = modularity_matrix @ membership
    merge_gains = membership.T @ modularity_matrix @ membership
    assert (node_gains <= node_gains[membership][:, None]).all()
    assert (np.triu(merge_gains, 1) <= 0).all()


def make_clustered_edges(spark, basket_count):
    """Build product-basket edges for three communities of five products each.

    Each basket has two products from one community. Every tenth also has a shared hub product.
    """
    rng, edges = random.Random(3), []
    for basket in range(basket_count):
        products = [1 + basket % 3 * 5 + n for n in rng.sample(range(5), 2)]
        edges += [
            (product, -1 - basket) for product in products + [0] * (basket % 10 == 0)
        ]
    return spark.createDataFrame(edges, "a long, b long")


@contextmanager
def traffic(spark):
    """Measure shuffle and driver traffic for the Spark jobs run in this context.

    On exit, the yielded dict holds the total shuffle records written and the largest stage
    result size in bytes, less an allowance for task metrics.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(store.lastStageAttempt, stage_ids))
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["collected"] = max(
        stage.resultSize() - 10_000 * stage.numTasks() for stage in stages
    )


def test_community_detection_does_not_collect_per_basket_data(spark):
    with traffic(spark) as metrics:
        assert (
            communities.detect_communities(make_clustered_edges(spark, 30_000)).count()
            == 30_016
        )
    assert metrics["collected"] < 30_000


@pytest.mark.parametrize(
    "report", [insights.product_communities, insights.product_recommendations]
)
def test_community_reports_do_not_collect_per_basket_or_per_user_rows(
    spark, tmp_path, report
):
    orders = [
        order(
            f"t{n}",
            f"u{n}",
            products=[make_line_item(f"p{n % 3}-{suffix}") for suffix in "ab"],
        )
        for n in range(30_000)
    ]
    data_dir = append_raw_tables(tmp_path, transaction_events=orders)
    with traffic(spark) as metrics:
        report(spark, data_dir).write.format("noop").mode("overwrite").save()
    assert metrics["collected"] < 30_000


def test_community_detection_does_not_shuffle_edges_every_iteration(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    edges_df = make_clustered_edges(spark, 3_000)
    with traffic(spark) as metrics:
        communities.detect_communities(edges_df)
    assert 0 < metrics["shuffled"] < 25 * edges_df.count()


def test_communities_are_unchanged_with_hub_splitting_and_no_broadcast(
    spark, monkeypatch
):
    edges_df = make_clustered_edges(spark, 90)
    expected = sorted_rows(communities.detect_communities(edges_df))
    monkeypatch.setattr(communities, "BLOCK_EDGES", 2)
    monkeypatch.setattr(communities, "BROADCAST_SHELVES", 0)
    monkeypatch.setattr(ranking, "ROWS_FOR_ONE_TASK", 0)
    assert sorted_rows(communities.detect_communities(edges_df)) == expected


def test_each_purchased_product_has_one_community_with_correct_size(spark, data_dir):
    assignments = sorted_rows(insights.product_communities(spark, data_dir))
    assert [product for product, _, _ in assignments] == list(
        copurchase_weights(data_dir)[0]
    )
    sizes = Counter(community for _, community, _ in assignments)
    assert all(size == sizes[community] for _, community, size in assignments)


def test_sample_data_communities_have_high_modularity(spark, samples):
    _, weights = copurchase_weights(samples / "sf0.1")
    assignments = sorted_rows(insights.product_communities(spark, samples / "sf0.1"))
    labels = np.array([row[1] for row in assignments])
    null_model = np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    assert (weights - null_model)[
        labels[:, None] == labels
    ].sum() / weights.sum() > 0.35
