"""Test the distributed algorithms against brute-force implementations on adversarial inputs."""

import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymart.operators import pairs as pair_finding
from quaymart.operators.graphs import (
    connected_components,
    find_roots,
    find_nearest_source,
    page_rank,
)
from quaymart.operators.pairs import frequent_pairs, find_near_duplicates
from quaymart.operators.ranking import exact_median, with_running_totals
from quaymart.operators.sessions import build_partial_sessions, merge_sessions
from quaymart.sources import scratch
from tests.building import timestamp_at, create_dataframe
from tests.comparing import assert_rows_equal, rows

EDGE_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_span_range_partitions_and_ties(spark, many_partitions):
    items = [(n, n % 4) for n in range(300)]
    ordered = sorted(items, key=lambda item: (-item[1], item[0]))
    totals = accumulate(value for _, value in ordered)
    result_df = with_running_totals(
        create_dataframe(spark, items, "id int, value int"),
        [F.desc("value"), "id"],
        upto=F.col("value"),
    )
    assert_rows_equal(
        result_df, [(*item, total, 450) for item, total in zip(ordered, totals)]
    )


def test_exact_median_handles_varying_group_sizes(spark, many_partitions):
    rng = Random(1)
    groups = {
        size: [float(rng.randrange(size + 1)) for _ in range(size)]
        for size in (1, 2, 3, 4, 6, 501, 900)
    }
    values = [
        (group, value)
        for group, members in groups.items()
        for value in (*members, None)
    ]
    medians_df = exact_median(
        create_dataframe(spark, values, "size int, value double"), ["size"], "value"
    )
    assert_rows_equal(
        medians_df,
        [(group, statistics.median(members)) for group, members in groups.items()],
    )


def test_gap_of_exactly_30_minutes_continues_session(spark):
    hits_df = create_dataframe(
        spark,
        [("a", timestamp_at(seconds)) for seconds in (-1, 1799, 1799, 3599, 5400)],
        "ip string, time timestamp",
    )
    assert_rows_equal(
        merge_sessions(build_partial_sessions(hits_df, "ip"), "ip"),
        [
            ("a", timestamp_at(-1), timestamp_at(3599), 4),
            ("a", timestamp_at(5400), timestamp_at(5400), 1),
        ],
    )


def test_find_roots_handles_long_chains_cycles_and_paths_into_cycles(spark):
    parents = {0: None} | {node: node - 1 for node in range(1, 1500)}
    parents |= {2000: 9999, 2001: 2000, 3000: 3000, 3001: 3000} | {
        4000 + n: 4000 + (n + 1) % 64 for n in range(64)
    }

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        has_root = len(path) <= len(parents)
        return (
            (node, path[-1], len(path) - 1, parents[path[-1]] is not None)
            if has_root
            else (node, None, None, None)
        )

    parents_df = create_dataframe(
        spark, list(parents.items()), "node bigint, parent bigint"
    )
    assert_rows_equal(find_roots(parents_df), [walk_to_root(node) for node in parents])


def test_nearest_source_breaks_ties_by_smallest_source(spark):
    rng = Random(2)
    edges = {(rng.randrange(150), rng.randrange(150)) for _ in range(260)}
    # Add two long chains with back and cross edges, much deeper than the search's cleanup interval.
    edges |= {
        (9, 200),
        (5, 300),
        (280, 7),
        (400, 401),
        (401, 400),
        (250, 351),
        (360, 261),
        (270, 375),
    }
    edges |= {
        (node, node + step)
        for node in (*range(200, 280), *range(300, 380))
        for step in (1, -1)
    }
    nearest = {source: (0, source) for source in (5, 3, 9, 999)}
    for _ in edges:
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(candidate, nearest.get(dst, candidate))

    sources_df = create_dataframe(spark, [(5,), (3,), (9,), (999,)], "node bigint")
    assert_rows_equal(
        find_nearest_source(
            sources_df, create_dataframe(spark, list(edges), EDGE_SCHEMA)
        ),
        [(node, *hops_and_source) for node, hops_and_source in nearest.items()],
    )


@pytest.mark.parametrize(("iterations", "bundle_size"), [(1, 100), (7, 1)])
def test_page_rank_matches_dense_power_iteration(spark, iterations, bundle_size):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (3, 2, 5), (2, 4, 1)]
    weights = np.zeros((5, 5))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        create_dataframe(spark, edges, f"{EDGE_SCHEMA}, weight bigint"),
        0.85,
        iterations,
        bundle_size,
    )
    assert_rows_equal(ranks_df, enumerate(scores.tolist()))


def test_iterative_algorithms_delete_intermediate_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    edges_df = spark.range(40).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    results = [
        page_rank(edges_df, 0.85, 5),
        connected_components(edges_df),
        find_roots(edges_df.selectExpr("dst AS node", "src AS parent")),
    ]
    assert [df.count() for df in results] == [41, 41, 40] and len(
        list(tmp_path.iterdir())
    ) == 3


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = range(3000)
    star = range(5000, 6000)
    cycle = range(7000, 7005)
    edges = [
        *zip(path, path[1:]),
        *((node, star[0]) for node in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    components = defaultdict(set)
    for node, label in rows(
        connected_components(create_dataframe(spark, edges, EDGE_SCHEMA)).select(
            "node", "component"
        )
    ):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [set(path), set(star), set(cycle)]


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd_size", [0, 2, 500])
def test_find_near_duplicates_matches_brute_force(spark, crowd_size):
    rng, texts = Random(3), set()
    for _ in range(60):
        original = rng.choices("abcdé📦 ", k=rng.randint(1, 16))
        for _ in range(7):
            chars = list(original)
            for _ in range(rng.randrange(3)):
                position = rng.randint(0, len(chars))
                chars[position : position + rng.randint(0, 1)] = rng.choice(
                    ["", "x", "📦"]
                )
            texts.add("".join(chars))
    by_length = sorted(texts, key=lambda text: (len(text), text))
    expected = [
        (1, a, b, distance)
        for a, b in combinations(by_length, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    blocked_df = create_dataframe(
        spark,
        [*((1, text) for text in texts), (2, by_length[-1] + "x")],
        "block int, name string",
    )
    assert len(expected) > 500
    assert_rows_equal(
        find_near_duplicates(blocked_df, "block", "name", crowd_size), expected
    )


def test_find_near_duplicates_avoids_all_pairs_comparison_for_long_common_prefix(spark):
    # An all-pairs comparison would require about two billion edit distance computations.
    names_df = spark.range(60_000).selectExpr(
        "1 AS block", "'Maria Magdalena de ' || left(md5(string(id)), 12) AS name"
    )
    near_duplicates_df = create_dataframe(
        spark,
        [(1, f"Maria Magdalena de {letter:x<12}") for letter in "yz"],
        "block int, name string",
    )
    pairs_df = find_near_duplicates(names_df.union(near_duplicates_df), "block", "name")
    assert_rows_equal(
        pairs_df.filter("text_a LIKE '%x'").select("edit_distance"), [(1,)]
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_frequent_pairs_matches_brute_force(spark, min_baskets):
    rng = Random(4)
    sizes = [*range(20, 31), *rng.choices(range(1, 7), k=60)]
    baskets = [sorted(rng.sample(range(30), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = create_dataframe(
        spark, basket_items, "basket bigint, item bigint"
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_rows_equal(
        frequent_pairs(basket_items_df, min_baskets, tile_size=4), expected
    )


def test_frequent_pairs_counts_large_baskets_without_pair_expansion(spark):
    # Expanding either of these two baskets would generate twenty billion pairs.
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_basket_df = create_dataframe(
        spark, [(2, 10), (2, 20)], "basket bigint, item bigint"
    )
    assert_rows_equal(
        frequent_pairs(large_baskets_df.union(small_basket_df), 3), [(10, 20, 3)]
    )


def test_frequent_pairs_prunes_candidates_when_every_item_is_in_three_large_baskets(
    spark, monkeypatch
):
    # Items form a 30x30x30 grid with one basket per slice. Only the extra item and item 0 share three baskets.
    slices_expr = "array(id % 30, 100 + id div 30 % 30, 200 + id div 900 % 30)"
    basket_items_df = spark.range(30**3 + 1).selectExpr(
        f"explode({slices_expr}) AS basket", "id AS item"
    )
    candidate_counts = []
    original_pair_up = pair_finding._pair_up

    def pair_up_spy(*args):
        candidate_counts.append(original_pair_up(*args).count())
        return original_pair_up(*args)

    monkeypatch.setattr(pair_finding, "_pair_up", pair_up_spy)
    assert_rows_equal(frequent_pairs(basket_items_df, 3), [(0, 30**3, 3)])
    assert candidate_counts == [1]
