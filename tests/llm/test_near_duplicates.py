import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quaymart.llm import pivot_tables
from quaymart.llm.jobs import near_duplicate_components
from quaymart.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhashes,
)
from quaymart.llm.pivot_tables import (
    find_edges_within_radius,
    find_pairs_within_radius,
    compute_pivot_distances,
)
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + width]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return set(map(frozenset, component_by_node.values()))


def all_close_pairs(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= radius
    ]


def generate_clustered_fingerprints() -> list[int]:
    """Generate scattered small clusters, one dense cluster, and a chain where only adjacent fingerprints are close."""
    rng = Random(1)

    def flip_random_bits(centre: int, bits, count: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(bits, count))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    small_clusters = [
        flip_random_bits(centre, range(64), rng.randrange(4))
        for centre in centres
        for _ in range(5)
    ]
    dense_cluster = [
        flip_random_bits(centres[2], range(0, 64, 3), rng.randrange(7))
        for _ in range(500)
    ]
    chain = [centres[3] ^ (1 << 2 * length) - 1 for length in range(30)]
    return sorted({*small_clusters, *dense_cluster, *chain})


@pytest.mark.parametrize("width", [1, 3, 5])
def test_simhashes_match_reference(width):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b a b a b",
        "A B c d",
        "x y z w",
        generate_text(1, 3000),
        "",
    ]
    assert simhashes(to_string_array(texts), width).to_pylist() == [
        to_signed_int64(reference_simhash(text, width)) for text in texts
    ]
    assert simhashes(to_string_array(["", " "]), width).to_pylist() == [0, 0]


def test_pivots_lower_bound_hamming_distance_and_prune_most_distant_pairs():
    fingerprints = np.array(generate_clustered_fingerprints(), np.uint64)
    pivot_distances = compute_pivot_distances(fingerprints)
    lower_bounds = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    assert (lower_bounds <= distances).all() and (
        lower_bounds[distances > 2] > 2
    ).mean() > 0.99


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_pair_search_within_cell_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints()
    index_pairs = find_pairs_within_radius(
        np.zeros(len(fingerprints)), np.array(fingerprints, np.uint64), radius
    )
    assert sorted(
        (fingerprints[min(pair)], fingerprints[max(pair)]) for pair in index_pairs.T
    ) == all_close_pairs(fingerprints, radius)


@pytest.mark.parametrize(("radius", "cell_size"), [(2, 512), (2, 6), (1, 1), (3, 40)])
def test_connected_components_match_brute_force_for_any_cell_size(
    spark, configure, radius, cell_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_dataframe(
        spark,
        [(to_signed_int64(value),) for value in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in rows(
            find_edges_within_radius(fingerprints_df, radius, cell_size)
        )
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, all_close_pairs(fingerprints, radius)
    )


def test_oversized_cells_are_split_before_pair_search(spark, monkeypatch):
    captured_dfs = []
    original_map_batches = pivot_tables.map_batches
    monkeypatch.setattr(
        pivot_tables,
        "map_batches",
        lambda *args: captured_dfs.append(args[0]) or original_map_batches(*args),
    )
    monkeypatch.setattr(pivot_tables, "discard", lambda *_: None)
    fingerprints_df = create_dataframe(
        spark,
        [(to_signed_int64(value),) for value in generate_clustered_fingerprints()],
        "fingerprint bigint",
    )
    find_edges_within_radius(fingerprints_df, 2, cell_size=30)
    assert (
        len(captured_dfs) > 2
        and captured_dfs[-1].groupBy("cell").count().filter("count > 30").isEmpty()
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return successive one-word edits of a text, many exact duplicates, and edge-case rows."""
    words = generate_text(1, 1500).split()
    versions = []
    for position in range(0, 1500, 30):
        words[position] = "changed"
        versions.append(" ".join(words))
    return [
        *zip(range(500, 0, -1), [*versions, *[generate_text(2, 50)] * 200]),
        (None, generate_text(2, 50)),
        *make_edge_case_rows(),
    ]


def expected_groups(corpus: list[tuple]) -> list[list[tuple]]:
    fingerprint_by_text = {text: reference_simhash(text) for _, text in corpus}
    distinct_fingerprints = sorted(set(fingerprint_by_text.values()))
    components = find_connected_components(
        distinct_fingerprints, all_close_pairs(distinct_fingerprints, 2)
    )
    return [
        [
            (doc_id, fingerprint_by_text[text])
            for doc_id, text in corpus
            if fingerprint_by_text[text] in component
        ]
        for component in components
    ]


def get_min_doc_id(members: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def test_groups_match_brute_force(spark, corpus):
    groups = expected_groups(corpus)
    assert any(
        len({fingerprint for _, fingerprint in members}) > 3 for members in groups
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), get_min_doc_id(members))
        for members in groups
        for doc_id, fingerprint in members
    ]
    assert_rows_equal(
        near_duplicate_groups(
            with_conflicting_columns(documents(spark, corpus).repartition(5))
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(
    spark, corpus, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_df = with_conflicting_columns(documents(spark, corpus))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    # One exchange shuffles the texts; the other two are for the rows to keep.
    assert get_physical_plan(deduplicated_df).count("Exchange") == 3
    assert_rows_equal(
        deduplicated_df.select("doc_id", "place"),
        [(get_min_doc_id(group), "extra") for group in expected_groups(corpus)],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(near_duplicate_groups(documents(spark, [])))
        == rows(drop_near_duplicates(documents(spark, [])))
        == []
    )


def test_sample_data_matches_brute_force(spark, sample_dir, sample):
    groups = expected_groups(rows(sample("documents").select("doc_id", "text")))
    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(members))
        for members in groups
        for doc_id, fingerprint in members
    ]
    assert_rows_equal(near_duplicate_components(spark, sample_dir), expected)
