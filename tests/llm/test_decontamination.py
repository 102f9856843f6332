import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from quaymart.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchRule,
    drop_contaminated,
    find_benchmark_passages,
)
from quaymart.llm.jobs import benchmark_contamination
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    collect_records,
    to_string_array,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(seed, length)
    for seed, length in enumerate([3, 4, 5, 14, 14, 40, 60, 90], 200)
] + ["la di da " * 8]


def benchmark(spark, items):
    return create_dataframe(spark, items, "item_id bigint, text string")


def compute_weighted_shingles(words: list[str]) -> Counter:
    shingle_size = min(len(words), 5)
    weights = Counter()
    for shingle in zip(*(words[offset:] for offset in range(shingle_size))):
        weights[shingle] += sum(map(len, shingle))
    return weights


def find_best_windows(text: str) -> dict[int, tuple]:
    """Find each item's best same-length window with weighted Jaccard similarity >= 0.8, by brute force."""
    words, best_matches = text.split(), {}
    for item_id, item_words in enumerate(map(str.split, BENCHMARK_ITEMS)):
        item_shingles = compute_weighted_shingles(item_words)
        for start in range(len(words) - len(item_words) + 1):
            window_shingles = compute_weighted_shingles(
                words[start : start + len(item_words)]
            )
            similarity = (window_shingles & item_shingles).total() / (
                window_shingles | item_shingles
            ).total()
            if similarity >= 0.8 and similarity > best_matches.get(item_id, (0, 0))[1]:
                best_matches[item_id] = (start, similarity)
    return best_matches


@pytest.fixture(scope="module")
def edited() -> dict[str, dict]:
    """Map texts containing a benchmark item with up to three word edits to their brute-force matches."""
    rng, texts = Random(1), []
    for seed in range(500):
        words = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(words) + 1)
            words[index : index + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randrange(20)),
                    *words,
                    generate_text(seed + 1, rng.randrange(20)),
                ]
            )
        )
    return {text: find_best_windows(text) for text in texts}


def find_contamination_matches(texts, rule: MatchRule) -> list[dict]:
    passages = BenchmarkIndex(
        list(range(len(BENCHMARK_ITEMS))), to_string_array(BENCHMARK_ITEMS), rule
    ).passages(to_string_array(list(texts)))
    return [
        {
            match["item_id"]: (match["first_word"], match["similarity"])
            for match in matches
        }
        for matches in passages.to_pylist()
    ]


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 4), (3, 4), (11, 4), (17, 6), (20, 21)]
)
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(300)
    ]
    queries = [
        fingerprint ^ mask for fingerprint, mask in zip(fingerprints, flip_masks)
    ]
    expected = [
        [query_index, fingerprint_index, distance]
        for query_index, query in enumerate(queries)
        for fingerprint_index, fingerprint in enumerate(fingerprints)
        if (distance := (query ^ fingerprint).bit_count()) <= radius
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius, blocks)
    assert (
        index.search(np.array(queries, np.uint64)).tolist() == expected
        and len(expected) >= 150
    )


def test_search_with_max_radius_matches_brute_force(edited):
    assert find_contamination_matches(edited, MatchRule(radius=64, blocks=16)) == list(
        edited.values()
    )


def test_default_radius_has_high_near_duplicate_recall_and_no_false_positives(edited):
    pairs = list(zip(find_contamination_matches(edited, MatchRule()), edited.values()))
    assert all(actual.keys() <= expected.keys() for actual, expected in pairs)
    detected = [
        item_id in actual
        for actual, expected in pairs
        for item_id, (_, similarity) in expected.items()
        if similarity < 1
    ]
    assert len(detected) > 25 and np.mean(detected) >= 0.95


def test_matches_do_not_cross_document_boundaries():
    words = BENCHMARK_ITEMS[6].split()
    assert find_contamination_matches(
        [" ".join(words[:30]), " ".join(words[30:]), ""], MatchRule()
    ) == [{}, {}, {}]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_finds_items_regardless_of_position_case_punctuation_or_shard_size(
    spark, shard_bytes
):
    reformatted_item = BENCHMARK_ITEMS[5].upper().replace(" ", "!!\n")
    contaminated_rows = [
        (1, f"{generate_text(7, 70_000)} {BENCHMARK_ITEMS[3]}"),
        (2, f"{reformatted_item} and {BENCHMARK_ITEMS[7]} and {reformatted_item}"),
        (None, BENCHMARK_ITEMS[4]),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (3, BENCHMARK_ITEMS[3]),
        (20, None),
        (21, ""),
        (22, "two words"),
        (None, BENCHMARK_ITEMS[4]),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, contaminated_rows + make_edge_case_rows())
    )
    results = collect_records(
        find_benchmark_passages(
            corpus_df, benchmark(spark, items), shard_bytes=shard_bytes
        )
    )
    assert len(results) == len(contaminated_rows + make_edge_case_rows())
    assert {
        row["doc_id"]: [
            (match["item_id"], match["first_word"], match["n_words"])
            for match in row["passages"]
        ]
        for row in results
        if row["passages"]
    } == {
        1: [(3, 70_000, 14)],
        2: [(5, 0, 40), (7, 41, 90)],
        None: [(None, 0, 14), (4, 0, 14)],
    }


def test_preserves_clean_rows_without_a_shuffle(spark):
    corpus_df = documents(
        spark, [(1, BENCHMARK_ITEMS[5]), *make_edge_case_rows()]
    ).selectExpr("*", "'mine' AS passages")
    clean_df = drop_contaminated(
        corpus_df, benchmark(spark, list(enumerate(BENCHMARK_ITEMS)))
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert_rows_equal(clean_df, corpus_df.filter("doc_id IS DISTINCT FROM 1"))
    assert_rows_equal(drop_contaminated(corpus_df, benchmark(spark, [])), corpus_df)
    assert (
        rows(
            drop_contaminated(
                corpus_df.limit(0), benchmark(spark, [(1, BENCHMARK_ITEMS[5])])
            )
        )
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir, sample):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(text) for _, text in rows(sample("benchmark"))]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in rows(sample("documents").select("doc_id", "text"))
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = collect_records(benchmark_contamination(spark, sample_dir))
    assert exact_match_ids and len(results) == len(texts)
    assert {
        row["doc_id"]
        for row in results
        if row["contaminated"] and row["similarity"] == 1
    } == exact_match_ids
