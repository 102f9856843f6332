import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymart.llm.jobs import document_languages
from quaymart.llm.language import (
    MAX_LANGUAGES,
    Lattice,
    PieceTrie,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    collect_records,
    to_string_array,
    with_conflicting_columns,
)

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" ab",
    b"b a",
    b"\xc3",
    b"\xa9",
    "é".encode(),
    b"abab",
]
WORDS = ["a", "abab", "babaé", "ababababa"]
SYLLABLES = {
    "north": "sk ö rn da ll vi",
    "south": "ci one la mo zz ie",
    "east": "жи ко ва ст ми",
}


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(text[len(PIECES[piece_id]) :])
    ]


def generate_piece_probabilities(trie: PieceTrie, num_languages: int) -> np.ndarray:
    return np.random.default_rng(0).dirichlet(np.ones(trie.size), num_languages).T


def test_forward_algorithm_sums_over_all_segmentations():
    trie = PieceTrie(PIECES)
    piece_probs = generate_piece_probabilities(trie, 3)
    expected = [
        sum(
            piece_probs[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    assert np.allclose(
        Lattice(trie, to_string_array(WORDS)).log_likelihoods(np.log(piece_probs)),
        np.log(expected),
    )


def test_expected_piece_counts_match_brute_force():
    trie = PieceTrie(PIECES)
    expected = np.zeros(len(PIECES))
    piece_probs = generate_piece_probabilities(trie, 1)[:, 0]
    for word in WORDS:
        segmentations = enumerate_segmentations(f" {word}".encode())
        word_prob = sum(piece_probs[piece_ids].prod() for piece_ids in segmentations)
        for piece_ids in segmentations:
            np.add.at(expected, piece_ids, piece_probs[piece_ids].prod() / word_prob)
    lattice = Lattice(trie, to_string_array(WORDS))
    assert np.allclose(
        np.bincount(
            lattice.pieces, lattice.arc_posteriors(np.log(piece_probs)), len(PIECES)
        ),
        expected,
    )


def test_training_increases_corpus_likelihood(spark):
    texts = [generate_text(seed, 3000, "ab aba b") for seed in range(2)]
    corpus_df = documents(spark, [(1, text, "only") for text in texts])
    log_likelihoods = [
        fit_languages(corpus_df, PIECES, iterations)
        .log_likelihoods(to_string_array(texts))
        .sum()
        for iterations in (0, 1, 3)
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2]


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (0, generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    edge_case_rows = [
        (1, None, "north"),
        (2, "", "south"),
        (3, "123", "east"),
        (4, generate_text(0, 50, "qqq xxx"), None),
    ]
    pieces = [
        syllable.encode()
        for syllables in SYLLABLES.values()
        for syllable in syllables.split()
    ]
    return fit_languages(
        with_conflicting_columns(documents(spark, labelled_rows + edge_case_rows)),
        pieces,
    )


def test_predicts_language_of_unseen_texts_using_all_words(spark, model):
    texts = [
        (0, generate_text(50, 6, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    texts.append(
        (
            1,
            f"{generate_text(1, 2000, SYLLABLES['north'])} {generate_text(1, 9000, SYLLABLES['south'])}",
            "south",
        )
    )
    predictions_df = identify_languages(documents(spark, texts), model)
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.99
        for row in collect_records(predictions_df)
    )
    plan = get_physical_plan(predictions_df)
    assert "Exchange" not in plan and plan.count("over_slices(") == 1


def test_scores_all_edge_case_rows_and_preserves_other_columns(spark, model):
    corpus_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).withColumn("score", F.lit("old"))
    predictions = collect_records(identify_languages(corpus_df, model))
    assert Counter((row["doc_id"], row["text"]) for row in predictions) == Counter(
        make_edge_case_rows()
    )
    for row in predictions:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in (SYLLABLES if has_letters else ["und"])
            and row["prediction"] == "extra"
        )
        assert 1 / 3 <= row["score"] <= 1 if has_letters else row["score"] == 0


def test_breaks_language_ties_alphabetically(spark):
    corpus_df = documents(spark, [(1, "abab", "second"), (2, "abab", "first")])
    for row in collect_records(
        identify_languages(corpus_df, fit_languages(corpus_df, PIECES, 1))
    ):
        assert row["lang_pred"] == "first" and math.isclose(row["score"], 0.5)


def test_predicts_undetermined_without_training_labels(spark):
    untrained_model = fit_languages(documents(spark, []), PIECES, 1)
    assert identify_languages(documents(spark, ["words"]), untrained_model).first()[
        -2:
    ] == ("und", 0)
    assert (
        collect_records(identify_languages(documents(spark, []), untrained_model)) == []
    )


def test_rejects_too_many_distinct_labels(spark):
    corpus_df = documents(
        spark, [(1, "text", str(number)) for number in range(MAX_LANGUAGES + 1)]
    )
    with pytest.raises(ValueError, match="different values"):
        fit_languages(corpus_df, PIECES)


def test_held_out_accuracy_on_sample(spark, sample_dir, sample):
    predictions = collect_records(
        document_languages(spark, sample_dir).join(
            sample("documents").drop("text"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row["lang_pred"] == row["lang"] for row in predictions if row["held_out"]]
        )
        > 0.97
    )
