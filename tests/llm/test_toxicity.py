"""Toxicity classifier tests. The insults are made-up words."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymart.llm.jobs import toxicity_scores
from quaymart.llm.toxicity import (
    drop_toxic,
    estimate_prior,
    fit_toxicity,
    non_negative_risk,
    score_toxicity,
)
from tests.building import create_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    collect_records,
    to_string_array,
    with_conflicting_columns,
)

INSULTS = ["grobnik", "zagtail", "fuxwit", "blorgish"]


def toxic(seed: int, suffix: str = "") -> str:
    rng = Random(seed)
    words = generate_text(seed, 60).split()
    for insult in rng.choices(INSULTS, k=4):
        words.insert(rng.randrange(60), insult + suffix)
    return " ".join(words)


def ids(spark, doc_ids):
    return create_dataframe(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 600 documents, every fifth of which is toxic, plus edge-case rows."""
    texts = [
        (doc_id, generate_text(doc_id, 60) if doc_id % 5 else toxic(doc_id))
        for doc_id in range(600)
    ]
    return with_conflicting_columns(documents(spark, texts + make_edge_case_rows()))


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Fit a model with positive labels for only a third of the toxic documents and no negative labels."""
    return fit_toxicity(
        corpus, ids(spark, [*range(0, 200, 5), 0, None, 77_777]), prior=0.2
    )


def test_risk_equals_supervised_risk_when_all_positives_are_labelled():
    logits = np.array([2.0, -1.0, 0.5, -3.0, -2.0])
    is_toxic = np.array([True, True, False, False, False])
    risk, _ = non_negative_risk(
        np.append(logits[is_toxic], logits), np.arange(7) < 2, prior=0.4
    )
    assert risk == pytest.approx(
        np.mean(1 / (1 + np.exp(np.where(is_toxic, logits, -logits))))
    )


@pytest.mark.parametrize(
    "logits",
    [[0.3, -1.0, 0.5, 2.0, -0.2], [5.0, 4.0, -6.0, -5.0, -7.0]],
    ids=["free", "held"],
)
def test_risk_is_non_negative_and_gradient_matches_finite_differences(logits):
    is_labelled = np.arange(5) < 2
    risk, gradient = non_negative_risk(np.array(logits), is_labelled, 0.3)
    perturbed_risks = [
        non_negative_risk(logits + step, is_labelled, 0.3)[0]
        for step in 1e-6 * np.eye(5)
    ]
    assert risk >= 0 and np.allclose(
        (np.array(perturbed_risks) - risk) / 1e-6, gradient, atol=1e-6
    )


def test_detects_unlabelled_toxic_documents(corpus, model):
    scored_df = score_toxicity(corpus.filter("doc_id BETWEEN 200 AND 599"), model)
    assert all(
        row["predicted"] == (row["doc_id"] % 5 == 0)
        for row in collect_records(scored_df)
    )
    plan = get_physical_plan(scored_df)
    assert "Exchange" not in plan and plan.count("over_slices(") == 1


def test_detects_unseen_inflections_and_uppercase_punctuated_text(model):
    assert (
        min(
            model.scores(
                to_string_array([toxic(1, "ery"), toxic(2).upper().replace(" ", "!! ")])
            ).to_pylist()
        )
        > 0.7
    )


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores(
        to_string_array(
            [generate_text(1, 50_000), f"{generate_text(1, 50_000)} {toxic(1)}"]
        )
    ).to_pylist()
    assert clean_score < 0.7 < toxic_score


def test_edge_case_rows_are_all_scored_and_kept(spark, model):
    edge_case_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).withColumn("score", F.lit("old"))
    scored_rows = collect_records(score_toxicity(edge_case_df, model))
    assert Counter((row["doc_id"], row["text"]) for row in scored_rows) == Counter(
        make_edge_case_rows()
    )
    assert all(0 < row["score"] < 0.7 and row["predicted"] == 0 for row in scored_rows)
    assert collect_records(drop_toxic(edge_case_df, model)) == collect_records(
        edge_case_df
    )


def test_model_is_independent_of_partitioning_and_respects_size_limits(spark, corpus):
    positive_ids_df = ids(spark, range(0, 600, 5))
    model_a, model_b = (
        fit_toxicity(
            corpus.repartition(n), positive_ids_df, 0.2, max_examples=90, max_terms=6
        )
        for n in (1, 5)
    )
    assert (
        len(model_a.terms) == 6
        and (model_a.terms == model_b.terms).all()
        and np.allclose(model_a.weights, model_b.weights)
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["a lone text"]])
def test_predicts_non_toxic_without_usable_training_data(spark, texts):
    untrained_model = fit_toxicity(documents(spark, texts), ids(spark, [0]), 0.5)
    assert (
        untrained_model.scores(to_string_array([toxic(1), ""])).to_pylist()
        == [pytest.approx(0.018, abs=0.001)] * 2
    )
    assert len(
        collect_records(score_toxicity(documents(spark, texts), untrained_model))
    ) == len(texts)


def test_prior_counts_duplicate_texts_once(spark):
    corpus_df = documents(
        spark,
        [
            toxic(1),
            generate_text(2, 60),
            generate_text(3, 60),
            generate_text(4, 60),
            *[generate_text(5, 60)] * 50,
        ],
    )
    labels = [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        *((doc_id, 0) for doc_id in range(2, 54)),
    ]
    assert (
        estimate_prior(
            corpus_df, create_dataframe(spark, labels, "doc_id bigint, toxic int")
        )
        == 0.25
    )
    assert (
        estimate_prior(
            corpus_df, create_dataframe(spark, [], "doc_id bigint, toxic int")
        )
        == 0
    )


def test_held_out_precision_and_recall_on_larger_sample(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_rows = collect_records(
        toxicity_scores(spark, dataset_dir).join(
            spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in scored_rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )
