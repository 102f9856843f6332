from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaymart.llm.jobs import quality_scores
from quaymart.llm.quality_model import (
    CoTraining,
    co_train,
    extract_quality_features,
    score_quality,
)
from tests.building import create_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

# Maps each page kind to a (text transform, host) pair. Only the first two kinds are labelled.
PAGE_KINDS = {
    "good": (lambda text: text, "library"),
    "cluttered": (lambda text: text.replace(" ", " $$$ "), "spam"),
    "cluttered elsewhere": (lambda text: text.replace(" ", " $$$ "), "unknown spam"),
    "new junk": (lambda text: text.replace(" ", " 7 ", 25), "spam"),
}
PAGE_KIND_BY_DOC_ID = (
    ["good"] * 400
    + ["cluttered"] * 400
    + ["cluttered elsewhere"] * 150
    + ["new junk"] * 150
)


def labels(spark, label_rows):
    return create_dataframe(spark, label_rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def features(spark):
    pages = [
        (
            doc_id,
            PAGE_KINDS[kind][0](generate_text(doc_id, 80)),
            "xx",
            PAGE_KINDS[kind][1],
        )
        for doc_id, kind in enumerate(PAGE_KIND_BY_DOC_ID)
    ]
    return extract_quality_features(documents(spark, pages), [F.col("source")])


@pytest.fixture(scope="module")
def known(spark):
    return labels(
        spark, [(doc_id, int(doc_id < 400)) for doc_id in range(800) if doc_id % 4]
    )


def compute_mean_scores(features_df, model) -> dict:
    scored_rows = collect_records(score_quality(features_df, model))
    return {
        (kind, column): np.mean(
            [
                row[column]
                for row in scored_rows
                if PAGE_KIND_BY_DOC_ID[row["doc_id"]] == kind
            ]
        )
        for kind in PAGE_KINDS
        for column in ("score", "content_score", "metadata_score")
    }


def test_co_training_improves_both_views_on_unlabelled_page_kinds(features, known):
    baseline_scores = compute_mean_scores(
        features, co_train(features, known, CoTraining(rounds=0))
    )
    co_trained_scores = compute_mean_scores(features, co_train(features, known))
    assert (
        baseline_scores["cluttered elsewhere", "metadata_score"]
        > 0.3
        > co_trained_scores["cluttered elsewhere", "metadata_score"]
    )
    assert (
        baseline_scores["new junk", "content_score"]
        > 0.5
        > co_trained_scores["new junk", "content_score"]
    )
    assert [co_trained_scores[kind, "score"] > 0.5 for kind in PAGE_KINDS] == [
        True,
        False,
        False,
        False,
    ]


def test_model_is_independent_of_partitioning(features, known):
    config = CoTraining(max_labelled=200, rounds=1, per_round=50)
    model_a, model_b = (
        co_train(features.repartition(num_partitions), known, config)
        for num_partitions in (1, 6)
    )
    assert all(
        np.allclose(model_a.weights[view], model_b.weights[view])
        for view in model_a.weights
    )


@pytest.mark.parametrize(
    "given",
    [[], [(1000, 1)], [(999, 1), (999, 0), (None, 1), (1001, None), (-5, 1), (4, 0)]],
)
def test_every_row_gets_a_probability_with_edge_case_rows_and_labels(spark, given):
    features_df = extract_quality_features(
        with_conflicting_columns(
            documents(spark, [*make_edge_case_rows(), (1, "x", "xx", "host", -1)])
        )
    )
    scored_rows = collect_records(
        score_quality(
            features_df,
            co_train(features_df, labels(spark, given), CoTraining(rounds=1)),
        )
    )
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        [1, *(doc_id for doc_id, _ in make_edge_case_rows())]
    )
    assert all(
        0 <= row["score"] <= 1 if given else (row["score"], row["kept"]) == (0.5, True)
        for row in scored_rows
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = extract_quality_features(documents(spark, []))
    assert (
        collect_records(
            score_quality(
                empty_df,
                co_train(empty_df, labels(spark, [(1, 1)]), CoTraining(rounds=1)),
            )
        )
        == []
    )


def test_held_out_accuracy_and_calibration_on_larger_sample(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_df = quality_scores(spark, dataset_dir).join(
        spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id"
    )
    held_out = collect_records(scored_df.filter("held_out AND quality IS NOT NULL"))
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["kept"] == quality
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            > 0.9
        )
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in held_out]) < 0.02
