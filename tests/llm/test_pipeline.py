"""End-to-end corpus pipeline tests. The insults, email address and benchmark item are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quaymart.llm.jobs import load_packing_encoder
from tests.building import create_dataframe
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import toxic

ITEM, MAIL = generate_text(5000, 30), "jo.doe@mail.example.com"
TOXIC_DOC_IDS = set(range(0, 300, 5))
COPY, LEAK, PRIVATE = 301, 302, 303


def write_corpus(spark, corpus_dir, texts, labels, benchmark_items) -> str:
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_dataframe(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Run the pipeline and return the input records and each stage's output, keyed by stage name."""
    base_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        (
            doc_id,
            toxic(doc_id) if doc_id in TOXIC_DOC_IDS else generate_text(doc_id, 60),
        )
        for doc_id in range(300)
    ]
    texts += [
        (COPY, generate_text(1, 60).upper()),
        (LEAK, f"{generate_text(6000, 50)} {ITEM}"),
        (PRIVATE, f"Write to {MAIL} soon"),
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(200)]
    corpus_dir = write_corpus(
        spark, base_dir, texts + make_edge_case_rows(), labels, [(1, ITEM)]
    )
    corpus_pipeline.run(spark, corpus_dir, f"{base_dir}/out")
    paths = {"input": f"{corpus_dir}/documents.parquet"}
    paths |= {name: f"{base_dir}/out/{name}" for name, _ in corpus_pipeline.STAGES}
    return {
        name: collect_records(spark.read.parquet(path)) for name, path in paths.items()
    }


def test_each_filter_removes_only_targeted_documents(stages):
    (
        input_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        redacted_ids,
        packed_ids,
    ) = ({row["doc_id"] for row in records} for records in stages.values())
    blank_ids = {1001, 1002}
    assert (
        input_ids - non_toxic_ids,
        non_toxic_ids - deduplicated_ids,
        deduplicated_ids - decontaminated_ids,
    ) == (TOXIC_DOC_IDS, {COPY, *blank_ids}, {LEAK})
    assert decontaminated_ids == redacted_ids == packed_ids
    assert [row["doc_id"] for row in stages["near_duplicates"]].count(999) == 2


def test_stages_before_packing_preserve_input_columns(stages):
    for records in list(stages.values())[:-1]:
        assert list(records[0]) == list(stages["input"][0]) and {
            row["row"] for row in records
        } == {"extra"}


def test_pii_is_replaced_before_packing(stages):
    (document,) = (row for row in stages["pii"] if row["doc_id"] == PRIVATE)
    assert MAIL not in document["text"] and document["n_chars"] == len(document["text"])
    pieces = sorted(
        (row["start"], row["ids"])
        for row in stages["packing"]
        if row["doc_id"] == PRIVATE
    )
    expected = (
        Tokenizer.from_str(load_packing_encoder().definition)
        .encode(document["text"], add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [
        *expected,
        1,
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])))
        == []
    )
