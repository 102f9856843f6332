import shutil
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaymart.llm import stream_vbyte
from quaymart.llm.jobs import stored_tokens
from quaymart.llm.token_files import decode_block, read_token_files, write_token_files
from quaymart.llm.tokens import TextEncoder, resolve_vocabulary_path
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

CORPUS = [
    *((doc_id, generate_text(doc_id, 30)) for doc_id in range(200, 0, -1)),
    *[(7, "copied")] * 100,
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(resolve_vocabulary_path("byte_bpe_50k.json"), end_id=0)


@pytest.fixture(scope="module")
def plain_ids(encoder):
    reference_tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    )


@pytest.fixture
def folder(spark, encoder, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    corpus_df = with_conflicting_columns(documents(spark, CORPUS)).repartition(4)
    write_token_files(corpus_df, encoder, str(tmp_path / "token files"))
    return tmp_path / "token files"


def test_stream_vbyte_encodes_lengths_as_control_bytes_and_values_as_little_endian():
    control, data = stream_vbyte.encode([1, 0x0102, 0x010203, 0x01020304, 256])
    assert (control.tolist(), data.tobytes().hex()) == (
        [0b11100100, 0b01],
        "01" "0201" "030201" "04030201" "0001",
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(numbers):
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(numbers), len(numbers)).tolist()
        == numbers
    )


def test_edge_case_rows_round_trip_in_order_with_frequent_tokens_in_one_byte(
    spark, folder, plain_ids
):
    stored_rows = sorted(
        collect_records(read_token_files(spark, str(folder))),
        key=lambda row: row["start"],
    )
    expected = [(doc_id, plain_ids(text)) for doc_id, text in CORPUS]
    assert Counter((row["doc_id"], row["ids"]) for row in stored_rows) == Counter(
        (doc_id, ids.tobytes()) for doc_id, ids in expected
    )
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(row["n_tokens"] for row in stored_rows[:-1]),
    ]

    sorted_doc_ids = [
        None,
        *sorted(doc_id for doc_id, _ in CORPUS if doc_id is not None),
    ]
    files = sorted(folder.glob("*.tokens"))
    assert [row["doc_id"] for row in stored_rows] == sorted_doc_ids and len(files) > 3
    assert [
        doc_id
        for file in files
        for doc_id in decode_block(file.read_bytes())[0].to_pylist()
    ] == sorted_doc_ids

    token_counts = Counter(np.concatenate([ids for _, ids in expected]).tolist())
    assert np.fromfile(folder / "ranks.bin", "<u4").tolist() == sorted(
        range(50_257), key=lambda token: -token_counts[token]
    )
    assert sum(file.stat().st_size for file in files) < 1.35 * token_counts.total()


def test_reader_ignores_orphaned_attempt_files_and_detects_corruption(spark, folder):
    file = min(folder.glob("*.tokens"))
    shutil.copy(file, folder / "part-000000-000000-lost.tokens")
    assert read_token_files(spark, str(folder)).count() == len(CORPUS)
    # Flip one bit to simulate file corruption.
    content = bytearray(file.read_bytes())
    content[-9] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(folder)).count()


def test_multi_block_files_overwrite_empty_output(
    spark, encoder, tmp_path, plain_ids, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    write_token_files(documents(spark, []), encoder, f"{tmp_path}/out")
    assert rows(read_token_files(spark, f"{tmp_path}/out")) == []
    write_token_files(documents(spark, ["same text"] * 50), encoder, f"{tmp_path}/out")
    ids = plain_ids("same text").tobytes()
    assert_rows_equal(
        read_token_files(spark, f"{tmp_path}/out"),
        [(doc_id, 3 * doc_id, 3, ids) for doc_id in range(50)],
    )


def test_stored_sample_tokens_match_reference_tokenizer(
    spark, sample_dir, sample, plain_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(rows(sample("documents").select("doc_id", "text"))):
        ids = plain_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(stored_tokens(spark, sample_dir), expected)
