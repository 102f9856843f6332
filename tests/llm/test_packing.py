import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quaymart.llm.jobs import packed_pieces, load_packing_encoder
from quaymart.llm.packing import (
    SumOfSquaresPacker,
    pack_documents,
    pad_sequences,
    explode_pieces,
)
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return load_packing_encoder()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    reference_tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def pack_sequences(packer: SumOfSquaresPacker, sizes: list[int]) -> list[list]:
    closed_sequences = [
        sequence
        for doc_id, size in enumerate(sizes)
        for sequence in packer.add(doc_id, np.arange(size))
    ]
    return [*closed_sequences, *packer.finish()]


def get_sequence_lengths(sequences: list[list]) -> list[int]:
    return [sum(len(piece.ids) for piece in sequence) for sequence in sequences]


def test_every_placement_minimises_sum_of_squared_level_counts():
    rng, window = Random(1), 24
    packer, level_counts = SumOfSquaresPacker(window), Counter()

    def simulate_placement(level: int, size: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + size] if level + size < window else [])
        )

    for size in rng.choices(range(1, window + 1), k=1500):
        candidate_levels = [
            level
            for level in sorted({0, *level_counts}, reverse=True)
            if level + size <= window
        ]
        level_counts = min(
            (simulate_placement(level, size) for level in candidate_levels),
            key=lambda counts: sum(n * n for n in counts.values()),
        )
        list(packer.add(0, np.arange(size)))
        assert packer.level_counts.tolist() == [
            level_counts[level] for level in range(window + 1)
        ]


def test_heuristic_packs_efficiently_without_splitting_documents():
    sizes = Random(2).choices(range(1, 300), k=20_000)
    sequences = pack_sequences(SumOfSquaresPacker(512, min_cut=512), sizes)
    assert sum(map(len, sequences)) == len(sizes) and sum(sizes) > 0.99 * 512 * len(
        sequences
    )


def test_packer_respects_max_open_and_splits_documents_that_cannot_fit_together():
    packer = SumOfSquaresPacker(100, max_open=10, min_cut=1)
    sequences = []
    for doc_id in range(500):
        sequences += packer.add(doc_id, np.arange(51))
        assert packer.level_counts.sum() <= 10
    sequences += packer.finish()
    assert get_sequence_lengths(sequences) == [100] * 255
    pieces = sorted(
        (piece.doc_id, piece.start, piece.ids.tolist())
        for sequence in sequences
        for piece in sequence
    )
    assert [token for *_, ids in pieces for token in ids] == list(range(51)) * 500


@pytest.mark.parametrize("size", [1, 63, 64, 65, 128, 1000])
def test_long_document_fills_whole_sequences_first(size):
    assert get_sequence_lengths(pack_sequences(SumOfSquaresPacker(64), [size])) == [
        64
    ] * (size // 64) + [size % 64] * (size % 64 > 0)


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, encoder, plain_ids
):
    corpus_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).repartition(3)
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in collect_records(
            explode_pieces(pack_documents(corpus_df, encoder, window=256))
        )
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    tokenized_docs = [
        (doc_id, plain_ids(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert rows(pack_documents(documents(spark, []), encoder)) == []


@pytest.mark.parametrize(("text", "padding"), [("a a a", 0), ("a a a a", 11)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, plain_ids, text, padding
):
    (sequence,) = collect_records(
        pad_sequences(pack_documents(documents(spark, [text]), encoder, 16), 300, 16)
    )
    assert (
        np.frombuffer(sequence["ids"], "<u4").tolist()
        == plain_ids(text) + [300] * padding
    )


def test_packing_is_independent_of_row_order_without_shuffle(spark, encoder):
    texts = [(i % 40, generate_text(i, i)) for i in range(100)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, input_rows).coalesce(1), encoder, 128)
        for input_rows in (texts, texts[::-1])
    )
    assert "Exchange" not in get_physical_plan(forward_df) and collect_records(
        forward_df
    ) == collect_records(reversed_df)


def test_sample_data_is_packed_contiguously_with_little_padding(
    spark, sample_dir, sample, plain_ids
):
    tokens_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in rows(sample("documents").select("doc_id", "text"))
    }
    pieces = collect_records(packed_pieces(spark, sample_dir))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
