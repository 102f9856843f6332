import json
import re
from itertools import permutations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaymart.llm import tokens
from quaymart.llm.sampling import draw, sample_texts
from quaymart.llm.tasks import apply_text_udf, slice_by_bytes
from quaymart.llm.tokens import TextEncoder, resolve_vocabulary_path
from quaymart.llm.words import (
    extract_letter_runs,
    extract_words,
    split_on_whitespace,
    word_hashes,
)
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, to_string_array

FRAGMENTS = [*"ab Z9.,!'s\n\t\r \u0085 　́é漢Σ\x1f", "  ", "'ll", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)
deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = resolve_vocabulary_path(request.param)
    return TextEncoder.from_file(path, end_id=7), Tokenizer.from_file(str(path))


def assert_token_ids_equal(
    encoder: TextEncoder, reference_tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, lengths = encoder.encode(to_string_array(texts))
    expected = [
        [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            encoder.end_id,
        ]
        for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@deterministic_settings
@given(edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_token_ids_equal(*encoders, texts)


def test_two_character_latin_words_match_reference_tokenizer(encoders):
    characters = list(map(chr, range(0x20, 0x101)))
    assert_token_ids_equal(
        *encoders,
        [" ".join(first + second for second in characters) for first in characters],
    )


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 5_000)
    for seed in range(3):
        assert_token_ids_equal(
            *encoders, [*EDGE_CASE_TEXTS[1:], generate_text(seed, 500)]
        )


def test_falls_back_to_full_text_encoding_when_normalizer_spans_words():
    config = json.loads(
        resolve_vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "New York"},
        "content": "NYC",
    }
    definition = json.dumps(config)
    assert_token_ids_equal(
        TextEncoder(definition, 0),
        Tokenizer.from_str(definition),
        ["in New York, today", ""],
    )


@deterministic_settings
@given(edge_case_texts)
def test_split_on_whitespace_uses_only_ascii_whitespace(texts):
    words, counts = split_on_whitespace(to_string_array(["left out", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert (words.to_pylist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_extract_words_ignores_case_width_and_punctuation_and_splits_unspaced_scripts():
    words = extract_words(to_string_array(["Ｔhe CAFÉ—the café!", "", "第3章"]))
    assert words.distinct.take(words.codes).to_pylist() == [
        "the",
        "café",
        "the",
        "café",
        "第",
        "3",
        "章",
    ]
    assert words.counts.tolist() == [4, 0, 3]


def test_long_letter_run_is_split_without_losing_characters():
    words = extract_letter_runs(to_string_array(["Ab1c " + "é" * 2500, "next"]))
    assert words.distinct.take(words.codes).to_pylist() == [
        "ab",
        "c",
        "é" * 1000,
        "é" * 1000,
        "é" * 500,
        "next",
    ]


def test_word_hashes_distinguish_anagrams_and_padding():
    words = ["ab", "ba", "ab\x00", "\x00ab", "", "a" * 300, "a" * 301]
    assert len(set(word_hashes(to_string_array(words)))) == len(words)


def test_slice_by_bytes_covers_each_text_once_without_splitting():
    texts = to_string_array(["a" * size for size in (3, 3, 50, 0, 0, 9, 1)])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 10)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert_rows_equal(
        invalid_utf8_df.select(
            apply_text_udf(invalid_utf8_df, lambda texts: texts, "string")
        ),
        [("a�b",)],
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions):
        return rows(
            draw(
                spark.range(20_000, numPartitions=num_partitions).selectExpr(
                    "id div 2 AS doc_id"
                ),
                50,
            )
        )

    assert collect_sample(1) == collect_sample(7) and len(set(collect_sample(3))) == 50


def test_sample_texts_removes_duplicates(spark):
    duplicate_text = generate_text(1, 300)
    corpus_df = documents(
        spark,
        [
            *[duplicate_text] * 20,
            duplicate_text.upper(),
            f"{duplicate_text} end",
            generate_text(2, 300),
            None,
            "",
            "short",
        ],
    )
    assert sample_texts(corpus_df, corpus_df.select("doc_id"), 100).count() == 4


def test_uncached_words_at_line_starts_and_before_symbols_are_batch_encoded():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    caching_tokenizer = tokens._CachingTokenizer(path.read_text(encoding="utf-8"))
    caching_tokenizer._tokenizer, caching_tokenizer._model = Mock(
        wraps=caching_tokenizer._tokenizer
    ), Mock(wraps=caching_tokenizer._model)
    text = "".join(
        f"\n{word} {word}s**" for word in map("".join, permutations("abcdé"))
    )
    ids, _ = caching_tokenizer.encode(to_string_array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )
    assert (
        caching_tokenizer._tokenizer.encode.call_count
        + caching_tokenizer._model.tokenize.call_count
        == 2
    )
