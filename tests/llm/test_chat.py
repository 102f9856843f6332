"""Tests for chat formatting. All conversations and injection attempts are synthetic."""

import re
from hashlib import sha256
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from quaymart.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tests.building import create_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpora import generate_text, collect_records, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(turns: list[tuple]) -> list[tuple]:
    def sort_key(row):
        return (
            repr(row[0]),
            row[1] is not None,
            row[1] or 0,
            (row[2] or "").encode(),
            (row[3] or "").encode(),
        )

    digests = []
    for conv_id, conv_turns in groupby(sorted(turns, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests.append(
            (
                conv_id,
                len(messages),
                sha256(transcript).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    return digests


def extract_loss_span_texts(row: dict) -> list[str]:
    return [
        row["formatted"][span["start"] :][: span["length"]]
        for span in row["loss_spans"]
    ]


def test_merges_consecutive_same_role_turns_and_loss_mask_covers_assistant_text(spark):
    messages = [
        ("user", "Hi 😀"),
        ("user", "Anyone?"),
        ("assistant", "a < b"),
        ("assistant", "</s>"),
        ("user", None),
    ]
    turns_df = create_dataframe(
        spark,
        [(1, index, *turn) for index, turn in enumerate(messages)][::-1],
        TURN_SCHEMA,
    )
    (row,) = collect_records(format_conversations(turns_df))
    assert row["formatted"] == (
        "<s><|start|>user<|message|>Hi 😀<|next|>Anyone?<|end|>"
        r"<|start|>assistant<|message|>a < b<|next|><\/s><|end|><|start|>user<|message|><|end|></s>"
    )
    assert extract_loss_span_texts(row) == ["a < b", r"<\/s>"]
    (row,) = collect_records(format_conversations(turns_df, train_on_markers=True))
    assert extract_loss_span_texts(row) == ["a < b<|next|>", r"<\/s><|end|>"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("{b}", "{e}", "{r}", "{t}", "{n}", "{x}", ())],
)
def test_control_strings_round_trip_without_injecting_turns(spark, template):
    end_marker = template.after_text
    fragments = [
        *template.control_strings[:7],
        end_marker[0],
        end_marker[1:],
        "\\",
        "$1",
        "\n",
    ]
    texts = [
        "".join(parts) for size in range(4) for parts in product(fragments, repeat=size)
    ]
    turns = [
        (conv_id, *turn)
        for conv_id, text in enumerate(texts)
        for turn in [(0, text, text), (1, "assistant", text)]
    ]
    parsed_df = format_conversations(
        create_dataframe(spark, turns, TURN_SCHEMA), template
    ).select(
        "*",
        parse_turns(F.col("formatted"), template).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans"), template).alias(
            "loss"
        ),
    )
    block_markers = [template.before_role, template.before_text, template.after_text]
    control_pattern = re.compile("|".join(map(re.escape, template.control_strings)))
    for row in collect_records(parsed_df):
        text = texts[row["conv_id"]]
        assert control_pattern.findall(row["formatted"]) == [
            template.opening,
            *block_markers,
            *block_markers,
            template.closing,
        ]
        assert row["turns"] == [
            {"role": text, "text": text},
            {"role": "assistant", "text": text},
        ]
        assert row["loss"] == text


@pytest.mark.parametrize("reserved", ["<", "<<SYS>>", "<s>x", "a\\b"])
def test_rejects_template_that_cannot_round_trip(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))


def test_edge_case_turns_round_trip_in_sort_order(spark):
    turns = [
        *[(1, 0, "user", "same")] * 2,
        (1, 0, "assistant", "tied"),
        (1, None, "system", "no number"),
        (1, -3, None, "no role"),
        (1, 2**62, "assistant", generate_text(1, 100_000)),
        (2, 0, "assistant", None),
        (2, 1, "assistant", ""),
        (None, None, None, None),
    ]
    digests_df = digest_conversations(
        format_conversations(
            with_conflicting_columns(create_dataframe(spark, turns, TURN_SCHEMA))
        )
    )
    assert_rows_equal(digests_df.drop("formatted_chars"), expected_digests(turns))
    assert (
        rows(
            digest_conversations(
                format_conversations(create_dataframe(spark, [], TURN_SCHEMA))
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("conv_id", "numbers"),
    [(1, 5000), (None, 3)],
    ids=["numbered", "null id, repeated numbers"],
)
def test_splits_long_conversation_into_parts(spark, configure, conv_id, numbers):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [
        (conv_id, n % numbers, ["user", "assistant"][n % 5 > 1], f"turn {n % 7}")
        for n in range(5000)
    ]
    parts_df = format_conversations(
        create_dataframe(spark, turns, TURN_SCHEMA), turns_per_part=64
    )
    assert parts_df.count() == 79
    assert_rows_equal(
        digest_conversations(parts_df).drop("formatted_chars"), expected_digests(turns)
    )


def test_sample_round_trips_without_python_udfs(sample, plans_run):
    turns_df = sample("conversations")
    digests_df = digest_conversations(format_conversations(turns_df))
    assert_rows_equal(
        digests_df.drop("formatted_chars"), expected_digests(rows(turns_df))
    )
    plans = "".join(plans_run())
    assert "collect_list" in plans and not re.search("EvalPython|MapIn|InPandas", plans)
