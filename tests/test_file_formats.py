"""Tests for delimited extracts, log lines and named text files. The malformed lines are synthetic."""

import math
from datetime import date, datetime
from itertools import product

import pytest

from quaymart.plans.extraction import extract_weblog
from quaymart.plans.loading import load_weblog
from quaymart.plans.staging import stage_file_errors, stage_files, stage_order_files
from quaymart.schemas import FILE_LINES, HIT, PRODUCT
from quaymart.sources.access_log import (
    FIELDS,
    LOG_FILE_GLOB,
    parse_hits,
    parse_lines,
    split_fields,
)
from quaymart.sources.delimited import (
    find_bad_records,
    parse_records,
    read_extract,
    write_extract,
)
from quaymart.sources.text_files import (
    LINES_PER_CHUNK,
    split_into_chunks,
    number_lines,
    read_lines,
    write_lines,
)
from quaymart.streaming.logs import stream_hourly_devices, stream_weblog_ingest
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.building import (
    create_dataframe,
    log_line,
    numbered,
    write_archive,
    write_files,
)
from tests.comparing import assert_rows_equal, to_tuples

RECORD_SCHEMA = {"id": "bigint", "text": "string", "price": "double", "day": "date"}
BOM = "\ufeff"


def create_lines_df(spark, lines):
    return create_dataframe(spark, [(line,) for line in lines], "line string")


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_extract_round_trip_preserves_values_except_null_literal(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, *enumerate_strings("a'|\\ \n\r\"\x00", 4)]
    rows = [(i, text, 0.1 * i, date(1582, 10, 10)) for i, text in enumerate(texts)]
    rows += [
        (None, None, None, None),
        (-(2**63), "", math.nan, date.max),
        (2**63 - 1, "", -math.inf, date.min),
    ]
    write_extract(
        create_dataframe(spark, rows, RECORD_SCHEMA), f"{tmp_path}/out", RECORD_SCHEMA
    )
    expected = [
        (id_, None if text == "NULL" else text, price, day)
        for id_, text, price, day in rows
    ]
    assert_rows_equal(read_extract(spark, f"{tmp_path}/out", RECORD_SCHEMA), expected)


def test_extract_is_written_as_pipe_delimited_text(spark, tmp_path):
    rows = [
        (1, "O'Neil | Co", 2.5, date(2021, 3, 1)),
        (2, "", None, None),
        (3, " x ", 1.0, None),
    ]
    write_extract(
        create_dataframe(spark, rows, RECORD_SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        RECORD_SCHEMA,
    )
    (output_file,) = tmp_path.glob("out/*.csv")
    assert (
        output_file.read_text()
        == "1|'O''Neil | Co'|2.5|2021-03-01\n2|''|NULL|NULL\n3| x |1.0|NULL\n"
    )


@pytest.mark.parametrize(
    "line", ["1|a|2.5", "x|a|2.5|2021-03-01", "1|a|2.5|2021-03-01|extra"]
)
def test_read_extract_fails_on_malformed_row(spark, tmp_path, line):
    write_files(tmp_path, {"part.csv": ["1|a|2.5|2021-03-01", line]})
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path), RECORD_SCHEMA).collect()


def test_bad_records_report_first_matching_reject_reason(spark):
    valid = [
        "1|a|1e3|2020-02-29",
        "|||",
        "'NULL'|''|'-0.5'|'2019-12-31'",
        "9223372036854775807|NULL|1|NULL",
    ]
    invalid = {
        "1|it's|x": ("quoting", None),
        "1|'a'b|1|NULL": ("quoting", None),
        "": ("field_count", None),
        "x|a|1|NULL|": ("field_count", None),
        "9223372036854775808|a|12,5|NULL": ("bad_value", "id"),
        "1|a|''|NULL": ("bad_value", "price"),
        "1|a| 1|NULL": ("bad_value", "price"),
        "1|a|1|2019-02-29": ("bad_value", "day"),
        "1|a|1|2019-02-30": ("bad_value", "day"),
        "1|a|1|2019-04-31": ("bad_value", "day"),
    }
    assert_rows_equal(
        find_bad_records(create_lines_df(spark, [*valid, *invalid]), RECORD_SCHEMA),
        [(line, *error) for line, error in invalid.items()],
    )


def test_all_short_record_fields_round_trip(spark):
    texts = enumerate_strings("\ufeffa'|\\ \"#\t\x00", 4)
    quoted_fields = {"'" + text.replace("'", "''") + "'": text for text in texts}
    fields = quoted_fields | {
        text: text or None for text in texts if not set(text) & set("'|")
    }
    lines_df = create_lines_df(spark, ["|".join([field] * 3) for field in fields])
    records_df = parse_records(lines_df, dict.fromkeys("abc", "string"))
    assert_rows_equal(records_df, [(value,) * 3 for value in fields.values()])


def test_all_short_log_fields_round_trip(spark):
    texts = enumerate_strings("a\" \\'#\t\x00\u2028", 4)
    quoted_fields = {'"' + text.replace('"', '""') + '"': text for text in texts}
    fields = quoted_fields | {text: text for text in texts if not set(text) & set('" ')}
    parsed_df = split_fields(
        create_lines_df(spark, [" ".join([field] * 10) for field in fields])
    )
    assert_rows_equal(
        parsed_df.select("malformed", *FIELDS),
        [(False, *[value or None] * 10) for value in fields.values()],
    )


def test_log_line_is_parsed_into_hit_with_utc_timestamp(spark):
    line = '10.0.3.9 -  [05/jan/2021:03:04:05 +0545] "GET /""a"" HTTP/1.1" - 512 "" "Skiff (W9)"'
    utc_timestamp = datetime(2021, 1, 4, 21, 19, 5)
    assert to_tuples(parse_hits(create_lines_df(spark, [line])).select(*HIT)) == [
        (
            "10.0.3.9",
            "-",
            None,
            utc_timestamp,
            "+0545",
            'GET /"a" HTTP/1.1',
            "-",
            "512",
            None,
            "Skiff (W9)",
        )
    ]


def test_invalid_log_lines_are_rejected_with_reason(spark):
    def build_line(user="u", time="[05/Jan/2021:03:04:05", zone="+0000]", agent='"M"'):
        return f"ip - {user} {time} {zone} - 200 1 - {agent}"

    lines_by_reason = {
        "malformed": [
            "",
            build_line(user="a b"),
            build_line(agent='"M'),
            build_line(agent='M"'),
            build_line(agent='"M"x'),
            build_line() + " ",
        ],
        "bad_time": [
            build_line(time="[31/Feb/2021:00:00:00"),
            build_line(time=""),
            build_line(zone="+1801]"),
            build_line(zone="+0060]"),
        ],
        None: [build_line(zone="-1800]"), build_line(agent='"' + '""' * 50_000 + '"')],
    }
    expected = [
        (line, reason) for reason, lines in lines_by_reason.items() for line in lines
    ]
    assert_rows_equal(
        parse_lines(create_lines_df(spark, [line for line, _ in expected])).select(
            "line", "reject_reason"
        ),
        expected,
    )


def test_landing_preserves_file_names_and_line_order_across_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    logs = {
        name: [f"{name} {i % 7}" if i % 5 else "" for i in range(60)]
        for name in ("weblog_1.log", "weblog_a b+%41=é.log")
    }
    log_dir = write_files(
        tmp_path / "server", {**logs, "WEBLOG_2.LOG": ["x"], "weblog_3.log.tmp": ["x"]}
    )
    landing_dir = str(tmp_path / "landed")
    write_lines(read_lines(spark, log_dir, LOG_FILE_GLOB), landing_dir)
    assert_rows_equal(
        number_lines(read_lines(spark, log_dir, LOG_FILE_GLOB)), numbered(logs)
    )
    assert_rows_equal(number_lines(read_lines(spark, landing_dir)), numbered(logs))


def test_large_file_is_written_in_chunks_that_concatenate_in_path_order(
    spark, tmp_path
):
    lines = [f"line {i}" for i in range(120)]
    archived_df = create_dataframe(spark, numbered({"007": lines})[::-1], FILE_LINES)
    write_lines(split_into_chunks(archived_df, lines_per_piece=10), f"{tmp_path}/out")
    chunks = sorted(tmp_path.glob("out/file_name=007/*/*.txt"))
    assert len(chunks) > 10
    assert "".join(chunk.read_text() for chunk in chunks).splitlines() == lines
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/out").select("file_name").distinct(), [("007",)]
    )


def test_staging_rejects_entire_file_and_reports_first_bad_line(spark, tmp_path):
    files = {"a.csv": ["1|x|y|z", "1|x|y|z"], "b.csv": ["2|x|y|z", "two|x|y|z", "3|x"]}
    staged = stage_files(
        spark, write_files(tmp_path / "in", files), PRODUCT, str(tmp_path / "stage")
    )
    assert_rows_equal(staged.rows, [(1, "x", "y", "z")] * 2)
    assert_rows_equal(
        staged.refused_files, [("b.csv", 2, 2, "bad_value", "prod_id", "two|x|y|z")]
    )

    next_input_dir = write_files(tmp_path / "later", {"c.csv": ["4|||"]})
    assert_rows_equal(
        stage_files(spark, next_input_dir, PRODUCT, str(tmp_path / "stage")).rows,
        [(4, None, None, None)],
    )


@pytest.mark.parametrize("lines_per_piece", [1, 3, 100])
def test_repeated_landing_preserves_bom_at_any_position(
    spark, tmp_path, configure, lines_per_piece
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = numbered({"marked": enumerate_strings(f"{BOM}a", 3)[1:]})
    write_lines(
        split_into_chunks(create_dataframe(spark, lines, FILE_LINES), lines_per_piece),
        f"{tmp_path}/first",
    )
    write_lines(read_lines(spark, f"{tmp_path}/first"), f"{tmp_path}/second")
    assert_rows_equal(number_lines(read_lines(spark, f"{tmp_path}/second")), lines)


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_bom_handling_is_consistent_across_stage_extract_load_and_stream(
    spark, tmp_path, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    hit = BOM + log_line(ip="a")
    malformed = BOM + log_line(ip='"b"')
    valid_order = "1" + "|" * 15
    log_lines = {
        1: hit,
        2: hit,
        3: malformed,
        LINES_PER_CHUNK - 1: hit,
        LINES_PER_CHUNK: malformed,
    }
    order_files = {
        "clean.csv": [valid_order],
        "late.csv": [valid_order, *[BOM + valid_order] * 3],
        "first.csv": [BOM + valid_order],
    }
    archive_dir = write_archive(
        tmp_path,
        weblog_lines=[("weblog_1.log", *line) for line in log_lines.items()],
        order_file_lines=numbered(order_files),
    )
    assert_rows_equal(
        extract_weblog(spark, archive_dir),
        [("weblog_1.log", 5, len("".join(log_lines.values()).encode()))],
    )
    for job in (load_weblog, stream_weblog_ingest):
        assert_rows_equal(job(spark, archive_dir).select("ip"), [(f"{BOM}a",)] * 3)
    assert_rows_equal(
        stream_hourly_devices(spark, archive_dir).select("hit_count"), [(3,)]
    )
    assert_rows_equal(stage_order_files(spark, archive_dir).select("order_num"), [(1,)])
    bad_lines = [("first.csv", 1), ("late.csv", 2), ("late.csv", 3), ("late.csv", 4)]
    assert_rows_equal(
        stage_file_errors(spark, archive_dir).select("file_name", "line_no"), bad_lines
    )
