"""Tests for batch run control and end-to-end failure recovery."""

from pathlib import Path

import pytest

from quaymart.audits.runs import compute_job_reliability, get_job_states
from quaymart.functions.dates import start_of_day
from quaymart.plans.extraction import LandingArea, run_extraction
from quaymart.plans.loading import REJECTS_WRITTEN, TableLoad
from quaymart.plans.mart import Mart
from quaymart.plans.refresh import (
    extract_and_load,
    get_landing_area,
    load_landed,
    mart_refresh,
    refresh,
    run_load,
)
from quaymart.plans.run_log import JobStoppedError, RunLog, RunRefused, Step
from quaymart.plans.weblog import WebLog
from quaymart.schemas import FILE_LINES, ORDERS, PRICE, PRODUCT, TABLES
from quaymart.sources.archive import Archive, LiveTables
from tests.awkward_data import EXTRACT_DATES, generate_edge_case_tables
from tests.building import (
    day,
    create_dataframe,
    log_line,
    numbered,
    write_archive,
    write_files,
)
from tests.comparing import assert_rows_equal, run_query, rows


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, tmp_path / "log", "LOAD", ["batch", "first", "second"])


@pytest.fixture
def batch(log):
    return log.open_batch(day(1), start_of_day(day(1)))


def steps(executed: list) -> list[Step]:
    return [Step(name, lambda name=name: executed.append(name)) for name in "ABC"]


def test_cannot_open_batch_while_another_is_open(log, batch):
    with pytest.raises(RunRefused, match="still open"):
        log.open_or_continue(day(2), start_of_day(day(2)))
    assert log.open_or_continue(day(1), start_of_day(day(9))).run_time == start_of_day(
        day(1)
    )
    batch.close()
    assert log.open_or_continue(day(2), start_of_day(day(2))).id == 2


def test_cannot_run_completed_or_unknown_job(batch):
    batch.run("first", [])
    for job in ("FIRST", "batch", "third"):
        with pytest.raises(RunRefused):
            batch.run(job, [])
    with pytest.raises(RunRefused):
        batch.mark_restart("first")


@pytest.mark.parametrize(
    ("restart", "expected", "attempts"), [(True, "ABC", 1), (False, "ABABC", 2)]
)
def test_stopped_job_resumes_only_if_marked_for_restart(
    log, batch, restart, expected, attempts
):
    executed = []
    with pytest.raises(JobStoppedError):
        batch.run("first", steps(executed), stop_at="B")
    assert (batch.status("first"), batch.entry("first").bookmark) == ("ERROR", "B")
    with pytest.raises(RunRefused, match="unfinished"):
        batch.close()

    if restart:
        batch.mark_restart("first")
    log.unfinished_batch().run("first", steps(executed))
    assert ("".join(executed), batch.status("first")) == (expected, "COMPLETE")
    assert log.read().filter("job_name = 'first'").count() == attempts


def test_run_reports_reflect_batch_run_log(log, batch):
    with pytest.raises(ZeroDivisionError):
        batch.run("first", [Step("A", lambda: {"rows": 3}), Step("B", lambda: 1 / 0)])
    failed_run = log.read().filter("job_id = 2").first()
    assert (failed_run.error_message, failed_run.counts) == (
        "ZeroDivisionError: division by zero",
        {"rows": 3},
    )

    batch.mark_restart("first")
    assert_rows_equal(
        get_job_states(log.read(), log.registered_jobs()).select(
            "job_name", "bookmark", "next_action"
        ),
        [
            ("BATCH", "NULL", "refuse"),
            ("FIRST", "A", "resume"),
            ("SECOND", "NULL", "start"),
        ],
    )
    assert_rows_equal(
        compute_job_reliability(log.read()).select("job_id", "error_count"),
        [(1, 0), (2, 1)],
    )


def test_extraction_resumes_after_failure_and_overwrites_previous_files(
    spark, shop_dir, tmp_path
):
    archive = Archive(spark, shop_dir)
    landing = LandingArea(spark, tmp_path / "landing")
    log_dir = tmp_path / "server"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_extraction(archive, str(log_dir), landing, day(1))
    order_files = landing.staged(ORDERS).inputFiles()
    run_extraction(
        archive, write_files(log_dir, {"weblog_1.log": ["old"]}), landing, day(1)
    )
    assert landing.staged(ORDERS).inputFiles() == order_files

    run_extraction(
        archive,
        write_files(tmp_path / "later", {"weblog_2.log": ["new"]}),
        landing,
        day(5),
    )
    assert_rows_equal(
        landing.log_lines().select("file_name", "line"), [("weblog_2.log", "new")]
    )
    assert_rows_equal(landing.staged(ORDERS).select("order_num"), [(1,), (2,), (3,)])
    assert_rows_equal(landing.staged(ORDERS, delta=True).select("order_num"), [(3,)])


def test_failed_refresh_leaves_snapshot_unchanged_and_restart_matches_clean_run(
    spark, shop_dir, tmp_path, monkeypatch
):
    archive = Archive(spark, shop_dir)
    failing = Mart(spark, tmp_path / "a")
    baseline = Mart(spark, tmp_path / "b")
    log_dir = write_files(
        tmp_path / "server", {"weblog_1.log": [log_line(), "cut off"]}
    )
    for mart in (failing, baseline):
        refresh(archive, log_dir, mart, day(1))
    counts_before = rows(failing.snapshot().row_counts())
    write_files(tmp_path / "server", {"weblog_2.log": [log_line()]})
    refresh(archive, log_dir, baseline, day(5))

    original_merge = TableLoad.merge
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            TableLoad,
            "merge",
            lambda job: 1 / 0 if job.table is ORDERS else original_merge(job),
        )
        refresh(archive, log_dir, failing, day(5))
    assert (
        failing.run_log.unfinished_batch().entry("load_orders").bookmark
        == REJECTS_WRITTEN
    )
    assert rows(failing.snapshot().row_counts()) == counts_before
    with pytest.raises(RunRefused, match="still open"):
        refresh(archive, log_dir, failing, day(6))

    failing.run_log.unfinished_batch().mark_restart("load_orders")
    monkeypatch.setattr(
        TableLoad, "stage", lambda *_: pytest.fail("a finished step ran again")
    )
    refresh(archive, log_dir, Mart(spark, failing.path), day(5))
    for table in TABLES:
        assert_rows_equal(
            failing.snapshot().table(table), baseline.snapshot().table(table)
        )
    assert {("orders", 3, 0), ("weblog", 2, 1), ("calendar", 3650, 0)} < set(
        rows(failing.snapshot().row_counts())
    )
    assert_rows_equal(spark.table("v_top_devices"), [("Desk", 2)])
    counts = failing.run_log.newest_batch().entry("load_orders").counts
    assert counts == {
        "rows_read": 3,
        "duplicates": 0,
        "rejected": 0,
        "inserted": 2,
        "updated": 0,
    }
    with pytest.raises(RunRefused, match="newer"):
        refresh(archive, log_dir, failing, day(1))


def test_delta_refresh_from_live_tables_excludes_previous_rejects(
    spark, shop_dir, tmp_path
):
    archive = Archive(spark, shop_dir)
    mart = Mart(spark, tmp_path / "mart")
    log_dir = write_files(tmp_path / "s", {})
    for as_of, delta in ((day(1), False), (day(5), True)):
        for table in TABLES:
            archive.rows_on(table, as_of).createOrReplaceGlobalTempView(table.name)
        snapshot = refresh(
            LiveTables(spark, "global_temp"), log_dir, mart, as_of, order_delta=delta
        )
    assert_rows_equal(snapshot.table(ORDERS).select("order_num"), [(1,), (3,)])
    assert snapshot.table(PRODUCT).count() == 2
    extraction = get_landing_area(mart).run_log.newest_batch()
    assert (
        extraction.status("extract_orders"),
        extraction.status("extract_orders_delta"),
    ) == (None, "COMPLETE")


def test_incremental_refresh_reads_and_lands_each_log_file_once(
    spark, empty_dir, tmp_path
):
    archive = Archive(spark, empty_dir)
    mart = Mart(spark, tmp_path / "mart")
    log_dir = tmp_path / "server"
    for day_num, name in enumerate(
        ["weblog_1.log", "weblog_a b+%41.log", "weblog_3.log"], start=1
    ):
        extract_and_load(
            archive,
            write_files(log_dir, {name: [log_line()] * 100}),
            mart,
            day(day_num),
        )
        assert_rows_equal(
            get_landing_area(mart).log_lines().groupBy("file_name").count(),
            [(name, 100)],
        )
        # Write a deliberately invalid checksum so that any attempt to reread this file fails.
        (log_dir / f".{name}.crc").write_bytes(
            b"crc\0" + (512).to_bytes(4) + bytes(400)
        )
    assert mart.snapshot().hits().count() == 300


@pytest.mark.parametrize(("as_of", "hits"), [(day(1), 1), (day(5), 3), (None, 7)])
def test_refresh_skips_log_files_after_as_of_date(spark, tmp_path, as_of, hits):
    hits_by_date = {"20210301": 1, "20210304": 2, "20220401": 4}
    logs = {
        f"weblog_{log_date}000000.log": [log_line()] * count
        for log_date, count in hits_by_date.items()
    }
    products = [{"prod_id": 1, "extract_date": day(day_num)} for day_num in (1, 5)]
    archive_dir = write_archive(
        tmp_path, src_product=products, weblog_lines=numbered(logs)
    )
    assert ("weblog", hits, 0) in rows(mart_refresh(spark, archive_dir, as_of=as_of))


def test_all_entry_points_reject_stale_date_before_opening_batch(
    spark, shop_dir, tmp_path
):
    archive = Archive(spark, shop_dir)
    mart = Mart(spark, tmp_path)
    run_load(mart, {PRODUCT: lambda: archive.rows_on(PRODUCT, day(5))}, day(5))
    for entry_point in (
        lambda: run_load(
            mart, {PRODUCT: lambda: archive.rows_on(PRODUCT, day(1))}, day(1)
        ),
        lambda: load_landed(get_landing_area(mart), mart, day(1)),
        lambda: extract_and_load(archive, str(tmp_path), mart, day(1)),
        lambda: TableLoad(mart, PRODUCT, 2, day(1)),
    ):
        with pytest.raises(RunRefused, match="newer rows"):
            entry_point()
    assert mart.run_log.newest_batch().id == 1


@pytest.mark.parametrize("line", ["x|1|1|5.0|Y", "1|1|1|five|Y"])
def test_invalid_value_fails_load_even_in_dropped_column(spark, tmp_path, line):
    landing = LandingArea(spark, tmp_path / "landing")
    mart = Mart(spark, tmp_path / "mart")
    write_files(Path(landing.folder(PRICE)), {"part.csv": [line]})
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_landed(landing, mart, day(1), ["price"])
    assert mart.run_log.unfinished_batch().status("load_price") == "ERROR"


def test_single_table_load_from_compressed_files_leaves_other_tables_unchanged(
    spark, shop_dir, tmp_path
):
    archive = Archive(spark, shop_dir)
    mart = Mart(spark, tmp_path / "mart")
    landing = LandingArea(spark, tmp_path / "landing", "gzip")

    def get_product_files():
        return (
            mart.snapshot().table(PRODUCT).inputFiles(),
            mart.snapshot().rejects(PRODUCT).inputFiles(),
        )

    run_extraction(archive, None, landing, day(1), datasets=["product", "orders"])
    assert all(path.endswith(".csv.gz") for path in landing.staged(ORDERS).inputFiles())
    load_landed(landing, mart, day(1), ["product"])
    files_before = get_product_files()
    assert (
        load_landed(landing, mart, day(1), ["orders"])
        .entry("load_orders")
        .counts["rejected"]
        == 2
    )
    assert get_product_files() == files_before
    with pytest.raises(RunRefused, match="no load of prices"):
        load_landed(landing, mart, day(1), ["prices"])


@pytest.mark.parametrize("next_batch", [1, 2], ids=["repeated", "given up"])
def test_weblog_load_is_idempotent_if_interrupted_before_recording_files(
    spark, tmp_path, next_batch
):
    weblog = WebLog(spark, tmp_path)
    run_time = start_of_day(day(1))
    lines_df = create_dataframe(
        spark,
        numbered({"weblog_1.log": [log_line(), log_line(), "cut off"]}),
        FILE_LINES,
    )
    weblog.append_new_files(lines_df, 1, run_time)
    weblog.append_new_files(lines_df, next_batch, run_time)
    weblog.remember_files(next_batch)
    weblog.load(lines_df, run_time)
    assert weblog.hits().count() == 2
    assert_rows_equal(weblog.rejects(), [("weblog_1.log", "malformed", "cut off")])


def test_daily_refresh_row_counts_match_reference_sql(spark, awkward_dir, tmp_path):
    def normalize_nulls(row: dict) -> dict:
        return {name: None if value == "NULL" else value for name, value in row.items()}

    tables = {
        name: list(map(normalize_nulls, table)) if name.startswith("src_") else table
        for name, table in generate_edge_case_tables(seed=1).items()
    }
    is_latest = f"extract_date = '{EXTRACT_DATES[-1]}'"
    queries = (
        [
            f"""SELECT '{name}', (SELECT count(*) FROM loaded_{name}), count(*)
            FROM (FROM src_{name} EXCEPT FROM sound_{name}) WHERE {is_latest}"""
            for name in ("product", "company", "customer")
        ]
        + [
            f"SELECT '{name}', (SELECT count(*) FROM loaded_{name}), count(reject_reason) FROM vetted_{name} WHERE {is_latest}"
            for name in ("price", "orders")
        ]
    )
    queries.append(
        "SELECT 'weblog', count(*), (SELECT count(*) FROM log_lines) - count(*) FROM hits"
    )
    queries.append("SELECT 'calendar', 3650, 0")
    assert_rows_equal(
        mart_refresh(spark, awkward_dir),
        run_query(write_archive(tmp_path, **tables), " UNION ALL ".join(queries)),
    )


def test_refresh_from_empty_archive_populates_only_calendar(spark, empty_dir):
    assert_rows_equal(
        mart_refresh(spark, empty_dir).filter("row_count + rejected_count > 0"),
        [("calendar", 3650, 0)],
    )
