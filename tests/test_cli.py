from pathlib import Path

import pytest

from quaymart import catalog
from quaymart.cli import main
from tests.building import log_line, write_files
from tests.comparing import assert_rows_equal


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.jobs()
    )


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in catalog.jobs() if f"`{name}`" not in docs] == []


def test_refresh_then_query_mart(spark, shop_dir, tmp_path, capsys):
    mart_dir = str(tmp_path / "mart")
    log_dir = write_files(tmp_path / "logs", {"weblog_1.log": [log_line()]})
    main(
        [
            "refresh",
            "--archive",
            shop_dir,
            "--logs",
            log_dir,
            "--mart",
            mart_dir,
            "--as-of",
            "2021-03-01",
        ]
    )
    main(["status", "--mart", mart_dir])
    assert "LOAD_ORDERS" in capsys.readouterr().out

    output_dir = str(tmp_path / "out")
    main(
        [
            "sql",
            "--mart",
            mart_dir,
            "--as-of",
            "2022-01-01",
            "--output",
            output_dir,
            "SELECT month FROM v_monthly_sales",
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir), [("2021 March",)])

    main(
        [
            "stream",
            "country-traffic",
            "--inbox",
            log_dir,
            "--folder",
            str(tmp_path / "state"),
            "--mart",
            mart_dir,
        ]
    )
    assert "Borea" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no load batch is open"):
        main(["restart", "--mart", mart_dir, "load_orders"])


def test_extract_then_load_and_publish_single_table(spark, shop_dir, tmp_path, capsys):
    mart_args = ["--mart", str(tmp_path / "mart")]
    landing_args = ["--landing", str(tmp_path / "in"), "--as-of", "2021-03-05"]
    main(
        [
            "extract",
            "--archive",
            shop_dir,
            "--logs",
            write_files(tmp_path / "s", {}),
            "--compression=gzip",
            *landing_args,
        ]
    )
    main(["load", *landing_args, *mart_args, "product"])
    assert "|product|2021-03-05|2|0|0|2|" in capsys.readouterr().out.replace(" ", "")
    main(["publish", *mart_args, "from_the_shell"])
    assert spark.newSession().table("from_the_shell.dim_product").count() == 2


def test_run_job_by_name(spark, shop_dir, capsys):
    main(["run", "cheapest_suppliers", "--archive", shop_dir])
    assert "runner_up_price" in capsys.readouterr().out


def test_close_abandons_failed_extraction_batch(spark, shop_dir, tmp_path):
    mart_dir = str(tmp_path / "mart")
    log_dir = tmp_path / "logs"
    extract_args = [
        "extract",
        "--archive",
        shop_dir,
        "--logs",
        str(log_dir),
        "--landing",
        f"{mart_dir}/landing",
        "--as-of",
    ]
    with pytest.raises(SystemExit, match="no extract of 2021-03-02"):
        main([*extract_args, "2021-03-02"])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main([*extract_args, "2021-03-01"])
    log_dir.mkdir()
    with pytest.raises(SystemExit, match="still open"):
        main([*extract_args, "2021-03-05"])
    main(["close", "--mart", mart_dir])
    main([*extract_args, "2021-03-05"])
