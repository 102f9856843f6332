from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quaymart.sources.files import Folder
from quaymart.sources.outputs import SUPERSEDED_DIR, save_as_table, overwrite_parquet
from quaymart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialized,
    shared_folder,
)
from quaymart.sources.tables import AppendOnlyTable, PartitionSpec, StoredTable
from tests.comparing import rows

PARTITION_BY_TENS = PartitionSpec("ten", "id div 10")
FAILING_EXPR = "IF(id = 29, raise_error('made to fail'), id) AS id"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        tmp_path / "the table's folder",
        {"id": "bigint"},
        PARTITION_BY_TENS,
        key="id",
    )


@pytest.fixture
def log(spark, tmp_path):
    return AppendOnlyTable(spark, tmp_path / "log", {"id": "bigint"}, PARTITION_BY_TENS)


def ids(df) -> list[int]:
    return sorted(row_id for (row_id,) in rows(df))


def test_new_table_is_empty_with_declared_schema(spark, table, log):
    for new_table in (table, log):
        assert (
            new_table.latest_batch(),
            new_table.read().count(),
            new_table.read().dtypes,
        ) == (0, 0, [("id", "bigint")])
        assert spark.sql(new_table.as_sql(0)).dtypes == [
            ("id", "bigint"),
            ("ten", "int"),
        ]


@pytest.mark.parametrize("batch_id", [2, 3], ids=["repeated batch", "new batch"])
def test_failed_write_leaves_table_at_previous_batch(spark, table, batch_id):
    table.replace(spark.range(1), 1)
    table.replace(spark.range(2), 2)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(spark.range(30).selectExpr(FAILING_EXPR), batch_id)
    assert (table.latest_batch(), ids(table.read())) == (
        batch_id - 1,
        list(range(batch_id - 1)),
    )


def test_failure_during_pointer_update_leaves_table_readable(spark, table, monkeypatch):
    table.replace(spark.range(1), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_json", lambda *_: 1 / 0)
        table.replace(spark.range(5), 2)
    assert ids(table.read()) == [0]
    table.replace(spark.range(2), 2)
    assert (ids(table.read()), ids(table.read(1))) == ([0, 1], [0])


def test_history_retains_only_previous_snapshot(spark, table):
    for batch_id in (1, 2, 4):
        table.replace(spark.range(batch_id), batch_id)
    assert ids(table.read(3)) == [0, 1]
    with pytest.raises(LookupError):
        table.read(1)
    with pytest.raises(ValueError, match="later batch"):
        table.replace(spark.range(1), 3)


def test_retried_or_uncommitted_append_does_not_duplicate_rows(spark, log, tmp_path):
    log.append(spark.range(2), 1)
    pointer_size = (tmp_path / "log" / "_current").stat().st_size
    spark.range(7, 9).write.parquet(f"{tmp_path}/log/batch_id=2/ten=0")
    log.append(spark.range(2, 4), 3)
    assert log.append(spark.range(9, 12), 3, added=F.count("*")) == {"added": 3}
    assert (ids(log.read(2)), ids(log.read(after=2)), ids(log.read(parts=[1]))) == (
        [0, 1],
        [9, 10, 11],
        [10, 11],
    )
    assert (tmp_path / "log" / "_current").stat().st_size == pointer_size
    for df in (
        log.read(),
        spark.sql(log.as_sql(3)),
        spark.read.parquet(f"{tmp_path}/log"),
    ):
        assert ids(df.select("id")) == [0, 1, 9, 10, 11]


def test_partition_overwrite_preserves_other_partitions_and_max_key(spark, table):
    table.replace(spark.range(30), 1)
    table.replace_parts({1, 2}, spark.range(12, 13), 2)
    assert (
        ids(table.read())
        == ids(spark.sql(table.as_sql()).drop("ten"))
        == [*range(10), 12]
    )
    assert set(table.read(2, [0]).inputFiles()) == set(table.read(1, [0]).inputFiles())
    assert table.notes() == {"highest_key": 29}


def test_unused_folders_are_listed_but_not_deleted(spark, table):
    table.replace(spark.range(20), 1)
    table.replace_parts({0}, spark.range(1), 2)
    assert table.unused_folders() == []
    table.replace_parts({0}, spark.range(2), 3)
    (unused_dir,) = table.unused_folders()
    assert unused_dir.endswith("batch_id=1/ten=0") and Path(unused_dir).exists()


def test_overwrite_parquet_archives_previous_output(spark, tmp_path):
    overwrite_parquet(spark.range(2), f"{tmp_path}/out")
    assert ids(overwrite_parquet(spark.range(5, 7), f"{tmp_path}/out")) == [5, 6]
    (archived_dir,) = (tmp_path / SUPERSEDED_DIR).iterdir()
    assert ids(spark.read.parquet(str(archived_dir))) == [0, 1]


def test_save_as_table_replaces_only_external_tables(spark, tmp_path):
    save_as_table(spark.range(2), "numbers", str(tmp_path))
    assert ids(save_as_table(spark.range(5, 7), "numbers", str(tmp_path))) == [5, 6]
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        save_as_table(spark.range(2), "precious", str(tmp_path))


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_json("a/b.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.write_json("a/b.json", {})
    assert (folder.names("a"), folder.read_json("a/b.json")) == (["b.json"], {"é": 1})


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        folder = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
        assert folder.exists()
    assert not folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=spark_context, conf={CHECKPOINT_SETTING: "hdfs:/s"}
            )
        )
        == "hdfs:/s"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
