"""Tests for warehouse table reads and writes, the journal and scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.building import list_data_files, orders
from tests.comparing import to_multiset
from tillbook.schemas import ORDERS, Table
from tillbook.sources.dataset import Dataset
from tillbook.sources.files import FileStore
from tillbook.sources.scratch import materialize, get_checkpoint_dir
from tillbook.sources.warehouse import Warehouse

NOTES = Table("notes", {"number": "bigint", "text": "string"})
DIARY = Table("diary", {"page": "int", "number": "bigint"}, partition="page")


def diary(spark, *rows):
    return spark.createDataFrame(rows, DIARY.ddl)


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(ORDERS)
    assert df.dtypes == list(ORDERS.types.items()) and df.isEmpty()


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.append(NOTES, spark.sql("SELECT 'a' AS text, 1 AS number"))
    warehouse.append(NOTES, spark.sql("SELECT 2 AS number"))
    with pytest.raises(ValueError, match="no column colour"):
        warehouse.append(NOTES, spark.sql("SELECT 3 AS number, 'red' AS colour"))

    assert to_multiset(warehouse.read(NOTES)) == to_multiset([(1, "a"), (2, None)])


def test_append_ignores_task_output_from_killed_job(spark, warehouse):
    orphaned_task_dir = (
        f"{warehouse.location(NOTES)}/_temporary/0/task_202501020000_0001_m_000000"
    )
    spark.sql("SELECT 1L AS number, 'killed' AS text").write.parquet(orphaned_task_dir)
    warehouse.append(NOTES, spark.sql("SELECT 1 AS number, 'restarted' AS text"))

    assert to_multiset(warehouse.read(NOTES)) == to_multiset([(1, "restarted")])


def test_replace_supports_self_overwrite_and_empty_input(spark, warehouse):
    warehouse.append(DIARY, diary(spark, (1, 1)))
    unrelated_file = Path(warehouse.root, "unrelated.txt")
    unrelated_file.touch()
    warehouse.replace(NOTES, spark.range(2).toDF("number"))
    warehouse.replace(NOTES, warehouse.read(NOTES).selectExpr("number + 10 AS number"))
    assert to_multiset(warehouse.read(NOTES)) == to_multiset([(10, None), (11, None)])

    warehouse.replace(NOTES, spark.range(0).toDF("number"))
    assert warehouse.read(NOTES).isEmpty()
    assert (
        to_multiset(warehouse.read(DIARY)) == to_multiset([(1, 1)])
        and unrelated_file.exists()
    )


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace(NOTES, spark.range(1).toDF("number"))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS number"
    )

    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(NOTES, failing_df)
    assert to_multiset(warehouse.read(NOTES)) == to_multiset([(0, None)])


def test_crash_between_write_and_commit_preserves_existing_rows(
    spark, warehouse, monkeypatch
):
    def crash_on_commit(_file_store, path, _line):
        Path(path).touch()
        raise ConnectionError("the job was killed")

    for number in (1, 2):
        warehouse.replace(NOTES, spark.range(number, number + 1).toDF("number"))
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(FileStore, "write_line", crash_on_commit)
            warehouse.replace(
                NOTES, warehouse.read(NOTES).selectExpr("number + 10 AS number")
            )

        assert to_multiset(Warehouse(spark, warehouse.root).read(NOTES)) == to_multiset(
            [(number, None)]
        )


def test_only_target_partitions_are_replaced(spark, warehouse):
    warehouse.append(DIARY, diary(spark, (1, 10), (2, 20), (3, 30)))
    files_before = list_data_files(f"{warehouse.location(DIARY)}/page=1")
    warehouse.replace_partitions(DIARY, diary(spark, (2, 21), (4, 40)), [2, 3])

    assert to_multiset(warehouse.read(DIARY)) == to_multiset(
        [(1, 10), (2, 21), (4, 40)]
    )
    assert list_data_files(f"{warehouse.location(DIARY)}/page=1") == files_before
    with pytest.raises(ValueError, match="partitioned"):
        warehouse.replace(DIARY, diary(spark))


def test_finish_rewrite_recovers_from_interrupted_partition_swap(
    spark, warehouse, monkeypatch
):
    replace_partitions = Warehouse.replace_partitions

    def drop_partition_and_crash(self, table, df, _values):
        replace_partitions(self, table, df.limit(0), [2])
        raise ConnectionError("the job was killed")

    warehouse.append(DIARY, diary(spark, (1, 10), (2, 20)))
    updated_df = (
        warehouse.read(DIARY)
        .where("page = 2")
        .selectExpr("page", "number + 1 AS number")
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "replace_partitions", drop_partition_and_crash)
        warehouse.rewrite_partitions(DIARY, updated_df)

    for _ in range(2):
        warehouse.finish_rewrite(DIARY)
        assert to_multiset(warehouse.read(DIARY)) == to_multiset([(1, 10), (2, 21)])


def test_written_partitions_override_seeded_history(spark):
    warehouse = Warehouse.in_scratch(
        spark, history={DIARY: diary(spark, (1, 10), (2, 20), (3, 30))}
    )
    warehouse.replace_partitions(DIARY, diary(spark, (2, 21), (4, 40)), [2, 3])

    assert to_multiset(warehouse.read(DIARY)) == to_multiset(
        [(1, 10), (2, 21), (4, 40)]
    )


def test_dataset_reads_warehouse_tables(spark, warehouse):
    order_log = orders(spark, {"uniq_id": "a"})
    warehouse.append(ORDERS, order_log)

    assert to_multiset(Dataset(spark, warehouse.root).orders) == to_multiset(order_log)


def test_reopened_day_invalidates_later_days(warehouse):
    journal = warehouse.journal
    first, second, third, fourth = (date(2025, 1, day) for day in range(1, 5))
    for day in (first, second, third):
        journal.finish_day(day)
    assert (journal.settled_before(first), journal.settled_before(fourth)) == (
        None,
        third,
    )

    journal.open_day(second)
    assert (journal.settled_before(fourth), journal.latest_finished()) == (first, third)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3))

    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
