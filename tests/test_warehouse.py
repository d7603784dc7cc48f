"""Tests for atomic commits, concurrent writers, schema enforcement and scratch storage."""

import shutil
import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from groundswell.plans.maintenance import (
    apply_schema,
    compact_table,
    list_unreferenced_folders,
)
from groundswell.sources.files import HadoopFileSystem, SequencedLog
from groundswell.sources.lease import WarehouseBusyError, exclusive_run
from groundswell.sources.schemas import STORED_TABLE_SCHEMAS, SchemaError
from groundswell.sources.scratch import materialize, get_scratch_root, scratch_scope
from groundswell.sources.tables import ParquetFolder, register_staging_views
from groundswell.sources.warehouse import (
    MAX_DELTAS,
    Append,
    ConcurrentCommitError,
    Replace,
    ReplacePartitions,
    TableState,
    Upsert,
    Warehouse,
)
from tests.support import (
    make_arrow_table,
    artist,
    make_chart_row,
    frame,
    rows,
    make_table_df,
    week,
    make_weekly_snapshots,
    write_tables,
)


def reopen_warehouse(warehouse, version=None):
    return Warehouse(warehouse.spark, warehouse.root, version)


def test_readers_have_snapshot_isolation(spark, warehouse_of):
    warehouse = warehouse_of()
    warehouse.commit(Replace("numbers", spark.range(2)), marks={"step": 1})
    reader = reopen_warehouse(warehouse)
    warehouse.commit(Append("numbers", spark.range(5, 6)))
    warehouse.commit(Replace("numbers", warehouse.read("numbers").where("id > 0")))
    assert rows(reader.read("numbers")) == [(0,), (1,)]
    assert rows(reopen_warehouse(warehouse).read("numbers")) == [(1,), (5,)]
    assert rows(reopen_warehouse(warehouse, 2).read("numbers")) == [(0,), (1,), (5,)]
    assert warehouse.marks == {"step": 1}


def test_copied_warehouse_reads_its_own_files(spark, tmp_path, warehouse_of):
    warehouse = warehouse_of()
    warehouse.commit(Replace("numbers", spark.range(2)))
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(urlparse(warehouse.root).path, tmp_path / "a copy"))
    )
    assert rows(warehouse_copy.read("numbers")) == [(0,), (1,)]
    assert all(
        "copy/numbers" in file for file in warehouse_copy.read("numbers").inputFiles()
    )
    assert list_unreferenced_folders(warehouse_copy) == []


def test_commit_is_atomic_on_write_failure(spark, warehouse_of):
    warehouse = warehouse_of()
    warehouse.commit(Replace("good", spark.range(1)))
    failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.commit(
            Replace("good", spark.range(9)), Replace("bad", failing_df), marks={"x": 1}
        )
    reopened = reopen_warehouse(warehouse)
    assert (rows(reopened.read("good")), reopened.has("bad"), reopened.marks) == (
        [(0,)],
        False,
        {},
    )


def test_concurrent_commit_to_same_table_is_rejected(spark, warehouse_of):
    first_writer = warehouse_of()
    second_writer = reopen_warehouse(first_writer)
    unrelated_writer = reopen_warehouse(first_writer)
    first_writer.commit(Append("numbers", spark.range(1)))
    with pytest.raises(ConcurrentCommitError, match="numbers"):
        second_writer.commit(Append("numbers", spark.range(7)))
    unrelated_writer.commit(Append("others", spark.range(2)))
    reopened = reopen_warehouse(first_writer)
    assert (reopened.read("numbers").count(), reopened.read("others").count()) == (1, 2)


def test_concurrent_commits_to_different_stored_tables_conflict(spark, warehouse_of):
    first_writer = warehouse_of()
    second_writer = reopen_warehouse(first_writer)
    first_writer.commit(Replace("artists", make_table_df(spark, "artists", [])))
    with pytest.raises(ConcurrentCommitError, match="artists"):
        second_writer.commit(
            Append(
                "weekly_charts",
                make_table_df(spark, "weekly_charts", [make_chart_row(1)]),
            )
        )


def test_upserts_overwrite_by_key_and_are_periodically_compacted(spark, warehouse_of):
    warehouse, expected = warehouse_of(), {}
    for step in range(MAX_DELTAS + 3):
        changes = {step % 3: step, 100 + step: step}
        expected |= changes
        warehouse.commit(
            Upsert(
                "latest", frame(spark, "key int, value int", changes.items()), ["key"]
            )
        )
        if step in (4, MAX_DELTAS + 2):
            assert rows(warehouse.read("latest")) == sorted(expected.items())
    assert len(warehouse.tables["latest"].patches) == 1
    compact_table(warehouse, "latest")
    assert not warehouse.tables["latest"].patches
    assert rows(warehouse.read("latest")) == sorted(expected.items())


def test_upsert_compaction_rewrites_only_affected_partitions(spark, warehouse_of):
    def upsert(day, value):
        updates_df = frame(spark, "day date, value int", [(day, value)])
        warehouse.commit(Upsert("days", updates_df, ["day"], partition_by="day"))

    warehouse = warehouse_of()
    upsert(week(0), -1)
    original_files = warehouse.read("days").inputFiles()
    for step in range(MAX_DELTAS + 1):
        upsert(week(1), step)
    assert rows(warehouse.read("days")) == [(week(0), -1), (week(1), MAX_DELTAS)]
    assert warehouse.read("days", [week(0)]).inputFiles() == original_files
    assert len(list_unreferenced_folders(warehouse)) == MAX_DELTAS + 1
    assert len(list_unreferenced_folders(warehouse, keep_versions=2)) == 1


def test_sequenced_log_finds_latest_entry_at_any_length(spark, tmp_path):
    log = SequencedLog(HadoopFileSystem(spark, str(tmp_path)), str(tmp_path))
    for number in range(10):
        assert log.last_number() == number
        assert log.claim(number + 1, {}) and not log.claim(number + 1, {})


def test_partitions_are_replaced_and_read_independently(spark, warehouse_of):
    warehouse = warehouse_of()
    ddl = "day date, value int"
    days_df = frame(spark, ddl, [(week(0), 1), (week(1), 2)])
    warehouse.commit(Replace("days", days_df, partition_by="day"))
    original_files = warehouse.read("days", [week(0)]).inputFiles()
    warehouse.commit(ReplacePartitions("days", frame(spark, ddl, [(week(1), 3)])))
    assert rows(warehouse.read("days")) == [(week(0), 1), (week(1), 3)]
    assert warehouse.read("days", [week(0)]).inputFiles() == original_files


def test_last_id_persists_after_row_is_deleted(spark, tmp_path, warehouse_of):
    table = "artist_snapshots"
    warehouse = warehouse_of(
        write_tables(tmp_path, artist_snapshots=make_weekly_snapshots(1, 5, 6, 7))
    )
    assert (warehouse.last_id(table), warehouse.last_id("artists")) == (3, 0)
    warehouse.commit(
        Append(
            table,
            make_table_df(spark, table, [{"id": 9, **make_weekly_snapshots(2, 1)[0]}]),
        )
    )
    warehouse.commit(Replace(table, warehouse.read(table).where("listeners < 0")))
    assert reopen_warehouse(warehouse).last_id(table) == 9


def test_lease_blocks_concurrent_runs(warehouse_of):
    warehouse = warehouse_of()
    with exclusive_run(warehouse, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(WarehouseBusyError), exclusive_run(
            reopen_warehouse(warehouse), wait_seconds=0
        ):
            pass
    with exclusive_run(reopen_warehouse(warehouse), wait_seconds=0):
        pass


def test_lease_of_killed_run_expires(warehouse_of):
    warehouse = warehouse_of()
    leases = SequencedLog(warehouse.files, f"{warehouse.root}/_leases")
    assert leases.claim(1, {"expires_at": time.time() + 1})
    with exclusive_run(warehouse, wait_seconds=30):
        assert leases.last_number() == 2


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda table: table.drop_columns("mbid"), "artists.mbid is missing"),
        (
            lambda table: table.set_column(0, "id", table["id"].cast("string")),
            "artists.id is string",
        ),
    ],
)
def test_schema_error_identifies_invalid_column(
    spark, tmp_path, warehouse_of, damage, message
):
    folder = write_tables(tmp_path)
    pq.write_table(
        damage(make_arrow_table("artists", [artist(1)])), f"{folder}/artists.parquet"
    )
    with pytest.raises(SchemaError, match=message):
        register_staging_views(ParquetFolder(spark, folder))
    with pytest.raises(SchemaError, match=message):
        warehouse_of(folder)


def test_staging_views_are_queryable_with_sql(spark, tmp_path):
    register_staging_views(
        ParquetFolder(spark, write_tables(tmp_path, artists=[artist(4, "Owl")]))
    )
    assert rows(spark.sql("SELECT artist_id, artist_name FROM staged_artists")) == [
        (4, "Owl")
    ]


def test_apply_schema_migrates_legacy_artists_idempotently(
    spark, tmp_path, warehouse_of
):
    legacy_df = make_table_df(spark, "artists", [artist(1)]).drop(
        "last_error_code", "last_error_at"
    )
    legacy_df.write.parquet(str(tmp_path / "old"))
    warehouse = warehouse_of()
    warehouse.publish(
        {"artists": TableState(legacy_df.schema.jsonValue(), [str(tmp_path / "old")])}
    )

    assert set(apply_schema(warehouse)) == set(STORED_TABLE_SCHEMAS)
    warehouse.commit(
        Append(
            "artists", make_table_df(spark, "artists", [artist(2, last_error_code=6)])
        )
    )
    assert rows(warehouse.read("artists"), "id", "last_error_code") == [
        (1, None),
        (2, 6),
    ]
    for table, schema in STORED_TABLE_SCHEMAS.items():
        assert warehouse.read(table).schema == schema
    version = warehouse.version
    assert (apply_schema(warehouse), warehouse.version) == ([], version)


def test_replace_text_overwrites_file_and_rejects_directory(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = tmp_path / "note.txt"
    fs.replace_text(str(path), "a longer first text")
    fs.replace_text(str(path), "é")
    assert [(file.name, file.read_text("utf-8")) for file in tmp_path.iterdir()] == [
        ("note.txt", "é")
    ]
    with pytest.raises(IsADirectoryError):
        fs.replace_text(str(tmp_path), "x")


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(get_scratch_root(spark)).path)
            and file.exists()
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_scratch_root_falls_back_to_sql_warehouse_without_checkpoint_dir():
    session = Mock(conf={"spark.sql.warehouse.dir": "hdfs://cluster/tables/"})
    session.sparkContext.getCheckpointDir.return_value = None
    assert get_scratch_root(session) == "hdfs://cluster/tables/checkpoints/groundswell"
    session.conf["spark.checkpoint.dir"] = "hdfs://cluster/shared"
    assert get_scratch_root(session) == "hdfs://cluster/shared/groundswell"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_root_rejects_node_local_fallback_on_cluster():
    session = Mock(conf={"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"})
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
    session.conf["spark.checkpoint.dir"] = "file:/shared/mount"
    assert get_scratch_root(session) == "file:/shared/mount/groundswell"
