"""Tests that streaming results match batch despite out-of-order data, duplicates and crashes."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from groundswell.queries.context import DEFAULT_PARAMETERS
from groundswell.sources.warehouse import Warehouse
from groundswell.streaming import growth, loads, quota, tallies
from groundswell.streaming.runner import LandingSource
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_error_response,
    make_arrow_table,
    artist,
    assert_same_rows,
    make_chart_response,
    write_landing_file,
    make_artist_info_response,
    rows,
    run_sql_statement,
    week,
    make_weekly_snapshots,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=3, size=90)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **TABLES)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes a landing file and runs a job from its checkpoint to completion."""

    def run(job, warehouse, table, records):
        write_landing_file(tmp_path / "landing", table, records)
        job(warehouse, LandingSource(str(tmp_path / "landing"))).awaitTermination()
        warehouse.refresh()

    return run


def make_overlapping_batches(table):
    """Split the shuffled records into three batches, with the last duplicating part of the first."""
    records = TABLES[table]
    batch_size = len(TABLES[table]) // 3
    return (
        records[:batch_size],
        records[batch_size : 2 * batch_size],
        records[2 * batch_size :] + records[:50],
    )


@pytest.mark.parametrize(
    ("job", "source", "result", "statement"),
    [
        (
            tallies.stream_weekly_readings,
            "api_responses",
            "weekly_readings",
            "stream_weekly_readings",
        ),
        (
            tallies.stream_fetch_health,
            "api_responses",
            "fetch_health",
            "stream_fetch_health",
        ),
        (
            growth.stream_artist_growth,
            "artist_snapshots",
            "live_growth",
            "stream_artist_growth",
        ),
        (
            growth.stream_timeseries,
            "artist_snapshots",
            "live_timeseries",
            "artist_timeseries",
        ),
    ],
)
def test_output_matches_reference_sql_after_each_out_of_order_batch(
    folder, warehouse_of, deliver, job, source, result, statement
):
    warehouse, seen_records = warehouse_of(), []
    for batch in make_overlapping_batches(source):
        deliver(job, warehouse, source, batch)
        seen_records += [record for record in batch if record not in seen_records]
        expected = run_sql_statement(
            statement, folder, **{source: make_arrow_table(source, seen_records)}
        )
        assert_same_rows(
            warehouse.read(result).select(*expected.column_names), expected
        )


def test_quota_counts_late_requests_and_writes_denials_exactly_once(
    folder, warehouse_of, deliver
):
    warehouse = warehouse_of()
    job = partial(quota.stream_request_quota, quota=DEFAULT_PARAMETERS.quota)
    for batch in make_overlapping_batches("web_requests"):
        deliver(job, warehouse, "web_requests", batch)

    assert_same_rows(
        warehouse.read("throttled_clients"),
        run_sql_statement("stream_request_quota", folder),
    )
    audit = rows(
        run_sql_statement("request_quota_audit", folder), "request_id", "allowed"
    )
    denied = [(request_id,) for request_id, allowed in audit if not allowed]
    assert denied and rows(warehouse.read("denied_requests"), "request_id") == denied
    assert not any(
        "192.0.2" in str(rows(warehouse.read(table))) for table in warehouse.tables
    )


def test_backfill_does_not_rewrite_earlier_partitions(warehouse_of, deliver):
    warehouse = warehouse_of()
    ingest = partial(deliver, growth.stream_timeseries, warehouse, "artist_snapshots")
    ingest(
        make_weekly_snapshots(1, 100, 110, None, 150)
        + make_weekly_snapshots(2, 5, 6, 7)
    )
    original_files = warehouse.read("live_timeseries", [week(0), week(1)]).inputFiles()
    ingest(
        make_weekly_snapshots(1, 120, first_week=2)
        + make_weekly_snapshots(2, 10, first_week=3)
    )

    assert (
        warehouse.read("live_timeseries", [week(0), week(1)]).inputFiles()
        == original_files
    )
    latest_week_df = warehouse.read("live_timeseries", [week(3)])
    columns = ("artist_id", "week_number", "listener_delta", "listeners_indexed")
    assert rows(latest_week_df, *columns) == [(1, 4, 30, 150.0), (2, 4, 3, 200.0)]


def test_backfill_does_not_read_partitions_before_previous_snapshot(
    warehouse_of, deliver
):
    warehouse = warehouse_of()
    ingest = partial(deliver, growth.stream_timeseries, warehouse, "artist_snapshots")
    ingest(make_weekly_snapshots(1, 100, 101, 102, 110, None, None, 150))
    # Corrupt the earlier partitions so that any attempt to read them fails.
    for file in warehouse.read(
        "live_timeseries", [week(0), week(1), week(2)]
    ).inputFiles():
        Path(urlparse(file).path).write_bytes(b"unreadable")
    ingest(make_weekly_snapshots(1, 120, first_week=5))

    updated_df = warehouse.read("live_timeseries", [week(5), week(6)])
    columns = ("week_number", "listener_delta", "listeners_indexed")
    assert rows(updated_df, *columns) == [(5, 10, 120.0), (6, 30, 150.0)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_load_is_exactly_once_despite_crash_before_or_after_commit(
    tmp_path, warehouse_of, deliver, monkeypatch, after_commit
):
    warehouse = warehouse_of(write_tables(tmp_path, artists=[artist(1), artist(2)]))
    ingest = partial(deliver, loads.stream_snapshot_load, warehouse, "api_responses")
    original_publish = Warehouse.publish

    def simulate_crash(*args):
        if after_commit:
            original_publish(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "publish", simulate_crash)
        ingest(
            [
                make_artist_info_response(1, 1, "10"),
                make_error_response(2, 2, 6, "name"),
                make_artist_info_response(3, 1, "junk"),
            ]
        )
    ingest(
        [
            make_artist_info_response(4, 1, "11"),
            make_artist_info_response(5, 1, "9", run_date=week(-40)),
            make_artist_info_response(6, 2, "20"),
        ]
    )

    assert rows(warehouse.read("artist_snapshots"), "id", "listeners") == [
        (1, 10),
        (2, 9),
    ]
    assert rows(warehouse.read("artists"), "id", "last_error_code") == [
        (1, None),
        (2, 6),
    ]
    assert rows(warehouse.read("death_notices"), "artist_id") == [(2,)]
    assert rows(warehouse.read("unreadable_responses"), "seq") == [(3,)]


def test_artist_ids_and_mbid_ownership_persist_across_batches(
    tmp_path, warehouse_of, deliver
):
    warehouse = warehouse_of(write_tables(tmp_path))
    ingest = partial(deliver, loads.stream_artist_upserts, warehouse, "api_responses")
    ingest(
        [
            make_chart_response(
                1, 1, {"name": "Owl", "mbid": "a"}, {"name": "owl", "mbid": "b"}
            )
        ]
    )
    ingest(
        [
            make_chart_response(
                2, 1, {"name": "Thief", "mbid": "b"}, {"name": "Jay"}, {"name": "OWL"}
            )
        ]
    )
    assert rows(warehouse.read("artists"), "id", "name", "mbid") == [
        (1, "Owl", "a"),
        (2, "Jay", None),
    ]
    assert rows(warehouse.read("rejected_entries"), "name") == [("Thief",)]


def test_polling_stream_processes_new_files_while_running(tmp_path, warehouse_of):
    warehouse = warehouse_of()
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir, "api_responses", [make_artist_info_response(1, 1, "1")]
    )
    query = tallies.stream_fetch_health(
        warehouse, LandingSource(str(landing_dir), poll_seconds=1)
    )
    try:
        query.processAllAvailable()
        write_landing_file(
            landing_dir, "api_responses", [make_artist_info_response(2, 1, "1")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    warehouse.refresh()
    assert rows(warehouse.read("fetch_health"), "attempts") == [(2,)]
