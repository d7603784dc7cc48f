"""Dry runs of the streaming jobs. Each one replays a full table and returns the final state."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators.identity import build_artist_lookup
from groundswell.queries.context import (
    create_empty_warehouse,
    parameters,
    read,
    create_scratch_warehouse,
)
from groundswell.sources.scratch import create_scratch_folder, scratch_scope
from groundswell.sources.warehouse import Warehouse
from groundswell.streaming import growth, loads, quota, tallies
from groundswell.streaming.replay import replay_history

# SQL expression that sorts each table's rows into arrival order.
_ARRIVAL_ORDER = {
    "api_responses": "seq",
    "artist_snapshots": "id",
    "web_requests": "unix_micros(ts)",
}


def _replay_table(
    job: Callable, warehouse: Warehouse, location: str, table: str
) -> Warehouse:
    history = read(warehouse.spark, location, table)
    with scratch_scope():
        replay_history(
            job,
            warehouse,
            history,
            _ARRIVAL_ORDER[table],
            create_scratch_folder(warehouse.spark).path,
        )
    return warehouse


def stream_snapshot_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream in readings for any run date and return one row per new snapshot or dead artist."""
    warehouse = create_scratch_warehouse(spark, location, "artists", "artist_snapshots")
    snapshots_before = warehouse.read("artist_snapshots")
    _replay_table(loads.stream_snapshot_load, warehouse, location, "api_responses")
    previous_max_id = snapshots_before.selectExpr("greatest(max(id), 0)").scalar()
    snapshots_after = warehouse.read("artist_snapshots")
    new_snapshots = snapshots_after.where(
        snapshots_after.id > previous_max_id
    ).selectExpr(
        "'snapshot' AS change_type",
        "artist_id",
        "snapshot_date",
        "listeners",
        "playcount",
    )
    dead_artists = warehouse.read(loads.DEAD_ARTIST_EVENTS).selectExpr(
        "'dead' AS change_type", "artist_id", "run_date AS snapshot_date"
    )
    return new_snapshots.unionByName(dead_artists, allowMissingColumns=True)


def stream_artist_upserts(spark: SparkSession, location: str) -> DataFrame:
    """Upsert artists as list responses arrive and return each name with its resolved artist."""
    warehouse = create_scratch_warehouse(spark, location, "artists")
    artists_before = warehouse.read("artists")
    _replay_table(loads.stream_artist_upserts, warehouse, location, "api_responses")
    return build_artist_lookup(artists_before, warehouse.read("artists"))


def stream_weekly_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's earliest reading and reading count per Sunday-to-Saturday week."""
    job = tallies.stream_weekly_readings
    warehouse = _replay_table(
        job, create_empty_warehouse(spark), location, "api_responses"
    )
    return warehouse.read(tallies.WEEKLY_READINGS).select(
        "artist_id",
        "snapshot_date",
        "listeners",
        "playcount",
        "received_at",
        "readings",
    )


def stream_fetch_health(spark: SparkSession, location: str) -> DataFrame:
    """Return the fetcher's attempt, outcome, retry and throttling metrics per method and hour."""
    job = tallies.stream_fetch_health
    warehouse = _replay_table(
        job, create_empty_warehouse(spark), location, "api_responses"
    )
    return warehouse.read(tallies.FETCH_HEALTH)


def stream_artist_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each artist's key growth metrics, updated incrementally as snapshots arrive."""
    job = partial(
        growth.stream_artist_growth, series_start=parameters().settings.series_start
    )
    warehouse = _replay_table(
        job, create_empty_warehouse(spark), location, "artist_snapshots"
    )
    return warehouse.read(growth.LIVE_GROWTH)


def incremental_timeseries_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Build the artist time series one micro-batch at a time, without rewriting earlier dates."""
    job = partial(
        growth.stream_timeseries, series_start=parameters().settings.series_start
    )
    warehouse = _replay_table(
        job, create_empty_warehouse(spark), location, "artist_snapshots"
    )
    return warehouse.read(growth.LIVE_TIMESERIES)


def stream_request_quota(spark: SparkSession, location: str) -> DataFrame:
    """Return clients throttled by the sliding-window rate limit, with their totals and peaks."""
    job = partial(quota.stream_request_quota, quota=parameters().quota)
    warehouse = _replay_table(
        job, create_empty_warehouse(spark), location, "web_requests"
    )
    return warehouse.read(quota.THROTTLED_CLIENTS)
