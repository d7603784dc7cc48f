"""Running aggregates that accept arbitrarily late data.

A watermark would drop late rows, and without one Spark's deduplication state grows unbounded.
Processed ids are therefore tracked in a date-partitioned ledger table, and each batch reads only
the partitions for its own dates.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundswell.frames import aggregate
from groundswell.functions.dates import utc_date, utc_hour, utc_week
from groundswell.operators.responses import (
    RATE_LIMITED,
    parse_counter_responses,
    with_outcome,
)
from groundswell.sources.scratch import Stored, materialize
from groundswell.sources.warehouse import Append, Upsert, Warehouse, Write
from groundswell.streaming.runner import LandingSource, start_stream

WEEKLY_READINGS = "weekly_readings"
FETCH_HEALTH = "fetch_health"

_HEALTH_COUNT_CONDITIONS = {
    "attempts": "true",
    **{
        outcome: f"outcome = '{outcome}'"
        for outcome in ("ok", "not_found", "transient", "fatal")
    },
    "retries": "attempt > 1",
    "throttled": f"http_status <=> 429 OR api_error <=> {RATE_LIMITED}",
}


def union_stored_totals(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Union `df` with the table's existing rows for the same keys, ready for re-aggregation."""
    existing_df = warehouse.read_or_empty(table, df.schema, dates)
    return df.unionByName(
        existing_df.join(df.select(*key).distinct(), list(key), "left_semi")
    )


def _filter_unprocessed_responses(
    warehouse: Warehouse, table: str, batch: Stored, date_col: str
) -> tuple[DataFrame, Write]:
    """Return the responses not yet processed for `table`, and the ledger write to record them."""
    ledger_table = f"{table}_ledger"
    ledger_schema = batch.frame.select("seq", date_col).schema
    processed_df = warehouse.read_or_empty(
        ledger_table, ledger_schema, batch.figures["dates"]
    )
    new_df = materialize(batch.frame.distinct().join(processed_df, "seq", "left_anti"))
    return new_df, Append(
        ledger_table, new_df.select("seq", date_col), partition_by=date_col
    )


def stream_weekly_readings(
    warehouse: Warehouse, landing: LandingSource
) -> StreamingQuery:
    """Keep each artist's earliest reading per week, based on `received_at`, not the run date."""
    readings_df = (
        parse_counter_responses(landing.read(warehouse.spark, "api_responses"))
        .where("verdict = 'reading' AND artist_id IS NOT NULL")
        .selectExpr(
            "artist_id",
            "received_at",
            "seq",
            "listeners",
            "playcount",
            "1L AS readings",
        )
        .withColumn("snapshot_date", utc_week("received_at"))
    )

    def plan_writes(current_warehouse: Warehouse, batch: Stored) -> list[Write]:
        key = ["artist_id", "snapshot_date"]
        new_df, ledger_write = _filter_unprocessed_responses(
            current_warehouse, WEEKLY_READINGS, batch, "snapshot_date"
        )
        weekly_df = aggregate(
            union_stored_totals(
                current_warehouse, WEEKLY_READINGS, new_df, key, batch.figures["dates"]
            ),
            key,
            earliest="min(struct(received_at, seq, listeners, playcount))",
            readings="sum(readings)",
        ).selectExpr(*key, "earliest.*", "readings")
        return [
            ledger_write,
            Upsert(WEEKLY_READINGS, weekly_df, key, partition_by="snapshot_date"),
        ]

    dates_expr = "collect_set(snapshot_date)"
    return start_stream(
        warehouse, WEEKLY_READINGS, landing, readings_df, plan_writes, dates=dates_expr
    )


def stream_fetch_health(warehouse: Warehouse, landing: LandingSource) -> StreamingQuery:
    """Count attempts, outcomes, retries and throttling per method and UTC hour."""
    attempts_df = (
        with_outcome(landing.read(warehouse.spark, "api_responses"))
        .withColumns(
            {"day": utc_date("received_at"), "hour_start": utc_hour("received_at")}
        )
        .selectExpr(
            "seq",
            "day",
            "method",
            "hour_start",
            *(
                f"bigint({condition}) AS {name}"
                for name, condition in _HEALTH_COUNT_CONDITIONS.items()
            ),
        )
    )

    def plan_writes(current_warehouse: Warehouse, batch: Stored) -> list[Write]:
        key = ["method", "hour_start"]
        new_df, ledger_write = _filter_unprocessed_responses(
            current_warehouse, FETCH_HEALTH, batch, "day"
        )
        hourly_df = aggregate(
            union_stored_totals(
                current_warehouse, FETCH_HEALTH, new_df.drop("seq", "day"), key
            ),
            key,
            **{name: f"sum({name})" for name in _HEALTH_COUNT_CONDITIONS},
        )
        return [ledger_write, Upsert(FETCH_HEALTH, hourly_df, key)]

    return start_stream(
        warehouse,
        FETCH_HEALTH,
        landing,
        attempts_df,
        plan_writes,
        dates="collect_set(day)",
    )
