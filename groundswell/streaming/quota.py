"""Sliding-window rate limiting, applied to the streaming request log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundswell.frames import aggregate
from groundswell.functions.dates import utc_date
from groundswell.functions.requests import client_address, client_key
from groundswell.operators.quota import with_sliding_window_hits
from groundswell.operators.skew import lookup_join
from groundswell.settings import Quota
from groundswell.sources.scratch import Stored, materialize
from groundswell.sources.warehouse import Append, Upsert, Warehouse, Write
from groundswell.streaming.runner import LandingSource, start_stream
from groundswell.streaming.tallies import union_stored_totals

REQUEST_LEDGER = "request_ledger"
DENIED_REQUESTS = "denied_requests"
CLIENT_TOTALS = "client_totals"
THROTTLED_CLIENTS = "throttled_clients"


def stream_request_quota(
    warehouse: Warehouse, landing: LandingSource, quota: Quota
) -> StreamingQuery:
    """Maintain `denied_requests` and `throttled_clients` to match a full audit of the log so far.

    Client addresses are hashed before anything is written. Each batch is counted together with
    the stored requests close to it in time, so windows span batch boundaries and restarts, and a
    late-arriving request can still push subsequent ones over the limit.
    """
    requests_df = landing.read(warehouse.spark, "web_requests").select(
        "request_id",
        client_key(client_address(), quota.salt).alias("client_key"),
        "ts",
        utc_date("ts").alias("day"),
    )
    return start_stream(
        warehouse,
        "request_quota",
        landing,
        requests_df,
        lambda current_warehouse, batch: _plan_writes(current_warehouse, batch, quota),
        dates="collect_set(day)",
        first_second="coalesce(min(unix_seconds(ts)), 0)",
        last_second="coalesce(max(unix_seconds(ts)), 0)",
    )


def _plan_writes(warehouse: Warehouse, batch: Stored, quota: Quota) -> list[Write]:
    counts_df = materialize(_recompute_window_counts(warehouse, batch, quota))
    totals_df = materialize(_compute_client_totals(warehouse, counts_df))
    request_cols = batch.frame.columns
    return [
        Append(
            REQUEST_LEDGER,
            counts_df.where("is_new").select(*request_cols),
            partition_by="day",
        ),
        Append(
            DENIED_REQUESTS,
            counts_df.where("is_denial").select(*request_cols),
            partition_by="day",
        ),
        Upsert(CLIENT_TOTALS, totals_df, ["client_key"]),
        Upsert(THROTTLED_CLIENTS, totals_df.where("denied > 0"), ["client_key"]),
    ]


def _read_nearby_requests(
    warehouse: Warehouse, table: str, batch: Stored, seconds: int
) -> DataFrame:
    """Read requests on or adjacent to the batch's dates, within `seconds` of its time range."""
    margin_days = seconds // 86_400 + 1
    offsets = [timedelta(days=days) for days in range(-margin_days, margin_days + 1)]
    dates = {day + offset for day in batch.figures["dates"] for offset in offsets}
    start = batch.figures["first_second"] - seconds
    end = batch.figures["last_second"] + seconds
    return warehouse.read_or_empty(table, batch.frame.schema, dates).where(
        f"ts BETWEEN timestamp_seconds({start}) AND timestamp_seconds({end + 1})"
    )


def _recompute_window_counts(
    warehouse: Warehouse, batch: Stored, quota: Quota
) -> DataFrame:
    """Compute `hits`, `is_new` and `is_denial` for the batch and the stored requests near it.

    Stored requests at the edge of the range are undercounted. This is safe because they were
    fully counted on arrival, and denials and peak counts are never retracted.
    """
    request_cols = batch.frame.columns
    window_seconds = quota.window_seconds
    bucket_expr = f"floor(unix_seconds(ts) / {window_seconds})"
    adjacent_buckets_df = batch.frame.selectExpr(
        "client_key", f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS slot"
    )
    existing_df = _read_nearby_requests(
        warehouse, REQUEST_LEDGER, batch, window_seconds
    )
    nearby_df = lookup_join(
        existing_df.selectExpr("*", f"{bucket_expr} AS slot"),
        adjacent_buckets_df.distinct(),
        ["client_key", "slot"],
        spread_by=["request_id"],
        how="left_semi",
    )
    requests_df = aggregate(
        batch.frame.selectExpr(*request_cols, "true AS is_new").union(
            nearby_df.selectExpr(*request_cols, "false")
        ),
        request_cols,
        is_new="every(is_new)",
    )
    prior_denials_df = _read_nearby_requests(
        warehouse, DENIED_REQUESTS, batch, window_seconds
    )
    return (
        with_sliding_window_hits(
            requests_df,
            "client_key",
            window_seconds,
            keys_like=batch.frame.unionByName(existing_df),
        )
        .join(
            prior_denials_df.selectExpr("request_id", "true AS was_denied"),
            "request_id",
            "left",
        )
        .selectExpr(
            "*", f"hits > {quota.max_requests} AND was_denied IS NULL AS is_denial"
        )
    )


def _compute_client_totals(warehouse: Warehouse, counts_df: DataFrame) -> DataFrame:
    """Return updated totals for the clients in `counts_df`."""
    increments_df = counts_df.selectExpr(
        "client_key",
        "bigint(is_new) AS requests",
        "bigint(is_denial) AS denied",
        "hits AS peak_hits",
        "if(is_denial, ts, NULL) AS first_denied_at",
        "if(is_denial, ts, NULL) AS last_denied_at",
    )
    return aggregate(
        union_stored_totals(warehouse, CLIENT_TOTALS, increments_df, ["client_key"]),
        ["client_key"],
        requests="sum(requests)",
        denied="sum(denied)",
        peak_hits="max(peak_hits)",
        first_denied_at="min(first_denied_at)",
        last_denied_at="max(last_denied_at)",
    )
