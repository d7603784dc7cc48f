"""Replay a sliding-window rate limit over a request log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.dates import utc_date
from groundswell.functions.requests import client_address, client_key
from groundswell.operators.ranking import with_running_total
from groundswell.operators.skew import (
    fits_broadcast,
    is_hot_key_sql,
    hot_key_hashes,
    lookup_join,
)
from groundswell.operators.validation import ROUTES, SLUG_ROUTES, validate_requests
from groundswell.settings import Quota
from groundswell.sources.scratch import materialize

_EVENT_ORDER = ("moment", "change", "request_id")


def with_sliding_window_hits(
    requests: DataFrame, client_col: str, window_seconds: int, keys_like: DataFrame
) -> DataFrame:
    """Add `hits`, the client's request count in the sliding window ending at each request.

    `requests` must have one row per `request_id` and a `ts` column. Each request produces an entry
    event (+1) at its timestamp and an exit event (-1) one window later; `hits` is their running sum.

    Events are partitioned into time slots one window long. The count at the start of a slot equals
    the number of exits during it, so slots can be summed independently and a high-volume client is
    spread across many tasks. Slots that are still skewed, as estimated from the cheaper
    `keys_like`, are range-sorted instead. That materializes the rows, so `client_col` must not
    contain raw addresses.
    """
    window_micros = window_seconds * 1_000_000

    def explode_events(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", "explode(array(1L, -1L)) AS change")
            .selectExpr(
                "*", f"unix_micros(ts) + if(change > 0, 0, {window_micros}L) AS moment"
            )
            .selectExpr("*", f"moment - pmod(moment, {window_micros}L) AS slot")
        )

    def build_compact_events(df: DataFrame) -> DataFrame:
        """Build events with null payload columns on exits, since only entries reach the output."""
        payload_cols = (
            name for name in df.columns if name not in (client_col, "request_id")
        )
        entry_only_cols = {
            name: F.when(F.col("change") > 0, F.col(name)) for name in payload_cols
        }
        return explode_events(df).withColumns(entry_only_cols)

    slot_key = [client_col, "slot"]
    hot_slots = (
        []
        if fits_broadcast(keys_like)
        else hot_key_hashes(explode_events(keys_like), slot_key)
    )
    if hot_slots:
        events = build_compact_events(materialize(requests))
        is_hot_slot = is_hot_key_sql(slot_key, hot_slots)
        with_hits = _running_sum_per_slot(
            events.where(f"NOT {is_hot_slot}"), client_col
        ).unionByName(_running_sum_across_slots(events.where(is_hot_slot), client_col))
    else:
        with_hits = _running_sum_per_slot(build_compact_events(requests), client_col)
    return with_hits.where("change > 0").select(*requests.columns, "hits")


def _running_sum_per_slot(events: DataFrame, client_col: str) -> DataFrame:
    # Lead with a hash so the sort compares integers instead of client strings.
    window_prefix = f"""PARTITION BY xxhash64({client_col}, slot), {client_col}, slot
                  ORDER BY {", ".join(_EVENT_ORDER)} ROWS BETWEEN UNBOUNDED PRECEDING AND"""
    hits_sql = f"""count_if(change < 0) OVER ({window_prefix} UNBOUNDED FOLLOWING)
               + sum(change) OVER ({window_prefix} CURRENT ROW)"""
    return events.withColumn("hits", F.expr(hits_sql))


def _running_sum_across_slots(events: DataFrame, client_col: str) -> DataFrame:
    """Compute `hits` with a single running sum over all slots.

    Boundary rows add each slot's opening count and reset the sum to 0 at the end of the slot.
    """
    boundary_rows = aggregate(
        events,
        [client_col, "slot"],
        before="count_if(change < 0)",
        after="count_if(change > 0)",
    ).selectExpr(
        client_col, "slot", "stack(2, 0, before, 2, -after) AS (phase, change)"
    )
    all_events = events.withColumn("phase", F.lit(1)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    with_hits = with_running_total(
        all_events, [client_col, "slot", "phase", *_EVENT_ORDER], "change", "hits"
    )
    return with_hits.where("phase = 1").drop("phase")


def _with_client_key(requests: DataFrame, quota: Quota) -> DataFrame:
    """Replace the client address columns with a salted hash, `client_key`."""
    keyed = requests.withColumn("client_key", client_key(client_address(), quota.salt))
    return keyed.drop("forwarded_for", "real_ip")


def quota_audit(requests: DataFrame, quota: Quota) -> DataFrame:
    """Flag whether each request was within the quota. Denied requests also count against it."""
    keyed = _with_client_key(requests, quota).select("request_id", "client_key", "ts")
    return with_sliding_window_hits(
        keyed.distinct(), "client_key", quota.window_seconds, keyed
    ).selectExpr(
        "*",
        f"hits <= {quota.max_requests} AS allowed",
        f"int(greatest({quota.max_requests} - hits, 0)) AS remaining",
    )


def compute_request_statuses(
    requests: DataFrame,
    artists: DataFrame,
    quota: Quota,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each request's `request_id`, `client_key`, `ts`, `route` and computed HTTP `status`.

    `artists` has one row per `artist_id` known to the API. `extra_cols` are additional SQL
    expressions to select, which may reference the output columns of `validate_requests`.
    """
    # The key is shuffled three times, so encode it as binary, half the size of the hex string.
    binary_keyed = _with_client_key(requests, quota).withColumn(
        "client_key", F.unhex("client_key")
    )
    validated = validate_requests(binary_keyed).selectExpr(
        "request_id",
        "client_key",
        "ts",
        "route",
        *extra_cols,
        "artist_id",
        "reason IS NULL AS valid",
    )
    known_artists = materialize(artists.selectExpr("artist_id", "true AS is_known"))
    unthrottled_status = f"""
        CASE WHEN NOT valid THEN 400
             WHEN route NOT IN {ROUTES} OR (route IN {SLUG_ROUTES} AND is_known IS NULL) THEN 404
             ELSE 200
        END AS status"""
    with_status = lookup_join(
        validated.distinct(),
        known_artists,
        ["artist_id"],
        ["request_id"],
        "left",
        keys_like=validated,
    ).selectExpr(*validated.columns[:-2], unthrottled_status)
    with_hits = with_sliding_window_hits(
        with_status, "client_key", quota.window_seconds, keys_like=validated
    )
    status = F.expr(f"if(hits > {quota.max_requests}, 429, status)")
    hex_key = F.lower(F.hex("client_key"))
    return with_hits.withColumns({"status": status, "client_key": hex_key}).drop("hits")


def summarize_daily_statuses(
    requests: DataFrame, artists: DataFrame, quota: Quota
) -> DataFrame:
    """Count requests and distinct clients by UTC day, route and `compute_request_statuses` status."""
    return aggregate(
        compute_request_statuses(requests, artists, quota).withColumn(
            "request_date", utc_date("ts")
        ),
        ["request_date", "route", "status"],
        requests="count(*)",
        clients="count(DISTINCT client_key)",
    )
