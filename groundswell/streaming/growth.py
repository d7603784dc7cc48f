"""Growth metrics updated incrementally as snapshots arrive, including backfilled weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groundswell.frames import aggregate, union_all
from groundswell.functions.numeric import percent
from groundswell.operators.keyed import upsert_rows
from groundswell.operators.series import filter_series_window, timeseries_from_snapshots
from groundswell.settings import Settings
from groundswell.sources.scratch import Stored, materialize, store
from groundswell.sources.warehouse import ReplacePartitions, Upsert, Warehouse, Write
from groundswell.streaming.runner import LandingSource, start_stream

LIVE_GROWTH = "live_growth"
LIVE_TIMESERIES = "live_timeseries"

_GROWTH_STATE = "live_growth_state"

# State table of each artist's published dates and first and last points, used to extend its series.
_SERIES_ENDPOINTS = "live_timeseries_ends"

_POINT_COLUMNS = ("snapshot_date", "listeners", "playcount")


def stream_artist_growth(
    warehouse: Warehouse,
    landing: LandingSource,
    series_start: date = Settings.series_start,
) -> StreamingQuery:
    """Maintain one row of growth metrics per artist, upserting only the artists in each batch.

    The state per artist is its set of dates and three data points: the first and the last two.
    It is unaffected by out-of-order or duplicate rows.
    """
    snapshots_df = filter_series_window(
        landing.read(warehouse.spark, "artist_snapshots"), series_start
    )
    growth_pct = percent("latest_listeners - starting_listeners", "starting_listeners")

    def plan_writes(current_warehouse: Warehouse, batch: Stored) -> list[Write]:
        state_df = materialize(_update_growth_state(current_warehouse, batch.frame))
        metrics_df = state_df.selectExpr(
            "artist_id",
            "bigint(size(dates)) AS weeks_tracked",
            "element_at(points, -1).snapshot_date AS series_start_date",
            "points[0].snapshot_date AS series_end_date",
            "element_at(points, -1).listeners AS starting_listeners",
            "points[0].listeners AS latest_listeners",
            "points[0].listeners - get(points, 1).listeners AS latest_delta",
        ).withColumn(
            "total_pct_growth", F.when(F.expr("weeks_tracked > 1"), growth_pct)
        )
        key = ["artist_id"]
        return [
            Upsert(LIVE_GROWTH, metrics_df, key),
            Upsert(_GROWTH_STATE, state_df, key),
        ]

    return start_stream(warehouse, LIVE_GROWTH, landing, snapshots_df, plan_writes)


def _update_growth_state(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Return the updated `dates` and `points` (latest first) for artists with new snapshots."""
    incoming_df = aggregate(
        snapshots,
        ["artist_id"],
        dates="collect_set(snapshot_date)",
        points="collect_set(struct(snapshot_date, listeners))",
    )
    existing_df = warehouse.read_or_empty(_GROWTH_STATE, incoming_df.schema)
    merged_df = aggregate(
        incoming_df.unionByName(
            existing_df.join(incoming_df, "artist_id", "left_semi")
        ),
        ["artist_id"],
        dates="array_distinct(flatten(collect_list(dates)))",
        points="sort_array(array_distinct(flatten(collect_list(points))), false)",
    )
    retained_points_expr = (
        "filter(points, (point, place) -> place IN (0, 1, size(points) - 1))"
    )
    return merged_df.withColumn("points", F.expr(retained_points_expr))


def stream_timeseries(
    warehouse: Warehouse,
    landing: LandingSource,
    series_start: date = Settings.series_start,
) -> StreamingQuery:
    """Maintain `live_timeseries` as the artist time series over all snapshots received so far."""
    snapshots_df = filter_series_window(
        landing.read(warehouse.spark, "artist_snapshots"), series_start
    )

    def plan_writes(current_warehouse: Warehouse, batch: Stored) -> list[Write]:
        return plan_timeseries_writes(current_warehouse, batch.frame, series_start)

    return start_stream(
        warehouse, LIVE_TIMESERIES, landing, snapshots_df.drop("id"), plan_writes
    )


def plan_timeseries_writes(
    warehouse: Warehouse, batch_df: DataFrame, series_start: date
) -> list[Write]:
    """Build the writes that merge a batch of snapshots into the published time series.

    An artist's series is extended from its first point and the point before its earliest new
    date. Both are stored endpoints, unless that date is a backfill or a duplicate, in which case
    only the dates from that previous point onward are reread. Partitions before the batch's
    earliest date are never rewritten.
    """
    key = ["artist_id", "snapshot_date"]
    incoming_df = filter_series_window(batch_df, series_start).select(
        "artist_id", *_POINT_COLUMNS
    )
    template_df = timeseries_from_snapshots(incoming_df, series_start)
    endpoints_df = warehouse.read_or_empty(_SERIES_ENDPOINTS, _ends(incoming_df).schema)
    affected_artists = store(
        aggregate(incoming_df, ["artist_id"], since="min(snapshot_date)")
        .join(endpoints_df, "artist_id", "left")
        .selectExpr(
            "*", "coalesce(filter(dates, day -> day < since), array()) AS earlier"
        )
        .selectExpr(
            "*",
            "if(since <= last_point.snapshot_date, coalesce(array_max(earlier), since), NULL)"
            " AS reread_from",
        ),
        backfilled="count(reread_from)",
    )
    point_dfs = [
        incoming_df,
        affected_artists.frame.where("dates IS NOT NULL").selectExpr(
            "artist_id", "inline(array(first_point, last_point))"
        ),
    ]
    if affected_artists.figures["backfilled"]:
        reread_keys_df = affected_artists.frame.selectExpr(
            "artist_id",
            "explode(filter(dates, day -> day >= reread_from)) AS snapshot_date",
        )
        (reread_dates,) = reread_keys_df.select(F.collect_set("snapshot_date")).first()
        history_df = warehouse.read(LIVE_TIMESERIES, reread_dates).select(
            *incoming_df.columns
        )
        point_dfs.append(history_df.join(reread_keys_df, key, "left_semi"))

    # Only the first and last of an artist's earlier points are loaded, so offset week_number.
    changed_points = store(
        timeseries_from_snapshots(union_all(point_dfs).distinct(), series_start)
        .join(affected_artists.frame, "artist_id")
        .where("snapshot_date >= since")
        .withColumn(
            "week_number", F.expr("week_number + greatest(size(earlier) - 2, 0)")
        )
        .select(*template_df.columns),
        dates="collect_set(snapshot_date)",
    )
    existing_df = warehouse.read_or_empty(
        LIVE_TIMESERIES, template_df.schema, changed_points.figures["dates"]
    )
    updated_endpoints_df = aggregate(
        _ends(incoming_df).unionByName(
            affected_artists.frame.select(*endpoints_df.columns)
        ),
        ["artist_id"],
        dates="array_distinct(flatten(collect_list(dates)))",
        first_point="min(first_point)",
        last_point="max(last_point)",
    )
    series_df = upsert_rows(existing_df, changed_points.frame, key)
    return [
        ReplacePartitions(
            LIVE_TIMESERIES,
            series_df,
            partition_by="snapshot_date",
            sort_by=["artist_id"],
        ),
        Upsert(_SERIES_ENDPOINTS, updated_endpoints_df, ["artist_id"]),
    ]


def _ends(points_df: DataFrame) -> DataFrame:
    point_expr = f"struct({', '.join(_POINT_COLUMNS)})"
    return aggregate(
        points_df,
        ["artist_id"],
        dates="collect_set(snapshot_date)",
        first_point=f"min({point_expr})",
        last_point=f"max({point_expr})",
    )
