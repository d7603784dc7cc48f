"""Time series and growth metrics per artist.

Metrics use one of three time windows, which are not interchangeable:

* `lifetime`: all snapshots. Determines the size band.
* `settled`: dates after the first run, which covered only some of the artists.
* `series`: dates from the configured series start onward, where all artists are comparable.

An artist has at most one snapshot per date, so the number of dates bounds each per-artist group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.bands import size_band_columns
from groundswell.functions.numeric import from_hundredths, to_hundredths, percent

ARTIST_DATE_WINDOW = "(PARTITION BY artist_id ORDER BY snapshot_date)"
_CUMULATIVE_WINDOW = (
    "(PARTITION BY artist_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)"
)

WINDOWS = ("lifetime", "settled", "series")


def filter_series_window(snapshots: DataFrame, series_start: date) -> DataFrame:
    """Filter snapshots to the `series` window."""
    return snapshots.where(f"snapshot_date >= DATE '{series_start}'")


def series_endpoints(snapshots: DataFrame, **extra_aggs: Column | str) -> DataFrame:
    """Summarize each artist's first and last snapshot, chosen by date because counts can fall."""
    return aggregate(
        snapshots,
        ["artist_id"],
        first_snapshot_date="min(snapshot_date)",
        latest_snapshot_date="max(snapshot_date)",
        weeks_tracked="count(*)",
        starting_listeners="min_by(listeners, snapshot_date)",
        latest_listeners="max_by(listeners, snapshot_date)",
        latest_playcount="max_by(playcount, snapshot_date)",
        **extra_aggs,
    )


def endpoints_with_size_band(snapshots: DataFrame) -> DataFrame:
    """Compute `series_endpoints` over the full history and add the size band."""
    return series_endpoints(snapshots).withColumns(
        size_band_columns("starting_listeners")
    )


def with_listener_changes(
    df: DataFrame, current_col: str, previous_col: str
) -> DataFrame:
    """Add `listener_delta` and `listener_pct_change`, computed from two count columns."""
    delta = f"{current_col} - {previous_col}"
    return df.withColumns(
        {
            "listener_delta": F.expr(delta),
            "listener_pct_change": percent(delta, previous_col),
        }
    )


def snapshot_steps(snapshots: DataFrame, series_start: date) -> DataFrame:
    """Add the lagged and cumulative columns that depend on an artist's earlier snapshots.

    Every model at snapshot grain derives from this without another sort, so a full rebuild
    shuffles the snapshots by artist only here.
    """
    in_series = f"snapshot_date >= DATE '{series_start}'"
    steps = snapshots.selectExpr(
        "artist_id",
        "snapshot_date",
        "listeners",
        "playcount",
        f"DATE '{series_start}' AS series_start",
        f"lag(snapshot_date) OVER {ARTIST_DATE_WINDOW} AS previous_date",
        f"lag(listeners) OVER {ARTIST_DATE_WINDOW} AS previous_listeners",
        f"first(listeners) OVER {_CUMULATIVE_WINDOW} AS first_listeners",
        f"int(count_if({in_series}) OVER {_CUMULATIVE_WINDOW}) AS week_number",
        f"first(if({in_series}, listeners, NULL), true) OVER {_CUMULATIVE_WINDOW} AS week_one_listeners",
    ).withColumn("first_run", snapshots.selectExpr("min(snapshot_date)").scalar())
    return with_listener_changes(steps, "listeners", "previous_listeners")


def listener_growth(steps: DataFrame) -> DataFrame:
    """Return the change between consecutive `settled` snapshots, regardless of date gaps."""
    change_columns = ("previous_listeners", "listener_delta", "listener_pct_change")
    return steps.where("snapshot_date > first_run").selectExpr(
        "artist_id",
        "snapshot_date",
        "listeners",
        *(
            f"if(previous_date > first_run, {name}, NULL) AS {name}"
            for name in change_columns
        ),
    )


def artist_timeseries(steps: DataFrame) -> DataFrame:
    """Return the `series` snapshots with their changes and listeners indexed to 100 in week one."""
    change_columns = ("listener_delta", "listener_pct_change")
    return (
        steps.where("week_number > 0")
        .withColumn("listeners_indexed", percent("listeners", "week_one_listeners"))
        .selectExpr(
            "artist_id",
            "snapshot_date",
            "week_number",
            "listeners",
            "playcount",
            *(
                f"if(week_number > 1, {name}, NULL) AS {name}"
                for name in change_columns
            ),
            "listeners_indexed",
        )
    )


def timeseries_from_snapshots(snapshots: DataFrame, series_start: date) -> DataFrame:
    """Build `artist_timeseries` directly from snapshots, skipping dates before `series_start`."""
    return artist_timeseries(
        snapshot_steps(filter_series_window(snapshots, series_start), series_start)
    )


def artist_history(steps: DataFrame) -> DataFrame:
    """Return one row per artist with its size band and a summary struct for each time window.

    A struct is null if the artist has no snapshot in that window. See `flatten_window` to
    expand one into columns.
    """
    is_settled = "snapshot_date > first_run"
    in_series = "snapshot_date >= series_start"
    totals = series_endpoints(
        steps.withColumn("change", to_hundredths("listener_pct_change")),
        settled_weeks=f"count_if({is_settled})",
        settled_first=f"min_by(listeners, snapshot_date) FILTER (WHERE {is_settled})",
        settled_change="avg(change) FILTER (WHERE previous_date > first_run)",
        series_weeks=f"count_if({in_series})",
        series_date=f"min(snapshot_date) FILTER (WHERE {in_series})",
        series_first=f"min_by(listeners, snapshot_date) FILTER (WHERE {in_series})",
        series_change="avg(change) FILTER (WHERE previous_date >= series_start)",
    ).withColumns(
        {
            **size_band_columns("starting_listeners"),
            "settled_growth": percent(
                "latest_listeners - settled_first", "settled_first"
            ),
            "series_growth": percent("latest_listeners - series_first", "series_first"),
            "series_change": from_hundredths("series_change"),
        }
    )
    return totals.selectExpr(
        "artist_id",
        "size_band",
        "size_band_sort",
        """struct(
            first_snapshot_date, latest_snapshot_date, weeks_tracked,
            starting_listeners, latest_listeners, latest_playcount
        ) AS lifetime""",
        """if(settled_weeks = 0, NULL, struct(
            settled_first AS starting_count,
            latest_listeners AS ending_count,
            latest_listeners - settled_first AS total_listener_delta,
            settled_growth AS total_pct_growth,
            settled_change / 100 AS average_listener_pct,
            settled_weeks AS weeks_tracked
        )) AS settled""",
        """if(series_weeks = 0, NULL, struct(
            series_weeks AS weeks_tracked,
            series_date AS series_start_date,
            latest_snapshot_date AS series_end_date,
            series_first AS starting_listeners,
            latest_listeners,
            latest_playcount,
            latest_listeners - series_first AS total_listener_delta,
            if(series_weeks > 1, series_growth, NULL) AS total_pct_growth,
            series_change AS avg_weekly_pct_change
        )) AS series""",
    )


def flatten_window(history: DataFrame, window: str) -> DataFrame:
    """Flatten one window struct of `artist_history` and drop the other two."""
    base_columns = (name for name in history.columns if name not in WINDOWS)
    return history.selectExpr(*base_columns, f"{window}.*")


def weekly_growth_by_size_band(steps: DataFrame) -> DataFrame:
    """Sum listeners per size band and `settled` date. New or missing artists affect the totals."""
    banded = steps.where("snapshot_date > first_run").withColumns(
        size_band_columns("first_listeners")
    )
    totals = aggregate(
        banded,
        ["snapshot_date", "size_band"],
        total_listeners="sum(listeners)",
        artist_count="count(*)",
    ).withColumn(
        "previous_total_listeners",
        F.expr(
            "lag(total_listeners) OVER (PARTITION BY size_band ORDER BY snapshot_date)"
        ),
    )
    return with_listener_changes(totals, "total_listeners", "previous_total_listeners")


def band_transitions(snapshots: DataFrame) -> DataFrame:
    """Count, per date, the artists whose listener count changed band since their last snapshot."""
    bands = snapshots.withColumns(size_band_columns("listeners")).selectExpr(
        "snapshot_date",
        f"lag(size_band) OVER {ARTIST_DATE_WINDOW} AS from_band",
        "size_band AS to_band",
        f"if(size_band_sort > lag(size_band_sort) OVER {ARTIST_DATE_WINDOW}, 'up', 'down') AS direction",
    )
    return aggregate(
        bands.where("from_band <> to_band"), bands.columns, artists="count(*)"
    )


def month_end_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per artist and calendar month, with the month's latest counts."""
    return aggregate(
        snapshots.withColumn("month_start", F.trunc("snapshot_date", "month")),
        ["artist_id", "month_start"],
        snapshots="count(*)",
        last_snapshot_date="max(snapshot_date)",
        listeners="max_by(listeners, snapshot_date)",
        playcount="max_by(playcount, snapshot_date)",
    )


def with_monthly_changes(monthly_snapshots: DataFrame) -> DataFrame:
    """Add the change since the artist's previous month with data to `month_end_snapshots`."""
    previous = F.expr(
        "lag(listeners) OVER (PARTITION BY artist_id ORDER BY month_start)"
    )
    with_previous = monthly_snapshots.withColumn("previous", previous)
    return with_listener_changes(with_previous, "listeners", "previous").drop(
        "previous"
    )
