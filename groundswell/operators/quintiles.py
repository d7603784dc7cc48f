"""Compare growth across listener quintiles to test whether smaller artists grow faster."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from groundswell.frames import aggregate, union_all
from groundswell.functions.numeric import round_float
from groundswell.operators.ranking import exact_percentiles, with_ntile
from groundswell.operators.series import filter_series_window, series_endpoints
from groundswell.session import run_concurrently

QUINTILES = 5


def total_growth(snapshots: DataFrame, series_start: date) -> DataFrame:
    """Compute each artist's unrounded percentage `growth` over the series.

    Artists that started with 0 listeners are excluded.
    """
    return with_growth(series_endpoints(filter_series_window(snapshots, series_start)))


def with_growth(endpoints: DataFrame) -> DataFrame:
    """Compute `total_growth` from precomputed series endpoints."""
    return endpoints.where("starting_listeners > 0").selectExpr(
        "artist_id",
        "weeks_tracked",
        "starting_listeners",
        "latest_listeners",
        "100D * (latest_listeners - starting_listeners) / starting_listeners AS growth",
    )


def _with_quintile(artists: DataFrame, size_col: str, output_col: str) -> DataFrame:
    return with_ntile(artists, [size_col, "artist_id"], QUINTILES, output_col)


def growth_by_quintile(growth: DataFrame, min_weeks: Sequence[int]) -> DataFrame:
    """Summarize growth by starting-listener quintile for each threshold in `min_weeks`.

    Bucketing by the starting count prevents growth from influencing an artist's quintile.
    """

    def assign_quintiles(weeks: int) -> DataFrame:
        eligible = growth.where(f"weeks_tracked >= {weeks}").selectExpr(
            f"{weeks} AS min_weeks", "artist_id", "starting_listeners", "growth"
        )
        return _with_quintile(eligible, "starting_listeners", "listener_quintile")

    quintile_jobs = (
        partial(assign_quintiles, weeks) for weeks in sorted(set(min_weeks))
    )
    artists = union_all(run_concurrently(growth.sparkSession, quintile_jobs))
    group_cols = ["min_weeks", "listener_quintile"]
    summary = aggregate(
        artists,
        group_cols,
        artists="count(*)",
        band_min="min(starting_listeners)",
        band_max="max(starting_listeners)",
        avg_pct_growth=round_float("avg(growth)"),
    )
    percentiles = exact_percentiles(
        artists, group_cols, "growth", median=50, p90=90
    ).select(
        *group_cols,
        round_float("median").alias("median_pct_growth"),
        round_float("p90").alias("p90_pct_growth"),
    )
    return summary.join(percentiles, group_cols)


def quintile_migration(growth: DataFrame, min_weeks: int) -> DataFrame:
    """Return the artist count and median growth for each pair of starting and latest quintile."""
    eligible = growth.where(f"weeks_tracked >= {min_weeks}")
    with_start_quintile = _with_quintile(
        eligible, "starting_listeners", "start_quintile"
    )
    with_both_quintiles = _with_quintile(
        with_start_quintile, "latest_listeners", "latest_quintile"
    )
    group_cols = ["start_quintile", "latest_quintile"]
    medians = exact_percentiles(
        with_both_quintiles, group_cols, "growth", median_pct_growth=50
    )
    return medians.withColumnRenamed("group_rows", "artists")
