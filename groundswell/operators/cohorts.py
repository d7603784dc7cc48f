"""Artist cohorts, and comparisons of an artist's time series with a cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.numeric import (
    from_hundredths,
    to_hundredths,
    sorted_percentile,
)
from groundswell.operators.ranking import exact_percentiles
from groundswell.operators.skew import fits_broadcast, lookup_join
from groundswell.sources.scratch import materialize

QUARTILES = {"p25_indexed": 25, "median_indexed": 50, "p75_indexed": 75}

# A series with fewer data points than this is flagged as too short to show a trend.
MIN_TREND_WEEKS = 3

_ARTIST_SERIES_COLUMNS = (
    "snapshot_date",
    "week_number",
    "listeners",
    "listeners_indexed",
)


def fixed_panel(profile: DataFrame) -> DataFrame:
    """Return the artists present on the first date of the time series.

    Artists added later start at an index of 100 and would bias every cohort towards that value.
    """
    first_date = profile.selectExpr("min(series_start_date)").scalar()
    return profile.where(F.col("series_start_date") == first_date)


def explode_cohorts(panel: DataFrame) -> DataFrame:
    """Explode each row into its cohorts: all artists, its `size_band` and its `primary_genre`."""
    return panel.selectExpr(
        "*",
        """stack(3, 'all', 'all', 'size_band', size_band, 'genre', primary_genre)
           AS (cohort_type, cohort_key)""",
    ).where("cohort_key IS NOT NULL")


def cohort_weekly(
    profile: DataFrame, timeseries: DataFrame, min_size: int
) -> DataFrame:
    """Compute indexed listener quartiles per cohort and date with `min_size`+ panel members."""
    panel = fixed_panel(profile).select("artist_id", "size_band", "primary_genre")
    measures = explode_cohorts(timeseries.join(panel, "artist_id")).selectExpr(
        "cohort_type",
        "cohort_key",
        "snapshot_date",
        "stack(2, true, listeners_indexed, false, listener_pct_change) AS (is_index, figure)",
    )
    grain = ["cohort_type", "cohort_key", "snapshot_date"]
    quartiles = exact_percentiles(
        measures, [*grain, "is_index"], to_hundredths("figure"), **QUARTILES
    )
    weekly_stats = aggregate(
        quartiles.where(f"group_rows >= {min_size}").repartition(
            "cohort_type", "cohort_key"
        ),
        grain,
        artist_count="max(group_rows)",
        **{
            name: from_hundredths(f"max(if(is_index, {name}, NULL))")
            for name in QUARTILES
        },
        median_pct_change=from_hundredths("max(if(is_index, NULL, median_indexed))"),
    )
    return weekly_stats.selectExpr(
        *grain,
        "row_number() OVER (PARTITION BY cohort_type, cohort_key ORDER BY snapshot_date)"
        " AS week_number",
        "artist_count",
        *QUARTILES,
        "median_pct_change",
    )


def compare_to_cohort(
    wanted: DataFrame, profile: DataFrame, timeseries: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Compare each (artist_id, vs) in `wanted` with its 'genre' or 'size_band' cohort by date."""
    cohort_keys = wanted.join(profile, "artist_id").selectExpr(
        "artist_id", "vs", "if(vs = 'genre', primary_genre, size_band) AS cohort_key"
    )
    weekly = cohort_keys.join(
        timeseries.select("artist_id", *_ARTIST_SERIES_COLUMNS), "artist_id"
    )
    quartiles = cohorts.selectExpr(
        "cohort_type AS vs", "cohort_key", "snapshot_date", "artist_count", *QUARTILES
    )
    # A broadcast join scans the weekly rows only once and keeps them partitioned by artist.
    joined = lookup_join(
        weekly if fits_broadcast(quartiles) else materialize(weekly),
        quartiles,
        ["vs", "cohort_key", "snapshot_date"],
        spread_by=["artist_id"],
        how="left",
    )
    return _add_comparison_columns(joined, ["artist_id", "vs"])


def compare_to_peers(
    wanted: DataFrame, neighbours: DataFrame, timeseries: DataFrame
) -> DataFrame:
    """Compare each artist_id in `wanted` with the quartiles of its `neighbours` by date.

    Series are shuffled as one array per artist instead of one row per week. The number of dates
    bounds each array's size, and the neighbour limit bounds how many are merged per artist.
    """
    series = aggregate(
        timeseries.withColumn("index", to_hundredths("listeners_indexed")),
        ["artist_id"],
        own=f"collect_list(struct({', '.join(_ARTIST_SERIES_COLUMNS)}))",
        points="collect_list(struct(snapshot_date, index))",
    )
    # Each series is replicated per peer, and two flat arrays are smaller than an array of structs.
    peer_series = lookup_join(
        neighbours.select("artist_id", "similar_artist_id").join(wanted, "artist_id"),
        series.selectExpr(
            "artist_id AS similar_artist_id", "points.snapshot_date", "points.index"
        ),
        ["similar_artist_id"],
        spread_by=["artist_id"],
        keys_like=neighbours,
    )
    peer_points = aggregate(
        peer_series.repartition("artist_id"),
        ["artist_id"],
        pool="sort_array(flatten(collect_list(arrays_zip(snapshot_date, index))))",
    )
    # `pool` is sorted by date and then by index, so each date's values form one sorted slice.
    weekly = (
        series.join(wanted, "artist_id")
        .join(peer_points, "artist_id", "left")
        .selectExpr(
            "artist_id", "own", "pool.snapshot_date AS dates", "pool.index AS indexes"
        )
        .selectExpr("*", "reverse(dates) AS dates_backward")
        .selectExpr("*", "inline(own)")
        .selectExpr(
            "*",
            "nullif(array_position(dates, snapshot_date), 0) AS first",
            "size(dates) + 1 - array_position(dates_backward, snapshot_date) AS last",
        )
        .selectExpr("*", "last - first + 1 AS artist_count")
        .selectExpr(
            "*", "array_compact(slice(indexes, int(first), int(artist_count))) AS known"
        )
        .withColumns(
            {
                name: F.round(sorted_percentile("known", p)) / 100
                for name, p in QUARTILES.items()
            }
        )
    )
    return _add_comparison_columns(weekly, ["artist_id"])


def _add_comparison_columns(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the interquartile range (`band`) and the data availability flags for each `key`."""
    window = f"(PARTITION BY {', '.join(key)})"
    iqr = from_hundredths("(p75_indexed - p25_indexed) * 100")
    return df.withColumn("band", iqr).selectExpr(
        *key,
        *_ARTIST_SERIES_COLUMNS,
        "artist_count",
        *QUARTILES,
        "band",
        f"count(median_indexed) OVER {window} > 0 AS cohort_available",
        f"count(*) OVER {window} < {MIN_TREND_WEEKS} AS insufficient_data",
    )
