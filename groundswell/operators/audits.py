"""Data quality audits of the volume, completeness and freshness of stored data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import (
    aggregate,
    combine_summaries,
    count_occurrences,
    union_all,
)
from groundswell.functions.names import name_key
from groundswell.operators.ranking import top_rows
from groundswell.operators.series import ARTIST_DATE_WINDOW

# The `warehouse_health` columns holding the artist count per size band, smallest band first.
_BAND_COUNT_COLUMNS = (
    "artists_lt10k",
    "artists_10k_50k",
    "artists_50k_100k",
    "artists_100k_250k",
    "artists_250k_500k",
    "artists_500k_1m",
    "artists_1m_plus",
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, in one scan per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stat_exprs = (
            f"""struct('{name}' AS column_name, count(*) AS row_count,
                       count(*) - count({name}) AS null_count,
                       count(DISTINCT {name}) AS distinct_count)"""
            for name in df.columns
        )
        summary = df.selectExpr(f"array({', '.join(stat_exprs)}) AS columns")
        return summary.selectExpr(f"'{table_name}' AS table_name", "inline(columns)")

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def count_table_changes(
    table_name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Diff two versions of a table by `id` into one row of prior, added and changed row counts."""
    row_struct = f"struct({', '.join(before.columns)})"
    joined = before.selectExpr("id", f"{row_struct} AS old").join(
        after.selectExpr("id", f"{row_struct} AS new"), "id", "full"
    )
    return joined.selectExpr(
        f"'{table_name}' AS table_name",
        "count(old) AS rows_before",
        "count_if(old IS NULL) AS rows_added",
        "count_if(old <> new) AS rows_changed",
    )


def find_duplicate_names(artists: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most duplicated artist names, each with the id that would survive a merge."""
    name_counts = aggregate(
        artists.withColumn("name_key", name_key("name")),
        ["name_key"],
        artist_count="count(*)",
        survivor_id="min(id)",
    )
    return top_rows(
        name_counts.where("artist_count > 1"), "artist_count", "name_key", limit
    )


def summarize_coverage(
    artists: DataFrame,
    charts: DataFrame,
    genre_artists: DataFrame,
    similarities: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Count the artists covered by each load, and the chart and snapshot rows per date."""
    per_artist = count_occurrences(
        "artist_id",
        stored=artists.select("id"),
        charts=charts.select("artist_id"),
        genres=genre_artists.select("artist_id"),
        outgoing=similarities.select("artist_id"),
        incoming=similarities.select("similar_artist_id"),
    )
    coverage = aggregate(
        per_artist.where("stored > 0"),
        [],
        measure_key="'all'",
        artists="count(*)",
        never_charted="count_if(charts = 0)",
        with_genre="count_if(genres > 0)",
        with_outgoing_edges="count_if(outgoing > 0)",
        only_edge_target="count_if(incoming > 0 AND charts + genres + outgoing = 0)",
    ).unpivot("measure_key", None, "measure", "total")
    per_date = (
        df.groupBy("snapshot_date")
        .count()
        .selectExpr(
            f"'{measure}' AS measure",
            "string(snapshot_date) AS measure_key",
            "count AS total",
        )
        for measure, df in {"chart_rows": charts, "snapshot_rows": snapshots}.items()
    )
    return union_all([*per_date, coverage])


def find_snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Find artists with missing or stale snapshots, or a cumulative counter that decreased."""
    # The array stays small: one element per run, regardless of the number of artists.
    run_dates = snapshots.selectExpr("sort_array(collect_set(snapshot_date))").scalar()
    deltas = snapshots.withColumn(
        "runs_left",
        F.size(run_dates) - F.array_position(run_dates, F.col("snapshot_date")),
    ).selectExpr(
        "artist_id",
        "runs_left",
        f"coalesce(lag(runs_left) OVER {ARTIST_DATE_WINDOW} - runs_left - 1, 0) AS gap",
        f"greatest(lag(listeners) OVER {ARTIST_DATE_WINDOW} - listeners, 0) AS listener_drop",
        f"lag(playcount) OVER {ARTIST_DATE_WINDOW} > playcount AS playcount_dropped",
    )
    return aggregate(
        deltas,
        ["artist_id"],
        missed_dates="sum(gap)",
        longest_gap="max(gap)",
        dates_behind="min(runs_left)",
        listener_drops="count_if(listener_drop > 0)",
        playcount_drops="count_if(playcount_dropped)",
        largest_listener_drop="max(listener_drop)",
    ).where("missed_dates + dates_behind + listener_drops + playcount_drops > 0")


def warehouse_health(
    profile: DataFrame,
    neighbours: DataFrame,
    snapshots: DataFrame,
    genres: DataFrame,
    genre_artists: DataFrame,
    series_start: date,
    as_of: date,
) -> DataFrame:
    """Return exactly one row of counts and dates. `days_since_snapshot` > 7 means a missed run."""
    in_series = f"snapshot_date >= DATE '{series_start}'"
    return combine_summaries(
        aggregate(
            profile,
            [],
            artists_total="count(*)",
            **{
                name: f"count_if(size_band_sort = {n})"
                for n, name in enumerate(_BAND_COUNT_COLUMNS, 1)
            },
            artists_with_profile="count(*)",
            artists_searchable="count_if(is_display_safe)",
            artists_redacted="count_if(NOT is_display_safe)",
        ),
        genre_artists.selectExpr("count(DISTINCT artist_id) AS artists_with_genre"),
        neighbours.selectExpr("count_if(rank = 1) AS artists_with_similar"),
        genres.selectExpr("count(*) AS genres_total"),
        snapshots.selectExpr("count(DISTINCT artist_id) AS artists_with_history"),
        aggregate(
            snapshots.groupBy("snapshot_date").count(),
            [],
            snapshot_rows="coalesce(sum(count), 0)",
            snapshot_dates="count(*)",
            first_snapshot_date="min(snapshot_date)",
            latest_snapshot_date="max(snapshot_date)",
            days_since_snapshot=f"datediff(DATE '{as_of}', max(snapshot_date))",
            weeks_in_series=f"count_if({in_series})",
            series_start_date=f"min(snapshot_date) FILTER (WHERE {in_series})",
        ),
    ).withColumn("built_at", F.current_timestamp())
