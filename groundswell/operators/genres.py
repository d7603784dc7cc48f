"""Artist genre memberships and per-genre metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.bands import FIRST_LARGE_BAND
from groundswell.functions.numeric import (
    from_hundredths,
    to_hundredths,
    mean_of_counts,
    mean_of_rounded,
    round_float,
)
from groundswell.operators.ranking import exact_percentiles, number_rows
from groundswell.operators.skew import lookup_join


def genre_members(genre_artists: DataFrame, genres: DataFrame) -> DataFrame:
    """Join the staged genre memberships to their genre names."""
    return lookup_join(
        genre_artists.select("genre_id", "artist_id", "rank_in_genre"),
        genres.select("genre_id", "genre"),
        ["genre_id"],
        spread_by=["artist_id"],
    )


def artist_genres(members: DataFrame) -> DataFrame:
    """Collect each artist's `genres` in rank order, with the top-ranked one as `primary_genre`."""
    return aggregate(
        members,
        ["artist_id"],
        genres="sort_array(collect_list(struct(rank_in_genre, genre))).genre",
        primary_genre="min(struct(rank_in_genre, genre)).genre",
    )


def genre_stats(members: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Aggregate audience and engagement per genre. An artist counts towards all of its genres."""
    return aggregate(
        members.join(lifetime, "artist_id"),
        ["genre_id", "genre"],
        artist_count="count(*)",
        avg_listeners=mean_of_counts("latest_listeners", places=0),
        avg_plays_per_listener=round_float(
            "avg(try_divide(latest_playcount, latest_listeners))"
        ),
        large_count=f"count_if(size_band_sort >= {FIRST_LARGE_BAND})",
        small_count=f"count_if(size_band_sort < {FIRST_LARGE_BAND})",
    )


def genre_growth(
    members: DataFrame, artist_growth: DataFrame, min_weeks: int, min_artists: int
) -> DataFrame:
    """Aggregate growth for genres with at least `min_artists` members tracked for `min_weeks`."""
    artists = members.join(
        artist_growth.where(f"weeks_tracked >= {min_weeks}"), "artist_id"
    )
    means = aggregate(
        artists,
        ["genre"],
        artist_count="count(*)",
        avg_total_pct_growth=mean_of_rounded("total_pct_growth"),
        avg_weekly_pct_change=round_float("avg(average_listener_pct)"),
        avg_listeners=mean_of_counts("ending_count", places=2),
    ).where(f"artist_count >= {min_artists}")
    medians = exact_percentiles(
        artists, ["genre"], to_hundredths("total_pct_growth"), median=50
    )
    return means.join(medians, "genre").select(
        "genre",
        "artist_count",
        "avg_total_pct_growth",
        from_hundredths("median").alias("median_total_pct_growth"),
        "avg_weekly_pct_change",
        "avg_listeners",
    )


def genre_overview(stats: DataFrame, growth: DataFrame) -> DataFrame:
    """Left join the growth metrics onto the output of `genre_stats`."""
    growth_metrics = growth.selectExpr(
        "genre",
        "avg_total_pct_growth",
        "median_total_pct_growth",
        "avg_weekly_pct_change AS growth_avg_weekly_pct_change",
    )
    return stats.join(growth_metrics, "genre", "left").selectExpr(
        "genre_id",
        "genre",
        "artist_count",
        "avg_listeners",
        "avg_plays_per_listener",
        "small_count",
        "large_count",
        *growth_metrics.columns[1:],
    )


def rank_by_growth(growth: DataFrame) -> DataFrame:
    """Rank the rows of `genre_growth` by median growth in ascending order."""
    order_by = [F.asc_nulls_last("median_total_pct_growth"), "genre"]
    return number_rows(growth, order_by, "rank").frame.selectExpr(
        "int(rank)", *growth.columns
    )
