"""Artist leaderboards by percentage growth, listener gain and listener count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.operators.ranking import top_per_group

# Maps each leaderboard name to the profile column it ranks by.
BOARD_METRICS = {
    "fastest_growing_pct": "total_pct_growth",
    "biggest_listener_gain": "total_listener_delta",
    "most_listeners": "latest_listeners",
}


def leaderboard_candidates(profile: DataFrame, min_listeners: int) -> DataFrame:
    """Return display-safe artists tracked for the full window, so all cover the same weeks.

    The minimum starting listener count prevents a few new listeners from producing a top rank.
    """
    max_weeks_tracked = profile.selectExpr("max(weeks_tracked)").scalar()
    return profile.where(
        "is_display_safe AND total_pct_growth IS NOT NULL"
        f" AND starting_listeners >= {min_listeners}"
    ).where(F.col("weeks_tracked") == max_weeks_tracked)


def expand_leaderboard_scopes(candidates_df: DataFrame) -> DataFrame:
    """Expand each candidate to one row per metric and scope (overall and its size band)."""
    stack_args = ", ".join(
        f"'{board}', double({metric})" for board, metric in BOARD_METRICS.items()
    )
    return candidates_df.selectExpr(
        "*", "explode(array('all', size_band)) AS slice_key"
    ).selectExpr(
        "*", f"stack({len(BOARD_METRICS)}, {stack_args}) AS (slice_type, metric_value)"
    )


def leaderboards(
    profile: DataFrame, artist_genres_df: DataFrame, min_listeners: int, size: int
) -> DataFrame:
    """Return the top `size` artists per leaderboard, joining genres only to those rows."""
    entries_df = expand_leaderboard_scopes(
        leaderboard_candidates(profile, min_listeners)
    )
    group_cols = ["slice_type", "slice_key"]
    top_df = top_per_group(entries_df, group_cols, "metric_value DESC, artist_id", size)
    return top_df.join(artist_genres_df, "artist_id", "left").selectExpr(
        *group_cols,
        "rank",
        "metric_value",
        "artist_id",
        "slug",
        "display_name",
        "size_band",
        "primary_genre",
        "latest_listeners",
        "total_listener_delta",
        "total_pct_growth",
        "weeks_tracked",
    )
