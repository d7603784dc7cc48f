"""Classify listener growth as a one-off spike, sustained acceleration or steady."""

from itertools import pairwise

from pyspark.sql import DataFrame

from groundswell.frames import aggregate
from groundswell.functions.numeric import sorted_percentile
from groundswell.operators.series import ARTIST_DATE_WINDOW

# Acceleration requires a positive, strictly increasing pace over this many most recent intervals.
RISING_STEPS = 4

# A spike's peak pace must exceed these multiples of both the median pace and the latest pace.
SPIKE_TO_MEDIAN_RATIO = 5
SPIKE_TO_LAST_RATIO = 2


def classify_growth_patterns(snapshots: DataFrame, min_weeks: int) -> DataFrame:
    """Label artists with at least `min_weeks` snapshots as 'accelerating', 'spike' or 'steady'.

    Pace is the listener gain between consecutive snapshots, normalized to seven days so that a
    missed week does not look like a spike.
    """
    paces = snapshots.selectExpr(
        "artist_id",
        "snapshot_date",
        f"""7D * (listeners - lag(listeners) OVER {ARTIST_DATE_WINDOW})
            / datediff(snapshot_date, lag(snapshot_date) OVER {ARTIST_DATE_WINDOW}) AS pace""",
    ).where("pace IS NOT NULL")
    paces_by_date_sql = "sort_array(collect_list(struct(snapshot_date, pace)))"
    pace_stats = (
        aggregate(paces, ["artist_id"], steps=paces_by_date_sql)
        .where(f"size(steps) + 1 >= {min_weeks}")
        .selectExpr(
            "*", "reverse(steps.pace) AS newest", "sort_array(steps.pace) AS sorted"
        )
        .withColumn("median_pace", sorted_percentile("sorted", 50))
        .selectExpr("*", "array_max(sorted) AS peak_pace", "newest[0] AS last_pace")
    )
    recent_paces = [*(f"get(newest, {offset})" for offset in range(RISING_STEPS)), "0"]
    is_accelerating = " AND ".join(
        f"{later} > {earlier}" for later, earlier in pairwise(recent_paces)
    )
    return pace_stats.selectExpr(
        "artist_id",
        "steps[int(array_position(steps.pace, peak_pace)) - 1].snapshot_date AS peak_date",
        "peak_pace",
        "median_pace",
        "last_pace",
        f"""CASE WHEN {is_accelerating} THEN 'accelerating'
                 WHEN peak_pace > {SPIKE_TO_MEDIAN_RATIO} * greatest(median_pace, 1)
                      AND peak_pace > {SPIKE_TO_LAST_RATIO} * last_pace THEN 'spike'
                 ELSE 'steady'
            END AS pattern""",
    )
