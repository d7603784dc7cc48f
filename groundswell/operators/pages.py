"""Denormalized artist page data, as one nested document per artist."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.operators.cohorts import (
    MIN_TREND_WEEKS,
    QUARTILES,
    compare_to_cohort,
    compare_to_peers,
)
from groundswell.operators.lookups import mask_blocked_search_keys
from groundswell.operators.validation import COMPARISONS

COMPARISON_POINT = (
    "snapshot_date",
    "week_number",
    "listeners",
    "listeners_indexed",
    "artist_count",
    *QUARTILES,
    "band",
)


def _collect_sorted_sql(
    columns: Sequence[str], first: str, condition: str = "true"
) -> str:
    """Return SQL that collects rows matching `condition` as structs sorted by column `first`."""
    fields = ", ".join(
        [first, *(name for name in columns if name not in ("artist_id", first))]
    )
    return f"sort_array(collect_list(struct({fields})) FILTER (WHERE {condition}))"


def build_artist_pages(
    profile_df: DataFrame,
    timeseries_df: DataFrame,
    neighbours_df: DataFrame,
    cohorts_df: DataFrame,
) -> DataFrame:
    """Build one document per profile, with its time series, neighbours and three comparisons.

    Arrays are sorted and never null. The date range and the neighbour limit bound their lengths.
    """
    artist_ids_df = profile_df.select("artist_id")
    key_cols = ["artist_id"]
    series_df = aggregate(
        timeseries_df.where("artist_id IS NOT NULL"),
        key_cols,
        series=_collect_sorted_sql(timeseries_df.columns, "snapshot_date"),
    )
    # Explode the aggregated arrays to reuse their shuffle and stay partitioned by artist.
    weekly_df = series_df.selectExpr("artist_id", "inline(series)")
    cohort_requests_df = artist_ids_df.selectExpr(
        "*", "explode(array('genre', 'size_band')) AS vs"
    )
    collect_points_sql = partial(_collect_sorted_sql, COMPARISON_POINT, "snapshot_date")
    pages_df = mask_blocked_search_keys(profile_df).selectExpr(
        "artist_id", "struct(*) AS profile"
    )
    for section_df in (
        series_df,
        aggregate(
            neighbours_df,
            key_cols,
            neighbours=_collect_sorted_sql(neighbours_df.columns, "rank"),
        ),
        aggregate(
            compare_to_cohort(cohort_requests_df, profile_df, weekly_df, cohorts_df),
            key_cols,
            vs_genre=collect_points_sql("vs = 'genre'"),
            vs_size_band=collect_points_sql("vs = 'size_band'"),
        ),
        aggregate(
            compare_to_peers(artist_ids_df, neighbours_df, weekly_df),
            key_cols,
            vs_similar=collect_points_sql(),
        ),
    ):
        pages_df = pages_df.join(section_df, key_cols, "left")
    comparison_exprs = (
        f"""struct(array_max(vs_{comparison}.median_indexed) IS NOT NULL AS cohort_available,
                   coalesce(vs_{comparison}, array()) AS points) AS {comparison}"""
        for comparison in COMPARISONS
    )
    return pages_df.selectExpr(
        "profile",
        f"coalesce(array_size(series), 0) < {MIN_TREND_WEEKS} AS insufficient_data",
        "coalesce(series, array()) AS series",
        "coalesce(neighbours, array()) AS neighbours",
        f"struct({', '.join(comparison_exprs)}) AS comparisons",
    )
