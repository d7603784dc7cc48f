"""Audience and growth metrics by size band, chart depth, country and similarity links.

The `lifetime`, `settled` and `series` arguments have one row per artist, with metrics for the
corresponding time window; see `operators.series`.
"""

from collections.abc import Sequence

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
from groundswell.operators.cohorts import explode_cohorts
from groundswell.operators.ranking import exact_percentiles, mid_ranks, top_rows
from groundswell.operators.similarity import with_larger_neighbours
from groundswell.sources.scratch import materialize

# Maps each chart depth bucket to its last page. Later pages fall into '1751+'.
CHART_DEPTHS = {"1-250": 250, "251-750": 750, "751-1250": 1250, "1251-1750": 1750}

_PLAYS_PER_LISTENER = "try_divide(latest_playcount, latest_listeners)"


def band_engagement(lifetime: DataFrame) -> DataFrame:
    """Compute mean listeners and plays per listener by size band, weighting artists equally."""
    return aggregate(
        lifetime,
        ["size_band"],
        avg_plays_per_listener=round_float(f"avg({_PLAYS_PER_LISTENER})"),
        avg_listeners=mean_of_counts("latest_listeners", places=0),
        artists="count(*)",
    )


def band_listener_percentiles(lifetime: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latest listener count by size band."""
    return exact_percentiles(
        lifetime,
        ["size_band"],
        "latest_listeners",
        p25_listeners=25,
        median_listeners=50,
        p75_listeners=75,
        p90_listeners=90,
    ).drop("group_rows")


def band_ratio_percentiles(lifetime: DataFrame) -> DataFrame:
    """Compute exact quartiles of plays per listener by size band."""
    quartiles = {"p25_ratio": 25, "median_ratio": 50, "p75_ratio": 75}
    ratios = exact_percentiles(
        lifetime, ["size_band"], F.expr(_PLAYS_PER_LISTENER), **quartiles
    )
    return ratios.select(
        "size_band", *(round_float(name).alias(name) for name in quartiles)
    )


def _growth_distribution(
    artists: DataFrame, group_cols: Sequence[str], suffix: str, **count_exprs: str
) -> DataFrame:
    """Compute `count_exprs` and the mean, median and p90 of `total_pct_growth` per group."""
    means = aggregate(
        artists,
        group_cols,
        **count_exprs,
        **{f"avg_{suffix}": mean_of_rounded("total_pct_growth")},
    )
    percentiles = exact_percentiles(
        artists, group_cols, to_hundredths("total_pct_growth"), median=50, p90=90
    )
    rounded_cols = (
        from_hundredths(name).alias(f"{name}_{suffix}") for name in ("median", "p90")
    )
    return means.join(percentiles.select(*group_cols, *rounded_cols), list(group_cols))


def band_growth(settled: DataFrame, min_weeks: int) -> DataFrame:
    """Summarize the distribution of total growth by size band."""
    return _growth_distribution(
        settled.where(f"weeks_tracked >= {min_weeks}"),
        ["size_band", "size_band_sort"],
        "pct_growth",
        artist_count="count(*)",
    )


def country_growth(
    settled: DataFrame, country_artists: DataFrame, countries: DataFrame, min_weeks: int
) -> DataFrame:
    """Summarize the distribution of worldwide growth for the artists listed in each country."""
    listing_counts = aggregate(country_artists, ["artist_id"], listings="count(*)")
    artists = (
        settled.where(f"weeks_tracked >= {min_weeks}")
        .join(listing_counts, "artist_id")
        .join(country_artists, "artist_id")
    )
    growth_stats = _growth_distribution(
        artists,
        ["country_id"],
        "total_pct_growth",
        artist_count="count(*)",
        exclusive_count="count_if(listings = 1)",
    )
    country_names = countries.selectExpr("id AS country_id", "country")
    return country_names.join(growth_stats, "country_id").drop("country_id")


def fastest_growing_small_artists(
    settled: DataFrame, min_weeks: int, limit: int, min_listeners: int = 5000
) -> DataFrame:
    """Return the fastest-growing small artists that started above `min_listeners`, with `rank`."""
    candidates = settled.where(
        f"size_band_sort < {FIRST_LARGE_BAND} AND weeks_tracked >= {min_weeks}"
        f" AND starting_count > {min_listeners}"
    )
    return top_rows(candidates, "total_pct_growth", "artist_id", limit)


def chart_depth_breakdown(
    series: DataFrame, positions: DataFrame, similarities: DataFrame
) -> DataFrame:
    """Summarize similarity coverage, listeners and growth by the bucket of the best chart page.

    Artists that never charted are included as 'unranked'.
    """
    when_clauses = " ".join(
        f"WHEN min_page <= {page} THEN '{name}'" for name, page in CHART_DEPTHS.items()
    )
    edge_sources = similarities.selectExpr("artist_id", "true AS has_edges").distinct()
    artists = materialize(
        series.join(positions, "artist_id", "left")
        .join(edge_sources, "artist_id", "left")
        .selectExpr(
            f"CASE WHEN min_page IS NULL THEN 'unranked' {when_clauses} ELSE '1751+' END AS depth",
            "has_edges",
            "latest_listeners",
            "total_pct_growth",
        )
    )
    coverage = aggregate(
        artists,
        ["depth"],
        artists="count(*)",
        with_edges="count(has_edges)",
        edge_share="count(has_edges) / count(*)",
    )
    listeners = exact_percentiles(
        artists, ["depth"], "latest_listeners", median_listeners=50
    )
    growth = exact_percentiles(
        artists, ["depth"], "total_pct_growth", median_pct_growth=50
    )
    return coverage.join(listeners, "depth").join(growth, "depth").drop("group_rows")


def cross_band_links_vs_growth(
    series: DataFrame, similarities: DataFrame, min_weeks: int
) -> DataFrame:
    """Summarize the growth of small artists by the number of larger artists they are linked to."""
    small_artists = series.where(
        f"size_band_sort < {FIRST_LARGE_BAND} AND weeks_tracked >= {min_weeks}"
        " AND total_pct_growth IS NOT NULL"
    )
    group_cols = ["size_band", "larger_neighbours"]
    artists = materialize(
        with_larger_neighbours(small_artists, similarities, series).select(
            *group_cols, "total_pct_growth"
        )
    )
    means = aggregate(
        artists, group_cols, artists="count(*)", avg_pct_growth="avg(total_pct_growth)"
    )
    medians = exact_percentiles(
        artists, group_cols, "total_pct_growth", median_pct_growth=50
    )
    return means.join(medians, group_cols).drop("group_rows")


def size_growth_correlation(
    profile: DataFrame, min_weeks: int, min_cohort_size: int
) -> DataFrame:
    """Compute Spearman's rho between starting listeners and growth, overall and by primary genre."""
    tracked = profile.where(
        f"weeks_tracked >= {min_weeks} AND total_pct_growth IS NOT NULL"
    )
    artists = explode_cohorts(tracked).where("cohort_type <> 'size_band'")
    cohort_expr = "concat(cohort_type, ':', cohort_key)"
    size_ranks = mid_ranks(artists, "starting_listeners", x=cohort_expr)
    growth_ranks = mid_ranks(artists, "total_pct_growth", y=cohort_expr)
    return aggregate(
        growth_ranks.add_to(size_ranks.add_to(artists, "artist_id"), "artist_id"),
        ["cohort_type", "cohort_key"],
        artists="count(*)",
        correlation="""if(min(x) = max(x) OR min(y) = max(y), NULL,
                          covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))""",
    ).where(f"artists >= {min_cohort_size}")
