"""Growth analysis queries, either exact or approximate with a stated error bound."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.operators import estimates, patterns, series
from groundswell.plans import findings
from groundswell.queries.context import (
    EXAMPLE_SITE_PARAMETERS,
    open_models,
    parameters,
    read,
    create_scratch_warehouse,
)
from groundswell.sources.schemas import STORED_TABLE_SCHEMAS


def growth_by_listener_quintile(spark: SparkSession, location: str) -> DataFrame:
    """Return growth by listener quintile, for all artists and for those with six weeks of data."""
    return findings.growth_by_listener_quintile(open_models(spark, location))


def quintile_migration(spark: SparkSession, location: str) -> DataFrame:
    """Show how fast growers shift up when quintiles use latest instead of starting listeners."""
    return findings.quintile_migration(open_models(spark, location))


def band_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Return mean listeners and plays per listener for each size band."""
    return findings.band_engagement(open_models(spark, location))


def band_listener_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return exact percentiles of current listeners for each size band."""
    return findings.band_listener_percentiles(open_models(spark, location))


def band_ratio_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return exact quartiles of plays per listener for each size band."""
    return findings.band_ratio_percentiles(open_models(spark, location))


def band_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean, median and 90th percentile of total growth for each size band."""
    return findings.band_growth(open_models(spark, location))


def top_small_growers(spark: SparkSession, location: str) -> DataFrame:
    """Return the 25 fastest-growing small artists, with their raw names."""
    return findings.top_small_growers(open_models(spark, location))


def genre_growth_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank genres by median growth, from slowest to fastest."""
    return findings.genre_growth_ranking(open_models(spark, location))


def chart_depth_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Summarize similarity coverage, listeners and growth by chart depth, including uncharted."""
    return findings.chart_depth_breakdown(open_models(spark, location))


def country_growth(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the growth of each country's top artists."""
    return findings.country_growth(open_models(spark, location))


def cross_band_links_vs_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compare small artists' growth by their number of similarity links to larger artists."""
    return findings.cross_band_links_vs_growth(open_models(spark, location))


def size_growth_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Return the rank correlation between starting listeners and growth, overall and per genre."""
    return findings.size_growth_correlation(open_models(spark, location))


def publish_findings(spark: SparkSession, location: str) -> DataFrame:
    """Publish all thirteen analyses with site-specific settings and return one row per cell."""
    warehouse = create_scratch_warehouse(spark, location, *STORED_TABLE_SCHEMAS)
    findings.publish_findings(warehouse, parameters(EXAMPLE_SITE_PARAMETERS).settings)
    return findings.unpivot_findings(warehouse)


def weekly_band_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Count the artists whose listener count moved into another size band on each date."""
    return series.band_transitions(read(spark, location, "artist_snapshots"))


def growth_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Classify each artist's time series as a one-off spike, acceleration or steady growth."""
    snapshots = series.filter_series_window(
        read(spark, location, "artist_snapshots"), parameters().settings.series_start
    )
    return patterns.classify_growth_patterns(snapshots, parameters().settings.min_weeks)


def approx_growth_quintiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate growth by size quintile using sketches, for datasets too large to sort."""
    growth = findings.total_growth(open_models(spark, location))
    return estimates.approx_growth_quintiles(growth, parameters().settings.min_weeks)


def approx_band_distributions(spark: SparkSession, location: str) -> DataFrame:
    """Estimate weekly percentiles of listeners and plays per listener, by band and overall."""
    return estimates.approx_band_distributions(
        read(spark, location, "artist_snapshots")
    )


def approx_listener_percentile(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each artist's listener percentile, accurately enough for display."""
    return estimates.approx_listener_percentile(
        read(spark, location, "artist_snapshots")
    )
