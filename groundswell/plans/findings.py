"""The study's analyses, and the job that publishes their results together."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from groundswell.frames import union_all
from groundswell.functions.numeric import round_float
from groundswell.operators import breakdowns, genres, quintiles, series
from groundswell.plans.models import FreshModels, Models
from groundswell.session import run_concurrently
from groundswell.settings import Settings
from groundswell.sources.scratch import materialize, scratch_scope
from groundswell.sources.warehouse import Replace, TableState, Upsert, Warehouse

# Metadata table with one row per published analysis and the date range of its input data.
FINDINGS = "findings"

TOP_GROWERS_LIMIT = 25


@dataclass(frozen=True)
class Analysis:
    """An analysis function and the key columns that identify its result rows."""

    run: Callable[[Models], DataFrame]
    key: Sequence[str]


ANALYSES: dict[str, Analysis] = {}


def _register_analysis(*key_columns: str) -> Callable:
    def register(func: Callable[[Models], DataFrame]) -> Callable[[Models], DataFrame]:
        ANALYSES[func.__name__] = Analysis(func, key_columns)
        return func

    return register


def total_growth(models: Models) -> DataFrame:
    """Compute each artist's unrounded growth, reading only snapshots in the series date range."""
    snapshots = models.tables.read("artist_snapshots")
    return quintiles.total_growth(snapshots, models.settings.series_start)


def _lifetime_endpoints(models: Models) -> DataFrame:
    return series.endpoints_with_size_band(models.tables.read("artist_snapshots"))


@_register_analysis("min_weeks", "listener_quintile")
def growth_by_listener_quintile(models: Models) -> DataFrame:
    """Compute growth per size quintile, for all artists and those tracked at least `min_weeks`."""
    growth = materialize(total_growth(models))
    return quintiles.growth_by_quintile(growth, sorted({1, models.settings.min_weeks}))


@_register_analysis("start_quintile", "latest_quintile")
def quintile_migration(models: Models) -> DataFrame:
    """Summarize artist transitions from their starting to their latest listener quintile."""
    return quintiles.quintile_migration(total_growth(models), models.settings.min_weeks)


@_register_analysis("cohort_type", "cohort_key")
def size_growth_correlation(models: Models) -> DataFrame:
    """Compute the rank correlation of starting listeners with growth, overall and per genre."""
    return breakdowns.size_growth_correlation(
        models.series_with_genres,
        models.settings.min_weeks,
        models.settings.min_cohort_size,
    )


@_register_analysis("size_band", "larger_neighbours")
def cross_band_links_vs_growth(models: Models) -> DataFrame:
    """Summarize the growth of smaller artists by their number of links to larger artists."""
    return breakdowns.cross_band_links_vs_growth(
        models.series_growth,
        models.tables.read("artist_similarities"),
        models.settings.min_weeks,
    )


@_register_analysis("depth")
def chart_depth_breakdown(models: Models) -> DataFrame:
    """Summarize similarity coverage, listeners and growth by chart depth."""
    return breakdowns.chart_depth_breakdown(
        models.series_growth,
        models.chart_positions,
        models.tables.read("artist_similarities"),
    )


@_register_analysis("size_band")
def band_engagement(models: Models) -> DataFrame:
    """Compute mean listeners and plays per listener for each size band."""
    return breakdowns.band_engagement(_lifetime_endpoints(models))


@_register_analysis("size_band")
def band_listener_percentiles(models: Models) -> DataFrame:
    """Compute percentiles of current listeners for each size band."""
    return breakdowns.band_listener_percentiles(_lifetime_endpoints(models))


@_register_analysis("size_band")
def band_ratio_percentiles(models: Models) -> DataFrame:
    """Compute quartiles of plays per listener for each size band."""
    return breakdowns.band_ratio_percentiles(_lifetime_endpoints(models))


@_register_analysis("size_band")
def band_growth(models: Models) -> DataFrame:
    """Summarize the distribution of total growth for each size band."""
    return breakdowns.band_growth(models.settled_growth, models.settings.min_weeks)


@_register_analysis("snapshot_date", "size_band")
def weekly_growth_by_size_band(models: Models) -> DataFrame:
    """Return the weekly listener totals for each size band."""
    return models.weekly_growth_by_size_band


@_register_analysis("rank")
def top_small_growers(models: Models) -> DataFrame:
    """Return the fastest-growing small artists, with their raw (unmasked) names."""
    growth_summary = models.artist_growth_summary
    return (
        breakdowns.fastest_growing_small_artists(
            growth_summary, models.settings.min_weeks, TOP_GROWERS_LIMIT
        )
        .withColumn("avg_weekly_pct_change", round_float("average_listener_pct"))
        .selectExpr(
            "rank",
            "artist_id",
            "artist_name",
            "min_page",
            "starting_count AS listeners_start",
            "ending_count AS listeners_latest",
            "total_listener_delta",
            "total_pct_growth",
            "avg_weekly_pct_change",
            "weeks_tracked",
        )
    )


@_register_analysis("genre")
def genre_growth_ranking(models: Models) -> DataFrame:
    """Rank genres by median growth, from slowest to fastest."""
    return genres.rank_by_growth(models.genre_growth)


@_register_analysis("country")
def country_growth(models: Models) -> DataFrame:
    """Summarize the growth of the artists that are popular in each country."""
    country_artists = models.tables.read("country_artists")
    countries = models.tables.read("countries")
    min_weeks = models.settings.min_weeks
    return breakdowns.country_growth(
        models.settled_growth, country_artists, countries, min_weeks
    )


def publish_findings(
    warehouse: Warehouse, settings: Settings, names: Sequence[str] = tuple(ANALYSES)
) -> None:
    """Publish each named analysis as `findings_<name>`, all in a single commit.

    All results are derived from the same version of the stored tables. Published models are never
    used, because they may be stale or built with different settings.
    """
    if unknown_names := set(names) - set(ANALYSES):
        raise ValueError(f"unknown analyses: {sorted(unknown_names)}")
    settings.checked_blocklist()
    models, names = FreshModels(warehouse, settings), sorted(set(names))

    def stage_analysis(name: str) -> tuple[str, TableState]:
        write = Replace(f"{FINDINGS}_{name}", ANALYSES[name].run(models))
        return write.table, warehouse.stage(write)

    with scratch_scope():
        staged = dict(
            run_concurrently(
                warehouse.spark, (partial(stage_analysis, name) for name in names)
            )
        )
    latest_snapshot = warehouse.read("artist_snapshots").selectExpr(
        "max(snapshot_date) AS latest"
    )
    metadata = latest_snapshot.select(
        F.explode(F.lit(names)).alias("analysis"),
        F.lit(settings.series_start).alias("series_start"),
        F.col("latest").alias("latest_snapshot_date"),
    )
    warehouse.publish(
        staged | {FINDINGS: warehouse.stage(Upsert(FINDINGS, metadata, ["analysis"]))}
    )


def unpivot_findings(
    warehouse: Warehouse, names: Sequence[str] = tuple(ANALYSES)
) -> DataFrame:
    """Unpivot the published results to a common long format, with one row per non-key value."""

    def unpivot_analysis(name: str) -> DataFrame:
        result = warehouse.read(f"{FINDINGS}_{name}")
        key_columns = ANALYSES[name].key
        stack_args = [
            (
                f"'{field.name}', double({field.name}), string(NULL)"
                if isinstance(field.dataType, NumericType)
                else f"'{field.name}', double(NULL), string({field.name})"
            )
            for field in result.schema
            if field.name not in key_columns
        ]
        return result.selectExpr(
            f"'{name}' AS analysis",
            f"concat_ws('|', {', '.join(f'string({column})' for column in key_columns)}) AS row_key",
            f"stack({len(stack_args)}, {', '.join(stack_args)})"
            " AS (column_name, number_value, text_value)",
        )

    return union_all(map(unpivot_analysis, names))
