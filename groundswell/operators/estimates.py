"""Cheaper approximations of the exact distributions, built on mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.dates import utc_date
from groundswell.functions.requests import client_address
from groundswell.operators.quintiles import QUINTILES
from groundswell.operators.series import endpoints_with_size_band, series_endpoints
from groundswell.sources.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / ACCURACY.
ACCURACY = 2000

# Listener percentiles have a resolution of 1 / PERCENTILE_STEPS.
PERCENTILE_STEPS = 512

# HyperLogLog sketches use 2**HLL_BITS registers, for a standard error of about 0.6%.
HLL_BITS = 15


def _approx_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int
) -> list[int]:
    """Estimate the boundaries that split a bigint column into equal-frequency buckets."""
    quantiles = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    percentile_expr = f"approx_percentile({column}, array({quantiles}), {ACCURACY})"
    return df.selectExpr(percentile_expr).first()[0] or []


def _count_boundaries_below(column: str, boundaries: Sequence[int]) -> Column:
    """Count the sorted `boundaries` strictly below the column's value, using binary search."""
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    bound = f"get(from_json('{list(boundaries)}', 'array<bigint>'), found + stride - 1)"
    return F.expr(
        f"""aggregate(from_json('{strides}', 'array<int>'), 0,
                                (found, stride) -> if({bound} < {column}, found + stride, found))"""
    )


def approx_growth_quintiles(growth: DataFrame, min_weeks: int) -> DataFrame:
    """Aggregate growth by approximate size quintile. Equal starting counts share a quintile."""
    artists = materialize(
        growth.where(f"weeks_tracked >= {min_weeks}").select(
            "starting_listeners", "growth"
        )
    )
    boundaries = _approx_quantile_boundaries(artists, "starting_listeners", QUINTILES)
    percentile_expr = f"approx_percentile(growth, array(0.5D, 0.9D), {ACCURACY})"
    return aggregate(
        artists.withColumn(
            "listener_quintile",
            _count_boundaries_below("starting_listeners", boundaries) + 1,
        ),
        ["listener_quintile"],
        artists="count(*)",
        band_min="min(starting_listeners)",
        band_max="max(starting_listeners)",
        median_pct_growth=f"{percentile_expr}[0]",
        p90_pct_growth=f"{percentile_expr}[1]",
    )


def approx_listener_percentile(snapshots: DataFrame) -> DataFrame:
    """Estimate each artist's listener percentile to within about 0.25%, without sorting."""
    artists = materialize(
        series_endpoints(snapshots).select("artist_id", "latest_listeners")
    )
    boundaries = _approx_quantile_boundaries(
        artists, "latest_listeners", PERCENTILE_STEPS
    )
    percentile = (
        _count_boundaries_below("latest_listeners", boundaries) / PERCENTILE_STEPS
    )
    return artists.withColumn("listener_percentile", percentile)


def approx_band_distributions(snapshots: DataFrame) -> DataFrame:
    """Estimate listener and plays-per-listener percentiles per date, by size band and overall."""
    bands = endpoints_with_size_band(snapshots).select("artist_id", "size_band")
    exploded = snapshots.join(bands, "artist_id").selectExpr(
        "snapshot_date",
        "explode(array(size_band, 'all')) AS size_band",
        "double(listeners) AS listeners",
        "try_divide(playcount, listeners) AS plays_per_listener",
    )
    percentiles = (25, 50, 75, 90)
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    metric_exprs = (
        f"""struct('{metric}' AS metric, count({metric}) AS artists,
            approx_percentile({metric}, array({quantiles}), {ACCURACY}) AS spread)"""
        for metric in ("listeners", "plays_per_listener")
    )
    group_cols = ["snapshot_date", "size_band"]
    return (
        aggregate(exploded, group_cols, metrics=f"array({', '.join(metric_exprs)})")
        .selectExpr(*group_cols, "inline(metrics)")
        .where("artists > 0")
        .selectExpr(
            *group_cols,
            "metric",
            "artists",
            *(
                f"spread[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_distinct_clients(requests: DataFrame) -> DataFrame:
    """Estimate distinct clients per day and route, with 'all' marking the rollup of either.

    One HyperLogLog sketch is built per day and route; the rollups are unions of those sketches.
    """
    clients = requests.select(
        utc_date("ts").alias("day"),
        "route",
        F.xxhash64(client_address()).alias("client"),
    )
    sketches = (
        aggregate(
            clients, ["day", "route"], sketch=f"hll_sketch_agg(client, {HLL_BITS})"
        )
        .selectExpr("explode(array(string(day), 'all')) AS period", "route", "sketch")
        .selectExpr("period", "explode(array(route, 'all')) AS route", "sketch")
    )
    return aggregate(
        sketches,
        ["period", "route"],
        clients="hll_sketch_estimate(hll_union_agg(sketch))",
    )
