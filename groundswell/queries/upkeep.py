"""Audits, data quality tests and dry runs of the maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.frames import count_occurrences
from groundswell.operators import audits, payloads
from groundswell.plans import data_tests, layout, maintenance, repair
from groundswell.queries.context import (
    build_warehouse_with_models,
    parameters,
    read,
    create_scratch_warehouse,
)
from groundswell.sources.tables import STAGING_COLUMN_RENAMES, register_staging_views
from groundswell.sources.warehouse import open_tables


def stage_sources(spark: SparkSession, location: str) -> DataFrame:
    """Stage the six model sources and return row, null and distinct counts for each column."""
    return audits.profile_columns(register_staging_views(open_tables(spark, location)))


def audit_duplicate_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the 20 most duplicated artist names, for review before a merge."""
    return audits.find_duplicate_names(read(spark, location, "artists"))


def audit_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Count the artists covered by the chart, genre, similarity and snapshot loads."""
    tables = open_tables(spark, location)
    return audits.summarize_coverage(
        tables.read("artists"),
        tables.read("weekly_charts"),
        tables.read("genre_artists"),
        tables.read("artist_similarities"),
        tables.read("artist_snapshots"),
    )


def audit_snapshot_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return artists whose snapshot history has missing weeks, is stale or was revised down."""
    return audits.find_snapshot_gaps(read(spark, location, "artist_snapshots"))


def audit_response_fields(spark: SparkSession, location: str) -> DataFrame:
    """Profile the types and coverage of each upstream API response field, per run."""
    return payloads.profile_response_fields(read(spark, location, "api_responses"))


def source_data_tests(spark: SparkSession, location: str) -> DataFrame:
    """Test the source tables' required columns and keys, and return the failures per check."""
    return data_tests.check_sources(
        create_scratch_warehouse(spark, location, *STAGING_COLUMN_RENAMES)
    ).results


def serving_data_tests(spark: SparkSession, location: str) -> DataFrame:
    """Publish and test the serving models, and return the failures per check."""
    warehouse = build_warehouse_with_models(spark, location, *data_tests.SERVING_MODELS)
    return data_tests.check_serving_models(warehouse).results.selectExpr(
        "table_name AS model",
        "check_name",
        "if(check_name = 'grain', '', column_names) AS column_name",
        "failures",
    )


def merge_duplicate_artists(spark: SparkSession, location: str) -> DataFrame:
    """Merge artists with the same name and return post-merge row counts per surviving artist."""
    warehouse = create_scratch_warehouse(spark, location)
    survivor_map = maintenance.merge_duplicate_artists(warehouse)
    counts = count_occurrences(
        "artist_id",
        stored=warehouse.read("artists").select("id"),
        merged_artists=survivor_map.select("survivor_id"),
        snapshot_rows=warehouse.read("artist_snapshots").select("artist_id"),
        chart_rows=warehouse.read("weekly_charts").select("artist_id"),
        genre_rows=warehouse.read("genre_artists").select("artist_id"),
        country_rows=warehouse.read("country_artists").select("artist_id"),
        out_edges=warehouse.read("artist_similarities").select("artist_id"),
        in_edges=warehouse.read("artist_similarities").select("similar_artist_id"),
    )
    return counts.where("stored > 0").drop("stored")


def prune_orphan_artists(spark: SparkSession, location: str) -> DataFrame:
    """Delete artists referenced only by edges and return remaining edge counts per input artist."""
    warehouse = create_scratch_warehouse(spark, location)
    artists_before = warehouse.read("artists")
    edges_before = warehouse.read("artist_similarities")
    maintenance.prune_orphan_artists(warehouse)
    counts = count_occurrences(
        "artist_id",
        stored=artists_before.select("id"),
        kept=warehouse.read("artists").select("id"),
        out_before=edges_before.select("artist_id"),
        out_edges=warehouse.read("artist_similarities").select("artist_id"),
        in_edges=warehouse.read("artist_similarities").select("similar_artist_id"),
    )
    return counts.where("stored > 0").selectExpr(
        "artist_id",
        "kept = 0 AS pruned",
        "out_edges",
        "in_edges",
        "out_before - out_edges AS out_edges_removed",
    )


def dedupe_weekly_charts(spark: SparkSession, location: str) -> DataFrame:
    """Drop chart rows duplicated by reruns and return each remaining row with its copy count."""
    return maintenance.dedupe_weekly_charts(
        create_scratch_warehouse(spark, location, "weekly_charts")
    )


def repair_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Run all three cleanup jobs in order and return one row per deleted or remapped record."""
    return repair.repair_warehouse(create_scratch_warehouse(spark, location)).drop(
        "from_version"
    )


def lay_out_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Partition snapshots and models by date, sort by artist, and return per-slice file stats."""
    warehouse = create_scratch_warehouse(spark, location, *STAGING_COLUMN_RENAMES)
    layout.optimize_warehouse_layout(
        warehouse, parameters().settings, parameters().report_date
    )
    return layout.measure_layout(warehouse)


def monthly_snapshot_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up the weekly snapshots to one row per artist and month."""
    return maintenance.roll_up_months(
        create_scratch_warehouse(spark, location, "artist_snapshots")
    )
