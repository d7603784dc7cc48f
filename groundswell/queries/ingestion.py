"""Ingestion queries: worklists, response classification and loads run on a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.frames import union_all
from groundswell.operators import responses
from groundswell.operators.audits import count_table_changes
from groundswell.operators.identity import build_artist_lookup
from groundswell.plans import list_loads, worklists
from groundswell.plans.runs import run_full_setup
from groundswell.plans.snapshot_load import load_snapshots
from groundswell.plans.tags import backfill_tags
from groundswell.queries.context import parameters, read, create_scratch_warehouse
from groundswell.sources.schemas import STORED_TABLE_SCHEMAS
from groundswell.sources.warehouse import open_tables


def _read_api_responses(spark: SparkSession, location: str) -> DataFrame:
    return read(spark, location, "api_responses")


def tracked_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return the artists that are tracked weekly, with their tracking flags."""
    return worklists.tracked_artists(open_tables(spark, location))


def snapshot_worklist(spark: SparkSession, location: str) -> DataFrame:
    """Return the artists that still need to be fetched for this week's snapshot."""
    warehouse = create_scratch_warehouse(spark, location)
    return worklists.publish_snapshot_worklist(warehouse, run_day=parameters().run_day)


def similarity_worklist(spark: SparkSession, location: str) -> DataFrame:
    """Return the tracked artists without a similarity list, best chart position first."""
    return worklists.publish_similarity_worklist(
        create_scratch_warehouse(spark, location)
    )


def classify_responses(spark: SparkSession, location: str) -> DataFrame:
    """Classify the outcome of each request based on its last HTTP attempt."""
    return responses.classify_requests(_read_api_responses(spark, location))


def resolve_artist_lookups(spark: SparkSession, location: str) -> DataFrame:
    """Return one lookup result per artist and run: by external id, or by name if not found."""
    return responses.resolve_lookups(_read_api_responses(spark, location))


def genre_vocabulary(spark: SparkSession, location: str) -> DataFrame:
    """Return the first 100 genre tags among each run's top tags."""
    return responses.genre_vocabulary(_read_api_responses(spark, location))


def upsert_artists(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the artists in the landed lists and return each name with its resolved artist."""
    warehouse = create_scratch_warehouse(spark, location, "artists")
    before = warehouse.read("artists")
    list_loads.upsert_artists(warehouse, _read_api_responses(spark, location))
    return build_artist_lookup(before, warehouse.read("artists"))


def seed_chart_artists(spark: SparkSession, location: str) -> DataFrame:
    """Load the landed chart pages and return the inserted chart positions."""
    warehouse = create_scratch_warehouse(spark, location, "artists", "weekly_charts")
    return list_loads.load_charts(warehouse, _read_api_responses(spark, location))


def seed_genre_artists(spark: SparkSession, location: str) -> DataFrame:
    """Load the genres and their ranked artists, and return the inserted memberships."""
    warehouse = create_scratch_warehouse(
        spark, location, "artists", "genres", "genre_artists"
    )
    return list_loads.load_genres(warehouse, _read_api_responses(spark, location))


def seed_country_artists(spark: SparkSession, location: str) -> DataFrame:
    """Load the countries and their ranked artists, and return the inserted memberships."""
    warehouse = create_scratch_warehouse(
        spark, location, "artists", "countries", "country_artists"
    )
    return list_loads.load_countries(warehouse, _read_api_responses(spark, location))


def seed_similar_artists(spark: SparkSession, location: str) -> DataFrame:
    """Load similarity lists for artists that have none and return the inserted edges."""
    return list_loads.load_similar(
        create_scratch_warehouse(spark, location), _read_api_responses(spark, location)
    )


def backfill_artist_tags(spark: SparkSession, location: str) -> DataFrame:
    """Backfill tags from landed responses and return each inserted tag with its matching genre."""
    warehouse = create_scratch_warehouse(
        spark, location, "artists", "genres", "genre_artists"
    )
    return backfill_tags(warehouse, _read_api_responses(spark, location))


def weekly_snapshot_load(spark: SparkSession, location: str) -> DataFrame:
    """Complete the week's snapshot and return each pending artist's counters or error code."""
    warehouse = create_scratch_warehouse(spark, location)
    return load_snapshots(
        warehouse, _read_api_responses(spark, location), parameters().snapshot_date
    ).outcomes


def full_setup_run(spark: SparkSession, location: str) -> DataFrame:
    """Run all five loads in order and return inserted and updated row counts per stored table."""
    warehouse = create_scratch_warehouse(spark, location)
    before = {table: warehouse.read(table) for table in STORED_TABLE_SCHEMAS}
    run_full_setup(
        warehouse, warehouse.tables["api_responses"].landing, parameters().snapshot_date
    )
    return union_all(
        count_table_changes(name, old, warehouse.read(name))
        for name, old in before.items()
    )
