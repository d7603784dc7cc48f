"""Identify tracked artists and build worklists for the external fetcher."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import count_occurrences
from groundswell.functions.dates import latest_sunday
from groundswell.operators.profiles import best_chart_positions
from groundswell.operators.ranking import number_rows
from groundswell.operators.responses import NOT_FOUND
from groundswell.settings import Settings
from groundswell.sources.tables import Tables
from groundswell.sources.warehouse import Replace, Warehouse

# Maps each tracking flag to its source table. A similarity edge alone does not qualify an artist.
TRACKING_REASONS = {
    "in_chart": "weekly_charts",
    "in_genre": "genre_artists",
    "in_country": "country_artists",
    "has_snapshot": "artist_snapshots",
}


def tracking_flags(tables: Tables) -> DataFrame:
    """Return one row per tracked `artist_id`, with a flag for each of the `TRACKING_REASONS`."""
    ids = {
        flag: tables.read(table).select("artist_id")
        for flag, table in TRACKING_REASONS.items()
    }
    return count_occurrences("artist_id", **ids).selectExpr(
        "artist_id", *(f"{f} > 0 AS {f}" for f in ids)
    )


def _select_identity_columns(artists: DataFrame) -> DataFrame:
    return artists.selectExpr("id AS artist_id", "name", "mbid")


def active_artists(artists: DataFrame) -> DataFrame:
    """Filter out artists that the upstream API reported as not found."""
    return artists.where(f"last_error_code IS DISTINCT FROM {NOT_FOUND}")


def tracked_artists(tables: Tables) -> DataFrame:
    """Return the artists that are tracked weekly, with their tracking flags."""
    return _select_identity_columns(tables.read("artists")).join(
        tracking_flags(tables), "artist_id"
    )


def snapshot_worklist(tables: Tables, snapshot_date: date) -> DataFrame:
    """Return active tracked artists with no snapshot on the date, which makes runs resumable."""
    loaded = tables.read("artist_snapshots").where(
        f"snapshot_date = DATE '{snapshot_date}'"
    )
    return (
        _select_identity_columns(active_artists(tables.read("artists")))
        .join(tracking_flags(tables), "artist_id", "left_semi")
        .join(loaded, "artist_id", "left_anti")
        .withColumn("snapshot_date", F.expr(f"DATE '{snapshot_date}'"))
    )


def artists_without_edges(tables: Tables) -> DataFrame:
    """Return tracked artists, including inactive ones, that have no stored similarity list."""
    source_ids = tables.read("artist_similarities").select("artist_id").distinct()
    return (
        tracked_artists(tables)
        .drop(*TRACKING_REASONS)
        .join(source_ids, "artist_id", "left_anti")
    )


def similarity_worklist(
    tables: Tables, page_size: int = Settings.chart_page_size
) -> DataFrame:
    """Add `fetch_order` to `artists_without_edges`: best chart rank first, uncharted last."""
    positions = best_chart_positions(tables.read("weekly_charts"), page_size).drop(
        "min_page"
    )
    pending = artists_without_edges(tables).join(positions, "artist_id", "left")
    return number_rows(
        pending, [F.asc_nulls_last("global_rank"), "artist_id"], "fetch_order"
    ).frame


def publish_snapshot_worklist(
    warehouse: Warehouse,
    run_day: date | None = None,
    pinned_date: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Publish `snapshot_worklist` for `pinned_date`, or else the latest Sunday as of `run_day`."""
    worklist = snapshot_worklist(warehouse, pinned_date or latest_sunday(run_day))
    if limit is not None:
        numbered = number_rows(worklist, ["artist_id"], "place").frame
        worklist = numbered.where(f"place <= {limit}").drop("place")
    warehouse.commit(Replace("snapshot_worklist", worklist))
    return warehouse.read("snapshot_worklist")


def publish_similarity_worklist(
    warehouse: Warehouse, limit: int | None = None
) -> DataFrame:
    """Publish `similarity_worklist`, optionally restricted to the first `limit` artists."""
    worklist = similarity_worklist(warehouse)
    if limit is not None:
        worklist = worklist.where(f"fetch_order <= {limit}")
    warehouse.commit(Replace("similarity_worklist", worklist))
    return warehouse.read("similarity_worklist")
