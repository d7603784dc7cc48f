"""Warehouse setup and periodic table maintenance."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundswell.operators import repairs
from groundswell.operators.checks import UniqueCombination
from groundswell.operators.series import month_end_snapshots, with_monthly_changes
from groundswell.operators.skew import lookup_join
from groundswell.plans.worklists import tracking_flags
from groundswell.session import run_concurrently
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.schemas import (
    ADDED_COLUMNS,
    RAW_LOG_SCHEMAS,
    NATURAL_KEYS,
    PARTITION_COLUMNS,
    SCHEMAS,
    STORED_TABLE_SCHEMAS,
    validate_schema,
)
from groundswell.sources.scratch import store
from groundswell.sources.tables import ParquetFolder, Tables
from groundswell.sources.warehouse import (
    Append,
    Replace,
    ReplacePartitions,
    TableState,
    Warehouse,
)

MONTHLY_ROLLUP = "monthly_snapshots"


def _declared_table_state(table: str, folders: Sequence[str] = ()) -> TableState:
    schema = STORED_TABLE_SCHEMAS[table].jsonValue()
    return TableState(schema, folders, partition_by=PARTITION_COLUMNS.get(table))


def _landing_table_state(log_name: str, landing_path: str) -> TableState:
    return TableState(RAW_LOG_SCHEMAS[log_name].jsonValue(), landing=landing_path)


def register_external_tables(
    warehouse: Warehouse,
    source: ParquetFolder | Warehouse,
    tables: Sequence[str] = tuple(SCHEMAS),
) -> None:
    """Register declared tables backed by the files in `source`, which are never copied or modified.

    Tables that are missing from the source or already populated in the warehouse are skipped.
    """

    def get_source_state(table: str) -> TableState:
        if isinstance(source, Warehouse):
            return source.tables[table]
        if table in RAW_LOG_SCHEMAS:
            return _landing_table_state(table, source.path(table))
        source.check(table, may_lack=ADDED_COLUMNS.get(table, ()))
        return _declared_table_state(table, [source.path(table)])

    populated = {
        name
        for name, t in warehouse.tables.items()
        if t.folders or t.patches or t.landing
    }
    to_register = [
        table for table in tables if table not in populated and source.has(table)
    ]
    if to_register:
        states = run_concurrently(
            warehouse.spark, (partial(get_source_state, table) for table in to_register)
        )
        warehouse.publish(dict(zip(to_register, states, strict=True)))


def attach_log(warehouse: Warehouse, log_name: str, landing_path: str) -> None:
    """Register a landing folder as the `api_responses` or `web_requests` table."""
    warehouse.publish(
        {
            log_name: _landing_table_state(
                log_name,
                HadoopFileSystem(warehouse.spark, landing_path).absolute(landing_path),
            )
        }
    )


def apply_schema(warehouse: Warehouse) -> list[str]:
    """Create missing tables, add new columns to existing ones and return the changed table names.

    No data is rewritten: a new column reads as null in files that predate it.
    """
    updated_states = {}
    for table, declared_schema in STORED_TABLE_SCHEMAS.items():
        state = warehouse.tables.get(table)
        if state is None:
            updated_states[table] = _declared_table_state(table)
            continue
        current_schema = StructType.fromJson(state.schema)
        validate_schema(table, current_schema, may_lack=ADDED_COLUMNS.get(table, ()))
        if current_schema.names != declared_schema.names:
            updated_states[table] = replace(state, schema=declared_schema.jsonValue())
    if updated_states:
        warehouse.publish(updated_states)
    return list(updated_states)


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Compact the small files left by appends and upserts, preserving the table's layout."""
    df = warehouse.read(table)
    state = warehouse.tables[table]
    layout = {
        name: getattr(state, name)
        for name in ("partition_by", "sort_by", "file_format")
    }
    output_df = df if state.partition_by else df.hint("rebalance")
    warehouse.commit(Replace(table, output_df, **layout))


def list_unreferenced_folders(
    warehouse: Warehouse, keep_versions: int = 1
) -> list[str]:
    """Return the data folders not referenced by any of the latest `keep_versions` versions.

    Nothing is deleted. An operator can remove the folders while no job is running.
    """
    referenced = set()
    for version in range(
        max(warehouse.version - keep_versions, 0) + 1, warehouse.version + 1
    ):
        for state in Warehouse(
            warehouse.spark, warehouse.root, version
        ).tables.values():
            for folder in (*state.folders, *state.patches):
                referenced.add(
                    folder.rsplit("/", 1)[0] if state.partition_of(folder) else folder
                )
    all_folders = (
        f"{warehouse.root}/{table}/{name}"
        for table in warehouse.tables
        for name in warehouse.files.names(f"{warehouse.root}/{table}")
    )
    return sorted(set(all_folders) - referenced)


def merge_duplicate_artists(warehouse: Warehouse) -> DataFrame:
    """Merge artists whose names differ only in case or leading and trailing spaces.

    References to a duplicate are reassigned to the survivor, except for its snapshots, which are
    dropped to avoid mixing two histories. Returns the duplicate-to-survivor mapping, which is also
    appended to `merged_artists`.
    """
    stored_map = store(
        repairs.duplicate_survivor_map(warehouse.read("artists")), losers="count(*)"
    )
    survivor_map = stored_map.frame
    if not stored_map.figures["losers"]:
        return survivor_map

    def drop_merged_artists(table: str, id_column: str) -> DataFrame:
        duplicate_ids = survivor_map.selectExpr(f"loser_id AS {id_column}")
        return warehouse.read(table).join(duplicate_ids, id_column, "left_anti")

    def remap_artist_ids(table: str) -> DataFrame:
        return repairs.reassign_to_survivors(
            warehouse.read(table), survivor_map, NATURAL_KEYS[table]
        )

    edges = repairs.remap_foreign_key(
        remap_artist_ids("artist_similarities"),
        "similar_artist_id",
        survivor_map,
        keys_like=warehouse.read("artist_similarities"),
    )
    warehouse.commit(
        Append("merged_artists", survivor_map),
        Replace("artists", drop_merged_artists("artists", "id")),
        Replace(
            "artist_snapshots", drop_merged_artists("artist_snapshots", "artist_id")
        ),
        Replace("weekly_charts", remap_artist_ids("weekly_charts")),
        Replace("genre_artists", remap_artist_ids("genre_artists")),
        Replace("country_artists", remap_artist_ids("country_artists")),
        Replace("artist_similarities", edges),
    )
    return survivor_map


def find_orphans(tables: Tables) -> DataFrame:
    """Return untracked artists, which exist only as endpoints of similarity edges."""
    tracked_ids = tracking_flags(tables).selectExpr("artist_id AS id")
    return tables.read("artists").join(tracked_ids, "id", "left_anti")


def prune_orphan_artists(warehouse: Warehouse) -> DataFrame:
    """Delete orphan artists and their edges, and return the deleted artists.

    The artists are first backed up as JSON Lines to the `pruned_artists` table.
    """
    stored_orphans = store(
        find_orphans(warehouse).select("id", "name", "mbid"), orphans="count(*)"
    )
    orphans = stored_orphans.frame
    if not stored_orphans.figures["orphans"]:
        return orphans
    backup_write = warehouse.append_absent("pruned_artists", orphans, ["id", "name"])
    warehouse.commit(replace(backup_write, file_format="json"))

    original_edges = edges = warehouse.read("artist_similarities")
    for join_key in ("similar_artist_id", "artist_id"):
        orphan_ids = orphans.selectExpr(f"id AS {join_key}")
        edges = lookup_join(
            edges, orphan_ids, [join_key], ["id"], "left_anti", keys_like=original_edges
        )
    warehouse.commit(
        Replace("artists", warehouse.read("artists").join(orphans, "id", "left_anti")),
        Replace("artist_similarities", edges),
    )
    return orphans


def dedupe_weekly_charts(warehouse: Warehouse) -> DataFrame:
    """Remove chart rows duplicated by reruns, keeping the first row for each natural key.

    Returns the deduplicated rows with a `copies` count.
    """
    table = "weekly_charts"
    natural_key = NATURAL_KEYS["weekly_charts"]
    deduplicated = store(
        repairs.deduplicate_with_counts(warehouse.read(table), natural_key),
        repeats="sum(copies - 1)",
    )
    if deduplicated.figures["repeats"]:
        state = warehouse.stage(Replace(table, deduplicated.frame))
        if (
            not UniqueCombination(table, natural_key)
            .failures({table: warehouse.read_state(state)})
            .isEmpty()
        ):
            raise RuntimeError(
                f"{table} still repeats {natural_key}, so it was not published"
            )
        warehouse.publish({table: state})
    return deduplicated.frame


def roll_up_months(
    warehouse: Warehouse, months: Sequence[date] | None = None
) -> DataFrame:
    """Roll up snapshots to one row per artist and month, partitioned by month.

    If `months` (any date in each) is given and a rollup exists, the refresh is incremental: only
    those months' snapshots are read, and the rest come from the existing rollup. A later month is
    also rewritten if one of its deltas was computed from a count that has changed.
    """
    snapshots = warehouse.read("artist_snapshots")
    if months is None or not warehouse.has(MONTHLY_ROLLUP):
        rollup = with_monthly_changes(month_end_snapshots(snapshots))
        warehouse.commit(
            Replace(
                MONTHLY_ROLLUP,
                rollup,
                partition_by="month_start",
                sort_by=["artist_id"],
            )
        )
        return warehouse.read(MONTHLY_ROLLUP)

    month_starts = {month.replace(day=1) for month in months}
    refreshed_df = month_end_snapshots(
        snapshots.where(F.trunc("snapshot_date", "month").isin(*month_starts))
    )
    existing_df = warehouse.read(MONTHLY_ROLLUP).where(
        ~F.col("month_start").isin(*month_starts)
    )
    existing_df = existing_df.selectExpr(
        *refreshed_df.columns, "listener_delta AS published_delta"
    )
    rollup = store(
        with_monthly_changes(
            refreshed_df.unionByName(existing_df, allowMissingColumns=True)
        ),
        filled="collect_set(month_start)",
        moved="collect_set(if(listener_delta <=> published_delta, NULL, month_start))",
    )
    overwrite_df = rollup.frame.where(
        F.col("month_start").isin(*month_starts, *rollup.figures["moved"])
    )
    state = warehouse.stage(
        ReplacePartitions(MONTHLY_ROLLUP, overwrite_df.drop("published_delta"))
    )
    non_empty_partitions = set(map(str, rollup.figures["filled"]))
    folders = [
        folder
        for folder in state.folders
        if state.partition_of(folder) in non_empty_partitions
    ]
    warehouse.publish({MONTHLY_ROLLUP: replace(state, folders=folders)})
    rollup.discard()
    return warehouse.read(MONTHLY_ROLLUP)
