"""Run all repairs on a legacy warehouse and keep an audit trail of the affected rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import union_all
from groundswell.functions.names import name_key
from groundswell.operators.checks import (
    UniqueCombination,
    Relationship,
    Unique,
    count_failures,
)
from groundswell.operators.differences import track_row_changes
from groundswell.plans import maintenance
from groundswell.sources.lease import exclusive_run
from groundswell.sources.schemas import NATURAL_KEYS, STORED_TABLE_SCHEMAS
from groundswell.sources.scratch import scratch_scope
from groundswell.sources.warehouse import Append, Warehouse

log = logging.getLogger(__name__)

REPAIR_RECORD_TABLE = "repair_record"

# Order matters: merge first, so an artist that inherits references is not pruned as an orphan.
REPAIRS = {
    "merge_duplicate_artists": maintenance.merge_duplicate_artists,
    "dedupe_weekly_charts": maintenance.dedupe_weekly_charts,
    "prune_orphan_artists": maintenance.prune_orphan_artists,
}

_PROGRESS, _START = "repair", "start"
_ARTIST_COLUMNS = ("artist_id", "similar_artist_id")
_ARTIST_FOREIGN_KEYS = {
    table: [
        name for name in _ARTIST_COLUMNS if name in STORED_TABLE_SCHEMAS[table].names
    ]
    for table in ("artists", *NATURAL_KEYS)
}
_CHECKS = (
    Unique("artists", ("name_key",)),
    UniqueCombination("weekly_charts", NATURAL_KEYS["weekly_charts"]),
    *(
        Relationship(table, (column,), "artists", "id")
        for table, columns in _ARTIST_FOREIGN_KEYS.items()
        for column in columns
    ),
)


class RepairValidationError(RuntimeError):
    """The repairs were committed and recorded, but duplicate keys or dangling references remain."""


def repair_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run all `REPAIRS`, record their changes, and validate uniqueness and referential integrity.

    Returns `repair_record`, with one row per deleted or remapped row: its `table_name`, `row_id`,
    and either the repair that deleted it (`deleted_by`) or its updated artist foreign keys.
    `from_version` is the warehouse version that still contains the original row.

    The record is built by diffing the warehouse versions between repairs, which are checkpointed
    as the run progresses. A restart resumes with the same result, and a rerun adds no rows.
    """
    with exclusive_run(warehouse):
        versions = warehouse.marks.get(_PROGRESS) or {_START: warehouse.version}
        for name, repair in REPAIRS.items():
            if name not in versions:
                warehouse.publish({}, {_PROGRESS: versions})
                with scratch_scope():
                    repair(warehouse)
                versions = {**versions, name: warehouse.version}
                log.info("repair: finished %s", name)
        states = {
            name: Warehouse(warehouse.spark, warehouse.root, version)
            for name, version in versions.items()
        }
        record = union_all(
            _build_repair_record(table, states) for table in _ARTIST_FOREIGN_KEYS
        )
        warehouse.commit(Append(REPAIR_RECORD_TABLE, record), marks={_PROGRESS: None})
        _validate_repairs(warehouse)
    return warehouse.read(REPAIR_RECORD_TABLE)


def _build_repair_record(table: str, states: Mapping[str, Warehouse]) -> DataFrame:
    """Build the audit rows for one table by diffing the versions in which it was rewritten."""
    steps = [_START]
    for name, state in states.items():
        if state.tables[table] != states[steps[-1]].tables[table]:
            steps.append(name)
    fk_columns = _ARTIST_FOREIGN_KEYS[table]
    changes = track_row_changes(
        [states[name].read(table) for name in steps], fk_columns
    )
    return (changes if len(steps) > 1 else changes.limit(0)).select(
        F.lit(table).alias("table_name"),
        F.col("id").alias("row_id"),
        F.get(F.lit(steps), "gone_in").alias("deleted_by"),
        *(
            F.expr(col if col in fk_columns else f"bigint(NULL) AS {col}")
            for col in _ARTIST_COLUMNS
        ),
        F.lit(states[_START].version).alias("from_version"),
    )


def _validate_repairs(warehouse: Warehouse) -> None:
    frames = {table: warehouse.read(table) for table in _ARTIST_FOREIGN_KEYS}
    frames["artists"] = frames["artists"].withColumn("name_key", name_key("name"))
    errors = [
        f"{check.name} of {check.table}({', '.join(check.columns)}) fails {failures} times"
        for check, failures in count_failures(_CHECKS, frames).items()
        if failures
    ]
    if errors:
        raise RepairValidationError("; ".join(errors))
