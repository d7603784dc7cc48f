"""Orchestration jobs for the initial setup and the weekly refresh."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from groundswell.functions.dates import latest_sunday, today
from groundswell.operators.skew import lookup_join
from groundswell.plans.exports import write_report
from groundswell.plans.list_loads import (
    load_charts,
    load_countries,
    load_genres,
    load_similar,
)
from groundswell.plans.maintenance import apply_schema
from groundswell.plans.models import rebuild_models
from groundswell.plans.snapshot_load import SnapshotLoadResult, load_snapshots
from groundswell.settings import Settings
from groundswell.sources.lease import exclusive_run
from groundswell.sources.scratch import materialize, scratch_scope
from groundswell.sources.tables import read_landing_folder
from groundswell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_UNLOADED_WEEKS = "unloaded_weeks"


class LoadFailed(RuntimeError):
    """The snapshot load failed. The models and report were still built from existing data."""


@dataclass(frozen=True)
class RefreshResult:
    """The snapshot load result and report produced by a weekly refresh."""

    load: SnapshotLoadResult
    report: dict


def run_full_setup(
    warehouse: Warehouse, landing: str, snapshot_date: date | None = None
) -> list[str]:
    """Run all five loads in dependency order and return the names of those that ran.

    Each load commits its own checkpoint, so a restart resumes at the first unfinished load with
    the original snapshot date. After a complete run, the next one starts from the beginning.
    """
    with exclusive_run(warehouse):
        apply_schema(warehouse)
        progress = warehouse.marks.get("setup") or {
            "start_version": warehouse.version,
            "snapshot_date": str(snapshot_date or latest_sunday()),
            "finished": [],
        }
        loads = {
            "charts": load_charts,
            "snapshots": partial(
                load_snapshots,
                snapshot_date=date.fromisoformat(progress["snapshot_date"]),
            ),
            "genres": load_genres,
            "countries": load_countries,
            "similar": load_similar,
        }
        initial_state = Warehouse(
            warehouse.spark, warehouse.root, progress["start_version"]
        )
        responses = _drop_unknown_artist_responses(
            read_landing_folder(warehouse.spark, "api_responses", landing),
            initial_state.read("artists"),
        )
        pending = [name for name in loads if name not in progress["finished"]]
        for name in pending:
            progress = {**progress, "finished": [*progress["finished"], name]}
            marks = {"setup": None if name == pending[-1] else progress}
            with scratch_scope():
                loads[name](warehouse, responses, marks=marks)
            log.info("set-up: loaded %s", name)
        return pending


def _drop_unknown_artist_responses(
    responses: DataFrame, artists: DataFrame
) -> DataFrame:
    """Drop responses for unknown ids so they cannot match new artists later assigned those ids."""
    requested_ids = responses.select("artist_id").dropna().distinct()
    unknown_ids = requested_ids.join(
        artists.selectExpr("id AS artist_id"), "artist_id", "left_anti"
    )
    return lookup_join(
        responses, materialize(unknown_ids), ["artist_id"], ["seq"], "left_anti"
    )


def run_weekly_refresh(
    warehouse: Warehouse,
    landing: str,
    settings: Settings,
    report_path: str,
    snapshot_date: date | None = None,
    report_date: date | None = None,
) -> RefreshResult:
    """Load the week's snapshots, rebuild all models, and write the report.

    Both dates are resolved up front, so a run that crosses midnight still writes one snapshot. The
    snapshot date is checkpointed until its load commits, so a run in a later week first completes
    any interrupted load. A rerun loads only the missing rows.
    """
    settings.checked_blocklist()
    snapshot_date = snapshot_date or latest_sunday()
    report_date = report_date or today()
    with exclusive_run(warehouse):
        interrupted_weeks = set(warehouse.marks.get(_UNLOADED_WEEKS, ())) - {
            str(snapshot_date)
        }
        weeks = [*sorted(interrupted_weeks), str(snapshot_date)]
        warehouse.publish({}, {_UNLOADED_WEEKS: weeks})
        load_result = load_error = None
        try:
            responses = read_landing_folder(warehouse.spark, "api_responses", landing)
            while weeks:
                day, weeks = date.fromisoformat(weeks[0]), weeks[1:]
                load_result = load_snapshots(
                    warehouse, responses, day, marks={_UNLOADED_WEEKS: weeks}
                )
        except Exception as error:
            log.exception("the snapshot load failed; going on with what is stored")
            load_error = error
            warehouse.refresh()
        models = rebuild_models(warehouse, settings, as_of=report_date)
        report = write_report(models, report_path, report_date)
    if load_error:
        raise LoadFailed(
            f"the snapshot of {snapshot_date} was not loaded"
        ) from load_error
    return RefreshResult(load_result, report)
