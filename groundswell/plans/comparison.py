"""Diff the serving models of two builds to show how a rebuild affects downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, combine_summaries, union_all
from groundswell.operators.differences import CHANGE_TYPES, RANGE_SETTINGS, diff_rows
from groundswell.plans.serving_database import SERVING_KEYS
from groundswell.session import run_concurrently, default_settings
from groundswell.sources.schemas import SORT_COLUMNS
from groundswell.sources.warehouse import Replace, TableState, Warehouse

CHANGE_COUNTS = "change_counts"

# Excluded from the diff because the build timestamp differs between any two builds.
_BUILD_TIME_COLUMNS = ("built_at",)


def compare_builds(
    earlier: Warehouse, later: Warehouse, output: Warehouse
) -> DataFrame:
    """Compare the published serving models of two warehouses, or of two versions of one.

    Publishes to `output` a `changes_<model>` table per model, holding the differing rows with their
    old and new values, and `change_counts`, which is returned. These replace any previous diff.
    Neither build is modified, and a model backed by the same files in both builds is not compared.
    """

    def stage_changes(model: str) -> tuple[str, TableState]:
        versions = [build.read(model) for build in (earlier, later)]
        if earlier.tables[model] == later.tables[model]:
            versions = [df.limit(0) for df in versions]
        sort_column = SORT_COLUMNS[model][0] if model in SORT_COLUMNS else None
        changes = diff_rows(
            *versions, SERVING_KEYS[model], _BUILD_TIME_COLUMNS, sort_column
        )
        return _changes_table_name(model), output.stage(
            Replace(_changes_table_name(model), changes)
        )

    def count_changes(model: str) -> DataFrame:
        count_exprs = {
            change_type: f"count_if(change_type = '{change_type}')"
            for change_type in CHANGE_TYPES
        }
        return combine_summaries(
            aggregate(
                output.read_state(staged[_changes_table_name(model)]), [], **count_exprs
            ),
            later.read(model).selectExpr("count(*) AS total"),
        ).selectExpr(
            f"'{model}' AS model", *CHANGE_TYPES, "total - added - changed AS unchanged"
        )

    with default_settings(output.spark, RANGE_SETTINGS):
        staged = dict(
            run_concurrently(
                output.spark, (partial(stage_changes, m) for m in SERVING_KEYS)
            )
        )
    summary_write = Replace(
        CHANGE_COUNTS, union_all(map(count_changes, SERVING_KEYS)).coalesce(1)
    )
    output.publish({**staged, CHANGE_COUNTS: output.stage(summary_write)})
    return output.read(CHANGE_COUNTS)


def list_changes(output: Warehouse) -> DataFrame:
    """Return the differing rows of all models in a published comparison, without their values."""
    return union_all(
        output.read(_changes_table_name(model))
        .select(F.lit(model).alias("model"), "*")
        .drop("earlier", "later")
        for model in SERVING_KEYS
    )


def _changes_table_name(model: str) -> str:
    return f"changes_{model}"
