"""Declarative data quality tests for the source tables and the published models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import literal_frame, union_all
from groundswell.functions.bands import SIZE_BANDS
from groundswell.functions.names import name_key
from groundswell.operators.checks import (
    AcceptedValues,
    Check,
    Frames,
    UniqueCombination,
    NotNull,
    Relationship,
    SingleRow,
    Unique,
    count_failures,
)
from groundswell.operators.leaderboards import BOARD_METRICS
from groundswell.sources.schemas import NATURAL_KEYS
from groundswell.sources.tables import STAGING_COLUMN_RENAMES
from groundswell.sources.warehouse import Replace, Warehouse


def _per_column_checks(
    check_class: type[Check], columns_by_table: Mapping[str, str]
) -> list[Check]:
    """Build one check per column from each table's space-separated column names."""
    return [
        check_class(table, (name,))
        for table, names in columns_by_table.items()
        for name in names.split()
    ]


_CHILD_TABLES = [table for table in STAGING_COLUMN_RENAMES if table in NATURAL_KEYS]

SOURCE_CHECKS = (
    *_per_column_checks(
        NotNull,
        {
            "artists": "id name created_at",
            "artist_snapshots": "id artist_id listeners playcount snapshot_date",
            "weekly_charts": "id artist_id rank page snapshot_date",
            "artist_similarities": "id artist_id similar_name similarity_score",
            "genres": "id genre",
            "genre_artists": "id genre_id artist_id",
        },
    ),
    *_per_column_checks(Unique, dict.fromkeys(STAGING_COLUMN_RENAMES, "id")),
    *_per_column_checks(Unique, {"artists": "mbid name_key", "genres": "genre"}),
    *(UniqueCombination(table, NATURAL_KEYS[table]) for table in _CHILD_TABLES),
    *(Relationship(table, ("artist_id",), "artists", "id") for table in _CHILD_TABLES),
    Relationship("artist_similarities", ("similar_artist_id",), "artists", "id"),
    Relationship("genre_artists", ("genre_id",), "genres", "id"),
)

SERVING_CHECKS = (
    *_per_column_checks(
        NotNull,
        {
            "artist_timeseries": "artist_id snapshot_date week_number listeners listeners_indexed",
            "artist_profile": "artist_id slug name_norm display_name size_band is_display_safe"
            " genres",
            "artist_search_table": "artist_id slug name_norm display_name size_band"
            " latest_listeners",
            "cohort_weekly": "cohort_type cohort_key week_number artist_count p25_indexed"
            " median_indexed p75_indexed",
            "artist_neighbours": "artist_id similar_artist_id slug display_name similarity_score"
            " rank",
            "leaderboards": "slice_type slice_key rank metric_value slug display_name",
            "genre_overview": "genre_id genre artist_count avg_listeners",
            "warehouse_health": "artists_total latest_snapshot_date days_since_snapshot"
            " weeks_in_series",
        },
    ),
    *_per_column_checks(
        Unique,
        {
            "artist_profile": "artist_id slug",
            "artist_search_table": "artist_id slug",
            "genre_overview": "genre_id genre",
        },
    ),
    AcceptedValues("artist_profile", ("size_band",), tuple(SIZE_BANDS)),
    AcceptedValues("cohort_weekly", ("cohort_type",), ("all", "size_band", "genre")),
    AcceptedValues("leaderboards", ("slice_type",), tuple(BOARD_METRICS)),
    Relationship("artist_search_table", ("slug",), "artist_profile", "slug"),
    Relationship("leaderboards", ("slug",), "artist_profile", "slug"),
    Relationship(
        "artist_neighbours", ("similar_artist_id",), "artist_profile", "artist_id"
    ),
    UniqueCombination("artist_timeseries", ("artist_id", "snapshot_date")),
    UniqueCombination("cohort_weekly", ("cohort_type", "cohort_key", "snapshot_date")),
    SingleRow("warehouse_health", ()),
)

SERVING_MODELS = tuple(dict.fromkeys(check.table for check in SERVING_CHECKS))

_CHECK_DDL = "table_name string, check_name string, column_names string"


@dataclass(frozen=True)
class CheckReport:
    """Results with one row per check and its failure count, plus the list of failed checks."""

    results: DataFrame
    failed: list[Check]


def _describe_check(check: Check) -> dict[str, str]:
    return {
        "table_name": check.table,
        "check_name": check.name,
        "column_names": ",".join(check.columns),
    }


def _run_checks(
    warehouse: Warehouse, suite: str, checks: Sequence[Check], frames: Frames
) -> CheckReport:
    """Run every check, and publish `<suite>_test_results` and `<suite>_test_violations`."""
    failure_counts = count_failures(checks, frames)
    failed_checks = [check for check in checks if failure_counts[check]]
    results = literal_frame(
        warehouse.spark,
        (
            {**_describe_check(check), "failures": n, "passed": n == 0}
            for check, n in failure_counts.items()
        ),
        f"{_CHECK_DDL}, failures bigint, passed boolean",
    )
    violations = [
        literal_frame(warehouse.spark, [], f"{_CHECK_DDL}, violating_row string")
    ]
    for check in failed_checks:
        label_columns = (
            F.lit(value).alias(name) for name, value in _describe_check(check).items()
        )
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
            "violating_row"
        )
        violations.append(check.violating_rows(frames).select(*label_columns, row_json))
    warehouse.commit(
        Replace(f"{suite}_test_results", results),
        Replace(f"{suite}_test_violations", union_all(violations)),
    )
    return CheckReport(warehouse.read(f"{suite}_test_results"), failed_checks)


def check_sources(warehouse: Warehouse) -> CheckReport:
    """Run uniqueness, not-null and foreign key checks on the six source tables."""
    frames = {table: warehouse.read(table) for table in STAGING_COLUMN_RENAMES}
    frames["artists"] = frames["artists"].withColumn("name_key", name_key("name"))
    return _run_checks(warehouse, "source", SOURCE_CHECKS, frames)


def check_serving_models(warehouse: Warehouse) -> CheckReport:
    """Run the data quality checks on the published serving models."""
    frames = {model: warehouse.read(model) for model in SERVING_MODELS}
    return _run_checks(warehouse, "serving", SERVING_CHECKS, frames)
