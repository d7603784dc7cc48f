"""Tests for maintenance jobs and data quality checks."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from groundswell.operators import checks
from groundswell.plans import data_tests, maintenance
from groundswell.queries import upkeep
from groundswell.sources.warehouse import Replace
from tests.support import (
    artist,
    assert_same_rows,
    make_chart_row,
    connect_duckdb,
    make_edge,
    frame,
    rows,
    make_snapshots,
    run_sql_statement,
    make_table_df,
    make_weekly_snapshots,
    write_tables,
)


def test_merge_remaps_rows_to_canonical_artist_without_adding_duplicate_keys(
    tmp_path, warehouse_of
):
    folder = write_tables(
        tmp_path,
        artists=[
            artist(1, "Owl"),
            artist(2, " owl"),
            artist(3, "OWL"),
            artist(4, "Öwl"),
        ],
        artist_snapshots=make_weekly_snapshots(1, 10)
        + make_weekly_snapshots(2, 20, 21),
        weekly_charts=[
            make_chart_row(2, 1),
            make_chart_row(3, 2),
            make_chart_row(2, 2),
            make_chart_row(1),
            make_chart_row(1),
        ],
        artist_similarities=[make_edge(2, 3), make_edge(4, 2), make_edge(4, None)],
    )
    warehouse = warehouse_of(folder)
    maintenance.merge_duplicate_artists(warehouse)

    assert rows(warehouse.read("merged_artists")) == [(2, 1), (3, 1)]
    assert rows(warehouse.read("artists"), "id") == [(1,), (4,)]
    assert rows(warehouse.read("artist_snapshots"), "artist_id", "listeners") == [
        (1, 10)
    ]
    assert rows(warehouse.read("weekly_charts"), "id", "artist_id") == [
        (2, 1),
        (4, 1),
        (5, 1),
    ]
    edges = rows(
        warehouse.read("artist_similarities"), "artist_id", "similar_artist_id"
    )
    assert edges == [(1, 1), (4, 1), (4, None)]
    assert maintenance.merge_duplicate_artists(warehouse).isEmpty()
    assert warehouse.version == 2


def test_orphans_are_backed_up_before_they_are_pruned(tmp_path, warehouse_of):
    folder = write_tables(
        tmp_path,
        artists=[artist(1), artist(2, "Orphée")],
        weekly_charts=[make_chart_row(1)],
        artist_similarities=[make_edge(1, 2), make_edge(2, 1), make_edge(1, None)],
    )
    warehouse = warehouse_of(folder)
    maintenance.prune_orphan_artists(warehouse)

    assert rows(warehouse.read("artists"), "id") == [(1,)]
    assert rows(
        warehouse.read("artist_similarities"), "artist_id", "similar_artist_id"
    ) == [(1, None)]
    assert maintenance.prune_orphan_artists(warehouse).isEmpty()
    warehouse.refresh(warehouse.version - 1)
    assert warehouse.read("artists").count() == 2
    (backup_file,) = warehouse.read("pruned_artists").inputFiles()
    backup_record = json.loads(Path(urlparse(backup_file).path).read_text("utf-8"))
    assert backup_record == {"id": 2, "name": "Orphée", "mbid": None}


def test_chart_deduplication_is_idempotent(tmp_path, warehouse_of):
    charts = [
        make_chart_row(1),
        make_chart_row(1),
        make_chart_row(1, rank=2),
        make_chart_row(2),
    ]
    warehouse = warehouse_of(write_tables(tmp_path, weekly_charts=charts))
    assert rows(maintenance.dedupe_weekly_charts(warehouse), "id", "copies") == [
        (1, 2),
        (3, 1),
        (4, 1),
    ]
    assert rows(maintenance.dedupe_weekly_charts(warehouse), "id", "copies") == [
        (1, 1),
        (3, 1),
        (4, 1),
    ]
    assert warehouse.version == 2


def test_rollup_overwrites_only_requested_month_partition(tiny_tables, warehouse_of):
    warehouse = warehouse_of(tiny_tables)
    full_df = maintenance.roll_up_months(warehouse)
    incremental_df = maintenance.roll_up_months(warehouse, [date(2026, 7, 15)])
    assert_same_rows(
        incremental_df, run_sql_statement("monthly_snapshot_rollup", tiny_tables)
    )
    rewritten_files = set(incremental_df.inputFiles()) - set(full_df.inputFiles())
    assert rewritten_files and all(
        "month_start=2026-07-01" in file for file in rewritten_files
    )


def test_month_backfill_recomputes_next_row_per_artist(spark, warehouse_of):
    def make_snapshot_replacement(counts_by_artist):
        dated_counts = (
            {date(2026, *day): n for day, n in series.items()}
            for series in counts_by_artist
        )
        records = [
            row
            for n, counts in enumerate(dated_counts, 1)
            for row in make_snapshots(n, counts)
        ]
        return Replace(
            "artist_snapshots", make_table_df(spark, "artist_snapshots", records)
        )

    warehouse = warehouse_of()
    july = [date(2026, 7, 9)]
    first_series = {(6, 7): 9, (8, 2): 200, (10, 4): 300}
    second_series = {(9, 6): 80}
    warehouse.commit(
        make_snapshot_replacement([{**first_series, (7, 5): 100}, second_series])
    )
    before_df = maintenance.roll_up_months(warehouse)
    warehouse.commit(
        make_snapshot_replacement(
            [{**first_series, (7, 5): 100, (7, 26): 150}, {**second_series, (7, 5): 40}]
        )
    )
    backfilled_df = maintenance.roll_up_months(warehouse, july)
    changes = rows(
        backfilled_df, "artist_id", "listeners", "listener_delta", "listener_pct_change"
    )
    assert {(1, 200, 50, 33.33), (2, 80, 40, 100)} <= set(changes)
    assert len(set(backfilled_df.inputFiles()) & set(before_df.inputFiles())) == 2
    assert_same_rows(backfilled_df, maintenance.roll_up_months(warehouse))

    warehouse.commit(make_snapshot_replacement([first_series, second_series]))
    without_july_df = maintenance.roll_up_months(warehouse, july)
    assert_same_rows(without_july_df, maintenance.roll_up_months(warehouse))


def test_each_check_type_detects_violations(spark):
    dfs = {
        "child": frame(
            spark,
            "a int, b string",
            [(1, "x"), (1, "x"), (7, "y"), (None, None), (None, None)],
        ),
        "parent": frame(spark, "id int", [(7,)]),
    }
    expected = {
        checks.NotNull("child", ("a",)): (2, 2),
        checks.NotNull("parent", ("id",)): (0, 0),
        checks.Unique("child", ("a",)): (1, 2),
        checks.UniqueCombination("child", ("a", "b")): (2, 4),
        checks.AcceptedValues("child", ("b",), ("y",)): (1, 2),
        checks.Relationship("child", ("a",), "parent", "id"): (2, 2),
        checks.SingleRow("child", ()): (1, 1),
        checks.SingleRow("parent", ()): (0, 0),
    }
    failures = checks.count_failures(list(expected), dfs)
    assert {
        c: (n, c.violating_rows(dfs).count()) for c, n in failures.items()
    } == expected


def test_source_checks_report_duplicates_in_sample(sample_tables, warehouse_of):
    warehouse = warehouse_of(sample_tables)
    report = data_tests.check_sources(warehouse)
    duplicates_sql = """SELECT count(*), sum(n)::BIGINT
                 FROM (SELECT count(*) AS n FROM {} GROUP BY {} HAVING n > 1)"""
    chart_key = "artist_id,page,rank,snapshot_date"
    (name_duplicates,) = (
        connect_duckdb(sample_tables)
        .sql(duplicates_sql.format("artists", "lower(trim(name, ' '))"))
        .fetchall()
    )
    (chart_duplicates,) = (
        connect_duckdb(sample_tables)
        .sql(duplicates_sql.format("weekly_charts", chart_key))
        .fetchall()
    )

    assert report.results.count() == 41
    failed_checks = rows(report.results.where("NOT passed"), "column_names", "failures")
    assert failed_checks == [
        (chart_key, chart_duplicates[0]),
        ("name_key", name_duplicates[0]),
    ]
    violation_counts_df = (
        warehouse.read("source_test_violations").groupBy("column_names").count()
    )
    assert rows(violation_counts_df) == [
        (chart_key, chart_duplicates[1]),
        ("name_key", name_duplicates[1]),
    ]


def test_serving_checks_report_only_series_that_start_from_zero(spark, sample_tables):
    results_df = upkeep.serving_data_tests(spark, sample_tables)
    null_count = run_sql_statement("artist_timeseries", sample_tables)[
        "listeners_indexed"
    ].null_count
    assert len(set(rows(results_df, "model", "check_name", "column_name"))) == 60
    assert rows(results_df.where("failures > 0")) == [
        ("artist_timeseries", "not_null", "listeners_indexed", null_count)
    ]
