"""Tests for models and exports, using eight artists with hand-computed expected values."""

import gzip
import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from groundswell.operators import leaderboards
from groundswell.plans import exports, runs
from groundswell.plans.maintenance import register_external_tables
from groundswell.plans.models import MODEL_NAMES, Models, rebuild_models
from groundswell.settings import Settings
from groundswell.sources.tables import ParquetFolder
from groundswell.sources.warehouse import Warehouse
from tests.support import (
    RUN_DATE,
    artist,
    make_edge,
    read_records,
    rows,
    make_snapshots,
    make_weekly_snapshots,
    write_tables,
)

SETTINGS = Settings("badword", min_weeks=2, min_cohort_size=1)
FIRST_RUN_DATE = date(2026, 4, 27)
NAMES = ["Sölvi Rós", "+44", "!!!", "Badword Band", "Old Only", "Zero", "Once", "Never"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("eight"),
        artists=[artist(n, name) for n, name in enumerate(NAMES, 1)],
        artist_snapshots=[
            *make_snapshots(1, {FIRST_RUN_DATE: 9900}),
            *make_weekly_snapshots(1, 9990, 10_000, 10_100, 10_201, first_week=-1),
            *make_weekly_snapshots(2, 800, None, 801),
            *make_weekly_snapshots(3, 10**6, 999_950, 999_950),
            *make_weekly_snapshots(4, None, 50_000, 55_000),
            *make_snapshots(5, {FIRST_RUN_DATE: 250_000}),
            *make_weekly_snapshots(6, 0, 5),
            *make_weekly_snapshots(7, None, None, 10_000),
        ],
        artist_similarities=[
            *(
                make_edge(1, 2, 0.4),
                make_edge(2, 1, 0.9),
                make_edge(1, 5, 0.9),
                make_edge(3, 1, float("nan")),
            ),
            *(
                make_edge(1, 4, 1.0),
                make_edge(1, 8, 1.0),
                make_edge(1, 1),
                make_edge(1, None),
            ),
        ],
    )


@pytest.fixture(scope="module")
def built(spark, folder, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    register_external_tables(warehouse, ParquetFolder(spark, folder))
    rebuild_models(warehouse, SETTINGS)
    return warehouse


def test_size_bands_use_first_count_and_percentiles_use_latest(built):
    assert rows(
        built.read("artist_base"), "slug", "size_band", "listener_percentile"
    ) == [
        ("1-solvi-ros", "<10k", 0.5),
        ("2-44", "<10k", 0.1667),
        ("3-artist", "1M+", 1.0),
        ("4-redacted", "50k-100k", 0.6667),
        ("5-old-only", "250k-500k", 0.8333),
        ("6-zero", "<10k", 0.0),
        ("7-once", "10k-50k", 0.3333),
    ]


def test_summary_and_profile_use_different_growth_windows(built):
    summary_growth = dict(
        rows(built.read("artist_growth_summary"), "artist_id", "total_pct_growth")
    )
    profile_growth = dict(
        rows(built.read("artist_profile"), "artist_id", "total_pct_growth")
    )
    assert summary_growth == {1: 2.11, 2: 0.13, 3: -0.01, 4: 10.0, 6: None, 7: 0.0}
    assert profile_growth == {
        1: 2.01,
        2: 0.13,
        3: -0.01,
        4: 10.0,
        5: None,
        6: None,
        7: None,
    }


def test_neighbours_are_symmetric_displayable_and_ordered(built):
    neighbours_df = built.read("artist_neighbours")
    assert rows(neighbours_df.where("artist_id = 1"), "rank", "similar_artist_id") == [
        (1, 3),
        (2, 5),
        (3, 2),
    ]
    assert rows(
        neighbours_df.where("artist_id = 2"), "similar_artist_id", "similarity_score"
    ) == [(1, 0.9)]


def test_growth_leaderboard_includes_only_full_window_artists(built):
    leaderboard_df = built.read("leaderboards").where(
        "slice_key = 'all' AND slice_type LIKE 'fastest%'"
    )
    assert rows(leaderboard_df, "rank", "artist_id") == [(1, 1), (2, 3)]


def test_published_genres_default_to_empty_array(built):
    assert rows(built.read("artist_profile").select("genres").distinct()) == [([],)]


def test_downstream_jobs_read_published_models_instead_of_sources(built):
    models = Models(built, SETTINGS)
    for model_df in (models.series_growth, models.settled_growth, models.leaderboards):
        assert all(urlparse(built.root).path in file for file in model_df.inputFiles())


def test_failed_rebuild_preserves_existing_models(built, monkeypatch):
    def raise_memory_error(*args):
        raise MemoryError

    before = {name: built.tables[name] for name in MODEL_NAMES}
    with pytest.raises(ValueError, match="blocklist"):
        rebuild_models(built, Settings())
    monkeypatch.setattr(leaderboards, "leaderboards", raise_memory_error)
    with pytest.raises(MemoryError):
        rebuild_models(built, SETTINGS, names=["artist_timeseries", "leaderboards"])
    built.refresh()
    assert {name: built.tables[name] for name in MODEL_NAMES} == before


def test_pages_export_as_json_lines_with_blocked_names_redacted(built):
    files = exports.export_artist_pages(built).inputFiles()
    text = "".join(Path(urlparse(file).path).read_text("utf-8") for file in files)
    pages = {
        page["profile"]["artist_id"]: page
        for page in map(json.loads, text.splitlines())
    }
    assert "badword" not in text.lower() and "Sölvi Rós" in text
    assert sorted(pages) == [1, 2, 3, 4, 5, 6, 7]
    assert [point["listeners"] for point in pages[1]["series"]] == [
        10_000,
        10_100,
        10_201,
    ]
    assert (pages[4]["neighbours"], pages[4]["profile"]["name_norm"]) == ([], None)
    assert pages[5]["series"] == []
    assert pages[5]["comparisons"]["genre"] == {"cohort_available": False, "points": []}


def test_compressed_pages_match_uncompressed_pages(built):
    def read_file_bytes(pages_df):
        return [
            Path(urlparse(file).path).read_bytes() for file in pages_df.inputFiles()
        ]

    uncompressed_df, gzip_df = (
        exports.export_artist_pages(built, codec) for codec in (None, "gzip")
    )
    decompressed = b"".join(map(gzip.decompress, read_file_bytes(gzip_df)))
    assert sorted(decompressed.splitlines()) == sorted(
        b"".join(read_file_bytes(uncompressed_df)).splitlines()
    )
    assert gzip_df.count() == 7
    assert {
        file.split(".")[-2] for file in built.read("artist_profile").inputFiles()
    } == {"zstd"}


def test_report_is_utf8_json_with_blocked_names_redacted(built, tmp_path):
    path = tmp_path / "report.json"
    path.write_text("last week's")
    with pytest.raises(ValueError, match="blocklist"):
        exports.write_report(Models(built, Settings()), str(path), RUN_DATE)
    report = exports.write_report(Models(built, SETTINGS), str(path), RUN_DATE)

    assert json.loads(path.read_text("utf-8")) == report
    assert "Sölvi Rós" in path.read_text("utf-8")
    assert [entry["artist_name"] for entry in report["top_growing_artists"]] == [
        "[redacted]",
        "Sölvi Rós",
    ]
    assert report["summary"] == {
        "artist_count": 6,
        "weeks_tracked": 4,
        "latest_snapshot": "2026-05-24",
    }
    assert report["genre_growth"] == []


def test_refresh_writes_report_when_load_fails(folder, tmp_path, warehouse_of):
    warehouse = warehouse_of(folder)
    path = tmp_path / "report.json"
    with pytest.raises(runs.LoadFailed):
        runs.run_weekly_refresh(
            warehouse, str(tmp_path / "missing"), SETTINGS, str(path)
        )
    assert all(map(warehouse.has, MODEL_NAMES))
    assert json.loads(path.read_text("utf-8"))["summary"]["artist_count"] == 6
