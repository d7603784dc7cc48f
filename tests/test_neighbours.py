"""Tests for neighbour lists: ranking against a Python reference, write plan and file layout."""

import re
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from groundswell.operators import sieve, similarity
from groundswell.plans.maintenance import register_external_tables
from groundswell.plans.models import rebuild_models
from groundswell.settings import Settings
from groundswell.sources.tables import ParquetFolder
from groundswell.sources.warehouse import Warehouse
from tests.plans import get_executed_plan
from tests.support import artist, make_edge, rows, make_weekly_snapshots, write_tables

SETTINGS = Settings("badword", max_neighbours=3)
IDS = range(1, 201)
LISTENERS = {n: 100 + n % 4 for n in IDS if n % 9}
BLOCKED_IDS = {n for n in IDS if n % 10 == 2}

# Artists 1 and 2 are hubs (high-degree nodes); artist 2 is also blocked.
SCORES = {(hub, n): n % 3 / 4 for hub in (1, 2) for n in IDS if n > 2}
SCORES |= {(n, n + step): n % 2 / 2 for n in IDS[2:] for step in (1, 7)}


@pytest.fixture
def warehouse(shuffling_spark, tmp_path):
    folder = write_tables(
        tmp_path,
        artists=[artist(n, f"Badword {n}" if n in BLOCKED_IDS else None) for n in IDS],
        artist_snapshots=[
            row
            for n, count in LISTENERS.items()
            for row in make_weekly_snapshots(n, count)
        ],
        artist_similarities=[
            make_edge(*endpoints, score) for endpoints, score in SCORES.items()
        ],
    )
    warehouse = Warehouse(shuffling_spark, str(tmp_path / "warehouse"))
    register_external_tables(warehouse, ParquetFolder(shuffling_spark, folder))
    return warehouse


def test_neighbour_write_adds_no_shuffle_after_ranking(warehouse, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write_plan)
    rebuild_models(warehouse, SETTINGS, names=["artist_neighbours"])
    plan_after_ranking = plans[-1].split("Window ")[0]
    assert "Exchange" not in plan_after_ranking
    assert re.search("WindowGroupLimit .* Partial", plans[-1])


@pytest.mark.parametrize(
    "words", [1, sieve.MAX_WORDS], ids=["full sieve", "sparse sieve"]
)
def test_large_edge_set_is_ranked_and_range_partitioned(warehouse, monkeypatch, words):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    monkeypatch.setattr(similarity, "_LINKS_PER_TASK", 100)
    rebuild_models(warehouse, SETTINGS, names=["artist_neighbours"])

    visible_ids = LISTENERS.keys() - BLOCKED_IDS
    scores = SCORES | {(b, a): score for (a, b), score in SCORES.items()}
    expected = []
    for artist_id in sorted(visible_ids):
        ranked = sorted(
            (-scores[artist_id, n], -LISTENERS[n], n)
            for n in visible_ids
            if (artist_id, n) in scores
        )
        expected += [
            (artist_id, rank, n, f"Artist {n}")
            for rank, (*_, n) in enumerate(ranked[:3], 1)
        ]
    columns = ("artist_id", "rank", "similar_artist_id", "display_name")
    assert rows(warehouse.read("artist_neighbours"), *columns) == expected

    files = Path(warehouse.root.removeprefix("file:"), "artist_neighbours").rglob(
        "*.parquet"
    )
    ids_per_file = sorted(
        filter(None, (pq.read_table(file)["artist_id"].to_pylist() for file in files))
    )
    assert len(ids_per_file) > 8 and all(ids == sorted(ids) for ids in ids_per_file)
    assert all(lower[-1] < higher[0] for lower, higher in pairwise(ids_per_file))
