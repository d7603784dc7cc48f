"""Tests for batch load output, idempotency and recovery after interruption."""

from collections import Counter

import pytest

from groundswell.operators.audits import count_table_changes
from groundswell.plans import list_loads, runs, worklists
from groundswell.plans.snapshot_load import load_snapshots
from groundswell.queries.ingestion import full_setup_run
from groundswell.settings import Settings
from groundswell.sources.schemas import SCHEMAS, STORED_TABLE_SCHEMAS
from tests import plain
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    RUN_DATE,
    make_error_response,
    artist,
    make_chart_response,
    make_chart_row,
    read_records,
    make_artist_info_response,
    make_response,
    rows,
    make_snapshots,
    make_table_df,
    week,
    write_tables,
)


def make_responses_df(spark, *records):
    return make_table_df(spark, "api_responses", records)


def collect_tables(warehouse):
    return {table: rows(warehouse.read(table)) for table in warehouse.tables}


def test_artist_upsert_matches_sequential_processing(spark, tmp_path, warehouse_of):
    existing_artists = [
        artist(7, "Owl"),
        artist(9, "OWL ", "held"),
        artist(8, "Echo", "echo"),
    ]
    warehouse = warehouse_of(write_tables(tmp_path, artists=existing_artists))
    mentions = [
        ("Mose", ""),
        (" mose ", "m1"),
        ("MOSE", "m2"),
        ("Thief", "m2"),
        ("Thief", "echo"),
        ("owl", "held"),
        ("owl", "free"),
        ("Môse", None),
        ("  ", "unnamed"),
    ]
    responses_df = make_responses_df(
        spark, make_chart_response(1, 1, *({"name": n, "mbid": m} for n, m in mentions))
    )
    list_loads.upsert_artists(warehouse, responses_df)

    assert rows(warehouse.read("artists"), "id", "name", "mbid") == [
        (7, "Owl", "free"),
        (8, "Echo", "echo"),
        (9, "OWL ", "held"),
        (10, "Mose", "m1"),
        (11, "Môse", None),
    ]
    resolved_mentions = rows(warehouse.read("artist_mentions"), "position", "artist_id")
    assert resolved_mentions == [(1, 10), (2, 10), (3, 10), (6, 7), (7, 7), (8, 11)]
    assert rows(warehouse.read("rejected_entries"), "position", "reason") == [
        (4, "mbid_of_another_name"),
        (5, "mbid_of_another_name"),
        (9, "no_name"),
    ]
    before = collect_tables(warehouse)
    list_loads.upsert_artists(warehouse, responses_df)
    assert collect_tables(warehouse) == before


def test_chart_page_range_load_is_idempotent(spark, tmp_path, warehouse_of):
    warehouse = warehouse_of(write_tables(tmp_path))
    responses_df = make_responses_df(
        spark,
        *(make_chart_response(n, n, {}, {"name": f"Page {n}"}) for n in (1, 2, 3)),
    )
    inserted_df = list_loads.load_charts(warehouse, responses_df, pages=(2, 3))
    assert rows(inserted_df, "page", "rank") == [(2, 2), (3, 2)]
    before = collect_tables(warehouse)
    assert list_loads.load_charts(warehouse, responses_df, pages=(2, 3)).isEmpty()
    assert collect_tables(warehouse) == before


def make_ranked_list_response(seq, method, subject, **overrides):
    body = {
        "topartists": {
            "artist": [{"name": f"Star of {subject}", "@attr": {"rank": "3"}}]
        }
    }
    return make_response(seq, method, body, subject=subject, **overrides)


def test_genre_load_continues_after_failed_response(spark, tmp_path, warehouse_of):
    warehouse = warehouse_of(
        write_tables(tmp_path, genres=[{"genre": "b", "fetched_at": week(0)}])
    )
    responses_df = make_responses_df(
        spark,
        make_response(
            0, "chart.getTopTags", {"tags": {"tag": [{"name": name} for name in "abc"]}}
        ),
        make_ranked_list_response(1, "tag.getTopArtists", "a", http_status=500),
        make_ranked_list_response(2, "tag.getTopArtists", "b"),
        make_ranked_list_response(3, "tag.getTopArtists", "c"),
    )
    inserted_df = list_loads.load_genres(warehouse, responses_df, genre_limit=2)
    assert rows(inserted_df, "genre", "new_genre", "rank_in_genre") == [("b", False, 3)]
    assert rows(warehouse.read("genres")) == [(1, "b", week(0)), (2, "a", RUN_DATE)]


def test_dry_run_returns_rows_without_committing(spark, tmp_path, warehouse_of):
    warehouse = warehouse_of(write_tables(tmp_path))
    responses_df = make_responses_df(
        spark,
        *(
            make_ranked_list_response(n, "geo.getTopArtists", f"Land {n}")
            for n in (1, 2)
        ),
    )
    preview_df = list_loads.load_countries(
        warehouse, responses_df, countries=["Land 2"], dry_run=True
    )
    assert rows(preview_df, "country", "new_country") == [("Land 2", True)]
    warehouse.refresh()
    assert warehouse.version == 1


def test_similarity_lists_load_in_chart_order_and_resume(spark, tmp_path, warehouse_of):
    charts = [make_chart_row(1, page=9), make_chart_row(2, page=1)]
    warehouse = warehouse_of(
        write_tables(tmp_path, artists=[artist(1), artist(2)], weekly_charts=charts)
    )
    body = {
        "similarartists": {
            "artist": [{"name": "New", "match": 0}, {"name": "No", "match": "x"}]
        }
    }
    responses_df = make_responses_df(
        spark,
        *(
            make_response(n, "artist.getSimilar", body, artist_id=n, lookup="name")
            for n in (1, 2)
        ),
    )
    assert rows(
        worklists.publish_similarity_worklist(warehouse, limit=1), "artist_id"
    ) == [(2,)]
    assert rows(
        list_loads.load_similar(warehouse, responses_df, limit=1), "artist_id"
    ) == [(2,)]
    assert rows(list_loads.load_similar(warehouse, responses_df), "artist_id") == [(1,)]
    edges = rows(
        warehouse.read("artist_similarities"), "id", "artist_id", "similar_artist_id"
    )
    assert edges == [(1, 2, 3), (2, 1, 3)]
    assert rows(worklists.tracked_artists(warehouse), "artist_id") == [(1,), (2,)]


def test_interrupted_snapshot_load_completes_on_next_run(spark, tmp_path, warehouse_of):
    folder = write_tables(
        tmp_path,
        artists=[artist(n) for n in range(1, 6)],
        weekly_charts=[make_chart_row(n) for n in range(1, 5)],
        artist_snapshots=make_snapshots(4, {RUN_DATE: 40}),
    )
    warehouse = warehouse_of(folder)
    monday = RUN_DATE.replace(day=31)
    assert rows(
        worklists.publish_snapshot_worklist(warehouse, monday, limit=2), "artist_id"
    ) == [
        (1,),
        (2,),
    ]
    first_batch = [
        *(make_artist_info_response(1, 1, "10"), make_artist_info_response(2, 1, "11")),
        *(make_error_response(3, 2, 6, "name"), make_artist_info_response(4, 2, "20")),
        *(make_error_response(5, 3, 6, "mbid"), make_artist_info_response(6, 3, "n/a")),
        *(make_artist_info_response(7, 4, "41"), make_artist_info_response(8, 5, "50")),
    ]
    result = load_snapshots(warehouse, make_responses_df(spark, *first_batch), RUN_DATE)
    assert rows(result.outcomes, "artist_id", "error_code") == [
        (1, None),
        (2, 6),
        (3, -1),
    ]

    result = load_snapshots(
        warehouse,
        make_responses_df(spark, *first_batch, make_artist_info_response(9, 3, "30")),
        RUN_DATE,
    )
    assert (result.written, result.dead, result.retry) == (1, 0, 0)
    snapshots = rows(warehouse.read("artist_snapshots"), "id", "artist_id", "listeners")
    assert snapshots == [(1, 4, 40), (2, 1, 10), (3, 3, 30)]
    not_found_df = warehouse.read("artists").where("last_error_code = 6")
    assert rows(not_found_df, "id", "last_error_at") == [(2, NOON)]
    assert rows(warehouse.read("unreadable_responses"), "seq") == [(6,)]


def reference_setup_changes(folder):
    """Compute the expected `count_table_changes` rows for a full setup using the sequential loader."""
    tables = {table: read_records(folder, table) for table in SCHEMAS}
    loader = plain.SequentialLoader(tables)
    loader.load_charts()
    loader.load_snapshots(RUN_DATE)
    loader.load_genres()
    loader.load_countries()
    loader.load_similar()
    update_counts = Counter(
        artists=sum(row != loader.artists[row["id"]] for row in tables["artists"])
    )
    return sorted(
        (t, len(tables[t]), loader.added[t], update_counts[t])
        for t in STORED_TABLE_SCHEMAS
    )


def test_full_setup_matches_sequential_loader(spark, sample_tables):
    assert rows(full_setup_run(spark, sample_tables)) == reference_setup_changes(
        sample_tables
    )


def test_interrupted_setup_resumes_from_failed_load(
    tmp_path, warehouse_of, monkeypatch
):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=2))
    warehouse = warehouse_of(folder)
    landing_path = f"{folder}/api_responses.parquet"
    before = {table: warehouse.read(table) for table in STORED_TABLE_SCHEMAS}

    def raise_os_error(*args, **kwargs):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(runs, "load_countries", raise_os_error)
        runs.run_full_setup(warehouse, landing_path, RUN_DATE)
    assert runs.run_full_setup(warehouse, landing_path) == ["countries", "similar"]

    changes = [
        rows(count_table_changes(t, before_df, warehouse.read(t)))[0]
        for t, before_df in before.items()
    ]
    assert sorted(changes) == reference_setup_changes(folder)
    after = {
        table: warehouse.read(table).toArrow().to_pydict()
        for table in STORED_TABLE_SCHEMAS
    }
    foreign_keys = {
        "artist_id": "artists",
        "similar_artist_id": "artists",
        "genre_id": "genres",
        "country_id": "countries",
    }
    for columns in after.values():
        assert len(set(columns["id"])) == len(columns["id"])
        for column in foreign_keys.keys() & columns.keys():
            assert set(columns[column]) <= {None, *after[foreign_keys[column]]["id"]}
    assert max(Counter(filter(None, after["artists"]["mbid"])).values()) == 1


def test_entry_with_conflicting_mbid_stays_rejected_on_rerun(
    spark, tmp_path, warehouse_of
):
    def make_similar_response(source_id, name):
        body = {
            "similarartists": {"artist": [{"name": name, "mbid": "new", "match": "1"}]}
        }
        return make_response(
            source_id, "artist.getSimilar", body, artist_id=source_id, lookup="name"
        )

    artists = [artist(1), artist(2), artist(3, "Owl", "old")]
    charts = [make_chart_row(1), make_chart_row(2)]
    warehouse = warehouse_of(
        write_tables(tmp_path, artists=artists, weekly_charts=charts)
    )
    responses_df = make_responses_df(
        spark, make_similar_response(1, "Owl"), make_similar_response(2, "Jay")
    )
    assert rows(list_loads.load_similar(warehouse, responses_df), "similar_name") == [
        ("Owl",)
    ]
    assert rows(list_loads.load_similar(warehouse, responses_df)) == []


def test_weekly_refresh_backfills_interrupted_week(tmp_path, warehouse_of, monkeypatch):
    folder = write_tables(
        tmp_path,
        artists=[artist(1)],
        weekly_charts=[make_chart_row(1)],
        api_responses=[
            make_artist_info_response(n, 1, str(n), run_date=week(n)) for n in (1, 2)
        ],
    )
    warehouse = warehouse_of(folder)

    def run_refresh(sunday, load_fn):
        monkeypatch.setattr(runs, "latest_sunday", lambda: sunday)
        monkeypatch.setattr(runs, "load_snapshots", load_fn)
        runs.run_weekly_refresh(
            warehouse, f"{folder}/api_responses.parquet", Settings("x"), "unused"
        )

    def raise_system_exit(*args, **kwargs):
        raise SystemExit

    for step in ("rebuild_models", "write_report"):
        monkeypatch.setattr(runs, step, lambda *args, **kwargs: None)
    with pytest.raises(SystemExit):
        run_refresh(week(1), raise_system_exit)
    run_refresh(week(2), load_snapshots)
    assert rows(warehouse.read("artist_snapshots"), "snapshot_date") == [
        (week(1),),
        (week(2),),
    ]
    assert warehouse.marks["unloaded_weeks"] == []
