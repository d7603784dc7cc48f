"""Test that sketch-based estimates match exact values within their stated error bounds."""

from bisect import bisect_left
from collections import defaultdict
from math import ceil, floor

import pytest

from groundswell.queries import analyses, requests
from tests.awkward import generate_edge_case_tables
from tests.support import read_records, rows, run_sql_statement, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, sample_tables, tmp_path_factory):
    if request.param == "sample":
        return sample_tables
    tables = generate_edge_case_tables(seed=4) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables)


def is_near_percentile(estimate, values, quantile):
    ordered = sorted(values)
    max_index = len(values) - 1
    return (
        ordered[floor((quantile - 0.01) * max_index)]
        <= estimate
        <= ordered[ceil((quantile + 0.01) * max_index)]
    )


def test_approx_growth_quintiles(spark, folder):
    all_artists = rows(
        run_sql_statement("artist_quintiles", folder),
        "min_weeks",
        "starting_listeners",
        "growth",
    )
    artists = [(start, growth) for weeks, start, growth in all_artists if weeks == 6]
    estimates = rows(analyses.approx_growth_quintiles(spark, folder))
    assert sum(row[1] for row in estimates) == len(artists)
    for quintile, count, low, high, median, p90 in estimates:
        growths = [growth for start, growth in artists if low <= start <= high]
        assert count == len(growths)
        assert is_near_percentile(median, growths, 0.5) and is_near_percentile(
            p90, growths, 0.9
        )
        assert quintile == 5 or is_near_percentile(
            high, [a[0] for a in artists], quintile / 5
        )


def test_approx_listener_percentiles(spark, folder):
    estimates_df = analyses.approx_listener_percentile(spark, folder)
    latest = rows(
        run_sql_statement("artist_base", folder), "latest_listeners", "artist_id"
    )
    assert rows(estimates_df, "latest_listeners", "artist_id") == latest
    counts = [count for count, _ in latest]
    pairs = sorted(set(rows(estimates_df, "latest_listeners", "listener_percentile")))
    assert len(pairs) == len(set(counts))
    assert [percentile for _, percentile in pairs] == sorted(
        percentile for _, percentile in pairs
    )
    for count, percentile in pairs:
        assert abs(
            percentile - bisect_left(counts, count) / (len(counts) - 1)
        ) <= 0.005 + 1 / len(counts)


def test_approx_band_distributions(spark, folder):
    bands = dict(
        rows(run_sql_statement("artist_base", folder), "artist_id", "size_band")
    )
    values = defaultdict(list)
    for row in read_records(folder, "artist_snapshots"):
        for band in (bands[row["artist_id"]], "all"):
            values[row["snapshot_date"], band, "listeners"].append(row["listeners"])
            if row["listeners"]:
                ratio = row["playcount"] / row["listeners"]
                values[row["snapshot_date"], band, "plays_per_listener"].append(ratio)
    estimates = rows(analyses.approx_band_distributions(spark, folder))
    assert [row[:4] for row in estimates] == [
        (*key, len(values[key])) for key in sorted(values)
    ]
    for row in estimates:
        for estimate, quantile in zip(row[4:], (0.25, 0.5, 0.75, 0.9), strict=True):
            assert is_near_percentile(estimate, values[row[:3]], quantile)


def test_approx_distinct_clients(spark, folder):
    client_by_request = dict(
        rows(
            run_sql_statement("request_quota_audit", folder), "request_id", "client_key"
        )
    )
    distinct_clients = defaultdict(set)
    for row in read_records(folder, "web_requests"):
        for period in (str(row["ts"].date()), "all"):
            for route in (row["route"], "all"):
                distinct_clients[period, route].add(
                    client_by_request[row["request_id"]]
                )
    estimates = {
        row[:2]: row[2] for row in rows(requests.approx_client_reach(spark, folder))
    }
    assert estimates == pytest.approx(
        {key: len(clients) for key, clients in distinct_clients.items()},
        rel=0.05,
        abs=2,
    )
