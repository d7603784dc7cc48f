"""Tests for the sliding-window rate limit. The IP addresses and salt are dummy values."""

from datetime import timedelta
from hashlib import sha256
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from groundswell.operators.quota import quota_audit, compute_request_statuses
from groundswell.settings import Quota
from tests.support import make_request, rows, make_table_df


@pytest.mark.parametrize("window_seconds", [1, 60])
@pytest.mark.parametrize("splits_bursts", [False, True])
def test_sliding_window_hits_match_brute_force_count(
    spark, shuffling_spark, window_seconds, splits_bursts
):
    session = shuffling_spark if splits_bursts else spark
    rng = Random(window_seconds)
    window = timedelta(seconds=window_seconds)
    requests = [
        make_request(
            n,
            rng.randint(0, 30) * window_seconds / 4 + rng.choice([0, 0, 1e-6, -1e-6]),
            real_ip=rng.choice("aaab"),
        )
        for n in range(300)
    ]
    quota = Quota("salt", window_seconds, max_requests=20)
    audit_df = quota_audit(
        make_table_df(session, "web_requests", requests + requests[:50]), quota
    )

    def build_expected_row(request):
        hits = sum(
            other["real_ip"] == request["real_ip"]
            and request["ts"] - window < other["ts"]
            and (other["ts"], other["request_id"])
            <= (request["ts"], request["request_id"])
            for other in requests
        )
        client_key = sha256(f"salt:{request['real_ip']}".encode()).hexdigest()
        return (
            request["request_id"],
            client_key,
            request["ts"],
            hits,
            hits <= 20,
            max(20 - hits, 0),
        )

    assert rows(audit_df) == list(map(build_expected_row, requests))
    # Only the burst-splitting code path reads sorted events back from disk.
    assert bool(audit_df.inputFiles()) == splits_bursts


def test_only_bursts_are_range_sorted_and_raw_ips_are_not_stored(shuffling_spark):
    burst_requests = [
        make_request(n, n / 100, forwarded_for="198.51.100.1") for n in range(1000)
    ]
    normal_requests = [
        make_request(n, n, real_ip=f"198.51.100.{n % 50}") for n in range(1000, 3000)
    ]
    requests_df = make_table_df(
        shuffling_spark, "web_requests", burst_requests + normal_requests
    )
    quota = Quota("salt")
    statuses_df = compute_request_statuses(
        requests_df, shuffling_spark.range(1).toDF("artist_id"), quota
    )
    for result_df in (quota_audit(requests_df, quota), statuses_df):
        stored_tables = [
            pq.read_table(urlparse(file).path) for file in result_df.inputFiles()
        ]
        assert not any(
            "198.51.100" in str(table.to_pydict()) for table in stored_tables
        )
        # One window entry and one exit event per burst request, plus two rows per burst time bucket.
        assert (
            sum(len(table) for table in stored_tables if "phase" in table.column_names)
            == 2004
        )
