"""Tests for distributed ranks and percentiles against non-distributed reference implementations."""

from collections import defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from groundswell.operators import ranking
from tests import plain
from tests.support import frame, rows

SCHEMA_DDL = "id bigint, cohort string, value double"


@pytest.fixture(scope="module")
def scattered_spark(spark):
    """Return a session with AQE coalescing and auto-broadcast off, so small shuffles keep all partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def records():
    rng = Random(3)
    values = [
        rng.choice([7.0, 7.0, None, rng.uniform(-50, 50), rng.lognormvariate(0, 9)])
        for _ in range(503)
    ]
    random_records = [(n, rng.choice("aaab"), value) for n, value in enumerate(values)]
    return [*random_records, (1000, "alone", -2.5), (1001, "blank", None)]


def test_rows_are_numbered_across_partitions(scattered_spark, records):
    numbered = ranking.number_rows(
        frame(scattered_spark, SCHEMA_DDL, records), ["cohort", "id"], "place"
    )
    sorted_records = sorted(records, key=lambda record: (record[1], record[0]))
    assert rows(numbered.frame, "place", "id") == [
        (n, r[0]) for n, r in enumerate(sorted_records, 1)
    ]
    assert numbered.total == len(records)
    assert len(numbered.frame.inputFiles()) > 1


@pytest.mark.parametrize("count", [0, 3, 5, 13, 504])
def test_ntile_matches_window_function(scattered_spark, records, count):
    df = frame(scattered_spark, SCHEMA_DDL, records[:count])
    expected_df = df.selectExpr("id", "ntile(5) OVER (ORDER BY value, id)")
    assert rows(
        ranking.with_ntile(df, ["value", "id"], 5, "tile"), "id", "tile"
    ) == rows(expected_df)


def test_sequential_ids_continue_from_last_id(spark):
    numbered_df = ranking.with_sequential_ids(
        frame(spark, "name string", [("b",), ("a",)]), 40, ["name"]
    )
    assert rows(numbered_df, "name", "id") == [("a", 41), ("b", 42)]


def test_percentiles_interpolate_like_numpy(scattered_spark, records):
    percentile_levels = {
        "least": 0,
        "p25": 25,
        "median": 50,
        "p90": 90,
        "greatest": 100,
    }
    result_df = ranking.exact_percentiles(
        frame(scattered_spark, SCHEMA_DDL, records),
        ["cohort"],
        "value",
        **percentile_levels
    )
    assert [row[0] for row in rows(result_df)] == ["a", "alone", "b", "blank"]
    for cohort, count, *percentiles in rows(result_df):
        values = [value for _, row_cohort, value in records if row_cohort == cohort]
        non_null_values = [value for value in values if value is not None]
        assert count == len(values)
        assert percentiles == [
            (
                pytest.approx(np.percentile(non_null_values, p), rel=1e-12)
                if non_null_values
                else None
            )
            for p in percentile_levels.values()
        ]


def test_percent_ranks_skip_nulls_and_rank_ties_equally(scattered_spark, records):
    df = frame(scattered_spark, SCHEMA_DDL, records)
    ranks = ranking.percent_ranks(
        df, "value", overall="'all'", own="nullif(cohort, 'b')"
    )
    ranked_df = ranks.add_to(df, "id")
    values_by_cohort = defaultdict(list)
    for _, cohort, value in records:
        if value is not None:
            values_by_cohort[cohort].append(value)
            values_by_cohort["all"].append(value)

    def compute_percent_rank(value, cohort):
        if value is None or cohort == "b":
            return None
        count_below = sum(other < value for other in values_by_cohort[cohort])
        return plain.round_half_up(
            Fraction(count_below, max(len(values_by_cohort[cohort]) - 1, 1)), 4
        )

    expected = [
        (n, compute_percent_rank(value, "all"), compute_percent_rank(value, cohort))
        for n, cohort, value in records
    ]
    assert rows(ranked_df, "id", "overall", "own") == expected


def test_top_rows_break_ties_and_skip_nulls(spark):
    df = frame(
        spark,
        SCHEMA_DDL,
        [(3, "a", 2.0), (2, "a", 2.0), (1, "a", None), (4, "a", -1.0)],
    )
    assert rows(ranking.top_rows(df, "value", "id", 9), "rank", "id") == [
        (1, 2),
        (2, 3),
        (3, 4),
    ]
