"""Tests for row-level diffs between table versions."""

from dataclasses import replace
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from groundswell.operators import differences
from groundswell.operators.differences import diff_rows
from groundswell.plans.models import rebuild_models
from tests.plans import assert_scalable_plan
from tests.support import frame, rows

CHANGE_COLUMNS = ("row_key", "change_type", "changed_columns")


def test_diff_uses_exact_null_safe_and_nan_safe_equality(shuffling_spark):
    ddl = "id int, day date, b double, a array<string>"
    day = date(2026, 1, 2)
    nan = float("nan")
    unchanged = [
        (1, day, nan, None),
        (None, day, None, []),
        (2, None, 0.5, ["x", None]),
    ]
    old_rows = [(3, day, 1.0, ["x", "y"]), (4, day, None, ["x"]), (5, day, None, None)]
    new_rows = [(3, day, 1.0, ["y", "x"]), (4, day, nan, ["X"]), (6, day, None, None)]
    versions = (
        frame(shuffling_spark, ddl, unchanged + data) for data in (old_rows, new_rows)
    )
    assert rows(
        assert_scalable_plan(diff_rows(*versions, ["id", "day"])), *CHANGE_COLUMNS
    ) == [
        ("3|2026-01-02", "changed", "a"),
        ("4|2026-01-02", "changed", "a,b"),
        ("5|2026-01-02", "removed", None),
        ("6|2026-01-02", "added", None),
    ]


def test_diff_supports_keyless_single_row_tables_with_different_schemas(spark):
    old_df = frame(spark, "at int, n int, old int", [(1, 5, 0)])
    new_df = frame(spark, "new int, n int, at int", [(None, 6, 2)])
    (change,) = assert_scalable_plan(
        diff_rows(old_df, new_df, [], ignored=["at"])
    ).collect()
    assert (*change[:3], change.earlier.n, change.later.n) == (
        "",
        "changed",
        "n,old",
        5,
        6,
    )


@pytest.mark.parametrize(
    "ids", [[None, -(2**63), *range(60), 2**63 - 1], [7] * 63, [None] * 63]
)
def test_diff_by_key_range_matches_full_diff(spark, monkeypatch, ids):
    monkeypatch.setattr(differences, "MIN_RANGE_ROWS", 30)
    ddl = "id bigint, n int, value int"
    key_columns = ["id", "n"]
    old_df = frame(
        spark, ddl, [(row_id, n, 0) for n, row_id in enumerate(ids) if n % 5 != 1]
    )
    new_df = frame(
        spark, ddl, [(row_id, n, n % 3) for n, row_id in enumerate(ids) if n % 7]
    )
    full_diff = sorted(diff_rows(old_df, new_df, key_columns).collect())
    assert {change.change_type for change in full_diff} == set(differences.CHANGE_TYPES)
    assert (
        sorted(diff_rows(old_df, new_df, key_columns, sorted_by="id").collect())
        == full_diff
    )
