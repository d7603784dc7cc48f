"""Edge case tests for column expressions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from groundswell.functions import dates, names, numeric, requests
from groundswell.functions.bands import size_band_columns
from groundswell.operators.profiles import with_public_names
from groundswell.settings import Quota, Settings
from tests import plain
from tests.support import frame, rows


def evaluate_column(spark, ddl, values, column):
    data = [value if isinstance(value, tuple) else (value,) for value in values]
    return frame(spark, ddl, data).select(column).toArrow().column(0).to_pylist()


COUNTS = st.one_of(st.integers(-2000, 2000), st.integers(-(10**18), 10**18))


@given(st.lists(st.tuples(COUNTS, COUNTS), min_size=30))
@example(
    [(1, 800), (-50, 10**6), (201, 20_000), (-1, 10**6), (5, 0), (10**18, 8 * 10**17)]
)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
def test_percent_rounding_matches_exact_fractions(spark, pairs):
    actual = evaluate_column(
        spark, "a bigint, b bigint", pairs, numeric.percent("a", "b")
    )
    expected = (
        plain.round_half_up(Fraction(100 * a, b), 2) if b else None for a, b in pairs
    )
    assert actual == [
        value and pytest.approx(value, rel=1e-15, abs=0) for value in expected
    ]
    assert all(math.copysign(1, value) > 0 for value in actual if value == 0)


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    values = [1.005, -1.005, 0.1 + 0.2 + 0.005, 2.675, 1.0049]
    actual = evaluate_column(spark, "x double", values, numeric.round_float("x"))
    assert actual == [1.01, -1.01, 0.31, 2.68, 1.0]
    assert evaluate_column(
        spark, "x double", [100.01, 100.02], numeric.mean_of_rounded("x")
    ) == [100.02]
    large_counts = [10**18 - 2, 10**18 - 1] * 10
    assert evaluate_column(
        spark, "x bigint", large_counts, numeric.mean_of_counts("x", 0)
    ) == [10**18 - 1]


def test_parsers_accept_only_ascii_digits_and_finite_numbers(spark):
    texts = ["007", "1234", "12\n", "-1", "1.0", "", "٤", None]
    assert (
        evaluate_column(spark, "t string", texts, numeric.parse_digits("t", 3))
        == [7] + [None] * 7
    )
    texts = ["0", ".5", "1e-1", "1e999", "NaN", "inf", "1d", "0x1p1", ""]
    assert (
        evaluate_column(spark, "t string", texts, numeric.parse_finite("t"))
        == [0, 0.5, 0.1] + [None] * 6
    )


def test_size_bands_include_their_lower_bound(spark):
    counts = [0, 9_999, 10_000, 249_999, 250_000, 10**6]
    assert evaluate_column(
        spark, "n bigint", counts, size_band_columns("n")["size_band"]
    ) == [
        "<10k",
        "<10k",
        "10k-50k",
        "100k-250k",
        "250k-500k",
        "1M+",
    ]


def test_names_are_normalized_slugified_and_redacted(spark):
    expected = {
        " Sölvi Rós ": ("solvi ros", "0-solvi-ros"),
        "+44": ("+44", "1-44"),
        "!!!": ("!!!", "2-artist"),
        "aBADWORDs": ("abadwords", "3-redacted"),
        "Ǿłđ Straße Æþœ": ("old strasse aethoe", "4-old-strasse-aethoe"),
        "e\N{COMBINING ACUTE ACCENT}\tİ": ("e\ti", "5-e-i"),
        "Йога ガ": ("йога ガ", "6-йога-ガ"),
    }
    artists_df = frame(
        spark, "artist_id bigint, artist_name string", enumerate(expected)
    )
    result_df = with_public_names(artists_df, "badword")
    assert [row[1:] for row in rows(result_df, "artist_id", "name_norm", "slug")] == [
        *expected.values()
    ]
    assert rows(
        result_df.where("NOT is_display_safe"), "artist_id", "display_name"
    ) == [(3, "[redacted]")]
    assert with_public_names(artists_df, None).where("NOT is_display_safe").isEmpty()


@pytest.mark.parametrize("blocklist", [None, "", "  "])
def test_missing_blocklist_requires_explicit_opt_in(blocklist):
    with pytest.raises(ValueError, match="blocklist"):
        Settings(blocklist).checked_blocklist()
    assert Settings(blocklist, allow_unfiltered_names=True).checked_blocklist() is None


def test_quota_requires_salt_and_omits_it_from_repr():
    with pytest.raises(ValueError, match="salt"):
        Quota("")
    assert "pepper" not in repr(Quota("pepper"))


def test_trigrams_match_reference_implementation(spark):
    texts = ["a", "Ab cd-a", "aaaa aaaa", "!!", "", "x𠀀𠀁y 🎸 z", "½ 2²", "Мир\nмир"]
    actual = evaluate_column(spark, "t string", texts, names.trigrams("t"))
    assert [sorted(grams) for grams in actual] == [
        sorted(plain.trigrams(text)) for text in texts
    ]


def test_weeks_run_from_sunday_to_saturday_in_utc(spark):
    timestamps = [
        datetime(2026, 8, 2, tzinfo=UTC),
        datetime(2026, 8, 8, 23, 59, 59, 999_999, UTC),
    ]
    assert (
        evaluate_column(spark, "ts timestamp", timestamps, dates.utc_week("ts"))
        == [date(2026, 8, 2)] * 2
    )
    assert {dates.latest_sunday(date(2026, 8, day)) for day in range(2, 9)} == {
        date(2026, 8, 2)
    }
    hours = evaluate_column(spark, "ts timestamp", timestamps, dates.utc_hour("ts"))
    assert hours == [timestamps[0], datetime(2026, 8, 8, 23, tzinfo=UTC)]


def test_valid_slugs_are_positive_integers_with_optional_suffix(spark):
    valid = {"7": 7, "007-a\nb": 7, "7-": 7, "9" * 20: None}
    invalid = ["abc", "12x", "0-a", " 7", "7\n", "٤٢", "", None]
    assert evaluate_column(
        spark, "s string", valid, requests.parse_slug_artist_id("s")
    ) == [*valid.values()]
    actual = evaluate_column(
        spark, "s string", [*valid, *invalid], requests.is_valid_slug("s")
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_invalid_limits_are_rejected_rather_than_clamped(spark):
    texts = [None, "025", "26", "0", "", "2.5", "9" * 30]
    assert (
        evaluate_column(
            spark, "t string", texts, requests.parse_result_limit("t", 10, 25)
        )
        == [10, 25] + [None] * 5
    )


def test_client_address_uses_first_forwarded_address(spark):
    headers = [(" a\t, b", "r"), ("", " r"), (None, None), (" ", "r")]
    actual = evaluate_column(
        spark,
        "forwarded_for string, real_ip string",
        headers,
        requests.client_address(),
    )
    assert actual == ["a", " r", "unknown", ""]
