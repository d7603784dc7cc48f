"""Tests for classifying and parsing landed API responses. The malformed bodies are synthetic."""

import json
from contextlib import suppress
from random import Random

from groundswell.operators import responses
from tests import plain
from tests.support import (
    make_error_response,
    make_chart_response,
    make_artist_info_response,
    make_response,
    rows,
    make_table_df,
)


def make_responses_df(spark, *records):
    return make_table_df(spark, "api_responses", records)


def test_first_matching_rule_determines_outcome(spark):
    cases = [
        (None, "{}", "transient"),
        (429, '{"error":6}', "transient"),
        (404, '{"error":6}', "fatal"),
        (501, "{}", "fatal"),
        (200, '{"error":6}', "not_found"),
        (200, '{"error":6,"artist":"x"}', "not_found"),
        (200, '{"error":"6"}', "fatal"),
        (200, '{"error":"29"}', "fatal"),
        (200, '{"error":"null"}', "fatal"),
        (200, '{"error":16}', "transient"),
        (200, '{"error":10}', "fatal"),
        (200, '{"error":{"code":6}}', "fatal"),
        (200, ' {"error":null,"a":{"error":6}}\n', "ok"),
        (302, "{}", "ok"),
    ]
    records = [
        make_response(n, "m", body, http_status=status)
        for n, (status, body, _) in enumerate(cases)
    ]
    actual = rows(
        responses.with_outcome(make_responses_df(spark, *records)), "seq", "outcome"
    )
    assert actual == [(n, outcome) for n, (_, _, outcome) in enumerate(cases)]


def test_outcome_is_fatal_unless_body_is_single_valid_json_object(spark):
    bodies = [
        None,
        "",
        "null",
        "5",
        '"x"',
        "[]",
        "[{}]",
        '{"a":',
        '{"a":[{}',
        "{} x",
        "{}{}",
        "{},{}",
    ]
    bodies += [
        "{}]",
        '{},{"end_marker":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\t"}',
    ]
    records = [make_response(n, "m", body) for n, body in enumerate(bodies)]
    assert (
        responses.with_outcome(make_responses_df(spark, *records))
        .where("outcome <> 'fatal'")
        .isEmpty()
    )


def test_parsing_matches_strict_json_parser_on_fuzzed_bodies(spark):
    entries = [
        {"name": name, "mbid": "m", "@attr": {"rank": 1}, "x": [{}]} for name in "ab"
    ]
    valid_body = json.dumps({"artists": {"artist": entries}, "error": None})
    rng = Random(7)
    fragments = [
        "",
        *'{}[],:"5 ',
        "null",
        "{}",
        "[]",
        '"x"',
        "5,",
        "[5],",
        '"@attr":[{}],',
        "NaN",
    ]

    def mutate(body):
        start = rng.randrange(len(body) + 1)
        return (
            body[:start]
            + rng.choice(fragments)
            + body[start + rng.choice([0, 0, 1, 3, 11]) :]
        )

    bodies = sorted(
        {mutate(rng.choice([valid_body, mutate(valid_body)])) for _ in range(8000)}
    )
    expected_by_seq = {}
    for seq, body in enumerate(bodies):
        with suppress(ValueError):
            parsed = json.loads(body, parse_constant=int)
            if isinstance(parsed, dict) and parsed.get("error") is None:
                expected_by_seq[seq] = plain.get_nested(parsed, "artists", "artist")
    responses_df = make_responses_df(
        spark,
        *(make_response(n, "chart.getTopArtists", b) for n, b in enumerate(bodies)),
    )
    assert rows(
        responses.with_outcome(responses_df).where("outcome = 'ok'"), "seq"
    ) == list(zip(expected_by_seq))
    entries_df = responses.list_entries(responses_df).where("name IN ('a', 'b')")
    assert rows(entries_df, "seq", "position", "name") == [
        (seq, position, entry["name"])
        for seq, artists in expected_by_seq.items()
        for position, entry in enumerate(
            artists if isinstance(artists, list) else [], 1
        )
        if plain.get_nested(entry, "name") in ("a", "b")
    ]


def test_classify_requests_uses_last_attempt_and_ignores_duplicates(spark):
    throttled = make_error_response(1, 1, 29, "mbid")
    responses_df = make_responses_df(
        spark, throttled, throttled, make_artist_info_response(2, 1, "5", attempt=2)
    )
    actual = rows(
        responses.classify_requests(responses_df), "seq", "outcome", "attempts"
    )
    assert actual == [(2, "ok", 2)]


def test_lookup_falls_back_to_name_only_on_not_found(spark):
    responses_df = make_responses_df(
        spark,
        *(
            make_error_response(1, 1, 6, "mbid"),
            make_artist_info_response(2, 1, "5", lookup="name"),
        ),
        *(
            make_error_response(3, 2, 16, "mbid"),
            make_artist_info_response(4, 2, "5", lookup="name"),
        ),
        make_error_response(5, 3, 6, "mbid"),
        make_error_response(6, 4, 6, "name"),
    )
    assert rows(responses.resolve_lookups(responses_df).drop("method", "run_date")) == [
        (1, "name", 2, "ok", True),
        (2, "mbid", 3, "transient", False),
        (3, "name", None, "transient", True),
        (4, "name", 6, "not_found", False),
    ]


def test_parse_counter_responses_assigns_verdicts(spark):
    responses_df = make_responses_df(
        spark,
        make_artist_info_response(1, 1, "42", 100),
        make_artist_info_response(2, 1, "42", "1.0"),
        make_artist_info_response(3, 1, 42.0),
        make_error_response(4, 1, 6, "mbid"),
        make_error_response(5, 1, 6, "name"),
        make_error_response(6, 1, 16, "name"),
    )
    parsed_df = responses.parse_counter_responses(responses_df)
    assert rows(parsed_df, "seq", "verdict") == [
        (1, "reading"),
        (2, "unreadable"),
        (3, "unreadable"),
        (5, "dead"),
    ]
    assert rows(parsed_df.where("seq = 1"), "listeners", "playcount") == [(42, 100)]


def test_malformed_entry_keeps_position_without_affecting_other_entries(spark):
    page = make_chart_response(
        1, 1, 5, None, {"name": " Owl", "mbid": "", "@attr": "x"}, {"name": "Echo"}
    )
    entries_df = responses.list_entries(make_responses_df(spark, page, page))
    assert rows(entries_df, "position", "name_key", "mbid") == [
        (1, None, None),
        (2, None, None),
        (3, "owl", None),
        (4, "echo", None),
    ]


def test_genre_vocabulary_applies_limit_after_dropping_duplicates_and_non_genres(spark):
    def make_tags_response(seq, *names, **overrides):
        return make_response(
            seq,
            "chart.getTopTags",
            {"tags": {"tag": [{"name": n} for n in names]}},
            **overrides,
        )

    responses_df = make_responses_df(
        spark,
        make_tags_response(1, "failed", http_status=500),
        make_tags_response(
            2, "Rock", "seen live", "80s", " rock\t", "", "Jazz", "folk"
        ),
        make_tags_response(3, "later"),
    )
    actual = rows(
        responses.genre_vocabulary(responses_df, limit=2), "genre_position", "genre"
    )
    assert actual == [(1, "rock"), (2, "jazz")]


def test_non_scalar_names_and_mbids_parse_as_null(spark):
    entries = [
        {"name": {"a": 1}},
        {"name": ["A"]},
        {"name": 311, "mbid": {}},
        {"name": "{}"},
    ]
    parsed_df = responses.list_entries(
        make_responses_df(spark, make_chart_response(1, 1, *entries))
    )
    assert rows(parsed_df, "position", "name", "mbid") == [
        (1, None, None),
        (2, None, None),
        (3, "311", None),
        (4, "{}", None),
    ]
