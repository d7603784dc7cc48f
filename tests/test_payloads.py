"""Tests for field profiling (against a Python reference) and tag backfill, using synthetic payloads."""

import json
from collections import Counter

import pytest

from groundswell.operators.payloads import profile_response_fields
from groundswell.plans.tags import backfill_tags
from tests.support import (
    RUN_DATE,
    artist,
    make_response,
    rows,
    run_sql_statement,
    make_table_df,
    week,
    write_tables,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

EDGE_CASE_BODIES = [
    '{"a": 1, "a": {"\\u0062": [[], [{}, null, "", "1", 1.5e400, true]]}, "A": "", "a.b": []}',
    '{"": {"": 12345678901234567890123456789012345678901234567890}, "list": [null]}',
    '{"deep":' + "[" * 12 + "]" * 12 + "}",
    '{"$": ' * 300 + '"{[ in a text"' + "}" * 300,
    "{}",
    '{"error": 6}',
    '{"cut": ',
]


def values(value, path="$"):
    yield path, JSON_TYPE_NAMES.get(type(value), "number"), value in ("", [], {})
    if isinstance(value, dict):
        for key, member in value.items():
            yield from values(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from values(element, f"{path}[]")


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_field_profile_matches_python_reference(spark, tiny_tables, tmp_path, source):
    edge_cases = [
        make_response(n, "m", body) for n, body in enumerate(EDGE_CASE_BODIES)
    ] * 2
    folder = write_tables(tmp_path, api_responses=edge_cases if source == "odd" else [])
    folder = tiny_tables if source == "sample" else folder
    run_totals = Counter()
    occurrences = Counter()
    empty_counts = Counter()
    response_counts = Counter()
    for row in run_sql_statement("response_outcomes", folder).to_pylist():
        if row["outcome"] == "ok":
            run_key = row["method"], row["run_date"]
            fields = [
                ((*run_key, path, json_type), is_empty)
                for path, json_type, is_empty in values(json.loads(row["body"]))
            ]
            run_totals[run_key] += 1
            occurrences.update(key for key, _ in fields)
            empty_counts.update(key for key, is_empty in fields if is_empty)
            response_counts.update({key for key, _ in fields})
    assert rows(
        profile_response_fields(spark.read.parquet(f"{folder}/api_responses.parquet"))
    ) == sorted(
        (
            *key,
            count,
            empty_counts[key],
            response_counts[key],
            response_counts[key] / run_totals[key[:2]],
        )
        for key, count in occurrences.items()
    )


def test_tag_backfill_normalises_deduplicates_and_reports_coverage(
    spark, tmp_path, warehouse_of
):
    def make_tag_response(seq, artist_id, tags, **overrides):
        body = {"artist": {"stats": "junk", "tags": {"tag": tags}}}
        return make_response(
            seq, "artist.getInfo", body, artist_id=artist_id, **overrides
        )

    warehouse = warehouse_of(
        write_tables(
            tmp_path,
            artists=[artist(1), artist(2), artist(3)],
            genres=[{"genre": "Rock "}, {"genre": "rock"}],
            genre_artists=[{"genre_id": 2, "artist_id": 2}],
        )
    )
    invalid_tags = [{"name": 80}, "rock", None, {"name": "\xa0"}]
    records = [
        *[
            make_tag_response(
                1, 1, [*invalid_tags, {"name": "\tROCK"}, {"name": "röck"}]
            )
        ]
        * 2,
        make_tag_response(2, 1, [{"name": "rock"}], run_date=week(0)),
        make_tag_response(3, 2, [{"name": "rock"}]),
        make_tag_response(4, 3, {"name": "rock"}),
        make_tag_response(5, 3, [{"name": "rock"}], http_status=500),
        make_tag_response(6, 4, [{"name": "rock"}, {}]),
    ]
    responses_df = make_table_df(spark, "api_responses", records)
    assert rows(backfill_tags(warehouse, responses_df)) == [
        (1, "rock", 5, RUN_DATE, 1, True),
        (1, "röck", 6, RUN_DATE, None, False),
        (2, "rock", 1, RUN_DATE, 1, False),
    ]
    next_batch_df = make_table_df(
        spark, "api_responses", [*records, make_tag_response(7, 3, [{"name": "ska"}])]
    )
    assert rows(backfill_tags(warehouse, next_batch_df), "tag") == [("ska",)]
    assert rows(warehouse.read("tags"), "id") == [(1,), (2,), (3,), (4,)]
    assert rows(warehouse.read("genre_coverage")) == [(3, 1, 2)]
    assert rows(warehouse.read("rejected_tags"), "tag_position", "reason") == [
        *((position, "name_is_not_text") for position in (1, 2, 3)),
        (4, "empty_tag"),
    ]


def test_tag_backfill_rejects_non_objects_and_uses_last_duplicate_key(
    spark, tmp_path, warehouse_of
):
    entries = (
        r""""{\"name\": \"rock\"}", [{"name": "pop"}], {"name": 1, "name": "ska"}"""
    )
    body = '{"artist": {"tags": {"tag": [' + entries + "]}}}"
    responses_df = make_table_df(
        spark, "api_responses", [make_response(1, "artist.getInfo", body, artist_id=1)]
    )
    warehouse = warehouse_of(write_tables(tmp_path, artists=[artist(1)]))
    assert rows(backfill_tags(warehouse, responses_df), "tag", "tag_position") == [
        ("ska", 3)
    ]
    assert rows(warehouse.read("rejected_tags"), "tag_position", "reason") == [
        (1, "name_is_not_text"),
        (2, "name_is_not_text"),
    ]
