"""Test data builders and result comparison helpers. All data is synthetic."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groundswell.queries.statements import render_statement
from groundswell.sources.schemas import SCHEMAS

SERIES_START = date(2026, 5, 10)
RUN_DATE = date(2026, 8, 30)
NOON = datetime(2026, 8, 30, 12, tzinfo=UTC)


def week(number: int) -> date:
    """Return the Sunday `number` weeks after `SERIES_START`."""
    return SERIES_START + timedelta(weeks=number)


def artist(artist_id, name=None, mbid=None, **more):
    name = f"Artist {artist_id}" if name is None else name
    return {"id": artist_id, "name": name, "mbid": mbid, "created_at": NOON, **more}


def make_snapshots(artist_id, listeners_by_date):
    return [
        {
            "artist_id": artist_id,
            "snapshot_date": day,
            "listeners": count,
            "playcount": 3 * count,
        }
        for day, count in listeners_by_date.items()
    ]


def make_weekly_snapshots(artist_id, *counts, first_week=0):
    """Build snapshots for consecutive Sundays, skipping weeks whose count is None."""
    listeners_by_date = {
        week(n): count
        for n, count in enumerate(counts, first_week)
        if count is not None
    }
    return make_snapshots(artist_id, listeners_by_date)


def make_edge(source, target, score=0.5, name=None):
    return {
        "artist_id": source,
        "similar_artist_id": target,
        "similar_name": name or f"Artist {target}",
        "similarity_score": score,
        "fetched_at": RUN_DATE,
    }


def make_chart_row(artist_id, page=1, rank=1, snapshot_date=RUN_DATE):
    return {
        "artist_id": artist_id,
        "page": page,
        "rank": rank,
        "snapshot_date": snapshot_date,
    }


def make_response(seq, method, body, **more):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "attempt": 1,
        "http_status": 200,
        "run_date": RUN_DATE,
        "received_at": NOON,
    }
    return {"seq": seq, "method": method, "body": text, **defaults, **more}


def make_artist_info_response(
    seq, artist_id, listeners, playcount="1", lookup="mbid", **more
):
    body = {"artist": {"stats": {"listeners": listeners, "playcount": playcount}}}
    return make_response(
        seq, "artist.getInfo", body, artist_id=artist_id, lookup=lookup, **more
    )


def make_error_response(seq, artist_id, error_code, lookup, **more):
    body = {"error": error_code, "message": "made up"}
    return make_response(
        seq, "artist.getInfo", body, artist_id=artist_id, lookup=lookup, **more
    )


def make_chart_response(seq, page, *entries, **more):
    return make_response(
        seq, "chart.getTopArtists", {"artists": {"artist": entries}}, page=page, **more
    )


def make_request(request_id, seconds=0.0, route="stats", **more):
    ts = NOON + timedelta(seconds=seconds)
    return {"request_id": request_id, "ts": ts, "route": route, **more}


def make_arrow_table(table: str, records) -> pa.Table:
    """Build an Arrow table with the declared schema of `table`.

    Missing IDs default to the 1-based row number; other missing fields are null.
    """
    records_with_ids = [
        {"id": number, **record} for number, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(records_with_ids, to_arrow_schema(SCHEMAS[table]))


def make_table_df(spark, table: str, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), SCHEMAS[table])


def frame(spark, ddl: str, data) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, values, strict=True)) for values in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **records) -> str:
    """Write all declared tables to a new subdirectory of `folder`; omitted tables are empty."""
    target = folder / f"tables-{uuid4().hex}"
    target.mkdir()
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, records.get(table, ())), target / f"{table}.parquet"
        )
    return str(target)


def write_landing_file(folder: Path, table: str, records) -> None:
    """Atomically add a file to a landing directory via a temporary name that Spark ignores."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, records), folder / "_partial")
    (folder / "_partial").rename(folder / f"{uuid4().hex}.parquet")


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def connect_duckdb(folder: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with one view per table, read from `folder` unless overridden."""
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        arrow_table = (
            overrides[table]
            if table in overrides
            else pq.read_table(f"{folder}/{table}.parquet")
        )
        connection.register(table, arrow_table)
    return connection


def run_sql_statement(name: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result."""
    return (
        connect_duckdb(folder, **overrides).sql(render_statement(name)).to_arrow_table()
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last, selecting only `columns` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values, strict=True), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value):
    if isinstance(value, float):
        return (math.isnan(value), 0 if math.isnan(value) else round(value, 7))
    return (2, 0) if value is None else (0, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order.

    Doubles are compared with a small tolerance to allow for differences in summation order.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
