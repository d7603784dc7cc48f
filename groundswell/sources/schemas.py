"""Schema definitions for the stored tables and the two raw logs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from stored data or has the wrong type."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


STORED_TABLE_SCHEMAS = {
    "artists": _build_schema(
        id=BIGINT,
        name=TEXT,
        mbid=TEXT,
        created_at=TIMESTAMP,
        last_error_code=INT,
        last_error_at=TIMESTAMP,
    ),
    "artist_snapshots": _build_schema(
        id=BIGINT,
        artist_id=BIGINT,
        listeners=BIGINT,
        playcount=BIGINT,
        snapshot_date=DATE,
    ),
    "weekly_charts": _build_schema(
        id=BIGINT, artist_id=BIGINT, rank=INT, page=INT, snapshot_date=DATE
    ),
    "artist_similarities": _build_schema(
        id=BIGINT,
        artist_id=BIGINT,
        similar_artist_id=BIGINT,
        similar_name=TEXT,
        similar_mbid=TEXT,
        similarity_score=DOUBLE,
        fetched_at=DATE,
    ),
    "genres": _build_schema(id=BIGINT, genre=TEXT, fetched_at=DATE),
    "genre_artists": _build_schema(
        id=BIGINT, genre_id=BIGINT, artist_id=BIGINT, rank_in_genre=INT, fetched_at=DATE
    ),
    "countries": _build_schema(id=BIGINT, country=TEXT, fetched_at=DATE),
    "country_artists": _build_schema(
        id=BIGINT,
        country_id=BIGINT,
        artist_id=BIGINT,
        rank_in_country=INT,
        fetched_at=DATE,
    ),
}

RAW_LOG_SCHEMAS = {
    "api_responses": _build_schema(
        seq=BIGINT,
        method=TEXT,
        artist_id=BIGINT,
        lookup=TEXT,
        subject=TEXT,
        page=INT,
        attempt=INT,
        http_status=INT,
        body=TEXT,
        run_date=DATE,
        received_at=TIMESTAMP,
    ),
    "web_requests": _build_schema(
        request_id=BIGINT,
        ts=TIMESTAMP,
        forwarded_for=TEXT,
        real_ip=TEXT,
        route=TEXT,
        slug=TEXT,
        q=TEXT,
        row_limit=TEXT,
        vs=TEXT,
        slice_type=TEXT,
        slice_key=TEXT,
        genre=TEXT,
    ),
}

SCHEMAS = STORED_TABLE_SCHEMAS | RAW_LOG_SCHEMAS

# Natural keys of the tables that reference artists. Each table also has a surrogate `id`.
NATURAL_KEYS = {
    "artist_snapshots": ("artist_id", "snapshot_date"),
    "weekly_charts": ("artist_id", "page", "rank", "snapshot_date"),
    "artist_similarities": ("artist_id", "similar_name"),
    "genre_artists": ("genre_id", "artist_id"),
    "country_artists": ("country_id", "artist_id"),
}

# Columns that may be missing from older data. They read as null once the schema is applied.
ADDED_COLUMNS = {"artists": ("last_error_code", "last_error_at")}

# Partition column of each partitioned table.
PARTITION_COLUMNS = {
    "artist_snapshots": "snapshot_date",
    "listener_growth": "snapshot_date",
    "artist_timeseries": "snapshot_date",
}

# Sort order within each table's files, which enables data skipping when filtering by artist.
SORT_COLUMNS = {
    "artist_snapshots": ("artist_id",),
    "listener_growth": ("artist_id",),
    "artist_timeseries": ("artist_id",),
    "artist_base": ("artist_id",),
    "artist_chart_position": ("artist_id",),
    "artist_growth_summary": ("artist_id",),
    "artist_similarity_network": ("artist_id", "similar_name"),
    "artist_profile": ("artist_id",),
    "artist_search_table": ("artist_id",),
    "artist_neighbours": ("artist_id", "rank"),
}


def validate_schema(
    table: str, actual_schema: StructType, may_lack: tuple[str, ...] = ()
) -> None:
    """Raise `SchemaError` if a declared column has the wrong type or is missing.

    Columns listed in `may_lack` are allowed to be missing.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None and field.name not in may_lack:
            raise SchemaError(f"{table}.{field.name} is missing")
        if actual_type is not None and actual_type != field.dataType:
            raise SchemaError(
                f"{table}.{field.name} is {actual_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
