"""Classify the outcomes of landed API responses and parse their bodies.

The landing log has one row per HTTP attempt. Rows with the same `seq` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, with_column_evaluated_once
from groundswell.functions.names import name_key, normalize_tag
from groundswell.functions.numeric import parse_digits, parse_finite
from groundswell.operators.keyed import first_per_key
from groundswell.operators.ranking import top_per_group

ARTIST_INFO = "artist.getInfo"
SIMILAR_LIST = "artist.getSimilar"
CHART_LIST = "chart.getTopArtists"
GENRE_LIST = "tag.getTopArtists"
COUNTRY_LIST = "geo.getTopArtists"
TOP_TAGS = "chart.getTopTags"

# Maps each API method that lists artists to the body field containing the list.
LIST_FIELDS = {
    CHART_LIST: "artists",
    GENRE_LIST: "topartists",
    COUNTRY_LIST: "topartists",
    SIMILAR_LIST: "similarartists",
}

# Upstream API error codes and retryable HTTP statuses.
NOT_FOUND = 6
RATE_LIMITED = 29
TRANSIENT_ERRORS = (8, 11, 16, RATE_LIMITED)
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Popular tags that are not genres.
NON_GENRE_TAGS = (
    "seen live",
    "female vocalists",
    "female vocalist",
    "male vocalists",
    "bookmark",
    "favorites",
    "albums i own",
    "love",
    "beautiful",
    "cover",
    "mellow",
    "guitar",
    "piano",
    "80s",
    "90s",
    "00s",
    "70s",
    "60s",
)

GENRE_LIMIT = 100

# Without this setting, a JSON object with duplicate keys cannot be parsed as a variant.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Response body schemas. Numbers are read as strings because they may be quoted, unquoted or
# malformed. A variant is used where the JSON type of a value matters.
_INFO_BODY_SCHEMA = "artist struct<stats struct<listeners string, playcount string>>"
_TAGS_BODY_SCHEMA = "tags struct<tag array<string>>"
_ARTIST_TAGS_BODY_SCHEMA = "artist struct<tags struct<tag array<variant>>>"
_ENTRY_SCHEMA = (
    "struct<name variant, mbid variant, match string, `@attr` struct<rank string>>"
)
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'unparsed')"""

_REQUEST_KEY = ("method", "run_date", "artist_id", "lookup", "subject", "page")


def _list_body_schema(entry_schema: str) -> str:
    fields = sorted(set(LIST_FIELDS.values()))
    return ", ".join(
        f"{field} struct<artist array<{entry_schema}>>" for field in fields
    )


def _variant_to_string_sql(variant_sql: str) -> str:
    """Return SQL that casts a variant to a string, or to null if it is an object or array."""
    return f"if(schema_of_variant({variant_sql}) RLIKE '^(OBJECT|ARRAY)', NULL, string({variant_sql}))"


def _with_parsed_json(
    df: DataFrame, output_col: str, json_sql: str, fields_ddl: str
) -> DataFrame:
    """Parse `json_sql` into `output_col`, which is null unless it is one object matching `fields_ddl`.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the
    input is wrapped in an array and accepted only if the second and last element is a sentinel.
    """
    wrapped_json = f"""concat('{{"items":[', {json_sql}, ',{{"end_marker":', xxhash64({json_sql}), '}}]}}')"""
    schema = f"items array<struct<{fields_ddl}, end_marker string>>, unparsed string"
    is_valid = f"""wrapped.unparsed IS NULL AND size(wrapped.items) = 2
                   AND wrapped.items[1].end_marker = string(xxhash64({json_sql}))"""
    parsed = with_column_evaluated_once(
        df, "wrapped", f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})"
    )
    return parsed.selectExpr(
        *df.columns, f"if({is_valid}, wrapped.items[0], NULL) AS {output_col}"
    )


def with_outcome(responses: DataFrame, body_schema: str | None = None) -> DataFrame:
    """Add each attempt's `outcome` (ok, not_found, transient or fatal), `api_error` and `payload`.

    `payload` is the body parsed with the DDL `body_schema`, or null if it does not match. Only
    those bodies are parsed again, to distinguish a schema mismatch from malformed JSON. An error
    code must be a JSON number; any other error value, such as a quoted "6", is fatal.
    """
    fields_ddl = ", ".join(filter(None, ["error variant", body_schema]))
    with_payload = _with_parsed_json(responses, "payload", "body", fields_ddl)
    with_fallback = _with_parsed_json(
        with_payload, "misfit", "if(payload IS NULL, body, NULL)", "error variant"
    )
    error_json = "nullif(to_json(coalesce(payload.error, misfit.error)), 'null')"
    error_code = f"try_cast({error_json} AS double)"
    return with_fallback.selectExpr(
        *with_payload.columns,
        f"{error_code} AS api_error",
        f"""CASE WHEN http_status IS NULL OR http_status IN {TRANSIENT_STATUSES} THEN 'transient'
                 WHEN http_status >= 400 OR (payload IS NULL AND misfit IS NULL) THEN 'fatal'
                 WHEN {error_json} IS NULL THEN 'ok'
                 WHEN {error_code} = {NOT_FOUND} THEN 'not_found'
                 WHEN {error_code} IN {TRANSIENT_ERRORS} THEN 'transient'
                 ELSE 'fatal'
            END AS outcome""",
    ).withColumn("payload", F.col("payload").dropFields("error"))


def classify_requests(responses: DataFrame) -> DataFrame:
    """Return one row per request, with its latest attempt's outcome and the attempt count."""
    attempts = (
        with_outcome(responses).select(*_REQUEST_KEY, "seq", "outcome").distinct()
    )
    return aggregate(
        attempts, _REQUEST_KEY, final="max(struct(seq, outcome))", attempts="count(*)"
    ).selectExpr("final.seq", *_REQUEST_KEY, "final.outcome", "attempts")


def resolve_lookups(responses: DataFrame) -> DataFrame:
    """Return one result per method, run and artist, falling back from MBID to name if not found.

    Other MBID lookup failures do not fall back, since they do not show that the id is unknown. A
    fallback response that has not landed yet counts as transient.
    """
    lookups = responses.where(
        f"method IN {(ARTIST_INFO, SIMILAR_LIST)} AND artist_id IS NOT NULL"
        " AND lookup IN ('mbid', 'name')"
    )
    key_cols = ("method", "run_date", "artist_id")
    latest_attempts = aggregate(
        with_outcome(lookups),
        key_cols,
        by_mbid="max(if(lookup = 'mbid', struct(seq, outcome), NULL))",
        by_name="max(if(lookup = 'name', struct(seq, outcome), NULL))",
    )
    use_mbid = "by_mbid.outcome <> 'not_found'"
    return latest_attempts.selectExpr(
        *key_cols,
        f"if({use_mbid}, 'mbid', 'name') AS lookup",
        f"if({use_mbid}, by_mbid.seq, by_name.seq) AS seq",
        f"if({use_mbid}, by_mbid.outcome, coalesce(by_name.outcome, 'transient')) AS outcome",
        "by_mbid.outcome <=> 'not_found' AS fell_back",
    )


def parse_counter_responses(responses: DataFrame) -> DataFrame:
    """Parse listener and play counts from artist info responses and assign each a `verdict`.

    'reading' means both counters are valid. 'dead' means the artist was not found by name; an
    unknown MBID alone is inconclusive. 'unreadable' rows keep their body for inspection. Failures
    that the next run will retry are dropped.
    """
    classified = with_outcome(
        responses.where(f"method = '{ARTIST_INFO}'"), _INFO_BODY_SCHEMA
    )
    counter_cols = {
        name: parse_digits(
            f"if(outcome = 'ok', payload.artist.stats.{name}, NULL)", max_digits=18
        )
        for name in ("listeners", "playcount")
    }
    verdict_sql = """
        CASE WHEN outcome = 'ok' AND listeners IS NOT NULL AND playcount IS NOT NULL THEN 'reading'
             WHEN outcome = 'not_found' AND lookup = 'name' THEN 'dead'
             WHEN outcome IN ('ok', 'fatal') THEN 'unreadable'
        END"""
    return (
        with_column_evaluated_once(
            classified.withColumns(counter_cols), "verdict", verdict_sql
        )
        .where("verdict IS NOT NULL")
        .selectExpr(
            "seq",
            "artist_id",
            "run_date",
            "received_at",
            "verdict",
            *counter_cols,
            "http_status",
            "if(verdict = 'unreadable', body, NULL) AS body",
        )
    )


def list_entries(responses: DataFrame) -> DataFrame:
    """Explode successful list responses into one row per artist, keyed by `seq` and `position`.

    `list_rank` and `match` are null when missing or invalid. `source_id` is the artist for which
    a similarity list was requested.
    """

    def artist_list_sql(body_sql: str) -> str:
        cases = (
            f"WHEN '{method}' THEN {body_sql}.{field}"
            for method, field in LIST_FIELDS.items()
        )
        return f"(CASE method {' '.join(cases)} END).artist"

    # On a schema mismatch, parse entries individually so one bad entry does not discard the rest.
    raw_entries_sql = artist_list_sql(
        f"from_json(body, '{_list_body_schema('string')}')"
    )
    fallback_sql = (
        f"transform({raw_entries_sql}, text -> from_json(text, '{_ENTRY_SCHEMA}'))"
    )
    list_responses = with_outcome(
        responses.where(f"method IN {tuple(LIST_FIELDS)}"),
        _list_body_schema(_ENTRY_SCHEMA),
    )
    entries = list_responses.where("outcome = 'ok'").selectExpr(
        "*",
        f"posexplode(if(payload IS NULL, {fallback_sql}, {artist_list_sql('payload')})) AS (index, entry)",
    )
    entry_cols = {
        "name": F.expr(_variant_to_string_sql("entry.name")),
        "name_key": name_key(_variant_to_string_sql("entry.name")),
        "mbid": F.expr(f"nullif({_variant_to_string_sql('entry.mbid')}, '')"),
        "list_rank": parse_digits("entry.`@attr`.rank", max_digits=9).cast("int"),
        "match": parse_finite("entry.match"),
    }
    request_cols = ("method", "run_date", "artist_id AS source_id", "subject", "page")
    parsed = entries.withColumns(entry_cols)
    return parsed.selectExpr(
        "seq", "index + 1 AS position", *request_cols, *entry_cols
    ).distinct()


def parse_tag_entries(responses: DataFrame) -> DataFrame:
    """Return one row per tag in successful artist info responses, with a `reason` if invalid.

    Entries that are not JSON objects have a null name. Evaluate the result with
    `ALLOW_DUPLICATE_KEYS_CONF` applied.
    """
    classified = with_outcome(
        responses.where(f"method = '{ARTIST_INFO}'"), _ARTIST_TAGS_BODY_SCHEMA
    )
    reason_sql = """CASE WHEN NOT schema_of_variant(name) <=> 'STRING' THEN 'name_is_not_text'
                     WHEN tag = '' THEN 'empty_tag' END"""
    return (
        classified.where("outcome = 'ok'")
        .selectExpr("*", "posexplode(payload.artist.tags.tag) AS (index, entry)")
        .withColumn("name", F.expr("try_variant_get(entry, '$.name')"))
        .withColumn("tag", normalize_tag(F.col("name").cast("string")))
        .selectExpr(
            "seq",
            "index + 1 AS tag_position",
            "artist_id",
            "tag",
            "run_date AS fetched_at",
            f"{reason_sql} AS reason",
        )
    )


def genre_vocabulary(responses: DataFrame, limit: int = GENRE_LIMIT) -> DataFrame:
    """Return the first `limit` genres from each run's first successful top-tags response."""
    successful = with_outcome(responses.where(f"method = '{TOP_TAGS}'")).where(
        "outcome = 'ok'"
    )
    first_responses = first_per_key(
        successful.select("run_date", "seq", "body"), ["run_date"], ["seq"]
    )
    tags = (
        first_responses.withColumn("list", F.from_json("body", _TAGS_BODY_SCHEMA))
        .selectExpr("run_date", "posexplode(list.tags.tag) AS (index, text)")
        .withColumn("entry", F.from_json("text", _ENTRY_SCHEMA))
        .withColumn(
            "genre", normalize_tag(F.expr(_variant_to_string_sql("entry.name")))
        )
        .where(f"genre NOT IN {('', *NON_GENRE_TAGS)}")
    )
    distinct_tags = aggregate(tags, ["run_date", "genre"], index="min(index)")
    return top_per_group(distinct_tags, ["run_date"], "index", limit).selectExpr(
        "run_date", "genre", "rank AS genre_position"
    )
