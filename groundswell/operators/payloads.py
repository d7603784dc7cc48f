"""Profile the JSON fields of upstream API responses without a predefined schema."""

from pyspark.sql import DataFrame

from groundswell.frames import aggregate, with_column_evaluated_once
from groundswell.operators.responses import ALLOW_DUPLICATE_KEYS_CONF, with_outcome
from groundswell.operators.sieve import deduplicate_by_key
from groundswell.session import default_settings
from groundswell.sources.scratch import materialize

# A node holds a JSON value and its path, plus `members` for an object or `elements` for an array.
_NODE = """named_struct('path', {path}, 'value', {value},
                        'members', try_variant_get({value}, '$', 'map<string, variant>'),
                        'elements', try_variant_get({value}, '$', 'array<variant>'))"""

_MEMBER = _NODE.format(path="node.path || '.' || member.key", value="member.value")
_ELEMENT = _NODE.format(path="node.path || '[]'", value="element")
_CHILDREN = f"""coalesce(transform(map_entries(node.members), member -> {_MEMBER}),
                         transform(node.elements, element -> {_ELEMENT}),
                         array())"""

_JSON_TYPE = """
    CASE WHEN node.members IS NOT NULL THEN 'object'
         WHEN node.elements IS NOT NULL THEN 'array'
         ELSE decode(schema_of_variant(node.value),
                     'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number')
    END"""

_IS_EMPTY = """coalesce(array_size(map_keys(node.members)), array_size(node.elements),
                        length(string(node.value))) <=> 0"""

# The field key concatenates type and path, because strings compare much faster than structs.
_FIELD_DESCRIPTOR = (
    f"named_struct('field', {_JSON_TYPE} || node.path, 'is_empty', {_IS_EMPTY})"
)

# Breadth-first traversal, one nesting level per step. The opening bracket count bounds the depth.
_ALL_VALUES = f"""aggregate(
    sequence(0, regexp_count(body, r'[\\[{{]')),
    named_struct('level', array({_NODE.format(path="'$'", value="root")}),
                 'seen', cast(array() AS array<struct<field string, is_empty boolean>>)),
    (walk, step) -> if(size(walk.level) = 0, walk, named_struct(
        'level', flatten(transform(walk.level, node -> {_CHILDREN})),
        'seen', walk.seen || transform(walk.level, node -> {_FIELD_DESCRIPTOR}))),
    walk -> walk.seen)"""

# Emit one counter record per value, plus one per distinct field in the body.
_FIELD_COUNTER = "named_struct('field', {}, 'is_empty', {}, 'is_value', {})"
_FIELD_COUNTERS = f"""transform(seen, value -> {_FIELD_COUNTER.format("value.field", "value.is_empty", "true")})
    || transform(array_distinct(seen.field), field -> {_FIELD_COUNTER.format("field", "false", "false")})"""


def profile_response_fields(responses: DataFrame) -> DataFrame:
    """Count each `path` and `json_type` pair in successful response bodies, per method and run.

    Each body is fully traversed within its partition and counts are aggregated map-side, so no
    values are materialized and only potentially duplicated bodies are shuffled.
    """
    run_cols = ["method", "run_date"]
    deduplicated = deduplicate_by_key(
        responses.select(*run_cols, "seq", "http_status", "body"), "seq"
    )
    with default_settings(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        successful = with_outcome(deduplicated).where("outcome = 'ok'")
        parsed = with_column_evaluated_once(successful, "root", "parse_json(body)")
        traversed = with_column_evaluated_once(parsed, "seen", _ALL_VALUES)
        field_counters = traversed.selectExpr(*run_cols, f"inline({_FIELD_COUNTERS})")
        count_exprs = {
            "occurrences": "count_if(is_value)",
            "empty_values": "count_if(is_empty)",
            "responses": "count_if(NOT is_value)",
        }
        field_stats = materialize(
            aggregate(field_counters, [*run_cols, "field"], **count_exprs).selectExpr(
                *run_cols,
                "substr(field, instr(field, '$')) AS path",
                "substring_index(field, '$', 1) AS json_type",
                *count_exprs,
            )
        )
    totals = field_stats.where("path = '$'").selectExpr(*run_cols, "responses AS total")
    return field_stats.join(totals, run_cols).selectExpr(
        *field_stats.columns, "responses / total AS share"
    )
