"""Document keys and sampling that tolerate null or duplicate ids and arbitrary extra columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.sources.scratch import materialize

TEXT_SQL = "coalesce(text, '')"
TEXT_KEY_SQL = f"xxhash64({TEXT_SQL})"

# Arrow rejects invalid UTF-8, so replace invalid bytes with U+FFFD before they reach Python tasks.
VALID_TEXT_SQL = f"make_valid_utf8({TEXT_SQL})"

# Non-null key that distinguishes documents even when ids are null or duplicated.
ROW_KEY_SQL = f"concat_ws(':', doc_id, {TEXT_KEY_SQL})"

# Struct form of the row key, which also sorts documents by id with nulls last.
ROW_STRUCT_SQL = f"struct(doc_id IS NULL AS no_id, doc_id, {TEXT_KEY_SQL} AS text_key)"


def column_ddl(df: DataFrame, column: str) -> str:
    """Return a column's name and type as DDL, for output schemas that pass the column through."""
    return f"{column} {df.select(column).schema[0].dataType.simpleString()}"


def constant_array(values: list, element_type: str) -> Column:
    """Embed a small lookup table in the plan as one literal instead of an expression per entry."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def mean_label_by_text(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the mean `label` per `text_key`, joining `labels_df` to the documents on `doc_id`.

    Labels other than 0 and 1, and labels with no matching document, are ignored.
    """
    valid_labels_df = labels_df.selectExpr("doc_id", "double(label) AS label").where(
        "label IN (0, 1)"
    )
    joined_df = docs_df.selectExpr("doc_id", f"{TEXT_KEY_SQL} AS text_key").join(
        valid_labels_df, "doc_id"
    )
    return aggregate(joined_df, ["text_key"], label="avg(label)")


def sample_by_lowest_hash(df: DataFrame, hash_sql: str, limit: int) -> DataFrame:
    """Return up to `limit` distinct rows of the materialised `df` with the lowest `hash_sql`.

    Hashes are uniformly distributed, so a threshold first filters to a few times `limit` rows.
    Otherwise every partition would send its lowest rows to the single task that applies the limit.
    """
    fraction = 4 * (limit + 10) / max(df.count(), 1)
    candidates_df = df.where(
        f"{hash_sql} / {2.0**64!r}D + 0.5 <= {fraction!r}D"
    ).distinct()
    return candidates_df.orderBy(F.expr(hash_sql)).limit(limit)


def sample_texts(
    docs_df: DataFrame,
    labelled_df: DataFrame,
    limit: int,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Sample up to `limit` distinct texts from `labelled_df`, as `text_key`, `label` and `text`.

    Taking the lowest hashes makes the sample independent of partitioning. Sampling uses only the
    keys, and `limit` bounds the size of the broadcast join that fetches the texts.
    """
    sampled_keys_df = sample_by_lowest_hash(
        materialize(labelled_df.select("text_key", "label")), "text_key", limit
    )
    content = F.struct(F.expr(VALID_TEXT_SQL).alias("text"), *extra_columns).alias(
        "content"
    )
    matched_df = docs_df.select(F.expr(TEXT_KEY_SQL).alias("text_key"), content).join(
        F.broadcast(sampled_keys_df), "text_key"
    )
    deduplicated_df = aggregate(
        matched_df, ["text_key", "label"], content="min(content)"
    )
    return deduplicated_df.select("text_key", "label", "content.*")
