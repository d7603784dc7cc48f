"""Deduplication and upsert helpers for keyed tables, since Parquet does not enforce keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundswell.frames import aggregate


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols`.

    Uses an aggregation rather than a window, so each task shuffles only one row per key,
    regardless of how many rows the key has.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    first_df = aggregate(
        df, key_cols, _first=f"min(struct({', '.join([*order_cols, *value_cols])}))"
    )
    return first_df.selectExpr(
        *(name if name in key_cols else f"_first.{name}" for name in df.columns)
    )


def find_new_rows(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the first row for each key in `batch_df` that is not already in `existing_df`."""
    existing_keys_df = existing_df.select(*key_cols).distinct()
    return first_per_key(batch_df, key_cols, order_cols).join(
        existing_keys_df, list(key_cols), "left_anti"
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, replacing rows with matching keys."""
    unchanged_df = existing_df.join(
        updates_df.select(*key_cols), list(key_cols), "left_anti"
    )
    return unchanged_df.unionByName(updates_df).selectExpr(*existing_df.columns)
