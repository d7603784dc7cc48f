"""Deduplicate artists and chart rows, and remap foreign keys that reference merged artists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.names import name_key
from groundswell.operators.keyed import first_per_key
from groundswell.operators.skew import SkewedRows, lookup_join


def duplicate_survivor_map(artists: DataFrame) -> DataFrame:
    """Map each duplicate's `loser_id` to `survivor_id`, the smallest id with the same `name_key`."""
    keyed = artists.select("id", name_key("name").alias("name_key"))
    survivors = aggregate(
        keyed, ["name_key"], survivor_id="min(id)", artists="count(*)"
    )
    return (
        lookup_join(
            keyed, survivors.where("artists > 1"), ["name_key"], spread_by=["id"]
        )
        .where("id <> survivor_id")
        .selectExpr("id AS loser_id", "survivor_id")
    )


def reassign_to_survivors(
    df: DataFrame, survivor_map: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Reassign the rows of duplicate artists to their survivors, keeping `key_cols` unique.

    On a key conflict, the survivor's existing row takes precedence, followed by the reassigned row
    with the smallest id.
    """
    duplicates = survivor_map.selectExpr("loser_id AS artist_id", "survivor_id")
    survivors = survivor_map.selectExpr(
        "survivor_id AS artist_id", "survivor_id"
    ).distinct()
    skewed_rows = SkewedRows(df, ["artist_id"], spread_by=["id"])
    candidates = skewed_rows.join(duplicates.union(survivors)).withColumns(
        {
            "is_moved": F.expr("artist_id <> survivor_id"),
            "artist_id": F.col("survivor_id"),
        }
    )
    reassigned = first_per_key(candidates, key_cols, ["is_moved", "id"]).where(
        "is_moved"
    )
    unchanged = skewed_rows.join(duplicates.select("artist_id"), "left_anti")
    return reassigned.select(*df.columns).unionByName(unchanged)


def remap_foreign_key(
    df: DataFrame, fk_col: str, survivor_map: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Replace duplicate artists' ids in `fk_col` with their survivor ids.

    `keys_like` is the stored table, used to estimate join key skew.
    """
    id_mapping = survivor_map.withColumnRenamed("loser_id", fk_col)
    return (
        lookup_join(df, id_mapping, [fk_col], ["id"], "left", keys_like)
        .withColumn(fk_col, F.coalesce("survivor_id", fk_col))
        .select(*df.columns)
    )


def deduplicate_with_counts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, with its smallest `id` and its row count as `copies`.

    `df` must contain only `id` and `key_cols`.
    """
    return aggregate(df, key_cols, id="min(id)", copies="count(*)").select(
        *df.columns, "copies"
    )
