"""Row-level diffs between versions of a table."""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, union_all
from groundswell.session import get_shuffle_partitions

CHANGE_TYPES = ("added", "removed", "changed")

# Spark estimates a range's size from the whole table and would otherwise still shuffle it.
RANGE_SETTINGS = {"spark.sql.maxSinglePartitionBytes": str(2**63 - 1)}

# Minimum, soft maximum and hard maximum number of rows per range, counting both versions.
MIN_RANGE_ROWS = 1 << 16
RANGE_ROWS = 1 << 20
MAX_RANGE_ROWS = 1 << 22

# Every range adds a join to the query plan.
MAX_RANGES = 128


def diff_rows(
    earlier: DataFrame,
    later: DataFrame,
    key: Sequence[str],
    ignored: Collection[str] = (),
    sorted_by: str | None = None,
) -> DataFrame:
    """Return one row per differing `key`, with both versions as the structs `earlier` and `later`.

    `row_key` concatenates the key values with '|', and `change_type` is one of `CHANGE_TYPES`. For
    a changed row, `changed_columns` lists the differing columns, sorted and comma-separated.

    Comparison is exact and null-safe, including for keys, and NaN equals NaN. A column missing from
    one version is treated as null. Keys must be unique, so an empty key suits single-row tables.

    `sorted_by` names an integer key column that the files of both versions are sorted by. Each task
    then reads one key range from both versions, which avoids a shuffle under `RANGE_SETTINGS`. The
    sort order affects only read performance, not the result.
    """
    if sorted_by is not None and sorted_by not in key:
        raise ValueError(f"{sorted_by} is not part of the key {key}")
    # A literal join key forces a nested loop join, so use a zero that Spark cannot constant-fold.
    join_key = (F.struct(*key) if key else F.xxhash64(F.struct("*")) % 1).alias(
        "identity"
    )

    def pack_rows(df: DataFrame, other: DataFrame, name: str) -> DataFrame:
        aligned = df.unionByName(other.limit(0), allowMissingColumns=True)
        return aligned.select(join_key, F.struct("*").alias(name))

    def join_versions(predicate: Column | None = None) -> DataFrame:
        sides = [
            pack_rows(earlier, later, "earlier"),
            pack_rows(later, earlier, "later"),
        ]
        if predicate is not None:
            sides = [side.where(predicate).coalesce(1) for side in sides]
        return sides[0].join(sides[1], "identity", "full")

    predicates = (
        _build_range_predicates([earlier, later], sorted_by) if sorted_by else []
    )
    joined = (
        union_all(map(join_versions, predicates)) if predicates else join_versions()
    )
    columns = sorted({*earlier.columns, *later.columns} - {*key, *ignored})
    changed_names = (
        F.when(~F.col("earlier")[name].eqNullSafe(F.col("later")[name]), name)
        for name in columns
    )
    change_type = """CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed'
                          WHEN differing <> '' THEN 'changed' END"""
    key_parts = (
        F.coalesce(F.col("identity")[name].cast("string"), F.lit("")) for name in key
    )
    return (
        joined.withColumn("row_key", F.concat_ws("|", *key_parts))
        .withColumn("differing", F.concat_ws(",", *changed_names))
        .withColumn("change_type", F.expr(change_type))
        .where("change_type IS NOT NULL")
        .withColumn(
            "changed_columns", F.expr("if(change_type = 'changed', differing, NULL)")
        )
        .select("row_key", "change_type", "changed_columns", "earlier", "later")
    )


def _build_range_predicates(versions: Sequence[DataFrame], column: str) -> list[Column]:
    """Build predicates on `column` that partition the rows into ranges of roughly equal size.

    Returns an empty list if the tables are too small to benefit or too large for one query plan.
    """
    values = union_all(df.select(column) for df in versions)
    num_rows = values.count()
    parallelism = min(
        num_rows // MIN_RANGE_ROWS, get_shuffle_partitions(values.sparkSession)
    )
    num_ranges = min(max(parallelism, num_rows // RANGE_ROWS + 1), MAX_RANGES)
    if num_ranges < 2 or num_rows > MAX_RANGES * MAX_RANGE_ROWS:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    (boundaries,) = values.select(
        F.percentile_approx(column, quantiles, 10 * MAX_RANGES)
    ).first()
    if not boundaries:
        return []
    boundaries, value = sorted(set(boundaries)), F.col(column)
    inner_ranges = (
        (value > low) & (value <= high) for low, high in pairwise(boundaries)
    )
    return [
        value.isNull() | (value <= boundaries[0]),
        *inner_ranges,
        value > boundaries[-1],
    ]


def track_row_changes(
    versions: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each `id` that is missing from the last version or whose `columns` changed.

    `gone_in` is the index of the version in which the row was deleted. For a row that still exists
    it is null, and `columns` hold the latest values. Only `id` and those columns are read, and all
    versions share one shuffle.
    """
    last = len(versions) - 1
    history = union_all(
        df.select("id", *columns, F.lit(i).alias("seen"))
        for i, df in enumerate(versions)
    )
    agg_exprs = {name: f"max(if(seen = {last}, {name}, NULL))" for name in columns}
    agg_exprs |= {f"first_{name}": f"min_by({name}, seen)" for name in columns}
    summary = aggregate(
        history, ["id"], gone_in=f"nullif(max(seen), {last}) + 1", **agg_exprs
    )
    unchanged = " AND ".join(
        ["gone_in IS NULL", *(f"{name} <=> first_{name}" for name in columns)]
    )
    return summary.where(f"NOT ({unchanged})").select("id", "gone_in", *columns)
