"""Skew-resistant joins for data where one key holds a large share of the rows.

Hub artists, popular slugs and placeholder names all produce hot keys. Salts are row hashes rather
than random numbers, so a retried task sends each row to the same partition.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import store

# Hot keys get more splits than there are tasks, because some splits hash to the same task.
SPLITS_PER_TASK = 4

# The maximum number of hot keys, and the smallest share of rows the sketch can distinguish from
# noise. Less frequent keys are left to Spark's adaptive skew handling.
MAX_HOT_KEYS = 100
MIN_HOT_SHARE = 0.002
_SKETCH_SIZE = 3000

# A key that yields fewer pairs than this is not worth splitting.
MIN_PAIRS_TO_TILE = 10_000

# Tiles are sized from a 1-in-N sample of rows. Tile sizes do not affect the join result.
_SAMPLE_STRIDE = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the `xxhash64` of each key too large for one split, using a one-pass top-k sketch."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Coalescing bounds how many sketches have to be merged.
    hashes = rows.selectExpr(f"xxhash64({', '.join(key)}) AS hash").coalesce(
        num_partitions
    )
    sketch_sql = f"approx_top_k(hash, {MAX_HOT_KEYS}, {_SKETCH_SIZE})"
    row_count, top_keys = hashes.selectExpr("count(*)", sketch_sql).first()
    threshold = row_count * max(1 / (SPLITS_PER_TASK * num_partitions), MIN_HOT_SHARE)
    return [key_hash for key_hash, count in top_keys or () if count > max(threshold, 1)]


def is_hot_key_sql(key: Sequence[str], hashes: Sequence[int]) -> str:
    """Return a SQL predicate matching the keys identified by `hot_key_hashes`."""
    return f"xxhash64({', '.join(key)}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


class SkewedRows:
    """Rows with a possibly skewed join `key`, salted by `spread_by` columns that vary within a key.

    Detecting hot keys takes an extra pass over the key columns, which must not recompute a shuffle.
    Either materialize the output of a join, window or aggregation first, or pass `keys_like`, a
    plain scan with the same hot keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        spread_by: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._keys = rows if keys_like is None else keys_like
        self._key = list(key)
        self._row_hash = f"xxhash64({', '.join(spread_by)})"
        self._pieces = SPLITS_PER_TASK * get_shuffle_partitions(rows.sparkSession)

    @cached_property
    def _hot_hashes(self) -> list[int]:
        return hot_key_hashes(self._keys, self._key)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup with few rows per key; `how` is inner, left, left_semi or left_anti.

        A lookup small enough to broadcast is joined directly. Otherwise each hot key is salted to
        spread its rows across tasks, and its lookup rows are replicated for every salt value.
        """
        if fits_broadcast(lookup) or not self._hot_hashes:
            return self._rows.join(lookup, self._key, how)
        key_types = {name: self._rows.schema[name].dataType for name in self._key}
        if any(
            lookup.schema[name].dataType != key_type
            for name, key_type in key_types.items()
        ):
            raise TypeError(f"both sides must have the same types for {self._key}")
        is_hot = is_hot_key_sql(self._key, self._hot_hashes)
        salt_sql = f"if({is_hot}, int(pmod({self._row_hash}, {self._pieces})), 0)"
        all_salts_sql = f"explode(sequence(0, if({is_hot}, {self._pieces - 1}, 0)))"
        salted = self._rows.withColumn("_salt", F.expr(salt_sql))
        replicated = lookup.withColumn("_salt", F.expr(all_salts_sql))
        return salted.join(replicated, [*self._key, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run `SkewedRows.join` on rows that are joined only once."""
    return SkewedRows(rows, key, spread_by, keys_like).join(lookup, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id_columns: Sequence[str],
    right_id_columns: Sequence[str],
) -> DataFrame:
    """Inner join on a many-to-many key that may be skewed on both sides.

    Such a key has small input but large output, which adaptive execution cannot detect. Its rows
    are hashed by their id columns into a grid of tiles, each producing a similar share of output.
    """
    join_key = [key]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left_hash, right_hash = (
        f"xxhash64({', '.join(cols)})" for cols in (left_id_columns, right_id_columns)
    )
    grid = _tile_grid(
        left.where(f"{left_hash} % {_SAMPLE_STRIDE} = 0"),
        right.where(f"{right_hash} % {_SAMPLE_STRIDE} = 0"),
        key,
        SPLITS_PER_TASK * num_partitions,
    )
    if grid is not None:
        left = left.join(grid, key, "left").selectExpr(
            *left.columns,
            f"pmod({left_hash}, coalesce(_height, 1)) AS _row",
            "explode(sequence(0, coalesce(_width, 1) - 1)) AS _column",
        )
        right = right.join(grid, key, "left").selectExpr(
            *right.columns,
            "explode(sequence(0, coalesce(_height, 1) - 1)) AS _row",
            f"pmod({right_hash}, coalesce(_width, 1)) AS _column",
        )
        join_key += ["_row", "_column"]
    # A fixed partition count keeps the small inputs from being coalesced into a few tasks.
    left, right = (
        side.repartition(num_partitions, *join_key) for side in (left, right)
    )
    return left.join(right.hint("merge"), join_key).drop("_row", "_column")


def _tile_grid(
    left: DataFrame, right: DataFrame, key: str, pieces: int
) -> DataFrame | None:
    """Compute the grid `_height` and `_width` for keys yielding over 1/`pieces` of the output."""
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    # Unmatched rows produce no output, but must still be distributed for the sort.
    key_sizes = aggregate(
        tagged_keys,
        [key],
        lefts=f"greatest({_SAMPLE_STRIDE} * count_if(is_left), 1D)",
        rights=f"greatest({_SAMPLE_STRIDE} * count_if(NOT is_left), 1D)",
    ).selectExpr("*", "lefts * rights AS pairs")
    hot_keys = store(
        key_sizes.where(f"pairs >= {MIN_PAIRS_TO_TILE}"), pairs="sum(pairs)"
    )
    if not hot_keys.figures["pairs"]:
        return None
    # Fewer than `pieces` keys can need more than one tile, which bounds the broadcast size.
    return F.broadcast(
        hot_keys.frame.selectExpr(
            "*", f"ceil(pairs / {hot_keys.figures['pairs'] / pieces!r}D) AS tiles"
        )
        .where("tiles > 1")
        .selectExpr("*", "least(ceil(sqrt(tiles * lefts / rights)), tiles) AS _height")
        .selectExpr(key, "_height", "ceil(tiles / _height) AS _width")
    )
