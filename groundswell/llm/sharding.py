"""Byte-balanced sharding using histogram sort (Kalé and Krishnan 1993).

Each pass over the sort keys computes exact byte and row counts below candidate boundaries (probes),
and adds probes wherever a splitter is still too far from its target. The documents themselves are
shuffled only once, at the end. Everything runs as Spark SQL.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundswell.frames import aggregate, unique_column_name
from groundswell.llm.rows import TEXT_SQL, constant_array
from groundswell.operators.skew import SPLITS_PER_TASK
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import store

# Document size is its UTF-8 byte length plus one separator byte.
SIZE_SQL = f"bigint(octet_length({TEXT_SQL})) + 1"

# Groups up to this fraction of the mean shard size are never split across shards.
SMALL_GROUP_FRACTION = 0.02

_MIN_PROBES = 32
_INT64_MIN = -(2**63)


class _SortKey(NamedTuple):
    """Composite sort key: the group hash (`major`), then the document id hash (`minor`)."""

    major: int
    minor: int


class _HistogramBin(NamedTuple):
    """Row count, byte sizes and key range of the rows between one probe and the next."""

    probe: _SortKey
    rows: int
    size: int
    largest: int
    majors: Sequence[int]
    minors: Sequence[int]

    def probes(self, num_splits: int) -> set[_SortKey]:
        """Return evenly spaced keys that split the bin, between groups unless it has only one."""
        is_single_group = self.majors[0] == self.majors[1]
        low, high = self.minors if is_single_group else self.majors
        split_points = {
            high - (high - low) * step // num_splits for step in range(num_splits)
        } - {low}
        return {
            (
                _SortKey(self.majors[0], point)
                if is_single_group
                else _SortKey(point, _INT64_MIN)
            )
            for point in split_points
        }


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    group: Column | str = "text",
) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (its position within the shard).

    Shards and slots are numbered consecutively from 0. Documents are ordered by a hash of `group`,
    which randomises the corpus order. A group stays in one shard unless it alone would break the
    balance, being larger than both `SMALL_GROUP_FRACTION` of a shard and the largest document. Each
    shard's byte size differs from the mean by at most the fraction `tolerance`, or by one document
    or unsplit group if that is larger. No task sorts a whole shard: slots are derived from the
    histogram's row counts, and bins are split until each is cheap to sort.

    Null and empty texts have size 1. Null ids are assigned like any other id. Rows with the same id
    and group count as one document for balancing, and get consecutive slots. With too few documents
    some shards stay empty. Existing `size`, `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    sort_key = F.struct(
        F.xxhash64(group).alias("major"), F.xxhash64("doc_id").alias("minor")
    )
    keys = store(docs.select(sort_key.alias("key"), F.expr(SIZE_SQL).alias("size")))
    bins = _refine_histogram(keys.frame, num_shards, tolerance)
    keys.discard()

    splitters = [0, *_choose_splitters(bins, num_shards, tolerance)]
    row_offsets = list(accumulate((bin_.rows for bin_ in bins), initial=0))
    shard_by_bin = [bisect_right(splitters, index) - 1 for index in range(len(bins))]
    first_slot_by_bin = [
        row_offsets[index] - row_offsets[splitters[shard]]
        for index, shard in enumerate(shard_by_bin)
    ]

    key_col = unique_column_name(docs, "key")
    bin_col = unique_column_name(docs, "cell")
    binned_df = docs.withColumn(key_col, sort_key).withColumn(
        bin_col, _bin_index(F.col(key_col), [bin_.probe for bin_ in bins])
    )
    position_in_bin = (
        F.row_number().over(Window.partitionBy(bin_col).orderBy(key_col)) - 1
    )
    return binned_df.withColumns(
        {
            "size": F.expr(SIZE_SQL),
            "shard": F.get(constant_array(shard_by_bin, "int"), bin_col),
            "slot": F.get(constant_array(first_slot_by_bin, "bigint"), bin_col)
            + position_in_bin,
        }
    ).drop(key_col, bin_col)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.001
) -> None:
    """Shard `docs` and write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, num_shards, tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _refine_histogram(
    keys: DataFrame, num_shards: int, tolerance: float
) -> list[_HistogramBin]:
    """Add probes until each target is near a bin boundary and no splittable bin is oversized.

    The number of bins depends on the number of shards and tasks, not on the number of rows.
    """
    num_splits = SPLITS_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    full_range = _HistogramBin(
        _SortKey(_INT64_MIN, _INT64_MIN), 0, 0, 0, (_INT64_MIN, -_INT64_MIN - 1), ()
    )
    bins, probes = [full_range], full_range.probes(
        max(2 * num_splits, _MIN_PROBES, num_shards)
    )
    while probes:
        bins = _build_histogram(keys, sorted(probes | {bin_.probe for bin_ in bins}))
        byte_offsets, targets, max_error = _compute_split_targets(
            bins, num_shards, tolerance
        )
        indices_to_split = {
            index
            for index, bin_ in enumerate(bins)
            if bin_.size * num_splits > byte_offsets[-1]
        }
        for target in targets:
            index = bisect_right(byte_offsets, target) - 1
            if (
                min(abs(offset - target) for offset in byte_offsets[index : index + 2])
                > max_error
            ):
                indices_to_split.add(index)
        probes = set()
        for bin_ in (bins[index] for index in indices_to_split):
            probes |= bin_.probes(
                max(ceil(2 * num_splits * bin_.size / byte_offsets[-1]), _MIN_PROBES)
            )
    return bins


def _build_histogram(
    keys: DataFrame, probes: Sequence[_SortKey]
) -> list[_HistogramBin]:
    bin_stats_df = aggregate(
        keys.withColumn("cell", _bin_index(F.col("key"), probes)),
        ["cell"],
        rows="count(*)",
        size="sum(size)",
        largest="max(size)",
        majors="array(min(key.major), max(key.major))",
        minors="array(min(key.minor), max(key.minor))",
    )
    return [
        _HistogramBin(probes[index], *stats)
        for index, *stats in sorted(bin_stats_df.collect())
    ]


def _compute_split_targets(
    bins: Sequence[_HistogramBin], num_shards: int, tolerance: float
) -> tuple[list[int], list[float], float]:
    """Return the bins' byte offsets, the splitters' target offsets, and the allowed error."""
    byte_offsets = list(accumulate((bin_.size for bin_ in bins), initial=0))
    mean_size = byte_offsets[-1] / num_shards
    return (
        byte_offsets,
        [mean_size * shard for shard in range(1, num_shards)],
        mean_size * tolerance / 2,
    )


def _choose_splitters(
    bins: Sequence[_HistogramBin], num_shards: int, tolerance: float
) -> list[int]:
    """Return the starting bin index of each shard after the first, keeping small groups intact."""
    byte_offsets, targets, max_error = _compute_split_targets(
        bins, num_shards, tolerance
    )
    small_group_limit = max(
        [
            SMALL_GROUP_FRACTION * byte_offsets[-1] / num_shards,
            *(bin_.largest for bin_ in bins),
        ]
    )

    def splits_group(index: int) -> bool:
        return (
            0 < index < len(bins) and bins[index - 1].majors[1] == bins[index].majors[0]
        )

    group_boundaries = [
        index for index in range(len(byte_offsets)) if not splits_group(index)
    ]

    def find_splitter(target: float) -> int:
        def target_error(index: int) -> float:
            return abs(byte_offsets[index] - target)

        position = bisect_left(group_boundaries, target, key=byte_offsets.__getitem__)
        start = group_boundaries[max(position - 1, 0)]
        end = group_boundaries[position]
        keep_intact = (
            byte_offsets[end] - byte_offsets[start] <= small_group_limit
            or min(target_error(start), target_error(end)) <= max_error
        )
        return min(
            (start, end) if keep_intact else range(start, end + 1), key=target_error
        )

    return sorted(map(find_splitter, targets))


def _bin_index(key: Column, probes: Sequence[_SortKey]) -> Column:
    """Return the index of the last probe less than or equal to `key`, using binary search."""
    probe_array = constant_array(
        list(map(_SortKey._asdict, probes)), "struct<major:bigint,minor:bigint>"
    )
    strides = [1 << power for power in reversed(range(len(probes).bit_length()))]
    return F.aggregate(
        constant_array(strides, "int"),
        F.lit(0),
        lambda index, stride: F.when(
            F.get(probe_array, index + stride) <= key, index + stride
        ).otherwise(index),
    )
