"""Compute exact ranks and percentiles without sorting a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions.numeric import exact_ratio
from groundswell.operators.skew import SPLITS_PER_TASK, lookup_join
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with global row numbers, and its total row count."""

    frame: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Assign global row numbers from 1 in `order_by` order, which must have no ties.

    Rows are range-sorted and numbered within each partition, then offset by the row count of the
    preceding partitions. The sorted rows are materialized so that both steps see the same
    partitions even when tasks are retried.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_col}, {_ROW_BITS}))"
    offset_sql, row_count = _partition_offsets(sorted_df, partition_id, "1")
    row_number_sql = f"{offset_sql} + {output_col} % {2**_ROW_BITS} + 1"
    return NumberedRows(
        sorted_df.withColumn(output_col, F.expr(row_number_sql)), row_count
    )


def _partition_offsets(df: DataFrame, partition_id: str, value: str) -> tuple[str, int]:
    """Return SQL for the sum of `value` over a row's preceding partitions, and the grand total.

    `partition_id` is a zero-based int expression, bounded roughly by the number of tasks.
    """
    partition_sums = dict(
        df.groupBy(F.expr(partition_id)).agg(F.expr(f"sum({value})")).collect()
    )
    ordered_sums = (
        partition_sums.get(index, 0)
        for index in range(max(partition_sums, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sums, initial=0))
    return f"from_json('{offsets}', 'array<bigint>')[{partition_id}]", offsets[-1]


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer `value` in `order_by` order, including the current row."""
    numbered, row_count = number_rows(df, order_by, "_place")
    num_splits = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    split_id = f"int(_place div {row_count // num_splits + 1})"
    offset_sql, _ = _partition_offsets(numbered, split_id, value)
    local_sum_sql = f"sum({value}) OVER (PARTITION BY {split_id} ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return numbered.selectExpr(
        *df.columns, f"{offset_sql} + {local_sum_sql} AS {output_col}"
    )


def with_sequential_ids(
    df: DataFrame, last_id: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a sequential `id` in `order_by` order, starting at `last_id + 1`."""
    return number_rows(df, order_by, "id").frame.withColumn(
        "id", F.expr(f"id + {last_id}")
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[str], num_tiles: int, output_col: str
) -> DataFrame:
    """Split ordered rows into equal tiles like SQL `ntile`; the first tiles take any extra rows."""
    numbered, row_count = number_rows(df, order_by, output_col)
    tile_size, remainder = divmod(row_count, num_tiles)
    tile_index = f"""if({output_col} <= {remainder * (tile_size + 1)},
                  ({output_col} - 1) div {tile_size + 1},
                  ({output_col} - 1 - {remainder}) div {max(tile_size, 1)})"""
    return numbered.withColumn(output_col, F.expr(f"int({tile_index} + 1)"))


def top_rows(
    df: DataFrame, value_col: str, tie_break_col: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows by non-null numeric `value_col`, with `rank` as the first column."""
    top_n = (
        df.where(f"{value_col} IS NOT NULL")
        .orderBy(F.desc(value_col), tie_break_col)
        .limit(limit)
    )
    entry_sql = f"struct(-{value_col}, {tie_break_col}, struct({', '.join(df.columns)}) AS entry)"
    sorted_entries = top_n.selectExpr(
        f"sort_array(collect_list({entry_sql})).entry AS entries"
    )
    return sorted_entries.selectExpr("posexplode(entries)").selectExpr(
        "pos + 1 AS rank", "col.*"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return each group's first `limit` rows by the SQL `order_by` clause, with a `rank` column.

    Spark also applies a literal limit before the shuffle, which trims skewed groups map-side.
    """
    rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.withColumn("rank", F.expr(rank_sql)).where(f"rank <= {limit}")


def _histogram(
    df: DataFrame, group_cols: Sequence[str], bucket_filter: str = "true"
) -> DataFrame:
    """Return one row per group and distinct `_value`, with its position in the group's sort order.

    `copies` is the value's frequency, `below` the count of smaller values, `population` the group's
    non-null count and `group_rows` its row count. Ties are aggregated before the shuffle. Distinct
    values are then assigned to log-scale buckets, whose resolution grows with the task count, and
    each bucket is sorted independently. Only a group's bucket totals are processed in a single
    task, and the range of a double bounds their number.
    """
    resolution = min(SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession), 4096)
    bucket_sql = (
        f"coalesce(int(signum(_value) * log1p(abs(_value * 1e9)) * {resolution}), 0)"
    )
    value_counts = aggregate(
        df, [*group_cols, "_value"], occurrences="count(*)"
    ).selectExpr(
        "*", "if(_value IS NULL, 0, occurrences) AS copies", f"{bucket_sql} AS bucket"
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    window_prefix = (
        f"{partition_by} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    running_window = f"{window_prefix} CURRENT ROW"
    group_window = f"{window_prefix} UNBOUNDED FOLLOWING"
    buckets = aggregate(
        value_counts,
        [*group_cols, "bucket"],
        bucket_size="sum(copies)",
        bucket_rows="sum(occurrences)",
    ).selectExpr(
        "*",
        f"sum(bucket_size) OVER ({running_window}) - bucket_size AS bucket_start",
        f"sum(bucket_size) OVER ({group_window}) AS population",
        f"sum(bucket_rows) OVER ({group_window}) AS group_rows",
    )
    running_count = f"sum(copies) OVER ({partition_by}, bucket ORDER BY _value ROWS UNBOUNDED PRECEDING)"
    joined = value_counts.join(
        buckets.where(bucket_filter).hint("shuffle_hash"), [*group_cols, "bucket"]
    )
    return joined.selectExpr(
        *group_cols,
        "_value",
        "copies",
        f"bucket_start + {running_count} - copies AS below",
        "population",
        "group_rows",
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value: Column | str, **percentiles: int
) -> DataFrame:
    """Compute the named percentiles (0 to 100) of `value`, and `group_rows`, for each group.

    Percentiles ignore nulls and interpolate linearly. Unlike Spark's built-in `percentile`, this
    never holds a group in memory, and sorts only the buckets that contain a requested position.
    The group columns must not be null.
    """

    def position_sql(percentile: int, round_up: bool) -> str:
        return f"(({percentile} * (population - 1) + {99 * round_up}) div 100)"

    def value_at_sql(position: str) -> str:
        return f"max(if({position} BETWEEN below AND below + copies - 1, double(_value), NULL))"

    contains_percentile = " OR ".join(
        f"{position_sql(percentile, round_up)} BETWEEN bucket_start AND bucket_start + bucket_size - 1"
        for percentile in percentiles.values()
        for round_up in (False, True)
    )
    values = df.select(*group_cols, value).toDF(*group_cols, "_value")
    histogram = _histogram(
        values, group_cols, f"population = 0 OR {contains_percentile}"
    )
    percentile_exprs = {}
    for name, percentile in percentiles.items():
        lower, upper = (
            value_at_sql(position_sql(percentile, round_up))
            for round_up in (False, True)
        )
        weight = f"({percentile} * (max(population) - 1) % 100)"
        percentile_exprs[name] = f"{lower} + ({upper} - {lower}) * {weight} / 100"
    return aggregate(
        histogram, group_cols, group_rows="max(group_rows)", **percentile_exprs
    )


@dataclass(frozen=True)
class Ranks:
    """A lookup table of ranks for each distinct value in one or more groupings of a population."""

    population: DataFrame
    value: str
    cohorts: Mapping[str, str]
    table: DataFrame

    def add_to(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add one rank column per grouping to `df`, whose rows must come from the population."""
        ranked = df
        for name, cohort in self.cohorts.items():
            join_keys = {"_cohort": F.expr(cohort), "_value": F.expr(self.value)}
            ranked = lookup_join(
                ranked.withColumns(join_keys),
                self.table.where(f"_ranking = '{name}'").selectExpr(
                    *join_keys, f"_rank AS {name}"
                ),
                list(join_keys),
                spread_by=[id_col],
                how="left",
                keys_like=self.population.withColumns(join_keys),
            )
        return ranked.selectExpr(*df.columns, *self.cohorts)


def percent_ranks(population: DataFrame, value: str, **cohorts: str) -> Ranks:
    """Compute the percent rank of `value` within each cohort, to four decimal places.

    The rank is the fraction of other cohort members with a smaller value. Each keyword maps a rank
    column name to a string-typed SQL expression for the row's cohort. Rows with a null value or
    cohort are excluded and get a null rank. The only member of a cohort gets 0.
    """
    percent_rank = exact_ratio("below", "greatest(population - 1, 1)", places=4)
    return _compute_ranks(population, value, cohorts, percent_rank)


def mid_ranks(population: DataFrame, value: str, **cohorts: str) -> Ranks:
    """Compute 1-based ranks, averaging ties. Takes the same arguments as `percent_ranks`."""
    return _compute_ranks(
        population, value, cohorts, F.expr("below + (copies + 1) / 2")
    )


def _compute_ranks(
    population: DataFrame, value: str, cohorts: Mapping[str, str], rank_expr: Column
) -> Ranks:
    cohort_map_args = ", ".join(
        f"'{name}', {cohort}" for name, cohort in cohorts.items()
    )
    cohort_values = population.selectExpr(
        f"{value} AS _value", f"explode(map({cohort_map_args})) AS (_ranking, _cohort)"
    )
    histogram = _histogram(cohort_values.dropna(), ["_ranking", "_cohort"])
    rank_table = materialize(
        histogram.select("_ranking", "_cohort", "_value", rank_expr.alias("_rank"))
    )
    return Ranks(population, value, cohorts, rank_table)
