"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal, so reading it needs no Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{ddl}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Build an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def aggregate(
    input_df: DataFrame, key: Sequence[str], **columns: Column | str
) -> DataFrame:
    """Apply `groupBy(key).agg(...)` with named aggregates, each a Column or a SQL expression."""
    agg_exprs = (
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in columns.items()
    )
    return input_df.groupBy(*key).agg(*agg_exprs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive SQL expression, using `explode` so later filters do not re-evaluate it."""
    return df.selectExpr("*", f"explode(array({expr})) AS {name}")


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(summaries, fill_missing=True)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def count_occurrences(key: str, **occurrences: DataFrame) -> DataFrame:
    """Count the occurrences of each `key` in each named single-column DataFrame, in one shuffle."""
    tagged = union_all(
        df.toDF(key).withColumn("_source", F.lit(index))
        for index, df in enumerate(occurrences.values())
    )
    count_exprs = {
        name: f"count_if(_source = {index})" for index, name in enumerate(occurrences)
    }
    return aggregate(tagged, [key], **count_exprs)
