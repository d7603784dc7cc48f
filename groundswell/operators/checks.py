"""Declarative data quality checks for the constraints that Parquet does not enforce."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import union_all
from groundswell.operators.skew import lookup_join

Frames = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on columns of a table."""

    name: ClassVar[str]
    table: str
    columns: tuple[str, ...]

    @abstractmethod
    def failures(self, frames: Frames) -> DataFrame:
        """Return one row per failure, or an empty DataFrame if the check passes."""

    def failure_count(self, frames: Frames) -> DataFrame:
        """Return a single row with the number of `failures`."""
        return self.failures(frames).selectExpr("count(*) AS failures")

    def violating_rows(self, frames: Frames) -> DataFrame:
        """Return the rows to inspect when the check fails."""
        return self.failures(frames)


class NotNull(Check):
    """Check that the columns contain no nulls. Each row with a null is a failure."""

    name = "not_null"

    @property
    def is_broken(self) -> str:
        """The SQL predicate that matches failing rows."""
        return " OR ".join(f"{column} IS NULL" for column in self.columns)

    def failures(self, frames: Frames) -> DataFrame:
        return frames[self.table].where(self.is_broken)


class _ValueCheck(Check):
    """A check whose failures are distinct values, each of which may occur in many rows."""

    def violating_rows(self, frames: Frames) -> DataFrame:
        df = frames[self.table]
        value = F.struct(*self.columns).alias("_value")
        failing = self.failures(frames).select(value)
        matches = lookup_join(
            df.select("*", value), failing, ["_value"], spread_by=df.columns
        )
        return matches.drop("_value")


class UniqueCombination(_ValueCheck):
    """Check that the columns form a unique key. Each duplicated combination is a failure."""

    name = "grain"

    def failures(self, frames: Frames) -> DataFrame:
        return frames[self.table].groupBy(*self.columns).count().where("count > 1")


class Unique(UniqueCombination):
    """Check that values are unique. Each duplicated value is a failure; nulls are ignored."""

    name = "unique"

    def failures(self, frames: Frames) -> DataFrame:
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in self.columns)
        return super().failures(frames).where(not_null)


@dataclass(frozen=True)
class AcceptedValues(_ValueCheck):
    """Check that the column contains only `values`. Each other non-null value is a failure."""

    name = "accepted_values"
    values: tuple[str, ...]

    def failures(self, frames: Frames) -> DataFrame:
        (column,) = self.columns
        return (
            frames[self.table]
            .select(column)
            .where(~F.col(column).isin(*self.values))
            .distinct()
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check a foreign key to `parent`. Each orphaned row is a failure; nulls are ignored."""

    name = "relationships"
    parent: str
    parent_column: str

    def _stray_values(self, frames: Frames) -> DataFrame:
        """Return orphaned keys with their row counts, aggregating before the join to avoid skew."""
        (column,) = self.columns
        key_counts = (
            frames[self.table].where(f"{column} IS NOT NULL").groupBy(column).count()
        )
        parent_keys = frames[self.parent].selectExpr(
            f"{self.parent_column} AS {column}"
        )
        return key_counts.join(parent_keys, column, "left_anti")

    def failures(self, frames: Frames) -> DataFrame:
        df = frames[self.table]
        orphaned_keys = self._stray_values(frames).drop("count")
        return lookup_join(df, orphaned_keys, self.columns, spread_by=df.columns)

    def failure_count(self, frames: Frames) -> DataFrame:
        return self._stray_values(frames).selectExpr(
            "coalesce(sum(count), 0) AS failures"
        )


class SingleRow(Check):
    """Check that the table has exactly one row."""

    name = "single_row"

    def failures(self, frames: Frames) -> DataFrame:
        return (
            frames[self.table]
            .selectExpr("count(*) AS row_count")
            .where("row_count <> 1")
        )


def count_failures(checks: Sequence[Check], frames: Frames) -> dict[Check, int]:
    """Count each check's failures in one Spark query. A table's not-null checks share one scan."""
    null_count_exprs = defaultdict(list)
    count_dfs = []
    for index, check in enumerate(checks):
        if isinstance(check, NotNull):
            null_count_exprs[check.table].append(
                f"{index}, count_if({check.is_broken})"
            )
        else:
            count_df = check.failure_count(frames)
            count_dfs.append(count_df.selectExpr(f"map({index}, failures) AS counts"))
    for table, entries in null_count_exprs.items():
        count_dfs.append(
            frames[table].selectExpr(f"map({', '.join(entries)}) AS counts")
        )
    counts_by_index = dict(union_all(count_dfs).selectExpr("explode(counts)").collect())
    return {check: counts_by_index[index] for index, check in enumerate(checks)}
