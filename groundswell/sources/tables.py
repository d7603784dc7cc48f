"""Schema-enforced reads of plain Parquet tables, and the staging layer used by the models."""

from collections.abc import Mapping
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.schemas import ADDED_COLUMNS, SCHEMAS, validate_schema

# Column renames for the six model sources, so that join keys have the same name across tables.
STAGING_COLUMN_RENAMES = {
    "artists": {"id": "artist_id", "name": "artist_name"},
    "artist_snapshots": {"id": "snapshot_id"},
    "weekly_charts": {"id": "chart_id"},
    "artist_similarities": {"id": "similarity_id"},
    "genres": {"id": "genre_id"},
    "genre_artists": {"id": "genre_artist_id"},
}


class Tables(Protocol):
    """Interface for reading tables by name, along with their commit metadata (`marks`)."""

    spark: SparkSession
    marks: Mapping[str, Any]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""


class ParquetFolder:
    """A read-only folder with one `<table>.parquet` file or folder per declared table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.marks: Mapping[str, Any] = {}
        self._files = HadoopFileSystem(spark, folder)
        self._folder = self._files.absolute(folder)
        self._checked: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the expected path of the table."""
        return f"{self._folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table has a declared schema and exists."""
        return table in SCHEMAS and self._files.exists(self.path(table))

    def check(self, table: str, may_lack: tuple[str, ...] = ()) -> None:
        """Validate the files against the declared schema, since missing columns read as null."""
        validate_schema(
            table, self.spark.read.parquet(self.path(table)).schema, may_lack
        )

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema, validating it on first access."""
        if table not in self._checked:
            self.check(table)
            self._checked[table] = self.spark.read.schema(SCHEMAS[table]).parquet(
                self.path(table)
            )
        return self._checked[table]


def read_landing_folder(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a landing folder recursively, using the declared schema of `table`."""
    return spark.read.schema(SCHEMAS[table]).parquet(path, recursiveFileLookup=True)


def staged(tables: Tables, table: str) -> DataFrame:
    """Read a model source, renaming its keys and dropping the fetcher's error columns."""
    source_df = tables.read(table).drop(*ADDED_COLUMNS.get(table, ()))
    return source_df.withColumnsRenamed(STAGING_COLUMN_RENAMES[table])


def register_staging_views(tables: Tables) -> dict[str, DataFrame]:
    """Stage all model sources and register each as the temporary view `staged_<table>`."""
    staged_dfs = {table: staged(tables, table) for table in STAGING_COLUMN_RENAMES}
    for table, df in staged_dfs.items():
        df.createOrReplaceTempView(f"staged_{table}")
    return staged_dfs
