"""A versioned, file-based warehouse with atomic multi-table commits.

Spark writes every change to a new folder. A versioned manifest then lists the folders that make
up each table, so a single rename commits any number of tables, and a job that fails before that
leaves nothing visible to readers. Data is never overwritten or deleted.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundswell.frames import empty_frame, union_all
from groundswell.operators.keyed import first_per_key, upsert_rows
from groundswell.session import run_concurrently, get_shuffle_partitions
from groundswell.sources.files import HadoopFileSystem, SequencedLog
from groundswell.sources.schemas import (
    RAW_LOG_SCHEMAS,
    PARTITION_COLUMNS,
    SORT_COLUMNS,
    STORED_TABLE_SCHEMAS,
    validate_schema,
)
from groundswell.sources.tables import ParquetFolder

# Maximum number of upsert deltas per table. The next upsert compacts them into the base data.
MAX_DELTAS = 8

_MAX_ID_EXPR = "greatest(max(id), 0) AS greatest_id"


class ConcurrentCommitError(RuntimeError):
    """Another run made a conflicting commit. Nothing was published, so it is safe to retry."""


@dataclass(frozen=True)
class Write:
    """A pending write to a table. Subclasses define the write mode.

    The layout is set when a table is created or replaced, and applies to all later writes. Set
    `in_ranges` if the rows are already range-partitioned by the table's sort columns, to skip
    the shuffle when creating or replacing the table.
    """

    table: str
    rows: DataFrame
    partition_by: str | None = field(default=None, kw_only=True)
    sort_by: Sequence[str] = field(default=(), kw_only=True)
    file_format: str = field(default="parquet", kw_only=True)
    compression: str | None = field(default=None, kw_only=True)
    in_ranges: bool = field(default=False, kw_only=True)


class Replace(Write):
    """Overwrite the whole table."""


class Append(Write):
    """Append the rows to the table."""


class ReplacePartitions(Write):
    """Overwrite only the partitions present in the rows (dynamic partition overwrite)."""


@dataclass(frozen=True)
class Upsert(Write):
    """Insert or update rows by key, writing a delta instead of rewriting the whole table."""

    key: Sequence[str]


@dataclass(frozen=True)
class TableState:
    """A table's metadata in the manifest.

    `patches` are upsert deltas, where later ones override earlier rows by `key`. `last_id` is the
    high-water mark of a stored table's ids, if known. A `landing` folder is populated externally
    and read recursively.
    """

    schema: dict
    folders: Sequence[str] = ()
    file_format: str = "parquet"
    partition_by: str | None = None
    key: Sequence[str] = ()
    patches: Sequence[str] = ()
    last_id: int | None = None
    landing: str | None = None
    sort_by: Sequence[str] = ()
    compression: str | None = None

    def with_paths(self, convert: Callable[[str], str]) -> "TableState":
        """Return a copy with `convert` applied to every base and delta path."""
        folders, deltas = (
            list(map(convert, paths)) for paths in (self.folders, self.patches)
        )
        return replace(self, folders=folders, patches=deltas)

    def partition_of(self, folder: str) -> str | None:
        """Return the folder's partition value, or None if it is not a partition folder."""
        column, _, value = folder.rsplit("/", 1)[-1].partition("=")
        return value if column == self.partition_by else None

    @property
    def is_wholly_partitioned(self) -> bool:
        """Whether every folder is a single partition. Files registered in place may not be."""
        return self.partition_by is not None and all(
            map(self.partition_of, self.folders)
        )


class Warehouse:
    """A view of the tables under `root` at one version, by default the latest.

    Reads are pinned to that version until this object commits or is refreshed, which gives a job
    snapshot isolation. `marks` holds progress metadata that is committed atomically with the data.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._manifests = SequencedLog(self.files, f"{self.root}/_versions")
        self.refresh(version)

    def refresh(self, version: int | None = None) -> None:
        """Load the manifest of the given version, by default the latest."""
        self.version = self._manifests.last_number() if version is None else version
        manifest = self._manifests.read(self.version) if self.version else {}
        self._opened: dict[str, DataFrame] = {}
        self._scanned_ids: dict[str, int] = {}
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.tables = {
            name: TableState(**state).with_paths(self._absolute)
            for name, state in manifest.get("tables", {}).items()
        }

    def _relative(self, path: str) -> str:
        """Convert a path under the root to a relative one, so that the warehouse can be moved."""
        return (
            f".{path.removeprefix(self.root)}"
            if path.startswith(f"{self.root}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return f"{self.root}{path[1:]}" if path.startswith("./") else path

    def has(self, table: str) -> bool:
        """Return whether the table exists in this version."""
        return table in self.tables

    def read(self, table: str, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table as of this version. Later commits do not affect the returned DataFrame.

        `dates` prunes a date-partitioned table to those partitions, without listing the others.
        """
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table}")
        state = self.tables[table]
        if dates is None:
            if table not in self._opened:
                self._opened[table] = self.read_state(state)
            return self._opened[table]
        if state.partition_by is None:
            raise ValueError(f"{table} is not partitioned")
        partitions = {None, *map(str, dates)}
        folders = [
            folder
            for folder in state.folders
            if state.partition_of(folder) in partitions
        ]
        df = self.read_state(replace(state, folders=folders))
        return df.where(F.col(state.partition_by).isin(*dates))

    def read_or_empty(
        self, table: str, schema: StructType, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        return (
            self.read(table, dates)
            if self.has(table)
            else empty_frame(self.spark, schema)
        )

    def read_state(self, state: TableState) -> DataFrame:
        """Read a published or staged table, merging any deltas on read."""
        if state.landing:
            reader = self.spark.read.schema(StructType.fromJson(state.schema))
            return reader.parquet(state.landing, recursiveFileLookup=True)
        base_df = self._scan(state, state.folders)
        if not state.patches:
            return base_df
        deltas_df = union_all(
            self._scan(state, [delta_path]).withColumn("_age", F.lit(age))
            for age, delta_path in enumerate(reversed(state.patches))
        )
        return upsert_rows(
            base_df,
            first_per_key(deltas_df, state.key, ["_age"]).drop("_age"),
            state.key,
        )

    def _scan(self, state: TableState, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        if not folders:
            return empty_frame(self.spark, schema)
        # Read partition folders with their table's base path to enable partition pruning.
        folders_by_base = defaultdict(list)
        for folder in folders:
            base_path = folder.rsplit("/", 2)[0] if state.partition_of(folder) else None
            folders_by_base[base_path].append(folder)
        scans = (
            self.spark.read.load(
                paths,
                state.file_format,
                schema,
                **({"basePath": base_path} if base_path else {}),
            )
            for base_path, paths in folders_by_base.items()
        )
        return union_all(scan.selectExpr(*schema.names) for scan in scans)

    def last_id(self, table: str) -> int:
        """Return the high-water mark of a stored table's ids. Deleted rows' ids are not reused."""
        if not self.has(table):
            return 0
        if (recorded_id := self.tables[table].last_id) is not None:
            return recorded_id
        if table not in self._scanned_ids:
            (self._scanned_ids[table],) = (
                self.read(table).selectExpr(_MAX_ID_EXPR).first()
            )
        return self._scanned_ids[table]

    def append_absent(self, table: str, df: DataFrame, key: Sequence[str]) -> Append:
        """Build an append of the rows whose key is not already in the table."""
        existing_keys_df = self.read_or_empty(table, df.schema).select(*key)
        return Append(
            table, df.join(existing_keys_df, list(key), "left_anti").select(*df.columns)
        )

    def stage(self, write: Write) -> TableState:
        """Write the data files and return the table state to publish."""
        table, df = write.table, write.rows
        if table in RAW_LOG_SCHEMAS:
            raise ValueError(f"{table} is landed from outside and cannot be written to")
        if table in STORED_TABLE_SCHEMAS:
            validate_schema(table, df.schema)
            df = df.selectExpr(*STORED_TABLE_SCHEMAS[table].names)
        state = self.tables.get(table)
        if state is None or isinstance(write, Replace):
            partition_by = write.partition_by or PARTITION_COLUMNS.get(table)
            schema = STORED_TABLE_SCHEMAS.get(table, df.schema).jsonValue()
            layout = TableState(
                schema, (), write.file_format, partition_by, sort_by=write.sort_by
            )
            layout = replace(layout, compression=write.compression)
            return self._write(table, df, layout, write.in_ranges)
        if isinstance(write, Upsert):
            return self._stage_upsert(table, df, write.key)
        if isinstance(write, ReplacePartitions):
            if state.patches or not state.is_wholly_partitioned:
                raise ValueError(f"{table} is not wholly laid out in partitions")
            return self._write_partitions(table, df, state)
        written_state = self._write(table, df, state)
        return replace(written_state, folders=[*state.folders, *written_state.folders])

    def _stage_upsert(
        self, table: str, df: DataFrame, key: Sequence[str]
    ) -> TableState:
        state = self.tables[table]
        delta_state = self._write(table, df, replace(state, partition_by=None))
        deltas = [*state.patches, *delta_state.folders]
        upserted_state = replace(
            state, key=key, patches=deltas, last_id=delta_state.last_id
        )
        if len(deltas) <= MAX_DELTAS:
            return upserted_state
        merged_df = self.read_state(upserted_state)
        base_state = replace(upserted_state, patches=())
        if not state.is_wholly_partitioned:
            return self._write(table, merged_df, base_state)
        (affected_partitions,) = (
            self._scan(state, deltas).select(F.collect_set(state.partition_by)).first()
        )
        is_affected = F.col(state.partition_by).isin(affected_partitions)
        return self._write_partitions(table, merged_df.where(is_affected), base_state)

    def _write_partitions(
        self, table: str, df: DataFrame, state: TableState
    ) -> TableState:
        written_state = self._write(table, df, state)
        replaced = set(map(state.partition_of, written_state.folders))
        unchanged = [
            folder
            for folder in state.folders
            if state.partition_of(folder) not in replaced
        ]
        return replace(written_state, folders=[*unchanged, *written_state.folders])

    def _write(
        self,
        table: str,
        df: DataFrame,
        layout: TableState,
        is_range_partitioned: bool = False,
    ) -> TableState:
        """Write `df` to a new folder and return `layout` with only the newly written folders."""
        folder = f"{self.root}/{table}/write=v{self.version + 1}-{uuid4().hex}"
        partition_col = layout.partition_by
        id_observation = Observation()
        sort_by = layout.sort_by or SORT_COLUMNS.get(table, ())
        if not is_range_partitioned:
            df = self._dealt_into_files(df, partition_col, sort_by)
        if table in STORED_TABLE_SCHEMAS:
            df = df.observe(id_observation, F.expr(_MAX_ID_EXPR))
        if sort_by:
            df = df.sortWithinPartitions(*filter(None, [partition_col]), *sort_by)
        writer = df.write.options(ignoreNullFields=False, **self._codec(layout))
        writer.save(folder, layout.file_format, partitionBy=partition_col)
        if table in STORED_TABLE_SCHEMAS:
            layout = replace(
                layout,
                last_id=max(self.last_id(table), id_observation.get["greatest_id"]),
            )
        if not partition_col:
            return replace(layout, folders=[folder])
        child_paths = (f"{folder}/{name}" for name in self.files.names(folder))
        return replace(layout, folders=list(filter(layout.partition_of, child_paths)))

    def _codec(self, layout: TableState) -> dict[str, str]:
        """Return the compression option. Tables are long-lived, so Parquet defaults to zstd."""
        codec = layout.compression
        if not codec and layout.file_format == "parquet":
            codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return {"compression": codec} if codec else {}

    def _dealt_into_files(
        self, df: DataFrame, partition_col: str | None, sort_by: Sequence[str]
    ) -> DataFrame:
        """Repartition so that the file count depends on data size, not on input partitioning.

        Rebalancing on `partition_col` coalesces a small partition into one task and splits a
        large one across many. Unpartitioned tables are range-partitioned by their sort columns.
        Artist ranges are derived from the stored ids, as sampling would compute `df` twice.
        """
        if partition_col:
            return df.hint("rebalance", partition_col)
        if "artist_id" in sort_by[:1] and self.has("artists"):
            range_width = (
                self.last_id("artists") // get_shuffle_partitions(self.spark) + 1
            )
            bucketed_df = df.withColumn(
                "_range", F.expr(f"artist_id div {range_width}")
            )
            return bucketed_df.hint("rebalance", "_range").drop("_range")
        return df.repartitionByRange(*sort_by) if sort_by else df

    def publish(
        self, states: Mapping[str, TableState], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically publish staged tables and marks as the next version.

        Uses optimistic concurrency: concurrent commits are allowed if they changed other tables
        and marks. The eight stored tables reference each other, so conflict detection treats
        them as one.
        """
        marks = marks or {}
        tables_to_check = set(states)
        if tables_to_check & set(STORED_TABLE_SCHEMAS):
            tables_to_check |= set(STORED_TABLE_SCHEMAS)
        latest = self
        while True:
            tables = {
                name: asdict(state.with_paths(self._relative))
                for name, state in {**latest.tables, **states}.items()
            }
            manifest = {"tables": tables, "marks": {**latest.marks, **marks}}
            if self._manifests.claim(latest.version + 1, manifest):
                self.refresh(latest.version + 1)
                return
            latest = Warehouse(self.spark, self.root)
            conflicts = [
                name
                for name in tables_to_check
                if latest.tables.get(name) != self.tables.get(name)
            ]
            conflicts += [
                name for name in marks if latest.marks.get(name) != self.marks.get(name)
            ]
            if conflicts:
                raise ConcurrentCommitError(
                    f"{sorted(conflicts)} changed after version {self.version}"
                )

    def commit(self, *writes: Write, marks: Mapping[str, Any] | None = None) -> None:
        """Stage the writes concurrently, then publish them atomically."""
        tables = [write.table for write in writes]
        if len(set(tables)) < len(tables):
            raise ValueError(f"a commit takes one write per table, got {tables}")
        states = run_concurrently(
            self.spark, (partial(self.stage, write) for write in writes)
        )
        self.publish(dict(zip(tables, states, strict=True)), marks)


def open_tables(spark: SparkSession, location: str) -> Warehouse | ParquetFolder:
    """Open `location` as a warehouse, or as a plain Parquet folder if it has no manifest."""
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.version else ParquetFolder(spark, location)
