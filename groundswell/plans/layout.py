"""Optimize and inspect the layout of large tables so date and artist filters can skip files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from groundswell.frames import aggregate, union_all
from groundswell.plans.models import MODEL_NAMES, rebuild_models
from groundswell.session import get_shuffle_partitions
from groundswell.settings import Settings
from groundswell.sources.schemas import SORT_COLUMNS
from groundswell.sources.scratch import materialize
from groundswell.sources.warehouse import Replace, Warehouse

# Check sort order in chunks of this many rows so that no task has to hold an entire file.
ROWS_PER_CHUNK = 4000

# Size tasks by row count: sorted IDs compress so well that sizing by shuffle bytes would put far
# too many rows in each task.
_ROWS_PER_TASK = 1 << 19


def optimize_warehouse_layout(
    warehouse: Warehouse, settings: Settings, as_of: date | None = None
) -> None:
    """Rewrite the snapshots, rebuild the per-artist models and publish them atomically.

    Every write already applies the declared layout to these tables, so this only needs to run
    once, for externally written files.
    """
    snapshots_write = Replace("artist_snapshots", warehouse.read("artist_snapshots"))
    model_names = [name for name in MODEL_NAMES if name in SORT_COLUMNS]
    rebuild_models(
        warehouse, settings, as_of, model_names, along_with=[snapshots_write]
    )


def measure_layout(
    warehouse: Warehouse, tables: Sequence[str] = tuple(SORT_COLUMNS)
) -> DataFrame:
    """Return row, artist, file and unsorted-file counts for each table and `slice`.

    `slice` is the file's `snapshot_date` partition value, or 'all' if it has none.
    """

    def read_file_rows(table: str) -> DataFrame:
        reader = warehouse.spark.read.schema("artist_id bigint")
        df = reader.parquet(*warehouse.tables[table].folders, recursiveFileLookup=True)
        date_expr = (
            "regexp_extract(_metadata.file_path, '/snapshot_date=([^/]+)/[^/]+$', 1)"
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"coalesce(nullif({date_expr}, ''), 'all') AS slice",
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.row_index",
            "artist_id",
        )

    group_keys = ["table_name", "slice"]
    bitmaps = materialize(_build_id_bitmaps(union_all(map(read_file_rows, tables))))
    merged_bitmaps = aggregate(bitmaps, [*group_keys, "word"], bits="bit_or(bits)")
    artist_counts = aggregate(
        merged_bitmaps, group_keys, artist_count="coalesce(sum(bit_count(bits)), 0)"
    )
    stat_exprs = {
        "min_artist_id": "min(least_id)",
        "max_artist_id": "max(greatest_id)",
        "files": "count(DISTINCT file)",
        "unsorted_files": "count(DISTINCT if(decreases, file, NULL))",
    }
    slice_stats = aggregate(
        bitmaps, group_keys, row_count="sum(row_count)", **stat_exprs
    )
    return slice_stats.join(artist_counts, group_keys).select(
        *group_keys, "row_count", "artist_count", *stat_exprs
    )


def _build_id_bitmaps(df: DataFrame) -> DataFrame:
    """Aggregate each file chunk into bitmaps: `bits` flags the IDs present in each 64-ID `word`.

    Each chunk (`stretch`) overlaps the previous one by a row, so `decreases` also detects
    out-of-order IDs at chunk boundaries.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), df.count() // _ROWS_PER_TASK + 1
    )
    row_chunk, next_row_chunk = (
        f"(row_index + {offset}) div {ROWS_PER_CHUNK}" for offset in (0, 1)
    )
    previous_id_expr = (
        "lag(artist_id) OVER (PARTITION BY file, stretch ORDER BY row_index)"
    )
    chunked_df = (
        df.selectExpr(
            "*", f"explode(sequence({row_chunk}, {next_row_chunk})) AS stretch"
        )
        .repartition(num_partitions, "file", "stretch")
        .selectExpr(
            "*", f"{previous_id_expr} AS previous", "shiftright(artist_id, 6) AS word"
        )
        .where(f"stretch = {row_chunk}")
    )
    return aggregate(
        chunked_df,
        ["table_name", "slice", "file", "stretch", "word"],
        row_count="count(*)",
        bits="bit_or(shiftleft(1L, int(artist_id & 63)))",
        least_id="min(artist_id)",
        greatest_id="max(artist_id)",
        decreases="any(artist_id < previous)",
    )
