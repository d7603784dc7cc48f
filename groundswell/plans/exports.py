"""JSON exports for external consumers: the weekly report and the artist pages."""

import json
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from groundswell.frames import combine_summaries
from groundswell.operators.breakdowns import fastest_growing_small_artists
from groundswell.operators.pages import build_artist_pages
from groundswell.operators.profiles import with_public_names
from groundswell.operators.quintiles import growth_by_quintile, with_growth
from groundswell.operators.ranking import top_rows
from groundswell.plans.models import Models
from groundswell.session import run_concurrently
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.warehouse import Replace, Warehouse

REPORT_ARTIST_LIMIT = 10
REPORT_GENRE_LIMIT = 5

REPORT_SCHEMA = """
    generated_at string,
    summary struct<artist_count: bigint, weeks_tracked: bigint, latest_snapshot: string>,
    growth_by_size_quintile array<struct<
        quintile: int, artist_count: bigint, band_min: bigint, band_max: bigint,
        avg_pct_growth: double, median_pct_growth: double, p90_pct_growth: double>>,
    top_growing_artists array<struct<
        artist_name: string, starting_count: bigint, ending_count: bigint,
        total_pct_growth: double>>,
    genre_growth array<struct<
        genre: string, artist_count: bigint, median_total_pct_growth: double>>"""

PAGE_MODELS = (
    "artist_profile",
    "artist_timeseries",
    "artist_neighbours",
    "cohort_weekly",
)


def _collect_records(df: DataFrame, order_by: str, *columns: str) -> list[dict]:
    """Collect a small report section to the driver as dicts, sorted by `order_by`."""
    rows = df.selectExpr(order_by, f"struct({', '.join(columns)})").collect()
    return [record.asDict() for _, record in sorted(rows, key=lambda row: row[0])]


def _collect_summary(models: Models) -> dict:
    tracking_stats = models.settled_growth.selectExpr(
        "count(*) AS artist_count", "max(weeks_tracked) AS weeks_tracked"
    )
    snapshots = models.tables.read("artist_snapshots")
    latest_snapshot = snapshots.selectExpr(
        "string(max(snapshot_date)) AS latest_snapshot"
    )
    return combine_summaries(tracking_stats, latest_snapshot).first().asDict()


def _collect_quintiles(models: Models) -> list[dict]:
    return _collect_records(
        growth_by_quintile(
            with_growth(models.series_growth), [models.settings.min_weeks]
        ),
        "listener_quintile",
        "listener_quintile AS quintile",
        "artists AS artist_count",
        "band_min",
        "band_max",
        "avg_pct_growth",
        "median_pct_growth",
        "p90_pct_growth",
    )


def _collect_top_artists(models: Models) -> list[dict]:
    top_artists = fastest_growing_small_artists(
        models.settled_growth, models.settings.min_weeks, REPORT_ARTIST_LIMIT
    )
    return _collect_records(
        with_public_names(top_artists, models.settings.checked_blocklist()),
        "rank",
        "display_name AS artist_name",
        "starting_count",
        "ending_count",
        "total_pct_growth",
    )


def _collect_top_genres(models: Models) -> list[dict]:
    top_genres = top_rows(
        models.genre_growth, "median_total_pct_growth", "genre", REPORT_GENRE_LIMIT
    )
    return _collect_records(
        top_genres, "rank", "genre", "artist_count", "median_total_pct_growth"
    )


def write_report(models: Models, path: str, report_date: date) -> dict:
    """Write the weekly report as a single JSON document, fully replacing the previous one."""
    models.settings.checked_blocklist()
    spark = models.tables.spark
    collectors = {
        "summary": _collect_summary,
        "growth_by_size_quintile": _collect_quintiles,
        "top_growing_artists": _collect_top_artists,
        "genre_growth": _collect_top_genres,
    }
    sections = run_concurrently(
        spark, (partial(collector, models) for collector in collectors.values())
    )
    report = {
        "generated_at": report_date.isoformat(),
        **dict(zip(collectors, sections, strict=True)),
    }
    HadoopFileSystem(spark, path).replace_text(
        path, json.dumps(report, ensure_ascii=False, indent=2) + "\n"
    )
    return report


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report flattened to one row per leaf, with paths such as `genre_growth[0].genre`."""
    report = spark.read.schema(REPORT_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    section_exprs = (
        _flatten_leaves_sql(field.name, f"'{field.name}'", field.dataType)
        for field in report.schema
    )
    return report.selectExpr(f"inline(concat({', '.join(section_exprs)}))")


def _flatten_leaves_sql(value_expr: str, path_expr: str, data_type: DataType) -> str:
    """Build SQL that flattens `value_expr` to an array of leaves with paths under `path_expr`."""
    if isinstance(data_type, StructType):
        field_exprs = (
            _flatten_leaves_sql(
                f"{value_expr}.{field.name}",
                f"{path_expr} || '.{field.name}'",
                field.dataType,
            )
            for field in data_type
        )
        return f"concat({', '.join(field_exprs)})"
    if isinstance(data_type, ArrayType):
        item_expr = _flatten_leaves_sql(
            "item", f"{path_expr} || '[' || index || ']'", data_type.elementType
        )
        return f"flatten(transform({value_expr}, (item, index) -> {item_expr}))"
    number_expr, text_expr = (
        (value_expr, "NULL")
        if isinstance(data_type, NumericType)
        else ("NULL", value_expr)
    )
    return f"""array(struct(
        {path_expr} AS path, double({number_expr}) AS number_value, string({text_expr}) AS text_value))"""


def export_artist_pages(
    warehouse: Warehouse, compression: str | None = None
) -> DataFrame:
    """Export the published models to `artist_pages`, one JSON line per artist, and read it back.

    Every data point repeats its field names, so set `compression` (e.g. gzip) for large exports.
    """
    pages = build_artist_pages(*map(warehouse.read, PAGE_MODELS))
    warehouse.commit(
        Replace("artist_pages", pages, file_format="json", compression=compression)
    )
    return warehouse.read("artist_pages")
