"""Parameters and warehouse helpers for the predefined queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, fields, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from groundswell.plans.maintenance import register_external_tables
from groundswell.plans.models import Models, rebuild_models
from groundswell.settings import Quota, Settings
from groundswell.sources.schemas import SCHEMAS
from groundswell.sources.scratch import new_scratch_path
from groundswell.sources.tables import STAGING_COLUMN_RENAMES
from groundswell.sources.warehouse import Warehouse, open_tables


@dataclass(frozen=True)
class QueryParameters:
    """Query configuration. The defaults are fixed example values, so results are reproducible."""

    settings: Settings = Settings(blocklist="badword|grawlix")
    quota: Quota = Quota(salt="demo-salt")
    run_day: date = date(2026, 8, 31)
    snapshot_date: date = date(2026, 8, 30)
    report_date: date = date(2026, 9, 6)
    learning_cutoff: date = date(2026, 7, 26)
    last_full_week: date = date(2026, 8, 23)


DEFAULT_PARAMETERS = QueryParameters()

# Alternative example values for queries that demonstrate site-specific settings.
EXAMPLE_SITE_PARAMETERS = QueryParameters(
    Settings(blocklist="badword|grawlix|trio", series_start=date(2026, 6, 7)),
    Quota("site-salt"),
)

_parameter_overrides: ContextVar[Mapping[str, Any]] = ContextVar(
    "chosen_parameters", default={}
)


@contextmanager
def using(**values: Any) -> Iterator[None]:
    """Override fields of `QueryParameters`, `Settings` or `Quota` for queries run in the block."""
    known_fields = {
        field.name
        for cls in (QueryParameters, Settings, Quota)
        for field in fields(cls)
    }
    if unknown := values.keys() - known_fields:
        raise TypeError(f"unknown parameters: {sorted(unknown)}")
    token = _parameter_overrides.set({**_parameter_overrides.get(), **values})
    try:
        yield
    finally:
        _parameter_overrides.reset(token)


def parameters(defaults: QueryParameters = DEFAULT_PARAMETERS) -> QueryParameters:
    """Return `defaults` with the overrides from any enclosing `using` blocks applied."""

    def apply_overrides[T](config: T) -> T:
        return replace(
            config,
            **{
                k: v for k, v in _parameter_overrides.get().items() if k in vars(config)
            },
        )

    params = apply_overrides(defaults)
    return replace(
        params,
        settings=apply_overrides(params.settings),
        quota=apply_overrides(params.quota),
    )


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table from `location`."""
    return open_tables(spark, location).read(table)


def open_models(spark: SparkSession, location: str) -> Models:
    """Return the models backed by the tables at `location`."""
    return Models(
        open_tables(spark, location), parameters().settings, parameters().report_date
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_scratch_warehouse(
    spark: SparkSession, location: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse from the given tables at `location` (all tables by default)."""
    warehouse = create_empty_warehouse(spark)
    register_external_tables(
        warehouse, open_tables(spark, location), tables or tuple(SCHEMAS)
    )
    return warehouse


def build_warehouse_with_models(
    spark: SparkSession, location: str, *names: str, through: date | None = None
) -> Warehouse:
    """Create a scratch warehouse and publish the named models to it."""
    warehouse = create_scratch_warehouse(spark, location, *STAGING_COLUMN_RENAMES)
    params = parameters()
    rebuild_models(
        warehouse, params.settings, params.report_date, names, through=through
    )
    return warehouse
