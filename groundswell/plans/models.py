"""The derived models, and the job that rebuilds and publishes them."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from datetime import date
from functools import partial, wraps
from uuid import uuid4

from pyspark.sql import DataFrame

from groundswell.frames import union_all
from groundswell.functions.dates import today
from groundswell.operators import (
    audits,
    cohorts,
    genres,
    leaderboards,
    profiles,
    series,
    similarity,
)
from groundswell.session import run_concurrently
from groundswell.settings import Settings
from groundswell.sources.scratch import materialize, store
from groundswell.sources.tables import Tables, staged
from groundswell.sources.warehouse import Replace, TableState, Warehouse, Write

MODEL_NAMES = (
    "artist_base",
    "artist_chart_position",
    "listener_growth",
    "artist_growth_summary",
    "weekly_growth_by_size_band",
    "genre_stats",
    "genre_growth",
    "artist_similarity_network",
    "artist_timeseries",
    "artist_profile",
    "artist_search_table",
    "artist_neighbours",
    "cohort_weekly",
    "leaderboards",
    "genre_overview",
    "warehouse_health",
)

# The models that read `steps` themselves. Building one beside others makes it worth storing.
_STEP_MODELS = {"listener_growth", "weekly_growth_by_size_band", "artist_timeseries"}

# The models that read `genre_facts`. Building one makes those the only facts worth storing.
_GENRE_FACT_MODELS = {"artist_profile", "cohort_weekly"}


class ModelMismatch(RuntimeError):
    """A published model does not come from the build that is needed, so it must be rebuilt."""


def get_build_info(tables: Tables, model: str) -> dict[str, str]:
    """The `id` of the build that published a model and the digest of its `settings`, if known."""
    return tables.marks.get(f"build/{model}", {})


def _stored(rows: DataFrame) -> DataFrame:
    """Compute rows that several models read once, and pack them as tightly as the models."""
    return store(rows, "zstd").frame


def _once(define: Callable[["Models"], DataFrame]) -> property:
    """A property that is resolved on first use; all threads share that result or failure."""
    name = define.__name__

    @wraps(define)
    def resolve(models: "Models") -> DataFrame:
        own: Future[DataFrame] = Future()
        if models._frames.setdefault(name, own) is own:
            try:
                own.set_result(models._resolve(name, partial(define, models)))
            except BaseException as error:
                own.set_exception(error)
        return models._frames[name].result()

    return property(resolve)


class Models:
    """Every model as a DataFrame: the published table if there is one, else derived on demand.

    A table that was published under other settings is refused, as it may show blocked names.
    """

    def __init__(
        self, tables: Tables, settings: Settings, as_of: date | None = None
    ) -> None:
        self.tables = tables
        self.settings = settings
        self.as_of = as_of or today()
        self._frames: dict[str, Future[DataFrame]] = {}

    def _is_published(self, name: str) -> bool:
        if name not in MODEL_NAMES or not self.tables.has(name):
            return False
        if get_build_info(self.tables, name).get("settings") != self.settings.digest():
            raise ModelMismatch(
                f"{name} was built under other settings; pass those, or rebuild"
            )
        return True

    def _resolve(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        return self.tables.read(name) if self._is_published(name) else define()

    def _source(self, table: str) -> DataFrame:
        return staged(self.tables, table)

    def _named_history(self) -> DataFrame:
        """The rows of `facts`. The forms of a name are derived after the join has shuffled it."""
        blocklist = self.settings.checked_blocklist()
        artists = series.artist_history(self.steps).join(
            self._source("artists"), "artist_id"
        )
        return profiles.with_public_names(artists, blocklist).drop(
            "created_at", "name_key"
        )

    def _with_genres(self, facts: DataFrame) -> DataFrame:
        return facts.join(self.artist_genres, "artist_id", "left")

    def timeseries_of(self, artists: DataFrame) -> DataFrame:
        """`artist_timeseries` of just these distinct `artist_id`s, deriving no one else's."""
        if self._is_published("artist_timeseries"):
            return self.artist_timeseries.join(artists, "artist_id", "left_semi")
        snapshots = self._source("artist_snapshots").join(
            artists, "artist_id", "left_semi"
        )
        return series.timeseries_from_snapshots(snapshots, self.settings.series_start)

    def neighbours_of(self, artists: DataFrame) -> DataFrame:
        """`artist_neighbours` of just these distinct `artist_id`s, ranking no one else's."""
        if self._is_published("artist_neighbours"):
            return self.artist_neighbours.join(artists, "artist_id", "left_semi")
        edges = self._source("artist_similarities")
        limit = self.settings.max_neighbours
        return similarity.artist_neighbours(
            edges, self.series_growth, limit, only=artists
        )

    def keep(self, name: str) -> None:
        """Compute a model once, unless it is published, as several later steps will read it."""
        if not self._is_published(name):
            stored: Future[DataFrame] = Future()
            stored.set_result(materialize(getattr(self, name)))
            self._frames[name] = stored

    @_once
    def steps(self) -> DataFrame:
        """Every snapshot beside the artist's previous one."""
        return series.snapshot_steps(
            self._source("artist_snapshots"), self.settings.series_start
        )

    @_once
    def facts(self) -> DataFrame:
        """Names and history per artist. Most models read it, so it is computed only once."""
        return _stored(self._named_history())

    @_once
    def genre_facts(self) -> DataFrame:
        """`facts` with each artist's genres."""
        return _stored(self._with_genres(self.facts))

    @_once
    def settled_growth(self) -> DataFrame:
        """Each artist's figures after the first run: the growth summary without chart pages."""
        if self._is_published("artist_growth_summary"):
            return self.artist_growth_summary.drop("min_page")
        return series.flatten_window(self.facts.where("settled IS NOT NULL"), "settled")

    @_once
    def series_growth(self) -> DataFrame:
        """Each artist's figures from the series start: the profile without genres and ranks."""
        if self._is_published("artist_profile"):
            return self.series_with_genres.drop("genres", "primary_genre")
        return series.flatten_window(self.facts, "series")

    @_once
    def series_with_genres(self) -> DataFrame:
        """`series_growth` with each artist's genres."""
        if self._is_published("artist_profile"):
            return self.artist_profile.drop("min_page", "global_rank")
        return series.flatten_window(self.genre_facts, "series")

    @_once
    def searchable(self) -> DataFrame:
        """The names and audiences in `artist_search_table`, which need no percentiles."""
        columns = ("artist_id", "slug", "display_name", "name_norm", "latest_listeners")
        if self._is_published("artist_search_table") or self._is_published(
            "artist_base"
        ):
            return self.artist_search_table.select(*columns)
        return (
            series.flatten_window(self.facts, "lifetime")
            .where("is_display_safe")
            .select(*columns)
        )

    @_once
    def chart_positions(self) -> DataFrame:
        """The best position of each charted artist."""
        charts = self._source("weekly_charts")
        return profiles.best_chart_positions(charts, self.settings.chart_page_size)

    @_once
    def genre_members(self) -> DataFrame:
        """Memberships with genre names."""
        return genres.genre_members(
            self._source("genre_artists"), self._source("genres")
        )

    @_once
    def artist_genres(self) -> DataFrame:
        """Each artist's ordered genres."""
        return genres.artist_genres(self.genre_members)

    @_once
    def artist_base(self) -> DataFrame:
        """Names, band and whole history per artist."""
        return profiles.artist_base(self.facts)

    @_once
    def artist_chart_position(self) -> DataFrame:
        """Best chart page and rank of every artist."""
        return profiles.artist_chart_position(
            self._source("artists"), self.chart_positions
        )

    @_once
    def listener_growth(self) -> DataFrame:
        """Change from snapshot to snapshot."""
        return series.listener_growth(self.steps)

    @_once
    def artist_growth_summary(self) -> DataFrame:
        """Total growth per artist."""
        return profiles.artist_growth_summary(self.facts, self.chart_positions)

    @_once
    def weekly_growth_by_size_band(self) -> DataFrame:
        """Total audience per band and date."""
        return series.weekly_growth_by_size_band(self.steps)

    @_once
    def genre_stats(self) -> DataFrame:
        """Audience per genre."""
        return genres.genre_stats(
            self.genre_members, series.flatten_window(self.facts, "lifetime")
        )

    @_once
    def genre_growth(self) -> DataFrame:
        """Growth per genre."""
        settings = self.settings
        return genres.genre_growth(
            self.genre_members,
            self.settled_growth,
            settings.min_weeks,
            settings.min_genre_artists,
        )

    @_once
    def artist_similarity_network(self) -> DataFrame:
        """Edges labelled by the bands of their ends."""
        return similarity.artist_similarity_network(
            self._source("artist_similarities"), self.facts
        )

    @_once
    def artist_timeseries(self) -> DataFrame:
        """The weekly series of every artist."""
        return series.timeseries_from_snapshots(
            self._source("artist_snapshots"), self.settings.series_start
        )

    @_once
    def artist_profile(self) -> DataFrame:
        """All that is shown about one artist."""
        return profiles.artist_profile(self.genre_facts, self.chart_positions)

    @_once
    def artist_search_table(self) -> DataFrame:
        """The artists that search may return."""
        return profiles.artist_search_table(self.artist_base)

    @_once
    def artist_neighbours(self) -> DataFrame:
        """The closest similar artists of each artist."""
        return similarity.artist_neighbours(
            self._source("artist_similarities"),
            self.series_growth,
            self.settings.max_neighbours,
        )

    @_once
    def cohort_weekly(self) -> DataFrame:
        """Weekly quartiles per cohort."""
        return cohorts.cohort_weekly(
            self.series_with_genres,
            self.artist_timeseries,
            self.settings.min_cohort_size,
        )

    @_once
    def leaderboards(self) -> DataFrame:
        """Top artists per metric and band."""
        return leaderboards.leaderboards(
            self.series_growth,
            self.artist_genres,
            self.settings.leaderboard_min_listeners,
            self.settings.leaderboard_size,
        )

    @_once
    def genre_overview(self) -> DataFrame:
        """Audience and growth per genre."""
        return genres.genre_overview(self.genre_stats, self.genre_growth)

    @_once
    def warehouse_health(self) -> DataFrame:
        """Size, coverage and freshness in one row."""
        return audits.warehouse_health(
            self.facts,
            self.artist_neighbours,
            self._source("artist_snapshots"),
            self._source("genres"),
            self._source("genre_artists"),
            self.settings.series_start,
            self.as_of,
        )


class FreshModels(Models):
    """Derives every model from the sources, whatever has been published."""

    def _is_published(self, name: str) -> bool:
        return False


class _StagedModels(FreshModels):
    """Stages each wanted model, so that the others read it from there."""

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings,
        as_of: date | None,
        wanted: Sequence[str],
        through: date | None,
    ) -> None:
        super().__init__(warehouse, settings, as_of)
        self._warehouse = warehouse
        self._wanted = wanted
        self._through = through
        self._shares_steps = len(wanted) > 1 and not _STEP_MODELS.isdisjoint(wanted)
        self._shares_genres = not _GENRE_FACT_MODELS.isdisjoint(wanted)
        self.staged: dict[str, TableState] = {}

    def _source(self, table: str) -> DataFrame:
        rows = super()._source(table)
        if self._through and table == "artist_snapshots":
            return rows.where(f"snapshot_date <= DATE '{self._through}'")
        return rows

    def _resolve(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        if name == "steps" and self._shares_steps:
            counts = _stored(define().drop("listener_delta", "listener_pct_change"))
            return series.with_listener_changes(
                counts, "listeners", "previous_listeners"
            )
        if name == "genre_facts" and self._shares_genres:
            return _stored(self._with_genres(self._named_history()))
        if name == "facts" and self._shares_genres:
            return self.genre_facts.drop("genres", "primary_genre")
        from_steps = name == "artist_timeseries" and self._shares_steps
        rows = series.artist_timeseries(self.steps) if from_steps else define()
        if name in self._wanted:
            write = Replace(name, rows, in_ranges=name == "artist_neighbours")
            self.staged[name] = self._warehouse.stage(write)
            return self._warehouse.read_state(self.staged[name])
        return rows


def rebuild_models(
    warehouse: Warehouse,
    settings: Settings,
    as_of: date | None = None,
    names: Sequence[str] = MODEL_NAMES,
    along_with: Sequence[Write] = (),
    through: date | None = None,
) -> Models:
    """Rebuild the named models from one version of the sources and publish them together.

    Any writes `along_with` them become visible in the same step. Snapshots dated after `through`
    are left out, as one may want for an unfinished week. Returns the models of this build, whose
    intermediate results later steps can reuse.
    """
    settings.checked_blocklist()
    if unknown := set(names) - set(MODEL_NAMES):
        raise ValueError(f"unknown models: {sorted(unknown)}")
    build = _StagedModels(warehouse, settings, as_of, names, through)
    run_concurrently(warehouse.spark, (partial(getattr, build, name) for name in names))
    others = {write.table: warehouse.stage(write) for write in along_with}
    origin = {"id": uuid4().hex, "settings": settings.digest()}
    warehouse.publish(
        build.staged | others, {f"build/{name}": origin for name in names}
    )
    return build


def model_sizes(warehouse: Warehouse, names: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Rows and distinct artists of each published model."""

    def size(name: str) -> DataFrame:
        model = warehouse.read(name)
        artists = (
            "count(DISTINCT artist_id)"
            if "artist_id" in model.columns
            else "bigint(NULL)"
        )
        return model.selectExpr(
            f"'{name}' AS model", "count(*) AS row_count", f"{artists} AS artist_count"
        )

    return union_all(map(size, names))
