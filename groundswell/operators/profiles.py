"""Build the models that have one row per artist.

`facts` is `series.artist_history` joined to `with_public_names`: one row per snapshotted artist.
`genre_facts` also has the columns of `genres.artist_genres`.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.functions import names
from groundswell.operators.ranking import Ranks, percent_ranks
from groundswell.session import run_concurrently


def normalize_names(df: DataFrame, name_col: str) -> DataFrame:
    """Add `name_key` for identity matching and the accent-folded `name_norm` for search."""
    keyed = df.withColumn("name_key", names.name_key(name_col))
    return keyed.withColumn("name_norm", names.fold_accents("name_key"))


def with_public_names(artists: DataFrame, blocklist: str | None) -> DataFrame:
    """Add normalized names, a display name and a slug, redacting blocked names in the last two."""
    flagged = normalize_names(artists, "artist_name").withColumn(
        "is_display_safe", names.is_display_safe("artist_name", blocklist)
    )
    return flagged.withColumns(
        {
            "display_name": F.expr(
                f"if(is_display_safe, artist_name, '{names.REDACTED}')"
            ),
            "slug": names.slug("artist_id", "name_norm", "is_display_safe"),
        }
    )


def best_chart_positions(charts: DataFrame, page_size: int) -> DataFrame:
    """Return each charted artist's best page and best overall rank across all dates."""
    return aggregate(
        charts,
        ["artist_id"],
        min_page="min(page)",
        global_rank=f"min((bigint(page) - 1) * {page_size} + rank)",
    )


def artist_chart_position(artists: DataFrame, positions: DataFrame) -> DataFrame:
    """Join staged artists to their `best_chart_positions`, with nulls for uncharted artists."""
    return artists.select("artist_id", "artist_name", "mbid").join(
        positions, "artist_id", "left"
    )


def _listener_percentiles(facts: DataFrame) -> Ranks:
    """Compute percent ranks of latest listener counts over all artists, including blocked ones."""
    return percent_ranks(
        facts, "lifetime.latest_listeners", listener_percentile="'all'"
    )


def artist_base(facts: DataFrame) -> DataFrame:
    """Return each artist's names, lifetime metrics and listener percentile."""
    ranked = _listener_percentiles(facts).add_to(facts, "artist_id")
    return ranked.selectExpr(
        "artist_id",
        "artist_name",
        "display_name",
        "mbid",
        "name_norm",
        "slug",
        "lifetime.*",
        "size_band",
        "size_band_sort",
        "is_display_safe",
        "listener_percentile",
    )


def artist_search_table(base: DataFrame) -> DataFrame:
    """Return the searchable artists. Blocked names are excluded rather than redacted."""
    return base.where("is_display_safe").selectExpr(
        "artist_id",
        "slug",
        "display_name",
        "name_norm",
        "size_band",
        "size_band_sort",
        "latest_listeners",
        "listener_percentile",
        "weeks_tracked",
    )


def artist_growth_summary(facts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each artist's growth over the `settled` window, size band and best chart page."""
    return (
        facts.where("settled IS NOT NULL")
        .join(positions, "artist_id", "left")
        .selectExpr(
            "artist_id",
            "artist_name",
            "size_band",
            "size_band_sort",
            "min_page",
            "settled.*",
        )
    )


def artist_profile(genre_facts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each artist's identity, genres, `series` growth and growth ranks by band and genre."""
    peer_growth_ranks = partial(
        percent_ranks,
        genre_facts,
        "series.total_pct_growth",
        pct_rank_in_size_band="size_band",
        pct_rank_in_genre="primary_genre",
    )
    ranking_jobs = (partial(_listener_percentiles, genre_facts), peer_growth_ranks)
    ranked = genre_facts
    for ranks in run_concurrently(genre_facts.sparkSession, ranking_jobs):
        ranked = ranks.add_to(ranked, "artist_id")
    return ranked.join(positions, "artist_id", "left").selectExpr(
        "artist_id",
        "display_name",
        "mbid",
        "name_norm",
        "slug",
        "is_display_safe",
        "min_page",
        "global_rank",
        "size_band",
        "size_band_sort",
        "listener_percentile",
        "coalesce(genres, array()) AS genres",
        "primary_genre",
        "series.*",
        "pct_rank_in_size_band",
        "pct_rank_in_genre",
    )
