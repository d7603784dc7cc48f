"""Backfill the tag table from the tags embedded in landed counter responses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundswell.frames import aggregate, count_occurrences
from groundswell.functions.names import normalize_tag
from groundswell.operators.keyed import find_new_rows
from groundswell.operators.ranking import with_sequential_ids
from groundswell.operators.responses import ALLOW_DUPLICATE_KEYS_CONF, parse_tag_entries
from groundswell.operators.skew import lookup_join
from groundswell.session import default_settings
from groundswell.sources.scratch import materialize
from groundswell.sources.warehouse import Append, Replace, Warehouse

log = logging.getLogger(__name__)

TAGS = "tags"
REJECTED_TAGS = "rejected_tags"
GENRE_COVERAGE = "genre_coverage"

_TAG_SCHEMA = (
    "id bigint, artist_id bigint, tag string, tag_position int, fetched_at date"
)
_ENTRY_ORDER = ("seq", "tag_position")


def backfill_tags(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Insert new (artist, tag) pairs for known artists into `tags`, keeping the first occurrence.

    Returns the inserted tags with the matching `genre_id`, if any, and a `fills_gap` flag for tags
    that give a genre to an artist in no genre list. Also writes invalid entries to `rejected_tags`,
    and the number of artists with a genre, with and without tags, to `genre_coverage`.
    """
    artists = warehouse.read("artists").selectExpr("id AS artist_id")
    with default_settings(warehouse.spark, ALLOW_DUPLICATE_KEYS_CONF):
        entries = materialize(
            lookup_join(
                parse_tag_entries(responses),
                artists,
                ["artist_id"],
                ["seq"],
                "left_semi",
                responses,
            ).distinct()
        )
    existing = warehouse.read_or_empty(TAGS, StructType.fromDDL(_TAG_SCHEMA))
    valid = entries.where("reason IS NULL")
    new_entries = find_new_rows(existing, valid, ["artist_id", "tag"], _ENTRY_ORDER)
    added = with_sequential_ids(
        new_entries, warehouse.last_id(TAGS), _ENTRY_ORDER
    ).select(*existing.columns)

    normalized_genres = warehouse.read("genres").withColumn(
        "tag", normalize_tag("genre")
    )
    genres = aggregate(normalized_genres, ["tag"], genre_id="min(id)")
    listed = warehouse.read("genre_artists").select("artist_id")
    tagged = lookup_join(existing.union(added), genres, ["tag"], ["id"]).select(
        "artist_id"
    )
    coverage = count_occurrences(
        "artist_id", stored=artists, listed=listed, tagged=tagged
    ).where("stored > 0")
    coverage = coverage.selectExpr(
        "count(*) AS artists",
        "count_if(listed > 0) AS with_listed_genre",
        "count_if(listed + tagged > 0) AS with_listed_or_tagged_genre",
    )
    rejected = entries.where("reason IS NOT NULL").select(
        *_ENTRY_ORDER, "artist_id", "reason"
    )
    warehouse.commit(
        Append(TAGS, added),
        warehouse.append_absent(REJECTED_TAGS, rejected, _ENTRY_ORDER),
        Replace(GENRE_COVERAGE, coverage),
    )
    log.info("%s: %s", GENRE_COVERAGE, warehouse.read(GENRE_COVERAGE).first())
    return (
        lookup_join(added, genres, ["tag"], ["id"], "left")
        .join(
            listed.distinct().withColumn("is_listed", F.lit(True)), "artist_id", "left"
        )
        .selectExpr(
            *added.drop("id").columns,
            "genre_id",
            "genre_id IS NOT NULL AND is_listed IS NULL AS fills_gap",
        )
    )
