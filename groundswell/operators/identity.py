"""Entity resolution for artist mentions.

Artists are identified by `name_key`. An external id (`mbid`) belongs to exactly one name: that of
the existing artist with the id or, if there is none, the first name it was mentioned with.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, union_all
from groundswell.functions.names import name_key
from groundswell.operators.keyed import first_per_key
from groundswell.operators.ranking import with_sequential_ids
from groundswell.operators.skew import SkewedRows, lookup_join
from groundswell.sources.scratch import materialize

MENTION_ORDER = ("seq", "position")

# Sources of mbid ownership, highest precedence first.
_STORED, _CLAIMED, _MENTIONED = range(3)


@dataclass(frozen=True)
class Resolution:
    """The result of `resolve_mentions`.

    Attributes:
        accepted: Mentions with their `artist_id` and, for existing artists, `stored_artist_id`.
        rejected: Mentions with their rejection `reason`.
        changed_artists: Full rows of the artists that were created or assigned an mbid.
        new_claims: The mbid and name_key of each external id seen for the first time.
        mentions: All mentions, materialized and so much cheaper to read than the other fields.
    """

    accepted: DataFrame
    rejected: DataFrame
    changed_artists: DataFrame
    new_claims: DataFrame
    mentions: DataFrame


def canonical_artists(artists_df: DataFrame) -> DataFrame:
    """Deduplicate artists by `name_key`, keeping the one with the smallest id."""
    return first_per_key(
        artists_df.withColumn("name_key", name_key("name")), ["name_key"], ["id"]
    )


def resolve_mentions(
    mentions_df: DataFrame,
    artists_df: DataFrame,
    last_id: int,
    claims_df: DataFrame | None = None,
) -> Resolution:
    """Match mentions to artists as if processed sequentially, ordered by `seq` and `position`.

    `mentions_df` has these two columns, `name`, `name_key`, `mbid`, and a `reason` that is null
    unless the caller has already rejected the mention. New artists get ids above `last_id`.
    `claims_df` holds the `new_claims` of earlier batches, which keep an mbid mapped to its first
    name even if it could not be assigned to an artist.
    """
    mentions_df = materialize(
        mentions_df.withColumn(
            "reason", F.expr("if(name_key <> '', reason, 'no_name')")
        )
    )
    valid_df = mentions_df.where("reason IS NULL")

    # Deduplicate so that each name and mbid pair is resolved once, however often it occurs.
    deduped_df = first_per_key(
        valid_df.select("name_key", "mbid", "name", *MENTION_ORDER),
        ["name_key", "mbid"],
        MENTION_ORDER,
    )
    owners_df = _resolve_mbid_owners(
        valid_df.where("mbid IS NOT NULL"), artists_df, claims_df
    )
    deduped_df = materialize(
        lookup_join(
            deduped_df, owners_df, ["mbid"], ["name_key"], "left", keys_like=valid_df
        )
    )
    non_conflicting_df = deduped_df.where("mbid IS NULL OR owner = name_key")
    resolved_df = _resolve_artists_by_name(non_conflicting_df, artists_df, last_id)

    conflict_keys_df = deduped_df.where("owner <> name_key").select("name_key", "mbid")
    skewed_mentions = SkewedRows(valid_df, ["name_key", "mbid"], MENTION_ORDER)
    conflicting_df = skewed_mentions.join(conflict_keys_df, "left_semi").withColumn(
        "reason", F.lit("mbid_of_another_name")
    )
    return Resolution(
        accepted=lookup_join(
            skewed_mentions.join(conflict_keys_df, "left_anti").drop("reason"),
            resolved_df.select("name_key", "artist_id", "stored_artist_id"),
            ["name_key"],
            MENTION_ORDER,
            keys_like=valid_df,
        ),
        rejected=mentions_df.where("reason IS NOT NULL").unionByName(conflicting_df),
        changed_artists=resolved_df.where("is_changed").selectExpr(
            "artist_id AS id", "artist.*"
        ),
        new_claims=deduped_df.where(
            f"claim = {_MENTIONED} AND owner = name_key"
        ).select("mbid", "name_key"),
        mentions=mentions_df,
    )


def _resolve_mbid_owners(
    mentions_df: DataFrame, artists_df: DataFrame, claims_df: DataFrame | None
) -> DataFrame:
    """Return each mentioned mbid's `owner` name_key and the source of that ownership (`claim`)."""
    known_dfs = [
        artists_df.withColumn("name_key", name_key("name")).selectExpr(
            "mbid", "name_key", f"{_STORED} AS claim", "id AS seq", "0 AS position"
        )
    ]
    if claims_df is not None:
        known_dfs.append(
            claims_df.selectExpr(
                "*", f"{_CLAIMED} AS claim", "0L AS seq", "0 AS position"
            )
        )
    matched_df = union_all(known_dfs).join(
        mentions_df.select("mbid").distinct(), "mbid", "left_semi"
    )
    mention_claims_df = mentions_df.selectExpr(
        "mbid", "name_key", f"{_MENTIONED} AS claim", *MENTION_ORDER
    )
    candidates_df = matched_df.unionByName(mention_claims_df)
    owners_df = first_per_key(candidates_df, ["mbid"], ["claim", *MENTION_ORDER])
    return owners_df.selectExpr("mbid", "name_key AS owner", "claim")


def _resolve_artists_by_name(
    mentions_df: DataFrame, artists_df: DataFrame, last_id: int
) -> DataFrame:
    """Return the artist id and row for each accepted name_key after applying the mentions."""
    names_df = aggregate(
        mentions_df,
        ["name_key"],
        first="min(struct(seq, position, name))",
        free_mbid=f"min(if(claim > {_STORED}, struct(seq, position, mbid), NULL)).mbid",
    )
    # Partial aggregation deduplicates names before the shuffle, so even hot keys need no salting.
    existing_df = canonical_artists(artists_df).withColumnRenamed(
        "id", "stored_artist_id"
    )
    # Sort new names first so that the generated ids that are actually used are contiguous.
    order_by = [F.asc_nulls_first("stored_artist_id"), "first.seq", "first.position"]
    return with_sequential_ids(
        names_df.join(existing_df, "name_key", "left"), last_id, order_by
    ).selectExpr(
        "name_key",
        "stored_artist_id",
        "coalesce(stored_artist_id, id) AS artist_id",
        "stored_artist_id IS NULL OR (mbid IS NULL AND free_mbid IS NOT NULL) AS is_changed",
        """struct(
            coalesce(name, first.name) AS name,
            coalesce(mbid, free_mbid) AS mbid,
            coalesce(created_at, current_timestamp()) AS created_at,
            last_error_code,
            last_error_at
        ) AS artist""",
    )


def build_artist_lookup(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the canonical artist per name_key in `after_df`, and its id in `before_df` if any."""
    existing_ids_df = before_df.selectExpr("id", "id AS stored_artist_id")
    return (
        canonical_artists(after_df.select("id", "name", "mbid"))
        .join(existing_ids_df, "id", "left")
        .selectExpr("name_key", "name", "mbid", "stored_artist_id", "id AS artist_id")
    )
