"""MinHash LSH detection of near-duplicate artist names that exact deduplication misses."""

from itertools import batched

from pyspark.sql import DataFrame

from groundswell.frames import aggregate
from groundswell.functions.names import trigram_codes
from groundswell.operators.profiles import normalize_names
from groundswell.operators.skew import lookup_join, tiled_join
from groundswell.operators.trigrams import with_jaccard_score
from groundswell.session import get_shuffle_partitions
from groundswell.sources.scratch import materialize

MIN_SCORE = 0.7

# A pair at MIN_SCORE shares a bucket with probability 1 - (1 - 0.7^6)^40, or 99.3%, rising to
# 99.999% at 0.8. An unrelated pair with similarity 0.2 is compared only once in 400 times.
HASHES_PER_BAND = 6
BANDS = 40

# Bands computed per row. More would make the aggregate too wide for code generation.
_BANDS_PER_ROW = 4

# Maximum number of names per array. Larger buckets are split into multiple chunks.
NAMES_PER_LIST = 256

# Trigrams are also hashed into a bitmask, stored in these 64-bit columns.
_WORDS = ("word0", "word1")


def near_duplicate_names(artists: DataFrame) -> DataFrame:
    """Return artist pairs with different name keys and a trigram score of at least `MIN_SCORE`.

    MinHash LSH generates candidate pairs, which are verified with the exact Jaccard score. There
    are no false positives, and the expected false negative rate is under 1%. Artists with the
    same name are deduplicated before comparison.
    """
    normalized_df = normalize_names(artists, "name")
    distinct_names_df = aggregate(
        normalized_df, ["name_key", "name_norm"], name_id="min(id)"
    )
    names = materialize(
        distinct_names_df.select(
            "name_id", "name_key", trigram_codes("name_norm").alias("grams")
        )
    )
    candidates_df = pairs_df = _candidates(names)
    for side, other_side in (("a", "b"), ("b", "a")):
        trigrams_df = names.toDF(side, f"{side}_key", f"{side}_grams")
        pairs_df = lookup_join(
            pairs_df,
            trigrams_df,
            [side],
            spread_by=[other_side],
            keys_like=candidates_df,
        )
    scored_df = with_jaccard_score(pairs_df, "a_grams", "b_grams").select(
        "a_key", "b_key", "score"
    )
    pairs_df = materialize(scored_df.where(f"score >= {MIN_SCORE}D"))
    for side in ("a", "b"):
        artist_ids_df = normalized_df.selectExpr(
            f"name_key AS {side}_key", f"id AS {side}"
        )
        pairs_df = tiled_join(
            pairs_df, artist_ids_df, f"{side}_key", pairs_df.columns, [side]
        )
    return pairs_df.selectExpr(
        "least(a, b) AS artist_id", "greatest(a, b) AS other_artist_id", "score"
    )


def _lsh_buckets(names: DataFrame) -> DataFrame:
    """Return each name's LSH `bucket` per band, computed by hashing the band's MinHash values.

    Each row also has the name's trigram count (`size`) and trigram bitmask.
    """
    hashed_df = (
        names.repartition(get_shuffle_partitions(names.sparkSession), "name_id")
        .selectExpr("name_id", "explode(grams) AS gram")
        .selectExpr("*", f"explode(sequence(1, {BANDS // _BANDS_PER_ROW})) AS row")
        .selectExpr("name_id", "row", "gram", "xxhash64(gram, row) AS code")
    )
    seeds = range(_BANDS_PER_ROW * HASHES_PER_BAND)
    minhash_aggs = {f"least{seed}": f"min(xxhash64(code, {seed}))" for seed in seeds}
    band_hashes = (
        f"xxhash64({', '.join(band)})"
        for band in batched(minhash_aggs, HASHES_PER_BAND)
    )
    bit_template = f"if(pmod(hash(gram) >> 6, {len(_WORDS)}) = {{}}, shiftleft(1L, hash(gram) & 63), 0)"
    bitmask_aggs = {
        word: f"bit_or({bit_template.format(index)})"
        for index, word in enumerate(_WORDS)
    }
    return aggregate(
        hashed_df, ["name_id", "row"], size="count(*)", **bitmask_aggs, **minhash_aggs
    ).selectExpr(
        "name_id",
        "size",
        *_WORDS,
        f"explode(array({', '.join(band_hashes)})) AS bucket",
    )


def _candidate_buckets(names: DataFrame) -> DataFrame:
    """Collect the `members` of each multi-name bucket into chunks (`part`) in name id order."""
    ordered_window = "PARTITION BY bucket ORDER BY name_id"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    bucketed_df = _lsh_buckets(names).selectExpr(
        "*",
        f"(row_number() OVER ({ordered_window}) - 1) div {NAMES_PER_LIST} AS part",
        f"count(*) OVER ({unbounded_window}) AS names",
    )
    return aggregate(
        bucketed_df.where("names > 1"),
        ["bucket", "part", "names"],
        members=f"collect_list(struct(name_id, size, {', '.join(_WORDS)}))",
    )


def _candidates(names: DataFrame) -> DataFrame:
    """Return distinct name id pairs (`a` < `b`) that share a bucket and could reach `MIN_SCORE`.

    Collisions between names with a common word grow quadratically with the number of names. Each
    differing bit in two bitmasks implies an unshared trigram, which gives an upper bound on the
    score. This prunes such pairs in the task that generates them, before any shuffle or write.
    """
    chunks_df = materialize(_candidate_buckets(names))
    large_buckets_df = chunks_df.where(f"names > {NAMES_PER_LIST}").select(
        "bucket", "part", "members"
    )
    left_df, right_df = (
        large_buckets_df.toDF("bucket", f"{side}_part", f"{side}_list")
        for side in ("a", "b")
    )
    cross_chunk_df = tiled_join(
        left_df, right_df, "bucket", ["a_part"], ["b_part"]
    ).where("a_part < b_part")
    # Chunk pairs are small in bytes but explode into many rows, so use a fixed partition count.
    repartitioned_df = cross_chunk_df.repartition(
        get_shuffle_partitions(names.sparkSession), "bucket", "a_part"
    )
    same_chunk_df = chunks_df.selectExpr("members AS a_list", "members AS b_list")
    hamming_distance_sql = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in _WORDS
    )
    max_overlap_sql = (
        f"least(a.size, b.size, (a.size + b.size - ({hamming_distance_sql})) div 2)"
    )
    return materialize(
        same_chunk_df.union(repartitioned_df.select("a_list", "b_list"))
        .selectExpr("explode(a_list) AS a", "b_list")
        .selectExpr("a", "explode(b_list) AS b")
        .where("a.name_id < b.name_id")
        .where(
            f"{max_overlap_sql} / (a.size + b.size - {max_overlap_sql}) >= {MIN_SCORE}D"
        )
        .selectExpr("a.name_id AS a", "b.name_id AS b")
        .distinct()
    )
