"""Predefined corpus jobs, each taking a SparkSession and the directory containing the tables.

The tables are `documents`, `labels`, `benchmark`, `pages` and `conversations`, each stored as
`<table>.parquet`. Jobs that train a model hold out a fixed fraction of the documents for
evaluation.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell.llm import alignment, warc
from groundswell.llm.bpe import Vocabulary, decode_tokens, encode_texts
from groundswell.llm.decontamination import mark_contaminated
from groundswell.llm.exact_dedup import mark_exact_duplicates
from groundswell.llm.language_model import train_language_model
from groundswell.llm.preferences import format_preferences
from groundswell.llm.quality import train_quality_model
from groundswell.llm.repeats import RepeatRule, remove_repeats
from groundswell.llm.rows import TEXT_SQL
from groundswell.llm.sharding import assign_shards
from groundswell.llm.simhash import SimHashConfig, group_near_duplicates
from groundswell.llm.toxicity import ToxicityModel, train_toxicity_model
from groundswell.sources.scratch import create_scratch_folder

SHARDS = 8
NEAR_DUPLICATE_RULE = SimHashConfig(shingle_words=4, max_distance=4)
ALL_REPEATS_RULE = RepeatRule(min_bytes=400, keep_first=False)
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Predicates that select each model's holdout set, which is excluded from training.
_FOLD_HASH_SQL = "crc32(string(doc_id))"
TOXICITY_HOLDOUT = f"{_FOLD_HASH_SQL} % 5 <=> 0"
QUALITY_HOLDOUT = f"{_FOLD_HASH_SQL} % 3 <=> 1"
LANGUAGE_HOLDOUT = f"{_FOLD_HASH_SQL} % 5 <=> 1"

# Reference SQL for two of the jobs, used to cross-check their results in DuckDB.
EXACT_DUPLICATE_GROUPS_SQL = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, text_sha256
    FROM (SELECT doc_id,
                 sha256(regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g')) AS text_sha256
          FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)"""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', last_id, NULL) AS refers_to
    FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                 sha1(coalesce(html, '')) AS payload_digest,
                 max(page_id) OVER (PARTITION BY html) AS last_id
          FROM pages)"""


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards and checksum its text."""
    return assign_shards(read_table(spark, location, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        f"crc32({TEXT_SQL}) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def build_toxicity_model(docs_df: DataFrame, location: str) -> ToxicityModel:
    """Train a toxicity model on `docs_df`, excluding held-out labels."""
    labels_df = _read_training_labels(
        docs_df.sparkSession, location, "toxic", TOXICITY_HOLDOUT
    )
    return train_toxicity_model(docs_df, labels_df)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs_df = read_table(spark, location, "documents")
    return _build_predictions(
        docs_df, build_toxicity_model(docs_df, location).score(), TOXICITY_HOLDOUT
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(
        read_table(spark, location, "documents"), NEAR_DUPLICATE_RULE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    docs_df, benchmark_df = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs_df, benchmark_df)


def exact_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group exact duplicates and mark the first document in each group as the one to keep."""
    return mark_exact_duplicates(read_table(spark, location, "documents"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return the probability that each document is high quality, given its text and `n_chars`."""
    docs_df = read_table(spark, location, "documents")
    labels_df = _read_training_labels(spark, location, "quality", QUALITY_HOLDOUT)
    model = train_quality_model(
        docs_df, labels_df, metadata=[F.floor(F.log2("n_chars"))]
    )
    return _build_predictions(docs_df, model.score(), QUALITY_HOLDOUT)


def tokenise(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text.

    The vocabulary is read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    vocabulary = Vocabulary(_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return decode_tokens(encode_texts(docs_df, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenise(read_table(spark, location, "documents")).drop("token_ids")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and summarise the records read back."""
    raw_dir = create_scratch_folder(spark)
    seekable_dir = create_scratch_folder(spark)
    archive_path = f"{raw_dir.path}/archives"
    warc.write_archives(
        read_table(spark, location, "pages"), archive_path, datetime.now(UTC)
    )
    warc.normalise_archives(spark, archive_path, seekable_dir.path)
    raw_dir.remove()

    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records_df = warc.read_records(
        warc.read_index(spark, seekable_dir.path), seekable_dir.path
    )
    resolved_df = warc.resolve_revisits(
        records_df.withColumns(payload_stats).drop("payload"), list(payload_stats)
    )
    return resolved_df.selectExpr(
        "bigint(page_id) AS page_id",
        *payload_stats,
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def preference_pairs(
    spark: SparkSession, location: str, rejected_df: DataFrame
) -> DataFrame:
    """Build preference pairs from each conversation (chosen) and its turns in `rejected_df`."""
    return format_preferences(read_table(spark, location, "conversations"), rejected_df)


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and a hidden Markov model."""
    docs_df = read_table(spark, location, "documents")
    model = train_language_model(docs_df.where(f"NOT ({LANGUAGE_HOLDOUT})"))
    return model.score(docs_df).selectExpr(
        "doc_id",
        f"{LANGUAGE_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's duplicated byte and span counts, and a digest of the remainder."""
    return remove_repeats(
        read_table(spark, location, "documents"), ALL_REPEATS_RULE
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_alignments(spark: SparkSession, location: str) -> DataFrame:
    """Align each document's tokens across two vocabularies, weighted by corpus-wide link counts."""
    tokenizers = alignment.TokenizerPair(
        *map(_vocabulary_path, ALIGNED_TOKENIZER_FILES)
    )
    alignments = alignment.store_alignments(
        read_table(spark, location, "documents"), tokenizers
    )
    summary_df = alignment.describe_alignments(
        alignments.frame, alignment.count_links(alignments.frame)
    )
    alignments.discard()
    return summary_df


def _vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def _read_training_labels(
    spark: SparkSession, location: str, label_column: str, holdout_sql: str
) -> DataFrame:
    labels_df = read_table(spark, location, "labels").where(f"NOT ({holdout_sql})")
    return labels_df.selectExpr("doc_id", f"{label_column} AS label")


def _build_predictions(
    docs_df: DataFrame, score: Column, holdout_sql: str
) -> DataFrame:
    return docs_df.select("doc_id", score.alias("score")).selectExpr(
        "doc_id",
        f"{holdout_sql} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )
