"""Tests for the corpus pipeline stages on synthetic data, edge cases and empty tables."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from groundswell.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    make_documents_df,
    collect_retained_documents,
    sample_zipf_words,
    vocabulary,
)
from tests.llm.test_bpe import tokenizer_file


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write the input tables and return their directory, the clean documents and the expected drops per stage."""
    tokenizer_file(TOKENIZER_FILE)
    rng = Random(11)
    words = vocabulary(11)
    data_dir = tmp_path_factory.mktemp("corpus")

    def make_text(num_words):
        return " ".join(sample_zipf_words(rng, words, num_words))

    benchmark_text = make_text(30)
    clean_docs = [(n, make_text(1500 if n < 5 else 60)) for n in range(200)]
    drops_by_stage = {
        # The insults are synthetic test data.
        "toxicity": [
            (n, f"{make_text(40)} idiot loser {make_text(9)} scum")
            for n in range(200, 240)
        ],
        "exact_dedup": [
            (300 + n, text.replace(" ", " \n")) for n, text in clean_docs[5:15]
        ],
        "simhash_near_dedup": [(400 + n, f"{text} more") for n, text in clean_docs[:5]],
        "decontamination": [
            (n, f"{make_text(80)} {benchmark_text} {make_text(80)}")
            for n in range(500, 505)
        ],
    }
    all_docs = clean_docs + [doc for docs in drops_by_stage.values() for doc in docs]
    tables = {
        "documents": pa.table(list(zip(*all_docs)), names=["doc_id", "text"]),
        "labels": pa.table({"doc_id": range(100, 220), "toxic": [0] * 100 + [1] * 20}),
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_text]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir), clean_docs, drops_by_stage


def test_each_stage_drops_only_expected_documents(spark, planted, tmp_path):
    data_dir, clean_docs, drops_by_stage = planted
    edge_case_duplicates = {
        "exact_dedup": [(-6, ""), (None, None), (-4, "the very same row")],
        "simhash_near_dedup": [EDGE_CASE_DOCUMENTS[2]],
    }
    remaining = Counter(
        clean_docs
        + EDGE_CASE_DOCUMENTS
        + [doc for docs in drops_by_stage.values() for doc in docs]
    )
    docs_df = make_documents_df(spark, remaining.elements())
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        remaining -= Counter(drops_by_stage[name] + edge_case_duplicates.get(name, []))
        assert collect_retained_documents(docs_df) == remaining
    assert collect_row_counts(
        encode(spark, docs_df, data_dir), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")


def test_full_pipeline_encodes_clean_documents(spark, planted):
    data_dir, clean_docs, _ = planted
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in encoded_rows) == [
        doc_id for doc_id, _ in clean_docs
    ]
    assert all(row.n_tokens == len(row.token_ids) >= 60 for row in encoded_rows)


def test_each_stage_handles_invalid_utf8(spark, planted):
    # The text is deliberately not valid UTF-8.
    invalid_df = make_documents_df(spark, [(1, "")]).withColumn(
        "text", F.expr("string(X'6120FFC320E9')")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert len(stage(spark, invalid_df, planted[0]).drop("text").collect()) == 1


def test_each_stage_handles_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), planted[0]).isEmpty()


def test_full_pipeline_handles_empty_tables(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{planted[0]}/{name}.parquet")
        pq.write_table(table[:0], tmp_path / f"{name}.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and "token_ids" in encoded_df.columns
