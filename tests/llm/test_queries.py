"""Tests for the built-in corpus queries on the sample tables."""

from collections import Counter, defaultdict
from hashlib import sha256
from math import log10
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from groundswell.llm import queries
from tests.llm.test_alignment import reference_descriptions
from tests.llm.test_bpe import tokenizer_file
from tests.llm.test_language_model import reference_tokenize
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_same_rows, read_records, rows


@pytest.fixture(scope="module")
def texts(tiny_tables):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_records(tiny_tables, "documents")
    )


def test_shards_include_document_size_and_checksum(spark, tiny_tables, texts):
    actual = queries.balanced_shards(spark, tiny_tables).toArrow()
    assert rows(actual, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in texts
    ]
    assert set(rows(actual, "law", "shard", "grown_shard")) == {
        ("bytes", n, None) for n in range(8)
    }
    shard_by_doc_id = dict(rows(actual, "doc_id", "shard"))
    assignments = {(text, shard_by_doc_id[doc_id]) for doc_id, text in texts}
    assert len(assignments) == len(dict(assignments)) < len(texts)


def test_fingerprints_are_unsigned_hexadecimal(spark, tiny_tables, texts):
    assert rows(
        queries.near_duplicate_groups(spark, tiny_tables), "doc_id", "fingerprint"
    ) == [
        (doc_id, f"{reference_fingerprint(text, 4) % 2**64:016x}")
        for doc_id, text in texts
    ]


def test_token_digests_match_tokenizers_library(spark, tiny_tables, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert rows(queries.token_digests(spark, tiny_tables)) == expected


def test_repeated_passages_match_brute_force(spark, tiny_tables, texts):
    assert rows(queries.repeated_passages(spark, tiny_tables)) == sorted(
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in reference_remove_repeats(
            texts, 400, keep_first=False
        )
    )


def test_token_alignments_match_full_text_encoding(spark, tiny_tables, texts):
    expected = sorted(reference_descriptions(texts))
    assert rows(queries.token_alignments(spark, tiny_tables)) == expected


def test_preference_pairs_choose_full_conversation_over_its_prefix(spark, tiny_tables):
    rendered = defaultdict(str)
    for turn in sorted(
        read_records(tiny_tables, "conversations"), key=lambda row: row["turn"]
    ):
        segment_key = turn["conv_id"], turn["turn"] >= 2
        rendered[
            segment_key
        ] += f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
    prefixes_df = queries.read_table(spark, tiny_tables, "conversations").where(
        "turn < 2"
    )
    pairs_df = queries.preference_pairs(spark, tiny_tables, prefixes_df)
    assert rows(pairs_df, "conv_id", "prompt", "chosen", "rejected") == sorted(
        (conv_id, text, rendered.get((conv_id, True), ""), "")
        for (conv_id, is_completion), text in rendered.items()
        if not is_completion
    )


def test_language_model_counts_only_training_documents(spark, tiny_tables, texts):
    held_out = {doc_id: crc32(b"%d" % doc_id) % 5 == 1 for doc_id, _ in texts}
    counts = Counter(
        word
        for doc_id, text in texts
        if not held_out[doc_id]
        for word in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    actual = queries.language_model_scores(spark, tiny_tables).toArrow()
    assert rows(actual, "doc_id", "held_out", "train_tokens", "base_score") == [
        (
            doc_id,
            held_out[doc_id],
            counts.total(),
            pytest.approx(
                sum(
                    log10((counts[word] + 0.5) / smoothed_total)
                    for word in reference_tokenize(text)
                )
            ),
        )
        for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_classifiers_are_accurate_without_label_leakage(
    spark, sample_tables, tmp_path, query, label, folds, fold
):
    label_rows = read_records(sample_tables, "labels")
    held_out = {
        r["doc_id"]: r[label]
        for r in label_rows
        if crc32(b"%d" % r["doc_id"]) % folds == fold
    }
    predictions = {row.doc_id: row for row in query(spark, sample_tables).collect()}
    assert all(
        predictions[row["doc_id"]].held_out == (row["doc_id"] in held_out)
        for row in label_rows
    )
    num_correct = sum(
        predictions[doc_id].predicted == true_label
        for doc_id, true_label in held_out.items()
    )
    assert num_correct >= 0.95 * len(held_out)

    flipped_rows = [
        {**row, label: row[label] ^ (row["doc_id"] in held_out)} for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert {
        row.doc_id: row for row in query(spark, str(tmp_path)).collect()
    } == predictions


@pytest.mark.parametrize(
    ("query", "sql", "name"),
    [
        (queries.exact_copy_groups, queries.EXACT_DUPLICATE_GROUPS_SQL, "documents"),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["exact_copy_groups", "archived_pages"],
)
def test_query_matches_reference_sql_on_sample_with_duplicates(
    spark, tiny_tables, tmp_path, query, sql, name
):
    source = pq.read_table(f"{tiny_tables}/{name}.parquet")
    renumbered = source.set_column(0, source.schema[0], pc.add(source[0], 10**6))
    table = pa.concat_tables([source, renumbered[:20]])
    pq.write_table(table, tmp_path / f"{name}.parquet")
    expected = duckdb.connect().register(name, table).sql(sql).to_arrow_table()
    assert_same_rows(query(spark, str(tmp_path)), expected)
