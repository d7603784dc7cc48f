"""Spark transformations that collapse and summarise each document's runs, without a shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from groundswell.llm.periodic.runs import RunRule, find_runs
from groundswell.llm.rows import VALID_TEXT_SQL, column_ddl
from groundswell.llm.words import (
    to_list_array,
    iter_chunks,
    lengths_to_offsets,
    split_words,
)

_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"
_TEXT_BYTES_PER_CHUNK = 1 << 20


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return each row's `doc_id`, `runs` sorted by start and period, and `collapsed` text.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. A run has a `start`,
    a `length` and its smallest `period`, and is maximal: no adjacent word extends it. Runs may nest
    or overlap. A word is dropped if it falls after the first period of any run containing it, and
    the remaining words are joined with single spaces.

    A null or empty text has no runs and collapses to an empty string. Very long texts are searched
    in full, with no limit on the period, using about 200 bytes per word. Null ids and duplicate
    rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    schema = (
        f"{column_ddl(docs, 'doc_id')}, runs array<{_RUN_SCHEMA}>, collapsed string"
    )
    texts = docs.selectExpr("doc_id", f"{VALID_TEXT_SQL} AS text")
    return texts.mapInArrow(partial(_collapse_batches, rule=rule), schema)


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """Summarise each `collapse_runs` row with `n_runs`, its most repeated run and two hashes.

    The most repeated run has the highest length-to-period ratio, with ties going to the first. Its
    `start`, `length`, `period` and `exponent_milli` are null if there are no runs. `runs_sha256`
    hashes one `start,length,period` line per run, and `collapsed_sha256` hashes the collapsed text.
    """
    best_run_sql = "if(run.length * best.period > best.length * run.period, run, best)"
    run_lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return collapsed.selectExpr(
        "*", f"reduce(runs, get(runs, 0), (best, run) -> {best_run_sql}) AS best"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], rule: RunRule
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, max_bytes=_TEXT_BYTES_PER_CHUNK):
        tokens = split_words(chunk["text"])
        starts, ends, periods = find_runs(tokens, rule)
        offsets = lengths_to_offsets(tokens.lengths)
        size = len(tokens.codes) + 1
        run_counts = np.diff(starts.searchsorted(offsets))
        runs = pa.StructArray.from_arrays(
            [starts - offsets[:-1].repeat(run_counts), ends - starts, periods],
            ["start", "length", "period"],
        )
        coverage_deltas = np.bincount(starts + periods, minlength=size) - np.bincount(
            ends, minlength=size
        )
        retained_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
        retained_words = tokens.vocabulary.take(tokens.codes[retained_indices])
        words_by_doc = to_list_array(
            retained_words, np.diff(retained_indices.searchsorted(offsets))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "runs": to_list_array(runs, run_counts),
                "collapsed": pc.binary_join(
                    words_by_doc, pa.scalar(" ", tokens.vocabulary.type)
                ),
            }
        )
