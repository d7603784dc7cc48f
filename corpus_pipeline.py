"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes a session, the output of the previous stage, and the directory containing the
`labels` and `benchmark` tables. All but the last preserve the input columns, whatever their names.
Stages never truncate long texts, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from groundswell.llm.decontamination import drop_contaminated
from groundswell.llm.exact_dedup import drop_exact_duplicates
from groundswell.llm.queries import (
    NEAR_DUPLICATE_RULE,
    read_table,
    tokenise,
    build_toxicity_model,
)
from groundswell.llm.simhash import drop_near_duplicates
from groundswell.sources.scratch import create_scratch_folder, scratch_scope

# By default an Arrow batch can reach 64 MB, and use several times that in off-heap memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a weakly supervised classifier flags as toxic.

    Null and empty texts get the lowest score. Rows with a null id are unlabeled, and duplicate
    rows are either all kept or all dropped.
    """
    _set_default_batch_size(spark)
    return build_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the first document.

    Null text is treated as empty, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash cluster.

    Null, empty and blank texts form one cluster, null ids sort last, and duplicate rows collapse
    to one.
    """
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs, NEAR_DUPLICATE_RULE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item, verbatim or edited.

    Null and empty texts are kept, and null or empty benchmark items match nothing. Rows with a
    null or duplicate id are evaluated independently, each on its own text.
    """
    _set_default_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text.

    Null and empty texts produce no tokens. Null ids and duplicate rows pass through, and other
    columns are dropped.
    """
    _set_default_batch_size(spark)
    return tokenise(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is written to the shared checkpoint directory and read back, so losing an executor
    does not recompute earlier stages. A stage's input and intermediate tables are cleaned up as
    soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(checkpoint_dir.path, mode="append")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(checkpoint_dir.path)
        previous_dir = checkpoint_dir
    return docs


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. It is not restored, as stages are evaluated lazily."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
