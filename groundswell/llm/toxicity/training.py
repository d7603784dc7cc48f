"""Spark jobs that apply the voters, label the corpus and train the toxicity classifier."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, literal_frame
from groundswell.llm.rows import TEXT_KEY_SQL, mean_label_by_text, sample_texts
from groundswell.llm.toxicity.classifier import (
    FeatureExtractor,
    LinearClassifier,
    fit_classifier,
)
from groundswell.llm.toxicity.label_model import LabelModel, fit_label_model
from groundswell.llm.toxicity.terms import (
    SparseEntries,
    bucket_of,
    select_predictive_buckets,
)
from groundswell.llm.toxicity.voters import STOCK_VOTERS, Voters, mine_lexicons
from groundswell.llm.words import to_list_array, iter_chunks, make_text_udf
from groundswell.sources.scratch import materialize, scratch_scope

# Bounds the number of distinct vote patterns, whose counts are collected to the driver.
MAX_VOTERS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, their fitted label model, and the classifier trained on its labels."""

    voters: Voters
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score lowest."""
        return make_text_udf(self.classifier.score, "double")(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving duplicates and all columns."""
        return docs.where(self.score() < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = STOCK_VOTERS,
    mined_lexicons: int = 6,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on `docs` and optional `labels` (`doc_id`, `label`; 1 means toxic).

    Labels anchor the label model and add up to `mined_lexicons` voters mined from the corpus
    vocabulary. Votes are counted over all documents. The lexicons are fitted on at most
    `max_examples` labelled texts, and the classifier on at most as many texts with their posterior
    labels. Both select from all terms of those texts, without truncation.

    Duplicate texts count once, with the mean of their labels. Null texts are treated as empty.
    Labels with a null value or id are ignored, as are other columns. With no documents, or no
    evidence of toxicity in them, the model classifies everything as clean.
    """
    if len(voters.names) + mined_lexicons > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters are supported; merge some lexicons"
        )
    spark = docs.sparkSession
    with scratch_scope():
        if labels is None:
            known_labels_df = literal_frame(spark, [], "text_key bigint, label double")
        else:
            known_labels_df = materialize(mean_label_by_text(docs, labels))
            examples_df = materialize(sample_texts(docs, known_labels_df, max_examples))
            buckets = select_predictive_buckets(examples_df)
            new_lexicons = mine_lexicons(
                buckets,
                *_collect_training_matrix(examples_df, FeatureExtractor(buckets)),
                mined_lexicons,
            )
            voters = replace(voters, lexicons={**voters.lexicons, **new_lexicons})

        votes = make_text_udf(voters.vote, "bigint")("text")
        votes_df = docs.select(
            F.expr(TEXT_KEY_SQL).alias("text_key"), votes.alias("votes")
        ).distinct()
        votes_df = materialize(votes_df.join(known_labels_df, "text_key", "left"))
        label_model, posteriors_df = _fit_vote_posteriors(votes_df, len(voters.names))

        labelled_df = votes_df.join(F.broadcast(posteriors_df), "votes").withColumn(
            "label", F.coalesce("label", "posterior")
        )
        examples_df = materialize(sample_texts(docs, labelled_df, max_examples))
        buckets = sorted(
            {*map(bucket_of, voters.terms), *select_predictive_buckets(examples_df)}
        )
        features = FeatureExtractor(buckets, list(voters.patterns.values()))
        classifier = fit_classifier(
            features, *_collect_training_matrix(examples_df, features)
        )
    return ToxicityModel(voters, label_model, classifier)


def _fit_vote_posteriors(
    votes_df: DataFrame, num_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on the whole corpus and return it with each vote pattern's `posterior`."""
    hard_labels_df = votes_df.selectExpr("votes", "round(label) AS label")
    pattern_counts = aggregate(
        hard_labels_df, ["votes", "label"], texts="count(*)"
    ).toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    patterns, labels, text_counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    model = fit_label_model(
        patterns[:, None] >> np.arange(num_voters) & 1, text_counts, labels
    )
    patterns = np.unique(patterns)
    posterior = model.posterior(patterns[:, None] >> np.arange(num_voters) & 1)
    table = pa.table({"votes": patterns, "posterior": posterior})
    return model, votes_df.sparkSession.createDataFrame(table)


def _collect_training_matrix(
    examples_df: DataFrame, features: FeatureExtractor
) -> tuple[SparseEntries, np.ndarray]:
    """Collect the features and labels of a bounded sample, ordered independently of partitioning."""
    featurized_df = examples_df.mapInArrow(
        partial(_featurize_batches, features=features),
        "text_key bigint, label double, columns array<int>, values array<float>",
    )
    table = featurized_df.toArrow().sort_by("text_key")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return (
        SparseEntries(*(array.to_numpy() for array in arrays)),
        table["label"].to_numpy(),
    )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], features: FeatureExtractor
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows, columns, values = features.of(chunk["text"])
        order = np.argsort(rows, kind="stable")
        lengths = np.bincount(rows, minlength=len(chunk))
        yield pa.record_batch(
            {
                "text_key": chunk["text_key"],
                "label": chunk["label"],
                "columns": to_list_array(columns[order].astype(np.int32), lengths),
                "values": to_list_array(values[order].astype(np.float32), lengths),
            }
        )
