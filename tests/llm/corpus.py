"""Small test corpora and DataFrame helpers. All words, texts and ids are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key _key Cell size shard slot digest winner place kept row_key leaked fingerprint component"
    " label text_key content votes score words item_id token_ids decoded row pair part payload a.b"
).split()


def vocabulary(seed: int, size: int = 3000, letters: str = "aeiklmnorstu") -> list[str]:
    random = Random(seed)
    words = (
        "".join(random.choices(letters, k=random.randint(3, 8))) for _ in range(size)
    )
    return list(dict.fromkeys(words))


def sample_zipf_words(random: Random, words: list[str], length: int) -> list[str]:
    """Sample words from a Zipf distribution, so that a few are very frequent."""
    return random.choices(
        words, [1 / rank for rank in range(1, len(words) + 1)], k=length
    )


LONG_TEXT = " ".join(sample_zipf_words(Random(0), vocabulary(0), 70_000))

EDGE_CASE_DOCUMENTS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c "),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (None, None),
    (-4, "the very same row"),
    (-4, "the very same row"),
    (-3, "one id for two texts"),
    (-3, "and this is the other"),
    (-2, "Ünïcode ΣΟΦΟΣ İstanbul 漢字 🙂 no\xa0break é \x00\x1c\x85"),
    (-(2**63), "One"),
    (2**63 - 1, LONG_TEXT),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(spark, records, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) records and add all the conflicting columns."""
    return add_conflicting_columns(
        frame(spark, "doc_id bigint, text string", records).repartition(partitions)
    )


def make_labels_df(spark, records) -> DataFrame:
    return frame(spark, "doc_id bigint, label int", records)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def collect_retained_documents(df: DataFrame) -> Counter:
    """Count the (doc_id, text) rows a filter retained, asserting the other columns are unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return Counter(tuple(row[:2]) for row in rows)
