"""A Bloom filter in Spark SQL that drops non-matching rows before a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate, unique_column_name
from groundswell.sources.scratch import store

# Caps the broadcast size. A fuller filter only passes more false positives to the exact join.
MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 4


class Sieve:
    """A blocked Bloom filter over the SQL expression `key` of about `num_keys` materialized `rows`.

    Each key sets four bits of one 64-bit word, so a membership test is one broadcast table lookup.
    """

    def __init__(self, rows: DataFrame, key: str, num_keys: int) -> None:
        self._size = min(num_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
        key_masks = rows.selectExpr(*self._probe(key)).toDF("slot", "bits")
        self._words = aggregate(key_masks, ["slot"], word="bit_or(bits)")

    def caught(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._test(rows, key, "left_semi")

    def passed(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the complement of `caught`: rows whose key is definitely not in the filter."""
        return self._test(rows, key, "left_anti")

    def _probe(self, key: str) -> tuple[str, str]:
        """Return SQL expressions for a key's word index and its bit mask within that word."""
        key_hash = f"xxhash64({key})"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
        return f"pmod(shiftright({key_hash}, 24), {self._size})", " | ".join(bits)

    def _test(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        slot_col = unique_column_name(rows, "slot")
        word_col = unique_column_name(rows, "word")
        slot_sql, mask_sql = self._probe(key)
        might_contain = F.expr(
            f"{slot_sql} = {slot_col} AND ({mask_sql}) & ~{word_col} = 0"
        )
        return rows.join(
            F.broadcast(self._words.toDF(slot_col, word_col)), might_contain, how
        )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`. Assumes few duplicates; only likely ones are shuffled in full."""
    key_counts = aggregate(rows, [key], copies="count(*)")
    duplicate_keys = store(key_counts.where("copies > 1").select(key), keys="count(*)")
    bloom_filter = Sieve(duplicate_keys.frame, key, duplicate_keys.figures["keys"])
    return bloom_filter.passed(rows, key).union(
        bloom_filter.caught(rows, key).dropDuplicates([key])
    )
