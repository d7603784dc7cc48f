"""Read records from normalised archives using the byte offsets in their indexes."""

import gzip
import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from groundswell.frames import aggregate
from groundswell.llm.warc.records import (
    BLANK_LINE,
    INDEX_SUFFIX,
    INDEXED_FIELDS,
    READ_CHUNK_BYTES,
    resolve_filesystem,
    read_block,
    read_header,
)
from groundswell.operators.skew import lookup_join
from groundswell.session import get_shuffle_partitions
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.scratch import materialize

_FIELD_COLUMNS_DDL = ", ".join(f"{column} string" for column in INDEXED_FIELDS)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(INDEXED_FIELDS, pa.string()) | {"payload": pa.binary()}
)
_BATCH_BYTES, _BATCH_RECORDS = 4 << 20, 10_000


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length` and indexed header fields (as strings)."""
    schema = f"archive string, offset bigint, length bigint, {_FIELD_COLUMNS_DDL}"
    return spark.read.json(
        folder, schema, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the header fields and binary `payload` of the records referenced by `read_index` rows.

    Filter the index first to read a subset. Nearby records are coalesced into one range read, and
    large archives are split across tasks. For HTTP messages the payload is the body as captured,
    so it is empty for revisits. For all other records it is the entire content block.
    """
    spark = index.sparkSession
    partitioned_index = (
        index.selectExpr(
            "archive", f"offset div {READ_CHUNK_BYTES} AS stretch", "offset", "length"
        )
        .repartition(get_shuffle_partitions(spark), "archive", "stretch")
        .sortWithinPartitions("archive", "offset")
    )
    fetch = partial(
        _fetch_records, folder=HadoopFileSystem(spark, folder).absolute(folder)
    )
    return partitioned_index.mapInArrow(fetch, f"{_FIELD_COLUMNS_DDL}, payload binary")


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its response, adding that page's id as `refers_to`.

    Both are null if the referenced response is not in `records`.
    """
    records = materialize(records)
    is_revisit = "record_type <=> 'revisit'"
    revisits = records.where(is_revisit)
    non_revisits = records.where(f"NOT {is_revisit}")
    responses = aggregate(
        non_revisits.withColumn("refers_to_record", non_revisits["record_id"]),
        ["refers_to_record"],
        response=f"max(struct(page_id AS refers_to, {', '.join(columns)}))",
    ).select("refers_to_record", "response.*")
    resolved = lookup_join(
        revisits.drop("refers_to", *columns),
        responses,
        ["refers_to_record"],
        ["record_id"],
        "left",
    )
    return non_revisits.drop("refers_to").unionByName(
        resolved, allowMissingColumns=True
    )


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield records batched by uncompressed size, since repetitive pages can compress 1000x."""
    records, batch_bytes = [], 0
    for record in map(_parse_member, _read_members(batches, folder)):
        records.append(record)
        batch_bytes += sum(len(value) for value in record.values() if value)
        if batch_bytes >= _BATCH_BYTES or len(records) == _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, batch_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_members(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[bytes]:
    fs, path = resolve_filesystem(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (archive, _), group in groupby(entries, itemgetter("archive", "stretch")):
        byte_ranges = [
            (entry["offset"], entry["offset"] + entry["length"]) for entry in group
        ]
        base_offset = byte_ranges[0][0]
        with fs.open_input_file(f"{path}/{archive}") as file:
            data = file.read_at(byte_ranges[-1][1] - base_offset, base_offset)
        yield from (
            data[start - base_offset : end - base_offset] for start, end in byte_ranges
        )


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(gzip.decompress(member))
    _, fields = read_header(stream)
    payload = b"".join(read_block(stream, fields))
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    return {column: fields.get(name) for column, name in INDEXED_FIELDS.items()} | {
        "payload": payload
    }
