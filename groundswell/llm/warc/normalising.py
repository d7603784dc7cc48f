"""Recompress whole-file gzip archives to one gzip member per record, and index them."""

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_hexdigest

from groundswell.llm.warc.records import (
    BLANK_LINE,
    INDEX_SUFFIX,
    INDEXED_FIELDS,
    READ_CHUNK_BYTES,
    CorruptArchiveError,
    resolve_filesystem,
    read_block,
    read_header,
)
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.scratch import store

_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6, salvage: bool = False
) -> DataFrame:
    """Rewrite each archive at `source` into the new directory `target`, with a sidecar index.

    Each file is streamed once, with at most one compressed record in memory. Input may be
    single-member gzip, multi-member gzip or uncompressed. Record bytes and order are preserved.
    Output is renamed to its final path only when complete, and task retries are idempotent.

    Returns one row per file with its `source`, `archive`, number of `records` and any corruption
    error in `damage`. Empty files are skipped. Corruption raises `CorruptArchiveError` unless
    `salvage` is set, in which case the records before the corruption are kept.
    """
    fs = HadoopFileSystem(spark, target)
    if fs.names(target):
        raise FileExistsError(f"{target} is not empty")
    normalise = partial(_normalise_files, target=fs.absolute(target), level=level)
    paths = spark.read.format("binaryFile").load(source).select("path")
    report = store(
        paths.mapInArrow(
            normalise, "source string, archive string, records bigint, damage string"
        ),
        damage="min(concat(source, ': ', damage))",
    )
    if report.figures["damage"] and not salvage:
        raise CorruptArchiveError(report.figures["damage"])
    fs.create_text(f"{target}/_SUCCESS", "")
    return report.frame


def _normalise_files(
    batches: Iterator[pa.RecordBatch], target: str, level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _normalise_file(source, target, level)
            for source in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _REPORT_SCHEMA)


def _normalise_file(source: str, target: str, level: int) -> dict:
    source_fs, source_path = resolve_filesystem(source)
    target_fs, target_dir = resolve_filesystem(target)
    # The hash prevents collisions between files with the same name in different directories.
    stem = re.sub(r"(\.(warc|txt))?(\.gz)?$", "", source_path.rpartition("/")[2])
    name = f"{stem}-{xxh3_64_hexdigest(source.encode())}.warc.gz"
    tmp_path = f"{target_dir}/_{uuid4().hex}"
    report = {"source": source, "archive": name, "records": 0, "damage": None}
    target_fs.create_dir(target_dir)
    with (
        source_fs.open_input_stream(source_path, compression=None) as raw,
        target_fs.open_output_stream(tmp_path, buffer_size=READ_CHUNK_BYTES) as archive,
        target_fs.open_output_stream(
            tmp_path + INDEX_SUFFIX, buffer_size=READ_CHUNK_BYTES
        ) as index,
    ):
        try:
            for fields, member in _iter_gzip_members(_open_decompressed(raw), level):
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in INDEXED_FIELDS.items()
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    target_fs.move(tmp_path, f"{target_dir}/{name}")
    target_fs.move(tmp_path + INDEX_SUFFIX, f"{target_dir}/{name}{INDEX_SUFFIX}")
    return report


def _open_decompressed(raw: BinaryIO) -> BinaryIO:
    stream = io.BufferedReader(raw, READ_CHUNK_BYTES)
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2)[:2] == _GZIP_MAGIC
        else stream
    )


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    while parsed_header := read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        parts = [
            compressor.compress(header),
            *map(compressor.compress, read_block(stream, fields)),
        ]
        yield fields, b"".join(
            [*parts, compressor.compress(BLANK_LINE), compressor.flush()]
        )
