"""Tests for WARC round trips and seekable archives, using synthetic pages and corrupt files."""

import gzip
import io
import zlib
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest

from groundswell.llm import warc
from groundswell.llm.warc import reading
from groundswell.llm.warc.records import (
    MAX_HEADER_BYTES,
    CorruptArchiveError,
    read_header,
)
from tests.llm.corpus import LONG_TEXT, add_conflicting_columns
from tests.support import frame

CAPTURE_TIME = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)


def make_warc_record(block, *fields):
    header = [
        b"WARC/1.0",
        b"WARC-Type: resource",
        *fields,
        b"content-length:%d" % len(block),
    ]
    return b"\r\n".join(header) + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(data):
    decompressed = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed


def round_trip(spark, folder, pages):
    source = str(folder / "whole files")
    target = str(folder / "seekable 100%")
    pages_df = add_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", pages)
    )
    warc.write_archives(pages_df.repartition(3), source, CAPTURE_TIME)
    warc.normalise_archives(spark, source, target)
    return warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, target), target)
    )


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    shuffling_spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    embedded_record = make_warc_record(b"a record inside a page").decode()
    responses = [
        (900, "http://example.org/a", large_html),
        (1, "http://example.org/b", small_html),
        (2, "http://example.org/b", small_html),
        (3, None, None),
        (4, "", ""),
        (
            5,
            "http://example.org/a b\r\nContent-Length: 1",
            f"\r\n\r\n{embedded_record}\x00",
        ),
        *[(6, "http://example.org/twice", LONG_TEXT)] * 2,
        (None, "http://example.org/no-id", "short"),
    ]
    revisits = [
        (n, f"http://example.org/{n}", large_html) for n in (None, -1, *range(100, 160))
    ]
    records = round_trip(shuffling_spark, tmp_path, responses + revisits).collect()

    assert Counter(
        (
            r.page_id and int(r.page_id),
            bytes(r.payload).decode(),
            r.record_type,
            r.refers_to,
        )
        for r in records
    ) == Counter(
        [(page_id, html or "", "response", None) for page_id, _, html in responses]
        + [(page_id, large_html, "revisit", "900") for page_id, _, _ in revisits]
    )
    assert all(
        r.stated_digest == f"sha1:{sha1(r.payload).hexdigest()}" for r in records
    )
    urls = {r.page_id: r.url for r in records}
    assert urls["3"] == "about:blank" and urls["5"].endswith(
        "/a%20b%0D%0AContent-Length:%201"
    )
    archives = [
        members(file.read_bytes()) for file in (tmp_path / "whole files").glob("*.gz")
    ]
    assert {len(streams) for streams in archives} == {1}
    assert sum(streams[0].count(large_html.encode()) for streams in archives) == 1


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()


def test_each_record_is_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    blocks = [
        b"",
        Random(9).randbytes(3_000_000),
        b"\x1f\x8b\r\n\r\nWARC/1.0\r\n",
        b"last",
    ]
    records = [
        make_warc_record(block, b"WARC-Target-URI: folded", b"\tline")
        for block in blocks
    ]
    content = b"".join(records)
    source = tmp_path / "in"
    target = tmp_path / "out"
    source.mkdir()
    (source / "one.warc.gz").write_bytes(gzip.compress(content))
    (source / "two.warc.gz").write_bytes(
        gzip.compress(content[:999]) + gzip.compress(content[999:])
    )
    (source / "one.warc").write_bytes(content)
    report = warc.normalise_archives(spark, str(source), str(target)).collect()
    assert [(row.records, row.damage) for row in report] == [(4, None)] * 3

    index_df = warc.read_index(spark, str(target))
    entries = index_df.orderBy("offset").collect()
    for name in (row.archive for row in report):
        data = (target / name).read_bytes()
        chunks = [
            data[e.offset : e.offset + e.length] for e in entries if e.archive == name
        ]
        assert members(data) == records == list(map(gzip.decompress, chunks))
    tail_records = warc.read_records(
        index_df.where("offset > 1000"), str(target)
    ).collect()
    assert Counter((r.url, bytes(r.payload)) for r in tail_records) == {
        ("folded line", block): 3 for block in blocks[2:]
    }
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(
            make_warc_record(b"good") + make_warc_record(Random(1).randbytes(90_000))
        )[:-9000],
        gzip.compress(make_warc_record(b"good") + make_warc_record(b"cut short")[:-9]),
        make_warc_record(b"good") + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        make_warc_record(b"good") + b"<html>",
    ],
    ids=["gzip", "block", "length", "junk"],
)
def test_corrupt_archive_raises_unless_salvaging_preceding_records(
    spark, tmp_path, damaged
):
    source = tmp_path / "damaged.warc.gz"
    target = str(tmp_path / "salvaged")
    source.write_bytes(damaged)
    with pytest.raises(CorruptArchiveError, match="damaged.warc.gz"):
        warc.normalise_archives(spark, str(source), str(tmp_path / "refused"))
    assert (
        warc.normalise_archives(spark, str(source), target, salvage=True).first().damage
    )
    salvaged = warc.read_records(warc.read_index(spark, target), target).collect()
    assert [bytes(row.payload) for row in salvaged] == [b"good"]


def test_highly_compressible_records_are_read_in_small_batches(tmp_path):
    block = bytes(1 << 20)
    member = gzip.compress(make_warc_record(block))
    (tmp_path / "zeros.warc.gz").write_bytes(member * 50)
    entries = [
        {
            "archive": "zeros.warc.gz",
            "stretch": 0,
            "offset": n * len(member),
            "length": len(member),
        }
        for n in range(50)
    ]
    batches = list(
        reading._fetch_records(
            [pa.RecordBatch.from_pylist(entries)], f"file:{tmp_path}"
        )
    )
    assert [
        payload for batch in batches for payload in batch["payload"].to_pylist()
    ] == [block] * 50
    assert max(map(len, batches)) <= 4


def test_unterminated_header_raises_at_size_limit():
    stream = io.BytesIO(b"WARC/1.0\r\n" + bytes(2 * MAX_HEADER_BYTES))
    with pytest.raises(CorruptArchiveError, match="too long"):
        read_header(stream)
    assert stream.tell() < MAX_HEADER_BYTES + 100
