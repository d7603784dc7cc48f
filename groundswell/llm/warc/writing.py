"""Write web pages as WARC records, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.frames import aggregate
from groundswell.llm.warc.records import BLANK_LINE, PAGE_ID_FIELD
from groundswell.operators.skew import lookup_join
from groundswell.sources.scratch import materialize, scratch_scope

# Constant parts of a record, as defined by the WARC 1.1 and HTTP specifications.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to gzipped files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the rest as revisits of it. Spark writes each file as a single
    gzip stream; use `normalise_archives` to make the files seekable.

    Null html becomes an empty payload. A null url is written as `about:blank`, and whitespace in a
    url is percent-encoded. A null id is omitted from its record and sorts lowest. Duplicate rows
    produce identical records. Other columns are ignored, and empty input produces no records.
    Large pages are never split, so a task needs enough memory for several copies of one record.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "coalesce(html, '') AS payload"
    ).selectExpr("*", "sha1(payload) AS digest")
    with scratch_scope():
        large_pages = materialize(
            payloads.where(f"octet_length(payload) >= {min_revisit_bytes}").select(
                "digest", "page_id", _record_id().alias("record_id")
            )
        )
        digest_counts = aggregate(
            large_pages,
            ["digest"],
            copies="count(*)",
            original="max(struct(page_id, record_id))",
        )
        originals = materialize(digest_counts.where("copies > 1").drop("copies"))
        joined = lookup_join(
            payloads, originals, ["digest"], ["page_id"], "left", keys_like=large_pages
        )
        writer = joined.select(_format_record(captured_at)).write
        writer.option("zlib.compress.level", "BEST_SPEED").text(
            path, compression="gzip", lineSep=BLANK_LINE.decode()
        )


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so that task retries write identical records."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_record(captured_at: datetime) -> Column:
    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    http_header = F.format_string(
        _HTTP_HEADER + BLANK_LINE.decode(), F.octet_length("payload")
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    url = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), F.concat(http_header, body)
    )
