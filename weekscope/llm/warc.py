"""Web archives (WARC) in which pages with the same payload are stored once.

Only digests are compared: the pages of each digest are summed up to one original, and pages that repeat it become
revisit records that name it and carry no payload. Spark writes and reads the archives, so they can be in any store.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.storage import materialize

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Adds each page's ``payload``, ``digest`` (SHA-1), ``bytes`` and ``original``, the page that it repeats.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest ``page_id`` is the
    original; it and all smaller pages have a null ``original``. A null html is an empty payload. Pages without an
    id repeat an original but are never one. Rows that repeat the original's id are originals too.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    large = rows.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    originals = materialize(large.where("copies > 1").drop("copies"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return rows.join(originals, "digest", "left").withColumn("original", original)


def _record(date: str) -> Column:
    """The WARC record of a resolved page, without the blank lines that close it."""
    revisit = F.col("original").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_END))
    block = F.when(revisit, response).otherwise(F.concat(response, F.col("payload")))
    url = F.regexp_replace(F.col("url"), r"\s+", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_PROFILE)), line("WARC-Refers-To", page("original")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 1000, max_records: int = 20_000) -> None:
    """Writes one record for each page to gzip-compressed archives in the new folder ``path``.

    ``date`` is the time of the crawl. White space in a url is percent-encoded; a null url has no header line.
    An archive holds at most ``max_records`` records.
    """
    records = resolve_revisits(pages, min_bytes).select(_record(date).alias("record"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", max_records).text(path)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an uncompressed archive stream, as ``RECORD_SCHEMA`` has them.

    The digest and size of a response are those of the payload found; a revisit has those of its headers.
    """

    def headers() -> dict[str, str]:
        lines = iter(lambda: archive.readline().rstrip(b"\r\n"), b"")
        return {name.lower(): value for name, _, value in (x.decode().partition(": ") for x in lines)}

    def page_in(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    while archive.readline():
        head = headers()
        block = io.BytesIO(archive.read(int(head["content-length"])))
        archive.read(len(_END))
        block.readline()
        size = [int(x.split(b":")[1]) for x in iter(block.readline, b"\r\n") if x.lower().startswith(b"content-length")][0]
        digest, payload = head["warc-payload-digest"].removeprefix("sha1:"), None
        if head["warc-type"] == "response":
            payload = block.read()
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        yield page_in(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], digest, size, page_in(head.get("warc-refers-to")), payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder; a revisit has no payload."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    for row in parse_records(archive):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held > 8 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)
