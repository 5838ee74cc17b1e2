"""Web archives in which repeated payloads are stored once.

Pages with the same payload are resolved by shuffling their headers, not their
content: the first of them is archived as a response, the others as revisit
records that refer to it.  Archives are gzipped WARC 1.1 files written by Spark,
so they land wherever Spark can write, and are read back record by record.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 100
# Pages up to each size, and how many of them an archive holds: at most 128 MB, or one page.
PAGES_PER_FILE = {1 << 16: 2000, 1 << 20: 128, 1 << 24: 8, 1 << 62: 1}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:page:"
RECORDS = ("record_id string, target_uri string, record_type string, refers_to string, "
           "payload_digest string, payload_bytes bigint, payload binary")


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Which records repeat an earlier payload.

    ``headers`` has ``id``, ``digest`` and ``bytes``.  Returns ``id``, its
    ``digest`` and ``refers_to``, the smallest id with the same digest, for
    every other id; records under ``least_bytes`` are never revisits.  Rows
    with a NULL id are archived in full.
    """
    large = headers.where((F.col("bytes") >= least_bytes) & F.col("id").isNotNull()).select("id", "digest")
    originals = (large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
                 .where("refers_to != last").select("digest", "refers_to"))
    return large.join(originals, "digest").where("id != refers_to").select("id", "digest", "refers_to").distinct()


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit("")) for name, value in fields))


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " ")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a WARC record for each page into new files in folder ``path``.

    The payload is the page's ``html`` as UTF-8 (NULL: empty).  Records carry
    the digest and length of the full payload, revisits too.  Rows equal in
    ``page_id`` and ``html`` are one page and all get the same type.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), _one_line(F.col(url)).alias("url"), payload.alias("payload"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    revisits = resolve_revisits(rows.select("id", "digest", "bytes")).select(
        F.col("id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to")
    rows = rows.join(revisits, (F.col("id") == F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left")
    name = lambda c: F.concat(F.lit(f"<{RECORD_NAME}"), c.cast("string"), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    header = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(name(F.col("id")), F.lit(f"<{RECORD_NAME}>"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("WARC-Refers-To", name(F.col("refers_to"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")))
    # Two line ends close a record; the writer adds the last line feed itself.
    record = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), block, F.lit("\r\n\r"))
    size = F.coalesce(*(F.when(F.col("bytes") <= most, F.lit(most)) for most in PAGES_PER_FILE))
    # Few corpora have pages of several sizes, so this is mostly one write.
    sizes = [r[0] for r in pages.select(F.octet_length(payload).alias("bytes")).select(size).distinct().collect()]
    for most in sizes or [min(PAGES_PER_FILE)]:
        own = rows.where(size == most).select(record.alias("value"))
        own.write.mode("append").option("maxRecordsPerFile", PAGES_PER_FILE[most]).text(path, compression="gzip")


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, with the payload of responses checked against its digest."""
    view, at = memoryview(archive), 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        start, length = end + 4, int(fields["Content-Length"])
        body = archive.index(b"\r\n\r\n", start) + 4
        http = dict(line.split(": ", 1) for line in archive[start:body - 4].decode().split("\r\n")[1:])
        payload = view[body:start + length]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"), "target_uri": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
            "payload_digest": digest, "payload_bytes": int(http["Content-Length"]),
            "payload": None if revisit else bytes(payload)}
        at = start + length + 4


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record of the archives in folder ``path``; revisits have a NULL payload.

    A file is read as a whole by one task; `write_archives` keeps files small.
    Without ``payload`` the payloads are checked but not returned.
    """
    fields = RECORDS if payload else RECORDS.rpartition(", ")[0]
    names = [f.split()[0] for f in fields.split(", ")]
    schema = pa.schema([pa.field(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = [{n: r[n] for n in names} for r in parse_records(gzip.decompress(archive.as_py()))]
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, fields)
