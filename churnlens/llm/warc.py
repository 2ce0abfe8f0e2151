"""Web archives: writing captures as WARC records and assembling them again.

A capture is written as a request, a response and a metadata record that name
each other. A payload that an earlier page already has is written as a revisit
of that page's response. The archive is a folder of gzip files written by
Spark's text writer, each record ending in the two line breaks that the format
asks for, so writing works on any store that Spark can reach.

Reading parses whole files in the tasks, record by record by their stated
lengths, and then joins requests and metadata to responses by the identifiers
in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import read_table
from churnlens.session import run_folder

END = "\r\n"
RECORDS_PER_FILE = 9_000
_RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "http_header string, payload binary, payload_bytes long, payload_digest string"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, 32 signs: four for every five hex digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, key: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), key.cast("string"), F.lit(f":{kind}>"))


def _record(kind: Column, identifier: Column, fields: dict[str, Column], block: Column) -> Column:
    """One record; fields that are null are left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": identifier, **fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in head.items()))
    return F.concat(F.lit(f"WARC/1.1{END}"), lines, F.lit(END), block)


def write_archive(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, revisit_from: int = 0) -> None:
    """Writes each page as a capture of three records under ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest id holds the payload and the others revisit it. A null
    payload is empty; a null URL leaves its field out. Ids must be unique and
    not null. An empty table makes an archive without records.
    """
    date = F.lit("2025-01-01T00:00:00Z")
    source = pages.select(
        F.col(id_col).alias("key"),
        F.regexp_replace(F.regexp_replace(url_col, "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(payload_col, F.lit("")).alias("payload"),
    )
    digests = source.select("key", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("digest"))
    first = digests.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    revisits = digests.where(F.col("bytes") >= revisit_from).join(first, "digest").where("key != first").select("key", "first")
    captures = source.join(revisits, "key", "left").withColumn("digest", base32_sha1(F.col("payload")))
    again = F.col("first").isNotNull()
    response, common = record_id("response", F.col("key")), {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END * 2)
    )
    records = F.array(
        _record(
            F.lit("request"),
            record_id("request", F.col("key")),
            common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/http; msgtype=request")},
            F.lit(f"GET / HTTP/1.1{END * 2}"),
        ),
        _record(
            F.when(again, "revisit").otherwise("response"),
            response,
            common
            | {
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                "WARC-Refers-To": F.when(again, record_id("response", F.col("first"))),
                "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                "Content-Type": F.lit("application/http; msgtype=response"),
            },
            F.concat(http, F.when(again, "").otherwise(F.col("payload"))),
        ),
        _record(
            F.lit("metadata"),
            record_id("metadata", F.col("key")),
            common | {"WARC-Concurrent-To": response, "Content-Type": F.lit("application/warc-fields")},
            F.concat(F.lit("capture: "), F.col("key").cast("string"), F.lit(END)),
        ),
    )
    writer = captures.select(F.explode(records).alias("value")).write.option("lineSep", END * 2).option("compression", "gzip")
    writer.option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split(END)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, plain or gzip, in order."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        head = _fields(data[at:split])
        length = int(head["content-length"])
        block = data[split + 4 : split + 4 + length]
        if len(block) < length:
            raise ValueError(f"record {head.get('warc-record-id')} ends before its stated length")
        http, payload = b"", block
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
        if head["warc-type"] == "revisit":
            size = int(_fields(http).get("content-length", 0))
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        yield (
            head.get("warc-record-id"), head["warc-type"], head.get("warc-concurrent-to"), head.get("warc-refers-to"),
            head.get("warc-target-uri"), head.get("warc-date"), http.decode("utf-8", "replace"), payload, size, digest,
        )
        at = split + 4 + length + 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files under ``path``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in _RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in parse_records(content):
                    rows.append(record)
                    if len(rows) == 1_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the records that go with it.

    ``request`` and ``metadata`` are null where no such record names the
    response. Where several do, the one with the smallest id is taken, and
    ``n_requests`` and ``n_metadata`` tell how many there were. Records that
    name no response of the archive belong to no capture.
    """

    def companion(kind: str) -> DataFrame:
        header = {"request": F.col("http_header"), "metadata": F.decode("payload", "UTF-8")}[kind]
        own = F.struct("record_id", "date", header.alias("content"))
        named = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        return named.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min(own).alias(kind), F.count("*").alias(f"n_{kind}"))

    answers = records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")
    joined = answers.join(companion("request"), "record_id", "left").join(companion("metadata"), "record_id", "left")
    fields = ("type", "refers_to", "date", "http_header", "payload", "payload_bytes", "payload_digest")
    return joined.select(
        "record_id",
        "target_uri",
        F.struct(*fields).alias("response"),
        "request",
        "metadata",
        F.coalesce("n_request", F.lit(0)).alias("n_requests"),
        F.coalesce("n_metadata", F.lit(0)).alias("n_metadata"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to an archive, reads it back, and tells how each page was kept."""
    path = run_folder(spark, "page-archive")
    write_archive(read_table(spark, data_dir, "pages"), path, "page_id", "url", "html")
    captures = assemble_captures(read_records(spark, path))
    page = lambda identifier: F.regexp_extract(identifier, r"<urn:capture:(-?\d+):", 1).cast("long")
    return captures.select(
        F.regexp_extract("metadata.content", r"capture: (-?\d+)", 1).cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.type") == "revisit", page("response.refers_to")).alias("refers_to"),
        "target_uri",
    )
