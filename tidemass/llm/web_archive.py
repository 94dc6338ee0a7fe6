"""WARC archives that Spark writes and reads in chunks.

A page's payload is stored in the chunked transfer coding of HTTP. Each chunk is then a
row of the table that is written, and again a few rows when the archive is read: no task
holds more of a record than one chunk and the state of its digest. Equal payloads are
stored once; the other records are revisits that refer to the stored one.

Archives are gzip files with many records each. Unpacked, they are plain WARC 1.1.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemass.session import bounded_broadcast

CHUNK = 1 << 16
BREAK = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DATE = "1970-01-01T00:00:00Z"
RECORD = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """The digest as archives write it: 32 characters of five bits each."""
    digits = F.sha1(payload)

    def character(i: Column) -> Column:
        twenty_bits = F.conv(F.substring(digits, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.substring(F.lit(BASE32), F.call_function("shiftright", twenty_bits, 15 - 5 * (i % 4)).bitwiseAND(31) + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), character), "")


def write_archives(pages: DataFrame, folder: str, date: str = DATE, least_bytes: int = 0, chunk: int = CHUNK) -> None:
    """Write a record for each row of ``page_id, url, html``; ``folder`` must be new.

    Null ``html`` is an empty payload. Of equal payloads of ``least_bytes`` or more, the page
    with the largest number is stored (as often as its row is repeated) and the others are
    revisits. Pages without a number are stored as they are.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).select("*", base32_sha1(F.col("payload")).alias("digest"), F.length("payload").alias("size"))
    copies = records.filter(f"size >= {least_bytes}").groupBy("digest").agg(F.max("page_id").alias("stored"), F.min("page_id").alias("other"))
    copies = copies.filter("other < stored").drop("other")
    records = records.join(bounded_broadcast(copies), "digest", "left").withColumn("revisit", F.coalesce(F.expr("page_id < stored"), F.lit(False)))
    _lines(records, date, chunk).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def _lines(records: DataFrame, date: str, chunk: int) -> DataFrame:
    """Rows that make up the records, each without the line break at its end."""
    coded = lambda size: F.length(F.hex(size)) + size + 4
    full, rest = F.floor(F.col("size") / chunk), F.col("size") % chunk
    body = full * coded(F.lit(chunk)) + F.when(rest > 0, coded(rest)).otherwise(0) + 5
    answer = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    http = F.when(F.col("revisit"), F.concat(F.lit(answer + "Content-Length: "), "size", F.lit(BREAK))).otherwise(answer + "Transfer-Encoding: chunked\r\n")
    uri = F.regexp_replace("url", r"\s+", "%20")
    name = lambda page: F.concat(F.lit(f"<{RECORD}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    fields = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.when(F.col("revisit"), "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), name(F.col("stored")))),
        F.when(F.col("revisit"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.length(http) + 2 + F.when(F.col("revisit"), 0).otherwise(body)).cast("string")),
        F.concat(F.lit(BREAK), http),
    )
    chunks = F.when(F.col("revisit"), 0).otherwise(F.ceil(F.col("size") / chunk)).cast("int")
    split = records.select("*", fields.alias("fields"), chunks.alias("chunks")).withColumn("part", F.explode(F.sequence(F.lit(-1), F.col("chunks"))))
    data = F.substring("payload", F.col("part") * chunk + 1, F.lit(chunk))
    end = F.when(F.col("revisit"), BREAK).otherwise("0\r\n\r\n\r\n")
    line = (
        F.when(F.col("part") < 0, F.col("fields").cast("binary"))
        .when(F.col("part") < F.col("chunks"), F.concat(F.concat(F.hex(F.length(data)), F.lit(BREAK)).cast("binary"), data))
        .otherwise(end.cast("binary"))
    )
    return split.select(line.cast("string").alias("value"))


def read_archives(spark: SparkSession, folder: str, data: bool = False) -> DataFrame:
    """The chunks of every record, or only what is known at its end.

    ``record_id, chunk, data, payload_bytes, payload_digest, record_type, refers_to``: bytes
    and digest count from the start of the payload to the end of the chunk. The last row of a
    record has its type and no data; for a revisit, bytes and digest are those that the
    record states. Without ``data`` only these last rows are given.
    """
    lines = spark.read.option("lineSep", BREAK).text(folder).select(F.col("value").cast("binary").alias("value"))
    columns = "record_id string, chunk int, data binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return lines.mapInArrow(lambda batches: _parsed(batches, data), columns)


def _parsed(batches: Iterator[pa.RecordBatch], data: bool) -> Iterator[pa.RecordBatch]:
    """Archives are not split, so a task sees the lines of whole records in order."""
    names = ("record_id", "chunk", "data", "payload_bytes", "payload_digest", "record_type", "refers_to")
    kinds = (pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string())
    fields: dict[bytes, bytes] = {}
    place, left, size, chunk, held, digest = "between", 0, 0, 0, [], hashlib.sha1()
    so_far = lambda: base64.b32encode(digest.digest()).decode()
    for batch in batches:
        rows = []
        for line in batch.column("value").to_pylist():
            if place == "data":
                part = line if len(line) == left else line + b"\r\n"
                digest.update(part)
                left, size = left - len(part), size + len(part)
                held += [part] if data else []
                if len(line) == len(part):
                    if data:
                        rows.append((_text(fields, b"warc-record-id"), chunk, b"".join(held), size, so_far(), None, None))
                    place, chunk, held = "size", chunk + 1, []
            elif place == "size":
                left = int(line, 16)
                place = "data" if left else "between"
                if not left:
                    rows.append((_text(fields, b"warc-record-id"), chunk, None, size, so_far(), "response", None))
            elif place == "between":
                if line.startswith(b"WARC/"):
                    fields, place, size, chunk, digest = {}, "fields", 0, 0, hashlib.sha1()
            elif line:
                name, _, value = line.partition(b":")
                fields[(b"http " if place == "http" else b"") + name.lower()] = value.strip()
            elif place == "fields":
                place = "http"
            elif fields[b"warc-type"] == b"revisit":
                stated = _text(fields, b"warc-payload-digest").removeprefix("sha1:")
                refers = _text(fields, b"warc-refers-to")
                rows.append((_text(fields, b"warc-record-id"), 0, None, int(fields[b"http content-length"]), stated, "revisit", refers))
                place = "between"
            else:
                place = "size"
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], list(names))


def _text(fields: dict[bytes, bytes], name: bytes) -> str:
    return fields[name].decode().strip("<>")
