"""Writes web pages as WARC files and finds captures through a two-level index.

Records are built with built-in expressions and written by Spark's text writer, whose line separator is the end of a
WARC record, so the files are plain WARC. Among pages with equal payloads the one with the smallest page_id is stored
as a response; the others are revisits that refer to it. The index has one line per capture, sorted by the key of
its URL with the host reversed (``com,example)/path``) and packed into compressed blocks. A sparse directory has the
first key of each block. A lookup searches the directory, opens one run of blocks and reads only the byte ranges of
the records it wants.

Rows: a null html is an empty payload, a null url gives a record without target, under the empty key. A repeated
page_id is written as often as it comes. A page without page_id is a response under a random record id. Other columns are ignored. An empty table gives an
archive and an index without records. Pages that share a page_id but not their html are told apart by their digests. A record
whose body does not match its digest is marked as damaged.
"""

from __future__ import annotations

import json
import re
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bitmaps import with_likely

RECORD_END = "\r\n\r\n"
#: Digits of numbers to base 32 as Spark writes them, and as digests are written.
_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CAPTURE = (
    "key string, url string, page_id long, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, damaged boolean, file string, offset long, length long"
)
#: A file is read as one value of at most 2 GB, so it must not get too many pages.
RECORDS_PER_FILE = 5_000
CAPTURES_PER_BLOCK = 3_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary or text column in upper-case base 32, as WARC digests are written."""
    digits = F.sha1(payload)
    forty_bits = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*forty_bits), *_BASE32)


def write_archive(pages: DataFrame, path: str, date: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as WARC files under ``path``, dated ``date``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.encode("html", "utf-8")))
    repeated = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = pages.select("page_id", "digest").join(repeated, "digest").where("page_id > first").select("page_id", "digest", "first")
    revisits = revisits.distinct()
    # Pages that are surely no revisit are written where they are read.
    told = with_likely(pages, revisits, ["page_id", "digest"])
    likely = told.where("likely").join(revisits, ["page_id", "digest"], "left")
    stored = likely.unionByName(told.where("not likely").withColumn("first", F.lit(None).cast("long")))
    revisit = F.col("first").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    # Control characters and spaces would break a header line.
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("page:"), "page_id"), F.expr("concat('uuid:', uuid())")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
        F.lit(""),
        body,
    )
    stored.select(record.alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels reversed, without scheme, ``www``, default port and fragment."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    labels = re.sub(r"^www\d*\.", "", host).split(".")
    port = "" if port in (None, 80, 443) else f":{port}"
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(labels))}{port}){(parts.path or '/').lower()}{query.lower()}"


def records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and body of each record of a WARC file."""
    at, end = 0, RECORD_END.encode()
    while at < len(content):
        head = content.index(end, at)
        headers = dict(line.split(": ", 1) for line in content[at:head].decode().split("\r\n")[1:])
        body = head + len(end)
        after = body + int(headers["Content-Length"])
        if content[after : after + len(end)] != end:
            raise ValueError(f"the record at {at} has no end")
        yield at, after + len(end) - at, headers, content[body:after]
        at = after + len(end)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive, read from its files: the URL key, what it holds, and the position.

    Digest and size of a response are those of its body. A revisit has no body, so they are those that its headers state.
    """

    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def number(urn: str | None) -> int | None:
            return int(urn[len("<urn:page:") : -1]) if urn and urn.startswith("<urn:page:") else None

        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for offset, length, headers, body in records(content):
                    stated = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["WARC-Payload-Length"])
                    response = headers["WARC-Type"] == "response"
                    found = (b32encode(sha1(body).digest()).decode(), len(body)) if response else stated
                    url = headers.get("WARC-Target-URI")
                    rows.append((
                        url_key(url), url, number(headers["WARC-Record-ID"]), headers["WARC-Type"], number(headers.get("WARC-Refers-To")),
                        *found, found != stated, file, offset, length,
                    ))
                yield pd.DataFrame(rows, columns=re.findall(r"(\w+) \w+(?:,|$)", _CAPTURE)).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInPandas(captures, _CAPTURE)


def write_index(spark: SparkSession, archive: str, path: str) -> None:
    """Write the capture index of ``archive``: blocks of sorted lines, and the directory of their first keys."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), CAPTURES_PER_BLOCK):
                part = batch.iloc[k : k + CAPTURES_PER_BLOCK]
                lines = zlib.compress("\n".join(part["line"]).encode())
                yield pd.DataFrame({"first_key": part["key"].iloc[:1], "last_key": part["key"].iloc[-1], "captures": len(part), "lines": lines})

    # The page id splits a key that many captures share.
    order = ["key", "page_id"]
    captures = read_captures(spark, archive).select(*order, F.to_json(F.struct("*")).alias("line"))
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("key", "line").mapInPandas(blocks, "first_key string, last_key string, captures int, lines binary").write.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the index, from its blocks."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["lines"]:
                yield pd.DataFrame({"line": zlib.decompress(block).decode().split("\n")})

    blocks = spark.read.parquet(path).select("lines").mapInPandas(lines, "line string")
    return blocks.select(F.from_json("line", _CAPTURE).alias("c")).select("c.*")


class CaptureIndex:
    """Looks up captures by URL. Keeps the directory, one row per 3,000 captures, in memory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._directory = spark.read.parquet(path).select("last_key", "first_key").orderBy("last_key", "first_key").collect()

    def captures(self, url: str) -> list[dict]:
        """The index lines of a URL, by page_id, those without one last."""
        key = url_key(url)
        at = bisect_left(self._directory, key, key=lambda r: r["last_key"])
        if at == len(self._directory) or self._directory[at]["first_key"] > key:
            return []
        found = self._spark.read.parquet(self._path).where((F.col("last_key") >= key) & (F.col("first_key") <= key)).select("lines")
        rows = (json.loads(x) for block in found.toLocalIterator() for x in zlib.decompress(block["lines"]).split(b"\n"))
        return sorted((r for r in rows if r["key"] == key), key=lambda r: (r.get("page_id") is None, r.get("page_id")))

    def record(self, capture: dict) -> tuple[dict[str, str], bytes]:
        """Headers and body of a capture, by one range read of its file."""
        jvm = self._spark._jvm
        file = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = file.getFileSystem(self._spark._jsc.hadoopConfiguration()).open(file)
        try:
            stream.seek(capture["offset"])
            content = jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"])
        finally:
            stream.close()
        return next(records(bytes(content)))[2:]
