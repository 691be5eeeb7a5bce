"""WARC archives of web captures: write them, read them back, assemble transactions.

A capture is three records: the request, the response (or a revisit that points
to an earlier response with the same payload) and metadata. Request and metadata
name the capture's main record in WARC-Concurrent-To. Archives are written by
Spark's text writer, one record per row, because every WARC record ends with the
same two line breaks; so writes survive lost tasks like those of any table.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 16 << 20  # payload bytes per archive, about
BREAK = "\r\n"
END = BREAK + BREAK
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_bytes long, payload_digest string, fields map<string,string>, payload binary"
)


def base32_sha1(value: Column) -> Column:
    """The upper-case base32 SHA-1 of a string's bytes: 4 characters for every 20 bits."""
    digest = F.sha1(value.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to`` for every page.

    Of pages with equal payloads, the one with the largest id is the response
    and the others refer to it; for the response itself ``refers_to`` is null.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    newest = pages.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
    refers = F.when(F.col("newest") != F.col("page_id"), F.col("newest"))
    joined = pages.join(newest.where("n > 1"), "digest", "left")
    return joined.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def _lines(headers: dict[str, Column | str]) -> Column:
    """Header lines; those with a null value are left out."""
    values = {k: v if isinstance(v, Column) else F.lit(v) for k, v in headers.items()}
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit(BREAK)), F.lit("")) for k, v in values.items()))


def _record(kind: Column | str, headers: dict[str, Column | str], block: Column) -> Column:
    """A whole record but for the two line breaks that end it."""
    size = F.octet_length(block).cast("string")
    return F.concat(
        F.lit("WARC/1.1" + BREAK), _lines({"WARC-Type": kind, **headers, "Content-Length": size}), F.lit(BREAK), block
    )


def write_archives(pages: DataFrame, path: str, captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write each row of ``pages`` (page_id, url, html) as one capture.

    A null page is an empty payload; a null url leaves its headers out. White
    space in a url is percent-encoded. Rows that repeat both id and payload are
    one capture when read back.
    """
    found = pages.agg(F.sum(F.octet_length("html")).alias("bytes"), F.count("*").alias("rows")).first()
    per_archive = max(1, ARCHIVE_BYTES * found["rows"] // max(1, found["bytes"] or 0))

    def name(page_id: Column, kind: str) -> Column:
        page = F.coalesce(page_id.cast("string"), F.lit("none"))
        return F.concat(F.lit("<urn:capture:"), page, F.lit(":"), F.col("digest"), F.lit(f":{kind}>"))

    page, refers = F.col("page_id"), F.col("refers_to")
    main = name(page, "main")
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    about = {"WARC-Date": captured_at, "WARC-Target-URI": url}
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + BREAK),
        _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": F.octet_length("payload").cast("string")}),
        F.lit(BREAK),
    )
    request = _record(
        "request",
        {"WARC-Record-ID": name(page, "request"), "WARC-Concurrent-To": main, **about, "Content-Type": "application/http;msgtype=request"},
        F.concat(F.lit("GET "), F.coalesce(url, F.lit("*")), F.lit(" HTTP/1.1" + END)),
    )
    response = _record(
        F.when(refers.isNull(), "response").otherwise("revisit"),
        {
            "WARC-Record-ID": main,
            "WARC-Refers-To": F.when(refers.isNotNull(), name(refers, "main")),
            "WARC-Profile": F.when(refers.isNotNull(), REVISIT_PROFILE),
            **about,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "Content-Type": "application/http;msgtype=response",
        },
        F.when(refers.isNull(), F.concat(http, F.col("payload"))).otherwise(http),
    )
    metadata = _record(
        "metadata",
        {"WARC-Record-ID": name(page, "metadata"), "WARC-Concurrent-To": main, **about, "Content-Type": "application/warc-fields"},
        _lines({"page-id": page.cast("string"), "refers-to-page-id": refers.cast("string")}),
    )
    records = with_revisits(pages).select(F.explode(F.array(request, response, metadata)).alias("record"))
    writer = records.write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", 3 * per_archive).text(path)


def _fields(text: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in text.split(b"\r\n") if b":" in line)
    return {k.decode().strip().lower(): v.decode("utf-8", "replace").strip() for k, v in pairs}


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped as a whole or record by record.

    Raises ValueError when a record is cut short or a response's payload doesn't
    match its digest.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = b""
        while (line := stream.readline()).strip():
            head += line
        headers = _fields(head)
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"{headers.get('warc-record-id')} is cut short")
        kind = headers["warc-type"]
        record = {
            "record_id": headers.get("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"), "payload_bytes": size, "payload_digest": None, "fields": None, "payload": block,
        }
        if kind in ("response", "revisit", "request") and b"\r\n\r\n" in block:
            http, payload = block.split(b"\r\n\r\n", 1)
            record |= {"fields": _fields(http), "payload": payload, "payload_bytes": len(payload)}
        elif kind in ("metadata", "warcinfo"):
            record["fields"] = _fields(block)
        stated = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "revisit":  # the payload is with the record that it refers to
            stated_size = (record["fields"] or {}).get("content-length")
            record |= {"payload": None, "payload_digest": stated, "payload_bytes": int(stated_size) if stated_size else None}
        elif kind == "response":
            record["payload_digest"] = base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode()
            if stated and stated != record["payload_digest"]:
                raise ValueError(f"{record['record_id']} doesn't match its payload digest")
        yield record


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``; see ``RECORDS`` for the columns.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits. Without payloads only small rows leave the tasks.
    """
    schema = RECORDS if with_payload else RECORDS.removesuffix(", payload binary")
    text = pa.string()
    kinds = {"payload_bytes": pa.int64(), "fields": pa.map_(text, text), "payload": pa.binary()}
    names = [part.split()[0] for part in schema.split(", ")]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        value = lambda row, n: list(row[n].items()) if n == "fields" and row[n] is not None else row[n]
        return pa.RecordBatch.from_arrays([pa.array([value(r, n) for r in rows], kinds.get(n, text)) for n in names], names=names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        held = 0
        for archives in batches:
            for content in archives.column("content"):
                for record in parse_archive(content.as_py()):
                    rows.append(record if with_payload else record | {"payload": None})
                    held += 1000 + len(rows[-1]["payload"] or b"")
                    if held > 8 << 20:
                        yield batch(rows)
                        rows, held = [], 0
        if rows:
            yield batch(rows)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``main``, ``request`` and ``metadata``.

    Records belong together through WARC-Concurrent-To, which names the capture's
    main record (response or revisit). A part that is missing is null.
    """
    capture = F.coalesce("concurrent_to", "record_id").alias("capture_id")
    whole = F.struct(*records.columns)
    part = lambda name, *kinds: F.first(F.when(F.col("type").isin(*kinds), whole), ignorenulls=True).alias(name)
    parts = [part("main", "response", "revisit", "resource"), part("request", "request"), part("metadata", "metadata")]
    return records.where("type != 'warcinfo'").groupBy(capture).agg(*parts)
