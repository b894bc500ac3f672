"""Web archives (WARC 1.1) without repeated payloads.

Only the headers of records are shuffled by payload digest. A record whose payload an earlier one has
becomes a revisit that refers to it, and archives are written with fresh headers, the payload of each
revisit left out. Every record is a gzip member of its own, as archive readers expect.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm.files import file_system, new_file, one_task_per_row

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_AT_ONCE = 32_000_000
RECORD = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")


def resolve_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes`` and ``refers_to`` to records (sort_key, record_id, url, payload).

    Of records with equal payloads of ``least_bytes`` or more, the one with the smallest ``sort_key``
    keeps its payload; ``refers_to`` of the others names its record. Shorter payloads are kept, a null
    payload is empty, and so are the payloads of records without a key. Rows that repeat a key with the
    same payload are all kept when they come first.
    """
    payload = F.coalesce("payload", F.lit(b""))
    known = records.withColumns({"payload": payload, "payload_digest": F.sha2(payload, 256),
                                 "payload_bytes": F.octet_length(payload).cast("bigint")})
    headers = known.filter((F.col("payload_bytes") >= least_bytes) & F.col("sort_key").isNotNull()).select(
        "payload_digest", "sort_key", "record_id")
    first = (headers.groupBy("payload_digest")
             .agg(F.min(F.struct("sort_key", "record_id")).alias("first"), F.count("*").alias("copies"))
             .filter(F.col("copies") > 1).select("payload_digest", "first"))
    revisits = (headers.join(first, "payload_digest").filter(F.col("sort_key") > F.col("first.sort_key"))
                .select("sort_key", "payload_digest", F.col("first.record_id").alias("refers_to")).distinct())
    return known.join(revisits, ["sort_key", "payload_digest"], "left")


def _text(value: str) -> str:
    """A header value on one line: control characters and blanks as in a URL."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(record: dict, written_at: str) -> bytes:
    """A response or revisit record: headers, the HTTP headers of the page and, in a response, its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {record['payload_bytes']}\r\n\r\n").encode()
    revisit = record["refers_to"] is not None
    block = http if revisit else http + record["payload"]
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_text(record['record_id'] or f'urn:uuid:{uuid.uuid4()}')}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": _text(record["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<{_text(record['refers_to'])}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write resolved records as .warc.gz files in ``folder``; return the list of files (path, records).

    One file per task, one file for each attempt; only files in the list count. No rows, no files.
    """
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, n = "", None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if file is None:
                    path = new_file(folder, ".warc.gz")
                    system, inner = file_system(path)
                    file = system.open_output_stream(inner, compression=None)
                file.write(gzip.compress(record_bytes(batch.slice(i, 1).to_pylist()[0], written_at), 6))
                n += 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    columns = ("record_id", "url", "refers_to", "payload_digest", "payload_bytes")
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")
    return records.select(*columns, payload).mapInArrow(run, "path string, records bigint").checkpoint()


def parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    headers = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def read_records(file) -> Iterator[dict]:
    """Records of an open, unpacked archive. The payload of a revisit is null, its size as its headers say."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = parse_headers(iter(file.readline, b""))
        block = file.read(int(headers.get("content-length", 0)))
        http, payload = {}, block
        if block.startswith(b"HTTP/"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = parse_headers(iter(head.split(b"\r\n")[1:]))
        revisit, refers_to = headers.get("warc-type") == "revisit", headers.get("warc-refers-to")
        yield {
            "record_id": headers.get("warc-record-id", "").strip("<>"), "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"), "refers_to": refers_to.strip("<>") if refers_to else None,
            "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2] or None,
            "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
            "payload": None if revisit else payload,
        }


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """All records of the archives in ``files`` (path), one task per archive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            system, inner = file_system(path)
            with system.open_input_stream(inner, compression=None) as raw, gzip.open(raw) as file:
                rows, size = [], 0
                for record in read_records(file):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)

    return one_task_per_row(files, "path").select("path").mapInArrow(run, RECORD)


ARROW_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                          ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload", pa.binary())])
