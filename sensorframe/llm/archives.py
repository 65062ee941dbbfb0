"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC archive opens with a version block that says which fields its record
headers have; each record is one header line and as many bytes as it
declares. The converter gives every record what WARC asks for: an identifier,
a timestamp, a type and digests. Captures with equal payloads are stored
once; the others become revisit records that refer to the first.

Archives are read and written as whole gzip files, one per task, record by
record, so a task holds one compressed archive and a few records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import written

# Record header fields of both ARC versions.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8_000_000
BROADCAST_ROWS = 2_000_000
NUMBER_HEADER = "X-Capture-Number"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(archive: str, place: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{archive} {place}").urn


def http_headers(head: bytes) -> dict[str, str]:
    """Header fields of an HTTP message, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if v}


def arc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record after the version block.

    A last record that is shorter than declared ends with the archive. An
    archive of an unknown version is an error.
    """
    first = stream.readline().decode("utf-8", "replace").split()
    if not first:
        return
    about = stream.read(int(first[-1]))
    version = int(about.split(maxsplit=1)[0])
    if version not in ARC_FIELDS:
        raise ValueError(f"unknown ARC version {version}")
    fields = ARC_FIELDS[version]
    while line := stream.readline():
        if line.strip():
            # Only the URL can hold spaces.
            values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
            record = dict(zip(fields, values))
            yield record, stream.read(int(record["length"]))


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (lower case) and block of every record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _batches(rows: Iterator[tuple[int, dict]]) -> Iterator[pd.DataFrame]:
    """Frames of rows, each made when their bytes add up to ``BATCH_BYTES``."""
    waiting, size = [], 0
    for n, row in rows:
        waiting.append(row)
        size += n
        if size >= BATCH_BYTES:
            yield pd.DataFrame(waiting, dtype=object)
            waiting, size = [], 0
    if waiting:
        yield pd.DataFrame(waiting, dtype=object)


def read_arc(spark: SparkSession, path: str, number_header: str = NUMBER_HEADER) -> DataFrame:
    """One row per ARC record under ``path``: header fields, HTTP head, payload
    and its digest. ``number`` is the capture's own, from ``number_header``, or
    null; ``archive`` and ``place`` tell records apart that share one."""

    def rows(files: Iterator[pd.DataFrame]) -> Iterator[tuple[int, dict]]:
        for archive, content in (x for batch in files for x in zip(batch["path"], batch["content"])):
            for place, (record, block) in enumerate(arc_records(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                head, _, payload = block.partition(b"\r\n\r\n")
                number = http_headers(head).get(number_header.lower())
                yield len(block), {
                    "number": int(number) if number else None,
                    "archive": archive,
                    "place": place,
                    **{k: record[k] for k in ("url", "ip", "date", "content_type")},
                    "head": head,
                    "payload": payload,
                    "digest": payload_digest(payload),
                }

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInPandas(
        lambda batches: (b.astype({"number": "Int64"}) for b in _batches(rows(batches))),
        "number long, archive string, place long, url string, ip string, date string, content_type string, "
        "head binary, payload binary, digest string",
    )


def warc_record(row, revisit: bool) -> bytes:
    """A response, or a revisit of the first record with its payload, without the
    closing blank lines."""
    d, url = row.date, row.url
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{record_id(row.archive, row.place)}>"),
        ("WARC-Date", f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"),
        ("WARC-Target-URI", url),
        ("WARC-IP-Address", row.ip),
        ("WARC-Payload-Digest", f"sha1:{row.digest}"),
        ("WARC-Payload-Length", str(len(row.payload))),
    ]
    if row.number is not None:
        fields.append(("WARC-Capture-Number", row.number))
    block = row.head + b"\r\n\r\n"
    if not revisit:
        block += row.payload
    else:
        fields += [
            ("WARC-Profile", REVISIT_PROFILE),
            ("WARC-Refers-To", f"<{record_id(row.first_archive, row.first_place)}>"),
        ]
        if row.first_number is not None:
            fields.append(("WARC-Refers-To-Number", row.first_number))
    fields += [
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Writes the ARC archives under ``arc_path`` as WARC archives.

    Of captures with equal payloads, empty ones included, that with the
    smallest number is the response; of records that repeat this number it is the
    first in the archives. Captures without a number come last and keep none.
    Payloads are not shuffled unless the table of repeated digests is too large
    to send to every task.
    """
    records = read_arc(spark, arc_path)
    first = F.min(F.struct(F.col("number").isNull().alias("unnumbered"), "number", "archive", "place"))
    repeated = (
        records.groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("captures"))
        .where("captures > 1")
        .select(
            "digest",
            F.col("first.number").cast("string").alias("first_number"),
            F.col("first.archive").alias("first_archive"),
            F.col("first.place").cast("string").alias("first_place"),
        )
    )
    repeated = written(repeated, "digests")
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        about = b"format: WARC File Format 1.1\r\n"
        opening = (
            f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid.uuid4().urn}>\r\n"
            f"Content-Type: application/warc-fields\r\nContent-Length: {len(about)}\r\n\r\n"
        )
        for i, batch in enumerate(batches):
            rows = [opening.encode() + about] if i == 0 else []
            for row in batch.itertuples(index=False):
                itself = (row.first_archive, row.first_place) == (row.archive, row.place)
                rows.append(warc_record(row, revisit=row.first_archive is not None and not itself))
            yield pd.DataFrame({"record": rows})

    (
        records.join(repeated, "digest", "left")
        # As text, since numbers next to nulls would become floats.
        .withColumns({c: F.col(c).cast("string") for c in ("number", "place")})
        .mapInPandas(write, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .text(warc_path)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the WARC archives under ``path``; ``number`` is null
    for captures without one.

    A response's length and digest are taken from its payload, a revisit's
    from its named fields.
    """

    def rows(files: Iterator[pd.DataFrame]) -> Iterator[tuple[int, dict]]:
        for content in (c for batch in files for c in batch["content"]):
            for fields, block in warc_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                kind = fields["warc-type"]
                if kind not in ("response", "revisit"):
                    continue
                payload = block.partition(b"\r\n\r\n")[2]
                whole = kind == "response"
                number, first = (fields.get(f"warc-{f}-number") for f in ("capture", "refers-to"))
                yield 200, {
                    "number": int(number) if number else None,
                    "url": fields["warc-target-uri"],
                    "payload_bytes": len(payload) if whole else int(fields["warc-payload-length"]),
                    "payload_digest": payload_digest(payload) if whole else fields["warc-payload-digest"][5:],
                    "record_type": kind,
                    "refers_to": int(first) if first else None,
                }

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(
        lambda batches: (b.astype({"number": "Int64", "refers_to": "Int64"}) for b in _batches(rows(batches))),
        "number long, url string, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long",
    )
