"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of the header
lines to follow (five in version 1, ten in version 2); the last field declares
how many bytes the record has.  Every record becomes a WARC record with an
identifier, a timestamp, a type and a payload digest.  Of records with equal
payloads, the first is a ``response`` and the others are ``revisit`` records
that refer to it and don't repeat the payload.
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

OUTPUT_BYTES = 8 << 20
LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "archive string, offset long, url string, ip string, date string, head binary, payload binary, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain


def _exactly(file: io.BufferedIOBase, n: int, where: str) -> bytes:
    found = file.read(n)
    if len(found) < n:
        raise ValueError(f"{where}: a record declares {n} bytes, {len(found)} are left")
    return found


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with the empty line after it, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(b"\r\n\r\n")
    return head + end, payload


def arc_records(content: bytes, name: str) -> Iterator[dict]:
    """Records of one ARC file, compressed or not, in order."""
    file, fields, offset = _open(content), None, 0
    while line := file.readline():
        at, offset = offset, offset + len(line)
        if not line.strip():  # between records
            continue
        size = int(line.rsplit(b" ", 1)[1])
        block = _exactly(file, size, f"{name}, byte {at}")
        offset += size
        if fields is None:
            version, names = block.split(b"\n")[:2]
            fields = names.decode("ascii").lower().split()
            if version.split()[0] not in (b"1", b"2") or fields[-1] != "archive-length":
                raise ValueError(f"{name}: unknown version block {block[:80]!r}")
            continue
        values = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
        head, payload = split_http(block)
        yield {"archive": name, "offset": at, "url": values["url"], "ip": values.get("ip-address"), "date": values["archive-date"],
               "head": head, "payload": payload, "payload_bytes": len(payload), "payload_digest": payload_digest(payload)}


def warc_records(content: bytes, name: str) -> Iterator[dict]:
    """Header fields (lower case) and block of every record of one WARC file."""
    file = _open(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record can't start with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key.strip().lower()] = value.strip()
        yield {"fields": fields, "block": _exactly(file, int(fields["content-length"]), name)}


def _read(records, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for record in records(content.as_py(), path.as_py()):
                    rows.append(record)
                    size += sum(len(x) for x in record.values() if isinstance(x, bytes))
                    if size >= OUTPUT_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files below ``path``; a damaged file fails the job."""
    text, number, raw = pa.string(), pa.int64(), pa.binary()
    schema = pa.schema([("archive", text), ("offset", number), ("url", text), ("ip", text), ("date", text), ("head", raw),
                        ("payload", raw), ("payload_bytes", number), ("payload_digest", text)])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(arc_records, schema), _RECORD)


def record_id(*parts: Column) -> Column:
    """A URN that depends on ``parts`` alone."""
    return F.regexp_replace(F.sha1(F.concat_ws(" ", *parts)), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "<urn:uuid:$1-$2-$3-$4-$5>")


def choose_types(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """(archive, offset, warc_type, refers_to) of every record.

    Of payloads of at least ``least_bytes`` with one digest, the record lowest
    in ``order`` is the response; ties go by archive and offset."""
    rows = records.select("archive", "offset", "payload_digest", "payload_bytes", order.alias("order"))
    first = rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min(F.struct(F.col("order").isNull().alias("last"), "order", "archive", "offset")).alias("first"))
    own = record_id(F.col("archive"), F.col("offset"))
    refers = record_id(F.col("first.archive"), F.col("first.offset"))
    repeat = (F.col("payload_bytes") >= least_bytes) & (own != refers)
    return rows.join(first, "payload_digest").select(
        "archive", "offset", F.when(repeat, "revisit").otherwise("response").alias("warc_type"), F.when(repeat, refers).alias("refers_to")
    ).unionByName(rows.filter(F.col("payload_bytes") < least_bytes).join(first, "payload_digest", "left_anti").select(
        "archive", "offset", F.lit("response").alias("warc_type"), F.lit(None).cast("string").alias("refers_to")))


def write_warc(records: DataFrame, types: DataFrame, path: str) -> None:
    """Write records of ``read_arc`` as compressed WARC files below ``path``."""
    date = F.regexp_replace(F.rpad("date", 14, "0"), "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    block = F.when(F.col("warc_type") == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.length("head") > 0

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(LINE))

    revisit = F.when(F.col("warc_type") == "revisit", F.concat(
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Profile", F.lit(PROFILE))))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"), field("WARC-Type", F.col("warc_type")), field("WARC-Record-ID", record_id(F.col("archive"), F.col("offset"))),
        field("WARC-Date", date), field("WARC-Target-URI", F.col("url")), F.coalesce(field("WARC-IP-Address", F.col("ip")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), F.coalesce(revisit, F.lit("")),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise("application/octet-stream")),
        field("Content-Length", F.length(block).cast("string")), F.lit(LINE))
    rows = records.join(types, ["archive", "offset"])
    rows.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", LINE + LINE).option("compression", "gzip").text(path)


def _warc_rows(content: bytes, name: str) -> Iterator[dict]:
    for record in warc_records(content, name):
        fields = record["fields"]
        head, payload = split_http(record["block"])
        yield {"record_id": fields["warc-record-id"], "warc_type": fields["warc-type"], "refers_to": fields.get("warc-refers-to"),
               "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "head": head, "payload": payload,
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files below ``path``; a revisit has an empty payload."""
    text, raw = pa.string(), pa.binary()
    schema = pa.schema([("record_id", text), ("warc_type", text), ("refers_to", text), ("url", text), ("date", text),
                        ("head", raw), ("payload", raw), ("payload_digest", text)])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(_warc_rows, schema), "record_id string, warc_type string, refers_to string, url string, date string, "
                            "head binary, payload binary, payload_digest string")


def archive_report(spark: SparkSession, arc_path: str, warc_path: str, key: str = "X-Page-Id") -> DataFrame:
    """Convert the ARC files below ``arc_path`` to WARC and read these back.

    A row for each record: ``page_id`` (the whole number in the HTTP header
    ``key``, which also decides which of equal payloads comes first), the size
    and digest of the full payload, the type, and the page that a revisit refers to."""
    page = F.regexp_extract(F.col("head").cast("string"), rf"(?m)^{key}: (-?\d+)\r?$", 1)
    page = F.when(page != "", page.cast("long"))
    records = read_arc(spark, arc_path)
    write_warc(records, choose_types(records, page), warc_path)
    found = read_warc(spark, warc_path).select(
        "record_id", page.alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        F.col("warc_type").alias("record_type"), F.col("refers_to").alias("first_id"))
    first = found.filter("record_type = 'response'").select(
        F.col("record_id").alias("first_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    return found.join(first, "first_id", "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
