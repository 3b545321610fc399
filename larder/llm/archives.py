"""Write web pages as WARC archives and read such archives back.

A response is stored as an HTTP message in chunked transfer framing. A message longer than one
segment continues in records that name their origin and segment number. Reading groups the
continuation records by origin, orders them by number, verifies the total length, and takes
the payload out of its framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 20_000
VERSION = b"WARC/1.1"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD = "record_id string, record_type string, refers_to string, digest string, origin string, segment long, total long, block binary"


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, the form in which archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame a payload for chunked transfer: each chunk after its length in hex, then an empty one."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """Undo chunked transfer framing; extensions after a length are ignored."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def http_parts(message: bytes) -> tuple[dict[bytes, bytes], bytes]:
    """The header fields of an HTTP message, names in small letters, and its payload out of transfer framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    return fields, from_chunks(body) if b"chunked" in fields.get(b"transfer-encoding", b"").lower() else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without its last line end, which the text writer adds."""
    lines = [f"{name}: {value}".encode() for name, value in fields.items() if value is not None]
    return b"\r\n".join([VERSION, *lines, b"Content-Length: %d" % len(block), b"", block, b""])


def _records(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> Iterator[bytes]:
    uri = None if uri is None else "".join(uri.split())
    fields = {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit"} | fields | {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": profile}, HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    message = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    if len(message) <= SEGMENT_BYTES:
        yield _record({"WARC-Type": "response"} | fields, message)
        return
    yield _record({"WARC-Type": "response"} | fields | {"WARC-Segment-Number": 1}, message[:SEGMENT_BYTES])
    for number, at in enumerate(range(SEGMENT_BYTES, len(message), SEGMENT_BYTES), 2):
        last = len(message) if at + SEGMENT_BYTES >= len(message) else None
        yield _record(
            {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Date": fields["WARC-Date"],
             "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number, "WARC-Segment-Total-Length": last},
            message[at : at + SEGMENT_BYTES],
        )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (record_id, uri, payload, refers_to) as compressed archive files in a new folder.

    A page with refers_to becomes a revisit record without payload, any other a response. Null
    payloads are empty.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = zip(*(batch.slice(start, 500)[c].to_pylist() for c in ("record_id", "uri", "payload", "refers_to")), strict=True)
                records = [r for i, uri, payload, first in rows for r in _records(i, uri, payload or b"", first)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    built = pages.select("record_id", "uri", F.col("payload").cast("binary"), "refers_to").mapInArrow(build, "record binary")
    built.select(F.col("record").cast("string")).write.options(
        lineSep="\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)


def split_records(data: bytes) -> Iterator[dict]:
    """Cut an archive into records by their stated lengths."""
    at = 0
    while (at := data.find(VERSION[:5], at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        size = int(fields["content-length"])
        block = data[end + 4 : end + 4 + size]
        if len(block) != size:
            raise ValueError("an archive ends inside a record")
        name = lambda key: fields[key].strip("<>") if key in fields else None
        origin = name("warc-segment-origin-id") or (name("warc-record-id") if "warc-segment-number" in fields else None)
        yield {
            "record_id": name("warc-record-id"), "record_type": fields.get("warc-type"), "refers_to": name("warc-refers-to"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, "origin": origin,
            "segment": int(fields.get("warc-segment-number", 1)),
            "total": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None, "block": block,
        }
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as (record_id, record_type, refers_to, digest, payload_length, payload), one row per page.

    ``path`` is read by Spark, so it may lie in any of its stores; one task holds one file.
    A compressed file may hold any number of gzip members, usually one per record; one that ends
    inside a member raises an error.
    Segments are put together again; a missing segment or a wrong total length raises an
    error, as does a payload that does not match its digest. A revisit has no payload of its own
    and returns null, with the length that its stored HTTP header states.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_buffer().to_pybytes()
                data = gzip.GzipFile(fileobj=io.BytesIO(data)).read() if data[:2] == b"\x1f\x8b" else data
                rows, held = [], 0
                for record in split_records(data):
                    rows.append(record)
                    held += len(record["block"])
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, payloads = [], []
            for kind, digest, block in zip(batch["record_type"].to_pylist(), batch["digest"].to_pylist(), batch["block"].to_pylist(), strict=True):
                fields, payload = http_parts(block)
                if kind == "revisit":
                    lengths.append(int(fields[b"content-length"]) if b"content-length" in fields else None)
                    payloads.append(None)
                    continue
                if digest not in (None, payload_digest(payload)):
                    raise ValueError("a payload does not match its digest")
                lengths.append(len(payload))
                payloads.append(payload)
            columns = [batch[c] for c in ("record_id", "record_type", "refers_to", "digest")] + [pa.array(lengths, pa.int64()), pa.array(payloads, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["record_id", "record_type", "refers_to", "digest", "payload_length", "payload"])

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("record_id", text), ("record_type", text), ("refers_to", text), ("digest", text), ("origin", text), ("segment", number), ("total", number), ("block", pa.binary())])
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)
    head = ["record_id", "record_type", "refers_to", "digest"]
    whole = records.where("origin is null").select(*head, "block")
    joined = (
        records.where("origin is not null").groupBy("origin")
        .agg(F.array_sort(F.collect_list(F.struct("segment", "block", *head))).alias("parts"), F.max("total").alias("total"))
        .withColumn("block", F.expr("aggregate(parts, cast('' as binary), (all, part) -> concat(all, part.block))"))
    )
    sound = (F.length("block") == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    joined = joined.select(
        *(F.element_at("parts", 1)[c].alias(c) for c in head),
        F.when(sound, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments missing or of a wrong total length: "), "origin"))).alias("block"),
    )
    return whole.union(joined).mapInArrow(decode, "record_id string, record_type string, refers_to string, digest string, payload_length long, payload binary")


def first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add refers_to to (id, payload): the smallest id of the same payload, null for that row itself.

    Payloads under ``least_bytes`` are never revisits. Only digests are grouped and joined.
    """
    digests = pages.select("id", F.sha1("payload").alias("sha")).where(F.length("payload") >= least_bytes)
    firsts = digests.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha", "first").checkpoint()
    later = digests.join(firsts, "sha").where("id > first").select("id", F.col("first").alias("refers_to"))
    return pages.join(later.dropDuplicates(["id"]), "id", "left")
