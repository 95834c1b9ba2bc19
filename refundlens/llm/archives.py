"""Web archives (WARC) in seekable Zstandard bundles.

A bundle holds WARC records in frames that are compressed independently and
ends with a seek table: the compressed and the plain size of every frame. A
reader therefore finds any record by its frame and its offset within that
frame, and decompresses nothing else.

Tasks build bundles of bounded size. Spark's own writer commits each of them
as one file, so the archives can lie in any store that Spark reaches, and a
repeated task leaves no second copy.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.tables import written

#: Plain bytes after which a frame is closed, and compressed bytes after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
#: Payloads from this size on are stored once; shorter ones are not worth a reference.
LEAST_SHARED = 100

#: The seekable format's numbers: a skippable frame holds the seek table, and the file ends with its magic number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, struct.pack("<I", 0x8F92EAB1)

RECORDS = (
    "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, "
    "frame int, offset long, length long"
)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The seek table of (compressed, plain) frame sizes, without the magic number at its end."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IB", len(frames), 0)


def frame_sizes(bundle: bytes) -> list[tuple[int, int]]:
    """The (compressed, plain) sizes of a bundle's frames, read from its end."""
    if bundle[-4:] != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    count = struct.unpack_from("<I", bundle, len(bundle) - 9)[0]
    return list(struct.iter_unpack("<II", bundle[len(bundle) - 9 - 8 * count : len(bundle) - 9]))


def read_frame(bundle: bytes, frame: int) -> bytes:
    """The plain bytes of one frame; the others stay compressed."""
    sizes = frame_sizes(bundle)
    start = sum(compressed for compressed, _ in sizes[:frame])
    return zstandard.ZstdDecompressor().decompress(bundle[start : start + sizes[frame][0]], max_output_size=sizes[frame][1])


def warc_record(record_id: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """A response record, or one that revisits the record `refers_to` and leaves the payload out.

    Both keep the HTTP header, which names the payload's full size.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else re.sub(r"[\s\x00-\x1F]", lambda c: f"%{ord(c[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"".join([b"WARC/1.1\r\n", head.encode("utf-8", "replace"), b"\r\n", block, b"\r\n\r\n"])


def parse_records(frame: bytes, start: int = 0) -> Iterator[tuple[int, int, dict[str, str], int, bytes]]:
    """Offset, length, header fields, full payload size and payload of each record in a frame from `start` on."""
    while start < len(frame):
        head_end = frame.index(b"\r\n\r\n", start)
        fields = dict(line.split(": ", 1) for line in frame[start:head_end].decode().split("\r\n")[1:])
        end = head_end + 4 + int(fields["Content-Length"])
        http_end = frame.index(b"\r\n\r\n", head_end + 4, end)
        size = int(re.search(rb"Content-Length: (\d+)", frame[head_end + 4 : http_end])[1])
        yield start, end + 4 - start, fields, size, frame[http_end + 4 : end]
        start = end + 4


class _Bundle:
    """A bundle in the making."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.parts, self.sizes, self.waiting, self.plain = [], [], [], 0

    def add(self, record: bytes) -> None:
        self.waiting.append(record)
        self.plain += len(record)
        if self.plain >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.waiting:
            self.parts.append(self.compressor.compress(b"".join(self.waiting)))
            self.sizes.append((len(self.parts[-1]), self.plain))
            self.waiting, self.plain = [], 0

    def size(self) -> int:
        return sum(compressed for compressed, _ in self.sizes)

    def content(self) -> bytes:
        self.close_frame()
        return b"".join([*self.parts, seek_table(self.sizes)])


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a page with a smaller id has too."""
    known = written(pages.where(F.octet_length("payload") >= LEAST_SHARED).select("page_id", F.sha2("payload", 256).alias("digest")))
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return written(known.join(firsts, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct())


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Writes a record per page below `path`, as one seekable Zstandard file per bundle.

    Payloads are the UTF-8 bytes of the html, a null one being empty. Of equal
    payloads of at least LEAST_SHARED bytes only the page with the smallest key
    stores them; the others refer to it. A page without a key always stores its own.
    `date` is the capture time of all records, as in 2025-01-31T00:00:00Z.
    """
    rows = pages.select(
        F.col(key).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload")
    )
    named = _revisits(rows).select(F.col("page_id").alias("of"), F.col("digest").alias("same"), "refers_to")
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows = rows.join(named, (rows["page_id"] == named["of"]) & (rows["digest"] == named["same"]), "left")
    rows = rows.select(F.col("page_id").cast("string").alias("id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, bundle = TaskContext.get().partitionId(), 0, _Bundle(frame_bytes)
        emit = lambda: pa.RecordBatch.from_pylist([{"bundle": f"b{task:06d}-{number:06d}", "content": bundle.content()}])
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                id, uri, payload, digest, refers_to = (value.as_py() for value in row)
                bundle.add(warc_record(id or "", uri, date, payload, digest, refers_to))
                if bundle.size() >= bundle_bytes:
                    yield emit()
                    number, bundle = number + 1, _Bundle(frame_bytes)
        if bundle.sizes or bundle.waiting:
            yield emit()

    bundles = written(rows.mapInArrow(build, "bundle string, content binary"))
    # One row is one file; the row's separator is the magic number that ends a seekable file.
    (
        bundles.select("bundle", F.col("content").cast("string").alias("value"))
        .write.partitionBy("bundle")
        .options(lineSep=SEEKABLE.decode("latin-1"), encoding="ISO-8859-1")
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index of all bundles below `path`: where each record lies, and what it holds.

    bundle, record_id, record_type (response or revisit), refers_to (null for
    responses), target_uri, payload_bytes and payload_digest (lower-case hex
    SHA-256, both of the full payload), frame, offset (within the plain frame)
    and length. Each stored payload is checked against its digest.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, content in zip(*batch.columns, strict=True):
                content = content.as_py()
                for frame in range(len(frame_sizes(content))):
                    rows = [_described(record, frame) | {"bundle": bundle.as_py()} for record in parse_records(read_frame(content, frame))]
                    yield pa.RecordBatch.from_pylist(rows, schema=types)

    texts = ("bundle", "record_id", "record_type", "refers_to", "target_uri")
    types = pa.schema(
        [(c, pa.string()) for c in texts]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())]
    )
    return _bundles(spark, path).mapInArrow(parse, f"bundle string, {RECORDS}")


def _bundles(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.regexp_extract("path", "/bundle=([^/]+)/", 1).alias("bundle"), "content")


def stored_payloads(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """(record_id, payload) of the records in `index`, rows of what `read_archives` returned.

    Only the frames that hold one of them are decompressed. A revisit has an
    empty payload: look up the record that it refers to.
    """
    places = index.groupBy("bundle").agg(F.collect_list(F.struct("frame", "offset", "record_id")).alias("places"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places"), strict=True):
                bundle, last, frame = content.as_py(), None, b""
                for place in sorted(places.as_py(), key=lambda p: (p["frame"], p["offset"])):
                    if place["frame"] != last:
                        last, frame = place["frame"], read_frame(bundle, place["frame"])
                    *_, payload = next(parse_records(frame, place["offset"]))
                    yield pa.RecordBatch.from_pylist([{"record_id": place["record_id"], "payload": payload}])

    return _bundles(spark, path).join(places, "bundle").select("content", "places").mapInArrow(fetch, "record_id string, payload binary")


def _described(record: tuple, frame: int) -> dict:
    offset, length, fields, size, payload = record
    name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">") if field in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {name('WARC-Record-ID')}: the payload does not match its digest")
    return {
        "record_id": name("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": name("WARC-Refers-To"),
        "target_uri": fields.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": digest,
        "frame": frame,
        "offset": offset,
        "length": length,
    }
