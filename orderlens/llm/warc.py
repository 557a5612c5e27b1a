"""Web archives (WARC 1.1) compressed record by record with Zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; every
record is a frame of its own. Archives stay below a set size, as they are read
whole. Records with a payload that another record holds
are written as revisits of it. Spark's own file writer and reader move the
archives, so they can lie in any store that Spark reaches, and a lost task
leaves no half-written file behind.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.integrity import measured_broadcast
from ..sources.store import run_folder
from .columnar import by_bytes, file_row, stored

DICTIONARY_FRAME, FILLER_FRAME, DATA_FRAME = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Spark's text writer ends each row with a line feed, which becomes the content of a skippable frame.
FILLER = struct.pack("<II", FILLER_FRAME, 1)
RECORD = "record_id string, record_type string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary, problem string"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record with its HTTP response; a revisit keeps the response's headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:
        fields.append(("WARC-Target-URI", quote(uri, safe="".join(map(chr, range(33, 127))))))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary(samples: list[bytes], size: int = 32768) -> bytes:
    """A dictionary learned from the samples; the start of the first where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return samples[0][:size]


def archive(records: Iterator[bytes], most_bytes: int = 256 << 20, learn_bytes: int = 4 << 20) -> Iterator[bytes]:
    """Frames of an archive, which takes no more records once it has ``most_bytes``.

    The dictionary is learned from the first ``learn_bytes`` of records, all of which it holds.
    """
    first: list[bytes] = []
    held = 0
    while held < learn_bytes and (item := next(records, None)) is not None:
        first.append(item)
        held += len(item)
    if not first:
        return
    content = dictionary(first)
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content), write_checksum=True)
    written = 0
    for item in first:
        yield (frame := compressor.compress(item))
        written += len(frame)
    while written < most_bytes and (item := next(records, None)) is not None:
        yield (frame := compressor.compress(item))
        written += len(frame)


def frame_end(data: memoryview, at: int) -> int:
    """Where the data frame that begins at ``at`` ends, from its block headers."""
    flags = data[at + 4]
    single = flags >> 5 & 1
    at += 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
    while True:
        head = int.from_bytes(data[at:at + 3], "little")
        if at + 3 > len(data):
            raise ValueError("the frame is cut off")
        at += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)
        if head & 1:
            return at + 4 * (flags >> 2 & 1)


def frames(data: bytes) -> Iterator[bytes | None]:
    """Decoded frames of an archive in turn; None for one that can't be decoded. After a cut-off frame nothing follows."""
    view, at = memoryview(data), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, length = struct.unpack("<II", view[at:at + 8]) if at + 8 <= len(view) else (0, 0)
        if magic & 0xFFFFFFF0 == FILLER_FRAME:
            content = bytes(view[at + 8:at + 8 + length])
            if magic == DICTIONARY_FRAME and at == 0:
                if content[:4] == struct.pack("<I", DATA_FRAME):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + length
            continue
        try:
            if magic != DATA_FRAME:
                raise ValueError("no frame begins here")
            end = frame_end(view, at)
        except (ValueError, IndexError):
            yield None
            return
        try:
            yield decompressor.decompressobj().decompress(view[at:end])
        except zstandard.ZstdError:
            yield None
        at = end


def headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(raw: bytes | None) -> dict:
    """A record's fields; ``problem`` names the first check that it fails, else it is null."""
    row = dict.fromkeys(("record_id", "record_type", "refers_to", "uri", "payload_bytes", "payload_digest", "payload", "problem"))
    if raw is None:
        return row | {"problem": "frame"}
    top, split, rest = raw.partition(b"\r\n\r\n")
    fields = headers(top)
    if not split or not top.startswith(b"WARC/1.") or not {"warc-type", "warc-record-id", "content-length"} <= fields.keys():
        return row | {"problem": "header"}
    row |= {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None}
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return row | {"problem": "length"}
    http, split, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = headers(http).get("content-length", "")
    row["payload_digest"] = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if not split or not declared.isdigit():
        return row | {"problem": "http header"}
    row["payload_bytes"] = int(declared)
    if row["record_type"] == "response":
        row["payload"] = payload
        if len(payload) != int(declared):
            return row | {"problem": "payload length"}
        if row["payload_digest"] not in (None, sha1_base32(payload)):
            return row | {"problem": "payload digest"}
    return row


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", most_bytes: int = 256 << 20) -> None:
    """Write ``record_id``, ``uri``, ``payload`` and ``refers_to`` (null: a response) as archives of about ``most_bytes`` at most.

    A task writes one archive after the other, in folders ``archive=0`` and so on.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in by_bytes(batches, "payload") for r in b.to_pylist())
        made = (record(r["record_id"], r["uri"], r["payload"] or b"", r["refers_to"], date) for r in rows)
        number = place = 0
        while True:
            begin = place
            for frame in archive(made, most_bytes):
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([place]), pa.array([frame + FILLER], pa.binary())],
                                                 ["archive", "place", "frame"])
                place += 1
            if place == begin:
                return
            number += 1

    made = records.select("record_id", "uri", "payload", "refers_to").mapInArrow(packed, "archive long, place long, frame binary")
    ordered = made.sortWithinPartitions("archive", "place")
    ordered.select("archive", F.col("frame").cast("string").alias("value")).write.partitionBy("archive").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, each checked; without ``payloads`` that column is null."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                            for c in RECORD.split(", ")])
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for raw in frames(content.as_py()):
                    rows.append(parse(raw) | ({} if payloads else {"payload": None}))
                    held += len(raw or b"")
                    if held > 8 << 20 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORD)


def revisits(pages: DataFrame, row: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """Records of ``pages`` (``page_id``, ``url``, ``html``), with ``refers_to`` where another holds the same payload.

    Of equal payloads of at least ``least_bytes`` that with the largest
    ``page_id`` is kept; null ids come last, and of repeated rows one is kept. A
    null html is an empty payload. ``pages`` is read twice: ``row`` tells its rows
    apart in the same way each time. Without it they are stored with numbers.
    """
    if row is None:
        pages = stored(pages.select("page_id", "url", "html", F.monotonically_increasing_id().alias("_row")))
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    label = (F.col("_row") if row is None else row).cast("string")
    rows = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"), label.alias("_row")).withColumn("_digest", F.sha1("payload"))
    kept = F.max(F.struct(F.coalesce("page_id", F.lit(-(1 << 63))), "page_id", "_row")).alias("_kept")
    held = rows.where(F.octet_length("payload") >= least_bytes).groupBy("_digest").agg(kept, F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    name = lambda page, place: F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("")), place)
    return rows.join(measured_broadcast(held.select("_digest", "_kept.page_id", "_kept._row").toDF("_digest", "_page", "_first")), "_digest", "left").select(
        name(F.col("page_id"), F.col("_row")).alias("record_id"), "uri", "payload",
        F.when(F.col("_row") != F.col("_first"), name(F.col("_page"), F.col("_first"))).alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: what each record holds or refers to."""
    path = run_folder(spark, "archives")
    write_archives(revisits(spark.read.parquet(f"{folder}/pages.parquet"), file_row()), path)
    page = "try_cast(split({}, ':')[2] AS bigint) AS {}"
    return read_archives(spark, path, payloads=False).selectExpr(
        page.format("record_id", "page_id"), "payload_bytes", "payload_digest", "record_type", page.format("refers_to", "refers_to"), "problem")
