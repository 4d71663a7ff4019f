"""WARC archives whose records are Zstandard frames with a common dictionary.

An archive starts with a skippable frame that holds the dictionary, trained on a sample of
the records. Each record is a frame of its own, so a reader can start at any record. Of pages
with equal, not too small payloads one is stored as a response; the others are revisit
records that name it.

Archives are written through Arrow's file systems to a folder that all executors share. A
task names its archives anew at each attempt, and only those of finished tasks are listed
in the returned table, so a retry leaves no half archive or double record behind in it.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedguard.llm.common import stored, text_slices
from feedguard.session import ship_package

# Smaller payloads are always stored: a revisit record would hardly be shorter.
LEAST_REVISIT = 1000
# Pages that the dictionary is trained on, bytes taken as samples of each, and its size.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 8192, 65_536
ARCHIVE_BYTES = 64 << 20
# Tasks that archives are read in at most; each reads one archive if there are no more.
MOST_READERS = 20_000
SKIPPABLE = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from the records of a bounded sample of pages; empty if there is too little
    to learn from. Of each page it sees a response and a revisit record, with the start of the
    html, and a piece from anywhere in the html."""
    share = min(1.0, SAMPLE_PAGES / max(pages.count(), 1))
    chosen = F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < F.lit(round(share * 1_000_000))
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html)
    place = F.pmod(F.xxhash64("url", "page_id"), F.greatest(size - SAMPLE_BYTES // 2, F.lit(1))).cast("int") + 1
    rows = pages.where(chosen).select(
        "page_id", F.substring("url", 1, SAMPLE_BYTES).alias("url"), F.substring(html, 1, SAMPLE_BYTES // 2).alias("html"), F.sha1(html).alias("payload_digest"),
        size.alias("payload_bytes"), F.substr(F.encode(html, "utf-8"), place, F.lit(SAMPLE_BYTES // 2)).alias("piece")).limit(2 * SAMPLE_PAGES).collect()
    samples = []
    for page in (r.asDict() for r in rows):
        samples += [record(page | {"refers_to": None}, date), record(page | {"refers_to": page["page_id"] or 0}, date), bytes(page["piece"])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_record_types(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` (SHA-1), ``payload_bytes`` and ``refers_to``: null for pages that
    are stored, else the largest page id with the same payload. Pages that repeat this id
    are all stored, as are pages with equal payloads and no id at all."""
    keyed = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn(
        "payload_digest", F.sha1("html")).withColumn("payload_bytes", F.octet_length("html").cast("long"))
    shared = keyed.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest", "payload_bytes").agg(
        F.count("*").alias("copies"), F.max("page_id").alias("last")).where("copies > 1").drop("copies")
    joined = keyed.join(shared, ["payload_digest", "payload_bytes"], "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))).drop("last")


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record(page: dict, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + page["html"].encode()
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page['page_id'])}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{page['payload_digest']}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(page['refers_to'])}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``folder``.

    Each row becomes one record, repeated rows too; null html is an empty payload. Returns
    the table of archives, ``path`` and ``records``, which is also stored below ``folder``.
    An empty table gives no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    shared = spark.sparkContext.broadcast(train_dictionary(pages, date))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        dictionary = shared.value
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=trained).compress
        out, done = None, []
        for part in text_slices(batches, "html"):
            for page in part.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(posixpath.join(root, name), compression=None)
                    out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
                out.write(pack(record(page, date)))
                count += 1
            if out is not None and out.tell() >= ARCHIVE_BYTES:
                out.close()
                done.append((name, count))
                out = None
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.string()), pa.array([c for _, c in done], pa.int64())], ["path", "records"])

    return stored(with_record_types(pages).mapInArrow(written, "path string, records long"), folder, "archives")


def read_frames(stream) -> Iterator[bytes]:
    """The records of one archive, which is read in pieces."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = stream.read(size)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    left = b""
    while left or (left := stream.read(1 << 20)):
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(left))
            left = frame.unused_data if frame.eof else stream.read(1 << 20)
            if not frame.eof and not left:
                raise EOFError("the archive ends inside a record")
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Headers and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {"http": dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), "payload": payload}


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives: ``page_id``, ``url``, ``record_type``, ``payload``
    (null for revisits), ``payload_bytes``, ``payload_digest`` and ``refers_to``."""
    ship_package(archives.sparkSession)

    def page_of(name: str | None) -> int | None:
        digits = (name or "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for name in batch.column("path").to_pylist():
                found, held = [], 0
                with store.open_input_stream(posixpath.join(root, name), compression=None) as stream:
                    for r in map(parse_record, read_frames(stream)):
                        revisit = r["WARC-Type"] == "revisit"
                        found.append({
                            "page_id": page_of(r["WARC-Record-ID"]), "url": r["WARC-Target-URI"] or None, "record_type": r["WARC-Type"],
                            "payload": None if revisit else r["payload"], "payload_bytes": int(r["http"]["Content-Length"]),
                            "payload_digest": r["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": page_of(r.get("WARC-Refers-To"))})
                        held += len(r["payload"])
                        if held > 4 << 20 or len(found) >= 5000:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    # Their list is small, and adaptive execution would give it to one task if no number were given.
    tasks = min(max(archives.count(), 1), MOST_READERS)
    return archives.select("path").repartition(tasks).mapInArrow(
        rows, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")
