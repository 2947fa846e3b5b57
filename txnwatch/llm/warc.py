"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary, built from the archive's own
records.  Every record follows as a frame of its own, so a reader can start at any record.
A record whose payload was archived before is a revisit: it names the earlier record and has no payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.text import spread_join
from txnwatch.session import read_table, run_folder

DICTIONARY_FRAME = 0x184D2A5D
# The text writer ends each file with a separator.  This one is an empty skippable frame, which every
# reader passes over, so the file stays a valid archive.
END_FRAME = struct.pack("<II", 0x184D2A50, 0).decode()
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response; a revisit keeps the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]|")))
    fields.append(("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def pack(records: list[bytes], dictionary_bytes: int = 64 << 10, level: int = 3) -> bytes:
    """An archive of the given records.  With too few records to build a dictionary, that frame is empty."""
    # Training reads records spread evenly over the archive, about a hundred times the dictionary's size.
    step = max(1, sum(map(len, records)) // (100 * dictionary_bytes))
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, records[::step], k=256, d=8, f=18, accel=4, split_point=1.0)
    except zstandard.ZstdError:
        trained = None
    content = trained.as_bytes() if trained else b""
    compressor = zstandard.ZstdCompressor(level=level, dict_data=trained, write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compressor.compress, records)])


def unpack(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size]) if size else None
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(archive)[8 + size:], read_across_frames=True)
    lines = io.BufferedReader(frames, 1 << 20)
    while version := lines.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        fields = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = lines.read(int(fields["Content-Length"]))
        if lines.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut off")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, *, least_revisit_bytes: int = 0, archive_bytes: int = 32 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every page in files of about ``archive_bytes`` before compression.

    Of the pages with equal payloads of at least ``least_revisit_bytes``, the one with the smallest id is stored
    and the others refer to it.  A null page is an empty payload.  Pages without an id, and rows
    that repeat the stored page's id, are stored in full.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    firsts = payloads.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").select("digest", "first")
    placed = spread_join(payloads, firsts, "digest", "page_id").select(
        "page_id", "url", "payload", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))

    def archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                records.append(record(*(v.as_py() for v in values), date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": [pack(records)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"archive": [pack(records)]})

    (placed.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string").alias("value"))
     .write.option("lineSep", END_FRAME).option("maxRecordsPerFile", 1).text(folder))


RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder's archives.  A revisit has a null ``payload``; its size and digest are those it names."""

    def page(name: str | None) -> int | None:
        number = (name or "").rpartition(":")[2].rstrip(">")
        return int(number) if number else None

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for fields, block in unpack(archive.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = fields["WARC-Type"] == "response"
                    if stored and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
                    rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                 page(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"), payload if stored else None))
                    if len(rows) == 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the records that are read back."""
    folder = run_folder(spark, "web-archive")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
