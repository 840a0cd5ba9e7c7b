"""Web archives in dictionary-compressed WARC files.

Each file starts with a skippable Zstandard frame that holds a dictionary
built from the file's own records; every record follows as a frame of its
own, so one record can be read without the others. A payload that occurs
more than once is stored once, and its other records are revisits.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.flow import stored

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame type that marks a WARC dictionary
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:{}>"
MANIFEST = "path string, records long, stored_bytes long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store of a path or URI; ``file:/x`` is how Hadoop writes ``/x``."""
    return pa.fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which omits the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {RECORD_ID.format('' if page_id is None else page_id)}",
        f"WARC-Date: {date}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    fields += [
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the records, or made of them if too few."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_file(path: str, records: list[bytes], dictionary_bytes: int, level: int) -> int:
    """Write one archive; it has its name only once it is whole."""
    fs, at = _filesystem(path)
    words = dictionary(records, dictionary_bytes)
    press = zstandard.ZstdCompressor(level=level, dict_data=words, write_checksum=True)
    data = words.as_bytes()
    size = 0
    with fs.open_output_stream(at + ".part", compression=None) as out:
        for chunk in (struct.pack("<II", DICTIONARY_MAGIC, len(data)), data, *map(press.compress, records)):
            out.write(chunk)
            size += len(chunk)
    fs.move(at + ".part", at)
    return size


def read_file(path: str) -> Iterator[dict]:
    """The records of one archive, streamed."""
    fs, at = _filesystem(path)
    with fs.open_input_stream(at, compression=None) as raw:
        magic, size = struct.unpack("<II", raw.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} does not start with a dictionary frame")
        data = raw.read(size)
        opened = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
        with opened.stream_reader(raw, read_across_frames=True) as stream:
            lines = io.BufferedReader(stream, 1 << 16)
            while first := lines.readline():
                if first != b"WARC/1.1\r\n":
                    raise ValueError(f"{path}: no record where one should start")
                head = _fields(lines)
                block = lines.read(int(head["content-length"]))
                lines.read(4)
                yield _parsed(head, block)


def _fields(lines) -> dict[str, str]:
    out = {}
    while (line := lines.readline()) != b"\r\n":
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _parsed(head: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(v) if (v := head.get(name, "").removeprefix("<urn:x-page:").rstrip(">")) else None
    whole = head["warc-type"] == "response"
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    if whole and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("a payload does not match its digest")
    return {
        "page_id": number("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
        "refers_to": number("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if whole else None,
    }


def write_archives(
    pages: DataFrame, folder: str, *, date: str | None = None, file_bytes: int = 16 << 20,
    dictionary_bytes: int = 64 << 10, level: int = 3,
) -> DataFrame:
    """Write a record for every page (page_id, url, html) into ``folder``.

    Returns the list of files (path, records, stored_bytes), stored. Of
    pages with equal html (NULL counts as empty) the one with the largest
    page_id keeps the payload; repeated rows of that page keep it too.
    Each file takes about ``file_bytes`` of records. Files of tasks that
    were lost or repeated are not in the list.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    sums = pages.select("page_id", F.sha1("html").alias("digest"))
    kept = stored(sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    again = sums.join(kept, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = (
        pages.withColumn("digest", F.sha1("html"))
        .join(again.hint("shuffle_hash"), ["page_id", "digest"], "left")
        .select("page_id", "url", "refers_to", "html")
    )
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fs, at = _filesystem(folder)
    fs.create_dir(at, recursive=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            row = {"path": path, "records": len(held), "stored_bytes": write_file(path, held, dictionary_bytes, level)}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for page_id, url, refers_to, html in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(record(page_id, url, html, refers_to, date))
                size += len(held[-1])
                if size >= file_bytes:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    return stored(rows.mapInArrow(run, MANIFEST))


def read_archives(files: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Every record of the listed archives; revisits have a NULL payload.

    Payloads are checked against their digests, also if not returned.
    """
    schema = RECORDS if payloads else RECORDS.rpartition(",")[0]
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        arrow = pa.schema([(n, types.get(n, pa.string())) for n in names])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for r in read_file(path):
                    held.append(r if payloads else {n: r[n] for n in names})
                    size += r["payload_bytes"] if payloads else 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, arrow)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, arrow)

    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count() // 8)
    return files.repartition(tasks).mapInArrow(run, schema)
