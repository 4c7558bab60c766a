"""Web pages in Zstandard-compressed WARC archives: writing, reading and checking them.

An archive opens with a skippable frame that holds its dictionary, then has one frame per
record. A page whose payload another page repeats is written as a revisit that
refers to it. Archives are rows with the file's bytes in ``content``, which is
also what Spark's ``binaryFile`` source gives for ``.warc.zst`` files (it calls ``name`` ``path``).
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32decode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.rows import stored
from roadpulse.sources.tables import read_table

#: Smaller payloads are always stored in full.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16_000_000
DICTIONARY_BYTES = 16_384
#: The dictionary is trained on an archive's first payloads, up to this many bytes.
SAMPLE_BYTES = 600_000

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVE = "name string, content binary"
_RECORD = pa.schema(
    [
        ("archive", pa.string()), ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to_id", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ]
)


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the HTTP headers, and for a response also the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}"]),
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        *([] if refers_to is None else [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(records: list[bytes]) -> bytes:
    """The archive's bytes; without a dictionary where there is too little to train one on."""
    samples, size = [], 0
    for x in records:
        if size + len(x) > SAMPLE_BYTES:
            break
        samples.append(x)
        size += len(x)
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8, level=3)
    except zstandard.ZstdError:
        trained = None
    pack = zstandard.ZstdCompressor(level=3, dict_data=trained).compress
    held = b"" if trained is None else trained.as_bytes()
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(held)) + held if held else b""
    return lead + b"".join(map(pack, records))


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one for each Zstandard frame."""
    view, at, held = memoryview(archive), 0, None
    while at < len(view):
        magic = struct.unpack_from("<I", view, at)[0] if len(view) - at >= 8 else None
        if magic in SKIPPABLE_MAGICS:
            size = struct.unpack_from("<I", view, at + 4)[0]
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(view[8 : 8 + size])
                raw = zstandard.ZstdDecompressor().decompress(raw) if raw[:4] == ZSTD_MAGIC else raw
                held = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=held).decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a frame")
            fed = view[at : at + 65_536]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(raw: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = raw.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not found or not lines[0].startswith(first):
        raise ValueError(f"not headers of {first.decode()}: {raw[:60]!r}")
    pairs = (x.decode(errors="replace").partition(":") for x in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def _sha1(digest: str | None) -> str | None:
    """A ``sha1:`` digest in lower-case hex, whether it is written in hex or base 32; null for others."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``ValueError`` where headers, lengths or digest don't fit together.

    The payload is what follows the HTTP headers of a response, and the whole block of records of other types (``warcinfo``,
    ``request``, ``metadata`` ...); a revisit has none. ``page_id`` and ``refers_to`` are null unless this module wrote the ids.
    """
    head, rest = _headers(record, b"WARC/1.")
    kind, size, record_id = head["warc-type"], int(head["content-length"]), head["warc-record-id"].strip("<>")
    if len(rest) != size + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{record_id}: Content-Length is {size}, the block has {len(rest) - 4} bytes")
    payload, length = rest[:size], size
    if kind in ("response", "revisit") and head.get("content-type", "").startswith("application/http") and size:
        http, payload = _headers(payload, b"HTTP/")
        length = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    digest = _sha1(head.get("warc-payload-digest"))
    if kind == "response":
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found) or length not in (None, len(payload)) and "warc-truncated" not in head:
            raise ValueError(f"{record_id}: the payload doesn't fit its length or digest")
        digest, length = found, len(payload)
    page = lambda value: int(x) if value.startswith(PAGE_URN) and (x := value.removeprefix(PAGE_URN)) else None
    refers_to = head.get("warc-refers-to", "").strip("<>")
    return {
        "record_id": record_id, "page_id": page(record_id), "url": head.get("warc-target-uri"), "record_type": kind,
        "refers_to_id": refers_to or None, "refers_to": page(refers_to), "payload_bytes": length, "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
    }


def find_revisits(pages: DataFrame) -> DataFrame:
    """Id, url and payload of every page, with the page that its payload refers to.

    Of equal payloads of at least ``REVISIT_BYTES`` the largest id is the original; pages
    without an id refer to it too. Pages that share the original's id are originals as well.
    """
    read = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    large = F.octet_length("payload") >= REVISIT_BYTES
    # Small payloads match nothing; keys of their own spread them over the tasks of the join.
    read = read.withColumn("key", F.when(large, F.sha2("payload", 256)).otherwise(F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    originals = read.where(large).groupBy("key").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    found = read.join(originals.where("n > 1").drop("n"), "key", "left")
    return found.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, date: str) -> DataFrame:
    """Archives of about ``ARCHIVE_BYTES`` of records each: ``name`` and ``content``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def archive() -> pa.RecordBatch:
            content = write_archive(records)
            name = f"{hashlib.sha256(content).hexdigest()[:24]}.warc.zst"
            return pa.RecordBatch.from_pydict({"name": [name], "content": pa.array([content], pa.binary())})

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
                records.append(format_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    records, size = [], 0
        if records:
            yield archive()

    return find_revisits(pages).mapInArrow(write, _ARCHIVE)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives (columns ``name`` and ``content``), see :func:`parse_record`; a broken one fails the read.

    Archives of other programs may hold any types of records. A table without archives gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for record in read_frames(content.as_buffer()):
                    rows.append({"archive": name.as_py(), **parse_record(record)})
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    kinds = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}
    return archives.select("name", "content").mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in _RECORD))


def page_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, as read back from the archives that were written."""
    date = spark.sql("select date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    archives = stored(spark, write_archives(read_table(spark, tables_dir, "pages"), date), "archives")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
