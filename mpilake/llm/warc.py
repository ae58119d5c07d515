"""WARC archives compressed with a Zstandard dictionary: one frame a record, the dictionary in a leading frame."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.session import new_work_dir, stored

#: Frame type of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D

#: Payloads shorter than this are always stored whole.
LEAST_SHARED = 100

#: Size of a file's dictionary.
DICTIONARY_BYTES = 64 << 10


class Record(NamedTuple):
    """A response with its payload, or a revisit that refers to the record of the same payload."""

    page_id: int | None
    uri: str
    kind: str
    digest: str
    refers_to: int | None
    payload: bytes


def record_urn(page_id: int | None, digest: str) -> str:
    """A record id that depends on the page and its payload only."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def format_record(record: Record, date: str) -> bytes:
    """One WARC/1.1 record. A revisit has no payload and gives the full payload's length beside its digest."""
    body = record.payload if record.kind == "response" else b""
    fields = {
        "WARC-Type": record.kind,
        "WARC-Record-ID": record_urn(record.page_id, record.digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(record.uri.split()),
        "WARC-Payload-Digest": f"sha256:{record.digest}",
        "X-Payload-Length": str(len(record.payload)),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    if record.page_id is not None:
        fields["X-Page-ID"] = str(record.page_id)
    if record.refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_urn(record.refers_to, record.digest)
        fields["X-Refers-To-Page-ID"] = str(record.refers_to)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a dictionary on records; None where they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=3)
    except zstandard.ZstdError:
        return None


def compress(records: Iterator[bytes], sample_bytes: int = 4 << 20) -> Iterator[bytes]:
    """Yield the parts of one archive: the dictionary's frame, then a frame for each record.

    The dictionary is built from the first ``sample_bytes`` of the records, which are held back until then.
    """
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= sample_bytes:
            break
    dictionary = build_dictionary(held)
    if dictionary:
        packed = zstandard.ZstdCompressor(level=19).compress(dictionary.as_bytes())
        yield struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed
    writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for record in held:
        yield writer.compress(record)
    for record in records:
        yield writer.compress(record)


def decompress(file: pa.NativeFile) -> Iterator[bytes]:
    """Yield the records of one archive, reading it bit by bit. A file that ends inside a record is an error."""
    chunk = file.read(8)
    dictionary = None
    if len(chunk) == 8 and struct.unpack("<II", chunk)[0] == DICTIONARY_FRAME:
        packed = file.read(struct.unpack("<II", chunk)[1])
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(packed))
        chunk = b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = reader.decompressobj(), []
    while chunk := chunk or file.read(1 << 20):
        parts.append(frame.decompress(chunk))
        chunk = b""
        if frame.eof:
            yield b"".join(parts)
            chunk, frame, parts = frame.unused_data, reader.decompressobj(), []
    if parts:
        raise ValueError("the archive ends inside a record")


def with_record_types(pages: DataFrame) -> DataFrame:
    """Return (page_id, uri, payload, digest, refers_to): among equal payloads of some length the smallest id is stored."""
    rows = pages.select("page_id", F.coalesce("uri", F.lit("")).alias("uri"), F.coalesce("payload", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    stored = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("stored"))
    refers = F.when(F.col("page_id").isNull() | (F.col("stored") < F.col("page_id")), F.col("stored"))
    return rows.join(stored, "digest", "left").select("page_id", "uri", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", sample_bytes: int = 4 << 20) -> DataFrame:
    """Write all rows of (page_id, uri, payload) as WARC files under a shared folder; return (name, records, bytes).

    Each task writes one file under a name of its own, so a repeated task never touches another's file; only
    files in the returned list belong to the archive. Null payloads and addresses are empty. Pages without an id
    get a record without one. Where an id repeats, each of its rows has a record; rows with the stored id and its
    payload are all stored. An empty table gives archives without records. The dictionary of each file is built
    from its first ``sample_bytes`` of records, which a task holds in memory; all records are compressed with it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for page_id, uri, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                    refers = refers_to.as_py()
                    kind = "response" if refers is None else "revisit"
                    count += 1
                    yield format_record(Record(page_id.as_py(), uri.as_py(), kind, digest.as_py(), refers, payload.as_py()), date)

        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.zst", 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for part in compress(records(), sample_bytes):
                size += out.write(part)
        yield pa.RecordBatch.from_pydict({"name": [name], "records": [count], "bytes": [size]})

    files = with_record_types(pages).select("page_id", "uri", "payload", "digest", "refers_to")
    return stored(files.mapInArrow(write, "name string, records long, bytes long"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Read the records of listed archive files: page id, type, digest, reference, payload length and body.

    ``files`` is what ``write_archives`` returns. Damaged or missing records are an error.
    """
    names = ["page_id", "uri", "record_type", "payload_digest", "payload_bytes", "refers_to", "body"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, records in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_stream(f"{root}/{name}") as file:
                    rows, size, count = [], 0, 0
                    for raw in decompress(file):
                        count += 1
                        fields, body = parse_record(raw)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if fields["WARC-Type"] == "response" and hashlib.sha256(body).hexdigest() != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        page_id, refers = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
                        rows.append((page_id and int(page_id), fields["WARC-Target-URI"], fields["WARC-Type"], digest, int(fields["X-Payload-Length"]), refers and int(refers), body))
                        size += len(body)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), layout.types)], schema=layout)
                            rows, size = [], 0
                    if count != records:
                        raise ValueError(f"{name} has {count} records instead of {records}")
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), layout.types)], schema=layout)

    layout = pa.schema(zip(names, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]))
    schema = "page_id long, uri string, record_type string, payload_digest string, payload_bytes long, refers_to long, body binary"
    return files.select("name", "records").repartition(max(1, files.count())).mapInArrow(read, schema)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the shared work folder."""
    folder = new_work_dir(pages.sparkSession, "warc")
    return folder if "://" in folder or ":/" in folder else f"file://{folder}"
