"""Web archives in seekable Zstandard bundles.

Pages become WARC records. A bundle is a ``.warc.zst`` file: records are grouped into
frames that can be decompressed on their own, and a table at the end of the file (a
skippable frame, so ordinary tools read the file as well) lists the frames. The index
maps each record to its frame and its offset there, so one record can be read without
the rest of the file. A payload that several pages share is stored once.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored
from meterflow.workspace import work_dir

#: Payloads of at least so many bytes are stored once.
MIN_SHARED_BYTES = 1000
#: Record bytes that end a frame, and a bundle.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
#: Numbers of the seekable format: the skippable frame that holds the table, and its last bytes.
TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
PAGE_ID = "urn:x-page:"

INDEX = "page_id string, bundle string, frame int, frame_start long, frame_bytes long, offset long, length long"
RECORDS = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def page_record(page_id: str, url: str | None, payload: bytes, digest: str, size: int, response: str | None, date: str) -> bytes:
    """One WARC record. With ``response``, a revisit of that page's record, without the payload.

    Identifiers are texts, '' for none: as numbers, large ones would be rounded beside a null.
    """
    target = quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"{PAGE_ID}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if response is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if response is not None:
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{PAGE_ID}{response}>",
        ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(name: str) -> str | None:
    return name.strip("<>").removeprefix(PAGE_ID) or None


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of a decompressed frame: offset, header fields, block."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:end])
        start = end + 4
        length = int(fields["Content-Length"])
        yield at, fields, data[start : start + length]
        at = start + length + 4


class BundleWriter:
    """Writes records to one bundle and closes it with its table of frames."""

    def __init__(self, path: str):
        files, inner = FileSystem.from_uri(path)
        self.path, self.out = path, files.open_output_stream(inner, compression=None)
        self.pending, self.size, self.start = [], 0, 0
        self.frames: list[tuple[int, int]] = []

    def add(self, page_id: int, record: bytes) -> Iterator[tuple]:
        """Add a record; yields the index rows of a frame when the record fills it."""
        self.pending.append((page_id, record))
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        if not self.pending:
            return
        frame = zstandard.ZstdCompressor().compress(b"".join(record for _, record in self.pending))
        self.out.write(frame)
        offset = 0
        for page_id, record in self.pending:
            yield page_id, self.path, len(self.frames), self.start, len(frame), offset, len(record)
            offset += len(record)
        self.frames.append((len(frame), self.size))
        self.start += len(frame)
        self.pending, self.size = [], 0

    def close(self) -> Iterator[tuple]:
        yield from self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
        self.out.close()


def read_frames(path: str) -> Iterator[bytes]:
    """The decompressed frames of a bundle, one at a time, found by its table."""
    files, inner = FileSystem.from_uri(path)
    with files.open_input_file(inner) as bundle:
        bundle.seek(bundle.size() - 9)
        count, _, magic = struct.unpack("<IBI", bundle.read(9))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} has no table of frames")
        bundle.seek(bundle.size() - 9 - 8 * count)
        sizes = list(struct.iter_unpack("<II", bundle.read(8 * count)))
        bundle.seek(0)
        for packed, full in sizes:
            yield zstandard.ZstdDecompressor().decompress(bundle.read(packed), max_output_size=full)


def read_record(bundle: str, frame_start: int, frame_bytes: int, offset: int, length: int) -> bytes:
    """One record by its index row, reading only its frame."""
    files, inner = FileSystem.from_uri(bundle)
    with files.open_input_file(inner) as source:
        source.seek(frame_start)
        return zstandard.ZstdDecompressor().decompress(source.read(frame_bytes))[offset : offset + length]


def write_archives(pages: DataFrame, folder: str, date: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as bundles in ``folder``; returns the index.

    ``folder`` must be visible to all executors. The payload is the html in UTF-8, empty
    when null; a null url is replaced by the page's own identifier. Of pages with equal
    payloads of at least ``min_shared_bytes`` the one with the largest page_id holds the
    payload, the others refer to it; rows that repeat that page_id hold it too, and if all
    their page_ids are null each one does. An empty table gives an empty index. Every task writes bundles under new names, and the
    index lists those of the tasks that ended well.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("html"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest")
    )
    shared = (
        rows.where(F.col("size") >= min_shared_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("lowest"))
        .where("response > lowest")
        .drop("lowest")
    )
    # Small payloads are never shared: they get a key of their own, so that no task has to
    # take all empty pages.
    own = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.uuid()))
    rows = rows.withColumn("key", F.when(F.col("size") >= min_shared_bytes, F.col("digest")).otherwise(own))
    rows = rows.join(shared.withColumnRenamed("digest", "key"), "key", "left")
    files, inner = FileSystem.from_uri(folder)
    files.create_dir(inner, recursive=True)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in INDEX.split(", ")]
        writer, written = None, 0
        for batch in batches:
            index: list[tuple] = []
            for page_id, url, html, size, digest, response in batch.itertuples(index=False):
                writer = writer or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                record = page_record(page_id or "", url, html.encode(), digest, size, response, date)
                index += writer.add(page_id, record)
                written += len(record)
                if written >= BUNDLE_BYTES:
                    index += writer.close()
                    writer, written = None, 0
            yield pd.DataFrame(index, columns=columns)
        if writer:
            yield pd.DataFrame(list(writer.close()), columns=columns)

    page_id = F.col("page_id").cast("string").alias("page_id")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response").cast("string")).alias("other")
    index = rows.select(page_id, "url", "html", "size", "digest", other).mapInPandas(write, INDEX)
    return stored(index.withColumn("page_id", F.col("page_id").cast("long")), "warc-index")


def read_archives(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles named in column ``bundle``.

    Returns page_id, url, payload_bytes, payload_digest (hexadecimal SHA-1),
    record_type and refers_to. The figures of a response are taken from the payload
    itself, those of a revisit from its header.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["bundle"]:
                for frame in read_frames(path):
                    found = []
                    for _, fields, block in read_records(frame):
                        head, payload = block.split(b"\r\n\r\n", 1)
                        kind, other = fields["WARC-Type"], fields.get("WARC-Refers-To")
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        if kind == "revisit":
                            size = int(_fields(head)["Content-Length"])
                            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        found.append(
                            (_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, kind, other and _page(other))
                        )
                    yield pd.DataFrame(found, columns=columns)

    names = bundles.select("bundle").distinct()
    records = names.repartition(max(names.count(), 1)).mapInPandas(read, RECORDS)
    return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_folder(spark) -> str:
    """A new folder for bundles, shared by the driver and the executors."""
    return work_dir(spark, "warc")
