"""Web pages as WARC records in seekable Zstandard bundles.

Every record is a Zstandard frame of its own, and a bundle ends with a seek
table in a skippable frame.  Any Zstandard reader can read a bundle whole; the
index finds one record by its frame.  Pages whose payload another page already
has are stored as revisits without it.
"""

from __future__ import annotations

import struct

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.store import NewFile, new_folder, read_end, read_range
from cardlake.session import materialize

BUNDLE_BYTES = 64 << 20
#: Pages with a smaller payload are always stored whole.
LEAST_REVISIT_BYTES = 0
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGES = "page_id long, url string, payload binary, digest binary, response long"
INDEX = "page_id long, file string, frame long, offset long, size long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
           "payload binary")


def base32(digest: bytes) -> str:
    import base64

    return base64.b32encode(digest).decode()


def _record(row: dict) -> bytes:
    """A WARC/1.1 record.  A revisit has no block; it names the page that has the payload."""
    payload, revisit = row["payload"], row["response"] != row["page_id"]
    url = (row["url"] or "").replace("\r", "").replace("\n", "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: text/html; charset=utf-8",
        f"WARC-Payload-Digest: sha1:{base32(row['digest'])}", f"X-Payload-Length: {len(payload)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['response']}>", f"WARC-Profile: {_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][10:-1]) if name in fields else None
    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:],
        "refers_to": page("WARC-Refers-To"), "payload": rest[: int(fields["Content-Length"])],
    }


class Bundle:
    """Frames of one file, and the seek table that ends it."""

    def __init__(self, folder: str):
        self.file = NewFile(folder, ".warc.zst")
        self._frames: list[tuple[int, int, int]] = []
        self._compressor = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame number, place and size of the record just written."""
        frame = self._compressor.compress(record)
        self._frames.append((len(frame), len(record), xxhash.xxh64_intdigest(record) & 0xFFFFFFFF))
        return len(self._frames) - 1, self.file.write(frame), len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<3I", *f) for f in self._frames)
        self.file.write(struct.pack("<2I", _SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self._frames), 0x80, _SEEKABLE))
        self.file.close()


def seek_table(uri: str) -> list[tuple[int, int, int, int]]:
    """(offset, compressed size, size, checksum) of each frame, from the end of a bundle."""
    tail, _ = read_end(uri, 9)
    count, flags, magic = struct.unpack("<IBI", tail)
    if magic != _SEEKABLE or not flags & 0x80:
        raise ValueError(f"{uri} doesn't end with a seek table")
    table, _ = read_end(uri, 9 + 12 * count)
    out, at = [], 0
    for size, plain, check in struct.iter_unpack("<3I", table[:-9]):
        out.append((at, size, plain, check))
        at += size
    return out


def write_pages(pages: DataFrame, folder: str | None = None, least: int = LEAST_REVISIT_BYTES) -> tuple[DataFrame, str]:
    """Write ``pages`` (page_id, url, html) as bundles; returns the stored index and the folder.

    Of pages with equal payloads of ``least`` bytes or more, the largest page_id
    keeps the payload.  A NULL html is an empty payload, a NULL url an empty one.
    """
    folder = folder or new_folder(pages.sparkSession, "web-archive")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    all_pages = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
                 .withColumn("digest", F.unhex(F.sha1("payload"))))
    kept = (all_pages.where(F.octet_length("payload") >= least).groupBy("digest")
            .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = (all_pages.join(kept, "digest", "left")
            .select("page_id", "url", "payload", "digest", F.coalesce("response", "page_id").alias("response")))

    def run(batches):
        bundle = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                bundle = bundle or Bundle(folder)
                found.append((row["page_id"], bundle.file.name, *bundle.add(_record(row))))
                if bundle.file.size >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                names=["page_id", "file", "frame", "offset", "size"])
        if bundle:
            bundle.close()

    return materialize(rows.mapInArrow(run, INDEX), "archive-index"), folder


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists (all of them, or a selection), read frame by frame.

    Each bundle's seek table gives the frames' places; a frame whose checksum
    differs raises an error.
    """
    tasks = index.sparkSession.sparkContext.defaultParallelism * 2
    frames = index.select("file", "frame").repartition(tasks, "file", F.floor(F.col("frame") / 256))

    def run(batches):
        tables: dict[str, list] = {}
        plain = zstandard.ZstdDecompressor()
        for batch in batches:
            wanted: dict[str, list[int]] = {}
            for name, frame in zip(batch.column("file").to_pylist(), batch.column("frame").to_pylist(), strict=True):
                wanted.setdefault(name, []).append(frame)
            for name, numbers in wanted.items():
                uri = f"{folder}/{name}"
                table = tables.setdefault(name, None) or tables.__setitem__(name, seek_table(uri)) or tables[name]
                numbers.sort()
                for at in range(0, len(numbers), 256):
                    part = numbers[at: at + 256]
                    begin, end = table[part[0]][0], sum(table[part[-1]][:2])
                    data, rows = read_range(uri, begin, end - begin), []
                    for offset, size, length, check in (table[n] for n in part):
                        record = plain.decompress(data[offset - begin: offset - begin + size], max_output_size=length)
                        if xxhash.xxh64_intdigest(record) & 0xFFFFFFFF != check:
                            raise ValueError(f"frame at {offset} of {name} is damaged")
                        rows.append(_parse(record))
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_TYPES)

    return frames.mapInArrow(run, RECORDS)


_RECORD_TYPES = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
