"""Web archives packed into ZIP files: write pages as WARC records, read them back by range.

Each task writes one ZIP file with two stored (uncompressed) members: ``data.warc.gz``,
where every record is a gzip member of its own, and ``index.cdxj``, one line of JSON per
record with its place. A reader takes the end of the file, the central directory (with its
ZIP64 fields) and the index, and then single records by their byte ranges; nothing is
unpacked. Pages with equal content are stored once: the others are revisit records.

Folders are URIs that pyarrow can open on every executor (file, hdfs, s3, ...).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import small_side, written
from paddock.session import fresh_work_dir

DATA, INDEX = "data.warc.gz", "index.cdxj"
_ZIP_DATE = 33  # 1 January 1980
_FULL = 0xFFFFFFFF


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32, without a prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP header only, with the full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # A line break or other control character in an address would end the header.
    target = "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in url or "")
    name = "none:" + uuid.uuid4().hex if page_id is None else str(page_id)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _ZipWriter:
    """Writes stored members of unknown length to a stream that cannot go back, with ZIP64 sizes throughout."""

    def __init__(self, stream):
        self.stream, self.at, self.members = stream, 0, []

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.at += len(data)

    def open(self, name: str) -> None:
        self.members.append([name.encode(), self.at, 0, 0])
        # Bit 3: checksum and sizes follow the data.
        extra = struct.pack("<HHQQ", 1, 16, 0, 0)
        self._put(struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 8, 0, 0, _ZIP_DATE, 0, _FULL, _FULL, len(name), len(extra)))
        self._put(name.encode() + extra)
        self.begun = self.at

    def write(self, data: bytes) -> int:
        """Append to the open member; returns where in it the data starts."""
        place = self.at - self.begun
        self.members[-1][2] = zlib.crc32(data, self.members[-1][2])
        self._put(data)
        self.members[-1][3] = self.at - self.begun
        return place

    def end_member(self) -> None:
        _, _, crc, size = self.members[-1]
        self._put(struct.pack("<IIQQ", 0x08074B50, crc, size, size))

    def finish(self) -> None:
        start = self.at
        for name, place, crc, size in self.members:
            extra = struct.pack("<HHQQQ", 1, 24, size, size, place)
            head = (0x02014B50, 45, 45, 8, 0, 0, _ZIP_DATE, crc, _FULL, _FULL, len(name), len(extra), 0, 0, 0, 0, _FULL)
            self._put(struct.pack("<IHHHHHHIIIHHHHHII", *head) + name + extra)
        size, count, end = self.at - start, len(self.members), self.at
        self._put(struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, count, count, size, start))
        self._put(struct.pack("<IIQI", 0x07064B50, 0, end, 1))
        self._put(struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 0xFFFF, 0xFFFF, _FULL, _FULL, 0))


def _range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member of an open ZIP file, from its directory (ZIP64 or not)."""
    length = file.size()
    tail_at = max(0, length - 65_557)
    tail = _range(file, tail_at, length - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    _, _, _, count, size, start = struct.unpack_from("<HHHHII", tail, end + 4)
    if (locator := tail.rfind(b"PK\x06\x07", 0, end)) == end - 20 and locator >= 0:
        place = struct.unpack_from("<Q", tail, locator + 8)[0]
        count, size, start = struct.unpack_from("<QQQ", _range(file, place, 56), 32)
    directory, at, members = _range(file, start, size), 0, {}
    for _ in range(count):
        method, packed, full, n, m, k, place = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + n].decode()
        extra, i = directory[at + 46 + n : at + 46 + n + m], 0
        while i + 4 <= len(extra):
            kind, width = struct.unpack_from("<HH", extra, i)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, i + 4))
                full = next(wide) if full == _FULL else full
                packed = next(wide) if packed == _FULL else packed
                place = next(wide) if place == _FULL else place
            i += 4 + width
        if method == 0:
            name_size, extra_size = struct.unpack("<26xHH", _range(file, place, 30))
            members[name] = place + 30 + name_size + extra_size, packed
        at += 46 + n + m + k
    return members


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html, refers_to) rows as ZIP-packed archives; one row per archive: path, records, bytes.

    Null html is an empty payload, a null url an empty address. A task that runs again
    writes a new file; only files in the returned rows belong to the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, archive, index = f"{root}/{uuid.uuid4().hex}.zip", None, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    store.create_dir(root, recursive=True)
                    archive = _ZipWriter(store.open_output_stream(path))
                    archive.open(DATA)
                record = _record(page_id, url, (html or "").encode(), refers_to, date)
                index.append((page_id, archive.write(record), len(record)))
        if archive is not None:
            archive.end_member()
            archive.open(INDEX)
            for page_id, offset, length in index:
                archive.write(f"{json.dumps({'id': page_id, 'offset': offset, 'length': length})}\n".encode())
            archive.end_member()
            archive.finish()
            size = archive.stream.tell()
            archive.stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)], "bytes": [size]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long, bytes long")


def _parse(record: bytes) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    page = lambda field: None if ":none:" in field else int(field.rpartition(":")[2].rstrip(">"))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page(fields["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": length,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if revisit else payload,
    }


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_archives(archives: DataFrame, folder: str, range_bytes: int = 4 << 20) -> DataFrame:
    """The records of the archives listed in ``archives`` (path, bytes), read by range from ``folder``'s store.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload
    (null for revisits). Archives are read in ranges of about ``range_bytes``, spread over tasks.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as file:
                    members = stored_members(file)
                    start, size = members[INDEX]
                    places = [json.loads(line) for line in _range(file, start, size).splitlines()]
                    lengths, group = [], 0
                    found: list[tuple[str, int, list[int]]] = []
                    for p in places:
                        if not lengths:
                            group = members[DATA][0] + p["offset"]
                        lengths.append(p["length"])
                        if members[DATA][0] + p["offset"] + p["length"] - group >= range_bytes:
                            found.append((path, group, lengths))
                            lengths = []
                    if lengths:
                        found.append((path, group, lengths))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.int64(), pa.list_(pa.int64())))],
                    ["path", "start", "lengths"],
                )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(path) as file:
                    data, at, rows = _range(file, start, sum(lengths)), 0, []
                for length in lengths:
                    rows.append(_parse(data[at : at + length]))
                    at += length
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    places = archives.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>")
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )
    # The list of ranges is small whatever it stands for: the number of tasks follows from the bytes to read.
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, total // (8 * range_bytes))
    return places.repartition(tasks, "path", "start").mapInArrow(records, schema)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, html) with ``refers_to``: of equal payloads of at least ``least_bytes`` bytes,
    the page with the smallest id is stored, the others point to it. Pages without an id are always stored."""
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.filter(F.col("page_id").isNotNull() & (F.octet_length(payload) >= least_bytes)).select(
        F.sha2(payload, 256).alias("digest"), "page_id"
    )
    keyed = written(keyed, "archive-digests")
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    again = keyed.join(first, "digest").filter("page_id > refers_to").groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))
    again = small_side(written(again, "archive-revisits"))
    return pages.select("page_id", "url", "html").join(again, "page_id", "left")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table and list what the archives hold."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").withColumn("page_id", F.col("page_id").cast("long"))
    folder = fresh_work_dir(spark, "archives")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    archives = written(write_archives(with_revisits(pages), folder), "archive-list")
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
