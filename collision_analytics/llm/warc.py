"""Web archives packed in ZIP files, read record by record without unpacking them.

A package holds WARC files whose records are gzipped one by one, and indexes of where each record
starts. Both lie in the ZIP file as they are (stored), so a record is found by adding its place in
the index to the member's place in the package, and read with one range request.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVES, ARCHIVE, INDEX = "archive/", "data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
SMALLEST_REVISIT = 100
"""Payloads of fewer bytes are stored again rather than referred to."""


def mark_revisits(pages: DataFrame, key: str = "page_id", payload: str = "payload") -> DataFrame:
    """`pages` with `refers_to`: the smallest key with an equal payload, null for that page itself.

    Payloads under `SMALLEST_REVISIT` bytes, and pages without a key, refer to nothing. Rows that
    share the smallest key all keep their payload.
    """
    digests = pages.where(F.octet_length(payload) >= SMALLEST_REVISIT).select(key, F.sha2(payload, 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = digests.join(first, "digest").where(F.col(key) > F.col("refers_to")).select(key, "refers_to").distinct()
    return pages.drop("refers_to").join(later, key, "left")


def _record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response or revisit record; a revisit has the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\r\n]", "", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:{f'uuid:{uuid.uuid4()}' if key is None else f'page:{key}'}>",
        f"WARC-Target-URI: {target}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 2, mtime=0)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, payload, refers_to) rows as packages in `folder`; returns their paths.

    `folder` is new or empty, and every executor reaches it under this path or URI. A task that runs
    twice writes twice under different names, and only the packages in the result count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row:
            path, index, at = f"{root}/{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVES + ARCHIVE, "w", force_zip64=True) as archive:
                    while row and at < PACKAGE_BYTES:
                        record = _record(*row)
                        archive.write(record)
                        index.append(json.dumps({"filename": ARCHIVE, "offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    digest = F.sha2("payload", 256)
    written = pages.select("page_id", "url", F.col("payload").cast("binary"), digest, "refers_to")
    return written.mapInArrow(run, "path string").checkpoint()


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member start, and how many there are, from the central directory."""
    size = file.size()
    tail = file.read_at(min(size, 65_557), max(0, size - 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, name_size, extra_size, note_size, offset = struct.unpack_from(
            "<10xH8xIIHHH8xI", directory, at
        )
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, k = directory[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while k + 4 <= len(extra):
            kind, width = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # ZIP64: 8 bytes for each number that its own field can't hold
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, k + 4))
                plain, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, offset))
            k += 4 + width
        if method == zipfile.ZIP_STORED:
            local_name, local_extra = struct.unpack_from("<HH", file.read_at(30, offset), 26)
            members[name] = (offset + 30 + local_name + local_extra, packed)
        at += 46 + name_size + extra_size + note_size
    return members


def _unindexed(file: pa.NativeFile, start: int, size: int) -> Iterator[tuple[int, int]]:
    """The place and length of each gzipped record between `start` and `size` bytes on, unpacked in passing."""
    begun = at = start
    end, data, unpacker = start + size, b"", zlib.decompressobj(31)
    while data or at < end:
        if not data:
            data = file.read_at(min(1 << 16, end - at), at)
            at += len(data)
        unpacker.decompress(data)
        data = unpacker.unused_data
        if unpacker.eof:
            yield begun, at - len(data) - begun
            begun, unpacker = at - len(data), zlib.decompressobj(31)
    if begun < end:
        raise ValueError("an archive ends inside a record")


def record_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """The place and length in the package of each record of its stored archives.

    Every index counts (`.cdx` or `.cdxj`, gzipped or not), and its entries may name their archive.
    Archives that no entry names are looked through.
    """
    members = zip_members(file)
    archives = {name.removeprefix(ARCHIVES): place for name, place in members.items() if name.startswith(ARCHIVES) and place[1]}
    places, indexed = set(), set()
    for name, (start, size) in members.items():
        if not re.search(r"^indexes/.*\.cdxj?(\.gz)?$", name):
            continue
        lines = file.read_at(size, start)
        for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
            if b"{" not in line or line.startswith(b"!"):
                continue
            entry = json.loads(line[line.index(b"{") :])
            if "filename" not in entry and len(archives) != 1:
                raise ValueError(f"{name} doesn't say which archive holds a record")
            archive = entry.get("filename", next(iter(archives), "")).removeprefix(ARCHIVES)
            if archive not in archives:
                raise ValueError(f"{name} names {archive}, which isn't stored in the package")
            indexed.add(archive)
            places.add((archives[archive][0] + int(entry["offset"]), int(entry["length"])))
    for archive in archives.keys() - indexed:
        places.update(_unindexed(file, *archives[archive]))
    return sorted(places)


def _parse(record: bytes) -> tuple:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    block = block[: int(fields["content-length"])]
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        own = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(own[1]) if own else None

    revisit = fields["warc-type"] == "revisit"
    stated = re.search(rb"(?im)^content-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest")
    return (
        page("warc-record-id"),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        page("warc-refers-to"),
        (int(stated[1]) if stated else None) if revisit else len(payload),
        digest and digest.removeprefix("sha256:"),
        None if revisit else payload,
    )


def read_packages(packages: DataFrame, store_uri: str) -> DataFrame:
    """All records of the packages at `path`: one row each, with the payload of all but revisits.

    `page_id` and `refers_to` are null where a record's id isn't that of a page written here.
    `store_uri` is any URI in the store that holds them. Records are dealt out evenly over the tasks,
    whatever the packages' sizes, and each is read by its range alone.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(store_uri)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as file:
                    places = record_places(file)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * len(places), pa.string()),
                        pa.array([offset for offset, _ in places], pa.int64()),
                        pa.array([length for _, length in places], pa.int64()),
                    ],
                    names=["path", "offset", "length"],
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(store_uri)
        path, file = None, None
        for batch in batches:
            places = list(zip(*(column.to_pylist() for column in batch.columns)))
            for some in range(0, len(places), 500):
                rows = []
                for where, offset, length in places[some : some + 500]:
                    if where != path:
                        path, file = where, store.open_input_file(where)
                    rows.append(_parse(file.read_at(length, offset)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), _RECORD.values())], names=list(_RECORD)
                )

    records = packages.mapInArrow(locate, "path string, offset long, length long")
    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")
    return dealt.mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "payload binary",
    )


_RECORD = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
