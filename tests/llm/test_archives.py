"""Packages that other programs wrote, and pages without a key. All records are made up."""

from __future__ import annotations

import gzip
import json
import zipfile

import pytest

from collision_analytics.llm import warc
from collision_analytics.workspace import run_dir


def record(number: int, kind: str = "response") -> bytes:
    """A gzipped record as other programs write them: other header case, no stated length of the page."""
    block = f"HTTP/1.1 200 OK\r\nServer: x\r\n\r\npage {number}".encode() if kind == "response" else b"software: x"
    content = "application/http; msgtype=response" if kind == "response" else "application/warc-fields"
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:uuid:{number}>\r\nContent-Type: {content}\r\n"
    return gzip.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def package(path, archives, index_of, name="indexes/all.cdxj"):
    """Write `archives` (name -> records) and an index of those in `index_of`."""
    lines = ["!meta 0 {}"]
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as out:
        for archive, records in archives.items():
            out.writestr(f"archive/{archive}", b"".join(records))
            at = 0
            for one in records:
                entry = {"url": "http://a.b", "filename": archive, "offset": str(at), "length": str(len(one))}
                lines += [f"b,a)/ 20200101 {json.dumps(entry)}"] * (archive in index_of)
                at += len(one)
        text = "\n".join(lines).encode()
        out.writestr(name, gzip.compress(text) if name.endswith(".gz") else text)
        out.writestr("datapackage.json", "{}")


@pytest.mark.parametrize("index_of", [("one.warc.gz", "two.warc.gz"), ("two.warc.gz",), ()])
@pytest.mark.parametrize("name", ["indexes/all.cdxj", "indexes/index.cdx.gz"])
def test_every_archive_of_a_package_is_read(spark, tmp_path, index_of, name):
    archives = {"one.warc.gz": [record(0, "warcinfo"), record(1)], "two.warc.gz": [record(k) for k in range(2, 9)]}
    package(tmp_path / "foreign", archives, index_of, name)
    paths = spark.createDataFrame([(str(tmp_path / "foreign"),)], "path string")
    rows = warc.read_packages(paths, str(tmp_path)).collect()
    assert {bytes(r.payload) for r in rows} == {b"software: x", *(f"page {k}".encode() for k in range(1, 9))}
    assert len(rows) == 9 and {r.page_id for r in rows} == {None}
    assert all(r.payload_bytes == len(r.payload) for r in rows)


def test_indexes_of_missing_archives_are_errors(tmp_path):
    from pyarrow import fs

    with zipfile.ZipFile(tmp_path / "broken", "w") as out:
        out.writestr("archive/one.warc.gz", record(1))
        out.writestr("indexes/index.cdxj", json.dumps({"filename": "gone.warc.gz", "offset": 0, "length": 9}))
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "broken")) as file:
        with pytest.raises(ValueError, match="gone.warc.gz"):
            warc.record_places(file)


def test_pages_without_a_key_and_empty_tables_come_back(spark):
    rows = [(None, None, "x" * 200), (1, "http://a", "x" * 200), (2, "http://b", "x" * 200), (None, None, "")]
    for some in (rows, []):
        pages = spark.createDataFrame(some, "page_id long, url string, payload string")
        folder = run_dir(spark, "warc")
        found = warc.read_packages(warc.write_packages(warc.mark_revisits(pages), folder), folder).collect()
        assert sorted((r.page_id or 0, r.refers_to or 0, r.payload_bytes) for r in found) == (
            [(0, 0, 0), (0, 0, 200), (1, 0, 200), (2, 1, 200)] if some else []
        )
