"""Test WARC write/read round trips and verify the file format with an independent reader."""

import base64
import hashlib
import re
import struct
from types import SimpleNamespace

import pytest
import zstandard
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException

from careloom.llm import jobs, warc
from careloom.llm.warc import read_archives, write_archives
from tests.llm.texts import NO_BROADCASTS, random_words, read_sample_rows
from tests.support import to_multiset, make_df, settings

# Synthetic pages, including content that mimics WARC record framing.
PAGES = [
    (1, "http://a.example/", "<p>né</p>"),
    (9, "http://b.example/é", "<p>né</p>"),
    (9, "http://b.example/é", "<p>né</p>"),
    (None, "http://c.example/", "<p>né</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (None, "http://e.example/", "alone"),
    (5, "http://f.example/", " ".join(random_words(1, 300_000))),
    *(
        (page_id, f"http://copy.example/{page_id}", "<h1>Not found</h1>")
        for page_id in range(100, 700)
    ),
]


def expected_records(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    encoded_pages = [
        (page_id, url, (html or "").encode()) for page_id, url, html in pages
    ]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(
            (row[0], row[2]) for row in encoded_pages if row[0] is not None
        )
    }
    records = []
    for page_id, url, payload in encoded_pages:
        length_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if (
            len(payload) >= min_revisit_bytes
            and max_id_by_payload.get(payload) != page_id
        ):
            records.append(
                (
                    page_id,
                    url,
                    "revisit",
                    max_id_by_payload[payload],
                    *length_and_digest,
                    None,
                )
            )
        else:
            records.append(
                (page_id, url, "response", None, *length_and_digest, payload)
            )
    return records


def make_pages_df(spark, rows):
    return (
        make_df(spark, "page_id url html", rows)
        .repartition(3)
        .selectExpr("*", "1 AS payload", "2 AS original")
    )


@pytest.mark.parametrize("min_revisit_bytes, setting", [(0, NO_BROADCASTS), (11, {})])
def test_round_trip(spark, tmp_path, min_revisit_bytes, setting):
    output_dir = str(tmp_path / "web archives")
    with settings(spark, setting):
        write_archives(
            make_pages_df(spark, PAGES), output_dir, min_revisit_bytes=min_revisit_bytes
        )
    assert to_multiset(read_archives(spark, output_dir)) == to_multiset(
        expected_records(PAGES, min_revisit_bytes)
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), output_dir)


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    rows = [
        *read_sample_rows("pages", "page_id", "url", "html"),
        (-1, "http://x/\r\nEvil: 1", "same"),
        (-2, "y", "same"),
    ]
    records, compressed_size = {}, 0
    for entry in write_archives(make_pages_df(spark, rows), str(tmp_path)).collect():
        data = (tmp_path / entry.archive).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + dictionary_size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        records[entry.page_id] = zstandard.ZstdDecompressor(dictionary).decompress(
            frame
        )
        compressed_size += entry.length
    assert len(records) == len(rows) and all(
        record.startswith(b"WARC/1.1\r\n") for record in records.values()
    )
    assert compressed_size < 0.8 * sum(
        len(zstandard.compress(record, 6)) for record in records.values()
    )
    assert b"WARC-Target-URI: http://x/%0D%0AEvil:%201\r\n" in records[-1]
    assert (
        re.search(rb"Refers-To: (.*)", records[-2])[1]
        == re.search(rb"Record-ID: (.*)", records[-1])[1]
    )


def test_truncated_archive_raises_error(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.zst")
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_job_matches_reference_on_sample_data(spark, small):
    records = expected_records(
        read_sample_rows("pages", "page_id", "url", "html", scale="sf0.001")
    )
    assert to_multiset(jobs.archive_pages(spark, small)) == to_multiset(
        (row[0], *row[4:6], *row[2:4]) for row in records
    )


def test_resolves_spark_uris_to_arrow_filesystem_paths(monkeypatch):
    local_fs = LocalFileSystem()
    uris = [
        "s3a://crawl/a%20b",
        "abfss://crawl@account.example/a%20b",
        "hdfs://node:8020/a%20b",
    ]
    assert [warc.resolve_filesystem(uri, local_fs) for uri in uris] == [
        (local_fs, "crawl/a b")
    ] * 2 + [(local_fs, "/a b")]
    monkeypatch.setattr(warc, "FileSystem", SimpleNamespace(from_uri=str))
    assert [warc.resolve_filesystem(uri) for uri in uris] == [
        "s3://crawl/a%20b",
        *uris[1:],
    ]


def test_uses_explicit_filesystem_and_removes_temp_file_on_failure(spark, tmp_path):
    pages_df = make_df(spark, "page_id url html", PAGES[:1])
    local_fs = LocalFileSystem()
    write_archives(pages_df, str(tmp_path / "a b"), filesystem=local_fs)
    assert read_archives(spark, str(tmp_path / "a b"), filesystem=local_fs).count() == 1
    with pytest.raises(InterruptedError), warc._open_atomic_output(
        local_fs, str(tmp_path), "never"
    ) as stream:
        stream.write(b"half a record")
        raise InterruptedError("stopped by the test")
    assert [path.name for path in tmp_path.iterdir()] == ["a b"]
