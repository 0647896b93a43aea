"""Write pages to dictionary-compressed WARC archives, and read them back.

Records are compressed individually to allow random access, and a Zstandard dictionary trained on the records
offsets the loss in compression ratio. Each task streams its partition to a temporary file and renames it to
`.warc.zst` on completion; a retried task overwrites its file. Executors access the folder through
`pyarrow.fs`, so it may be a shared mount, HDFS or an object store. Arrow has no access to Spark's credentials:
it uses the executors' own, or those of a caller-provided `filesystem`.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from careloom.llm import warc_format
from careloom.llm.batches import SLICE_BYTES, slice_batches
from careloom.operators.frames import aggregate
from careloom.operators.joins import lookup_join
from careloom.runtime import materialize, tidy, utc_now
from careloom.sources import files

_SUFFIX = ".warc.zst"
_UNKNOWN_TARGET = "about:invalid"
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x20\x7f]")
# A dictionary only helps near the start of a frame, so training uses this many leading bytes of each payload.
_SAMPLED_BYTES = 1 << 14
# Hadoop-to-Arrow URI scheme mapping, and the schemes whose host (bucket) is the first segment of an Arrow path.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUCKET_SCHEMES = ("s3", "gs", "abfs", "abfss")

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@tidy
def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 110 << 10,
    training_records: int = 2000,
    level: int = 6,
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Write one record per row to a new or empty `folder`, and return an index of `archive`, `offset` and `length`.

    The payload is `html` in UTF-8. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    largest `page_id` gets the response record, and the others get revisit records that refer to it. The
    dictionary is trained on at most `training_records` records, sampled by hash. `captured_at` is in UTC and
    defaults to now.

    A null payload is written as empty, a null `url` is read back as null, and spaces and control characters in
    a URL are percent-encoded. Null ids sort lowest. Duplicate rows each get a record, and rows that tie for
    the largest id are all responses. Empty input produces no files. Extra columns are ignored.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} isn't empty.")
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    folder_uri = hadoop_fs.makeQualified(hadoop_path).toUri().toString()
    date = f"{captured_at or utc_now():%Y-%m-%dT%H:%M:%SZ}"

    pages = pages.selectExpr(
        "CAST(page_id AS BIGINT)",
        "make_valid_utf8(url) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    pages = pages.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    payload_groups = aggregate(
        pages.where(f"length(payload) >= {min_revisit_bytes}"),
        ["content"],
        "max(struct(page_id, url)) AS original",
        "count(*) AS copies",
    )
    originals = materialize(
        payload_groups.where("copies > 1").select("content", "original")
    )
    # Sort so that every task attempt writes identical bytes, keeping the index valid whichever attempt's file is kept.
    sorted_pages = lookup_join(
        pages, originals, ["content"], "left"
    ).sortWithinPartitions("page_id", "url", "content")
    records = sorted_pages.selectExpr(
        "page_id",
        "url",
        "IF(original.page_id <=> page_id, NULL, original) AS original",
        "payload",
    )
    samples = [
        _build_page_record(page, date)[1]
        for page in _sample_pages(pages, training_records)
    ]
    dictionary = warc_format.train_dictionary(
        samples or [_build_warcinfo_record("", date)], dictionary_bytes, level
    )
    return records.mapInArrow(
        lambda batches: _write_partition(
            batches,
            *resolve_filesystem(folder_uri, filesystem),
            dictionary,
            level,
            date,
        ),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def read_archives(
    spark: SparkSession, folder: str, *, filesystem: FileSystem | None = None
) -> DataFrame:
    """Read the response and revisit records from a folder's `.warc.zst` files, streaming one record at a time.

    `payload_bytes` and `payload_digest` (an unprefixed base32 SHA-1) describe the full payload. For a response
    they are computed from `payload` and validated against the record. A revisit has no `payload`, and
    `refers_to` is the `page_id` of its response.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            yield from _read_archive(*resolve_filesystem(file_uri, filesystem))

    return archives.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_filesystem(
    address: str, filesystem: FileSystem | None = None
) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path, using `filesystem` if provided."""
    parsed_uri = urlsplit(address)
    scheme = _ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)
    if filesystem is None:
        return FileSystem.from_uri(scheme + address.removeprefix(parsed_uri.scheme))
    bucket = parsed_uri.netloc.partition("@")[0] if scheme in _BUCKET_SCHEMES else ""
    return filesystem, bucket + unquote(parsed_uri.path)


@contextmanager
def _open_atomic_output(
    filesystem: FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that is renamed to `name` on success and deleted if the write fails."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{folder}/{name}")


def _sample_pages(pages: DataFrame, count: int) -> list[dict]:
    modulus = max(1, pages.count() // (2 * count))
    sampled_pages = pages.selectExpr(
        "page_id",
        "url",
        f"substr(payload, 1, {_SAMPLED_BYTES}) AS payload",
        "xxhash64(page_id, url) AS draw",
    ).where(f"pmod(draw, {modulus}) = 0")
    return [
        row.asDict() for row in sampled_pages.orderBy("draw", "payload").take(count)
    ]


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return (
        _UNKNOWN_TARGET
        if url is None
        else _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), url)
    )


def _build_warcinfo_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.format_record(
        headers, b"software: careloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping, date: str) -> tuple[str, bytes]:
    """Return the record type and serialized WARC record for a page."""
    payload = page["payload"]
    original = page.get("original")
    digest = warc_format.sha1_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    return headers["WARC-Type"], warc_format.format_record(headers, block)


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    filesystem: FileSystem,
    folder: str,
    dictionary: bytes,
    level: int,
    date: str,
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    with _open_atomic_output(filesystem, folder, name) as archive:
        offset = archive.write(
            warc_format.build_dictionary_frame(dictionary)
            + compressor.compress(_build_warcinfo_record(name, date))
        )
        for batch in chain([first_slice], slices):
            index_rows = []
            for page in batch.to_pylist():
                record_type, record = _build_page_record(page, date)
                length = archive.write(compressor.compress(record))
                index_rows.append(
                    dict(
                        zip(
                            _INDEX_SCHEMA.names,
                            (page["page_id"], record_type, name, offset, length),
                        )
                    )
                )
                offset += length
            yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _read_archive(filesystem: FileSystem, path: str) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with filesystem.open_input_file(path) as archive:
        for headers, block in warc_format.read_records(archive):
            if headers.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(headers, block))
                buffered_bytes += len(block) + sum(map(len, headers.values()))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(headers: Mapping[str, str], block: bytes) -> dict:
    http_message = io.BytesIO(block)
    http_message.readline()
    length = warc_format.parse_headers(http_message).get("content-length")
    payload = None
    digest = headers.get("warc-payload-digest")
    target_uri = headers.get("warc-target-uri")
    if headers["warc-type"] == "response":
        payload = http_message.read()
        expected_digest = digest or ""
        length = len(payload)
        digest = warc_format.sha1_digest(payload)
        if expected_digest.startswith("sha1:") and expected_digest != digest:
            raise ValueError(
                f"The payload of record {headers.get('warc-record-id')} doesn't match its digest."
            )
    int_fields = {
        "page_id": headers.get("page-id"),
        "refers_to": headers.get("refers-to-page-id"),
        "payload_bytes": length,
    }
    return {
        **{name: int(value) for name, value in int_fields.items() if value is not None},
        "url": None if target_uri == _UNKNOWN_TARGET else target_uri,
        "record_type": headers["warc-type"],
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload": payload,
    }
