"""Serialize and parse WARC 1.1 records, with Zstandard framing as defined by the IIPC `.warc.zst` proposal.

A file begins with a skippable frame that holds the dictionary. Each record is a separate frame, which allows
random access by offset.
"""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_LINE_END = b"\r\n"
# Zstandard training fails with too few samples, so smaller sample sets are repeated to reach this count.
_MIN_SAMPLES = 64


def sha1_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + 2 * _LINE_END


def parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers from a stream positioned after the start line, lowercasing their names."""
    headers = {}
    while line := stream.readline().rstrip(_LINE_END):
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip(" \t")
    return headers


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record from its headers and content block."""
    return (
        format_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + 2 * _LINE_END
    )


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a compression dictionary of at most `max_bytes` on `records`, which must not be empty."""
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the archive's leading skippable frame, which holds the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed


def create_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor for an archive, leaving the stream positioned at the first record."""
    header = archive.read(_FRAME_HEADER_BYTES).ljust(_FRAME_HEADER_BYTES)
    magic, length = struct.unpack(_FRAME_HEADER, header)
    if magic != _DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = archive.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record. Raises an error if the archive is corrupt."""
    decompressor = create_decompressor(archive)
    pending = b""
    while pending := pending or archive.read(
        zstandard.DECOMPRESSION_RECOMMENDED_INPUT_SIZE
    ):
        frame_decoder = decompressor.decompressobj()
        chunks = []
        while pending:
            chunks.append(frame_decoder.decompress(pending))
            pending = (
                b""
                if frame_decoder.eof
                else archive.read(zstandard.DECOMPRESSION_RECOMMENDED_INPUT_SIZE)
            )
        if not frame_decoder.eof:
            raise ValueError("The archive ends inside a record.")
        pending = frame_decoder.unused_data
        record_stream = io.BytesIO(b"".join(chunks))
        while version := record_stream.readline():
            headers = parse_headers(record_stream)
            block = record_stream.read(int(headers.get("content-length", 0)))
            if (
                not version.startswith(b"WARC/")
                or record_stream.read(4) != 2 * _LINE_END
            ):
                raise ValueError(
                    "A frame of the archive doesn't hold whole WARC records."
                )
            yield headers, block
