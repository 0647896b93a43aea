"""Small-file I/O and folder listings on any file system that Spark is configured for."""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def files_fit_within(
    spark: SparkSession, uris: Iterable[str], byte_budget: int
) -> bool:
    """Return whether the total size of the files at `uris` is at most `byte_budget` bytes."""
    for uri in uris:
        filesystem, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
        byte_budget -= filesystem.getFileStatus(hadoop_path).getLen()
        if byte_budget < 0:
            break
    return byte_budget >= 0


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` bytes of the file at `uri`, decompressing it if its extension matches a codec."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    if not filesystem.getFileStatus(hadoop_path).getLen():
        return b""
    stream = filesystem.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file atomically by renaming a temporary file. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another job wrote {path} first.")


def concatenate_part_files(spark: SparkSession, folder: str, path: str) -> None:
    """Stream the part files that Spark wrote to `folder` into one file, in order."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    output = filesystem.create(hadoop_path)
    try:
        for name in list_names(spark, folder):
            source_filesystem, part_path = resolve_hadoop_path(
                spark, f"{folder}/{name}"
            )
            stream = source_filesystem.open(part_path)
            try:
                copy_bytes(stream, output, 1 << 16)
            finally:
                stream.close()
    finally:
        output.close()
