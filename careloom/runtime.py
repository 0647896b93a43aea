"""Shared job runtime utilities: the work folder, materialized intermediate results and concurrent actions."""

import contextvars
import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from careloom.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")
Arguments = ParamSpec("Arguments")

_MAX_THREADS = 64
_scratch_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_folder", default=None
)
_work_folder_lock = threading.Lock()


def get_work_folder(spark: SparkSession) -> str:
    """The folder shared by all executors, which the cluster names in `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder instead.
    """
    context = spark.sparkContext
    with _work_folder_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder:
            return folder.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="careloom-"))
        return context.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared work folder."""
    return f"{get_work_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a dedicated scratch folder and delete it on exit.

    DataFrames used after the block exits must depend only on stored tables.
    """
    folder = new_work_path(spark, "scratch")
    filesystem, path = files.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        filesystem.delete(path, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result."""
    return f"{_scratch_folder.get() or get_work_folder(spark)}/rows-{uuid.uuid4().hex}"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to zstd because Snappy barely compresses IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to the shared work folder and read them back, so they are computed only once.

    The result survives executor loss, has no lineage, and has size statistics that Spark uses
    to decide whether to broadcast it. `options` are passed to the Parquet writer.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def tidy(step: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a step to materialize its result and clean up its intermediate files.

    The step's first argument must be a SparkSession or a DataFrame.
    """

    @functools.wraps(step)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **options) -> DataFrame:
        spark = (
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        )
        path = new_scratch_path(spark)
        with scratch_space(spark):
            result = step(spark_or_df, *args, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def parallel_map(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool, so independent Spark jobs run concurrently."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(min(len(items), _MAX_THREADS)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return parallel_map(lambda action: action(), actions)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in ledgers and reports."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
