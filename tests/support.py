"""Shared test helpers: sample data, synthetic tables, and comparison against reference SQL."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from careloom.sources.schemas import TABLE_SCHEMAS, Schema, parse_schema
from careloom.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def sample_data_path(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(number: int | None) -> date | None:
    """Return the date of the given day of 2021, where 1 January is day 1."""
    return None if number is None else date(2020, 12, 31) + timedelta(number)


def noon(number: int | None) -> datetime | None:
    """Return the timestamp for 12:00 on the given day of 2021."""
    return None if number is None else datetime.combine(day(number), time(12))


def nulls_last(row: tuple) -> list:
    """Return a sort key that puts nulls last, matching the library's row ordering."""
    return [(value is None, value) for value in row]


def local_path(uri: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(urlparse(uri).path)


def _to_arrow_table(records: Iterable[Mapping], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema_spec: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a schema string in `parse_schema` format."""
    schema = parse_schema(schema_spec)
    arrow_table = _to_arrow_table(
        (dict(zip(schema, row, strict=True)) for row in records), schema
    )
    return spark.createDataFrame(
        arrow_table, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    )


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts for `write_tables` from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write tables to Parquet using their declared schemas, filling omitted columns with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            _to_arrow_table(records, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def to_multiset(records: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(tuple, records.collect() if isinstance(records, DataFrame) else records)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class TaskMetrics:
    """Spark task metrics aggregated over a `measured` block."""

    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    failed_tasks: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Write the block's Spark event log to a new directory and aggregate its task metrics on exit."""
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    totals = TaskMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals.rows_read += metrics["Input Metrics"]["Records Read"]
            totals.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals.failed_tasks += event["Task Info"]["Failed"]


@contextmanager
def stopping_at_commit(version: int, after: bool = False) -> Iterator[None]:
    """Interrupt a job just before, or just after, it commits the given warehouse version."""
    original_commit = Warehouse.commit

    def interrupt_commit(warehouse: Warehouse) -> None:
        is_target_version = warehouse.version + 1 == version
        if after or not is_target_version:
            original_commit(warehouse)
        if is_target_version:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "commit", interrupt_commit)
        yield


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_equals_sql(actual_df: DataFrame, expected_sql: str, folder: str) -> int:
    """Assert that columns, types and rows (including duplicates) match the SQL result. Return the row count."""
    connection = connect_duckdb(folder)
    connection.register("actual", actual_df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {expected_sql}")
    actual = connection.table("actual")
    expected = connection.table("expected")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    surplus = connection.sql(
        "FROM (FROM actual EXCEPT ALL FROM expected) ORDER BY ALL LIMIT 5"
    ).fetchall()
    missing = connection.sql(
        "FROM (FROM expected EXCEPT ALL FROM actual) ORDER BY ALL LIMIT 5"
    ).fetchall()
    assert (surplus, missing) == ([], []), f"surplus: {surplus}\nmissing: {missing}"
    return len(expected)
