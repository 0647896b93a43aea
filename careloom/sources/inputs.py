"""Locate and read a job's input tables in any of the supported formats."""

import copy
from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careloom.operators.frames import union_all
from careloom.runtime import parallel_map
from careloom.sources import files
from careloom.sources.buckets import Bucketed
from careloom.sources.delimited import (
    DIALECTS,
    Dialect,
    read_text_columns,
    cast_to_schema,
)
from careloom.sources.schemas import (
    CODE_MAP_SCHEMAS,
    TABLE_SCHEMAS,
    HIERARCHY_INDEX,
    MODEL_PREFIX,
    RAW_SCHEMAS,
    RULE_TABLES,
    STACKED_FILES,
    VOCABULARY_SCHEMAS,
    to_ddl,
)
from careloom.sources.warehouse import Warehouse

# An export may omit the state lookup, in which case locations have no state abbreviation.
_OPTIONAL_FILES = {"states"}
_FILE_NAME_ALIASES = {"states": "states_map"}


class InputFolder:
    """A folder of input tables.

    A table can be `<name>.parquet` or `<name>.csv` (a file or a folder of files), or a warehouse table
    written by an upstream job. A stacked table may be supplied as separate CSV files, which are unioned, and
    a model table's CSV file may omit the `cdm_` prefix. File names are case-insensitive. With `keep_rejected`,
    malformed CSV records are returned as described in `read_text_columns` instead of failing the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dialect: Dialect = Dialect(),
        *,
        keep_rejected: bool = False,
    ):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"The input folder {path} doesn't exist.")
        self.spark = spark
        self.path = path.rstrip("/")
        self.dialect = dialect
        self._entries = {
            name.lower(): f"{self.path}/{name}"
            for name in files.list_names(spark, path)
        }
        self._warehouse = Warehouse(spark, path) if "commits" in self._entries else None
        # Memoize reads, because opening delimited text requires a full scan.
        self._read_text = cache(
            partial(
                read_text_columns, spark, dialect=dialect, keep_rejected=keep_rejected
            )
        )

    def __contains__(self, name: str) -> bool:
        return (
            self._is_stored(name)
            or f"{name}.parquet" in self._entries
            or self.csv_path(name) is not None
        )

    def csv_path(self, name: str) -> str | None:
        """Return the path of the table's CSV file or folder, or None if there is none."""
        stems = (
            name,
            name.removeprefix(MODEL_PREFIX),
            _FILE_NAME_ALIASES.get(name, name),
        )
        paths = (
            self._entries.get(stem + suffix)
            for stem in stems
            for suffix in (".csv", ".csv.gz")
        )
        return next(filter(None, paths), None)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, raising FileNotFoundError if it is missing.

        A model table in Parquet keeps its original columns, since those are what the checks validate.
        A raw table in CSV keeps its undeclared columns as strings.
        """
        if self._is_stored(name):
            return self._warehouse.read(name)
        if path := self._entries.get(f"{name}.parquet"):
            if name.startswith(MODEL_PREFIX) or name not in TABLE_SCHEMAS:
                return self.spark.read.parquet(path)
            return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)
        if path := self.csv_path(name):
            return cast_to_schema(
                self._read_text(path),
                TABLE_SCHEMAS[name],
                keep_undeclared=name in RAW_SCHEMAS,
            )
        if any(map(self.csv_path, STACKED_FILES.get(name, ()))):
            source_files = [
                file
                for file in STACKED_FILES[name]
                if file not in _OPTIONAL_FILES or self.csv_path(file)
            ]
            return union_all(
                parallel_map(lambda file: self._layer(name, file), source_files),
                ragged=True,
            )
        raise FileNotFoundError(f"{self.path} has no table {name}.")

    def text(self, name: str) -> DataFrame | None:
        """Return a table's raw string columns, or None if its source isn't delimited text."""
        path = self.csv_path(name)
        if path is None or self._is_stored(name) or f"{name}.parquet" in self._entries:
            return None
        return self._read_text(path)

    def bucketed(self, name: str) -> Bucketed | None:
        """Return the bucketed table, or None if the table isn't bucketed."""
        return self._warehouse.read_bucketed(name) if self._is_stored(name) else None

    def _is_stored(self, name: str) -> bool:
        return self._warehouse is not None and name in self._warehouse

    def _layer(self, table_name: str, file: str) -> DataFrame:
        path = self.csv_path(file)
        if path is None:
            raise FileNotFoundError(f"{self.path} has no file {file}.csv.")
        df = cast_to_schema(
            self._read_text(path), TABLE_SCHEMAS[table_name], keep_undeclared=True
        )
        return df.withColumn("source_file", lit(file))


class Inputs:
    """A job's input tables, accessed by name. The vocabulary and rules folders default to the source folder."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        vocabulary: str | None = None,
        rules: str | None = None,
        dialect: str = "csv",
    ):
        if dialect not in DIALECTS:
            raise ValueError(
                f"Unknown dialect {dialect}; choose from {', '.join(DIALECTS)}."
            )
        self.spark = spark
        self._source = InputFolder(spark, source, DIALECTS[dialect])
        self._vocabulary = (
            InputFolder(spark, vocabulary, DIALECTS[dialect])
            if vocabulary
            else self._source
        )
        self._rules = (
            InputFolder(spark, rules, DIALECTS[dialect]) if rules else self._source
        )
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._opened or name in self._folder_of(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._folder_of(name).table(name)
        return self._opened[name]

    def optional(self, name: str) -> DataFrame | None:
        """Return the table, or None if it is missing."""
        return self[name] if name in self else None

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables concurrently. All of them must exist."""
        return dict(zip(names, parallel_map(self.__getitem__, names)))

    def text(self, name: str) -> DataFrame | None:
        """Return a table's raw string columns, or None if its source isn't delimited text."""
        return self._folder_of(name).text(name)

    def bucketed(self, name: str) -> Bucketed | None:
        """Return the bucketed table, or None if the table isn't bucketed."""
        return self._folder_of(name).bucketed(name)

    def as_delivered(self, name: str) -> DataFrame:
        """Return the table before schema casting, which would add missing columns and set invalid values to null."""
        return self.text(name) or self[name]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        updated = copy.copy(self)
        updated._opened = {**self._opened, **overrides}
        return updated

    def model(self, names: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Return the available model tables keyed by their `cdm_` names, limited to `names` if given."""
        declared = [name for name in TABLE_SCHEMAS if name.startswith(MODEL_PREFIX)]
        if unknown := [name for name in names if name not in declared]:
            raise ValueError(f"The model has no table {', '.join(unknown)}.")
        names = [name for name in names or declared if name in self]
        if not names:
            raise FileNotFoundError(f"{self._source.path} has no model table.")
        return self.tables(*names)

    def vocabulary(self) -> dict[str, DataFrame]:
        """Return the available vocabulary tables, including the hierarchy index if present."""
        return self.tables(
            *(name for name in (*VOCABULARY_SCHEMAS, HIERARCHY_INDEX) if name in self)
        )

    def _folder_of(self, name: str) -> InputFolder:
        if name in (*VOCABULARY_SCHEMAS, *CODE_MAP_SCHEMAS, HIERARCHY_INDEX):
            return self._vocabulary
        return self._rules if name in RULE_TABLES else self._source
