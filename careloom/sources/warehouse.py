"""A file-based warehouse with atomic multi-table commits.

Every write goes to a new folder under `tables/`. A commit then adds a small JSON manifest under
`commits/` that lists each table's current folders or individual files. Readers use the latest commit, so a failed
job exposes no partial or duplicate data. Data files are never modified in place.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from careloom.functions.sql import literal, quoted
from careloom.runtime import parallel_map, new_work_path, get_parquet_codec
from careloom.sources import files
from careloom.sources.buckets import (
    BUCKET_SUBFOLDERS,
    Bucketed,
    BucketLayout,
    open_buckets,
    read_buckets,
    write_blocks,
    write_buckets,
)
from careloom.sources.delimited import read_csv, write_csv
from careloom.sources.schemas import conform_to_schema, to_ddl, empty_table

_RESERVED_FOLDERS = {"commits", "tables", "reports", "areas", "checkpoints"}
_PART = "part"


class Warehouse:
    """A job's snapshot of the warehouse. Writes are visible to the job immediately, and to others after `commit`.

    `notes` is a small metadata dictionary that is committed atomically with the tables. Jobs record their
    progress in it to keep that state consistent with the data. If `root` is omitted, the warehouse uses a new
    folder inside the shared work folder. Only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_work_path(spark, "warehouse"))
        if version is None:
            commits = files.list_names(spark, f"{self.root}/commits")
            version = int(commits[-1].removesuffix(".json")) if commits else 0
        self.version = version
        manifest = (
            json.loads(files.read_text(spark, self._commit_path(version)))
            if version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    @classmethod
    def create(
        cls, spark: SparkSession, root: str | None = None, overwrite: bool = False
    ) -> Warehouse:
        """Begin a full refresh. Raise FileExistsError if the target is in use and `overwrite` is not set."""
        warehouse = cls(spark, root)
        in_use = warehouse.version > 0 or not _RESERVED_FOLDERS.issuperset(
            files.list_names(spark, warehouse.root)
        )
        if in_use and not overwrite:
            raise FileExistsError(
                f"{warehouse.root} already exists; set overwrite to replace its tables."
            )
        warehouse._tables, warehouse.notes = {}, {}
        return warehouse

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted table names that start with `prefix`."""
        return sorted(name for name in list(self._tables) if name.startswith(prefix))

    def parts(self, name: str) -> list[str]:
        """Return a table's sorted partition values, or an empty list if the table doesn't exist."""
        return sorted({_parse_part_name(label) for label in self._folders(name)})

    def report_path(self, file_name: str) -> str:
        """Return the path for a report or log file in this warehouse."""
        return f"{self.root}/reports/{file_name}"

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of a table, or only the partitions in `parts`. Later writes don't affect the result."""
        if name not in self:
            raise FileNotFoundError(f"{self.root} has no table {name}.")
        folders = self._folders(name)
        partitions = set(map(_parse_part_name, folders) if parts is None else parts)
        return self._read_folders(
            name,
            [
                folders[label]
                for label in sorted(folders)
                if _parse_part_name(label) in partitions
            ],
        )

    def read_all(self, prefix: str = "") -> dict[str, DataFrame]:
        """Return the tables whose names start with `prefix`, keyed by name."""
        return {name: self.read(name) for name in self.names(prefix)}

    def read_bucketed(self, name: str) -> Bucketed | None:
        """Read a table with its bucket layout, or return None if it wasn't written by `write_bucketed`."""
        metadata = self._tables[name]
        if "layout" not in metadata:
            return None
        folder = self._absolute(metadata["folders"][BUCKET_SUBFOLDERS[0]]).rpartition(
            "/"
        )[0]
        return read_buckets(
            self.spark, folder, metadata["schema"], BucketLayout(**metadata["layout"])
        )

    def read_blocks(self, name: str) -> DataFrame:
        """Read a table, including its block column if it was written by `write_blocks`."""
        metadata = self._tables[name]
        if "blocks" not in metadata:
            return self.read(name)
        schema = metadata["schema"] | {metadata["blocks"]["key"]: "int"}
        return open_buckets(
            self.spark,
            self._absolute(metadata["folders"]["all"]),
            schema,
            **metadata["blocks"],
        )

    def write(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite a table and read it back. `options` are passed to the Parquet writer."""
        folder = self._new_folder(name)
        self._writer(rows, options).parquet(self._absolute(folder))
        self._register(name, rows, {"all": folder})
        return self.read(name)

    def write_bucketed(
        self, name: str, rows: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Overwrite a table, bucketing it by an integer key, and read it back as a regular DataFrame."""
        folder = self._new_folder(name)
        layout = write_buckets(rows, self._absolute(folder), key, num_buckets)
        self._register(
            name,
            rows,
            {subfolder: f"{folder}/{subfolder}" for subfolder in BUCKET_SUBFOLDERS},
        )
        self._tables[name]["layout"] = asdict(layout)
        return self.read(name)

    def write_blocks(
        self, name: str, rows: DataFrame, key: str, num_blocks: int
    ) -> None:
        """Overwrite a table, preserving the partitions numbered by `key`. Only `read_blocks` exposes that column."""
        folder = self._new_folder(name)
        buckets = write_blocks(rows, self._absolute(folder), key, num_blocks)
        self._register(name, rows.drop(key), {"all": folder})
        self._tables[name]["blocks"] = {"key": key, "buckets": buckets}

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and read them back."""
        return dict(
            zip(
                tables,
                parallel_map(lambda name: self.write(name, tables[name]), tables),
            )
        )

    def write_csv(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table, storing it as CSV files with headers."""
        folder = self._new_folder(name)
        write_csv(rows, self._absolute(folder))
        self._register(name, rows, {"all": folder}, "csv")

    def write_split(
        self,
        rows: DataFrame,
        table_name_expr: str,
        names: Iterable[str],
        columns: Mapping[str, list[str]] | None = None,
    ) -> None:
        """Overwrite several tables in one pass, routing rows by `table_name_expr`.

        If given, `columns` maps each table to its columns. By default, every table has all columns.
        """
        new_folders = self._write_parts(
            rows.selectExpr("*", f"{table_name_expr} AS {_PART}"),
            self._new_folder("split"),
        )
        for name in names:
            projected_df = rows.select(*map(quoted, columns[name])) if columns else rows
            self._register(
                name,
                projected_df,
                {"all": new_folders[name]} if name in new_folders else {},
            )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Append to a table, creating it if needed, and read back only the appended rows.

        `partition_expr` partitions the table to allow partition pruning. An empty input registers no folder.
        """
        partitioned_df = rows.selectExpr(
            "*", f"{partition_expr or literal('all')} AS {_PART}"
        )
        if partition_expr:
            partitioned_df = partitioned_df.hint("rebalance", _PART)
        new_folders = self._write_parts(
            partitioned_df, self._new_folder(name), **options
        )
        existing_folders = self._folders(name)
        self._register(
            name,
            rows,
            existing_folders
            | {
                f"{partition}#{len(existing_folders):08d}": folder
                for partition, folder in new_folders.items()
            },
        )
        return self._read_folders(name, list(new_folders.values()))

    def drop(self, name: str) -> None:
        """Drop a table from the next version, if it exists. Its files are retained for earlier versions."""
        self._tables.pop(name, None)

    def replace_parts(
        self, name: str, rows: DataFrame, partition_expr: str, parts: Iterable[str]
    ) -> None:
        """Overwrite only the partitions in `parts` with `rows`, in a table partitioned by `partition_expr`."""
        partitioned_df = rows.selectExpr("*", f"{partition_expr} AS {_PART}").hint(
            "rebalance", _PART
        )
        new_folders = self._write_parts(partitioned_df, self._new_folder(name))
        replaced_partitions = set(parts)
        retained_folders = {
            label: folder
            for label, folder in self._folders(name).items()
            if label not in replaced_partitions
        }
        if conflicting_partitions := retained_folders.keys() & new_folders.keys():
            raise ValueError(
                f"Rows of {name} fall in parts that aren't being replaced: {sorted(conflicting_partitions)}"
            )
        self._register(name, rows, {**retained_folders, **new_folders})

    def rewrite_keys(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply a copy-on-write update. `transform` must preserve the columns and affect only the keys in `keys_df`.

        Only files that contain those keys are rewritten. All other files are shared with the previous version.
        """
        df = self.read(name)
        paths = [
            files.qualify_path(self.spark, unquote(uri))
            for uri in sorted(df.inputFiles())
        ]
        if len(paths) < 2 or self._tables[name]["format"] != "parquet":
            self.write(name, transform(df))
            return
        matched_df = df.select(*keys_df.columns, "_metadata.file_name").join(
            keys_df, keys_df.columns, "left_semi"
        )
        affected_suffixes = tuple(
            f"/{file_name}"
            for (file_name,) in matched_df.select("file_name").distinct().collect()
        )
        updated_df = transform(
            self._read_folders(
                name, [path for path in paths if path.endswith(affected_suffixes)]
            )
        )
        self.write(name, conform_to_schema(updated_df, dict(df.dtypes)))
        retained_paths = (
            path.removeprefix(f"{self.root}/")
            for path in paths
            if not path.endswith(affected_suffixes)
        )
        self._tables[name]["folders"] |= {
            f"all#{index:08d}": path for index, path in enumerate(retained_paths)
        }

    def adopt(self, source: Warehouse) -> None:
        """Shallow-clone another warehouse's tables, referencing their files without copying them."""
        for name, metadata in copy.deepcopy(source._tables).items():
            for label, folder in metadata["folders"].items():
                metadata["folders"][label] = source._absolute(folder).removeprefix(
                    f"{self.root}/"
                )
            self._tables[name] = metadata

    def commit(self) -> None:
        """Atomically publish all pending writes and `notes` as a new version."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        files.write_text_atomically(
            self.spark, self._commit_path(self.version + 1), manifest
        )
        self.version += 1

    def folders_in_use(self, *names: str) -> list[str]:
        """Return the folders referenced by the given tables, or by all tables if none are given.

        Retention jobs may delete folders that no retained version references.
        """
        paths = (
            folder
            for name in names or self.names()
            for folder in self._folders(name).values()
        )
        folders = {
            path.rpartition("/")[0] if path.endswith(".parquet") else path
            for path in paths
        }
        return sorted(map(self._absolute, folders))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"

    def _absolute(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _folders(self, name: str) -> dict[str, str]:
        return self._tables[name]["folders"] if name in self else {}

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        metadata = self._tables[name]
        paths = list(map(self._absolute, folders))
        if not paths:
            return empty_table(self.spark, metadata["schema"])
        if metadata["format"] == "csv":
            return read_csv(self.spark, paths[0], metadata["schema"])
        return self.spark.read.schema(to_ddl(metadata["schema"])).parquet(*paths)

    def _new_folder(self, name: str) -> str:
        return f"tables/{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _register(
        self,
        name: str,
        rows: DataFrame,
        folders: dict[str, str],
        file_format: str = "parquet",
    ) -> None:
        self._tables[name] = {
            "format": file_format,
            "schema": dict(rows.dtypes),
            "folders": folders,
        }

    def _writer(self, rows: DataFrame, options: Mapping[str, str]) -> DataFrameWriter:
        return rows.write.option("compression", get_parquet_codec(self.spark)).options(
            **options
        )

    def _write_parts(
        self, partitioned_df: DataFrame, folder: str, **options: str
    ) -> dict[str, str]:
        self._writer(partitioned_df, options).partitionBy(_PART).parquet(
            self._absolute(folder)
        )
        partition_folders = files.list_names(self.spark, self._absolute(folder))
        return {
            name.removeprefix(f"{_PART}="): f"{folder}/{name}"
            for name in partition_folders
        }


def _parse_part_name(label: str) -> str:
    """Extract the partition value from a folder label. Appended folders are labelled `partition#number`."""
    return label.partition("#")[0]


def commit_table(rows: DataFrame, name: str, target: str | None) -> DataFrame:
    """Overwrite one table in the warehouse at `target`, commit, and return the stored table."""
    warehouse = Warehouse(rows.sparkSession, target)
    stored_df = warehouse.write(name, rows)
    warehouse.commit()
    return stored_df
