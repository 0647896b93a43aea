"""The tables that a check suite runs on."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from careloom.functions.parsing import as_integer
from careloom.functions.sql import quoted
from careloom.operators.joins import KeySample, lookup_join
from careloom.runtime import parallel_map, materialize, run_concurrently
from careloom.sources.buckets import Bucketed
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import TABLE_SCHEMAS, conform_to_schema

INTEGER_TYPES = frozenset({"tinyint", "smallint", "int", "bigint"})
NUMERIC_TYPES = INTEGER_TYPES | {"float", "double", "decimal"}
TEMPORAL_TYPES = frozenset({"date", "timestamp", "timestamp_ntz"})

PERSON = "cdm_person"
VISIT = "cdm_visit_occurrence"
CONDITION = "cdm_condition_occurrence"
MEASUREMENT = "cdm_measurement"
DEATH = "cdm_death"


class Dataset:
    """The tables under test, keyed by the names used in rules, and the vocabulary they reference.

    No schema is assumed: any table or column may be missing or have the wrong type.
    `concept` is the only vocabulary table that rules can reference; the rest are lookups. `delivered` is the
    same dataset with the unparsed `raw_tables` in place of their typed versions. `bucketed` holds the tables
    that use bucketed storage.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        vocabulary: Mapping[str, DataFrame] | None = None,
        raw_tables: Mapping[str, DataFrame] | None = None,
        bucketed: Mapping[str, Bucketed] | None = None,
    ):
        self.tables = dict(tables)
        self.vocabulary = dict(vocabulary or {})
        self._bucketed = bucketed or {}
        self.delivered = (
            Dataset({**tables, **raw_tables}, vocabulary) if raw_tables else self
        )
        self._all = {
            name: df for name, df in self.vocabulary.items() if name == "concept"
        } | self.tables
        self._types = {
            name: {column: sql_type.partition("(")[0] for column, sql_type in df.dtypes}
            for name, df in self._all.items()
        }

    @classmethod
    def read(cls, inputs: Inputs, tables: Sequence[str] = ()) -> "Dataset":
        """Read some or all model tables. Text inputs are materialized once because checks make several passes."""
        model, vocabulary = run_concurrently(
            lambda: inputs.model(tables), inputs.vocabulary
        )
        raw_tables = {name: raw_df for name in model if (raw_df := inputs.text(name))}
        raw_tables = dict(
            zip(raw_tables, parallel_map(materialize, raw_tables.values()))
        )
        for name, raw_df in raw_tables.items():
            model[name] = conform_to_schema(
                raw_df,
                {
                    column: TABLE_SCHEMAS[name].get(column, "string")
                    for column in raw_df.columns
                },
            )
        return cls(
            model,
            vocabulary,
            raw_tables,
            {name: bucketed for name in model if (bucketed := inputs.bucketed(name))},
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return next(iter(self._all.values())).sparkSession

    def __getitem__(self, table: str) -> DataFrame:
        return self._all[table]

    def has(self, table: str | None, *columns: str | None) -> bool:
        """Return whether the table exists and has all the given columns (case-sensitive)."""
        return table in self._types and all(
            column in self._types[table] for column in columns
        )

    def type_of(self, table: str | None, column: str | None) -> str | None:
        """Return a column's SQL type, or None if the column or table is missing."""
        return self._types.get(table, {}).get(column)

    def key_type(self, *columns: tuple[str, str]) -> str:
        """Return the common type for comparing (table, column) keys: BIGINT if all are integers, otherwise STRING."""
        return (
            "BIGINT"
            if INTEGER_TYPES.issuperset(self.type_of(*column) for column in columns)
            else "STRING"
        )

    def as_id(self, table: str, column: str) -> str:
        """Return a SQL expression that casts an id column to BIGINT, parsing it if it is a string."""
        if self.type_of(table, column) == "string":
            return as_integer(quoted(column))
        if self.type_of(table, column) in NUMERIC_TYPES:
            return f"try_cast({quoted(column)} AS BIGINT)"
        return "CAST(NULL AS BIGINT)"

    def key_of(self, table: str) -> str:
        """Return the key column: the model schema's first column if present, otherwise the table's first column."""
        declared_key = next(iter(TABLE_SCHEMAS.get(table, ())), None)
        return declared_key if self.has(table, declared_key) else self[table].columns[0]

    def row_id(self, table: str) -> str:
        """Return a SQL expression for the key column as BIGINT, which is null if the key isn't an id."""
        return self.as_id(table, self.key_of(table))

    def with_ids(self, table: str, *columns: str) -> DataFrame:
        """Return the table with the given id columns cast to BIGINT for use as join keys."""
        return self._reading_ids(table, columns, self[table])

    def looked_up(self, table: str, lookups: Sequence[DataFrame]) -> DataFrame:
        """Left-join the table to each lookup, using the lookup's first column (an id) as the join key.

        A bucketed table isn't shuffled for joins on its bucket key.
        """
        join_keys = sorted({lookup.columns[0] for lookup in lookups})
        df = self.with_ids(table, *join_keys)
        sample = KeySample(df, *join_keys)
        if (bucketed := self._bucketed.get(table)) and bucketed.layout.key in join_keys:
            bucketed, bucket_key = (
                bucketed.each(partial(self._reading_ids, table, join_keys)),
                bucketed.layout.key,
            )
            for lookup in (
                lookup for lookup in lookups if lookup.columns[0] == bucket_key
            ):
                bucketed = bucketed.join(lookup, "left")
            df, lookups = bucketed.rows, [
                lookup for lookup in lookups if lookup.columns[0] != bucket_key
            ]
        for lookup in lookups:
            df = lookup_join(df, lookup, lookup.columns[:1], "left", sample=sample)
        return df

    def _reading_ids(
        self, table: str, columns: Sequence[str], df: DataFrame
    ) -> DataFrame:
        columns_to_cast = [
            column for column in columns if self.type_of(table, column) != "bigint"
        ]
        return df.withColumns(
            {column: expr(self.as_id(table, column)) for column in columns_to_cast}
        )
