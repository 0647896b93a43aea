"""Not-null, uniqueness and referential integrity tests for the raw export, the staging tables and the model."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from careloom.functions.sql import literal, is_in
from careloom.operators.bitmaps import count_orphans, count_repeats
from careloom.operators.frames import aggregate, create_literal_df, union_all, unpivot
from careloom.operators.profiles import profile_keys
from careloom.quality.dataset import Dataset
from careloom.quality.default_rules import EVENT_TABLES
from careloom.runtime import parallel_map, materialize
from careloom.sources.schemas import CLINICAL_FILES, MODEL_SCHEMAS, conform_to_schema


class KeyColumn(NamedTuple):
    """Constraints to test on one column. `parent` is the (table, column) it references as a foreign key."""

    table: str
    column: str
    not_null: bool = True
    unique: bool = False
    parent: tuple[str, str] | None = None

    @property
    def place(self) -> tuple[str, str]:
        """The (table, column) pair that identifies this column."""
        return self.table, self.column

    def tests(self) -> list[str]:
        """Return the names of the tests enabled for this column."""
        test_flags = {
            "not_null": self.not_null,
            "unique": self.unique,
            "relationships": self.parent,
        }
        return [name for name, is_enabled in test_flags.items() if is_enabled]


def _unique_key(table: str, column: str) -> KeyColumn:
    return KeyColumn(table, column, unique=True)


def _foreign_key(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str | None = None,
    required: bool = False,
) -> KeyColumn:
    return KeyColumn(
        table, column, not_null=required, parent=(parent_table, parent_column or column)
    )


_EVENT_FILES = ("observations", *CLINICAL_FILES)
_PATIENT_FILES = ("encounters", "payer_transitions", *_EVENT_FILES)

EXPORT_TESTS = (
    KeyColumn("patients", "id"),
    _unique_key("encounters", "id"),
    *(
        _foreign_key(file, "patient", "patients", "id", required=True)
        for file in _PATIENT_FILES
    ),
    *(_foreign_key(file, "encounter", "encounters", "id") for file in _EVENT_FILES),
    _foreign_key("payer_transitions", "payer", "payers", "id"),
)

STAGING_TESTS = (
    KeyColumn("stg_patients", "patient_id"),
    KeyColumn("stg_person_ids", "patient_id"),
    _unique_key("stg_person_ids", "person_id"),
    _unique_key("stg_provider_ids", "provider_id"),
    KeyColumn("stg_provider_ids", "provider_source_value"),
    _unique_key("stg_organizations", "organization_id"),
    _unique_key("stg_care_sites", "care_site_id"),
    _foreign_key(
        "stg_care_sites",
        "care_site_source_value",
        "stg_organizations",
        "organization_id",
        required=True,
    ),
    KeyColumn("stg_patient_locations", "location_id"),
    _unique_key("stg_encounters", "encounter_id"),
    *(
        _foreign_key(f"stg_{table}", "patient_id", "stg_patients", required=True)
        for table in (*_PATIENT_FILES, "patient_locations", "visits")
    ),
    *(
        _foreign_key(f"stg_{file}", "encounter_id", "stg_encounters")
        for file in _EVENT_FILES
    ),
    _unique_key("stg_visits", "visit_occurrence_id"),
    KeyColumn(
        "stg_linked_encounters",
        "encounter_id",
        unique=True,
        parent=("stg_encounters", "encounter_id"),
    ),
    _foreign_key("stg_linked_encounters", "visit_occurrence_id", "stg_visits"),
    _unique_key("stg_visit_dimension", "visit_occurrence_id"),
    _foreign_key("stg_visit_dimension", "person_id", "stg_person_ids", required=True),
    KeyColumn("standard_code_map", "source_code"),
    KeyColumn("standard_code_map", "target_concept_id"),
    KeyColumn("source_code_map", "source_code"),
    KeyColumn("stg_states", "state_name"),
    KeyColumn("stg_states", "state_abbreviation"),
    _unique_key("stg_payers", "payer_id"),
    _foreign_key("stg_payer_transitions", "payer_id", "stg_payers"),
)

_PERSON_LINKED_TABLES = (
    *EVENT_TABLES,
    "visit_occurrence",
    "visit_detail",
    "observation_period",
    "payer_plan_period",
    "condition_era",
    "drug_era",
)


def build_model_tests(tables: Iterable[str]) -> list[KeyColumn]:
    """Build the integrity tests for a model from its unprefixed table names."""
    return [
        *(
            _unique_key(table, f"{table}_id")
            for table in tables
            if f"{table}_id" in MODEL_SCHEMAS[table]
        ),
        _unique_key("death", "person_id"),
        KeyColumn("death", "death_date"),
        *(
            _foreign_key(table, "person_id", "person", required=True)
            for table in _PERSON_LINKED_TABLES
        ),
        *(
            _foreign_key(table, f"{parent_table}_id", parent_table)
            for table in EVENT_TABLES
            for parent_table in ("visit_occurrence", "visit_detail", "provider")
        ),
        _foreign_key("visit_detail", "visit_occurrence_id", "visit_occurrence"),
        _foreign_key("provider", "care_site_id", "care_site"),
        _foreign_key(
            "cost", "cost_event_id", "visit_occurrence", "visit_occurrence_id"
        ),
    ]


_COUNT_COLUMNS = ("row_count", "null_rows", "repeated_values", "orphan_rows")
_PROFILE_SCHEMA = {"label": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
_ROW_COUNT_EXPRS = ("count(*) AS row_count", "count_if(value IS NULL) AS null_rows")


def run_tests(
    tables: Mapping[str, DataFrame],
    columns: Sequence[KeyColumn],
    files_by_table: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run the tests and return one row per test, including passing tests, with `rows_tested` and `failures`.

    `failures` counts null rows, duplicated values or orphan rows, depending on the test.
    `files_by_table` lists the files unioned into each table, identified by its `source_file` column.
    Tests reference these files as if they were tables, and all files in a table are tested in the same scan.
    """
    data = Dataset(tables)
    table_by_file = {
        file: table for table, files in (files_by_table or {}).items() for file in files
    }
    labels = {column.place: str(index) for index, column in enumerate(columns)}

    def get_key_type(column: KeyColumn) -> str:
        column_refs = filter(None, (column.place, column.parent))
        return data.key_type(
            *((table_by_file.get(table, table), name) for table, name in column_refs)
        )

    def unpivot_keys(key_type: str, key_columns: list[KeyColumn]) -> DataFrame:
        return _cells(
            tables,
            table_by_file,
            {column.place: labels[column.place] for column in key_columns},
            key_type,
        )

    def unpivot_parent_keys(
        key_type: str, key_columns: list[KeyColumn]
    ) -> tuple[DataFrame, dict[str, str]]:
        parent_labels = {
            parent: str(index)
            for index, parent in enumerate(
                sorted({column.parent for column in key_columns})
            )
        }
        return _cells(tables, table_by_file, parent_labels, key_type), {
            labels[column.place]: parent_labels[column.parent] for column in key_columns
        }

    def profile_columns(key_type: str, key_columns: list[KeyColumn]) -> DataFrame:
        keys_df = unpivot_keys(key_type, key_columns)
        parent_args = (
            unpivot_parent_keys(key_type, key_columns) if key_columns[0].parent else ()
        )
        if key_type != "BIGINT":
            return conform_to_schema(
                profile_keys(keys_df, *parent_args), _PROFILE_SCHEMA
            )
        # Bucket adjacent integer keys into one bitmap or counter row to shuffle far fewer rows.
        count_dfs = [
            (
                count_orphans(keys_df, *parent_args)
                if parent_args
                else aggregate(keys_df, ["label"], *_ROW_COUNT_EXPRS)
            )
        ]
        if unique_columns := [column for column in key_columns if column.unique]:
            count_dfs.append(count_repeats(unpivot_keys(key_type, unique_columns)))
        combined_df = union_all(
            conform_to_schema(df, _PROFILE_SCHEMA) for df in count_dfs
        )
        return aggregate(
            combined_df,
            ["label"],
            *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
        )

    column_groups = defaultdict(list)
    for column in columns:
        column_groups[get_key_type(column), bool(column.parent)].append(column)
    profiles_df = union_all(
        parallel_map(
            lambda key: materialize(profile_columns(key[0], column_groups[key])),
            column_groups,
        )
    )

    tests_df = create_literal_df(
        profiles_df.sparkSession,
        (
            (labels[column.place], *column.place, test)
            for column in columns
            for test in column.tests()
        ),
        dict.fromkeys(("label", "table_name", "column_name", "test"), "string"),
    )
    failures_expr = "CASE test WHEN 'not_null' THEN null_rows WHEN 'unique' THEN repeated_values ELSE orphan_rows END"
    return tests_df.join(profiles_df, "label", "left").selectExpr(
        "table_name",
        "column_name",
        "test",
        "coalesce(row_count, 0) AS rows_tested",
        f"coalesce({failures_expr}, 0) AS failures",
    )


def _cells(
    tables: Mapping[str, DataFrame],
    table_by_file: Mapping[str, str],
    labels: Mapping[tuple[str, str], str],
    key_type: str,
) -> DataFrame:
    """Unpivot the labelled columns into `label` and `value` rows, scanning each table once."""
    labels_by_table = defaultdict(dict)
    for (table, column), label in labels.items():
        labels_by_table[table_by_file.get(table, table)][table, column] = label

    def unpivot_table(
        table: str, column_labels: dict[tuple[str, str], str]
    ) -> DataFrame:
        if table not in table_by_file.values():
            value_exprs = {
                label: f"CAST({column} AS {key_type})"
                for (_, column), label in column_labels.items()
            }
            return unpivot(tables[table], [], value_exprs, "label", "value")
        filtered_df = tables[table].filter(
            is_in("source_file", sorted({file for file, _ in column_labels}))
        )
        value_exprs = {
            column: f"CAST({column} AS {key_type})" for _, column in column_labels
        }
        when_clauses = " ".join(
            f"WHEN source_file = {literal(file)} AND name = {literal(column)} THEN {literal(label)}"
            for (file, column), label in column_labels.items()
        )
        unpivoted_df = unpivot(
            filtered_df, ["source_file"], value_exprs, "name", "value"
        )
        return unpivoted_df.selectExpr(
            f"CASE {when_clauses} END AS label", "value"
        ).filter("label IS NOT NULL")

    return union_all(
        unpivot_table(table, column_labels)
        for table, column_labels in labels_by_table.items()
    )
