"""Jobs that load source files into typed tables, and profile the loaded data for reconciliation.

Records with too many or too few fields are not repaired. They are quarantined verbatim in the table `rejected_<table>`,
and `reports/load.json` holds the loaded and rejected record counts.
"""

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from careloom.model.staging import stage_payer_transitions
from careloom.operators.frames import aggregate, create_literal_df, union_all
from careloom.operators.profiles import profile_columns
from careloom.quality.reports import read_documents, runs_and_results
from careloom.runtime import parallel_map
from careloom.sources import files
from careloom.sources.delimited import (
    DIALECTS,
    REJECTION_COLUMN,
    Dialect,
    read_text_columns,
    cast_to_schema,
)
from careloom.sources.inputs import InputFolder
from careloom.sources.quarantine import get_quarantine_name, write_with_quarantine
from careloom.sources.schemas import (
    CODE_MAP_SCHEMAS,
    TABLE_SCHEMAS,
    ENROLMENTS_SCHEMA,
    MODEL_PREFIX,
    RAW_SCHEMAS,
    VOCABULARY_SCHEMAS,
    conform_to_schema,
    parse_schema,
)
from careloom.sources.warehouse import Warehouse, commit_table

# Raw export files that don't feed any model table. They are still loaded, with all columns as strings.
UNMODELLED_FILES = (
    "careplans",
    "claims",
    "claims_transactions",
    "imaging_studies",
    "supplies",
)


def _load_tables(
    warehouse: Warehouse, names: Sequence[str], read_table: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    loaded_tables = write_with_quarantine(
        warehouse, dict(zip(names, parallel_map(read_table, names)))
    )
    warehouse.commit()
    return loaded_tables


def load_raw_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load a raw export losslessly, overwriting previous loads.

    Undeclared columns are kept as strings, and malformed records are quarantined. If no field contains
    a line break, disabling `multiline` limits the effect of an unbalanced quote to its own line.
    """
    folder = InputFolder(
        spark, source, Dialect(multiline=multiline), keep_rejected=True
    )

    def read_table(name: str) -> DataFrame:
        return folder.table(name) if name in RAW_SCHEMAS else folder.text(name)

    loaded_tables = _load_tables(
        Warehouse(spark, target),
        [*RAW_SCHEMAS, *filter(folder.text, UNMODELLED_FILES)],
        read_table,
    )
    return profile_columns(loaded_tables).selectExpr(
        "* EXCEPT (column_type, latest)",
        "IF(column_type = 'timestamp_ntz', latest, NULL) AS latest",
    )


def load_with_quarantine(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    columns: str | None = None,
    separator: str = ",",
    quote: str = '"',
    target: str | None = None,
) -> DataFrame:
    """Load a delimited file of any size, or a folder of them, into `table`, overwriting previous loads.

    Uses the schema in `columns` (e.g. "patient value:double taken_date"), defaulting to the table's declared schema.
    Returns every record with its `status` ("loaded" or the rejection reason) and `cell_count`. Loaded records
    include their typed columns, and rejected records include their `raw_record`.
    """
    if not columns and table not in TABLE_SCHEMAS:
        raise ValueError(f"No schema is declared for {table}; give its columns.")
    raw_df = read_text_columns(
        spark, source, Dialect(separator, quote), keep_rejected=True
    )
    typed_df = cast_to_schema(
        raw_df,
        parse_schema(columns) if columns else TABLE_SCHEMAS[table],
        keep_undeclared=True,
    )
    warehouse = Warehouse(spark, target)
    loaded_df = write_with_quarantine(warehouse, {table: typed_df}, keep_empty=True)[
        table
    ]
    warehouse.commit()
    status_exprs = (
        "'loaded' AS status",
        f"{len(raw_df.drop(REJECTION_COLUMN).columns)} AS cell_count",
        "string(NULL) AS raw_record",
    )
    rejected_df = warehouse.read(get_quarantine_name(table))
    return loaded_df.selectExpr(*status_exprs, "*").union(
        rejected_df.selectExpr(
            "reason", "cell_count", "raw_record", *["NULL"] * len(loaded_df.columns)
        )
    )


def load_changing_deliveries(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Load enrolments from multiple deliveries, allowing for schema drift and overwriting previous loads.

    `source` has one numbered folder per delivery. Columns are matched by header: declared columns are cast,
    undeclared ones are kept as strings, and missing ones are filled with null. Also writes the staged
    enrolments, and `delivery_columns`, which lists each delivery's missing and undeclared columns.
    """
    delivery_paths = {
        int(name): f"{source}/{name}"
        for name in files.list_names(spark, source)
        if name.isdecimal()
    }
    if not delivery_paths:
        raise FileNotFoundError(f"{source} has no numbered delivery.")

    def read_delivery(folder: str) -> DataFrame:
        if raw_df := InputFolder(
            spark, folder, DIALECTS[dialect], keep_rejected=True
        ).text("payer_transitions"):
            return raw_df
        raise FileNotFoundError(f"{folder} has no file payer_transitions.csv.")

    delivery_dfs = dict(
        sorted(
            zip(delivery_paths, parallel_map(read_delivery, delivery_paths.values()))
        )
    )
    undeclared_columns = {
        name: dtype
        for df in delivery_dfs.values()
        for name, dtype in df.dtypes
        if name not in ENROLMENTS_SCHEMA
    }
    if "delivery" in undeclared_columns:
        raise ValueError(
            "A delivered column is named delivery, which is needed for the delivery's number."
        )
    schema_changes = [
        (number, name, "undeclared" if name in undeclared_columns else "missing")
        for number, df in delivery_dfs.items()
        for name in sorted(
            ENROLMENTS_SCHEMA.keys() ^ set(df.drop(REJECTION_COLUMN).columns)
        )
    ]
    warehouse = Warehouse(spark, target)
    combined_df = union_all(
        (
            df.selectExpr(f"{number} AS delivery", "*")
            for number, df in delivery_dfs.items()
        ),
        ragged=True,
    )
    typed_df = conform_to_schema(
        combined_df, {"delivery": "int"} | ENROLMENTS_SCHEMA | undeclared_columns
    )
    (loaded_df,) = write_with_quarantine(
        warehouse, {"payer_transitions": typed_df}
    ).values()
    records_df = loaded_df.drop(*undeclared_columns).withColumnsRenamed(
        {"start_date": "start_ts", "end_date": "stop_ts"}
    )
    staged_df = stage_payer_transitions(
        records_df.selectExpr("*", "'payer_transitions' AS source_file")
    )
    schema_changes_df = create_literal_df(
        spark, schema_changes, parse_schema("delivery:int column_name finding")
    )
    warehouse.write_all(
        {"stg_payer_transitions": staged_df, "delivery_columns": schema_changes_df}
    )
    warehouse.commit()
    return loaded_df


def load_check_reports(
    spark: SparkSession,
    source: str,
    *,
    reports: Sequence[str] = (),
    target: str | None = None,
) -> DataFrame:
    """Load JSON check reports, including third-party ones, into one table of runs and results, overwriting it.

    `reports` are paths, absolute or relative to `source`, and default to all its `.json` files. Missing reports
    are skipped with a warning. The stored table `check_runs` has every result column, not only those returned.
    """
    report_names = reports or [
        name for name in files.list_names(spark, source) if name.endswith(".json")
    ]
    paths = [
        name if name.startswith("/") or ":/" in name else f"{source}/{name}"
        for name in report_names
    ]
    existing_paths = [path for path in paths if files.exists(spark, path)]
    for path in sorted(set(paths) - set(existing_paths)):
        warnings.warn(f"The report {path} is missing and was skipped.", stacklevel=2)
    if not existing_paths:
        raise FileNotFoundError(f"There is no report to load from {source}.")
    return commit_table(
        runs_and_results(read_documents(spark, existing_paths)), "check_runs", target
    ).select(
        *"source_name start_ts end_ts count_total rule_id check_name table_name field_name violations share".split()
    )


def load_cdm_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    overwrite: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Load another site's CDM export, conforming each table to its declared schema."""
    folder = InputFolder(
        spark, source, Dialect(multiline=multiline), keep_rejected=True
    )
    table_names = [
        name
        for name in TABLE_SCHEMAS
        if name.startswith(MODEL_PREFIX) and folder.csv_path(name)
    ]
    if not table_names:
        raise FileNotFoundError(f"{source} has no CSV file of a model table.")
    loaded_tables = _load_tables(
        Warehouse.create(spark, target, overwrite), table_names, folder.table
    )
    return profile_columns(loaded_tables).selectExpr(
        "* EXCEPT (column_type, total_chars, latest)",
        "IF(column_type = 'date', CAST(latest AS DATE), NULL) AS latest_date",
    )


def load_vocabulary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    separator: str = ",",
    quote: str = '"',
    multiline: bool = True,
) -> DataFrame:
    """Load the vocabulary files, overwriting previous loads, and return summary statistics per vocabulary.

    `concept` and `concept_relationship` are required; the other vocabulary tables are loaded if present.
    """
    folder = InputFolder(
        spark, source, Dialect(separator, quote, multiline), keep_rejected=True
    )
    table_names = [
        name
        for name in VOCABULARY_SCHEMAS | CODE_MAP_SCHEMAS
        if name in ("concept", "concept_relationship") or name in folder
    ]
    loaded_tables = _load_tables(Warehouse(spark, target), table_names, folder.table)
    relationship_counts_df = aggregate(
        loaded_tables["concept_relationship"],
        ["concept_id_1 AS concept_id"],
        "count(*) AS links",
    )
    return aggregate(
        loaded_tables["concept"].join(relationship_counts_df, "concept_id", "left"),
        ["vocabulary_id"],
        "count(*) AS concepts",
        "count_if(standard_concept = 'S') AS standard_concepts",
        "count(invalid_reason) AS invalid_concepts",
        "count(DISTINCT concept_code) AS distinct_codes",
        "min(valid_start_date) AS first_valid",
        "max(valid_end_date) AS last_valid",
        "coalesce(sum(links), 0) AS links",
    )
