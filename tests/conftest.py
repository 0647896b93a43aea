"""Fixtures shared by all tests."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from careloom.session import local_settings, start_session
from careloom.sources.schemas import TABLE_SCHEMAS, RULE_TABLES
from tests.support import connect_duckdb, sample_data_path

# Columns that are never null in the sample data; all others are nullable.
_NON_NULL_COLUMNS = {
    "patients": "id",
    "encounters": "id patient received_on",
    "observations": "patient received_on",
    "patient_records": "patient received_on source_file",
    "registries": "id source_file",
    "concept": "concept_id concept_code concept_class_id domain_id vocabulary_id valid_start_date valid_end_date",
    "concept_relationship": "concept_id_1 concept_id_2 relationship_id valid_start_date valid_end_date",
    **dict.fromkeys(
        RULE_TABLES,
        "rule_id check_name check_level severity category table_name threshold blocking",
    ),
}
_TABLES_WITHOUT_DUPLICATES = {
    "encounters",
    "registries",
    "concept",
    "concept_relationship",
    *RULE_TABLES,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Shared local session with one task retry, cross joins disabled, and a time zone that must not affect results."""
    session = start_session(
        "local[*, 2]",
        {
            **local_settings(cores=8, memory="3g"),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the smallest sample dataset."""
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def rough(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the medium sample with injected nulls, duplicates and skew (one person has a third of the rows)."""
    source = sample_data_path("sf0.01")
    output_dir = tmp_path_factory.mktemp("rough")
    conn = connect_duckdb(source)
    hot_keys = {
        "patient": "(SELECT max(id) FROM patients)",
        "person_id": "(SELECT max(person_id) FROM cdm_person)",
    }
    for name in (
        name for name in TABLE_SCHEMAS if Path(source, f"{name}.parquet").exists()
    ):
        select_exprs = []
        for column in conn.table(name).columns:
            expr = column
            if column in hot_keys and name != "cdm_person":
                expr = f"if(hash(t, 'hot') % 3 = 0, {hot_keys[column]}, {column})"
            if column not in _NON_NULL_COLUMNS.get(name, "").split():
                expr = f"if(hash(t::VARCHAR || '{column}') % 30 = 0, NULL, {expr})"
            select_exprs.append(f"{expr} AS {column}")
        query = f"SELECT {', '.join(select_exprs)} FROM {name} AS t"
        if name not in _TABLES_WITHOUT_DUPLICATES:
            query += f" UNION ALL {query} WHERE hash(t, 'again') % 15 = 0"
        conn.sql(query).write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)
