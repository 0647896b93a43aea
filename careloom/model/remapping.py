"""Apply site-specific code mappings to a stored build without reprocessing the raw export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns
from careloom.model.build import (
    MODEL_TABLES,
    STAGING_TABLES,
    ModelBuilder,
    make_person_bucketed_writer,
    dependents_of,
    derive_table,
)
from careloom.model.vocabulary import with_site_entries
from careloom.operators.frames import aggregate, union_all
from careloom.operators.joins import null_safe_join
from careloom.runtime import scratch_space
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import (
    CODE_MAP_SCHEMAS,
    VOCABULARY_SCHEMAS,
    conform_to_schema,
)
from careloom.sources.warehouse import Warehouse

SITE_MAP = "source_to_concept_map"
# Table of mapping entries applied after the initial build.
APPLIED_ENTRIES = "applied_site_entries"

_STORED_TABLES = (*STAGING_TABLES, *MODEL_TABLES)


def remap_model(inputs: Inputs, warehouse: Warehouse, entries: DataFrame) -> list[str]:
    """Add `entries` to both code maps, rebuild the downstream tables, and return their names.

    `inputs` must provide the vocabulary used for the original build. Entries already in `inputs` or previously
    applied are skipped, and nothing is written if none remain. This function does not commit.
    """
    if missing := [name for name in _STORED_TABLES if name not in warehouse]:
        raise FileNotFoundError(
            f"{warehouse.root} is no whole build; it lacks {missing[0]}."
        )
    new_entries = conform_to_schema(entries, VOCABULARY_SCHEMAS[SITE_MAP])
    for existing_entries in filter(
        None, [inputs.optional(SITE_MAP), *warehouse.read_all(APPLIED_ENTRIES).values()]
    ):
        new_entries = null_safe_join(
            new_entries, existing_entries, new_entries.columns, "left_anti"
        )
    if new_entries.isEmpty():
        return []
    warehouse.append(APPLIED_ENTRIES, new_entries)

    stale_tables = [name for name in _STORED_TABLES if name in dependents_of(SITE_MAP)]
    prebuilt = {
        name: warehouse.read(name)
        for name in _STORED_TABLES
        if name not in stale_tables
    }
    for name in CODE_MAP_SCHEMAS:
        prebuilt[name] = with_site_entries(
            derive_table(inputs, name),
            inputs["concept"],
            warehouse.read(APPLIED_ENTRIES),
            name,
        )
    persons = warehouse.read_bucketed("cdm_person")
    writer = make_person_bucketed_writer(warehouse, persons and persons.layout.buckets)
    with scratch_space(inputs.spark):
        ModelBuilder(
            inputs, warehouse, stale_tables, given=prebuilt, write_model_table=writer
        ).tables(*stale_tables)
    return stale_tables


def diff_concept_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `rows_before` and `rows_after` for each `table_name` and primary `concept_id` whose row count changed."""

    def select_concepts(table_name: str, df: DataFrame, is_new: bool) -> DataFrame:
        concept_column = next(
            name for name in df.columns if name.endswith("concept_id")
        )
        return df.selectExpr(
            *literal_columns(table_name=table_name, is_new=is_new),
            f"{concept_column} AS concept_id",
        )

    combined = union_all(
        select_concepts(*item, tables is after)
        for tables in (before, after)
        for item in tables.items()
    )
    count_exprs = (
        "count_if(NOT is_new) AS rows_before",
        "count_if(is_new) AS rows_after",
    )
    return aggregate(combined, ["table_name", "concept_id"], *count_exprs).filter(
        "rows_before != rows_after"
    )
