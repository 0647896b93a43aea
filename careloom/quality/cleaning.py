"""The write-audit-publish quality gate and its remediation steps: row quarantine and concept standardization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from careloom.functions.sql import quoted
from careloom.model.concepts import UNMAPPED
from careloom.model.vocabulary import get_valid_relationships
from careloom.operators.frames import aggregate
from careloom.operators.joins import KeySample, lookup_join
from careloom.quality.dataset import Dataset
from careloom.quality.suite import get_blocking_failures, run_checks
from careloom.quality.watching import WatchingWriter
from careloom.runtime import parallel_map, materialize
from careloom.sources.warehouse import Warehouse

# Checks that can always be satisfied by dropping rows.
GATE_CHECKS = ("isRequired", "isPrimaryKey")


def write_audit_publish(
    tables: Mapping[str, DataFrame],
    rules: DataFrame,
    target: str,
    *,
    screen_first: bool = False,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the tables uncommitted, audit them, and publish them in one commit unless a blocking rule fails.

    Each table is computed once. Row-level rules are evaluated during the write and the rest on the written
    files, so the published data matches the audited data even if a source changes mid-run. `screen_first` adds
    a pre-write audit, which avoids a wasted write for stored tables that are likely to be rejected.

    Returns the audit results and the published tables (empty if rejected). After a rejection, readers still
    see the target's previous state, and no version references the rejected files.
    """
    if screen_first:
        results = materialize(run_checks(Dataset(tables), rules))
        if not get_blocking_failures(results).isEmpty():
            return results, {}
    warehouse = Warehouse(rules.sparkSession, target)
    writer = WatchingWriter(warehouse, rules, tables)
    written_tables = dict(
        zip(tables, parallel_map(lambda name: writer.write(name, tables[name]), tables))
    )
    results = materialize(
        run_checks(Dataset(written_tables), rules, known=writer.counts)
    )
    if not get_blocking_failures(results).isEmpty():
        return results, {}
    warehouse.commit()
    return results, written_tables


def quarantine_invalid_rows(
    df: DataFrame, rules: Sequence[Row]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that pass its gate rules and quarantined rows with failed rule ids in `broken_rules`.

    All rows with a duplicate key are quarantined, since there is no way to tell which one is correct.
    """
    flagged_df = df
    rule_id_exprs = []
    sample = KeySample(df, *{rule.field_name for rule in rules})
    for index, rule in enumerate(rules):
        field = quoted(rule.field_name)
        violation_expr = f"{field} IS NULL"
        if rule.check_name == "isPrimaryKey":
            violation_expr = f"_is_repeated_{index}"
            duplicates = materialize(
                aggregate(df, [field], f"count(*) > 1 AS {violation_expr}").filter(
                    violation_expr
                )
            )
            flagged_df = lookup_join(
                flagged_df, duplicates, [rule.field_name], "left", sample=sample
            )
        rule_id_exprs.append(f"IF({violation_expr}, {rule.rule_id}L, NULL)")
    failed_rules_expr = f"array_compact(CAST(array({', '.join(rule_id_exprs)}) AS ARRAY<BIGINT>)) AS broken_rules"
    flagged_df = flagged_df.selectExpr(*map(quoted, df.columns), failed_rules_expr)
    return flagged_df.filter("size(broken_rules) = 0").drop(
        "broken_rules"
    ), flagged_df.filter("size(broken_rules) > 0")


def get_standard_replacements(
    concept: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return the standard `replacement` for each `concept_id` that has one.

    A valid standard concept maps to itself. Any other gets the lowest valid standard concept id that it maps to.
    """
    standard_df = concept.filter(
        "standard_concept = 'S' AND invalid_reason IS NULL"
    ).selectExpr("concept_id AS replacement")
    mapped_df = (
        get_valid_relationships(relationships, "Maps to")
        .toDF("concept_id", "replacement")
        .join(standard_df, "replacement")
    )
    candidates = standard_df.selectExpr(
        "replacement AS concept_id", "replacement"
    ).unionByName(mapped_df)
    self_mapping_expr = "max(IF(replacement = concept_id, replacement, NULL))"
    return aggregate(
        candidates,
        ["concept_id"],
        f"coalesce({self_mapping_expr}, min(replacement)) AS replacement",
    )


def standardize_concepts(
    df: DataFrame, field: str, replacements: DataFrame
) -> DataFrame:
    """Map a concept column to its standard replacements, defaulting to 0. Null and 0 are left unchanged."""
    name = quoted(field)
    standardized_expr = f"IF({name} != {UNMAPPED}, coalesce(_replacement, {UNMAPPED}), {name}) AS {name}"
    lookup = replacements.selectExpr(
        f"concept_id AS {name}", "replacement AS _replacement"
    )
    return lookup_join(df, lookup, [field], "left").selectExpr(
        *(
            standardized_expr if column == field else quoted(column)
            for column in df.columns
        )
    )
