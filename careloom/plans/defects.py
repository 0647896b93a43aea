"""Jobs that inject known defects, verify that the checks detect them, and roll them back.

Jobs that operate on a defective model accept either a model written by `build_cdm_with_defects`, or a
raw export from which they build one first.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from careloom.defects import exercise, issues, ledgers, marking, planting
from careloom.defects.issues import Issue
from careloom.functions.sql import literal_columns
from careloom.model.build import ModelBuilder, create_partial_builder, write_model
from careloom.operators import keyed
from careloom.operators.frames import aggregate, union_all
from careloom.operators.profiles import count_rows, profile_keys
from careloom.quality.catalog import SEVERITIES, select_rules
from careloom.quality.dataset import Dataset
from careloom.quality.default_rules import build_default_rules
from careloom.quality.reports import check_and_report
from careloom.quality.suite import compare_results, run_checks
from careloom.runtime import parallel_map, scratch_space, tidy, run_concurrently
from careloom.sources import files
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import MODEL_PREFIX, RAW_SCHEMAS
from careloom.sources.warehouse import Warehouse


@tidy
def prepare_marked_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    overwrite: bool = False,
    dialect: str = "csv",
) -> DataFrame:
    """Copy a raw export as CSV, recoding and marking a few rows so that defects can be traced back to them.

    The copy is a valid source for every other job. Returns the marked rows.
    """
    tables = Inputs(spark, source, dialect=dialect).tables(*RAW_SCHEMAS)
    warehouse = Warehouse.create(spark, target, overwrite)
    if warehouse.root == files.qualify_path(spark, source):
        raise ValueError("The marked copy can't be written into its own source.")

    def write_marked_table(spec: marking.MarkerSpec) -> DataFrame:
        table_df, marked_df = marking.mark_rows(tables[spec.table], spec)
        warehouse.write_csv(spec.table, table_df)
        return marked_df.selectExpr(
            *literal_columns(raw_table=spec.file),
            f"{spec.time} AS event_ts",
            "patient",
            "encounter",
            *literal_columns(old_code=spec.old_code),
            "code AS new_code",
            "description",
            *literal_columns(rows_written=warehouse.read(spec.table).count()),
        )

    marker_specs = (marking.OBSERVATIONS, marking.MEDICATIONS)
    unchanged_tables = tables.keys() - {spec.table for spec in marker_specs}
    marked_dfs, _ = run_concurrently(
        lambda: parallel_map(write_marked_table, marker_specs),
        lambda: parallel_map(
            lambda name: warehouse.write_csv(name, tables[name]), unchanged_tables
        ),
    )
    warehouse.commit()
    return union_all(marked_dfs)


def _record_trace(
    traced_df: DataFrame, issue: Issue, spec: marking.MarkerSpec, target: str | None
) -> DataFrame:
    warehouse = Warehouse(traced_df.sparkSession, target)
    if ledgers.append_ledger(
        warehouse,
        ledgers.LINEAGE_LEDGER,
        ledgers.build_lineage_entries(issue, traced_df, spec.file),
    ):
        warehouse.commit()
    return traced_df


@tidy
def trace_marked_observations(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Trace marked raw observations to a measurement in the same visit, and append them to the lineage ledger."""
    builder = create_partial_builder(Inputs(spark, source, vocabulary, dialect=dialect))
    tables = builder.tables(
        "observations", "stg_person_ids", "stg_visits", "cdm_measurement", "concept"
    )
    return _record_trace(
        marking.trace_observations(*tables),
        issues.WRONG_DOMAIN,
        marking.OBSERVATIONS,
        target,
    )


@tidy
def trace_marked_medications(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Trace marked raw medications to their drug exposures, and append them to the lineage ledger."""
    builder = create_partial_builder(Inputs(spark, source, vocabulary, dialect=dialect))
    tables = builder.tables(
        "patient_records",
        "stg_person_ids",
        "stg_visits",
        "cdm_drug_exposure",
        "concept",
    )
    return _record_trace(
        marking.trace_medications(*tables),
        issues.NON_STANDARD_DRUG,
        marking.MEDICATIONS,
        target,
    )


def _build_with_defects(
    inputs: Inputs, target: str | None, overwrite: bool
) -> Warehouse:
    warehouse = Warehouse.create(inputs.spark, target, overwrite)
    source_tables = inputs.tables(*RAW_SCHEMAS, "concept")
    run_concurrently(
        lambda: write_model(inputs, warehouse),
        lambda: warehouse.write_all(source_tables),
    )
    with scratch_space(inputs.spark):
        exercise.inject_standard_defects(warehouse)
    warehouse.commit()
    return warehouse


def _build_defective_model(
    spark: SparkSession, source: str, vocabulary: str | None, dialect: str
) -> Warehouse:
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    if ledgers.ISSUE_LEDGER in inputs:
        return Warehouse(spark, source)
    return _build_with_defects(inputs, target=None, overwrite=False)


def build_cdm_with_defects(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    log: str | None = None,
    overwrite: bool = False,
    dialect: str = "csv",
) -> DataFrame:
    """Build the model and inject six known defects, to test a check suite at full scale.

    The raw tables, model, backups and ledgers are committed atomically.
    Returns the issue ledger, which is also written as a text log.
    """
    warehouse = _build_with_defects(
        Inputs(spark, source, vocabulary, dialect=dialect), target, overwrite
    )
    with scratch_space(spark):
        ledgers.write_log(warehouse, "Planted defects", log)
    return warehouse.read(ledgers.ISSUE_LEDGER).selectExpr(
        "issue_code", "severity", "table_name", "row_identifier"
    )


@tidy
def diagnose_defects(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Drill down from the six failing checks to the model rows and, where lineage exists, the raw encounters."""
    return exercise.diagnose_failures(
        _build_defective_model(spark, source, vocabulary, dialect)
    )


def describe_issues(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    rules: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Return each issue in the ledger with the stored rule metadata of the check expected to detect it."""
    ledger_df = _build_defective_model(spark, source, vocabulary, dialect).read(
        ledgers.ISSUE_LEDGER
    )
    return ledgers.add_rule_metadata(
        ledger_df, Inputs(spark, source, rules=rules, dialect=dialect)["check_rules"]
    )


def _get_or_create_working_copy(
    source_warehouse: Warehouse, target: str | None
) -> Warehouse:
    """Copy the model for repair, or reuse the copy from an earlier run. Its notes track the completed steps."""
    working_copy = Warehouse(source_warehouse.spark, target)
    if working_copy.root == source_warehouse.root:
        raise ValueError("The repaired copy needs a target of its own.")
    source_snapshot = [source_warehouse.root, source_warehouse.version]
    if working_copy.notes.get("copy_of") != source_snapshot:
        working_copy.adopt(source_warehouse)
        working_copy.notes = {
            **source_warehouse.notes,
            "copy_of": source_snapshot,
            "finished": [],
        }
        working_copy.commit()
    return working_copy


def check_repair_recheck(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    whole_suite: bool = True,
    dialect: str = "csv",
) -> DataFrame:
    """Roll back the defects one severity at a time in a copy of the model, running checks before and after each.

    Each check and repair step is committed as a version of `target` before the next begins, so an
    interrupted run can resume. A check step runs all default rules of its severity plus the rules for
    that severity's defects. If `whole_suite` is false, it runs only the defect rules.
    """
    working_copy = _get_or_create_working_copy(
        _build_defective_model(spark, source, vocabulary, dialect), target
    )
    issue_rules_df = issues.build_issue_rules(spark, issues.STANDARD_ISSUES)
    rules_df = issue_rules_df.drop("issue_code")
    table_names = {issue.stored_table for issue in issues.STANDARD_ISSUES}
    if whole_suite:
        table_names = working_copy.names(MODEL_PREFIX)
        rules_df = rules_df.unionByName(
            build_default_rules(spark, table_names, first_id=len(issues.ISSUES) + 1)
        )

    def run_step(severity: str, step: str) -> None:
        if step == "repair":
            exercise.repair(working_copy, [severity])
        else:
            dataset = Dataset(
                {name: working_copy.read(name) for name in table_names},
                {"concept": working_copy.read("concept")},
            )
            check_and_report(
                dataset,
                select_rules(rules_df, [severity]),
                working_copy,
                f"{severity}_{step}",
            )

    for severity, step in product(SEVERITIES, ("before", "repair", "after")):
        if f"{severity}_{step}" not in working_copy.notes["finished"]:
            with scratch_space(spark):
                run_step(severity, step)
            working_copy.notes["finished"].append(f"{severity}_{step}")
            working_copy.commit()
    before_df, after_df = (
        union_all(working_copy.read(f"{level}_{step}") for level in SEVERITIES)
        for step in ("before", "after")
    )
    fix_counts_df = aggregate(
        working_copy.read(ledgers.FIX_LEDGER), ["issue_code"], "count(*) AS ids_fixed"
    )
    return (
        issue_rules_df.join(compare_results(before_df, after_df), "rule_id")
        .join(fix_counts_df, "issue_code")
        .selectExpr(
            "issue_code",
            "severity",
            "violations_before",
            "violations_after",
            "ids_fixed",
        )
    )


@tidy
def defect_ledger_report(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    log: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Write a model's issue and fix ledgers as one readable log, and return its numbered lines.

    Given a raw export, it injects and repairs all defects first, then reports the full cycle.
    """
    warehouse = _build_defective_model(spark, source, vocabulary, dialect)
    if warehouse.root != files.qualify_path(spark, source):
        exercise.repair(warehouse, SEVERITIES)
        warehouse.commit()
    return ledgers.write_log(warehouse, "Planted defects and their fixes", log)


def _inject_and_repair_defects(
    warehouse: Warehouse,
    original: dict[str, DataFrame],
    planted: Mapping[Issue, planting.Planted],
) -> dict[str, dict[str, DataFrame]]:
    """Commit the defects, then commit a repair based on the persisted state. Returns the model tables by stage."""
    exercise.write_defects(warehouse, planted)
    warehouse.commit()
    repaired_warehouse = Warehouse(warehouse.spark, warehouse.root)
    exercise.repair(repaired_warehouse, SEVERITIES)
    repaired_warehouse.commit()
    return {
        "original": original,
        "planted": original | warehouse.read_all(MODEL_PREFIX),
        "repaired": original | repaired_warehouse.read_all(MODEL_PREFIX),
    }


def plant_duplicate_key(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    overwrite: bool = False,
    dialect: str = "csv",
) -> DataFrame:
    """Inject a duplicate measurement ID into a model, roll it back, and count the duplicate IDs at each stage."""
    issue = issues.DUPLICATE_KEY
    table, key = issue.stored_table, issue.key
    original = Inputs(spark, source, dialect=dialect).tables(table)
    warehouse = Warehouse.create(spark, target, overwrite)
    with scratch_space(spark):
        stages = _inject_and_repair_defects(
            warehouse,
            original,
            {issue: planting.inject_duplicate_key(original[table], key)},
        )
    kept_id, changed_id = (
        warehouse.read(issue.backup_table)
        .selectExpr(f"min({key})", f"max({key})")
        .first()
    )
    key_dfs = (
        tables[table].selectExpr(*literal_columns(label=stage), f"{key} AS value")
        for stage, tables in stages.items()
    )
    return profile_keys(union_all(key_dfs)).selectExpr(
        "label AS stage",
        *literal_columns(kept_id=kept_id, changed_id=changed_id),
        "row_count",
        "distinct_values AS distinct_ids",
        "repeated_values AS repeated_ids",
    )


@tidy
def plant_missing_persons(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    overwrite: bool = False,
    without_procedures: int = 8,
    without_eras: int = 1,
    dialect: str = "csv",
) -> DataFrame:
    """Delete some persons' procedures and eras, restore them, and run the completeness checks at each stage."""
    person_counts = {
        issues.MISSING_PROCEDURES: without_procedures,
        issues.MISSING_ERAS: without_eras,
    }
    affected_tables = [issue.stored_table for issue in person_counts]
    warehouse = Warehouse.create(spark, target, overwrite)
    tables_to_write = {
        *affected_tables,
        "cdm_condition_occurrence",
        "stg_person_ids",
        "stg_encounter_context",
        "standard_code_map",
    }
    with scratch_space(spark):
        ModelBuilder(
            Inputs(spark, source, vocabulary, dialect=dialect),
            warehouse,
            tables_to_write,
        ).tables(*affected_tables)
        original = warehouse.read_all(MODEL_PREFIX) | {
            "cdm_person": warehouse.read("stg_person_ids")
        }
        injected_defects = {
            issue: planting.inject_missing_persons(original[issue.stored_table], count)
            for issue, count in person_counts.items()
        }
        stages = _inject_and_repair_defects(warehouse, original, injected_defects)
    rules_df = issues.build_issue_rules(spark, list(person_counts))

    def run_stage_checks(stage: str) -> DataFrame:
        return (
            run_checks(Dataset(stages[stage]), rules_df)
            .join(rules_df.select("rule_id", "issue_code"), "rule_id")
            .join(
                count_rows({table: stages[stage][table] for table in affected_tables}),
                "table_name",
            )
            .selectExpr(
                "issue_code", *literal_columns(stage=stage), "row_count", "violations"
            )
        )

    return union_all(parallel_map(run_stage_checks, stages))


def restore_table(
    spark: SparkSession,
    source: str,
    *,
    table: str,
    key: str,
    backup: str,
    delete_list: str,
    stage: str = "restore",
) -> DataFrame:
    """Roll back a bad load in the warehouse at `source`, and return the restored table.

    The `backup` table holds keys with their previous values, including nulls, and `delete_list` holds
    the keys of the rows that the load inserted. Each key is recorded in the fix ledger. The restore is
    idempotent: once committed, it is not applied again.
    """
    warehouse = Warehouse(spark, source)
    if warehouse.notes.get("restored") == warehouse.folders_in_use(
        table, backup, delete_list
    ):
        return warehouse.read(table)
    backup_df = warehouse.read(backup)
    delete_keys_df = warehouse.read(delete_list)
    metadata = {
        "stage": stage,
        "issue_code": "bad_load",
        "table": table.removeprefix(MODEL_PREFIX),
    }
    updates_df = ledgers.build_fix_entries(
        backup_df, key, summary=issues.RollbackStrategy.RESTORE_FIELD.value, **metadata
    )
    deletes_df = ledgers.build_fix_entries(
        delete_keys_df,
        key,
        summary=issues.RollbackStrategy.DELETE_ROWS.value,
        **metadata,
    )
    with scratch_space(spark):
        run_concurrently(
            lambda: warehouse.write(
                table,
                keyed.update_and_delete(
                    warehouse.read(table), backup_df, delete_keys_df, key
                ),
            ),
            lambda: ledgers.append_ledger(
                warehouse, ledgers.FIX_LEDGER, updates_df.union(deletes_df)
            ),
        )
    warehouse.notes["restored"] = warehouse.folders_in_use(table, backup, delete_list)
    warehouse.commit()
    return warehouse.read(table)
