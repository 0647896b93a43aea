"""Inject, diagnose and repair defects in a stored model.

Committing is left to the caller, so that a table, its backup and its ledger entries become visible together.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.defects import issues, ledgers, marking, planting
from careloom.defects.issues import Issue, RollbackStrategy
from careloom.defects.planting import Planted
from careloom.functions.sql import literal_columns, literal
from careloom.operators import keyed
from careloom.operators.frames import aggregate_for_join, union_all
from careloom.operators.intervals import flag_overlaps
from careloom.quality import faults
from careloom.quality.dataset import PERSON, VISIT
from careloom.quality.violations import flag_outside_visit, get_candidate_visit_bounds
from careloom.runtime import parallel_map, run_concurrently
from careloom.sources.warehouse import Warehouse

_OPEN_ISSUES = "open_issues"


def _group_by_table(selected_issues: Iterable[Issue]) -> list[list[Issue]]:
    groups: dict[str, list[Issue]] = {}
    for issue in selected_issues:
        groups.setdefault(issue.table, []).append(issue)
    return list(groups.values())


def _read_backup_keys(warehouse: Warehouse, table_issues: Sequence[Issue]) -> DataFrame:
    return union_all(
        warehouse.read(issue.backup_table).select(issue.key) for issue in table_issues
    )


def write_defects(
    warehouse: Warehouse,
    planted: Mapping[Issue, Planted],
    *,
    in_stored_tables: bool = False,
) -> None:
    """Write the last version of each modified table, along with the backups and issue ledger entries.

    Set `in_stored_tables` if the defects were injected by key into this warehouse's own tables. Files that
    contain none of the affected keys are then not rewritten.
    """
    backups = warehouse.write_all(
        {issue.backup_table: defect.backup for issue, defect in planted.items()}
    )

    def write_table(table_issues: Sequence[Issue]) -> None:
        name = table_issues[-1].stored_table
        key = table_issues[-1].key
        table = planted[table_issues[-1]].table
        if in_stored_tables:
            affected_keys = _read_backup_keys(warehouse, table_issues)
            changed_rows = keyed.filter_by_keys(table, affected_keys, key)
            warehouse.rewrite_keys(
                name,
                affected_keys,
                lambda df: keyed.delete_rows(df, affected_keys, key).unionByName(
                    changed_rows
                ),
            )
        else:
            warehouse.write(name, table)

    parallel_map(write_table, _group_by_table(planted))
    entries = union_all(
        ledgers.build_issue_entries(issue, backups[issue.backup_table])
        for issue in planted
    )
    ledgers.append_ledger(warehouse, ledgers.ISSUE_LEDGER, entries)
    warehouse.notes[_OPEN_ISSUES] = [
        *warehouse.notes.get(_OPEN_ISSUES, []),
        *(issue.code for issue in planted),
    ]


def inject_standard_defects(warehouse: Warehouse) -> None:
    """Inject the six standard defects into a stored build, which must include its raw and concept tables."""
    read = warehouse.read
    staging_tables = (read("stg_person_ids"), read("stg_visits"))
    concept = read("concept")
    lineage_entries: dict[Issue, DataFrame] = {}

    def inject_measurement_defects() -> dict[Issue, Planted]:
        issue = issues.WRONG_DOMAIN
        table = read("cdm_measurement")
        traced = marking.trace_observations(
            read("observations"), *staging_tables, table, concept
        )
        lineage_entries[issue] = ledgers.build_lineage_entries(
            issue, traced, marking.OBSERVATIONS.file
        )
        return {
            issue: planting.inject_wrong_concept(table, traced, issue.key, issue.field)
        }

    def inject_exposure_defects() -> dict[Issue, Planted]:
        issue = issues.NON_STANDARD_DRUG
        date_issue = issues.END_BEFORE_START
        table = read("cdm_drug_exposure")
        traced = marking.trace_medications(
            read("patient_records"), *staging_tables, table, concept
        )
        lineage_entries[issue] = ledgers.build_lineage_entries(
            issue, traced, marking.MEDICATIONS.file
        )
        concept_defect = planting.inject_wrong_concept(
            table, traced, issue.key, issue.field
        )
        date_defect = planting.plant_end_before_start(
            concept_defect.table,
            date_issue.key,
            date_issue.field,
            date_issue.other_field,
        )
        return {issue: concept_defect, date_issue: date_defect}

    def inject_visit_defects() -> dict[Issue, Planted]:
        issue = issues.MISSING_VISIT_END
        date_issue = issues.OUTSIDE_VISIT
        null_defect = planting.inject_null(
            read(issue.stored_table), issue.key, issue.field
        )
        date_defect = planting.inject_date_outside_visit(
            read(date_issue.stored_table),
            date_issue.key,
            date_issue.field,
            null_defect.table,
        )
        return {issue: null_defect, date_issue: date_defect}

    def inject_period_defects() -> dict[Issue, Planted]:
        issue = issues.OVERLAPPING_PERIOD
        return {
            issue: planting.inject_period_overlap(read(issue.stored_table), issue.key)
        }

    groups = run_concurrently(
        inject_measurement_defects,
        inject_exposure_defects,
        inject_visit_defects,
        inject_period_defects,
    )
    defects = {issue: defect for group in groups for issue, defect in group.items()}
    run_concurrently(
        lambda: write_defects(warehouse, defects, in_stored_tables=True),
        lambda: ledgers.append_ledger(
            warehouse, ledgers.LINEAGE_LEDGER, union_all(lineage_entries.values())
        ),
        lambda: warehouse.write(
            ledgers.FIX_LEDGER, ledgers.read_ledger(warehouse, ledgers.FIX_LEDGER)
        ),
    )


def undo(issue: Issue, table: DataFrame, backup: DataFrame) -> DataFrame:
    """Return the table with the defect rolled back. This operation is idempotent."""
    match issue.undo:
        case RollbackStrategy.RESTORE_FIELD:
            original_values = backup.selectExpr(
                issue.key, issue.other_field or issue.field
            ).distinct()
            return keyed.update_rows(table, original_values, issue.key)
        case RollbackStrategy.RESTORE_ROWS:
            return keyed.replace_rows(table, backup, issue.key)
        case RollbackStrategy.DELETE_ROWS:
            return keyed.delete_rows(table, backup, issue.key)
        case RollbackStrategy.REINSERT_ROWS:
            return keyed.insert_missing(table, backup, issue.key)


def repair(warehouse: Warehouse, severities: Sequence[str]) -> None:
    """Roll back open defects of the given severities from their stored backups, and record each fix.

    Defects that were already rolled back are skipped, so rerunning a stage is a no-op.
    """
    open_codes = warehouse.notes.get(_OPEN_ISSUES, [])
    issues_to_fix = [
        issue
        for issue in issues.ISSUES
        if issue.code in open_codes and issue.severity in severities
    ]
    if not issues_to_fix:
        return

    def repair_table(table_issues: Sequence[Issue]) -> None:
        def roll_back(df: DataFrame) -> DataFrame:
            for issue in table_issues:
                df = undo(issue, df, warehouse.read(issue.backup_table))
            return df

        warehouse.rewrite_keys(
            table_issues[0].stored_table,
            _read_backup_keys(warehouse, table_issues),
            roll_back,
        )

    fixes = []
    for issue in issues_to_fix:
        backup = warehouse.read(issue.backup_table)
        id_column = (
            issue.key
            if issue.undo is RollbackStrategy.DELETE_ROWS
            else issue.identifier
        )
        fixes.append(
            ledgers.build_fix_entries(
                backup,
                id_column,
                stage=issue.severity,
                issue_code=issue.code,
                table=issue.table,
                summary=issue.undo.value,
            )
        )
    run_concurrently(
        lambda: parallel_map(repair_table, _group_by_table(issues_to_fix)),
        lambda: ledgers.append_ledger(warehouse, ledgers.FIX_LEDGER, union_all(fixes)),
    )
    warehouse.notes[_OPEN_ISSUES] = [
        code
        for code in open_codes
        if code not in {issue.code for issue in issues_to_fix}
    ]


def _get_lineage_rows(warehouse: Warehouse, issue: Issue) -> DataFrame:
    """Return the rows listed for an issue in the lineage ledger, with their raw encounter and current concept."""
    lineage = ledgers.read_ledger(warehouse, ledgers.LINEAGE_LEDGER).filter(
        f"issue_code = {literal(issue.code)}"
    )
    raw_encounters = aggregate_for_join(
        lineage, ["cdm_row_id"], "min(raw_encounter) AS raw_encounter"
    )
    rows = warehouse.read(issue.stored_table).join(
        raw_encounters, expr(f"{issue.key} = cdm_row_id")
    )
    return rows.join(
        warehouse.read("concept"), expr(f"{issue.field} = concept_id"), "left"
    )


def find_violating_rows(warehouse: Warehouse, issue: Issue) -> DataFrame:
    """Return the rows that violate a standard issue's check.

    Concept checks return only traced rows; other checks also return pre-existing violations.
    """
    table = warehouse.read(issue.stored_table)
    match issue.check:
        case "isRequired":
            return table.filter(f"{issue.field} IS NULL")
        case "measurePeriodOverlap":
            return flag_overlaps(
                table, "person_id", issue.field, issue.other_field
            ).filter("overlaps")
        case "fkDomain":
            return _get_lineage_rows(warehouse, issue).filter(
                f"domain_id != {literal(issue.expected)}"
            )
        case "isStandardValidConcept":
            return _get_lineage_rows(warehouse, issue).filter(
                f"{faults.concept_violation_expr(issue.field)} IS NOT NULL"
            )
        case "withinVisitDates":
            visits = get_candidate_visit_bounds(
                table, issue.field, warehouse.read(VISIT)
            )
            return flag_outside_visit(table, issue.field, visits).filter(
                "outside_visit"
            )
        case "plausibleStartBeforeEnd":
            return table.filter(faults.later_than_expr(issue.field, issue.other_field))
    raise ValueError(f"{issue.code} isn't one of the standard issues.")


def diagnose_failures(warehouse: Warehouse) -> DataFrame:
    """Return the IDs that fail each of the six standard checks, with their patient and a flag for injected defects."""
    detail_columns = ("concept_id", "concept_name", "raw_encounter")
    join_keys = ["issue_code", "row_identifier"]

    def select_violations(issue: Issue) -> DataFrame:
        rows = find_violating_rows(warehouse, issue)
        return rows.selectExpr(
            *literal_columns(issue_code=issue.code),
            f"{issue.identifier} AS row_id",
            f"{ledgers.row_identifier(issue.identifier)} AS row_identifier",
            "person_id",
            *(
                name if name in rows.columns else f"NULL AS {name}"
                for name in detail_columns
            ),
        )

    patients = aggregate_for_join(
        warehouse.read(PERSON),
        ["person_id"],
        "min(person_source_value) AS person_source_value",
    )
    injected = aggregate_for_join(
        warehouse.read(ledgers.ISSUE_LEDGER), join_keys, "TRUE AS planted"
    )
    return (
        union_all(map(select_violations, issues.STANDARD_ISSUES))
        .distinct()
        .join(patients, "person_id", "left")
        .join(injected, join_keys, "left")
        .selectExpr(
            "issue_code",
            "row_id",
            "person_source_value",
            "planted IS TRUE AS planted",
            *detail_columns,
        )
    )
