"""Tests for defect injection, detection and repair."""

import json

import pytest

from careloom.defects import exercise, issues, ledgers, marking, planting
from careloom.model.build import write_model
from careloom.plans import defects
from careloom.quality.catalog import SEVERITIES
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import RAW_SCHEMAS
from careloom.sources.warehouse import Warehouse
from careloom.statements import StatementRegistry
from tests.support import (
    assert_equals_sql,
    to_multiset,
    connect_duckdb,
    day,
    make_df,
    local_path,
    rows,
    write_tables,
)

STATEMENTS = StatementRegistry()


@pytest.fixture(scope="module")
def defective(spark, rough, tmp_path_factory) -> Warehouse:
    target = str(tmp_path_factory.mktemp("defective"))
    injected_df = defects.build_cdm_with_defects(spark, rough, target=target)
    assert_equals_sql(injected_df, STATEMENTS["build_cdm_with_defects"], rough)
    return Warehouse(spark, target)


@pytest.fixture(scope="module")
def repaired(spark, rough, defective, tmp_path_factory) -> Warehouse:
    """Return a repaired copy of the warehouse, from a run interrupted after its first stage and then resumed."""
    target = str(tmp_path_factory.mktemp("repaired"))
    original_repair = exercise.repair

    def interrupt_after_fatal_stage(warehouse, severities):
        original_repair(warehouse, severities)
        if severities != ["fatal"]:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exercise, "repair", interrupt_after_fatal_stage)
        defects.check_repair_recheck(spark, defective.root, target=target)
    assert {"fatal_before", "fatal_after", "convention_before"} <= set(
        Warehouse(spark, target).names()
    )
    result_df = defects.check_repair_recheck(spark, defective.root, target=target)
    assert_equals_sql(result_df, STATEMENTS["check_repair_recheck"], rough)
    return Warehouse(spark, target)


def test_defective_build_includes_raw_tables_backups_ledgers_and_log(defective):
    assert {
        *RAW_SCHEMAS,
        *ledgers.LEDGERS,
        *(issue.backup_table for issue in issues.STANDARD_ISSUES),
    } <= set(defective.names())
    assert defective.version == 1
    assert defective.read(ledgers.FIX_LEDGER).isEmpty()
    log = local_path(defective.report_path("defects.log")).read_text()
    assert log.startswith("Planted defects\nLocation: ") and log.endswith(
        "\n[Fixes]\nNone\n"
    )


def test_injection_reuses_unaffected_files(defective):
    assert len(defective.folders_in_use("cdm_observation")) == 2


def test_diagnosis_finds_injected_and_preexisting_defects(spark, rough, defective):
    assert_equals_sql(
        defects.diagnose_defects(spark, defective.root),
        STATEMENTS["diagnose_defects"],
        rough,
    )


def test_repair_matches_clean_build_and_leaves_source_defective(
    spark, rough, defective, repaired
):
    clean_warehouse = Warehouse(spark)
    write_model(Inputs(spark, rough), clean_warehouse)
    for table in {issue.stored_table for issue in issues.STANDARD_ISSUES}:
        clean_rows = to_multiset(clean_warehouse.read(table))
        assert to_multiset(repaired.read(table)) == clean_rows
        assert to_multiset(Warehouse(spark, defective.root).read(table)) != clean_rows


def test_every_repair_stage_writes_before_and_after_reports(rough, repaired):
    rule_ids = {
        issue.code: rule_id
        for rule_id, issue in enumerate(issues.STANDARD_ISSUES, start=1)
    }
    for code, severity, before, after, _ in (
        connect_duckdb(rough).sql(STATEMENTS["check_repair_recheck"]).fetchall()
    ):
        for phase, expected in (("before", before), ("after", after)):
            report = json.loads(
                local_path(repaired.report_path(f"{severity}_{phase}.json")).read_text()
            )
            violation_counts = {
                result["checkId"]: result["numViolatedRows"]
                for result in report["CheckResults"]
            }
            assert violation_counts[rule_ids[code]] == expected
            assert len(violation_counts) > 100 and {
                result["severity"] for result in report["CheckResults"]
            } == {severity}


def test_describe_issues_uses_matching_rule_with_lowest_id(spark, defective, tmp_path):
    rules = rows(
        "rule_id check_name severity check_level category",
        (9, "isRequired", "fatal", "TABLE", "later"),
        (2, "isRequired", "fatal", "FIELD", "conformance"),
        (3, "measurePeriodOverlap", "fatal", "TABLE", "plausibility"),
        (1, "fkDomain", "fatal", "FIELD", "of another severity"),
    )
    issues_df = defects.describe_issues(
        spark, defective.root, rules=write_tables(tmp_path, check_rules=rules)
    )
    ledger_cols = ["issue_code", "row_identifier", "severity", "table_name"]
    assert to_multiset(issues_df.select(ledger_cols)) == to_multiset(
        defective.read(ledgers.ISSUE_LEDGER).select(ledger_cols)
    )
    issue_types = to_multiset(issues_df.drop(*ledger_cols).distinct())
    assert len({issue_type[-1] for issue_type in issue_types if issue_type[-1]}) == len(
        issue_types
    )
    assert {issue_type[:-1] for issue_type in issue_types} == {
        ("MEASUREMENT_CONCEPT_ID", "fkDomain", None, None),
        ("DRUG_CONCEPT_ID", "isStandardValidConcept", None, None),
        ("VISIT_END_DATE", "isRequired", "FIELD", "conformance"),
        (None, "measureObservationPeriodOverlap", "TABLE", "plausibility"),
        ("OBSERVATION_DATE", "withinVisitDates", None, None),
        ("DRUG_EXPOSURE_END_DATE", "plausibleStartBeforeEnd", None, None),
    }
    assert Warehouse(spark, defective.root).version == 1


def test_inject_date_outside_visit_sets_null_when_visit_end_is_null(spark):
    events_df = make_df(
        spark,
        "row_id visit_occurrence_id event_date",
        [(1, 9, day(1)), (2, 1, day(1)), (3, 2, day(1))],
    )
    visits_df = make_df(
        spark,
        "visit_occurrence_id visit_end_date",
        [(1, None), (2, day(5)), (2, day(5))],
    )
    injection = planting.inject_date_outside_visit(
        events_df, "row_id", "event_date", visits_df, count=2
    )
    assert to_multiset(injection.table) == to_multiset(
        [(1, 9, day(1)), (2, 1, None), (3, 2, day(35))]
    )


def test_repair_is_idempotent(spark, repaired):
    reopened_warehouse = Warehouse(spark, repaired.root)
    exercise.repair(reopened_warehouse, SEVERITIES)
    assert reopened_warehouse.folders_in_use() == repaired.folders_in_use()


def test_log_lists_issues_and_fixes_in_order(spark, rough, repaired, tmp_path):
    report_df = defects.defect_ledger_report(
        spark, repaired.root, log=str(tmp_path / "log.txt")
    )
    assert_equals_sql(report_df.drop("line"), STATEMENTS["ledger_order"], rough)
    entries = sorted(report_df.collect())
    assert all(
        row.line.startswith(f"{row.severity} {row.issue_code} {row.row_identifier} - ")
        for row in entries
    )
    sections = {
        section: [row.line for row in entries if row.section == section]
        for section in ("Issues", "Fixes")
    }
    log_lines = (tmp_path / "log.txt").read_text().splitlines()
    assert log_lines[3:] == [
        "",
        "[Issues]",
        *sections["Issues"],
        "",
        "[Fixes]",
        *sections["Fixes"],
    ]


def test_failed_injection_commits_no_tables(spark, small, tmp_path, monkeypatch):
    def raise_insufficient_rows(*_):
        raise planting.InsufficientRowsError("made up")

    monkeypatch.setattr(planting, "plant_end_before_start", raise_insufficient_rows)
    with pytest.raises(planting.InsufficientRowsError):
        defects.build_cdm_with_defects(spark, small, target=str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).names() == []


def test_injection_raises_on_insufficient_rows(spark):
    df = make_df(
        spark, "row_id person_id end_date", [(1, 1, None), (1, 1, None), (2, 1, None)]
    )
    for inject in (
        lambda: planting.inject_null(df, "row_id", "end_date"),
        lambda: planting.inject_period_overlap(df, "row_id"),
        lambda: planting.inject_duplicate_key(df, "row_id"),
        lambda: planting.inject_missing_persons(df, 2),
    ):
        with pytest.raises(planting.InsufficientRowsError):
            inject()


def test_duplicate_key_is_repaired_from_backup(spark, small, tmp_path):
    defects.plant_duplicate_key(spark, small, target=str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.read("cdm_measurement")
        .exceptAll(Inputs(spark, small)["cdm_measurement"])
        .isEmpty()
    )
    row_ids = [
        to_multiset(warehouse.read(ledger).select("row_identifier"))
        for ledger in (ledgers.ISSUE_LEDGER, ledgers.FIX_LEDGER)
    ]
    assert row_ids[0] == row_ids[1] and len(row_ids[0]) == 2


def test_update_first_rows_respects_limit_with_duplicate_rows(spark):
    df = make_df(
        spark,
        "code step:int",
        [("a", 1)] * 3 + [("a", None), ("a", 0), ("b", 1), (None, 1)],
    )
    result_df, changed_df = marking.update_first_rows(
        df, "code = 'a'", ["step"], 3, {"code": "z"}
    )
    assert to_multiset(changed_df) == to_multiset([("z", 0), ("z", 1), ("z", 1)])
    assert to_multiset(result_df) == to_multiset(changed_df) + to_multiset(
        [("a", 1), ("a", None), ("b", 1), (None, 1)]
    )


def test_marked_export_changes_only_marked_rows(spark, small, tmp_path):
    defects.prepare_marked_export(spark, small, target=str(tmp_path))
    source = Inputs(spark, small)
    export = Inputs(spark, str(tmp_path))
    for name in RAW_SCHEMAS:
        before = to_multiset(source[name].replace("", None))
        after = to_multiset(export[name])
        expected_changes = {"observations": 8, "patient_records": 6}.get(name, 0)
        assert (after - before).total() == (before - after).total() == expected_changes
    with pytest.raises(FileExistsError):
        defects.prepare_marked_export(spark, small, target=str(tmp_path))


def test_append_ledger_creates_appends_and_skips_empty_writes(spark):
    warehouse = Warehouse(spark)
    entries_df = make_df(spark, "issue_code", [("first",)])
    assert not ledgers.append_ledger(
        warehouse, ledgers.LINEAGE_LEDGER, entries_df.limit(0)
    )
    assert warehouse.names() == []
    for _ in range(2):
        ledgers.append_ledger(warehouse, ledgers.LINEAGE_LEDGER, entries_df)
    assert warehouse.read(ledgers.LINEAGE_LEDGER).count() == 2


def test_restore_table_restores_nulls_and_is_idempotent(spark):
    warehouse = Warehouse(spark)
    warehouse.write_all(
        {
            "damaged": make_df(
                spark,
                "row_id end_date",
                zip([1, 2, 3, 4, None], map(day, [9, 9, 3, 4, 5])),
            ),
            "backup": make_df(spark, "row_id end_date", [(1, day(1)), (2, None)]),
            "inserted": make_df(spark, "row_id", [(4,)]),
        }
    )
    warehouse.commit()
    for _ in range(2):
        restored_df = defects.restore_table(
            spark,
            warehouse.root,
            table="damaged",
            key="row_id",
            backup="backup",
            delete_list="inserted",
        )
        assert to_multiset(restored_df) == to_multiset(
            [(1, day(1)), (2, None), (3, day(3)), (None, day(5))]
        )
    fixes_df = (
        Warehouse(spark, warehouse.root)
        .read(ledgers.FIX_LEDGER)
        .filter("applied_timestamp IS NOT NULL")
    )
    assert to_multiset(fixes_df.select("stage", "row_identifier")) == to_multiset(
        ("restore", f"row_id={key}") for key in (1, 2, 4)
    )
