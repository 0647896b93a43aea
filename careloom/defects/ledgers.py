"""Append-only ledgers of injected defects, their lineage and their fixes."""

from datetime import datetime

from pyspark.sql import DataFrame

from careloom.defects.issues import ISSUES, Issue
from careloom.functions.sql import literal_columns, literal, recode
from careloom.operators.frames import aggregate, create_literal_df
from careloom.operators.numbering import number_within_groups
from careloom.quality.catalog import CHECKS, SEVERITIES
from careloom.runtime import new_scratch_path, utc_now
from careloom.sources import files
from careloom.sources.schemas import conform_to_schema, parse_schema, empty_table
from careloom.sources.warehouse import Warehouse

ISSUE_LEDGER = "issue_ledger"
FIX_LEDGER = "fix_ledger"
LINEAGE_LEDGER = "lineage_ledger"

# Check name aliases used by data quality dashboards.
_DASHBOARD_NAMES = {"measurePeriodOverlap": "measureObservationPeriodOverlap"}

LEDGERS = {
    ISSUE_LEDGER: parse_schema(
        "issue_code severity target_check table_name row_identifier mutation_summary"
    ),
    FIX_LEDGER: parse_schema(
        "stage issue_code table_name row_identifier fix_summary applied_timestamp:timestamp_ntz"
    ),
    LINEAGE_LEDGER: parse_schema("""
        issue_code cdm_table_name cdm_row_id raw_table_name raw_patient raw_encounter raw_start:timestamp_ntz
        raw_code raw_description note"""),
}


def append_ledger(warehouse: Warehouse, ledger: str, entries: DataFrame) -> bool:
    """Append entries to a ledger, creating it if needed. If there are none, skip the write and return False."""
    if entries.isEmpty():
        return False
    warehouse.append(ledger, conform_to_schema(entries, LEDGERS[ledger]))
    return True


def read_ledger(warehouse: Warehouse, ledger: str) -> DataFrame:
    """Read a ledger, or return an empty DataFrame if it doesn't exist."""
    return (
        warehouse.read(ledger)
        if ledger in warehouse
        else empty_table(warehouse.spark, LEDGERS[ledger])
    )


def row_identifier(column: str) -> str:
    """Return a SQL expression for the `column=value` row identifier used in the ledgers."""
    return f"concat('{column}=', {column})"


def _entries(rows: DataFrame, column: str, **values: str | datetime) -> DataFrame:
    identifiers = rows.selectExpr(
        f"{row_identifier(column)} AS row_identifier"
    ).distinct()
    return identifiers.selectExpr("*", *literal_columns(**values))


def build_issue_entries(issue: Issue, backup: DataFrame) -> DataFrame:
    """Build one issue entry for each row or person affected by a defect."""
    return _entries(
        backup,
        issue.identifier,
        issue_code=issue.code,
        severity=issue.severity,
        target_check=issue.check,
        table_name=issue.table.upper(),
        mutation_summary=issue.summary,
    )


def build_fix_entries(
    rows: DataFrame,
    column: str,
    *,
    stage: str,
    issue_code: str,
    table: str,
    summary: str,
) -> DataFrame:
    """Build one fix entry, with the current timestamp, for each distinct value of `column`."""
    return _entries(
        rows,
        column,
        stage=stage,
        issue_code=issue_code,
        table_name=table.upper(),
        fix_summary=summary,
        applied_timestamp=utc_now(),
    )


def build_lineage_entries(issue: Issue, traced: DataFrame, raw_file: str) -> DataFrame:
    """Build one lineage entry for each pair of a raw row and the model row it was traced to."""
    return traced.selectExpr(
        *literal_columns(
            issue_code=issue.code,
            cdm_table_name=issue.table.upper(),
            raw_table_name=raw_file,
        ),
        f"{issue.key} AS cdm_row_id",
        *(column for column in traced.columns if column.startswith("raw_")),
        "format_string('Concept %s, to be replaced by %s.', old_concept_id, new_concept_id) AS note",
    )


def add_rule_metadata(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Enrich issue ledger entries with the modified field and the check's name, level, category and description.

    Level and category come from the first rule matching the issue's check and severity, and are null if none matches.
    """
    issue_metadata = create_literal_df(
        ledger.sparkSession,
        (
            (
                issue.code,
                issue.check,
                issue.changed_field,
                CHECKS[issue.check].violation,
            )
            for issue in ISSUES
        ),
        parse_schema("issue_code check_name field_name check_description"),
    )
    rule_metadata = aggregate(
        rules,
        ["check_name", "severity"],
        "min_by(struct(check_level, category), rule_id) AS filed",
    )
    enriched = ledger.join(issue_metadata, "issue_code", "left").join(
        rule_metadata, ["check_name", "severity"], "left"
    )
    return enriched.selectExpr(
        "issue_code",
        "row_identifier",
        "severity",
        "table_name",
        "upper(field_name) AS field_name",
        f"coalesce({recode('target_check', _DASHBOARD_NAMES)}, target_check) AS target_check",
        "filed.*",
        "check_description",
    )


def format_ledger_lines(issues: DataFrame, fixes: DataFrame) -> DataFrame:
    """Format ledger entries as numbered log lines. Issues are sorted by severity name, fixes by stage order."""
    stage_order = recode(
        "stage",
        {stage: index for index, stage in enumerate(SEVERITIES)},
        len(SEVERITIES),
    )
    key_columns = ("issue_code", "row_identifier")
    entries = (
        issues.selectExpr(
            "'Issues'", "0L", "severity", *key_columns, "mutation_summary"
        )
        .union(
            fixes.selectExpr(
                "'Fixes'", stage_order, "stage", *key_columns, "fix_summary"
            )
        )
        .toDF("section", "turn", "severity", *key_columns, "summary")
    )
    return number_within_groups(
        entries, ["section"], ["turn", "severity", *key_columns, "summary"], "line_no"
    ).selectExpr(
        "section",
        "line_no",
        "severity",
        *key_columns,
        "concat_ws(' ', severity, issue_code, row_identifier, '-', summary) AS line",
    )


def write_log(warehouse: Warehouse, title: str, path: str | None = None) -> DataFrame:
    """Write the issue and fix ledgers to one human-readable text file, and return its numbered lines.

    Spark writes the sorted lines to part files, which are then streamed into a single file.
    """
    spark = warehouse.spark
    sections = {
        "Issues": read_ledger(warehouse, ISSUE_LEDGER),
        "Fixes": read_ledger(warehouse, FIX_LEDGER),
    }
    lines = format_ledger_lines(*sections.values())
    headings = [
        (
            0,
            0,
            f"{title}\nLocation: {warehouse.root}\nGenerated: {utc_now():%Y-%m-%d %H:%M:%S} UTC",
        )
    ]
    for position, (section, entries) in enumerate(sections.items(), start=1):
        headings.append(
            (position, 0, f"\n[{section}]" + ("\nNone" if entries.isEmpty() else ""))
        )
    log_df = create_literal_df(
        spark, headings, {"place": "bigint", "line_no": "bigint", "line": "string"}
    ).union(
        lines.selectExpr(
            f"array_position(array({', '.join(map(literal, sections))}), section)",
            "line_no",
            "line",
        )
    )
    parts_dir = new_scratch_path(spark)
    log_df.orderBy("place", "line_no").select("line").write.text(parts_dir)
    files.concatenate_part_files(
        spark, parts_dir, path or warehouse.report_path("defects.log")
    )
    return lines
