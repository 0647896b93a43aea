"""Compare data quality rules evaluated during a table write with the same rules evaluated afterwards."""

import pytest
from pyspark.sql.functions import udf

from careloom.quality.cleaning import write_audit_publish
from careloom.quality.dataset import MEASUREMENT, Dataset
from careloom.quality.suite import CustomRule, run_checks
from careloom.runtime import materialize
from careloom.sources.inputs import Inputs
from careloom.sources.warehouse import Warehouse, commit_table
from tests.support import to_multiset, measured, write_tables
from tests.test_checks import case_to_rule

NUM_ROWS = 100_000
CASES = [
    ("isRequired", MEASUREMENT, "person_id", {}, (NUM_ROWS // 10, NUM_ROWS)),
    (
        "measureValueCompleteness",
        MEASUREMENT,
        "person_id",
        {},
        (NUM_ROWS // 10, NUM_ROWS),
    ),
    (
        "plausibleValueHigh",
        MEASUREMENT,
        "measurement_id",
        {"bound": 99.0},
        (NUM_ROWS - 100, NUM_ROWS),
    ),
    ("mappedProportion", MEASUREMENT, "person_id", {"bound": 0.95}, (1, 1)),
]
EXPECTED = {rule_id: case[-1] for rule_id, case in enumerate(CASES)}


@pytest.fixture
def rules(spark, tmp_path):
    rules_dir = write_tables(
        tmp_path / "rules",
        check_rules=[
            case_to_rule(rule_id, *case) for rule_id, case in enumerate(CASES)
        ],
    )
    return Inputs(spark, rules_dir)["check_rules"]


@pytest.fixture
def measurements(spark):
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS measurement_id", "nullif(id % 10, 0) AS person_id"
    )


@pytest.fixture
def gate(spark, tmp_path):
    blocking_rules = [
        case_to_rule(rule_id, check, MEASUREMENT, field, {}, None)
        | {"blocking": True, "threshold": 0.0}
        for rule_id, (check, field) in enumerate(
            [("isRequired", "person_id"), ("isPrimaryKey", "measurement_id")]
        )
    ]
    return Inputs(spark, write_tables(tmp_path / "gate", check_rules=blocking_rules))[
        "check_rules"
    ]


def test_write_audit_publish_evaluates_input_once(spark, gate, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    target = str(tmp_path / "published")

    @udf("bigint")
    def count_calls(value: int) -> int:
        udf_calls.add(1)
        return value

    candidate_df = (
        spark.range(1000, numPartitions=2)
        .select(count_calls("id"), "id")
        .toDF("measurement_id", "person_id")
    )
    results_df, published = write_audit_publish(
        {MEASUREMENT: candidate_df}, gate, target
    )
    assert to_multiset(results_df.select("status", "denominator")) == {
        ("pass", 1000): 2
    }
    assert (
        udf_calls.value,
        published[MEASUREMENT].count(),
        Warehouse(spark, target).version,
    ) == (1000, 1000, 1)


@pytest.mark.parametrize(
    "key, person, screen_first, failing",
    [
        ("id", "nullif(id, 3)", False, (0, 1)),
        ("least(id, 8)", "id", False, (1, 1)),
        ("id", "nullif(id, 3)", True, (0, 1)),
    ],
)
def test_failed_audit_leaves_published_table_unchanged(
    spark, gate, tmp_path, key, person, screen_first, failing
):
    target = tmp_path / "published"
    commit_table(spark.range(2), MEASUREMENT, str(target))
    candidate_tables = {
        MEASUREMENT: spark.range(10).selectExpr(
            f"{key} AS measurement_id", f"{person} AS person_id"
        )
    }
    results_df, published = write_audit_publish(
        candidate_tables, gate, str(target), screen_first=screen_first
    )
    assert not published and to_multiset(
        results_df.filter("status = 'fail'").select("rule_id", "violations")
    ) == to_multiset([failing])
    assert to_multiset(Warehouse(spark, str(target)).read(MEASUREMENT)) == to_multiset(
        spark.range(2)
    )
    assert len(list((target / "tables" / MEASUREMENT).iterdir())) == (
        1 if screen_first else 2
    )


def test_custom_rules_on_same_table_share_one_scan(
    spark, rules, measurements, tmp_path
):
    custom_rules = [
        CustomRule(person_id, "own", MEASUREMENT, f"person_id = {person_id}")
        for person_id in range(1, 10)
    ]
    dataset = Dataset({MEASUREMENT: materialize(measurements)})
    with measured(spark, tmp_path / "log") as metrics:
        actual = to_multiset(
            run_checks(dataset, rules.limit(0), custom_rules).select(
                "violations", "denominator"
            )
        )
    assert (
        actual == {(NUM_ROWS // 10, NUM_ROWS): 9} and metrics.rows_read < 1.1 * NUM_ROWS
    )
