"""Jobs that profile a dataset or learn plausibility rules and models from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from careloom.model.staging import stage_observations
from careloom.quality import learning, profiling
from careloom.quality.dataset import CONDITION, MEASUREMENT, PERSON, VISIT
from careloom.quality.faults import LEAST_MAPPED_SHARE
from careloom.runtime import scratch_space, tidy
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import CORE_TABLES
from careloom.sources.warehouse import Warehouse

# For each table, the source value columns and the concept columns they map to.
_SOURCE_TO_CONCEPT_COLUMNS = {
    CONDITION: {"condition_source_value": "condition_concept_id"},
    "cdm_drug_exposure": {"drug_source_value": "drug_concept_id"},
    "cdm_procedure_occurrence": {"procedure_source_value": "procedure_concept_id"},
    "cdm_device_exposure": {"device_source_value": "device_concept_id"},
    MEASUREMENT: {
        "measurement_source_value": "measurement_concept_id",
        "unit_source_value": "unit_concept_id",
    },
}


def null_profile(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """Count nulls per column in the given model tables, or in all of them if `tables` is empty."""
    inputs = Inputs(spark, source, dialect=dialect)
    return profiling.profile_nulls(
        {name: inputs.as_delivered(name) for name in inputs.model(tables)}
    )


def mapped_proportion(
    spark: SparkSession,
    source: str,
    *,
    least_share: float = LEAST_MAPPED_SHARE,
    tables: Sequence[str] = CORE_TABLES,
    dialect: str = "csv",
) -> DataFrame:
    """Compute mapping coverage for each concept column and flag those below `least_share`."""
    model = Inputs(spark, source, dialect=dialect).model(tables)
    fields = {
        table: [name for name in df.columns if name.endswith("concept_id")]
        for table, df in model.items()
    }
    return profiling.compute_mapping_coverage(model, fields, least_share)


@tidy
def unmapped_source_values(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Rank unmapped source codes by descending row count to prioritize mapping work."""
    inputs = Inputs(spark, source, dialect=dialect)
    columns_by_table = {
        table: columns
        for table, columns in _SOURCE_TO_CONCEPT_COLUMNS.items()
        if table in inputs
    }
    return profiling.rank_unmapped_source_values(
        inputs.tables(*columns_by_table), columns_by_table
    )


def approx_concept_persons(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Estimate the distinct person count for each measurement concept, per year and overall."""
    measurement = Inputs(spark, source, dialect=dialect)[MEASUREMENT]
    return profiling.estimate_persons_per_concept(
        measurement, "measurement_concept_id", "measurement_date"
    )


def approx_value_quantiles(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Estimate value quantiles per test and unit in the raw observations, to help choose bounds."""
    coded_df = stage_observations(
        Inputs(spark, source, dialect=dialect)["observations"]
    ).filter("source_code IS NOT NULL")
    group_keys = ["source_code AS code", "coalesce(unit_source_value, '') AS unit"]
    return profiling.estimate_quantiles(
        coded_df, group_keys, "numeric_value", [1, 25, 50, 75, 99]
    )


@tidy
def estimate_violation_rates(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = 0.1,
    seed: int = 1,
    dialect: str = "csv",
) -> DataFrame:
    """Estimate the measurement table's main violation rates from a sample, as a cheap preview of the full suite."""
    tables = Inputs(spark, source, dialect=dialect).tables(MEASUREMENT, PERSON, VISIT)
    return profiling.sampled_fault_rates(*tables.values(), fraction, seed)


def learn_value_ranges(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    least_values: int = 30,
    first_rule_id: int = 1,
    dialect: str = "csv",
) -> DataFrame:
    """Derive a plausible range for each test and unit, and count out-of-range values.

    The ranges are also written as a `check_rules` table, so other jobs can load rules from the target.
    """
    measurement = Inputs(spark, source, dialect=dialect)[MEASUREMENT]
    warehouse = Warehouse(spark, target)
    with scratch_space(spark):
        ranges = warehouse.write(
            "value_ranges", learning.compute_value_ranges(measurement, least_values)
        )
        warehouse.write(
            "check_rules", learning.build_range_rules(ranges, first_rule_id)
        )
    warehouse.commit()
    return ranges


@tidy
def predict_missing_units(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Predict units for measurements that lack one, and for a 20% holdout set used for evaluation."""
    return learning.predict_units(Inputs(spark, source, dialect=dialect)[MEASUREMENT])


@tidy
def score_gender_plausibility(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """Score each person's gender from their conditions to detect coding errors that no explicit rule covers."""
    return learning.score_genders(
        *Inputs(spark, source, dialect=dialect).tables(PERSON, CONDITION).values()
    )
