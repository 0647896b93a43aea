"""Data-driven plausibility checks for cases that no predefined rule covers."""

from fractions import Fraction

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns, is_finite
from careloom.model.concepts import FEMALE, MALE, UNMAPPED
from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.operators.joins import lookup_join, prune_lookup
from careloom.operators.numbering import BLOCK_ID_EXPR, assign_ids, sort_into_blocks
from careloom.operators.quantiles import histogram_with_quantiles
from careloom.quality.catalog import CHECKS
from careloom.quality.dataset import MEASUREMENT
from careloom.runtime import materialize
from careloom.sources.schemas import RULES_SCHEMA, conform_to_schema

# Hold out every fifth person from training so that each run can also evaluate its predictions.
_HOLDOUT_CONDITION = "person_id % 5 = 0"

# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
_IQR_MULTIPLIER = 3


def _filter_numeric_results(measurement: DataFrame) -> DataFrame:
    return measurement.filter(
        f"measurement_concept_id != {UNMAPPED} AND {is_finite('value_as_number')}"
    )


def compute_value_ranges(measurement: DataFrame, min_values: int) -> DataFrame:
    """Compute exact quartiles, outer fences and outlier counts per concept and unit with at least `min_values` values."""
    keys = ["measurement_concept_id", "unit_concept_id"]
    results = _filter_numeric_results(measurement).filter(
        f"unit_concept_id != {UNMAPPED}"
    )
    histogram = histogram_with_quantiles(
        results, keys, "value_as_number", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    with_bounds = histogram.filter(f"value_count >= {min_values}").selectExpr(
        "*",
        f"q1 - {_IQR_MULTIPLIER} * (q3 - q1) AS low",
        f"q3 + {_IQR_MULTIPLIER} * (q3 - q1) AS high",
    )
    return aggregate(
        with_bounds,
        [*keys, "value_count", "q1", "q3", "low", "high"],
        "sum(IF(value_as_number < low, frequency, 0)) AS below",
        "sum(IF(value_as_number > high, frequency, 0)) AS above",
    )


def build_range_rules(
    ranges: DataFrame, first_id: int, threshold: float = 0.01
) -> DataFrame:
    """Convert each learned range into a lower-bound and an upper-bound rule for the check suite."""
    check = CHECKS["conceptValueLow"]
    bounds = ranges.selectExpr(
        "measurement_concept_id AS concept_id",
        "unit_concept_id",
        "stack(2, 'conceptValueLow', low, 'conceptValueHigh', high) AS (check_name, bound)",
        "concat('Outer fence of ', value_count, ' values') AS description",
    )
    rules = assign_ids(
        bounds, ["concept_id", "unit_concept_id", "check_name"], "position"
    ).selectExpr(
        "*",
        f"position + {first_id - 1} AS rule_id",
        *literal_columns(
            check_level=check.level,
            severity=check.severity,
            category=check.category,
            table_name=MEASUREMENT,
            field_name="measurement_concept_id",
            threshold=threshold,
            blocking=False,
        ),
    )
    return conform_to_schema(rules, RULES_SCHEMA)


def predict_units(measurement: DataFrame) -> DataFrame:
    """Predict a unit from the numeric value for held-out results and results with a missing unit.

    Each result gets the most frequent unit of the nearest training value for its concept, with ties going to
    the lowest unit ID. Distinct values are range-partitioned into sorted blocks, so a frequent concept spans
    many tasks and only the minimum and maximum training values are exchanged between blocks.
    """
    role_expr = f"""
        CASE WHEN coalesce(unit_concept_id, {UNMAPPED}) = {UNMAPPED} THEN 'missing'
             WHEN {_HOLDOUT_CONDITION} THEN 'held_out' ELSE 'train' END"""
    output_cols = [
        "measurement_id",
        "measurement_concept_id",
        "value_as_number",
        "unit_concept_id",
    ]
    results = _filter_numeric_results(measurement).selectExpr(
        *output_cols, f"{role_expr} AS role", "value_as_number + 0 AS value"
    )
    concept_col = "measurement_concept_id"
    keys = ["measurement_concept_id", "value"]
    votes = aggregate(
        results,
        [*keys, "IF(role = 'train', unit_concept_id, NULL) AS unit"],
        "count(*) AS votes",
    )
    top_unit_expr = "min_by(struct(value, unit), struct(-votes, unit)) FILTER (WHERE unit IS NOT NULL) AS known"
    values = sort_into_blocks(aggregate(votes, keys, top_unit_expr), keys).selectExpr(
        *keys, "known", f"{BLOCK_ID_EXPR} AS block"
    )
    cross_block_window = f"PARTITION BY {concept_col} ORDER BY block {{}} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    in_block_window = f"PARTITION BY {concept_col}, block ORDER BY value {{}} ROWS UNBOUNDED PRECEDING"
    block_neighbours = aggregate(
        values, [concept_col, "block"], "min(known) AS lowest", "max(known) AS highest"
    ).selectExpr(
        concept_col,
        "block",
        f"max(highest) OVER ({cross_block_window.format('ASC')}) AS before",
        f"min(lowest) OVER ({cross_block_window.format('DESC')}) AS after",
    )
    neighbours = values.join(block_neighbours, [concept_col, "block"]).selectExpr(
        *keys,
        f"coalesce(max(known) OVER ({in_block_window.format('ASC')}), before) AS below",
        f"coalesce(min(known) OVER ({in_block_window.format('DESC')}), after) AS above",
    )
    candidate_exprs = (
        f"IF({side} IS NULL, NULL, struct(abs({side}.value - value) AS distance, {side}.unit))"
        for side in ("below", "above")
    )
    unit_lookup = neighbours.selectExpr(
        *keys, f"least({', '.join(candidate_exprs)}).unit AS predicted_unit_concept_id"
    )
    predictions = lookup_join(results.filter("role != 'train'"), unit_lookup, keys)
    return predictions.selectExpr(*output_cols, "role", "predicted_unit_concept_id")


def score_genders(person: DataFrame, conditions: DataFrame) -> DataFrame:
    """Score each person from 0 (male) to 1 (female) using naive Bayes log-odds of their conditions.

    Weights are scaled by 1e6 and stored as integers, so their sum doesn't depend on row order and
    persons with the same conditions get exactly the same score.
    """
    consistent_gender_cases = " ".join(
        f"WHEN bool_and(gender_concept_id <=> {gender}) THEN {gender}L"
        for gender in (MALE, FEMALE)
    )
    role_expr = f"CASE WHEN gender_concept_id IS NULL THEN 'unlabelled' WHEN {_HOLDOUT_CONDITION} THEN 'held_out' ELSE 'train' END"
    persons = aggregate(
        person.filter("person_id IS NOT NULL"),
        ["person_id"],
        f"CASE {consistent_gender_cases} END AS gender_concept_id",
    ).selectExpr("person_id", f"{role_expr} AS role", "gender_concept_id")
    mapped_conditions = conditions.filter(
        f"condition_concept_id != {UNMAPPED} AND person_id IS NOT NULL"
    )
    features = materialize(
        mapped_conditions.selectExpr("person_id", "condition_concept_id").distinct()
    )
    odds_expr = f"(count_if(gender_concept_id = {FEMALE}) + 1) / (count_if(gender_concept_id = {MALE}) + 1)"
    weights = aggregate_for_join(
        features.join(persons.filter("role = 'train'"), "person_id"),
        ["condition_concept_id"],
        f"CAST(ln({odds_expr}) * 1e6 AS BIGINT) AS weight",
    )
    person_log_odds = aggregate(
        lookup_join(features, prune_lookup(weights), ["condition_concept_id"], "left"),
        ["person_id"],
        "count(*) AS concept_count",
        "sum(weight) / 1e6 AS log_odds",
    )
    return persons.join(person_log_odds, "person_id", "left").selectExpr(
        *persons.columns,
        "coalesce(concept_count, 0) AS concept_count",
        "1 / (1 + exp(-coalesce(log_odds, 0))) AS female_score",
    )
