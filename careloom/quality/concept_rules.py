"""Concept-level rules. There can be thousands, so they are evaluated with a join rather than one at a time.

Each scope function takes the rules for one concept column and returns every in-scope row with its
`rule_id` and a `violated` flag. The suite counts these rows and the violation listings filter them.
A rule with a missing parameter matches no rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.functions.sql import literal, is_in, quoted
from careloom.model.vocabulary import get_descendants
from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.operators.joins import lookup_join
from careloom.quality.dataset import NUMERIC_TYPES, PERSON, Dataset
from careloom.runtime import materialize
from careloom.sources.schemas import HIERARCHY_INDEX

Scope = Callable[[Dataset, DataFrame, str, str], DataFrame | None]


def filter_concept_rules(
    rules: DataFrame, table: str, field: str, *check_names: str
) -> DataFrame:
    """Return the rules for the given column and checks that specify a concept id."""
    column_filter = f"table_name = {literal(table)} AND field_name = {literal(field)}"
    return rules.filter(
        f"{column_filter} AND {is_in('check_name', check_names)} AND concept_id IS NOT NULL"
    )


def _join_rules(
    df: DataFrame, field: str, rules: DataFrame, *parameters: str
) -> DataFrame:
    """Join rows to rules on concept id, returning one row per match with the rule's parameters."""
    rule_lookup = rules.selectExpr(
        "rule_id", "concept_id AS rule_concept_id", *parameters
    )
    return lookup_join(
        df.selectExpr("*", f"{quoted(field)} AS rule_concept_id"),
        rule_lookup,
        ["rule_concept_id"],
    )


def genders(
    data: Dataset, rules: DataFrame, table: str, field: str
) -> DataFrame | None:
    """Return rows with a gender-specific concept, flagged if any of the person's records has a different gender."""
    if not data.has(table, "person_id") or not data.has(
        PERSON, "person_id", "gender_concept_id"
    ):
        return None
    rules = rules.filter("gender_concept_id IS NOT NULL")
    rule_cols = ("rule_id", "gender_concept_id")
    gender_rules = filter_concept_rules(
        rules, table, field, "plausibleGender"
    ).selectExpr(*rule_cols, "concept_id")
    ancestor_rules = filter_concept_rules(
        rules, table, field, "plausibleGenderUseDescendants"
    ).selectExpr(*rule_cols, "concept_id")
    if (hierarchy := _get_descendant_concepts(data, ancestor_rules)) is not None:
        descendant_rules = ancestor_rules.join(
            hierarchy, expr("concept_id = ancestor_concept_id")
        )
        gender_rules = materialize(
            gender_rules.union(
                descendant_rules.selectExpr(*rule_cols, "descendant_concept_id")
            )
        )
    persons = data.with_ids(PERSON, "person_id", "gender_concept_id")
    gender_bounds = aggregate_for_join(
        persons,
        ["person_id"],
        "min(gender_concept_id) AS _low",
        "max(gender_concept_id) AS _high",
    )
    scoped_df = _join_rules(
        data.with_ids(table, field, "person_id"),
        field,
        gender_rules,
        "gender_concept_id AS expected_gender",
    )
    return lookup_join(scoped_df, gender_bounds, ["person_id"], "left").selectExpr(
        "*", "_low != expected_gender OR _high != expected_gender AS violated"
    )


def _get_descendant_concepts(
    data: Dataset, root_concepts: DataFrame
) -> DataFrame | None:
    if "concept_ancestor" in data.vocabulary:
        return data.vocabulary["concept_ancestor"]
    relationships = data.vocabulary.get("concept_relationship")
    return (
        None
        if relationships is None
        else get_descendants(
            root_concepts, relationships, data.vocabulary.get(HIERARCHY_INDEX)
        )
    )


def units(data: Dataset, rules: DataFrame, table: str, field: str) -> DataFrame | None:
    """Return rows for tests with a list of allowed units, flagged if the unit is non-null and not in the list."""
    if not data.has(table, "unit_concept_id"):
        return None
    rules = filter_concept_rules(rules, table, field, "plausibleUnitConceptIds").filter(
        "allowed_units IS NOT NULL"
    )
    df = data.with_ids(table, field, "unit_concept_id")
    scoped_df = _join_rules(
        df, field, rules, "array_compact(allowed_units) AS allowed_units"
    )
    return scoped_df.selectExpr(
        "*", "NOT array_contains(allowed_units, unit_concept_id) AS violated"
    )


def value_ranges(
    data: Dataset, rules: DataFrame, table: str, field: str
) -> DataFrame | None:
    """Return rows whose test and unit have a lower or upper bound (`side`), flagged if the value is out of range."""
    if (
        not data.has(table, "unit_concept_id")
        or data.type_of(table, "value_as_number") not in NUMERIC_TYPES
    ):
        return None
    rules = filter_concept_rules(
        rules, table, field, "conceptValueLow", "conceptValueHigh"
    ).filter("bound IS NOT NULL")
    side_expr = "IF(check_name = 'conceptValueLow', 'low', 'high') AS side"
    df = data.with_ids(table, field, "unit_concept_id")
    return (
        _join_rules(
            df, field, rules, "unit_concept_id AS rule_unit", "bound", side_expr
        )
        .filter("unit_concept_id = rule_unit")
        .selectExpr(
            "*",
            "IF(side = 'low', value_as_number < bound, value_as_number > bound) AS violated",
        )
    )


def compute_prevalences(
    data: Dataset, rules: DataFrame, table: str, field: str
) -> DataFrame:
    """Return one row per rule with its concept's `share` of the table's rows, flagged if it is out of range."""
    rules = filter_concept_rules(
        rules, table, field, "prevalenceLow", "prevalenceHigh"
    ).filter("bound IS NOT NULL")
    concept_expr = f"{data.as_id(table, field)} AS concept_id"
    counts = materialize(
        aggregate(data[table], [concept_expr], "count(*) AS concept_rows")
    )
    total_rows = literal(counts.selectExpr("coalesce(sum(concept_rows), 0)").first()[0])
    share_expr = f"try_divide(coalesce(concept_rows, 0), {total_rows})"
    return rules.join(counts, "concept_id", "left").selectExpr(
        "rule_id",
        "check_name",
        "concept_id",
        "coalesce(concept_rows, 0) AS concept_rows",
        f"{total_rows} AS total_rows",
        f"{share_expr} AS share",
        "bound",
        f"IF(check_name = 'prevalenceLow', {share_expr} < bound, {share_expr} > bound) IS TRUE AS violated",
    )


def _compute_measurable_prevalences(
    data: Dataset, rules: DataFrame, table: str, field: str
) -> DataFrame:
    return compute_prevalences(data, rules, table, field).filter("total_rows > 0")


def repeats(
    data: Dataset, rules: DataFrame, table: str, field: str
) -> DataFrame | None:
    """Return each person's `record_count` for concepts that may occur only once, flagged if it exceeds one."""
    if not data.has(table, "person_id"):
        return None
    scoped_df = _join_rules(
        data.with_ids(table, field),
        field,
        filter_concept_rules(rules, table, field, "repeatedConcept"),
    )
    return aggregate(
        scoped_df.filter("person_id IS NOT NULL"),
        ["rule_id", "person_id", "rule_concept_id AS concept_id"],
        "count(*) AS record_count",
        "count(*) > 1 AS violated",
    )


SCOPES: dict[str, Scope] = {
    "plausibleGender": genders,
    "plausibleGenderUseDescendants": genders,
    "plausibleUnitConceptIds": units,
    "conceptValueLow": value_ranges,
    "conceptValueHigh": value_ranges,
    "prevalenceLow": _compute_measurable_prevalences,
    "prevalenceHigh": _compute_measurable_prevalences,
    "repeatedConcept": repeats,
}
