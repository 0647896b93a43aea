"""Dataset profiling. Metrics are exact where one scan is enough and approximate where that avoids a shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from careloom.functions.sql import literal, quoted
from careloom.model.concepts import UNMAPPED
from careloom.operators.frames import aggregate, aggregate_for_join, union_all, unpivot
from careloom.operators.joins import KeySample, lookup_join
from careloom.operators.numbering import number_within_groups
from careloom.quality.faults import LEAST_MAPPED_SHARE
from careloom.quality.violations import Fields, Tables, flag_outside_visit

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The rank error of an approximate quantile is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000


def _aggregate_field_counts(
    tables: Tables, fields: Fields, build_count_exprs: Callable[[str], str]
) -> DataFrame:
    """Return one row per field with `row_count` and the `build_count_exprs` aggregates, scanning each table once."""

    def build_field_struct(name: str) -> str:
        return f"struct({literal(name)} AS field_name, count(*) AS row_count, {build_count_exprs(quoted(name))})"

    def profile_table(table: str, names: Sequence[str]) -> DataFrame:
        counts = tables[table].selectExpr(
            f"array({', '.join(map(build_field_struct, names))}) AS fields"
        )
        return counts.selectExpr(f"{literal(table)} AS table_name", "inline(fields)")

    return union_all(
        profile_table(table, names) for table, names in fields.items() if names
    )


def profile_nulls(tables: Tables) -> DataFrame:
    """Compute the null count and null rate of every column."""
    fields = {table: df.columns for table, df in tables.items()}
    null_counts = _aggregate_field_counts(
        tables, fields, lambda name: f"count_if({name} IS NULL) AS null_count"
    )
    return null_counts.selectExpr(
        "*", "try_divide(null_count, row_count) AS null_share"
    )


def compute_mapping_coverage(
    tables: Tables, fields: Fields, min_share: float = LEAST_MAPPED_SHARE
) -> DataFrame:
    """Compute each concept field's share of mapped values (neither null nor 0) and flag it if below `min_share`."""

    def build_unmapped_count_exprs(name: str) -> str:
        return f"count_if({name} IS NULL) AS null_rows, count_if({name} = {UNMAPPED}) AS zero_rows"

    share_expr = "try_divide(row_count - null_rows - zero_rows, row_count)"
    return _aggregate_field_counts(
        tables, fields, build_unmapped_count_exprs
    ).selectExpr(
        "*",
        f"{share_expr} AS mapped_share",
        f"({share_expr} < {literal(min_share)}) IS TRUE AS below_threshold",
    )


def rank_unmapped_source_values(
    tables: Tables, concept_cols: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Rank the source values that have unmapped rows by their unmapped row count within each field.

    `concept_cols` maps each table's source columns to the concept columns they were mapped into.
    """
    cells = union_all(
        unpivot(
            tables[table],
            ["person_id"],
            {
                source_col: f"struct({quoted(source_col)} AS text, {quoted(concept_col)} = {UNMAPPED} AS unmapped)"
                for source_col, concept_col in column_mapping.items()
            },
            "field_name",
            "cell",
        )
        for table, column_mapping in concept_cols.items()
    )
    unmapped_values = aggregate(
        cells.filter("cell.text IS NOT NULL"),
        ["field_name", "cell.text AS source_value"],
        "count_if(cell.unmapped) AS unmapped_rows",
        "count(*) AS all_rows",
        "count(DISTINCT IF(cell.unmapped, person_id, NULL)) AS persons",
    ).filter("unmapped_rows > 0")
    return number_within_groups(
        unmapped_values, ["field_name"], ["-unmapped_rows", "source_value"], "priority"
    )


def estimate_persons_per_concept(
    df: DataFrame, concept_col: str, date_col: str
) -> DataFrame:
    """Count rows and estimate distinct persons per concept, by year and overall (by merging the yearly sketches)."""
    yearly_sketches = aggregate(
        df.filter(f"{concept_col} IS NOT NULL"),
        [concept_col, f"year({date_col}) AS year"],
        "count(*) AS row_count",
        f"hll_sketch_agg(person_id, {_SKETCH_BITS}) AS persons",
    )
    return aggregate(
        yearly_sketches.selectExpr(
            "*",
            "explode(array(coalesce(CAST(year AS STRING), 'unknown'), 'all')) AS period",
        ),
        [concept_col, "period"],
        "sum(row_count) AS row_count",
        "hll_sketch_estimate(hll_union_agg(persons)) AS approx_persons",
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's count, minimum, maximum and approximate percentiles (`p01`, `p50`, ...)."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        keys,
        "count(*) AS value_count",
        f"min({value_col}) AS min_value",
        f"max({value_col}) AS max_value",
        f"percentile_approx({value_col}, array({fractions}), {_QUANTILE_ACCURACY}) AS _found",
    ).selectExpr(
        "* EXCEPT (_found)",
        *(
            f"_found[{index}] AS p{percentile:02d}"
            for index, percentile in enumerate(percentiles)
        ),
    )


def sampled_fault_rates(
    measurement: DataFrame,
    person: DataFrame,
    visits: DataFrame,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Estimate the rates of the four most common measurement violations from one reproducible random sample."""
    known_persons = aggregate_for_join(person, ["person_id"]).selectExpr(
        "person_id", "TRUE AS listed"
    )
    sample = measurement.sample(fraction=fraction, seed=seed)
    checks = {
        "unmapped": f"measurement_concept_id = {UNMAPPED}",
        "missing_unit": f"value_as_number IS NOT NULL AND coalesce(unit_concept_id, {UNMAPPED}) = {UNMAPPED}",
        "unknown_person": "person_id IS NOT NULL AND listed IS NULL",
        "outside_visit": "outside_visit",
    }
    total_rows = literal(measurement.count())
    rate_exprs = ", ".join(
        f"struct('{check}' AS fault, {total_rows} AS total_rows, count(*) AS sample_rows,"
        f" try_divide(count_if({condition}), count(*)) AS estimated_share)"
        for check, condition in checks.items()
    )
    with_visit_flag = flag_outside_visit(sample, "measurement_date", visits)
    flagged = lookup_join(
        with_visit_flag,
        known_persons,
        ["person_id"],
        "left",
        sample=KeySample(sample, "person_id"),
    )
    return flagged.selectExpr(f"array({rate_exprs}) AS rates").selectExpr(
        "inline(rates)"
    )
