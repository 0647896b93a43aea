"""Vocabulary jobs: code lookups, the concept hierarchy, and mapping coverage of an export."""

from pyspark.sql import DataFrame, SparkSession

from careloom.model import staging
from careloom.model import vocabulary as lookups
from careloom.model.build import derive_table
from careloom.model.concepts import UNMAPPED
from careloom.model.events import CONDITION_VOCABULARY
from careloom.operators.frames import aggregate, union_all
from careloom.runtime import materialize, scratch_space, tidy
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import HIERARCHY_INDEX
from careloom.sources.warehouse import commit_table


def standard_code_map(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Write the lookup table from source codes to standard concepts.

    A `source_to_concept_map` table alongside the vocabulary adds site-specific mappings.
    """
    return commit_table(
        derive_table(Inputs(spark, source, dialect=dialect), "standard_code_map"),
        "standard_code_map",
        target,
    )


def source_code_map(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Write the lookup table from source codes to source concepts.

    A `source_to_concept_map` table alongside the vocabulary adds site-specific mappings.
    """
    return commit_table(
        derive_table(Inputs(spark, source, dialect=dialect), "source_code_map"),
        "source_code_map",
        target,
    )


def concept_ancestors(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Build and write the concept ancestor table from the vocabulary's parent relationships."""
    inputs = Inputs(spark, source, dialect=dialect)
    with scratch_space(spark):
        ancestor_pairs = lookups.build_concept_ancestors(
            inputs["concept"], inputs["concept_relationship"]
        )
        return commit_table(ancestor_pairs, "concept_ancestor", target)


def index_hierarchy(
    spark: SparkSession, source: str, *, target: str | None = None, dialect: str = "csv"
) -> DataFrame:
    """Write an index of the 'Is a' hierarchy and return the branch size of each concept in it.

    If `target` is the vocabulary directory, gender checks and drug eras use the index instead of traversing the
    relationships. The index has about one row per concept; an ancestor table has one per concept-ancestor pair.
    """
    with scratch_space(spark):
        relationships = Inputs(spark, source, dialect=dialect)["concept_relationship"]
        index = commit_table(
            lookups.hierarchy_index(relationships), HIERARCHY_INDEX, target
        )
    return aggregate(index, ["concept_id"], "sum(high - low + 1) AS branch_size")


@tidy
def ingredient_rollup(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Count medication and immunization records and distinct patients per ingredient.

    Codes are resolved to ingredients first, so multiple paths to an ingredient don't double-count a record.
    """
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    code_keys = ["source_code", "source_vocabulary_id"]
    drug_ingredients = derive_table(inputs, "drug_ingredients")
    drugs = derive_table(inputs, "standard_code_map").filter(
        f"target_domain_id = 'DRUG' AND target_concept_id != {UNMAPPED}"
    )
    ingredients = lookups.roll_up(
        drugs, drug_ingredients, "target_concept_id", keep=code_keys
    ).distinct()
    records = staging.stage_clinical_records(
        inputs["patient_records"], ["medications", "immunizations"]
    )
    counts = aggregate(
        aggregate(records, [*code_keys, "patient_id"], "count(*) AS records").join(
            ingredients, code_keys
        ),
        ["target_concept_id AS concept_id"],
        "sum(records) AS record_count",
        "count(DISTINCT patient_id) AS patient_count",
    )
    return counts.join(inputs["concept"], "concept_id").selectExpr(
        "concept_id AS ingredient_concept_id",
        "concept_name AS ingredient_name",
        "record_count",
        "patient_count",
    )


def mapping_coverage(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Report the target domains of each raw file's codes and the unmapped share, without running a build."""
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    code_keys = ["source_code", "source_vocabulary_id"]
    source_codes = union_all(
        [
            staging.stage_observations(inputs["observations"]).selectExpr(
                "'observations' AS source", *code_keys
            ),
            staging.stage_encounters(inputs["encounters"]).selectExpr(
                "'encounters' AS source", *code_keys
            ),
            staging.stage_clinical_records(inputs["patient_records"]).selectExpr(
                "source_file AS source",
                "source_code",
                f"IF(source_file = 'conditions', {CONDITION_VOCABULARY}, source_vocabulary_id) AS source_vocabulary_id",
            ),
        ]
    )
    domains = aggregate(
        derive_table(inputs, "standard_code_map"),
        code_keys,
        "collect_set(target_domain_id) AS domains",
    )
    counts_by_domain = (
        aggregate(source_codes, ["source", *code_keys], "count(*) AS copies")
        .join(domains, code_keys, "left")
        .selectExpr(
            "*", "posexplode(coalesce(domains, array('UNMAPPED'))) AS (place, domain)"
        )
    )
    return aggregate(
        counts_by_domain,
        ["source", "domain"],
        "sum(copies) AS row_count",
        "count(DISTINCT source_code) AS code_count",
        "sum(IF(place = 0, copies, 0)) AS counted_once",
    ).selectExpr(
        "* EXCEPT (counted_once)",
        "row_count / sum(counted_once) OVER (PARTITION BY source) AS share",
    )


@tidy
def descendant_prevalence(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    dialect: str = "csv",
) -> DataFrame:
    """Count a model's condition rows and distinct persons per concept, including its descendants."""
    inputs = Inputs(spark, source, vocabulary, dialect=dialect)
    conditions = inputs["cdm_condition_occurrence"].filter(
        f"condition_concept_id != {UNMAPPED}"
    )
    recorded_concepts = materialize(
        conditions.selectExpr("condition_concept_id AS concept_id").distinct()
    )
    rollup_df = lookups.roll_up(
        aggregate(
            conditions,
            ["condition_concept_id AS concept_id", "person_id"],
            "count(*) AS copies",
        ),
        lookups.get_ancestors(recorded_concepts, inputs["concept_relationship"]),
        "concept_id",
        keep=[
            "person_id",
            "copies",
            "IF(concept_id = ancestor_concept_id, copies, 0) AS own_copies",
        ],
    )
    return aggregate(
        rollup_df,
        ["concept_id"],
        "sum(own_copies) AS own_rows",
        "sum(copies) AS total_rows",
        "count(DISTINCT person_id) AS persons",
    )


def vocabulary_audit(
    spark: SparkSession, source: str, *, dialect: str = "csv"
) -> DataFrame:
    """List vocabulary violations: missing names, reversed validity dates and relationships to unknown concepts."""
    inputs = Inputs(spark, source, dialect=dialect)
    concept = inputs["concept"]
    relationships = inputs["concept_relationship"]

    def explode_violations(**conditions: str) -> str:
        label_exprs = ", ".join(
            f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        return f"explode(array_compact(array({label_exprs}))) AS fault"

    reversed_dates = "valid_start_date > valid_end_date"
    concept_violations = concept.selectExpr(
        "'concept' AS table_name",
        explode_violations(
            missing_name="concept_name IS NULL", reversed_dates=reversed_dates
        ),
        "concept_id",
    )
    for suffix in ("1", "2"):
        known_concepts = concept.selectExpr(
            f"concept_id AS concept_id_{suffix}", f"TRUE AS known_{suffix}"
        )
        relationships = relationships.join(
            known_concepts, f"concept_id_{suffix}", "left"
        )
    relationship_violations = relationships.selectExpr(
        "'concept_relationship' AS table_name",
        explode_violations(
            reversed_dates=reversed_dates,
            unknown_concept_1="known_1 IS NULL",
            unknown_concept_2="known_2 IS NULL",
        ),
        "concept_id_1 AS concept_id",
        "concept_id_2 AS other_concept_id",
        "relationship_id",
    )
    return concept_violations.unionByName(
        relationship_violations, allowMissingColumns=True
    )
