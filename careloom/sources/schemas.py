"""Explicit schemas for every table that the library reads or writes. Types are never inferred from data."""

import re

from pyspark.sql import DataFrame, SparkSession

from careloom.functions.parsing import as_type
from careloom.functions.sql import quoted

Schema = dict[str, str]

MODEL_PREFIX = "cdm_"

_TYPE_BY_SUFFIX = {
    "id": "bigint",
    "date": "date",
    "datetime": "timestamp_ntz",
    "ts": "timestamp_ntz",
}


def parse_schema(columns: str) -> Schema:
    """Parse whitespace-separated column names into a schema.

    The suffix determines the type: `_id` is BIGINT, `_date` is DATE, and `_datetime` or `_ts` is
    TIMESTAMP_NTZ. Other columns default to STRING. Use `name:type` to override the type.
    """
    schema = {}
    for column in columns.split():
        name, _, sql_type = column.partition(":")
        suffix = re.search(r"_([a-z]+)(_[12])?$", name)
        schema[name] = sql_type or _TYPE_BY_SUFFIX.get(suffix and suffix[1], "string")
    return schema


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns by name. Strings are parsed leniently and missing columns are null."""
    actual_types = dict(df.dtypes)

    def cast_expr(name: str, sql_type: str) -> str:
        if name not in actual_types:
            return f"CAST(NULL AS {sql_type})"
        if actual_types[name] == "string":
            return as_type(quoted(name), sql_type)
        return f"CAST({quoted(name)} AS {sql_type})"

    return df.selectExpr(
        *(
            f"{cast_expr(name, sql_type)} AS {quoted(name)}"
            for name, sql_type in schema.items()
        )
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).drop("id"), schema)


# The raw health-record export. `patient_records` and `registries` are each a union of several export files.
RAW_SCHEMAS = {
    "patients": parse_schema("""
        id birthdate deathdate ssn drivers passport prefix first_name middle_name last_name suffix maiden
        marital race ethnicity gender birthplace address city state_name county fips zip lat lon
        healthcare_expenses healthcare_coverage income"""),
    "encounters": parse_schema("""
        id start_ts stop_ts patient organization provider payer encounterclass code description
        base_encounter_cost:double total_claim_cost:double payer_coverage:double reasoncode reasondescription
        received_on:date"""),
    "observations": parse_schema(
        """
        observation_ts patient encounter category code description value_text units value_type received_on:date"""
    ),
    "patient_records": parse_schema(
        """
        source_file start_ts stop_ts patient encounter source_system code description payer base_cost:double
        payer_coverage:double dispenses:double totalcost:double reasoncode udi memberid received_on:date"""
    ),
    "registries": parse_schema("""
        id source_file full_name organization gender speciality ownership address city state_name zip
        lat:double lon:double phone revenue:double utilization:double"""),
}

# The standalone enrolment file. Older exports lack its last three columns.
ENROLMENT_DETAILS = ("secondary_payer", "plan_ownership", "owner_name")
ENROLMENTS_SCHEMA = parse_schema(
    f"patient memberid start_date end_date payer {' '.join(ENROLMENT_DETAILS)}"
)

CLINICAL_FILES = (
    "conditions",
    "medications",
    "procedures",
    "immunizations",
    "devices",
    "allergies",
)

# The export files unioned into each table, identified by their `source_file` values.
STACKED_FILES = {
    "patient_records": (*CLINICAL_FILES, "payer_transitions"),
    "registries": ("organizations", "providers", "payers", "states"),
}

# The vocabulary tables of the OMOP Common Data Model v5.4.
VOCABULARY_SCHEMAS = {
    "concept": parse_schema("""
        concept_id concept_name domain_id:string vocabulary_id:string concept_class_id:string standard_concept
        concept_code valid_start_date valid_end_date invalid_reason"""),
    "concept_relationship": parse_schema(
        """
        concept_id_1 concept_id_2 relationship_id:string valid_start_date valid_end_date invalid_reason"""
    ),
    "concept_ancestor": parse_schema(
        """
        ancestor_concept_id descendant_concept_id min_levels_of_separation:int max_levels_of_separation:int"""
    ),
    "concept_class": parse_schema(
        "concept_class_id:string concept_class_name concept_class_concept_id"
    ),
    "concept_synonym": parse_schema(
        "concept_id concept_synonym_name language_concept_id"
    ),
    "domain": parse_schema("domain_id:string domain_name domain_concept_id"),
    "drug_strength": parse_schema("""
        drug_concept_id ingredient_concept_id amount_value:double amount_unit_concept_id numerator_value:double
        numerator_unit_concept_id denominator_value:double denominator_unit_concept_id box_size:int
        valid_start_date valid_end_date invalid_reason"""),
    "relationship": parse_schema("""
        relationship_id:string relationship_name is_hierarchical defines_ancestry reverse_relationship_id:string
        relationship_concept_id"""),
    "source_to_concept_map": parse_schema("""
        source_code source_concept_id source_vocabulary_id:string source_code_description target_concept_id
        target_vocabulary_id:string valid_start_date valid_end_date invalid_reason"""),
    "vocabulary": parse_schema(
        """
        vocabulary_id:string vocabulary_name vocabulary_reference vocabulary_version vocabulary_concept_id"""
    ),
}

# Full schemas of the code maps, which may be delivered prebuilt with a vocabulary.
_CODE_MAP_COLUMNS = """
    source_code source_concept_id source_code_description source_vocabulary_id:string source_domain_id:string
    source_concept_class_id:string source_valid_start_date source_valid_end_date source_invalid_reason
    target_concept_id target_concept_name target_vocabulary_id:string target_domain_id:string
    target_concept_class_id:string target_invalid_reason"""
CODE_MAP_SCHEMAS = {
    "source_to_source_vocab_map": parse_schema(_CODE_MAP_COLUMNS),
    "source_to_standard_vocab_map": parse_schema(
        f"{_CODE_MAP_COLUMNS} target_standard_concept"
    ),
}

# Interval labels for the 'Is a' hierarchy, with a digest of the edges they were built from.
HIERARCHY_INDEX = "hierarchy_index"

RULE_TABLES = ("check_rules", "lifetime_rules")
RULES_SCHEMA = parse_schema("""
    rule_id check_name check_level severity category table_name field_name other_table other_field expected
    concept_id gender_concept_id unit_concept_id allowed_units:array<bigint> bound:double bound_date
    threshold:double blocking:boolean description""")

# The remaining tables of the OMOP Common Data Model v5.4, stored with the `cdm_` prefix.
MODEL_SCHEMAS = {
    "person": parse_schema("""
        person_id gender_concept_id year_of_birth:int month_of_birth:int day_of_birth:int birth_datetime
        race_concept_id ethnicity_concept_id location_id provider_id care_site_id person_source_value
        gender_source_value gender_source_concept_id race_source_value race_source_concept_id
        ethnicity_source_value ethnicity_source_concept_id"""),
    "location": parse_schema("""
        location_id address_1 address_2 city state zip county location_source_value country_concept_id
        country_source_value latitude:double longitude:double"""),
    "care_site": parse_schema("""
        care_site_id care_site_name place_of_service_concept_id location_id care_site_source_value
        place_of_service_source_value"""),
    "provider": parse_schema("""
        provider_id provider_name npi dea specialty_concept_id care_site_id year_of_birth:int gender_concept_id
        provider_source_value specialty_source_value specialty_source_concept_id gender_source_value
        gender_source_concept_id"""),
    "observation_period": parse_schema("""
        observation_period_id person_id observation_period_start_date observation_period_end_date
        period_type_concept_id"""),
    "visit_occurrence": parse_schema("""
        visit_occurrence_id person_id visit_concept_id visit_start_date visit_start_datetime visit_end_date
        visit_end_datetime visit_type_concept_id provider_id care_site_id visit_source_value
        visit_source_concept_id admitted_from_concept_id admitted_from_source_value discharged_to_concept_id
        discharged_to_source_value preceding_visit_occurrence_id"""),
    "visit_detail": parse_schema("""
        visit_detail_id person_id visit_detail_concept_id visit_detail_start_date visit_detail_start_datetime
        visit_detail_end_date visit_detail_end_datetime visit_detail_type_concept_id provider_id care_site_id
        admitted_from_concept_id discharged_to_concept_id preceding_visit_detail_id visit_detail_source_value
        visit_detail_source_concept_id admitted_from_source_value discharged_to_source_value
        parent_visit_detail_id visit_occurrence_id"""),
    "condition_occurrence": parse_schema("""
        condition_occurrence_id person_id condition_concept_id condition_start_date condition_start_datetime
        condition_end_date condition_end_datetime condition_type_concept_id stop_reason visit_occurrence_id
        provider_id visit_detail_id condition_source_concept_id condition_source_value
        condition_status_source_value condition_status_concept_id"""),
    "drug_exposure": parse_schema("""
        drug_exposure_id person_id drug_concept_id drug_exposure_start_date drug_exposure_start_datetime
        drug_exposure_end_date drug_exposure_end_datetime verbatim_end_date drug_type_concept_id stop_reason
        refills:int quantity:double days_supply:bigint sig route_concept_id lot_number provider_id
        visit_occurrence_id visit_detail_id drug_source_value drug_source_concept_id route_source_value
        dose_unit_source_value"""),
    "procedure_occurrence": parse_schema("""
        procedure_occurrence_id person_id procedure_concept_id procedure_date procedure_datetime
        procedure_end_date procedure_end_datetime procedure_type_concept_id modifier_concept_id quantity:int
        provider_id visit_occurrence_id visit_detail_id procedure_source_value procedure_source_concept_id
        modifier_source_value"""),
    "device_exposure": parse_schema(
        """
        device_exposure_id person_id device_concept_id device_exposure_start_date device_exposure_start_datetime
        device_exposure_end_date device_exposure_end_datetime device_type_concept_id unique_device_id:string
        production_id:string quantity:double provider_id visit_occurrence_id visit_detail_id device_source_value
        device_source_concept_id unit_concept_id unit_source_value unit_source_concept_id"""
    ),
    "measurement": parse_schema("""
        measurement_id person_id measurement_concept_id measurement_date measurement_datetime measurement_time
        measurement_type_concept_id operator_concept_id value_as_number:double value_as_concept_id
        unit_concept_id range_low:double range_high:double provider_id visit_occurrence_id visit_detail_id
        measurement_source_value measurement_source_concept_id unit_source_value value_source_value
        unit_source_concept_id measurement_event_id meas_event_field_concept_id"""),
    "observation": parse_schema("""
        observation_id person_id observation_date observation_datetime observation_concept_id
        observation_type_concept_id value_as_number:double value_as_string value_as_concept_id
        qualifier_concept_id unit_concept_id provider_id visit_occurrence_id visit_detail_id
        observation_source_value observation_source_concept_id unit_source_value qualifier_source_value
        value_source_value observation_event_id obs_event_field_concept_id"""),
    "death": parse_schema("""
        person_id death_date death_datetime death_type_concept_id cause_concept_id cause_source_value
        cause_source_concept_id"""),
    "payer_plan_period": parse_schema(
        """
        payer_plan_period_id person_id payer_plan_period_start_date payer_plan_period_end_date payer_concept_id
        payer_source_value payer_source_concept_id plan_concept_id plan_source_value plan_source_concept_id
        sponsor_concept_id sponsor_source_value sponsor_source_concept_id family_source_value
        stop_reason_concept_id stop_reason_source_value stop_reason_source_concept_id"""
    ),
    "cost": parse_schema("""
        cost_id cost_event_id cost_domain_id:string cost_type_concept_id currency_concept_id total_charge:double
        total_cost:double total_paid:double paid_copay:double paid_coinsurance:double paid_deductible:double
        paid_by_payer:double paid_by_patient:double paid_patient_copay:double paid_patient_coinsurance:double
        paid_patient_deductible:double paid_by_primary:double paid_by_secondary:double paid_by_tertiary:double
        payer_plan_period_id amount_allowed:double revenue_code_concept_id revenue_code_source_value
        drg_concept_id drg_source_value"""),
    "condition_era": parse_schema("""
        condition_era_id person_id condition_concept_id condition_era_start_date condition_era_end_date
        condition_occurrence_count:bigint"""),
    "drug_era": parse_schema("""
        drug_era_id person_id drug_concept_id drug_era_start_date drug_era_end_date drug_exposure_count:bigint
        gap_days:bigint"""),
    "cdm_source": parse_schema("""
        cdm_source_name cdm_source_abbreviation cdm_holder source_description source_documentation_reference
        cdm_etl_reference source_release_date cdm_release_date cdm_version vocabulary_version
        cdm_version_concept_id"""),
    "dose_era": parse_schema("""
        dose_era_id person_id drug_concept_id unit_concept_id dose_value:float dose_era_start_date
        dose_era_end_date"""),
    "episode": parse_schema("""
        episode_id person_id episode_concept_id episode_start_date episode_start_datetime episode_end_date
        episode_end_datetime episode_parent_id episode_number:int episode_object_concept_id
        episode_type_concept_id episode_source_value episode_source_concept_id"""),
    "episode_event": parse_schema("episode_id event_id episode_event_field_concept_id"),
    "fact_relationship": parse_schema(
        """
        domain_concept_id_1 fact_id_1 domain_concept_id_2 fact_id_2 relationship_concept_id"""
    ),
    "metadata": parse_schema("""
        metadata_id metadata_concept_id metadata_type_concept_id name value_as_string value_as_concept_id
        value_as_number:float metadata_date metadata_datetime"""),
    "note": parse_schema("""
        note_id person_id note_date note_datetime note_type_concept_id note_class_concept_id note_title note_text
        encoding_concept_id language_concept_id provider_id visit_occurrence_id visit_detail_id note_source_value
        note_event_id note_event_field_concept_id"""),
    "note_nlp": parse_schema(
        """
        note_nlp_id note_id section_concept_id snippet offset lexical_variant note_nlp_concept_id
        note_nlp_source_concept_id nlp_system nlp_date nlp_datetime term_exists term_temporal term_modifiers"""
    ),
    "cohort": parse_schema(
        "cohort_definition_id subject_id cohort_start_date cohort_end_date"
    ),
    "cohort_definition": parse_schema("""
        cohort_definition_id cohort_definition_name cohort_definition_description definition_type_concept_id
        cohort_definition_syntax subject_concept_id cohort_initiation_date"""),
    "specimen": parse_schema("""
        specimen_id person_id specimen_concept_id specimen_type_concept_id specimen_date specimen_datetime
        quantity:double unit_concept_id anatomic_site_concept_id disease_status_concept_id
        specimen_source_id:string specimen_source_value unit_source_value anatomic_site_source_value
        disease_status_source_value"""),
}

# The model tables that checks, listings and profiles cover by default.
CORE_TABLES = (
    "cdm_person",
    "cdm_visit_occurrence",
    "cdm_condition_occurrence",
    "cdm_measurement",
)
LIFETIME_TABLES = (
    *CORE_TABLES,
    "cdm_death",
    "cdm_observation_period",
    "cdm_condition_era",
)

# All table schemas, keyed by stored table name.
TABLE_SCHEMAS = {
    **RAW_SCHEMAS,
    **VOCABULARY_SCHEMAS,
    **CODE_MAP_SCHEMAS,
    HIERARCHY_INDEX: parse_schema(
        "concept_id position:bigint low:bigint high:bigint links_digest"
    ),
    **{MODEL_PREFIX + table: schema for table, schema in MODEL_SCHEMAS.items()},
    **dict.fromkeys(RULE_TABLES, RULES_SCHEMA),
}
