"""Build the dimension tables (person, location, care site, provider) and the CDM source metadata."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careloom import __version__
from careloom.functions.sql import literal_columns, midnight, recode
from careloom.model import concepts
from careloom.model.origins import get_origin_columns
from careloom.operators.frames import aggregate_for_join
from careloom.operators.joins import KeySample, lookup_join, many_to_many_join
from careloom.operators.numbering import assign_ids

_ADDRESS_COLUMNS = (
    "street_address AS address_1",
    "coalesce(city, 'Unknown') AS city",
    "coalesce(state_name, 'Unknown') AS state_name",
    "zip",
)


def person_ids(patients: DataFrame) -> DataFrame:
    """Map each distinct `patient_id` to a sequential surrogate key, ordered by `patient_id`."""
    return assign_ids(
        patients.select("patient_id").distinct(), ["patient_id"], "person_id"
    )


def with_person_id(
    df: DataFrame, persons: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Replace `patient_id` with `person_id` in staged records, dropping rows with no matching person."""
    return lookup_join(df, persons, ["patient_id"], sample=sample).drop("patient_id")


def locations(patients: DataFrame, states: DataFrame) -> DataFrame:
    """Deduplicate patient addresses and assign location ids. Different coordinates count as different locations."""
    addresses = patients.selectExpr(
        *_ADDRESS_COLUMNS, "county", "latitude", "longitude"
    ).distinct()
    sort_keys = ["state_name", "city", "coalesce(zip, '')", "coalesce(address_1, '')"]
    with_ids = assign_ids(
        addresses,
        [*sort_keys, "zip", "address_1", "county", "latitude", "longitude"],
        "location_id",
    )
    abbreviations = aggregate_for_join(
        states, ["state_name"], "min(state_abbreviation) AS state"
    )
    return with_ids.join(abbreviations, "state_name", "left").selectExpr(
        "location_id",
        "address_1",
        "city",
        "state_name",
        "state",
        "zip",
        "county",
        "latitude",
        "longitude",
        "zip AS location_source_value",
        *literal_columns(
            country_concept_id=concepts.UNITED_STATES, country_source_value="US"
        ),
    )


def patient_locations(patients: DataFrame, homes: DataFrame) -> DataFrame:
    """Join each patient row to every location with the same address, ignoring county and coordinates."""
    join_keys = ["address_1", "city", "state_name", "zip"]
    patient_columns = ("patient_id", "birth_date", "gender", "race", "ethnicity")
    patient_addresses = patients.selectExpr(
        *patient_columns, *_ADDRESS_COLUMNS, *get_origin_columns(patients)
    )
    return many_to_many_join(
        patient_addresses,
        homes.selectExpr("location_id", *join_keys),
        join_keys,
        nulls_match=True,
    ).drop(*join_keys)


def person(located_patients: DataFrame, persons: DataFrame) -> DataFrame:
    """Build the person table. Duplicate patient rows or multiple locations per address produce duplicate persons."""
    return located_patients.join(persons, "patient_id").selectExpr(
        "person_id",
        f"{recode('gender', concepts.PERSON_GENDERS, concepts.UNMAPPED)} AS gender_concept_id",
        "year(birth_date) AS year_of_birth",
        "month(birth_date) AS month_of_birth",
        "day(birth_date) AS day_of_birth",
        f"{midnight('birth_date')} AS birth_datetime",
        f"{recode('race', concepts.RACES, concepts.UNMAPPED)} AS race_concept_id",
        f"{recode('ethnicity', concepts.ETHNICITIES, concepts.UNMAPPED)} AS ethnicity_concept_id",
        "location_id",
        "patient_id AS person_source_value",
        *(f"{name} AS {name}_source_value" for name in ("gender", "race", "ethnicity")),
        *get_origin_columns(located_patients),
    )


def care_sites(organizations: DataFrame) -> DataFrame:
    """Build care sites from organizations, assigning surrogate keys in `organization_id` order."""
    return assign_ids(organizations, ["organization_id"], "care_site_id").selectExpr(
        "care_site_id",
        "organization_name AS care_site_name",
        "organization_id AS care_site_source_value",
        *literal_columns(place_of_service_concept_id=concepts.UNMAPPED),
        "city",
        "state_name",
        "zip",
    )


def provider_ids(providers: DataFrame) -> DataFrame:
    """Assign surrogate keys to staged providers, ordered by source id."""
    return assign_ids(providers, ["provider_source_value"], "provider_id")


def with_provider_id(
    df: DataFrame, providers: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Swap `provider_source_value` for `provider_id`, which is null for an unknown provider."""
    provider_lookup = providers.selectExpr("provider_source_value", "provider_id")
    return lookup_join(
        df, provider_lookup, ["provider_source_value"], "left", sample=sample
    ).drop("provider_source_value")


def provider(providers: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the provider table. Providers with an unknown organization are kept with a null `care_site_id`."""
    gender_expr = recode(
        "gender_source_value", concepts.PROVIDER_GENDERS, concepts.UNMAPPED
    )
    site_ids = sites.selectExpr(
        "care_site_source_value AS organization_id", "care_site_id"
    )
    return providers.join(site_ids, "organization_id", "left").selectExpr(
        "provider_id",
        "provider_name",
        "provider_source_value",
        "care_site_id",
        f"{gender_expr} AS gender_concept_id",
        "gender_source_value",
        f"{gender_expr} AS gender_source_concept_id",
        *literal_columns(specialty_concept_id=concepts.GENERAL_PRACTICE),
        "specialty_source_value",
        *literal_columns(specialty_source_concept_id=concepts.GENERAL_PRACTICE),
    )


def build_cdm_source(
    spark: SparkSession, source_name: str, release_date: date, vocabulary_version: str
) -> DataFrame:
    """Build the single-row CDM source table that records the build's provenance."""
    return spark.range(1, numPartitions=1).selectExpr(
        *literal_columns(
            cdm_source_name=source_name,
            cdm_source_abbreviation=source_name,
            cdm_holder=source_name,
            source_description="A raw health-record export, mapped to the common data model.",
            cdm_etl_reference=f"careloom {__version__}",
            source_release_date=release_date,
            cdm_release_date=release_date,
            cdm_version="5.4",
            vocabulary_version=vocabulary_version,
            cdm_version_concept_id=concepts.MODEL_VERSION,
        )
    )
