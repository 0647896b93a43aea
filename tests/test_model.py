"""Tests for the full model build on a handcrafted export and the sample data. All patients are synthetic."""

from datetime import datetime

import pytest

from careloom.model import periods, vocabulary
from careloom.model.build import derive_table
from careloom.plans import tables
from careloom.sources.inputs import Inputs
from tests.support import to_multiset, day, make_df, write_tables


def make_timestamp(day_number: int | None, hour: int = 9) -> datetime | None:
    return day_number and datetime.combine(
        day(day_number), datetime.min.time()
    ).replace(hour=hour)


def make_encounter(encounter_id, encounter_class, start_day, end_day, **extra_fields):
    timestamps = {
        "start_ts": make_timestamp(start_day),
        "stop_ts": make_timestamp(end_day, 17),
    }
    return {
        "id": encounter_id,
        "patient": "ann",
        "encounterclass": encounter_class,
        **timestamps,
        **extra_fields,
    }


def make_record(source_file, code, start_day, end_day=None, **extra_fields):
    return {
        "source_file": source_file,
        "patient": "ann",
        "code": code,
        "start_ts": make_timestamp(start_day),
        "stop_ts": make_timestamp(end_day),
        **extra_fields,
    }


def concept(concept_id, vocabulary_id, code, domain, concept_class="Any"):
    return {
        "concept_id": concept_id,
        "vocabulary_id": vocabulary_id,
        "concept_code": code,
        "domain_id": domain,
        "concept_class_id": concept_class,
        "standard_concept": "S",
    }


def make_relationship(concept_id_1, relationship_id, concept_id_2):
    return {
        "concept_id_1": concept_id_1,
        "relationship_id": relationship_id,
        "concept_id_2": concept_id_2,
    }


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    address = {"address": "1 Elm St", "city": "Ely", "state_name": " ohio"}
    return write_tables(
        tmp_path_factory.mktemp("export"),
        patients=[
            {"id": "ann", "gender": "f", "lat": "1.5", **address},
            {"id": "bob", "lat": "2.5", **address},
        ],
        encounters=[
            make_encounter("stay-1", "inpatient", 1, 3),
            make_encounter("stay-2", " INPATIENT", 4, 5),
            make_encounter("stay-3", "inpatient", 7, 8),
            make_encounter("er-admitted", "emergency", 1, 1),
            make_encounter("er-during", "emergency", 2, 2),
            make_encounter("checkup", "wellness", 1, None),
            make_encounter(
                "hospice",
                "hospice",
                20,
                21,
                provider="doc",
                code="308646001",
                reasoncode="flu",
            ),
        ],
        observations=[
            {
                "patient": "ann",
                "encounter": "checkup",
                "code": "height",
                "observation_ts": make_timestamp(1),
                "value_text": "170",
            },
            {"patient": "stranger", "code": "height"},
        ],
        patient_records=[
            make_record("devices", "pump", 20, encounter="hospice"),
            make_record("conditions", "FLU", 1, source_system="snomed-ct"),
            make_record("conditions", "grippe", 99, 93, source_system="SNOMED"),
            make_record("medications", "pill", 1, 11),
            make_record("medications", "pill", 21, 31),
        ],
        registries=[
            {"id": "doc", "source_file": "providers"},
            {"id": "oh", "source_file": "states", "full_name": "Ohio"},
        ],
        concept=[
            concept(1, "SNOMED", "FLU", "Condition"),
            concept(2, "LOINC", "height", "Measurement"),
            concept(3, "RxNorm", "pill", "Drug"),
            concept(4, "RxNorm", "salt", "Drug", "Ingredient"),
        ],
        concept_relationship=[
            *(
                make_relationship(concept_id, "Maps to", concept_id)
                for concept_id in (1, 2, 3, 4)
            ),
            make_relationship(3, "Is a", 4),
        ],
        source_to_concept_map=[
            {
                "source_code": "grippe",
                "source_vocabulary_id": "SNOMED",
                "target_concept_id": 1,
            }
        ],
        vocabulary=[{"vocabulary_id": "None", "vocabulary_version": "v1"}],
    )


def test_drug_era_infers_end_date_from_days_supply_and_uses_provided_ancestors(
    spark, export
):
    inputs = Inputs(spark, export)
    ancestors_df = make_df(
        spark, "ancestor_concept_id descendant_concept_id", [(4, 77), (3, 77)]
    )
    ingredients_df = vocabulary.class_members(
        inputs["concept"], inputs["concept_relationship"], ancestors_df
    )
    exposures_df = make_df(
        spark,
        "person_id drug_concept_id drug_exposure_start_date drug_exposure_end_date days_supply:bigint",
        [(1, 77, day(1), None, 10)] * 2
        + [(1, 77, day(21), day(31), None), (2, 77, day(1), None, 0)],
    )
    eras_df = periods.drug_era(
        periods.merge_drugs(periods.drug_spans(exposures_df), ingredients_df)
    )
    assert to_multiset(eras_df) == to_multiset(
        [(1, 1, 4, day(1), day(31), 3, 0), (2, 2, 4, day(1), day(2), 1, 0)]
    )


def test_standard_code_map_uses_precomputed_input(spark, tmp_path):
    mapping = {
        "source_code": "x",
        "source_vocabulary_id": "Snomed ",
        "target_concept_id": 5,
    }
    mapping_rows = (
        {**mapping, "target_standard_concept": flag} for flag in ("s", "C", None)
    )
    code_map_df = derive_table(
        Inputs(
            spark, write_tables(tmp_path, source_to_standard_vocab_map=mapping_rows)
        ),
        "standard_code_map",
    )
    assert to_multiset(code_map_df.select(*mapping)) == to_multiset(
        [("x", "SNOMED", 5)]
    )
