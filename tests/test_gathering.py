"""Compare event tables built together from record blocks with the same tables built individually. All rows are synthetic."""

import pytest

from careloom.model import gathering
from careloom.model.build import CLINICAL_TABLES, ModelBuilder
from careloom.quality.default_rules import EVENT_TABLES
from careloom.sources.inputs import Inputs
from careloom.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCASTS,
    to_multiset,
    measured,
    noon,
    rows,
    settings,
    write_tables,
)

EVENTS = [f"cdm_{table}" for table in EVENT_TABLES]
LOOKUPS = (
    "stg_person_ids",
    "stg_encounter_context",
    "standard_code_map",
    "source_code_map",
)
NUM_RECORDS = 6000


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    """Build inputs with null timestamps, an unknown patient, and null, duplicate, unknown or wrong-patient encounters."""
    patients = ["ann", "bob", "ann", "stranger", "cy"]
    encounters = ["e1", "e2", "unknown", None]
    timestamps = [noon(day_number) for day_number in (None, 1, 2, 3, 30, 31, 400)]
    observations = [
        (
            patients[n % 5],
            encounters[n % 4],
            timestamps[n % 7],
            "abb"[n % 3],
            str(n % 11),
        )
        for n in range(NUM_RECORDS)
    ]
    visit = ("e1", "ann", "wellness", noon(1))
    export_dir = write_tables(
        tmp_path_factory.mktemp("export"),
        patients=rows("id", ("cy",), ("ann",), ("bob",)),
        encounters=rows(
            "id patient encounterclass start_ts",
            visit,
            visit,
            ("e2", "bob", "wellness", noon(30)),
        ),
        observations=rows(
            "patient encounter observation_ts code value_text",
            *observations,
            (None,) * 5,
        ),
        patient_records=rows(
            "source_file patient encounter start_ts",
            ("procedures", "bob", "e2", noon(3)),
        ),
        registries=[],
        concept=rows(
            "concept_id vocabulary_id concept_code domain_id standard_concept",
            (1, "LOINC", "a", "Measurement", "S"),
            (2, "LOINC", "c", "Measurement", "S"),
        ),
        concept_relationship=rows(
            "concept_id_1 relationship_id concept_id_2",
            (1, "Maps to", 1),
            (1, "Maps to", 2),
        ),
    )
    return Inputs(spark, export_dir)


@pytest.fixture(scope="module")
def staged(inputs) -> dict:
    names = [*LOOKUPS, *CLINICAL_TABLES, "stg_observations"]
    return dict(
        zip(names, ModelBuilder(inputs, Warehouse(inputs.spark), names).tables(*names))
    )


def test_records_are_shuffled_once_for_all_tables_and_reused_for_remapping(
    spark, inputs, staged, tmp_path
):
    warehouse = Warehouse(spark)
    expected = ModelBuilder(inputs, given=staged).table("cdm_measurement")
    for run, max_shuffled_rows in (
        ("first", 1.2 * NUM_RECORDS),
        ("again", 0.02 * NUM_RECORDS),
    ):
        with measured(spark, tmp_path / run) as metrics:
            ModelBuilder(inputs, warehouse, EVENTS, given=staged).tables(*EVENTS)
        assert metrics.rows_shuffled < max_shuffled_rows
        assert to_multiset(
            warehouse.read("cdm_measurement").select(expected.columns)
        ) == to_multiset(expected)

    restaged = staged | {
        "stg_observations": Warehouse(spark).write(
            "none", staged["stg_observations"].limit(0)
        )
    }
    assert (
        ModelBuilder(inputs, warehouse, EVENTS, given=restaged)
        .table("cdm_measurement")
        .count()
        == 1
    )


def test_day_exceeding_max_block_size_disables_blocks_and_preserves_ids(
    spark, inputs, staged, monkeypatch
):
    monkeypatch.setattr(gathering, "_MOST_BLOCK_ROWS", 99)
    warehouse = Warehouse(spark)
    expected = ModelBuilder(inputs, given=staged).table("cdm_observation")
    actual = ModelBuilder(inputs, warehouse, EVENTS, given=staged).table(
        "cdm_observation"
    )
    assert (
        gathering.RECORD_BLOCK
        not in warehouse.read_blocks(gathering.EVENT_RECORDS).columns
    )
    assert to_multiset(actual.select(expected.columns)) == to_multiset(expected)


def test_ids_are_preserved_when_patients_and_encounters_span_many_blocks(
    spark, inputs, staged, monkeypatch
):
    monkeypatch.setattr(gathering, "_USUAL_BLOCK_ROWS", 200)
    warehouse = Warehouse(spark)
    expected = ModelBuilder(inputs, given=staged).table("cdm_measurement")
    actual = ModelBuilder(inputs, warehouse, EVENTS, given=staged).table(
        "cdm_measurement"
    )
    assert (
        warehouse.read_blocks(gathering.EVENT_RECORDS)
        .select(gathering.RECORD_BLOCK)
        .distinct()
        .count()
        > 8
    )
    assert to_multiset(actual.select(expected.columns)) == to_multiset(expected)


def test_context_lookup_does_not_shuffle_extra_copies_of_record_ids(
    spark, staged, tmp_path
):
    ids = spark.range(NUM_RECORDS)
    warehouse = Warehouse(spark)
    patient_expr = "sha2(string(id), 512) AS patient_id"
    encounter_expr = "sha2(string(~id), 512) AS encounter_id"
    persons = ids.selectExpr(patient_expr, "id AS person_id")
    context = ids.selectExpr(
        encounter_expr, "id AS visit_occurrence_id", "id AS provider_id"
    )
    empty_dfs = (staged[name].limit(0) for name in ("stg_devices", "stg_observations"))
    records = gathering.stack_records(
        ids.selectExpr(patient_expr, encounter_expr), *empty_dfs
    )
    with settings(spark, NO_BROADCASTS), measured(spark, tmp_path / "log") as metrics:
        gathering.write_event_records(warehouse, records, persons, context)
    assert (
        warehouse.read(gathering.EVENT_RECORDS)
        .filter("person_id = visit_occurrence_id")
        .count()
        == NUM_RECORDS
    )
    # Each id is 128 bytes. A record contributes two ids and its person one; its encounter is shuffled twice.
    assert metrics.bytes_shuffled < 7 * 128 * NUM_RECORDS
