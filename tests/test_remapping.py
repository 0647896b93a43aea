"""Tests for applying site-specific code mappings to an existing build versus building with them from scratch."""

import json
import shutil

import pytest

from careloom.model.build import dependents_of
from careloom.runtime import parallel_map
from tests.support import rows

# Map the most frequent local code in each selected source file to a standard concept in that file's domain.
ENTRIES_SQL = """
    WITH coded AS (
        SELECT code, 'LOINC' AS vocabulary, 'Measurement' AS domain_id FROM observations
        UNION ALL SELECT code, 'RxNorm', 'Drug' FROM patient_records WHERE source_file = 'medications'
        UNION ALL SELECT code, 'SNOMED', 'Condition' FROM patient_records
                  WHERE source_file = 'conditions' AND source_system = 'SNOMED-CT'
    )
    SELECT mode(code ORDER BY code), vocabulary, 0, min(target) FROM coded
    JOIN (
        SELECT domain_id, min(concept_id) AS target FROM concept
        WHERE standard_concept = 'S' AND (domain_id != 'Drug' OR concept_class_id = 'Ingredient') GROUP BY ALL
    ) USING (domain_id)
    WHERE code NOT IN (SELECT concept_code FROM concept) GROUP BY ALL ORDER BY vocabulary"""


def test_finds_cdm_tables_downstream_of_source_to_concept_map():
    cdm_tables = {
        name.removeprefix("cdm_")
        for name in dependents_of("source_to_concept_map")
        if name.startswith("cdm_")
    }
    event_tables = "condition_occurrence drug_exposure procedure_occurrence device_exposure measurement observation"
    assert cdm_tables == {
        *event_tables.split(),
        "condition_era",
        "drug_era",
        "visit_occurrence",
        "visit_detail",
        "death",
    }
