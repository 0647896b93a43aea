"""Tests for loading CSV deliveries. All patients, notes and malformed values are synthetic."""

import json
from datetime import date, datetime

import pytest

from careloom.plans import loading, staging
from careloom.sources.delimited import DIALECTS, read_csv, write_csv
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import MODEL_SCHEMAS, RAW_SCHEMAS, parse_schema
from careloom.sources.warehouse import Warehouse
from tests.support import to_multiset, make_df, settings

# A raw EHR export: one file per record type, with upper-case headers.
SEPARATE_FILES = {
    "patients": "Id,BIRTHDATE,FIRST,STATE,ZIP\np1,1980-05-06,Ann,Ohio,01234\n",
    "encounters": "Id,START,STOP,PATIENT,BASE_ENCOUNTER_COST\ne1,2020-01-02T03:04:05Z,soon,p1,12.5\n",
    "observations": "DATE,PATIENT,CODE,VALUE,TYPE\n2020-01-02T03:04:05Z,p1,8302-2,170.5,numeric\n",
    "conditions": "START,STOP,PATIENT,SYSTEM,CODE\n2020-01-02,,p1,SNOMED-CT,007\n",
    "medications": "START,PATIENT,CODE,DISPENSES\n2020-01-02T03:04:05Z,p1,314231,2\n",
    "procedures": "START,PATIENT,CODE\n",
    "immunizations": "DATE,PATIENT,CODE\n2020-02-03T00:00:00Z,p1,140\n",
    "devices": "START,PATIENT,CODE,UDI\n",
    "allergies": "START,PATIENT,CODE,SYSTEM\n",
    "payer_transitions": "PATIENT,START_DATE,END_DATE,PAYER\np1,2019-01-01,2019-12-31,y1\n",
    "organizations": "Id,NAME,STATE\no1,Mercy,OH\n",
    "providers": "Id,ORGANIZATION,NAME\nd1,o1,Lee\n",
    "payers": "Id,NAME,STATE_HEADQUARTERED\ny1,Mutual,OH\n",
    "states_map": "state,state_abbreviation\nOhio,OH\n",
    "imaging_studies": "Id,DATE\ni1,2020-01-02T03:04:05Z\n",
}


def deliver(directory, files) -> str:
    directory.mkdir()
    for name, content in files.items():
        (directory / f"{name}.csv").write_bytes(content.encode())
    return str(directory)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        "a,b",
        'say "hi"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "crlf\r\nend",
        "cr\rend",
        "\n",
    ]
    texts += [" ", "#hash", "007", "µ🙂", "\ttab", "null", "x" * 50_000, None]
    columns = "text row_id seen_ts"
    rows = [
        (text, i, datetime(2018, 11, 4, 0, 30, 0, i)) for i, text in enumerate(texts)
    ]
    write_csv(make_df(spark, columns, rows), str(tmp_path / "rows"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "rows"), parse_schema(columns))
    ) == to_multiset(rows)


def test_read_csv_parses_special_floats_and_arrays(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        'size,units,flag\nNaN,"[1,2]",true\n-Infinity,[],no\n98.6F,oops,maybe\n'
    )
    loaded_df = read_csv(
        spark,
        str(tmp_path / "rows.csv"),
        parse_schema("size:double units:array<bigint> flag:boolean"),
    )
    assert [
        tuple(row)
        for row in loaded_df.selectExpr("string(size)", "units", "flag").collect()
    ] == [
        ("NaN", [1, 2], True),
        ("-Infinity", [], False),
        (None, None, None),
    ]


def test_csv_round_trip_preserves_full_export(spark, small, tmp_path):
    source_tables = Inputs(spark, small).tables(*RAW_SCHEMAS)
    for name, df in source_tables.items():
        write_csv(df, str(tmp_path / "export" / f"{name}.csv"))
    loading.load_raw_export(
        spark, str(tmp_path / "export"), target=str(tmp_path / "loaded")
    )
    for name, df in (
        Inputs(spark, str(tmp_path / "loaded")).tables(*RAW_SCHEMAS).items()
    ):
        assert to_multiset(df) == to_multiset(source_tables[name].replace("", None))


def test_raw_export_files_are_unioned_and_cast(spark, tmp_path):
    source = deliver(tmp_path / "export", SEPARATE_FILES)
    target = str(tmp_path / "loaded")
    profile = {
        row[:2]: row[2:]
        for row in loading.load_raw_export(spark, source, target=target).collect()
    }
    warehouse = Warehouse(spark, target)
    assert to_multiset(
        warehouse.read("patients").select("first_name", "state_name", "zip")
    ) == to_multiset([("Ann", "Ohio", "01234")])
    assert to_multiset(
        warehouse.read("registries").select("source_file", "id", "full_name")
    ) == to_multiset(
        [
            ("organizations", "o1", "Mercy"),
            ("providers", "d1", "Lee"),
            ("payers", "y1", "Mutual"),
            ("states", "OH", "Ohio"),
        ]
    )
    assert to_multiset(warehouse.read("imaging_studies")) == to_multiset(
        [("i1", "2020-01-02T03:04:05Z")]
    )
    assert profile["encounters", "start_ts"] == (
        1,
        0,
        1,
        None,
        datetime(2020, 1, 2, 3, 4, 5),
    )
    assert profile["encounters", "stop_ts"] == (1, 1, 0, None, None)
    assert profile["patient_records", "code"] == (4, 1, 3, 12, None)
    staged_df = staging.stage_patient_records(spark, source).select(
        "source_vocabulary_id", "source_code", "start_date"
    )
    assert to_multiset(staged_df) == to_multiset(
        [
            ("SNOMED", "007", date(2020, 1, 2)),
            ("RXNORM", "314231", date(2020, 1, 2)),
            ("CVX", "140", date(2020, 2, 3)),
        ]
    )


def test_undeclared_raw_columns_are_preserved_as_strings(spark, tmp_path):
    overrides = {
        "patients": "Id,Shoe.Size\np1,041\n",
        "payer_transitions": "PATIENT,SECONDARY_PAYER,OWNER_NAME\np1,y2,Ann\n",
        "allergies": "START,PATIENT,CODE,REACTION1\n2020-01-02,p1,1,007\n",
    }
    source = deliver(tmp_path / "export", SEPARATE_FILES | overrides)
    target = str(tmp_path / "loaded")
    loading.load_raw_export(spark, source, target=target)
    warehouse = Warehouse(spark, target)
    assert warehouse.read("patients").first()["shoe.size"] == "041"
    assert to_multiset(
        warehouse.read("patient_records").select("source_file", "reaction1").dropna()
    ) == to_multiset([("allergies", "007")])
    staged_df = staging.stage_payer_transitions(spark, target).select(
        "secondary_payer_id", "plan_ownership", "owner_name"
    )
    assert to_multiset(staged_df) == to_multiset([("y2", None, "Ann")])


def test_load_handles_schema_drift_across_deliveries(spark, tmp_path):
    header = "PATIENT,MEMBERID,START_DATE,END_DATE,PAYER,SECONDARY_PAYER,PLAN_OWNERSHIP"
    deliver(
        tmp_path / "1",
        {"payer_transitions": f"{header}\np1,007,2020-01-02,soon,y1,,Self\n"},
    )
    drifted_header = ",".join(["OWNER_ZIP", "OWNER_NAME", *header.split(",")[::-1]])
    deliver(
        tmp_path / "10",
        {"payer_transitions": f'{drifted_header}\n01234," Lee,\nAnn",,y2,y1,,,,p2\n'},
    )
    loaded_df = loading.load_changing_deliveries(
        spark, str(tmp_path), target=str(tmp_path / "loaded")
    )
    assert to_multiset(loaded_df) == to_multiset(
        [
            (1, "p1", "007", date(2020, 1, 2), None, "y1", None, "Self", None, None),
            (10, "p2", None, None, None, "y1", "y2", None, " Lee,\nAnn", "01234"),
        ]
    )
    warehouse = Warehouse(spark, str(tmp_path / "loaded"))
    assert to_multiset(warehouse.read("delivery_columns")) == to_multiset(
        [(1, "owner_name", "missing"), (10, "owner_zip", "undeclared")]
    )
    assert to_multiset(
        warehouse.read("stg_payer_transitions").select("secondary_payer_id")
    ) == to_multiset([(None,), ("y2",)])


@pytest.mark.parametrize("dialect", DIALECTS)
def test_file_without_multiline_fields_is_read_in_parallel(spark, tmp_path, dialect):
    lines = (
        DIALECTS[dialect].separator.join(fields)
        for fields in [("patient", "code"), *[("p1", "8302-2")] * 20_000]
    )
    source = deliver(tmp_path / "export", {"observations": "\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_sizes = to_multiset(
            Inputs(spark, source, dialect=dialect)["observations"].selectExpr(
                "spark_partition_id()", "code"
            )
        )
    assert partition_sizes.total() == 20_000 and len(partition_sizes) > 1


def test_load_raises_on_missing_directory_or_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.load_raw_export(spark, str(tmp_path / "nowhere"))
    partial_export = deliver(
        tmp_path / "export",
        {
            name: content
            for name, content in SEPARATE_FILES.items()
            if name != "devices"
        },
    )
    with pytest.raises(FileNotFoundError, match="devices"):
        loading.load_raw_export(spark, partial_export, target=str(tmp_path / "loaded"))
    assert Warehouse(spark, str(tmp_path / "loaded")).names() == []


def test_cdm_export_is_conformed_to_schema_by_column_name(spark, tmp_path):
    files = {
        "DEATH": '﻿"death_datetime","death_date","person_id","remark"\r\n2024-12-04 01:02:03.000,20241204,x7,late\r\n',
        "cdm_episode_event": "episode_id,event_id,episode_event_field_concept_id\n",
    }
    source = deliver(tmp_path / "export", files)
    target = str(tmp_path / "loaded")
    profile = {
        row[:2]: row[2:]
        for row in loading.load_cdm_export(spark, source, target=target).collect()
    }
    death_df = Warehouse(spark, target).read("cdm_death")
    assert dict(death_df.dtypes) == MODEL_SCHEMAS["death"]
    assert to_multiset(death_df) == to_multiset(
        [
            (
                None,
                date(2024, 12, 4),
                datetime(2024, 12, 4, 1, 2, 3),
                None,
                None,
                None,
                None,
            )
        ]
    )
    assert profile["cdm_death", "death_date"] == (1, 0, 1, date(2024, 12, 4))
    assert profile["cdm_episode_event", "event_id"] == (0, 0, 0, None)
    with pytest.raises(FileExistsError):
        loading.load_cdm_export(spark, source, target=target)


def test_load_vocabulary_supports_unquoted_tsv(spark, tmp_path):
    files = {
        "CONCEPT": "concept_id\tconcept_name\tvocabulary_id\tconcept_code\tvalid_start_date\n"
        '1\t"Quoted" name, 5" long\tV\t007\t19700101\n',
        "CONCEPT_RELATIONSHIP": "concept_id_1\tconcept_id_2\n1\t1\n1\t2\n2\t1\n",
        "DOMAIN": "domain_id\tdomain_name\nDrug\tDrug\n",
    }
    source = deliver(tmp_path / "files", files)
    target = str(tmp_path / "loaded")
    summary_df = loading.load_vocabulary(
        spark, source, target=target, separator="\t", quote="", multiline=False
    )
    assert to_multiset(summary_df) == to_multiset(
        [("V", 1, 0, 0, 1, date(1970, 1, 1), None, 2)]
    )
    warehouse = Warehouse(spark, target)
    concepts_df = warehouse.read("concept").select("concept_name", "concept_code")
    assert to_multiset(concepts_df) == to_multiset([('"Quoted" name, 5" long', "007")])
    assert warehouse.names() == ["concept", "concept_relationship", "domain"]
    with pytest.raises(ValueError, match="separator"):
        loading.load_vocabulary(spark, source)
