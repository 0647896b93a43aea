"""Test that sorted and bucketed tables return the same rows and, per the event log, reduce reads and shuffles."""

import pytest

from careloom.model import incremental
from careloom.operators.frames import aggregate
from careloom.runtime import materialize
from careloom.sources import skipping
from careloom.sources.schemas import RAW_SCHEMAS, conform_to_schema
from careloom.sources.upserts import read_current
from careloom.sources.warehouse import Warehouse
from tests.support import NO_BROADCASTS, to_multiset, make_df, measured, settings


@pytest.mark.parametrize("rows_per_key", [1, 20])
def test_selective_key_filter_uses_data_skipping(spark, tmp_path, rows_per_key):
    warehouse = Warehouse(spark)
    history = spark.range(1_000_000).selectExpr(
        f"md5(string(id DIV {rows_per_key})) AS patient_id", "id"
    )
    for batch in (history.filter("id < 500000"), history.filter("id >= 500000")):
        warehouse.append(
            "history",
            skipping.cluster_by_key(batch, "patient_id"),
            **skipping.PARQUET_WRITE_OPTIONS,
        )
    keys = range(0, 48_000, 4000)
    keys_df = materialize(
        spark.range(keys.start, keys.stop, keys.step).selectExpr(
            "md5(string(id)) AS patient_id"
        )
    )
    with measured(spark, tmp_path / "log") as metrics:
        actual = to_multiset(
            skipping.filter_by_keys(warehouse.read("history"), keys_df).select("id")
        )
    assert actual == to_multiset(
        (key * rows_per_key + offset,) for key in keys for offset in range(rows_per_key)
    )
    assert metrics.rows_read < 250_000


def test_key_filter_handles_unclustered_rows_and_keys_exceeding_slot_limit(
    spark, monkeypatch
):
    warehouse = Warehouse(spark)
    warehouse.append("history", spark.range(10))
    assert to_multiset(
        skipping.filter_by_keys(warehouse.read("history"), spark.range(8, 12))
    ) == to_multiset(spark.range(8, 10))
    warehouse.append(
        "history",
        skipping.cluster_by_key(spark.range(10, 20), "id"),
        **skipping.PARQUET_WRITE_OPTIONS,
    )
    for max_slots in (100, 2):
        monkeypatch.setattr(skipping, "_MOST_SLOTS", max_slots)
        assert to_multiset(
            skipping.filter_by_keys(warehouse.read("history"), spark.range(8, 12))
        ) == to_multiset(spark.range(8, 12))
    assert skipping.filter_by_keys(warehouse.read("history"), spark.range(0)).isEmpty()


def test_small_condition_load_avoids_full_history_scan(spark, tmp_path):
    def make_conditions(count: int, start_date: str):
        constant_exprs = (
            "'conditions' AS source_file",
            "'SNOMED-CT' AS source_system",
            "'flu' AS code",
        )
        df = spark.range(count).selectExpr(
            "md5(string(id)) AS patient", f"'{start_date}' AS start_ts", *constant_exprs
        )
        return materialize(conform_to_schema(df, RAW_SCHEMAS["patient_records"]))

    columns = "source_code source_vocabulary_id:string source_concept_id target_concept_id target_domain_id:string"
    warehouse = Warehouse(spark)
    code_map = make_df(spark, columns, [("flu", "SNOMED", 1, 1, "CONDITION")])
    incremental.merge_condition_load(
        warehouse, make_conditions(600_000, "2020-01-01"), code_map, 1
    )
    with measured(spark, tmp_path / "log") as metrics:
        incremental.merge_condition_load(
            warehouse, make_conditions(3, "2020-01-20"), code_map, 2
        )
    assert metrics.rows_read < 0.1 * 2 * 600_000
    eras = (
        read_current(warehouse, incremental.ERAS)
        .groupBy("occurrence_count", "since_load")
        .count()
    )
    assert to_multiset(eras) == to_multiset([(1, 1, 599_997), (2, 2, 3)])


@pytest.fixture(scope="module")
def events(spark):
    person_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 = 1 THEN NULL ELSE id % 1000 END AS person_id"
    return materialize(
        spark.range(60_000, numPartitions=6).selectExpr(person_expr, "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bucketed_join_shuffles_only_the_lookup_table(spark, events, tmp_path, how):
    warehouse = Warehouse(spark, str(tmp_path / "model"))
    assert warehouse.write_bucketed("events", events, "person_id", 5).count() == 60_000
    warehouse.commit()
    persons = materialize(
        spark.range(5, 1500).selectExpr("id DIV 2 AS person_id", "id AS born")
    )
    with settings(spark, NO_BROADCASTS):
        bucketed_events = Warehouse(spark, warehouse.root).read_bucketed("events")
        joined = bucketed_events.join(persons, how)
        assert to_multiset(joined.rows) == to_multiset(
            events.join(persons, "person_id", how)
        )
        with measured(spark, tmp_path / "log") as metrics:
            aggregate(joined.bucketed, ["person_id"], "max(id)").collect()
    assert (
        bucketed_events.layout.hot_keys == [7]
        and metrics.rows_shuffled <= persons.count()
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("careloom_")
    ]


def test_bucketed_table_can_be_empty_and_overwrite_removes_bucketing(spark, events):
    warehouse = Warehouse(spark)
    assert warehouse.write_bucketed("events", events.limit(0), "person_id", 4).isEmpty()
    assert warehouse.read_bucketed("events").rows.isEmpty()
    warehouse.write("events", events)
    assert warehouse.read_bucketed("events") is None
