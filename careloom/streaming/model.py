"""Streaming jobs that update model tables incrementally. See `StreamingFeed` for their shared options."""

from pyspark.sql import DataFrame, SparkSession

from careloom.model import periods, staging, visits
from careloom.model.build import derive_table
from careloom.model.vocabulary import map_concepts
from careloom.operators.frames import aggregate_for_join
from careloom.operators.joins import KeySample, lookup_join
from careloom.runtime import materialize, scratch_space, run_concurrently
from careloom.sources.inputs import Inputs
from careloom.sources.skipping import (
    PARQUET_WRITE_OPTIONS,
    filter_by_keys,
    cluster_by_key,
)
from careloom.sources.upserts import read_current, upsert
from careloom.sources.warehouse import Warehouse
from careloom.streaming.deliveries import StreamingFeed

_INPATIENT_HISTORY = "inpatient_encounters"


def stream_measurements(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Map incoming observations for known patients to measurement concepts and append them to a table."""
    feed = StreamingFeed(
        "measurements", source, Warehouse(spark, target), files_per_batch, interval
    )
    inputs = Inputs(spark, source, vocabulary)

    def append_batch(batch_df: DataFrame) -> None:
        sample = KeySample(
            batch_df, "patient_id", "source_code", "source_vocabulary_id"
        )
        matched_df = lookup_join(
            batch_df, patient_ids_df, ["patient_id"], "left_semi", sample=sample
        )
        mapped_df = map_concepts(
            matched_df,
            code_map_df,
            "measurement_concept_id",
            domain="MEASUREMENT",
            sample=sample,
        )
        measurements_df = mapped_df.selectExpr(
            "patient_id AS patient",
            "encounter_id AS encounter",
            "observation_ts AS measurement_datetime",
            "measurement_concept_id",
            "source_code AS measurement_source_value",
            "numeric_value AS value_as_number",
            "unit_source_value",
            "received_on",
        )
        feed.warehouse.append(feed.name, measurements_df)

    with scratch_space(spark):
        patient_ids_df, code_map_df = run_concurrently(
            lambda: materialize(
                inputs["patients"].selectExpr("id AS patient_id").distinct()
            ),
            lambda: materialize(
                derive_table(inputs, "standard_code_map").filter(
                    "target_domain_id = 'MEASUREMENT'"
                )
            ),
        )
        feed.merge(
            staging.stage_observations(feed.read("observations"), keep=["received_on"]),
            append_batch,
        )
    return feed.warehouse.read(feed.name)


def stream_observation_periods(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each known patient's observation period. Encounters can extend a period however late they arrive.

    The streaming state is one small row per patient, and only changed patients are written.
    """
    feed = StreamingFeed(
        "observation_periods",
        source,
        Warehouse(spark, target),
        files_per_batch,
        interval,
    )
    patient_ids_df = aggregate_for_join(
        Inputs(spark, source)["patients"].selectExpr("id AS patient"), ["patient"]
    )
    encounters_df = staging.stage_encounters(
        feed.read("encounters"), keep=["received_on"]
    )
    periods_df = periods.compute_care_periods(
        encounters_df,
        "count(*) AS encounter_count",
        "max(received_on) AS last_received_on",
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        matched_df = batch_df.join(patient_ids_df, "patient", "left_semi")
        upsert(
            feed.warehouse, feed.name, batch_df.select("patient"), lambda _: matched_df
        )

    feed.merge(
        periods_df.withColumnRenamed("patient_id", "patient"),
        upsert_batch,
        output_mode="update",
    )
    return read_current(feed.warehouse, feed.name)


def stream_visits(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert visits from encounters that have a start time, replacing visits superseded by late arrivals.

    Same-day visits are merged incrementally. Inpatient stays may be extended, merged or split, so the
    inpatient encounter history is stored and used to recompute the stays of each batch's patients.
    """
    feed = StreamingFeed(
        "visits", source, Warehouse(spark, target), files_per_batch, interval
    )
    warehouse = feed.warehouse

    def upsert_batch(batch_df: DataFrame) -> None:
        inpatient_df = cluster_by_key(
            batch_df.filter("encounter_class = 'inpatient'"), "patient_id"
        )
        affected_patients_df, _ = run_concurrently(
            lambda: materialize(batch_df.select("patient_id").distinct()),
            lambda: warehouse.append(
                _INPATIENT_HISTORY, inpatient_df, **PARQUET_WRITE_OPTIONS
            ),
        )
        stays_df = visits.merge_stays(
            filter_by_keys(warehouse.read(_INPATIENT_HISTORY), affected_patients_df)
        )

        def recompute_visits(existing_df: DataFrame | None) -> DataFrame:
            same_day_visits_df = visits.merge_same_day_visits(
                batch_df if existing_df is None else batch_df.unionByName(existing_df)
            )
            return stays_df.unionByName(same_day_visits_df).selectExpr(
                *batch_df.columns
            )

        upsert(warehouse, feed.name, affected_patients_df, recompute_visits)

    encounters_df = staging.stage_encounters(feed.read("encounters")).filter(
        "start_ts IS NOT NULL"
    )
    feed.merge(visits.encounters_to_visits(encounters_df), upsert_batch)
    return read_current(warehouse, feed.name).selectExpr(
        "encounter_id", "patient_id AS patient", "* EXCEPT (encounter_id, patient_id)"
    )
