"""Streaming data quality jobs for incoming deliveries. See `StreamingFeed` for their shared options.

State from earlier deliveries grows with the data and may be skewed, so it is stored in append-only tables
rather than in the streaming state store, and joined in batch, where Spark can split a hot key.
Those tables are partitioned by month, and each micro-batch reads only the partitions it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from careloom.functions.sql import day_of, month_of
from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.operators.joins import KeySample, lookup_join, prune_lookup
from careloom.quality import faults
from careloom.runtime import materialize, run_concurrently
from careloom.sources.inputs import Inputs
from careloom.sources.schemas import RAW_SCHEMAS
from careloom.sources.warehouse import Warehouse
from careloom.streaming.deliveries import StreamingFeed

_FIRST_SEEN_TABLE = "observations_first_seen"
_ENCOUNTER_DATES = "encounter_dates"
_PENDING_OBSERVATIONS = "observations_without_encounter"

_DELIVERY_QUALITY_METRICS = (
    "missing_time",
    "missing_encounter",
    "unknown_patient",
    "unknown_code",
    "late_rows",
)


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: str | None = None,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    late_days: int = 30,
) -> DataFrame:
    """Maintain counts of incomplete, unmatched, late and duplicate observations per delivery date.

    Among identical rows, one with the earliest delivery date counts as the original, even if its file arrives last.
    """
    feed = StreamingFeed(
        "delivery_quality", source, Warehouse(spark, target), files_per_batch, interval
    )
    inputs = Inputs(spark, source, vocabulary)
    warehouse = feed.warehouse
    patients = aggregate_for_join(
        inputs["patients"].selectExpr("id AS patient"), ["patient"], "TRUE AS listed"
    )
    loinc_concepts = (
        inputs["concept"]
        .filter("vocabulary_id = 'LOINC'")
        .selectExpr("concept_code AS code")
    )
    codes = aggregate_for_join(loinc_concepts, ["code"], "TRUE AS coded")
    hash_columns_sql = ", ".join(
        f"CAST({name} AS STRING)"
        for name in RAW_SCHEMAS["observations"]
        if name != "received_on"
    )
    observations = feed.read("observations").selectExpr(
        "received_on",
        "patient",
        "code",
        f"unhex(sha2(to_json(array({hash_columns_sql})), 256)) AS digest",
        f"{month_of('observation_ts')} AS month",
        "observation_ts IS NULL AS missing_time",
        "encounter IS NULL AS missing_encounter",
        f"datediff(received_on, {day_of('observation_ts')}) > {late_days} AS late_rows",
    )

    def process_batch(batch_df: DataFrame) -> None:
        sample = KeySample(batch_df, "patient", "code")
        with_patients = lookup_join(
            batch_df, patients, ["patient"], "left", sample=sample
        )
        flagged = lookup_join(
            with_patients, prune_lookup(codes), ["code"], "left", sample=sample
        ).selectExpr(
            "*", "listed IS NULL AS unknown_patient", "coded IS NULL AS unknown_code"
        )
        # Count every row as a duplicate, then subtract the first occurrences.
        counts = aggregate(
            flagged,
            ["received_on"],
            "count(*) AS row_count",
            *(
                f"count_if({metric}) AS {metric}"
                for metric in _DELIVERY_QUALITY_METRICS
            ),
            "count(*) AS resent_rows",
        )
        adjustments = _upsert_first_seen_deltas(warehouse, batch_df).selectExpr(
            "received_on", "-change AS resent_rows"
        )
        partial_counts = counts.unionByName(adjustments, allowMissingColumns=True)
        if feed.name in warehouse:
            partial_counts = partial_counts.unionByName(warehouse.read(feed.name))
        sum_exprs = (f"sum({name}) AS {name}" for name in counts.columns[1:])
        warehouse.write(
            feed.name, aggregate(partial_counts, ["received_on"], *sum_exprs)
        )

    feed.merge(observations, process_batch)
    return warehouse.read(feed.name)


def _upsert_first_seen_deltas(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Record each row hash's first delivery date; return deltas of +1 for a new date and -1 for the one it replaces."""
    occurrences = batch_df.selectExpr(
        "month", "digest", "received_on", "FALSE AS known"
    )
    if _FIRST_SEEN_TABLE in warehouse:
        # Duplicates share an observation month, so only this batch's partitions need to be read.
        months = [row.month for row in batch_df.select("month").distinct().collect()]
        existing = warehouse.read(_FIRST_SEEN_TABLE, months).join(
            aggregate_for_join(batch_df, ["digest"]), "digest", "left_semi"
        )
        occurrences = occurrences.union(
            existing.selectExpr("month", "digest", "received_on", "TRUE")
        )
    first_seen = aggregate(
        occurrences,
        ["month", "digest"],
        "min(received_on) AS received_on",
        "min(IF(known, received_on, NULL)) AS displaced",
    )
    updates = materialize(first_seen.filter("NOT received_on <=> displaced"))
    warehouse.append(_FIRST_SEEN_TABLE, updates, "month")
    deltas = updates.selectExpr(
        "stack(2, received_on, 1L, displaced, -1L) AS (received_on, change)"
    )
    return deltas.filter("received_on IS NOT NULL")


def stream_encounter_mismatches(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    pairing_days: int = 400,
    slack_days: int = faults.VISIT_SLACK_DAYS,
) -> DataFrame:
    """Append incoming observations dated more than `slack_days` outside their encounter to a table.

    Either side may arrive first; they are matched if delivered at most `pairing_days` apart.
    """
    feed = StreamingFeed(
        "encounter_mismatches",
        source,
        Warehouse(spark, target),
        files_per_batch,
        interval,
    )
    warehouse = feed.warehouse
    observation_cols = ("encounter", "patient", "code", "observation_ts")
    observations = feed.read("observations").filter(
        "encounter IS NOT NULL AND observation_ts IS NOT NULL"
    )
    encounters = feed.read("encounters").selectExpr(
        "id AS encounter",
        f"{day_of('start_ts')} AS start_date",
        f"{day_of('coalesce(stop_ts, start_ts)')} AS end_date",
        "received_on",
    )
    events = observations.selectExpr(*observation_cols, "received_on").unionByName(
        encounters, allowMissingColumns=True
    )
    is_mismatch = (
        f"abs(datediff(received_on, encounter_received_on)) <= {pairing_days}"
        f" AND {faults.outside_period_expr(day_of('observation_ts'), 'start_date', 'end_date', slack_days)}"
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_encounters = batch_df.filter("observation_ts IS NULL").selectExpr(
            "encounter",
            "start_date",
            "end_date",
            "received_on AS encounter_received_on",
        )
        delivery_days = batch_df.select("received_on").distinct()
        days_expr = f"explode(sequence(received_on - {pairing_days}, received_on + {pairing_days})) AS day"
        months = [
            row[0]
            for row in delivery_days.selectExpr(days_expr)
            .selectExpr(month_of("day"))
            .distinct()
            .collect()
        ]

        # Join new observations to all encounters in the pairing window; unmatched ones are stored as pending.
        known_encounters = new_encounters
        if _ENCOUNTER_DATES in warehouse:
            known_encounters = known_encounters.unionByName(
                warehouse.read(_ENCOUNTER_DATES, months)
            )
        new_observations = batch_df.filter("observation_ts IS NOT NULL").selectExpr(
            *observation_cols, "received_on"
        )
        joined = lookup_join(new_observations, known_encounters, ["encounter"], "left")
        unmatched_or_mismatched = materialize(
            joined.filter(f"encounter_received_on IS NULL OR ({is_mismatch})")
        )
        # Each encounter arrives once, so a pending observation matches only once and need not be deleted.
        pairs = unmatched_or_mismatched
        if _PENDING_OBSERVATIONS in warehouse:
            pairs = pairs.unionByName(
                lookup_join(
                    warehouse.read(_PENDING_OBSERVATIONS, months),
                    new_encounters,
                    ["encounter"],
                )
            )
        mismatches = pairs.filter(is_mismatch).selectExpr(
            *observation_cols, "start_date", "end_date"
        )
        unmatched = unmatched_or_mismatched.filter(
            "encounter_received_on IS NULL"
        ).selectExpr(*new_observations.columns)
        run_concurrently(
            lambda: warehouse.append(feed.name, mismatches),
            lambda: warehouse.append(
                _ENCOUNTER_DATES, new_encounters, month_of("encounter_received_on")
            ),
            lambda: warehouse.append(
                _PENDING_OBSERVATIONS, unmatched, month_of("received_on")
            ),
        )

    feed.merge(events, process_batch)
    return warehouse.read(feed.name)
