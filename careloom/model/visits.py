"""Roll up encounters into visits and build the model tables derived only from encounters."""

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns, midnight, is_in, recode
from careloom.model import concepts
from careloom.model.dimensions import with_person_id, with_provider_id
from careloom.model.origins import get_origin_columns
from careloom.model.vocabulary import map_concepts
from careloom.operators.frames import aggregate
from careloom.operators.intervals import (
    collapse_intervals,
    range_join,
    with_best_covering_interval,
)
from careloom.operators.joins import (
    KeySample,
    build_hot_key_predicate,
    estimate_sort_partitions,
)
from careloom.operators.numbering import assign_ids, with_lag
from careloom.operators.packing import pack_ids, unpack_ids

# Maps each encounter class to its care setting. Encounters of any other class do not produce a visit.
SETTINGS = {
    "inpatient": "inpatient",
    "emergency": "emergency",
    "urgent": "emergency",
    "urgentcare": "emergency",
    "ambulatory": "outpatient",
    "wellness": "outpatient",
    "outpatient": "outpatient",
}
STAY_GAP_DAYS = 1
VISIT_DETAIL_OFFSET = 1_000_000
DEATH_CERTIFICATION = "308646001"

_SETTING_EXPR = recode("encounter_class", SETTINGS)
_CANDIDATE_COLUMNS = (
    "value.visit_occurrence_id",
    "value.encounter_class AS visit_type",
    "rank AS priority",
)
_ID_COLUMNS = (
    "patient_id",
    "encounter_id",
    "provider_source_value",
    "organization_id",
    "payer_id",
)
# Columns a visit inherits from its earliest (lead) encounter, in the sort order used to select that encounter.
_LEAD_ENCOUNTER_COLUMNS = (
    "start_ts",
    "encounter_id",
    "stop_ts",
    "provider_source_value",
    "source_code",
)


def encounters_to_visits(encounters: DataFrame) -> DataFrame:
    """Convert each staged encounter to its own visit for merging. A null end date defaults to the start date."""
    return encounters.filter(is_in("encounter_class", SETTINGS)).selectExpr(
        "patient_id",
        "encounter_id",
        "encounter_class",
        "start_date AS visit_start_date",
        "coalesce(end_date, start_date) AS visit_end_date",
        "1L AS encounter_count",
    )


def merge_stays(visits: DataFrame) -> DataFrame:
    """Merge each patient's contiguous inpatient encounters into stays, keeping the minimum `encounter_id`."""
    stays = collapse_intervals(
        visits.filter("encounter_class = 'inpatient'"),
        ["patient_id"],
        "visit_start_date",
        "visit_end_date",
        STAY_GAP_DAYS,
        count="encounter_count",
        measures={"encounter_id": "min"},
    )
    return stays.selectExpr("*", "'inpatient' AS encounter_class")


def merge_same_day_visits(visits: DataFrame) -> DataFrame:
    """Merge non-inpatient visits into one per patient, class and start date. The output can be merged again."""
    return aggregate(
        visits.filter("encounter_class != 'inpatient'"),
        ["patient_id", "encounter_class", "visit_start_date"],
        "min(encounter_id) AS encounter_id",
        "max(visit_end_date) AS visit_end_date",
        "sum(encounter_count) AS encounter_count",
    )


def roll_up_visits(encounters: DataFrame) -> DataFrame:
    """Roll up staged encounters into visits and assign IDs ordered by patient, start date and encounter."""
    unmerged = pack_ids(encounters_to_visits(encounters), "patient_id")
    merged = (
        merge_stays(unmerged)
        .unionByName(merge_same_day_visits(unmerged))
        .selectExpr(*unmerged.columns)
    )
    unpacked = unpack_ids(merged.drop("encounter_count"), "patient_id")
    return assign_ids(
        unpacked,
        ["patient_id", "visit_start_date", "encounter_id"],
        "visit_occurrence_id",
    )


def _build_match_intervals(visits: DataFrame) -> DataFrame:
    """Build the date ranges in which each visit matches its patient's encounters, with a `rank` per `setting`.

    An inpatient stay has rank 1 for every setting, except that an emergency encounter on the admission
    date remains a separate visit. Other visits have rank 2 and match only their own setting: an
    emergency visit on its start date only, an outpatient visit over its whole date range.
    """

    def interval_expr(
        setting: str,
        rank: int,
        start: str = "visit_start_date",
        end: str = "visit_end_date",
    ) -> str:
        return f"struct('{setting}' AS setting, {rank} AS rank, {start} AS first_day, {end} AS last_day)"

    intervals_by_setting = f"""
        CASE {_SETTING_EXPR}
        WHEN 'inpatient' THEN array(
            {interval_expr("inpatient", 1)},
            {interval_expr("outpatient", 1)},
            {interval_expr("emergency", 1, start="date_add(visit_start_date, 1)")})
        WHEN 'emergency' THEN array({interval_expr("emergency", 2, end="visit_start_date")})
        ELSE array({interval_expr("outpatient", 2)})
        END"""
    return visits.filter("visit_start_date <= visit_end_date").selectExpr(
        "patient_id",
        f"inline({intervals_by_setting})",
        "struct(visit_end_date, visit_occurrence_id, encounter_class) AS value",
    )


def link_encounters(encounters: DataFrame, visits: DataFrame) -> DataFrame:
    """Link each staged encounter to its best matching visit, which may differ from the one it was rolled up into.

    Visits matching the encounter's start date are ranked by priority, start, end and ID. Adds
    `visit_occurrence_id`, `visit_type`, `priority` and `candidate_count`, all null if no visit matches.
    """
    keyed_encounters = pack_ids(encounters, *_ID_COLUMNS).selectExpr(
        "*", f"{_SETTING_EXPR} AS setting"
    )
    intervals = _build_match_intervals(pack_ids(visits, "patient_id"))
    linked = with_best_covering_interval(
        keyed_encounters, intervals, ["patient_id", "setting"], "start_date", ranks=2
    )
    return unpack_ids(linked, *_ID_COLUMNS).selectExpr(
        *encounters.columns, *_CANDIDATE_COLUMNS, "covering AS candidate_count"
    )


def rank_visit_candidates(encounters: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each encounter's candidate visits with a `visit_rank`, where rank 1 is the linked visit."""
    keyed_encounters = encounters.selectExpr(
        "encounter_id", "patient_id", "start_date", f"{_SETTING_EXPR} AS setting"
    )
    candidates = range_join(
        keyed_encounters,
        _build_match_intervals(visits),
        ["patient_id", "setting"],
        "start_date",
        "first_day",
        "last_day",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY encounter_id ORDER BY rank, first_day, value)"
    )
    return candidates.selectExpr(
        "encounter_id",
        *_CANDIDATE_COLUMNS,
        f"CAST({rank_expr} AS BIGINT) AS visit_rank",
    )


def encounter_context(
    encounters: DataFrame, linked: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return the visit and provider IDs that events inherit from each encounter. Either may be null."""
    links = linked.selectExpr(
        "encounter_id", "visit_occurrence_id", "provider_source_value"
    )
    return with_provider_id(
        links, providers, KeySample(encounters, "provider_source_value")
    )


def visit_dimension(
    visits: DataFrame,
    linked: DataFrame,
    persons: DataFrame,
    providers: DataFrame,
    standard_map: DataFrame,
) -> DataFrame:
    """Build the dimension shared by `visit_occurrence` and `visit_detail`, limited to patients in `persons`.

    Timestamps, provider and code come from the visit's earliest encounter. A code that maps to two concepts
    produces two rows, and a visit with no linked encounters starts and ends at midnight.

    A single shuffle by patient resolves the earliest encounter, the person and the preceding visit. Only hot keys
    (patients with too many encounters for one task) need a separate shuffle for each step.
    """
    is_hot_key = build_hot_key_predicate(linked, ["patient_id"])
    sample = KeySample(linked, "provider_source_value", "source_code")
    visit_encounters = linked.filter("visit_occurrence_id IS NOT NULL").select(
        "patient_id", "visit_occurrence_id", *_LEAD_ENCOUNTER_COLUMNS
    )

    def add_dimension_columns(
        visits_with_lead: DataFrame, hot_key_predicate: str
    ) -> DataFrame:
        return _with_preceding_visit(
            _enrich_visits(visits_with_lead, providers, standard_map, sample),
            hot_key_predicate,
        ).drop("patient_id")

    num_partitions = estimate_sort_partitions(visits, linked)
    regular_visits = _attach_lead_by_patient(
        visits.filter(f"NOT ({is_hot_key})"),
        visit_encounters.filter(f"NOT ({is_hot_key})"),
        num_partitions,
    )
    hot_key_visits = _attach_lead_by_visit(
        visits.filter(is_hot_key).join(persons.filter(is_hot_key), "patient_id"),
        visit_encounters.filter(is_hot_key),
    )
    return add_dimension_columns(
        regular_visits.join(persons, "patient_id"), "FALSE"
    ).unionByName(add_dimension_columns(hot_key_visits, "TRUE"))


def _attach_lead_by_patient(
    visits: DataFrame, visit_encounters: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each visit's earliest encounter as `lead`, leaving the result partitioned by patient."""
    id_columns = ("encounter_id", "provider_source_value")
    combined = visits.selectExpr("*", "TRUE AS is_visit").unionByName(
        visit_encounters, allowMissingColumns=True
    )
    repartitioned = unpack_ids(
        pack_ids(combined, *id_columns).repartition(num_partitions, "patient_id"),
        *id_columns,
    )
    lead_expr = f"min(IF(is_visit, NULL, struct({', '.join(_LEAD_ENCOUNTER_COLUMNS)}))) OVER (PARTITION BY patient_id, visit_occurrence_id)"
    return (
        repartitioned.selectExpr(*visits.columns, "is_visit", f"{lead_expr} AS lead")
        .filter("is_visit")
        .drop("is_visit")
    )


def _attach_lead_by_visit(visits: DataFrame, visit_encounters: DataFrame) -> DataFrame:
    """Add each visit's earliest encounter as `lead`, using an aggregation that tolerates patient or visit skew."""
    lead_encounters = aggregate(
        visit_encounters,
        ["visit_occurrence_id"],
        f"min(struct({', '.join(_LEAD_ENCOUNTER_COLUMNS)})) AS lead",
    )
    return visits.join(lead_encounters, "visit_occurrence_id", "left")


def _enrich_visits(
    visits: DataFrame, providers: DataFrame, standard_map: DataFrame, sample: KeySample
) -> DataFrame:
    """Derive each visit's timestamps, provider and concepts from its care setting and `lead` encounter."""
    flattened = visits.selectExpr(
        "visit_occurrence_id",
        f"{recode(_SETTING_EXPR, concepts.VISIT_SETTINGS)} AS setting_concept_id",
        "visit_start_date",
        f"coalesce(lead.start_ts, {midnight('visit_start_date')}) AS visit_start_datetime",
        "visit_end_date",
        f"coalesce(lead.stop_ts, {midnight('visit_end_date')}) AS visit_end_datetime",
        "encounter_id AS visit_source_value",
        "lead.provider_source_value",
        "lead.source_code",
        "person_id",
        "patient_id",
    )
    with_provider = with_provider_id(flattened, providers, sample)
    mapped = map_concepts(
        with_provider,
        standard_map,
        "code_concept_id",
        domain=None,
        vocabulary="'SNOMED'",
        sample=sample,
    )
    return mapped.selectExpr(
        "* EXCEPT (source_code, code_concept_id)",
        f"IF(code_concept_id = {concepts.UNMAPPED}, setting_concept_id, code_concept_id) AS visit_concept_id",
    )


def _with_preceding_visit(visits: DataFrame, hot_key_predicate: str) -> DataFrame:
    # A person has few visits per day with a start time, but an unbounded number without one (stays with missing
    # or reversed dates). Those sort by ID, so bucket them by ID range to keep window partitions small.
    date_expr = "CAST(visit_start_datetime AS DATE)"
    bucket_expr = f"struct({date_expr}, IF(visit_start_datetime > {midnight(date_expr)}, -1, visit_occurrence_id DIV 4096))"
    return with_lag(
        visits,
        ["patient_id", "person_id"],
        ["visit_start_datetime", "visit_occurrence_id", "visit_concept_id"],
        "visit_occurrence_id",
        "preceding_visit_occurrence_id",
        stretch=bucket_expr,
        crowded=hot_key_predicate,
    )


def visit_occurrence(dimension: DataFrame) -> DataFrame:
    """Build the `visit_occurrence` table. The concept comes from the visit's code, falling back to its setting."""
    return dimension.selectExpr(
        "visit_occurrence_id",
        "person_id",
        "visit_concept_id",
        "visit_start_date",
        "visit_start_datetime",
        "visit_end_date",
        "visit_end_datetime",
        *literal_columns(visit_type_concept_id=concepts.ENCOUNTER_RECORD),
        "provider_id",
        "visit_source_value",
        "preceding_visit_occurrence_id",
    )


def visit_detail(dimension: DataFrame) -> DataFrame:
    """Build the `visit_detail` table with one row per visit row, using the care setting's concept."""
    return dimension.selectExpr(
        f"visit_occurrence_id + {VISIT_DETAIL_OFFSET} AS visit_detail_id",
        "visit_occurrence_id",
        "person_id",
        "setting_concept_id AS visit_detail_concept_id",
        "visit_start_date AS visit_detail_start_date",
        "visit_start_datetime AS visit_detail_start_datetime",
        "visit_end_date AS visit_detail_end_date",
        "visit_end_datetime AS visit_detail_end_datetime",
        *literal_columns(visit_detail_type_concept_id=concepts.ENCOUNTER_RECORD),
        "provider_id",
        "visit_source_value AS visit_detail_source_value",
        f"preceding_visit_occurrence_id + {VISIT_DETAIL_OFFSET} AS preceding_visit_detail_id",
    )


def cost(linked: DataFrame) -> DataFrame:
    """Build the `cost` table with one row per encounter linked to a visit."""
    encounter_costs = linked.filter("visit_occurrence_id IS NOT NULL").selectExpr(
        "visit_occurrence_id",
        "encounter_id",
        "base_cost",
        "total_cost",
        "payer_coverage",
        *get_origin_columns(linked),
    )
    costs_with_ids = assign_ids(
        encounter_costs,
        ["visit_occurrence_id", "encounter_id"],
        "cost_id",
        dropping=["encounter_id"],
    )
    return costs_with_ids.selectExpr(
        "cost_id",
        "visit_occurrence_id AS cost_event_id",
        *literal_columns(
            cost_domain_id="Visit Occurrence",
            cost_type_concept_id=concepts.COST_RECORD,
            currency_concept_id=concepts.UNMAPPED,
        ),
        "base_cost AS total_charge",
        "total_cost",
        "payer_coverage AS total_paid",
        "total_cost - payer_coverage AS paid_coinsurance",
        *get_origin_columns(linked),
    )


def filter_death_certifications(encounters: DataFrame) -> DataFrame:
    """Return the staged death certification encounters that have a cause of death."""
    return encounters.filter(
        f"source_code = '{DEATH_CERTIFICATION}' AND reason_code IS NOT NULL"
    )


def death(
    encounters: DataFrame, persons: DataFrame, standard_map: DataFrame
) -> DataFrame:
    """Build the `death` table from death certifications only. Rows are not deduplicated by person."""
    causes = map_concepts(
        with_person_id(filter_death_certifications(encounters), persons),
        standard_map.filter("target_vocabulary_id = 'SNOMED'"),
        "cause_concept_id",
        domain="CONDITION",
        source_into="cause_source_concept_id",
        code="upper(reason_code)",
    )
    return causes.selectExpr(
        "person_id",
        "start_date AS death_date",
        "start_ts AS death_datetime",
        *literal_columns(death_type_concept_id=concepts.HEALTH_RECORD),
        "cause_concept_id",
        "reason_code AS cause_source_value",
        "cause_source_concept_id",
    )
