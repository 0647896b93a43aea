"""Merge, coverage and overlap operators for closed date intervals.

A single person may account for a large share of all rows, so no operator here runs a window over a hot
key's raw rows or builds their cross product. They are first aggregated to one row per key and day, which
bounds every window partition by the number of days, and joins use a date bin as well as the key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from careloom.operators.copies import (
    deduplicate_with_counts,
    repeat_rows,
    subtract_rows,
)
from careloom.operators.frames import aggregate
from careloom.operators.joins import (
    build_hot_key_predicate,
    lookup_join,
    many_to_many_join,
    estimate_sort_partitions,
)
from careloom.runtime import materialize

# Bin widths, in days, of the date grids used by range joins.
_GRID_WIDTHS = (2, 64, 2048)


def collapse_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_days: int,
    *,
    count: str,
    measures: Mapping[str, str] | None = None,
    running_max: bool = False,
) -> DataFrame:
    """Merge each key's intervals into islands, returning the min start, max end, row count and measures.

    Rows are ordered by start, end and the measure columns, null dates last. A row starts a new island if it
    is first, or if the previous row's end is null or more than `gap_days` before its start. A short
    interval nested in a long one can therefore split an island. `running_max` prevents this by comparing
    against the running maximum end instead, and keeps rows with the same start together.
    `measures` maps additional columns to "sum", "min" or "max".
    """
    measures = measures or {}
    struct_fields = ", ".join([end, *measures])
    agg_exprs = [
        f"max({end}) AS {end}",
        *(f"{agg_func}({column}) AS {column}" for column, agg_func in measures.items()),
    ]
    rows = rows.selectExpr(*keys, start, end, *measures)

    # Valid intervals with the same start always share an island, so they can be pre-aggregated.
    is_irregular = (
        "FALSE"
        if running_max
        else f"coalesce({end} IS NULL OR datediff({start}, {end}) > {gap_days}, FALSE)"
    )
    daily_df = aggregate(
        rows.filter(f"NOT {is_irregular}"),
        [*keys, start],
        *agg_exprs,
        f"count(*) AS {count}",
    )

    # An open-ended or reversed interval ends its island. Among such rows with the same start, only the
    # first and last can merge with other rows; those in between are single-row islands.
    irregular_df = rows.filter(is_irregular)
    boundary_df = aggregate(
        irregular_df,
        [*keys, start, f"{end} IS NULL"],
        f"slice(array(min(struct({struct_fields})), max(struct({struct_fields}))), 1, IF(count(*) > 1, 2, 1)) AS _outermost",
    ).selectExpr(*keys, start, "inline(_outermost)")
    singletons_df = subtract_rows(irregular_df, boundary_df)

    order_clause = ", ".join([f"{start} NULLS LAST", f"{end} NULLS LAST", *measures])
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_clause}"
    preceding_frame = (
        f"ROWS BETWEEN {'UNBOUNDED' if running_max else 1} PRECEDING AND 1 PRECEDING"
    )
    is_island_start = (
        f"_previous_end IS NULL OR datediff({start}, _previous_end) > {gap_days}"
    )
    numbered_df = (
        daily_df.unionByName(boundary_df.selectExpr("*", f"1L AS {count}"))
        .selectExpr(
            "*", f"max({end}) OVER ({window} {preceding_frame}) AS _previous_end"
        )
        .selectExpr(
            "*",
            f"count_if({is_island_start}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _run",
        )
    )
    islands_df = aggregate(
        numbered_df,
        [*keys, "_run"],
        f"min({start}) AS {start}",
        *agg_exprs,
        f"sum({count}) AS {count}",
    )
    return islands_df.drop("_run").unionByName(
        singletons_df.selectExpr("*", f"1L AS {count}")
    )


def assign_spans(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, gap_days: int
) -> DataFrame:
    """Sessionize each key's rows into disjoint spans.

    A span continues while rows start at most `gap_days` after the running maximum end. Adds
    `span_number` and `previous_span_end`. Rows must have non-null keys and an end on or after their start.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {start} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_span_start = f"_reach IS NULL OR datediff({start}, _reach) > {gap_days}"
    daily_df = (
        aggregate(rows, [*keys, start], f"max({end}) AS _end")
        .selectExpr("*", f"max(_end) OVER ({window} 1 PRECEDING) AS _reach")
        .selectExpr(
            *keys,
            start,
            f"count_if({is_span_start}) OVER ({window} CURRENT ROW) AS span_number",
            f"max(IF({is_span_start}, _reach, NULL)) OVER ({window} CURRENT ROW) AS previous_span_end",
        )
    )
    return lookup_join(rows, daily_df, [*keys, start])


def find_best_covering_interval(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    ranks: int,
) -> DataFrame:
    """Count the covering intervals and select the best one for each key and date in `points_df`.

    `intervals_df` has the keys, `rank` (1..`ranks`), `first_day`, `last_day` and an orderable `value`.
    The best interval has the lowest rank, with ties broken by first day, last day and value. The result has
    the keys, `date_col`, `rank`, `value` and the `covering` count. Uncovered dates are omitted.
    """
    dates_df = (
        points_df.filter(f"{date_col} IS NOT NULL")
        .selectExpr(*keys, f"{date_col} AS _asked")
        .distinct()
    )
    return (
        _sweep_intervals(dates_df, intervals_df, keys, "_asked", ranks)
        .filter("covering > 0")
        .withColumnRenamed("_asked", date_col)
    )


def with_best_covering_interval(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    ranks: int,
) -> DataFrame:
    """Add the `find_best_covering_interval` columns to every point, with nulls where no interval matches.

    Most points are shuffled once and swept together with their intervals. Points with a hot key stay distributed
    across tasks and use a lookup join on key and date. The inputs may share only the key column names.
    """
    is_hot_key = build_hot_key_predicate(points_df, keys)
    intervals_df = intervals_df.dropna(subset=list(keys))
    num_partitions = estimate_sort_partitions(points_df, intervals_df)
    non_hot_df = _sweep_intervals(
        points_df.filter(f"NOT ({is_hot_key})"),
        intervals_df.filter(f"NOT ({is_hot_key})"),
        keys,
        date_col,
        ranks,
        num_partitions,
    )
    hot_lookup_df = find_best_covering_interval(
        points_df.filter(is_hot_key),
        intervals_df.filter(is_hot_key),
        keys,
        date_col,
        ranks,
    )
    return non_hot_df.unionByName(
        lookup_join(
            points_df.filter(is_hot_key), hot_lookup_df, [*keys, date_col], "left"
        )
    )


def _sweep_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    ranks: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the best covering interval's `rank` and `value`, and the `covering` count, to each point.

    Uses one sweep-line pass per key instead of joining points to intervals. An interval adds one to its
    rank's running count while active, and becomes that rank's leader once all earlier ones have ended.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    all_ranks = range(1, ranks + 1)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_window = f"OVER ({partition_clause}, rank ORDER BY first_day, last_day, value {preceding_frame})"
    running_window = (
        f"OVER ({partition_clause} ORDER BY _day, _is_point ROWS UNBOUNDED PRECEDING)"
    )

    def build_event(event_date: str, delta: int, leader: str = "NULL") -> str:
        return f"struct({event_date} AS _day, {delta} AS _change, {leader} AS _leader)"

    def build_best_rank_expr(template: str) -> str:
        return f"CASE {' '.join(f'WHEN _open_{rank} > 0 THEN {template.format(rank)}' for rank in all_ranks)} END"

    start_event = build_event(
        "first_day", 1, "IF(_leads_from = first_day, value, NULL)"
    )
    end_event = build_event("date_add(last_day, 1)", -1)
    leader_event = build_event("_leads_from", 0, "value")
    events_expr = f"""
        CASE WHEN last_day IS NULL THEN array({build_event(date_col, 0)})
             WHEN _leads_from > first_day AND _leads_from <= last_day THEN array({start_event}, {leader_event}, {end_event})
             ELSE array({start_event}, {end_event}) END"""
    combined_df = (
        intervals_df.filter("first_day <= last_day")
        .selectExpr(*keys, "rank", "first_day", "last_day", "value")
        .unionByName(points_df, allowMissingColumns=True)
    )
    return (
        (
            combined_df.repartition(num_partitions, *keys)
            if num_partitions
            else combined_df.repartition(*keys)
        )
        .selectExpr(
            "*",
            f"greatest(first_day, date_add(max(last_day) {preceding_window}, 1)) AS _leads_from",
        )
        .selectExpr(
            *points_df.columns,
            "rank",
            "last_day IS NULL AS _is_point",
            f"inline({events_expr})",
        )
        .selectExpr(
            "*",
            f"sum(_change) {running_window} AS _open",
            *(
                f"sum(IF(rank = {rank}, _change, 0)) {running_window} AS _open_{rank}"
                for rank in all_ranks
            ),
            *(
                f"last(IF(rank = {rank}, _leader, NULL), TRUE) {running_window} AS _leader_{rank}"
                for rank in all_ranks
            ),
        )
        .filter("_is_point")
        .selectExpr(
            *points_df.columns,
            f"{build_best_rank_expr('{}')} AS rank",
            f"{build_best_rank_expr('_leader_{}')} AS value",
            "nullif(_open, 0) AS covering",
        )
    )


def range_join(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to its key's intervals that contain `date_col`. The inputs may share only the key column names.

    Each interval is exploded into the bins it overlaps, with a bin width suited to its length, and each
    point probes one bin per width. This distributes a key's rows by date, limits a century-long interval
    to a few bins, and keeps the work proportional to the number of matches.
    """
    min_width, *larger_widths = _GRID_WIDTHS
    width_cases = " ".join(
        f"WHEN datediff({end}, {start}) >= {width} THEN {width}"
        for width in reversed(larger_widths)
    )
    binned_intervals_df = (
        intervals_df.filter(f"{start} <= {end}")
        .selectExpr("*", f"CASE {width_cases} ELSE {min_width} END AS _width")
        .selectExpr(
            "*",
            f"explode(sequence(unix_date({start}) DIV _width, unix_date({end}) DIV _width)) AS _cell",
        )
    )
    binned_points_df = points_df.selectExpr(
        "*", f"explode(array{_GRID_WIDTHS}) AS _width"
    ).selectExpr("*", f"unix_date({date_col}) DIV _width AS _cell")
    candidates_df = many_to_many_join(
        binned_points_df, binned_intervals_df, [*keys, "_width", "_cell"]
    )
    return candidates_df.filter(f"{date_col} BETWEEN {start} AND {end}").drop(
        "_width", "_cell"
    )


def find_overlapping_pairs(
    rows: DataFrame, key: str, id_col: str, start: str, end: str
) -> DataFrame:
    """Return each key's pairs of periods in which each starts no later than the other ends, lower id first.

    In an overlapping pair one period starts inside the other, so only those pairs are generated.
    """
    fields = ("id", "start_date", "end_date")
    periods_df = materialize(
        deduplicate_with_counts(
            rows.selectExpr(key, id_col, start, end).toDF(key, *fields).dropna(),
            "copies",
        )
    )
    later_df, earlier_df = (
        periods_df.selectExpr(key, f"struct(* EXCEPT ({key})) AS {side}")
        for side in ("later", "earlier")
    )
    pairs_df = (
        range_join(
            later_df,
            earlier_df,
            [key],
            "later.start_date",
            "earlier.start_date",
            "earlier.end_date",
        )
        .filter("earlier.start_date <= later.end_date AND earlier.id != later.id")
        .filter("earlier.start_date < later.start_date OR earlier.id < later.id")
        .selectExpr(
            key, "least(earlier, later) AS first", "greatest(earlier, later) AS second"
        )
        .selectExpr(
            key,
            "first.id AS first_id",
            "second.id AS second_id",
            *(
                f"{side}.{field} AS {side}_{field}"
                for side in ("first", "second")
                for field in fields[1:]
            ),
            "first.copies * second.copies AS copies",
        )
    )
    return repeat_rows(pairs_df, "copies")


def flag_overlaps(rows: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return one row per non-null key, with `overlaps` true if two of its rows each start no later than the other ends.

    Avoids a self-join. A reversed period only overlaps a period that contains both of its dates.
    """
    is_ordered = f"{start} <= {end}"
    daily_df = aggregate(
        rows.filter(f"{key} IS NOT NULL"),
        [key, f"least({start}, {end}) AS _day"],
        f"count_if({is_ordered}) AS _starting",
        f"max(IF({is_ordered}, {end}, NULL)) AS _end",
        f"min(IF({start} > {end}, {start}, NULL)) AS _reversed_start",
    )
    preceding_window = f"OVER (PARTITION BY {key} ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    has_overlap = "_starting > 1 OR (_starting = 1 AND _reach >= _day) OR greatest(_reach, _end) >= _reversed_start"
    running_max_df = daily_df.selectExpr("*", f"max(_end) {preceding_window} AS _reach")
    return aggregate(running_max_df, [key], f"count_if({has_overlap}) > 0 AS overlaps")
