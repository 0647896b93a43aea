"""Exact set differences over large sets of integer IDs, using bitmaps of 64 IDs per row.

Each row has a `word` index (the ID without its six low bits) and a `bits` mask of the IDs present in that word.
Sequential IDs pack densely, so far fewer rows are shuffled than there are IDs. Sparse IDs take one word
each, which costs no more than listing them. Negative IDs are handled the same way.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from careloom.functions.sql import literal, quoted, recode
from careloom.operators.frames import aggregate
from careloom.operators.joins import fits_broadcast, lookup_join
from careloom.runtime import materialize

_WORD_INDEX_EXPR = "shiftright(value, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(value & 63))"
_MISSING_BITS_EXPR = "coalesce(bits & ~coalesce(known, 0), 0)"
# When counting duplicates, IDs that differ only in this many low bits share one row of counters.
_COUNTER_BITS = 4


def subtract_ids(
    cells: DataFrame, parents: DataFrame, parent_of: Mapping[str, str]
) -> DataFrame:
    """Find the IDs of each `label` that are missing from `parents`. `parent_of` maps child to parent labels.

    Both inputs have a `label` and a BIGINT `value`. The result has one row per `label` and `word` with `absent`
    bits, plus one row with a null word that aggregates the label's other words. Summing `row_count`,
    `null_rows` and `distinct_values` by label gives that label's totals in `cells`.
    """
    return _subtract_bitmaps(cells, _build_parent_bitmaps(parents), parent_of)


def find_rows_with_missing_ids(cells: DataFrame, bitmap_diff: DataFrame) -> DataFrame:
    """Return the full rows of `cells` whose `value` is marked absent in a materialized `subtract_ids` result."""
    missing_bitmaps = bitmap_diff.filter("absent != 0").selectExpr(
        "label", "word AS _word", "absent AS _absent"
    )
    matched = lookup_join(
        cells.selectExpr("*", f"{_WORD_INDEX_EXPR} AS _word"),
        missing_bitmaps,
        ["label", "_word"],
    )
    return matched.filter(f"_absent & {_BIT_MASK_EXPR} != 0").select(
        *map(quoted, cells.columns)
    )


def count_orphans(
    cells: DataFrame, parents: DataFrame, parent_of: Mapping[str, str]
) -> DataFrame:
    """Return `row_count`, `null_rows` and `orphan_rows` (rows whose ID is missing from the parent) per `label`.

    If the parent bitmaps are small enough to broadcast, `cells` is not shuffled. Otherwise both sides are compared
    as bitmaps. Bitmaps don't track duplicates, so `cells` is then scanned again to count the rows with missing IDs.
    """
    parent_bitmaps = (
        _build_parent_bitmaps(parents)
        if fits_broadcast(parents)
        else materialize(_build_parent_bitmaps(parents))
    )
    if fits_broadcast(parent_bitmaps):
        child_words = _to_bitmap_words(cells).selectExpr(
            "*", f"{recode('label', parent_of)} AS parent"
        )
        return aggregate(
            child_words.join(broadcast(parent_bitmaps), ["parent", "word"], "left"),
            ["label"],
            "count(*) AS row_count",
            "count_if(bits IS NULL) AS null_rows",
            f"count_if({_MISSING_BITS_EXPR} != 0) AS orphan_rows",
        )
    bitmap_diff = materialize(_subtract_bitmaps(cells, parent_bitmaps, parent_of))
    if fits_broadcast(bitmap_diff):
        orphans = find_rows_with_missing_ids(
            cells.selectExpr("*", "1L AS orphan_rows"), bitmap_diff
        )
    else:
        counters = _build_counters(cells).selectExpr(
            "*", f"shiftright(run, {6 - _COUNTER_BITS}) AS word"
        )
        orphans = (
            counters.join(bitmap_diff.filter("absent != 0"), ["label", "word"])
            .selectExpr(
                "label", "run", "absent", "posexplode(counters) AS (place, orphan_rows)"
            )
            .selectExpr("*", f"shiftleft(run, {_COUNTER_BITS}) + place AS value")
            .filter(f"absent & {_BIT_MASK_EXPR} != 0")
        )
    combined = bitmap_diff.unionByName(
        orphans.select("label", "orphan_rows"), allowMissingColumns=True
    )
    agg_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("row_count", "null_rows", "orphan_rows")
    )
    return aggregate(combined, ["label"], *agg_exprs)


def count_repeats(cells: DataFrame) -> DataFrame:
    """Count the distinct IDs (`distinct_values`) and duplicated IDs (`repeated_values`) per `label`."""
    return aggregate(
        _build_counters(cells).selectExpr("label", "explode(counters) AS copies"),
        ["label"],
        "count_if(copies > 0) AS distinct_values",
        "count_if(copies > 1) AS repeated_values",
    )


def _build_counters(cells: DataFrame) -> DataFrame:
    counters_per_row = 1 << _COUNTER_BITS
    counter_exprs = ", ".join(
        f"count_if((value & {counters_per_row - 1}) = {offset})"
        for offset in range(counters_per_row)
    )
    return aggregate(
        cells,
        ["label", f"shiftright(value, {_COUNTER_BITS}) AS run"],
        f"array({counter_exprs}) AS counters",
    )


def _build_parent_bitmaps(parents: DataFrame) -> DataFrame:
    return aggregate(
        parents,
        ["label AS parent", f"{_WORD_INDEX_EXPR} AS word"],
        f"bit_or({_BIT_MASK_EXPR}) AS known",
    )


def _to_bitmap_words(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "label", f"{_WORD_INDEX_EXPR} AS word", f"{_BIT_MASK_EXPR} AS bits"
    )


def _subtract_bitmaps(
    cells: DataFrame, parent_bitmaps: DataFrame, parent_of: Mapping[str, str]
) -> DataFrame:
    child_labels_expr = f"filter(array({', '.join(map(literal, parent_of))}), own -> {recode('own', parent_of)} = parent)"
    combined = _to_bitmap_words(cells).unionByName(
        parent_bitmaps.selectExpr("*", f"explode({child_labels_expr}) AS label"),
        allowMissingColumns=True,
    )
    agg_exprs = (
        "bit_or(bits) AS bits",
        "bit_or(known) AS known",
        "count_if(parent IS NULL) AS copies",
    )
    return aggregate(
        aggregate(combined, ["label", "word"], *agg_exprs).filter("copies > 0"),
        ["label", f"IF({_MISSING_BITS_EXPR} != 0, word, NULL) AS word"],
        f"bit_or({_MISSING_BITS_EXPR}) AS absent",
        "sum(copies) AS row_count",
        "sum(IF(bits IS NULL, copies, 0)) AS null_rows",
        "sum(coalesce(bit_count(bits), 0)) AS distinct_values",
    )
