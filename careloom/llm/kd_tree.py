"""A weight-balanced k-d tree, built level by level from exact distributed weighted medians.

Each point has a `position` (one non-negative integer per axis), a positive `weight`, and two non-negative integer
tie-breakers, `family` and `member`. Medians are found without shuffling the points: each pass sums the weights in a
bracket (a key range) into about a thousand buckets, and the bucket containing the median becomes the next bracket.
All nodes of a level share these passes, and only one row per node is collected to the driver.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, when

from careloom.operators.frames import aggregate

# The splits are serialized with every task, at about 60 bytes each.
MAX_LEAVES = 1 << 20
MAX_KEY = (1 << 62) - 1

_BUCKETS = 1024
_SORT_KEY = ("position[axis]", "family", "member")
_CUT_TYPE = "struct<axis: int, key: array<bigint>>"
_BRACKET_TYPE = "struct<axis: int, lows: array<bigint>, highs: array<bigint>, open: int, wanted: bigint>"


@dataclass(frozen=True)
class Cut:
    """A node split. A point goes right if (coordinate on `axis`, family, member) is lexicographically >= `key`."""

    axis: int
    key: tuple[int, int, int]


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as splits per level. Node n has children 2n and 2n + 1; an unsplit node sends all points left."""

    leaves: int
    levels: tuple[tuple[Cut | None, ...], ...] = ()

    def spans(self) -> list[range]:
        """Return the range of leaves under each node of the deepest level."""
        spans = [range(self.leaves)]
        for _ in self.levels:
            spans = [
                half
                for span in spans
                for half in (
                    span[: _count_left_leaves(span)],
                    span[_count_left_leaves(span) :],
                )
            ]
        return spans

    def node(self) -> Column:
        """Return a column with each point's node index at the deepest level."""

        def descend(node: Column, cuts: Column) -> Column:
            key = array(col("position")[cuts[node]["axis"]], "family", "member")
            return 2 * node + when(key >= cuts[node]["key"], 1).otherwise(0)

        return F.aggregate(
            _array_literal(self.levels, f"array<{_CUT_TYPE}>"), lit(0), descend
        )

    def leaf(self) -> Column:
        """Return a column with each point's leaf index, numbered from left to right."""
        return _array_literal([span.start for span in self.spans()], "int")[self.node()]


@dataclass(frozen=True)
class _MedianBracket:
    """The key range containing a node's median. `wanted` is the weight the left child still needs from this range.

    `open` is the index of the first key component not yet narrowed to a single value.
    """

    axis: int
    lows: Sequence[int]
    highs: Sequence[int]
    open: int
    wanted: int


def build_tree(points: DataFrame, n_axes: int, n_leaves: int) -> KdTree:
    """Build a tree with `n_leaves` leaves from the materialized `points`, splitting each node on its widest axis.

    Ties go to the first axis. Each split falls between the two adjacent points closest to the weighted median, or
    to the left child's proportional share of the weight if the node has an odd number of leaves.
    """
    if not 1 <= n_leaves <= MAX_LEAVES:
        raise ValueError(f"A tree has 1 to {MAX_LEAVES} leaves, not {n_leaves}.")
    tree = KdTree(n_leaves)
    while any(len(span) > 1 for span in tree.spans()):
        assigned = points.select("*", explode(array(tree.node())).alias("node"))
        tree = KdTree(
            n_leaves,
            (
                *tree.levels,
                _find_median_cuts(
                    assigned, _initial_brackets(assigned, n_axes, tree.spans())
                ),
            ),
        )
    return tree


def _count_left_leaves(span: range) -> int:
    return (len(span) + 1) // 2


def _array_literal(values: Sequence, element_type: str) -> Column:
    return from_json(lit(json.dumps(values, default=vars)), f"array<{element_type}>")


def _min_max_exprs(expressions: Sequence[str]) -> list[str]:
    return [
        f"array({', '.join(f'{agg_func}({expression})' for expression in expressions)}) AS {name}"
        for agg_func, name in (("min", "lows"), ("max", "highs"))
    ]


def _initial_brackets(
    points: DataFrame, n_axes: int, spans: Sequence[range]
) -> list[_MedianBracket | None]:
    """Return a bracket covering all points of each node that needs to be split."""
    bounding_boxes = aggregate(
        points,
        ["node"],
        "sum(weight)",
        *_min_max_exprs([f"position[{axis}]" for axis in range(n_axes)]),
    )
    brackets: list[_MedianBracket | None] = [None] * len(spans)
    for node, weight, lows, highs in bounding_boxes.collect():
        if len(span := spans[node]) > 1:
            axis = max(range(n_axes), key=lambda axis: highs[axis] - lows[axis])
            bounds = [lows[axis], 0, 0], [highs[axis], MAX_KEY, MAX_KEY]
            brackets[node] = _MedianBracket(
                axis,
                *bounds,
                _first_unresolved_index(*bounds),
                weight * _count_left_leaves(span) // len(span),
            )
    return brackets


def _first_unresolved_index(lows: Sequence[int], highs: Sequence[int]) -> int:
    return [low < high for low, high in zip(lows, highs)].index(True)


def _find_median_cuts(
    points: DataFrame, brackets: list[_MedianBracket | None]
) -> tuple[Cut | None, ...]:
    """Narrow each bracket to a single point, then split on whichever side of it is closer to the target weight."""
    cuts: list[Cut | None] = [None] * len(brackets)
    while any(brackets):
        for node, lows, highs, weight, remaining_weight in _find_median_buckets(
            points, brackets
        ).collect():
            axis, brackets[node] = brackets[node].axis, None
            if lows == highs:
                cuts[node] = Cut(
                    axis, (*lows[:-1], lows[-1] + (2 * remaining_weight >= weight))
                )
            else:
                brackets[node] = _MedianBracket(
                    axis,
                    lows,
                    highs,
                    _first_unresolved_index(lows, highs),
                    remaining_weight,
                )
    return tuple(cuts)


def _find_median_buckets(
    points: DataFrame, brackets: Sequence[_MedianBracket | None]
) -> DataFrame:
    """Return the key range, weight and remaining target weight of the bucket containing each bracket's median."""
    bracketed = points.select(
        "*", inline(array(_array_literal(brackets, _BRACKET_TYPE)[col("node")]))
    )
    in_bracket = " AND ".join(
        f"{key_expr} BETWEEN lows[{i}] AND highs[{i}]"
        for i, key_expr in enumerate(_SORT_KEY)
    )
    bucket_expr = f"(array({', '.join(_SORT_KEY)})[open] - lows[open]) DIV ((highs[open] - lows[open]) DIV {_BUCKETS} + 1)"
    buckets = aggregate(
        bracketed.filter(in_bracket),
        ["node", "wanted", f"{bucket_expr} AS bucket"],
        "sum(weight) AS weight",
        *_min_max_exprs(_SORT_KEY),
    )
    preceding_weight = "sum(weight) OVER (PARTITION BY node ORDER BY bucket) - weight"
    with_remaining = buckets.selectExpr(
        "node", "lows", "highs", "weight", f"wanted - ({preceding_weight}) AS rest"
    )
    return with_remaining.filter("rest >= 0 AND rest < weight")
