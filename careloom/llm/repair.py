"""Find the faults of conversations and repair their structure at the least cost.

Conversations are held in parts of a bounded number of messages. Nearly all are one part, are shuffled once and
get their edits from one auction (`careloom.llm.turn_edits`). The parts of a longer one are each condensed to a
layer, and auctions over those layers, level by level, tell every part in which states it begins and ends.
So no task solves more than a part's worth of layers, and the edits are those of one auction over everything.
Python sees one character per message, never a text.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode, struct, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from careloom.functions.sql import literal
from careloom.llm.auction import AuctionSolver, merge_layers
from careloom.llm.batches import slice_batches
from careloom.llm.expressions import let
from careloom.llm.sieve import split_by_bloom_filter
from careloom.llm.storage import releasing_shuffles
from careloom.llm.turn_edits import END, START, EditCosts
from careloom.llm.words import WHITESPACE
from careloom.operators.frames import aggregate
from careloom.operators.joins import null_safe_join, lookup_join
from careloom.operators.numbering import assign_ids
from careloom.runtime import materialize, tidy

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_EDITS_TYPE = (
    "struct<cost: bigint, audit: string, sources: array<int>, roles: array<string>>"
)
_MESSAGES_EXPR = "sort_array(collect_list(struct(turn, role, text))) AS messages"


@tidy
def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), *, part_rows: int = 32
) -> DataFrame:
    """Each conversation's repaired `messages` (turn, role, text), in `n_parts` rows numbered by `part` from 0.

    `messages` has `conv_id`, an integer `turn`, `role` and `text`. A message's first fault counts: it is `blank`
    if it has only white space, a `duplicate` if its role and text came earlier, and `truncated` unless it ends in
    one of `.!?`. `gaps` counts the turns missing between two others, and `illegal` the neighbours whose role
    initials aren't `su`, `ua` or `au`. Counts, `cost` and `audit` add up over a conversation's parts.

    The repair keeps, reroles, deletes and inserts messages until the role initials match `(s?(ua)+)?`. Blank
    and duplicate ones must go, and an inserted one has an empty text and no turn. `audit` has an initial for
    each edit; of equally cheap repairs, that with the first audit in the alphabet is made. `part_rows` bounds
    the given messages in a part and doesn't affect the edits.

    Messages are ordered by turn, nulls first, and then by role and text. A null role or text is empty, a null
    `conv_id` is one conversation, and a repeated row is a duplicate. Texts of any length stay whole.
    Other columns are ignored, and an empty table gives no row.
    """
    if part_rows < 2:
        raise ValueError("A part must hold at least two messages.")
    rows = messages.selectExpr(
        "struct(conv_id) AS thread",
        "xxhash64(conv_id) AS thread_hash",
        "CAST(turn AS BIGINT) AS turn",
        *(
            f"coalesce(CAST({name} AS STRING), '') AS {name}"
            for name in ("role", "text")
        ),
    )
    with releasing_shuffles(messages.sparkSession):
        crowded = materialize(
            aggregate(rows, ["thread_hash"], "count(*) AS size").where(
                f"size > {part_rows}"
            )
        )
        maybe_long, short = split_by_bloom_filter(rows, crowded, "thread_hash")
        parts = _as_single_parts(short)
        if not crowded.isEmpty():
            parts = parts.unionByName(
                _split_into_parts(maybe_long, costs, part_rows),
                allowMissingColumns=True,
            )

    edits = _apply_solver(costs.cheapest_edits, _EDITS_TYPE, "signs", "origin", "goal")
    message = "struct(old.turn, coalesce(role, old.role) AS role, coalesce(old.text, '') AS text)"
    neighbours = "transform(messages, (one, place) -> struct(nvl(get(messages, place - 1), before) AS last, one))"
    missing = "greatest(pair.one.turn - pair.last.turn - 1, 0)"
    initials = "concat(left(pair.last.role, 1), left(pair.one.role, 1))"
    return parts.select(
        "*", edits.alias("edits"), expr(f"{neighbours} AS pairs")
    ).selectExpr(
        "thread.conv_id",
        "part",
        "n_parts",
        f"aggregate(pairs, 0L, (total, pair) -> total + {missing}) AS gaps",
        "bigint(regexp_count(signs, 'b')) AS blank",
        "bigint(regexp_count(signs, 'd')) AS duplicate",
        "bigint(regexp_count(signs, '[A-Z]')) AS truncated",
        f"bigint(size(filter(pairs, pair -> {initials} NOT IN ('su', 'ua', 'au')))) AS illegal",
        "edits.cost",
        "edits.audit",
        f"zip_with(edits.sources, edits.roles, (at, role) -> {let('old', 'get(messages, at)', message)}) AS messages",
    )


def audit_repairs(repaired: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of `repair_conversations`: its counts, `audit` and `repaired_sha256`.

    The digest is that of the lines `role:text`. SHA-256 can't be computed in pieces, so the parts of a long
    conversation stream through one task, which keeps only the digest's state and the audit. A `conv_id` that is
    `expected` but has no message gets zeros, an empty audit and the digest of nothing.
    """
    lines = (
        "array_join(transform(messages, one -> concat(one.role, ':', one.text)), '\\n')"
    )
    shown = ("conv_id", *COUNT_COLUMNS, "audit")
    single = repaired.where("n_parts = 1").selectExpr(
        *shown, f"sha2({lines}, 256) AS repaired_sha256"
    )
    chained = repaired.where("n_parts > 1").selectExpr(
        *shown, "part", f"binary({lines}) AS lines"
    )
    schema = single.schema.toNullable()
    layout = to_arrow_type(schema)

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in slice_batches(batches) for part in batch.to_pylist())
        for conv_id, own in groupby(parts, lambda part: part["conv_id"]):
            yield pa.RecordBatch.from_struct_array(
                pa.array([{"conv_id": conv_id, **_merge_part_audits(own)}], layout)
            )

    ordered = chained.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    audits = single.union(ordered.mapInArrow(fold, schema))
    if expected is None:
        return audits
    lost = null_safe_join(
        expected.select("conv_id").distinct(),
        repaired.where("part = 0"),
        ["conv_id"],
        "left_anti",
    )
    return audits.union(
        lost.selectExpr("conv_id", *["0L"] * len(COUNT_COLUMNS), "''", "sha2('', 256)")
    )


def _merge_part_audits(parts: Iterable[dict]) -> dict:
    totals, audit, digest, joint = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        bytearray(),
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audit += part["audit"].encode()
        if part["lines"]:
            digest.update(joint + part["lines"])
            joint = b"\n"
    return {**totals, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def _apply_solver(solve: Callable, result_type: str, *columns: str) -> Column:
    """What `solve` gives for some columns, passed by name. Equal problems of a batch are solved once."""
    kind = DataType.fromDDL(result_type)
    layout = to_arrow_type(kind)

    def solve_all(problems: pa.Array) -> pa.Array:
        coded = problems.dictionary_encode()
        answers = [
            solve(**json.loads(problem)) for problem in coded.dictionary.to_pylist()
        ]
        return pa.array(answers, layout).take(coded.indices)

    return arrow_udf(solve_all, kind)(to_json(struct(*columns)))


def _message_symbol(role: str, text: str, is_repeat: str) -> str:
    """A message's sign, as `careloom.llm.turn_edits` defines it."""
    initial = f"IF(left({role}, 1) IN ('s', 'u', 'a'), left({role}, 1), 'x')"
    sign = f"""
        CASE WHEN ending = '' THEN 'b' WHEN {is_repeat} THEN 'd'
             WHEN ending IN ('.', '!', '?') THEN {initial} ELSE translate({initial}, 'suax', 'SUAX') END"""
    return let(
        "ending",
        f"right(TRIM(TRAILING {literal(WHITESPACE.decode())} FROM {text}), 1)",
        sign,
    )


def _as_single_parts(rows: DataFrame) -> DataFrame:
    """Conversations that are known to be short, each as one part."""
    is_repeat = "exists(slice(messages, 1, place), other -> other.role = one.role AND other.text = one.text)"
    signs = f"transform(messages, (one, place) -> {_message_symbol('one.role', 'one.text', is_repeat)})"
    return aggregate(rows, ["thread"], _MESSAGES_EXPR).selectExpr(
        "*",
        "0L AS part",
        "1L AS n_parts",
        "get(messages, -1) AS before",
        f"concat(array_join({signs}, ''), '{END}') AS signs",
        f"{START} AS origin",
        f"{START} AS goal",
    )


def _split_into_parts(rows: DataFrame, costs: EditCosts, part_rows: int) -> DataFrame:
    """Conversations of any length in parts, each with the message `before` it and its `origin` and `goal`."""
    content = "unhex(sha2(concat(length(role), ':', role, text), 256)) AS content"
    signed = rows.selectExpr(
        "thread",
        "turn",
        "role",
        "text",
        content,
        f"{_message_symbol('role', 'text', 'FALSE')} AS sign",
    )
    numbered = assign_ids(
        signed, ["thread", "turn IS NOT NULL", "turn", "role", "text"], "number"
    )
    threads = aggregate(
        numbered,
        ["thread"],
        "min(number) AS first",
        f"ceil(count(*) / {part_rows}) AS n_parts",
    )
    placed = lookup_join(numbered, materialize(threads), ["thread"])
    placed = placed.selectExpr("*", f"(number - first) DIV {part_rows} AS part")

    repeats = aggregate(
        numbered, ["thread", "content"], "min(number) AS earliest", "count(*) AS copies"
    )
    judged = lookup_join(
        placed.drop("text"),
        materialize(repeats.where("copies > 1")),
        ["thread", "content"],
        "left",
    )
    sign = "IF(earliest < number AND sign != 'b', 'd', sign) AS sign"
    signs = f"array_join(sort_array(collect_list(struct(number, {sign}))).sign, '')"
    outlines = materialize(
        aggregate(
            judged,
            ["thread", "part", "n_parts"],
            f"concat({signs}, IF(part = n_parts - 1, '{END}', '')) AS signs",
            "max_by(struct(turn, role, '' AS text), number) AS last",
        )
    )
    layer = _apply_solver(
        lambda signs: json.dumps(merge_layers(costs.lattice(signs))), "string", "signs"
    )
    ends = _resolve_boundary_states(
        outlines.select("thread", "part", "n_parts", layer.alias("layer")), part_rows
    )
    place = ["thread", "part"]
    plans = outlines.join(
        outlines.selectExpr("thread", "part + 1 AS part", "last AS before"),
        place,
        "left",
    )
    return aggregate(placed, place, _MESSAGES_EXPR).join(
        materialize(plans.drop("last").join(ends, place)), place
    )


def _resolve_boundary_states(parts: DataFrame, width: int) -> DataFrame:
    """The states `origin` and `goal` in which its conversation's wanted path enters and leaves each part's `layer`."""
    grouping = [
        "thread",
        f"part DIV {width} AS part",
        f"ceil(n_parts / {width}) AS n_parts",
    ]
    blocks = materialize(
        aggregate(
            parts,
            grouping,
            "sort_array(collect_list(struct(part, layer))).layer AS layers",
        )
    )
    posed = blocks.where("n_parts = 1").selectExpr(
        "*", f"{START} AS origin", f"{START} AS goal"
    )
    if not (inner := blocks.where("n_parts > 1")).isEmpty():
        layer = _apply_solver(
            lambda layers: json.dumps(merge_layers(list(map(json.loads, layers)))),
            "string",
            "layers",
        )
        above = _resolve_boundary_states(
            inner.select("thread", "part", "n_parts", layer.alias("layer")), width
        )
        posed = posed.unionByName(inner.join(materialize(above), ["thread", "part"]))

    def cross(layers: list[str], origin: int, goal: int) -> list[tuple[int, int]]:
        return list(
            pairwise(
                AuctionSolver(list(map(json.loads, layers)), goal).cheapest(origin)
            )
        )

    ends = _apply_solver(
        cross, "array<struct<origin: int, goal: int>>", "layers", "origin", "goal"
    )
    crossed = posed.select("thread", "part", posexplode(ends).alias("place", "ends"))
    return crossed.selectExpr("thread", f"part * {width} + place AS part", "ends.*")
