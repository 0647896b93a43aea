"""Test the auction solver against brute force and repairs against a reference search. All messages are synthetic."""

import random
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import settings as budget
from hypothesis import strategies as st

from careloom.llm import jobs
from careloom.llm.auction import AuctionSolver, choices, merge_layers
from careloom.llm.repair import audit_repairs, repair_conversations
from careloom.llm.turn_edits import END, EditCosts
from tests.llm.repairs import expected_audits, find_min_cost_repair
from tests.llm.texts import NO_BROADCASTS, read_sample_rows
from tests.support import to_multiset, make_df, sample_data_path, settings

COLUMNS = "conv_id turn:bigint role text"
ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}

arcs = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 3)), unique_by=lambda arc: arc[0]
)
lattices = st.lists(st.lists(arcs, min_size=3, max_size=3), min_size=2, max_size=5)


@budget(deadline=None, max_examples=300)
@given(lattices)
def test_auction_finds_first_min_cost_path(layers):
    solver = AuctionSolver(layers, 0)
    for origin in range(3):
        paths = (
            [origin, *inner_states, 0]
            for inner_states in product(range(3), repeat=len(layers) - 1)
        )
        paths_with_costs = (
            (
                [
                    dict(layer[src]).get(dst)
                    for layer, (src, dst) in zip(layers, pairwise(path))
                ],
                path,
            )
            for path in paths
        )
        candidates = (
            (sum(costs), choices(layers, path), path)
            for costs, path in paths_with_costs
            if None not in costs
        )
        best = min(candidates, default=None)
        assert solver.cheapest(origin) == (best and best[2])
        assert solver.prices[0][origin] == (best[0] if best else float("inf"))
    for layer, (prices, next_prices) in zip(layers, pairwise(solver.prices)):
        assert all(
            prices[state] <= cost + next_prices[next_state]
            for state in range(3)
            for next_state, cost in layer[state]
        )


@budget(deadline=None)
@given(lattices)
def test_merge_layers_is_associative(layers):
    midpoint = len(layers) // 2
    assert merge_layers(
        [merge_layers(layers[:midpoint]), merge_layers(layers[midpoint:])]
    ) == merge_layers(layers)


def test_edits_match_reference_for_all_short_conversations():
    costs = EditCosts()
    for symbols in (
        "".join(symbols)
        for length in range(5)
        for symbols in product("bsuaxSUA", repeat=length)
    ):
        endings = ("" if symbol.isupper() else "." for symbol in symbols)
        texts = [
            "" if symbol == "b" else f"{turn}{ending}"
            for turn, (symbol, ending) in enumerate(zip(symbols, endings))
        ]
        edits = costs.cheapest_edits(symbols + END)
        messages = [
            (ROLES.get(symbol.lower(), "user"), text)
            for symbol, text in zip(symbols, texts)
        ]
        assert (edits["cost"], edits["audit"]) == find_min_cost_repair(messages)[
            :2
        ], symbols


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because.\n"),
        (1, 5, "user", "And then"),
        (1, 6, "assistant", " \t"),
    ]
    repaired = repair_conversations(make_df(spark, COLUMNS, rows)).first()
    assert repaired[:-1] == (1, 0, 1, 2, 1, 1, 1, 3, 15, "KKDRDD")
    assert repaired.messages == [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (2, "assistant", "Because.\n"),
    ]
    repaired_with_inserts = repair_conversations(
        make_df(spark, COLUMNS, rows), EditCosts(insert=1, truncated=0)
    ).first()
    assert (repaired_with_inserts.audit, repaired_with_inserts.messages[2]) == (
        "KKDIKIKDI",
        (None, "assistant", ""),
    )


@pytest.mark.parametrize("part_rows", [3, 32])
def test_chunked_repair_matches_whole_conversation_repair(spark, part_rows):
    rng, rows = random.Random(part_rows), []
    for conv_id, num_turns in [
        (None, 40),
        (0, 70),
        *((i, rng.randint(1, 12)) for i in range(1, 40)),
    ]:
        for turn in range(num_turns):
            role = rng.choice([*[ROLES["ua"[turn % 2]]] * 6, *ROLES.values(), None])
            text = rng.choice(
                [*[f"Line {turn}."] * 5, f"Line {turn}", "Yes!", "\n", None]
            )
            row = (conv_id, rng.choice([*[turn] * 9, turn + 2, None]), role, text)
            rows += [row] * rng.choice([1] * 9 + [2])
    with settings(spark, NO_BROADCASTS):
        repaired_df = repair_conversations(
            make_df(spark, COLUMNS, rows).repartition(3), part_rows=part_rows
        )
        assert to_multiset(audit_repairs(repaired_df)) == to_multiset(
            expected_audits(rows)
        )
    assert (
        repaired_df.selectExpr("max(regexp_count(audit, '[DKR]'))").first()[0]
        == part_rows
    )


def test_audit_job_matches_reference_on_sample_data(spark, tmp_path):
    audit_df = jobs.audit_conversations(
        spark, sample_data_path("sf0.01"), target=str(tmp_path / "repaired")
    )
    assert to_multiset(audit_df) == to_multiset(
        expected_audits(
            read_sample_rows("conversations", "conv_id", "turn", "role", "text")
        )
    )
    assert spark.read.parquet(str(tmp_path / "repaired")).count() == audit_df.count()


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, None, "user", "Only nulls."),
        (1, None, "assistant", "Ties go by role."),
        (2, 7, "user", "é" * 1_000_000 + "?\r\n"),
        (2, -3, "agent", " "),
        *[(3, 0, "user", "Again.")] * 3,
    ]
    messages_df = make_df(spark, COLUMNS, rows).selectExpr(
        "*", "0 AS thread", "0 AS part", "0 AS messages", "0 AS cost"
    )
    expected_ids_df = make_df(spark, "conv_id", [(None,), (3,), (4,), (4,)])
    assert to_multiset(
        audit_repairs(repair_conversations(messages_df), expected_ids_df)
    ) == to_multiset(expected_audits(rows, [4]))
    assert audit_repairs(repair_conversations(messages_df.limit(0))).isEmpty()
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)
