"""Minimum-cost edits that enforce role alternation in a conversation, as a lattice for `careloom.llm.auction`.

A conversation is valid if it is empty, or has an optional system message followed by user/assistant message
pairs. Each message is encoded as one symbol: `b` if it is blank, `d` if it is a duplicate, and otherwise its
role's initial (`s`, `u`, `a`, or `x` for any other role), in uppercase if the text is truncated.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from careloom.llm.auction import AuctionSolver, Layer, choices

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = _STATES = range(4)
# Sentinel symbol after the last message. It transitions every complete conversation back to START.
END = "$"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# A third consecutive insertion would only cycle back to the state reached by the first.
_MAX_INSERTIONS = 2


class _Step(NamedTuple):
    """Zero or more insertions followed by one message's edit. `roles` holds the new role, if any, for each edit."""

    cost: int
    letters: str
    roles: tuple[str | None, ...]
    state: int

    def then(self, cost: int, edit_code: str, role: str | None, state: int) -> "_Step":
        """Return a copy of this step with one edit appended."""
        return _Step(
            self.cost + cost, self.letters + edit_code, (*self.roles, role), state
        )


@dataclass(frozen=True)
class EditCosts:
    """Costs of Rerole, Delete and Insert, plus a penalty for retaining a truncated message. Keep is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and a truncated message can't earn anything."
            )

    def lattice(self, symbols: str) -> list[Layer]:
        """Return one layer per symbol, with arcs ordered alphabetically by edit codes to break ties."""
        return [self._layers[symbol] for symbol in symbols]

    def cheapest_edits(
        self, symbols: str, start_state: int = START, goal_state: int = START
    ) -> dict:
        """Find the minimum-cost edit sequence from `start_state` to `goal_state`.

        The result holds the total `cost` and an `audit` string with one initial per edit. Each repaired message
        has an entry in `sources` (its input index, or None if inserted) and in `roles` (its new role, or None
        if unchanged).
        """
        layers = self.lattice(symbols)
        path = AuctionSolver(layers, goal_state).cheapest(start_state)
        steps = [
            self._steps[symbol][state][choice]
            for symbol, state, choice in zip(symbols, path, choices(layers, path))
        ]
        repaired_messages = [
            (None if edit_code == "I" else index, role)
            for index, step in enumerate(steps)
            for edit_code, role in zip(step.letters, step.roles)
            if edit_code != "D"
        ]
        return {
            "cost": sum(step.cost for step in steps),
            "audit": "".join(step.letters for step in steps),
            "sources": [index for index, _ in repaired_messages],
            "roles": [role for _, role in repaired_messages],
        }

    @cached_property
    def _steps(self) -> dict[str, list[list[_Step]]]:
        return {
            symbol: [self._best_steps(symbol, state) for state in _STATES]
            for symbol in f"bdsuaxSUAX{END}"
        }

    @cached_property
    def _layers(self) -> dict[str, Layer]:
        return {
            symbol: [
                [(step.state, step.cost) for step in steps] for steps in steps_by_state
            ]
            for symbol, steps_by_state in self._steps.items()
        }

    def _best_steps(self, symbol: str, state: int) -> list[_Step]:
        """Return the minimum-cost step to each reachable state, breaking ties alphabetically by edit codes."""
        penalty = self.truncated * symbol.isupper()
        steps = []
        prefix = _Step(0, "", (), state)
        for _ in range(_MAX_INSERTIONS + 1):
            expected_role = "assistant" if prefix.state == AFTER_USER else "user"
            next_state = _TRANSITIONS[prefix.state, expected_role[0]]
            if symbol != END:
                steps.append(prefix.then(self.delete, "D", None, prefix.state))
            elif prefix.state in (START, AFTER_ASSISTANT):
                steps.append(prefix._replace(state=START))
            if symbol.lower() in "suax":
                steps.append(
                    prefix.then(self.rerole + penalty, "R", expected_role, next_state)
                )
            if (prefix.state, symbol.lower()) in _TRANSITIONS:
                steps.append(
                    prefix.then(
                        penalty, "K", None, _TRANSITIONS[prefix.state, symbol.lower()]
                    )
                )
            prefix = prefix.then(self.insert, "I", expected_role, next_state)
        best_by_state = {
            step.state: step
            for step in sorted(steps, key=lambda step: step[:2], reverse=True)
        }
        return sorted(best_by_state.values(), key=lambda step: step.letters)
