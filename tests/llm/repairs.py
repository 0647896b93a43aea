"""Reference implementation of conversation repair: a best-first search over all edits of a whole conversation."""

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

_PROPER = re.compile("(s?(ua)+)?")
_PROPER_SO_FAR = re.compile("s?(ua)*u?")


def find_message_violations(messages: list[tuple[str, str]]) -> list[str | None]:
    """Return the first violation of each (role, text) message, or None if it is valid."""
    violations = []
    for i, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in messages[:i]:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(messages: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired messages of the minimum-cost repair."""
    violations = find_message_violations(messages)
    frontier = [(0, "", (), 0)]
    visited = {}
    while True:
        cost, edit_script, repaired, position = heapq.heappop(frontier)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not _PROPER_SO_FAR.fullmatch(role_initials):
            continue
        if position == len(messages) and _PROPER.fullmatch(role_initials):
            return cost, edit_script, repaired
        if (
            visited.setdefault((position, role_initials[-1:]), edit_script)
            != edit_script
        ):
            continue
        edits = [(3, "I", ((role, ""),), 0) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((4, "D", (), 1))
            if violations[position] not in ("blank", "duplicate"):
                penalty = 3 * (violations[position] == "truncated")
                edits.append((penalty, "K", (messages[position],), 1))
                edits += [
                    (3 + penalty, "R", ((role, messages[position][1]),), 1)
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, emitted, consumed in edits:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    repaired + emitted,
                    position + consumed,
                ),
            )


def expected_audits(rows: Iterable[tuple], expected_ids: Iterable = ()) -> list[tuple]:
    """Return the expected `audit_repairs` output for (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    results = []
    for conv_id, conv_rows in conversations.items():
        messages, turns = [row[2:] for row in sorted(conv_rows)], {
            turn for has_turn, turn, *_ in conv_rows if has_turn
        }
        violations, (cost, edit_script, repaired) = find_message_violations(
            messages
        ), find_min_cost_repair(messages)
        results.append(
            (
                conv_id,
                max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                *map(violations.count, ("blank", "duplicate", "truncated")),
                sum(
                    first[0][:1] + second[0][:1] not in ("su", "ua", "au")
                    for first, second in pairwise(messages)
                ),
                cost,
                edit_script,
                hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
            )
        )
    return results
