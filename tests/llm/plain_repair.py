"""Reference implementation of conversation repair that searches edit sequences, independent of the automaton."""

import heapq
import re
from itertools import pairwise

_WHITESPACE = " \t\n\v\f\r"


def find_min_cost_repair(
    roles: list[str],
    faults: list[str | None],
    rerole=1,
    delete=2,
    insert=5,
    truncated=5,
) -> tuple:
    """Return the cheapest repair's cost, audit string and turns, each as (role, original position or None)."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, initials, turns = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials) in visited:
            continue
        visited.add((pos, initials))
        if pos == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        edits = [(insert, "I", role) for role in ("user", "assistant")]
        if pos < len(roles):
            heapq.heappush(heap, (cost + delete, f"{audit}D", pos + 1, initials, turns))
            if faults[pos] not in ("blank", "duplicate"):
                penalty = truncated * (faults[pos] == "truncated")
                edits += [
                    (penalty, "K", roles[pos]),
                    (penalty + rerole, "R", "user"),
                    (penalty + rerole, "R", "assistant"),
                ]
        for edit_cost, edit, role in edits:
            next_state = initials + (role[:1] or "?"), (
                *turns,
                (role, None if edit == "I" else pos),
            )
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, pos + (edit != "I"), *next_state)
            )


def repair_conversation(rows: list[tuple]) -> tuple[dict, list[tuple]]:
    """Repair a conversation's (turn, role, text) rows; return a report and the (role, text, original turn) results."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = []
    for pos, (_, role, text) in enumerate(rows):
        checks = {
            "blank": not text.strip(_WHITESPACE),
            "duplicate": any(previous[1:] == (role, text) for previous in rows[:pos]),
            "truncated": not text.strip(_WHITESPACE).endswith((".", "!", "?")),
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
    roles = [row[1] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, turns = find_min_cost_repair(roles, faults)
    report = {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(roles)
        ),
        "cost": cost,
        "audit": audit,
    }
    return report, [
        (role, "", None) if idx is None else (role, rows[idx][2], rows[idx][0])
        for role, idx in turns
    ]
