"""Reference implementation of conversation repair, using uniform-cost search over all edit scripts."""

import hashlib
import heapq
import re
from itertools import pairwise

from touchline.llm.edit_paths import EditCosts

SPEAKERS = ("user", "assistant")
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def find_faults(rows):
    faults = []
    for i, (_, role, text) in enumerate(rows):
        is_duplicate = (role, text) in [row[1:] for row in rows[:i]]
        stripped = text.strip(ASCII_WHITESPACE)
        checks = {
            "blank": not stripped,
            "duplicate": is_duplicate,
            "truncated": stripped[-1:] not in ".!?",
        }
        faults.append(
            next((fault for fault, present in checks.items() if present), None)
        )
    return faults


def find_min_cost_repair(rows, faults, costs):
    """Return the cost, audit string and lines of the cheapest edit script. Equivalent search states are not merged."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, position, role_initials, lines = heapq.heappop(queue)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, lines
        edits = [(costs.insert, "I", role, "") for role in SPEAKERS]
        if position < len(rows):
            heapq.heappush(
                queue,
                (cost + costs.delete, audit + "D", position + 1, role_initials, lines),
            )
            (_, original_role, text), penalty = rows[position], costs.truncated * (
                faults[position] == "truncated"
            )
            if faults[position] in (None, "truncated"):
                edits += [
                    (penalty, "K", original_role, text),
                    *((penalty + costs.rerole, "R", role, text) for role in SPEAKERS),
                ]
        for edit_cost, edit_code, role, text in edits:
            if role and re.fullmatch("s?(ua)*u?", role_initials + role[0]):
                next_state = (
                    position + (edit_code != "I"),
                    role_initials + role[0],
                    (*lines, f"{role}:{text}"),
                )
                heapq.heappush(
                    queue, (cost + edit_cost, audit + edit_code, *next_state)
                )


def summarize_conversation(rows, costs=EditCosts()):
    """Return the repair summary for one conversation's (turn, role, text) rows, excluding the conversation id."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {turn for turn, _, _ in rows} - {None}
    faults = find_faults(rows)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        prev_row[1][:1] + next_row[1][:1] not in ("su", "ua", "au")
        for prev_row, next_row in pairwise(rows)
    )
    cost, audit, lines = find_min_cost_repair(rows, faults, costs)
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
