"""League scoring rules."""

from __future__ import annotations

# Points for a win and a draw, and the feed's status value for a finished match.
WIN_POINTS = 3
DRAW_POINTS = 1
FINISHED_STATUS = "FullTime"


def is_finished(status: str = "status") -> str:
    """Check whether the status exactly matches ``FINISHED_STATUS``; false for null."""
    return f"({status} <=> '{FINISHED_STATUS}')"


def match_outcome(goals_for: str, goals_against: str) -> str:
    """Return ``W``, ``D`` or ``L`` for the ``goals_for`` team. A null score counts as a loss."""
    return f"CASE WHEN {goals_for} > {goals_against} THEN 'W' WHEN {goals_for} = {goals_against} THEN 'D' ELSE 'L' END"


def opposite_outcome(label: str) -> str:
    """Return the opponent's outcome."""
    return f"CASE {label} WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' ELSE 'D' END"


def points_for_outcome(label: str) -> str:
    """Return the points awarded for an outcome."""
    return f"CASE {label} WHEN 'W' THEN {WIN_POINTS} WHEN 'D' THEN {DRAW_POINTS} ELSE 0 END"
