"""Minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, solved as a shortest-path problem.

The graph has one layer of states per row, and each step's moves connect one layer to the next. A path's weight is
encoded as one big integer: the high digits hold the cost, and a fixed number of low digits hold the audit string,
one letter per digit, left-aligned and zero-padded. The minimum weight therefore identifies the cheapest path, with
ties broken by the ASCII order of the audit string. The weight also encodes the path, so no backpointers are needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# Each state records the previous role. ``END`` is only reachable through the closing step.
START, SYSTEM, USER, ASSISTANT, END = range(5)

_DIGIT_BITS = 8
_LETTERS_PER_STEP = 2


class Move(NamedTuple):
    """A state transition within a step. The ``letters`` of moves from the same state are prefix-free."""

    source: int
    target: int
    cost: int
    letters: bytes


Step = Sequence[Move]


class Edit(NamedTuple):
    """The ``number``-th edit at a row, and the role it assigns. Inserts are attributed to the following row."""

    row: int
    number: int
    letter: str
    cost: int
    role: str | None


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type. Keeping a row is free; a truncated row adds ``truncated`` unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )

    def step(self, role_initial: str, defect: str | None) -> Step:
        """Return the possible moves for a row whose role starts with ``role_initial``.

        Inserts are only generated before retained rows: inserting after a deletion costs the same as inserting
        before it, and sorts earlier.
        """
        moves = [Move(state, state, self.delete, b"D") for state in range(END)]
        if defect in ("blank", "duplicate"):
            return moves
        penalty = self.truncated * (defect == "truncated")
        if role_initial == "s":
            moves.append(Move(START, SYSTEM, penalty, b"K"))
        for state in range(END):
            for target, cost, prefix in (
                (_next_role(state), penalty, b""),
                (_next_role(_next_role(state)), penalty + self.insert, b"I"),
            ):
                role_matches = role_initial == _ROLES[target][0]
                moves.append(
                    Move(
                        state,
                        target,
                        cost + self.rerole * (not role_matches),
                        prefix + (b"K" if role_matches else b"R"),
                    )
                )
        return moves

    def closing(self) -> Step:
        """Return the insert moves that complete a conversation after its last row."""
        missing_turns = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        return [
            Move(state, END, count * self.insert, b"I" * count)
            for state, count in missing_turns.items()
        ]

    def path(self, steps: Sequence[Step], source: int, target: int) -> list[Move]:
        """Return the shortest path as one move per step. A path to ``END`` includes the closing step."""
        steps = [*steps, self.closing()] if target == END else steps
        _, audit = _decode_weight(
            _min_weights_to_goal(steps, target)[source], len(steps)
        )
        moves, state, offset = [], source, 0
        for step in steps:
            move = next(
                move
                for move in step
                if move.source == state and audit.startswith(move.letters, offset)
            )
            moves.append(move)
            state, offset = move.target, offset + len(move.letters)
        return moves

    def edits(self, moves: Sequence[Move]) -> list[Edit]:
        """Expand a path of per-row moves into one edit per audit letter."""
        edits = []
        for row, (state, _, cost, letters) in enumerate(moves):
            for index, letter in enumerate(letters.decode()):
                state = _next_role(state)
                edit_cost = self.insert if letter == "I" else cost - index * self.insert
                edits.append(
                    Edit(
                        row,
                        index,
                        letter,
                        edit_cost,
                        _ROLES[state] if letter in "IR" else None,
                    )
                )
        return edits


def condense_steps(steps: Sequence[Step]) -> Step:
    """Merge steps into one that holds the shortest path between each pair of states, labelled by audit rank.

    The audit strings cover the same rows, so they are prefix-free and their rank is enough to order longer paths.
    """
    paths = [
        (*_decode_weight(weight, len(steps)), source, target)
        for target in range(END)
        for source, weight in _min_weights_to_goal(steps, target).items()
    ]
    ranked = enumerate(sorted(paths, key=lambda path: path[1]), start=1)
    return [
        Move(source, target, cost, bytes([rank]))
        for rank, (cost, _, source, target) in ranked
    ]


_ROLES = {USER: "user", ASSISTANT: "assistant"}


def _next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _min_weights_to_goal(steps: Sequence[Step], goal: int) -> dict[int, int]:
    """Return the minimum path weight to ``goal`` from each state that can reach it through ``steps``."""
    audit_bits = _DIGIT_BITS * _LETTERS_PER_STEP * len(steps)
    audit_mask = (1 << audit_bits) - 1
    min_weights = {goal: 0}
    for step in reversed(steps):
        next_weights, min_weights = min_weights, {}
        for source, target, cost, letters in step:
            if (suffix_weight := next_weights.get(target)) is not None:
                shift = _DIGIT_BITS * len(letters)
                move_weight = (cost << audit_bits) + (
                    int.from_bytes(letters) << (audit_bits - shift)
                )
                weight = (
                    move_weight
                    + (suffix_weight & ~audit_mask)
                    + ((suffix_weight & audit_mask) >> shift)
                )
                min_weights[source] = min(weight, min_weights.get(source, weight))
    return min_weights


def _decode_weight(weight: int, num_steps: int) -> tuple[int, bytes]:
    """Split the weight of a ``num_steps``-step path into its cost and zero-padded audit string."""
    num_digits = _LETTERS_PER_STEP * num_steps
    cost, audit = divmod(weight, 1 << (_DIGIT_BITS * num_digits))
    return cost, audit.to_bytes(num_digits)
