"""Find the minimum-cost edits that make a role sequence well formed, using generalised LR parsing with weighted repairs.

    Conversation -> nothing | Dialogue
    Dialogue     -> Exchange | system Exchange | Dialogue Exchange
    Exchange     -> user assistant

Each stack forks at every turn: the turn is kept, assigned another role or deleted, and turns may be inserted before it.
Forks share their lower nodes, and stacks with the same top state are merged, keeping the lowest (cost, audit). In this
grammar the top state alone determines what may follow, so merging preserves the optimal repair and at most four stacks
are active.

An `audit` is an edit script with one letter per edit: Keep, Rerole, Delete or Insert. Roles are encoded as initials.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
ASSIGNABLE_ROLES = {"u": "user", "a": "assistant"}
NO_ROLE = "-"

# A turn's text condition determines the allowed edits: any edit, any edit with a truncation penalty, or deletion only.
SOUND, CUT_OFF, UNUSABLE = ".~!"

# LR automaton states. Between turns, stacks are in one of the first four; the next three reduce immediately.
(
    START,
    AFTER_SYSTEM,
    AFTER_USER,
    DIALOGUE,
    ANSWERED,
    FIRST_EXCHANGE,
    NEXT_EXCHANGE,
    END,
) = range(8)
TRANSITIONS = {
    START: {
        "s": AFTER_SYSTEM,
        "u": AFTER_USER,
        "Exchange": FIRST_EXCHANGE,
        "Dialogue": DIALOGUE,
    },
    AFTER_SYSTEM: {"u": AFTER_USER, "Exchange": NEXT_EXCHANGE},
    AFTER_USER: {"a": ANSWERED},
    DIALOGUE: {"u": AFTER_USER, "Exchange": NEXT_EXCHANGE},
}
REDUCTIONS = {
    ANSWERED: ("Exchange", 2),
    FIRST_EXCHANGE: ("Dialogue", 1),
    NEXT_EXCHANGE: ("Dialogue", 2),
}
ACCEPTING_STATES = (START, DIALOGUE)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; `truncated` is a penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError("no cost may be negative, and inserting can't be free")


class RepairCandidate(NamedTuple):
    """The best repair of a segment of turns for a given entry and exit state, with the resulting role for each edit."""

    entry: int
    exit: int
    cost: int
    audit: str
    roles: str


class RepairPath(NamedTuple):
    """The best repair of consecutive segments for a given entry and exit state, as one candidate index per segment."""

    entry: int
    exit: int
    cost: int
    picks: tuple[int, ...]


class _Node(NamedTuple):
    state: int
    below: _Node | None


class _Stack(NamedTuple):
    cost: int
    audit: str
    roles: str
    top: _Node


def repairs(
    roles: str, conditions: str, opens: bool, closes: bool, costs: EditCosts
) -> list[RepairCandidate]:
    """Return the best repair candidates for a segment of turns, sorted by audit. A full conversation has exactly one.

    A segment that starts mid-conversation is parsed from every entry state, since the preceding state isn't known yet.
    """
    candidates, root = [], _Node(START, None)
    for entry_state in [START] if opens else TRANSITIONS:
        stacks = [
            _Stack(
                0, "", "", root if entry_state == START else _Node(entry_state, root)
            )
        ]
        for turn in zip(roles, conditions):
            stacks = _keep_best_stacks(
                fork
                for stack in _with_insertions(stacks, costs)
                for fork in _expand_stack(stack, *turn, costs)
            )
        exit_stacks = {stack.top.state: stack for stack in stacks}
        if closes:
            exit_stacks = {
                END: next(
                    stack
                    for stack in _with_insertions(stacks, costs)
                    if stack.top.state in ACCEPTING_STATES
                )
            }
        candidates += [
            RepairCandidate(
                entry_state, exit_state, stack.cost, stack.audit, stack.roles
            )
            for exit_state, stack in exit_stacks.items()
        ]
    return sorted(candidates, key=lambda candidate: candidate.audit)


def chain_repairs(
    segments: Sequence[Sequence[tuple[int, int, int]]],
) -> list[RepairPath]:
    """Combine consecutive segments, each given as the (entry, exit, cost) of its candidates or paths in audit order.

    Within a segment no audit is a prefix of another, so comparing `picks` is equivalent to comparing the full audits.
    The returned paths are sorted by `picks` and can therefore be chained again.
    """
    best = {(entry_state, entry_state): (0, ()) for entry_state, _, _ in segments[0]}
    for candidates in segments:
        previous_best, best = best, {}
        for (start_state, current_state), (cost, indices) in previous_best.items():
            for index, (entry_state, exit_state, step_cost) in enumerate(candidates):
                if entry_state == current_state:
                    path = (cost + step_cost, (*indices, index))
                    best[start_state, exit_state] = min(
                        path, best.get((start_state, exit_state), path)
                    )
    return sorted(
        (RepairPath(*endpoints, *path) for endpoints, path in best.items()),
        key=lambda path: path.picks,
    )


def _expand_stack(
    stack: _Stack, role: str, condition: str, costs: EditCosts
) -> Iterator[_Stack]:
    yield _Stack(
        stack.cost + costs.delete,
        stack.audit + DELETE,
        stack.roles + NO_ROLE,
        stack.top,
    )
    if condition != UNUSABLE:
        penalty = costs.truncated if condition == CUT_OFF else 0
        yield from _shift_and_reduce(stack, [role], KEEP, penalty)
        yield from _shift_and_reduce(
            stack, ASSIGNABLE_ROLES, REROLE, costs.rerole + penalty
        )


def _with_insertions(stacks: list[_Stack], costs: EditCosts) -> list[_Stack]:
    while True:
        extended = (
            fork
            for stack in stacks
            for fork in _shift_and_reduce(stack, ASSIGNABLE_ROLES, INSERT, costs.insert)
        )
        if (merged := _keep_best_stacks([*stacks, *extended])) == stacks:
            return merged
        stacks = merged


def _shift_and_reduce(
    stack: _Stack, roles: Iterable[str], edit: str, cost: int
) -> Iterator[_Stack]:
    """For each role allowed by the top state, yield the stack after shifting that role and applying any reductions."""
    for role in roles:
        if role in TRANSITIONS[stack.top.state]:
            top = _Node(TRANSITIONS[stack.top.state][role], stack.top)
            while top.state in REDUCTIONS:
                symbol, length = REDUCTIONS[top.state]
                for _ in range(length):
                    top = top.below
                top = _Node(TRANSITIONS[top.state][symbol], top)
            yield _Stack(stack.cost + cost, stack.audit + edit, stack.roles + role, top)


def _keep_best_stacks(stacks: Iterable[_Stack]) -> list[_Stack]:
    """Return the stack with the lowest (cost, audit) for each top state, in ascending order."""
    best_by_state = {}
    for stack in sorted(stacks, key=lambda stack: (stack.cost, stack.audit)):
        best_by_state.setdefault(stack.top.state, stack)
    return list(best_by_state.values())
