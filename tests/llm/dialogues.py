"""Brute-force reference implementation of conversation repair, used to verify the library's results."""

import heapq
import re
from hashlib import sha256

from pyspark.sql import DataFrame

SCHEMA = "conv_id long, turn long, role string, text string"


def detect_turn_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in (".", "!", "?"),
        }
        faults.append(
            next((name for name, has_fault in checks.items() if has_fault), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and (role, text) pairs of the cheapest valid repair, breaking ties by audit."""
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, position, result = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in result)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, result
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            (_, original_role, text), penalty = turns[position], int(
                faults[position] == "truncated"
            )
            edits.append((3, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (2 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, action, num_consumed, added_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + action,
                    position + num_consumed,
                    (*result, *added_turns),
                ),
            )


def sort_turns(turns: list[tuple]) -> list[tuple]:
    filled_turns = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]
    return sorted(
        filled_turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def build_expected_report(turns: list[tuple]) -> dict:
    """Build the expected report for one conversation from its (turn, role, text) rows."""
    turns = sort_turns(turns)
    faults = detect_turn_faults(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    cost, audit, result = find_min_cost_repair(turns, faults)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in zip(turns, turns[1:])
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(
            "\n".join(map(":".join, result)).encode()
        ).hexdigest(),
    }


def index_by_conversation(report_df: DataFrame) -> dict:
    rows = [row.asDict() for row in report_df.collect()]
    reports = {row.pop("conv_id"): row for row in rows}
    assert len(reports) == len(rows)
    return reports
