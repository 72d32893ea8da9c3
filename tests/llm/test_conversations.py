"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dunlin.llm import role_repair
from dunlin.llm.conversations import RepairedConversations
from dunlin.llm.role_repair import CUT_OFF, SOUND, UNUSABLE, EditCosts
from tests.llm.corpus import documents
from tests.llm.dialogues import (
    SCHEMA,
    index_by_conversation,
    find_min_cost_repair,
    detect_turn_faults,
    sort_turns,
    build_expected_report,
)

ROLES = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
TEXTS = [
    None,
    "",
    " \t\n",
    "Fine.",
    "Fine.",
    "cut off",
    "Really?\n",
    "ends in a no-break space.\xa0",
    "日本語!",
]
FAULT_BY_STATUS = {SOUND: None, CUT_OFF: "truncated", UNUSABLE: "blank"}


def generate_random_turns(rng: random.Random, conv_id: int, count: int) -> list[tuple]:
    texts = TEXTS + [f"Remark {i}." for i in range(2 * count)]
    turn_numbers = [None, *range(count + 2)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(texts))
        for _ in range(count)
    ]


def group_by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(tuple(turn))
    conversations.pop(None, None)
    return conversations


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    base_rows = [
        row
        for conv_id in range(150)
        for row in generate_random_turns(rng, conv_id, rng.randint(1, 7))
    ]
    return [
        *base_rows,
        *base_rows[:20],
        (None, 0, "user", "No conversation."),
        (900, 0, "user", "very long " * 200_000),
    ]


def test_parser_finds_first_min_cost_repair_for_all_short_sequences():
    turns = list(product("suax", FAULT_BY_STATUS))
    for sequence in (
        sequence for length in range(4) for sequence in product(turns, repeat=length)
    ):
        roles, statuses = "".join(role for role, _ in sequence), "".join(
            status for _, status in sequence
        )
        (repair,) = role_repair.repairs(roles, statuses, True, True, EditCosts())
        cost, audit, result = find_min_cost_repair(
            [(0, role, "") for role in roles],
            [FAULT_BY_STATUS[status] for status in statuses],
        )
        assert (repair.cost, repair.audit) == (cost, audit)
        assert repair.roles.replace(role_repair.NO_ROLE, "") == "".join(
            role[0] for role, _ in result
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(list(product("suax", FAULT_BY_STATUS))),
            min_size=1,
            max_size=6,
        ),
        min_size=1,
    )
)
def test_chained_segment_repairs_match_unsegmented_repair(segments):
    def find_repairs(turns, is_first, is_last):
        return role_repair.repairs(
            *map("".join, zip(*turns)), is_first, is_last, EditCosts()
        )

    segment_repairs = [
        find_repairs(turns, i == 0, i == len(segments) - 1)
        for i, turns in enumerate(segments)
    ]
    (chained,) = role_repair.chain_repairs(
        [[repair[:3] for repair in candidates] for candidates in segment_repairs]
    )
    (expected,) = find_repairs(
        [turn for turns in segments for turn in turns], True, True
    )
    assert (
        chained.cost,
        "".join(
            candidates[index].audit
            for candidates, index in zip(segment_repairs, chained.picks)
        ),
    ) == expected[2:4]


@pytest.mark.parametrize("segment_turns", [256, 2])
def test_reports_and_turns_match_exhaustive_search(spark, rows, segment_turns):
    repaired = RepairedConversations.of(
        documents(spark, rows, SCHEMA), segment_turns=segment_turns
    )
    conversations = {
        conv_id: sort_turns(turns)
        for conv_id, turns in group_by_conversation(rows).items()
    }
    assert index_by_conversation(repaired.report()) == {
        conv_id: build_expected_report(turns)
        for conv_id, turns in conversations.items()
    }
    assert sorted(map(tuple, repaired.turns().collect())) == [
        (conv_id, turn_number, *turn)
        for conv_id, turns in sorted(conversations.items())
        for turn_number, turn in enumerate(
            find_min_cost_repair(turns, detect_turn_faults(turns))[2]
        )
    ]


def test_splitting_skewed_conversation_preserves_repair(spark, rows, request):
    turns_df = documents(
        spark, rows + generate_random_turns(random.Random(6), -1, 3000), SCHEMA
    )
    baseline = index_by_conversation(
        RepairedConversations.of(turns_df, segment_turns=3000).report()
    )
    request.getfixturevalue("as_if_large")
    segmented = RepairedConversations.of(turns_df, segment_turns=32)
    assert segmented.segments.selectExpr("max(size(turns))").first()[0] == 32
    assert index_by_conversation(segmented.report()) == baseline


def test_edits_record_action_for_each_row(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (4, "user", "It is"),
    ]
    turns_df = spark.createDataFrame(
        [("chat", *turn) for turn in turns],
        SCHEMA.replace("conv_id long", "conv_id string"),
    )

    def collect_edits(costs: EditCosts) -> list[tuple]:
        edits_df = (
            RepairedConversations.of(turns_df, costs).edits().orderBy("segment", "step")
        )
        return [
            tuple(row)
            for row in edits_df.select(
                "action", "role", "turn", "original_role", "fault"
            ).collect()
        ]

    assert collect_edits(EditCosts()) == [
        ("K", "system", 0, "system", None),
        ("K", "user", 1, "user", None),
        ("D", "user", 1, "user", "duplicate"),
        ("R", "assistant", 4, "user", "truncated"),
    ]
    insert_edit = ("I", "assistant", None, None, None)
    assert collect_edits(EditCosts(rerole=9, delete=9))[3:] == [
        insert_edit,
        ("K", "user", 4, "user", "truncated"),
        insert_edit,
    ]


def test_empty_input_returns_no_rows_or_zero_counts_for_expected_conversations(spark):
    turns_df = documents(
        spark,
        [(7, 0, "user", "Gone."), (7, 1, "user", "Gone too."), (None, 0, "user", "x")],
        SCHEMA,
    )
    repaired = RepairedConversations.of(turns_df.limit(0))
    assert repaired.report().collect() == repaired.turns().collect() == []
    assert index_by_conversation(repaired.report(expected=turns_df)) == {
        7: build_expected_report([])
    }


def test_gap_count_is_null_on_int64_overflow(spark):
    turns_df = spark.createDataFrame(
        [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")], SCHEMA
    )
    assert RepairedConversations.of(turns_df).report(expected=turns_df).select(
        "gaps", "audit"
    ).collect() == [(None, "KK")]
