"""Tests for conversation repair. All conversations are synthetic and intentionally malformed."""

import random
from itertools import product

import pytest

from ballotmill.llm.conversation_repair import (
    ConversationRepair,
    EditCosts,
    find_best_moves,
    generate_row_moves,
)
from tests.llm import plain_repair
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.plain_repair import ROLES
from tests.support import assert_same_rows, collect_sorted

SCHEMA = "conv_id long, turn long, role string, text string"


def search_repair(turn_codes, costs=EditCosts()):
    (move,) = find_best_moves(
        [list(generate_row_moves(code, costs)) for code in turn_codes + "$"],
        is_first=True,
    )
    return move.cost, move.audit


def rows_from_letters(turn_codes):
    fault_by_code = {"-": "blank"} | dict.fromkeys("SUAO", "truncated")
    return [(code.lower(), "", fault_by_code.get(code)) for code in turn_codes]


def random_broken_conversation(rng, num_turns):
    def random_role(turn):
        return rng.choice(
            [ROLES[turn % 2]] * 8 + [*ROLES, "system", "admin", "tool", "", None]
        )

    def random_content(turn):
        return rng.choice(
            [f"say {turn}."] * 6
            + [f"cut {turn}", f"why {turn}? \n", "again!", " \t", "", None]
        )

    return [
        (rng.choice([n] * 12 + [n + 1, 0, None]), random_role(n), random_content(n))
        for n in range(num_turns)
    ]


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    return with_clashing_columns(spark.createDataFrame(rows[::-1], SCHEMA))


def test_repair_is_optimal_for_all_short_conversations():
    for turn_codes in (
        "".join(codes)
        for length in range(5)
        for codes in product("suaoUA-", repeat=length)
    ):
        expected = plain_repair.best_repair(
            rows_from_letters(turn_codes), exhaustive=len(turn_codes) < 4
        )
        assert search_repair(turn_codes) == expected[:2], turn_codes


def test_repair_is_optimal_for_longer_conversations():
    rng = random.Random(1)
    for _ in range(60):
        turn_codes = "".join(
            rng.choices("suaoSUA-", [1, 6, 6, 1, 1, 2, 2, 2], k=rng.randrange(5, 60))
        )
        assert (
            search_repair(turn_codes)
            == plain_repair.best_repair(rows_from_letters(turn_codes))[:2]
        ), turn_codes


def test_known_repair_examples():
    assert [
        search_repair(turn_codes)
        for turn_codes in ("suaua", "uu", "a", "s", "so", "u-")
    ] == [
        (0, "KKKKK"),
        (2, "KR"),
        (2, "IK"),
        (3, "D"),
        (4, "KIR"),
        (5, "KDI"),
    ]
    assert search_repair("s", EditCosts(delete=9, rerole=9)) == (4, "KII")
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


@pytest.mark.parametrize("segment_rows", [5, 64])
def test_edge_case_and_long_conversations_match_reference(
    spark, settings, segment_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(segment_rows)
    conversations = {
        conv_id: random_broken_conversation(rng, rng.randrange(1, 14))
        for conv_id in range(60)
    }
    conversations |= {
        None: random_broken_conversation(rng, 120),
        -1: [(7, "user", text) for text in EDGE_CASE_TEXTS * 2],
    }
    conversations[-2] = [(turn, "user", "") for turn in range(11)] + [
        (11, "system", "late."),
        (12, "user", "so?"),
    ]
    expected_reports = [
        {"conv_id": conv_id} | plain_repair.report(rows)
        for conv_id, rows in conversations.items()
    ]

    repair = ConversationRepair(segment_rows=segment_rows)
    turns_df = make_conversations_df(spark, conversations)
    assert_same_rows(repair.report(turns_df), expected_reports)
    expected_turns = [
        {"conv_id": row["conv_id"], "position": position, "role": role, "text": text}
        for row in expected_reports
        for position, (role, text) in enumerate(row["turns"], start=1)
    ]
    assert_same_rows(repair.repaired(turns_df).drop("edit", "turn"), expected_turns)


def test_repaired_rows_include_edit_and_source_turn(spark):
    turns_df = make_conversations_df(
        spark,
        {
            1: [
                (4, "assistant", "Hi."),
                (5, "user", "So?"),
                (6, "user", "So?"),
                (9, "user", "Yes."),
            ]
        },
    )
    assert collect_sorted(
        ConversationRepair().repaired(turns_df), "position", "role", "edit", "turn"
    ) == [
        (1, "user", "I", None),
        (2, "assistant", "K", 4),
        (3, "user", "K", 5),
        (4, "assistant", "R", 9),
    ]


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        ConversationRepair().repaired(empty_df).isEmpty()
        and ConversationRepair().report(empty_df).isEmpty()
    )
    conv_ids_df = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    expected = [{"conv_id": conv_id} | plain_repair.report([]) for conv_id in (1, None)]
    assert_same_rows(ConversationRepair().report(empty_df, conv_ids_df), expected)
