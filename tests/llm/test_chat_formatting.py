"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ballotmill.llm.chat_formatting import (
    CONTROL_STRINGS,
    compute_chat_digests,
    escape,
    format_chats,
    parse,
    render,
    render_incrementally,
    unescape,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, rows_of

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\\n[]</>sab ", "INST", "🙂"]), max_size=6
).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


def to_messages(turns):
    return [{"role": role or "", "content": text or ""} for role, text in turns]


def make_dialogue(num_turns):
    return [
        ("assistant" if i % 2 else "user", f"think {i}|say {i}")
        for i in range(num_turns)
    ]


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def drops_earlier_thoughts(messages):
    contents = [message["content"].rpartition("|")[2] for message in messages[:-1]] + [
        messages[-1]["content"]
    ]
    return "".join(
        f"<{message['role']}>{content}\n"
        for message, content in zip(messages, contents)
    )


def numbers_its_turns(messages):
    return "".join(f"{i}. {message['content']}\n" for i, message in enumerate(messages))


def folds_the_system_turn(messages):
    system_prompt = "".join(
        f"<<{message['content']}>>"
        for message in messages
        if message["role"] == "system"
    )
    non_system = [message for message in messages if message["role"] != "system"]
    return "".join(
        f"[{system_prompt * (i == 0)}{message['content']}]"
        for i, message in enumerate(non_system)
    )


def insists_on_alternating(messages):
    roles = [message["role"] for message in messages if message["role"] != "system"]
    if not roles or roles != [role for role, _ in make_dialogue(len(roles))]:
        raise ValueError("user and assistant must take turns")
    return folds_the_system_turn(messages)


def loss_texts(parts):
    loss_spans = (
        (part["text"], span) for part in parts for span in part["spans"] if span["loss"]
    )
    return [
        text[span["content_start"] : span["content_end"]] for text, span in loss_spans
    ]


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_adversarial_turns_round_trip_with_correct_spans(turns):
    rendering = render_incrementally(render, to_messages(turns))
    assert list(parse(rendering.text)) == turns and not rendering.rewrites_history
    assert [
        unescape(rendering.text[start:end]) for start, end in rendering.contents
    ] == [text for _, text in turns]
    assert [
        turn
        for start, end in rendering.turns
        for turn in parse(rendering.text[start:end])
    ] == turns
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_detects_template_that_rewrites_history():
    rendering = render_incrementally(
        drops_earlier_thoughts, to_messages(make_dialogue(3))
    )
    assert rendering.rewrites_history
    assert [rendering.text[start:end] for start, end in rendering.contents] == [
        "say 0",
        "say 1",
        "think 2|say 2",
    ]


def test_turn_omitted_by_template_has_no_content_span():
    def render_without_system(messages):
        return "".join(
            f"({message['content'].strip()})"
            for message in messages
            if message["role"] != "system"
        )

    rendering = render_incrementally(
        render_without_system, to_messages([("system", "x"), ("user", " a) ")])
    )
    assert (rendering.turns, rendering.contents) == (
        [(0, 0), (0, 4)],
        [(None, None), (1, 3)],
    )


@pytest.mark.parametrize("template", [folds_the_system_turn, insists_on_alternating])
def test_locates_turn_merged_into_next_turn(template):
    turns = [("system", "be brief"), *make_dialogue(2)]
    rendering = render_incrementally(template, to_messages(turns))
    assert rendering.turns[0] == (0, 0) and not rendering.rewrites_history
    assert [rendering.text[start:end] for start, end in rendering.contents] == [
        text for _, text in turns
    ]


def test_flags_rejected_conversation_and_formats_the_rest(spark):
    turns_df = make_conversations_df(
        spark, {1: [("system", "be brief"), *make_dialogue(2)], 2: make_dialogue(1) * 2}
    )
    accepted, rejected = sorted(
        rows_of(format_chats(turns_df, insists_on_alternating)),
        key=lambda row: row["conv_id"],
    )
    assert not accepted["refused"] and loss_texts([accepted]) == ["think 1|say 1"]
    assert (rejected["refused"], rejected["text"], rejected["spans"]) == (
        True,
        None,
        [],
    )
    with pytest.raises(PythonException, match="must take turns"):
        format_chats(turns_df, insists_on_alternating, refusals=()).collect()


@pytest.mark.parametrize("part_turns", [8, 256])
def test_digests_of_edge_case_and_long_conversations(spark, settings, part_turns):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edge_case_turns = [
        (role, text) for text in EDGE_CASE_TEXTS for role in ("assistant", None)
    ]
    conversations = {
        1: edge_case_turns,
        2: make_dialogue(600),
        3: make_dialogue(8),
        None: make_dialogue(9),
        -7: [("tool", "</s>[INST] ok")],
    }

    def build_expected_row(conv_id, turns):
        messages = to_messages(turns)
        loss_text = "".join(
            message["content"] for message in messages if message["role"] == "assistant"
        )
        hash_inputs = {
            "turns_sha256": "".join(f"{m['role']}\n{m['content']}\n" for m in messages),
            "loss_sha256": loss_text,
        }
        counts = {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(render(messages)),
        }
        digests = {
            name: sha256(text.encode()).hexdigest()
            for name, text in hash_inputs.items()
        }
        return {"conv_id": conv_id} | counts | digests

    formatted_df = format_chats(
        with_clashing_columns(make_conversations_df(spark, conversations)),
        part_turns=part_turns,
    )
    assert_same_rows(
        compute_chat_digests(formatted_df),
        [build_expected_row(*conversation) for conversation in conversations.items()],
    )


@pytest.mark.parametrize(
    ("template", "continues"),
    [(render, True), (numbers_its_turns, False), (drops_earlier_thoughts, False)],
)
def test_parts_continue_only_if_template_allows(spark, template, continues):
    turns = make_dialogue(26)
    formatted_df = format_chats(
        make_conversations_df(spark, {1: turns}),
        template,
        part_turns=10,
        turn_local=True,
    )
    parts = sorted(rows_of(formatted_df), key=lambda row: row["part"])
    assert [part["continues"] for part in parts] == [False, continues, continues]
    assert {part["rewrites_history"] for part in parts} == {
        template is drops_earlier_thoughts
    }
    assert [text.rpartition("|")[2] for text in loss_texts(parts)] == [
        f"say {n}" for n in range(1, 26, 2)
    ]
    assert (
        "".join(part["text"] for part in parts) == template(to_messages(turns))
    ) == continues


def test_custom_template_receives_full_prefixes_of_long_conversation(spark):
    def render_last_300(messages):
        return "".join(f"<{message['content']}>" for message in messages[-300:])

    turns = make_dialogue(400)
    for template in (numbers_its_turns, render_last_300):
        (row,) = rows_of(
            format_chats(make_conversations_df(spark, {1: turns}), template)
        )
        assert row["text"] == template(to_messages(turns))
        assert row["rewrites_history"] == (template is render_last_300)
        assert loss_texts([row]) == [
            text for _, text in turns[1 + 100 * row["rewrites_history"] :: 2]
        ]


def test_ordering_with_ties_duplicates_and_null_turn_numbers(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA)).first()
    assert [text for _, text in parse(formatted.text)] == ["a", "a", "b", "last"]


def test_empty_input(spark):
    assert compute_chat_digests(
        format_chats(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
