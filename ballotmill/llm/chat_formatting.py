"""Format conversations as training text, with per-turn offsets and a loss mask."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.llm.blocks import Batches, split_batches, sanitize_text
from ballotmill.llm.skew import join_lookup
from ballotmill.operators.grouping import with_row_number
from ballotmill.sources.workspace import checkpoint

# Built-in chat template. Its output can be parsed back losslessly regardless of message content.

Message = Mapping[str, str]

BOS_TOKEN = "<s>"
# Opening and closing tags for the standard roles. Any other role is written by name between ROLE and TURN.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
TURN = "[TURN]"
TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    ROLE,
    TURN,
    TURN_END,
    *(tag for tags in ROLE_DELIMITERS.values() for tag in tags),
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_OPENING_TAG = {
    opening_tag: role for role, (opening_tag, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def render(messages: Sequence[Message]) -> str:
    """Render a conversation as text. Each message must have a `role` and a `content`."""
    fragments = [BOS_TOKEN]
    for message in messages:
        opening_tag, closing_tag = ROLE_DELIMITERS.get(message["role"]) or (
            ROLE + escape(message["role"]) + TURN,
            TURN_END,
        )
        fragments += opening_tag, escape(message["content"]), closing_tag
    return "".join(fragments)


def parse(text: str) -> Iterator[tuple[str, str]]:
    """Yield (role, content) for each turn in rendered text."""
    _, *fragments = _CONTROL_PATTERN.split(text)
    role = None
    for tag, body in zip(fragments[::2], fragments[1::2]):
        if tag == ROLE:
            role = unescape(body)
        elif tag == TURN or tag in _ROLE_BY_OPENING_TAG:
            yield _ROLE_BY_OPENING_TAG.get(tag, role), unescape(body)


# Locating turn spans in the output of a black-box template.
#
# The conversation is rendered with one turn, then two, and so on. A turn's span is the text appended to the previous
# output. If any of the previous output changes, the template rewrites history (for example, by dropping earlier
# reasoning), so the final text is not the context in which the earlier turns were generated.
#
# A turn may initially add no text: some templates merge a system turn into the next one, and some reject a conversation
# until it has a user turn. Such a turn has an empty span, and its content is located in the next output that grows.

# A template rejects messages by returning None or by raising one of the configured refusal errors.
Template = Callable[[Sequence[Message]], str | None]
RefusalErrors = tuple[type[Exception], ...]
Span = tuple[int, int] | tuple[None, None]

REFUSAL_ERRORS = (ValueError,)
NULL_SPAN = (None, None)


@dataclass(frozen=True)
class RenderedChat:
    """Rendered text with the turn span and content span of each message, as code point offsets."""

    text: str
    turns: list[Span]
    contents: list[Span]
    rewrites_history: bool


def unless_refused(
    template: Template, refusals: RefusalErrors, messages: Sequence[Message]
) -> str | None:
    """Return the rendered text, or None if the template rejects the messages."""
    try:
        return template(messages)
    except refusals:
        return None


def render_incrementally(
    template: Template,
    messages: Sequence[Message],
    refusals: RefusalErrors = REFUSAL_ERRORS,
) -> RenderedChat | None:
    """Render each prefix of a conversation to compute its spans. Return None if the full conversation is rejected.

    If the template rewrites history, turn spans are null and any content still present is located in the final text.
    """
    template = partial(unless_refused, template, refusals)
    if (full_text := template(messages)) is None:
        return None
    text, turn_spans, content_spans = "", [], []
    for prefix_len in range(1, len(messages) + 1):
        prefix = messages[:prefix_len]
        output = template(prefix) if prefix_len < len(messages) else full_text
        previous_text, text = text, text if output is None else output
        if not text.startswith(previous_text):
            content_spans = [
                _find_content_span(template, messages, index, full_text)
                for index in range(len(messages))
            ]
            return RenderedChat(
                full_text,
                [NULL_SPAN] * len(messages),
                content_spans,
                rewrites_history=True,
            )
        turn_spans.append((len(previous_text), len(text)))
        if len(text) > len(previous_text) or prefix_len == len(messages):
            content_spans += [
                _find_content_span(template, prefix, index, text)
                for index in range(len(content_spans), prefix_len)
            ]
    return RenderedChat(text, turn_spans, content_spans, rewrites_history=False)


def _find_content_span(
    template: Template, messages: Sequence[Message], index: int, text: str
) -> Span:
    """Locate a message's content by re-rendering the conversation with two different placeholders in its place.

    The content lies between the common prefix and common suffix of the three outputs. Unlike a substring search, this
    works regardless of what the content is or how the template escapes it.
    """
    probe_a, probe_b = (
        template(
            [
                *messages[:index],
                {**messages[index], "content": placeholder},
                *messages[index + 1 :],
            ]
        )
        for placeholder in "ab"
    )
    if probe_a == probe_b or None in (probe_a, probe_b):
        return NULL_SPAN
    min_len = min(len(text), len(probe_a), len(probe_b))
    prefix_len = _longest_match_length(
        min_len, lambda length: text[:length] == probe_a[:length] == probe_b[:length]
    )
    suffix_len = _longest_match_length(
        min_len - prefix_len,
        lambda length: text[-length:] == probe_a[-length:] == probe_b[-length:],
    )
    return prefix_len, len(text) - suffix_len


def _longest_match_length(limit: int, matches: Callable[[int], bool]) -> int:
    return bisect_left(
        range(1, limit + 1), True, key=lambda length: not matches(length)
    )


# Formatting a DataFrame of turns with any chat template.
#
# Rendering every prefix is quadratic in conversation length, and a single conversation may be too large for one task.
# However, black-box testing cannot prove that a template has bounded lookback. Long conversations are therefore split
# into parts only if the template is declared *turn-local*. Parts can be rendered by separate tasks, each with a context
# prefix made up of the conversation's opening turns and the turns immediately before the part.

TURNS_PER_PART = 256

# Both counts are even, as is the part size, to preserve role alternation for templates that require it.
_OPENING_TURNS, _RECENT_TURNS = 2, 6
_PARTS_PER_BATCH = 256

_OFFSET_FIELDS = ("start", "end", "content_start", "content_end")
_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "loss": pa.bool_(),
        **dict.fromkeys(_OFFSET_FIELDS, pa.int64()),
    }
)
_FLAG_COLUMNS = ("rewrites_history", "continues", "refused")
_FORMATTED_FIELDS = {
    "text": pa.string(),
    "spans": pa.list_(_SPAN_TYPE),
    **dict.fromkeys(_FLAG_COLUMNS, pa.bool_()),
}


def format_chats(
    turns_df: DataFrame,
    template: Template = render,
    loss_roles: Sequence[str] = ("assistant",),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_turns: int = TURNS_PER_PART,
    refusals: RefusalErrors = REFUSAL_ERRORS,
    turn_local: bool = False,
) -> DataFrame:
    """Return one row per conversation part: id, `part` (0-based), `parts`, `text`, `spans` and three flags.

    Each span has the turn's role, its `start`, `end`, `content_start` and `content_end` offsets in code points, and a
    `loss` flag for content included in the loss mask. `rewrites_history` is set if the template changed earlier output.

    By default, a conversation of any length is a single part, rendered from its actual prefixes in one task. Setting
    `turn_local` (implied for the built-in template) declares that rendering a turn needs no history beyond the context
    prefix. Parts then have up to `part_turns` turns, and a part flagged `continues` should be appended to the previous
    one. A part found to violate this assumption is emitted standalone, with its context prefix excluded from the loss.

    A template rejects messages by raising one of `refusals`, as many do when roles do not alternate. The part is then
    flagged `refused` and has null text and no spans. Any other error fails the job.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Text is never truncated. Null is a valid id, other columns are
    ignored, and empty input produces empty output.
    """
    if part_turns % 2 or part_turns < _OPENING_TURNS + _RECENT_TURNS:
        raise ValueError(
            f"part_turns must be even and at least {_OPENING_TURNS + _RECENT_TURNS}"
        )
    turn_struct = F.struct(
        F.isnull(turn_column).alias("unnumbered"),
        F.col(turn_column).alias("number"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("content"),
    )
    df = turns_df.select(F.col(id_column).alias("id"), turn_struct.alias("turn"))
    parts = (
        _split_into_parts(df, part_turns)
        if turn_local or template is render
        else _assign_single_part(df)
    )
    parts = parts.groupBy("id", "part", "parts")
    sorted_turns = F.sort_array(F.collect_list("turn"))
    messages = F.transform(
        sorted_turns,
        lambda turn: F.struct(turn.role.alias("role"), turn.content.alias("content")),
    )
    parts = parts.agg(messages.alias("messages"))
    span_ddl = f"struct<role string, loss boolean, {', '.join(f'{name} long' for name in _OFFSET_FIELDS)}>"
    schema = f"id {df.dtypes[0][1]}, part long, parts long, text string, spans array<{span_ddl}>"
    formatter = partial(_format_parts, template, refusals, frozenset(loss_roles))
    formatted_df = parts.mapInArrow(
        formatter, ", ".join([schema, *(f"{flag} boolean" for flag in _FLAG_COLUMNS)])
    )
    return formatted_df.withColumnRenamed("id", id_column)


def _assign_single_part(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        "turn",
        F.lit(1).cast("long").alias("parts"),
        F.lit(0).cast("long").alias("part"),
    )


def _split_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn to its part and replicate it to every later part whose context prefix includes it."""
    part_counts_df = df.groupBy("id").agg(
        F.ceil(F.count("*") / part_turns).alias("parts")
    )
    multipart_df = checkpoint(part_counts_df.where(F.col("parts") > 1))
    if multipart_df.isEmpty():
        return _assign_single_part(df)
    df = join_lookup(df, multipart_df, ["id"], "turn")
    turn_index = F.col("position") - 1
    max_part = F.col("parts") - 1
    start_part = F.floor(turn_index / part_turns)
    end_part = F.when(turn_index < _OPENING_TURNS, max_part).otherwise(
        F.floor((turn_index + _RECENT_TURNS) / part_turns)
    )
    split_df = with_row_number(df.where(F.col("parts").isNotNull()), ["id"], ["turn"])
    split_df = split_df.select(
        "id",
        "turn",
        "parts",
        F.explode(F.sequence(start_part, F.least(end_part, max_part))).alias("part"),
    )
    return _assign_single_part(df.where(F.col("parts").isNull())).union(split_df)


def _format_parts(
    template: Template,
    refusals: RefusalErrors,
    loss_roles: frozenset[str],
    batches: Batches,
) -> Batches:
    for batch in batches:
        for chunk in (
            batch.slice(start, _PARTS_PER_BATCH)
            for start in range(0, batch.num_rows, _PARTS_PER_BATCH)
        ):
            parts = zip(chunk["part"].to_pylist(), chunk["messages"].to_pylist())
            formatted = zip(
                *(_format_part(template, refusals, loss_roles, *part) for part in parts)
            )
            columns = {
                name: pa.array(values, dtype)
                for (name, dtype), values in zip(_FORMATTED_FIELDS.items(), formatted)
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("id", "part", "parts")} | columns
            )


def _format_part(
    template: Template,
    refusals: RefusalErrors,
    loss_roles: frozenset[str],
    part: int,
    messages: list[Message],
) -> tuple:
    if (rendered := render_incrementally(template, messages, refusals)) is None:
        return None, [], False, False, True
    context_turns = _OPENING_TURNS + _RECENT_TURNS if part else 0
    try_render = partial(unless_refused, template, refusals)
    continues = (
        part > 0
        and not rendered.rewrites_history
        and _has_sufficient_context(try_render, messages, rendered)
    )
    text_start = rendered.turns[context_turns][0] if continues else 0
    spans = [
        (message["role"], message["role"] in loss_roles and content_span[0] is not None)
        + tuple(
            None if offset is None else offset - text_start
            for offset in (*turn_span, *content_span)
        )
        for message, turn_span, content_span in zip(
            messages, rendered.turns, rendered.contents
        )
    ]
    return (
        rendered.text[text_start:],
        spans[context_turns:],
        rendered.rewrites_history,
        continues,
        False,
    )


def _has_sufficient_context(
    template: Template, messages: list[Message], rendered: RenderedChat
) -> bool:
    """Check that the part's turns render identically when two turns are dropped from the context prefix."""
    trimmed_messages = messages[:_OPENING_TURNS] + messages[_OPENING_TURNS + 2 :]
    part_start = rendered.turns[_OPENING_TURNS + _RECENT_TURNS][0]
    return (template(trimmed_messages) or "").endswith(rendered.text[part_start:])


# Round-trip validation: parse formatted conversations to verify that the text and loss mask match the input turns.

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_SUMMARY_ARROW_TYPES = {
    name: pa.int64() if dtype == "long" else pa.string()
    for name, dtype in map(str.split, _SUMMARY_SCHEMA.split(","))
}
_ROWS_PER_BATCH = 4096


def compute_chat_digests(
    formatted_df: DataFrame, id_column: str = "conv_id"
) -> DataFrame:
    """Compute counts and digests per conversation, using only the output of `format_chats` with its default template.

    `n_turns` and `turns_sha256` (the digest of role, newline, text and newline for each turn) come from parsing the
    text. `loss_chars` and `loss_sha256` cover the unescaped text in the loss mask. Hashing is sequential, so all parts
    of a multipart conversation stream through one task; the text of single-part conversations is not shuffled.
    """
    parts_df = formatted_df.withColumnRenamed(id_column, "id").select(
        "id", "part", "parts", "text", "spans"
    )
    id_ddl = f"id {parts_df.dtypes[0][1]}"
    parsed_df = parts_df.mapInArrow(
        _parse_parts,
        f"{id_ddl}, part long, {_SUMMARY_SCHEMA}, turns binary, loss binary",
    )
    sorted_df = parsed_df.repartition("id").sortWithinPartitions("id", "part")
    return sorted_df.mapInArrow(
        _merge_part_batches, f"{id_ddl}, {_SUMMARY_SCHEMA}"
    ).withColumnRenamed("id", id_column)


def _parse_part(part: dict) -> dict:
    text = part["text"]
    turns = list(parse(part["text"]))
    loss_fragments = (
        text[span["content_start"] : span["content_end"]]
        for span in part["spans"]
        if span["loss"]
    )
    loss_text = "".join(map(unescape, loss_fragments))
    parsed = {
        "turns": "".join(f"{role}\n{content}\n" for role, content in turns).encode(),
        "loss": loss_text.encode(),
    }
    if part["parts"] == 1:
        parsed = {
            f"{name}_sha256": sha256(data).hexdigest() for name, data in parsed.items()
        } | dict.fromkeys(parsed, b"")
    return (
        part
        | parsed
        | dict(zip(_COUNT_COLUMNS, (len(turns), len(loss_text), len(text))))
    )


def _parse_parts(batches: Batches) -> Batches:
    for block in split_batches(batches, "text"):
        types = {
            "id": block["id"].type,
            "part": pa.int64(),
            **_SUMMARY_ARROW_TYPES,
            "turns": pa.binary(),
            "loss": pa.binary(),
        }
        yield pa.RecordBatch.from_pylist(
            list(map(_parse_part, block.to_pylist())), pa.schema(types)
        )


def _merge_parts(parts: Iterable[dict]) -> dict:
    counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
        "turns": sha256(),
        "loss": sha256(),
    }
    for part in parts:
        counts = {name: total + part[name] for name, total in counts.items()}
        for name, digest in digests.items():
            digest.update(part[name])
    hex_digests = {
        f"{name}_sha256": part[f"{name}_sha256"] or digest.hexdigest()
        for name, digest in digests.items()
    }
    return {"id": part["id"], **counts, **hex_digests}


def _merge_part_batches(batches: Batches) -> Batches:
    types = {"id": None, **_SUMMARY_ARROW_TYPES}

    def iter_parts() -> Iterator[dict]:
        for block in split_batches(batches, "turns"):
            types["id"] = block["id"].type
            yield from block.to_pylist()

    conversations = (
        _merge_parts(group) for _, group in groupby(iter_parts(), itemgetter("id"))
    )
    for chunk in batched(conversations, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), pa.schema(types))
