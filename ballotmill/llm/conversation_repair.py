"""Repair conversation structure at minimum edit cost using depth-first branch-and-bound.

A valid conversation is either empty or has an optional system turn followed by one or more user/assistant pairs. Each
row is kept (K), reassigned the expected role (R) or deleted (D), and empty turns can be inserted (I). The sequence of
these edit codes is the *audit* string. Ties on cost are broken by taking the lexicographically smallest audit string.

Spark detects the faults and applies the edits; the search receives one symbol per row and no text. Long conversations
are split into segments that are searched in parallel. Each segment is solved for every pair of entry and exit states,
and those solutions become the moves of the same search one level up, so the result is still globally optimal.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from ballotmill.llm.blocks import (
    Batches,
    split_batches,
    to_python_strings,
    sanitize_text,
)
from ballotmill.llm.skew import with_group_minimum, join_lookup
from ballotmill.operators.grouping import with_row_number
from ballotmill.operators.joining import join_aggregated_lookup
from ballotmill.operators.shaping import with_pushdown_barrier
from ballotmill.sources.workspace import checkpoint

SEGMENT_ROWS = 64

FAULT_TYPES = ("blank", "duplicate", "truncated")
ASCII_WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")

# Branch-and-bound search.
#
# The state determines which roles are valid next. Roles are identified by their first letter.

START, OPENED, ASKED, ANSWERED, END = STATES = range(5)
_STATE_TRANSITIONS = {
    START: {"s": OPENED, "u": ASKED},
    OPENED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}

# A usable row's symbol is s, u, a or `_OTHER_ROLE`, uppercased if it is truncated. `_CLOSE` follows the last row.
_OTHER_ROLE, _UNUSABLE, _CLOSE = "o", "-", "$"

# Above the leaf level, the audit string encodes the index of each selected move as an offset from this code point.
_FIRST_CHOICE_CODE = ord("A")
_NO_REPAIR = (math.inf, "")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Move(NamedTuple):
    """A state transition across one search step, which is either a row or an entire segment."""

    audit: str
    entry: int
    exit: int
    cost: int


_MOVES_TYPE = pa.list_(
    pa.struct(
        {
            "audit": pa.string(),
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
        }
    )
)


def generate_row_moves(symbol: str, costs: EditCosts) -> Iterator[Move]:
    """Yield the candidate edits for a row, each including any insertion that precedes it.

    An optimal repair never inserts twice before a row. Nor does it insert before a deletion, since the insertion could
    be deferred and D sorts before I.
    """

    def expected_role(state: int) -> str:
        return "a" if state == ASKED else "u"

    for entry_state in _STATE_TRANSITIONS:
        if symbol == _CLOSE:
            missing_turns = {OPENED: 2, ASKED: 1}.get(entry_state, 0)
            yield Move(
                "I" * missing_turns, entry_state, END, missing_turns * costs.insert
            )
            continue
        yield Move("D", entry_state, entry_state, costs.delete)
        if symbol == _UNUSABLE:
            continue
        for insertion, state in (
            ("", entry_state),
            ("I", _STATE_TRANSITIONS[entry_state][expected_role(entry_state)]),
        ):
            cost = len(insertion) * costs.insert + symbol.isupper() * costs.truncated
            if symbol.lower() in _STATE_TRANSITIONS[state]:
                yield Move(
                    insertion + "K",
                    entry_state,
                    _STATE_TRANSITIONS[state][symbol.lower()],
                    cost,
                )
            if symbol.lower() != expected_role(state):
                yield Move(
                    insertion + "R",
                    entry_state,
                    _STATE_TRANSITIONS[state][expected_role(state)],
                    cost + costs.rerole,
                )


def compute_suffix_bounds(
    steps: Sequence[Sequence[Move]], goal_state: int
) -> list[list[float]]:
    """Compute a lower bound on the remaining cost for each step index and state.

    The problem is relaxed by costing steps in pairs and letting each pair start in its cheapest state.
    """
    bounds = [[math.inf] * len(STATES) for _ in range(len(steps) + 1)]
    bounds[-1][goal_state] = 0
    for index in reversed(range(len(steps))):
        current_bounds = bounds[index]
        next_bounds = bounds[index + 1]
        if index % 2 and index + 1 < len(steps):
            next_bounds = [min(next_bounds)] * len(STATES)
        for move in steps[index]:
            if goal_state >= ASKED or move.exit <= goal_state:
                current_bounds[move.entry] = min(
                    current_bounds[move.entry], move.cost + next_bounds[move.exit]
                )
    return bounds


def find_min_cost_path(
    steps: Sequence[Sequence[Move]], entry_state: int, bounds: Sequence[Sequence[float]]
) -> tuple[float, str]:
    """Return the minimum (cost, audit) over all paths to the goal state of `bounds`, with infinite cost if none exists.

    A partial path is pruned if its lower bound cannot improve on the incumbent, or if an equal or better path has
    already reached the same step and state. Once the stack is empty, the incumbent is optimal.
    """
    incumbent, best_by_node = _NO_REPAIR, {}
    stack = [(bounds[0][entry_state], "", 0, 0, entry_state)]
    while stack:
        bound, audit, cost, index, state = stack.pop()
        if (bound, audit) >= incumbent or (cost, audit) >= best_by_node.get(
            (index, state), _NO_REPAIR
        ):
            continue
        best_by_node[index, state] = cost, audit
        if index == len(steps):
            incumbent = cost, audit
            continue
        next_bounds = bounds[index + 1]
        branches = (
            (
                cost + move.cost + next_bounds[move.exit],
                audit + move.audit,
                cost + move.cost,
                index + 1,
                move.exit,
            )
            for move in steps[index]
            if move.entry == state
        )
        stack += sorted(branches, reverse=True)
    return incumbent


def find_best_moves(steps: Sequence[Sequence[Move]], is_first: bool) -> list[Move]:
    """Merge consecutive steps into one, returning the best move per (entry, exit) state pair, sorted by audit string.

    Before the final step, every audit string ends with a row edit, so none is a prefix of another. Breaking ties by
    index in this list is therefore equivalent to comparing the full audit strings.
    """
    entry_states = {START} if is_first else {move.entry for move in steps[0]}
    moves = []
    for goal_state in {move.exit for move in steps[-1]}:
        bounds = compute_suffix_bounds(steps, goal_state)
        paths = (
            (entry_state, *find_min_cost_path(steps, entry_state, bounds))
            for entry_state in entry_states
        )
        moves += [
            Move(audit, entry_state, goal_state, cost)
            for entry_state, cost, audit in paths
            if cost < math.inf
        ]
    return sorted(moves)


def _segment_moves(costs: EditCosts, symbols: Column, is_first: Column) -> Column:
    """Compute each segment's best moves. Most conversations share a few patterns, so each is solved once per batch."""

    @F.arrow_udf(from_arrow_type(_MOVES_TYPE))
    def search_rows(patterns: pa.Array, firsts: pa.Array) -> pa.Array:
        keys = list(zip(to_python_strings(patterns), firsts.to_pylist()))
        row_moves = {
            symbol: list(generate_row_moves(symbol, costs))
            for symbol in set().union(*to_python_strings(patterns.unique()))
        }
        solutions = {
            key: find_best_moves([row_moves[symbol] for symbol in key[0]], key[1])
            for key in set(keys)
        }
        return pa.array([solutions[key] for key in keys], _MOVES_TYPE)

    return search_rows(symbols, is_first)


def _search_steps(groups: pa.Array, firsts: pa.Array) -> pa.Array:
    def encode_moves(moves: list[dict]) -> list[Move]:
        return [
            Move(**move | {"audit": chr(_FIRST_CHOICE_CODE + index)})
            for index, move in enumerate(moves)
        ]

    solutions = (
        find_best_moves(list(map(encode_moves, steps.as_py())), is_first.as_py())
        for steps, is_first in zip(groups, firsts)
    )
    return pa.array(solutions, _MOVES_TYPE)


def _select_best_moves(steps_df: DataFrame, fan_in: int) -> DataFrame:
    """Reduce the candidate `moves` of each (id, step, steps) to the `move` used by the conversation's optimal repair."""
    single_step_df = steps_df.where(F.col("steps") == 1).select(
        "id", "step", F.col("moves")[0].alias("move")
    )
    multi_step_df = steps_df.where(F.col("steps") > 1).withColumn(
        "parent", F.floor(F.col("step") / fan_in)
    )
    if multi_step_df.isEmpty():
        return single_step_df
    child_moves = F.sort_array(F.collect_list(F.struct("step", "moves")))["moves"]
    parents_df = (
        multi_step_df.groupBy("id", "parent", "steps")
        .agg(child_moves.alias("children"))
        .select(
            "id",
            F.col("parent").alias("step"),
            F.ceil(F.col("steps") / fan_in).alias("steps"),
            F.arrow_udf(_search_steps, from_arrow_type(_MOVES_TYPE))(
                "children", F.col("parent") == 0
            ).alias("moves"),
        )
    )
    parent_audits_df = _select_best_moves(checkpoint(parents_df), fan_in).select(
        "id", F.col("step").alias("parent"), "move.audit"
    )
    move_index = (
        F.ascii(F.substr("audit", (F.col("step") % fan_in + 1).cast("int"), F.lit(1)))
        - _FIRST_CHOICE_CODE
    )
    return single_step_df.union(
        join_aggregated_lookup(
            multi_step_df, parent_audits_df, ["id", "parent"]
        ).select("id", "step", F.col("moves")[move_index])
    )


# Splitting conversations into segments, detecting faults and applying repairs.


@dataclass(frozen=True)
class ConversationRepair:
    """Detect and repair faults in a DataFrame of turns.

    Each row gets the first fault that applies: `blank` if its text is empty or only ASCII whitespace, `duplicate` if an
    earlier row in the conversation has the same role and text, or `truncated` if it does not end with a sentence
    terminator. Blank and duplicate rows are always deleted.

    A null role or text is treated as an empty string. Rows are ordered by turn (nulls first), then by role and text; a
    repeated row counts as a duplicate. Null is a valid id. Texts are compared in full, and a task holds `segment_rows`
    of them at a time regardless of conversation length. Other columns are ignored, and empty input produces empty
    output.
    """

    costs: EditCosts = EditCosts()
    id_column: str = "conv_id"
    turn_column: str = "turn"
    role_column: str = "role"
    text_column: str = "text"
    segment_rows: int = SEGMENT_ROWS

    def __post_init__(self):
        if self.segment_rows < 2:
            raise ValueError("a segment needs at least two rows")

    def repaired(self, turns_df: DataFrame) -> DataFrame:
        """Return the repaired turns: id, `position` (1-based), role, text, `edit` and the original turn number."""
        short_df, long_df = (
            segments_df
            and segments_df.select(
                "id", "step", F.posexplode("repaired").alias("index", "row")
            )
            for segments_df in self._segments(turns_df)
        )
        repaired_df = short_df.withColumn("position", (F.col("index") + 1).cast("long"))
        if long_df:
            repaired_df = repaired_df.unionByName(
                with_row_number(long_df, ["id"], ["step", "index"])
            )
        aliases = {
            "role": self.role_column,
            "text": self.text_column,
            "edit": "edit",
            "turn": self.turn_column,
        }
        columns = (F.col("row")[field].alias(name) for field, name in aliases.items())
        return repaired_df.select(
            F.col("id").alias(self.id_column), "position", *columns
        )

    def report(
        self, turns_df: DataFrame, conversations_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per conversation with its fault counts and the repair's `cost`, `audit` and `repaired_sha256`.

        `gaps` counts missing turn numbers between the minimum and maximum, each column in `FAULT_TYPES` counts rows
        with that fault, and `illegal` counts invalid role transitions between adjacent rows. The digest covers the
        repaired rows, formatted as `role:text` and joined by newlines. Hashing is sequential, so all segments of a long
        conversation stream through one task.

        If `conversations_df` is given, the report covers its ids; an id with no turns gets zero counts and no edits.
        """
        short_df, long_df = (
            segments_df and _summarize_segments(segments_df)
            for segments_df in self._segments(turns_df)
        )
        summary_df = short_df.withColumn("text", F.sha2("text", 256))
        if long_df:
            sorted_df = long_df.repartition("id").sortWithinPartitions("id", "step")
            schema = summary_df.schema.toNullable()
            summary_df = summary_df.union(
                sorted_df.mapInArrow(
                    partial(_merge_summary_batches, to_arrow_schema(schema)), schema
                )
            )
        if conversations_df is not None:
            summary_df = join_aggregated_lookup(
                conversations_df.select(F.col(self.id_column).alias("id")).distinct(),
                summary_df,
                ["id"],
            )
        expected_turns = (
            F.col("last_turn").cast("decimal(20, 0)") - F.col("first_turn") + 1
        )
        valid_transitions = F.regexp_count("initials", F.lit("[sa](?=u)|u(?=a)"))
        counts = {
            "gaps": (expected_turns - F.col("distinct_turns")).try_cast("long"),
            **{fault: F.col(fault) for fault in FAULT_TYPES},
            "illegal": F.length("initials") - 1 - valid_transitions,
            "cost": F.col("cost"),
        }
        return summary_df.select(
            F.col("id").alias(self.id_column),
            *(
                F.coalesce(count, F.lit(0)).cast("long").alias(name)
                for name, count in counts.items()
            ),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("text", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )

    def _segments(self, turns_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the repaired segments of single-segment and multi-segment conversations. The latter is None if empty."""
        df = turns_df.select(
            F.col(self.id_column).alias("id"),
            F.col(self.turn_column).cast("long").alias("turn"),
            sanitize_text(self.role_column).alias("role"),
            sanitize_text(self.text_column).alias("text"),
        )
        segment_counts_df = df.groupBy("id").agg(
            F.ceil(F.count("*") / self.segment_rows).alias("steps")
        )
        segment_counts_df = checkpoint(segment_counts_df.where(F.col("steps") > 1))
        long_df = None
        if not segment_counts_df.isEmpty():
            df = join_lookup(df, segment_counts_df, ["id"], F.struct("turn", "text"))
            long_df = self._searched_in_segments(df.where(F.col("steps").isNotNull()))
            df = df.where(F.col("steps").isNull())
        single_segment_columns = {
            "step": F.lit(0).cast("long"),
            "steps": F.lit(1),
            "repeats": F.lit(False),
        }
        short_df = self._with_moves(df.withColumns(single_segment_columns)).withColumn(
            "move", F.col("moves")[0]
        )
        return _apply_repairs(short_df), long_df and _apply_repairs(long_df)

    def _searched_in_segments(self, df: DataFrame) -> DataFrame:
        df = with_row_number(checkpoint(df), ["id"], ["turn", "role", "text"])
        df = df.withColumn("saying", F.struct("id", "role", F.sha2("text", 256)))
        df = with_group_minimum(df, "saying", "first_said", "position", "position")
        segment_index = F.floor((F.col("position") - 1) / self.segment_rows)
        df = df.withColumns(
            {"step": segment_index, "repeats": F.col("position") > F.col("first_said")}
        )
        segments_df = checkpoint(self._with_moves(df))
        best_moves_df = _select_best_moves(
            checkpoint(segments_df.drop("rows")), self.segment_rows
        )
        return join_aggregated_lookup(segments_df, best_moves_df, ["id", "step"])

    def _with_moves(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per segment, with its sorted, fault-labeled `rows` and its best candidate `moves`."""

        def label_fault(row: Column, index: Column) -> Column:
            last_char = F.right(
                F.rtrim(row.said.text, F.lit(ASCII_WHITESPACE)), F.lit(1)
            )
            is_duplicate = row.repeats | (
                F.array_position(F.col("rows.said"), row.said) <= index
            )
            fault = (
                F.when(last_char == "", "blank")
                .when(is_duplicate, "duplicate")
                .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
            )
            fields = {
                "turn": row.turn,
                "role": row.said.role,
                "text": row.said.text,
                "fault": fault,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def encode_row(row: Column) -> Column:
            symbol = F.when(row.fault.isNull(), _role_initial(row)).when(
                row.fault == "truncated", F.upper(_role_initial(row))
            )
            return symbol.otherwise(_UNUSABLE)

        sorted_rows = F.sort_array(
            F.collect_list(
                F.struct("turn", F.struct("role", "text").alias("said"), "repeats")
            )
        )
        segments_df = with_pushdown_barrier(
            df.groupBy("id", "step", "steps").agg(sorted_rows.alias("rows")), "rows"
        )
        segments_df = with_pushdown_barrier(
            segments_df.withColumn("rows", F.transform("rows", label_fault)), "rows"
        )
        symbols = F.concat_ws(
            "",
            F.transform("rows", encode_row),
            F.when(F.col("step") == F.col("steps") - 1, _CLOSE),
        )
        return segments_df.withColumn(
            "moves", _segment_moves(self.costs, symbols, F.col("step") == 0)
        )


def _role_initial(row: Column) -> Column:
    initial = F.left(row.role, F.lit(1))
    return F.when(initial.isin(*"sua"), initial).otherwise(_OTHER_ROLE)


def _apply_repairs(segments_df: DataFrame) -> DataFrame:
    """Apply each segment's move to build its `repaired` rows. After any system turn, roles alternate, user first."""

    def expand_edits(edits: Column, row: Column) -> Column:
        non_delete_edits = F.regexp_extract_all(edits, F.lit("[IKR]"), 0)
        return F.transform(
            non_delete_edits,
            lambda edit: F.struct(
                edit.alias("edit"), F.when(edit != "I", row).alias("row")
            ),
        )

    def build_repaired_row(edited_row: Column, index: Column) -> Column:
        expected_role = F.when(
            (index % 2 == 1) == F.col("user_is_second"), "user"
        ).otherwise("assistant")
        return F.struct(
            F.when(edited_row.edit == "K", edited_row.row.role)
            .otherwise(expected_role)
            .alias("role"),
            F.coalesce(edited_row.row.text, F.lit("")).alias("text"),
            edited_row.edit.alias("edit"),
            edited_row.row.turn.alias("turn"),
        )

    edits_by_row = F.regexp_extract_all("move.audit", F.lit("I?[DKR]|I+"), 0)
    segments_df = segments_df.withColumn(
        "survivors", F.flatten(F.zip_with(edits_by_row, "rows", expand_edits))
    )
    first_row = F.get("survivors", 0)
    user_is_second = (F.col("move.entry") == ASKED) | (
        (first_row.edit == "K") & (_role_initial(first_row.row) == "s")
    )
    segments_df = with_pushdown_barrier(segments_df, "survivors").withColumn(
        "user_is_second", user_is_second
    )
    return segments_df.select(
        "id",
        "step",
        "rows",
        "move",
        F.transform("survivors", build_repaired_row).alias("repaired"),
    )


def _summarize_segments(segments_df: DataFrame) -> DataFrame:
    def count_faults(fault_type: str) -> Column:
        return (
            F.size(F.filter("rows.fault", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    lines = F.transform(
        "repaired", lambda row: F.concat(row.role, F.lit(":"), row.text)
    )
    return segments_df.select(
        "id",
        "step",
        F.array_min("rows.turn").alias("first_turn"),
        F.array_max("rows.turn").alias("last_turn"),
        F.size(F.array_compact(F.array_distinct("rows.turn")))
        .cast("long")
        .alias("distinct_turns"),
        *map(count_faults, FAULT_TYPES),
        "move.cost",
        "move.audit",
        F.array_join(F.transform("rows", _role_initial), "").alias("initials"),
        F.array_join(lines, "\n").alias("text"),
    )


def _merge_segment_summaries(segments: Iterable[dict]) -> dict:
    """Merge ordered segment summaries into one conversation summary, replacing the text with its digest."""
    totals = dict.fromkeys(("distinct_turns", *FAULT_TYPES, "cost"), 0)
    buffers = {"audit": [], "initials": []}
    digest = sha256()
    separator = ""
    first_turn = last_turn = None
    for segment in segments:
        totals = {name: total + segment[name] for name, total in totals.items()}
        totals["distinct_turns"] -= (
            last_turn is not None and last_turn == segment["first_turn"]
        )
        first_turn = segment["first_turn"] if first_turn is None else first_turn
        last_turn = segment["last_turn"]
        for name, buffer in buffers.items():
            buffer.append(segment[name])
        if segment["text"]:
            digest.update((separator + segment["text"]).encode())
            separator = "\n"
    turn_range = {"first_turn": first_turn, "last_turn": last_turn}
    return (
        segment
        | totals
        | turn_range
        | {name: "".join(buffer) for name, buffer in buffers.items()}
        | {"text": digest.hexdigest()}
    )


def _merge_summary_batches(schema: pa.Schema, batches: Batches) -> Batches:
    segments = (
        segment
        for block in split_batches(batches, "text")
        for segment in block.to_pylist()
    )
    conversations = (
        _merge_segment_summaries(group)
        for _, group in groupby(segments, itemgetter("id"))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(conversations, SEGMENT_ROWS)
    )
