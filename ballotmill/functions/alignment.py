"""Column expressions that fuzzy-match OCR text to a form's valid values using per-row dynamic programming."""

import json
from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotmill.functions.numbers import (
    DIGITS,
    FINAL_ONE,
    MAX_EDITS,
    MILLION,
    POWERS,
    ZERO,
    is_numeral,
    get_place_value_words,
    value_of,
)
from ballotmill.functions.text import string_array_literal


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


# Nearest-numeral search by edit distance over all 10^12 numerals.
#
# Each numeral is a path through a 13-layer lattice: six digit positions, the word for million, and six more positions.
# An edge emits a word and adds to the value. Some edges depend on whether a nonzero digit has been emitted (`begun`),
# such as the two words for a final 1. The distance to a numeral is the minimum sum of the edit distances between its
# words and consecutive substrings of the text. Among paths with the same consumed prefix and `begun` state, it is
# therefore enough to keep the best one, plus the runner-up to detect ties.

_LATTICE_SCHEMA = "array<array<struct<word: string, worth: bigint, begun: boolean>>>"


def _make_edge(word: str, value: int = 0, begun: bool | None = None) -> dict:
    return {"word": word, "worth": value, "begun": begun}


def _build_lattice() -> Iterator[list[dict]]:
    for multiplier in (10**6, 1):
        for power in range(len(POWERS) - 1, 0, -1):
            digit_words = enumerate(get_place_value_words(power), start=1)
            yield [
                _make_edge(""),
                *(
                    _make_edge(word, digit * 10**power * multiplier)
                    for digit, word in digit_words
                ),
            ]
        ones_edges = [
            _make_edge(DIGITS[0], multiplier, begun=False),
            _make_edge(FINAL_ONE, multiplier, begun=True),
        ]
        ones_edges += [
            _make_edge(word, digit * multiplier)
            for digit, word in enumerate(DIGITS[1:], start=2)
        ]
        yield [
            *ones_edges,
            _make_edge("", begun=True),
            _make_edge(ZERO if multiplier == 1 else "", begun=False),
        ]
        if multiplier > 1:
            yield [_make_edge(MILLION, begun=True), _make_edge("", begun=False)]


def _find_best_paths(text: Column) -> Column:
    """Return (edits, value) for the top paths that consume the whole text within `MAX_EDITS`, best first."""

    def follow_edge(path: Column, edge: Column) -> Column:
        word_length = F.length(edge.word)
        edit_budget = F.when(word_length > 0, MAX_EDITS - path.edits).otherwise(0)

        def consume_chars(count: Column) -> Column:
            edits = path.edits + F.levenshtein(
                F.substr(text, path.used + 1, count), edge.word
            )
            value = path.value + edge.worth
            return _record(
                used=path.used + count, begun=value > 0, edits=edits, value=value
            )

        return F.transform(
            F.sequence(
                F.greatest(word_length - edit_budget, F.lit(0)),
                word_length + edit_budget,
            ),
            consume_chars,
        )

    def keep_top_two_per_state(paths: Column) -> Column:
        def is_top_two(path: Column, index: Column) -> Column:
            earlier_path = F.get(paths, index - 2)
            return (
                earlier_path.isNull()
                | (earlier_path.used != path.used)
                | (earlier_path.begun != path.begun)
            )

        return F.filter(paths, is_top_two)

    def advance_layer(paths: Column, edges: Column) -> Column:
        def extend_path(path: Column) -> Column:
            valid_edges = F.filter(
                edges, lambda edge: edge.begun.isNull() | (edge.begun == path.begun)
            )
            return F.flatten(
                F.transform(valid_edges, lambda edge: follow_edge(path, edge))
            )

        candidates = F.filter(
            F.flatten(F.transform(paths, extend_path)),
            lambda path: path.edits <= MAX_EDITS,
        )
        return F.transform(
            F.array(F.array_distinct(F.sort_array(candidates))), keep_top_two_per_state
        )[0]

    initial_path = _record(
        used=F.lit(0), begun=F.lit(False), edits=F.lit(0), value=F.lit(0).cast("long")
    )
    paths = F.aggregate(
        F.from_json(F.lit(json.dumps(list(_build_lattice()))), _LATTICE_SCHEMA),
        F.array(initial_path),
        advance_layer,
    )
    complete_paths = F.filter(paths, lambda path: path.used == F.length(text))
    return F.sort_array(
        F.transform(
            complete_paths, lambda path: _record(edits=path.edits, value=path.value)
        )
    )


@cache
def nearest_numeral(column: str) -> Column:
    """Return (word_value, distance, ambiguous) for the numeral closest to the text by edit distance.

    Ties resolve to the smallest number and set `ambiguous`. The result is null if the text is empty or no
    numeral is within `MAX_EDITS`.
    """

    def select_best_match(paths: Column) -> Column:
        best, runner_up = F.get(paths, 0), F.get(paths, 1)
        is_tie = runner_up.edits.eqNullSafe(best.edits)
        return F.when(
            best.isNotNull(),
            _record(word_value=best.value, distance=best.edits, ambiguous=is_tie),
        )

    text = F.col(column)
    exact_match = _record(
        word_value=value_of(column), distance=F.lit(0), ambiguous=F.lit(False)
    )
    fuzzy_match = F.transform(F.array(_find_best_paths(text)), select_best_match)[0]
    return F.when(is_numeral(text), exact_match).when(text != "", fuzzy_match)


# Sequence alignment of page phrases to form slots.


def fuzzy_match_captions(text: Column, captions: Sequence[str]) -> Column:
    """Return the 1-based positions of the captions within `MAX_EDITS` of the text."""
    positions = F.sequence(F.lit(1), F.lit(len(captions)))
    caption_array = string_array_literal(captions)
    within_max_length = F.length(text) <= max(map(len, captions)) + MAX_EDITS
    return F.filter(
        positions,
        lambda pos: within_max_length
        & (F.levenshtein(text, caption_array[pos - 1]) <= MAX_EDITS),
    )


def align_in_order(candidate_slots: Column, num_slots: int) -> Column:
    """Return the longest list of (slot, item) pairs increasing in both fields, given each item's candidate slots.

    Slots and items are 1-based, and ties resolve to the lexicographically smallest list. The items are scanned
    once in reverse, keeping the best alignment so far for each number of slots already consumed.
    """

    def with_sort_key(pairs: Column) -> Column:
        return _record(lack=-F.size(pairs), pairs=pairs)

    def add_item(best_alignments: Column, item: Column) -> Column:
        def prepend_pair(slot: Column) -> Column:
            return with_sort_key(
                F.concat(
                    F.array(_record(slot=slot, item=item.number)), best_alignments[slot]
                )
            )

        def update_best(current_best: Column, slots_consumed: Column) -> Column:
            candidates = F.transform(
                F.filter(item.slots, lambda slot: slot > slots_consumed), prepend_pair
            )
            return F.array_min(
                F.concat(F.array(with_sort_key(current_best)), candidates)
            ).pairs

        return F.transform(best_alignments, update_best)

    items = F.reverse(
        F.transform(
            candidate_slots, lambda slots, index: _record(number=index + 1, slots=slots)
        )
    )
    empty_alignments = F.array_repeat(F.array(), num_slots + 1).cast(
        "array<array<struct<slot: int, item: int>>>"
    )
    return F.aggregate(items, empty_alignments, add_item)[0]


def align_with_gap_fill(pairs: Column, num_slots: int, num_items: Column) -> Column:
    """Extend an `align_in_order` result by pairing slots and items in any gap with equally many, including the ends."""

    def fill_gap(left: Column, right: Column) -> Column:
        slot_distance = right.slot - left.slot
        offsets = F.sequence(
            F.when(
                slot_distance == right.item - left.item, slot_distance - 1
            ).otherwise(0),
            F.lit(0),
        )
        return F.transform(
            offsets,
            lambda offset: _record(slot=right.slot - offset, item=right.item - offset),
        )

    def fill_all_gaps(anchors: Column) -> Column:
        start = _record(slot=F.lit(0), item=F.lit(0))
        end = _record(slot=F.lit(num_slots + 1), item=num_items + 1)
        segments = F.zip_with(
            F.concat(F.array(start), anchors), F.concat(anchors, F.array(end)), fill_gap
        )
        return F.filter(F.flatten(segments), lambda pair: pair.slot <= num_slots)

    return F.transform(F.array(pairs), fill_all_gaps)[0]
