"""Reference implementation of header parsing by caption and position, and imputation of unreadable counts."""

import re
from functools import cache
from itertools import pairwise

from tests.plain import forms, words

# Each equation maps its terms to their signs; the signed terms sum to zero. Keys 1 to 8 are the header slots.
BALANCE_EQUATIONS = (
    {4: -1, 5: 1, 6: 1, 7: 1},
    {3: -1, 4: 1, 8: 1},
    {2: -1, 4: 1},
    {5: -1, "total": 1},
)


def parse_header(text):
    slots = forms.align_header(text)
    phrases = re.findall(forms.PHRASE, text)
    matched = [(slot["slot"], slot["phrase_no"]) for slot in slots if slot["phrase_no"]]
    for (low_slot, low_phrase), (high_slot, high_phrase) in pairwise(
        [(0, 0), *matched, (9, len(phrases) + 1)]
    ):
        unmatched_slots = slots[low_slot : high_slot - 1]
        unmatched_phrases = range(low_phrase + 1, high_phrase)
        for slot, phrase_no in (
            zip(unmatched_slots, unmatched_phrases)
            if len(unmatched_slots) == len(unmatched_phrases)
            else ()
        ):
            digits = phrases[phrase_no - 1][0].replace(",", "")
            word = phrases[phrase_no - 1][1]
            slot |= {
                "phrase_no": phrase_no,
                "digit": int(digits) if 1 <= len(digits) <= 12 else None,
                "word": word,
            }
    return slots


def header(form):
    return parse_header(forms.text_before_table(form))


@cache
def _recover_from_word(word):
    letters = words.extract_thai_letters(word or "")
    matches = (
        sorted(pair for pair in words.find_near_numbers(letters) if pair[0] <= 2)
        if letters
        else []
    )
    nearest = [number for distance, number in matches if distance == matches[0][0]]
    if len(nearest) != 1:
        return {"final_count": None, "evidence": None}
    return {
        "final_count": nearest[0],
        "evidence": "nearest_numeral" if matches[0][0] else "word",
    }


def _solve_balances(known, min_total):
    while True:
        solutions = {}
        for signs in BALANCE_EQUATIONS:
            if len(unknown := signs.keys() - known.keys()) == 1:
                term = unknown.pop()
                known_sum = sum(
                    sign * known[other]
                    for other, sign in signs.items()
                    if other != term
                )
                solutions.setdefault(term, set()).add(-known_sum * signs[term])
        consistent = {
            term: min(values) for term, values in solutions.items() if len(values) == 1
        }
        feasible = {
            term: value
            for term, value in consistent.items()
            if value >= (min_total if term == "total" else 0)
        }
        if not feasible:
            return known
        known = known | feasible


def mended(entries):
    """Return one form's validated entries with missing counts imputed where possible."""
    entries = [
        entry | (_recover_from_word(entry["word"]) if entry["digit"] is None else {})
        for entry in entries
    ]
    readable = sorted(
        (entry for entry in entries if entry["final_count"] is not None),
        key=lambda e: e["final_count"],
    )
    known = {
        entry["line_no"]: entry["final_count"]
        for entry in readable
        if entry["entry_kind"] == "header"
    }
    scores = [
        entry["final_count"] for entry in entries if entry["entry_kind"] == "score"
    ]
    readable_total = sum(filter(None, scores))
    known = _solve_balances(
        known | ({"total": readable_total} if scores and None not in scores else {}),
        readable_total,
    )
    implied = {("header", slot): known[slot] for slot in range(1, 9) if slot in known}
    if "total" in known and (
        scores.count(None) == 1 or known["total"] == readable_total
    ):
        implied |= {
            ("score", entry["line_no"]): known["total"] - readable_total
            for entry in entries
        }
    for entry in (entry for entry in entries if entry["digit"] is None):
        if (
            entry["final_count"] is None
            and (key := (entry["entry_kind"], entry["line_no"])) in implied
        ):
            entry |= {"final_count": implied[key], "evidence": "arithmetic"}
        entry["recovered"] = entry["evidence"] is not None
    return entries
