"""Pure-Python reference for conversation repair, using exhaustive search or, for longer inputs, dynamic programming."""

import re
from hashlib import sha256
from itertools import pairwise

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
ROLES = ("user", "assistant")


def classify_turns(rows):
    """Sort (turn, role, text) rows and return (role, text, fault) for each."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    seen, classified = set(), []
    for *_, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        classified.append(
            (role, text, next(fault for fault, applies in checks.items() if applies))
        )
        seen.add((role, text))
    return classified


def _candidate_edits(rows, position):
    """Yield (edit code, cost, rows consumed, turns emitted) for every possible edit at `position`."""
    yield from (("I", COSTS["I"], 0, ((role, ""),)) for role in ROLES)
    for role, text, fault in rows[position : position + 1]:
        yield "D", COSTS["D"], 1, ()
        for edit, new_role in [("K", role), *(("R", other) for other in ROLES)] * (
            fault in (None, "truncated")
        ):
            yield edit, COSTS[edit] + (fault == "truncated"), 1, ((new_role, text),)


def best_repair(rows, exhaustive=False):
    """Return the cheapest (cost, audit, turns). Unless `exhaustive`, extend only the best prefix per last two roles."""
    frontier = [(0, "", (), "", 0)]
    solutions = []
    best = {}
    while frontier:
        next_frontier = []
        for cost, audit, turns, role_codes, position in sorted(frontier):
            state = position, role_codes[-2:], len(audit) - len(audit.rstrip("I"))
            if not exhaustive and best.get(state, (cost + 1,)) <= (cost, audit):
                continue
            best[state] = cost, audit
            if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
                solutions.append((cost, audit, turns))
            for edit, edit_cost, consumed, emitted in _candidate_edits(rows, position):
                next_role_codes = role_codes + "".join(
                    role[:1] or "?" for role, _ in emitted
                )
                if re.fullmatch("s?(ua)*u?", next_role_codes) and not (
                    audit + edit
                ).endswith("III"):
                    next_frontier.append(
                        (
                            cost + edit_cost,
                            audit + edit,
                            turns + emitted,
                            next_role_codes,
                            position + consumed,
                        )
                    )
        frontier = next_frontier
    return min(solutions)


def report(rows):
    classified = classify_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    cost, audit, turns = best_repair(classified)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            name: sum(fault == name for *_, fault in classified)
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(classified)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
        "turns": turns,
    }
