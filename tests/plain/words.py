"""Reference implementation of count parsing, Thai numerals, spelling correction and form validation."""

import re
from functools import cache

SPACES = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
LIST = "แบบบัญชีรายชื่อ"
CONST = "แบบแบ่งเขต"
DIGIT_WORDS = "ศูนย์ หนึ่ง สอง สาม สี่ ห้า หก เจ็ด แปด เก้า".split()
POWER_WORDS = ["", *"สิบ ร้อย พัน หมื่น แสน".split()]


def trim(text):
    return text.strip(SPACES)


def to_ascii(text):
    return re.sub("[๐-๙]", lambda digit: str(int(digit.group())), text)


def has_thai(text):
    return any(0x0E00 <= ord(char) <= 0x0E7F for char in text)


def extract_thai_letters(text):
    return "".join(filter(has_thai, text))


def numeral(number):
    if number == 0:
        return DIGIT_WORDS[0]
    millions, remainder = divmod(number, 10**6)
    text = numeral(millions) + "ล้าน" if millions else ""
    for power in reversed(range(6)):
        digit = remainder // 10**power % 10
        irregular = {
            (1, 1): "สิบ",
            (1, 2): "ยี่สิบ",
            (0, 1): "เอ็ด" if number > 10 else None,
        }.get((power, digit))
        text += irregular or (DIGIT_WORDS[digit] + POWER_WORDS[power] if digit else "")
    return text


@cache
def _numerals_below_million():
    return {numeral(number): number for number in range(10**6)}


def value(text):
    """Look up the integer value of a spelled-out Thai numeral, or return None if it is invalid."""
    high, million, low = text.rpartition("ล้าน")
    lookup = _numerals_below_million()
    parsed = (lookup.get(high, 0) * 10**6 if million else 0) + (
        1 if low == "เอ็ด" else lookup.get(low, 0)
    )
    return parsed if numeral(parsed) == text else None


def _prefix_edit_distances(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row


def edits(left, right):
    return _prefix_edit_distances(left, right)[-1]


def find_near_numbers(text):
    """Return (distance, number) pairs that include every number whose spelling is within two edits of the text.

    Digits are chosen left to right, pruning prefixes that can no longer match within two edits.
    """
    distances, numbers = cache(
        lambda spelling: _prefix_edit_distances(spelling, text[:200])
    ), [0]
    for power in reversed(range(12)):
        extended = (
            number + digit * 10**power for number in numbers for digit in range(10)
        )
        # The word for million follows all the millions digits, so omit it while those are still being chosen.
        numbers = [
            n
            for n in extended
            if not n or min(distances(numeral(n // 10**6 if power >= 6 else n))) <= 2
        ]
    return [(distances(numeral(number))[-1], number) for number in numbers]


WEIGHTS = {numeral(number): 900 for number in [*range(11, 20), *range(100, 1000, 100)]}
WEIGHTS |= {numeral(number): 1000 for number in [*range(11), *range(20, 100, 10)]}
WEIGHTS |= dict.fromkeys("เอ็ด ร้อย พัน หมื่น แสน ล้าน".split(), 1000)
FIXES = [
    ("ศูนธ์", "ศูนย์"),
    ("ศูนธ", "ศูนย์"),
    ("หมึ่ง", "หมื่น"),
    ("เจ็ดร้อยห้าสิบเจ็ค", "เจ็ดร้อยห้าสิบเจ็ด"),
]


def _nearest_word(token):
    distance, _, word = min(
        (edits(token, word), -weight, word) for word, weight in WEIGHTS.items()
    )
    return word if token and distance <= 2 else token


@cache
def corrected(word):
    remaining = word.strip("() ")
    if not has_thai(remaining):
        return remaining
    for fix in FIXES:
        remaining = remaining.replace(*fix)
    remaining = "".join(char for char in remaining if char not in SPACES)
    result = unmatched = ""
    while remaining:
        longest_match = max(
            (word for word in WEIGHTS if remaining.startswith(word)),
            key=len,
            default=None,
        )
        token = longest_match or remaining[0]
        remaining = remaining[len(token) :]
        if longest_match or not has_thai(token):
            result = result + _nearest_word(unmatched) + token
            unmatched = ""
        else:
            unmatched += token
    return result + _nearest_word(unmatched)


def parse_digit(text):
    if text is None:
        return None
    if trim(text) in ("", "ศูนย์", "ศูนธ์"):
        return 0
    return int(trim(text)) if re.fullmatch("[0-9๐-๙]{1,12}", trim(text)) else None


def validate_entry(entry):
    """Return the entry with its validation fields added. Requires a `digit` or `digit_text` field."""
    digit = entry["digit"] if "digit" in entry else parse_digit(entry["digit_text"])
    word = None if entry["word"] is None else corrected(entry["word"])
    word_value = None if word is None else value(word)
    count = word_value if digit is None else digit
    return entry | {
        "digit": digit,
        "corrected": word,
        "changed": word is not None and word != entry["word"].strip("() "),
        "word_value": word_value,
        "final_count": count,
        "recovered": digit is None and count is not None,
        "word_differs": bool(count) and numeral(count) != word,
    }


def diagnose_form(entries, election_type):
    slots = {
        entry["line_no"]: entry["final_count"] or 0
        for entry in entries
        if entry["entry_kind"] == "header"
    }
    eligible, turnout, allocated, used, valid, invalid, blank, remaining = (
        slots.get(slot, 0) for slot in range(1, 9)
    )
    total = sum(
        entry["final_count"] or 0 for entry in entries if entry["entry_kind"] == "score"
    )
    expected = used - invalid - blank
    header_ok = expected == valid and used + remaining == allocated
    verdict = {(True, True): 0, (False, True): 1, (True, False): 2, (False, False): 3}[
        header_ok, total == valid
    ]
    if election_type == CONST and not header_ok:
        verdict = {valid: 3, expected: 1}.get(total, 4)
    return {
        "total": total,
        "valid": valid,
        "expected_valid": expected,
        "header_ok": header_ok,
        "turnout_ok": eligible >= turnout,
        "verdict": verdict,
        "suggested_valid": expected if (election_type, verdict) == (CONST, 1) else None,
    }


def digit_fragments(count):
    digits = str(count)
    return sorted(
        {
            int(part)
            for split_at in range(1, len(digits))
            for part in (digits[:split_at], digits[split_at:])
        }
    )
