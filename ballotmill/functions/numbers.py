"""Column expressions for counts written as digits or Thai words, including OCR error correction."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotmill.functions.text import (
    THAI,
    to_ascii_digits,
    build_longest_match_pattern,
    remove_whitespace,
    string_array_literal,
    trim,
)
from ballotmill.vocabulary import EXACT_SUPPLY, SHORTAGE, SURPLUS

# Count parsing and rate calculations for published results.

_DECIMAL_PATTERN = (
    r"(?i)\A[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\z"
)

# Values treated as 0 in a digit cell: the empty string, the Thai word for zero, and its common OCR misspelling.
_ZERO_TEXTS = ("", "ศูนย์", "ศูนธ์")


def parse_number(text: Column) -> Column:
    """Parse a CSV field as a double, ignoring commas and padding. Empty or non-numeric text returns null."""
    return F.regexp_substr(
        trim(to_ascii_digits(text, dropping=",")), F.lit(_DECIMAL_PATTERN)
    ).cast("double")


def lenient_int(text: Column) -> Column:
    """Parse a CSV field as an int, truncating toward zero. Null, empty or invalid text is 0; 32-bit overflow is null."""
    fallback = F.coalesce(parse_number(text), F.lit(0.0)).try_cast("int")
    return F.when(text.rlike(r"\A\d{1,9}\z"), text.cast("int")).otherwise(fallback)


def parse_digits(digits: Column) -> Column:
    """Parse a string of 1-12 ASCII digits as a bigint. Anything else returns null."""
    return F.when(digits.rlike(r"\A\d{1,12}\z"), digits.cast("bigint"))


def parse_form_count(text: Column) -> Column:
    """Parse a count from a form. Stray characters return null so that callers can fall back to the spelled-out count."""
    digits = to_ascii_digits(trim(text))
    return F.coalesce(
        parse_digits(text), F.when(digits.isin(*_ZERO_TEXTS), 0), parse_digits(digits)
    )


def _divide_decimal(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide and round half-even using decimals, because doubles cannot reliably identify exact rounding ties."""
    return F.when(
        divisor > 0,
        F.bround(
            dividend.cast("decimal(19,0)") / divisor.cast("decimal(19,0)"), decimals
        ),
    )


def average(total: Column, count: Column) -> Column:
    """Return total / count rounded half-even to 2 decimals, or null unless count is positive."""
    return _divide_decimal(total, count, 2).cast("double")


def percent(part: Column, total: Column, default: float | None = None) -> Column:
    """Return 100 * part / total rounded half-even to 2 decimals, or `default` unless total is positive."""
    percentage = (_divide_decimal(part, total, 4) * 100).cast("double")
    return percentage if default is None else F.coalesce(percentage, F.lit(default))


def format_supply_label(diff: Column) -> Column:
    """Format a ballot surplus or shortage as a label with thousands separators."""
    status = F.when(diff > 0, SURPLUS).when(diff < 0, SHORTAGE).otherwise(EXACT_SUPPLY)
    return F.concat_ws(" ", status, F.format_number(F.abs(diff), 0))


def digit_fragments(count: Column) -> Column:
    """Return a count's proper digit prefixes and suffixes as numbers: candidate values if OCR added extra digits."""
    digits = count.cast("string")
    lengths = F.slice(F.sequence(F.lit(1), F.length(digits)), 1, F.length(digits) - 1)
    fragments = F.transform(
        lengths, lambda length: F.array(F.left(digits, length), F.right(digits, length))
    )
    return F.sort_array(F.array_distinct(F.flatten(fragments).cast("array<bigint>")))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


# Conversion between numbers below 10^12 and spelled-out Thai numerals.
#
# These expressions reference their input many times, so they take a column name rather than an expression.
# They are large, so they are cached per column name.

# Words for 0, 1-9 and the powers of ten, followed by the irregular forms for 20 and a final 1.
ZERO = "ศูนย์"
DIGITS = ("หนึ่ง", "สอง", "สาม", "สี่", "ห้า", "หก", "เจ็ด", "แปด", "เก้า")
POWERS = ("", "สิบ", "ร้อย", "พัน", "หมื่น", "แสน")
MILLION = "ล้าน"
TWENTY = "ยี่สิบ"
FINAL_ONE = "เอ็ด"


def get_place_value_words(power: int) -> list[str]:
    """Return the Thai numerals for 1 to 9 times 10^power."""
    regular_forms = [digit + POWERS[power] for digit in DIGITS]
    return [POWERS[1], TWENTY, *regular_forms[2:]] if power == 1 else regular_forms


_HIGHER_POWERS = range(len(POWERS) - 1, 0, -1)
TERM_VALUES = {ZERO: 0, FINAL_ONE: 1} | {
    word: digit * 10**power
    for power in range(len(POWERS))
    for digit, word in enumerate(get_place_value_words(power), 1)
}

_ONES_PLACE_PATTERN = (
    rf"(?:{build_longest_match_pattern(DIGITS[1:])}|\A{DIGITS[0]}|(?!\A){FINAL_ONE})?"
)
_SIX_PLACES_PATTERN = (
    "".join(
        f"{build_longest_match_pattern(get_place_value_words(power))}?"
        for power in _HIGHER_POWERS
    )
    + _ONES_PLACE_PATTERN
)
_NUMERAL_PATTERN = (
    rf"\A(?:{ZERO}|{_SIX_PLACES_PATTERN}(?!\A)(?:{MILLION}{_SIX_PLACES_PATTERN})?)\z"
)


def is_numeral(text: Column) -> Column:
    """Check whether the text is exactly the standard Thai spelling of a number."""
    return text.rlike(_NUMERAL_PATTERN)


def _spell_last_six_digits(number: Column) -> Column:
    def spell_digit(power: int) -> Column:
        digit = (number % 10 ** (power + 1) / 10**power).cast("int")
        return F.get(string_array_literal(["", *get_place_value_words(power)]), digit)

    ones_word = F.when((number % 10 == 1) & (number > 10), FINAL_ONE).otherwise(
        spell_digit(0)
    )
    return F.concat(*map(spell_digit, _HIGHER_POWERS), ones_word)


@cache
def numeral_of(column: str) -> Column:
    """Return the standard Thai spelling of a number, or null outside the range 0 to 10^12 - 1."""
    number = F.col(column)
    remainder_words = _spell_last_six_digits(number)
    millions_words = _spell_last_six_digits(F.floor(number / 10**6))
    return (
        F.when(number == 0, ZERO)
        .when(number.between(1, 10**6 - 1), remainder_words)
        .when(
            number.between(10**6, 10**12 - 1),
            F.concat(millions_words, F.lit(MILLION), remainder_words),
        )
    )


def sum_numeral_terms(terms: Column) -> Column:
    """Sum an array of `TERM_VALUES` words from left to right. The word for million multiplies the running total."""
    map_entries = ",".join(f"{word}:{value}" for word, value in TERM_VALUES.items())
    value_by_term = F.str_to_map(F.lit(map_entries)).cast("map<string,bigint>")

    def add_term(acc: Column, term: Column) -> Column:
        return F.when(term == MILLION, acc * 10**6).otherwise(
            acc + F.element_at(value_by_term, term)
        )

    return F.aggregate(terms, F.lit(0).cast("bigint"), add_term)


@cache
def value_of(column: str) -> Column:
    """Parse a spelled-out Thai numeral into a number. Non-standard spellings return null."""
    terms = F.regexp_extract_all(
        column, F.lit(build_longest_match_pattern([*TERM_VALUES, MILLION])), 0
    )
    return F.when(is_numeral(F.col(column)), sum_numeral_terms(terms))


# OCR spelling correction for Thai number words, which are written without spaces.

# Common OCR errors and their corrections, applied in this order.
KNOWN_FIXES = (
    ("ศูนธ์", "ศูนย์"),
    ("ศูนธ", "ศูนย์"),
    ("หมึ่ง", "หมื่น"),
    ("เจ็ดร้อยห้าสิบเจ็ค", "เจ็ดร้อยห้าสิบเจ็ด"),
)

# Lexicon order breaks edit-distance ties: simple words before compounds, then by code point.
_SIMPLE_WORDS = [
    ZERO,
    *get_place_value_words(0),
    *get_place_value_words(1),
    FINAL_ONE,
    *POWERS[2:],
    MILLION,
]
_COMPOUNDS = [
    *(POWERS[1] + ones_word for ones_word in (FINAL_ONE, *DIGITS[1:])),
    *get_place_value_words(2),
]
LEXICON = (*sorted(_SIMPLE_WORDS), *sorted(_COMPOUNDS))
MAX_EDITS = 2

_WORD_PATTERN = build_longest_match_pattern(LEXICON)
_TOKEN_PATTERN = rf"{_WORD_PATTERN}|(?:(?!{_WORD_PATTERN}){THAI})++|[^{THAI}]++"


def strip_brackets(word: Column | str) -> Column:
    """Strip surrounding spaces and the parentheses that the form prints around the word."""
    return F.btrim(word, F.lit("() "))


def is_misspelling(word: Column) -> Column:
    """Check whether a word, with brackets stripped, contains Thai characters but is not a valid numeral."""
    return word.rlike(THAI) & ~is_numeral(word)


def apply_known_fixes(word: Column) -> Column:
    """Replace every occurrence of the OCR errors in `KNOWN_FIXES`."""
    for misspelling, correction in KNOWN_FIXES:
        word = F.replace(word, F.lit(misspelling), F.lit(correction))
    return word


def _find_nearest_word(token: Column) -> Column:
    lexicon = string_array_literal(LEXICON)

    def find_first_at_distance(distance: int) -> Column:
        return F.get(
            F.filter(lexicon, lambda word: F.levenshtein(token, word) == distance), 0
        )

    nearest = F.coalesce(*map(find_first_at_distance, range(1, MAX_EDITS + 1)), token)
    return F.when(
        F.array_contains(lexicon, token) | ~token.rlike(THAI), token
    ).otherwise(nearest)


@cache
def corrected_spelling(column: str) -> Column:
    """Correct the spelling of a number word whose brackets have been stripped.

    Apply the known fixes, then tokenize left to right by longest match against the lexicon. Replace each
    unmatched run of Thai characters with the nearest lexicon word, if one is within `MAX_EDITS`.
    """
    word = F.col(column)
    tokens = F.regexp_extract_all(
        remove_whitespace(apply_known_fixes(word)), F.lit(_TOKEN_PATTERN), 0
    )
    return F.when(
        is_misspelling(word), F.array_join(F.transform(tokens, _find_nearest_word), "")
    ).otherwise(word)
