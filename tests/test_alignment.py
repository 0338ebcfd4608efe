"""Test nearest-numeral matching and header alignment against brute force. The corrupted words are synthetic."""

import random
from functools import cache

from ballotmill.jobs.digitizing import align_header_counts, header_counts_by_caption
from ballotmill.jobs.validation import (
    nearest_numerals,
    match_nearest_numerals,
    word_reading_accuracy,
)
from ballotmill.vocabulary import HEADER_CAPTIONS
from tests.plain import forms, words
from tests.support import assert_same_rows, df_from_columns, rows_of, collect_sorted

ALPHABET = sorted(set("".join(map(words.numeral, (0, 21, 123_456_789, 10**5)))))


def garble(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "", "ธ", *rng.sample(ALPHABET, 2)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def expected_reading(word, candidates):
    """Return the expected row. The (distance, number) candidates must include every number within two edits."""
    candidates = (
        sorted(pair for pair in candidates if pair[0] <= 2)
        if words.extract_thai_letters(word)
        else []
    )
    if not candidates:
        return {"word": word} | dict.fromkeys(
            ("numeral", "word_value", "distance", "ambiguous")
        )
    (distance, value), ambiguous = (
        candidates[0],
        len(candidates) > 1 and candidates[1][0] == candidates[0][0],
    )
    best_match = {
        "numeral": words.numeral(value),
        "word_value": value,
        "distance": distance,
        "ambiguous": ambiguous,
    }
    return {"word": word} | best_match


@cache
def short_numerals():
    """Return all numerals of up to nine letters, keyed by number. These have at most three nonzero digits."""
    round_numbers = [digit * 10**power for power in range(12) for digit in range(10)]
    numbers = {0}
    for _ in range(3):
        sums = {a + b for a in numbers for b in round_numbers}
        numbers = {
            number
            for number in sums
            if number < 10**12 and len(words.numeral(number)) <= 12
        }
    return {
        number: words.numeral(number)
        for number in numbers
        if len(words.numeral(number)) <= 9
    }


def test_nearest_numerals_match_brute_force_for_short_words(spark):
    rng = random.Random(1)
    texts = {
        garble(rng, rng.choice(list(short_numerals().values())), rng.randrange(4))[:7]
        for _ in range(300)
    }
    expected = [
        expected_reading(
            text,
            (
                (words.edits(text, numeral), n)
                for n, numeral in short_numerals().items()
            ),
        )
        for text in texts
    ]
    assert_same_rows(
        match_nearest_numerals(df_from_columns(spark, word=texts)), expected
    )


def test_nearest_numerals_handle_long_numerals_and_edge_cases(spark):
    rng = random.Random(2)
    numbers = [
        int("".join(rng.choices("0001123456789", k=rng.randint(1, 12))))
        for _ in range(60)
    ]
    texts = [
        garble(rng, words.numeral(number), rng.randrange(4))
        for number in [*numbers, 10**6 + 1, 10**12 - 1]
    ]
    texts += ["", "12", "( )", "๑", "เอ็ด", "ล้าน", "( สิบ\nสอง x)", "สอง" * 50_000]
    expected = [
        expected_reading(
            text, words.find_near_numbers(words.extract_thai_letters(text))
        )
        for text in texts
    ]
    assert_same_rows(
        match_nearest_numerals(df_from_columns(spark, word=texts)), expected
    )
    example_df = match_nearest_numerals(
        df_from_columns(spark, word=["สองร้อยหาสบ", None])
    )
    assert collect_sorted(example_df, "word_value", "distance", "ambiguous") == [
        (None, None, None),
        (250, 2, True),
    ]


def test_nearest_numerals_match_reference_for_all_entries(spark, data_dir, tables):
    texts = {entry["word"] for entry in tables["form_entries"]} - {None}
    expected = [
        expected_reading(
            text, words.find_near_numbers(words.extract_thai_letters(text))
        )
        for text in texts
    ]
    assert_same_rows(nearest_numerals(spark, data_dir), expected)


def test_nearest_numeral_outperforms_greedy_parsing_on_verified_counts(
    spark, sample_dir
):
    methods = {
        row["method"]: row for row in rows_of(word_reading_accuracy(spark, sample_dir))
    }
    assert (
        len({row["right"] + row["wrong"] + row["unread"] for row in methods.values()})
        == 1
    )
    assert methods["nearest"]["right"] > methods["piecewise"]["right"] > 0
    assert methods["nearest_unless_ambiguous"]["wrong"] < methods["piecewise"]["wrong"]


def test_missing_phrase_does_not_shift_other_slots(spark):
    def build_header(missing_slot):
        phrases = (
            f"จำนวน {100 + slot} บัตร (คำ{slot})" * (slot != missing_slot)
            for slot in range(1, 9)
        )
        return "\n".join(
            f"๑. {caption} {phrase}"
            for caption, phrase in zip(HEADER_CAPTIONS, phrases)
        )

    aligned_df = align_header_counts(
        df_from_columns(spark, missed=range(9), prose=map(build_header, range(9)))
    )
    assert collect_sorted(aligned_df, "missed", "slot", "digit", "word") == [
        (
            (missing_slot, slot, None, None)
            if slot == missing_slot
            else (missing_slot, slot, 100 + slot, f"คำ{slot}")
        )
        for missing_slot in range(9)
        for slot in range(1, 9)
    ]


def test_alignment_matches_brute_force_for_swapped_repeated_and_misread_captions(spark):
    rng = random.Random(3)

    def make_random_line():
        caption = garble(rng, rng.choice(HEADER_CAPTIONS), rng.randrange(4))
        return f"{caption} จำนวน {rng.choice(['1,๒', ',', '7'])} คน(x)" + rng.choice(
            ["\n", " ", "ท้าย\n"]
        )

    headers = [
        "".join(make_random_line() for _ in range(rng.randrange(12)))
        for _ in range(150)
    ] + [make_random_line() * 2000]
    expected = [
        {"page": page} | slot
        for page, header in enumerate(headers)
        for slot in forms.align_header(header)
    ]
    assert_same_rows(
        align_header_counts(
            df_from_columns(spark, page=range(len(headers)), prose=headers)
        ),
        expected,
    )


def test_header_counts_match_reference_for_all_forms(spark, data_dir, tables):
    headers = {
        form["form_id"]: forms.text_before_table(form)
        for form in forms.read_forms(tables)
        if 1 in form["pages"]
    }
    expected = [
        {"form_id": form_id} | slot
        for form_id, header in headers.items()
        for slot in forms.align_header(header)
    ]
    assert_same_rows(header_counts_by_caption(spark, data_dir), expected)
