"""Test JSON and HTML edge cases in OCR responses against hand-written results, in batch and streaming mode."""

import pytest
from pyspark.sql import functions as F

from ballotmill.jobs.catalog import get_all_plans
from ballotmill.jobs.digitizing import (
    decode_ocr_responses,
    extract_score_rows,
    forms_to_leaderboard,
)
from ballotmill.jobs.streams import stream_form_verdicts, stream_ocr_health
from ballotmill.vocabulary import LIST
from tests.awkward import EDGE_CASE_BODIES, EDGE_CASE_ROWS, make_reply_body
from tests.support import at_minute, collect_sorted, write_tables


def make_list_form(form_id, folder, first_page):
    """Build a synthetic scan and the OCR responses for its three pages."""
    pages = enumerate([first_page, "-", "-"], start=1)
    responses = [
        (10 * form_id + page, form_id, page, at_minute(0), 200, make_reply_body(text))
        for page, text in pages
    ]
    return (form_id, f"{folder}/scan.pdf", 4, at_minute(0), None), responses


@pytest.fixture(scope="module")
def hard_dir(tmp_path_factory):
    scan, responses = make_list_form(
        100, "p/1/d/s/1", "<table>" + "".join(EDGE_CASE_ROWS)
    )
    responses[1] = (*responses[1][:-1], make_reply_body("-", ',"id":1,"id":2'))
    responses += [
        (response_id, 0, 1, at_minute(60), 200, body)
        for response_id, body in enumerate(EDGE_CASE_BODIES)
    ]
    parties = [(pid, f"party {pid}") for pid in range(1, 10)]
    return write_tables(
        tmp_path_factory.mktemp("hard"),
        form_scans=[scan],
        ocr_responses=responses,
        parties=parties,
    )


def test_decodes_edge_case_response_bodies(spark, hard_dir):
    decoded = decode_ocr_responses(spark, hard_dir).where(F.col("form_id") == 0)
    assert [
        row[1:]
        for row in collect_sorted(decoded, "response_id", "outcome", "page_text")
    ] == list(EDGE_CASE_BODIES.values())


def test_extracts_edge_case_score_rows(spark, hard_dir):
    rows = collect_sorted(
        extract_score_rows(spark, hard_dir), "row_no", "ballot_no", "digit_text", "word"
    )
    assert rows == [
        (row_no, *parsed)
        for row_no, parsed in enumerate(EDGE_CASE_ROWS.values(), start=1)
        if parsed
    ]


def test_streaming_jobs_handle_edge_cases(spark, hard_dir):
    outcomes = [outcome for outcome, _ in EDGE_CASE_BODIES.values()]
    health = collect_sorted(
        stream_ocr_health(spark, hard_dir), "hour_start", "ok", "bad_json"
    )
    assert [row[1:] for row in health] == [
        (3, 0),
        (outcomes.count("ok"), outcomes.count("bad_json")),
    ]
    total = sum(int(parsed[1]) for parsed in EDGE_CASE_ROWS.values() if parsed)
    assert collect_sorted(
        stream_form_verdicts(spark, hard_dir), "form_id", "total"
    ) == [(100, total)]


@pytest.mark.parametrize(
    ("plan", "column", "values"),
    [
        (
            "pages_to_reread",
            "reason",
            ["few_phrases", "few_phrases", "no_rows", "no_rows"],
        ),
        ("assemble_form_scores", "digit_text", ["9", "9"]),
        ("digitize_list_forms", "scores", [[9]]),
        ("digitize_constituency_forms", "scores", [[9]]),
        ("forms_to_leaderboard", "votes", [9, 9]),
    ],
)
def test_oversized_character_reference_does_not_fail_job(
    spark, tmp_path, plan, column, values
):
    page = f"<table><tr><td>1<td>&#{'1' * 5000};<td>9<td>9"
    (scan_a, responses_a), (scan_b, responses_b) = (
        make_list_form(form_id, f"p/1/d/s/{form_id}", page) for form_id in (1, 2)
    )
    scans = [scan_a, (*scan_b[:2], 1, *scan_b[3:])]
    lookups = {"parties": [(1, "A")], "rosters": [("p", "1", 1, "N", "A")]}
    data_dir = write_tables(
        tmp_path, form_scans=scans, ocr_responses=responses_a + responses_b, **lookups
    )
    assert collect_sorted(get_all_plans()[plan](spark, data_dir), column) == values


def test_leaderboard_includes_unit_with_long_names(spark, tmp_path):
    long_folder = "จังหวัดนครศรีธรรมราช/เขตเลือกตั้งที่ 1/อำเภอเมืองนครศรีธรรมราช/ตำบลมะม่วงสองต้น/หน่วยที่ 1"
    units = [
        make_list_form(
            form_id, folder, f"<table><tr><td>1</td><td>A</td><td>{votes}</td></tr>"
        )
        for form_id, folder, votes in ((1, long_folder, 100), (2, "p/1/d/s/1", 7))
    ]
    scans = [scan for scan, _ in units]
    responses = [row for _, unit_responses in units for row in unit_responses]
    data_dir = write_tables(
        tmp_path, form_scans=scans, ocr_responses=responses, parties=[(1, "A")]
    )
    ranked = forms_to_leaderboard(spark, data_dir)
    assert collect_sorted(ranked, "election_type", "votes", "units") == [(LIST, 107, 2)]
