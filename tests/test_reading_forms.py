"""Test scan cataloging, OCR decoding, extraction and digitizing against pure-Python reference implementations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ballotmill.jobs.digitizing import (
    assemble_form_scores,
    decode_ocr_responses,
    digitize_constituency_forms,
    digitize_list_forms,
    extract_header_counts,
    extract_score_rows,
    failed_ocr_replies,
    forms_to_leaderboard,
    pages_to_reread,
)
from ballotmill.jobs.scans import catalog_form_scans
from ballotmill.sources.table_set import TableSet
from ballotmill.vocabulary import CONST, LIST
from tests.plain import forms, loader
from tests.support import assert_same_rows, read_files, collect_sorted


def test_catalog_chooses_one_scan_per_unit_and_ballot(spark, data_dir, tables):
    assert_same_rows(
        catalog_form_scans(spark, data_dir), forms.catalog(tables["form_scans"])
    )


def test_decodes_replies_and_flags_latest_text_as_current(spark, data_dir, tables):
    assert_same_rows(
        decode_ocr_responses(spark, data_dir),
        forms.decode_replies(tables["ocr_responses"]),
    )


def test_failed_replies_are_listed_once(spark, data_dir, tables):
    failed = [
        r
        for r in forms.decode_replies(tables["ocr_responses"])
        if r["outcome"] != "ok" or r["failed_results"]
    ]
    assert_same_rows(failed_ocr_replies(spark, data_dir).drop("errors"), failed)


def test_failed_results_preserve_error_messages(spark, awkward_dir):
    partial_failures = failed_ocr_replies(spark, awkward_dir).where(
        F.col("outcome") == "ok"
    )
    assert collect_sorted(partial_failures.select("errors").distinct(), "errors") == [
        ["p.jpg: too blurred"]
    ]


def test_header_counts(spark, data_dir, tables):
    expected = [
        field
        for form in forms.read_forms(tables)
        if 1 in form["pages"]
        for field in forms.header(form)
    ]
    assert_same_rows(extract_header_counts(spark, data_dir), expected)


def test_score_rows(spark, data_dir, tables):
    expected = [
        row for form in forms.read_forms(tables) for row in forms.parse_score_rows(form)
    ]
    assert_same_rows(extract_score_rows(spark, data_dir), expected)


def test_scores_are_mapped_to_ballot_lines(spark, data_dir, tables):
    expected = [
        line for form in forms.read_forms(tables) for line in forms.scores(form)
    ]
    assert_same_rows(assemble_form_scores(spark, data_dir), expected)


def test_pages_to_reread(spark, data_dir, tables):
    statuses_by_page, expected = defaultdict(list), []
    for reply in forms.decode_replies(tables["ocr_responses"]):
        statuses_by_page[reply["form_id"], reply["page_no"]].append(
            reply["http_status"]
        )
    for form in forms.read_forms(tables):
        for page_no in range(1, form["needed_pages"] + 1):
            statuses = statuses_by_page[form["form_id"], page_no]
            has_text = page_no in form["pages"]
            reasons = {
                "never_sent": not statuses,
                "no_text": not has_text,
                "few_phrases": has_text
                and page_no == 1
                and forms.header(form)[0]["phrases"] < 8,
                "no_rows": all(
                    row["page_no"] != page_no for row in forms.parse_score_rows(form)
                ),
            }
            page = {
                "page_no": page_no,
                "attempts": len(statuses),
                "last_status": ([None] + statuses)[-1],
            }
            expected += [
                form | page | {"reason": reason}
                for reason, applies in reasons.items()
                if applies
            ][:1]
    assert_same_rows(pages_to_reread(spark, data_dir), expected)


@pytest.mark.parametrize(
    "ballot, plan",
    [(LIST, digitize_list_forms), (CONST, digitize_constituency_forms)],
    ids=["list", "const"],
)
def test_digitizing_exports_complete_forms_and_reports_skipped_forms(
    spark, data_dir, tables, tmp_path, ballot, plan
):
    expected = [
        form for form in forms.digitize_forms(tables) if form["election_type"] == ballot
    ]
    assert_same_rows(plan(spark, data_dir, str(tmp_path)), expected)

    expected_files = {
        file["file_path"]: file["csv_text"].encode("utf-8-sig")
        for form in expected
        for file in form["files"]
    }
    assert read_files(tmp_path / "csv") == expected_files

    report = TableSet(spark, f"{tmp_path}/report")
    selected_ids = {
        form["form_id"]
        for form in forms.read_forms(tables)
        if form["election_type"] == ballot
    }
    assert collect_sorted(report.read("skipped_forms"), "form_id") == sorted(
        selected_ids - {form["form_id"] for form in expected}
    )
    finding_counts = Counter(collect_sorted(report.read("findings"), "finding"))
    assert finding_counts["recovery"] == sum(form["recovered"] for form in expected)
    assert finding_counts["mismatch"] == sum(form["mismatches"] for form in expected)


def test_end_to_end_from_replies_to_rankings(spark, data_dir, tables):
    files = [
        file | {"content": file["csv_text"].encode()}
        for form in forms.digitize_forms(tables)
        for file in form["files"]
    ]
    store = loader.Store().load(files)
    party_names = {party["pid"]: party["name"] for party in store["parties"]}
    party_by_candidate = {
        candidate["cid"]: candidate["party_number"] for candidate in store["candidates"]
    }
    totals, units = Counter(), defaultdict(set)
    for vote in store["votes"]:
        if (
            pid := party_by_candidate.get(vote["candidate_key"], vote["party_key"])
        ) is not None:
            totals[vote["election_type"], party_names[pid]] += vote["votes_received"]
            units[vote["election_type"], party_names[pid]].add(vote["location_key"])
    expected = [
        {
            "election_type": ballot,
            "party": party,
            "votes": -negated_votes,
            "units": len(units[ballot, party]),
            "position": position,
        }
        for ballot in (LIST, CONST)
        for position, (negated_votes, party) in enumerate(
            sorted((-n, key[1]) for key, n in totals.items() if key[0] == ballot), 1
        )
    ]
    assert_same_rows(forms_to_leaderboard(spark, data_dir), expected)
