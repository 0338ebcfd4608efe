"""Test validation and export of extracted form entries against pure-Python reference implementations."""

import os
from collections import Counter, defaultdict

import pytest

from ballotmill.jobs.validation import (
    correct_number_words,
    cross_check_entries,
    diagnose_constituency_forms,
    diagnose_list_forms,
    export_tally_files,
    form_findings,
    form_quality_by_constituency,
    frequent_misspellings,
    recover_entry_counts,
    repairs_closing_total,
    suspect_scores,
    validate_forms,
    word_mismatches,
)
from ballotmill.sources.file_tree import PACKED_FOLDER, FileTree
from ballotmill.sources.table_set import TableSet
from ballotmill.vocabulary import BALLOTS, CONST, LIST
from tests.plain import words
from tests.plain.forms import build_form_files, parse_levels
from tests.support import assert_same_rows, read_files, collect_sorted


@pytest.fixture
def entries(tables):
    return [words.validate_entry(entry) for entry in tables["form_entries"]]


@pytest.fixture
def by_form(entries):
    grouped = defaultdict(list)
    for entry in entries:
        grouped[entry["unit_folder"], entry["election_type"]].append(entry)
    return grouped


@pytest.fixture
def forms(by_form):
    """Return forms of both ballot types with their diagnosis, score entries and finding counts."""
    diagnosed_forms = []
    for (folder, ballot), form_entries in by_form.items():
        form = words.diagnose_form(form_entries, ballot) | {
            "unit_folder": folder,
            "election_type": ballot,
            "entries": len(form_entries),
        }
        form["scores"] = [
            entry for entry in form_entries if entry["entry_kind"] == "score"
        ]
        scores_above_valid = [
            entry
            for entry in form["scores"]
            if (entry["final_count"] or 0) > form["valid"]
        ]
        form["found"] = {
            "spelling_fix": [entry for entry in form_entries if entry["changed"]],
            "recovery": [entry for entry in form_entries if entry["recovered"]],
            "unreadable": [
                entry for entry in form_entries if entry["final_count"] is None
            ],
            "mismatch": [entry for entry in form_entries if entry["word_differs"]],
            "suspect_score": (
                scores_above_valid if ballot == LIST and form["verdict"] >= 2 else []
            ),
        }
        count_columns = (
            "spelling_fixes",
            "recovered",
            "unreadable",
            "mismatches",
            "suspects",
        )
        diagnosed_forms.append(
            form | dict(zip(count_columns, map(len, form["found"].values())))
        )
    return [form for form in diagnosed_forms if form["election_type"] in BALLOTS]


def test_number_words_are_corrected_and_parsed(spark, data_dir, entries):
    entry_by_word = {
        entry["word"]: entry for entry in entries if entry["word"] is not None
    }
    assert_same_rows(correct_number_words(spark, data_dir), entry_by_word.values())


def test_only_unreadable_digits_are_recovered(spark, data_dir, entries):
    assert_same_rows(recover_entry_counts(spark, data_dir), entries)


def test_word_mismatches(spark, data_dir, entries):
    expected = [
        entry
        | {
            "corrected_word": entry["corrected"] or "",
            "expected_word": words.numeral(entry["final_count"]),
        }
        for entry in entries
        if entry["word_differs"]
    ]
    assert_same_rows(word_mismatches(spark, data_dir), expected)


def test_cross_check(spark, data_dir, entries):
    def classify_entry(entry):
        digit = entry["digit"]
        word_value = entry["word_value"]
        if digit is None:
            return {
                "status": "unreadable" if word_value is None else "recovered",
                "mismatch": word_value is None,
            }
        if word_value in (None, digit):
            return {"status": "ok", "mismatch": False}
        return {
            "status": "conflict",
            "mismatch": True,
            "expected_word": words.numeral(digit),
        }

    expected = [
        entry | {"expected_word": None} | classify_entry(entry) for entry in entries
    ]
    assert_same_rows(cross_check_entries(spark, data_dir), expected)


def test_frequent_misspellings(spark, data_dir, entries):
    stripped_words = [entry["word"].strip("() ") for entry in entries if entry["word"]]
    counts = Counter(
        word
        for word in stripped_words
        if words.has_thai(word) and words.value(word) is None
    )
    expected = [
        {"misspelling": word, "occurrences": n}
        for word, n in counts.items()
        if n * 100 >= counts.total()
    ]
    assert_same_rows(frequent_misspellings(spark, data_dir), expected)


def test_verdicts(spark, data_dir, forms):
    for ballot, plan in (
        (LIST, diagnose_list_forms),
        (CONST, diagnose_constituency_forms),
    ):
        assert_same_rows(
            plan(spark, data_dir),
            [form for form in forms if form["election_type"] == ballot],
        )


def test_suspect_scores(spark, data_dir, forms):
    expected = [
        form
        | entry
        | {
            "repairs": [
                n
                for n in words.digit_fragments(entry["final_count"])
                if n <= form["valid"]
            ]
        }
        for form in forms
        for entry in form["found"]["suspect_score"]
    ]
    assert_same_rows(suspect_scores(spark, data_dir), expected)


def test_proposed_repairs_reconcile_totals(spark, data_dir, forms):
    expected = []
    for form in (form for form in forms if form["verdict"] == 2):
        missing_scores, repairs = [
            entry for entry in form["scores"] if entry["final_count"] is None
        ], []
        for entry in form["scores"]:
            proposed = (entry["final_count"] or 0) + form["valid"] - form["total"]
            evidence = {
                "word": entry["word_value"] == proposed,
                "digits": proposed in words.digit_fragments(entry["final_count"] or 0),
                "gap": missing_scores == [entry] and proposed >= 0,
            }
            first_evidence = [name for name, applies in evidence.items() if applies][:1]
            repairs += [
                entry | {"proposed": proposed, "evidence": name}
                for name in first_evidence
            ]
        expected += [repair | {"only_repair": len(repairs) == 1} for repair in repairs]
    assert_same_rows(repairs_closing_total(spark, data_dir), expected)


def test_validation_publishes_entries_findings_and_verdicts(
    spark, data_dir, forms, tmp_path
):
    assert_same_rows(validate_forms(spark, data_dir, str(tmp_path)), forms)
    report = TableSet(spark, str(tmp_path))
    assert report.read("entries").count() == sum(form["entries"] for form in forms)
    expected = sorted(
        (entry["entry_id"], kind)
        for form in forms
        for kind, flagged in form["found"].items()
        for entry in flagged
    )
    assert collect_sorted(report.read("findings"), "entry_id", "finding") == expected
    assert (
        collect_sorted(form_findings(spark, data_dir), "entry_id", "finding")
        == expected
    )


def test_quality_by_constituency(spark, data_dir, forms):
    groups = defaultdict(Counter)
    for form in (form for form in forms if form["unit_folder"].count("/") == 4):
        levels = parse_levels(form["unit_folder"])
        sums = groups[levels["province"], levels["area"], form["election_type"]]
        sums.update(
            {
                name: form[name]
                for name in ("entries", "recovered", "unreadable", "mismatches")
            }
        )
        needs_review = bool(form["verdict"] or form["unreadable"] or form["mismatches"])
        sums.update(
            forms=1,
            balanced_forms=int(form["verdict"] == 0),
            review_forms=int(needs_review),
        )
    expected = [
        dict(
            zip(("province", "area", "election_type"), key),
            **sums,
            review_share=sums["review_forms"] / sums["forms"],
        )
        for key, sums in groups.items()
    ]
    assert_same_rows(form_quality_by_constituency(spark, data_dir), expected)


def test_export_writes_expected_files_and_overwrites_on_rerun(
    spark, data_dir, by_form, tmp_path
):
    descending_keys = sorted(
        (key for key in by_form if key[0].count("/") == 4), reverse=True
    )
    files = {
        file["file_path"]: file
        for key in descending_keys
        for file in build_form_files(*key, by_form[key])
    }
    assert_same_rows(
        export_tally_files(spark, data_dir, f"{tmp_path}/csv"), files.values()
    )

    for path in tmp_path.rglob("*.csv"):
        path.write_text("stale")
    export_tally_files(spark, data_dir, f"{tmp_path}/csv")
    contents = {
        path: file["csv_text"].encode("utf-8-sig") for path, file in files.items()
    }
    tree = FileTree(spark, f"{tmp_path}/csv")
    assert collect_sorted(
        tree.with_content(tree.listing()), "file_path", "content"
    ) == sorted(contents.items())
    unpacked_files = {
        path: content
        for path, content in read_files(tmp_path).items()
        if f"csv/{PACKED_FOLDER}/" not in path
    }
    valid_length_paths = (
        path
        for path in files
        if len(path.split("/")[-1].encode()) <= os.pathconf(tmp_path, "PC_NAME_MAX")
    )
    assert unpacked_files == {
        f"csv/{path}": contents[path]
        for path in valid_length_paths
        if not path.startswith("../")
    }
