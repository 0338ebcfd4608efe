"""Test imputation of unreadable counts and its use in digitization. The forms and their corruptions are synthetic."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ballotmill.jobs.digitizing import align_header_counts, digitize_mended_forms
from ballotmill.jobs.mending import (
    fill_unreadable_counts,
    impute_missing_counts,
    gap_filling_accuracy,
)
from ballotmill.sources.table_set import TableSet
from ballotmill.vocabulary import HEADER_CAPTIONS
from tests.plain import forms, mending, words
from tests.support import (
    assert_same_rows,
    df_from_columns,
    executed_plan_nodes,
    read_files,
    read_tables,
    rows_of,
    collect_sorted,
)

# Eligible, turnout, allocated, used, valid, invalid, blank and remaining, then three scores.
CONSISTENT_COUNTS = (500, 400, 520, 400, 370, 20, 10, 120, 370, 0, 0)
LINES = [("header", slot) for slot in range(1, 9)] + [
    ("score", number) for number in range(1, 4)
]


def recover_gaps(spark, corruptions):
    """Apply (digit, word) overrides to consistent forms and return each form's (count, evidence) per missing count."""
    rows = [
        (form, index, *line, *overrides.get(index, (count, "")))
        for form, overrides in enumerate(corruptions)
        for index, (line, count) in enumerate(zip(LINES, CONSISTENT_COUNTS))
    ]
    entries = df_from_columns(
        spark,
        **dict(
            zip(("form", "index", "entry_kind", "line_no", "digit", "word"), zip(*rows))
        ),
    )
    imputed = [{} for _ in corruptions]
    for row in rows_of(impute_missing_counts(entries, ["form"])):
        imputed[row["form"]][row["index"]] = row["final_count"], row["evidence"]
    return imputed


def reference_gaps(entries):
    by_form = defaultdict(list)
    for entry in entries:
        by_form[entry["unit_folder"], entry["election_type"]].append(
            words.validate_entry(entry)
        )
    return [
        entry
        for group in by_form.values()
        for entry in mending.mended(group)
        if entry["digit"] is None
    ]


def test_consistent_form_is_never_imputed_incorrectly(spark):
    subsets = [
        tuple(index for index in range(len(CONSISTENT_COUNTS)) if mask >> index & 1)
        for mask in range(1 << len(CONSISTENT_COUNTS))
    ]
    imputed = dict(
        zip(
            subsets,
            recover_gaps(
                spark, [dict.fromkeys(missing, (None, None)) for missing in subsets]
            ),
        )
    )
    for missing, gaps in imputed.items():
        assert gaps.keys() == set(missing)
        assert all(
            result in ((CONSISTENT_COUNTS[index], "arithmetic"), (None, None))
            for index, result in gaps.items()
        )
    recovered = {
        missing
        for missing, gaps in imputed.items()
        if (None, None) not in gaps.values()
    }
    assert {(index,) for index in range(1, len(CONSISTENT_COUNTS))} | {
        (1, 2, 3, 4),
        (3, 4, 7, 8),
        (9, 10),
    } <= recovered
    assert recovered.isdisjoint({(0,), (5, 6), (2, 7), (8, 9)})


def test_imputation_uses_strongest_evidence_and_skips_conflicts(spark):
    gap, unknown = (None, ""), (None, None)
    cases = [
        ({5: (None, "(สามสิบ)")}, {5: (30, "word")}),
        ({0: (None, "ห้ารอย")}, {0: (500, "nearest_numeral")}),
        ({5: (None, "ยี่สิบ"), 6: gap}, {5: (20, "word"), 6: (10, "arithmetic")}),
        ({7: (None, "สองร้อยหาสบ")}, {7: (120, "arithmetic")}),
        ({0: (None, "สองร้อยหาสบ")}, {0: unknown}),
        ({4: gap, 8: (371, "")}, {4: unknown}),
        ({5: gap, 6: (31, "")}, {5: unknown}),
        ({9: gap, 8: (371, "")}, {9: unknown}),
        ({4: (0, "สามร้อยเจ็ดสิบ")}, {}),
    ]
    corruptions, expected = zip(*cases)
    assert recover_gaps(spark, corruptions) == list(expected)


def test_imputed_counts_match_reference(spark, data_dir, tables):
    assert_same_rows(
        fill_unreadable_counts(spark, data_dir), reference_gaps(tables["form_entries"])
    )


def test_imputation_outperforms_spelling_correction_on_hand_checked_counts(
    spark, sample_dir
):
    gaps = reference_gaps(read_tables(sample_dir)["form_entries"])
    checked = [gap for gap in gaps if gap["checked_count"] is not None]
    outcomes = Counter(
        (gap["evidence"], gap["final_count"] == gap["checked_count"]) for gap in checked
    )
    expected = [
        {
            "evidence": evidence,
            "entries": count,
            "right": outcomes[evidence, True],
            "wrong": outcomes[evidence, False],
        }
        for evidence, count in Counter(
            gap["evidence"] or "none" for gap in gaps
        ).items()
    ]
    assert_same_rows(gap_filling_accuracy(spark, sample_dir), expected)
    assert sum(row["right"] for row in expected) > sum(
        gap["word_value"] == gap["checked_count"] for gap in checked
    )


def test_shuffles_only_missing_counts_and_partial_sums_under_skew(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    row_id = F.col("id")
    entries = spark.range(150_000, numPartitions=6).select(
        F.when(row_id % 3 == 0, -1).otherwise(F.floor(row_id / 30)).alias("form"),
        F.when(row_id == 0, "header").otherwise("score").alias("entry_kind"),
        (row_id + 5).alias("line_no"),
        F.when(row_id > 0, 1).cast("long").alias("digit"),
        F.lit("").alias("word"),
    )
    imputed = impute_missing_counts(entries, ["form"]).select("final_count", "evidence")
    shuffled = [
        node.metrics["shuffleRecordsWritten"]
        for node in executed_plan_nodes(imputed)
        if node.name == "Exchange"
    ]
    assert shuffled and sum(shuffled) < 50
    assert collect_sorted(imputed, "final_count", "evidence") == [
        (49_999, "arithmetic")
    ]


def test_phrase_with_unreadable_caption_aligns_to_only_remaining_slot(spark):
    rng = random.Random(4)

    def make_header_text():
        captions = (rng.choice([caption] * 3 + ["???"]) for caption in HEADER_CAPTIONS)
        lines = (
            f"{caption} จำนวน {slot} บัตร (x)\n"
            for slot, caption in enumerate(captions, start=1)
        )
        return "".join(line * rng.choice([1] * 8 + [0, 2]) for line in lines)

    texts = [
        "จำนวน 7 คน (x)" * 8,
        "จำนวน 7 คน (x)" * 7,
        "",
        *(make_header_text() for _ in range(200)),
    ]
    aligned = align_header_counts(
        df_from_columns(spark, page=range(len(texts)), prose=texts), by_position=True
    )
    expected = [
        {"page": page} | slot
        for page, text in enumerate(texts)
        for slot in mending.parse_header(text)
    ]
    assert_same_rows(aligned, expected)
    assert [slot["digit"] for slot in expected[:24]] == [7] * 8 + [None] * 16


def test_imputed_counts_are_written_to_csv_files_and_findings(
    spark, data_dir, tables, tmp_path
):
    expected = forms.digitize_forms(tables, mending.header, mending.mended)
    evidence = [
        Counter(
            entry.get("evidence") for entry in form["entries"] if entry["recovered"]
        )
        for form in expected
    ]
    summaries = [
        form | {"derived": counts["arithmetic"]}
        for form, counts in zip(expected, evidence)
    ]
    assert_same_rows(digitize_mended_forms(spark, data_dir, str(tmp_path)), summaries)

    files = {
        file["file_path"]: file["csv_text"].encode("utf-8-sig")
        for form in expected
        for file in form["files"]
    }
    assert read_files(tmp_path / "csv") == files
    recoveries = (
        TableSet(spark, f"{tmp_path}/report")
        .read("findings")
        .where(F.col("finding") == "recovery")
    )
    assert Counter(collect_sorted(recoveries, "evidence")) == sum(evidence, Counter())
