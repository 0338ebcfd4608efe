"""Test that incremental load cost scales with new data and that load reports need no extra scans."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotmill.jobs.loading import (
    load_new_files,
    reload_edited_files,
    report_ingest_runs,
)
from ballotmill.jobs.tally_files import select_new_files
from ballotmill.operators.bloom import apply_bloom_filter, semi_join
from ballotmill.schemas import STORE_TABLES
from ballotmill.sources.file_tree import PackedFiles
from ballotmill.sources.store import Store
from tests.plain import loader
from tests.support import (
    assert_same_rows,
    at_minute,
    executed_plan_nodes,
    make_df,
    collect_sorted,
)
from tests.test_store import UNIT_FILES


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).select(F.col("id").cast("string").alias("name"), "id")
    filtered = apply_bloom_filter(df, df.where(F.col("id") % 4 == 0).select("name"))
    matches, false_positives = filtered.select(
        F.count_if(F.col("id") % 4 == 0), F.count_if(F.col("id") % 4 > 0)
    ).first()
    assert matches == 50_000 and false_positives < 0.003 * 150_000


@pytest.mark.parametrize("keys", [0, 3000])
def test_semi_join_is_exact_even_when_bloom_filter_is_saturated(spark, settings, keys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_sorted(
        semi_join(spark.range(-50, 5000), spark.range(keys), max_bytes=64), "id"
    ) == list(range(keys))


def test_rerun_shuffles_only_new_file_content(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = F.format_string("a/%d.csv", "id")
    mtime = F.timestamp_seconds(F.col("id") % 1000)
    archive = (
        spark.range(20_000)
        .select(path, mtime, F.lit(b"made up"))
        .toDF("file_path", "modified_at", "content")
    )
    archive.write.parquet(f"{tmp_path}/archive")
    ledger = (
        spark.range(20_000)
        .where(F.col("id") % 200 != 7)
        .select(F.format_string("%d.csv", "id").alias("filename"))
    )

    selection = select_new_files(spark.read.parquet(f"{tmp_path}/archive"), ledger)
    assert (
        selection.wanted,
        selection.passed_over,
        len(selection.files.collect()),
    ) == (100, 19_900, 100)
    nodes = executed_plan_nodes(selection.files)
    shuffles = [
        node for node in nodes if node.name == "Exchange" and "content" in node.columns
    ]
    assert 100 <= sum(node.metrics["shuffleRecordsWritten"] for node in shuffles) < 200
    assert any(
        re.search(r"GreaterThanOrEqual\(modified_at", node.text) for node in nodes
    )


def test_load_reports_counts_without_extra_scans(spark, tmp_path, monkeypatch):
    files = make_df(
        spark,
        "tally_files",
        [(path, at_minute(0), text.encode()) for path, text in UNIT_FILES.items()],
    )
    store = Store(spark, str(tmp_path))
    captured_columns = []
    original_first = type(files).first
    assert reload_edited_files(store, PackedFiles(files)).loaded_files == 0
    assert not any(load_new_files(store, PackedFiles(files.limit(0))).files.values())
    load_new_files(store, PackedFiles(files))
    renamed = files.withColumn("file_path", F.regexp_replace("file_path", "_1_", "_2_"))
    monkeypatch.setattr(
        type(files),
        "first",
        lambda df: captured_columns.append(df.columns) or original_first(df),
    )
    report = load_new_files(store, PackedFiles(files.union(renamed)))
    assert (
        report.rows == dict(zip(STORE_TABLES, (1, 0, 0, 1, 3, 3)))
        and report.files["known"] == 3
    )
    assert all(
        column.startswith("sum(") for columns in captured_columns for column in columns
    )


def test_each_ingest_run_records_a_report(spark, data_dir, tables):
    store, expected = loader.Store(tables), []
    for run_no in (1, 2):
        classified = loader.classify_files(
            tables["tally_files"], store["processed_files"]
        )
        before, outcomes = {name: len(rows) for name, rows in store.items()}, Counter(
            f["outcome"] for f in classified
        )
        reasons = Counter(
            loader.failure_reason(file)
            for file in classified
            if file["outcome"] == "failed"
        )
        sections = {
            "files": {
                name: outcomes[name]
                for name in "ignored known bad_name failed duplicate loaded".split()
            },
            "failures": {
                name: reasons[name]
                for name in ("unreadable", "missing_column", "overflow")
            },
            "rows": {
                name: len(rows) - before[name]
                for name, rows in store.load(tables["tally_files"]).items()
            },
        }
        for section, counts in sections.items():
            expected += [
                {"run_no": run_no, "section": section, "item": k, "amount": n}
                for k, n in counts.items()
            ]
    assert_same_rows(report_ingest_runs(spark, data_dir), expected)
