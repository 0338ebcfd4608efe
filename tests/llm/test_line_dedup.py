import random

import pytest
from pyspark.sql import functions as F

from ballotmill.llm.line_dedup import (
    LINE_DEDUPLICATED_TEXTS_SQL,
    line_deduplicated_texts,
    remove_repeated_lines,
    find_repeated_spans,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    edge_case_rows,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, executed_plan_nodes, collect_sorted


def brute_force(rows, window_lines):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank, removed = [
            index for index, line in enumerate(lines) if line.strip()
        ], set()
        for indices in zip(*(non_blank[offset:] for offset in range(window_lines))):
            window = tuple(lines[index] for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield {"doc_id": doc_id, "text": remaining_text, "removed_lines": len(removed)}


def test_sample_matches_reference_sql(spark, sample_dir):
    result = line_deduplicated_texts(spark, sample_dir)
    assert_same_rows(result, run_duckdb_query(LINE_DEDUPLICATED_TEXTS_SQL, sample_dir))
    assert_no_python_udfs(result)


def test_merges_overlapping_windows_and_keeps_first_occurrences(spark):
    texts = [
        "a b c d",
        "x a b c d y b c d",
        "a b",
        "a b c",
        "b a c",
        "k k k k k",
        "a  b c z",
    ]
    docs = spark.createDataFrame(
        [(n, text.replace(" ", "\n")) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    remaining_texts = [
        text.replace("\n", " ")
        for _, text in collect_sorted(remove_repeated_lines(docs), "doc_id", "text")
    ]
    assert remaining_texts == ["a b c d", "x y", "a b", "", "b a c", "k", "z"]
    spans = collect_sorted(find_repeated_spans(docs), "id", "first_line", "last_line")
    assert spans == [(1, 1, 4), (1, 6, 8), (3, 0, 2), (5, 1, 4), (6, 0, 3)]


@pytest.mark.parametrize("width", [1, 3])
def test_random_lines_match_brute_force(spark, settings, width):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(width)
    lines = ["", " ", "a", "a ", "a\r", "b", "ab", "é", *map(str, range(6))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(200)]
    rows += [(200 + n, f"own {n}\nshared\nby\nmany") for n in range(100)]
    rows.append((300, "\n".join(str(n % 20_000) for n in range(50_000))))
    result = remove_repeated_lines(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), window_lines=width
    )
    assert_same_rows(result, list(brute_force(rows, width)))


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        remove_repeated_lines(docs), docs.select("*", F.lit(0).alias("removed_lines"))
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "x\ny\nz"),
        (None, "x\ny\nz"),
        (3, "p\nq\nr\n1"),
        (3, "p\nq\nr\n2"),
    ]
    removed = collect_sorted(
        remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        "doc_id",
        "removed_lines",
    )
    assert removed == [(None, 0), (1, 0), (1, 0), (2, 3), (3, 0), (3, 3)]


def test_removes_lines_from_every_copy_of_heavily_duplicated_row(spark):
    rows = [(1, "a\nb\nc\nd")] + [(2, "x\na\nb\nc\nd\ny\nb\nc\nd")] * 3000
    result = remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert (
        collect_sorted(result, "text", "removed_lines")
        == [("a\nb\nc\nd", 0)] + [("x\ny", 7)] * 3000
    )


def test_shuffles_only_texts_with_lines_to_remove(spark):
    rows = [
        (n, f"own {n}\n" + ("shared\nby\nmany" if n % 50 == 0 else f"{n}\nalone"))
        for n in range(5000)
    ]
    result = remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    (shuffle,) = (
        node
        for node in executed_plan_nodes(result)
        if node.name == "Exchange" and "row" in node.columns
    )
    assert 99 <= shuffle.metrics["shuffleRecordsWritten"] < 150
    assert_same_rows(result, list(brute_force(rows, 3)))


def test_duplicate_rows_are_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(6000, numPartitions=16).select(
        F.least("id", F.lit(1)).alias("doc_id"), F.lit("a\nb\nc")
    )
    result = remove_repeated_lines(docs.toDF("doc_id", "text")).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = collect_sorted(
        result.where(F.col("text") == "").groupBy("task").count(), "count"
    )
    assert sum(partition_sizes) == 5999 and max(partition_sizes) < 3000


def test_empty_input(spark):
    assert remove_repeated_lines(spark.createDataFrame([], DOCUMENTS_SCHEMA)).isEmpty()
