"""Tests for benchmark decontamination. All documents and benchmark items are synthetic."""

import math
import random
import re
from fractions import Fraction

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from ballotmill.llm import decontamination
from ballotmill.llm.decontamination import (
    BENCHMARK_OVERLAPS_SQL,
    Decontaminator,
    benchmark_overlaps,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    edge_case_rows,
    random_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXT = st.lists(st.sampled_from(["a ", "b ", "A, ", "é\n", "c-"]), max_size=14).map(
    "".join
)
TEXTS = st.lists(TEXT, min_size=1, max_size=6)


def tokenize(text):
    return tuple(word.encode().lower() for word in WORD.findall(text or ""))


def brute_force_overlap(text, items, min_words=10, min_coverage=1):
    """Compute the overlap by comparing every n-gram of every benchmark item at every position in the text."""
    words = tokenize(text)
    offsets = [word.span() for word in WORD.finditer(text or "")]
    hits = set()
    matched_items = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(min_words, math.ceil(min_coverage * len(item_words)))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            hits.update(range(start, start + size))
            matched_items.add("" if item_id is None else str(item_id))
    runs = zip(
        sorted(n for n in hits if n - 1 not in hits),
        sorted(n for n in hits if n + 1 not in hits),
    )
    spans = [
        (first, last - first + 1, offsets[first][0], offsets[last][1])
        for first, last in runs
    ]
    return {
        "n_words": len(words),
        "n_hit": len(hits),
        "spans": spans,
        "items": sorted(matched_items),
    }


def assert_matches_brute_force(spark, docs, items, **options):
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = rows_of(
        Decontaminator(**options).overlaps(
            with_clashing_columns(docs_df), with_clashing_columns(benchmark_df)
        )
    )
    actual = [
        row | {"spans": [tuple(span.values()) for span in row["spans"]]}
        for row in actual
    ]
    expected = [
        {"doc_id": doc_id} | brute_force_overlap(text, items) for doc_id, text in docs
    ]
    assert collect_sorted(actual, *expected[0]) == collect_sorted(
        expected, *expected[0]
    )


@hypothesis.settings(deadline=None, max_examples=400)
@hypothesis.given(TEXTS, TEXTS, st.integers(1, 6), st.booleans())
def test_suffix_automaton_matches_brute_force(texts, items, min_words, half_coverage):
    coverage = Fraction(1, 1 + half_coverage)
    table = pa.table(
        {
            "shard": [0] * len(items),
            "item": list(map(str, range(len(items)))),
            "text": items,
        }
    )
    automaton = decontamination._SuffixAutomaton(
        decontamination._build_automaton(table, min_words, coverage), min_words
    )
    for text, scan_result in zip(
        texts, automaton.scan(pa.array(texts), pa.nulls(len(texts))).to_pylist()
    ):
        expected = brute_force_overlap(
            text, list(enumerate(items)), min_words, coverage
        )
        matches = scan_result["found"] or {"spans": [], "items": []}
        assert (scan_result["n_words"], matches["items"]) == (
            expected["n_words"],
            expected["items"],
        )
        assert [tuple(span.values()) for span in matches["spans"]] == expected["spans"]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 900])
def test_edge_case_rows_and_sharded_benchmarks(spark, settings, shard_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    long_doc_words = EDGE_CASE_TEXTS[-1].split()
    items = [
        (
            item_id,
            " ".join(long_doc_words[59_900 + 7 * item_id :][: rng.randrange(5, 30)]),
        )
        for item_id in range(14)
    ]
    items += [
        items[0],
        (2, "TWO words"),
        (None, "no id"),
        (20, None),
        (21, " ... "),
        (22, "中文 🙂👩‍👩‍👧 é"),
        (23, "É"),
    ]
    assert_matches_brute_force(spark, edge_case_rows(), items, shard_bytes=shard_bytes)


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item = random_text("item", 12)
    texts = [
        f"é {random_text(1, 20)}: “ {item.upper()} ” and so on.",
        f"see {item}",
        " ".join(item.split()[:9]),
        None,
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    )
    benchmark_df = spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    cleaned_df = Decontaminator().cleaned(docs_df, benchmark_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (0, f"é {random_text(1, 20)}: “  ” and so on."),
        (2, texts[2]),
        (3, None),
    ]
    assert collect_sorted(
        Decontaminator(min_coverage=0.75).cleaned(docs_df, benchmark_df), "doc_id"
    ) == [0, 3]
    assert collect_sorted(
        Decontaminator().overlaps(docs_df, benchmark_df), "longest_match"
    ) == [0, 0, 12, 12]


def test_documents_are_scanned_once_and_not_shuffled(spark, capsys):
    docs_df = spark.createDataFrame([(1, "a")], DOCUMENTS_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    Decontaminator().cleaned(docs_df, benchmark_df).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_benchmark_and_empty_documents(spark):
    assert_matches_brute_force(spark, edge_case_rows(), [])
    empty_docs_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert (
        Decontaminator()
        .overlaps(empty_docs_df, spark.createDataFrame([(1, "a")], ITEMS_SCHEMA))
        .isEmpty()
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(BENCHMARK_OVERLAPS_SQL, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_overlaps(spark, sample_dir), expected)
