"""Tests for source divergence. All documents defined here are synthetic test data."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ballotmill.llm.source_divergence import (
    SOURCE_DIVERGENCES_SQL,
    SourceProfiles,
    source_divergences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, run_duckdb_query, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted

SCHEMA = "text string, lang string, source string"


def shares(counts, vocabulary):
    total = sum(counts[term] for term in vocabulary) + len(vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def rank_items(lang, source, values):
    sorted_items = sorted(values.items(), key=lambda pair: (-pair[1], pair[0].encode()))
    return [
        (lang, source, item, value, rank)
        for rank, (item, value) in enumerate(sorted_items, start=1)
    ]


def reference_divergence(rows, top):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    pairs = []
    terms = []
    for text, lang, source in rows:
        doc_terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(doc_terms)
        doc_freqs[lang or ""].update(set(doc_terms))
    for lang, by_source in counts.items():
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]
        lang_shares = shares(sum(by_source.values(), Counter()), vocabulary)
        profiles = {
            source: shares(term_counts, vocabulary)
            for source, term_counts in by_source.items()
        }
        for source, p in profiles.items():
            others = [(other, q) for other, q in profiles.items() if other != source]
            pairs += rank_items(
                lang,
                source,
                {
                    o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                    for o, q in others
                },
            )
            overrepresented = [
                term
                for term in vocabulary
                if by_source[source][term] and p[term] > lang_shares[term]
            ]
            terms += rank_items(
                lang,
                source,
                {
                    t: (p[t] - lang_shares[t]) ** 2 // lang_shares[t]
                    for t in overrepresented
                },
            )[:top]
    return sorted(pairs), sorted(terms)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = [a + b for a in "abcdÉéｚ𝒜" for b in "XYZxyz"]

    def make_text(source):
        return "".join(
            rng.choice(words[3 * source :][:25]) + rng.choice(" 1_\n")
            for _ in range(rng.randrange(30))
        )

    sources = rng.choices(range(9), [10, *[1] * 8], k=150)
    rows = [
        (make_text(source), rng.choice(["en", "th", None]), f"s{source}")
        for source in sources
    ]
    rows += [
        (text, "", source)
        for text in EDGE_CASE_TEXTS
        for source in (None, "", *["twin", "other twin"] * 2)
    ]
    return rows + [
        ("rare", "xx", "a"),
        (None, "xx", "b"),
        ("123", "en", "silent"),
        *[("so so", "alone", "a")] * 3,
    ]


@pytest.mark.parametrize(
    ("sources_per_block", "terms_per_block"), [(32, 16_384), (4, 5), (1, 2)]
)
def test_divergences_match_reference_for_any_block_size(
    spark, settings, rows, sources_per_block, terms_per_block
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": (
                "-1" if sources_per_block == 4 else "10m"
            )
        }
    )
    profiles = SourceProfiles.of(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    pairs = profiles.pairs(sources_per_block, terms_per_block)
    terms = profiles.terms(top=4)
    assert (
        collect_sorted(pairs, *pairs.columns),
        collect_sorted(terms, *terms.columns),
    ) == reference_divergence(rows, top=4)


def test_large_counts_do_not_overflow_when_scaled(spark):
    counts = {"a": Counter(x=3 * 10**13 + 1, y=7), "b": Counter(x=5, y=10**10)}
    lang_counts = sum(counts.values(), Counter())
    profiles = SourceProfiles(
        spark.createDataFrame(
            [
                ("en", source, term, term_counts[term], lang_counts[term])
                for source, term_counts in counts.items()
                for term in term_counts
            ],
            "lang string, source string, term string, occurrences long, lang_occurrences long",
        ),
        spark.createDataFrame(
            [
                ("en", source, counts[source].total(), n, 2, lang_counts.total(), 2)
                for n, source in enumerate(counts)
            ],
            "lang string, source string, total long, number int, sources long, lang_total long, vocabulary long",
        ),
        smoothing=1,
    )
    a, b = (shares(term_counts, "xy") for term_counts in counts.values())
    expected = [
        sum((p[term] - q[term]) ** 2 // q[term] for term in "xy")
        for p, q in ((a, b), (b, a))
    ]
    assert collect_sorted(profiles.pairs(), "source", "divergence") == list(
        zip("ab", expected)
    )


def test_empty_input(spark):
    profiles = SourceProfiles.of(spark.createDataFrame([], SCHEMA))
    assert profiles.pairs().isEmpty() and profiles.terms().isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        source_divergences(spark, sample_dir),
        run_duckdb_query(SOURCE_DIVERGENCES_SQL, sample_dir),
    )
