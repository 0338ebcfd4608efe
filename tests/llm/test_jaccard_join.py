import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from ballotmill.llm.jaccard_join import (
    JACCARD_GROUPS_SQL,
    JaccardJoin,
    _Search,
    build_document_profiles,
    jaccard_groups,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    components,
    edge_case_rows,
    random_text,
    min_non_null,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, collect_sorted


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, threshold):
    sets, threshold = [shingles(text, width) for _, text in rows], Fraction(
        str(threshold)
    )
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(rows)), 2)
    }
    similarity = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return sets, {
        pair: value for pair, value in similarity.items() if value >= threshold
    }


def make_near_duplicates(seed):
    """Generate rows by applying small edits to a few base texts, so many pairs fall just above or below any threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(f"{seed} {base_index}", rng.choice([3, 12, 40, 90]), 40).split()
        for base_index in range(8)
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = [
                f"W{rng.randrange(40)}"
            ] * rng.randrange(2)
        texts.append(words)
    return [(1000 - index, " ".join(words)) for index, words in enumerate(texts)]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jaccard_groups(spark, sample_dir),
        run_duckdb_query(JACCARD_GROUPS_SQL, sample_dir),
    )


@pytest.mark.parametrize(
    ("width", "threshold", "orders"), [(4, 0.85, 3), (2, 0.6, 4), (5, 1, 1)]
)
def test_groups_match_brute_force(spark, settings, width, threshold, orders):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        }
    )
    rows = make_near_duplicates(width) + edge_case_rows()
    sets, edges = brute_force(rows, width, threshold)
    expected = [
        {
            "doc_id": row[0],
            "n_shingles": len(shingle_set),
            "component_id": min_non_null(rows[member][0] for member in group),
        }
        for row, shingle_set, group in zip(rows, sets, components(len(rows), edges))
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert_same_rows(JaccardJoin(width, threshold, orders).groups(docs), expected)


def test_pairs_include_all_matches_between_distinct_shingle_sets(spark):
    rows = make_near_duplicates(9)
    edges, members = JaccardJoin(3, 0.8).pairs(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    set_by_doc_id = dict(collect_sorted(members, "doc_id", "set_number"))
    expected = brute_force(rows, 3, 0.8)[1]
    assert Fraction(4, 5) in expected.values()
    expected = {
        (*sorted(set_by_doc_id[rows[index][0]] for index in pair), float(value))
        for pair, value in expected.items()
    }
    assert all((a == b) == (value == 1) for a, b, value in expected)
    assert collect_sorted(edges, "a", "b", "similarity") == sorted(
        edge for edge in expected if edge[2] < 1
    )


def test_extra_prefix_orderings_prune_candidates_without_false_negatives(spark):
    rows = make_near_duplicates(4)
    profiles = build_document_profiles(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "doc_id",
        "text",
        2,
        Fraction(9, 10),
        3,
    )
    prefixes = {
        row["id"]: [set(prefix) for prefix in (row["prefix"], *row["other_prefixes"])]
        for row in rows_of(profiles)
    }
    prefix_overlaps = {
        (a, b): [
            bool(x & y)
            for x, y in zip(prefixes[rows[a][0]], prefixes[rows[b][0]], strict=True)
        ]
        for a, b in combinations(range(len(rows)), 2)
    }
    candidates = {pair for pair, overlaps in prefix_overlaps.items() if all(overlaps)}
    assert (
        brute_force(rows, 2, 0.9)[1].keys()
        <= candidates
        < {pair for pair, overlaps in prefix_overlaps.items() if overlaps[0]}
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs that each pass stores for verification."""
    counts, original_verified = [], _Search.verified

    def count_and_verify(search, pairs):
        counts.append(pairs.distinct().count())
        return original_verified(search, pairs)

    monkeypatch.setattr(_Search, "verified", count_and_verify)
    return counts


def test_documents_that_only_share_paragraphs_are_not_stored_as_candidates(
    spark, compared
):
    rng = random.Random(6)
    paragraphs = [random_text(seed, 60) for seed in range(60)]
    texts = ["\n".join(rng.sample(paragraphs, 12)) for _ in range(1000)]
    texts += [f"{text} {paragraphs[0]}" for text in texts[:5]]
    edges, _ = JaccardJoin().pairs(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    )
    assert compared == [edges.count()] == [5]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, compared):
    words = random_text("base", 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]]))
        for n in range(1500)
    ]
    groups = JaccardJoin().groups(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert collect_sorted(groups, "component_id") == [0] * 1500
    assert sum(compared) < 10 * 1500


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text("kept", 100)
    rows = [(7, text), (3, text + " more"), (3, text + " more"), (None, text)]
    rows += [(3, "other"), (9, ""), (9, ""), (8, None)]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduplicated = JaccardJoin().one_per_group(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (3, "other"),
        (3, text + " more"),
        (8, None),
        (9, ""),
        (9, ""),
    ]


def test_empty_input(spark):
    assert (
        JaccardJoin()
        .one_per_group(spark.createDataFrame([], DOCUMENTS_SCHEMA))
        .isEmpty()
    )
