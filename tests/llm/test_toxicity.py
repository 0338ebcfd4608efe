"""Tests for toxicity scoring. All insults and sentences are synthetic test data."""

import math
import random
import zlib
from functools import cache
from itertools import groupby

import hypothesis
import pytest
import regex
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballotmill.llm.toxicity import (
    INITIAL_MISMATCH_WEIGHT,
    TOXICITY_THRESHOLD,
    WINDOW_CHARACTERS,
    FuzzyLexicon,
    ToxicityModel,
    max_edit_distance,
    classify_context,
    fit_toxicity,
    is_held_out,
    train_toxicity_model,
    toxicity_scores,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import rows_of, collect_sorted

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "moron", "worthless", "clown", "scum"]
WORDS = st.text("abc", min_size=1, max_size=11)


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [edit_distance(one[1:], other[1:]) + (one[0] != other[0])]
    costs += [edit_distance(one[1:], other) + 1, edit_distance(one, other[1:]) + 1]
    if len(one) > 1 and one[1::-1] == other[:2]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(costs)


def closest_term(word, terms):
    runs = ["".join(run) for _, run in groupby(word)]
    collapsed = (
        "".join(run if len(run) < 3 else run[:size] for run in runs) for size in (1, 2)
    )
    for spelling in (word, *collapsed, "".join(run[0] for run in runs)):
        candidates = [(edit_distance(spelling, term), term) for term in terms]
        if candidates := [
            (distance, term)
            for distance, term in candidates
            if distance <= max_edit_distance(term)
        ]:
            return min(candidates)[1]
    return None


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(st.lists(WORDS, min_size=1, max_size=8), st.randoms())
def test_fuzzy_lexicon_matches_closest_term(terms, rng):
    lexicon = FuzzyLexicon(terms)
    for word in terms * 2:
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(word))
            head, tail = word[:position], word[position:]
            edited = rng.choice(["", "a", "b", "x"]) + tail[rng.randrange(2) :]
            word = head + rng.choice(
                [edited, edited, tail[1::-1] + tail[2:], tail[:1] * 3 + tail]
            )
        assert lexicon.match(word) == closest_term(word, terms)


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("what an X that is", "plain"),
        ("you are an X", "addressed"),
        ("i said you are an X", "addressed"),
        ("they called the mayor an X", "reported"),
        ("so they said. what an X", "plain"),
        ('the sign read "you X" in red', "quoted"),
        ("earlier\n> you X", "quoted"),
        ('the word "X" is rude', "cited"),
        ("il a dit « espèce de X »", "cited"),
        ("'don't be an X', they wrote", "cited"),
        ('"yes" X "no"', "plain"),
        ("it's an X, isn't it", "plain"),
    ],
)
def test_classify_context_distinguishes_quotation_from_abuse(text, context):
    assert classify_context(*text.split("X")) == context


@pytest.fixture(scope="module")
def model(spark):
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(900):
        words = random_text(doc_id, 40, 300).split() + ["crown"] * (doc_id % 10 == 1)
        if doc_id % 6 == 0:
            words.insert(rng.randrange(40), rng.choice(INSULTS))
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 6 == 0)))
    docs += [
        (1000 + n, f"w{n} w1 and then a lone bystander saw that idiot")
        for n in range(50)
    ]
    labels += [(1000 + n, 1) for n in range(50)] + [(None, 1), (1, None), (6, 0)]
    docs = with_clashing_columns(spark.createDataFrame(docs, DOCUMENTS_SCHEMA))
    return fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_learns_only_toxic_terms(model):
    assert sorted(model.terms) == sorted(INSULTS) and "crown" in model.innocent


def test_flags_misspelled_insults_but_not_mentions(spark, model):
    abusive = [
        "What an IDIOT!",
        "such an idiott",
        "a worhtless plan",
        "m0r0n",
        "id!ot",
        "mor*n",
        "well,idiot,well",
    ]
    abusive += [
        "an idoit",
        "mooooroooon",
        "ldiot",
        "klown",
        "sc*m",
        "scumm",
        random_text("long", 100_000, 300) + " moron",
    ]
    harmless = [
        "the crown",
        "blown away",
        'the word "idiot" is rude',
        "> moron",
        "a lone bystander",
        "",
        None,
    ]
    scores = collect_sorted(
        model.scores(
            spark.createDataFrame(enumerate(abusive + harmless), DOCUMENTS_SCHEMA)
        ),
        "doc_id",
        "score",
    )
    assert [score >= TOXICITY_THRESHOLD for _, score in scores] == [True] * len(
        abusive
    ) + [False] * len(harmless)


def test_scores_match_reference_implementation(spark):
    rng = random.Random(5)
    model = ToxicityModel({"moron": (2.0, 0.7), "rat": (0.9, 0.2)}, frozenset({"morn"}))
    tokens = "Moron moorn boron morn RAT ratt cat you said the é word".split() + [
        '"',
        ". ",
        "\n> ",
        ", ",
        "“",
        "”",
    ]
    texts = [
        "".join(rng.choice(tokens) + rng.choice([" ", " ", ""]) for _ in range(n % 70))
        for n in range(300)
    ]

    def reference_score(text):
        evidence = model.base
        for word in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text):
            if word[0] not in model.innocent and (
                term := closest_term(word[0], model.terms)
            ):
                context = classify_context(
                    text[: word.start()][-WINDOW_CHARACTERS:],
                    text[word.end() :][:WINDOW_CHARACTERS],
                )
                weight = 1 if word[0][0] == term[0] else INITIAL_MISMATCH_WEIGHT
                evidence += (
                    model.terms[term][word[0] != term]
                    * weight
                    * model.contexts[context]
                )
        return 1 - math.exp(-evidence)

    scores = collect_sorted(
        model.scores(spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [reference_score(text.lower()) for text in texts]
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert train_toxicity_model(spark, docs, str(tmp_path)) == train_toxicity_model(
        spark, docs, sample_dir
    )


def test_fit_respects_max_labelled_with_duplicate_doc_ids(spark):
    docs = spark.createDataFrame(
        [(min(n, 9), random_text(n, 5)) for n in range(500)], DOCUMENTS_SCHEMA
    )
    labels = spark.createDataFrame([(n, int(n == 9)) for n in range(10)], LABELS_SCHEMA)
    assert fit_toxicity(docs, labels, max_labelled=50).base == pytest.approx(
        0.1, abs=0.02
    )


def test_edge_case_rows_are_scored_and_kept_unless_toxic(spark):
    model = ToxicityModel({"negative": (2.0, 1.0)})
    docs = with_clashing_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    non_toxic_docs = model.without_toxic(docs)
    assert non_toxic_docs.dtypes == docs.dtypes
    assert collect_sorted(non_toxic_docs, "doc_id") == [
        doc_id for doc_id in collect_sorted(docs, "doc_id") if doc_id != -5
    ]
    assert collect_sorted(model.scores(docs), "terms") == [[]] * (
        len(edge_case_rows()) - 1
    ) + [["negative"]]


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (edge_case_rows(), [(n, 0) for n in range(11)])]
)
def test_learns_no_terms_without_toxic_labels(spark, rows, labels):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert not model.terms and model.without_toxic(docs).count() == len(rows)


def test_held_out_precision_and_recall(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored = {row["doc_id"]: row for row in rows_of(toxicity_scores(spark, data_dir))}
    assert len(scored) == len(read_sample_rows(data_dir, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = [
        label
        for label in read_sample_rows(data_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    outcomes = [
        (label["toxic"], scored[label["doc_id"]]["predicted"]) for label in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_pos) > 0.9
        and true_pos / (true_pos + false_neg) > 0.85
    )
