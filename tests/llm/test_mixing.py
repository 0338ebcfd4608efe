import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotmill.llm.mixing import (
    Margin,
    TargetsNotMet,
    balanced_margins,
    balanced_mix,
    estimate_tokens,
    keyword_topic,
    sample_mixture,
    compute_sampling_decisions,
    word_count,
)
from ballotmill.llm.topics import with_learned_topic
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import rows_of, collect_sorted

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic string, tokens long"
)
TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.5, "th": 0.5},
    "topic": {"news": 0.3, "law": 0.7},
}
MARGINS = {name: Margin(name, weights) for name, weights in TARGETS.items()}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "unlisted"], [6, 2, 1, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "th"
        topic = "law" if rng.random() < (0.5 if lang == "th" else 0.3) else "news"
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                topic,
                rng.randrange(300 if source == "books" else 100),
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


def shares(decisions, margin, weight_col):
    tokens = Counter()
    for row in decisions:
        tokens[row["cell"][margin]] += row["n_tokens"] * row[weight_col]
    return {value: count / tokens.total() for value, count in tokens.items() if count}


def test_expected_and_sampled_token_shares_match_all_margins(docs):
    result = compute_sampling_decisions(docs, MARGINS, "tokens")
    decisions = rows_of(result)
    assert len(decisions) == 20_000 and max(row["rate"] for row in decisions) == 1
    assert {row["copies"] for row in decisions} == {0, 1}
    for margin, targets in TARGETS.items():
        assert shares(decisions, margin, "rate") == pytest.approx(targets, rel=1e-4)
        assert shares(decisions, margin, "copies") == pytest.approx(targets, abs=0.03)
    assert_no_python_udfs(result)


def test_rates_match_iterative_proportional_fitting(docs):
    decisions = rows_of(
        compute_sampling_decisions(docs, MARGINS, "tokens", tolerance=1e-8)
    )
    tokens = Counter()
    for row in decisions:
        tokens[tuple(row["cell"].values())] += row["n_tokens"]
    weights = {cell: count for cell, count in tokens.items() if cell[0] != "unlisted"}
    for _ in range(200):
        for axis, targets in enumerate(TARGETS.values()):
            totals = {
                value: sum(
                    weight for cell, weight in weights.items() if cell[axis] == value
                )
                for value in targets
            }
            weights = {
                cell: weight * targets[cell[axis]] / totals[cell[axis]]
                for cell, weight in weights.items()
            }
    rates = {cell: weights.get(cell, 0) / count for cell, count in tokens.items()}
    expected = {cell: rate / max(rates.values()) for cell, rate in rates.items()}
    assert {
        tuple(row["cell"].values()): row["rate"] for row in decisions
    } == pytest.approx(expected, rel=1e-6)


@pytest.mark.filterwarnings("error::ballotmill.llm.mixing.TargetsNotMet")
def test_converges_when_plain_fitting_needs_hundreds_of_iterations(spark):
    cells = [("web", "en"), ("web", "th"), ("books", "th")]
    docs = spark.createDataFrame(
        [(n, "", *cell, "news", 5) for n, cell in enumerate(cells)], SCHEMA
    )
    margins = {name: Margin(name, exponent=0) for name in ("source", "lang")}
    decisions = compute_sampling_decisions(docs, margins, "tokens", tolerance=1e-3)
    assert collect_sorted(decisions, "rate") == pytest.approx([0, 1, 1], abs=2e-3)


def test_estimates_tokens_for_text_without_spaces(spark):
    texts = spark.createDataFrame(
        [(1, None), (2, "four"), (3, "ภาษาไทยไม่เว้นวรรค")], DOCUMENTS_SCHEMA
    )
    assert collect_sorted(
        texts.select(estimate_tokens("text").alias("tokens")), "tokens"
    ) == [0, 1, 14]


def test_learned_topics_follow_true_topics_rather_than_language(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(900):
        lang, true_topic = rng.choice(["en", "th", None]), rng.randrange(3)
        words = (
            f"{rng.choice([lang, lang, f'subject{true_topic}-'])}{rng.randrange(12)}"
            for _ in range(150)
        )
        rows.append((doc_id, " ".join(words), lang, true_topic))
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, planted int"
    )
    labelled = with_learned_topic(with_clashing_columns(docs))
    assignments = set(collect_sorted(labelled, "topic", "planted", "lang"))
    assert (
        len({(topic, true_topic) for topic, true_topic, _ in assignments})
        == len({topic for topic, *_ in assignments})
        >= 3
    )
    assert len(assignments) > 2 * len({topic for topic, *_ in assignments})


def test_token_budget_upsamples_underrepresented_documents(docs):
    sampled = collect_sorted(
        sample_mixture(docs, MARGINS, "tokens", token_budget=2_000_000),
        "doc_id",
        "tokens",
    )
    assert sum(tokens for _, tokens in sampled) == pytest.approx(2_000_000, rel=0.02)
    assert max(Counter(sampled).values()) > 1


def test_mixture_is_independent_of_partitioning_and_cells_per_task(docs, settings):
    baseline = collect_sorted(
        sample_mixture(docs, MARGINS, "tokens", tolerance=0.05), "doc_id"
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        collect_sorted(
            sample_mixture(
                docs.repartition(3), MARGINS, "tokens", tolerance=0.05, cells_per_task=1
            ),
            "doc_id",
        )
        == baseline
    )


def test_max_boost_prevents_tiny_source_from_shrinking_mixture(spark):
    docs = spark.createDataFrame(
        [(1, "", "web", "en", "news", 9999), (2, "", "tiny", "en", "news", 1)], SCHEMA
    )
    for margin, rate in (
        (Margin("source", exponent=0), 1 / 9999),
        (Margin("source", exponent=0, max_boost=2), 0.25),
    ):
        assert collect_sorted(
            compute_sampling_decisions(docs, {"source": margin}, "tokens"), "rate"
        ) == pytest.approx([rate, 1], 1e-3)


def test_warns_on_conflicting_margins(spark):
    docs = spark.createDataFrame(
        [(1, "", "web", "en", "news", 5), (2, "", "books", "th", "law", 5)], SCHEMA
    )
    with pytest.warns(TargetsNotMet):
        decisions = compute_sampling_decisions(docs, MARGINS, "tokens")
    assert collect_sorted(decisions, "target_miss") == pytest.approx([0.5] * 2)


def test_sample_shares_are_smoothed_by_margin_exponents(spark, sample_dir):
    decisions = [
        row | {"cell": row, "once": 1}
        for row in rows_of(balanced_mix(spark, sample_dir))
    ]
    for name, margin in balanced_margins().items():
        weights = {
            value: share**margin.exponent
            for value, share in shares(decisions, name, "once").items()
        }
        targets = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert len(targets) > 2 and shares(
            decisions, name, "probability"
        ) == pytest.approx(targets, rel=1e-3)


def test_preserves_edge_case_rows_and_schema(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA)
    ).select("*", F.lit(None).cast("string").alias("source"))
    margins = {
        "source": Margin("source"),
        "topic": Margin(keyword_topic("text", {"counted": ["one", "two"]})),
    }
    sampled = sample_mixture(docs, margins, word_count("text"))
    assert sampled.dtypes == docs.dtypes and collect_sorted(
        sampled, "doc_id", "text"
    ) == collect_sorted(docs, "doc_id", "text")


def test_empty_input_and_invalid_token_counts(spark):
    assert sample_mixture(
        spark.createDataFrame([], SCHEMA), MARGINS, "tokens"
    ).isEmpty()
    docs = spark.createDataFrame(
        [(1, "", "web", "en", "law", None), (2, "", "web", "en", "law", -4)], SCHEMA
    )
    assert (
        collect_sorted(
            compute_sampling_decisions(docs, MARGINS, "tokens"),
            "n_tokens",
            "rate",
            "copies",
        )
        == [(0, 0.0, 0)] * 2
    )
