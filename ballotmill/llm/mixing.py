"""Resample a corpus to target token shares using iterative proportional fitting (raking) on DataFrames.

Token counts are aggregated per cell, i.e. per combination of margin values such as source, language and topic. The
cell weights are then scaled to each margin's targets in turn until all margins are satisfied (Deming and
Stephan, 1940). A cell's document sampling rate is its fitted weight divided by its token count.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.llm.skew import join_lookup
from ballotmill.llm.staging import materialize, row_struct
from ballotmill.llm.topics import with_learned_topic
from ballotmill.operators.bloom import semi_join
from ballotmill.operators.grouping import with_group_aggregates
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import checkpoint, new_output_path

CELLS_PER_TASK = 200_000

# An iteration is slow if more than this fraction of the error remains. Shares are floored to prevent underflow.
_SLOW_CONVERGENCE_RATIO = 0.7
_MIN_SHARE = 1e-100


@dataclass(frozen=True)
class Margin:
    """A column or expression and the target token share for each of its values.

    If `weights` is set, shares are proportional to the weights, normalized over the values that have tokens. Unlisted
    values get a zero share, and the key None matches null. Otherwise, shares are proportional to each value's token
    count raised to `exponent`: 1 preserves the natural distribution and 0 makes it uniform.

    Each share is capped at `max_boost` times the value's natural share, and the shares are then renormalized to sum
    to 1. Without this cap, one tiny source limits the size of a mixture sampled without replacement.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0
    max_boost: float = math.inf


class TargetsNotMet(UserWarning):
    """Warning that the margin targets cannot all be satisfied, e.g. when a source has only one language."""


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as a proxy for token count before tokenization. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def estimate_tokens(text: Column | str) -> Column:
    """Estimate one token per four UTF-8 bytes, which also works for text without spaces. Null text counts as 0."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0))


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the first topic with a keyword that occurs in the text. Intended for corpora without topic labels."""
    topic_matches = (
        F.when(reduce(or_, (F.contains(text, F.lit(word)) for word in words)), topic)
        for topic, words in keywords.items()
    )
    return F.coalesce(*topic_matches, F.lit(default))


def compute_sampling_decisions(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    tokens: Column | str,
    identity: Sequence[str] = ("doc_id", "text"),
    token_budget: float | None = None,
    seed: int = 0,
    tolerance: float = 1e-4,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Return each input `row` with its `cell` of margin values, `n_tokens`, sampling `rate` and number of `copies`.

    Without a `token_budget`, the mixture is the largest possible without replacement, so rates are probabilities. With
    a budget, rates may exceed 1: the integer part is the guaranteed number of copies and the fractional part is the
    probability of one more. Sampling hashes `seed` and the `identity` columns, so it is deterministic across retries
    and repartitioning, and duplicate rows get the same decision.

    Null is a regular margin value. Null or negative token counts are treated as 0; such documents are sampled at their
    cell's rate, which is 0 if the entire cell has no tokens. Texts are never truncated. Other columns pass through in
    `row` regardless of their names, and empty input produces empty output.

    Raking runs until all margins are within the relative `tolerance` or the fit stalls. `target_miss` is the maximum
    remaining relative error; a `TargetsNotMet` warning is issued if it exceeds the tolerance.
    """
    keys = [f"value_{i}" for i in range(len(margins))]
    margin_cols = [
        _to_column(margin.value).cast("string").alias(key)
        for key, margin in zip(keys, margins.values())
    ]
    n_tokens = F.greatest(_to_column(tokens).cast("long"), F.lit(0)).alias("n_tokens")
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / float(
        1 << 53
    )
    df = docs.select(
        row_struct(docs), *margin_cols, n_tokens, uniform_draw.alias("draw")
    )

    cells_df = checkpoint(
        df.groupBy(*keys)
        .agg(F.sum("n_tokens").alias("tokens"))
        .where(F.col("tokens") > 0)
    )
    raking = _Raking(
        dict(zip(keys, margins.values())),
        in_one_task=cells_df.count() <= cells_per_task,
    )
    fitted_df, max_error = raking.fit(cells_df, tolerance)
    if max_error > tolerance:
        warnings.warn(
            f"raking has stalled: a target share is missed by {max_error:.2%}",
            TargetsNotMet,
            stacklevel=2,
        )
    rates_df = _compute_sampling_rates(fitted_df, token_budget).select(*keys, "rate")

    df = join_lookup(df, rates_df, keys, "draw").fillna({"rate": 0.0})
    cell = F.struct(
        *(F.col(key).alias(name) for key, name in zip(keys, margins))
    ).alias("cell")
    copies = F.ceil(F.col("rate") - F.col("draw")).cast("int")
    return df.select(
        "row",
        cell,
        "n_tokens",
        "rate",
        copies.alias("copies"),
        F.lit(max_error).alias("target_miss"),
    )


def sample_mixture(
    docs: DataFrame, margins: Mapping[str, Margin], tokens: Column | str, **options
) -> DataFrame:
    """Return the sampled rows with all their columns, each repeated `copies` times.

    `options` are forwarded to `compute_sampling_decisions`, which also defines how null, empty and very long texts
    are handled. Duplicate rows get the same decision, and empty input produces empty output.
    """
    decisions_df = compute_sampling_decisions(docs, margins, tokens, **options)
    return decisions_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _compute_sampling_rates(
    cells_df: DataFrame, token_budget: float | None
) -> DataFrame:
    """Convert fitted shares, which sum to 1, to the expected number of copies per document."""
    share_per_token = F.col("share") / F.col("tokens")
    if token_budget is not None:
        return cells_df.withColumn("rate", share_per_token * token_budget)
    return cells_df.withColumn(
        "rate", share_per_token / cells_df.agg(F.max(share_per_token)).first()[0]
    )


@dataclass(frozen=True)
class _Raking:
    """Fits cell shares to margin targets. Small tables are raked without a shuffle; large ones use salted aggregation."""

    margins: Mapping[str, Margin]
    in_one_task: bool

    def fit(self, cells_df: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
        """Iterate until the fit converges or stalls; return the cells with their fitted `share` and the residual error.

        When a cell's share tends to zero, plain raking can take thousands of iterations. While convergence is steady
        but slow, each iteration therefore applies momentum by extrapolating from the previous one. The extrapolation
        is itself a per-margin scaling, so the fit converges to the same solution.
        """
        cells_df = self._with_targets(cells_df).withColumn("last_share", F.col("share"))
        error, slow_iters = math.inf, 0
        while True:
            cells_df = checkpoint(
                self._sweep(cells_df, momentum=slow_iters / (slow_iters + 3))
            )
            prev_error = error
            error, share_delta = cells_df.agg(
                F.max("error"), F.sum(F.abs(F.col("share") - F.col("last_share")))
            ).first()
            if (
                error is None
                or error <= tolerance
                or (share_delta <= tolerance * min(error, 1.0) and not slow_iters)
            ):
                return cells_df, error or 0.0
            slow_iters = (
                slow_iters + 1
                if _SLOW_CONVERGENCE_RATIO * prev_error
                < error
                < (1 - tolerance) * prev_error
                else 0
            )

    def _with_sum(self, cells_df: DataFrame, key: str, measure: str) -> DataFrame:
        """Add a `total` column with the sum of `measure` over all cells that have the same `key` value."""
        if self.in_one_task:
            return cells_df.coalesce(1).withColumn(
                "total", F.sum(measure).over(Window.partitionBy(key))
            )
        cells_df = checkpoint(cells_df.drop("total").withColumn("group", F.struct(key)))
        return with_group_aggregates(
            cells_df, ["group"], F.struct(*self.margins), {"total": (F.sum, measure)}
        ).drop("group")

    def _with_targets(self, cells_df: DataFrame) -> DataFrame:
        """Filter out cells excluded by a margin's weights and add a target share column for each margin."""
        for key, margin in self.margins.items():
            if margin.weights is not None:
                cells_df = cells_df.where(_lookup_weight(key, margin.weights) > 0)
        cells_df = cells_df.withColumn(
            "share", F.col("tokens") / cells_df.agg(F.sum("tokens")).first()[0]
        )
        capped_targets = {}
        for key, margin in self.margins.items():
            weight = (
                F.pow("total", margin.exponent)
                if margin.weights is None
                else _lookup_weight(key, margin.weights)
            )
            columns = {f"{key}_target": weight, f"{key}_natural": F.col("total")}
            cells_df = self._with_sum(cells_df, key, "share").withColumns(columns)
            capped_targets[f"{key}_target"] = F.least(
                f"{key}_target", margin.max_boost * F.col(f"{key}_natural")
            )
        return self._normalised(
            self._normalised(checkpoint(cells_df)).withColumns(capped_targets)
        )

    def _normalised(self, cells_df: DataFrame) -> DataFrame:
        """Normalize each margin's targets to sum to 1, weighting the cells so that each margin value counts once."""
        weighted_targets = (
            F.col(f"{key}_target") * F.col("share") / F.col(f"{key}_natural")
            for key in self.margins
        )
        totals = cells_df.agg(*map(F.sum, weighted_targets)).first()
        target_cols = (f"{key}_target" for key in self.margins)
        return cells_df.withColumns(
            {
                target: F.col(target) / total
                for target, total in zip(target_cols, totals)
            }
        )

    def _sweep(self, cells_df: DataFrame, momentum: float) -> DataFrame:
        """Scale to each margin in turn, then record the maximum relative error of the earlier margins in `error`."""
        share = F.col("share")
        extrapolated_share = F.greatest(
            share * F.pow(share / F.col("last_share"), momentum), F.lit(_MIN_SHARE)
        )
        cells_df = cells_df.withColumns(
            {"share": extrapolated_share, "last_share": share, "error": F.lit(0.0)}
        )
        target_ratios = {
            key: F.col("total") / F.col(f"{key}_target") for key in self.margins
        }
        for key in target_ratios:
            cells_df = self._with_sum(cells_df, key, "share").withColumn(
                "share", share / target_ratios[key]
            )
        for key in list(target_ratios)[:-1]:
            error = F.greatest("error", F.abs(target_ratios[key] - 1))
            cells_df = self._with_sum(cells_df, key, "share").withColumn("error", error)
        return cells_df


def _lookup_weight(key: str, weights: Mapping[str | None, float]) -> Column:
    non_null_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_col = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(non_null_weights)), F.lit(list(non_null_weights.values()))
        ),
        F.col(key),
    )
    return F.when(F.isnull(key), float(weights.get(None, 0))).otherwise(
        weight_col if non_null_weights else 0.0
    )


def balanced_margins() -> dict[str, Margin]:
    """Return margins that flatten the distribution strongly by source, moderately by language and slightly by topic."""
    return {
        "source": Margin("source", exponent=0.5, max_boost=1.5),
        "lang": Margin("lang", exponent=0.7, max_boost=1.5),
        "topic": Margin("topic", exponent=0.95, max_boost=1.5),
    }


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text", "source", "lang").alias("key")


def compute_balanced_decisions(docs: DataFrame) -> DataFrame:
    """Compute sampling decisions using `balanced_margins`, `estimate_tokens` and topics learned from the documents.

    Texts are read once; each decision's `row` holds the doc_id and a hash `key` instead of the text.
    """
    df = docs.select(
        "doc_id",
        "text",
        "source",
        "lang",
        _row_key(),
        estimate_tokens("text").alias("tokens"),
    )
    return compute_sampling_decisions(
        with_learned_topic(df), balanced_margins(), "tokens", identity=["key"]
    )


def sample_balanced(docs: DataFrame) -> DataFrame:
    """Return the full input rows selected by `compute_balanced_decisions`."""
    sampled_df = (
        compute_balanced_decisions(docs).where(F.col("copies") > 0).select("row.key")
    )
    keys_df = materialize(sampled_df, new_output_path(docs.sparkSession, "drawn"))
    return semi_join(docs.select(_row_key(), row_struct(docs)), keys_df).select("row.*")


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under `balanced_margins` and whether it was sampled."""
    docs = ensure_parallelism(
        spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet")), "doc_id"
    )
    sampling_cols = F.col("rate").alias("probability"), (F.col("copies") > 0).alias(
        "sampled"
    )
    return compute_balanced_decisions(docs).select(
        "row.doc_id", "cell.*", "n_tokens", *sampling_cols, "target_miss"
    )
