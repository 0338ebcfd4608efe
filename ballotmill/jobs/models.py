"""Models of misread counts, fitted on `form_entries`, and of voting patterns, fitted on the store."""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.election import SELECT_ALL, Election, Selection
from ballotmill.functions.numbers import (
    DIGITS,
    FINAL_ONE,
    MAX_EDITS,
    MILLION,
    POWERS,
    TERM_VALUES,
    TWENTY,
    ZERO,
    numeral_of,
    sum_numeral_terms,
    value_of,
)
from ballotmill.functions.text import (
    THAI,
    build_longest_match_pattern,
    string_array_literal,
)
from ballotmill.jobs.validation import (
    FORM_KEY,
    checked_entries,
    misspelled,
    with_form_verdict,
)
from ballotmill.operators.grouping import (
    first_per_group,
    sum_by_key,
    with_group_aggregates,
)
from ballotmill.operators.joining import (
    join_facts,
    join_skewed_rows,
    join_aggregated_lookup,
)
from ballotmill.operators.totals import (
    aggregate_votes_by_line,
    join_ballot_lines,
    join_parties,
)
from ballotmill.schemas import SCHEMAS
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.store import open_election
from ballotmill.sources.table_set import TableSet
from ballotmill.sources.workspace import checkpoint, new_output_path
from ballotmill.vocabulary import CONST, CONSTITUENCY, DOMESTIC, LIST

# Cross-fitting by form: each entry is scored using only labels from other folds, to avoid label leakage.

NUM_FOLDS = 5


def with_fold(entries: DataFrame) -> DataFrame:
    """Add a `fold` column by hashing the form key, so all entries of a form share a fold."""
    return entries.withColumn("fold", F.pmod(F.xxhash64(*FORM_KEY), F.lit(NUM_FOLDS)))


# Misread risk model: predict which readable digits are wrong, trained on manually checked forms.
#
# The model is a probability tree over a few features of the entry and its form. A node's risk is its misread
# rate, smoothed toward its parent's risk when it has few examples (an m-estimate). Training is a single
# aggregation, and each fold's model is obtained by subtracting that fold's counts from the totals.

PRIOR_RISK, PRIOR_EXAMPLES = 0.02, 10


def _split_features() -> dict[str, Column]:
    """Return the tree's split features, root first. Across all folds there are at most 5 * 4 * 2^6 leaves."""
    digit = F.col("digit")
    word_value = F.col("word_value")
    total = F.col("total")
    valid = F.col("valid")
    is_header = F.col("entry_kind") == "header"
    header_ok = F.col("header_ok")
    word_agreement = (
        F.when(word_value == digit, "same")
        .when(word_value != digit, "other")
        .when(F.col("corrected") != "", "garbled")
        .otherwise("nothing")
    )
    discrepancies = F.abs(total - valid), F.abs(F.col("expected_valid") - valid)
    return {
        "word_says": word_agreement,
        "own_part_adds_up": F.when(is_header, header_ok).otherwise(total == valid),
        "is_header": is_header,
        "other_part_adds_up": F.when(is_header, total == valid).otherwise(header_ok),
        "word_closes_gap": F.abs(digit - word_value)
        .isin(*discrepancies)
        .eqNullSafe(True),
        "too_large": digit
        > F.when(is_header, 2 * F.least("eligible", "allocated")).otherwise(valid),
        "is_zero": digit == 0,
    }


def _out_of_fold_sum(count: str, node: list[str]) -> Column:
    return F.sum(count).over(Window.partitionBy(*node)) - F.sum(count).over(
        Window.partitionBy(*node, "fold")
    )


def predict_misread_risk(checked_df: DataFrame) -> DataFrame:
    """Return the predicted `risk` and `misread` label (null if unchecked) for each entry with a readable `digit`."""
    features = _split_features()
    readable_df = with_fold(with_form_verdict(checked_df)).where(
        F.col("digit").isNotNull()
    )
    examples_df = readable_df.withColumns(
        {"misread": F.col("checked_count") != F.col("digit"), **features}
    )
    examples_df = checkpoint(
        examples_df.select("entry_id", "digit", "misread", "fold", *features)
    )

    risk = F.lit(PRIOR_RISK)
    for depth in range(1, len(features) + 1):
        node = list(features)[:depth]
        risk = (_out_of_fold_sum("wrong", node) + PRIOR_EXAMPLES * risk) / (
            _out_of_fold_sum("seen", node) + PRIOR_EXAMPLES
        )
    leaf_key = ["fold", *features]
    leaf_counts_df = examples_df.groupBy(*leaf_key).agg(
        F.count("misread").alias("seen"), F.count_if("misread").alias("wrong")
    )
    scored_df = examples_df.join(
        F.broadcast(leaf_counts_df.select(*leaf_key, risk.alias("risk"))), leaf_key
    )
    return scored_df.select("entry_id", "digit", "misread", "risk")


def risk_quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the checked entries: entry count, misread count and ROC AUC."""
    by_risk = scored.where(F.col("misread").isNotNull()).groupBy("risk")
    by_risk = by_risk.agg(
        F.count_if("misread").alias("wrong"),
        F.count_if(~F.col("misread")).alias("right"),
    )

    def accumulate_pairs(acc: Column, bucket: Column) -> Column:
        pairs = acc.pairs + bucket.wrong * (acc.right_below + bucket.right / 2)
        return F.struct(
            (acc.right_below + bucket.right).alias("right_below"), pairs.alias("pairs")
        )

    # There is at most one risk value per leaf, so the whole ROC curve fits in a small array.
    risk_buckets = F.sort_array(F.collect_list(F.struct("risk", "wrong", "right")))
    initial_state = F.struct(F.lit(0.0).alias("right_below"), F.lit(0.0).alias("pairs"))
    concordant_pairs = F.aggregate(risk_buckets, initial_state, accumulate_pairs).pairs
    return by_risk.select(
        F.coalesce(F.sum(F.col("wrong") + F.col("right")), F.lit(0)).alias(
            "checked_entries"
        ),
        F.coalesce(F.sum("wrong"), F.lit(0)).alias("misread_entries"),
        F.try_divide(
            concordant_pairs, F.sum("wrong").cast("double") * F.sum("right")
        ).alias("held_out_auc"),
    )


# Word value model: predict the value of a misspelled number word, trained on manually checked forms.
#
# Each word is tokenized into numeral syllables and the unrecognized fragments between them. A checked word that
# differs from its true numeral in exactly one fragment yields a replacement for that fragment: a syllable, or
# the empty string, as for a trailing "votes". These repairs are then applied to unchecked words. A fragment not
# seen in training falls back to the nearest syllable by edit distance.

# Syllables needed for polling unit counts, ordered by how many numerals contain them, followed by the rest.
_TEN, _HUNDRED, _THOUSAND = POWERS[1:4]
_COMMON_SYLLABLES = (
    _TEN,
    _HUNDRED,
    ZERO,
    *DIGITS,
    TWENTY.removesuffix(_TEN),
    FINAL_ONE,
    _THOUSAND,
)
_SYLLABLES = (*_COMMON_SYLLABLES, *POWERS[4:], MILLION)

# Tokens are keyed by a hash of their word, since a word with runaway repetition can be very long.
_WORD_KEY = ("word_id", "fold")


def _tokenize_misspellings(words_df: DataFrame) -> DataFrame:
    """Explode each misspelling into one row per token (`piece`), with its index `at` in `pieces`. Keeps only Thai text."""
    syllable_pattern = build_longest_match_pattern(_SYLLABLES)
    thai_text = F.regexp_replace("misspelling", f"[^{THAI}]", "")
    tokens = F.regexp_extract_all(
        thai_text, F.lit(f"{syllable_pattern}|(?:(?!{syllable_pattern}).)++"), 0
    )
    exploded_df = words_df.withColumn("pieces", tokens).select(
        "*", F.posexplode("pieces").alias("at", "piece")
    )
    return exploded_df.withColumn(
        "is_fragment",
        ~F.array_contains(string_array_literal(_SYLLABLES), F.col("piece")),
    )


def _learn_repairs(labelled_df: DataFrame) -> DataFrame:
    """Return the most frequent `repair` for each fold and fragment, using checked entries from the other folds."""
    examples_df = (
        _tokenize_misspellings(
            labelled_df.withColumn("truth", numeral_of("checked_count"))
        )
        .where(F.col("is_fragment") & (F.size("pieces") <= F.length("truth")))
        .select(
            "*",
            F.array_join(F.slice("pieces", 1, F.col("at")), "").alias("head"),
            F.array_join(
                F.slice("pieces", F.col("at") + 2, F.size("pieces")), ""
            ).alias("tail"),
        )
        .select(
            "*",
            F.substr(
                "truth",
                F.length("head") + 1,
                F.length("truth") - F.length(F.concat("head", "tail")),
            ).alias("repair"),
        )
        .where(F.concat("head", "repair", "tail") == F.col("truth"))
        .select(
            "piece",
            "repair",
            "entries",
            F.explode(
                F.array_remove(
                    F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold")
                )
            ).alias("fold"),
        )
    )
    repair_counts_df = sum_by_key(examples_df, ["fold", "piece", "repair"], ["entries"])
    return first_per_group(
        repair_counts_df, ["fold", "piece"], [F.desc("entries"), "repair"]
    ).drop("entries")


def _find_nearest_syllable(fragment: Column) -> Column:
    """Return the nearest syllable within MAX_EDITS, or an empty string. Prefix matches cost an extra 0.5 edits."""

    def score_syllable(syllable: Column, rank: Column) -> Column:
        prefix = F.left(fragment, F.length(syllable))
        edit_distance = F.least(
            F.levenshtein(fragment, syllable), F.levenshtein(prefix, syllable) + 0.5
        )
        return F.struct(
            edit_distance,
            rank,
            F.when(edit_distance <= MAX_EDITS, syllable).otherwise("").alias("repair"),
        )

    return F.array_min(
        F.transform(string_array_literal(_COMMON_SYLLABLES), score_syllable)
    ).repair


def _parse_numeral_lenient(column: str) -> Column:
    """Parse a numeral, falling back to the sum of its distinct terms if the repaired text is still invalid."""
    terms = F.array_distinct(
        F.regexp_extract_all(column, F.lit(build_longest_match_pattern(TERM_VALUES)), 0)
    )
    return F.coalesce(
        value_of(column), F.when(F.size(terms) > 0, sum_numeral_terms(terms))
    )


def _apply_repairs(words_df: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the `word` for each `word_id` and fold, with every fragment replaced by its repair."""
    tokens_df = _tokenize_misspellings(words_df).drop("misspelling", "pieces")
    fragments_df = tokens_df.where(F.col("is_fragment")).join(
        repairs, ["fold", "piece"], "left"
    )
    repaired_df = fragments_df.withColumn(
        "piece", F.coalesce("repair", _find_nearest_syllable(F.col("piece")))
    )
    word = F.array_join(
        F.sort_array(F.collect_list(F.struct("at", "piece")))["piece"], ""
    ).alias("word")
    return (
        tokens_df.where(~F.col("is_fragment"))
        .unionByName(repaired_df, allowMissingColumns=True)
        .groupBy(*_WORD_KEY)
        .agg(word)
    )


def predict_word_values(entries: DataFrame) -> DataFrame:
    """Return each misspelled entry's `misspelling`, `checked_count` and the count `predicted` from the word alone."""
    columns = ("entry_id", "misspelling", "checked_count")
    misspelled_df = with_fold(misspelled(entries)).withColumn(
        "word_id", F.md5("misspelling")
    )
    misspelled_df = checkpoint(misspelled_df.select(*columns, *_WORD_KEY))
    labelled_groups = misspelled_df.where(F.col("checked_count").isNotNull()).groupBy(
        "misspelling", "fold", "checked_count"
    )
    repairs_df = checkpoint(
        _learn_repairs(labelled_groups.agg(F.count("*").alias("entries")))
    )
    words_df = _apply_repairs(
        misspelled_df.select("misspelling", *_WORD_KEY).distinct(), repairs_df
    )
    predictions_df = words_df.select(
        *_WORD_KEY, _parse_numeral_lenient("word").alias("predicted")
    )
    return join_aggregated_lookup(misspelled_df, predictions_df, _WORD_KEY).select(
        *columns, "predicted"
    )


def word_value_quality(predicted: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of the checked entries. Null predictions count as incorrect."""
    return predicted.where(F.col("checked_count").isNotNull()).select(
        F.count("*").alias("checked_entries"),
        F.avg(F.col("predicted").eqNullSafe(F.col("checked_count")).cast("int")).alias(
            "held_out_accuracy"
        ),
    )


# K-means clustering of polling units by their party-list vote shares.
#
# A single k-means run often converges to a poor local optimum, and MLlib does not accept initial centroids, so
# each restart there would cost many passes over the data. Here many k-means++ initializations (Arthur and
# Vassilvitskii, 2007) share every pass. Initialization, updates and cost evaluation all use the full dataset,
# and the worse half of the runs is pruned every few passes (successive halving).

STARTS, PASSES_PER_HALVING = 24, 3

# Lloyd's algorithm stops once at most this fraction of the units changes cluster.
CONVERGENCE_THRESHOLD = 0.002


def build_unit_profiles(election: Election) -> DataFrame:
    """Return total votes and a `shares` vector (one element per party) for each location with positive list votes."""
    election = election.where(LIST).positive_votes()
    party_votes_df = join_parties(
        election, aggregate_votes_by_line(election, ["lid"], gather_by=["lid"])
    )
    units_df = party_votes_df.groupBy("lid").agg(
        F.sum("votes").alias("votes"),
        F.map_from_entries(F.collect_list(F.struct("pid", "votes"))).alias("by_party"),
    )
    party_ids = election.parties.agg(F.sort_array(F.collect_list("pid"))).scalar()
    shares = F.transform(
        "pids",
        lambda pid: F.coalesce(F.col("by_party")[pid], F.lit(0)) / F.col("votes"),
    )
    return units_df.withColumn("pids", party_ids).select(
        "lid", "votes", shares.alias("shares")
    )


@dataclass(frozen=True)
class _KMeansRun:
    """State of one k-means run. Units are assigned to the nearest of `centres`; `means` are the next centroids."""

    centres: np.ndarray
    means: np.ndarray
    cost: float = np.inf
    settled: bool = False


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 5, seed: int = 0, starts: int = STARTS
) -> DataFrame:
    """Assign each profile a `cluster_no` and its squared `distance` to that cluster's mean.

    All clusters are non-empty; fewer than `num_clusters` are returned only if there are fewer distinct profiles.
    Iterates until the best run converges, which Lloyd's algorithm guarantees.
    """
    profiles_df = checkpoint(profiles_df)
    if (first_row := profiles_df.first()) is None:
        return profiles_df.select(
            "lid", "votes", F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )

    random_cols = (
        F.xxhash64("lid", F.lit(seed), F.lit(draw_index)) for draw_index in count()
    )
    initial_centres = _fill_missing_centers(
        profiles_df,
        [np.empty((0, len(first_row.shares)))] * starts,
        num_clusters,
        random_cols,
    )
    runs = [_KMeansRun(centres, centres) for centres in initial_centres]
    for iteration in count(1):
        active_runs = [run for run in runs if not run.settled]
        runs = [run for run in runs if run.settled] + _run_lloyd_iteration(
            profiles_df, active_runs, random_cols
        )
        runs.sort(key=lambda run: run.cost)
        if iteration % PASSES_PER_HALVING == 0:
            del runs[(len(runs) + 1) // 2 :]
        if all(run.settled for run in runs):
            schema = "lid string, votes bigint, cluster_no int, distance double"
            return profiles_df.mapInArrow(
                partial(_assign_clusters, runs[0].centres, runs[0].means), schema
            )


def _fill_missing_centers(
    profiles_df: DataFrame,
    starts: list[np.ndarray],
    num_clusters: int,
    random_cols: Iterator[Column],
) -> list[np.ndarray]:
    """Complete each centroid set by sampling profiles in proportion to their squared distance from it (k-means++)."""
    starts = list(starts)
    while incomplete_starts := {
        start_id: centres
        for start_id, centres in enumerate(starts)
        if len(centres) < num_clusters
    }:
        random_bits = F.transform(
            F.lit(list(incomplete_starts)),
            lambda start_id: F.xxhash64(next(random_cols), start_id),
        ).alias("luck")
        candidates_df = profiles_df.select("shares", random_bits)
        candidates_df = candidates_df.mapInArrow(
            partial(_sample_by_squared_distance, incomplete_starts),
            "start bigint, time double, shares array<double>",
        )
        if not (
            sampled_rows := candidates_df.groupBy("start")
            .agg(F.min_by("shares", "time"))
            .collect()
        ):
            break
        for start_id, shares in sampled_rows:
            starts[start_id] = np.vstack([starts[start_id], shares])
    return starts


def _sample_by_squared_distance(
    starts: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one weighted sample per batch and start: the smallest exponential key, with squared distance as the rate."""
    for batch in batches:
        points = _shares(batch)
        random_bits = (
            batch["luck"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(batch.num_rows, -1)
        )
        for (start_id, centres), start_bits in zip(starts.items(), random_bits.T):
            weights = (
                _min_squared_distances(points, centres)
                if len(centres)
                else np.ones(len(points))
            )
            if len(nonzero_indices := np.flatnonzero(weights)):
                sample_keys = (
                    -np.log(((start_bits[nonzero_indices] >> 11) + 0.5) / 2**53)
                    / weights[nonzero_indices]
                )
                sampled_point = points[nonzero_indices[sample_keys.argmin()]]
                yield pa.record_batch(
                    {
                        "start": [start_id],
                        "time": [sample_keys.min()],
                        "shares": [sampled_point],
                    }
                )


def _run_lloyd_iteration(
    profiles_df: DataFrame, runs: list[_KMeansRun], random_cols: Iterator[Column]
) -> list[_KMeansRun]:
    """Run one Lloyd iteration for all runs in a single pass. Empty clusters are reseeded with a sampled centroid."""
    partial_sums_df = profiles_df.select("shares").mapInArrow(
        partial(_compute_partial_cluster_sums, runs), "cell bigint, amount double"
    )
    stats = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("cell")["amount"]
        .to_numpy()
    )
    updated_runs = []
    for run, run_stats in zip(runs, stats.reshape(len(runs), -1)):
        (num_reassigned, cost), cluster_sums = run_stats[:2], run_stats[2:].reshape(
            len(run.means), -1
        )
        non_empty_sums = cluster_sums[cluster_sums[:, 0] > 0]
        means = non_empty_sums[:, 1:] / non_empty_sums[:, :1]
        if run.cost < np.inf and (
            num_reassigned <= CONVERGENCE_THRESHOLD * cluster_sums[:, 0].sum()
            or cost >= run.cost
        ):
            updated_runs.append(_KMeansRun(run.centres, run.means, cost, settled=True))
        elif len(means) < len(run.means):
            (means,) = _fill_missing_centers(
                profiles_df, [means], len(run.means), random_cols
            )
            updated_runs.append(_KMeansRun(means, means))
        else:
            updated_runs.append(_KMeansRun(run.means, means, cost))
    return updated_runs


def _shares(batch: pa.RecordBatch) -> np.ndarray:
    return batch["shares"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _compute_partial_cluster_sums(
    runs: list[_KMeansRun], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's statistics for each run's means: reassignment count, cost, and each cluster's size and sum."""

    def compute_run_stats(points: np.ndarray, run: _KMeansRun) -> np.ndarray:
        assignments = _find_nearest_center(points, run.means)
        one_hot = np.eye(len(run.means))[assignments]
        totals = (
            np.sum(assignments != _find_nearest_center(points, run.centres)),
            np.square(points - run.means[assignments]).sum(),
        )
        return np.append(
            totals, np.column_stack([one_hot.sum(axis=0), one_hot.T @ points])
        )

    stats = np.ravel(
        sum(
            (
                np.array([compute_run_stats(points, run) for run in runs])
                for points in map(_shares, batches)
            ),
            0.0,
        )
    )
    yield pa.record_batch({"cell": np.arange(len(stats)), "amount": stats})


def _assign_clusters(
    centres: np.ndarray, means: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _shares(batch)
        assignments = _find_nearest_center(points, centres).astype(np.int32)
        squared_distances = np.square(points - means[assignments]).sum(axis=1)
        yield pa.record_batch(
            {
                "lid": batch["lid"],
                "votes": batch["votes"],
                "cluster_no": assignments,
                "distance": squared_distances,
            }
        )


def _find_nearest_center(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points - centres[_find_nearest_center(points, centres)]).sum(
        axis=1
    )


# Turnout regression on a unit's constituency and size, with outlier detection.

MIN_DEVIATION = 1e-6


def fit_turnout(
    election: Election, ballot: str = LIST, z_threshold: float = 3
) -> DataFrame:
    """Return the turnout `rate`, `expected` rate and `outlier` flag for each plausible domestic ballot_stats row.

    Fits least squares with a fixed effect per constituency and a single slope on the log of eligible voters.
    Centring both variables on their constituency means eliminates the fixed effects, however many there are,
    so the fit needs only three aggregates.
    """
    domestic = election.where(ballot, location_type=[DOMESTIC])
    turnout_df = domestic.ballot_stats.where(
        F.col("voters_turnout").between(1, F.col("total_voters"))
    ).select(
        "stat_id",
        "location_key",
        (F.col("voters_turnout") / F.col("total_voters")).alias("rate"),
        F.ln("total_voters").alias("log_size"),
    )
    constituencies_df = domestic.locations.select(
        F.col("lid").alias("location_key"), *CONSTITUENCY
    )
    turnout_df = join_skewed_rows(
        turnout_df, constituencies_df, "location_key", "stat_id"
    )
    aggregates = {
        "rows": (F.sum, F.lit(1)),
        "rate_sum": (F.sum, "rate"),
        "size_sum": (F.sum, "log_size"),
        "smallest": (F.min, "log_size"),
        "largest": (F.max, "log_size"),
    }
    centred_df = with_group_aggregates(
        turnout_df, CONSTITUENCY, F.shiftright("stat_id", 10), aggregates
    ).select(
        "stat_id",
        "location_key",
        "rate",
        F.when(F.col("smallest") == F.col("largest"), 0)
        .otherwise(F.col("log_size") - F.col("size_sum") / F.col("rows"))
        .alias("x"),
        (F.col("rate") - F.col("rate_sum") / F.col("rows")).alias("y"),
    )
    centred_df = checkpoint(centred_df)
    x, y = F.col("x"), F.col("y")
    var_x, cov_xy, var_y = (
        mean or 0.0
        for mean in centred_df.agg(F.avg(x * x), F.avg(x * y), F.avg(y * y)).first()
    )
    slope = cov_xy / var_x if var_x else 0.0
    outlier_threshold = max(
        z_threshold * max(var_y - slope * cov_xy, 0.0) ** 0.5, MIN_DEVIATION
    )
    residual = F.col("y") - slope * F.col("x")
    prediction_cols = {
        "expected": F.col("rate") - residual,
        "outlier": F.abs(residual) > outlier_threshold,
    }
    return centred_df.withColumns(prediction_cols).drop("x", "y")


# Vote transfers: an ecological regression of how each party's list voters split their constituency votes.
#
# Ballots are secret, but the same voters cast both at every unit. For each constituency, the model finds the
# shares (non-negative and summing to 1 per party) that best predict the units' candidate results from their list
# results (Goodman's regression, weighted by unit size). The shares are regularized toward the constituency's
# overall result, so a party too small to provide any signal defaults to that result. Like any inference from
# aggregates, this assumes that a party's voters behave alike across the units of a constituency.
#
# The fit needs only a parties x (parties + candidates) moment matrix. Each task computes a partial sum over its
# own partition, so a constituency's units never have to be collected in one place.

# Strength of the prior toward the overall result, expressed as a number of directly observed voters per party.
PRIOR_VOTERS = 10.0
TOLERANCE = 1e-6

_UNIT_BATCH_SIZE = 5000
_MOMENTS_SCHEMA = "province string, area string, pids array<string>, cids array<string>, moments array<double>"
_SHARES_SCHEMA = "province string, area string, pid bigint, cid string, units bigint, list_votes bigint, share double"


def estimate_vote_transfers(election: Election) -> DataFrame:
    """Estimate the `share` of each party's `list_votes` that went to each candidate, per constituency.

    Only the `units` with positive votes on both ballots are used.
    """
    unit_key = [*CONSTITUENCY, "lid"]
    line_votes_df = join_ballot_lines(
        election,
        aggregate_votes_by_line(election.positive_votes(), unit_key, gather_by=["lid"]),
    )
    vote_maps = (
        F.map_from_entries(
            F.collect_list(
                F.when(F.col("election_type") == ballot, F.struct("line", "votes"))
            )
        ).alias(name)
        for name, ballot in (("pids", LIST), ("cids", CONST))
    )
    units_df = (
        line_votes_df.groupBy(*unit_key)
        .agg(*vote_maps)
        .where((F.size("pids") > 0) & (F.size("cids") > 0))
    )

    # Range partitioning keeps a constituency's units contiguous while letting a large one span many tasks.
    moments_df = (
        checkpoint(units_df)
        .orderBy(*unit_key)
        .mapInArrow(_compute_partial_moments, f"{_MOMENTS_SCHEMA}, units bigint")
    )
    shares_df = moments_df.groupBy(*CONSTITUENCY).applyInPandas(
        _fit_constituency, _SHARES_SCHEMA
    )
    return (
        join_facts(
            shares_df,
            election.candidates.select("cid", F.col("name").alias("candidate")),
            ["cid"],
        )
        .join(election.parties.select("pid", F.col("name").alias("party")), "pid")
        .select(
            *CONSTITUENCY,
            "pid",
            "party",
            "cid",
            "candidate",
            "units",
            "list_votes",
            "share",
        )
        .withColumn("estimated_votes", F.col("share") * F.col("list_votes"))
    )


def _build_share_matrix(
    results: list[list[tuple[str, int]]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted line IDs, per-unit vote totals and units x lines share matrix for one ballot."""
    line_ids, votes = zip(*(line for result in results for line in result))
    line_ids, col_indices = np.unique(line_ids, return_inverse=True)
    matrix = np.zeros((len(results), len(line_ids)))
    matrix[np.repeat(np.arange(len(results)), list(map(len, results))), col_indices] = (
        votes
    )
    totals = matrix.sum(axis=1, keepdims=True)
    return line_ids, totals, matrix / totals


def _compute_moments(units: tuple[dict, ...]) -> dict:
    pids, voters, x = _build_share_matrix([unit["pids"] for unit in units])
    cids, _, y = _build_share_matrix([unit["cids"] for unit in units])
    return {
        "pids": pids,
        "cids": cids,
        "moments": (voters * x).T @ np.hstack([x, y]),
        "units": len(units),
    }


def _added(parts: Iterable[dict]) -> dict:
    """Sum partial moment matrices, aligning them on the union of their party and candidate IDs."""
    parts = list(parts)
    pids, cids = (
        np.unique(np.concatenate([part[id_field] for part in parts]))
        for id_field in ("pids", "cids")
    )
    total = np.zeros((len(pids), len(pids) + len(cids)))
    for part in parts:
        row_indices = np.searchsorted(pids, part["pids"])
        col_indices = np.concatenate(
            [row_indices, len(pids) + np.searchsorted(cids, part["cids"])]
        )
        total[np.ix_(row_indices, col_indices)] += part["moments"].reshape(
            len(row_indices), -1
        )
    return {
        "pids": pids,
        "cids": cids,
        "moments": total.ravel(),
        "units": sum(part["units"] for part in parts),
    }


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    units = (unit for batch in batches for unit in batch.to_pylist())
    for constituency, constituency_units in groupby(units, itemgetter(*CONSTITUENCY)):
        moments = _added(
            map(_compute_moments, batched(constituency_units, _UNIT_BATCH_SIZE))
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(CONSTITUENCY, constituency)) | moments]
        )


def _fit_constituency(parts: pd.DataFrame) -> pd.DataFrame:
    pids, cids, moments, num_units = _added(parts.to_dict("records")).values()
    xtx, xty = np.hsplit(moments.reshape(len(pids), -1), [len(pids)])
    return pd.DataFrame(
        {
            **{level: parts[level].iloc[0] for level in CONSTITUENCY},
            "pid": np.repeat(pids.astype(np.int64), len(cids)),
            "cid": np.tile(cids, len(pids)),
            "units": num_units,
            "list_votes": np.repeat(
                np.rint(xtx.sum(axis=1)).astype(np.int64), len(cids)
            ),
            "share": _solve_least_squares_shares(xtx, xty).ravel(),
        }
    )


def _solve_least_squares_shares(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve for the shares using accelerated projected gradient descent with adaptive restart.

    Each row sum of `xtx` bounds that party's curvature and sets its step size. The prior makes the problem
    strongly convex, so convergence is guaranteed and there is no iteration limit.
    """
    prior_shares = xty.sum(axis=0) / xty.sum()
    xtx = xtx + PRIOR_VOTERS * np.eye(len(xtx))
    xty = xty + PRIOR_VOTERS * prior_shares
    curvature = xtx.sum(axis=1, keepdims=True)
    shares = lookahead = np.tile(prior_shares, (len(xtx), 1))
    momentum_steps = 0
    while True:
        prev_shares = shares
        shares = _project_onto_simplex(lookahead - (xtx @ lookahead - xty) / curvature)
        if np.abs(shares - lookahead).max() < TOLERANCE:
            return shares
        should_restart = (
            np.vdot(curvature * (lookahead - shares), shares - prev_shares) > 0
        )
        momentum_steps = 0 if should_restart else momentum_steps + 1
        lookahead = shares + momentum_steps / (momentum_steps + 3) * (
            shares - prev_shares
        )


def _project_onto_simplex(rows: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative elements that sum to 1)."""
    thresholds = (np.cumsum(-np.sort(-rows), axis=1) - 1) / np.arange(
        1, rows.shape[1] + 1
    )
    return np.maximum(rows - thresholds.max(axis=1, keepdims=True), 0)


# Job entry points.

log = logging.getLogger(__name__)


def _publish_predictions(
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
) -> DataFrame:
    """Write the predictions and their evaluation metrics on held-out forms, and log the metrics."""
    spark = predictions_df.sparkSession
    out_dir = out_dir or new_output_path(spark, "model")
    output_tables = TableSet(spark, out_dir).begin()
    predictions_df = output_tables.replace("predictions", predictions_df)
    metrics = output_tables.replace("quality", evaluate(predictions_df)).first()
    output_tables.commit()
    log.info("predictions in %s: %s", out_dir, metrics.asDict())
    return predictions_df


def predict_misread_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each readable digit was misread, to prioritize manual review."""
    return _publish_predictions(
        predict_misread_risk(checked_entries(spark, data_dir)), risk_quality, out_dir
    )


def learn_word_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the most likely count for each misspelled number word."""
    raw_entries_df = spark.read.schema(SCHEMAS["form_entries"]).parquet(
        escape_glob(f"{data_dir}/form_entries.parquet")
    )
    predictions_df = predict_word_values(raw_entries_df)
    return _publish_predictions(predictions_df, word_value_quality, out_dir)


def cluster_unit_profiles(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Group polling units into five clusters by their party-list vote shares."""
    return cluster_profiles(
        build_unit_profiles(open_election(spark, data_dir, selection))
    )


def turnout_outliers(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare each unit's turnout with the rate expected for its constituency and size, and flag outliers."""
    return fit_turnout(open_election(spark, data_dir, selection))


def vote_transfer_estimate(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Estimate how each party's list voters split their constituency votes among the candidates."""
    return estimate_vote_transfers(open_election(spark, data_dir, selection))


PLANS = (
    predict_misread_entries,
    learn_word_values,
    cluster_unit_profiles,
    turnout_outliers,
    vote_transfer_estimate,
)
