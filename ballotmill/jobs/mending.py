"""Impute counts with unreadable digits from their spelled-out words and their form's sum constraints.

Reads `form_entries`. Readable digits are never changed. Each imputed count records the first `evidence` that applies:

    word             the Thai text exactly matches a numeral
    nearest_numeral  the text has a unique nearest numeral
    arithmetic       the form's sum constraints allow only one value

Any other count is left for manual review, even if piecewise spelling correction suggests a value. A constraint used
to impute a count holds by construction, so it is no longer an independent check when validating that form.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.numbers import numeral_of
from ballotmill.jobs.validation import (
    FORM_KEY,
    check_entries,
    form_entries,
    match_nearest_numerals,
    with_parsed_digits,
)
from ballotmill.operators.bloom import apply_bloom_filter
from ballotmill.operators.joining import join_aggregated_lookup
from ballotmill.operators.shaping import with_pushdown_barrier
from ballotmill.sources.workspace import checkpoint
from ballotmill.vocabulary import HEADER_SLOTS

# Constraints that a valid form satisfies, as (count, addends) pairs. `total` is the sum of the scores.
SUM_CONSTRAINTS = (
    ("used", ("valid", "invalid", "blank")),
    ("allocated", ("used", "remaining")),
    ("turnout", ("used",)),
    ("valid", ("total",)),
)

ARITHMETIC = "arithmetic"


def _impute_from_words(gaps: DataFrame) -> DataFrame:
    """Set `final_count` and `evidence` on checked entries whose word matches a numeral unambiguously."""
    matched = match_nearest_numerals(gaps.withColumnRenamed("word_value", "piecewise"))
    is_unambiguous = ~F.col("ambiguous")
    column_updates = {
        "final_count": F.when(is_unambiguous, F.col("word_value")),
        "evidence": F.when(F.col("distance") == 0, "word").when(
            is_unambiguous, "nearest_numeral"
        ),
        "word_value": F.col("piecewise"),
    }
    return matched.withColumns(column_updates).select(*gaps.columns, "evidence")


def _solve_sum_constraints(counts: Column, min_total: Column) -> Column:
    """Fill each null in a struct of form counts when all constraints where it is the only unknown agree on a value.

    Negative values are never imputed. Each pass that fills a count resolves a constraint, so the number of
    constraints bounds the number of passes.
    """

    def infer_count(current_counts: Column, name: str) -> Column:
        candidates = []
        for sum_name, addends in SUM_CONSTRAINTS:
            other_addends_sum = sum(
                (current_counts[addend] for addend in addends if addend != name),
                F.lit(0),
            )
            if name in (sum_name, *addends):
                candidates.append(
                    other_addends_sum
                    if name == sum_name
                    else current_counts[sum_name] - other_addends_sum
                )
        if not candidates:
            return current_counts[name]
        min_candidate = F.array_min(F.array(*candidates))
        max_candidate = F.array_max(F.array(*candidates))
        is_feasible = min_candidate >= (min_total if name == "total" else 0)
        return F.coalesce(
            current_counts[name],
            F.when((min_candidate == max_candidate) & is_feasible, min_candidate),
        )

    def propagate_constraints(current_counts: Column, _: Column) -> Column:
        return F.struct(
            *(
                infer_count(current_counts, name).alias(name)
                for name in (*HEADER_SLOTS, "total")
            )
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(len(SUM_CONSTRAINTS))), counts, propagate_constraints
    )


def infer_counts(entries: DataFrame, keys: Sequence[str] = FORM_KEY) -> DataFrame:
    """Return one row per form with the eight header `slots` and missing score (`open_score`) implied by `final_count`.

    An inferred value is null if the constraints are underdetermined or conflict. Multiple missing scores are inferred
    only when the remainder is zero. A slot with no row is treated as missing; duplicate slots use the maximum value.
    """
    count = F.col("final_count")
    is_score = F.col("entry_kind") == "score"
    is_header = F.col("entry_kind") == "header"
    forms = entries.groupBy(*keys).agg(
        *(
            F.max(F.when(is_header & (F.col("line_no") == line_no), count)).alias(name)
            for name, line_no in HEADER_SLOTS.items()
        ),
        F.sum(F.when(is_score, count)).alias("read_total"),
        F.count_if(is_score & count.isNull()).alias("open_scores"),
    )
    total = F.when(F.col("open_scores") == 0, F.col("read_total")).alias("total")
    read_total = F.coalesce("read_total", F.lit(0))
    forms = with_pushdown_barrier(
        forms.withColumn(
            "solved", _solve_sum_constraints(F.struct(*HEADER_SLOTS, total), read_total)
        ),
        "solved",
    )
    remainder = F.col("solved.total") - read_total
    return forms.select(
        *keys,
        F.array(*(F.col("solved")[name] for name in HEADER_SLOTS)).alias("slots"),
        F.when((F.col("open_scores") == 1) | (remainder == 0), remainder).alias(
            "open_score"
        ),
    )


def impute_missing_counts(
    entries: DataFrame, keys: Sequence[str] = FORM_KEY
) -> DataFrame:
    """Return `check_entries` rows for entries with a null `digit`, imputed where there is `evidence` and null otherwise.

    The entries are scanned twice. Readable entries are Bloom-filtered to forms that may have a missing count and then
    aggregated map-side, so shuffle size scales with the number of missing counts rather than with table or form size.
    """
    gaps = checkpoint(
        _impute_from_words(check_entries(entries.where(F.isnull("digit"))))
    )
    line_keys = [*keys, "entry_kind", "line_no"]
    candidate_entries = apply_bloom_filter(
        entries, gaps.where(F.isnull("evidence")).select(*keys)
    )
    readable = candidate_entries.where(F.isnotnull("digit")).select(*line_keys, "digit")
    forms = infer_counts(gaps.select(*line_keys, "final_count").union(readable), keys)

    entry_kind = F.col("entry_kind")
    line_no = F.col("line_no")
    is_header_slot = (entry_kind == "header") & line_no.between(1, len(HEADER_SLOTS))
    inferred_count = F.when(
        is_header_slot, F.get("slots", (line_no - 1).cast("int"))
    ).when(entry_kind == "score", F.col("open_score"))
    column_updates = {
        "final_count": F.coalesce("final_count", inferred_count),
        "evidence": F.coalesce(
            "evidence", F.when(inferred_count.isNotNull(), ARITHMETIC)
        ),
    }
    imputed = join_aggregated_lookup(gaps, forms, keys).withColumns(column_updates)
    imputed = with_pushdown_barrier(
        imputed.select(gaps.columns), "final_count", "evidence"
    )
    return imputed.withColumns(
        {
            "recovered": F.isnotnull("evidence"),
            "expected_word": numeral_of("final_count"),
        }
    )


def repair_entries(entries: DataFrame, keys: Sequence[str] = FORM_KEY) -> DataFrame:
    """Run `check_entries` on a stored table, using `impute_missing_counts` for entries with a null `digit`."""
    readable = check_entries(entries.where(F.isnotnull("digit")))
    return readable.unionByName(
        impute_missing_counts(entries, keys), allowMissingColumns=True
    )


def fill_unreadable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with unreadable digits, the count imputed from its word or form's sums, and the evidence."""
    entries = with_parsed_digits(form_entries(spark, data_dir))
    counts = entries.select(
        "entry_id", *FORM_KEY, "entry_kind", "line_no", "digit", "word"
    )
    return impute_missing_counts(counts).select("entry_id", "final_count", "evidence")


def gap_filling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed entries per evidence type, and how many match or differ from the manually verified count."""
    entries = with_parsed_digits(form_entries(spark, data_dir))
    imputed = impute_missing_counts(
        entries.select(
            *FORM_KEY, "entry_kind", "line_no", "digit", "word", "checked_count"
        )
    )
    is_correct = F.col("final_count") == F.col("checked_count")
    return imputed.groupBy(F.coalesce("evidence", F.lit("none")).alias("evidence")).agg(
        F.count("*").alias("entries"),
        F.count_if(is_correct).alias("right"),
        F.count_if(~is_correct).alias("wrong"),
    )


PLANS = (fill_unreadable_counts, gap_filling_accuracy)
