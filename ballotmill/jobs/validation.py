"""Validate the counts extracted from forms, report entries that need review, and export the counts as CSV files.

Reads `form_entries`. Each report is published in a single commit, so jobs are safe to rerun.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill import vocabulary as V
from ballotmill.functions.alignment import nearest_numeral
from ballotmill.functions.formats import BOM, RECORD_END, escape_csv_field
from ballotmill.functions.numbers import (
    parse_form_count,
    corrected_spelling,
    digit_fragments,
    is_misspelling,
    numeral_of,
    strip_brackets,
    value_of,
)
from ballotmill.functions.text import (
    THAI,
    parse_folder_levels,
    is_unit_folder,
    build_tally_path,
    build_tally_stem,
)
from ballotmill.operators.grouping import (
    Aggregate,
    first_per_group,
    sum_by_key,
    with_group_aggregates,
)
from ballotmill.operators.shaping import (
    with_pushdown_barrier,
    matching_labels,
    explode_variants,
)
from ballotmill.schemas import SCHEMAS
from ballotmill.sources.file_tree import FileTree
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.table_set import Snapshot, TableSet
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import checkpoint, new_output_path
from ballotmill.vocabulary import BALLOTS, CONST, CONSTITUENCY, HEADER_SLOTS, LIST

# Entry-level validation. Each count appears twice on a form, in digits and in words, and the two are cross-checked.
#
# These are row-wise transformations with no shuffle. Most words match their digits and skip spelling correction,
# so this is cheaper than joining to a word lookup table, where "zero" would be a heavily skewed join key.


def correct_words(words: DataFrame) -> DataFrame:
    """Spell-correct and parse each `word`, adding the `corrected` spelling, a `changed` flag and `word_value`."""
    corrected = words.withColumn("written", strip_brackets("word")).withColumn(
        "corrected", corrected_spelling("written")
    )
    parsed = corrected.withColumns(
        {
            "changed": F.col("corrected") != F.col("written"),
            "word_value": value_of("corrected"),
        }
    )
    return with_pushdown_barrier(
        parsed.drop("written"), "corrected", "changed", "word_value"
    )


def match_nearest_numerals(words: DataFrame) -> DataFrame:
    """Fuzzy-match the Thai letters of each `word`, adding `numeral`, `word_value`, `distance` and `ambiguous`.

    All four are null if no numeral is close enough. Unlike `correct_words`, this never commits to an incorrect
    segmentation. Matching a garbled word takes several milliseconds, so deduplicate the input first.
    """
    normalized = with_pushdown_barrier(
        words.withColumn("letters", F.regexp_replace("word", f"[^{THAI}]++", "")),
        "letters",
    )
    matched = normalized.select(
        "*", F.inline_outer(F.array(nearest_numeral("letters")))
    )
    return matched.select(
        *words.columns,
        numeral_of("word_value").alias("numeral"),
        "word_value",
        "distance",
        "ambiguous",
    )


def compare_word_parsers(entries: DataFrame) -> DataFrame:
    """Count `right`, `wrong` and `unread` misspelled words per parsing `method`, against manually verified counts."""
    cases = (
        entries.dropna(subset=["word", "checked_count"])
        .groupBy("word", "checked_count")
        .count()
    )
    cases = correct_words(
        misspelled(_repartition_for_parallelism(cases))
    ).withColumnRenamed("word_value", "piecewise")
    predictions = {
        "piecewise": F.col("piecewise"),
        "nearest": F.col("word_value"),
        "nearest_unless_ambiguous": F.when(~F.col("ambiguous"), F.col("word_value")),
    }
    methods = explode_variants(
        {"method": method, "reading": prediction}
        for method, prediction in predictions.items()
    )
    is_correct = F.col("reading") == F.col("checked_count")
    outcomes = {
        "right": is_correct,
        "wrong": ~is_correct,
        "unread": F.isnull("reading"),
    }
    sums = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in outcomes.items()
    )
    return (
        match_nearest_numerals(cases)
        .select("checked_count", "count", methods)
        .groupBy("method")
        .agg(*sums)
    )


def _repartition_for_parallelism(words: DataFrame) -> DataFrame:
    """Repartition distinct words, which are CPU-heavy but small enough that AQE would coalesce them into one task."""
    return words.repartition(
        words.sparkSession.sparkContext.defaultParallelism, "word", F.length("word")
    )


def with_parsed_digits(entries: DataFrame) -> DataFrame:
    """Add `digit`, the count parsed from `digit_text`, or null if it is unreadable."""
    return entries.withColumn("digit", parse_form_count(F.col("digit_text")))


def resolve_final_counts(entries: DataFrame) -> DataFrame:
    """Compute only the `final_count` of `check_entries`, parsing words only where the digits are unreadable."""
    masked_entries = entries.withColumn(
        "word", F.when(F.isnull("digit"), F.col("word"))
    )
    passthrough_columns = [name for name in entries.columns if name != "word"]
    return correct_words(masked_entries).select(
        *passthrough_columns, F.coalesce("digit", "word_value").alias("final_count")
    )


def check_entries(entries: DataFrame) -> DataFrame:
    """Resolve and validate each entry's count from its `digit` and `word` columns.

    Adds `corrected`, `changed` and `word_value` for the word; `final_count`, which is `digit` or, if that is
    unreadable, the word's value (flagged as `recovered`); and `expected_word`, the canonical spelling of that count.
    `word_differs` flags a positive count whose corrected word does not match that spelling. A readable `digit`,
    including 0, is never overwritten.
    """
    digit_word = F.col("digit_word")
    written = F.col("written")
    corrected = F.col("corrected")
    entries = (
        entries.withColumns(
            {"written": strip_brackets("word"), "digit_word": numeral_of("digit")}
        )
        .withColumn(
            "corrected",
            F.when(written == digit_word, written).otherwise(
                corrected_spelling("written")
            ),
        )
        .withColumn(
            "word_value",
            F.when(corrected == digit_word, F.col("digit")).otherwise(
                value_of("corrected")
            ),
        )
    )
    entries = with_pushdown_barrier(
        entries, "digit", "written", "digit_word", "corrected", "word_value"
    )
    digit = F.col("digit")
    word_value = F.col("word_value")
    checked = entries.select(
        "*",
        (~corrected.eqNullSafe(written)).alias("changed"),
        F.coalesce(digit, word_value).alias("final_count"),
        (digit.isNull() & word_value.isNotNull()).alias("recovered"),
        F.coalesce(digit_word, F.when(word_value.isNotNull(), corrected)).alias(
            "expected_word"
        ),
        ((F.coalesce(digit, F.lit(0)) != 0) & ~corrected.eqNullSafe(digit_word)).alias(
            "word_differs"
        ),
    )
    return checked.drop("written", "digit_word")


def cross_check(checked: DataFrame) -> DataFrame:
    """Compare digits and words by value, adding `status` (ok, recovered, unreadable or conflict) and `mismatch`.

    Unlike `word_differs`, this accepts readable digits with an unreadable word, and it also checks zero counts.
    """
    status = (
        F.when(F.col("recovered"), "recovered")
        .when(F.isnull("digit"), "unreadable")
        .when(F.col("digit") != F.col("word_value"), "conflict")
        .otherwise("ok")
    )
    return checked.withColumns(
        {"status": status, "mismatch": status.isin("unreadable", "conflict")}
    )


def misspelled(entries: DataFrame) -> DataFrame:
    """Return entries whose word contains Thai but is not a numeral, adding it without brackets as `misspelling`."""
    return entries.withColumn("misspelling", strip_brackets("word")).where(
        is_misspelling(F.col("misspelling"))
    )


def count_misspellings(entries: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return misspellings that make up at least `min_percent` of all misspelled entries, with exact `occurrences`."""
    word_counts = entries.groupBy("word").agg(F.count("*").alias("occurrences"))
    misspelling_counts = sum_by_key(
        misspelled(checkpoint(word_counts)), ["misspelling"], ["occurrences"]
    )
    total = misspelling_counts.agg(F.sum("occurrences")).scalar()
    return misspelling_counts.where(F.col("occurrences") * 100 >= total * min_percent)


# Form-level validation: reconcile ballot totals and find the scores that could explain a discrepancy.
#
# The header is consistent if valid = used - invalid - blank and used + remaining = allocated.
#
#     verdict  party-list form                          constituency form
#     0        header consistent, scores sum to valid   same as party-list
#     1        only the scores sum to valid             header inconsistent, scores sum to used - invalid - blank
#     2        only the header is consistent            same as party-list
#     3        neither                                  header inconsistent, scores sum to valid
#     4        -                                        none of the above

FORM_KEY = ("unit_folder", "election_type")


def _form_count_aggregates() -> dict[str, Aggregate]:
    """Return the aggregates for a form's header counts and score total. Unreadable and missing counts default to 0."""

    def final_count_if(condition: Column) -> Column:
        return F.when(condition, F.coalesce("final_count", F.lit(0))).otherwise(0)

    is_header = F.col("entry_kind") == "header"
    is_score = F.col("entry_kind") == "score"
    header_counts = {
        name: final_count_if(is_header & (F.col("line_no") == slot))
        for name, slot in HEADER_SLOTS.items()
    }
    return {name: (F.max, count) for name, count in header_counts.items()} | {
        "total": (F.sum, final_count_if(is_score)),
        "gaps": (
            F.sum,
            F.when(is_score & F.col("final_count").isNull(), 1).otherwise(0),
        ),
    }


def _with_verdict(counts: DataFrame) -> DataFrame:
    is_party_list = F.col("election_type") == LIST
    total = F.col("total")
    valid = F.col("valid")
    expected_valid = F.col("expected_valid")
    header_ok = (expected_valid == valid) & (
        F.col("used") + F.col("remaining") == F.col("allocated")
    )
    verdict = (
        F.when(F.col("header_ok"), F.when(total == valid, 0).otherwise(2))
        .when(is_party_list, F.when(total == valid, 1).otherwise(3))
        .when(total == expected_valid, 1)
        .when(total == valid, 3)
        .otherwise(4)
    )
    return (
        counts.withColumn(
            "expected_valid", F.col("used") - F.col("invalid") - F.col("blank")
        )
        .withColumns(
            {
                "turnout_ok": F.col("eligible") >= F.col("turnout"),
                "header_ok": header_ok,
            }
        )
        .withColumn("verdict", verdict)
        .withColumn(
            "suggested_valid",
            F.when((F.col("verdict") == 1) & ~is_party_list, expected_valid),
        )
    )


def diagnose_forms(
    checked: DataFrame,
    keys: Sequence[str] = FORM_KEY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per form with its header counts, score `total`, `verdict` and any `extra_aggs`.

    `keys` must identify a form and include election_type. If a constituency form's valid count was misread,
    `suggested_valid` holds the value that reconciles it.
    """
    count_aggs = (
        agg_func(count).alias(name)
        for name, (agg_func, count) in _form_count_aggregates().items()
    )
    return _with_verdict(checked.groupBy(*keys).agg(*count_aggs, *extra_aggs))


def _entry_salt(checked: DataFrame) -> Column:
    """Return a salt shared by consecutive entries, so a typical form stays together and only very large ones split."""
    return F.shiftright("entry_id" if "entry_id" in checked.columns else "line_no", 10)


def with_form_verdict(checked: DataFrame, keys: Sequence[str] = FORM_KEY) -> DataFrame:
    """Add the form-level columns of `diagnose_forms` to every entry."""
    return _with_verdict(
        with_group_aggregates(
            checked, keys, _entry_salt(checked), _form_count_aggregates()
        )
    )


def find_scores_above_valid(
    checked: DataFrame, keys: Sequence[str] = FORM_KEY
) -> DataFrame:
    """Return party scores that exceed the valid count on forms that do not reconcile, with candidate `repairs`."""
    diagnosed = with_form_verdict(checked.where(F.col("election_type") == LIST), keys)
    suspects = diagnosed.where(
        F.col("verdict").isin(2, 3)
        & (F.col("entry_kind") == "score")
        & (F.col("final_count") > F.col("valid"))
    )
    fragments = digit_fragments(F.col("final_count"))
    return suspects.withColumn(
        "repairs", F.filter(fragments, lambda fragment: fragment <= F.col("valid"))
    )


def propose_score_repairs(
    checked: DataFrame, keys: Sequence[str] = FORM_KEY
) -> DataFrame:
    """Propose single-score corrections that would reconcile forms with a consistent header but a wrong total.

    A `proposed` count requires `evidence`: it matches the entry's word, matches a fragment of its digits, or fills
    the form's only missing score. `only_repair` is true if the form has exactly one such correction.
    """
    proposed = F.col("proposed")
    evidence = (
        F.when(F.col("word_value") == proposed, "word")
        .when(
            F.array_contains(digit_fragments(F.col("final_count")), proposed), "digits"
        )
        .when(F.col("final_count").isNull() & (F.col("gaps") == 1), "gap")
    )
    repairs = checkpoint(
        with_form_verdict(checked, keys)
        .where((F.col("verdict") == 2) & (F.col("entry_kind") == "score"))
        .withColumn(
            "proposed",
            F.coalesce("final_count", F.lit(0)) + F.col("valid") - F.col("total"),
        )
        .select(*checked.columns, proposed, evidence.alias("evidence"))
        .where((F.col("proposed") >= 0) & F.col("evidence").isNotNull())
    )
    repairs_with_counts = with_group_aggregates(
        repairs, keys, _entry_salt(repairs), {"form_repairs": (F.sum, F.lit(1))}
    )
    return repairs_with_counts.withColumn(
        "only_repair", F.col("form_repairs") == 1
    ).drop("form_repairs")


# Reports for manual review: individual findings, and summary counts per form and constituency.

_FINDING_DETAIL_COLUMNS = (
    "entry_kind",
    "line_no",
    "name",
    "digit",
    "word",
    "corrected",
    "final_count",
    "expected_word",
)


def list_findings(checked: DataFrame, keys: Sequence[str] = FORM_KEY) -> DataFrame:
    """Return one row per entry and `finding`: spelling_fix, recovery, unreadable, mismatch or suspect_score."""
    columns = [
        *keys,
        *(name for name in ("entry_id", "evidence") if name in checked.columns),
        *_FINDING_DETAIL_COLUMNS,
    ]
    finding_labels = matching_labels(
        {
            "spelling_fix": F.col("changed"),
            "recovery": F.col("recovered"),
            "unreadable": F.isnull("final_count"),
            "mismatch": F.col("word_differs"),
        }
    )
    entry_findings = checked.select(
        *columns, F.explode(finding_labels).alias("finding")
    )
    score_findings = find_scores_above_valid(checked, keys).select(
        *columns, F.lit("suspect_score").alias("finding"), "repairs"
    )
    return entry_findings.unionByName(score_findings, allowMissingColumns=True)


def review_forms(
    checked: DataFrame,
    keys: Sequence[str] = FORM_KEY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each form's diagnosis with counts of entries, spelling_fixes, recovered, unreadable and mismatches."""
    count_exprs = (
        "count(*) AS entries",
        "count_if(changed) AS spelling_fixes",
        "count_if(recovered) AS recovered",
        "count_if(final_count IS NULL) AS unreadable",
        "count_if(word_differs) AS mismatches",
    )
    return diagnose_forms(checked, keys, [*map(F.expr, count_exprs), *extra_aggs])


def with_suspect_counts(
    forms: DataFrame, findings: DataFrame, keys: Sequence[str] = FORM_KEY
) -> DataFrame:
    """Add `suspects`, the number of suspect_score findings for each form."""
    suspect_counts = (
        findings.where(F.col("finding") == "suspect_score")
        .groupBy(*keys)
        .agg(F.count("*").alias("suspects"))
    )
    return forms.join(suspect_counts, list(keys), "left").fillna({"suspects": 0})


def summarize_quality_by_constituency(forms: DataFrame) -> DataFrame:
    """Aggregate forms by constituency and election type. `review_share` is the fraction that needs manual review."""
    levels = parse_folder_levels("unit_folder")
    return (
        forms.where(is_unit_folder("unit_folder"))
        .groupBy(*(levels[name].alias(name) for name in CONSTITUENCY), "election_type")
        .agg(
            F.count("*").alias("forms"),
            F.count_if(F.col("verdict") == 0).alias("balanced_forms"),
            F.count_if(
                (F.col("verdict") != 0)
                | (F.col("unreadable") > 0)
                | (F.col("mismatches") > 0)
            ).alias("review_forms"),
            *(
                F.sum(name).alias(name)
                for name in ("entries", "recovered", "unreadable", "mismatches")
            ),
        )
        .withColumn("review_share", F.col("review_forms") / F.col("forms"))
    )


# CSV export of validated forms, in the format the loader expects.


def _csv_header(layout: Sequence[str]) -> Column:
    return F.lit(",".join(V.CSV_HEADERS[column] for column in layout))


def render_tally_files(checked: DataFrame) -> DataFrame:
    """Render a check file and a score file per form, as `file_path`, a `records` count and `csv_text` without a BOM.

    Records are sorted by line_no, and unreadable counts are written as empty fields. If two spellings of a unit's
    folder map to the same paths, the one that sorts first is kept.
    """
    is_score = F.col("entry_kind") == "score"
    is_party_list = F.col("election_type") == V.LIST
    record = F.concat_ws(
        ",",
        F.when(is_score, F.col("line_no").cast("string")),
        escape_csv_field(F.col("name")),
        F.when(is_score & ~is_party_list, escape_csv_field(F.col("party"))),
        F.coalesce(F.col("final_count").cast("string"), F.lit("")),
    )

    def collect_sorted_records(kind: str) -> Column:
        line = F.when(F.col("entry_kind") == kind, F.struct("line_no", "record"))
        return F.sort_array(F.collect_list(line)).record

    forms = (
        checked.withColumn("record", record)
        .groupBy(*FORM_KEY)
        .agg(
            collect_sorted_records("header").alias("check_records"),
            collect_sorted_records("score").alias("score_records"),
        )
        .where(is_unit_folder("unit_folder"))
        .withColumn("stem", build_tally_stem(*FORM_KEY))
    )
    score_header = F.when(is_party_list, _csv_header(V.LIST_LAYOUT)).otherwise(
        _csv_header(V.CONST_LAYOUT)
    )
    file_specs = (
        (V.CHECK, _csv_header(V.CHECK_LAYOUT), "check_records"),
        (V.SCORES, score_header, "score_records"),
    )
    files = (
        {
            "file_path": build_tally_path("stem", kind),
            "records": F.size(records_column),
            "csv_text": F.concat_ws(RECORD_END, header, records_column, F.lit("")),
        }
        for kind, header, records_column in file_specs
    )
    return first_per_group(forms, ["stem"], ["unit_folder"]).select(
        explode_variants(files)
    )


def with_content(files: DataFrame) -> DataFrame:
    """Add `content`, the CSV text encoded as UTF-8 with a BOM, which spreadsheets need to display Thai correctly."""
    return files.withColumn("content", F.concat(F.lit(BOM), "csv_text").cast("binary"))


def validate_entries(form_entries: DataFrame, report_dir: str) -> Snapshot:
    """Publish three tables: `entries` (cleaned), `findings` (one row each) and `forms` (counts and verdicts)."""
    transaction = TableSet(form_entries.sparkSession, report_dir).begin()
    ballot_entries = form_entries.where(F.col("election_type").isin(*BALLOTS)).drop(
        "checked_count"
    )
    checked = transaction.replace(
        "entries", check_entries(with_parsed_digits(ballot_entries))
    )
    findings = transaction.replace("findings", list_findings(checked))
    transaction.replace("forms", with_suspect_counts(review_forms(checked), findings))
    return transaction.commit()


def export_forms(checked: DataFrame, csv_dir: str) -> DataFrame:
    """Write both CSV files for every form under `csv_dir`, overwriting existing ones, and return one row per file.

    A failed export leaves the directory unchanged. A file that the file system rejects (e.g. its name is too long)
    is flagged as `packed` and stored in the `FileTree` table instead, where the loader finds it under the same path.
    """
    return FileTree(checked.sparkSession, csv_dir).write(
        with_content(render_tally_files(checked))
    )


def form_entries(spark: SparkSession, data_dir: str, *ballots: str) -> DataFrame:
    """Load the raw form entries, filtered to the election types in `ballots` if any are given."""
    entries = spark.read.schema(SCHEMAS["form_entries"]).parquet(
        escape_glob(f"{data_dir}/form_entries.parquet")
    )
    if ballots:
        entries = entries.where(F.col("election_type").isin(*ballots))
    return ensure_parallelism(entries, F.shiftright("entry_id", 10))


def load_resolved_entries(
    spark: SparkSession, data_dir: str, *ballots: str
) -> DataFrame:
    """Load the entries with their final counts."""
    return resolve_final_counts(
        with_parsed_digits(form_entries(spark, data_dir, *ballots))
    )


def checked_entries(spark: SparkSession, data_dir: str, *ballots: str) -> DataFrame:
    """Load the entries with their final counts and all word validation columns."""
    return check_entries(with_parsed_digits(form_entries(spark, data_dir, *ballots)))


# Job entry points for validating and exporting the counts extracted from forms.

_DIAGNOSIS_COLUMNS = (
    "unit_folder",
    "total",
    "valid",
    "expected_valid",
    "header_ok",
    "turnout_ok",
    "verdict",
)


def correct_number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct number word with its corrected spelling and parsed value."""
    raw_entries = spark.read.schema(SCHEMAS["form_entries"]).parquet(
        escape_glob(f"{data_dir}/form_entries.parquet")
    )
    return correct_words(raw_entries.select("word").dropna().distinct())


def nearest_numerals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct number word with the nearest complete numeral and whether the match is ambiguous."""
    raw_entries = spark.read.schema(SCHEMAS["form_entries"]).parquet(
        escape_glob(f"{data_dir}/form_entries.parquet")
    )
    return match_nearest_numerals(
        _repartition_for_parallelism(raw_entries.select("word").dropna().distinct())
    )


def word_reading_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate piecewise correction and nearest-numeral matching on misspelled words from manually verified forms."""
    raw_entries = spark.read.schema(SCHEMAS["form_entries"]).parquet(
        escape_glob(f"{data_dir}/form_entries.parquet")
    )
    return compare_word_parsers(raw_entries)


def frequent_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspellings that make up at least 1% of all misspelled words, as candidates for the known fixes."""
    raw_entries = spark.read.schema(SCHEMAS["form_entries"]).parquet(
        escape_glob(f"{data_dir}/form_entries.parquet")
    )
    return count_misspellings(raw_entries)


def recover_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's count from its digits, falling back to its word if the digits are unreadable."""
    return checked_entries(spark, data_dir).select(
        "entry_id", "digit", "word_value", "final_count", "recovered"
    )


def word_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive counts whose corrected word differs from the canonical spelling of their digits."""
    mismatches = checked_entries(spark, data_dir).where(F.col("word_differs"))
    return mismatches.select(
        "entry_id",
        "final_count",
        F.coalesce("corrected", F.lit("")).alias("corrected_word"),
        "expected_word",
    )


def cross_check_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry as ok, recovered, unreadable or conflict by comparing its digit and word values."""
    return cross_check(checked_entries(spark, data_dir)).select(
        "entry_id",
        "status",
        "mismatch",
        F.when(F.col("status") == "conflict", F.col("expected_word")).alias(
            "expected_word"
        ),
    )


def diagnose_list_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party-list form's verdict: whether its header, scores, both or neither fail validation."""
    return diagnose_forms(load_resolved_entries(spark, data_dir, LIST)).select(
        *_DIAGNOSIS_COLUMNS
    )


def diagnose_constituency_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituency form's verdict, with a suggested valid count if the original was misread."""
    return diagnose_forms(load_resolved_entries(spark, data_dir, CONST)).select(
        *_DIAGNOSIS_COLUMNS, "suggested_valid"
    )


def suspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party scores that exceed their form's valid count, with digit fragments as candidate repairs."""
    suspects = find_scores_above_valid(load_resolved_entries(spark, data_dir))
    return suspects.select(
        "entry_id", "unit_folder", "line_no", "final_count", "valid", "repairs"
    )


def repairs_closing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-score repairs, with their evidence, that would reconcile a form with a consistent header."""
    checked = checked_entries(spark, data_dir, *BALLOTS)
    counts = checked.select(
        "entry_id", *FORM_KEY, "entry_kind", "line_no", "word_value", "final_count"
    )
    return propose_score_repairs(counts).select(
        "entry_id", "final_count", "proposed", "evidence", "only_repair"
    )


def form_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spelling fix, recovery, unreadable count, mismatch and suspect score for manual review."""
    return list_findings(checked_entries(spark, data_dir, *BALLOTS))


def form_quality_by_constituency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forms that need manual review per constituency and election type."""
    return summarize_quality_by_constituency(
        review_forms(checked_entries(spark, data_dir, *BALLOTS))
    )


def validate_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned entries, findings and verdicts, and return one row per form with its finding counts."""
    forms = validate_entries(
        form_entries(spark, data_dir), out_dir or new_output_path(spark, "validation")
    ).read("forms")
    count_columns = (
        "entries",
        "spelling_fixes",
        "recovered",
        "unreadable",
        "mismatches",
        "suspects",
    )
    return forms.select(*FORM_KEY, *count_columns, "verdict")


def export_tally_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each form's check and score CSVs with the names and layouts the loader expects. Return one row per file."""
    return export_forms(
        load_resolved_entries(spark, data_dir),
        out_dir or new_output_path(spark, "export"),
    ).drop("packed")


PLANS = (
    correct_number_words,
    nearest_numerals,
    word_reading_accuracy,
    frequent_misspellings,
    recover_entry_counts,
    word_mismatches,
    cross_check_entries,
    diagnose_list_forms,
    diagnose_constituency_forms,
    suspect_scores,
    repairs_closing_total,
    form_findings,
    form_quality_by_constituency,
    validate_forms,
    export_tally_files,
)
