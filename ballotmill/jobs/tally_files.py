"""Build dimension and fact rows from tally CSV files, and preview a load. Reads `tally_files` and the store."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ballotmill import vocabulary as V
from ballotmill.functions.formats import decode_utf8, has_unclosed_quote, split_records
from ballotmill.functions.numbers import lenient_int, parse_number
from ballotmill.functions.text import (
    LEVELS,
    base_name,
    get_parent_folder,
    load_priority,
    parse_filename_fields,
    is_valid_filename,
    split_filename,
    string_array_literal,
    trim,
    remove_captions,
)
from ballotmill.operators.bloom import apply_bloom_filter, semi_join
from ballotmill.operators.grouping import first_per_group
from ballotmill.operators.joining import (
    fits_broadcast,
    join_skewed_rows,
    join_aggregated_lookup,
    prefilter_by_keys,
)
from ballotmill.operators.shaping import with_pushdown_barrier
from ballotmill.schemas import MEASURES, SCHEMAS
from ballotmill.session import SMALL_BROADCAST_SETTINGS, sizes_at_most
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.store import open_election
from ballotmill.sources.table_set import TableSet
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import checkpoint, new_output_path
from ballotmill.vocabulary import (
    CHECK,
    CSV_HEADERS,
    DEFAULT_YEAR,
    DOMESTIC,
    LIST,
    OUTSIDE,
    PARTY_CAPTION,
    PLACE_LEVELS,
    SCORES,
)

# Filename parsing: extract the polling unit, election type and file kind.


def is_csv() -> Column:
    return F.col("file_path").endswith(".csv")


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Filter to CSV files and add their base name as `filename`."""
    return files.where(is_csv()).withColumn("filename", base_name("file_path"))


@cache
def _filename_parsing_steps(year: str) -> tuple[dict[str, Column], ...]:
    parts = F.col("pieces")
    is_domestic = F.concat(*PLACE_LEVELS) != ""
    return (
        {"pieces": split_filename("filename")},
        {
            "name_parses": is_valid_filename(parts),
            "election_year": F.lit(year),
            **parse_filename_fields(parts),
        },
        {
            **{level: F.when(is_domestic, F.col(level)) for level in PLACE_LEVELS},
            "location_type": F.when(is_domestic, DOMESTIC).otherwise(OUTSIDE),
            "lid": F.array_join(
                F.array_remove(F.array("election_year", *LEVELS), ""), "-"
            ),
        },
    )


def with_filename_fields(files: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Add the location columns, `election_type` and `file_kind`. These are valid only where `name_parses` is true.

    A filename without a district and subdistrict denotes an outside counting set. `lid` concatenates the year and
    the non-empty levels, so filename variants for the same unit map to one location.
    """
    for columns in _filename_parsing_steps(year):
        files = files.withColumns(columns)
    return files.drop("pieces")


# CSV parsing for many small files: map fields to columns by header name and keep records nested per file.

FILE_OPEN_ERROR = "the file cannot be opened"


@cache
def _csv_parsing_steps() -> tuple[dict[str, Column], ...]:
    text = F.col("text")
    lines = F.col("lines")
    header = F.col("header")
    read_error = (
        F.when(
            F.isnull("content"), F.concat_ws(": ", F.lit(FILE_OPEN_ERROR), "open_error")
        )
        .when(text.isNull(), "not valid UTF-8")
        .when(lines.isNull(), "a quoted field is never closed")
        .when(header.isNull(), "no header record")
        .when(
            F.exists(lines, lambda line: F.size(line) > F.size(header)),
            "a record is longer than the header",
        )
    )
    indexes = F.transform(
        string_array_literal(CSV_HEADERS.values()),
        lambda name: F.array_position(header, name).cast("int") - 1,
    )

    def parse_record(line: Column) -> Column:
        def get_field(ordinal: int) -> Column:
            index = F.get("indexes", ordinal)
            return F.when(index >= 0, F.coalesce(F.get(line, index), F.lit("")))

        return F.struct(
            *(
                get_field(ordinal).alias(name)
                for ordinal, name in enumerate(CSV_HEADERS)
            )
        )

    return (
        {"text": decode_utf8(F.col("content"))},
        {"lines": F.when(~has_unclosed_quote(text), split_records(text))},
        {"header": F.get(lines, 0)},
        {"read_error": read_error, "indexes": indexes},
        {
            "records": F.when(
                F.isnull("read_error"),
                F.transform(F.slice(lines, 2, F.size(lines)), parse_record),
            )
        },
    )


def with_records(files: DataFrame) -> DataFrame:
    """Parse each file's `content` into a `header` and data `records`, or set `read_error` on failure.

    Each record has a string field for every known column: null if the file lacks that column, empty if the record
    has too few fields. Each file remains one row, so it can be validated as a whole without a shuffle.
    """
    if "open_error" not in files.columns:
        files = files.withColumn("open_error", F.lit(None).cast("string"))
    for columns in _csv_parsing_steps():
        files = files.withColumns(columns)
    files = files.drop("content", "open_error", "text", "lines", "indexes")
    return with_pushdown_barrier(files, "header", "read_error", "records")


def explode_records(files: DataFrame, records: str, *columns: str) -> DataFrame:
    """Explode the `records` array into rows with the given file columns, a 1-based `row_no` and the record fields."""
    exploded = files.select(*columns, F.posexplode(records).alias("index", "record"))
    return exploded.select(*columns, (F.col("index") + 1).alias("row_no"), "record.*")


# File validation. Each file is loaded atomically, so all of its checks run before any write.

FAILURE_REASONS = ("unreadable", "missing_column", "overflow")
_MISSING = "missing columns: "
_OVERFLOW = "a number does not fit in 32 bits"


def _extract_slot_values(records: Column) -> Column:
    """Parse each slot's value from its first label present, even if empty. Repeated labels use the last record."""
    slot_labels = F.array(
        *(string_array_literal(labels) for labels in V.HEADER_LABELS.values())
    )

    def find_value_text(labels: Column) -> Column:
        matches = F.transform(
            labels,
            lambda label: F.reverse(
                F.filter(records, lambda record: record.label == label)
            ),
        )
        return F.get(F.flatten(matches), 0).value_text

    return F.transform(F.transform(slot_labels, find_value_text), lenient_int)


def _build_measures(slot_values: Column) -> Column:
    """Build the measures struct, falling back to used ballots when turnout is missing.

    Outside counting sets have no voter roll, so both of their voter counts are set to used ballots.
    """
    values = {
        name: F.get(slot_values, slot - 1) for name, slot in V.HEADER_SLOTS.items()
    }
    is_outside = F.col("location_type") == V.OUTSIDE
    values["eligible"] = F.when(is_outside, values["used"]).otherwise(
        values["eligible"]
    )
    values["turnout"] = F.when(
        is_outside | (values["turnout"] == 0), values["used"]
    ).otherwise(values["turnout"])
    return F.struct(*(values[name].alias(column) for name, column in MEASURES.items()))


@cache
def _inspection_steps() -> tuple[dict[str, Column], ...]:
    records = F.col("records")
    kind = F.col("file_kind")
    is_list = F.col("election_type") == V.LIST
    is_check = kind == V.CHECK
    is_scores = kind == V.SCORES

    def get_headers(layout: Sequence[str]) -> Column:
        return string_array_literal(V.CSV_HEADERS[column] for column in layout)

    def parse_score(record: Column) -> Column:
        return F.struct(
            lenient_int(record.number_text).alias("number"),
            trim(F.when(is_list, record.list_party).otherwise(record.candidate)).alias(
                "name"
            ),
            trim(F.when(~is_list, record.candidate_party)).alias("party_text"),
            lenient_int(record.votes_text).alias("votes_received"),
        )

    required_headers = (
        F.when(is_check, get_headers(V.CHECK_LAYOUT))
        .when(is_scores & is_list, get_headers(V.LIST_LAYOUT))
        .when(is_scores, get_headers(V.CONST_LAYOUT))
    )
    has_measure_overflow = is_check & reduce(
        or_, (F.isnull(f"measures.{name}") for name in MEASURES.values())
    )
    has_score_overflow = F.exists(
        "scores", lambda row: row.number.isNull() | row.votes_received.isNull()
    )
    error = (
        F.when(~F.col("name_parses"), "the name has too few pieces")
        .when(F.isnotnull("read_error"), F.col("read_error"))
        .when(
            F.size("missing") > 0,
            F.concat(F.lit(_MISSING), F.array_join("missing", ", ")),
        )
        .when(has_measure_overflow | has_score_overflow, _OVERFLOW)
    )
    return (
        {
            "missing": F.array_except(required_headers, "header"),
            "slot_values": F.when(is_check, _extract_slot_values(records)),
            "scores": F.when(is_scores, F.transform(records, parse_score)),
        },
        {"measures": F.when(is_check, _build_measures(F.col("slot_values")))},
        {"error": error},
    )


def inspect_files(files: DataFrame, year: str = V.DEFAULT_YEAR) -> DataFrame:
    """Parse and validate each CSV file (file_path, filename, content) without a shuffle.

    Adds the filename fields, `measures` for check files, `scores` for score files, and an `error` that is
    null for valid files. For other file kinds, the content only needs to be readable.
    """
    files = with_filename_fields(with_records(files), year)
    for columns in _inspection_steps():
        files = files.withColumns(columns)
    files = files.drop("header", "records", "read_error", "missing", "slot_values")
    return with_pushdown_barrier(files, "measures", "scores", "error")


def file_outcome_aggregates() -> list[Column]:
    """Return aggregates that count inspected files by outcome: `loaded`, `bad_name` or the first failure reason."""
    error = F.col("error")
    outcome = (
        F.when(error.isNull(), "loaded")
        .when(~F.col("name_parses"), "bad_name")
        .when(error.startswith(_MISSING), "missing_column")
        .when(error == _OVERFLOW, "overflow")
        .otherwise("unreadable")
    )
    return [
        F.count_if(outcome == name).alias(name)
        for name in ("loaded", "bad_name", *FAILURE_REASONS)
    ]


@dataclass(frozen=True)
class FileSelection:
    """The `files` selected from a listing, with counts of selected CSV, skipped CSV and non-CSV files."""

    files: DataFrame
    wanted: int
    passed_over: int
    ignored: int


def _select_files(
    listing: DataFrame, ledger: DataFrame, predicate: Column
) -> FileSelection:
    """Select the CSV files that satisfy `predicate` after joining to the ledger on base name.

    Only file metadata is joined to the ledger. The listing rows, which may include file content, are then filtered in
    place by path. The earliest selected modification time lets Parquet skip the older parts of an archive.
    """
    metadata = listing.select(
        "file_path", "modified_at", base_name("file_path").alias("filename")
    )
    join_keys = metadata.select("filename")
    with sizes_at_most(listing.sparkSession, SMALL_BROADCAST_SETTINGS):
        entries = (
            prefilter_by_keys(ledger, join_keys)
            if fits_broadcast(join_keys)
            else apply_bloom_filter(ledger, join_keys)
        )
        metadata = join_skewed_rows(
            metadata,
            entries.withColumn("known", F.lit(True)),
            "filename",
            "file_path",
            "left",
        )
    metadata = metadata.withColumn("wanted", is_csv() & predicate.eqNullSafe(True))
    is_selected = F.col("wanted")
    observation = Observation()
    metadata = metadata.observe(
        observation,
        F.count_if(is_selected).alias("wanted"),
        F.count_if(is_csv() & ~is_selected).alias("passed_over"),
        F.count_if(~is_csv()).alias("ignored"),
        F.min(F.when(is_selected, F.unix_micros("modified_at"))).alias("oldest"),
    )
    selected_paths = checkpoint(metadata.where(is_selected).select("file_path"))
    files = filter_csv_files(listing)
    metrics = dict(observation.get)
    min_modified_at = F.timestamp_micros(F.lit(metrics.pop("oldest")).cast("long"))
    if metrics["passed_over"]:
        with sizes_at_most(listing.sparkSession, SMALL_BROADCAST_SETTINGS):
            files = semi_join(
                files.where(
                    F.isnull("modified_at") | (F.col("modified_at") >= min_modified_at)
                ),
                selected_paths,
            )
    return FileSelection(files, **metrics)


def select_new_files(listing: DataFrame, ledger: DataFrame) -> FileSelection:
    """Select the CSV files whose base name is not in the ledger, regardless of folder or content."""
    return _select_files(listing, ledger.select("filename"), F.isnull("known"))


def select_modified_files(listing: DataFrame, ledger: DataFrame) -> FileSelection:
    """Select the CSV files that were modified after their base name was loaded."""
    return _select_files(listing, ledger, F.col("modified_at") > F.col("processed_at"))


def deduplicate_files(
    inspected_files: DataFrame, preference: Sequence[Column | str] = ("file_path",)
) -> DataFrame:
    """Deduplicate valid files by base name, keeping the first in `preference` order. All failed files are retained.

    For a heavily duplicated name, each task emits only its preferred copy.
    """
    dedup_key = F.when(F.isnull("error"), F.col("filename")).otherwise(
        F.concat(F.lit("/"), "file_path")
    )
    return first_per_group(inspected_files, [dedup_key], preference)


def filter_accepted_files(inspected_files: DataFrame, kind: str) -> DataFrame:
    """Return the valid, deduplicated files of the given kind."""
    return deduplicate_files(
        inspected_files.where(F.isnull("error") & (F.col("file_kind") == kind))
    )


def classify_load_outcomes(
    listing: DataFrame, ledger: DataFrame, batch: DataFrame
) -> DataFrame:
    """Assign each file an `outcome`: ignored, known, bad_name, failed, duplicate or loaded.

    `batch` holds the inspected new files after `deduplicate_files`, so a new file missing from it is a duplicate.
    """
    known_files = ledger.select("filename", F.lit(True).alias("known"))
    files = listing.select("file_path", base_name("file_path").alias("filename")).join(
        known_files, "filename", "left"
    )
    outcome = (
        F.when(~is_csv(), "ignored")
        .when(F.col("known"), "known")
        .when(F.isnull("name_parses"), "duplicate")
        .when(~F.col("name_parses"), "bad_name")
        .when(F.isnotnull("error"), "failed")
        .otherwise("loaded")
    )
    files = files.join(
        batch.select("file_path", "name_parses", "error"), "file_path", "left"
    )
    return files.select("file_path", "filename", outcome.alias("outcome"))


def build_failure_log(inspected_files: DataFrame) -> DataFrame:
    """Build a `load_failures` row for each file with an error."""
    failed_files = inspected_files.where(F.col("error").isNotNull())
    return failed_files.select(
        F.now().alias("failed_at"),
        "filename",
        get_parent_folder("file_path").alias("folder"),
        "error",
    )


# Party resolution: match free-text party names on candidate records to party ids.

_NGRAM_LENGTH = 4


def _extract_ngrams(name: Column) -> Column:
    def ngrams_at(start: Column) -> Column:
        return F.array(
            *(
                F.substr(name, start, F.lit(length))
                for length in range(1, _NGRAM_LENGTH + 1)
            )
        )

    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), ngrams_at))


def resolve_parties(texts: DataFrame, parties: DataFrame) -> DataFrame:
    """Return one row (party_text, pid, matched_by) per distinct trimmed `party_text` that matches a party.

    Exact matches take precedence, with ties broken by lowest pid. Otherwise the text without the word "party"
    must be a literal substring of a party name; ties are broken by shortest name, then lowest pid.

    A name can only contain a text if it contains the text's prefix. Names are therefore indexed by n-gram
    and looked up with an equi-join, and the full comparison runs only on the joined pairs.
    """
    name = F.col("name")
    text = F.col("party_text")
    normalized_text = F.col("core")
    join_keys = F.array_union(F.array(name), _extract_ngrams(name))
    ngram_index = parties.where(name != "").select(
        "pid", name, F.explode(join_keys).alias("key")
    )
    probes = (
        texts.select(text)
        .distinct()
        .withColumn("core", remove_captions(text, PARTY_CAPTION))
        .withColumn(
            "key",
            F.explode(F.array(text, F.left(normalized_text, F.lit(_NGRAM_LENGTH)))),
        )
    )
    matches = probes.join(ngram_index, "key").where(
        (name == text) | ((normalized_text != "") & name.contains(normalized_text))
    )
    best_match = F.min(F.struct((name != text).alias("inexact"), F.length(name), "pid"))
    return matches.groupBy(text).agg(
        best_match.pid.alias("pid"),
        F.when(best_match.inexact, "contained").otherwise("exact").alias("matched_by"),
    )


# Dimension updates: merge the locations, parties and candidates of accepted files into the stored tables.
#
# First and last occurrences are chosen by an explicit sort order, so results never depend on input row order.

CANDIDATE_KEY = ["name", "candidate_number"]
_FILE_ORDER = ("priority", "file_path")
_RECORD_ORDER = (*_FILE_ORDER, "row_no")


def _with_priority(accepted_files: DataFrame) -> DataFrame:
    return accepted_files.withColumn("priority", load_priority(F.col("filename")))


def _explode_score_records(accepted_files: DataFrame) -> DataFrame:
    return explode_records(_with_priority(accepted_files), "scores", *_FILE_ORDER)


def find_new_locations(
    accepted_files: DataFrame, stored_locations: DataFrame
) -> DataFrame:
    """Return the locations that are not yet stored, taking each one's attributes from its first file."""
    columns = SCHEMAS["locations"].names
    locations = first_per_group(
        _with_priority(accepted_files).select(*columns, *_FILE_ORDER),
        ["lid"],
        _FILE_ORDER,
    )
    existing_keys = prefilter_by_keys(
        stored_locations.select("lid"), locations.select("lid")
    )
    return locations.join(existing_keys, "lid", "left_anti").select(*columns)


def find_new_parties(accepted_files: DataFrame, stored_parties: DataFrame) -> DataFrame:
    """Return the parties in party-list score files whose number is not yet stored, each with the first name seen."""
    party_records = _explode_score_records(
        accepted_files.where(F.col("election_type") == LIST)
    )
    party_records = party_records.select(
        F.col("number").cast("bigint").alias("pid"), "name", *_RECORD_ORDER
    )
    new_records = party_records.join(stored_parties.select("pid"), "pid", "left_anti")
    return first_per_group(new_records, ["pid"], _RECORD_ORDER).select("pid", "name")


def _generate_candidate_id() -> Column:
    """Generate a name-based (version 3) UUID, so candidate ids are stable across task and load retries."""
    digest = F.md5(F.concat_ws(":", "candidate_number", "name"))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def with_candidate_id(mentions: DataFrame, stored_candidates: DataFrame) -> DataFrame:
    """Add the `cid`, an `is_stored` flag and the stored party for each candidate name and number.

    If a key is stored more than once, the smallest cid is used.
    """
    lookup = first_per_group(
        prefilter_by_keys(stored_candidates, mentions.select(CANDIDATE_KEY)),
        CANDIDATE_KEY,
        ["cid"],
    )
    id_columns = {
        "is_stored": F.isnotnull("cid"),
        "cid": F.coalesce("cid", _generate_candidate_id()),
    }
    return join_aggregated_lookup(mentions, lookup, CANDIDATE_KEY).withColumns(
        id_columns
    )


def _deduplicate_party_spellings(
    mentions: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return first_per_group(mentions, [*CANDIDATE_KEY, "party_text"], order_by)


def _resolve_candidate_parties(
    spellings: DataFrame, parties: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each candidate's `pid` from the first party spelling by `order_by` that resolves, or null if none does."""
    resolved = join_aggregated_lookup(
        spellings, resolve_parties(spellings, parties), ["party_text"]
    )
    return first_per_group(
        resolved, CANDIDATE_KEY, [F.isnull("pid"), *order_by]
    ).select(*CANDIDATE_KEY, "pid")


def extract_candidate_mentions(accepted_files: DataFrame) -> DataFrame:
    """Return the first record for each combination of candidate and party spelling."""
    records = _explode_score_records(
        accepted_files.where(F.col("election_type") != LIST)
    )
    mentions = records.select(
        "name", F.col("number").alias("candidate_number"), "party_text", *_RECORD_ORDER
    )
    return _deduplicate_party_spellings(mentions, _RECORD_ORDER)


def build_candidate_upserts(
    mentions: DataFrame, stored_candidates: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return new candidates and stored ones whose null party now resolves. An existing party is never overwritten."""
    candidates = with_candidate_id(
        _resolve_candidate_parties(mentions, parties, _RECORD_ORDER), stored_candidates
    )
    upserts = candidates.where(
        ~F.col("is_stored")
        | (F.col("party_number").isNull() & F.col("pid").isNotNull())
    )
    return upserts.select(
        "cid",
        "candidate_number",
        "name",
        F.col("pid").alias("party_number"),
        "is_stored",
    )


def backfill_candidate_parties(
    score_files: DataFrame, stored_candidates: DataFrame, parties: DataFrame
) -> DataFrame:
    """Backfill null candidate parties from the last record that resolves, returning only the updated candidates.

    Uses any readable file with number, candidate and party columns, even if it fails validation. Records whose
    number is empty, malformed or out of range are skipped.
    """
    candidates_without_party = stored_candidates.where(F.col("party_number").isNull())
    mentions = (
        explode_records(with_records(score_files), "records", "file_path")
        .where(F.col("candidate").isNotNull() & F.col("candidate_party").isNotNull())
        .select(
            trim("candidate").alias("name"),
            parse_number(F.col("number_text"))
            .try_cast("int")
            .alias("candidate_number"),
            trim("candidate_party").alias("party_text"),
            "file_path",
            "row_no",
        )
        .join(candidates_without_party, CANDIDATE_KEY, "left_semi")
    )
    desc_order = [F.desc("file_path"), F.desc("row_no")]
    resolved = _resolve_candidate_parties(
        checkpoint(_deduplicate_party_spellings(mentions, desc_order)),
        parties,
        desc_order,
    )
    backfilled = candidates_without_party.join(
        resolved.where(F.col("pid").isNotNull()), CANDIDATE_KEY
    )
    return backfilled.select(
        "cid", "candidate_number", "name", F.col("pid").alias("party_number")
    )


# Fact rows built from accepted files.


def build_ballot_stats_rows(accepted_files: DataFrame) -> DataFrame:
    """Build one row with the six ballot measures per check file."""
    return accepted_files.where(F.col("file_kind") == CHECK).select(
        F.col("filename").alias("source_file"),
        F.col("lid").alias("location_key"),
        "election_type",
        "measures.*",
    )


def vote_rows(accepted_files: DataFrame) -> DataFrame:
    """Build one row per score record, including zero votes. Non-party-list ballots are treated as candidate votes."""
    files = accepted_files.where(F.col("file_kind") == SCORES).select(
        F.col("filename").alias("source_file"),
        F.col("lid").alias("location_key"),
        "election_type",
        "scores",
    )
    is_list = F.col("election_type") == LIST
    return explode_records(
        files, "scores", "source_file", "location_key", "election_type"
    ).select(
        "source_file",
        "row_no",
        "location_key",
        "election_type",
        F.when(is_list, F.col("number").cast("bigint")).alias("party_key"),
        F.when(is_list, None).otherwise(F.col("name")).alias("candidate_name"),
        F.when(is_list, None).otherwise(F.col("number")).alias("candidate_number"),
        "votes_received",
    )


def build_keyed_vote_rows(
    accepted_files: DataFrame, stored_candidates: DataFrame
) -> DataFrame:
    """Build vote rows with the `candidate_key` of their stored or new candidate. Party-list rows skip the join."""
    votes = vote_rows(accepted_files).withColumnRenamed("candidate_name", "name")
    candidate_votes = with_candidate_id(
        votes.where(F.col("election_type") != LIST), stored_candidates
    )
    candidate_votes = candidate_votes.select(
        *votes.columns, F.col("cid").alias("candidate_key")
    )
    return votes.where(F.col("election_type") == LIST).unionByName(
        candidate_votes, allowMissingColumns=True
    )


def inspected_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the CSV files that are not in the ledger."""
    raw_files = spark.read.schema(SCHEMAS["tally_files"]).parquet(
        escape_glob(f"{data_dir}/tally_files.parquet")
    )
    return inspect_files(
        select_new_files(
            ensure_parallelism(raw_files, "file_path"),
            open_election(spark, data_dir).ledger,
        ).files
    )


# Job entry points: inspect tally files and preview a load.


def parse_tally_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the geography, location key, election type and file kind from each valid tally filename."""
    raw_files = spark.read.schema(SCHEMAS["tally_files"]).parquet(
        escape_glob(f"{data_dir}/tally_files.parquet")
    )
    parsed = with_filename_fields(filter_csv_files(raw_files)).where(
        F.col("name_parses")
    )
    return parsed.select(
        "file_path", *LEVELS, "election_type", "file_kind", "location_type", "lid"
    )


def read_tally_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw string records of every readable CSV file, with their file path and row number."""
    raw_files = spark.read.schema(SCHEMAS["tally_files"]).parquet(
        escape_glob(f"{data_dir}/tally_files.parquet")
    )
    files = with_records(filter_csv_files(ensure_parallelism(raw_files, "file_path")))
    return explode_records(files, "records", "file_path")


def triage_tally_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the load and return each file's outcome. Invalid names and failed files are logged to `load_failures`."""
    inspected_files = checkpoint(
        inspected_new_files(spark, data_dir).select(
            "file_path", "filename", "name_parses", "error"
        )
    )
    transaction = TableSet(spark, out_dir or new_output_path(spark, "triage")).begin()
    transaction.append("load_failures", build_failure_log(inspected_files))
    transaction.commit()
    raw_files = spark.read.schema(SCHEMAS["tally_files"]).parquet(
        escape_glob(f"{data_dir}/tally_files.parquet")
    )
    listing = raw_files
    ledger = open_election(spark, data_dir).ledger
    return classify_load_outcomes(listing, ledger, deduplicate_files(inspected_files))


def load_ballot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six ballot measures for each new check file."""
    return build_ballot_stats_rows(
        filter_accepted_files(inspected_new_files(spark, data_dir), CHECK)
    )


def load_vote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote fact rows from each new score file, for both election types."""
    return vote_rows(
        filter_accepted_files(inspected_new_files(spark, data_dir), SCORES)
    )


def resolve_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct party name on candidate records, with its record count and resolved party."""
    party_texts = (
        read_tally_rows(spark, data_dir)
        .select(trim("candidate_party").alias("party_text"))
        .dropna()
    )
    text_counts = checkpoint(
        party_texts.groupBy("party_text").agg(F.count("*").alias("records"))
    )
    parties = spark.read.schema(SCHEMAS["parties"]).parquet(
        escape_glob(f"{data_dir}/parties.parquet")
    )
    resolved = resolve_parties(text_counts, parties)
    return text_counts.join(resolved, "party_text", "left").fillna(
        {"matched_by": "none"}
    )


PLANS = (
    parse_tally_names,
    read_tally_rows,
    triage_tally_files,
    load_ballot_stats,
    load_vote_rows,
    resolve_party_names,
)
