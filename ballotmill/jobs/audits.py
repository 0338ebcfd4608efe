"""Data quality audits of the vote counts and the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.election import SELECT_ALL, Election, Selection
from ballotmill.functions.text import (
    LEVELS,
    parse_folder_levels,
    is_unit_folder,
    remove_whitespace,
    trim,
)
from ballotmill.jobs.digitizing import decode_replies, get_latest_readings, with_pages
from ballotmill.jobs.scans import chosen_forms
from ballotmill.jobs.tally_files import inspected_new_files
from ballotmill.jobs.turnout import with_vote_reconciliation
from ballotmill.operators.components import connected_components
from ballotmill.operators.grouping import sum_by_key, with_group_aggregates
from ballotmill.operators.joining import join_skewed_rows
from ballotmill.operators.shaping import cross_join_labels, matching_labels
from ballotmill.operators.totals import (
    UNIT_KEY,
    aggregate_units_with_locations,
    unpivot_levels,
    aggregate_by_unit,
)
from ballotmill.schemas import SCHEMAS
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.store import open_election
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import checkpoint
from ballotmill.vocabulary import BALLOTS, CHECK, CONST, CONSTITUENCY, LIST, SCORES

# Reconciliation: votes against valid ballots, ballots against voters, and turnout across the two ballots.

RECONCILED_LEVELS = ("district", "subdistrict", "unit")


def level_reconciliation(
    election: Election,
    levels: Sequence[str] = RECONCILED_LEVELS,
    qualified: bool = False,
) -> DataFrame:
    """Reconcile votes with valid ballots per ballot, level and label. Unlike leaderboards, include partyless votes."""
    labelled, level_rows = unpivot_levels(election, levels, qualified)
    rows = aggregate_units_with_locations(labelled).select(
        "election_type", level_rows, "votes", "valid"
    )
    return with_vote_reconciliation(
        sum_by_key(rows, ["election_type", "level_name", "label"], ["votes", "valid"]),
        "votes",
    )


def find_unit_problems(election: Election) -> DataFrame:
    """Return each location_key and ballot with missing or inconsistent totals, including keys with no location."""
    problems = matching_labels(
        {
            "no_stats": F.col("valid").isNull(),
            "no_votes": F.col("votes").isNull(),
            "votes_differ": F.col("votes") != F.col("valid"),
            "ballots_differ": F.col("valid") + F.col("invalid") + F.col("blank")
            != F.col("turnout"),
            "over_turnout": F.col("turnout") > F.col("eligible"),
            "negative": F.col("lowest") < 0,
        }
    )
    units = aggregate_by_unit(election.votes, election.ballot_stats)
    if election.is_filtered:
        units = units.join(
            election.locations.select(F.col("lid").alias("location_key")),
            "location_key",
            "left_semi",
        )
    return units.select(*UNIT_KEY, "votes", "valid", problems.alias("problems")).where(
        F.size("problems") > 0
    )


def compute_unit_status(election: Election) -> DataFrame:
    """Report whether each unit's votes and valid ballots are both present and equal. Supports streaming facts."""
    status = (
        F.when(F.isnull("valid"), "awaiting_stats")
        .when(F.isnull("votes"), "awaiting_votes")
        .when(F.col("votes") == F.col("valid"), "balanced")
        .otherwise("unbalanced")
    )
    return aggregate_by_unit(election.votes, election.ballot_stats).select(
        *UNIT_KEY, "votes", "valid", status.alias("status")
    )


def compute_turnout_gaps(election: Election) -> DataFrame:
    """Return each constituency's total and largest turnout gaps between the two ballots, over units reporting both."""
    turnout = {
        ballot: F.sum(F.when(F.col("election_type") == ballot, F.col("voters_turnout")))
        for ballot in (CONST, LIST)
    }
    gaps = (
        election.ballot_stats.groupBy(F.col("location_key").alias("lid"))
        .agg((turnout[CONST] - turnout[LIST]).alias("gap"))
        .where(F.col("gap").isNotNull())
    )
    largest_gap = F.min(
        F.when(F.col("gap") != 0, F.struct(-F.abs("gap"), "lid", "gap"))
    )
    return (
        gaps.join(election.locations, "lid")
        .groupBy(*CONSTITUENCY)
        .agg(
            F.count("*").alias("paired_units"),
            F.count_if(F.col("gap") != 0).alias("uneven_units"),
            F.sum("gap").alias("net_gap"),
            F.sum(F.abs("gap")).alias("gross_gap"),
            largest_gap.lid.alias("worst_lid"),
            largest_gap.gap.alias("worst_gap"),
        )
    )


# Integrity checks that Parquet does not enforce: broken foreign keys, missing files and duplicate loads.


def _apply_checks(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    problems = matching_labels(checks)
    return rows.select(
        "table_name", F.explode(problems).alias("problem"), "source_file", "bad_rows"
    )


def _count_by_source_file(
    election: Election, table: str, *columns: Column | str
) -> DataFrame:
    """Count rows by source file and `columns`. Pre-aggregating reduces a hot key to one row per file."""
    rows = election.table(table).select(
        F.lit(table).alias("table_name"), "source_file", *columns
    )
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("bad_rows"))


def check_referential_integrity(election: Election) -> DataFrame:
    """Count `bad_rows` per table, `problem` and source file, across facts of every election_type."""
    ledger = election.ledger.select(
        F.col("filename").alias("source_file"), F.lit(True).alias("in_ledger")
    )
    locations = election.table("locations").select(
        F.col("lid").alias("location_key"), F.lit(True).alias("located")
    )
    parties = election.parties.select("pid", F.lit(True).alias("has_party"))
    candidates = election.candidates.select(
        F.col("cid").alias("candidate_key"),
        F.col("party_number").alias("pid"),
        F.lit(True).alias("known"),
    )

    has_bad_keys = F.col("candidate_key").isNull() == F.col("party_key").isNull()
    score_files = _count_by_source_file(
        election, "votes", "location_key", has_bad_keys.alias("bad_keys")
    )
    check_files = _count_by_source_file(election, "ballot_stats", "location_key")
    files = checkpoint(score_files.unionByName(check_files, allowMissingColumns=True))
    file_problems = _apply_checks(
        join_skewed_rows(files, locations, "location_key", "source_file", "left").join(
            ledger, "source_file", "left"
        ),
        {
            "no_source": F.col("source_file").isNull(),
            "not_in_ledger": F.col("source_file").isNotNull()
            & F.col("in_ledger").isNull(),
            "no_location": F.col("located").isNull(),
            "bad_keys": F.col("bad_keys"),
        },
    )
    by_candidate = _count_by_source_file(election, "votes", "candidate_key").where(
        F.col("candidate_key").isNotNull()
    )
    candidate_problems = _apply_checks(
        by_candidate.join(
            candidates.join(parties, "pid", "left"), "candidate_key", "left"
        ),
        {
            "unknown_candidate": F.col("known").isNull(),
            "partyless_candidate": F.col("known") & F.col("has_party").isNull(),
        },
    )
    list_votes = (
        election.table("votes")
        .where(F.col("party_key").isNotNull())
        .withColumnRenamed("party_key", "pid")
    )
    party_problems = list_votes.join(parties, "pid", "left_anti").select(
        F.lit("votes").alias("table_name"),
        F.lit("unknown_party").alias("problem"),
        "source_file",
        F.lit(1).alias("bad_rows"),
    )
    ledger_problems = ledger.join(
        files.select("source_file").distinct(), "source_file", "left_anti"
    ).select(
        F.lit("processed_files").alias("table_name"),
        F.lit("no_facts").alias("problem"),
        "source_file",
        F.lit(1).alias("bad_rows"),
    )
    problems = (
        file_problems.unionByName(candidate_problems)
        .unionByName(party_problems)
        .unionByName(ledger_problems)
    )
    return sum_by_key(problems, ["table_name", "problem", "source_file"], ["bad_rows"])


def find_missing_files(election: Election, loadable_files: DataFrame) -> DataFrame:
    """Return each (lid, election_type, file_kind) with no facts, flagged `waiting` if it is in `loadable_files`."""
    key = ("lid", "election_type", "file_kind")
    expected = cross_join_labels(
        election.locations.select("lid"),
        election_type=election.ballots,
        file_kind=(CHECK, SCORES),
    )
    loaded = (
        facts.select(
            F.col("location_key").alias("lid"),
            "election_type",
            F.lit(kind).alias("file_kind"),
            F.lit(True).alias("loaded"),
        )
        for kind, facts in ((CHECK, election.ballot_stats), (SCORES, election.votes))
    )
    combined = expected.select(*key, F.lit(True).alias("expected"))
    for source_df in (
        loadable_files.select(*key, F.lit(True).alias("waiting")),
        *loaded,
    ):
        combined = combined.unionByName(source_df, allowMissingColumns=True)
    flags = (
        (F.count(flag) > 0).alias(flag) for flag in ("expected", "loaded", "waiting")
    )
    return (
        combined.groupBy(*key)
        .agg(*flags)
        .where(F.col("expected") & ~F.col("loaded"))
        .select(*key, "waiting")
    )


def _fingerprint_aggregates() -> dict[str, Column]:
    """Return sums of row hashes, which ignore row order, reflect duplicate rows and support partial aggregation.

    Two hashes are split into six 21-bit chunks so that the sums cannot overflow.
    """
    hash_cols = (
        F.isnull("candidate_key"),
        "candidate_key",
        F.isnull("party_key"),
        "party_key",
        "votes_received",
    )
    return {
        f"piece_{seed}_{shift}": F.sum(
            F.shiftright(F.xxhash64(F.lit(seed), *hash_cols), shift).bitwiseAND(
                2**21 - 1
            )
        )
        for seed in (1, 2)
        for shift in (0, 21, 42)
    }


def find_duplicate_loads(election: Election) -> DataFrame:
    """Find score files that duplicate another file of the same location and election_type.

    `kept_file` is the duplicate whose name sorts first. Files are compared by a 126-bit fingerprint of their rows,
    which avoids collecting their contents or comparing them pairwise.
    """
    content_aggs = {
        "vote_rows": F.count("*"),
        "excess_votes": F.sum("votes_received"),
        **_fingerprint_aggregates(),
    }
    votes = election.table("votes").where(
        F.col("location_key").isNotNull() & F.col("source_file").isNotNull()
    )
    files = votes.groupBy(*UNIT_KEY, "source_file").agg(
        *(agg.alias(name) for name, agg in content_aggs.items())
    )
    kept_file_agg = {"kept_file": (F.min, "source_file")}
    with_kept_file = with_group_aggregates(
        checkpoint(files), [*UNIT_KEY, *content_aggs], "source_file", kept_file_agg
    )
    duplicates = with_kept_file.where(F.col("source_file") != F.col("kept_file"))
    return duplicates.select(
        *UNIT_KEY, "source_file", "kept_file", "vote_rows", "excess_votes"
    )


# A publicly reproducible sample of units to verify against their paper forms.

_HASH_PREFIX_LENGTH = 3


def draw_recheck_sample(election: Election, sampling_interval: int = 20) -> DataFrame:
    """Sample one in `sampling_interval` of each constituency's locations with votes, rounding up.

    Locations are taken in order of the SHA-256 of lid. Hashes are uniform, so their prefixes split a constituency
    of any size into up to 4096 evenly sized buckets. Cumulative counts give each bucket its rank offset, so only
    the buckets that overlap the sample are sorted.
    """
    lids_with_votes = (
        election.table("votes").select(F.col("location_key").alias("lid")).distinct()
    )
    population = election.locations.join(lids_with_votes, "lid", "left_semi")
    population = population.select(
        "lid", *CONSTITUENCY, F.sha2("lid", 256).alias("ticket")
    )
    population = checkpoint(
        population.withColumn(
            "hash_range", F.left("ticket", F.lit(_HASH_PREFIX_LENGTH))
        )
    )

    bucket_key = [*CONSTITUENCY, "hash_range"]
    constituency_window = Window.partitionBy(*CONSTITUENCY)
    buckets = (
        population.groupBy(*bucket_key)
        .count()
        .withColumn("population", F.sum("count").over(constituency_window))
        .withColumn(
            "earlier",
            F.sum("count").over(constituency_window.orderBy("hash_range"))
            - F.col("count"),
        )
        .withColumn("drawn", F.ceil(F.col("population") / sampling_interval))
        .where(F.col("earlier") < F.col("drawn"))
    )
    draw_no = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("ticket")
    )
    return (
        population.join(buckets, bucket_key)
        .withColumn("draw_no", draw_no.cast("int"))
        .where(F.col("draw_no") <= F.col("drawn"))
        .select(
            "lid",
            *CONSTITUENCY,
            "draw_no",
            "population",
            (F.col("population") / F.col("drawn")).alias("weight"),
        )
    )


# Entity resolution for candidates whose votes are split across several spellings of their name.


def _build_similarity_edges(candidates: DataFrame) -> DataFrame:
    """Build edges (a, b) connecting exactly the cids with the same candidate number and names within edit distance 1.

    Two names are within one edit if and only if they share a prefix and a suffix with at most one character between.
    Each (prefix, suffix) is a blocking key. All names in a block are within one edit of each other, so linking each
    to the smallest cid is enough and avoids a self-join. A block has at most one distinct name per alphabet character.
    """
    spelling_key = ["candidate_number", "spelling"]
    names = candidates.select(
        "cid", "candidate_number", remove_whitespace("name").alias("spelling")
    )
    exact_matches = with_group_aggregates(
        names, spelling_key, "cid", {"first": (F.min, "cid")}
    )
    blocking_keys = (
        names.groupBy(*spelling_key)
        .agg(F.min("cid").alias("cid"))
        .select(
            "*", F.explode(F.sequence(F.lit(0), 2 * F.length("spelling"))).alias("cut")
        )
        .select(
            "cid",
            "candidate_number",
            F.left("spelling", F.floor(F.col("cut") / 2)).alias("head"),
            F.substr("spelling", F.floor((F.col("cut") + 3) / 2)).alias("tail"),
        )
        .select(
            "cid",
            F.unhex(F.md5(F.concat_ws(" ", "candidate_number", "head", "tail"))).alias(
                "gap"
            ),
        )
    )
    fuzzy_matches = blocking_keys.withColumn(
        "first", F.min("cid").over(Window.partitionBy("gap"))
    )
    return exact_matches.unionByName(fuzzy_matches, allowMissingColumns=True).select(
        F.col("cid").alias("a"), F.col("first").alias("b")
    )


def cluster_candidates(election: Election) -> DataFrame:
    """Assign every candidate to a cluster of spellings, using the transitive closure of single-edit matches.

    Each row has the cluster's smallest cid, size and votes. `main_name` is the spelling with the most `own_votes`.
    """
    candidates = election.candidates
    clusters = connected_components(
        _build_similarity_edges(candidates)
    ).withColumnRenamed("node", "cid")
    votes = election.where(CONST).votes.select(
        F.col("candidate_key").alias("cid"), F.col("votes_received").alias("own_votes")
    )
    members = (
        candidates.join(clusters, "cid", "left")
        .join(sum_by_key(votes, ["cid"], ["own_votes"]), "cid", "left")
        .select(
            "cid",
            "name",
            F.coalesce("component", "cid").alias("component"),
            F.coalesce("own_votes", F.lit(0)).alias("own_votes"),
        )
    )
    cluster_aggs = {
        "cluster_cid": (F.min, "cid"),
        "cluster_size": (F.sum, F.lit(1)),
        "cluster_votes": (F.sum, "own_votes"),
        "main": (F.min, F.struct(-F.col("own_votes"), "cid", "name")),
    }
    return with_group_aggregates(members, ["component"], "cid", cluster_aggs).select(
        "cid",
        "cluster_cid",
        "cluster_size",
        "own_votes",
        "cluster_votes",
        F.col("main.name").alias("main_name"),
    )


# Pipeline progress of each form, from scan to store.

STAGES = ("scanned", "recognized", "extracted", "exported", "half_stored", "stored")


def compute_form_stages(
    form_scans: DataFrame,
    responses: DataFrame,
    entries: DataFrame,
    loadable_files: DataFrame,
    election: Election,
) -> DataFrame:
    """Return the furthest `stage` reached by each form, keyed by its five trimmed levels and ballot.

    `loadable_files` holds the inspected files that the next load would accept. All sources are unioned so that
    a single aggregation replaces five outer joins.
    """

    def select_stage_flags(rows: DataFrame, **flags: Column | bool) -> DataFrame:
        form_key = (*(trim(level).alias(level) for level in LEVELS), "election_type")
        return rows.select(
            *form_key, *(F.lit(flag).alias(name) for name, flag in flags.items())
        )

    readings = get_latest_readings(decode_replies(responses), content=())
    scanned = with_pages(chosen_forms(form_scans), readings)
    extracted = (
        entries.select("unit_folder", "election_type")
        .distinct()
        .where(is_unit_folder("unit_folder"))
    )
    stored = aggregate_by_unit(election.votes, election.ballot_stats).withColumnRenamed(
        "location_key", "lid"
    )
    scan_flags = select_stage_flags(
        scanned, whole=F.size("pages") == F.col("needed_pages")
    )
    entry_flags = select_stage_flags(
        extracted.withColumns(parse_folder_levels("unit_folder")), read=True
    )
    file_flags = select_stage_flags(
        loadable_files.where(F.col("file_kind").isin(CHECK, SCORES)), filed=True
    )
    store_flags = select_stage_flags(
        stored.join(election.locations, "lid"),
        has_stats=F.isnotnull("valid"),
        has_votes=F.isnotnull("votes"),
    )
    all_flags = (
        scan_flags.unionByName(entry_flags, allowMissingColumns=True)
        .unionByName(file_flags, allowMissingColumns=True)
        .unionByName(store_flags, allowMissingColumns=True)
    )
    stage = (
        F.when(F.bool_or("has_stats") & F.bool_or("has_votes"), "stored")
        .when(F.bool_or("has_stats") | F.bool_or("has_votes"), "half_stored")
        .when(F.bool_or("filed"), "exported")
        .when(F.bool_or("read"), "extracted")
        .when(F.bool_or("whole"), "recognized")
        .otherwise("scanned")
    )
    forms = all_flags.where(F.col("election_type").isin(*BALLOTS)).groupBy(
        *LEVELS, "election_type"
    )
    return forms.agg(stage.alias("stage"))


def count_forms_by_stage(form_stages: DataFrame) -> DataFrame:
    """Count forms per constituency and ballot, in total and at each of the `STAGES`."""
    counts = (F.count_if(F.col("stage") == stage).alias(stage) for stage in STAGES)
    return form_stages.groupBy(*CONSTITUENCY, "election_type").agg(
        F.count("*").alias("forms"), *counts
    )


# Plans that report inconsistent, missing or duplicate data in the stored tables.


def reconcile_by_level(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Reconcile counted votes with valid ballots by district, subdistrict and unit label."""
    return level_reconciliation(open_election(spark, data_dir, selection))


def reconcile_units(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the units whose vote, ballot and voter counts do not reconcile, with their problems."""
    return find_unit_problems(open_election(spark, data_dir, selection))


def cross_ballot_turnout_gaps(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare turnout on the two ballots per constituency. It should match, as the same voters cast both."""
    return compute_turnout_gaps(open_election(spark, data_dir, selection))


def missing_unit_files(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Report which of its four files each stored unit is missing, and whether a valid one is waiting to be loaded."""
    loadable_files = inspected_new_files(spark, data_dir).where(F.col("error").isNull())
    return find_missing_files(open_election(spark, data_dir, selection), loadable_files)


def double_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score files that were loaded again under another name, with their double-counted votes."""
    return find_duplicate_loads(open_election(spark, data_dir))


def audit_store_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken references between facts, dimensions and the ledger per source file, to show what to reload."""
    return check_referential_integrity(open_election(spark, data_dir))


def recheck_sample(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Draw a reproducible sample of one in twenty units, stratified by constituency."""
    return draw_recheck_sample(open_election(spark, data_dir, selection))


def candidate_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each candidate's name and report how votes are split between them."""
    return cluster_candidates(open_election(spark, data_dir))


def track_form_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forms at each pipeline stage from scan to store, per constituency and ballot."""
    form_scans = spark.read.schema(SCHEMAS["form_scans"]).parquet(
        escape_glob(f"{data_dir}/form_scans.parquet")
    )
    raw_entries = spark.read.schema(SCHEMAS["form_entries"]).parquet(
        escape_glob(f"{data_dir}/form_entries.parquet")
    )
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    form_stages = compute_form_stages(
        form_scans,
        ensure_parallelism(responses, "response_id"),
        raw_entries,
        inspected_new_files(spark, data_dir).where(F.col("error").isNull()),
        open_election(spark, data_dir),
    )
    return count_forms_by_stage(form_stages)


PLANS = (
    reconcile_by_level,
    reconcile_units,
    cross_ballot_turnout_gaps,
    missing_unit_files,
    double_loaded_files,
    audit_store_lineage,
    recheck_sample,
    candidate_name_clusters,
    track_form_stages,
)
