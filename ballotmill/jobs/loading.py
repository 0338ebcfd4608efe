"""Jobs that modify a store: loading, reloading and deleting files, and refreshing published totals."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, cached_property, partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ballotmill.election import Election, province_partition_key
from ballotmill.functions.text import (
    base_name,
    get_parent_folder,
    is_valid_filename,
    split_filename,
)
from ballotmill.jobs.tally_files import (
    FAILURE_REASONS,
    FILE_OPEN_ERROR,
    FileSelection,
    build_ballot_stats_rows,
    build_candidate_upserts,
    extract_candidate_mentions,
    filter_csv_files,
    select_modified_files,
    build_failure_log,
    inspect_files,
    build_keyed_vote_rows,
    classify_load_outcomes,
    select_new_files,
    find_new_locations,
    find_new_parties,
    backfill_candidate_parties,
    file_outcome_aggregates,
    deduplicate_files,
)
from ballotmill.operators.grouping import sum_by_key
from ballotmill.operators.joining import (
    fits_broadcast,
    join_facts,
    join_skewed_rows,
    join_additive_facts,
    prefilter_by_keys,
)
from ballotmill.operators.shaping import label_combinations, explode_variants
from ballotmill.operators.totals import (
    LINE_KEYS,
    VOTE_SUM_COLUMNS,
    aggregate_votes_by_party,
    select_vote_lines,
    join_parties,
)
from ballotmill.schemas import FACT_TABLES, PROVINCE_KEY, SCHEMAS, STORE_TABLES
from ballotmill.session import (
    SMALL_BROADCAST_SETTINGS,
    SMALL_TASK_SETTINGS,
    sizes_at_most,
)
from ballotmill.sources.buckets import BucketedCopy
from ballotmill.sources.changes import row_changes
from ballotmill.sources.file_tree import (
    FileSource,
    FileTree,
    PackedFiles,
    open_file_source,
)
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.store import (
    Store,
    ballot_partition_id,
    is_partitioned_by_province,
)
from ballotmill.sources.table_set import Transaction, Snapshot, TableSet
from ballotmill.sources.tables import empty_table
from ballotmill.sources.tree_access import GONE, MISNAMED
from ballotmill.sources.workspace import (
    checkpoint,
    new_output_path,
    run_concurrently,
    scratch_folder,
)
from ballotmill.vocabulary import CONSTITUENCY, DEFAULT_YEAR, SCORES

# Store summaries, aggregated by table, file or location, used to report the effect of a job.

FACT_TOTALS = ("stats_rows", "vote_rows", "valid_ballots", "votes")
_FACT_MEASURE = {"ballot_stats": "valid_ballots", "votes": "votes_received"}


def _union_facts(election: Election) -> DataFrame:
    lineage = ("source_file", "location_key")
    stats = election.table("ballot_stats").select(
        *lineage, F.lit(1).alias("stats_rows"), "valid_ballots"
    )
    votes = election.table("votes").select(
        *lineage,
        F.lit(1).alias("vote_rows"),
        F.col("votes_received").alias("votes"),
        "party_key",
    )
    return stats.unionByName(votes, allowMissingColumns=True)


def with_fact_totals(
    rows: DataFrame, key: str, election: Election, fact_key: str
) -> DataFrame:
    """Add `FACT_TOTALS` across all election types, joining `key` to the facts' `fact_key`. Unmatched rows get 0."""
    totals = sum_by_key(
        _union_facts(election).withColumnRenamed(fact_key, key), [key], FACT_TOTALS
    )
    return rows.join(totals, key, "left").fillna(0, subset=list(FACT_TOTALS))


def summarize_ledger(election: Election) -> DataFrame:
    """Return each ledger entry's location, `FACT_TOTALS` and `party_votes` (the votes attributable to a party)."""
    candidates_with_party = election.candidates.where(
        F.col("party_number").isNotNull()
    ).select(F.col("cid").alias("candidate_key"))
    candidate_votes = election.table("votes").where(F.col("party_key").isNull())
    candidate_votes = candidate_votes.select(
        "source_file", "candidate_key", F.col("votes_received").alias("party_votes")
    )
    facts = _union_facts(election).withColumn(
        "party_votes", F.when(F.isnotnull("party_key"), F.col("votes"))
    )
    candidate_party_votes = join_additive_facts(
        candidate_votes, candidates_with_party, ["candidate_key"], ["party_votes"]
    )
    rows = facts.unionByName(candidate_party_votes, allowMissingColumns=True)
    sums = (F.sum(name).alias(name) for name in (*FACT_TOTALS, "party_votes"))
    totals = rows.groupBy(F.col("source_file").alias("filename")).agg(
        F.min("location_key").alias("location_key"), *sums
    )
    return election.ledger.select("filename").join(totals, "filename", "left").fillna(0)


def get_filename_outcomes(
    files: DataFrame, previous_ledger: DataFrame, election: Election
) -> DataFrame:
    """Return the load outcome and `FACT_TOTALS` for each distinct CSV base name.

    `outcome` is known if the name is in `previous_ledger`, loaded if it was added since, else bad_name or failed.
    """
    names = filter_csv_files(files).select("filename").distinct()
    for flag, ledger in {"known": previous_ledger, "loaded": election.ledger}.items():
        names = names.join(
            ledger.select("filename", F.lit(True).alias(flag)), "filename", "left"
        )
    failure_outcome = F.when(
        is_valid_filename(split_filename("filename")), "failed"
    ).otherwise("bad_name")
    outcome = (
        F.when(F.col("known"), "known")
        .when(F.col("loaded"), "loaded")
        .otherwise(failure_outcome)
    )
    return with_fact_totals(
        names.select("filename", outcome.alias("outcome")),
        "filename",
        election,
        "source_file",
    )


def summarize_province_partitions(election: Election) -> DataFrame:
    """Return `rows` and `total` per fact table and province partition. The province is null for unknown locations."""
    provinces = (
        election.locations.select("province")
        .distinct()
        .select("province", province_partition_key("province"))
    )
    table_totals = (
        election.table(name)
        .groupBy(F.lit(name).alias("table_name"), PROVINCE_KEY)
        .agg(F.count("*").alias("rows"), F.sum(measure).alias("total"))
        for name, measure in _FACT_MEASURE.items()
    )
    summary = reduce(DataFrame.union, table_totals).join(
        provinces, PROVINCE_KEY, "left"
    )
    return summary.select("table_name", "province", "rows", "total")


def flag_new_rows(rows: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """Add an `is_new` column that is true when the row's key is missing from `previous`."""
    return rows.join(
        previous.select(key, F.lit(False).alias("is_new")), key, "left"
    ).fillna({"is_new": True})


def count_table_rows(election: Election) -> DataFrame:
    """Return the row count of each store table in the `rows` column."""
    rows = (
        election.table(name).select(
            F.lit(name).alias("table_name"), F.lit(1).alias("rows")
        )
        for name in STORE_TABLES
    )
    table_names = label_combinations(
        election.parties.sparkSession, table_name=STORE_TABLES
    )
    all_rows = reduce(DataFrame.unionByName, rows).unionByName(
        table_names, allowMissingColumns=True
    )
    return sum_by_key(all_rows, ["table_name"], ["rows"]).fillna(0)


def summarize_table_changes(before: Election, after: Election) -> DataFrame:
    """Return row counts before and after, plus the final source file count and total for each fact table."""
    fact_summaries = (
        sum_by_key(after.table(name), ["source_file"], [measure]).select(
            F.lit(name).alias("table_name"),
            F.count("source_file").alias("files_after"),
            F.coalesce(F.sum(measure), F.lit(0)).alias("total_after"),
        )
        for name, measure in _FACT_MEASURE.items()
    )
    metrics = count_table_rows(before).withColumnRenamed("rows", "rows_before")
    for after_metrics in (
        count_table_rows(after).withColumnRenamed("rows", "rows_after"),
        *fact_summaries,
    ):
        metrics = metrics.unionByName(after_metrics, allowMissingColumns=True)
    return sum_by_key(metrics, ["table_name"], metrics.columns[1:])


def get_store_status(election: Election) -> DataFrame:
    """Return one row with the ledger and fact table row counts and the number of candidates without a party."""
    tables_by_metric = {
        "ledger_rows": election.ledger,
        "stats_rows": election.table("ballot_stats"),
        "vote_rows": election.table("votes"),
        "partyless_candidates": election.candidates.where(
            F.col("party_number").isNull()
        ),
    }
    indicators = (
        table.select(F.lit(1).alias(name)) for name, table in tables_by_metric.items()
    )
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), indicators)
    return rows.select(*(F.count(name).alias(name) for name in tables_by_metric))


def compute_table_checksums(election: Election) -> DataFrame:
    """Return an order-independent checksum per store table: the sum of its rows' CRC-32 values modulo 2^63.

    Rows are serialized as "|"-delimited values, with nulls as "<null>" and timestamps as epoch microseconds.
    """

    def compute_checksum(name: str) -> DataFrame:
        table = election.table(name)
        values = (
            F.unix_micros(column) if dtype == "timestamp" else F.col(column)
            for column, dtype in table.dtypes
        )
        row_text = F.concat_ws(
            "|",
            *(F.coalesce(value.cast("string"), F.lit("<null>")) for value in values),
        )
        total = F.coalesce(
            F.sum(F.crc32(row_text).cast("decimal(20, 0)")), F.lit(0)
        ) % F.lit(Decimal(2**63))
        return table.select(
            F.lit(name).alias("table_name"), total.cast("bigint").alias("checksum")
        )

    return reduce(DataFrame.unionByName, map(compute_checksum, STORE_TABLES))


def build_compaction_report(before: Election, after: Election) -> DataFrame:
    """Return each table's row and data file counts before and after compaction, and its final `checksum`."""
    report = compute_table_checksums(after)
    for suffix, election in {"before": before, "after": after}.items():
        file_counts = [len(election.table(name).inputFiles()) for name in STORE_TABLES]
        file_count_map = F.map_from_arrays(
            F.lit(list(STORE_TABLES)), F.lit(file_counts)
        )
        row_counts = count_table_rows(election).withColumnRenamed(
            "rows", f"rows_{suffix}"
        )
        report = report.unionByName(
            row_counts.withColumn(
                f"files_{suffix}", file_count_map[F.col("table_name")]
            ),
            allowMissingColumns=True,
        )
    return sum_by_key(
        report,
        ["table_name"],
        ["rows_before", "rows_after", "checksum", "files_before", "files_after"],
    )


# Incremental loading of tally files into a store. Each file is loaded atomically.

log = logging.getLogger(__name__)

# The column in each table that identifies a row's source file.
LINEAGE_COLUMNS = {
    "ballot_stats": "source_file",
    "votes": "source_file",
    "processed_files": "filename",
}

# Up to this many file names are pushed down as a scan filter; larger sets use a join.
MAX_NAMES_IN_FILTER = 10


@dataclass(frozen=True)
class LoadReport:
    """Load metrics (`files` per outcome, `failures` per reason, inserted `rows` per table) and the final snapshot."""

    files: Mapping[str, int]
    failures: Mapping[str, int]
    rows: Mapping[str, int]
    snapshot: Snapshot

    @property
    def loaded_files(self) -> int:
        return self.files["loaded"]

    @property
    def failed_files(self) -> int:
        """The number of files logged as failures because of their name or content."""
        return self.files["bad_name"] + self.files["failed"]


def _repartition_by_province(
    facts: DataFrame, locations: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the province partition key to facts and rebalance on it. Large provinces are split across tasks."""
    provinces = locations.select(
        F.col("lid").alias("location_key"), province_partition_key("province")
    )
    joined = join_skewed_rows(
        facts, provinces, "location_key", F.struct(*facts.columns), how
    )
    return joined.select(*facts.columns, PROVINCE_KEY).hint("rebalance", PROVINCE_KEY)


class BatchLoad:
    """Writes one batch of inspected files. The writes are invisible to readers until `finish` or `commit`.

    Counts are observed in the final stage of each write, so they need no extra scan and task retries cannot
    double-count.
    """

    def __init__(
        self,
        change: Transaction,
        batch: DataFrame,
        shortlist: FileSelection,
        outcome_counts: Mapping[str, int],
    ):
        self.change = change
        self.batch = batch
        self.accepted = batch.where(F.col("error").isNull())
        self.failures = {reason: outcome_counts[reason] for reason in FAILURE_REASONS}
        self.files = {
            "ignored": shortlist.ignored,
            "known": shortlist.passed_over,
            "bad_name": outcome_counts["bad_name"],
            "failed": sum(self.failures.values()),
            "duplicate": shortlist.wanted - sum(outcome_counts.values()),
            "loaded": outcome_counts["loaded"],
        }
        self.rows = dict.fromkeys(STORE_TABLES, 0)
        self._stored = change.base.read

    def write_locations(self) -> None:
        self._append(
            "locations", find_new_locations(self.accepted, self._stored("locations"))
        )

    def write_parties(self) -> DataFrame:
        """Append new parties and return all parties, existing and new."""
        existing = self._stored("parties")
        return existing.unionByName(
            self._append("parties", find_new_parties(self.accepted, existing))
        )

    def write_parties_and_candidates(self) -> None:
        """Write parties, then upsert candidates, which may reference parties added by the same batch."""
        checkpoint_mentions = partial(
            checkpoint, extract_candidate_mentions(self.accepted)
        )
        parties, mentions = run_concurrently(
            self.change.spark, self.write_parties, checkpoint_mentions
        )
        upserts = build_candidate_upserts(mentions, self._stored("candidates"), parties)
        observation = Observation()
        self.change.upsert(
            "candidates",
            upserts.observe(observation, F.count_if(~F.col("is_stored")).alias("rows")),
            "cid",
        )
        self.rows["candidates"] = observation.get["rows"]

    def write_ballot_stats(self) -> None:
        self._append_facts(
            "ballot_stats", "stat_id", build_ballot_stats_rows(self.accepted)
        )

    def write_votes(self) -> None:
        self._append_facts(
            "votes",
            "vid",
            build_keyed_vote_rows(self.accepted, self._stored("candidates")),
        )

    def write_ledger(self) -> None:
        self._append(
            "processed_files",
            self.accepted.select("filename", F.now().alias("processed_at")),
        )

    def write_failures(self) -> None:
        self.change.append("load_failures", build_failure_log(self.batch))

    def write_report(self) -> None:
        """Append this run's counts to `load_reports` with the next run number."""
        run_no = self.change.notes["last_run_no"] = (
            self.change.notes.get("last_run_no", 0) + 1
        )
        sections = {"files": self.files, "failures": self.failures, "rows": self.rows}
        counts = (
            {"section": section, "item": item, "amount": amount}
            for section, amounts in sections.items()
            for item, amount in amounts.items()
        )
        run_columns = F.lit(run_no).alias("run_no"), F.now().alias("finished_at")
        self.change.append(
            "load_reports",
            label_combinations(self.change.spark).select(
                *run_columns, explode_variants(counts)
            ),
        )

    def remove_earlier_versions(self) -> None:
        remove_files(self.change, self.accepted.select("filename"))

    def commit(self) -> Snapshot:
        if self.rows["locations"] and is_partitioned_by_province(self.change.base):
            self.change.advance()
            run_concurrently(
                self.change.spark,
                *(partial(self._move_newly_located, name) for name in FACT_TABLES),
            )
        return self.change.commit()

    def finish(self, replacing: bool = False) -> LoadReport:
        """Run all writes and commit them atomically with the load report.

        With `replacing`, existing rows from the same file names are deleted, and the report is returned but not saved.
        """
        loaded = self.files["loaded"]
        failed = self.files["bad_name"] + self.files["failed"]
        steps = [self.write_failures] if failed else []
        if loaded:
            steps += [self.write_locations, self.write_parties_and_candidates]
            steps += [self.write_ballot_stats, self.write_votes, self.write_ledger]
        if loaded and replacing:
            steps.append(self.remove_earlier_versions)
        run_concurrently(self.change.spark, *steps)
        if not replacing:
            self.write_report()
        snapshot = self.commit()
        log.info(
            "files loaded: %d; failed and logged in load_failures: %d", loaded, failed
        )
        return LoadReport(self.files, self.failures, self.rows, snapshot)

    @cached_property
    def _locations(self) -> DataFrame:
        """The batch's locations as they will be stored after this load. Existing locations keep their province."""
        location_ids = self.accepted.select("lid")
        existing = prefilter_by_keys(self._stored("locations"), location_ids).join(
            location_ids, "lid", "left_semi"
        )
        return checkpoint(
            existing.unionByName(find_new_locations(self.accepted, existing)).select(
                "lid", "province"
            )
        )

    def _append(self, table: str, rows: DataFrame) -> DataFrame:
        observation = Observation()
        appended = self.change.append(
            table, rows.observe(observation, F.count("*").alias("rows"))
        )
        self.rows[table] = observation.get["rows"]
        return appended

    def _append_facts(self, table: str, id_column: str, rows: DataFrame) -> None:
        """Append facts with IDs above the high-water mark, which is saved in the commit so later loads avoid a scan."""
        metadata = self.change.notes
        last_id_key = f"last_{id_column}"
        observation = Observation()
        last_id = (
            metadata[last_id_key]
            if last_id_key in metadata
            else self._stored(table).agg(F.max(id_column)).first()[0] or 0
        )
        if is_partitioned_by_province(self.change.base):
            rows = _repartition_by_province(rows, self._locations)
        rows = rows.withColumn(
            id_column, F.monotonically_increasing_id() + (last_id + 1)
        )
        self.change.append(
            table,
            rows.observe(
                observation,
                F.count("*").alias("rows"),
                F.max(id_column).alias("highest"),
            ),
        )
        self.rows[table], metadata[last_id_key] = observation.get["rows"], (
            observation.get["highest"] if observation.get["rows"] else last_id
        )

    def _move_newly_located(self, table: str) -> None:
        """Move existing facts from the null partition to their province partition if this load added their location."""
        is_null_partition = F.isnull(PROVINCE_KEY)
        unmatched_facts = (
            self.change.base.read(table).where(is_null_partition).drop(PROVINCE_KEY)
        )
        matched_locations = checkpoint(
            self._locations.join(
                unmatched_facts.select(F.col("location_key").alias("lid")).distinct(),
                "lid",
            )
        )
        if not matched_locations.isEmpty():
            self.change.append(
                table,
                _repartition_by_province(unmatched_facts, matched_locations, "inner"),
            )
            self.change.remove(
                table,
                "location_key",
                matched_locations.select("lid"),
                within=is_null_partition,
            )


def remove_files(change: Transaction, names: DataFrame | list[str]) -> None:
    """Remove the facts and ledger entries for these base names, given as a list or a single-column DataFrame."""
    if (
        isinstance(names, DataFrame)
        and len(head_rows := names.take(MAX_NAMES_IN_FILTER + 1)) <= MAX_NAMES_IN_FILTER
    ):
        names = [name for (name,) in head_rows if name is not None]
    removals = (
        partial(change.remove, table, column, names)
        for table, column in LINEAGE_COLUMNS.items()
    )
    with sizes_at_most(change.spark, SMALL_BROADCAST_SETTINGS):
        run_concurrently(change.spark, *removals)


@contextmanager
def _stage_batch(
    change: Transaction,
    source: FileSource,
    shortlist: FileSelection,
    year: str,
    preference: Sequence[Column | str],
) -> Iterator[BatchLoad]:
    """Parse the files once into a staging table, so that every write sees the same batch even if a file changes."""
    batch = deduplicate_files(
        inspect_files(source.with_content(shortlist.files), year), preference
    )
    observation = Observation()
    with scratch_folder(change.spark) as staging_dir:
        batch.observe(observation, *file_outcome_aggregates()).write.parquet(
            f"{staging_dir}/batch"
        )
        batch = change.spark.read.schema(batch.schema).parquet(
            escape_glob(f"{staging_dir}/batch")
        )
        yield BatchLoad(change, batch, shortlist, observation.get)


@contextmanager
def begin_load(
    store: Store,
    source: FileSource,
    year: str = DEFAULT_YEAR,
    preference: Sequence[Column | str] = ("file_path",),
) -> Iterator[BatchLoad]:
    """Stage files missing from the ledger. Valid files are deduplicated by name, keeping the first by `preference`."""
    change = store.begin()
    selection = select_new_files(source.listing(), change.base.read("processed_files"))
    with _stage_batch(change, source, selection, year, preference) as load:
        yield load


def load_new_files(
    store: Store,
    source: FileSource,
    year: str = DEFAULT_YEAR,
    preference: Sequence[Column | str] = ("file_path",),
) -> LoadReport:
    """Load the files that are not in the ledger. Failed files are logged and retried on the next run."""
    with begin_load(store, source, year, preference) as load:
        return load.finish()


def load_with_outcomes(
    store: Store, source: FileSource, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Load new files like `load_new_files` and return one row per listed file.

    `outcome` is ignored, known, bad_name, failed, duplicate or loaded. `fact_rows` counts the facts stored for the
    file's base name after the load, and `logged` counts its failure log entries, including those from earlier runs.
    """
    change, listing = store.begin(), source.listing()
    ledger = change.base.read("processed_files")
    with _stage_batch(
        change, source, select_new_files(listing, ledger), year, ("file_path",)
    ) as load:
        outcomes = checkpoint(classify_load_outcomes(listing, ledger, load.batch))
        snapshot = load.finish().snapshot
    failure_counts = (
        snapshot.read("load_failures")
        .groupBy("folder", "filename")
        .agg(F.count("*").cast("int").alias("logged"))
    )
    outcomes = outcomes.withColumn("folder", get_parent_folder("file_path")).join(
        failure_counts, ["folder", "filename"], "left"
    )
    return with_fact_totals(
        outcomes, "filename", Election(snapshot.read), "source_file"
    ).select(
        "file_path",
        "outcome",
        (F.col("stats_rows") + F.col("vote_rows")).alias("fact_rows"),
        F.coalesce("logged", F.lit(0)).alias("logged"),
    )


def load_arrivals(
    store: Store,
    tree: FileTree,
    arrivals: DataFrame,
    year: str = DEFAULT_YEAR,
    reload: bool = False,
) -> LoadReport | None:
    """Load new or modified files from a file tree. Valid files are deduplicated by name, keeping the earliest.

    The batch also includes files that could not be opened last time, and the tree's packed files if they have changed.
    An empty batch leaves the store unchanged. Replaying a batch adds no facts, because its files are in the ledger.

    With `reload`, files modified since they were loaded first have their facts replaced in a separate commit.
    """
    snapshot = store.snapshot()
    packed = tree.packed.snapshot()
    version_columns = ["modified_at", "file_path"]
    with scratch_folder(store.spark) as staging_dir:
        arrivals.select(version_columns).write.parquet(f"{staging_dir}/arrivals")
        files = store.spark.read.schema(SCHEMAS["tally_files"]).parquet(
            escape_glob(f"{staging_dir}/arrivals")
        )
        if snapshot.notes.get("unopened_files"):
            retries = snapshot.read("unopened_files").join(
                files, "file_path", "left_anti"
            )
            files = files.unionByName(retries, allowMissingColumns=True)
        if packed.version != snapshot.notes.get("packed_version", 0):
            files = files.join(
                packed.read("files"), "file_path", "left_anti"
            ).unionByName(packed.read("files"))
        if files.isEmpty():
            return None
        retryable_dfs = []
        if reload:
            with _stage_modified_files(store.begin(), tree, files, year) as load:
                retryable_dfs += _find_retryable_files(load)
                load.finish(replacing=True)
        change = store.begin()
        with _stage_batch(
            change,
            tree,
            select_new_files(files, change.base.read("processed_files")),
            year,
            version_columns,
        ) as load:
            retryable_dfs += _find_retryable_files(load)
            pending_count = (
                change.replace(
                    "unopened_files", reduce(DataFrame.union, retryable_dfs)
                ).count()
                if retryable_dfs
                else 0
            )
            change.notes |= {
                "unopened_files": pending_count,
                "packed_version": packed.version,
            }
            return load.finish()


def _find_retryable_files(load: BatchLoad) -> Iterator[DataFrame]:
    """Yield the files that failed to open with a possibly transient error, or nothing if all were readable."""
    if load.failures["unreadable"]:
        error = F.col("error")
        retryable = load.batch.where(
            error.startswith(FILE_OPEN_ERROR)
            & ~error.endswith(GONE)
            & ~error.endswith(MISNAMED)
        )
        yield checkpoint(retryable.select("modified_at", "file_path"))


def _stage_modified_files(
    change: Transaction, source: FileSource, files: DataFrame, year: str
) -> AbstractContextManager[BatchLoad]:
    selection = select_modified_files(files, change.base.read("processed_files"))
    return _stage_batch(
        change, source, selection, year, (F.desc("modified_at"), "file_path")
    )


@contextmanager
def begin_reload(
    store: Store, source: FileSource, year: str = DEFAULT_YEAR
) -> Iterator[BatchLoad]:
    """Stage files modified since they were loaded. Valid files are deduplicated by name, keeping the latest."""
    with _stage_modified_files(store.begin(), source, source.listing(), year) as load:
        yield load


def reload_edited_files(
    store: Store, source: FileSource, year: str = DEFAULT_YEAR
) -> LoadReport:
    """Replace the facts of modified files. Invalid files are logged and their existing rows are kept."""
    with begin_reload(store, source, year) as load:
        return load.finish(replacing=True)


# Store repair and maintenance.

ROWS_PER_FILE = 10_000_000

# A fact row takes about half a kilobyte during a sort, so sorting a whole data file would spill to disk.
ROWS_PER_SORT = 500_000


def delete_files(store: Store, names: DataFrame | list[str]) -> Snapshot:
    """Delete the facts and ledger entries for these base names so they can be loaded again. Dimensions are kept."""
    change = store.begin()
    remove_files(change, names)
    return change.commit()


def delete_file(store: Store, name: str) -> Snapshot:
    """Call `delete_files` for a single base name. An unknown name is a no-op."""
    return delete_files(store, [name])


def relink_candidates(store: Store, source: FileSource) -> Snapshot:
    """Backfill missing candidate parties by rescanning all score files, whether or not they have been loaded."""
    change = store.begin()
    score_files = source.with_content(
        filter_csv_files(source.listing()).where(F.col("filename").contains(SCORES))
    )
    updates = checkpoint(
        backfill_candidate_parties(
            score_files, change.base.read("candidates"), change.base.read("parties")
        )
    )
    if not updates.isEmpty():
        change.upsert("candidates", updates, "cid")
    return change.commit()


def compact(
    store: Store,
    names: Sequence[str] = STORE_TABLES,
    rows_per_file: int = ROWS_PER_FILE,
) -> Snapshot:
    """Compact tables that have accumulated more data files than their row count requires.

    Facts are range-partitioned by ballot and source file, so deleting a source file later rewrites a single data file.
    Large fact tables are sorted in runs that fit in task memory, and adjacent runs are then merged into one file.
    """
    change = store.begin()

    def compact_table(name: str) -> None:
        table = change.base.read(name)
        sort_keys = (
            [ballot_partition_id(), "source_file"]
            if name in FACT_TABLES
            else [F.lit(0)]
        )
        if PROVINCE_KEY in table.columns:
            sort_keys.insert(0, F.col(PROVINCE_KEY))
        num_rows, num_partitions = table.agg(
            F.count("*"), F.count_distinct(F.struct(sort_keys[0]))
        ).first()
        num_tasks = num_rows // rows_per_file + 1
        num_runs = num_rows // ROWS_PER_SORT + 1
        if len(table.inputFiles()) <= num_tasks + max(num_partitions - 1, 0):
            return
        sort_keys.append(table.columns[0])
        if name not in FACT_TABLES or num_runs <= num_tasks:
            change.replace(name, table.repartitionByRange(num_tasks, *sort_keys))
            return
        with scratch_folder(store.spark) as staging_dir:
            merge_groups = {}
            for run_index, path in store.write_runs(
                table, sort_keys, num_runs, f"{staging_dir}/runs"
            ):
                merge_groups.setdefault(
                    (run_index * num_tasks // num_runs, path.rpartition("/")[0]), []
                ).append(path)
            change.replace_by_merging(name, merge_groups.values())

    run_concurrently(store.spark, *(partial(compact_table, name) for name in names))
    return change.commit()


def partition_by_province(store: Store) -> Snapshot:
    """Partition both fact tables by province, unless they already are. Later writes preserve the partitioning."""
    change = store.begin()
    if not is_partitioned_by_province(change.base):
        facts = {
            name: _repartition_by_province(
                change.base.read(name), change.base.read("locations")
            )
            for name in FACT_TABLES
        }
        change.schemas |= {name: rows.schema for name, rows in facts.items()}
        change.replace_all(**facts)
    return change.commit()


# The single entry point for store administration.

STORE_VARIABLE = "BALLOTMILL_STORE"
DATA_VARIABLE = "BALLOTMILL_DATA_DIR"


@dataclass(frozen=True)
class StoreConfig:
    """The store and tally file paths, and the year assigned to new locations."""

    store: str
    data_dir: str | None = None
    year: str = DEFAULT_YEAR

    @classmethod
    def from_environment(
        cls,
        store: str | None = None,
        data_dir: str | None = None,
        year: str = DEFAULT_YEAR,
    ) -> StoreConfig:
        """Build a config, falling back to BALLOTMILL_STORE and BALLOTMILL_DATA_DIR for omitted paths."""
        store = store or os.environ.get(STORE_VARIABLE)
        if not store:
            raise FileNotFoundError(f"name a store, or set {STORE_VARIABLE}")
        return cls(store, data_dir or os.environ.get(DATA_VARIABLE), year)

    def files(self, spark: SparkSession) -> FileSource:
        if not self.data_dir:
            raise FileNotFoundError(f"name a data folder, or set {DATA_VARIABLE}")
        return open_file_source(spark, self.data_dir)


def run_store_command(
    spark: SparkSession,
    config: StoreConfig,
    *,
    init: bool = False,
    delete: str | None = None,
    fix_parties: bool = False,
    reload: bool = False,
    compact_tables: bool = False,
    split: bool = False,
) -> str:
    """Run the first requested action in parameter order, or load new files by default. Return the action name.

    If the action requires a data folder and it is missing, FileNotFoundError is raised before anything is changed.
    """
    store = Store(spark, config.store)
    if init:
        store.initialise()
        return "init"
    if delete is not None:
        delete_file(store, delete)
        return "delete"
    if fix_parties:
        relink_candidates(store, config.files(spark))
        return "relink"
    if reload:
        reload_edited_files(store, config.files(spark), config.year)
        return "reload"
    if compact_tables:
        compact(store)
        return "compact"
    if split:
        partition_by_province(store)
        return "split"
    load_new_files(store, config.files(spark), config.year)
    return "load"


# Incremental refresh of published party totals, at a cost proportional to the changes in the store.
#
# Alongside the totals, the report stores votes per constituency and ballot line, and the store version they reflect.
# A refresh adds the vote rows inserted since that version and subtracts the deleted ones. Parties are joined last, so
# relinking a candidate needs no votes scan. Votes with an unknown location stay pending under their location_key.

TOTAL_KEY = (*CONSTITUENCY, "election_type", "pid")


def refresh_totals(store: Store, report_dir: str) -> Snapshot:
    """Refresh `party_totals`, the votes with a known location per `TOTAL_KEY`. Votes without a party have a null pid.

    A report must always be refreshed from the same store.
    """
    report = TableSet(store.spark, report_dir).begin()
    snapshot = store.snapshot()
    published_version = report.notes.get("store_version")
    if published_version == snapshot.version:
        return report.base
    election = Election(cache(snapshot.read))
    # Only the initial full refresh processes enough votes to justify broadcasting all locations.
    with sizes_at_most(
        store.spark,
        (
            SMALL_TASK_SETTINGS
            if published_version is None
            else SMALL_TASK_SETTINGS | SMALL_BROADCAST_SETTINGS
        ),
    ):
        if published_version is None:
            rows = _with_constituency(select_vote_lines(election), election)
        else:
            rows = _build_incremental_totals(
                report.base.read("line_totals"),
                store.snapshot(published_version),
                snapshot,
                election,
            )
        line_totals = sum_by_key(
            rows,
            [*CONSTITUENCY, "location_key", "election_type", *LINE_KEYS],
            VOTE_SUM_COLUMNS,
        )
        located_lines = report.replace(
            "line_totals", line_totals.where(F.col("vote_rows") > 0)
        ).where(F.isnotnull("province"))

    with sizes_at_most(store.spark, SMALL_TASK_SETTINGS | SMALL_BROADCAST_SETTINGS):
        party_votes = join_parties(
            election, located_lines.select(*CONSTITUENCY, *LINE_KEYS, *VOTE_SUM_COLUMNS)
        )
        without_party = located_lines.unionByName(
            _negate_sums(party_votes.drop("pid")), allowMissingColumns=True
        )
        totals = sum_by_key(
            party_votes.unionByName(without_party, allowMissingColumns=True),
            TOTAL_KEY,
            VOTE_SUM_COLUMNS,
        )
        report.replace("party_totals", totals.where(F.col("vote_rows") > 0))
    report.notes["store_version"] = snapshot.version
    return report.commit()


def _with_constituency(votes: DataFrame, election: Election) -> DataFrame:
    """Add constituency columns to additive vote rows. Only rows with an unknown location keep their location_key."""
    locations = election.locations.select(
        F.col("lid").alias("location_key"), *CONSTITUENCY
    )
    rows = join_facts(
        votes.where(F.col("location_key").isNotNull()),
        locations,
        ["location_key"],
        "left",
    )
    rows = rows.withColumn(
        "location_key", F.when(F.isnull("province"), F.col("location_key"))
    )
    return (
        rows
        if fits_broadcast(locations)
        else rows.hint("rebalance", *CONSTITUENCY, "location_key")
    )


def _build_incremental_totals(
    lines: DataFrame, previous: Snapshot, current: Snapshot, election: Election
) -> DataFrame:
    """Union the previous line totals, inserted votes and negated deleted votes into additive rows."""
    inserted, deleted = (
        select_vote_lines(
            election.with_tables(
                votes=rows or empty_table(lines.sparkSession, SCHEMAS["votes"])
            )
        )
        for rows in row_changes(previous, current, "votes")
    )
    pending = lines.where(F.col("province").isNull()).select(inserted.columns)
    votes = inserted.unionByName(
        _negate_sums(deleted), allowMissingColumns=True
    ).unionByName(pending, allowMissingColumns=True)
    return _with_constituency(votes, election).unionByName(
        lines.where(F.col("province").isNotNull())
    )


def compute_vote_deltas(first: DataFrame, later: Mapping[str, DataFrame]) -> DataFrame:
    """Return `votes_before`, each named step's delta and `votes_after` for every key in any of the successive totals."""
    snapshot_columns = [f"moment_{index}" for index in range(len(later) + 1)]
    tables = zip(snapshot_columns, (first, *later.values()))
    rows = (
        totals.select(*TOTAL_KEY, F.col("votes").alias(column))
        for column, totals in tables
    )
    steps = zip(later, pairwise(snapshot_columns))
    deltas = (
        (F.col(after) - F.col(before)).alias(name) for name, (before, after) in steps
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rows)
    sums = sum_by_key(combined, TOTAL_KEY, snapshot_columns).fillna(
        0, subset=snapshot_columns
    )
    return sums.select(
        *TOTAL_KEY,
        F.col(snapshot_columns[0]).alias("votes_before"),
        *deltas,
        F.col(snapshot_columns[-1]).alias("votes_after"),
    )


def _negate_sums(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: -F.col(name).cast("bigint") for name in VOTE_SUM_COLUMNS}
    )


def bootstrap_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    names: Sequence[str] = STORE_TABLES,
) -> Store:
    """Create a store seeded with the named tables from `data_dir`."""
    return Store(spark, out_dir or new_output_path(spark, "store")).adopt(
        data_dir, names
    )


# Jobs that modify a store and return a summary read back from it.
#
# The store is created at `out_dir` and references the tables in `data_dir` in place, without modifying them.


def _packed(spark: SparkSession, data_dir: str) -> PackedFiles:
    packed = spark.read.schema(SCHEMAS["tally_files"]).parquet(
        escape_glob(f"{data_dir}/tally_files.parquet")
    )
    return PackedFiles(packed)


def init_election_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialise an empty store and a three-table store twice each. Return each table's created flag and row count."""
    out_dir = out_dir or new_output_path(spark, "stores")
    stores = {
        "fresh": Store(spark, f"{out_dir}/fresh"),
        "partial": bootstrap_store(
            spark, data_dir, f"{out_dir}/partial", ("locations", "parties", "votes")
        ),
    }
    reports = []
    for name, store in stores.items():
        created = F.col("table_name").isin(store.initialise()).alias("created")
        store.initialise()
        row_counts = count_table_rows(store.election()).withColumnRenamed(
            "rows", "row_count"
        )
        reports.append(
            row_counts.select(
                F.lit(name).alias("store"), "table_name", created, "row_count"
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def ingest_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all tally files into an empty store. Return one row per loaded file with its fact totals."""
    store = Store(spark, out_dir or new_output_path(spark, "store"))
    load_new_files(store, _packed(spark, data_dir))
    return summarize_ledger(store.election())


def ingest_new_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new tally files, then rerun the load to demonstrate idempotency. Return one row per location."""
    store = bootstrap_store(spark, data_dir, out_dir)
    files = _packed(spark, data_dir)
    before = store.election()
    load_new_files(store, files)
    load_new_files(store, files)
    after = store.election()
    locations = flag_new_rows(after.locations.select("lid"), before.locations, "lid")
    return with_fact_totals(locations, "lid", after, "location_key")


def resume_stopped_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery by aborting a load after its first fact write and rerunning. Return one row per table."""
    store = bootstrap_store(spark, data_dir, out_dir)
    files = _packed(spark, data_dir)
    before = store.election()
    committed_parts = store.snapshot().parts
    with begin_load(store, files) as aborted_load:
        aborted_load.write_ballot_stats()

    restarted_store = Store(spark, store.folder.path)
    if restarted_store.snapshot().parts != committed_parts:
        raise RuntimeError("readers can see part of an unfinished load")
    load_new_files(restarted_store, files)
    return summarize_table_changes(before, restarted_store.election()).drop(
        "files_after"
    )


def delete_source_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the facts and ledger entries that match the tally files' base names. Return one row per table."""
    store = bootstrap_store(spark, data_dir, out_dir)
    before = store.election()
    packed = spark.read.schema(SCHEMAS["tally_files"]).parquet(
        escape_glob(f"{data_dir}/tally_files.parquet")
    )
    delete_files(store, packed.select(base_name("file_path")))
    return summarize_table_changes(before, store.election())


def reload_corrected_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload files modified since they were loaded. Return each file's old and new fact row counts and totals."""
    store = bootstrap_store(spark, data_dir, out_dir)
    before = store.election()
    with begin_reload(store, _packed(spark, data_dir)) as reload:
        corrections = checkpoint(reload.accepted.select("filename", "file_path"))
        reload.finish(replacing=True)
    for prefix, election in {"old": before, "new": store.election()}.items():
        corrections = with_fact_totals(
            corrections, "filename", election, "source_file"
        ).select(
            *corrections.columns,
            (F.col("stats_rows") + F.col("vote_rows")).alias(f"{prefix}_rows"),
            (F.col("valid_ballots") + F.col("votes")).alias(f"{prefix}_total"),
        )
    return corrections.select(
        "filename", "file_path", "old_rows", "new_rows", "old_total", "new_total"
    )


def relink_candidate_parties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing candidate parties from all score files. Return one row per candidate."""
    store = bootstrap_store(spark, data_dir, out_dir, ("candidates", "parties"))
    before = store.read("candidates").select(
        "cid", F.col("party_number").isNull().alias("was_partyless")
    )
    after = relink_candidates(store, _packed(spark, data_dir)).read("candidates")
    return after.join(before, "cid").select(
        "cid",
        "party_number",
        (F.col("was_partyless") & F.col("party_number").isNotNull()).alias("relinked"),
    )


def upsert_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert missing locations referenced by new files. Return the full table."""
    store = bootstrap_store(spark, data_dir, out_dir, ("locations", "processed_files"))
    before = store.read("locations")
    with begin_load(store, _packed(spark, data_dir)) as load:
        load.write_locations()
    return flag_new_rows(load.commit().read("locations"), before, "lid")


def upsert_parties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert missing party numbers referenced by new party-list files. Return the full table."""
    store = bootstrap_store(spark, data_dir, out_dir, ("parties", "processed_files"))
    before = store.read("parties")
    with begin_load(store, _packed(spark, data_dir)) as load:
        load.write_parties()
    return flag_new_rows(load.commit().read("parties"), before, "pid")


def upsert_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert candidates from new files, filling in missing parties. Return every candidate with its `action`."""
    store = bootstrap_store(
        spark, data_dir, out_dir, ("candidates", "parties", "processed_files")
    )
    before = store.read("candidates").select(
        "cid",
        F.col("cid").alias("stored_cid"),
        F.col("party_number").alias("stored_party"),
    )
    with begin_load(store, _packed(spark, data_dir)) as load:
        load.write_parties_and_candidates()
    action = (
        F.when(F.isnull("stored_cid"), "inserted")
        .when(F.col("party_number").eqNullSafe(F.col("stored_party")), "kept")
        .otherwise("filled")
    )
    after = load.commit().read("candidates").join(before, "cid", "left")
    return after.select(
        "stored_cid", "name", "candidate_number", "party_number", action.alias("action")
    )


def run_store_commands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run init, load, delete (one file), relink and load in sequence. Return the table row counts after each call."""
    store = bootstrap_store(spark, data_dir, out_dir)
    config = StoreConfig(store.folder.path, f"{data_dir}/tally_files.parquet")
    packed = spark.read.schema(SCHEMAS["tally_files"]).parquet(
        escape_glob(f"{data_dir}/tally_files.parquet")
    )
    names = packed.select(base_name("file_path").alias("filename"))
    loaded_filename = (
        names.join(store.read("processed_files"), "filename", "left_semi")
        .agg(F.min("filename"))
        .first()[0]
    )
    calls = (
        {"init": True, "fix_parties": True},
        {},
        {"fix_parties": True, "delete": loaded_filename or "no such file.csv"},
        {"fix_parties": True},
        {},
    )
    reports = []
    for call_no, options in enumerate(calls, start=1):
        action = run_store_command(spark, config, **options)
        status = get_store_status(store.election())
        reports.append(
            status.select(
                F.lit(call_no).alias("call_no"), F.lit(action).alias("action"), "*"
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)


def refresh_published_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh published party totals after corrections, new files and relinking. Return each step's vote deltas."""
    out_dir = out_dir or new_output_path(spark, "refresh")
    store = bootstrap_store(spark, data_dir, f"{out_dir}/store")
    files = _packed(spark, data_dir)
    steps = {
        "corrected": reload_edited_files,
        "added": load_new_files,
        "relinked": relink_candidates,
    }
    initial_totals = refresh_totals(store, f"{out_dir}/site").read("party_totals")
    totals_by_step = {}
    for name, step in steps.items():
        step(store, files)
        totals_by_step[name] = refresh_totals(store, f"{out_dir}/site").read(
            "party_totals"
        )
    return compute_vote_deltas(initial_totals, totals_by_step)


def report_ingest_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tally files twice. Return each run's files per outcome, failures per reason and inserted row counts."""
    store = bootstrap_store(spark, data_dir, out_dir)
    files = _packed(spark, data_dir)
    load_new_files(store, files)
    return (
        load_new_files(store, files).snapshot.read("load_reports").drop("finished_at")
    )


def split_store_by_province(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition the store by province, then load the tally files. Return one row per fact table and province."""
    store = bootstrap_store(spark, data_dir, out_dir)
    partition_by_province(store)
    before = summarize_province_partitions(store.election()).withColumnRenamed(
        "rows", "rows_before"
    )
    load_new_files(store, _packed(spark, data_dir))
    after = summarize_province_partitions(store.election()).withColumnsRenamed(
        {"rows": "rows_after", "total": "total_after"}
    )
    metric_columns = ["rows_before", "rows_after", "total_after"]
    summary = sum_by_key(
        before.unionByName(after, allowMissingColumns=True),
        ["table_name", "province"],
        metric_columns,
    )
    return summary.fillna(0, subset=metric_columns)


def update_bucketed_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync a bucketed copy of the store before and after loading corrections and new files, and compare its totals.

    Return one row per constituency, ballot and party with votes at a known location in either version of the copy.
    Missing totals are 0.
    """
    out_dir = out_dir or new_output_path(spark, "followed-copy")
    store = bootstrap_store(spark, data_dir, f"{out_dir}/store")
    files = _packed(spark, data_dir)
    bucketed_copy = BucketedCopy(spark, f"{out_dir}/copy")
    metric_columns = ["votes_before", "votes_after"]

    def sync_and_aggregate(output_column: str) -> DataFrame:
        bucketed_copy.follow(store)
        return aggregate_votes_by_party(
            bucketed_copy.election(), CONSTITUENCY, gather_by=CONSTITUENCY
        ).withColumnRenamed("votes", output_column)

    before = sync_and_aggregate("votes_before")
    reload_edited_files(store, files)
    load_new_files(store, files)
    combined = before.unionByName(
        sync_and_aggregate("votes_after"), allowMissingColumns=True
    )
    return sum_by_key(
        combined, [*CONSTITUENCY, "election_type", "party"], metric_columns
    ).fillna(0, subset=metric_columns)


PLANS = (
    init_election_store,
    ingest_first_load,
    ingest_new_files,
    resume_stopped_ingest,
    delete_source_files,
    reload_corrected_files,
    relink_candidate_parties,
    upsert_locations,
    upsert_parties,
    upsert_candidates,
    run_store_commands,
    refresh_published_totals,
    report_ingest_runs,
    split_store_by_province,
    update_bucketed_copy,
)
