"""Structured Streaming jobs that incrementally update the store and result tables, plus replays from static tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from ballotmill.election import Election
from ballotmill.jobs.audits import compute_unit_status
from ballotmill.jobs.digitizing import (
    PARSED_CONTENT_COLUMNS,
    decode_replies,
    get_expected_forms,
    extract_entries,
    check_form_readiness,
    compute_hourly_health,
    get_latest_readings,
    parse_pages,
    with_pages,
)
from ballotmill.jobs.loading import (
    bootstrap_store,
    load_arrivals,
    load_new_files,
    with_fact_totals,
)
from ballotmill.jobs.scans import chosen_forms
from ballotmill.jobs.validation import check_entries, diagnose_forms
from ballotmill.operators.grouping import first_per_group, sum_by_key
from ballotmill.operators.totals import UNIT_KEY, aggregate_votes_by_party
from ballotmill.schemas import SCHEMAS
from ballotmill.session import (
    SMALL_BROADCAST_SETTINGS,
    SMALL_TASK_SETTINGS,
    STREAM_SETTINGS,
    apply_default_settings,
    sizes_at_most,
)
from ballotmill.sources.file_tree import FileTree, PackedFiles
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.store import Store, open_election
from ballotmill.sources.table_set import Snapshot, TableSet
from ballotmill.sources.workspace import new_output_path, scratch_folder
from ballotmill.vocabulary import DEFAULT_YEAR

# Streaming sinks: keyed tables that can be read while a stream updates them.

_ROWS = "rows"


def start_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode `foreachBatch` query, triggered at interval `every`, or with `availableNow` if unset."""
    apply_default_settings(stream.sparkSession, STREAM_SETTINGS)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()


class ResultTable:
    """A table with one row per key, stored under `root` along with the checkpoint of its single writer stream."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._tables = TableSet(spark, root)
        self._keys = keys
        self._compact_after = compact_after
        self.checkpoint_dir = f"{self._tables.folder.path}/_stream"

    def read(self) -> DataFrame:
        return self._latest(self._tables.snapshot()).drop("batch_id")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Writing the same batch again is idempotent.

        Uses merge-on-read: batches are appended and periodically compacted, and readers take the latest row per key.
        """
        transaction = self._tables.begin()
        if len(transaction.base.parts.get(_ROWS, ())) >= self._compact_after:
            transaction.replace(_ROWS, self._latest(transaction.base))
        transaction.append(
            _ROWS, rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        transaction.commit()

    def accumulate(self, rows: DataFrame, batch_id: int) -> None:
        """Add rows to the running totals. The batch ID is committed with them, so a replayed batch is a no-op."""
        transaction = self._tables.begin()
        if batch_id <= transaction.notes.get("batch_id", -1):
            return
        if transaction.base.version:
            rows = rows.unionByName(transaction.base.read(_ROWS))
        transaction.replace(
            _ROWS,
            sum_by_key(
                rows,
                self._keys,
                [name for name in rows.columns if name not in self._keys],
            ),
        )
        transaction.notes["batch_id"] = batch_id
        transaction.commit()

    def _latest(self, snapshot: Snapshot) -> DataFrame:
        rows = snapshot.read(_ROWS)
        return (
            rows
            if len(snapshot.parts[_ROWS]) == 1
            else first_per_group(rows, self._keys, [F.desc("batch_id")])
        )


# Streaming jobs. Each reuses the batch operators, so streaming and batch runs produce the same result.
#
# With `every` set, such as "1 minute", a job runs continuously; otherwise it processes the available input and stops.
# There is no watermark, so state grows with the number of keys. The state store is RocksDB unless the session overrides it.


def ingest_arriving_files(
    files: DataFrame, store: Store, year: str = DEFAULT_YEAR, every: str | None = None
) -> StreamingQuery:
    """Load tally files as they arrive, keeping the earliest valid file per name. The ledger makes replays idempotent."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_new_files(
            store, PackedFiles(batch_df), year, preference=("modified_at", "file_path")
        )

    return start_batches(files, load_batch, f"{store.folder.path}/_stream", every)


def start_folder_ingestion(
    folder: FileTree | str,
    store: Store,
    year: str = DEFAULT_YEAR,
    every: str | None = None,
    settle_seconds: float = 0,
    reload: bool = False,
) -> StreamingQuery:
    """Watch a folder recursively and load each CSV file once, regardless of its name, size or modification time.

    Only new and modified files are checked against the ledger, so a failed file is logged once and is loaded after
    it is fixed in place. The checkpoint is kept in the store, so each store can watch only one folder.

    A partially written CSV file is often still valid. Unless files arrive by atomic rename, set `settle_seconds`
    above the longest pause during a copy; more recently modified files are deferred to a later batch or run.
    With `reload`, a file modified after loading replaces its facts; an invalid edit is logged and leaves them intact.
    """
    tree = folder if isinstance(folder, FileTree) else FileTree(store.spark, folder)
    state_dir = f"{store.folder.path}/_followed"

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_arrivals(store, tree, batch_df, year, reload)

    return start_batches(
        tree.arrivals(f"{state_dir}/sweeps", settle_seconds),
        load_batch,
        f"{state_dir}/checkpoint",
        every,
    )


class OcrHealth(ResultTable):
    """Hourly OCR volume and failure metrics. Late responses update their event-time hour; duplicates count once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["hour_start"])

    def follow(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        hourly_metrics = compute_hourly_health(decode_replies(responses))
        return start_batches(hourly_metrics, self.upsert, self.checkpoint_dir, every)


class UnitStatus(ResultTable):
    """Reconciliation status per unit: whether its votes and ballot stats have both arrived, in any order, and match."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, UNIT_KEY)

    def follow(
        self, votes: DataFrame, ballot_stats: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        unit_status = compute_unit_status(
            Election.from_frames(votes=votes, ballot_stats=ballot_stats)
        )
        return start_batches(unit_status, self.upsert, self.checkpoint_dir, every)


class PartyTotals(ResultTable):
    """Running vote totals by province, election type and party.

    Each micro-batch is joined and aggregated as a batch query, so hot location keys are pre-aggregated and
    adaptive query execution applies. The result is then added to the small totals table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["province", "election_type", "party"])

    def follow(
        self, votes: DataFrame, election: Election, every: str | None = None
    ) -> StreamingQuery:
        def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.accumulate(
                aggregate_votes_by_party(
                    election.with_tables(votes=batch_df), ["province"]
                ),
                batch_id,
            )

        return start_batches(votes, accumulate_batch, self.checkpoint_dir, every)


class FormVerdicts(ResultTable):
    """Validation verdict for each form with all required pages read, updated whenever OCR rereads a page.

    Responses are parsed on arrival, so the state holds only the counts for at most three pages per chosen form.
    Only forms updated by a micro-batch are diagnosed again. The chosen forms are computed once, at job startup.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["form_id"])

    def follow(
        self,
        responses: DataFrame,
        form_scans: DataFrame,
        parties: DataFrame,
        rosters: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        spark = form_scans.sparkSession
        size_limits = SMALL_TASK_SETTINGS | SMALL_BROADCAST_SETTINGS
        chosen_df, chosen_dir = chosen_forms(form_scans), new_output_path(
            spark, "chosen-forms"
        )
        chosen_df.write.parquet(chosen_dir)
        chosen_df = spark.read.schema(chosen_df.schema).parquet(escape_glob(chosen_dir))

        def diagnose_batch(readings: DataFrame, batch_id: int) -> None:
            spark = readings.sparkSession
            with scratch_folder(spark) as temp_dir, sizes_at_most(
                chosen_df.sparkSession, size_limits
            ):
                readings.write.parquet(f"{temp_dir}/readings")
                readings = spark.read.schema(readings.schema).parquet(
                    escape_glob(f"{temp_dir}/readings")
                )
                forms = check_form_readiness(
                    with_pages(chosen_df, readings, "inner"), rosters
                )
                ready_forms = forms.where(F.col("problem").isNull())
                ready_forms.write.parquet(f"{temp_dir}/ready")
                ready_forms = spark.read.schema(ready_forms.schema).parquet(
                    escape_glob(f"{temp_dir}/ready")
                )
                checked_entries = check_entries(
                    extract_entries(ready_forms, parties, rosters)
                )
                verdicts = diagnose_forms(checked_entries, ["form_id", "election_type"])
                completion_times = ready_forms.select(
                    "form_id", F.array_max("pages.answered_at").alias("completed_at")
                )
                columns = (
                    "form_id",
                    "election_type",
                    "total",
                    "valid",
                    "verdict",
                    "completed_at",
                )
                self.upsert(
                    verdicts.join(completion_times, "form_id").select(*columns),
                    batch_id,
                )

        pages = decode_replies(responses).where(F.col("outcome") == "ok")
        pages = pages.join(
            chosen_df.select("form_id", "election_type", "needed_pages"), "form_id"
        )
        pages = parse_pages(pages.where(F.col("page_no") <= F.col("needed_pages")))
        readings = get_latest_readings(pages, PARSED_CONTENT_COLUMNS)
        # A streaming query captures the session config at startup, so the limits outlast this block.
        with sizes_at_most(responses.sparkSession, size_limits):
            return start_batches(readings, diagnose_batch, self.checkpoint_dir, every)

    def held_readings(self) -> DataFrame:
        """Read each form's `get_latest_readings` result from the state store, as of the last completed micro-batch."""
        state = self._tables.spark.read.format("statestore").load(self.checkpoint_dir)
        # The state has one aggregate per page, all with the same field name, so cast to a struct with unique names.
        page_fields = [
            StructField(f"page_{i}", field.dataType)
            for i, field in enumerate(state.schema["value"].dataType)
        ]
        state = state.select(
            "key.form_id", F.col("value").cast(StructType(page_fields)).alias("latest")
        )
        return state.select("form_id", F.array("latest.*").alias("readings"))

    def waiting(self, form_scans: DataFrame, rosters: DataFrame) -> DataFrame:
        """Return the expected forms that are still missing pages, along with the responses buffered in state.

        The source responses are not read. Parsed counts are nearly all of the state and unused here, so they are
        dropped before the join.
        """
        response_metadata = F.transform(
            "readings", lambda reading: reading.dropFields(*PARSED_CONTENT_COLUMNS)
        )
        buffered_readings = self.held_readings().withColumn(
            "readings", response_metadata
        )
        forms = with_pages(
            get_expected_forms(chosen_forms(form_scans), rosters), buffered_readings
        )
        return (
            check_form_readiness(forms, None)
            .where(F.isnotnull("problem"))
            .select(
                "form_id",
                "election_type",
                F.col("pages.page_no").alias("held_pages"),
                "missing_pages",
                F.col("pages.response_id").alias("held_responses"),
                F.array_max("pages.answered_at").alias("last_held_at"),
            )
        )


# Streaming sources, and helpers for replaying static tables as streams.

NUM_REPLAY_BATCHES = 3


def read_table_stream(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the named table's schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        escape_glob(folder), recursiveFileLookup=True
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    start: Callable[..., StreamingQuery],
    in_order_of: str | None = None,
    deliveries: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay static tables through a streaming job. `start` takes one stream per table and starts the query.

    The input is split into `deliveries` batches, and the job restarts from its checkpoint for each one. Rows are
    assigned to batches round-robin, or chronologically if `in_order_of` names a timestamp column.
    """
    tables = {
        name: spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(f"{data_dir}/{name}.parquet")
        )
        for name in names
    }
    num_input_partitions = sum(df.rdd.getNumPartitions() for df in tables.values())
    temp_folder = scratch_folder(spark)
    with temp_folder as root:
        for name, df in tables.items():
            round_robin_col = F.monotonically_increasing_id() % deliveries
            batch_col = (
                assign_period(df, in_order_of, deliveries)
                if in_order_of
                else round_robin_col
            )
            df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
                f"{root}/waiting/{name}"
            )
            temp_folder.make(name)
        streams = [read_table_stream(spark, name, f"{root}/{name}") for name in names]
        for batch_index in range(deliveries):
            for name, df in tables.items():
                if temp_folder.exists(
                    staged_path := f"waiting/{name}/delivery={batch_index}"
                ):
                    temp_folder.move(staged_path, f"{name}/{batch_index}")
                else:
                    df.limit(0).write.parquet(f"{root}/{name}/{batch_index}")
            with _limit_state_partitions(
                spark, max(num_input_partitions, spark.sparkContext.defaultParallelism)
            ):
                query = start(*streams)
            query.awaitTermination()


@contextmanager
def _limit_state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily cap the number of shuffle partitions.

    A stream keeps one state store per shuffle partition and never coalesces them, which is slow for small tables.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, min(int(original_value), partitions))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def assign_period(rows: DataFrame, time: str, num_periods: int) -> Column:
    """Return each row's zero-based bucket index, splitting on approximate quantiles of the `time` column."""
    micros = F.unix_micros(time)
    upper_bounds = rows.agg(
        F.percentile_approx(
            micros, [(period + 1) / num_periods for period in range(num_periods)]
        )
    ).first()[0]
    return sum(
        ((micros > bound).cast("int") for bound in (upper_bounds or [])[:-1]), F.lit(0)
    )


# Entry points that replay static tables through the streaming jobs, to backfill results or simulate a vote count.
#
# Each table is split into several batches, and the job is stopped and restarted between them.


def _require_unused_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return an output directory with no existing results, since a replay resends every row and would double count."""
    if out_dir and TableSet(spark, out_dir).exists():
        raise FileExistsError(
            f"{out_dir} already holds a result; replay into a new folder"
        )
    return out_dir or new_output_path(spark, "replay")


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest tally files in modification order, and return one row per newly loaded file with its fact totals."""
    store = bootstrap_store(spark, data_dir, out_dir)
    existing_files = store.read("processed_files")
    replay(
        spark,
        data_dir,
        ["tally_files"],
        partial(ingest_arriving_files, store=store),
        in_order_of="modified_at",
    )
    election = store.election()
    new_files = election.ledger.select("filename").join(
        existing_files, "filename", "left_anti"
    )
    return with_fact_totals(new_files, "filename", election, "source_file")


def stream_party_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay votes as a stream and return party totals by province and election type."""
    totals = PartyTotals(spark, _require_unused_dir(spark, out_dir))
    replay(
        spark,
        data_dir,
        ["votes"],
        partial(totals.follow, election=open_election(spark, data_dir)),
    )
    return totals.read()


def stream_unit_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay votes and ballot stats as separate streams and return each unit's reconciliation status."""
    status = UnitStatus(spark, _require_unused_dir(spark, out_dir))
    replay(spark, data_dir, ["votes", "ballot_stats"], status.follow)
    return status.read()


def stream_ocr_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay OCR responses, including late and duplicate ones, and return hourly volume and failure metrics."""
    health = OcrHealth(spark, _require_unused_dir(spark, out_dir))
    replay(spark, data_dir, ["ocr_responses"], health.follow)
    return health.read()


def _replay_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[FormVerdicts, dict[str, DataFrame]]:
    verdicts = FormVerdicts(spark, _require_unused_dir(spark, out_dir))
    static_tables = {
        name: spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(f"{data_dir}/{name}.parquet")
        )
        for name in ("form_scans", "parties", "rosters")
    }
    # The state gets one partition per input split of the responses, so small splits keep state partitions small.
    with sizes_at_most(spark, SMALL_TASK_SETTINGS):
        replay(
            spark,
            data_dir,
            ["ocr_responses"],
            partial(verdicts.follow, **static_tables),
        )
    return verdicts, static_tables


def stream_form_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay OCR responses and return form verdicts, computed once all required pages arrive and updated on rereads."""
    verdicts, _ = _replay_verdicts(spark, data_dir, out_dir)
    return verdicts.read()


def stream_waiting_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all OCR responses and return the forms that are still incomplete, with the pages buffered in state."""
    verdicts, static_tables = _replay_verdicts(spark, data_dir, out_dir)
    return verdicts.waiting(static_tables["form_scans"], static_tables["rosters"])


PLANS = (
    stream_ingest_files,
    stream_party_totals,
    stream_unit_reconciliation,
    stream_ocr_health,
    stream_form_verdicts,
    stream_waiting_forms,
)
