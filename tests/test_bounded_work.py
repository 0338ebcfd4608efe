"""Test that shuffle, broadcast and per-task data sizes stay bounded. All rows and files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ballotmill import Election, Store, session
from ballotmill.jobs import loading, maps, models, rankings, streams
from ballotmill.jobs.loading import bootstrap_store, delete_files, refresh_totals
from ballotmill.jobs.tally_files import select_new_files
from ballotmill.operators import joining, totals
from ballotmill.operators.bloom import anti_join
from ballotmill.session import get_conf_bytes, sizes_at_most
from ballotmill.sources import changes, file_tree
from ballotmill.sources.table_set import Transaction, TableSet
from ballotmill.vocabulary import CONST, DOMESTIC, LIST, PLACE_LEVELS
from tests.support import (
    assert_same_rows,
    at_minute,
    executed_plan_nodes,
    make_df,
    rows_of,
    run_sql,
    collect_sorted,
    write_tables,
)

UNITS, PARTIES = 60, 20


@pytest.fixture(scope="module")
def counted_dir(tmp_path_factory):
    """Party-list votes with one file per unit, three units per place, and a hot location with a third of all rows."""
    vote_keys = [
        (unit, pid)
        for unit in [*range(UNITS), *[0] * (UNITS // 2)]
        for pid in range(PARTIES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("counted"),
        locations=[
            (f"u{n}", "2566", "p", "1", "d", f"s{n // 3}", str(n), DOMESTIC)
            for n in range(UNITS)
        ],
        parties=[(pid, f"party {pid}") for pid in range(PARTIES)],
        votes=[
            (n, f"u{unit}", LIST, None, pid, 1 + n % 7, f"{unit}.csv")
            for n, (unit, pid) in enumerate(vote_keys)
        ],
        processed_files=[(f"{unit}.csv", at_minute(5 * unit)) for unit in range(UNITS)],
    )


def record_calls(monkeypatch, target, name, capture=lambda *args: args[0]):
    """Spy on a function and return a list that collects `capture(*args)` for each subsequent call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(capture(*args)) or original(*args)
    )
    return calls


def shuffles_with_column(df, column):
    """Return the Exchange nodes in the executed plan that include the given column."""
    return [
        node
        for node in executed_plan_nodes(df.select("*"))
        if node.name == "Exchange" and column in node.columns
    ]


def test_version_diff_shuffles_only_rows_from_modified_files(
    spark, counted_dir, monkeypatch
):
    store = bootstrap_store(spark, counted_dir, None)
    txn = store.begin()
    is_modified = F.col("vid").isin(100, 101)
    swapped_key = F.when(is_modified, 1 - F.col("party_key")).otherwise(
        F.col("party_key")
    )
    txn.replace("votes", store.read("votes").withColumn("party_key", swapped_key))
    written_dfs = record_calls(
        monkeypatch, TableSet, "write_part", lambda _, name, df, path: df
    )
    added_df, removed_df = changes.row_changes(txn.base, txn.commit(), "votes")
    assert collect_sorted(added_df, "vid", "party_key") == [(100, 1), (101, 0)]
    assert collect_sorted(removed_df, "vid", "party_key") == [(100, 0), (101, 1)]
    shuffle_counts = [
        node.metrics["shuffleRecordsWritten"]
        for df in written_dfs
        for node in shuffles_with_column(df, "vid")
    ]
    assert 0 < max(shuffle_counts) <= 2 * PARTIES


def test_repartitioned_totals_match_and_hot_place_is_preaggregated(
    spark, counted_dir, monkeypatch
):
    monkeypatch.setattr(totals, "VOTES_PER_TASK", 200)
    election = Election.from_folder(spark, counted_dir)
    totals_df = totals.aggregate_votes_by_party(
        election, PLACE_LEVELS, gather_by=PLACE_LEVELS
    )
    assert_same_rows(
        totals_df, rows_of(totals.aggregate_votes_by_party(election, PLACE_LEVELS))
    )
    assert (
        max(
            node.metrics["shuffleRecordsWritten"]
            for node in shuffles_with_column(totals_df, "votes")
        )
        == (UNITS - 2) * PARTIES
    )


def test_hour_join_shuffles_votes_once_without_file_or_location_columns(
    spark, counted_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    checkpointed_dfs = record_calls(monkeypatch, rankings, "checkpoint")
    assert_same_rows(
        rankings.count_progress(spark, counted_dir),
        run_sql("count_progress", counted_dir),
    )
    (join_shuffle,) = (
        node
        for node in shuffles_with_column(checkpointed_dfs[-1], "hour_votes")
        if "hour_start" not in node.columns
    )
    assert not {"source_file", "location_key"} & set(join_shuffle.columns)


def test_more_filter_sets_do_not_shuffle_more_rows(spark, counted_dir, settings):
    def count_shuffled_rows(filter_names):
        election = (
            Election.from_folder(spark, counted_dir)
            .where(LIST)
            .per_filter_set(dict.fromkeys(filter_names, {}))
        )
        winners_df = rankings.find_place_winners(election, ["filter_name"])
        assert collect_sorted(winners_df, "filter_name") == sorted(
            filter_names * (UNITS // 3)
        )
        return sum(
            node.metrics["shuffleRecordsWritten"]
            for node in executed_plan_nodes(winners_df)
            if node.name == "Exchange"
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": "160"})
    assert count_shuffled_rows("a") == count_shuffled_rows("abcde")


def test_delete_does_not_shuffle_retained_rows(
    spark, counted_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = bootstrap_store(spark, counted_dir, None)
    writes = record_calls(
        monkeypatch, Store, "write_part", lambda _, name, df, path: (name, df)
    )
    remaining_df = delete_files(
        store, spark.range(1, 13).select(F.format_string("%d.csv", "id"))
    ).read("votes")
    assert set(collect_sorted(remaining_df, "source_file")) == {
        f"{unit}.csv" for unit in (0, *range(13, UNITS))
    }
    assert remaining_df.count() == (UNITS + UNITS // 2 - 12) * PARTIES
    assert (
        sum(
            node.metrics["shuffleRecordsWritten"]
            for node in shuffles_with_column(dict(writes)["votes"], "vid")
        )
        < 14 * PARTIES
    )


def test_anti_join_keeps_unmatched_rows_when_bloom_filter_is_saturated(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, keys_df = (
        spark.range(size).select(F.nullif("id", F.lit(0)).alias("id"))
        for size in (3100, 3000)
    )
    assert collect_sorted(anti_join(df, keys_df, max_bytes=64), "id") == [
        None,
        *range(3000, 3100),
    ]


def test_size_configs_are_restored_after_overlapping_contexts(spark, settings):
    settings({(conf_key := "spark.sql.files.maxPartitionBytes"): "1g"})
    first = sizes_at_most(spark, {conf_key: 100})
    second = sizes_at_most(spark, {conf_key: 200})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert get_conf_bytes(spark, conf_key) == 100
    assert spark.conf.get(conf_key) == "1g"


def broadcast_columns(df):
    return {
        name
        for node in executed_plan_nodes(df)
        if node.name == "BroadcastExchange"
        for name in node.columns
    }


def test_refresh_does_not_rebroadcast_large_dimensions(
    spark, counted_dir, tmp_path, monkeypatch
):
    store = bootstrap_store(spark, counted_dir, None)
    key = F.sha2(F.col("id").cast("string"), 512)
    txn = store.begin()
    for name in ("locations", "candidates"):
        unreferenced_df = spark.range(40_000).select(
            key.alias(store.read(name).columns[0])
        )
        txn.append(
            name,
            store.read(name)
            .limit(0)
            .unionByName(unreferenced_df, allowMissingColumns=True),
        )
    txn.commit()
    refresh_totals(store, str(tmp_path))
    remaining_df = delete_files(store, ["7.csv"]).read("votes")
    broadcasts = record_calls(
        monkeypatch,
        TableSet,
        "write_part",
        lambda _, name, df, path: broadcast_columns(df),
    )
    published_df = refresh_totals(store, str(tmp_path)).read("party_totals")
    assert sum(collect_sorted(published_df, "votes")) == sum(
        collect_sorted(remaining_df, "votes_received")
    )
    assert len(broadcasts) == 3 and "location_key" not in set().union(*broadcasts)


def test_filenames_in_large_listing_are_not_broadcast(spark, monkeypatch):
    filename = F.concat(F.sha2(F.col("id").cast("string"), 512), F.lit(".csv"))
    listing_df = spark.range(80_000).select(
        filename.alias("file_path"), F.timestamp_seconds("id").alias("modified_at")
    )
    broadcasts = record_calls(monkeypatch, F, "broadcast")
    selection = select_new_files(
        listing_df, spark.range(0, 200_000, 2).select(filename.alias("filename"))
    )
    assert (
        selection.wanted,
        selection.passed_over,
        selection.files.count(),
        broadcasts,
    ) == (40_000, 40_000, 40_000, [])


def large_files(spark):
    """Return 10 MB of file contents in a single partition."""
    path = F.format_string("a/%d.csv", "id")
    content = F.repeat(F.sha2(F.col("id").cast("string"), 256), 1600)
    return spark.range(100, numPartitions=1).select(
        path.alias("file_path"), content.cast("binary").alias("content")
    )


def test_files_are_written_and_read_in_bounded_batches(spark, tmp_path, monkeypatch):
    original_place = file_tree._place

    def record_batch_sizes(root, batches):
        for batch in original_place(root, batches):
            yield batch.set_column(
                2, "batch_rows", pa.repeat(batch.num_rows, batch.num_rows)
            )

    monkeypatch.setattr(file_tree, "_place", record_batch_sizes)
    files_df = large_files(spark).withColumn("batch_rows", F.lit(0).cast("long"))
    written_df = file_tree.FileTree(spark, str(tmp_path), tasks=1).place(files_df)
    assert (
        written_df.count() == 100 and max(collect_sorted(written_df, "batch_rows")) < 25
    )
    fetched_batches = list(
        file_tree._fetch_contents(
            str(tmp_path), written_df.toArrow().combine_chunks().to_batches()
        )
    )
    assert max(batch.nbytes for batch in fetched_batches) < 3 << 20
    assert_same_rows(
        large_files(spark),
        [row for batch in fetched_batches for row in batch.to_pylist()],
    )


def test_export_is_staged_in_bounded_row_groups(spark, tmp_path, monkeypatch):
    def get_row_group_sizes(*_):
        (metadata,) = map(pq.read_metadata, tmp_path.rglob("parts-*/*.parquet"))
        return [
            metadata.row_group(index).num_rows
            for index in range(metadata.num_row_groups)
        ]

    row_group_sizes = record_calls(
        monkeypatch, file_tree.FileTree, "_unpack", get_row_group_sizes
    )
    file_tree.FileTree(spark, str(tmp_path), tasks=1).write(large_files(spark))
    assert (
        sum(row_group_sizes[0]) == len(list(tmp_path.glob("a/*.csv"))) == 100
        and max(row_group_sizes[0]) < 25
    )


def assert_bounded_vote_aggregation(df, level):
    """Assert votes are shuffled once, with partitions scaled to row count, and per-line or per-party sums are not."""
    vote_shuffles = [
        node
        for node in shuffles_with_column(df, level)
        if {"party_key", "party", "buf"} & set(node.columns)
    ]
    *hot_key_shuffles, main_shuffle = sorted(
        vote_shuffles, key=lambda node: node.metrics["shuffleRecordsWritten"]
    )
    assert all(
        node.metrics["shuffleRecordsWritten"] <= PARTIES for node in hot_key_shuffles
    )
    assert (
        "REPARTITION_BY_NUM" in main_shuffle.text
        and main_shuffle.metrics["numPartitions"] >= 13
    )


@pytest.fixture
def few_votes_per_task(monkeypatch):
    monkeypatch.setattr(totals, "VOTES_PER_TASK", 150)


def test_unit_profiles_are_aggregated_in_bounded_tasks(
    spark, counted_dir, few_votes_per_task
):
    assert_bounded_vote_aggregation(
        models.build_unit_profiles(Election.from_folder(spark, counted_dir)), "lid"
    )


def test_transfer_estimate_shuffles_votes_once(
    spark, counted_dir, few_votes_per_task, monkeypatch
):
    election = Election.from_folder(spark, counted_dir)
    candidate_columns = {"election_type": F.lit(CONST), "candidate_key": F.lit("c")}
    votes_df = election.votes.union(
        election.votes.where(F.col("vid") == 100).withColumns(candidate_columns)
    )
    election = election.with_tables(
        votes=votes_df, candidates=make_df(spark, "candidates", [("c", 1, "name", 1)])
    )
    checkpointed_dfs = record_calls(monkeypatch, models, "checkpoint")
    assert collect_sorted(
        models.estimate_vote_transfers(election), "share"
    ) == pytest.approx([1] * PARTIES)
    assert_bounded_vote_aggregation(checkpointed_dfs[0], "lid")


def test_area_party_votes_are_aggregated_in_bounded_tasks(
    spark, counted_dir, few_votes_per_task
):
    result = rankings.area_party_votes(spark, counted_dir)
    assert_same_rows(result, run_sql("area_party_votes", counted_dir))
    assert_bounded_vote_aggregation(result, "subdistrict")


def test_area_winners_are_computed_in_bounded_tasks(
    spark, counted_dir, few_votes_per_task
):
    result = rankings.area_winners(spark, counted_dir)
    assert_same_rows(result, run_sql("area_winners", counted_dir))
    assert_bounded_vote_aggregation(result, "subdistrict")


def test_published_layers_are_aggregated_in_bounded_tasks(
    spark, counted_dir, few_votes_per_task, monkeypatch
):
    checkpointed_dfs = record_calls(monkeypatch, maps, "checkpoint")
    maps.publish_map_layers(spark, counted_dir)
    assert_bounded_vote_aggregation(checkpointed_dfs[0], "subdistrict")


def capture_stream_settings(spark, job, folder, monkeypatch):
    """Return the state partition count and split size a job would use to stream 40 OCR response files."""

    def capture_and_abort(stream_df, *_):
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.files.maxPartitionBytes",
        )
        raise InterruptedError(
            [get_conf_bytes(stream_df.sparkSession, key) for key in conf_keys]
        )

    write_tables(folder / "static")
    for name in ("form_scans", "parties", "rosters"):
        (folder / f"{name}.parquet").write_bytes(
            (folder / "static" / f"{name}.parquet").read_bytes()
        )
    responses_df = make_df(
        spark, "ocr_responses", [(n, n, 1, at_minute(n), 500, "") for n in range(40)]
    )
    responses_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{folder}/ocr_responses.parquet"
    )
    monkeypatch.setattr(streams, "start_batches", capture_and_abort)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, str(folder))
    return exc_info.value.args[0]


@pytest.fixture
def large_splits(settings):
    """Set a 4 MB open cost per file and a split size large enough to fit all files."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.openCostInBytes": "4m",
        }
    )
    settings({"spark.sql.shuffle.partitions": "40"})


def test_verdict_stream_scales_tasks_with_response_volume(
    spark, tmp_path, large_splits, monkeypatch
):
    assert capture_stream_settings(
        spark, streams.stream_form_verdicts, tmp_path, monkeypatch
    ) == [40, 4 << 20]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_waiting_forms_stream_scales_state_partitions_with_response_volume(
    spark, tmp_path, large_splits, monkeypatch
):
    assert capture_stream_settings(
        spark, streams.stream_waiting_forms, tmp_path, monkeypatch
    ) == [40, 4 << 20]


def test_map_coverage_is_aggregated_in_bounded_tasks(
    spark, counted_dir, few_votes_per_task
):
    result = maps.map_coverage(spark, counted_dir)
    assert_same_rows(result, run_sql("map_coverage", counted_dir))
    assert_bounded_vote_aggregation(result, "subdistrict")


def test_region_winners_are_computed_in_bounded_tasks(
    spark, counted_dir, few_votes_per_task, monkeypatch
):
    coordinates_df = make_df(
        spark,
        "coordinates",
        [("d", f"s{n}", "1", 13.0, 100.0 + n) for n in range(UNITS // 3)],
    )
    winner_dfs = record_calls(monkeypatch, maps, "with_chain")
    regions_df = maps.grow_regions(
        Election.from_folder(spark, counted_dir), coordinates_df
    )
    assert collect_sorted(regions_df, "region_places") == [1] * (UNITS // 3)
    assert_bounded_vote_aggregation(winner_dfs[0], "subdistrict")


def make_scattered_store(spark, data_dir, partitioned=False):
    """Create a store with votes of both ballot types spread across 12 partitions."""
    store = bootstrap_store(spark, data_dir, None)
    if partitioned:
        loading.partition_by_province(store)
    txn = store.begin()
    ballot_type = F.when(F.col("source_file").endswith("7.csv"), CONST).otherwise(LIST)
    txn.replace(
        "votes",
        store.read("votes").withColumn("election_type", ballot_type).repartition(12),
    )
    txn.commit()
    return store


@pytest.mark.parametrize("split", [False, True])
def test_compaction_bounds_sort_size_and_writes_few_sorted_files(
    spark, counted_dir, split, monkeypatch
):
    monkeypatch.setattr(loading, "ROWS_PER_SORT", 100, raising=False)
    store = make_scattered_store(spark, counted_dir, split)
    df_class = type(spark.range(0))
    original_rows = rows_of(store.read("votes"))
    partition_counts = record_calls(
        monkeypatch, df_class, "repartitionByRange", lambda *args: args[1]
    )
    compacted = loading.compact(store, ["votes"], rows_per_file=1000)
    assert (
        len(partition_counts) == 1 and len(original_rows) / partition_counts[0] <= 100
    )
    assert_same_rows(compacted.read("votes"), original_rows)
    files = [
        pq.read_table(file, partitioning=None).to_pylist()
        for file in compacted.read("votes").inputFiles()
    ]
    assert len(files) == (2 if split else 3)
    for ballot_type in (LIST, CONST):
        source_files = sorted(
            [row["source_file"] for row in file if row["election_type"] == ballot_type]
            for file in files
        )
        assert sum(source_files, []) == sorted(sum(source_files, []))
    assert (
        loading.compact(store, ["votes"], rows_per_file=1000).version
        == compacted.version
    )
    remaining_df = delete_files(store, ["8.csv"]).read("votes")
    assert_same_rows(
        remaining_df, [row for row in original_rows if row["source_file"] != "8.csv"]
    )


def test_compaction_interrupted_before_commit_leaves_store_unchanged(
    spark, counted_dir, monkeypatch
):
    def fail_commit(_):
        raise InterruptedError

    monkeypatch.setattr(loading, "ROWS_PER_SORT", 100)
    store = make_scattered_store(spark, counted_dir)
    original_rows = rows_of(store.read("votes"))
    monkeypatch.setattr(Transaction, "commit", fail_commit)
    with pytest.raises(InterruptedError):
        loading.compact(store, ["votes"])
    assert_same_rows(store.read("votes"), original_rows)


@pytest.fixture
def contested_dir(tmp_path, settings, few_votes_per_task):
    """Votes of both ballot types, with a broadcast threshold that fits the parties but not the candidates."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "160"})
    vote_keys = [
        (f"u{unit}", *ballot_line)
        for unit in range(UNITS)
        for pid in range(PARTIES)
        for ballot_line in ((LIST, None, pid), (CONST, f"c{unit // 6}-{pid}", None))
    ]
    return write_tables(
        tmp_path,
        locations=[
            (f"u{n}", "2566", "p", "1", "d", f"s{n}", "1", DOMESTIC)
            for n in range(UNITS)
        ],
        parties=[(pid, f"party {pid}") for pid in range(PARTIES)],
        candidates=[
            (f"c{area}-{n}", n, f"name {n}", n // 2)
            for area in range(UNITS // 6)
            for n in range(PARTIES)
        ],
        votes=[(n, *key, 1 + n % 7, None) for n, key in enumerate(vote_keys)],
        coordinates=[("d", f"s{n}", "1", 13.0, 100.0 + n) for n in range(UNITS)],
    )


def assert_bounded_party_aggregation(df):
    """Assert votes are shuffled only once after the party join, with partitions scaled to row count."""
    (shuffle,) = (
        node
        for node in shuffles_with_column(df, "subdistrict")
        if "party" in node.columns
    )
    assert (
        "REPARTITION_BY_NUM" in shuffle.text and shuffle.metrics["numPartitions"] >= 17
    )


def test_party_votes_use_bounded_tasks_with_many_candidates(spark, contested_dir):
    result = rankings.area_party_votes(spark, contested_dir)
    assert_same_rows(result, run_sql("area_party_votes", contested_dir))
    assert_bounded_party_aggregation(result)


def test_winners_use_bounded_tasks_with_many_candidates(spark, contested_dir):
    result = rankings.area_winners(spark, contested_dir)
    assert_same_rows(result, run_sql("area_winners", contested_dir))
    assert_bounded_party_aggregation(result)


def test_published_layers_use_bounded_tasks_with_many_candidates(
    spark, contested_dir, monkeypatch
):
    checkpointed_dfs = record_calls(monkeypatch, maps, "checkpoint")
    assert_same_rows(
        maps.publish_map_layers(spark, contested_dir),
        run_sql("publish_map_layers", contested_dir),
    )
    assert_bounded_party_aggregation(checkpointed_dfs[0])


def test_waiting_forms_are_listed_without_shuffling_page_tallies(
    spark, awkward_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    nodes = executed_plan_nodes(streams.stream_waiting_forms(spark, awkward_dir))
    (metrics,) = (
        node.metrics
        for node in nodes
        if node.name == "Exchange" and "readings" in node.columns
    )
    assert 0 < metrics["dataSize"] <= 200 * metrics["shuffleRecordsWritten"]


def test_map_coverage_uses_bounded_tasks_with_many_candidates(spark, contested_dir):
    result = maps.map_coverage(spark, contested_dir)
    assert_same_rows(result, run_sql("map_coverage", contested_dir))
    assert_bounded_party_aggregation(result)


def location_join_shuffles(df, measure):
    """Return the fact-side shuffles of the location join that include the given measure."""
    return [
        node
        for node in shuffles_with_column(df, "location_key")
        if measure in node.columns
    ]


def test_large_location_join_scales_partitions_with_vote_rows(spark, contested_dir):
    shuffles = location_join_shuffles(
        rankings.area_winners(spark, contested_dir), "votes"
    )
    assert shuffles and all(
        "REPARTITION_BY_NUM" in node.text and node.metrics["numPartitions"] >= 17
        for node in shuffles
    )


def test_hot_location_is_salted_into_bounded_groups(
    spark, counted_dir, few_votes_per_task, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    salted_dfs = record_calls(monkeypatch, joining, "join_in_tasks")
    assert_same_rows(
        rankings.area_party_votes(spark, counted_dir),
        run_sql("area_party_votes", counted_dir),
    )
    group_sizes = collect_sorted(
        salted_dfs[0].groupBy("location_key", "slice").count(), "count"
    )
    assert len(group_sizes) > UNITS and max(group_sizes) <= totals.VOTES_PER_TASK


def test_scan_shuffles_only_filtered_votes_when_partition_count_is_capped(
    spark, counted_dir, few_votes_per_task, monkeypatch
):
    monkeypatch.setattr(session, "STREAMED_PARTITIONS", 5, raising=False)
    subdistricts = ["s1", "s2"]
    result = rankings.find_place_winners(
        Election.from_folder(spark, counted_dir).where(subdistrict=subdistricts)
    ).drop("parties")
    assert_same_rows(
        result,
        [
            row
            for row in run_sql("area_winners", counted_dir)
            if row["subdistrict"] in subdistricts
        ],
    )
    (metrics,) = (node.metrics for node in location_join_shuffles(result, "votes"))
    assert (metrics["numPartitions"], metrics["shuffleRecordsWritten"]) == (
        5,
        3 * len(subdistricts) * PARTIES,
    )


@pytest.fixture(scope="module")
def accounted_dir(tmp_path_factory):
    """Ballot stats with a hot location. Each place has zero to two coordinate rows, some with a null latitude."""
    units = [*range(UNITS), *range(UNITS), *[3] * 300]
    return write_tables(
        tmp_path_factory.mktemp("accounted"),
        locations=[
            (f"u{n}", "2566", "p", "1", "d", f"s{n // 3}", str(n), DOMESTIC)
            for n in range(UNITS)
        ],
        ballot_stats=[
            (n, f"u{unit}", LIST, 900 + n, 500, 480, 15, 5, n, None)
            for n, unit in enumerate(units)
        ],
        coordinates=[
            ("d", f" s{n}", "1", n % 5 or None, 100.0)
            for n in range(UNITS // 3)
            for _ in range(n % 3)
        ],
    )


def test_layer_ballot_stats_are_aggregated_in_bounded_tasks(
    spark, accounted_dir, few_votes_per_task, monkeypatch
):
    checkpointed_dfs = record_calls(monkeypatch, maps, "checkpoint")
    assert_same_rows(
        maps.publish_map_layers(spark, accounted_dir),
        run_sql("publish_map_layers", accounted_dir),
    )
    shuffles = shuffles_with_column(
        checkpointed_dfs[0].where(F.col("layer") != "winner"), "subdistrict"
    )
    main_shuffle = max(shuffles, key=lambda node: node.metrics["shuffleRecordsWritten"])
    assert (
        "REPARTITION_BY_NUM" in main_shuffle.text
        and main_shuffle.metrics["shuffleRecordsWritten"] == 2 * (UNITS - 3) + 1
    )


def test_coverage_join_scales_partitions_with_coordinate_rows(
    spark, accounted_dir, monkeypatch
):
    assert_same_rows(
        maps.map_coverage(spark, accounted_dir), run_sql("map_coverage", accounted_dir)
    )
    layers_df = maps.checkpoint(
        maps.build_map_layers(Election.from_folder(spark, accounted_dir))
    )
    coordinates_df = spark.read.parquet(f"{accounted_dir}/coordinates.parquet")
    monkeypatch.setattr(totals, "VOTES_PER_TASK", 1)
    (shuffle,) = shuffles_with_column(
        maps.compute_map_coverage(layers_df, coordinates_df, [LIST]), "sheet_rows"
    )
    assert (
        "REPARTITION_BY_NUM" in shuffle.text
        and shuffle.metrics["numPartitions"] > coordinates_df.count()
    )
