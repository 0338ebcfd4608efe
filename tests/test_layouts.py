"""Test that partitioning by province and bucketing by location preserve results while scanning or shuffling less."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotmill import Election, Selection, Store
from ballotmill.__main__ import main
from ballotmill.election import province_partition_key
from ballotmill.jobs.catalog import get_all_plans
from ballotmill.jobs.loading import (
    bootstrap_store,
    compact,
    delete_file,
    load_new_files,
    refresh_totals,
    reload_edited_files,
    partition_by_province,
    split_store_by_province,
)
from ballotmill.jobs.rankings import top_results
from ballotmill.operators.totals import located_ballots, located_votes
from ballotmill.schemas import FACT_TABLES, PROVINCE_KEY, SCHEMAS
from ballotmill.sources.buckets import BucketedCopy
from ballotmill.sources.file_tree import PackedFiles
from ballotmill.sources.store import is_partitioned_by_province
from ballotmill.vocabulary import DOMESTIC, LIST, SCORES
from tests.plain import loader
from tests.support import (
    assert_same_rows,
    at_minute,
    executed_plan_nodes,
    make_df,
    read_tables,
    collect_sorted,
    write_tables,
)

PLANS = get_all_plans()


@pytest.fixture(scope="module")
def split_sample(spark, sample_dir):
    store = bootstrap_store(spark, sample_dir, None)
    main(["store", "--store", store.folder.path, "--split"])
    return store


@pytest.fixture(scope="module")
def awkward_layouts(spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("layouts") / "ผล 50% 'x'"
    store = bootstrap_store(spark, awkward_dir, f"{folder}/split [1]")
    partition_by_province(store)
    main(["bucket", store.folder.path, f"{folder}/copy", "--buckets", "3"])
    return [f"{folder}/split [1]", f"{folder}/copy"]


def test_load_preserves_facts_in_each_province_partition(spark, data_dir, tables):
    def summarize(store):
        provinces = {row["lid"]: row["province"] for row in store["locations"]}
        counts = Counter()
        totals = Counter()
        for name, measure in zip(FACT_TABLES, ("valid_ballots", "votes_received")):
            for fact in store[name]:
                counts[name, provinces.get(fact["location_key"])] += 1
                totals[name, provinces.get(fact["location_key"])] += fact[measure]
        return counts, totals

    (before, _), (after, totals) = summarize(tables), summarize(
        loader.Store(tables).load(tables["tally_files"])
    )
    result = split_store_by_province(spark, data_dir)
    expected = [
        dict(zip(result.columns, (*key, before[key], after[key], totals[key])))
        for key in before | after
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("level", "threshold"), [("province", "-1"), ("district", "10m")]
)
def test_leaderboard_prunes_province_partitions(
    spark, sample_dir, split_sample, settings, level, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    locations = read_tables(sample_dir)["locations"]
    ((value, _),) = Counter(row[level] for row in locations if row[level]).most_common(
        1
    )
    provinces = {row["province"] for row in locations if row[level] == value}
    partition_keys = (
        spark.range(1)
        .select(*(province_partition_key(F.lit(province)) for province in provinces))
        .first()
    )
    files = split_sample.read("votes").inputFiles()
    matching_files = [
        file for file in files if any(key in file for key in partition_keys)
    ]

    ranked = top_results(split_sample.election().where(LIST, **{level: [value]}))
    assert_same_rows(
        ranked,
        top_results(
            Election.from_folder(spark, sample_dir).where(LIST, **{level: [value]})
        ),
    )
    (scan,) = (
        node
        for node in executed_plan_nodes(ranked)
        if node.name.startswith("Scan") and "party_key" in node.columns
    )
    assert 0 < scan.metrics["numFiles"] == len(matching_files) < len(files)
    assert ("dynamicpruning" in scan.text) == (level == "district")


def test_interrupted_partitioning_commits_nothing(spark, awkward_dir, monkeypatch):
    store = bootstrap_store(spark, awkward_dir, None)
    write_part = Store.write_part
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Store,
            "write_part",
            lambda *args: write_part(*args) or 1 / (args[1] != "votes"),
        )
        partition_by_province(store)
    assert not is_partitioned_by_province(store.snapshot())
    assert (
        partition_by_province(store).version
        == partition_by_province(store).version
        == 2
    )
    for name in FACT_TABLES:
        assert_same_rows(
            store.read(name).select(SCHEMAS[name].names), read_tables(awkward_dir)[name]
        )


def test_store_updates_preserve_partitioning(spark, tmp_path):
    def make_filename(province):
        return f"{province}_เขต1_ด_ต_1_{LIST}_{SCORES}.csv"

    def make_files(**votes):
        texts = {
            make_filename(province): f"หมายเลข,ชื่อพรรค,คะแนน\n1,x,{count}\n"
            for province, count in votes.items()
        }
        return PackedFiles(
            make_df(
                spark,
                "tally_files",
                [(path, at_minute(5), t.encode()) for path, t in texts.items()],
            )
        )

    def collect_vote_partitions():
        provinces = (
            store.read("locations")
            .select("province", province_partition_key("province"))
            .distinct()
        )
        return collect_sorted(
            store.read("votes").join(provinces, PROVINCE_KEY, "left"),
            "votes_received",
            "province",
        )

    # Synthetic votes: one at a location with a whitespace-padded province, and four whose locations are not loaded yet.
    sources = [
        ("p", None),
        ("a", make_filename("a")),
        ("a", None),
        ("b", None),
        ("never", None),
    ]
    votes = [
        (n, f"2566-{province}-1-ด-ต-1", LIST, None, 1, n, file)
        for n, (province, file) in enumerate(sources)
    ]
    location = ("2566-p-1-ด-ต-1", "2566", " p", "1", "ด", "ต", "1", DOMESTIC)
    data_dir = write_tables(
        tmp_path,
        locations=[location],
        votes=votes,
        processed_files=[(make_filename("a"), at_minute(0))],
    )
    store = bootstrap_store(spark, data_dir, None)
    refresh_totals(store, f"{tmp_path}/site")
    partition_by_province(store)

    reload_edited_files(store, make_files(a=10))
    assert collect_vote_partitions() == [
        (0, " p"),
        (2, "a"),
        (3, None),
        (4, None),
        (10, "a"),
    ]
    refresh_totals(store, f"{tmp_path}/site")
    load_new_files(store, make_files(b=20, p=30))
    delete_file(store, make_filename("a"))
    assert collect_vote_partitions() == (
        expected := [(0, " p"), (2, "a"), (3, "b"), (4, None), (20, "b"), (30, " p")]
    )
    totals = refresh_totals(store, f"{tmp_path}/site").read("party_totals")
    assert collect_sorted(totals, "province", "votes") == [
        (" p", 30),
        ("a", 2),
        ("b", 23),
    ]
    assert (
        len(compact(store).read("votes").inputFiles()) == 4
        and collect_vote_partitions() == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "constituency_winners",
        "reconcile_units",
        "filtered_ballot_summary",
        "area_rates",
    ],
)
def test_results_do_not_depend_on_the_layout(spark, awkward_dir, awkward_layouts, name):
    selection = Selection(None, {"province": ["ก", "ข"], "area": ["1", "10"]})
    expected = (
        PLANS[name](spark, awkward_dir, selection=selection).toArrow().to_pylist()
    )
    for folder in awkward_layouts:
        assert_same_rows(PLANS[name](spark, folder, selection=selection), expected)


def test_bucketed_copy_preserves_all_rows(spark, awkward_dir, awkward_layouts):
    election = BucketedCopy(spark, awkward_layouts[1]).election()
    for name in ("locations", *FACT_TABLES):
        assert_same_rows(election.table(name), read_tables(awkward_dir)[name])


def test_bucketed_facts_join_locations_without_shuffle(
    spark, sample_dir, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bucketed = BucketedCopy(spark, str(tmp_path))
    votes = read_tables(sample_dir)["votes"]
    written = bucketed.refresh(Election.from_folder(spark, sample_dir), buckets=8)
    ((hot_key, _),) = Counter(vote["location_key"] for vote in votes).most_common(1)
    assert collect_sorted(written.read("hot_locations"), "lid") == [hot_key]
    sizes = collect_sorted(
        written.read("votes").groupBy("_metadata.file_path").count(), "count"
    )
    assert len(sizes) == 8 and sizes[-1] < 1.3 * sum(sizes) / 8

    for join_fn in (located_votes, located_ballots):
        node_counts = Counter(
            node.name
            for node in executed_plan_nodes(
                join_fn(bucketed.election().at_places(), ["district"])
            )
        )
        assert (node_counts["Exchange"], node_counts["ShuffledHashJoin"]) == (0, 1)
