"""Test incremental sync of a bucketed copy from a store. The small stores and their files are synthetic."""

from collections import Counter

import pytest

from ballotmill import Store
from ballotmill.__main__ import main
from ballotmill.jobs.loading import (
    bootstrap_store,
    delete_files,
    load_new_files,
    partition_by_province,
    update_bucketed_copy,
)
from ballotmill.operators.totals import located_votes
from ballotmill.schemas import SCHEMAS, STORE_TABLES
from ballotmill.sources import buckets
from ballotmill.sources.buckets import BucketedCopy
from ballotmill.sources.file_tree import PackedFiles
from ballotmill.vocabulary import CONST, DOMESTIC, LIST, SCORES
from tests.support import (
    assert_same_rows,
    at_minute,
    executed_plan_nodes,
    make_df,
    rows_of,
    write_tables,
)


def assert_equal_tables(copy, store, table_names=STORE_TABLES):
    election = copy.election()
    for name in table_names:
        assert_same_rows(
            election.table(name), store.read(name).select(SCHEMAS[name].names)
        )


def party_votes(tables):
    area_by_location = {
        row["lid"]: (row["province"], row["area"]) for row in tables["locations"]
    }
    party_names = {row["pid"]: row["name"] for row in tables["parties"]}
    party_by_candidate = {
        row["cid"]: row["party_number"] for row in tables["candidates"]
    }
    totals = Counter()
    for vote in tables["votes"]:
        pid = {
            LIST: vote["party_key"],
            CONST: party_by_candidate.get(vote["candidate_key"]),
        }.get(vote["election_type"])
        if vote["location_key"] in area_by_location and pid in party_names:
            totals[
                *area_by_location[vote["location_key"]],
                vote["election_type"],
                party_names[pid],
            ] += vote["votes_received"]
    return totals


def add_votes(store, location_keys):
    txn = store.begin()
    votes = [
        (1000 * txn.base.version + n, key, LIST, None, 1, n)
        for n, key in enumerate(location_keys)
    ]
    txn.append("votes", make_df(store.spark, "votes", votes))
    txn.commit()


@pytest.fixture
def followed(spark, tmp_path):
    """A store and its bucketed copy: 100 units of three vote rows, a hot key with a third of all rows, and a null key."""
    location_keys = [*map(str, range(100))] * 3 + ["hot"] * 150 + [None]
    votes = [
        (n, key, LIST, None, 1, n, f"{key}.csv") for n, key in enumerate(location_keys)
    ]
    locations = [
        (key, "2566", "p", "1", "d", "s", key, DOMESTIC)
        for key in set(location_keys) - {None}
    ]
    store = bootstrap_store(
        spark, write_tables(tmp_path / "tables", locations=locations, votes=votes), None
    )
    copy = BucketedCopy(spark, f"{tmp_path}/ผล 50% 'x'")
    copy.follow(store, buckets=4)
    return store, copy


def test_copy_syncs_corrections_and_new_files(spark, data_dir, tables, tmp_path):
    result = update_bucketed_copy(spark, data_dir, str(tmp_path))
    store = Store(spark, f"{tmp_path}/store")
    before = party_votes(tables)
    after = party_votes({name: rows_of(store.read(name)) for name in STORE_TABLES})
    assert_same_rows(
        result,
        [
            dict(zip(result.columns, (*key, before[key], after[key])))
            for key in {*before, *after}
        ],
    )
    assert_equal_tables(BucketedCopy(spark, f"{tmp_path}/copy"), store)


def test_update_writes_only_changes_and_keeps_joins_shuffle_free(
    spark, followed, settings
):
    def list_vote_files():
        return {
            file
            for (file,) in copy.read("votes")
            .select("_metadata.file_path")
            .distinct()
            .collect()
        }

    store, copy = followed
    initial_files = list_vote_files()
    new_file = (
        f"q_เขต1_ด_ต_1_{LIST}_{SCORES}.csv",
        at_minute(0),
        "หมายเลข,ชื่อพรรค,คะแนน\n1,x,5\n".encode(),
    )
    load_new_files(store, PackedFiles(make_df(spark, "tally_files", [new_file])))
    delete_files(store, ["7.csv", "hot.csv"])
    main(["bucket", store.folder.path, copy.folder.path.removesuffix("/bucketed")])
    assert (
        len(initial_files),
        len(initial_files - list_vote_files()),
        len(list_vote_files() - initial_files),
    ) == (4, 1, 2)

    updated_files = list_vote_files()
    partition_by_province(store)
    assert (
        copy.follow(store).version == copy.follow(store).version == 3
        and list_vote_files() == updated_files
    )
    delete_files(store, ["None.csv"])
    assert copy.follow(store).notes["updates"] == 3
    assert_equal_tables(copy, store)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = located_votes(copy.election(), ["province"])
    node_counts = Counter(node.name for node in executed_plan_nodes(joined_df))
    assert (
        node_counts["Exchange"],
        node_counts["ShuffledHashJoin"],
        joined_df.count(),
    ) == (0, 1, 298)


def test_copy_is_rewritten_on_new_skew_growth_or_update_limit(followed, monkeypatch):
    def append_and_get_update_count(location_keys):
        add_votes(store, location_keys)
        return copy.follow(store, buckets=4).notes["updates"]

    store, copy = followed
    assert append_and_get_update_count(["hot"] * 50) == 1
    assert (
        append_and_get_update_count(["5"] * 100) == 0
        and copy.read("hot_locations").count() == 2
    )
    assert append_and_get_update_count(list(map(str, range(700)))) == 0
    monkeypatch.setattr(buckets, "UPDATES_PER_REWRITE", 1)
    assert [append_and_get_update_count(["1"]), append_and_get_update_count(["2"])] == [
        1,
        0,
    ]
    assert_equal_tables(copy, store, ["votes"])


def test_failed_update_is_not_visible_and_different_store_replaces_copy(
    spark, followed, empty_dir, monkeypatch
):
    store, copy = followed
    add_votes(store, ["1", "hot"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_write_part = BucketedCopy.write_part
        patch.setattr(
            BucketedCopy,
            "write_part",
            lambda *args: original_write_part(*args) or 1 / (args[1] != "votes"),
        )
        copy.follow(store)
    assert copy.election().table("votes").count() == 451
    copy.follow(bootstrap_store(spark, empty_dir, None))
    assert copy.election().table("votes").isEmpty()
