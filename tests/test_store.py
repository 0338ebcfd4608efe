"""Store integration tests using a real directory tree: retries, corrections, aborted loads and the CLI."""

import os
import shutil
import time
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballotmill.__main__ import main
from ballotmill.jobs.loading import (
    BatchLoad,
    compact,
    delete_file,
    load_new_files,
    load_with_outcomes,
    reload_edited_files,
)
from ballotmill.jobs.rankings import party_leaderboard
from ballotmill.jobs.streams import start_folder_ingestion
from ballotmill.schemas import STORE_TABLES
from ballotmill.sources import file_tree, workspace
from ballotmill.sources.file_tree import FileTree
from ballotmill.sources.filesystem import Folder, uri_to_path
from ballotmill.sources.store import Store
from ballotmill.sources.table_set import TableSet
from ballotmill.vocabulary import CHECK, CONST, LIST, SCORES
from tests.support import (
    assert_same_rows,
    df_from_columns,
    read_files,
    collect_sorted,
    write_files,
)

# Synthetic tally files for a single polling unit.
LIST_FILE, CONST_FILE = (
    f"ก_เขต1_ด_ต_1_{ballot}_{SCORES}.csv" for ballot in (LIST, CONST)
)
CHECK_FILE = f"ก_เขต1_ด_ต_1_{LIST}_{CHECK}.csv"
UNIT_FILES = {
    f"a/{CONST_FILE}": "หมายเลข,ชื่อผู้สมัคร,พรรค,คะแนน\n1,นาย ก,หนึ่ง,5\n",
    f"b/c/d/e/{LIST_FILE}": "หมายเลข,ชื่อพรรค,คะแนน\n1,พรรคหนึ่ง,7\n2,พรรคสอง,0\n",
    CHECK_FILE: "รายการ,ตัวเลข\nบัตรดี,7\n",
}


@pytest.fixture
def folder(tmp_path):
    """Return a path containing glob metacharacters and characters that need URI escaping."""
    return tmp_path / "ผล [1] 50%"


@pytest.fixture
def store(spark, folder):
    return Store(spark, f"{folder}/store")


@pytest.fixture
def tree(spark, folder):
    write_files(folder / "files", UNIT_FILES)
    return FileTree(spark, f"{folder}/files")


def collect_votes(tables):
    return collect_sorted(tables.read("votes"), "votes_received")


def test_file_tree_round_trip(spark, folder):
    files = {
        "top.csv.gz": b"plain",
        "_a/.b/c:d/ก %20/_empty.csv": b"",
        "x/[y]*.csv": b"\xff" * 100_000,
    }
    tree = FileTree(spark, str(folder))
    stored = tree.write(
        df_from_columns(spark, file_path=list(files), content=list(files.values()))
    )
    assert collect_sorted(stored, "packed") == [False] * 3
    assert (
        dict(collect_sorted(tree.with_content(tree.listing()), "file_path", "content"))
        == read_files(folder)
        == files
    )


def test_files_with_invalid_paths_are_packed_and_can_be_overwritten(spark, tmp_path):
    tree = FileTree(spark, f"{tmp_path}/tree")
    paths = ["a/../../x", "ยาว" * 100, "ยาว" * 100 + "/x", "nul\0"]
    for content in (b"first", b"second"):
        stored = tree.write(
            df_from_columns(spark, file_path=paths, content=[content] * 4)
        )
        assert collect_sorted(stored, "packed") == [True] * 4
        actual = collect_sorted(
            tree.with_content(tree.listing()), "file_path", "content"
        )
        assert actual == [(path, content) for path in sorted(paths)]
    assert all(path.startswith("tree/_packed/") for path in read_files(tmp_path))


def test_large_folder_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tree, "_BATCH_ENTRIES", 10)
    write_files(tmp_path, {f"{number}.csv": b"" for number in range(25)})
    batches = file_tree._list_folders(
        str(tmp_path), iter([pa.record_batch({"file_path": [""]})])
    )
    assert [batch.num_rows for batch in batches] == [10, 10, 5]


def test_missing_file_is_logged_then_loaded_once_restored(store, tree, folder):
    listing = tree.listing()
    (folder / "files" / CHECK_FILE).unlink()
    report = load_new_files(
        store, SimpleNamespace(listing=lambda: listing, with_content=tree.with_content)
    )
    assert (report.loaded_files, collect_votes(store)) == (2, [0, 5, 7])
    failures = collect_sorted(store.read("load_failures"), "filename", "error")
    assert failures == [
        (CHECK_FILE, "the file cannot be opened: No such file or directory")
    ]

    write_files(folder / "files", UNIT_FILES)
    outcomes = collect_sorted(
        load_with_outcomes(store, tree), "outcome", "fact_rows", "logged"
    )
    assert outcomes == [("known", 1, 0), ("known", 2, 0), ("loaded", 1, 1)]


def test_initialise_preserves_existing_parquet_tables(
    spark, awkward_dir, store, folder
):
    os.makedirs(folder / "store")
    for name in ("locations", "parties", "votes"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", folder / "store")
    assert store.initialise() == ["candidates", "ballot_stats", "processed_files"]
    assert_same_rows(
        party_leaderboard(spark, store.folder.path),
        party_leaderboard(spark, awkward_dir),
    )


def test_delete_pushes_down_filter_and_rewrites_only_affected_files(
    spark, store, tree, monkeypatch, capsys
):
    before = load_new_files(store, tree).snapshot
    ballots_by_file = (
        before.read("votes")
        .groupBy("_metadata.file_path")
        .agg(F.collect_set("election_type").alias("ballots"))
    )
    assert collect_sorted(ballots_by_file, "ballots") == [[LIST], [CONST]]

    df_class = type(ballots_by_file)
    original_collect = type(ballots_by_file).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "collect",
            lambda df: df.explain("formatted") or original_collect(df),
        )
        after = delete_file(store, CONST_FILE)
    assert f"EqualTo(source_file,{CONST_FILE})" in capsys.readouterr().out
    assert collect_votes(store) == [0, 7]
    assert after.parts["votes"][:1] == before.parts["votes"]
    assert store.folder.read_text("_commits/0000000002.json").count(".parquet") == 1


def test_failed_files_are_retried_and_edited_files_reloaded(store, tree, folder):
    write_files(folder / "files", {CHECK_FILE: "รายการ,ตัวเลข\nบัตรดี,inf\n"})
    first_report = load_new_files(store, tree)
    assert (
        first_report.loaded_files,
        first_report.failed_files,
        first_report.snapshot.read("ballot_stats").count(),
    ) == (2, 1, 0)
    assert collect_sorted(store.read("candidates"), "name", "party_number") == [
        ("นาย ก", 1)
    ]

    edits = {
        CHECK_FILE: UNIT_FILES[CHECK_FILE],
        f"b/c/d/e/{LIST_FILE}": "คะแนน,ชื่อพรรค,หมายเลข\n9,พรรคสาม,3",
        f"a/{CONST_FILE}": "",
    }
    write_files(folder / "files", edits)
    for name in edits.keys() - {CHECK_FILE}:
        os.utime(folder / "files" / name, (time.time() + 60,) * 2)
    assert load_new_files(store, tree).loaded_files == 1
    assert collect_votes(store) == [0, 5, 7]

    reload_report = reload_edited_files(store, tree)
    assert (
        reload_report.loaded_files,
        reload_report.failed_files,
        collect_votes(store),
    ) == (1, 1, [5, 9])
    assert collect_sorted(store.read("parties"), "pid") == [1, 2, 3]
    assert collect_sorted(store.read("processed_files"), "filename") == sorted(
        [LIST_FILE, CONST_FILE, CHECK_FILE]
    )
    errors = collect_sorted(store.read("load_failures"), "folder", "error")
    assert errors == [
        ("", "a number does not fit in 32 bits"),
        ("a", "no header record"),
    ]
    assert collect_votes(first_report.snapshot) == [0, 5, 7]


def test_load_is_atomic_on_write_failure(store, tree, monkeypatch):
    def raise_disk_error(_):
        raise OSError("lost disk")

    with monkeypatch.context() as patch:
        patch.setattr(BatchLoad, "write_ballot_stats", raise_disk_error)
        with pytest.raises(OSError, match="lost disk"):
            load_new_files(store, tree)
    assert all(store.read(name).isEmpty() for name in STORE_TABLES)
    assert collect_votes(load_new_files(store, tree).snapshot) == [0, 5, 7]


def test_remove_rewrites_only_affected_files_and_table_set_is_relocatable(
    spark, folder, tmp_path
):
    tables = TableSet(spark, str(folder))
    txn = tables.begin()
    unaffected_files = txn.append(
        "numbers", spark.range(0, 3, numPartitions=1)
    ).inputFiles()
    (affected_file,) = txn.append(
        "numbers", spark.range(3, 6, numPartitions=1)
    ).inputFiles()
    txn.commit()
    for _ in range(2):
        txn = tables.begin()
        txn.remove("numbers", "id", spark.range(4, 9))
        assert txn.commit().version == 2
    assert set(unaffected_files) < set(tables.read("numbers").inputFiles())
    assert tables.snapshot().unused_parts() == [
        os.path.dirname(uri_to_path(affected_file))
    ]

    copied_df = TableSet(spark, shutil.copytree(folder, tmp_path / "copy")).read(
        "numbers"
    )
    assert collect_sorted(copied_df, "id") == [0, 1, 2, 3]
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_commits_increment_version_and_stale_transaction_is_rejected(spark, folder):
    tables = TableSet(spark, str(folder))
    stale_txn = tables.begin()
    for version in range(1, 11):
        txn = tables.begin()
        txn.notes["step"] = version
        txn.commit()
        assert (tables.snapshot().version, tables.snapshot().notes) == (
            version,
            {"step": version},
        )
    with pytest.raises(FileExistsError):
        stale_txn.commit()


def test_compaction_preserves_rows_and_adopted_files(store, awkward_dir):
    adopted_files = read_files(awkward_dir)
    delete_file(store.adopt(awkward_dir), "unlisted.csv")
    source = file_tree.open_file_source(
        store.spark, f"{awkward_dir}/tally_files.parquet"
    )
    before = load_new_files(store, source).snapshot
    after = compact(store)
    assert [len(after.read(name).inputFiles()) for name in STORE_TABLES] == [
        1,
        1,
        1,
        3,
        3,
        1,
    ]
    assert compact(store).version == after.version
    for name in STORE_TABLES:
        assert collect_sorted(
            after.read(name), *after.schemas[name].names
        ) == collect_sorted(before.read(name), *before.schemas[name].names)
    assert read_files(awkward_dir) == adopted_files


def test_folder_ingestion_processes_files_once_regardless_of_name_or_size(
    store, folder
):
    def write_and_ingest(files):
        write_files(folder / "files", files)
        start_folder_ingestion(f"{folder}/files", store).awaitTermination()
        assert collect_sorted(store.read("load_failures"), "filename", "error") == [
            (f".{LIST_FILE}", "no header record")
        ]
        return collect_votes(store)

    assert write_and_ingest(UNIT_FILES | {f".{LIST_FILE}": ""}) == [0, 5, 7]
    late_csv = "หมายเลข,ชื่อพรรค,คะแนน\n1,x,99\n"
    assert write_and_ingest(
        {f"late/{LIST_FILE}": late_csv, f"_late/_{LIST_FILE}": late_csv}
    ) == [0, 5, 7, 99]
    assert write_and_ingest({f".{LIST_FILE}": late_csv}) == [0, 5, 7, 99, 99]


def test_cli_store_and_publish(spark, store, tree, folder, monkeypatch, capsys):
    monkeypatch.setenv("BALLOTMILL_STORE", f"{folder}/store")
    monkeypatch.setenv("BALLOTMILL_DATA_DIR", f"{folder}/files")
    with pytest.raises(SystemExit, match="does not exist"):
        main(["store", "--data-dir", f"{folder}/nowhere"])
    assert not (folder / "store").exists()

    main(["store"])
    main(["store", "--fix-parties", "--delete", CONST_FILE])
    assert capsys.readouterr().out.splitlines() == ["load: done", "delete: done"]
    assert collect_votes(store) == [0, 7]

    write_files(folder, {"sheet.csv": "a,b,c,d,e\n ด ,ต,1,13.5,100\nด,ต,1,?,100\n"})
    main(["publish", f"{folder}/site", "--coordinates", f"{folder}/sheet.csv"])
    site_tables = TableSet(spark, f"{folder}/site")
    assert collect_sorted(
        site_tables.read("points").dropna(), "party", "amount", "lat"
    ) == [("พรรคหนึ่ง", 7.0, 13.5)]
    assert set(
        collect_sorted(site_tables.read("top_results"), "position", "party")
    ) == {(1, "พรรคหนึ่ง"), (2, "พรรคสอง")}


def test_cli_runs_plan(spark, store, tree, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.adopt(f"{tmp_path}/nowhere")
    with pytest.raises(SystemExit, match="does not exist"):
        main(["run", "area_winners", store.folder.path])
    load_new_files(store, tree)
    main(["run", "area_winners", store.folder.path, "--save", f"{tmp_path}/winners"])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/winners"), "election_type", "votes"
    ) == [(LIST, 7), (CONST, 5)]


def test_work_folders_use_shared_root_and_scratch_is_cleaned_up(spark):
    shared_root = Folder(
        spark,
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()),
    ).path
    assert Folder(spark, workspace.new_output_path(spark, "x")).path.startswith(
        f"{shared_root}/"
    )
    with workspace.scratch_folder(spark) as scratch:
        assert scratch.startswith(f"{shared_root}/")
        spark.range(3).write.parquet(f"{scratch}/rows")
        assert spark.read.parquet(f"{scratch}/rows").count() == 3
    assert Folder(spark, shared_root).exists() and not Folder(spark, scratch).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
