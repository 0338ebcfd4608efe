"""Test on-disk folder trees as batch sources, streaming sources and export sinks. All files are synthetic."""

import datetime as dt
import json
import os
import re
import time

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, In, StringStartsWith

from ballotmill.__main__ import main
from ballotmill.functions.text import FOLDER_CAPTIONS
from ballotmill.jobs.loading import (
    BatchLoad,
    bootstrap_store,
    load_arrivals,
    load_new_files,
    get_filename_outcomes,
)
from ballotmill.jobs.scans import (
    catalog_form_scans,
    catalog_scans,
    find_scans,
    summarize_unit_scans,
)
from ballotmill.jobs.streams import start_folder_ingestion, stream_ingest_files
from ballotmill.sources.connectors import FolderTreeDataSource, register
from ballotmill.sources.file_tree import FileTree
from ballotmill.sources.store import Store
from ballotmill.sources.tree_access import FileTreeClient
from tests.plain import forms
from tests.support import (
    assert_same_rows,
    at_minute,
    df_from_columns,
    read_files,
    make_df,
    read_tables,
    collect_sorted,
    write_files,
)
from tests.test_store import CHECK_FILE, LIST_FILE, UNIT_FILES, collect_votes

SCORES_CSV = "หมายเลข,ชื่อพรรค,คะแนน\n1,x,99\n"


def read_paths(reader, partitions):
    return sorted(
        path
        for partition in partitions
        for batch in reader.read(partition)
        for path in batch["file_path"].to_pylist()
    )


def contents(tree):
    return dict(
        collect_sorted(tree.with_content(tree.listing()), "file_path", "content")
    )


def make_files_df(spark, files):
    return df_from_columns(spark, file_path=list(files), content=list(files.values()))


@pytest.mark.parametrize(("tasks", "split_depth"), [(1, 1), (3, 1), (5, 2), (4, 9)])
def test_each_file_is_assigned_to_exactly_one_partition(tmp_path, tasks, split_depth):
    paths = sorted(
        {
            "/".join([*str(number)[1:], f"_{number}.csv"])
            for number in range(1, 3000, 37)
        }
    )
    write_files(tmp_path, dict.fromkeys(paths, b""))
    reader = FolderTreeDataSource(
        {"path": str(tmp_path), "tasks": tasks, "split_depth": split_depth}
    ).reader(None)
    assert read_paths(reader, reader.partitions()) == paths


@pytest.mark.parametrize(
    "condition",
    [
        EqualTo(("province",), "ก"),
        In(("province",), ("ก", "ฮ")),
        StringStartsWith(("province",), "ก"),
    ],
)
def test_filter_pushdown_prunes_other_provinces(tmp_path, monkeypatch, condition):
    expected_paths = ["ก/1/a.pdf", "จังหวัด ก\xa0/1/b.pdf"]
    write_files(
        tmp_path, dict.fromkeys([*expected_paths, "จังหวัดข/1/c.pdf", "top.pdf"], b"")
    )
    listed_folders = []
    original_entries = FileTreeClient.entries
    monkeypatch.setattr(
        FileTreeClient,
        "entries",
        lambda client, folder: listed_folders.append(folder)
        or original_entries(client, folder),
    )
    reader = FolderTreeDataSource(
        {"path": str(tmp_path), "tasks": 2, "levels": json.dumps(FOLDER_CAPTIONS)}
    ).reader(None)
    assert reader.pushFilters([condition, GreaterThan(("size",), -1)]) == [
        GreaterThan(("size",), -1)
    ]
    assert read_paths(reader, reader.partitions()) == expected_paths
    assert not any("ข" in folder for folder in listed_folders)


def test_folder_catalog_matches_table_catalog(spark, awkward_dir, tmp_path, capsys):
    scans = read_tables(awkward_dir)["form_scans"]
    write_files(tmp_path, {scan["file_path"]: b"" for scan in scans})
    tree = FileTree(spark, str(tmp_path))
    page_counts_df = make_df(spark, "form_scans", scans)
    scans_df = find_scans(tree, page_counts_df)
    assert_same_rows(catalog_scans(scans_df), catalog_form_scans(spark, awkward_dir))
    assert_same_rows(summarize_unit_scans(scans_df), forms.unit_scans(scans))
    units_without_province = [
        unit for unit in forms.unit_scans(scans) if unit["province"] == ""
    ]
    assert_same_rows(
        summarize_unit_scans(
            find_scans(tree, page_counts_df, province=["", "ฮ"], area=[])
        ),
        units_without_province,
    )

    register(spark)
    listing_df = (
        spark.read.format("folder_tree")
        .option("levels", json.dumps(FOLDER_CAPTIONS))
        .load(str(tmp_path))
    )
    listing_df.where(F.col("province") == "ก").explain("formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(province,ก\)", capsys.readouterr().out)

    main(["scans", str(tmp_path), f"{awkward_dir}/form_scans.parquet", "--unit", "9"])
    assert re.findall("หน่วยที่ \\d+", capsys.readouterr().out).count("หน่วยที่ 9") > 0


def test_tree_scan_can_be_reused_with_different_filters(spark, tmp_path):
    write_files(tmp_path, dict.fromkeys(["a/1", "b/2", "b/3", "c/4"], b""))
    files_df = FileTree(spark, str(tmp_path)).scan(
        FOLDER_CAPTIONS, F.col("province").isin("a", "b")
    )
    a_df, b_df = (files_df.where(F.col("province") == province) for province in "ab")
    assert (
        collect_sorted(a_df.union(b_df), "file_path")
        == collect_sorted(files_df, "file_path")
        == ["a/1", "b/2", "b/3"]
    )


def test_stream_emits_each_file_version_once_and_replays_deterministically(tmp_path):
    def create_reader(tasks):
        return FolderTreeDataSource(
            {"path": f"{tmp_path}/tree", "tasks": tasks, "state": f"{tmp_path}/state"}
        ).streamReader(None)

    def write_and_poll(reader, files):
        write_files(tmp_path / "tree", files)
        for name in files:
            os.utime(tmp_path / "tree" / name, (1, 1))
        offsets.append(reader.latestOffset())
        return read_paths(reader, reader.partitions(*offsets[-2:]))

    reader = create_reader(tasks=3)
    offsets = [reader.initialOffset()]
    assert write_and_poll(reader, {"_a/.b": "", "c": "1"}) == ["_a/.b", "c"]
    assert write_and_poll(reader, {}) == []
    assert write_and_poll(reader, {"c": "2", "d/e/f/g/h": ""}) == ["c", "d/e/f/g/h"]
    reader.commit(offsets[2])
    assert sorted(os.listdir(tmp_path / "state")) == [
        *(str(offset["sweep"]) for offset in offsets[2:]),
        "shares.json",
    ]

    restarted_reader = create_reader(tasks=7)
    write_files(tmp_path / "tree", {"later": ""})
    assert read_paths(restarted_reader, restarted_reader.partitions(*offsets[-2:])) == [
        "c",
        "d/e/f/g/h",
    ]
    assert write_and_poll(restarted_reader, {}) == ["later"]


def test_file_is_emitted_only_after_settle_delay(tmp_path):
    def poll(minutes_ahead):
        offsets.append({"sweep": time.time_ns() + minutes_ahead * 60 * 10**9})
        return read_paths(reader, reader.partitions(*offsets[-2:]))

    reader = FolderTreeDataSource(
        {"path": f"{tmp_path}/tree", "state": f"{tmp_path}/state", "settle": 600}
    ).streamReader(None)
    offsets = [reader.initialOffset()]
    write_files(tmp_path / "tree", {"a/copying": "half", "b/given an old time": "half"})
    os.utime(tmp_path / "tree/b/given an old time", (1, 1))
    assert [poll(minutes) for minutes in (0, 9, 11, 12)] == [
        [],
        [],
        ["a/copying", "b/given an old time"],
        [],
    ]


def test_partial_file_is_not_loaded_and_corrections_replace_facts(spark, tmp_path):
    def run_follow(csv_text, *options):
        write_files(tmp_path / "files", {LIST_FILE: csv_text} if csv_text else {})
        main(
            [
                "follow",
                f"{tmp_path}/files",
                "--store",
                store.folder.path,
                "--tasks",
                "2",
                *options,
            ]
        )
        return collect_votes(store)

    store = Store(spark, f"{tmp_path}/store")
    assert run_follow(SCORES_CSV[:-2], "--settle", "600") == []
    assert run_follow(SCORES_CSV, "--reload") == [99]
    assert run_follow(SCORES_CSV + "2,y,1\n", "--reload") == [1, 99]
    assert (
        run_follow('"never closed', "--reload")
        == run_follow(None, "--reload")
        == [1, 99]
    )
    assert collect_sorted(store.read("processed_files"), "filename") == collect_sorted(
        store.read("load_failures"), "filename"
    )


def test_unreadable_correction_is_retried_in_next_batch(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    tree = FileTree(spark, f"{tmp_path}/files")
    write_files(tmp_path / "files", {LIST_FILE: SCORES_CSV})
    load_new_files(store, tree)
    (tmp_path / "files/edit" / LIST_FILE).mkdir(parents=True)
    correction_df = make_df(
        spark, "tally_files", [(f"edit/{LIST_FILE}", dt.datetime.now(dt.UTC))]
    )
    assert collect_votes(
        load_arrivals(store, tree, correction_df, reload=True).snapshot
    ) == [99]
    (tmp_path / "files/edit" / LIST_FILE).rmdir()
    write_files(tmp_path / "files/edit", {LIST_FILE: SCORES_CSV.replace("99", "98")})
    assert collect_votes(
        load_arrivals(store, tree, correction_df.limit(0), reload=True).snapshot
    ) == [98]
    assert load_arrivals(store, tree, correction_df.limit(0), reload=True) is None


def test_folder_stream_matches_table_stream(spark, awkward_dir, tmp_path):
    store = bootstrap_store(spark, awkward_dir, None)
    tree = FileTree(spark, str(tmp_path))
    already_processed_df = store.read("processed_files")
    files_df = spark.read.parquet(f"{awkward_dir}/tally_files.parquet")
    for is_late in (False, True):
        tree.write(files_df.where((F.col("modified_at") > at_minute(150)) == is_late))
        start_folder_ingestion(tree, store).awaitTermination()
    loaded_df = get_filename_outcomes(
        files_df, already_processed_df, store.election()
    ).where(F.col("outcome") == "loaded")
    assert_same_rows(loaded_df.drop("outcome"), stream_ingest_files(spark, awkward_dir))


def test_stream_recovers_from_failed_load_and_idle_run_is_noop(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, f"{tmp_path}/store")
    write_files(tmp_path / "files", UNIT_FILES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLoad, "finish", lambda load: 1 / 0)
        start_folder_ingestion(f"{tmp_path}/files", store).awaitTermination()
    write_files(tmp_path / "files", {f"_{LIST_FILE}": SCORES_CSV})
    for _ in range(2):
        start_folder_ingestion(f"{tmp_path}/files", store).awaitTermination()
        assert (collect_votes(store), store.snapshot().version) == ([0, 5, 7, 99], 2)


def test_unreadable_new_file_is_retried_in_next_batch(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    tree = FileTree(spark, f"{tmp_path}/files")
    (tmp_path / "files" / CHECK_FILE).mkdir(parents=True)
    new_files_df = make_df(
        spark,
        "tally_files",
        [(CHECK_FILE, at_minute(0)), (f"gone/{LIST_FILE}", at_minute(0))],
    )
    assert load_arrivals(store, tree, new_files_df).failures["unreadable"] == 2
    (tmp_path / "files" / CHECK_FILE).rmdir()
    write_files(tmp_path / "files", {CHECK_FILE: UNIT_FILES[CHECK_FILE]})
    retry = load_arrivals(store, tree, new_files_df.limit(0))
    assert (retry.loaded_files, retry.failed_files) == (1, 0)
    assert load_arrivals(store, tree, new_files_df.limit(0)) is None


def test_special_files_and_non_utf8_names_are_skipped_or_logged(spark, tmp_path):
    root = tmp_path / "files"
    non_utf8_name = os.fsdecode("เก่า".encode("cp874"))
    write_files(
        root,
        UNIT_FILES
        | {
            f"{non_utf8_name}.txt": "",
            f"{non_utf8_name}/_{LIST_FILE}": SCORES_CSV,
            f"{non_utf8_name}{LIST_FILE}": SCORES_CSV,
        },
    )
    for name, target in {
        "loop.csv": "loop.csv",
        "up": ".",
        "broken.csv": "nowhere",
        "a/link.csv": "..",
    }.items():
        os.symlink(target, root / name)
    os.mkfifo(root / "pipe.csv")
    store = Store(spark, f"{tmp_path}/store")
    tree = FileTree(spark, str(root))
    assert collect_votes(load_new_files(store, tree).snapshot) == [0, 5, 7, 99]
    assert collect_sorted(store.read("load_failures"), "error") == [
        "the file cannot be opened: its name is not valid UTF-8"
    ]
    assert collect_sorted(tree.scan({}, F.lit(True)), "file_path") == collect_sorted(
        tree.listing(), "file_path"
    )


def test_failed_export_leaves_folder_unchanged(spark, tmp_path):
    tree = FileTree(spark, str(tmp_path))
    original_files = {"a/0.csv": b"draft", "b/kept.csv": b"draft"}
    tree.write(make_files_df(spark, original_files))
    content = F.when(
        F.col("id") == 49_999, F.raise_error(F.lit("lost disk"))
    ).otherwise(F.lit(b"new"))
    files_df = spark.range(50_000, numPartitions=2).select(
        F.format_string("a/%d.csv", "id"), content
    )
    with pytest.raises(PySparkException, match="lost disk"):
        tree.write(files_df.toDF("file_path", "content"))
    assert (
        contents(tree)
        == original_files
        == {path: data for path, data in read_files(tmp_path).items() if ".csv" in path}
    )


def test_export_interrupted_after_commit_is_fully_visible_to_loader(
    spark, tmp_path, monkeypatch
):
    tree = FileTree(spark, str(tmp_path))
    original_place = FileTree.place
    updated_files = {"a/1.csv": b"new", "a/2.csv": b"new", "a//3.csv": b"new"}
    tree.write(make_files_df(spark, dict.fromkeys(updated_files, b"draft")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            FileTree,
            "place",
            lambda self, files_df: original_place(self, files_df.limit(1)) and 1 / 0,
        )
        tree.write(make_files_df(spark, updated_files))
    assert contents(tree) == updated_files
    tree.write(make_files_df(spark, {"a/2.csv": b"newer"}))
    assert contents(tree) == updated_files | {"a/2.csv": b"newer"}
    assert read_files(tmp_path / "a") == {"1.csv": b"new", "2.csv": b"newer"}
