"""Test tally file parsing and store updates against a pure-Python reference that loads one file at a time."""

from collections import Counter

import pytest

from ballotmill.jobs.audits import missing_unit_files
from ballotmill.jobs.loading import (
    delete_source_files,
    ingest_first_load,
    ingest_new_files,
    init_election_store,
    summarize_ledger,
    load_new_files,
    relink_candidate_parties,
    reload_corrected_files,
    resume_stopped_ingest,
    run_store_commands,
    upsert_candidates,
    upsert_locations,
    upsert_parties,
)
from ballotmill.jobs.streams import stream_ingest_files
from ballotmill.jobs.tally_files import (
    load_ballot_stats,
    load_vote_rows,
    parse_tally_names,
    read_tally_rows,
    resolve_party_names,
    triage_tally_files,
)
from ballotmill.schemas import STORE_TABLES
from ballotmill.sources.file_tree import FileTree
from ballotmill.sources.store import Store
from ballotmill.sources.table_set import TableSet
from ballotmill.vocabulary import BALLOTS, CHECK, CSV_HEADERS, SCORES
from tests.plain import loader
from tests.plain.words import trim
from tests.support import (
    assert_same_rows,
    read_tables,
    rows_of,
    collect_sorted,
    write_files,
)


@pytest.fixture
def csv_files(tables):
    return [
        file for file in tables["tally_files"] if file["file_path"].endswith(".csv")
    ]


@pytest.fixture
def records(csv_files):
    return [
        {"file_path": file["file_path"], "row_no": row_no}
        | {name: row.get(header) for name, header in CSV_HEADERS.items()}
        for file in csv_files
        for row_no, row in enumerate(
            (loader.read_csv(file["content"]) or ([], []))[1], 1
        )
    ]


@pytest.fixture
def loadable(tables):
    return loader.loadable_files(tables["tally_files"], tables["processed_files"])


@pytest.fixture
def loaded(tables):
    return loader.Store(tables).load(tables["tally_files"])


def table_changes(before, after):
    measures = {"votes": "votes_received", "ballot_stats": "valid_ballots"}
    return [
        {
            "table_name": name,
            "rows_before": len(before[name]),
            "rows_after": len(after[name]),
            "files_after": (
                len({row["source_file"] for row in after[name]} - {None})
                if name in measures
                else None
            ),
            "total_after": (
                sum(row[measures[name]] for row in after[name])
                if name in measures
                else None
            ),
        }
        for name in STORE_TABLES
    ]


def test_parses_tally_filenames(spark, data_dir, csv_files):
    expected = [
        file | parsed
        for file in csv_files
        if (parsed := loader.parse_name(loader.base_name(file)))
    ]
    assert_same_rows(parse_tally_names(spark, data_dir), expected)


def test_reads_tally_rows(spark, data_dir, records):
    assert_same_rows(read_tally_rows(spark, data_dir), records)


def test_triage_classifies_files_and_logs_failures(spark, data_dir, tables, tmp_path):
    triaged = loader.classify_files(tables["tally_files"], tables["processed_files"])
    assert_same_rows(triage_tally_files(spark, data_dir, str(tmp_path)), triaged)
    failed = [
        file["file_path"].rpartition("/")[::2]
        for file in triaged
        if file["outcome"] in ("bad_name", "failed")
    ]
    failure_log = TableSet(spark, str(tmp_path)).read("load_failures")
    assert collect_sorted(failure_log.dropna(), "folder", "filename") == sorted(failed)


def test_loads_fact_rows(spark, data_dir, loadable):
    assert_same_rows(
        load_ballot_stats(spark, data_dir),
        [row for file in loadable for row in file["ballot_stats"]],
    )
    assert_same_rows(
        load_vote_rows(spark, data_dir),
        [row for file in loadable for row in file["votes"]],
    )


def test_resolves_party_names(spark, data_dir, tables, records):
    counts = Counter(
        trim(record["candidate_party"])
        for record in records
        if record["candidate_party"] is not None
    )
    expected = [
        dict(
            zip(("pid", "matched_by"), loader.resolve_party(text, tables["parties"])),
            party_text=text,
            records=n,
        )
        for text, n in counts.items()
    ]
    assert_same_rows(resolve_party_names(spark, data_dir), expected)


def test_reports_missing_unit_files(spark, data_dir, tables, loadable):
    facts = {CHECK: "ballot_stats", SCORES: "votes"}
    stored = {
        (row["location_key"], row["election_type"], kind)
        for kind, name in facts.items()
        for row in tables[name]
    }
    pending = {
        (file["lid"], file["election_type"], file["file_kind"]) for file in loadable
    }
    required = {
        (location["lid"], ballot, kind)
        for location in tables["locations"]
        for ballot in BALLOTS
        for kind in facts
    }
    expected = [
        dict(zip(("lid", "election_type", "file_kind"), key), waiting=key in pending)
        for key in required - stored
    ]
    assert_same_rows(missing_unit_files(spark, data_dir), expected)


def test_init_creates_only_missing_tables(spark, data_dir, tables):
    expected = [
        {
            "store": name,
            "table_name": table,
            "created": table not in existing,
            "row_count": len(tables[table]) * (table in existing),
        }
        for name, existing in {
            "fresh": (),
            "partial": ("locations", "parties", "votes"),
        }.items()
        for table in STORE_TABLES
    ]
    assert_same_rows(init_election_store(spark, data_dir), expected)


def test_location_and_party_upserts_are_insert_only(spark, data_dir, loaded):
    assert_same_rows(
        upsert_locations(spark, data_dir),
        [{"is_new": False} | row for row in loaded["locations"]],
    )
    assert_same_rows(
        upsert_parties(spark, data_dir),
        [{"is_new": False} | row for row in loaded["parties"]],
    )


def test_candidate_upsert_inserts_or_backfills_missing_party(
    spark, data_dir, tables, loaded
):
    before = {row["cid"]: row for row in tables["candidates"]}

    def get_outcome(row):
        if row["cid"] not in before:
            return {"stored_cid": None, "action": "inserted"}
        return {
            "stored_cid": row["cid"],
            "action": "kept" if row == before[row["cid"]] else "filled",
        }

    assert_same_rows(
        upsert_candidates(spark, data_dir),
        [row | get_outcome(row) for row in loaded["candidates"]],
    )


def test_initial_load_matches_reference(spark, data_dir, tables):
    after = loader.Store().load(tables["tally_files"])
    cids_without_party = {
        row["cid"] for row in after["candidates"] if row["party_number"] is None
    }
    lid_by_file = {
        row["source_file"]: row["location_key"]
        for row in after["votes"] + after["ballot_stats"]
    }
    party_votes = Counter()
    totals = after.totals("source_file")
    for vote in (
        vote
        for vote in after["votes"]
        if vote["candidate_key"] not in cids_without_party
    ):
        party_votes[vote["source_file"]] += vote["votes_received"]
    names = [entry["filename"] for entry in after["processed_files"]]
    expected = [
        dict(
            totals(n),
            filename=n,
            location_key=lid_by_file.get(n),
            party_votes=party_votes[n],
        )
        for n in names
    ]
    assert_same_rows(ingest_first_load(spark, data_dir), expected)


def test_directory_load_matches_packed_table_load(spark, sample_dir, tmp_path):
    packed = read_tables(sample_dir)["tally_files"]
    write_files(
        tmp_path / "files", {file["file_path"]: file["content"] for file in packed}
    )
    store = Store(spark, f"{tmp_path}/store")
    load_new_files(store, FileTree(spark, f"{tmp_path}/files"))
    assert_same_rows(
        summarize_ledger(store.election()),
        rows_of(ingest_first_load(spark, sample_dir)),
    )


def test_incremental_load_is_idempotent(spark, data_dir, loaded, tmp_path):
    totals = loaded.totals("location_key")
    expected = [
        {"is_new": False} | location | totals(location["lid"])
        for location in loaded["locations"]
    ]
    assert_same_rows(ingest_new_files(spark, data_dir, str(tmp_path)), expected)
    for name in STORE_TABLES:
        table = Store(spark, str(tmp_path)).read(name)
        keys = collect_sorted(table.select(table.columns[0]), table.columns[0])
        assert len(keys) == len(set(keys)) == len(loaded[name])


def test_resumed_load_matches_uninterrupted_load(spark, data_dir, tables, loaded):
    assert_same_rows(
        resume_stopped_ingest(spark, data_dir), table_changes(tables, loaded)
    )


def test_deletes_rows_by_source_file(spark, data_dir, tables):
    after = loader.Store(tables).delete(
        set(map(loader.base_name, tables["tally_files"]))
    )
    assert_same_rows(delete_source_files(spark, data_dir), table_changes(tables, after))


def test_reloads_corrected_files(spark, data_dir, tables, csv_files):
    loaded_at = {
        entry["filename"]: entry["processed_at"]
        for entry in tables["processed_files"]
        if entry["processed_at"]
    }
    edits = [
        file
        for file in csv_files
        if file["modified_at"]
        > loaded_at.get(loader.base_name(file), file["modified_at"])
    ]
    edits.sort(
        key=lambda file: (-file["modified_at"].timestamp(), file["file_path"]),
        reverse=True,
    )
    corrections = {file["filename"]: file for file in map(loader.sound, edits) if file}
    states = {
        "old": loader.Store(tables),
        "new": loader.Store(tables).delete(corrections).add(corrections.values()),
    }
    for prefix, totals in (
        (prefix, state.totals("source_file")) for prefix, state in states.items()
    ):
        for name, file in corrections.items():
            file[f"{prefix}_rows"] = (
                totals(name)["stats_rows"] + totals(name)["vote_rows"]
            )
            file[f"{prefix}_total"] = (
                totals(name)["valid_ballots"] + totals(name)["votes"]
            )
    assert_same_rows(reload_corrected_files(spark, data_dir), corrections.values())


def test_relinks_candidate_parties(spark, data_dir, tables):
    after = loader.Store(tables).relink(tables["tally_files"])["candidates"]
    expected = [
        new | {"relinked": new != old} for old, new in zip(tables["candidates"], after)
    ]
    assert_same_rows(relink_candidate_parties(spark, data_dir), expected)


def test_commands_perform_one_action_each(spark, data_dir, tables):
    store = loader.Store(tables)
    files = tables["tally_files"]
    processed = sorted(
        {entry["filename"] for entry in tables["processed_files"]}
        & set(map(loader.base_name, files))
    )
    load = "load", lambda: store.load(files)
    calls = [
        ("init", lambda: store),
        load,
        ("delete", lambda: store.delete(processed[:1])),
        ("relink", lambda: store.relink(files)),
        load,
    ]
    expected = [
        {
            "call_no": call_no,
            "action": action,
            "ledger_rows": len(run_command()["processed_files"]),
            "stats_rows": len(store["ballot_stats"]),
            "vote_rows": len(store["votes"]),
            "partyless_candidates": sum(
                row["party_number"] is None for row in store["candidates"]
            ),
        }
        for call_no, (action, run_command) in enumerate(calls, 1)
    ]
    assert_same_rows(run_store_commands(spark, data_dir), expected)


def test_streaming_load_keeps_earliest_valid_file_per_name(spark, data_dir, tables):
    after = loader.Store(tables).load(
        tables["tally_files"], lambda file: (file["modified_at"], file["file_path"])
    )
    totals = after.totals("source_file")
    added = after["processed_files"][len(tables["processed_files"]) :]
    assert_same_rows(
        stream_ingest_files(spark, data_dir),
        [entry | totals(entry["filename"]) for entry in added],
    )
