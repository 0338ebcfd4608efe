"""Test result views, form progress and published totals against Python references and the unfiltered SQL queries."""

from collections import Counter, defaultdict

from ballotmill.jobs.audits import STAGES, track_form_stages
from ballotmill.jobs.loading import (
    TOTAL_KEY,
    compact,
    delete_file,
    refresh_published_totals,
    refresh_totals,
)
from ballotmill.jobs.maps import run_result_views
from ballotmill.jobs.turnout import STANDARD_FILTERS
from ballotmill.sources.store import Store
from ballotmill.vocabulary import BALLOTS, CHECK, CONST, LIST, SCORES
from tests.plain import forms, loader
from tests.plain.words import trim
from tests.support import assert_same_rows, read_tables, run_sql, write_tables


def test_filtered_views_match_sql_on_prefiltered_locations(
    spark, data_dir, tables, tmp_path
):
    result = run_result_views(spark, data_dir)
    expected = []
    facts = {
        name: tables[name]
        for name in ("votes", "ballot_stats", "parties", "candidates", "coordinates")
    }
    for name, filters in STANDARD_FILTERS.items():
        matched = [
            row
            for row in tables["locations"]
            if all(row[level] in values for level, values in filters.items())
        ]
        folder = write_tables(tmp_path / name, locations=matched, **facts)
        parties = [
            row for row in run_sql("party_leaderboard", folder) if row["scope"] == "all"
        ]
        ranked = [row | {"election_type": LIST} for row in parties]
        ranked += [
            row | {"election_type": CONST}
            for row in run_sql("candidate_leaderboard", folder)
        ]
        rows = [
            row | {"view_name": "leaderboard", "amount": row["votes"]} for row in ranked
        ]
        rows += [
            row | {"view_name": row["layer"]}
            for row in run_sql("publish_map_layers", folder)
        ]
        expected += [
            dict.fromkeys(result.columns) | row | {"filter_name": name} for row in rows
        ]
    assert_same_rows(result, expected)


def test_each_form_is_counted_at_its_latest_stage(spark, data_dir, tables):
    def form_key(row):
        return (
            *(row[level] and trim(row[level]) for level in forms.LEVELS),
            row["election_type"],
        )

    scanned = forms.read_forms(tables)
    locations = {row["lid"]: row for row in tables["locations"]}
    entries = [
        entry
        for entry in tables["form_entries"]
        if entry["unit_folder"].count("/") == 4
    ]
    files = loader.loadable_files(tables["tally_files"], tables["processed_files"])
    stats_keys, vote_keys = (
        {
            form_key(row | locations[row["location_key"]])
            for row in tables[name]
            if row["location_key"] in locations
        }
        for name in ("ballot_stats", "votes")
    )
    stage_keys = [
        map(form_key, scanned),
        (
            form_key(scan)
            for scan in scanned
            if len(scan["pages"]) == scan["needed_pages"]
        ),
        (
            form_key(entry | forms.parse_levels(entry["unit_folder"]))
            for entry in entries
        ),
        (form_key(file) for file in files if file["file_kind"] in (CHECK, SCORES)),
        stats_keys | vote_keys,
        stats_keys & vote_keys,
    ]
    counts = defaultdict(lambda: Counter(dict.fromkeys(STAGES, 0)))
    latest_stage = {
        key: stage
        for stage, keys in zip(STAGES, stage_keys)
        for key in keys
        if key[-1] in BALLOTS
    }
    for (province, area, *_, ballot), stage in latest_stage.items():
        counts[province, area, ballot].update([stage, "forms"])
    expected = [
        dict(zip(("province", "area", "election_type"), key), **n)
        for key, n in counts.items()
    ]
    assert_same_rows(track_form_stages(spark, data_dir), expected)


def party_totals(store):
    constituencies = {
        row["lid"]: (row["province"], row["area"]) for row in store["locations"]
    }
    party_by_candidate = {
        row["cid"]: row["party_number"] for row in store["candidates"]
    }
    pids = {row["pid"] for row in store["parties"]}
    totals = Counter()
    for vote in store["votes"]:
        if (
            vote["location_key"] in constituencies
            and (ballot := vote["election_type"]) in BALLOTS
        ):
            pid = (
                vote["party_key"]
                if ballot == LIST
                else party_by_candidate.get(vote["candidate_key"])
            )
            key = (
                *constituencies[vote["location_key"]],
                ballot,
                pid if pid in pids else None,
            )
            totals[key] += vote["votes_received"]
    return totals


def test_published_totals_reflect_corrections_loads_and_relinking(
    spark, data_dir, tables
):
    store = loader.Store(tables)
    files = tables["tally_files"]
    loaded_at = {
        row["filename"]: row["processed_at"]
        for row in tables["processed_files"]
        if row["processed_at"]
    }
    edits = [
        file
        for file in files
        if file["modified_at"]
        > loaded_at.get(loader.base_name(file), file["modified_at"])
    ]
    edits = loader.loadable_files(
        edits, [], lambda file: (-file["modified_at"].timestamp(), file["file_path"])
    )
    before = party_totals(store)
    corrected = party_totals(
        store.delete({edit["filename"] for edit in edits}).add(edits)
    )
    added = party_totals(store.load(files))
    after = party_totals(store.relink(files))
    expected = [
        dict(zip(TOTAL_KEY, key), votes_before=before[key], votes_after=after[key])
        | {
            "corrected": corrected[key] - before[key],
            "added": added[key] - corrected[key],
        }
        | {"relinked": after[key] - added[key]}
        for key in {*before, *corrected, *added, *after}
    ]
    assert_same_rows(refresh_published_totals(spark, data_dir), expected)


def test_refresh_handles_deletions_and_compaction(spark, awkward_dir, tmp_path):
    store = Store(spark, f"{tmp_path}/store").adopt(awkward_dir)
    reference = loader.Store(read_tables(awkward_dir))
    transaction = store.begin()
    transaction.replace("votes", store.read("votes").repartition(6, "source_file"))
    transaction.commit()
    for names, do_compact in (
        ([], False),
        (["a", "unlisted.csv"], False),
        (["d"], False),
        (["c"], True),
        ([], False),
    ):
        for name in names:
            delete_file(store, name)
        if do_compact:
            compact(store)
        published = (
            refresh_totals(store, f"{tmp_path}/site")
            .read("party_totals")
            .drop("vote_rows")
        )
        totals = party_totals(reference.delete(names))
        assert_same_rows(
            published,
            [dict(zip(TOTAL_KEY, key), votes=votes) for key, votes in totals.items()],
        )
