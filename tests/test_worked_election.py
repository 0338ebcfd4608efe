"""Test job results and audits against hand-calculated values for a small synthetic election.

The dataset covers both ballot types, a tied race, an independent winner, a duplicate file load and an orphaned vote.
"""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ballotmill import Election, Selection
from ballotmill.__main__ import main
from ballotmill.jobs.catalog import get_all_plans
from ballotmill.jobs.rankings import allocate_largest_remainder
from ballotmill.jobs.turnout import top_units
from ballotmill.sources.table_set import TableSet
from ballotmill.vocabulary import CONST, DOMESTIC, LIST, OUTSIDE
from tests.support import (
    assert_same_rows,
    at_minute,
    df_from_columns,
    collect_sorted,
    write_tables,
)

PLANS = get_all_plans()

# file: (location, ballot type, load time in minutes, votes by party number or candidate ID)
SCORE_FILES = {
    "n2-list": ("n2", LIST, 5, {1: 40, 2: 30}),
    "n10-list": ("n10", LIST, 59, {1: 20, 2: 30}),
    "s1-list": ("s1", LIST, 60, {1: 15, 2: 5}),
    "s1-list-copy": ("s1", LIST, None, {2: 5, 1: 15}),
    "o1-list": ("o1", LIST, 130, {1: 0, 2: 8}),
    "n2-const": ("n2", CONST, 1, {"a": 30, "b": 35, "x": 5}),
    "n10-const": ("n10", CONST, 1, {"a": 30, "b": 25}),
    "s1-const": ("s1", CONST, 1, {"x": 9, "a2": 4}),
}
VOTES = [
    (
        location_id,
        ballot,
        *((None, contestant_id) if ballot == LIST else (contestant_id, None)),
        votes,
        file,
    )
    for file, (location_id, ballot, _, vote_counts) in SCORE_FILES.items()
    for contestant_id, votes in vote_counts.items()
]
TABLES = {
    "parties": [(1, "A"), (2, "B"), (3, "C")],
    "candidates": [
        ("a", 1, "Ann", 1),
        ("a2", 1, "Anne", 1),
        ("b", 2, "Bob", 2),
        ("x", 3, "Xen", None),
    ],
    "locations": [
        ("n2", "2566", "P", "1", "D", "North", "2", DOMESTIC),
        ("n10", "2566", "P", "1", "D", "North ", "10", DOMESTIC),
        ("s1", "2566", "P", "2", "D", "South", "1", DOMESTIC),
        ("o1", "2566", "P", "1", None, None, "1", OUTSIDE),
        ("o2", "2566", "P", "2", None, None, " 1", OUTSIDE),
    ],
    # Count columns: eligible, turnout, valid, invalid, blank, remaining
    "ballot_stats": [
        (0, "n2", LIST, 100, 80, 70, 5, 5, 20, "checks"),
        (1, "n2", CONST, 100, 78, 70, 4, 4, 22, "checks"),
        (2, "n10", LIST, 100, 60, 50, 5, 5, 44, "checks"),
        (3, "n10", CONST, 100, 62, 57, 3, 2, 38, None),
        (4, "s1", LIST, 50, 60, 40, 10, 5, 6, "checks"),
        (5, "o1", LIST, 10, 10, 8, 1, 1, 0, "checks"),
        (6, "o2", LIST, 10, 10, 7, 1, 2, 0, "checks"),
    ],
    "votes": [
        (vote_id, *vote)
        for vote_id, vote in enumerate([*VOTES, ("gone", LIST, None, 9, -1, "stray")])
    ],
    "processed_files": [
        *(
            (file, minute and at_minute(minute))
            for file, (_, _, minute, _) in SCORE_FILES.items()
        ),
        ("checks", None),
        ("empty", None),
    ],
    "coordinates": [
        ("D", "North", "1", 13.0, 100.0),
        ("D", "North", "1", None, 100.0),
        (" D", "South", "2", 13.05, 100.0),
        ("D", "South", "2", 14.0, 100.0),
        ("D", "West", "1", 13.0, 100.0),
        (None, "North", "1", 13.0, 100.0),
    ],
}


def facet_row(level, *parents, choices):
    return (level, *parents, *[None] * (6 - len(parents)), choices)


def rollup_rows(ballot, depths, levels, *totals):
    return [
        (ballot, depth, *levels[:depth], *[None] * (4 - depth), *totals)
        for depth in depths
    ]


def ranking_rows(*group_keys, rows):
    return [(*group_keys, position, *row) for position, row in enumerate(rows, start=1)]


EXPECTED = {
    "party_leaderboard": [
        *[("all", "A", 90, 1), ("all", "B", 78, 2)],
        *[(DOMESTIC, "A", 90, 1), (DOMESTIC, "B", 70, 2)],
        *[(OUTSIDE, "B", 8, 1), (OUTSIDE, "A", 0, 2)],
    ],
    "candidate_leaderboard": [
        ("Ann", "A", 60, 1),
        ("Bob", "B", 60, 2),
        ("Anne", "A", 4, 3),
    ],
    "top_results_by_province": [
        *ranking_rows("P", LIST, rows=[(None, "A", 90), (None, "B", 78)]),
        *ranking_rows(
            "P", CONST, rows=[("Ann", "A", 60), ("Bob", "B", 60), ("Anne", "A", 4)]
        ),
    ],
    "area_party_votes": [
        *(
            (ballot, "D", "North", party, 60)
            for ballot in (LIST, CONST)
            for party in "AB"
        ),
        *[
            (LIST, "D", "South", "A", 30),
            (LIST, "D", "South", "B", 10),
            (CONST, "D", "South", "A", 4),
        ],
    ],
    "bucketed_party_shares": [
        *[("P", "1", LIST, "A", 60, 128, 46.88), ("P", "1", LIST, "B", 68, 128, 53.12)],
        *[("P", "2", LIST, "A", 30, 47, 63.83), ("P", "2", LIST, "B", 10, 47, 21.28)],
        *(("P", "1", CONST, party, 60, 127, 47.24) for party in "AB"),
        ("P", "2", CONST, "A", 4, None, None),
    ],
    "ballot_distribution": [
        ("P", area, ballot, category, count)
        for area, ballot, counts in (
            ("1", LIST, (128, 11, 11)),
            ("1", CONST, (127, 7, 6)),
            ("2", LIST, (47, 11, 7)),
        )
        for category, count in zip(("บัตรดี", "บัตรเสีย", "ไม่ลงคะแนน"), counts)
    ],
    "filtered_ballot_summary": [
        *[
            ("everything", LIST, 5, 270, 220, 175, 22, 18),
            ("some_sets", LIST, 1, 10, 10, 8, 1, 1),
        ],
        *(
            (name, LIST, 3, 250, 200, 160, 20, 15)
            for name in ("domestic", "some_areas")
        ),
        *(
            (name, CONST, 2, 200, 140, 127, 7, 6)
            for name in ("everything", "domestic", "some_areas")
        ),
        *(
            (*empty_group, 0, 0, 0, 0, 0, 0)
            for empty_group in (
                ("some_sets", CONST),
                ("other_year", LIST),
                ("other_year", CONST),
            )
        ),
    ],
    "map_centers": [("P", LIST, 3, 13.35, 100.0), ("P", CONST, 1, 13.0, 100.0)],
    "map_coverage": [
        *[(LIST, "winner", 4, 2, 4, 3, 0), (LIST, "ballots", 2, 2, 4, 3, 0)],
        *[(CONST, "winner", 3, 2, 4, 3, 0), (CONST, "ballots", 1, 1, 2, 1, 0)],
    ],
    "constituency_winners": [
        ("P", "1", "a", "Ann", "A", 60, 0, -2, True),
        ("P", "2", "x", "Xen", None, 9, 5, 13, True),
    ],
    "allocate_seats": [
        (1, "A", 90, 54, 1, 1, 55),
        (2, "B", 78, 46, 0, 0, 46),
        (3, "C", 0, 0, 0, 0, 0),
        (None, None, 0, 0, 1, 1, 1),
    ],
    "split_ticket_gaps": [
        ("P", "1", 1, 60, 60, 0.5, 60 / 128, 0),
        ("P", "1", 2, 60, 68, 0.5, 68 / 128, -8),
        ("P", "2", 1, 4, 30, 1.0, 0.75, -26),
    ],
    "count_progress": [
        *[(at_minute(0), 1, 60, 60, 1), (at_minute(0), 2, 60, 60, 2)],
        *[(at_minute(60), 1, 15, 75, 1), (at_minute(60), 2, 5, 65, 2)],
        *[(at_minute(120), 1, 0, 75, 1), (at_minute(120), 2, 8, 73, 2)],
    ],
    "location_facets": [
        *(
            facet_row("election_year", location_type, choices=["2566"])
            for location_type in (DOMESTIC, OUTSIDE)
        ),
        *(
            facet_row("province", location_type, "2566", choices=["P"])
            for location_type in (DOMESTIC, OUTSIDE)
        ),
        *(
            facet_row("area", location_type, "2566", "P", choices=["1", "2"])
            for location_type in (DOMESTIC, OUTSIDE)
        ),
        *(
            facet_row("district", DOMESTIC, "2566", "P", area, choices=["D"])
            for area in "12"
        ),
        *(
            facet_row("district", OUTSIDE, "2566", "P", area, choices=[])
            for area in "12"
        ),
        *(
            facet_row("subdistrict", OUTSIDE, "2566", "P", area, choices=[])
            for area in "12"
        ),
        facet_row("subdistrict", DOMESTIC, "2566", "P", "1", "D", choices=["North"]),
        facet_row("subdistrict", DOMESTIC, "2566", "P", "2", "D", choices=["South"]),
        facet_row("unit", DOMESTIC, "2566", "P", "1", "D", "North", choices=["2"]),
        facet_row("unit", DOMESTIC, "2566", "P", "1", "D", "North ", choices=["10"]),
        facet_row("unit", DOMESTIC, "2566", "P", "2", "D", "South", choices=["1"]),
        *(
            facet_row("unit", OUTSIDE, "2566", "P", area, choices=["1"])
            for area in "12"
        ),
    ],
    "geography_rollup": [
        *rollup_rows(LIST, (0, 1), ["P"], 5, 270, 220, 175, 168),
        *rollup_rows(LIST, (2,), ["P", "1"], 3, 210, 150, 128, 128),
        *rollup_rows(LIST, (2,), ["P", "2"], 2, 60, 70, 47, 40),
        *rollup_rows(LIST, (3, 4), ["P", "1", "D", "North"], 2, 200, 140, 120, 120),
        *rollup_rows(LIST, (3, 4), ["P", "1", None, None], 1, 10, 10, 8, 8),
        *rollup_rows(LIST, (3, 4), ["P", "2", "D", "South"], 1, 50, 60, 40, 40),
        *rollup_rows(LIST, (3, 4), ["P", "2", None, None], 1, 10, 10, 7, 0),
        *rollup_rows(CONST, (0, 1), ["P"], 3, 200, 140, 127, 138),
        *rollup_rows(CONST, (2, 3, 4), ["P", "1", "D", "North"], 2, 200, 140, 127, 125),
        *rollup_rows(CONST, (2, 3, 4), ["P", "2", "D", "South"], 1, 0, 0, 0, 13),
    ],
    "top_units_in_subdistrict": [
        *ranking_rows(LIST, "D", "North", "blank", rows=[("2", 5), ("10", 5)]),
        *ranking_rows(LIST, "D", "North", "no_show", rows=[("10", 40), ("2", 20)]),
        *ranking_rows(LIST, "D", "South", "blank", rows=[("1", 5)]),
        *ranking_rows(LIST, "D", "South", "no_show", rows=[("1", -10)]),
        *ranking_rows(CONST, "D", "North", "blank", rows=[("2", 4), ("10", 2)]),
        *ranking_rows(CONST, "D", "North", "no_show", rows=[("10", 38), ("2", 22)]),
    ],
    "top_outside_sets": [("P", LIST, 1, "1", 3)],
    "drill_down_abstention": [
        *ranking_rows(
            "domestic",
            LIST,
            "blank",
            rows=[("subdistrict", "North", 5), ("subdistrict", "South", 5)],
        ),
        *ranking_rows(
            "domestic",
            LIST,
            "no_show",
            rows=[("subdistrict", "North", 20), ("subdistrict", "South", -10)],
        ),
        *ranking_rows("domestic", CONST, "blank", rows=[("subdistrict", "North", 4)]),
        *ranking_rows(
            "domestic", CONST, "no_show", rows=[("subdistrict", "North", 22)]
        ),
        *ranking_rows(
            "drilled",
            LIST,
            "blank",
            rows=[("unit", "1", 5), ("unit", "2", 5), ("unit", "10", 5)],
        ),
        *ranking_rows(
            "drilled",
            LIST,
            "no_show",
            rows=[("unit", "10", 40), ("unit", "2", 20), ("unit", "1", -10)],
        ),
        *ranking_rows(
            "drilled", CONST, "blank", rows=[("unit", "2", 4), ("unit", "10", 2)]
        ),
        *ranking_rows(
            "drilled", CONST, "no_show", rows=[("unit", "10", 38), ("unit", "2", 22)]
        ),
        *ranking_rows("outside", LIST, "blank", rows=[("unit", "1", 3)]),
    ],
    "load_coordinate_sheet": [
        ("D", "North", "1", 13.0, 100.0, "ok"),
        ("D", "North", "1", None, 100.0, "no_point"),
        ("D", "South", "2", 13.05, 100.0, "repeated"),
        ("D", "South", "2", 14.0, 100.0, "repeated"),
        ("D", "West", "1", 13.0, 100.0, "unused"),
        (None, "North", "1", 13.0, 100.0, "no_name"),
    ],
    "supply_gap_map": [
        (LIST, "D", "North", 13.0, 100.0, 4, 0.5),
        (LIST, "D", "South", 13.05, 100.0, 16, 1.0),
        (LIST, "D", "South", 14.0, 100.0, 16, 1.0),
        (CONST, "D", "North", 13.0, 100.0, 0, 0.0),
    ],
    "winner_regions": [
        ("D", "North", "A", "D", "North", 2, 90),
        ("D", "South", "A", "D", "North", 2, 90),
    ],
    "reconcile_units": [
        ("n10", CONST, 55, 57, ["votes_differ"]),
        ("s1", LIST, 40, 40, ["ballots_differ", "over_turnout"]),
        ("s1", CONST, 13, None, ["no_stats"]),
        ("o2", LIST, None, 7, ["no_votes"]),
        ("gone", LIST, -1, None, ["no_stats", "negative"]),
    ],
    "cross_ballot_turnout_gaps": [("P", "1", 2, 2, 0, 4, "n10", 2)],
    "double_loaded_files": [("s1", LIST, "s1-list-copy", "s1-list", 2, 20)],
    "audit_store_lineage": [
        ("ballot_stats", "no_source", None, 1),
        *(
            ("votes", problem, "stray", 1)
            for problem in ("not_in_ledger", "no_location", "unknown_party")
        ),
        *(
            ("votes", "partyless_candidate", file, 1)
            for file in ("n2-const", "s1-const")
        ),
        ("processed_files", "no_facts", "empty", 1),
    ],
    "recheck_sample": [
        (
            min(
                ("n2", "n10", "o1"),
                key=lambda location_id: sha256(location_id.encode()).hexdigest(),
            ),
            "P",
            "1",
            1,
            3,
            3.0,
        ),
        ("s1", "P", "2", 1, 1, 1.0),
    ],
    "candidate_name_clusters": [
        ("a", "a", 2, 60, 64, "Ann"),
        ("a2", "a", 2, 4, 64, "Ann"),
        ("b", "b", 1, 60, 60, "Bob"),
        ("x", "x", 1, 14, 14, "Xen"),
    ],
    "turnout_outliers": [(0, "n2", 0.8, 0.7, False), (2, "n10", 0.6, 0.7, False)],
    "stream_party_totals": [
        *[("P", LIST, "A", 5, 90), ("P", LIST, "B", 5, 78)],
        *[("P", CONST, "A", 3, 64), ("P", CONST, "B", 2, 60)],
    ],
    "stream_unit_reconciliation": [
        *(
            (location_id, LIST, votes, votes, "balanced")
            for location_id, votes in {"n2": 70, "n10": 50, "s1": 40, "o1": 8}.items()
        ),
        ("n2", CONST, 70, 70, "balanced"),
        ("n10", CONST, 55, 57, "unbalanced"),
        ("s1", CONST, 13, None, "awaiting_stats"),
        ("gone", LIST, -1, None, "awaiting_stats"),
        ("o2", LIST, None, 7, "awaiting_votes"),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, worked_dir, name):
    result_df = PLANS[name](spark, worked_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )


@pytest.mark.parametrize(
    ("votes", "seats", "shares"),
    [
        ([1, 1, 1], 100, [34, 33, 33]),
        ([1, 3, -9], 2, [0, 2, 0]),
        ([0, -1], 5, [0, 0]),
        ([2**61, 2**61 + 1], 101, [50, 51]),
    ],
)
def test_largest_remainder_breaks_ties_by_votes_then_party_number(
    spark, votes, seats, shares
):
    parties_df = df_from_columns(spark, pid=range(len(votes)), list_votes=votes)
    assert collect_sorted(
        allocate_largest_remainder(parties_df, seats), "pid", "list_seats"
    ) == list(enumerate(shares))


def test_unit_rankings_apply_all_filters_except_unit(spark, worked_dir):
    filters = {
        "unit": ["2"],
        "area": ["1"],
        "subdistrict": ["North", "North ", "South"],
    }
    ranked_df = top_units(
        Election.from_folder(spark, worked_dir).where(LIST, **filters).at_places(),
        measures=["no_show"],
    )
    assert collect_sorted(ranked_df, "position", "unit") == [(1, "10"), (2, "2")]
    drill_down_df = PLANS["drill_down_abstention"](
        spark, worked_dir, Selection(CONST, filters)
    ).where(F.col("measure") == "blank")
    assert collect_sorted(drill_down_df, "position", "label", "amount") == [
        (1, "2", 4),
        (2, "10", 2),
    ]


def test_cli_merges_choices_across_selected_parents(spark, worked_dir, tmp_path):
    filter_args = [
        "--location-type",
        "domestic",
        "--area",
        "1",
        "2",
        "--subdistrict",
        "North",
        "South",
        "--unit",
        "7",
    ]
    main(["choices", worked_dir, *filter_args, "--save", f"{tmp_path}/saved"])
    choices_by_level = {
        "area": "12",
        "district": "D",
        "election_year": ["2566"],
        "province": "P",
    }
    choices_by_level |= {"subdistrict": ["North", "South"], "unit": "12"}
    expected = [
        row
        for level, choices in choices_by_level.items()
        for row in ranking_rows(level, rows=zip(choices))
    ]
    assert (
        collect_sorted(
            spark.read.parquet(f"{tmp_path}/saved"), "level_name", "position", "choice"
        )
        == expected
    )


def test_reconcile_units_filters_by_selection(spark, worked_dir):
    discrepancies_df = PLANS["reconcile_units"](
        spark, worked_dir, Selection(LIST, {"area": ["2"]})
    )
    assert collect_sorted(discrepancies_df, "location_key") == ["o2", "s1"]


def test_cli_applies_filters_to_leaderboard_and_map(
    spark, worked_dir, tmp_path, capsys
):
    main(
        [
            "run",
            "party_leaderboard",
            worked_dir,
            "--area",
            "2",
            "7",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert set(
        collect_sorted(spark.read.parquet(f"{tmp_path}/saved"), "party", "votes")
    ) == {("A", 30), ("B", 10)}
    with pytest.raises(SystemExit, match="takes no ballot or filters"):
        main(["run", "audit_store_lineage", worked_dir, "--area", "2"])

    main(
        [
            "view",
            "leaderboard",
            worked_dir,
            "--ballot",
            "constituency",
            "--unit",
            "2",
            "--out-dir",
            f"{tmp_path}/a",
        ]
    )
    leaderboard_df = TableSet(spark, f"{tmp_path}/a").read("rows")
    assert collect_sorted(leaderboard_df, "position", "candidate", "amount") == [
        (1, "Bob", 35),
        (2, "Ann", 30),
    ]

    filter_args = [
        "--ballot",
        "list",
        "--location-type",
        "domestic",
        "--unit",
        "10",
        "--unit",
        "1",
    ]
    main(["view", "winner", worked_dir, *filter_args, "--out-dir", f"{tmp_path}/b"])
    map_tables = TableSet(spark, f"{tmp_path}/b")
    assert collect_sorted(map_tables.read("rows"), "lat", "party", "amount") == [
        (13, "B", 30),
        (13.05, "A", 30),
        (14, "A", 30),
    ]
    assert collect_sorted(map_tables.read("centers"), "lat") == [pytest.approx(13.35)]
    assert "center_lat" in capsys.readouterr().out
