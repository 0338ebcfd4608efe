"""Test filtered results against hand-calculated values for a small election."""

import pytest
from pyspark.sql import functions as F

from ballotmill import Election
from ballotmill.jobs.audits import level_reconciliation
from ballotmill.jobs.maps import publish_maps
from ballotmill.jobs.rankings import leaderboard, find_place_winners, top_results
from ballotmill.jobs.turnout import (
    rank_abstention_by_level,
    compute_ballot_totals,
    compute_place_rates,
    compute_place_supply,
    publish_overview,
    summarize_results,
    top_subdistricts,
)
from ballotmill.operators.totals import get_level_choices
from ballotmill.vocabulary import CONST, DOMESTIC, LIST, OUTSIDE
from tests.support import make_df, collect_sorted, write_tables

# subdistrict, unit, (eligible, turnout, valid, invalid, blank, remaining), (votes for A, votes for B)
UNITS = [
    ("North", "1", (500, 400, 370, 20, 10, 120), (200, 170)),
    ("North", "2", (300, 200, 180, 15, 5, 100), (75, 105)),
    ("South", "1", (200, 100, 90, 4, 6, 80), (30, 55)),
    (None, "1", (50, 50, 45, 3, 2, 0), (25, 20)),
]


@pytest.fixture(scope="module")
def election(spark, tmp_path_factory):
    rows = {
        "locations": [],
        "ballot_stats": [],
        "votes": [],
        "parties": [(1, "A"), (2, "B")],
    }
    for n, (subdistrict, unit, measures, votes) in enumerate(UNITS):
        location = (
            ("D", subdistrict, unit, DOMESTIC)
            if subdistrict
            else (None, None, unit, OUTSIDE)
        )
        rows["locations"].append((str(n), "2566", "P", "1", *location))
        rows["ballot_stats"].append((n, str(n), LIST, *measures))
        rows["votes"] += [
            (2 * n + pid, str(n), LIST, None, pid, count)
            for pid, count in enumerate(votes, 1)
        ]
    return Election.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("worked"), **rows)
    ).where(LIST)


@pytest.fixture
def domestic(election):
    return election.where(location_type=[DOMESTIC], unit=[])


def test_results_summary(election):
    summary = summarize_results(election).drop("election_type").first().asDict()
    assert summary == {
        **{"eligible": 1050, "turnout": 750, "valid": 685, "invalid": 42, "blank": 23},
        **{
            "turnout_pct": 71.43,
            "valid_pct": 91.33,
            "invalid_pct": 5.6,
            "blank_pct": 3.07,
            "recheck_pct": 100,
        },
        **{"ranked_votes": 680, "diff": -5, "match_pct": 99.27},
    }


def test_filters_combine_and_no_match_returns_zero_totals(domestic):
    assert collect_sorted(
        compute_ballot_totals(domestic.where(unit=["1"])), "stats_rows", "eligible"
    ) == [(2, 700)]
    assert collect_sorted(
        compute_ballot_totals(domestic.where(province=["Q"])), "stats_rows", "eligible"
    ) == [(0, 0)]
    assert summarize_results(domestic.where(CONST)).isEmpty()


def test_invalid_filters_are_rejected(election):
    with pytest.raises(ValueError, match="cannot filter on"):
        election.where(village=["x"])
    with pytest.raises(TypeError, match="list of values"):
        election.where(unit="12")
    with pytest.raises(ValueError, match="unknown levels"):
        level_reconciliation(election, ["village"])


def test_level_choices_respect_parent_filters(election):
    assert collect_sorted(get_level_choices(election, "subdistrict"), "choice") == [
        "North",
        "South",
    ]
    assert collect_sorted(
        get_level_choices(election.where(subdistrict=["South"]), "unit"), "choice"
    ) == ["1"]


def test_rankings(election, domestic):
    assert collect_sorted(leaderboard(election), "position", "party", "votes") == [
        (1, "B", 350),
        (2, "A", 330),
    ]
    outside = election.where(location_type=[OUTSIDE])
    assert collect_sorted(top_results(outside, k=1), "party", "votes") == [("A", 25)]
    winners = collect_sorted(
        find_place_winners(domestic), "subdistrict", "party", "votes", "tied"
    )
    assert winners == [("North", "A", 275, True), ("South", "B", 55, False)]


def test_subdistrict_supply_turnout_and_reconciliation(domestic):
    assert collect_sorted(compute_place_supply(domestic), "subdistrict", "diff") == [
        ("North", 20),
        ("South", -20),
    ]
    assert collect_sorted(
        compute_place_rates(domestic), "subdistrict", "turnout_pct"
    ) == [("North", 75), ("South", 50)]
    reconciliation = collect_sorted(
        level_reconciliation(domestic, ["subdistrict"]), "label", "diff", "match_pct"
    )
    assert reconciliation == [("North", 0, 100), ("South", -5, 94.44)]


def test_abstention(election, domestic):
    assert collect_sorted(
        rank_abstention_by_level(election, ["unit"]), "label", "blanks"
    ) == [("1", 18), ("2", 5)]
    qualified_ranks = collect_sorted(
        rank_abstention_by_level(election, ["unit"], qualified=True),
        "blank_position",
        "label",
    )
    assert [label for _, label in qualified_ranks] == [
        "P/1/D/North/1",
        "P/1/D/South/1",
        "P/1/D/North/2",
        "P/1///1",
    ]
    per_unit = collect_sorted(
        top_subdistricts(domestic), "measure", "position", "subdistrict", "per_unit"
    )
    assert [row[2:] for row in per_unit] == [
        ("North", 7.5),
        ("South", 6),
        ("North", 100),
        ("South", 100),
    ]


def test_published_auxiliary_tables(spark, election, tmp_path):
    publish_overview(election, str(tmp_path), top=1)
    coordinates = make_df(
        spark,
        "coordinates",
        [
            ("D", "North", "1", 10.0, 100.0),
            ("D", "North ", "2", 12.0, 101.0),
            ("D", "South"),
        ],
    )
    site_tables = publish_maps(election, coordinates, str(tmp_path))

    national_filter = "scope = 'all' AND province IS NULL"
    assert collect_sorted(
        site_tables.read("leaderboards").where(national_filter), "position", "party"
    ) == [(1, "B"), (2, "A")]
    assert collect_sorted(
        site_tables.read("top_results").where(national_filter), "party"
    ) == ["B"]
    assert collect_sorted(
        site_tables.read("ballot_split").where(national_filter), "ballots"
    ) == [23, 42, 685]
    assert (
        collect_sorted(site_tables.read("centers"), "lat", "lon") == [(11, 100.5)] * 6
    )
    assert site_tables.read("coverage").where(F.col("layer") == "winner").first()[
        2:
    ] == (4, 2, 3, 2, 1)
