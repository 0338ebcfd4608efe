"""Compute turnout, ballot accounting and abstention metrics, and publish the results pages. Reads the store."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.election import (
    SELECT_ALL,
    Election,
    Filters,
    Selection,
    matches_filters,
)
from ballotmill.functions.numbers import average, percent, format_supply_label
from ballotmill.functions.text import unit_sort_key
from ballotmill.jobs.rankings import (
    CANDIDATE_PARTY_KEY,
    SCOPES,
    leaderboard_order,
    location_scopes,
)
from ballotmill.operators.grouping import with_row_number, sum_by_key, top_per_group
from ballotmill.operators.joining import join_skewed_rows
from ballotmill.operators.shaping import (
    cross_join_labels,
    label_combinations,
    matching_labels,
    explode_variants,
)
from ballotmill.operators.totals import (
    BALLOT_SUM_COLUMNS,
    get_all_level_choices,
    aggregate_ballot_stats,
    get_filter_choices,
    located_ballots,
    aggregate_units_with_locations,
    aggregate_votes_by_party,
    unpivot_levels,
    select_first_choices,
)
from ballotmill.sources.store import open_election
from ballotmill.sources.table_set import Snapshot, TableSet
from ballotmill.sources.workspace import new_output_path
from ballotmill.vocabulary import (
    BALLOT_KINDS,
    CONSTITUENCY,
    DEFAULT_YEAR,
    DOMESTIC,
    OUTSIDE,
    PLACE_LEVELS,
)

# Ballot totals, rates and supply.

# Maps each measure published as a rate to its denominator.
RATE_DENOMINATORS = {
    "turnout": "eligible",
    "valid": "turnout",
    "invalid": "turnout",
    "blank": "turnout",
}


def compute_ballot_totals(election: Election) -> DataFrame:
    """Return one row of totals per selected election type, with zeros if no rows match."""
    return compute_totals_by_filter(election, {"selection": {}}).drop("filter_name")


def compute_totals_by_filter(
    election: Election, filter_sets: Mapping[str, Filters]
) -> DataFrame:
    """Compute ballot totals for each named filter set in a single pass over the facts."""
    matched_filters = matching_labels(
        {name: matches_filters(filters) for name, filters in filter_sets.items()}
    )
    rows = located_ballots(
        election.with_location_columns(passed=matched_filters), ["passed"]
    )
    all_groups = label_combinations(
        rows.sparkSession, filter_name=list(filter_sets), election_type=election.ballots
    )
    rows = rows.withColumn("filter_name", F.explode("passed")).unionByName(
        all_groups, allowMissingColumns=True
    )
    return sum_by_key(rows, all_groups.columns, BALLOT_SUM_COLUMNS).fillna(0)


def with_rates(totals: DataFrame) -> DataFrame:
    """Add the four rates as ratios of sums, and `recheck_pct`, which is 100 if every cast ballot is accounted for."""
    rates = {
        f"{name}_pct": percent(F.col(name), F.col(denominator), 0.0)
        for name, denominator in RATE_DENOMINATORS.items()
    }
    counted_ballots = F.col("valid") + F.col("invalid") + F.col("blank")
    return totals.withColumns(
        rates | {"recheck_pct": percent(counted_ballots, F.col("turnout"), 0.0)}
    )


def unpivot_ballot_counts(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the valid, invalid and blank counts into three (ballot_kind, ballots) rows per input row."""
    kinds = (
        {"ballot_kind": label, "ballots": F.col(name)}
        for name, label in BALLOT_KINDS.items()
    )
    return totals.select(*keys, explode_variants(kinds))


def compute_place_rates(election: Election, within: Sequence[str] = ()) -> DataFrame:
    """Compute totals and rates per election type, `within` group and place."""
    return with_rates(
        aggregate_ballot_stats(
            election.at_places(), [*within, *PLACE_LEVELS], gather_by=PLACE_LEVELS
        )
    )


def with_supply(totals: DataFrame) -> DataFrame:
    """Add `prepared` ballots (cast plus remaining), their `diff` from eligible voters, and a text label for it."""
    supply = totals.select(
        "*",
        (F.col("turnout") + F.col("remaining")).alias("prepared"),
        (F.col("turnout") + F.col("remaining") - F.col("eligible")).alias("diff"),
    )
    return supply.withColumns(
        {"abs_diff": F.abs("diff"), "outcome_text": format_supply_label(F.col("diff"))}
    )


def compute_place_supply(election: Election) -> DataFrame:
    """Compute the ballot surplus or shortage per election type and place."""
    return with_supply(
        aggregate_ballot_stats(
            election.at_places(), PLACE_LEVELS, gather_by=PLACE_LEVELS
        )
    )


def roll_up_ballots(election: Election) -> DataFrame:
    """Roll up units, ballots and votes at every `depth`, from country (0) to subdistrict (4)."""
    levels = (*CONSTITUENCY, *PLACE_LEVELS)
    grouping_sets = [
        ["election_type", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    return (
        aggregate_units_with_locations(election.trimmed(*levels))
        .groupingSets(grouping_sets, "election_type", *levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("units"),
            *(
                F.sum(name).alias(name)
                for name in ("eligible", "turnout", "valid", "votes")
            ),
        )
    )


# Abstention rankings: blank ballots and no-shows by location.

ABSTENTION_MEASURES = ("blank", "no_show")
RANKED_LEVELS = ("area", "district", "subdistrict", "unit")


def _unpivot_measures(measures: Sequence[str], amount: str) -> Column:
    measure_exprs = {
        "blank": F.col("blank"),
        "no_show": F.col("eligible") - F.col("turnout"),
    }
    return explode_variants(
        {"measure": measure, amount: measure_exprs[measure]} for measure in measures
    )


def rank_abstention_by_level(
    election: Election, levels: Sequence[str] = RANKED_LEVELS, qualified: bool = False
) -> DataFrame:
    """Compute `blanks` and `no_shows` per election type, level and label, and rank each within its level."""
    labelled_election, level_rows = unpivot_levels(election, levels, qualified)
    group_keys = ["election_type", "level_name"]
    rows = located_ballots(labelled_election, levels).select("*", level_rows)
    totals = sum_by_key(rows, [*group_keys, "label"], ["eligible", "turnout", "blank"])
    unpivoted = totals.select(
        *group_keys, "label", _unpivot_measures(ABSTENTION_MEASURES, "amount")
    )
    ranked = with_row_number(
        unpivoted,
        [*group_keys, "measure"],
        [F.desc("amount"), F.asc_nulls_last("label")],
    )
    return ranked.groupBy(*group_keys, "label").agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("amount"))).alias(f"{name}s")
            for name in ABSTENTION_MEASURES
        ),
        *(
            F.max(F.when(F.col("measure") == name, F.col("position"))).alias(
                f"{name}_position"
            )
            for name in ABSTENTION_MEASURES
        ),
    )


def top_units(
    election: Election,
    within: Sequence[str] = (),
    measures: Sequence[str] = ABSTENTION_MEASURES,
    k: int = 10,
) -> DataFrame:
    """Return the top k unit labels by `amount` per election type, measure and group. Ties sort "2" before "10".

    Any unit filter is ignored, so the selected units can be compared with the others in their group.
    """
    group_keys = ["election_type", *within]
    totals = aggregate_ballot_stats(
        election.without_filter("unit").trimmed("unit"), [*within, "unit"]
    )
    unpivoted = totals.select(
        *group_keys, "unit", _unpivot_measures(measures, "amount")
    )
    return top_per_group(
        unpivoted,
        [*group_keys, "measure"],
        [F.desc("amount"), unit_sort_key("unit"), "unit"],
        k,
    )


def count_units_by_subdistrict(
    election: Election, within: Sequence[str] = ()
) -> DataFrame:
    """Count distinct reporting unit labels and sum their measures per election type, group and trimmed subdistrict."""
    levels = [*within, "subdistrict"]
    unit_totals = aggregate_ballot_stats(
        election.trimmed("subdistrict"), [*levels, "unit"]
    ).withColumn("units", F.lit(1))
    return sum_by_key(
        unit_totals,
        ["election_type", *levels],
        ["units", "eligible", "turnout", "blank"],
    )


def top_subdistricts(
    election: Election,
    within: Sequence[str] = (),
    measures: Sequence[str] = ABSTENTION_MEASURES,
    k: int = 10,
) -> DataFrame:
    """Return the top k subdistricts by `per_unit` average, which normalizes `total` for subdistrict size."""
    group_keys = ["election_type", *within]
    totals = count_units_by_subdistrict(election, within).select(
        *group_keys, "subdistrict", "units", _unpivot_measures(measures, "total")
    )
    averages = totals.withColumn("per_unit", average(F.col("total"), F.col("units")))
    return top_per_group(
        averages,
        [*group_keys, "measure"],
        [F.desc("per_unit"), F.asc_nulls_last("subdistrict")],
        k,
    )


def get_drill_down(election: Election, k: int = 10) -> DataFrame:
    """Return the top k units when filtering on subdistricts or outside counting sets, otherwise the top k
    subdistricts by per-unit average. Counting sets have no voter roll, so no-shows do not apply to them.
    """
    location_types = election.filtered_values("location_type")
    measures = ["blank"] if location_types == {OUTSIDE} else ABSTENTION_MEASURES
    if OUTSIDE in location_types or election.filtered_values("subdistrict"):
        level = "unit"
        amount_column = "amount"
        rank_fn = top_units
    else:
        level = "subdistrict"
        amount_column = "per_unit"
        rank_fn = top_subdistricts
    return rank_fn(election, measures=measures, k=k).select(
        "election_type",
        "measure",
        "position",
        F.lit(level).alias("level_name"),
        F.col(level).alias("label"),
        F.col(amount_column).cast("double").alias("amount"),
    )


# Precomputed results pages for every combination of scope, province (or whole country) and election type.

SELECTION_KEYS = ("scope", "province", "election_type")
_GRAIN_KEYS = ("location_type", "province")
_SUMMARY_MEASURES = ("eligible", "turnout", "valid", "invalid", "blank", "ranked_votes")


def _expand_to_selections(totals: DataFrame) -> DataFrame:
    """Explode finest-grain totals into one row per selection containing them. A null province means nationwide."""
    scoped_totals = totals.withColumn("scope", F.explode(location_scopes()))
    return scoped_totals.withColumn(
        "province", F.explode(F.array("province", F.lit(None)))
    )


def with_vote_reconciliation(totals: DataFrame, votes: str) -> DataFrame:
    """Reconcile the `votes` column against valid ballots, adding `diff` and `match_pct` (null if there are none)."""
    return totals.withColumns(
        {
            "diff": F.col(votes) - F.col("valid"),
            "match_pct": percent(F.col(votes), F.col("valid")),
        }
    )


def summarize_results(election: Election) -> DataFrame:
    """Summarize the selection per election type: totals, rates, and leaderboard `ranked_votes` versus valid ballots."""
    ranked_votes = aggregate_votes_by_party(election, per=()).withColumnRenamed(
        "votes", "ranked_votes"
    )
    totals = sum_by_key(
        compute_ballot_totals(election).unionByName(
            ranked_votes, allowMissingColumns=True
        ),
        ["election_type"],
        _SUMMARY_MEASURES,
    ).fillna(0)
    return with_vote_reconciliation(with_rates(totals), "ranked_votes")


def build_selection_leaderboards(election: Election) -> DataFrame:
    """Build the full leaderboard for every selection."""
    votes = _expand_to_selections(
        aggregate_votes_by_party(election, _GRAIN_KEYS, CANDIDATE_PARTY_KEY)
    )
    return with_row_number(
        sum_by_key(votes, [*SELECTION_KEYS, *CANDIDATE_PARTY_KEY], ["votes"]),
        SELECTION_KEYS,
        leaderboard_order(),
    )


def build_selection_summaries(election: Election, leaderboards: DataFrame) -> DataFrame:
    """Build the `summarize_results` metrics for every selection, including those with no fact rows."""
    labels = {"scope": SCOPES, "election_type": election.ballots}
    ballot_totals = _expand_to_selections(aggregate_ballot_stats(election, _GRAIN_KEYS))
    ranked_votes = leaderboards.select(
        *SELECTION_KEYS, F.col("votes").alias("ranked_votes")
    )
    province_groups = cross_join_labels(
        election.locations.select("province").distinct(), **labels
    )
    country_groups = label_combinations(leaderboards.sparkSession, **labels)
    rows = (
        ballot_totals.unionByName(ranked_votes, allowMissingColumns=True)
        .unionByName(province_groups, allowMissingColumns=True)
        .unionByName(country_groups, allowMissingColumns=True)
    )
    return with_vote_reconciliation(
        with_rates(sum_by_key(rows, SELECTION_KEYS, _SUMMARY_MEASURES).fillna(0)),
        "ranked_votes",
    )


QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_turnout_quantiles(
    election: Election, relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate turnout rate quantiles over domestic ballot_stats rows, per election type and province.

    A null province means nationwide.
    """
    domestic_locations = election.where(location_type=[DOMESTIC]).locations.select(
        F.col("lid").alias("location_key"), "province"
    )
    rows = join_skewed_rows(
        election.ballot_stats.where(F.col("total_voters") > 0),
        domestic_locations,
        "location_key",
        "stat_id",
    )
    quantiles = F.percentile_approx(
        F.col("voters_turnout") / F.col("total_voters"),
        list(QUANTILES.values()),
        int(1 / relative_error),
    )
    return rows.groupingSets(
        [["election_type", "province"], ["election_type"]], "election_type", "province"
    ).agg(
        F.count("*").alias("stats_rows"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def publish_overview(election: Election, report_dir: str, top: int = 10) -> Snapshot:
    """Publish the `leaderboards`, `top_results`, `overview` and `ballot_split` tables for every selection."""
    transaction = TableSet(election.locations.sparkSession, report_dir).begin()
    leaderboards = transaction.replace(
        "leaderboards", build_selection_leaderboards(election)
    )
    summaries = transaction.replace_all(
        overview=build_selection_summaries(election, leaderboards),
        top_results=leaderboards.where(F.col("position") <= top),
    )["overview"]
    transaction.replace(
        "ballot_split", unpivot_ballot_counts(summaries, SELECTION_KEYS)
    )
    return transaction.commit()


# Job entry points: ballot, turnout and abstention reports.

STANDARD_FILTERS: Mapping[str, Filters] = {
    "everything": {},
    "domestic": {"location_type": [DOMESTIC], "election_year": [DEFAULT_YEAR]},
    "some_areas": {"location_type": [DOMESTIC], "area": ["1", "2", "10"]},
    "some_sets": {"location_type": [OUTSIDE], "unit": ["1", "2"]},
    "other_year": {"election_year": ["2500"]},
}

_COUNT_COLUMNS = ("eligible", "turnout", "valid", "invalid", "blank")
_RATE_COLUMNS = ("turnout_pct", "valid_pct", "invalid_pct", "blank_pct")
_SUMMARY_COLUMNS = (
    *_COUNT_COLUMNS,
    *_RATE_COLUMNS,
    "recheck_pct",
    "ranked_votes",
    "diff",
    "match_pct",
)


def location_facets(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the choices of every filter drop-down for each combination of its parent levels."""
    return get_all_level_choices(open_election(spark, data_dir, selection))


def merged_filter_choices(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the choices of every drop-down for the selection's filters, merged across all selected parents.

    Without filters, uses each standard filter set plus one that selects the first two choices down to subdistrict.
    """
    election = open_election(spark, data_dir)
    if selection.filters:
        return get_filter_choices(election, {"selection": selection.filters})
    first_two_filters = select_first_choices(
        election, {"location_type": [DOMESTIC]}, (*CONSTITUENCY, *PLACE_LEVELS), 2
    )
    return get_filter_choices(
        election, {**STANDARD_FILTERS, "first_two": first_two_filters}
    )


def filtered_ballot_summary(
    spark: SparkSession,
    data_dir: str,
    filter_sets: Mapping[str, Filters] = STANDARD_FILTERS,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return ballot totals for each named filter set."""
    return compute_totals_by_filter(
        open_election(spark, data_dir, selection), filter_sets
    ).drop("remaining")


def selection_results_page(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute totals, rates and vote reconciliation on demand for one selection, by default the whole country."""
    return summarize_results(open_election(spark, data_dir, selection)).select(
        "election_type", *_SUMMARY_COLUMNS
    )


def publish_results_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Publish the results page for every scope, province and election type, and return the summary metrics."""
    snapshot = publish_overview(
        open_election(spark, data_dir, selection),
        out_dir or new_output_path(spark, "overview"),
    )
    return snapshot.read("overview").select(*SELECTION_KEYS, *_SUMMARY_COLUMNS)


def ballot_distribution(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return valid, invalid and blank ballot counts per constituency, in long format for charting."""
    totals = aggregate_ballot_stats(
        open_election(spark, data_dir, selection), CONSTITUENCY
    )
    return unpivot_ballot_counts(totals, [*CONSTITUENCY, "election_type"])


def area_rates(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return turnout and valid, invalid and blank ballots per place, as counts and rates."""
    rates = compute_place_rates(open_election(spark, data_dir, selection))
    return rates.select("election_type", *PLACE_LEVELS, *_COUNT_COLUMNS, *_RATE_COLUMNS)


def ballot_supply(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each place's surplus or shortage of prepared ballots relative to eligible voters."""
    supply = compute_place_supply(open_election(spark, data_dir, selection))
    return supply.select(
        "election_type",
        *PLACE_LEVELS,
        "eligible",
        "prepared",
        "diff",
        "abs_diff",
        "outcome_text",
    )


def geography_rollup(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return totals at every level from country to subdistrict, for drill-down."""
    totals = roll_up_ballots(open_election(spark, data_dir, selection))
    return totals.select(
        "election_type",
        "depth",
        *CONSTITUENCY,
        *PLACE_LEVELS,
        "units",
        "eligible",
        "turnout",
        "valid",
        "votes",
    )


def blanks_and_no_shows_by_level(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank area, district, subdistrict and unit labels by blank ballots and by no-shows."""
    return rank_abstention_by_level(open_election(spark, data_dir, selection))


def top_units_in_subdistrict(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each place's top ten polling units by blank ballots and by no-shows."""
    domestic = (
        open_election(spark, data_dir, selection)
        .where(location_type=[DOMESTIC])
        .at_places()
    )
    return top_units(domestic, PLACE_LEVELS).select(
        "election_type", *PLACE_LEVELS, "measure", "position", "unit", "amount"
    )


def top_outside_sets(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each province's top ten outside counting sets by blank ballots."""
    outside = open_election(spark, data_dir, selection).where(location_type=[OUTSIDE])
    ranked = top_units(outside, ["province"], ["blank"])
    return ranked.select(
        "province", "election_type", "position", "unit", F.col("amount").alias("blanks")
    )


def top_subdistricts_per_unit(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each province's top ten subdistricts by blank ballots and by no-shows, averaged per polling unit."""
    domestic = open_election(spark, data_dir, selection).where(location_type=[DOMESTIC])
    ranked = top_subdistricts(domestic, ["province"])
    return ranked.select(
        "province",
        "election_type",
        "measure",
        "position",
        "subdistrict",
        "units",
        "total",
        "per_unit",
    )


def approx_turnout_quantiles(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return approximate quantiles of polling unit turnout, per province and nationwide."""
    return compute_turnout_quantiles(open_election(spark, data_dir, selection))


def drill_down_abstention(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank blank ballots and no-shows at the level determined by the filters.

    Without user-supplied filters, returns three default views: domestic units, the three largest
    subdistricts, and outside counting sets, each with units 1 and 2 selected.
    """
    election = open_election(spark, data_dir, selection)
    filter_sets = (
        {"selection": {}}
        if any(selection.filters.values())
        else _build_drill_down_filters(election)
    )
    rankings = {
        name: get_drill_down(election.where(**filters))
        for name, filters in filter_sets.items()
    }
    labelled_rankings = (
        ranking.select(F.lit(name).alias("filter_name"), "*")
        for name, ranking in rankings.items()
    )
    return reduce(DataFrame.unionByName, labelled_rankings)


def _build_drill_down_filters(election: Election) -> dict[str, Filters]:
    location_counts = (
        election.where(location_type=[DOMESTIC])
        .locations.groupBy("subdistrict")
        .count()
        .dropna()
    )
    largest_subdistricts = [
        row.subdistrict
        for row in location_counts.orderBy(F.desc("count"), "subdistrict").take(3)
    ]
    domestic_filters = {"location_type": [DOMESTIC], "unit": ["1", "2"]}
    return {
        "domestic": domestic_filters,
        "drilled": domestic_filters | {"subdistrict": largest_subdistricts},
        "outside": domestic_filters | {"location_type": [OUTSIDE]},
    }


PLANS = (
    location_facets,
    merged_filter_choices,
    filtered_ballot_summary,
    selection_results_page,
    publish_results_overview,
    ballot_distribution,
    area_rates,
    ballot_supply,
    geography_rollup,
    blanks_and_no_shows_by_level,
    top_units_in_subdistrict,
    top_outside_sets,
    top_subdistricts_per_unit,
    approx_turnout_quantiles,
    drill_down_abstention,
)
