"""Vote and ballot aggregates by party and geographic level, used as input to results, audits and models."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.election import Election, Filters, matches_filters
from ballotmill.functions.text import LEVELS, trim
from ballotmill.operators.grouping import with_row_number, sum_by_key
from ballotmill.operators.joining import (
    fits_broadcast,
    join_facts,
    join_with_salted_keys,
    join_additive_facts,
)
from ballotmill.operators.shaping import explode_variants
from ballotmill.schemas import MEASURES
from ballotmill.session import (
    SMALL_BROADCAST_SETTINGS,
    sizes_at_most,
    get_streaming_partitions,
)
from ballotmill.sources.workspace import checkpoint
from ballotmill.vocabulary import (
    CONST,
    DOMESTIC,
    FILTER_LEVELS,
    LIST,
    OUTSIDE,
    PLACE_LEVELS,
)

# Base aggregates for all results. A fact is included only if its location_key matches the lid of a selected location.

UNIT_KEY = ("location_key", "election_type")
LINE_KEYS = ("party_key", "candidate_key")
BALLOT_SUM_COLUMNS = ("stats_rows", *MEASURES)
VOTE_SUM_COLUMNS = ("vote_rows", "votes")

VOTES_PER_TASK = 500_000


class _FactTable(NamedTuple):
    """A fact table's name, a function selecting its additive rows with their location_key, and the columns to sum."""

    table: str
    rows_of: Callable[[Election], DataFrame]
    sums: Sequence[str]


_VOTE_FACTS = _FactTable(
    "votes",
    lambda election: select_vote_lines(election).drop("election_type"),
    VOTE_SUM_COLUMNS,
)
_BALLOT_FACTS = _FactTable(
    "ballot_stats",
    lambda election: _select_measures(election.ballot_stats),
    BALLOT_SUM_COLUMNS,
)


def _select_location_levels(election: Election, levels: Sequence[str]) -> DataFrame:
    return election.locations.select(F.col("lid").alias("location_key"), *levels)


def join_locations(
    election: Election,
    select_facts: Callable[[Election], DataFrame],
    levels: Sequence[str],
) -> DataFrame:
    """Join an election's additive facts to their locations, replacing location_key with the `levels` columns.

    Bucketed tables need no shuffle of the facts: buckets are joined in place, and the few hot locations are broadcast.
    """
    select_locations = partial(_select_location_levels, levels=levels)
    if election.buckets is None:
        return join_facts(
            select_facts(election), select_locations(election), ["location_key"]
        ).drop("location_key")
    regular, hot = (election.with_tables(**tables) for tables in election.buckets)
    bucket_joined = select_facts(regular).join(
        select_locations(regular).hint("shuffle_hash"), "location_key"
    )
    return bucket_joined.unionByName(
        select_facts(hot).join(F.broadcast(select_locations(hot)), "location_key")
    ).drop("location_key")


def _select_measures(ballot_stats: DataFrame) -> DataFrame:
    measures = (
        F.col(column).cast("bigint").alias(name) for name, column in MEASURES.items()
    )
    return ballot_stats.select(*UNIT_KEY, F.lit(1).alias("stats_rows"), *measures)


def located_ballots(election: Election, levels: Sequence[str]) -> DataFrame:
    """Return additive rows with election_type, the `levels` columns and `BALLOT_SUM_COLUMNS`."""

    def join_ballot_locations(
        base_election: Election, location_levels: Sequence[str]
    ) -> DataFrame:
        return join_locations(base_election, _BALLOT_FACTS.rows_of, location_levels)

    return election.once_for_all_sets(levels, join_ballot_locations)


def aggregate_ballot_stats(
    election: Election, levels: Sequence[str] = (), gather_by: Sequence[str] = ()
) -> DataFrame:
    """Sum the six measures and `stats_rows` by ballot and `levels`. See `aggregate_votes_by_line` for `gather_by`."""
    if gather_by:
        ballots = election.once_for_all_sets(
            levels,
            partial(_join_locations_and_repartition, facts=_BALLOT_FACTS, by=gather_by),
        )
    else:
        ballots = located_ballots(election, levels)
    return sum_by_key(ballots, ["election_type", *levels], BALLOT_SUM_COLUMNS)


def select_vote_lines(election: Election) -> DataFrame:
    """Return additive rows with `UNIT_KEY`, `LINE_KEYS` and `VOTE_SUM_COLUMNS`, nulling the other ballot's line key."""
    return election.votes.select(
        *UNIT_KEY,
        F.when(F.col("election_type") == LIST, F.col("party_key")).alias("party_key"),
        F.when(F.col("election_type") == CONST, F.col("candidate_key")).alias(
            "candidate_key"
        ),
        F.lit(1).alias("vote_rows"),
        F.col("votes_received").alias("votes"),
    )


def located_votes(election: Election, levels: Sequence[str]) -> DataFrame:
    """Return additive rows with the `levels` columns, `LINE_KEYS` and `VOTE_SUM_COLUMNS`.

    The line keys identify the ballot, so the long election_type string need not be hashed or shuffled with every vote.
    """
    return join_locations(election, _VOTE_FACTS.rows_of, levels)


def aggregate_votes_by_line(
    election: Election, levels: Sequence[str], gather_by: Sequence[str] = ()
) -> DataFrame:
    """Sum `located_votes` by `levels` and ballot line.

    `gather_by` lists the levels to repartition by first, as their cardinality is too high for map-side aggregation.
    """
    join_fn = (
        partial(_join_locations_and_repartition, facts=_VOTE_FACTS, by=gather_by)
        if gather_by
        else located_votes
    )
    return sum_by_key(
        election.once_for_all_sets(levels, join_fn),
        [*levels, *LINE_KEYS],
        VOTE_SUM_COLUMNS,
    )


def _join_locations_and_repartition(
    election: Election, levels: Sequence[str], facts: _FactTable, by: Sequence[str]
) -> DataFrame:
    """Join facts to their locations and repartition by group, so that summing them needs no further shuffle.

    Each partition holds about `VOTES_PER_TASK` rows. The rows of a location stay adjacent in the shuffle, so its long
    names compress very well. The few groups that would skew a partition are pre-aggregated before the shuffle.

    Facts are shuffled directly by group only if the locations can be broadcast and one shuffle can fan out to all
    tasks. Otherwise they first go through a shuffle join with the locations, whose task count is also derived from
    the row count because each task buffers its output.
    """
    table = election.table(facts.table)
    spark = table.sparkSession
    row_count = table.count()
    skew_threshold = VOTES_PER_TASK // 2
    if row_count <= 2 * VOTES_PER_TASK:
        return _repartition_by_group(
            join_locations(election, facts.rows_of, levels), row_count, by
        )

    def count_by_location(subset: Election) -> DataFrame:
        return facts.rows_of(subset).groupBy("location_key").count()

    locations, tasks, counts = (
        _select_location_levels(election, levels),
        estimate_task_count(spark, row_count),
        None,
    )
    fanout = _max_scan_fanout(table, tasks)
    can_broadcast = not election.buckets and fits_broadcast(locations)
    if election.buckets or (can_broadcast and fanout == tasks):
        joined = join_locations(election, facts.rows_of, levels)
    else:
        counts, fact_rows = checkpoint(count_by_location(election)), facts.rows_of(
            election
        )
        hot_keys = counts.select(
            "location_key", F.ceil(F.col("count") / skew_threshold).alias("slices")
        ).where(F.col("slices") > 1)
        if can_broadcast:
            fact_rows = fact_rows.join(F.broadcast(locations), "location_key", "semi")
        joined = join_with_salted_keys(
            fact_rows, locations, "location_key", fanout, hot_keys
        ).drop("location_key")

    group_hash = F.xxhash64(*by)
    with sizes_at_most(spark, SMALL_BROADCAST_SETTINGS):
        grouped = election.with_location_columns(group=group_hash)
        location_counts = join_locations(
            grouped,
            count_by_location if counts is None else lambda _: counts,
            ["group"],
        )
        skewed_groups = checkpoint(
            sum_by_key(location_counts, ["group"], ["count"])
            .where(F.col("count") > skew_threshold)
            .select("group")
        )
    if not skewed_groups.isEmpty():
        regular_rows, skewed_rows = (
            joined.join(F.broadcast(skewed_groups), group_hash == F.col("group"), how)
            for how in ("anti", "semi")
        )
        joined = regular_rows.unionByName(
            sum_by_key(skewed_rows, skewed_rows.drop(*facts.sums).columns, facts.sums)
        )
    return _repartition_by_group(joined, row_count, by)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for a number of rows: one per `VOTES_PER_TASK` rows, and at least one per core."""
    return max(rows // VOTES_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def _max_scan_fanout(table: DataFrame, tasks: int) -> int:
    """Return how many of `tasks` a scan should shuffle to, given that one split can hold tens of millions of rows.

    The fan-out is capped at the number of partitions a scan can write without buffering its rows, unless those
    partitions would be no smaller than its input splits.
    """
    streaming_limit = get_streaming_partitions(table.sparkSession)
    return (
        streaming_limit
        if tasks > streaming_limit > table.rdd.getNumPartitions()
        else tasks
    )


def _repartition_by_group(facts: DataFrame, rows: int, by: Sequence[str]) -> DataFrame:
    """Repartition by group with an explicit partition count derived from `rows`, which AQE does not coalesce."""
    return facts.repartition(estimate_task_count(facts.sparkSession, rows), *by)


def join_ballot_lines(election: Election, votes: DataFrame) -> DataFrame:
    """Keep the additive votes for a known party or candidate, adding election_type, `line`, pid and candidate.

    `line` is the party or candidate key as a string, which avoids joining on a mostly null column. A candidate's pid
    may be null. If the candidates are too large to broadcast, only constituency votes are shuffled for that join:
    list votes have just a few dozen keys, and are joined to the parties alone.
    """
    parties = election.parties.select(
        F.lit(LIST).alias("election_type"),
        F.col("pid").cast("string").alias("line"),
        "pid",
        F.lit(None).cast("string").alias("candidate"),
    )

    def join_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
        election_type = F.when(F.col("candidate_key").isNull(), LIST).otherwise(CONST)
        line = F.coalesce("candidate_key", F.col("party_key").cast("string"))
        rows = rows.withColumns({"election_type": election_type, "line": line}).drop(
            *LINE_KEYS
        )
        return join_additive_facts(
            rows, lines, ["election_type", "line"], VOTE_SUM_COLUMNS
        )

    if CONST not in election.ballots:
        return join_lines(votes, parties)
    candidates = election.candidates.select(
        F.lit(CONST), "cid", "party_number", "name"
    ).toDF(*parties.columns)
    if fits_broadcast(lines := parties.union(candidates)):
        return join_lines(votes, lines)
    list_votes = join_lines(votes.where(F.col("party_key").isNotNull()), parties)
    return list_votes.unionByName(
        join_lines(votes.where(F.col("candidate_key").isNotNull()), candidates)
    )


def join_parties(election: Election, votes: DataFrame) -> DataFrame:
    """Keep the additive votes that have a party, adding election_type, pid, candidate and the `party` name."""
    party_names = election.parties.select("pid", F.col("name").alias("party"))
    return join_additive_facts(
        join_ballot_lines(election, votes).drop("line"),
        party_names,
        ["pid"],
        VOTE_SUM_COLUMNS,
    )


def aggregate_votes_by_party(
    election: Election,
    levels: Sequence[str] = (),
    per: Sequence[str] = ("party",),
    gather_by: Sequence[str] = (),
) -> DataFrame:
    """Sum `votes` and `vote_rows` by ballot, `levels` and the `per` columns (any of pid, party and candidate).

    If the candidates are too large to broadcast, joining them loses the `gather_by` partitioning, so it is
    reapplied. If the partitioning was preserved, Spark omits that shuffle.
    """
    votes = join_parties(election, aggregate_votes_by_line(election, levels, gather_by))
    if gather_by:
        votes = _repartition_by_group(votes, election.table("votes").count(), gather_by)
    return sum_by_key(votes, ["election_type", *levels, *per], VOTE_SUM_COLUMNS)


def aggregate_by_unit(votes: DataFrame, ballot_stats: DataFrame) -> DataFrame:
    """Sum both fact tables by non-null location_key and election_type. A table with no rows for a unit yields nulls.

    `lowest` is the smallest individual count. A union followed by an aggregation needs only one small shuffle,
    cannot duplicate rows as a join could, and also works on streaming DataFrames.
    """
    vote_counts = votes.select(
        *UNIT_KEY,
        F.col("votes_received").alias("votes"),
        F.col("votes_received").alias("lowest"),
    )
    ballot_counts = _select_measures(ballot_stats).withColumn(
        "lowest", F.least(*MEASURES)
    )
    facts = vote_counts.unionByName(ballot_counts, allowMissingColumns=True)
    sums = (F.sum(name).alias(name) for name in ("votes", *MEASURES))
    return (
        facts.where(F.col("location_key").isNotNull())
        .groupBy(*UNIT_KEY)
        .agg(*sums, F.min("lowest").alias("lowest"))
    )


def aggregate_units_with_locations(election: Election) -> DataFrame:
    """Join `aggregate_by_unit` to the selected locations, filling missing facts with 0."""
    units = aggregate_by_unit(election.votes, election.ballot_stats).fillna(0)
    return units.join(
        election.locations.withColumnRenamed("lid", "location_key"), "location_key"
    )


# Geographic levels as grouping labels and filter choices.


def unpivot_levels(
    election: Election, levels: Sequence[str], qualified: bool
) -> tuple[Election, Column]:
    """Return the election with `levels` converted to labels, and a generator of (level_name, label) for its rows.

    An unqualified label is just the level's trimmed value, so every unit "1" in the selection falls into one group. A
    `qualified` label is prefixed with the parent levels, which distinguishes locations with the same name.
    """
    if unknown := set(levels).difference(LEVELS):
        raise ValueError(
            f"unknown levels {sorted(unknown)}; choose from {', '.join(LEVELS)}"
        )

    def build_label(level: str) -> Column:
        if not qualified:
            return trim(level)
        return F.array_join(
            F.array(*map(trim, LEVELS[: LEVELS.index(level) + 1])), "/", ""
        )

    labelled = election.with_location_columns(
        **{level: build_label(level) for level in levels}
    )
    return labelled, explode_variants(
        {"level_name": level, "label": F.col(level)} for level in levels
    )


def _normalize_choice(value: Column | str) -> Column:
    return F.when(~F.lower(trim(value)).isin("", "nan"), trim(value))


def get_level_choices(election: Election, level: str) -> DataFrame:
    """Return a level's dropdown choices for the current selection: its distinct, trimmed, non-empty values, sorted."""
    return (
        election.locations.select(_normalize_choice(level).alias("choice"))
        .dropna()
        .distinct()
        .orderBy("choice")
    )


def get_dropdown_filters(filters: Filters) -> dict[str, Filters]:
    """Map each dropdown level available for a filter set to the parent-level filters that restrict its choices.

    Domestic units have all levels and counting sets have three; until one of the two types is selected, only year and
    province are available. Below a domestic constituency, the location type no longer restricts the choices.
    """
    location_types, levels = set(filters.get("location_type", ())), [
        "election_year",
        "province",
    ]
    if location_types == {DOMESTIC}:
        levels += ["area", *PLACE_LEVELS, "unit"]
    elif location_types == {OUTSIDE}:
        levels += ["unit"]

    def get_parent_levels(level: str) -> Sequence[str]:
        ignores_type = location_types == {DOMESTIC} and level in (*PLACE_LEVELS, "unit")
        return FILTER_LEVELS[ignores_type : FILTER_LEVELS.index(level)]

    return {
        level: {parent: filters.get(parent, ()) for parent in get_parent_levels(level)}
        for level in levels
    }


def get_filter_choices(
    election: Election, filter_sets: Mapping[str, Filters]
) -> DataFrame:
    """Return each `choice` and its `position` for every dropdown of the named filter sets, in a single scan."""
    dropdowns = (
        {
            "filter_name": name,
            "level_name": level,
            "choice": F.when(matches_filters(parent_filters), F.col(level)),
        }
        for name, filters in filter_sets.items()
        for level, parent_filters in get_dropdown_filters(filters).items()
    )
    choices = election.locations.select(explode_variants(dropdowns)).withColumn(
        "choice", _normalize_choice("choice")
    )
    return with_row_number(
        choices.dropna().distinct(), ["filter_name", "level_name"], ["choice"]
    )


def select_first_choices(
    election: Election, filters: Filters, levels: Sequence[str], count: int
) -> Filters:
    """Return the filter set produced by selecting the first `count` choices of each level's dropdown, in order."""
    for level in levels:
        choices = get_level_choices(
            election.where(**get_dropdown_filters(filters)[level]), level
        )
        filters = {**filters, level: [choice for (choice,) in choices.take(count)]}
    return filters


def get_all_level_choices(election: Election) -> DataFrame:
    """Return the sorted `choices` of every dropdown for each stored combination of its parent levels."""
    parent_levels = FILTER_LEVELS[:-1]
    depth = F.col("depth")
    level_values = election.locations.select(
        "*", F.posexplode(F.array(*FILTER_LEVELS)).alias("depth", "value")
    )
    choices = level_values.where(depth > 0).select(
        F.get(F.lit(list(FILTER_LEVELS)), depth).alias("level_name"),
        *(
            F.when(depth > parent_depth, F.col(parent)).alias(parent)
            for parent_depth, parent in enumerate(parent_levels)
        ),
        _normalize_choice("value").alias("choice"),
    )
    return (
        choices.distinct()
        .groupBy("level_name", *parent_levels)
        .agg(F.sort_array(F.collect_list("choice")).alias("choices"))
    )
