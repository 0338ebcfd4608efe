"""Leaderboards, place and constituency winners, and seat allocation, computed from the store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.election import SELECT_ALL, Election, Selection
from ballotmill.functions.numbers import percent, truncate_to_utc_hour
from ballotmill.functions.text import trim
from ballotmill.operators.grouping import (
    fingerprint,
    with_row_number,
    sum_by_key,
    top_per_group,
)
from ballotmill.operators.joining import join_facts
from ballotmill.operators.totals import (
    aggregate_ballot_stats,
    aggregate_votes_by_line,
    located_votes,
    aggregate_votes_by_party,
    join_parties,
)
from ballotmill.sources.buckets import BucketedCopy
from ballotmill.sources.store import open_election
from ballotmill.sources.workspace import checkpoint, new_output_path
from ballotmill.vocabulary import (
    CONST,
    CONSTITUENCY,
    DOMESTIC,
    LIST,
    OUTSIDE,
    PLACE_LEVELS,
)

# Party and candidate rankings by votes. Ties are always broken by name, so results are deterministic.

SCOPE_ALL = "all"
SCOPES = (SCOPE_ALL, DOMESTIC, OUTSIDE)
CANDIDATE_PARTY_KEY = ("candidate", "party")


def location_scopes() -> Column:
    """Return the scopes a row belongs to: "all", plus its location_type if that is domestic or outside."""
    type_scope = F.when(
        F.col("location_type").isin(DOMESTIC, OUTSIDE), F.col("location_type")
    )
    return F.array_compact(F.array(F.lit(SCOPE_ALL), type_scope))


def leaderboard_order() -> list[Column | str]:
    """Return the leaderboard sort keys: votes descending, then name."""
    return [F.desc("votes"), *CANDIDATE_PARTY_KEY]


def leaderboard(election: Election, within: Sequence[str] = ()) -> DataFrame:
    """Rank all parties (list ballot) or candidates with a party (constituency ballot), grouped by name, as `position`."""
    return with_row_number(
        aggregate_votes_by_party(election, within, CANDIDATE_PARTY_KEY),
        ["election_type", *within],
        leaderboard_order(),
    )


def top_results(
    election: Election, within: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Return the top k rows of each `leaderboard` without a full sort."""
    return top_per_group(
        aggregate_votes_by_party(election, within, CANDIDATE_PARTY_KEY),
        ["election_type", *within],
        leaderboard_order(),
        k,
    )


def rank_parties_by_scope(election: Election) -> DataFrame:
    """Rank parties overall, at domestic units and at outside sets. Each window partition has one row per party."""
    scoped_votes_df = aggregate_votes_by_party(election, ["location_type"]).withColumn(
        "scope", F.explode(location_scopes())
    )
    rank_window = Window.partitionBy("election_type", "scope").orderBy(
        F.desc("votes"), "party"
    )
    totals_df = sum_by_key(
        scoped_votes_df, ["election_type", "scope", "party"], ["votes"]
    )
    return totals_df.withColumn("position", F.row_number().over(rank_window))


def sum_party_votes_by_place(
    election: Election, within: Sequence[str] = ()
) -> DataFrame:
    """Sum votes by ballot, `within` columns, place and trimmed party name, combining candidates of the same party."""
    trimmed_election = election.with_tables(
        parties=election.parties.withColumn("name", trim("name"))
    )
    return aggregate_votes_by_party(
        trimmed_election.at_places(), [*within, *PLACE_LEVELS], gather_by=PLACE_LEVELS
    ).drop("vote_rows")


def find_place_winners(election: Election, within: Sequence[str] = ()) -> DataFrame:
    """Return the leading party per ballot and place, with a `tied` flag and the number of `parties` with votes there."""
    winner = F.min(F.struct((-F.col("votes")).alias("behind"), "party"))
    last_leader_by_name = F.max(F.struct("votes", "party"))
    return (
        sum_party_votes_by_place(election, within)
        .groupBy("election_type", *within, *PLACE_LEVELS)
        .agg(
            winner.party.alias("party"),
            F.max("votes").alias("votes"),
            (winner.party != last_leader_by_name.party).alias("tied"),
            F.count("*").alias("parties"),
        )
    )


def compute_race_results(election: Election) -> DataFrame:
    """Return each constituency's leading candidate and `margin`.

    `discrepancy` is total votes minus valid ballots. A race is `in_doubt` if the absolute discrepancy is at least the margin.
    """
    election = election.where(CONST)
    totals_df = checkpoint(
        aggregate_votes_by_line(election, CONSTITUENCY).select(
            *CONSTITUENCY, F.col("candidate_key").alias("cid"), "votes"
        )
    )
    candidate_votes_df = totals_df.join(
        election.candidates.select(
            "cid", F.col("name").alias("candidate"), F.col("party_number").alias("pid")
        ),
        "cid",
    )
    top_two_df = top_per_group(
        candidate_votes_df, CONSTITUENCY, [F.desc("votes"), "candidate", "cid"], 2
    )
    top_two_with_party_df = top_two_df.join(
        election.parties.select("pid", F.col("name").alias("party")), "pid", "left"
    )
    cast_votes_df = totals_df.select(*CONSTITUENCY, F.col("votes").alias("surplus"))
    negated_valid_df = aggregate_ballot_stats(election, CONSTITUENCY).select(
        *CONSTITUENCY, (-F.col("valid")).alias("surplus")
    )
    combined_df = top_two_with_party_df.unionByName(
        cast_votes_df, allowMissingColumns=True
    ).unionByName(negated_valid_df, allowMissingColumns=True)
    return (
        combined_df.groupBy(*CONSTITUENCY)
        .agg(
            F.max(
                F.when(
                    F.col("position") == 1,
                    F.struct("cid", "candidate", "pid", "party", "votes"),
                )
            ).alias("winner"),
            F.max(F.when(F.col("position") == 2, F.col("votes"))).alias("second_votes"),
            F.sum("surplus").alias("discrepancy"),
        )
        .where(F.col("winner").isNotNull())
        .select(
            *CONSTITUENCY,
            "winner.*",
            (F.col("winner.votes") - F.col("second_votes")).alias("margin"),
            "discrepancy",
        )
        .select(
            "*",
            F.coalesce(F.col("margin") <= F.abs("discrepancy"), F.lit(False)).alias(
                "in_doubt"
            ),
        )
    )


def compute_ticket_splits(election: Election) -> DataFrame:
    """Return votes and share on each ballot, and the `vote_gap`, per constituency and party with a candidate there."""
    ballots = {"const": CONST, "list": LIST}
    ballot_sums = (
        F.sum(
            F.when(F.col("election_type") == ballot, F.col("votes")).otherwise(0)
        ).alias(f"{prefix}_votes")
        for prefix, ballot in ballots.items()
    )
    party_votes = aggregate_votes_by_party(election, CONSTITUENCY, ["pid"]).groupBy(
        *CONSTITUENCY, "pid"
    )
    party_votes = party_votes.agg(
        *ballot_sums, F.max(F.col("election_type") == CONST).alias("has_candidate")
    )

    def vote_share(votes: str) -> Column:
        total = F.sum(votes).over(Window.partitionBy(*CONSTITUENCY))
        return F.when(total > 0, F.col(votes) / total)

    return (
        party_votes.withColumns(
            {f"{prefix}_share": vote_share(f"{prefix}_votes") for prefix in ballots}
        )
        .withColumn("vote_gap", F.col("const_votes") - F.col("list_votes"))
        .where(F.col("has_candidate"))
        .drop("has_candidate")
    )


def _sum_list_votes_by_hour(election: Election) -> DataFrame:
    """Sum list votes by party and load hour. Locations and the ledger are joined per file rather than per vote.

    Votes are joined to files on a fingerprint, which is much smaller than the location key and filename.
    """
    file_key = ["location_key", "source_file"]
    votes_df = election.where(LIST).votes.select(
        *file_key,
        F.col("party_key").alias("pid"),
        F.col("votes_received").alias("hour_votes"),
    )
    processed_df = election.ledger.where(F.col("processed_at").isNotNull())
    file_hours_df = (
        votes_df.select(file_key)
        .distinct()
        .join(
            election.locations.select(F.col("lid").alias("location_key")),
            "location_key",
            "left_semi",
        )
        .join(processed_df.withColumnRenamed("filename", "source_file"), "source_file")
        .select(
            *fingerprint(*file_key),
            truncate_to_utc_hour("processed_at").alias("hour_start"),
        )
    )
    votes_with_hour_df = join_facts(
        votes_df.select(*fingerprint(*file_key), "pid", "hour_votes"),
        checkpoint(file_hours_df),
        file_hours_df.columns[:-1],
    )
    return sum_by_key(votes_with_hour_df, ["hour_start", "pid"], ["hour_votes"]).join(
        election.parties, "pid", "left_semi"
    )


def compute_hourly_standings(election: Election) -> DataFrame:
    """Return each party's list votes, running total and `position` for every UTC hour in which list votes were loaded."""
    hourly_df = checkpoint(_sum_list_votes_by_hour(election))

    # From here on the row count is bounded by parties x hours, regardless of the number of votes.
    hours = hourly_df.agg(F.collect_set("hour_start")).scalar()
    party_hours_df = (
        hourly_df.select("pid")
        .distinct()
        .select("pid", F.explode(hours).alias("hour_start"))
    )
    zero_filled_df = sum_by_key(
        hourly_df.unionByName(party_hours_df, allowMissingColumns=True),
        ["hour_start", "pid"],
        ["hour_votes"],
    ).fillna(0)
    cumulative_window = Window.partitionBy("pid").orderBy("hour_start")
    running_totals_df = zero_filled_df.withColumn(
        "running_votes", F.sum("hour_votes").over(cumulative_window)
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("running_votes"), "pid"
    )
    return running_totals_df.withColumn("position", F.row_number().over(rank_window))


# Seat allocation.

_COUNT_COLUMNS = ("list_votes", "list_seats", "constituency_seats", "doubtful_seats")


def compute_party_seats(election: Election, list_seats: int = 100) -> DataFrame:
    """Return each party's list seats, constituency seats, constituency seats in doubt, and total `seats`.

    Winners without a party are grouped into one additional row with a null pid.
    """
    list_votes_df = aggregate_votes_by_party(
        election.where(LIST), per=["pid", "party"]
    ).select("pid", "party", F.col("votes").alias("list_votes"))
    winners_df = compute_race_results(election).select(
        F.when(F.col("party").isNotNull(), F.col("pid")).alias("pid"),
        "party",
        F.lit(1).alias("constituency_seats"),
        F.col("in_doubt").cast("int").alias("doubtful_seats"),
    )
    parties_df = election.parties.select("pid", F.col("name").alias("party"))
    combined_df = parties_df.unionByName(
        allocate_largest_remainder(list_votes_df, list_seats), allowMissingColumns=True
    ).unionByName(winners_df, allowMissingColumns=True)
    counts_df = sum_by_key(combined_df, ["pid", "party"], _COUNT_COLUMNS).fillna(
        0, subset=list(_COUNT_COLUMNS)
    )
    return counts_df.withColumn(
        "seats", F.col("list_seats") + F.col("constituency_seats")
    )


def allocate_largest_remainder(votes: DataFrame, num_seats: int) -> DataFrame:
    """Allocate seats by largest remainder to parties with positive `list_votes`, using exact arithmetic and no threshold.

    Ties are broken by most votes, then lowest pid. The unpartitioned windows hold only one row per party on the ballot.
    """
    global_window = Window.partitionBy()
    non_negative_votes = F.greatest("list_votes", F.lit(0))
    scaled_votes = non_negative_votes * F.lit(int(num_seats)).cast("decimal(10, 0)")
    total_votes = F.greatest(F.sum(non_negative_votes).over(global_window), F.lit(1))
    quotas_df = votes.withColumns(
        {
            "whole": F.call_function("div", scaled_votes, total_votes),
            "remainder": scaled_votes % total_votes,
        }
    )
    remainder_rank = F.row_number().over(
        Window.orderBy(F.desc("remainder"), F.desc("list_votes"), "pid")
    )
    gets_extra_seat = (F.col("list_votes") > 0) & (
        remainder_rank <= num_seats - F.sum("whole").over(global_window)
    )
    return quotas_df.select(
        *votes.columns,
        (F.col("whole") + gets_extra_seat.cast("int")).alias("list_seats"),
    )


def estimate_party_reach(election: Election, sketch_bits: int = 14) -> DataFrame:
    """Sum positive votes per ballot and party, with approximate distinct counts of the `units` and `places` casting them.

    The default of 2^14 HyperLogLog registers gives a standard error of 0.8%.
    """
    has_place = F.col("district").isNotNull() & F.col("subdistrict").isNotNull()
    hashed_election = election.trimmed(*PLACE_LEVELS).with_location_columns(
        units=F.xxhash64("lid"), places=F.when(has_place, F.xxhash64(*PLACE_LEVELS))
    )
    sketch_cols = ["units", "places"]
    votes_df = join_parties(
        election, located_votes(hashed_election.positive_votes(), sketch_cols)
    )
    return votes_df.groupBy("election_type", "pid").agg(
        F.sum("votes").alias("votes"),
        *(
            F.hll_sketch_estimate(F.hll_sketch_agg(name, sketch_bits)).alias(name)
            for name in sketch_cols
        ),
    )


# Job entry points.


def party_leaderboard(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank all parties by list votes: overall, at domestic units and at outside counting sets."""
    election = open_election(spark, data_dir, selection).where(LIST)
    return rank_parties_by_scope(election).drop("election_type")


def candidate_leaderboard(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank all constituency candidates with a party by votes, nationwide."""
    ranked_df = leaderboard(open_election(spark, data_dir, selection).where(CONST))
    return ranked_df.select("candidate", "party", "votes", "position")


def top_results_by_province(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top ten parties and top ten candidates in each province."""
    top_df = top_results(open_election(spark, data_dir, selection), ["province"])
    return top_df.select(
        "province", "election_type", "position", "candidate", "party", "votes"
    )


def area_party_votes(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each party's votes per place, for both ballots."""
    return sum_party_votes_by_place(open_election(spark, data_dir, selection))


def bucketed_party_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Write a copy bucketed by location and use it to compute each party's share of valid ballots per constituency."""
    out_dir = out_dir or new_output_path(spark, "bucketed")
    BucketedCopy(spark, out_dir).refresh(open_election(spark, data_dir))
    election = open_election(spark, out_dir, selection)
    join_keys = [*CONSTITUENCY, "election_type"]
    joined_df = aggregate_votes_by_party(election, CONSTITUENCY).join(
        aggregate_ballot_stats(election, CONSTITUENCY), join_keys, "left"
    )
    return joined_df.select(
        *join_keys,
        "party",
        "votes",
        "valid",
        percent(F.col("votes"), F.col("valid")).alias("share_pct"),
    )


def area_winners(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the winning party in each place, for both ballots."""
    return find_place_winners(open_election(spark, data_dir, selection)).drop("parties")


def constituency_winners(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each constituency's leading candidate, flagged if the margin is within the counting discrepancy."""
    return compute_race_results(open_election(spark, data_dir, selection)).drop("pid")


def allocate_seats(
    spark: SparkSession,
    data_dir: str,
    list_seats: int = 100,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return each party's seats: constituencies won plus list seats allocated by largest remainder."""
    return compute_party_seats(open_election(spark, data_dir, selection), list_seats)


def split_ticket_gaps(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the difference between each party's candidate votes and list votes, per constituency."""
    return compute_ticket_splits(open_election(spark, data_dir, selection))


def count_progress(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return each party's cumulative list votes and rank by the hour in which files were loaded."""
    return compute_hourly_standings(open_election(spark, data_dir, selection))


def approx_party_reach(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Estimate the number of distinct polling units and places in which each party received votes."""
    return estimate_party_reach(open_election(spark, data_dir, selection))


PLANS = (
    party_leaderboard,
    candidate_leaderboard,
    top_results_by_province,
    area_party_votes,
    bucketed_party_shares,
    area_winners,
    constituency_winners,
    allocate_seats,
    split_ticket_gaps,
    count_progress,
    approx_party_reach,
)
