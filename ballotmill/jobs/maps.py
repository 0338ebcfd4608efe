"""Map layers of election results and regions won by a single party. Reads the store and `coordinates`."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotmill.election import SELECT_ALL, Election, Filters, Selection
from ballotmill.functions.text import trim
from ballotmill.jobs.rankings import leaderboard, find_place_winners
from ballotmill.jobs.turnout import (
    RATE_DENOMINATORS,
    STANDARD_FILTERS,
    compute_place_rates,
    compute_place_supply,
    with_supply,
)
from ballotmill.operators.grouping import (
    first_per_group,
    sum_by_key,
    with_group_aggregates,
)
from ballotmill.operators.joining import join_in_tasks, join_aggregated_lookup
from ballotmill.operators.proximity import with_chain
from ballotmill.operators.shaping import label_combinations, explode_variants
from ballotmill.operators.totals import aggregate_ballot_stats, estimate_task_count
from ballotmill.sources.store import open_election
from ballotmill.sources.table_set import Snapshot, TableSet
from ballotmill.sources.tables import empty_table, read_coordinate_sheet
from ballotmill.sources.workspace import checkpoint, new_output_path
from ballotmill.vocabulary import LIST, PLACE_LEVELS

# Per-place results, geocoded by joining to the manually maintained coordinate sheet.
#
# The join key is only the trimmed district and subdistrict. A place with several points appears once per point
# and a place with none is dropped; `validate_coordinate_sheet` and `map_coverage` report these cases.

LAYERS = ("winner", *RATE_DENOMINATORS, "supply")
_STAGE_COUNT_COLUMNS = (
    "grouped_rows",
    "places",
    "matched_rows",
    "final_rows",
    "lost_places",
)


def has_coordinates() -> Column:
    """Return a predicate that is true when both lat and lon are neither null nor NaN."""
    return (
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("lon")
    )


def trim_place_names(sheet: DataFrame) -> DataFrame:
    return sheet.withColumns({name: trim(name) for name in PLACE_LEVELS})


def points(sheet: DataFrame) -> DataFrame:
    """Return the place, lat and lon of each sheet row that has coordinates."""
    return (
        trim_place_names(sheet)
        .where(has_coordinates())
        .select(*PLACE_LEVELS, "lat", "lon")
    )


def join_coordinates(places: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add lat and lon with an inner join on place, returning one row per matching point."""
    return places.join(points(sheet), list(PLACE_LEVELS))


def _aggregate_sheet_by_place(sheet: DataFrame) -> DataFrame:
    """Aggregate the sheet to one row per place, so points can be counted and averaged without join fan-out."""
    return (
        trim_place_names(sheet)
        .groupBy(*PLACE_LEVELS)
        .agg(
            F.count("*").alias("sheet_rows"),
            F.count_if(has_coordinates()).alias("points"),
            *(
                F.sum(F.when(has_coordinates(), F.col(axis))).alias(axis)
                for axis in ("lat", "lon")
            ),
        )
    )


def _with_sheet_sums(
    places: DataFrame, sheet: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to `_aggregate_sheet_by_place`. Each task holds only its sheet partition, regardless of layer count."""
    return join_in_tasks(
        places,
        _aggregate_sheet_by_place(sheet),
        PLACE_LEVELS,
        estimate_task_count(sheet.sparkSession, sheet.count()),
        how,
    )


def validate_coordinate_sheet(sheet: DataFrame, election: Election) -> DataFrame:
    """Return every sheet row with its validation `status`: no_name, no_point, unused, repeated or ok."""
    trimmed_sheet = trim_place_names(sheet)
    has_name = F.col("district").isNotNull() & F.col("subdistrict").isNotNull()
    known_places = election.at_places().locations.select(*PLACE_LEVELS).distinct()
    matched_places = _aggregate_sheet_by_place(sheet).join(
        known_places, list(PLACE_LEVELS), "left_semi"
    )
    complete_rows = join_aggregated_lookup(
        trimmed_sheet.where(has_name & has_coordinates()),
        matched_places.select(*PLACE_LEVELS, "points"),
        PLACE_LEVELS,
    )
    status = (
        F.when(~has_name, "no_name")
        .when(~has_coordinates(), "no_point")
        .when(F.isnull("points"), "unused")
        .when(F.col("points") > 1, "repeated")
        .otherwise("ok")
    )
    return complete_rows.unionByName(
        trimmed_sheet.where(~(has_name & has_coordinates())), allowMissingColumns=True
    ).select(*sheet.columns, status.alias("status"))


def build_map_layers(election: Election, within: Sequence[str] = ()) -> DataFrame:
    """Build all six layers per ballot, group and place as (layer, party, amount) rows, without coordinates.

    `grouped_rows` is the place's row count before its winner was selected.
    """
    keys = ("election_type", *within, *PLACE_LEVELS)
    amount_columns = {name: f"{name}_pct" for name in RATE_DENOMINATORS} | {
        "supply": "diff"
    }
    layer_variants = (
        {"layer": layer, "amount": F.col(column).cast("double")}
        for layer, column in amount_columns.items()
    )
    winners = find_place_winners(election, within).select(
        *keys,
        F.lit("winner").alias("layer"),
        "party",
        F.col("votes").cast("double").alias("amount"),
        F.col("parties").alias("grouped_rows"),
    )
    rates = with_supply(compute_place_rates(election, within)).select(
        *keys, explode_variants(layer_variants), F.lit(1).alias("grouped_rows")
    )
    return winners.unionByName(rates, allowMissingColumns=True)


def compute_centroids(
    places: DataFrame, sheet: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the number of `points` and their unweighted mean lat and lon for each key."""
    geocoded_places = _with_sheet_sums(
        places.select(*keys, *PLACE_LEVELS), sheet
    ).where(F.col("points") > 0)
    sums = sum_by_key(geocoded_places, keys, ["points", "lat", "lon"])
    return sums.select(
        *keys,
        "points",
        (F.col("lat") / F.col("points")).alias("lat"),
        (F.col("lon") / F.col("points")).alias("lon"),
    )


def compute_turnout_map_centers(
    election: Election, sheet: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the centroid of the places that have ballot counts, per group and ballot."""
    places = aggregate_ballot_stats(
        election.at_places(), [*within, *PLACE_LEVELS], gather_by=PLACE_LEVELS
    )
    return compute_centroids(places, sheet, [*within, "election_type"])


def compute_map_coverage(
    layers: DataFrame,
    sheet: DataFrame,
    ballots: Sequence[str],
    layer_names: Sequence[str] = LAYERS,
) -> DataFrame:
    """Count the rows remaining after each map-building stage, and the `lost_places`, per ballot and requested layer."""
    all_combinations = label_combinations(
        layers.sparkSession, election_type=ballots, layer=layer_names
    )
    joined = _with_sheet_sums(
        layers.where(F.col("layer").isin(*layer_names)), sheet, "left"
    )
    counts = joined.select(
        *all_combinations.columns,
        "grouped_rows",
        F.lit(1).alias("places"),
        F.col("sheet_rows").alias("matched_rows"),
        F.col("points").alias("final_rows"),
        F.when(F.col("points") > 0, 0).otherwise(1).alias("lost_places"),
    )
    return sum_by_key(
        counts.unionByName(all_combinations, allowMissingColumns=True),
        all_combinations.columns,
        _STAGE_COUNT_COLUMNS,
    ).fillna(0)


def compute_supply_gaps(election: Election, sheet: DataFrame) -> DataFrame:
    """Geocode ballot supply. `gap` is a radius from 0 to 1, scaled so circle area is proportional to `abs_diff`."""
    geocoded_supply = join_coordinates(compute_place_supply(election), sheet)
    supply_with_max = with_group_aggregates(
        geocoded_supply,
        ["election_type"],
        F.struct(*PLACE_LEVELS),
        {"largest": (F.max, "abs_diff")},
    )
    gap = F.when(
        F.col("largest") > 0, F.sqrt(F.col("abs_diff") / F.col("largest"))
    ).otherwise(0)
    return supply_with_max.withColumn("gap", gap).drop("largest")


# Winner regions: clusters of neighbouring places won by the same party.


def grow_regions(
    election: Election, sheet: DataFrame, ballot: str = LIST, max_distance_km: float = 6
) -> DataFrame:
    """Return each geocoded place with its winning party and its region, identified by its first place in sort order.

    Each place uses its first in-range point, ordered by (lat, lon). A region is a connected component of places
    with the same winner, where two places are linked if they are at most `max_distance_km` apart.
    """
    valid_points = points(sheet).where((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    positions = first_per_group(valid_points, PLACE_LEVELS, ["lat", "lon"])
    winners = (
        find_place_winners(election.where(ballot))
        .select(*PLACE_LEVELS, "party", "votes")
        .join(positions, list(PLACE_LEVELS))
    )
    place_key = F.struct(*PLACE_LEVELS)
    aggregates = {
        "first": (F.min, place_key),
        "region_places": (F.sum, F.lit(1)),
        "region_votes": (F.sum, "votes"),
    }
    return with_group_aggregates(
        with_chain(winners, "party", max_distance_km), ["chain"], place_key, aggregates
    ).select(
        *PLACE_LEVELS,
        "party",
        *(F.col(f"first.{name}").alias(f"region_{name}") for name in PLACE_LEVELS),
        "region_places",
        "region_votes",
    )


VIEWS = ("leaderboard", *LAYERS)

_VIEW_ROW_SCHEMA = """filter_name string, election_type string, view_name string, position bigint, candidate string,
    party string, district string, subdistrict string, lat double, lon double, amount double"""


def publish_maps(election: Election, sheet: DataFrame, report_dir: str) -> Snapshot:
    """Publish the `points` of all six layers for each ballot, with each layer's `centers` and `coverage`."""
    report = TableSet(sheet.sparkSession, report_dir).begin()
    layers = checkpoint(build_map_layers(election))
    report.replace_all(
        points=join_coordinates(layers, sheet).drop("grouped_rows"),
        centers=compute_centroids(layers, sheet, ["election_type", "layer"]),
        coverage=compute_map_coverage(layers, sheet, election.ballots),
    )
    return report.commit()


def publish_views(
    election: Election,
    sheet: DataFrame | None,
    filter_sets: Mapping[str, Filters],
    views: Sequence[str],
    report_dir: str,
) -> Snapshot:
    """Publish the `rows` of the requested `VIEWS` for each named filter set, plus `centers` for any map views.

    All filter sets share one scan of the fact tables per view type. Only map views require the coordinate `sheet`.
    """
    if unknown := set(views).difference(VIEWS):
        raise ValueError(
            f"unknown views {sorted(unknown)}; choose from {', '.join(VIEWS)}"
        )
    spark = election.locations.sparkSession
    election = election.per_filter_set(filter_sets)
    tables = {}
    view_dfs = [empty_table(spark, StructType.fromDDL(_VIEW_ROW_SCHEMA))]
    if "leaderboard" in views:
        ranked = leaderboard(election, ["filter_name"])
        view_dfs.append(
            ranked.select(
                "*",
                F.lit("leaderboard").alias("view_name"),
                F.col("votes").cast("double").alias("amount"),
            )
        )
    if map_views := [view for view in views if view in LAYERS]:
        layers = build_map_layers(election, ["filter_name"]).where(
            F.col("layer").isin(map_views)
        )
        layers = checkpoint(layers.withColumnRenamed("layer", "view_name"))
        view_dfs.append(join_coordinates(layers, sheet))
        tables["centers"] = compute_centroids(
            layers, sheet, ["filter_name", "election_type", "view_name"]
        )
    report = TableSet(spark, report_dir).begin()
    all_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
    )
    report.replace_all(rows=all_rows.select(view_dfs[0].columns), **tables)
    return report.commit()


# Entry points for the map jobs.


def load_coordinate_sheet(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Load the coordinate sheet with a status showing whether each row would be dropped or duplicated on a map."""
    sheet = read_coordinate_sheet(spark, f"{data_dir}/coordinates.parquet")
    return validate_coordinate_sheet(sheet, open_election(spark, data_dir, selection))


def supply_gap_map(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return ballot surpluses and shortages with coordinates, scaled relative to the largest one on the map."""
    sheet = read_coordinate_sheet(spark, f"{data_dir}/coordinates.parquet")
    gaps = compute_supply_gaps(open_election(spark, data_dir, selection), sheet)
    return gaps.select("election_type", *PLACE_LEVELS, "lat", "lon", "diff", "gap")


def map_centers(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the centre of each province's turnout map."""
    sheet = read_coordinate_sheet(spark, f"{data_dir}/coordinates.parquet")
    return compute_turnout_map_centers(
        open_election(spark, data_dir, selection), sheet, ["province"]
    )


def map_coverage(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return per-stage row counts for the winner map and for the ballot maps, which all share the same places."""
    election = open_election(spark, data_dir, selection)
    sheet = read_coordinate_sheet(spark, f"{data_dir}/coordinates.parquet")
    coverage = compute_map_coverage(
        build_map_layers(election), sheet, election.ballots, ["winner", "turnout"]
    )
    return coverage.replace("turnout", "ballots", "layer").withColumnRenamed(
        "layer", "map_kind"
    )


def publish_map_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Publish the winner, four rates and the ballot supply of every place for both ballots. Returns the points."""
    election = open_election(spark, data_dir, selection)
    sheet = read_coordinate_sheet(spark, f"{data_dir}/coordinates.parquet")
    report = publish_maps(election, sheet, out_dir or new_output_path(spark, "maps"))
    return report.read("points").select(
        "election_type", "layer", *PLACE_LEVELS, "lat", "lon", "party", "amount"
    )


def winner_regions(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Cluster places into regions by linking neighbours at most 6 km apart that have the same party-list winner."""
    sheet = read_coordinate_sheet(spark, f"{data_dir}/coordinates.parquet")
    return grow_regions(open_election(spark, data_dir, selection), sheet)


def run_result_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    views: Sequence[str] = VIEWS,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Publish and return the leaderboard or any of the six maps for the selected filters and ballot.

    Each map's centre is also published. If no filters are given, the views are built for each standard filter set.
    """
    filter_sets = (
        {"selection": {}} if any(selection.filters.values()) else STANDARD_FILTERS
    )
    sheet = (
        read_coordinate_sheet(spark, f"{data_dir}/coordinates.parquet")
        if set(views) & set(LAYERS)
        else None
    )
    election = open_election(spark, data_dir, selection)
    return publish_views(
        election, sheet, filter_sets, views, out_dir or new_output_path(spark, "views")
    ).read("rows")


PLANS = (
    load_coordinate_sheet,
    supply_gap_map,
    map_centers,
    map_coverage,
    publish_map_layers,
    winner_regions,
    run_result_views,
)
