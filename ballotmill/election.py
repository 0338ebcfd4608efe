"""Access to an election's tables, filtered by location and ballot type."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property, reduce
from itertools import takewhile
from operator import attrgetter, methodcaller
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.text import trim
from ballotmill.operators.joining import fits_broadcast
from ballotmill.operators.shaping import matching_labels
from ballotmill.schemas import PROVINCE_KEY, SCHEMAS
from ballotmill.sources.filesystem import escape_glob
from ballotmill.vocabulary import BALLOTS, FILTER_LEVELS, PLACE_LEVELS

Filters = Mapping[str, Sequence[str]]

# String bitmask column with one digit per filter set: 1 if the location matches the set, else 0.
MATCHED_FILTER_SETS = "passed_sets"


def matches_filters(filters: Filters) -> Column:
    """Build a predicate that matches a location's stored values against every filter. Empty lists are ignored."""
    condition = F.lit(True)
    for level, values in filters.items():
        if level not in FILTER_LEVELS:
            raise ValueError(
                f"cannot filter on {level!r}; the levels are {', '.join(FILTER_LEVELS)}"
            )
        if isinstance(values, str):
            raise TypeError(f"the filter on {level} must be a list of values")
        if values:
            condition &= F.col(level).isin(list(values))
    return condition


def province_partition_key(province: Column | str) -> Column:
    """Hash the province, exactly as stored, into a short ASCII partition key that is safe in directory names."""
    return F.md5(province).alias(PROVINCE_KEY)


@dataclass(frozen=True)
class Selection:
    """A user's selection: one ballot type (None for both) and the allowed values for any filter level."""

    ballot: str | None = None
    filters: Filters = field(default_factory=dict)


SELECT_ALL = Selection()


@dataclass(frozen=True)
class _LocationTransform:
    """A transformation of the locations table. Filters also record their `level` and `values`."""

    apply: Callable[[DataFrame], DataFrame]
    level: str | None = None
    values: Sequence[str] = ()
    names_sets: bool = False


class BucketedTables(NamedTuple):
    """The locations and both fact tables by name, split into a part bucketed by location and a few hot locations."""

    ordinary: Mapping[str, DataFrame]
    hot: Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class Election:
    """An election's tables and the current selection, used as input to every result and audit.

    `table` returns an unfiltered table by name. The properties apply the selection: facts are filtered by
    ballot type, and locations by the location filters. Those filters reach the facts through the join to
    locations. If the facts are partitioned by province, unselected partitions are also pruned.
    """

    table: Callable[[str], DataFrame]
    ballots: tuple[str, ...] = BALLOTS
    steps: tuple[_LocationTransform, ...] = ()
    buckets: BucketedTables | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Election:
        """Create an election that lazily reads each table from `<data_dir>/<name>.parquet`."""

        @cache
        def read_table(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(
                escape_glob(f"{data_dir}/{name}.parquet")
            )

        return cls(read_table)

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Election:
        """Create an election from DataFrames read from any source, such as JDBC or a catalog."""
        return cls(tables.__getitem__)

    def where(self, ballot: str | None = None, **filters: Sequence[str]) -> Election:
        """Filter the selection by ballot type, by location, or both."""
        if ballot is not None and ballot not in BALLOTS:
            raise ValueError(f"unknown ballot {ballot!r}")
        ballots = tuple(
            selected for selected in self.ballots if ballot in (None, selected)
        )
        conditions = {
            level: matches_filters({level: values}) for level, values in filters.items()
        }
        steps = (
            _LocationTransform(methodcaller("where", conditions[level]), level, values)
            for level, values in filters.items()
        )
        return replace(self, ballots=ballots)._then(*steps)

    def filtered_values(self, level: str) -> set[str]:
        """Return all values listed in the filters on `level`, or an empty set if it is not filtered."""
        return {
            value for step in self.steps if step.level == level for value in step.values
        }

    @property
    def is_filtered(self) -> bool:
        """Whether any location filter is active."""
        return any(step.values for step in self.steps)

    def without_filter(self, level: str) -> Election:
        """Return a copy with all filters on `level` removed."""
        return replace(
            self, steps=tuple(step for step in self.steps if step.level != level)
        )

    def per_filter_set(self, filter_sets: Mapping[str, Filters]) -> Election:
        """Explode each location into one row per matching filter set, with the set's name in `filter_name`."""
        bitmask = F.concat(
            *(
                F.when(matches_filters(filters), "1").otherwise("0")
                for filters in filter_sets.values()
            )
        )
        conditions = {
            name: F.substring(MATCHED_FILTER_SETS, pos, 1) == "1"
            for pos, name in enumerate(filter_sets, start=1)
        }

        def explode_filter_sets(df: DataFrame) -> DataFrame:
            return df.withColumn(
                "filter_name", F.explode(matching_labels(conditions))
            ).drop(MATCHED_FILTER_SETS)

        return self.with_location_columns(**{MATCHED_FILTER_SETS: bitmask})._then(
            _LocationTransform(explode_filter_sets, names_sets=True)
        )

    def once_for_all_sets(
        self,
        levels: Sequence[str],
        build_rows: Callable[[Election, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Call `build_rows` with this election and `levels`, deferring the `per_filter_set` explode where possible.

        `build_rows` must return additive rows. Each location appears once until the explode, so adding filter
        sets does not multiply the rows to broadcast or shuffle.
        """
        explode_indices = [i for i, step in enumerate(self.steps) if step.names_sets]
        if explode_indices != [len(self.steps) - 1] or "filter_name" not in levels:
            return build_rows(self, levels)
        bitmask_levels = [
            MATCHED_FILTER_SETS if level == "filter_name" else level for level in levels
        ]
        return self.steps[-1].apply(
            build_rows(replace(self, steps=self.steps[:-1]), bitmask_levels)
        )

    def with_tables(self, **tables: DataFrame) -> Election:
        """Override tables by name, for example to replace `votes` with a streaming micro-batch."""
        buckets = (
            self.buckets
            if self.buckets and self.buckets.ordinary.keys().isdisjoint(tables)
            else None
        )
        return replace(
            self,
            table=lambda name: tables[name] if name in tables else self.table(name),
            buckets=buckets,
        )

    def positive_votes(self) -> Election:
        """Keep only the vote rows with a positive count."""
        return self.with_tables(
            votes=self.table("votes").where(F.col("votes_received") > 0)
        )

    def with_location_columns(self, **columns: Column) -> Election:
        """Add or replace grouping columns. They are computed once per location, not once per fact row."""
        return self._then(_LocationTransform(methodcaller("withColumns", columns)))

    def trimmed(self, *levels: str) -> Election:
        """Trim the given level columns so that names differing only in padding group together."""
        return self.with_location_columns(**{name: trim(name) for name in levels})

    def at_places(self) -> Election:
        """Drop locations with a null district or subdistrict, and trim both columns."""
        if self.steps and self.steps[-1].names_sets:
            return (
                replace(self, steps=self.steps[:-1]).at_places()._then(self.steps[-1])
            )
        return self._then(
            _LocationTransform(methodcaller("dropna", subset=list(PLACE_LEVELS)))
        ).trimmed(*PLACE_LEVELS)

    @cached_property
    def locations(self) -> DataFrame:
        return reduce(
            lambda df, step: step.apply(df), self.steps, self.table("locations")
        )

    @property
    def parties(self) -> DataFrame:
        return self.table("parties")

    @property
    def candidates(self) -> DataFrame:
        return self.table("candidates")

    @property
    def ledger(self) -> DataFrame:
        return self.table("processed_files")

    @property
    def votes(self) -> DataFrame:
        return self._selected_facts("votes")

    @property
    def ballot_stats(self) -> DataFrame:
        return self._selected_facts("ballot_stats")

    def _then(self, *steps: _LocationTransform) -> Election:
        return replace(self, steps=self.steps + steps)

    def _selected_facts(self, name: str) -> DataFrame:
        facts = self.table(name).where(F.col("election_type").isin(list(self.ballots)))
        return (
            self._of_selected_provinces(facts).drop(PROVINCE_KEY)
            if PROVINCE_KEY in facts.columns
            else facts
        )

    def _of_selected_provinces(self, facts: DataFrame) -> DataFrame:
        """Apply static partition pruning for province filters and dynamic partition pruning for other filters.

        Only filters that precede all other location transforms are used, because they see the stored values.
        """
        leading_filters = [
            step for step in takewhile(attrgetter("level"), self.steps) if step.values
        ]
        for step in leading_filters:
            if step.level == "province":
                facts = facts.where(
                    F.col(PROVINCE_KEY).isin(
                        [province_partition_key(F.lit(value)) for value in step.values]
                    )
                )
        if all(step.level == "province" for step in leading_filters):
            return facts
        provinces_df = (
            replace(self, steps=tuple(leading_filters))
            .locations.select(province_partition_key("province"))
            .distinct()
        )
        return (
            facts.join(F.broadcast(provinces_df), PROVINCE_KEY, "left_semi")
            if fits_broadcast(provinces_df)
            else facts
        )
