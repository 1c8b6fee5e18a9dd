"""The star schema and the fact table views shared by all analyses."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peerlens.functions.numbers import value_in_year
from peerlens.functions.tallies import to_tallies
from peerlens.limits import fits_broadcast
from peerlens.primitives.cells import (
    repartition_by_series,
    pack,
    pack_tallies,
    to_cells,
    to_series_partitioned_cells,
    unpack,
)
from peerlens.primitives.joins import join_dimension, auto_broadcast, allow_skew_split
from peerlens.schemas import CELL_KEY, CROSS_SECTION_KEY, SERIES_KEY
from peerlens.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class Star:
    """A fact table, its two dimensions and the study configuration.

    Each dimension has one row per code. Views ending in ``rows`` retain duplicate fact rows; those
    ending in ``values`` or ``timelines`` are deduplicated to one non-null value per cell.
    """

    fact: DataFrame
    countries: DataFrame
    indicators: DataFrame
    study: Study = DEFAULT_STUDY

    def where(self, condition: Column) -> Star:
        """Return a copy with the fact table filtered by ``condition``."""
        return replace(self, fact=self.fact.where(condition))

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.fact.sparkSession

    @property
    def is_focus(self) -> Column:
        """Whether a row belongs to the focus country."""
        return F.col("country_code") == self.study.focus

    @property
    def in_period(self) -> Column:
        """Whether a row's year is within the study period."""
        return F.col("year").between(self.study.base_year, self.study.end_year)

    @property
    def focus_name(self) -> Column:
        """The focus country's name, or null if missing from the dimension."""
        return self.countries.where(self.is_focus).agg(F.max("country_name")).scalar()

    @property
    def focus_label(self) -> Column:
        """The focus country's display name, falling back to its code."""
        return F.coalesce(F.trim(self.focus_name), F.lit(self.study.focus))

    @property
    def members(self) -> DataFrame:
        """The rows of the country dimension that form the peer group."""
        return self.countries.where(self.study.member_rule)

    @property
    def directions(self) -> DataFrame:
        """The indicators whose ``direction`` specifies whether lower or higher is better."""
        directed_df = self.indicators.where(F.col("direction").isin("lower", "higher"))
        return auto_broadcast(directed_df.select("indicator_code", "direction"))

    @cached_property
    def member_count(self) -> int:
        """The number of members, an upper bound on the size of any member ranking."""
        return self.members.count()

    @cached_property
    def row_count(self) -> int:
        """The number of fact rows, an upper bound on the number of cells."""
        return self.fact.count()

    @cached_property
    def cross_section_rows(self) -> Row:
        """Row counts for the ``largest`` (indicator, year) group and in ``total``, from one scan."""
        counts_df = self.fact.groupBy(*CROSS_SECTION_KEY).count()
        stats_df = counts_df.agg(
            F.max("count").alias("largest"), F.sum("count").alias("total")
        )
        return stats_df.fillna(0).first()

    @property
    def largest_cross_section(self) -> int:
        """The maximum row count per indicator and year. Duplicate loads make this unbounded."""
        return self.cross_section_rows.largest

    @property
    def keyed_rows(self) -> DataFrame:
        """The fact table with explicit not-null filters on its keys.

        Otherwise Spark infers these filters from joins in only some branches of a plan, and
        branches that differ can't reuse a shuffle.
        """
        return self.fact.where(" AND ".join(f"{name} IS NOT NULL" for name in CELL_KEY))

    @property
    def valued_rows(self) -> DataFrame:
        """Fact rows with a non-null value."""
        return self.keyed_rows.where(F.col("value").isNotNull())

    @property
    def member_rows(self) -> DataFrame:
        """The members' fact rows with a non-null value."""
        return join_dimension(
            self.valued_rows, self.members, "country_code", "left_semi"
        )

    @property
    def tallies(self) -> DataFrame:
        """Partial aggregates for computing means, each with its cell key and ``is_member``.

        A small member list is broadcast. A larger one requires a shuffle join, so the rows are
        packed first.
        """
        if fits_broadcast(self.spark, self.member_count):
            return self.with_membership(to_tallies(self.keyed_rows), broadcast=True)
        return unpack(self.with_membership(pack_tallies(self.keyed_rows)))

    @property
    def values(self) -> DataFrame:
        """Every country's yearly values."""
        return to_cells(self.valued_rows)

    @property
    def timelines(self) -> DataFrame:
        """Every country's yearly values, partitioned by series for windows and aggregations."""
        return to_series_partitioned_cells(self.valued_rows)

    def member_packs(self, *attributes: str) -> DataFrame:
        """Return the members' packed values with the given country dimension attributes."""
        return self.only_members(pack(self.valued_rows), *attributes)

    @property
    def member_values(self) -> DataFrame:
        """The members' yearly values."""
        return unpack(self.member_packs())

    @property
    def member_timelines(self) -> DataFrame:
        """The members' yearly values, partitioned by series for windows and aggregations."""
        return unpack(repartition_by_series(self.member_packs(), self.row_count))

    @property
    def member_endpoints(self) -> DataFrame:
        """The members' :meth:`endpoints`."""
        return self.only_members(self.endpoints(self.valued_rows))

    def endpoints(self, df: DataFrame) -> DataFrame:
        """Return the period's ``start_value`` and ``end_value`` per series; one may be null."""
        base_year, end_year = self.study.ends
        endpoints_df = df.where(F.col("year").isin(base_year, end_year))
        return endpoints_df.groupBy(*SERIES_KEY).agg(
            value_in_year(base_year, F.col("value")).alias("start_value"),
            value_in_year(end_year, F.col("value")).alias("end_value"),
        )

    def values_of(self, country_code: str, output_col: str) -> DataFrame:
        """Return one country's value per indicator and year as ``output_col``."""
        country_df = self.valued_rows.where(F.col("country_code") == country_code)
        return country_df.groupBy(*CROSS_SECTION_KEY).agg(
            F.max("value").alias(output_col)
        )

    def only_members(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Filter to member countries and add the given country dimension attributes."""
        return df.join(self.members.select("country_code", *attributes), "country_code")

    def only_directed(self, df: DataFrame) -> DataFrame:
        """Filter to indicators with a preferred ``direction`` and add that column."""
        return df.join(self.directions, "indicator_code")

    def with_membership(self, df: DataFrame, broadcast: bool = False) -> DataFrame:
        """Add ``is_member``, which is false for countries missing from the dimension."""
        members_df = self.members.select("country_code", F.lit(True).alias("is_member"))
        joined_df = df.join(
            F.broadcast(members_df) if broadcast else members_df, "country_code", "left"
        )
        return joined_df.withColumn("is_member", F.col("is_member").isNotNull())

    def with_indicator(self, df: DataFrame, *attributes: Column | str) -> DataFrame:
        """Add indicator dimension attributes, which are null for unmatched indicators."""
        lookup_df = auto_broadcast(
            self.indicators.select("indicator_code", *attributes)
        )
        return df.join(lookup_df, "indicator_code", "left")

    def with_summary(self, df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Join country rows to a summary that has at most one row per cross-section.

        Depending on the summary's runtime size, AQE broadcasts it or splits skewed partitions.
        """
        return df.join(allow_skew_split(summary_df), CROSS_SECTION_KEY)
