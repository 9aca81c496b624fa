"""Compose the stages of the scorecard pipeline."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import lookup
from tallyhouse.plans import risk, rollups, scoring
from tallyhouse.plans.brands import (
    brand_performance,
    join_totals,
    reduce_feeds,
    reduce_feeds_eagerly,
)
from tallyhouse.plans.ledger import ALL_LABELS
from tallyhouse.rules import STANDARD_RULES, Rules
from tallyhouse.sources import curated
from tallyhouse.sources.curated import CURATED_TABLES, CuratedTable
from tallyhouse.sources.feeds import Feeds
from tallyhouse.workspace import materialize


class Portfolio:
    """The scorecard pipeline for a vendor portfolio, from the brand fact table to scores and risk flags.

    Each stage is built on first access and reused downstream. `brands` and `rollup` are lazy plans.
    Stages from `vendors` onward compare each vendor with all others and trigger Spark jobs when
    accessed, so use the earliest stage that has the columns you need.
    """

    def __init__(
        self,
        brands_df: DataFrame,
        rules: Rules = STANDARD_RULES,
        within: Sequence[str] = (),
        stored: bool = False,
    ):
        self.brands = brands_df
        self.rules = rules
        self.within = tuple(within)
        self.stored = stored

    @classmethod
    def from_feeds(
        cls,
        feeds: Feeds,
        labels: Sequence[str] = ALL_LABELS,
        rules: Rules = STANDARD_RULES,
    ) -> "Portfolio":
        """Build a portfolio from the six feeds, including only the given label columns."""
        return cls(brand_performance(join_totals(reduce_feeds(feeds, labels))), rules)

    @classmethod
    def in_full(cls, feeds: Feeds, rules: Rules = STANDARD_RULES) -> "Portfolio":
        """Build a portfolio for jobs that need every brand fact column, aggregating purchases and sales eagerly."""
        return cls(brand_performance(join_totals(reduce_feeds_eagerly(feeds))), rules)

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        input_dir: str,
        labels: Sequence[str] = ALL_LABELS,
        rules: Rules = STANDARD_RULES,
    ) -> "Portfolio":
        """Build a portfolio from the six Parquet feeds in `input_dir`."""
        return cls.from_feeds(Feeds.from_parquet(spark, input_dir), labels, rules)

    def materialized(self) -> "Portfolio":
        """Return a copy with the brand fact table materialized, for jobs that read it more than once."""
        return Portfolio(materialize(self.brands), self.rules, self.within, stored=True)

    @cached_property
    def rollup(self) -> DataFrame:
        """One row per vendor with totals and ratios."""
        return rollups.vendor_rollup(self.brands, self.within, self.stored)

    @cached_property
    def vendors(self) -> DataFrame:
        """The vendor rollup with portfolio shares added."""
        return rollups.with_portfolio_shares(materialize(self.rollup), self.within)

    @cached_property
    def ranks(self) -> DataFrame:
        """Each vendor's rank on every scored metric."""
        return scoring.metric_ranks(
            self.vendors, ["VendorNumber"], self.rules.metrics, self.within
        )

    @cached_property
    def scored(self) -> DataFrame:
        """`vendors` with score and tier added."""
        join_keys = [*self.within, "VendorNumber"]
        return materialize(
            lookup(
                self.vendors,
                scoring.compute_scores(self.ranks, join_keys, self.rules),
                join_keys,
            )
        )

    @cached_property
    def ranked(self) -> DataFrame:
        """`scored` with the rank by score added. Contains all vendor summary columns."""
        return scoring.with_performance_rank(self.scored, ["VendorNumber"], self.within)

    @cached_property
    def thresholds(self) -> DataFrame:
        """The HighStock and HeavyStock thresholds for inventory at risk."""
        return risk.risk_thresholds(self.vendors, self.rules, self.within)

    def assess(self, vendors_df: DataFrame) -> DataFrame:
        """Add the risk score and watchlist reason to `scored` or `ranked`."""
        return risk.with_risk(vendors_df, self.thresholds, self.rules, self.within)

    def table(self, table_spec: CuratedTable) -> DataFrame:
        """Build a curated table, unsorted. Use `table_spec.arrange` to sort it."""
        builders = {
            curated.BRAND_PERFORMANCE: lambda: self.brands,
            curated.VENDOR_SUMMARY: lambda: self.ranked,
            curated.VENDOR_CATEGORIES: lambda: rollups.vendor_categories(self.brands),
            curated.CATEGORY_SUMMARY: lambda: rollups.category_summary(self.brands),
            curated.VENDOR_WATCHLIST: lambda: risk.watchlist(
                self.assess(self.ranked), self.rules
            ),
            curated.TIER_SUMMARY: lambda: rollups.tier_summary(self.scored),
        }
        return table_spec.conform(builders[table_spec]())

    def tables(
        self, table_specs: Sequence[CuratedTable] = CURATED_TABLES
    ) -> dict[CuratedTable, DataFrame]:
        """Build the given curated tables (all six by default), computing the brand fact table only once."""
        portfolio = self.materialized() if len(table_specs) > 1 else self
        return {table_spec: portfolio.table(table_spec) for table_spec in table_specs}
