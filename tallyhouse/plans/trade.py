"""A two-pass implementation of `ledger.trade_totals`, for jobs that need all its columns.

As brand cardinality grows, map-side aggregation becomes less effective, until nearly every line item is shuffled.
Labels make up most of the row width, so the first pass aggregates without them and records each brand's first
line item. The second pass reads the labels from those line items.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.arithmetic import FIXED_POINT_SCALE
from tallyhouse.functions.parsing import to_ticks
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sieve import bloom_prefilter
from tallyhouse.operators.totals import combine_totals, union_all
from tallyhouse.plans import ledger
from tallyhouse.plans.cleaning import with_lead_days, with_vendor_number
from tallyhouse.plans.ledger import ALL_LABELS, BRAND_KEY, PURCHASES, SALES
from tallyhouse.workspace import materialize

MEASURES = (*ledger.PURCHASE_MEASURES, *ledger.SALES_MEASURES, "SalesLineCount")
AMOUNT_MEASURES = ("PurchaseQuantity", "PurchaseCost", *ledger.SALES_MEASURES)
# To avoid bigint overflow, fixed-point amounts are summed as a quotient (Lots) and remainder (Ticks) of this base.
SPLIT_BASE = 10**8


@dataclass(frozen=True)
class TradeSums:
    """The purchase and sales feeds, with their materialized sums per vendor, brand and class in `stored`."""

    purchases: DataFrame
    sales: DataFrame
    stored: DataFrame

    @classmethod
    def of(cls, purchases: DataFrame, sales: DataFrame) -> "TradeSums":
        """Eagerly aggregate both feeds, recording the Feed and LineSeq of each key's first line item."""
        feed_totals = union_all(
            [
                _aggregate_feed(
                    with_lead_days(purchases),
                    PURCHASES,
                    ledger.purchase_measures(to_ticks),
                ),
                _aggregate_feed(
                    with_vendor_number(sales), SALES, ledger.sales_measures(to_ticks)
                ),
            ]
        )
        first_line_seqs = [
            F.min(when(col("Feed") == feed, col("LineSeq")))
            for feed in (PURCHASES, SALES)
        ]
        totals_df = feed_totals.groupBy(*BRAND_KEY).agg(
            F.min("Feed").alias("Feed"),
            coalesce(*first_line_seqs).alias("LineSeq"),
            F.max("Unnumbered").alias("Unnumbered"),
            *[
                zeroifnull(F.sum(name)).alias(name)
                for measure in MEASURES
                for name in _split_amount(measure)
            ],
        )
        return cls(purchases, sales, materialize(totals_df))

    def totals(self) -> DataFrame:
        """Return the equivalent of `ledger.trade_totals` without labels."""
        return self.stored.select(*BRAND_KEY, *map(_recombine_amount, MEASURES))

    def labelled_totals(self) -> DataFrame:
        """Return the equivalent of `ledger.trade_totals` with all labels."""
        feeds = {PURCHASES: self.purchases, SALES: with_vendor_number(self.sales)}
        count_aggs = [count_if(col("Feed") == feed) for feed in feeds]
        has_null_line_seq, *key_counts = self.stored.agg(
            F.max("Unnumbered"), *count_aggs
        ).first()
        if has_null_line_seq:
            # Rows with a null LineSeq cannot be looked up, so fall back to the single-pass aggregation.
            return ledger.trade_totals(self.purchases, self.sales)

        def get_first_line_labels(feed: int, key_count: int) -> DataFrame:
            candidates = bloom_prefilter(
                feeds[feed],
                self.stored.filter(col("Feed") == feed),
                "LineSeq",
                key_count,
            )
            return candidates.select(
                *ledger.brand_key(), ledger.line_labels(feed, ALL_LABELS)
            )

        labels = combine_totals(
            map(get_first_line_labels, feeds, key_counts), BRAND_KEY
        )
        return lookup(self.stored, labels, BRAND_KEY).select(
            *BRAND_KEY, "Labels", *map(_recombine_amount, MEASURES)
        )


def _aggregate_feed(
    df: DataFrame, feed: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate one feed. Classification is normalized afterwards, once per raw value, so keys may be duplicated."""
    sum_aggs = [
        F.sum(value).alias(name)
        for measure in measures
        for name, value in _split_amount(measure).items()
    ]
    totals_df = (
        df.withColumns(dict(measures))
        .groupBy(*BRAND_KEY)
        .agg(
            F.min("LineSeq").alias("LineSeq"),
            F.max(isnull("LineSeq")).alias("Unnumbered"),
            *sum_aggs,
        )
    )
    return totals_df.select(
        *ledger.brand_key(),
        lit(feed).alias("Feed"),
        *totals_df.columns[len(BRAND_KEY) :],
    )


def _split_amount(measure: str) -> dict[str, Column]:
    if measure not in AMOUNT_MEASURES:
        return {measure: col(measure)}
    return {
        f"{measure}Lots": expr(f"{measure} div {SPLIT_BASE}"),
        f"{measure}Ticks": col(measure) % SPLIT_BASE,
    }


def _recombine_amount(measure: str) -> Column:
    if measure not in AMOUNT_MEASURES:
        return col(measure)
    amount = expr(
        f"{measure}Lots * {SPLIT_BASE // FIXED_POINT_SCALE}BD + {measure}Ticks * {1 / FIXED_POINT_SCALE}BD"
    )
    return amount.cast("decimal(38,4)").alias(measure)
