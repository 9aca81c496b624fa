"""Test the scorecard against an exact rational reference implementation: every double must be correctly rounded."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from types import SimpleNamespace

import pytest

from tallyhouse import Feeds, Portfolio
from tallyhouse.plans.brands import join_totals, reduce_feeds
from tallyhouse.plans.ledger import NO_LABELS
from tallyhouse.rules import STANDARD_METRICS


def safe_divide(dividend, divisor):
    return Fraction(dividend) / divisor if divisor > 0 else Fraction(0)


def at_risk(brand):
    surplus_units = max(brand.PurchaseQuantity - brand.SalesQuantity, 0)
    unsold_units = (
        brand.EndingInventoryUnits if brand.EndingInventoryUnits > 0 else surplus_units
    )
    unit_cost = safe_divide(brand.PurchaseCost, brand.PurchaseQuantity)
    return unsold_units * (
        unit_cost
        if unit_cost > 0
        else safe_divide(brand.ListCostSum, brand.ListEntries)
    )


def exact_measures(vendor, brands):
    def sum_column(name):
        return sum(getattr(brand, name) for brand in brands)

    freight_shares = [
        safe_divide(brand.FreightCost * brand.PurchaseCost, sum_column("PurchaseCost"))
        for brand in brands
    ]
    profit = (
        sum_column("Revenue")
        - sum_column("PurchaseCost")
        - (0 if vendor is None else sum(freight_shares))
    )
    available_units = sum_column("BeginningInventoryUnits") + sum_column(
        "PurchaseQuantity"
    )
    return {
        "Revenue": sum_column("Revenue"),
        "AdjustedProfit": profit,
        "AdjustedMarginPct": safe_divide(100 * profit, sum_column("Revenue")),
        "StockTurnover": safe_divide(
            sum_column("SalesQuantity"), sum_column("PurchaseQuantity")
        ),
        "SellThroughRate": safe_divide(sum_column("SalesQuantity"), available_units),
        "AvgLeadDays": safe_divide(
            sum_column("LeadDaySum"), sum_column("LeadDayCount")
        ),
        "InventoryAtRisk": sum(map(at_risk, brands)),
    }


def exact_score(vendor_measures, all_measures):
    def percentile_rank(metric):
        sign = -1 if metric.lower_is_better else 1
        diffs = [
            sign * (other[metric.column] - vendor_measures[metric.column])
            for other in all_measures
        ]
        return (
            sum(diff < 0 for diff in diffs) + Fraction(diffs.count(0) + 1, 2)
        ) / len(diffs)

    return sum(metric.weight * percentile_rank(metric) for metric in STANDARD_METRICS)


@pytest.mark.parametrize("feeds", ["trading_year", "awkward"])
def test_measures_scores_and_ranks_are_exact(spark, request, feeds):
    input_feeds = Feeds.from_parquet(spark, request.getfixturevalue(feeds))
    brands_by_vendor = defaultdict(list)
    for row in join_totals(reduce_feeds(input_feeds, NO_LABELS)).collect():
        amounts = {
            name: Fraction(value)
            for name, value in row.asDict().items()
            if isinstance(value, Decimal | int)
        }
        brands_by_vendor[row.VendorNumber].append(SimpleNamespace(**amounts))
    measures = {
        vendor: exact_measures(vendor, brands)
        for vendor, brands in brands_by_vendor.items()
    }
    scores = {
        vendor: exact_score(vendor_measures, measures.values())
        for vendor, vendor_measures in measures.items()
    }
    distinct_scores = sorted(set(scores.values()), reverse=True)

    ranked_rows = Portfolio.from_feeds(input_feeds, NO_LABELS).ranked.collect()
    assert len(ranked_rows) == len(measures)
    for row in ranked_rows:
        expected = measures[row.VendorNumber] | {
            "PerformanceScore": scores[row.VendorNumber]
        }
        assert {name: row[name] for name in expected} == {
            name: float(value) for name, value in expected.items()
        }
        assert (
            row.PerformanceRank == distinct_scores.index(scores[row.VendorNumber]) + 1
        )
