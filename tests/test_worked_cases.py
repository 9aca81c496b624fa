"""Edge-case tests with hand-calculated results for audits, sourcing, inventory, scenarios and chart datasets."""

import datetime as dt
from fractions import Fraction
from pathlib import Path

import pytest

from tallyhouse import Portfolio
from tallyhouse.cli import discover_queries
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.plans import rollups, scenarios, scoring
from tallyhouse.reports import figures, views
from tests.comparison import assert_same_rows
from tests.feeds import records, worked_example_rows, write_feeds
from tests.helpers import frame

QUERIES = discover_queries()


def day(month: int, day_of_month: int = 1) -> dt.date:
    return dt.date(2025, month, day_of_month)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the given feed rows and collects the selected columns.

    Unspecified feeds are empty, and feeds listed in `absent` have no input file.
    """

    def run_query(
        query_name: str, columns: str = "*", absent: str = "", **feeds
    ) -> list:
        folder = write_feeds(tmp_path_factory.mktemp(query_name), **feeds)
        for feed in absent.split():
            Path(folder, f"{feed}.parquet").unlink()
        return QUERIES[query_name](spark, folder).select(*columns.split()).collect()

    return run_query


@pytest.fixture(scope="module")
def portfolio(spark, worked_example):
    """Return the materialized worked-example portfolio.

    Vendors 1, 2 and 3 have adjusted profit of 210, -88 and 40, purchase cost of 400, 80 and 0,
    and inventory at risk of 150, 120 and 21.
    """
    return Portfolio.from_parquet(spark, worked_example).materialized()


def test_feed_quality(run):
    lines = records(
        "VendorNumber VendorName PODate Dollars",
        (1, " Acme", "2025-02-30", "-0"),
        (None, " ", "N/A", "-1"),
        (1, " N/A", "2025-02-28", "$4"),
    )
    actual = {
        row.ColumnName: row[2:]
        for row in run("feed_quality_report", purchases=lines)
        if row.Feed == "purchases"
    }
    assert [actual[name] for name in lines[0]] == [
        (3, 1, 0, 0, 0),
        (3, 1, 0, 0, 2),
        (3, 1, 1, 0, 0),
        (3, 0, 1, 1, 0),
    ]


def test_duplicate_audit_requires_identical_raw_values_and_nulls(run):
    invoices = records(
        "VendorName Dollars",
        (None, "5"),
        ("", "5"),
        (None, "5.0"),
        (None, "5"),
        (None, "5"),
    )
    assert run("repeated_line_audit", vendor_invoice=invoices) == [
        ("vendor_invoice", 1, 5, None, 3, 10)
    ]


def test_reconciliation_shows_unallocated_freight_and_miscounted_stock(run):
    rows = run("totals_reconciliation", **worked_example_rows())
    assert len(rows) == 8
    assert sorted(row for row in rows if row.Status != "balanced") == [
        ("AllocatedFreight", 62, 48, 48, "under"),
        ("BeginningInventoryUnits", 10, 15, 15, "over"),
        ("EndingInventoryUnits", 18, 15, 15, "under"),
    ]


def test_stock_attribution_audit_reports_each_discrepancy_cause(run):
    feeds = worked_example_rows()
    feeds["end_inventory"] += records(
        "Brand Description onHand", (12, "ALE", 2), (99, "Port", 0)
    )
    assert sorted(run("stock_attribution_audit", absent="vendor_invoice", **feeds)) == [
        (10, "Gin", 2, "shared", 6, 6),
        (11, "Rum", 0, "no_price_entry", 9, -9),
        (12, "ALE", 0, "description_differs", 2, -2),
        (99, "Port", 0, "not_traded", 0, 0),
    ]


def test_invoice_match_tolerates_exactly_one_cent(run):
    header = "VendorNumber PONumber Dollars"
    purchases = records(
        header, *[(1, order, "100.10") for order in range(5)], (None, 6, 1)
    )
    invoices = records(
        header,
        (1, 0, "100.11"),
        (1, 1, "100.09"),
        (1, 2, "100.1101"),
        (1, 3, "100.0899"),
        (1, 5, 0),
    )
    statuses = "matched matched overbilled underbilled not_invoiced not_received unidentified".split()
    actual = run(
        "invoice_order_match",
        "PONumber Status",
        purchases=purchases,
        vendor_invoice=invoices,
    )
    assert sorted(actual) == list(enumerate(statuses))


def test_stock_flow_balance_excludes_balanced_stock(run):
    rows = run(
        "stock_flow_balance",
        absent="vendor_invoice purchase_prices",
        begin_inventory=records("Store Brand onHand", (1, 1, 0.1), (None, 1, 5)),
        purchases=records("Store Brand Quantity", (1, 1, 0.2)),
        retail_sales=records("Store Brand SalesQuantity", (None, 1, -1)),
        end_inventory=records("Store Brand onHand", (1, 1, 0.3), (None, 1, 4)),
    )
    assert rows == [(None, 1, 5, 0, -1, 4, 2)]


def test_line_is_overpaid_only_when_variance_exceeds_one_cent(run):
    # The mean list price is a third of a dollar.
    prices = records("Brand PurchasePrice", (1, 1), (1, 0), (1, 0))
    purchases = records(
        "Brand Quantity Dollars",
        (1, 3, 1.01),
        (1, 3, 1.02),
        (1, 3, 0.97),
        (1, 3, 0),
        (2, 1, 9),
    )
    assert run(
        "purchase_price_variance", purchases=purchases, purchase_prices=prices
    ) == [(None, 3, 2, 3, 3, 0.02, 1)]


def test_price_drift_compares_prices_within_each_brand(run):
    purchases = records(
        "VendorNumber Brand ReceivingDate Quantity Dollars",
        (1, 1, day(1), 10, 20),
        (1, 1, day(3), 5, 11),
        (1, 2, day(3), 1, 99),
    )
    assert run("purchase_price_drift", purchases=purchases) == [
        (1, day(3), 1, 11, 10, 1.1)
    ]


def test_unit_cost_ties_are_broken_by_lowest_vendor_number(run):
    purchases = records(
        "Brand VendorNumber Quantity Dollars",
        (1, 7, 3, 0.3),
        (1, 5, 1, 0.1),
        (1, 9, 10, 3),
        (1, None, 9, 0.1),
        (2, 5, 1, 1),
    )
    actual = run(
        "cheaper_source_savings",
        "VendorNumber BestVendorNumber Saving",
        purchases=purchases,
    )
    assert sorted(actual) == [(5, 5, 0), (7, 5, 0), (9, 5, 2)]


def test_spend_pareto_sorts_null_vendor_last_in_ties_and_can_exceed_100_percent(run):
    purchases = records(
        "VendorNumber Dollars", (None, 0.3), (2, 0.1), (2, 0.2), (1, -0.1)
    )
    actual = run(
        "vendor_spend_pareto",
        "SpendOrder VendorNumber CumulativeCost CumulativeSharePct",
        purchases=purchases,
    )
    assert sorted(actual) == [(1, 2, 0.3, 60), (2, None, 0.6, 120), (3, 1, 0.5, 100)]


def test_revenue_is_exposed_unless_another_vendor_supplies_the_brand(run):
    sales = records(
        "VendorNo Brand SalesDollars",
        (1, 1, 50),
        (1, 2, 30),
        (1, None, 20),
        (None, 2, 9),
    )
    prices = records("VendorNumber Brand", (2, 1), (1, 2), (None, 2))
    assert run("sole_source_exposure", retail_sales=sales, purchase_prices=prices) == [
        (1, 2, 1, 100, 30, 30)
    ]


def test_loss_share_of_five_worst_brands_is_relative_to_all_losses(run):
    purchases = records(
        "Brand Dollars", (None, 10), *[(brand, 10) for brand in range(1, 5)], (9, 50)
    )
    actual = run(
        "loss_making_brands",
        "LossOrder Brand LossRows LossSharePct",
        purchases=purchases,
    )
    assert sorted(actual) == [
        (1, 9, 6, 50),
        (2, 1, 6, 10),
        (3, 2, 6, 10),
        (4, 3, 6, 10),
        (5, 4, 6, 10),
    ]


def test_break_even_brand_with_large_amounts_is_not_loss_making(run):
    rows = run(
        "loss_making_brands",
        "Brand AdjustedProfit",
        purchases=records(
            "VendorNumber Brand Dollars", (1, 1, "1.4e9"), (1, 2, "18.6e9")
        ),
        retail_sales=records("VendorNo Brand SalesDollars", (1, 1, "1.407e9")),
        vendor_invoice=records("VendorNumber Freight", (1, "1e8")),
    )
    assert rows == [(2, -18.693e9)]


def test_largest_valid_inventory_rolls_up_without_overflow(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        purchases=records("Brand Quantity Dollars", (1, 1, "5e9"), (2, 1, "9e13")),
        purchase_prices=records("Brand", (1,), (2,)),
        end_inventory=records(
            "Brand onHand Price", (1, "5e9", "5e9"), (2, "9e13", "9e13")
        ),
    )
    large_portfolio = Portfolio.from_parquet(spark, folder).materialized()
    expected = 8.100000025e27
    assert large_portfolio.rollup.select(
        "InventoryAtRisk", "EndingInventoryRetailValue"
    ).collect() == [(expected, expected)]
    assert (
        rollups.category_summary(large_portfolio.brands).first().InventoryAtRisk
        == expected
    )
    assert (
        figures.portfolio_kpis(large_portfolio.rollup).first().inventory_at_risk
        == expected
    )


def test_vendors_are_grouped_transitively_by_shared_brands(run):
    purchases = records(
        "VendorNumber Brand",
        (5, 1),
        (3, 1),
        (3, 2),
        (7, None),
        (8, None),
        (8, 4),
        (None, 4),
    )
    actual = run(
        "shared_brand_vendor_groups",
        purchases=purchases,
        purchase_prices=records("VendorNumber Brand", (9, 2)),
    )
    assert sorted(actual) == [
        (3, 3, 3, 2, 2),
        (5, 3, 3, 2, 1),
        (8, 8, 1, 1, 0),
        (9, 3, 3, 2, 1),
    ]


def test_vendors_are_linked_by_normalized_name_ignoring_missing_names(run):
    purchases = records(
        "VendorNumber VendorName Dollars",
        (2, "ÉTÉ  Co", 5),
        (2, "Other", 1),
        (4, "Ete Co", 9),
        (4, "", 0),
    )
    sales = records(
        "VendorNo VendorName", (1, "été\xa0co "), (3, "other"), (3, "UNKNOWN")
    )
    actual = run("vendor_identity_groups", purchases=purchases, retail_sales=sales)
    assert sorted(actual) == [
        (1, 1, 3, 1, 6),
        (2, 1, 3, 2, 6),
        (3, 1, 3, 1, 6),
        (4, 4, 1, 1, 9),
    ]


def test_margin_bridge_sums_to_adjusted_profit(run):
    feeds = worked_example_rows()
    feeds["purchase_prices"][0] |= {"Price": 42, "PurchasePrice": 14}
    assert sorted(run("margin_leakage_bridge", **feeds)) == [
        (1, 420, -30, -20, -70, -50, -40, 210),
        (2, 0, 0, 0, -80, 0, -8, -88),
        (3, 26, 0, 0, 14, 0, 0, 40),
    ]


def test_revenue_growth_is_decomposed_by_driver(run):
    header = "VendorNo Brand SalesQuantity SalesDollars"
    prior_year_sales = records(header, (1, 1, 10, 50), (1, 2, 5, 54), (1, 4, -1, -4))
    next_year_sales = records(
        header,
        (1, 1, 12, 72),
        (1, 2, 0, 1),
        (1, 3, 1, 30),
        (1, 4, 0, 0),
        (None, None, 1, 2),
    )
    assert set(
        run(
            "vendor_revenue_growth",
            retail_sales=prior_year_sales,
            next_year_sales=next_year_sales,
        )
    ) == {
        (1, 100, 103, 3, 10, 12, 30, -53, 4),
        (None, 0, 2, None, 0, 0, 2, 0, 0),
    }


def test_month_without_transactions_resets_buildup_streak(run):
    purchases = records(
        "ReceivingDate Quantity",
        (day(1), 5),
        (day(2, 28), 5),
        (day(4), 5),
        (day(5), 5),
        ("soon", 5),
    )
    sales = records("SalesDate SalesQuantity", (day(5, 31), 5))
    actual = run(
        "monthly_stock_buildup",
        "TradeMonth CumulativeNetUnits BuildupStreak",
        purchases=purchases,
        retail_sales=sales,
    )
    assert sorted(actual) == [
        (day(1), 5, 1),
        (day(2), 10, 2),
        (day(4), 15, 1),
        (day(5), 15, 0),
    ]


def test_stock_ageing_bucket_boundaries(run):
    receipts = {-1: 100, 90: 1, 91: 2, 180: 4, 181: 8}
    lines = [
        (store, 1, day(12, 31) - dt.timedelta(age), units)
        for store in (1, 2)
        for age, units in receipts.items()
    ]
    inventory = records(
        "Store Brand onHand", (1, 1, 20), (2, 1, 2), (3, 1, 0), (None, 1, 5)
    )
    actual = run(
        "slow_stock_ageing",
        purchases=records("Store Brand ReceivingDate Quantity", *lines),
        end_inventory=inventory,
    )
    assert sorted(actual) == [(1, 1, 20, 1, 6, 8, 5), (2, 1, 2, 1, 1, 0, 0)]


def test_transfer_plan_allocates_stock_in_proportion_to_sales(run):
    sales = records("Store Brand SalesQuantity", (1, 1, 1), (2, 1, 3), (3, 1, 6))
    inventory = records("Store Brand onHand", (1, 1, 6), (4, 1, 4), (1, 2, 9))
    assert sorted(
        run("store_transfer_plan", retail_sales=sales, end_inventory=inventory)
    ) == [
        (1, 1, 3, 5),
        (1, 4, 2, 3),
        (1, 4, 3, 1),
    ]


def test_stockout_starts_after_in_stock_day_and_reports_earliest_open_order(run):
    purchases = records(
        "Store Brand VendorNumber PODate ReceivingDate Quantity",
        (1, 1, 7, day(2, 1), day(2, 10), 1),
        (1, 1, None, day(1, 20), day(2, 11), 2),
        (1, 1, 9, day(1, 1), day(2, 5), -1),
    )
    sales = records(
        "Store Brand SalesDate SalesQuantity",
        (1, 1, day(2), 2),
        (1, 1, day(12, 30), 2),
        (2, 1, day(3), 1),
    )
    opening_inventory = records("Store Brand onHand", (1, 1, 2))
    actual = run(
        "stockout_spells",
        begin_inventory=opening_inventory,
        purchases=purchases,
        retail_sales=sales,
    )
    assert sorted(actual) == [
        (1, 1, day(2), day(2, 10), 10, -1, True, 2, None),
        (1, 1, day(12, 30), day(12, 31), 2, 0, False, None, None),
    ]


def test_order_interval_and_lead_time_distribution(run):
    purchases = records(
        "PONumber PODate ReceivingDate",
        (1, day(1, 1), day(1, 1)),
        (1, day(1, 2), None),
        (2, day(1, 5), day(1, 15)),
        (3, day(1, 12), None),
        (4, "pending", None),
        (None, day(6, 1), day(6, 21)),
    )
    assert_same_rows(
        run("vendor_replenishment_profile", purchases=purchases),
        [(None, 4, 5.5, 3, 10.0, 18.0, 10.0)],
    )


def test_freight_least_squares_fit_handles_small_and_large_amounts(run):
    amounts = [1, 2, 3, 4, 5, 3]
    charges = [1, 2, 3, 4, 5, 15]
    scale_by_vendor = {1: Fraction(1), 2: Fraction(6 * 10**12)}
    lines = [
        (vendor, amount * scale, charge * scale)
        for vendor, scale in scale_by_vendor.items()
        for amount, charge in zip(amounts, charges)
    ]
    lines = lines[:6] + lines[6:] * 500
    lines += [(3, 9, charge) for charge in charges] + [
        (4, amount, 1) for amount in amounts[:4]
    ]
    invoices = records("VendorNumber Dollars Freight", *lines)
    actual = set(
        run(
            "freight_cost_model",
            "VendorNumber ExpectedFreight Overcharged",
            vendor_invoice=invoices,
        )
    )
    expected_fits = [
        (vendor, float((amount + 2) * scale), index == 5)
        for vendor, scale in scale_by_vendor.items()
        for index, amount in enumerate(amounts)
    ]
    assert_same_rows(actual, [*expected_fits, (3, None, False), (4, None, False)])


def test_brands_are_scored_within_their_class(portfolio):
    assert sorted(scoring.brand_scorecard(portfolio.brands).collect()) == [
        (1, 10, "1", 265 / 3, 1, "High Impact"),
        (1, 11, "2", 100, 1, "High Impact"),
        (2, 10, "1", 107.5 / 3, 3, "Watchlist"),
        (3, 12, "1", 227.5 / 3, 2, "Stable"),
    ]


def test_dropping_metric_redistributes_its_weight(portfolio):
    df = (
        scenarios.weight_sensitivity(portfolio.ranks)
        .filter("DroppedMetric = 'StockTurnover'")
        .drop("DroppedMetric")
    )
    assert sorted(df.collect()) == [
        (1, 22000 / 255, 1, "High Impact", False),
        (2, 100 / 3, 3, "Critical", True),
        (3, 20500 / 255, 2, "High Impact", True),
    ]


def test_resolved_description_attributes_stock_to_brand_without_price_entry(run):
    columns = "VendorNumber EndingInventoryUnits ResolvedEndingInventoryUnits InventoryAtRisk ResolvedInventoryAtRisk"
    actual = run("resolved_description_scorecard", columns, **worked_example_rows())
    assert sorted(actual) == [
        (1, 6, 15, 150, 270),
        (2, 6, 6, 120, 120),
        (3, 3, 3, 21, 21),
    ]


def test_cost_of_goods_sold_excludes_unsold_stock(portfolio):
    profit_df = cast_for_output(
        scenarios.profit_on_goods_sold(portfolio.brands),
        "VendorNumber",
        "CostOfGoodsSold",
        "TradingProfit",
    )
    assert sorted(profit_df.collect()) == [(1, 265, 342), (2, 0, -8), (3, 14, 26)]


def test_monthly_reviews_accumulate_lines_by_booking_date(run):
    feeds = {
        "purchases": records(
            "VendorNumber ReceivingDate Quantity Dollars",
            (1, day(9, 30), 1, 5),
            (1, day(12), 1, 5),
        ),
        "retail_sales": records(
            "VendorNo SalesDate SalesQuantity SalesDollars",
            (1, day(11), 1, 9),
            (1, None, 9, 99),
        ),
    }
    watchlist = run(
        "monthly_watchlist",
        "ReviewMonth AdjustedProfit RiskScore MonthsListed",
        absent="end_inventory",
        **feeds,
    )
    assert sorted(watchlist) == [
        (day(9), -5, 6, 1),
        (day(10), -5, 6, 2),
        (day(11), 4, 2, 3),
        (day(12), -1, 6, 4),
    ]
    tier_migrations = run(
        "monthly_tier_migration",
        "ReviewMonth FromTier Revenue",
        absent="end_inventory",
        **feeds,
    )
    assert sorted(tier_migrations) == [
        (day(9), None, 0),
        (day(10), "High Impact", 0),
        *[(day(m), "High Impact", 9) for m in (11, 12)],
    ]


def test_portfolio_summary_metrics(portfolio):
    vendors_df = portfolio.ranked
    assert [row.Value for row in figures.kpi_snapshot(vendors_df).collect()] == [
        3,
        690,
        480,
        162,
        16200 / 690,
        291,
    ]
    assert_same_rows(
        figures.portfolio_exposure(vendors_df).collect(), [(15.0, 291.0, 1, 29.1)]
    )
    assert sorted(figures.concentration(vendors_df, largest=1).collect()) == [
        ("PurchaseCost", 400, 480, 40000 / 480),
        ("Revenue", 650, 690, 65000 / 690),
    ]
    profile = figures.metric_profile(portfolio.scored, ["AdjustedProfit"]).collect()
    assert_same_rows(
        profile,
        [("AdjustedProfit", 3, 54.0, 22348**0.5, -88.0, -24.0, 40.0, 125.0, 210.0)],
    )


def test_vendors_are_segmented_by_exclusive_median_thresholds(portfolio):
    medians_df = views.cost_efficiency_matrix(portfolio.scored).select(
        "MedianCostSharePct", "MedianAdjustedMarginPct"
    )
    assert set(medians_df.collect()) == {(8000 / 480, 21000 / 650)}
    actions_df = views.action_playbook(portfolio.scored).drop(
        "VendorName", "PerformanceTier"
    )
    assert sorted(actions_df.collect()) == [
        (1, True, False, False),
        (2, False, False, False),
        (3, False, False, False),
    ]


def test_top_n_views_break_ties_by_score_then_profit_then_vendor(spark):
    summary_df = frame(
        spark,
        VendorNumber=[None, 4, 3, 2, 1],
        VendorName=["none", "four", "three", "🍷" * 30, "one"],
        PerformanceScore=[50, 50, 50, 60, 99],
        AdjustedProfit=[1, 1, 2, 0, 9],
        PurchaseCost=[5e6, 5e6, 5e6, 5e6, 4e6],
    )
    assert [row[:2] for row in views.top_spend_vendors(summary_df, 4).collect()] == [
        (2, "🍷" * 28),
        (3, "three"),
        (4, "four"),
        (None, "none"),
    ]
    assert views.overview_panel(summary_df, "PurchaseCost", 2).collect() == [
        (1, "three", 5),
        (2, "🍷" * 30, 5),
    ]


def test_drilldown_is_limited_to_twenty_rows_across_vendors(run):
    lines = [
        (vendor, brand, 100 * vendor + brand)
        for vendor in range(1, 7)
        for brand in range(15)
    ]
    actual = run(
        "weak_brand_drilldown",
        "RowOrder PurchaseCost",
        purchases=records("VendorNumber Brand Dollars", *lines),
    )
    assert sorted(actual) == list(
        enumerate([*range(214, 199, -1), *range(314, 309, -1)], start=1)
    )
