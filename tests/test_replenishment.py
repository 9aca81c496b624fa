"""Test the replenishment plan with a weekly simulation from current stock, using only the plan's published columns."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse import Feeds, Portfolio
from tallyhouse.functions.parsing import to_amount, to_day
from tallyhouse.inventory import queries
from tallyhouse.inventory.replenishment import WEEKS, replenishment_plan
from tallyhouse.rules import YEAR_END
from tallyhouse.sources.feeds import read_feed
from tallyhouse.workspace import materialize
from tests.feeds import feed_df, records, write_feeds


def weekly_demand(spark, folder):
    demand = defaultdict(lambda: np.zeros(WEEKS))
    columns = "VendorNo", "Brand", to_day("SalesDate"), to_amount("SalesQuantity")
    for vendor, brand, day, units in (
        read_feed(spark, folder, "retail_sales").select(*columns).collect()
    ):
        if day and units > 0 and 0 <= (YEAR_END - day).days < 7 * WEEKS:
            demand[vendor, brand][WEEKS - 1 - (YEAR_END - day).days // 7] += float(
                units
            )
    return demand


def simulate_inventory(row, demand):
    """Return weekly lost sales in units and the closing inventory position (on hand plus on order)."""
    on_hand = row.StockUnits
    to_order = row.YearOrderUnits
    arrivals_by_week = {}
    lost_sales = []
    for week, units in enumerate(demand):
        if week in range(row.PauseWeeks, WEEKS, row.ProposedCycleWeeks):
            arrivals_by_week[week + row.LeadWeeks] = min(row.OrderQuantity, to_order)
            to_order -= arrivals_by_week[week + row.LeadWeeks]
        on_hand += arrivals_by_week.pop(week, 0)
        lost_sales.append(max(units - on_hand, 0))
        on_hand = max(on_hand - units, 0)
    return lost_sales, on_hand + sum(arrivals_by_week.values())


@pytest.fixture(scope="module")
def plans(spark, trading_year, awkward):
    return {
        folder: queries.replenishment_plan(spark, folder).collect()
        for folder in (trading_year, awkward)
    }


def test_simulation_matches_planned_reduction_with_no_lost_sales_after_lead_time(
    spark, plans, trading_year
):
    for folder, rows in plans.items():
        demand = weekly_demand(spark, folder)
        total_reduction = 0
        for row in rows:
            lost_sales, closing_units = simulate_inventory(row, demand[row[:2]])
            assert (
                sum(lost_sales[row.LeadWeeks :]) == 0
                and sum(lost_sales) == row.ShortUnits
            )
            assert not (row.ReleasedUnits and row.ShortUnits)
            reduction = (row.StockUnits - closing_units) * row.UnitValue
            assert row.InventoryAtRisk - reduction == pytest.approx(
                row.PlannedInventoryAtRisk
            )
            total_reduction += reduction
        target = sum(row.InventoryAtRisk for row in rows) / 10
        assert rows[0].TargetShortfall == pytest.approx(
            max(target - total_reduction, 0), abs=1e-6
        )
        if folder == trading_year:
            assert target <= total_reduction < 1.01 * target


def test_safe_stock_and_released_units_match_brute_force_search(
    spark, plans, trading_year
):
    rows = plans[trading_year]
    demand = weekly_demand(spark, trading_year)

    def get_peak_demand(row, cycle):
        return max(
            np.tile(demand[row[:2]], 3)[week : week + cycle + row.LeadWeeks].sum()
            for week in range(WEEKS)
        )

    def get_excess_units(row):
        return int(
            max(
                min(
                    row.StockUnits - get_peak_demand(row, row.CurrentCycleWeeks),
                    demand[row[:2]].sum(),
                ),
                0,
            )
        )

    assert [row.SafeStock for row in rows] == [
        get_peak_demand(row, row.ProposedCycleWeeks) for row in rows
    ]
    in_stock = [row for row in rows if row.StockUnits]
    assert len({row.Brand for row in in_stock}) == len(in_stock)
    candidates = [
        row
        for row in in_stock
        if row.Action != "unidentified" and row.UnitValue > 0 and get_excess_units(row)
    ]
    ranked = sorted(
        candidates, key=lambda row: (-row.StockUnits / demand[row[:2]].sum(), *row[:2])
    )
    *fully_released, last = released = [row for row in ranked if row.ReleasedUnits]
    assert released == ranked[: len(released)] and sum(
        row.ReleasedUnits > 0 for row in rows
    ) == len(released)
    assert all(
        row.ReleasedUnits == get_excess_units(row) for row in fully_released
    ) and last.ReleasedUnits <= get_excess_units(last)


def weekly_sales(weeks):
    rows = [(1, 1, YEAR_END - dt.timedelta(weeks=week), 1) for week in range(weeks)]
    return records("VendorNo Brand SalesDate SalesQuantity", *rows)


@pytest.fixture(scope="module")
def steady(spark, tmp_path_factory):
    """Return inputs for a brand selling one unit a week, with two receipts a year, a one-week lead time and 40 on hand."""
    purchases = records(
        "VendorNumber Brand PODate ReceivingDate Quantity Dollars",
        (1, 1, "2025-01-01", "2025-01-05", 50, 100),
        (1, 1, "2025-07-01", "2025-07-05", 42, 84),
    )
    folder = write_feeds(
        tmp_path_factory.mktemp("steady"),
        purchases=purchases,
        retail_sales=weekly_sales(WEEKS),
    )
    feeds = Feeds.from_parquet(spark, folder)
    return (
        materialize(Portfolio.from_feeds(feeds).brands),
        feeds.purchases,
        feeds.retail_sales,
    )


@pytest.mark.parametrize(
    "rate, expected",
    [
        (0.0, ("keep", 26, 0, 26, 52, 27, 80, 0)),
        (0.1, ("pause_orders", 26, 4, 24, 48, 27, 72, 0)),
        (0.5, ("order_more_often", 13, 20, 11, 32, 14, 40, 0)),
        # At most 26 of the 40 units can be released without risking a stockout.
        (0.9, ("order_more_often", 13, 26, 13, 26, 14, 28, 20)),
    ],
)
def test_order_cycle_is_halved_only_when_pausing_misses_target(steady, rate, expected):
    columns = "Action ProposedCycleWeeks PauseWeeks OrderQuantity YearOrderUnits SafeStock PlannedInventoryAtRisk"
    plan_df = replenishment_plan(*steady, YEAR_END, rate)
    assert plan_df.select(*columns.split(), "TargetShortfall").collect() == [expected]


def test_demand_excludes_prior_year_sales_and_annual_order_covers_lead_time(
    spark, steady
):
    brands_df, purchases_df, _ = steady
    two_year_sales_df = feed_df(spark, "retail_sales", weekly_sales(2 * WEEKS))
    plan_df = replenishment_plan(
        brands_df, purchases_df.filter("LineSeq = 1"), two_year_sales_df, YEAR_END, 0
    )
    assert plan_df.select(
        "ProposedCycleWeeks", "OrderQuantity", "SafeStock"
    ).collect() == [(52, 52, 53)]
