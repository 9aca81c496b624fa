"""One-year replenishment plan that reduces inventory at risk by a target rate without losing sales.

The demand forecast repeats the past 52 weeks. Each vendor and brand gets one schedule: pause for PauseWeeks, then
order OrderQuantity every ProposedCycleWeeks until YearOrderUnits have been ordered. The quantity is the minimum that
covers every week's demand, and annual orders are reduced by exactly the units released, so following the schedule
yields the planned closing stock. No schedule can cover ShortUnits, the demand in excess of current stock before the
first order can arrive, so it is reported for expediting.

Stock is reduced to its *safety stock* level, defined as peak demand over one order cycle plus the lead time, starting
with the positions that have the most weeks of supply. Cycles are halved only if that misses the target, which lowers
safety stock at the cost of more orders. Any remaining gap to the target is reported as TargetShortfall.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    col,
    datediff,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.functions.parsing import to_amount, to_day
from tallyhouse.operators.joins import lookup, with_group_stats
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.plans.measures import totals
from tallyhouse.workspace import materialize

SUPPLY_KEY = ["VendorNumber", "Brand"]
WEEKS = 52
# Fallback when no purchase line provides a lead time.
DEFAULT_LEAD_WEEKS = 4
RELEASED_VALUE_TYPE = "decimal(38,8)"


def replenishment_plan(
    brands: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    as_of: dt.date,
    reduction_rate: float = 0.10,
) -> DataFrame:
    """Return the order schedule and planned inventory for each vendor and brand in the brand fact table.

    An order placed at the start of a week arrives LeadWeeks later. Units still on order at year end count
    as stock. TargetShortfall is a portfolio-level value repeated on every row.
    """
    positions = materialize(_build_stock_positions(brands, purchases, sales, as_of))
    target = positions.agg(*totals("InventoryAtRisk")).first()[0] * reduction_rate
    releases = materialize(_allocate_stock_releases(positions, target))
    shortfall = releases.agg(
        greatest(target - zeroifnull(F.sum("Value")), lit(0.0)).alias("TargetShortfall")
    )

    is_halved = col("Halved")
    released_units = col("ReleasedUnits")
    plan = (
        lookup(positions, releases, SUPPLY_KEY)
        .fillna({"ReleasedUnits": 0, "Halved": False})
        .withColumns(
            {
                "ProposedCycleWeeks": when(is_halved, col("HalfCycleWeeks")).otherwise(
                    col("CycleWeeks")
                ),
                "SafeStock": when(is_halved, col("HalfSafeStock")).otherwise(
                    col("SafeStock")
                ),
            }
        )
    )
    action = (
        when(col("VendorNumber").isNull() | col("Brand").isNull(), "unidentified")
        .when(col("ShortUnits") > 0, "expedite")
        .when(col("YearOrderUnits") == 0, "stop_ordering")
        .when(is_halved, "order_more_often")
        .when(released_units > 0, "pause_orders")
        .otherwise("keep")
    )
    return with_group_stats(_with_schedule(plan), shortfall).select(
        *SUPPLY_KEY,
        action.alias("Action"),
        (col("YearUnits") / WEEKS).alias("WeeklyUnits"),
        "LeadWeeks",
        col("CycleWeeks").alias("CurrentCycleWeeks"),
        "ProposedCycleWeeks",
        "PauseWeeks",
        "OrderQuantity",
        "YearOrderUnits",
        "SafeStock",
        "StockUnits",
        "ReleasedUnits",
        "ShortUnits",
        "UnitValue",
        "InventoryAtRisk",
        (col("InventoryAtRisk") - released_units * col("UnitValue")).alias(
            "PlannedInventoryAtRisk"
        ),
        "TargetShortfall",
    )


def _build_stock_positions(
    brands: DataFrame, purchases: DataFrame, sales: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute stock, demand, lead time and safety stock (current and halved cycle) per vendor and brand.

    SoldBy holds cumulative demand: element n is the units sold in the first n weeks.
    """
    receipts = _with_past_year_demand(purchases, "ReceivingDate", "Quantity", as_of)
    frequency = receipts.groupBy(*SUPPLY_KEY).agg(
        expr("bit_count(bit_or(shiftleft(1L, Week))) AS OrderWeeks")
    )
    sales_lines = _with_past_year_demand(
        with_vendor_number(sales), "SalesDate", "SalesQuantity", as_of
    )
    weekly_sales = cast_for_output(
        sales_lines.groupBy(*SUPPLY_KEY, "Week").agg(F.sum("Units").alias("Units"))
    )
    cumulative_sql = ", ".join(
        f"coalesce(sum(IF(Week < {week}, Units, NULL)), 0)" for week in range(WEEKS + 1)
    )
    demand = weekly_sales.groupBy(*SUPPLY_KEY).agg(
        expr(f"array({cumulative_sql})").alias("SoldBy")
    )

    cycle = ceil(WEEKS / coalesce("OrderWeeks", lit(1)))
    return (
        lookup(
            lookup(_aggregate_vendor_brands(brands), frequency, SUPPLY_KEY),
            demand,
            SUPPLY_KEY,
        )
        .withColumn("SoldBy", coalesce("SoldBy", array_repeat(lit(0.0), WEEKS + 1)))
        .withColumns(
            {
                "YearUnits": col("SoldBy")[WEEKS],
                "CycleWeeks": cycle,
                "HalfCycleWeeks": ceil(cycle / 2),
            }
        )
        .withColumns(
            {
                "SafeStock": _peak_demand("CycleWeeks"),
                "HalfSafeStock": _peak_demand("HalfCycleWeeks"),
            }
        )
    )


def _aggregate_vendor_brands(brands: DataFrame) -> DataFrame:
    """Aggregate the brand fact table across classes to one row per vendor and brand.

    The scorecard may attribute the same stock to several classes and vendors. Only the largest keeps its StockUnits.
    """
    lead_weeks = ceil(try_divide(F.sum("LeadDaySum"), F.sum("LeadDayCount") * 7))
    largest = F.max(struct("InventoryAtRisk", "UnsoldQuantity"))
    aggregated = brands.groupBy(*SUPPLY_KEY).agg(
        *totals("InventoryAtRisk"),
        coalesce(lead_weeks, lit(DEFAULT_LEAD_WEEKS)).alias("LeadWeeks"),
        largest["UnsoldQuantity"].alias("StockUnits"),
        ratio(largest["InventoryAtRisk"], largest["UnsoldQuantity"]).alias("UnitValue"),
    )
    vendor_brands = materialize(cast_for_output(aggregated))
    priority = struct(
        col("VendorNumber").isNotNull(), "InventoryAtRisk", "VendorNumber"
    )
    primary_vendors = vendor_brands.groupBy("Brand").agg(
        F.max(priority)["VendorNumber"].alias("Holder")
    )
    attributed_units = expr("IF(VendorNumber <=> Holder, StockUnits, 0)")
    return lookup(vendor_brands, primary_vendors, ["Brand"]).withColumn(
        "StockUnits", attributed_units
    )


def _allocate_stock_releases(positions: DataFrame, target: float) -> DataFrame:
    """Return whole units released and their Value per position, allocated in priority order to meet the target."""

    def excess(safety_stock_col: str) -> Column:
        return floor(
            greatest(
                least(col("StockUnits") - col(safety_stock_col), "YearUnits"), lit(0)
            )
        )

    release_tiers = array(
        struct(lit(False).alias("Halved"), excess("SafeStock").alias("Units")),
        struct(
            lit(True).alias("Halved"),
            (excess("HalfSafeStock") - excess("SafeStock")).alias("Units"),
        ),
    )
    value = (col("Units") * col("UnitValue")).cast(RELEASED_VALUE_TYPE)
    candidates = (
        positions.filter(
            "VendorNumber IS NOT NULL AND Brand IS NOT NULL AND UnitValue > 0 AND YearUnits > 0"
        )
        .select(
            *SUPPLY_KEY,
            "UnitValue",
            expr("StockUnits / YearUnits AS Cover"),
            inline(release_tiers),
        )
        .filter("Units > 0")
    )
    prioritized = with_running_totals(
        candidates, ["Halved", "-Cover", *SUPPLY_KEY], {"Through": value}
    )
    required_units = ceil((target - (col("Through") - value)) / col("UnitValue"))
    allocated = prioritized.withColumn("Units", least("Units", required_units)).filter(
        "Units > 0"
    )
    return allocated.groupBy(*SUPPLY_KEY).agg(
        F.sum("Units").alias("ReleasedUnits"),
        F.sum(value).alias("Value"),
        F.max("Halved").alias("Halved"),
    )


def _with_schedule(positions: DataFrame) -> DataFrame:
    """Add ShortUnits, YearOrderUnits, PauseWeeks (weeks covered by the released units) and OrderQuantity."""
    shortage = expr(f"greatest(SoldBy[int(least(LeadWeeks, {WEEKS}))] - StockUnits, 0)")
    weeks_covered = expr(
        "bigint(size(filter(SoldBy, sold -> sold <= ReleasedUnits)) - 1)"
    )
    scheduled = positions.withColumns(
        {
            "ShortUnits": shortage,
            "YearOrderUnits": col("YearUnits") - col("ReleasedUnits") - shortage,
            "PauseWeeks": when(col("ReleasedUnits") > 0, weeks_covered).otherwise(0),
        }
    )

    def units_per_order(units: Column, weeks: Column | int) -> Column:
        """Divide `units` across the orders placed in the first `weeks` weeks. Return null if there are none."""
        order_count = ceil((weeks - col("PauseWeeks")) / col("ProposedCycleWeeks"))
        return when(order_count > 0, ceil(units / order_count))

    def required_quantity(demand: Column, weeks: Column) -> Column:
        return units_per_order(
            demand - col("StockUnits") - col("ShortUnits"), weeks - col("LeadWeeks")
        )

    average_quantity = units_per_order(col("YearOrderUnits"), WEEKS)
    peak_quantity = array_max(transform("SoldBy", required_quantity))
    return scheduled.withColumn(
        "OrderQuantity", greatest(peak_quantity, average_quantity, lit(0))
    )


def _with_past_year_demand(
    df: DataFrame, date_col: str, quantity_col: str, as_of: dt.date
) -> DataFrame:
    """Add Units and a zero-based Week index, set only for lines with positive units in the past 52 weeks."""
    with_age = df.withColumns(
        {
            "Days": datediff(lit(as_of), to_day(date_col)),
            "Units": to_amount(quantity_col),
        }
    )
    is_eligible = col("Days").between(0, 7 * WEEKS - 1) & (col("Units") > 0)
    return with_age.withColumn(
        "Week", when(is_eligible, WEEKS - 1 - floor(col("Days") / 7).cast("int"))
    )


def _peak_demand(cycle_col: str) -> Column:
    """Return peak demand over a rolling window of one cycle plus the lead time, repeating the year as needed."""
    window_weeks = col(cycle_col) + col("LeadWeeks")

    def cumulative_demand(weeks: Column) -> Column:
        return floor(weeks / WEEKS) * col("YearUnits") + get(
            "SoldBy", (weeks % WEEKS).cast("int")
        )

    return array_max(
        transform(
            "SoldBy", lambda sold, week: cumulative_demand(week + window_weeks) - sold
        )
    )
