"""Compare purchase prices with the price list, earlier months and other vendors of the same brand."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, greatest, lit, struct, when

from tallyhouse.functions.arithmetic import (
    PRORATED_TYPE,
    exact_sum,
    prorate,
    safe_divide,
)
from tallyhouse.functions.parsing import to_amount, to_month
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans.cleaning import clean_labels, coerce_numbers
from tallyhouse.plans.ledger import BRAND_KEY, NO_LABELS, price_totals
from tallyhouse.workspace import materialize


def with_list_cost(purchases: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Clean purchase lines, join them to `price_totals` output and add ListCost, the line's cost at list price.

    ListCost is null unless both the quantity and the list price are positive.
    """
    priced = lookup(coerce_numbers(clean_labels(purchases)), list_prices, BRAND_KEY)
    is_comparable = (col("Quantity") > 0) & (col("ListCostSum") > 0)
    return priced.withColumn(
        "ListCost",
        when(is_comparable, prorate("ListCostSum", "Quantity", "ListEntries")),
    )


def price_variance(
    purchases: DataFrame, prices: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compute each vendor's purchase price variance against the price list.

    Credits, free goods and lines without a list price are skipped. OverpaidDollars sums the excess only for
    lines that exceed their list cost by more than `tolerance`, so discounts do not offset overpayments.
    """
    # Pre-aggregate identical lines so that a high-volume brand's repeat orders are evaluated as a single row.
    line_counts = purchases.groupBy(*BRAND_KEY, "Quantity", "Dollars").agg(
        count("*").alias("Lines")
    )
    priced = with_list_cost(line_counts, price_totals(prices, NO_LABELS))
    is_comparable = col("ListCost").isNotNull() & (col("Dollars") > 0)
    compared = priced.withColumn(
        "Compared", when(is_comparable, col("Lines")).otherwise(0)
    )
    paid_amount = col("Dollars") * col("Compared")
    list_amount = prorate(
        "ListCostSum", col("Quantity") * col("Compared"), "ListEntries"
    )
    is_overpaid = col("Dollars") - col("ListCost") > tolerance
    vendor_totals = compared.groupBy("VendorNumber").agg(
        F.sum("Compared").alias("ComparedLines"),
        (F.sum("Lines") - F.sum("Compared")).alias("SkippedLines"),
        F.sum(paid_amount).alias("PaidDollars"),
        F.sum(list_amount).alias("ListDollars"),
        exact_sum(
            when(is_overpaid, paid_amount.cast(PRORATED_TYPE) - list_amount)
        ).alias("OverpaidDollars"),
    )
    return vendor_totals.withColumn(
        "PriceIndex", safe_divide("PaidDollars", "ListDollars")
    )


def price_drift(purchases: DataFrame) -> DataFrame:
    """Compute a monthly price index per vendor, comparing repeat purchases with each brand's baseline unit cost.

    Comparing each brand only with itself excludes product mix effects from PriceIndex. A brand is included in
    months where its quantity and cost are both positive, and the earliest such month sets its baseline.
    """
    lines = purchases.filter("Brand IS NOT NULL").select(
        "VendorNumber",
        "Brand",
        to_month("ReceivingDate").alias("TradeMonth"),
        "Quantity",
        "Dollars",
    )
    monthly_totals = combine_totals(
        [coerce_numbers(lines)], ["VendorNumber", "Brand", "TradeMonth"]
    )
    brand_window = Window.partitionBy("VendorNumber", "Brand").orderBy("TradeMonth")
    repeat_purchases = (
        monthly_totals.filter("TradeMonth IS NOT NULL AND Quantity > 0 AND Dollars > 0")
        .withColumn(
            "Base",
            first(struct("TradeMonth", "Quantity", "Dollars")).over(brand_window),
        )
        .filter("TradeMonth > Base.TradeMonth")
    )
    vendor_totals = repeat_purchases.groupBy("VendorNumber", "TradeMonth").agg(
        count("*").alias("ComparedBrands"),
        F.sum("Dollars").alias("PaidDollars"),
        F.sum(prorate("Base.Dollars", "Quantity", "Base.Quantity")).alias(
            "DollarsAtFirstCost"
        ),
    )
    return vendor_totals.withColumn(
        "PriceIndex", safe_divide("PaidDollars", "DollarsAtFirstCost")
    )


def cheaper_sources(purchases: DataFrame) -> DataFrame:
    """Compute the potential saving at the lowest unit cost for each vendor of a multi-source brand."""
    lines = purchases.dropna(subset=["Brand", "VendorNumber"]).select(
        "Brand",
        "VendorNumber",
        to_amount("Quantity").alias("PurchaseQuantity"),
        to_amount("Dollars").alias("PurchaseCost"),
    )
    vendor_costs = materialize(
        combine_totals([lines], ["Brand", "VendorNumber"])
        .filter("PurchaseQuantity > 0 AND PurchaseCost > 0")
        .withColumn("UnitCost", safe_divide("PurchaseCost", "PurchaseQuantity"))
    )
    cost_struct = struct("UnitCost", "VendorNumber", "PurchaseCost", "PurchaseQuantity")
    brand_stats = vendor_costs.groupBy("Brand").agg(
        F.min(cost_struct).alias("Best"), count("*").alias("Sources")
    )
    min_cost = prorate("Best.PurchaseCost", "PurchaseQuantity", "Best.PurchaseQuantity")
    costs_more = col("UnitCost") > col("Best.UnitCost")
    return lookup(
        vendor_costs, brand_stats.filter("Sources > 1"), ["Brand"], "inner"
    ).select(
        *vendor_costs.columns,
        col("Best.VendorNumber").alias("BestVendorNumber"),
        col("Best.UnitCost").alias("BestUnitCost"),
        greatest(
            when(costs_more, col("PurchaseCost").cast(PRORATED_TYPE) - min_cost), lit(0)
        ).alias("Saving"),
    )
