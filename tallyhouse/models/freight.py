"""Per-vendor linear regression of freight on invoice value, used to flag overcharged invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tallyhouse.functions.arithmetic import exact_mean, safe_divide
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.cleaning import coerce_numbers


def with_expected_freight(
    invoices: DataFrame, min_invoices: int = 5, overcharge_factor: float = 2.0
) -> DataFrame:
    """Fit freight to invoice value by least squares per vendor, using invoices where both are positive.

    ExpectedFreight is null for a vendor with too few invoices or only one distinct invoice value.
    """
    valid_invoices = (
        coerce_numbers(invoices)
        .select("LineSeq", "VendorNumber", "Dollars", "Freight")
        .filter("VendorNumber IS NOT NULL AND Dollars > 0 AND Freight > 0")
    )
    scaling_stats = valid_invoices.groupBy("VendorNumber").agg(
        F.min("Dollars").alias("Lowest"),
        (F.max("Dollars") - F.min("Dollars")).alias("Spread"),
        F.max("Freight").alias("Dearest"),
    )
    # Scale to [0, 1] so the terms can be summed as decimals without overflow, making the sums order-independent.
    scaled = lookup(valid_invoices, scaling_stats, ["VendorNumber"]).withColumns(
        {
            "x": safe_divide(col("Dollars") - col("Lowest"), "Spread"),
            "y": safe_divide("Freight", "Dearest"),
        }
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    moments = scaled.groupBy("VendorNumber", "Lowest", "Spread", "Dearest").agg(
        count("*").alias("VendorInvoices"),
        safe_divide(F.sum("Freight"), count("*")).alias("MeanFreight"),
        *[exact_mean(expr(term)).alias(f"Mean_{name}") for name, term in terms.items()],
    )
    slope = expr("try_divide(Mean_xy - Mean_x * Mean_y, Mean_xx - Mean_x * Mean_x)")
    vendor_models = moments.withColumn(
        "Slope", when(col("VendorInvoices") >= min_invoices, slope)
    )
    centred_x = safe_divide(col("Dollars") - col("Lowest"), "Spread") - col("Mean_x")
    expected_freight = col("MeanFreight") + col("Slope") * centred_x * col("Dearest")
    is_overcharged = (expected_freight > 0) & (
        col("Freight") > expected_freight * overcharge_factor
    )
    return lookup(valid_invoices, vendor_models, ["VendorNumber"]).select(
        *valid_invoices.columns,
        "VendorInvoices",
        expected_freight.alias("ExpectedFreight"),
        coalesce(is_overcharged, lit(False)).alias("Overcharged"),
    )
