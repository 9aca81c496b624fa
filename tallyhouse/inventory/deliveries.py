"""Vendor order frequency and lead-time reliability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lag,
    median,
    percentile,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.parsing import to_day
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.cleaning import with_lead_days


def replenishment_profile(purchases: DataFrame) -> DataFrame:
    """Compute each vendor's order frequency and lead-time distribution.

    Exact quantiles are safe here even with vendor skew: gaps and lead times are whole days, so the size
    of the histogram that `percentile` keeps per vendor is bounded by the number of days in the date range.
    """
    return lookup(
        order_frequency(purchases), lead_time_stats(purchases), ["VendorNumber"]
    )


def order_frequency(purchases: DataFrame) -> DataFrame:
    """Compute each vendor's order count and the median gap between its distinct order dates."""
    orders = purchases.groupBy("VendorNumber", "PONumber").agg(
        F.min(to_day("PODate")).alias("FirstDay")
    )
    order_day = when(col("PONumber").isNotNull(), col("FirstDay")).alias("OrderDay")
    daily_orders = orders.groupBy("VendorNumber", order_day).agg(
        F.count("PONumber").alias("Orders")
    )
    previous_day = lag("OrderDay").over(
        Window.partitionBy("VendorNumber").orderBy("OrderDay")
    )
    return (
        daily_orders.withColumn("Gap", datediff("OrderDay", previous_day))
        .groupBy("VendorNumber")
        .agg(
            F.sum("Orders").alias("OrderCount"),
            median("Gap").alias("MedianOrderGapDays"),
        )
    )


def lead_time_stats(purchases: DataFrame) -> DataFrame:
    """Compute the median, 90th percentile and sample standard deviation of line-level lead times per vendor."""
    histogram = with_lead_days(purchases).groupBy("VendorNumber", "LeadDays").count()
    days = col("LeadDays").cast("decimal(8,0)")
    frequency = col("count")
    count = F.sum(when(days.isNotNull(), frequency).otherwise(0))
    total = F.sum(days * frequency)
    sum_squares = F.sum(days * days * frequency)
    variance = try_divide(
        (sum_squares * count - total * total).cast("double"), count * (count - 1.0)
    )
    return histogram.groupBy("VendorNumber").agg(
        count.alias("LeadLines"),
        percentile("LeadDays", 0.5, frequency).alias("LeadP50"),
        percentile("LeadDays", 0.9, frequency).alias("LeadP90"),
        sqrt(variance).alias("LeadStdDev"),
    )
