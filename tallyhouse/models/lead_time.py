"""Predict the lead time of a purchase line in days.

The model is a vendor's typical lead time plus a delay for the order weekday, since orders placed
before a weekend take longer. Both terms are medians, which minimise absolute error and are robust to
occasional back orders. They are computed from whole-day histograms, whose size is bounded by the date range.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    percentile,
    weekday,
)

from tallyhouse.operators.joins import lookup, with_group_stats
from tallyhouse.plans.cleaning import with_lead_days
from tallyhouse.workspace import materialize


def predict_lead_days(purchases: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on lines received before `cutoff` and predict lead days for lines ordered on or after it.

    BaselineLeadDays is the median over all training lines and is the fallback for unseen vendors.
    """
    lines = with_lead_days(purchases).withColumn(
        "Weekday", weekday(col("PODate").cast("date"))
    )
    train_df = lines.filter(
        (col("ReceivingDate").cast("date") < cutoff) & col("LeadDays").isNotNull()
    )
    histogram = materialize(
        train_df.groupBy("VendorNumber", "Weekday", "LeadDays").count()
    )

    def median(days_expr: str) -> Column:
        return percentile(expr(days_expr), 0.5, col("count"))

    initial_medians = histogram.groupBy("VendorNumber").agg(
        median("LeadDays").alias("Usual")
    )
    residuals = lookup(histogram, initial_medians, ["VendorNumber"])
    # Safe to broadcast: at most seven rows, one per weekday.
    delays = broadcast(
        materialize(
            residuals.groupBy("Weekday").agg(median("LeadDays - Usual").alias("Delay"))
        )
    )
    histogram_with_delays = lookup(histogram, delays, ["Weekday"])
    vendor_medians = histogram_with_delays.groupBy("VendorNumber").agg(
        median("LeadDays - Delay").alias("Usual")
    )
    global_median = histogram.agg(
        coalesce(median("LeadDays"), lit(0.0)).alias("BaselineLeadDays")
    )

    test_df = with_group_stats(
        lines.filter(col("PODate").cast("date") >= cutoff), global_median
    )
    return lookup(
        lookup(test_df, delays, ["Weekday"]), vendor_medians, ["VendorNumber"]
    ).selectExpr(
        "LineSeq",
        "VendorNumber",
        "LeadDays",
        "greatest(coalesce(Usual, BaselineLeadDays) + coalesce(Delay, 0), 0) AS PredictedLeadDays",
        "BaselineLeadDays",
    )
