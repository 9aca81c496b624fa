"""Model predictions and held-out evaluation metrics, each computed from a folder of Parquet feeds."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.columns import cast_for_output
from tallyhouse.models import demand, freight, lead_time, product_class, segments
from tallyhouse.models.evaluation import accuracy_report, error_report
from tallyhouse.plans.ledger import NO_LABELS
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.sources.feeds import read_feed
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

# Lead times are evaluated on the last quarter, and demand on the month before the December peak.
LEAD_TIME_CUTOFF = dt.date(2025, 10, 1)
FORECAST_MONTH = dt.date(2025, 11, 1)


def vendor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vendors into four segments by their metric percentiles, and include each vendor's tier."""
    return segments.segment_vendors(
        Portfolio.from_parquet(spark, folder, NO_LABELS).ranks
    )


def freight_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each invoice's expected freight and flag those charged more than twice that amount."""
    return cast_for_output(
        freight.with_expected_freight(read_feed(spark, folder, "vendor_invoice"))
    )


def lead_time_prediction(
    spark: SparkSession, folder: str, cutoff: dt.date = LEAD_TIME_CUTOFF
) -> DataFrame:
    """Return predicted and actual lead days for lines ordered on or after `cutoff`, and log the model's error."""
    predictions = materialize(
        lead_time.predict_lead_days(read_feed(spark, folder, "purchases"), cutoff)
    )
    _log_quality("Lead-time model", _lead_time_error(predictions))
    return predictions.drop("BaselineLeadDays")


def lead_time_prediction_error(
    spark: SparkSession, folder: str, cutoff: dt.date = LEAD_TIME_CUTOFF
) -> DataFrame:
    """Compare the lead-time model's mean absolute error in days with a training-median baseline."""
    return _lead_time_error(
        lead_time.predict_lead_days(read_feed(spark, folder, "purchases"), cutoff)
    )


def missing_class_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a product class for every price-list entry, and log the accuracy on held-out brands."""
    predictions = materialize(
        product_class.predict_classes(read_feed(spark, folder, "purchase_prices"))
    )
    _log_quality("Product-class model", _class_accuracy(predictions))
    return predictions


def missing_class_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the classifier's accuracy on held-out brands with a majority-class baseline."""
    return _class_accuracy(
        product_class.predict_classes(read_feed(spark, folder, "purchase_prices"))
    )


def brand_demand_forecast(
    spark: SparkSession, folder: str, month: dt.date = FORECAST_MONTH
) -> DataFrame:
    """Return each brand's forecast, baseline and actual units for `month`, and log the model's error."""
    forecasts = materialize(
        demand.forecast_demand(read_feed(spark, folder, "retail_sales"), month)
    )
    _log_quality("Demand forecast", _forecast_error(forecasts))
    return forecasts


def brand_demand_forecast_error(
    spark: SparkSession, folder: str, month: dt.date = FORECAST_MONTH
) -> DataFrame:
    """Compare the forecast's mean absolute error in units per brand with a monthly-mean baseline."""
    return _forecast_error(
        demand.forecast_demand(read_feed(spark, folder, "retail_sales"), month)
    )


def _lead_time_error(predictions: DataFrame) -> DataFrame:
    return error_report(
        predictions, "LeadDays", "PredictedLeadDays", "BaselineLeadDays"
    )


def _class_accuracy(predictions: DataFrame) -> DataFrame:
    labelled = predictions.filter(col("Classification").isin(*product_class.CLASSES))
    return accuracy_report(labelled, "Classification", "PredictedClass")


def _forecast_error(forecasts: DataFrame) -> DataFrame:
    return error_report(forecasts, "ActualUnits", "ForecastUnits", "BaselineUnits")


def _log_quality(model_name: str, report: DataFrame) -> None:
    log.info("%s on held-out data: %s", model_name, report.first().asDict())
