import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, upper, when

from tallyhouse import Portfolio
from tallyhouse.functions.parsing import to_day
from tallyhouse.models import demand, lead_time, product_class, queries, segments
from tallyhouse.plans import scoring
from tallyhouse.sources.feeds import read_feed
from tests.feeds import feed_df, records, write_feeds


def collect_row_set(df, *columns):
    return set(df.select(*columns or df.columns).collect())


def test_lead_time_model_outperforms_median_baseline(spark, trading_year):
    report = queries.lead_time_prediction_error(spark, trading_year).first()
    labeled = [
        row
        for row in queries.lead_time_prediction(spark, trading_year).collect()
        if row.LeadDays is not None
    ]
    assert report.ModelError == pytest.approx(
        np.mean([abs(row.LeadDays - row.PredictedLeadDays) for row in labeled])
    )
    assert report.TestedRows == len(labeled) and report.ErrorRatio < 0.5


def test_lead_time_predictions_ignore_receipts_after_cutoff(spark, trading_year):
    purchases_df = read_feed(spark, trading_year, "purchases")
    cutoff = queries.LEAD_TIME_CUTOFF
    masked_df = purchases_df.withColumn(
        "ReceivingDate", when(to_day("ReceivingDate") < cutoff, col("ReceivingDate"))
    )
    expected_df, actual_df = (
        lead_time.predict_lead_days(df, cutoff)
        for df in (purchases_df, masked_df.repartition(5))
    )
    assert collect_row_set(
        expected_df, "LineSeq", "PredictedLeadDays"
    ) == collect_row_set(actual_df, "LineSeq", "PredictedLeadDays")


def test_lead_time_predictions_for_unseen_vendors(spark):
    purchases = records(
        "VendorNumber PODate ReceivingDate",
        (1, "2025-01-06", "2025-01-08"),
        (None, "2025-01-06", "2025-01-16"),
        (1, "2025-06-02", None),
        (None, "2025-06-03", None),
        (2, "2025-06-04", None),
    )

    def predict(cutoff):
        predictions_df = lead_time.predict_lead_days(
            feed_df(spark, "purchases", purchases), cutoff
        ).orderBy("LineSeq")
        return [row.PredictedLeadDays for row in predictions_df.collect()]

    assert predict(dt.date(2025, 6, 1)) == [2, 10, 6]
    assert predict(dt.date(2025, 1, 1)) == [0] * 5


def test_class_model_is_accurate_on_held_out_brands(spark, trading_year):
    report = queries.missing_class_accuracy(spark, trading_year).first()
    assert report.TestedRows > 1000 and report.Accuracy > 0.9 > report.BaselineAccuracy


@pytest.mark.parametrize("brand", [3, None])
def test_class_predictions_ignore_same_brand_labels_case_and_whitespace(
    spark, awkward, brand
):
    prices_df = read_feed(spark, awkward, "purchase_prices")
    is_target_brand = col("Brand").eqNullSafe(brand)
    perturbed_df = prices_df.repartition(3).withColumns(
        {
            "Classification": when(is_target_brand, "1").otherwise(
                col("Classification")
            ),
            "Description": concat(upper("Description"), lit("\xa0")),
        }
    )
    before_df = product_class.predict_classes(prices_df)
    after_df = product_class.predict_classes(perturbed_df)
    assert (
        before_df.filter("Class2Probability BETWEEN 0 AND 1").count()
        == prices_df.count()
    )
    expected = collect_row_set(
        before_df.filter(is_target_brand), "LineSeq", "Class2Probability"
    )
    assert expected and expected == collect_row_set(
        after_df.filter(is_target_brand), "LineSeq", "Class2Probability"
    )


def test_demand_forecast_outperforms_monthly_mean_baseline(spark, trading_year):
    report = queries.brand_demand_forecast_error(spark, trading_year).first()
    assert report.TestedRows > 500 and report.ErrorRatio < 0.85


def test_demand_forecast_ignores_future_sales(spark, awkward):
    sales_df = read_feed(spark, awkward, "retail_sales")
    month = queries.FORECAST_MONTH
    history_df = sales_df.filter(to_day("SalesDate") < month).repartition(5)
    forecasts = collect_row_set(
        demand.forecast_demand(sales_df, month), "Brand", "ForecastUnits"
    )
    assert forecasts == collect_row_set(
        demand.forecast_demand(history_df, month), "Brand", "ForecastUnits"
    )
    assert all(0 <= units < np.inf for _, units in forecasts)


def test_demand_baseline_and_actuals(spark):
    sales = records(
        "Brand SalesDate SalesQuantity",
        (1, "2025-01-05", 8),
        (1, "2025-11-30", 3),
        (1, "2025-12-01", 50),
        (1, "someday", 50),
        (2, "2025-10-31", -2),
        (3, "2025-11-01", 50),
        (None, "2025-05-05", 50),
    )
    forecasts_df = demand.forecast_demand(
        feed_df(spark, "retail_sales", sales), dt.date(2025, 11, 1)
    )
    assert collect_row_set(forecasts_df, "Brand", "BaselineUnits", "ActualUnits") == {
        (1, 4, 3),
        (2, -1, 0),
    }


@pytest.mark.parametrize("feeds", ["trading_year", "awkward", "worked_example"])
def test_segments_are_converged_ordered_by_score_and_as_compact_as_tiers(
    spark, request, feeds
):
    portfolio = Portfolio.from_parquet(spark, request.getfixturevalue(feeds))
    metrics = portfolio.rules.metrics
    columns = [scoring.performance_score(metrics), *scoring.percentiles(metrics)]
    matrix = np.array(
        portfolio.ranks.orderBy("VendorNumber").select(*columns).collect()
    )
    scores, features = matrix[:, 0], matrix[:, 1:]
    actual = segments.segment_vendors(portfolio.ranks).orderBy("VendorNumber").collect()
    labels = np.array([row.Segment for row in actual])
    tiers = np.array([row.PerformanceTier for row in actual])

    expected_labels = list(range(1, min(4, len(features)) + 1))
    assert sorted(set(labels)) == expected_labels
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in expected_labels]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(features)), labels - 1]
    assert [row.Distance for row in actual] == pytest.approx(assigned_distances)
    assert [row.SegmentSize for row in actual] == [
        (labels == label).sum() for label in labels
    ]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    tier_inertia = sum(
        features[tiers == tier].var(axis=0).sum() * (tiers == tier).sum()
        for tier in set(tiers)
    )
    assert (assigned_distances**2).sum() <= tier_inertia + 1e-12
    assert np.all(
        np.diff([scores[labels == label].mean() for label in expected_labels]) <= 0
    )
    assert (
        actual
        == segments.segment_vendors(portfolio.ranks.repartition(5))
        .orderBy("VendorNumber")
        .collect()
    )


@pytest.mark.parametrize(
    "revenues, sizes", [([5, 5, 5], [3, 3, 3]), ([1, 2, 3, 4, 4], [1, 1, 1, 2, 2])]
)
def test_identical_vendors_share_segment_and_empty_tiers_are_filled(
    spark, tmp_path, revenues, sizes
):
    folder = write_feeds(
        tmp_path, retail_sales=records("VendorNo SalesDollars", *enumerate(revenues))
    )
    actual = queries.vendor_segments(spark, folder).orderBy("VendorNumber").collect()
    assert [row.SegmentSize for row in actual] == sizes
