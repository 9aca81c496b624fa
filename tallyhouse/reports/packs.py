"""Jobs that export a folder of CSV datasets from one published version of the curated tables.

Each job returns its datasets as read back from the exported files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.operators.totals import union_all
from tallyhouse.reports import figures, views
from tallyhouse.reports.management import REPORTS
from tallyhouse.sources.csv_files import read_csv_with_schema, write_csv
from tallyhouse.sources.curated import (
    BRAND_PERFORMANCE,
    CATEGORY_SUMMARY,
    VENDOR_SUMMARY,
)
from tallyhouse.sources.publication import Publication, read_curated_csv

Datasets = dict[str, DataFrame]

DASHBOARD_COLUMNS = (
    "VendorNumber",
    "VendorName",
    "Revenue",
    "PurchaseCost",
    "AdjustedProfit",
    "InventoryAtRisk",
    "PerformanceScore",
)


def export_dashboard(published: Publication, folder: str) -> Datasets:
    """Export the two executive overview panels: top vendors by profit and by inventory at risk."""
    return deliver(_build_overview_panels(published.read(VENDOR_SUMMARY)), folder)


def export_dashboard_from_csv(
    spark: SparkSession, summary_csv: str, folder: str
) -> Datasets:
    """Export the six KPIs and both overview panels using only a vendor summary CSV, which any tool may produce."""
    summary = read_curated_csv(spark, summary_csv, DASHBOARD_COLUMNS)
    return deliver(
        {
            "kpi": figures.unpivot_metrics(figures.portfolio_kpis(summary)),
            **_build_overview_panels(summary),
        },
        folder,
    )


def export_management_reports(published: Publication, folder: str) -> Datasets:
    """Run and export all eight SQL reports."""
    with published.as_views():
        reports = {report.name: report.run(published.spark) for report in REPORTS}
    return deliver(reports, folder)


def export_portfolio_review(published: Publication, folder: str) -> Datasets:
    """Export the KPI snapshot, spend concentration, inventory exposure, lead time vs. margin and profit pools."""
    summary = published.read(VENDOR_SUMMARY)
    datasets = {
        "kpi_snapshot": figures.kpi_snapshot(summary),
        "top_spend_vendors": views.top_spend_vendors(summary),
        "top_10_spend_share": figures.concentration(
            summary, ["PurchaseCost"], largest=10
        ),
        "top_inventory_exposure": views.top_inventory_exposure(summary),
        "lead_time_vs_margin": views.lead_time_vs_margin(summary),
        "category_profit_pools": views.category_profit_pools(
            published.read(CATEGORY_SUMMARY)
        ),
    }
    return deliver(datasets, folder)


def export_ranking_review(published: Publication, folder: str) -> Datasets:
    """Export the metric profile, top vendors, cost efficiency, purchase/sales mismatch and weak brand drilldown."""
    summary = published.read(VENDOR_SUMMARY)
    datasets = {
        "metric_profile": figures.metric_profile(summary),
        "top_ranked_vendors": views.top_ranked_vendors(summary),
        "cost_efficiency_matrix": views.cost_efficiency_matrix(summary),
        "purchase_sales_mismatch": views.purchase_sales_mismatch(summary),
        "weak_brand_drilldown": views.weak_brand_drilldown(
            published.read(BRAND_PERFORMANCE), summary
        ),
    }
    return deliver(datasets, folder)


def deliver(datasets: Mapping[str, DataFrame], folder: str) -> Datasets:
    """Write each dataset to `<folder>/<name>.csv`, preserving row order and overwriting existing output."""
    spark = next(iter(datasets.values())).sparkSession

    def write_and_read_back(name: str) -> DataFrame:
        df, path = datasets[name], f"{folder}/{name}.csv"
        write_csv(df, path)
        return read_csv_with_schema(spark, path, df.schema)

    return dict(zip(datasets, run_in_parallel(spark, write_and_read_back, datasets)))


def control_totals(
    datasets: Mapping[str, DataFrame], control_cols: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return the RowCount and ControlTotal (the sum of its control column) of each dataset in `control_cols`."""
    dataset_totals = [
        datasets[name].agg(
            lit(name).alias(label_col),
            count("*").alias("RowCount"),
            exact_sum(column).alias("ControlTotal"),
        )
        for name, column in control_cols.items()
    ]
    return cast_for_output(union_all(dataset_totals))


def _build_overview_panels(summary: DataFrame) -> Datasets:
    panel_measures = {"profit": "AdjustedProfit", "risk": "InventoryAtRisk"}
    return {
        name: views.overview_panel(summary, measure)
        for name, measure in panel_measures.items()
    }
