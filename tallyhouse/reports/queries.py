"""Reports, KPIs and chart datasets, each computed from a folder of Parquet feeds.

Every call starts from the raw feeds and builds only the stages it needs. To run several reports,
publish the curated tables once and use the jobs in `packs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.parsing import to_amount
from tallyhouse.operators.totals import combine_totals, union_all
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.plans.ledger import NAME_ONLY, NO_LABELS
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.plans.rollups import with_portfolio_shares
from tallyhouse.reports import figures, packs, views
from tallyhouse.sources.curated import (
    BRAND_PERFORMANCE,
    CATEGORY_SUMMARY,
    VENDOR_SUMMARY,
    CuratedTable,
)
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.publication import Publication, publish
from tallyhouse.workspace import materialize, scratch_folder


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the vendor summary and compute the six dashboard KPIs from it."""
    return figures.portfolio_kpis(
        _publish(spark, folder, VENDOR_SUMMARY).read(VENDOR_SUMMARY)
    )


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the vendor summary, export both overview panels from it, and return their rows."""
    published = _publish(spark, folder, VENDOR_SUMMARY)
    panels = packs.export_dashboard(published, f"{published.folder}/dashboard")
    return union_all(
        df.select(lit(name).alias("Panel"), "*") for name, df in panels.items()
    )


def portfolio_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the required tables, export the portfolio review from that version, and return its control totals."""
    published = _publish(spark, folder, VENDOR_SUMMARY, CATEGORY_SUMMARY)
    datasets = packs.export_portfolio_review(published, f"{published.folder}/review")
    control_cols = {
        "kpi_snapshot": "Value",
        "top_spend_vendors": "PurchaseCost",
        "top_inventory_exposure": "InventoryAtRisk",
        "lead_time_vs_margin": "AvgLeadDays",
        "category_profit_pools": "AdjustedProfit",
    }
    # Report the share without aggregating it, so it stays null when there is no spend.
    spend_share = datasets["top_10_spend_share"].selectExpr(
        "'top_10_spend_share' AS Dataset", "1L AS RowCount", "SharePct AS ControlTotal"
    )
    return packs.control_totals(datasets, control_cols, "Dataset").unionByName(
        spend_share
    )


def ranking_deep_dive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the required tables, export the ranking review from that version, and return its control totals."""
    published = _publish(spark, folder, VENDOR_SUMMARY, BRAND_PERFORMANCE)
    datasets = packs.export_ranking_review(published, f"{published.folder}/review")
    control_cols = {
        "metric_profile": "Mean",
        "top_ranked_vendors": "PerformanceScore",
        "cost_efficiency_matrix": "Revenue",
        "purchase_sales_mismatch": "InventoryAtRisk",
        "weak_brand_drilldown": "AdjustedProfit",
    }
    return packs.control_totals(datasets, control_cols, "Dataset")


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return six portfolio KPIs as (Metric, Value) rows."""
    return figures.kpi_snapshot(Portfolio.from_parquet(spark, folder, NO_LABELS).rollup)


def portfolio_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory exposure, loss-making vendor count and cash freed by cutting inventory at risk by 10%."""
    return figures.portfolio_exposure(
        Portfolio.from_parquet(spark, folder, NO_LABELS).rollup
    )


def vendor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shares of spend and of revenue held by the top 10 vendors for each measure."""
    purchases = read_feed(spark, folder, "purchases")
    sales = with_vendor_number(read_feed(spark, folder, "retail_sales"))
    amount_dfs = [
        purchases.select("VendorNumber", to_amount("Dollars").alias("PurchaseCost")),
        sales.select("VendorNumber", to_amount("SalesDollars").alias("Revenue")),
    ]
    return figures.concentration(
        materialize(combine_totals(amount_dfs, ["VendorNumber"]))
    )


def metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for the score and its main input metrics across vendors."""
    return figures.metric_profile(
        Portfolio.from_parquet(spark, folder, NO_LABELS).scored
    )


def top_spend_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 vendors by procurement spend."""
    return views.top_spend_vendors(
        Portfolio.from_parquet(spark, folder, NAME_ONLY).scored
    )


def top_inventory_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 12 vendors by inventory at risk."""
    return views.top_inventory_exposure(
        Portfolio.from_parquet(spark, folder, NAME_ONLY).scored
    )


def top_ranked_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 vendors by score, with the underlying metrics."""
    return views.top_ranked_vendors(
        Portfolio.from_parquet(spark, folder, NAME_ONLY).ranked
    )


def purchase_sales_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 vendors whose purchases most exceed sales, ranked by inventory at risk."""
    return views.purchase_sales_mismatch(
        Portfolio.from_parquet(spark, folder, NAME_ONLY).scored
    )


def lead_time_vs_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's lead time and margin, with revenue and tier."""
    return views.lead_time_vs_margin(
        Portfolio.from_parquet(spark, folder, NO_LABELS).scored
    )


def category_profit_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and adjusted profit per product class, most profitable first."""
    categories = Portfolio.from_parquet(spark, folder, NO_LABELS).table(
        CATEGORY_SUMMARY
    )
    return views.category_profit_pools(categories)


def cost_efficiency_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's spend share and margin alongside the portfolio medians."""
    return views.cost_efficiency_matrix(
        Portfolio.from_parquet(spark, folder, NO_LABELS).scored
    )


def vendor_action_playbook(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the recommended actions for each vendor: protect, renegotiate or reduce exposure."""
    return views.action_playbook(
        Portfolio.from_parquet(spark, folder, NAME_ONLY).scored
    )


def weak_vendor_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return all brand rows of the five least profitable vendors, for a full assortment review."""
    portfolio = Portfolio.from_parquet(spark, folder, NAME_ONLY).materialized()
    return views.weak_vendor_brands(portfolio.brands, portfolio.scored)


def weak_brand_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 brand rows of the five least profitable vendors."""
    portfolio = Portfolio.from_parquet(spark, folder, NAME_ONLY).materialized()
    return views.weak_brand_drilldown(portfolio.brands, portfolio.scored)


def _materialize_vendor_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize only the rollup's financial columns, so column pruning skips inventory and lead times."""
    financial_cols = ["PurchaseCost", "Revenue", "AdjustedProfit", "AdjustedMarginPct"]
    rollup = Portfolio.from_parquet(spark, folder, NAME_ONLY).rollup
    return materialize(rollup.select("VendorNumber", "VendorName", *financial_cols))


def _publish(
    spark: SparkSession, folder: str, *table_specs: CuratedTable
) -> Publication:
    labels = max((spec.labels for spec in table_specs), key=len)
    tables = Portfolio.from_parquet(spark, folder, labels).tables(table_specs)
    return publish(tables, scratch_folder(spark, "published"), csv=False)
