"""The main job: rebuild and publish the six curated tables, and reconcile the published output."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from tallyhouse.concurrency import MAX_CONCURRENT_JOBS
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.jobs.delivery import Delivery
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import combine_totals, union_all
from tallyhouse.plans.measures import totals
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.rules import STANDARD_RULES, Rules
from tallyhouse.sources import curated
from tallyhouse.sources.curated import CURATED_TABLES, CuratedTable
from tallyhouse.sources.feeds import STANDARD_FORMAT, FeedFormat, Feeds
from tallyhouse.sources.publication import ProgressCallback, Publication, publish

log = logging.getLogger(__name__)


def log_table(name: str, path: str) -> None:
    """Log the name and path of a written table."""
    log.info("%s: %s", name, path)


def refresh(
    feeds: Feeds,
    output: str,
    namespace: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    csv: bool = True,
    on_written: ProgressCallback = log_table,
    tables_at_once: int = MAX_CONCURRENT_JOBS,
) -> Publication:
    """Build the six curated tables and `publish` them to `output`, and to a SQL `namespace` if given.

    An interrupted run can be retried without cleanup.
    """
    tables = Portfolio.in_full(feeds, rules).tables()
    return publish(
        tables,
        output,
        namespace,
        csv=csv,
        on_written=on_written,
        tables_at_once=tables_at_once,
    )


def refresh_from_csv(
    spark: SparkSession,
    source: str | Mapping[str, str],
    output: str,
    namespace: str | None = None,
    rules: Rules = STANDARD_RULES,
    feed_format: FeedFormat = STANDARD_FORMAT,
) -> Publication:
    """Run `refresh` on a folder of CSV feeds or a mapping of feed name to path.

    A missing feed, missing column or malformed record fails the job before anything is published.
    """
    return refresh(
        Delivery(spark, source, feed_format).feeds(), output, namespace, rules=rules
    )


def table_totals(publication: Publication) -> DataFrame:
    """Return each published table's size and monetary totals. Totals should match for all but the watchlist."""

    def summarize_table(table: CuratedTable) -> DataFrame:
        df = publication.read(table)
        return df.agg(
            lit(table.name).alias("TableName"),
            count("*").alias("RowCount"),
            lit(len(df.columns)).alias("ColumnCount"),
            *totals("Revenue", "AdjustedProfit", "InventoryAtRisk"),
        )

    return cast_for_output(union_all(map(summarize_table, CURATED_TABLES)))


def vendor_cross_reference(publication: Publication) -> DataFrame:
    """Cross-reference each vendor across the published tables to verify that they belong to the same version."""

    def select_vendor_occurrences(table: CuratedTable, count_col: str) -> DataFrame:
        return publication.read(table).select("VendorNumber", lit(1).alias(count_col))

    counts = combine_totals(
        [
            select_vendor_occurrences(curated.BRAND_PERFORMANCE, "BrandRows"),
            select_vendor_occurrences(curated.VENDOR_CATEGORIES, "CategoryRows"),
            select_vendor_occurrences(curated.VENDOR_WATCHLIST, "WatchlistRows"),
        ],
        ["VendorNumber"],
    )
    vendors = lookup(publication.read(curated.VENDOR_SUMMARY), counts, ["VendorNumber"])
    # Safe to broadcast: there are only four tiers.
    tiers = broadcast(
        publication.read(curated.TIER_SUMMARY).select("PerformanceTier", "VendorCount")
    )
    return lookup(vendors, tiers, ["PerformanceTier"]).selectExpr(
        "VendorNumber",
        "InventoryAtRisk",
        "PerformanceScore",
        "PerformanceTier",
        "BrandRows",
        "CategoryRows",
        "WatchlistRows > 0 AS OnWatchlist",
        "VendorCount AS TierVendorCount",
    )
