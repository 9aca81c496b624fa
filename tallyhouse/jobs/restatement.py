"""Withdraw incorrectly loaded lines, publish the restated tables, and report the changes per vendor."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.jobs.refresh import refresh
from tallyhouse.operators.copies import find_duplicates
from tallyhouse.operators.joins import lookup, lookup_totals
from tallyhouse.operators.totals import union_all
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.rules import STANDARD_RULES, Rules
from tallyhouse.sources.curated import VENDOR_SUMMARY, VENDOR_WATCHLIST
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.publication import Publication

COMPARISON_COLUMNS = (
    "AdjustedProfit",
    "InventoryAtRisk",
    "PerformanceScore",
    "PerformanceTier",
    "OnWatchlist",
)


def find_suspect_lines(feeds: Feeds) -> DataFrame:
    """Return the Feed and LineSeq of lines that were likely loaded in error.

    These are duplicate purchases and invoices after the first occurrence, and purchases and sales with a null vendor.
    Identical sales can be legitimate, so they are not flagged. A line that fails both checks is listed twice.
    """
    suspect_lines = [
        ("purchases", find_duplicates(feeds.purchases)),
        ("vendor_invoice", find_duplicates(feeds.vendor_invoice)),
        ("purchases", feeds.purchases.filter("VendorNumber IS NULL")),
        ("retail_sales", feeds.retail_sales.filter("VendorNo IS NULL")),
    ]
    return union_all(
        df.select(lit(feed).alias("Feed"), "LineSeq") for feed, df in suspect_lines
    )


def restate(
    feeds: Feeds,
    withdrawn: DataFrame,
    output: str,
    namespace: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> Publication:
    """Publish a new version of the six tables to `output` without the `withdrawn` lines. Old versions stay readable.

    `withdrawn` is any DataFrame with Feed and LineSeq columns. Duplicate and unmatched entries are ignored.
    """
    return refresh(
        replace(feeds, **_join_withdrawn_lines(feeds, withdrawn, "anti")),
        output,
        namespace,
        rules=rules,
    )


def vendor_changes(
    previous: Publication, restated: Publication, feeds: Feeds, withdrawn: DataFrame
) -> DataFrame:
    """Return WithdrawnLines and Old/New metrics per vendor in `previous`. New metrics are null for removed vendors."""
    matched_dfs = _join_withdrawn_lines(feeds, withdrawn, "semi").values()
    lines = union_all(
        with_vendor_number(df).select("VendorNumber") for df in matched_dfs
    )
    counts = lines.groupBy("VendorNumber").agg(count("*").alias("WithdrawnLines"))
    comparison = lookup(
        _figures(previous, "Old"), _figures(restated, "New"), ["VendorNumber"]
    )
    metric_columns = [
        prefix + name for name in COMPARISON_COLUMNS for prefix in ("Old", "New")
    ]
    return lookup_totals(comparison, counts, ["VendorNumber"]).select(
        "VendorNumber", "WithdrawnLines", *metric_columns
    )


def _join_withdrawn_lines(
    feeds: Feeds, withdrawn: DataFrame, how: str
) -> dict[str, DataFrame]:
    """Keep (`semi`) or exclude (`anti`) the withdrawn lines in each feed that has a LineSeq column."""
    return {
        feed: df.join(withdrawn.filter(col("Feed") == feed), "LineSeq", how)
        for feed, df in feeds.items()
        if "LineSeq" in df.columns
    }


def _figures(publication: Publication, prefix: str) -> DataFrame:
    watchlist = publication.read(VENDOR_WATCHLIST).select("VendorNumber", "RiskScore")
    vendors = lookup(publication.read(VENDOR_SUMMARY), watchlist, ["VendorNumber"])
    flagged = vendors.withColumn("OnWatchlist", col("RiskScore").isNotNull())
    return flagged.select(
        "VendorNumber", *[col(name).alias(prefix + name) for name in COMPARISON_COLUMNS]
    )
