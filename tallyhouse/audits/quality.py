"""Data quality audits of the raw feeds, before any cleaning."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tallyhouse.functions.parsing import to_amount, to_day, trimmed, try_parse_amount
from tallyhouse.operators.copies import summarise_duplicate_groups
from tallyhouse.operators.totals import union_all
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.sources.feeds import DATE_COLUMNS, ID_COLUMNS, NUMBER_COLUMNS

ISSUE_TYPES = ("Missing", "Invalid", "Negative", "Padded")
MISSING, INVALID, NEGATIVE, PADDED = range(len(ISSUE_TYPES))
NO_ISSUE = -1


def profile_feed_quality(feeds: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Count the missing, invalid, negative and whitespace-padded values in each column of the given feeds."""
    return union_all(
        _count_column_issues(feed, df.drop("LineSeq")) for feed, df in feeds
    )


def repeated_lines(feed: str, df: DataFrame, amount_col: str) -> DataFrame:
    """Find groups of duplicate rows, ignoring LineSeq, and the excess dollar amount each group adds."""
    return summarise_duplicate_groups(with_vendor_number(df)).select(
        lit(feed).alias("Feed"),
        "FirstLineSeq",
        "LastLineSeq",
        "VendorNumber",
        "Copies",
        ((col("Copies") - 1) * to_amount(amount_col)).alias("ExcessDollars"),
    )


def _count_column_issues(feed: str, df: DataFrame) -> DataFrame:
    """Count the issues in all columns in a single pass, then explode the counts into one row per column."""

    def build_column_stats(name: str) -> Column:
        issue_code = col(name)
        counts = [
            count_if(issue_code == code).alias(f"{issue}Count")
            for code, issue in enumerate(ISSUE_TYPES)
        ]
        return struct(
            lit(name).alias("ColumnName"), count("*").alias("RowCount"), *counts
        )

    issues = df.select(*[_classify_issue(name).alias(name) for name in df.columns])
    column_stats = issues.agg(
        array(*map(build_column_stats, df.columns)).alias("Columns")
    )
    return column_stats.select(lit(feed).alias("Feed"), inline("Columns"))


def _classify_issue(name: str) -> Column:
    """Return the issue code for each value in the column. A value has at most one issue."""
    if name in ID_COLUMNS:
        return when(col(name).isNull(), MISSING).otherwise(NO_ISSUE)
    parse_issue = when(trimmed(name).isNull(), MISSING).otherwise(INVALID)
    if name in NUMBER_COLUMNS:
        return _issue_when(try_parse_amount(name) < 0, NEGATIVE, if_null=parse_issue)
    if name in DATE_COLUMNS:
        return when(to_day(name).isNull(), parse_issue).otherwise(NO_ISSUE)
    return _issue_when(trimmed(name) != col(name), PADDED, if_null=lit(MISSING))


def _issue_when(condition: Column, issue_code: int, if_null: Column) -> Column:
    return when(~condition, NO_ISSUE).when(condition, issue_code).otherwise(if_null)
