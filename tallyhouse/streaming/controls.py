"""Streaming payment controls that detect overpriced purchases, uninvoiced goods and duplicate invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.arithmetic import safe_divide, to_fixed_point
from tallyhouse.functions.columns import cast_for_output
from tallyhouse.functions.parsing import to_day
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.totals import union_all
from tallyhouse.plans.cleaning import coerce_numbers
from tallyhouse.plans.ledger import BRAND_KEY, NO_LABELS, ORDER_KEY, price_totals
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sourcing.prices import with_list_cost
from tallyhouse.streaming.sinks import start_parquet_append, start_foreach_batch
from tallyhouse.workspace import materialize

ALERT_SCHEMA = (
    "LineSeq bigint, VendorNumber bigint, Brand bigint, PONumber bigint, "
    "UnitCost double, ReferencePurchasePrice double, ExcessDollars double"
)
INVOICE_DEDUP_KEY = [*ORDER_KEY, "Dollars"]


def start_overprice_alerts(
    purchases: DataFrame,
    prices: DataFrame,
    folder: str,
    tolerance_pct: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit an alert for each line whose unit cost exceeds its static list price by more than `tolerance_pct`."""
    list_prices = materialize(
        price_totals(prices, NO_LABELS).select(*BRAND_KEY, "ListCostSum", "ListEntries")
    )
    lines = with_list_cost(purchases, list_prices)
    # Both unit prices are ratios, so cross-multiply to compare them without rounding error.
    paid = to_fixed_point("Dollars") * col("ListEntries") * 100
    threshold = to_fixed_point("Quantity") * col("ListCostSum") * (100 + tolerance_pct)
    alerts = lines.filter(
        (col("Quantity") > 0) & (col("ListCostSum") > 0) & (paid > threshold)
    ).select(
        "LineSeq",
        "VendorNumber",
        "Brand",
        "PONumber",
        safe_divide("Dollars", "Quantity").alias("UnitCost"),
        safe_divide("ListCostSum", "ListEntries").alias("ReferencePurchasePrice"),
        (col("Dollars") - col("ListCost")).alias("ExcessDollars"),
    )
    return start_parquet_append(cast_for_output(alerts), folder, "alerts", interval)


def read_overprice_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts emitted so far, one per overpriced line."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts")


def start_invoice_match(
    purchases: DataFrame,
    invoices: DataFrame,
    folder: str,
    max_days: int = 60,
    interval: str | None = None,
) -> StreamingQuery:
    """Match purchase lines to invoices for the same order dated within `max_days` of the receiving date.

    Either side can arrive arbitrarily late, so both are stored in tables partitioned by month, not in streaming state.
    Each micro-batch reads only the partitions it could match, and AQE handles skew from large blanket orders.
    """
    line_table, invoice_table, match_table = _match_tables(
        purchases.sparkSession, folder
    )

    def tag_stream(df: DataFrame, date_col: str, is_invoice: bool) -> DataFrame:
        tagged = df.select(
            "LineSeq",
            *ORDER_KEY,
            to_day(date_col).alias("Day"),
            lit(is_invoice).alias("IsBill"),
        )
        return tagged.withColumn("Month", trunc("Day", "month"))

    def match(lines_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
        candidates = (
            lines_df.alias("line")
            .join(invoices_df.alias("bill"), list(ORDER_KEY))
            .selectExpr(
                "line.LineSeq AS PurchaseLineSeq",
                "bill.LineSeq AS InvoiceLineSeq",
                *ORDER_KEY,
                "bigint(datediff(bill.Day, line.Day)) AS DaysToInvoice",
            )
        )
        return candidates.filter(F.abs("DaysToInvoice") <= max_days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn("Batch", lit(batch_id).cast("bigint"))
        new_lines = df.filter("NOT IsBill").drop("IsBill")
        new_invoices = df.filter("IsBill").drop("IsBill").dropna()
        line_table.write(new_lines, batch_id)
        invoice_table.write(new_invoices, batch_id)
        prior_lines = filter_nearby_months(
            line_table.read(), new_invoices, max_days
        ).filter(col("Batch") < batch_id)
        all_invoices = filter_nearby_months(invoice_table.read(), new_lines, max_days)
        match_table.write(
            union_all(
                [match(new_lines, all_invoices), match(prior_lines, new_invoices)]
            ),
            batch_id,
        )

    streams = [
        tag_stream(purchases, "ReceivingDate", False),
        tag_stream(invoices, "InvoiceDate", True),
    ]
    return start_foreach_batch(union_all(streams), folder, process_batch, interval)


def filter_nearby_months(
    stored_df: DataFrame, batch_df: DataFrame, days: int
) -> DataFrame:
    """Filter `stored_df` to months within `days` of any Day in `batch_df`. The month list is small enough to collect."""
    span = sequence(
        trunc(date_sub("Day", days), "month"),
        date_add("Day", days),
        expr("INTERVAL 1 MONTH"),
    )
    months = (
        batch_df.select("Day")
        .distinct()
        .select(explode(span).alias("Month"))
        .select(unix_date("Month"))
    )
    return stored_df.filter(
        unix_date("Month").isin([month for (month,) in months.distinct().collect()])
    )


def read_invoice_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches so far, plus one row with a null invoice for each unmatched purchase line."""
    line_table, _, match_table = _match_tables(spark, folder)
    # Matches are committed last, so exclude lines from any later batch, which have not been matched yet.
    lines = line_table.read().filter(col("Batch") <= int(match_table.latest_delivery()))
    matches = match_table.read()
    unmatched = lines.selectExpr("LineSeq AS PurchaseLineSeq", *ORDER_KEY).join(
        matches, "PurchaseLineSeq", "left_anti"
    )
    return union_all([matches, unmatched])


def start_invoice_screening(
    invoices: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Quarantine duplicate invoices: those with the same vendor, order and non-zero amount as an earlier one.

    Invoices must arrive in LineSeq order across micro-batches. State holds one small row per deduplication key.
    """
    lines = coerce_numbers(invoices)
    has_key = expr("VendorNumber IS NOT NULL AND PONumber IS NOT NULL AND Dollars != 0")
    key_counts = (
        lines.filter(has_key)
        .groupBy(*INVOICE_DEDUP_KEY)
        .agg(count("*").alias("Copies"), F.min("LineSeq").alias("EarliestLineSeq"))
    )
    held_table, passed_table = _screening_tables(invoices.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each key's count row sorts first and includes this batch, so new invoices are numbered down from it,
        # newest first. Running totals scale even to a skewed key with too many duplicates to sort in one task.
        increments = {
            "CopyNumber": coalesce(col("Copies") + 1, lit(-1)),
            "FirstLineSeq": coalesce("EarliestLineSeq", lit(0)),
        }
        numbered = with_running_totals(
            batch_df.filter(has_key),
            ["Copies", "-LineSeq"],
            increments,
            INVOICE_DEDUP_KEY,
        )
        new_invoices = numbered.filter("Copies IS NULL").select(
            *lines.columns, "FirstLineSeq", "CopyNumber"
        )
        passed = union_all(
            [new_invoices.filter("CopyNumber = 1"), batch_df.filter(~has_key)]
        )
        held_table.write(new_invoices.filter("CopyNumber > 1"), batch_id)
        passed_table.write(passed.select(*lines.columns), batch_id)

    return start_foreach_batch(
        union_all([key_counts, lines]), folder, process_batch, interval
    )


def read_held_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined duplicates, each with the original invoice's LineSeq and its own occurrence number."""
    duplicates = _screening_tables(spark, folder)[0].read()
    return duplicates.select(
        "LineSeq", *INVOICE_DEDUP_KEY, "Freight", "FirstLineSeq", "CopyNumber"
    )


def read_passed_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invoices cleared for payment."""
    return _screening_tables(spark, folder)[1].read()


def _screening_tables(
    spark: SparkSession, folder: str
) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, f"{folder}/held"), StoredTable(spark, f"{folder}/passed")


def _match_tables(
    spark: SparkSession, folder: str
) -> tuple[StoredTable, StoredTable, StoredTable]:
    lines, invoices = (
        StoredTable(spark, f"{folder}/{name}", partition_by=["Month"])
        for name in ("lines", "invoices")
    )
    return lines, invoices, StoredTable(spark, f"{folder}/matches")
