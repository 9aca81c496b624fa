"""Incrementally update stored aggregates from new deliveries without rereading earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans import ledger
from tallyhouse.plans.brands import (
    FeedTotals,
    brand_performance,
    join_totals,
    listed_brands,
    vendor_freight,
)
from tallyhouse.plans.ledger import BRAND_KEY, ORDER_KEY
from tallyhouse.sources.curated import BRAND_PERFORMANCE
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.workspace import materialize


class PurchaseTotalsStore:
    """Purchase totals per vendor, brand and class, merged from numbered batches in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, BRAND_KEY)

    def merge(self, batch_id: int, purchases: DataFrame) -> None:
        """Upsert a batch, inserting new keys and adding to existing totals. Already applied batches are skipped."""
        if self.table.has(batch_id):
            return
        totals = combine_totals([ledger.purchase_entries(purchases)], BRAND_KEY)
        # Put the batch ID first so the lowest batch's labels take precedence regardless of arrival order.
        labels = struct(lit(batch_id).cast("bigint").alias("Batch"), "Labels.*")
        batch_totals = totals.withColumns({"Labels": labels, "BatchCount": lit(1)})
        self.table.add_totals(materialize(batch_totals), batch_id)

    def read(self) -> DataFrame:
        """Return the current totals and the number of batches that contained each key."""
        return ledger.resolve_labels(self.table.read())


class BrandFactStore:
    """Stores the brand fact table and the running totals needed to rebuild its rows.

    Writes are idempotent per delivery and the fact table is written last, so an interrupted `load` or `merge`
    can be completed by retrying it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.traded = StoredTable(spark, f"{folder}/trade_totals", BRAND_KEY)
        self.orders = StoredTable(spark, f"{folder}/invoiced_orders", ORDER_KEY)
        self.listed = StoredTable(spark, f"{folder}/listed_brands", BRAND_KEY)
        self.fact = StoredTable(spark, f"{folder}/{BRAND_PERFORMANCE.name}", BRAND_KEY)

    def load(self, delivery_id: str, feeds: Feeds) -> None:
        """Run a full load from complete feeds. This is the only way to load new price lists and stock counts."""
        totals = {
            self.traded: ledger.trade_totals(feeds.purchases, feeds.retail_sales),
            self.orders: _order_totals(feeds.vendor_invoice),
            self.listed: listed_brands(feeds),
        }
        run_in_parallel(
            self.spark, lambda table: table.replace(totals[table], delivery_id), totals
        )
        audit_columns = {"ChangeKind": lit("inserted"), "Delivery": lit(delivery_id)}
        self.fact.replace(
            self._rebuilt(vendors=None).withColumns(audit_columns), delivery_id
        )

    def merge(
        self,
        delivery_id: str,
        purchases: DataFrame,
        sales: DataFrame,
        invoices: DataFrame,
    ) -> None:
        """Upsert the rows affected by new lines. Already applied deliveries are skipped.

        A purchase or invoice reallocates freight across all of its vendor's rows. A sale affects only its own row.
        """
        if self.fact.has(delivery_id):
            return
        trades = materialize(ledger.trade_totals(purchases, sales))
        orders = materialize(_order_totals(invoices))
        self.traded.add_totals(trades, delivery_id)
        self.orders.add_totals(orders, delivery_id)

        freight_flags = [
            trades.selectExpr(
                "VendorNumber",
                f"int(Labels.Feed = {ledger.PURCHASES}) AS FreightShifts",
            ),
            orders.selectExpr("VendorNumber", "1 AS FreightShifts"),
        ]
        affected_vendors = materialize(combine_totals(freight_flags, ["VendorNumber"]))
        vendors = affected_vendors.select("VendorNumber")
        row_flags = [
            self.fact.read(vendors).selectExpr(*BRAND_KEY, "1 AS Stored"),
            trades.selectExpr(*BRAND_KEY, "1 AS Traded"),
        ]
        rebuilt_rows = lookup(
            self._rebuilt(vendors), combine_totals(row_flags, BRAND_KEY), BRAND_KEY
        )
        change_kind = (
            when(col("Stored") == 0, "inserted")
            .when(col("Traded") > 0, "updated")
            .when(col("FreightShifts") > 0, "reallocated")
        )
        changes = lookup(rebuilt_rows, affected_vendors, ["VendorNumber"]).select(
            *BRAND_PERFORMANCE.columns,
            change_kind.alias("ChangeKind"),
            lit(delivery_id).alias("Delivery"),
        )
        self.fact.write(changes.filter("ChangeKind IS NOT NULL"), delivery_id)

    def read(self) -> DataFrame:
        """Return the brand fact table, with ChangeKind indicating how the latest delivery affected each row."""
        is_latest = col("Delivery") == self.fact.latest_delivery()
        change_kind = when(is_latest, col("ChangeKind")).otherwise("unchanged")
        return self.fact.read().withColumn("ChangeKind", change_kind).drop("Delivery")

    def _rebuilt(self, vendors: DataFrame | None) -> DataFrame:
        trades = self.traded.read(vendors)
        freight = vendor_freight(
            trades, ledger.freight_totals(self.orders.read(vendors))
        )
        joined = join_totals(FeedTotals(trades, self.listed.read(vendors), freight))
        return BRAND_PERFORMANCE.conform(brand_performance(joined))


def _order_totals(invoices: DataFrame) -> DataFrame:
    """Aggregate invoices per order, so an order invoiced again in a later delivery is counted once."""
    return combine_totals([ledger.invoice_entries(invoices)], ORDER_KEY)
