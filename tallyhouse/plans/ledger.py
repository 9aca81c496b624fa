"""Aggregate the raw feeds into totals.

Each feed is first normalized into *entries*: rows with a key, additive measures and a `Labels` struct
that sorts by label precedence. `combine_totals` merges entries across feeds, batches or months,
so batch, incremental and streaming jobs share these definitions.

Names and descriptions are the widest columns of a feed, so callers specify which `labels` they need.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.functions.parsing import to_amount, to_class, to_label
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans.cleaning import coerce_numbers, with_lead_days, with_vendor_number

BRAND_KEY = ("VendorNumber", "Brand", "Classification")
ORDER_KEY = ("VendorNumber", "PONumber")
STOCK_KEY = ("Brand", "Description")
STORE_BRAND_KEY = ("Store", "Brand")

ALL_LABELS = ("VendorName", "Description")
NAME_ONLY = ("VendorName",)
NO_LABELS = ()

# Label precedence, highest first, for keys that appear in multiple feeds.
PURCHASES, SALES, PRICE_LIST, INVOICES = range(4)

PURCHASE_MEASURES = (
    "PurchaseQuantity",
    "PurchaseCost",
    "PurchaseLineCount",
    "LeadDaySum",
    "LeadDayCount",
)
SALES_MEASURES = ("SalesQuantity", "Revenue", "ExciseTax")
PRICE_MEASURES = ("ReferenceRetailPrice", "ReferencePurchasePrice", "VolumeML")
FREIGHT_MEASURES = ("FreightCost", "InvoiceValue", "InvoiceCount")
STOCK_MEASURES = (
    "BeginningInventoryUnits",
    "BeginningInventoryRetailValue",
    "EndingInventoryUnits",
    "EndingInventoryRetailValue",
)


def brand_key() -> list[Column]:
    """Return the brand key columns: vendor, brand and cleaned class."""
    return [
        col("VendorNumber"),
        col("Brand"),
        to_class("Classification").alias("Classification"),
    ]


def line_labels(feed_priority: int, labels: Sequence[str]) -> Column:
    """Build a row's `Labels` struct, which sorts by feed priority and then line sequence."""
    return struct(lit(feed_priority).alias("Feed"), "LineSeq", *labels).alias("Labels")


def purchase_measures(
    parse_amount: Callable[[str], Column] = to_amount,
) -> dict[str, Column]:
    """Return additive measures for `with_lead_days` output. PurchaseLineCount counts lines with an order number."""
    return {
        "PurchaseQuantity": parse_amount("Quantity"),
        "PurchaseCost": parse_amount("Dollars"),
        "PurchaseLineCount": col("PONumber").isNotNull().cast("bigint"),
        "LeadDaySum": col("LeadDays"),
        "LeadDayCount": col("LeadDayCount"),
    }


def sales_measures(
    parse_amount: Callable[[str], Column] = to_amount,
) -> dict[str, Column]:
    """Return additive measures for sales lines."""
    return {
        "SalesQuantity": parse_amount("SalesQuantity"),
        "Revenue": parse_amount("SalesDollars"),
        "ExciseTax": parse_amount("ExciseTax"),
        "SalesLineCount": lit(1),
    }


def purchase_entries(
    df: DataFrame, labels: Sequence[str] = ALL_LABELS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert purchase lines to entries keyed by vendor, brand and class."""
    return _brand_entries(
        with_lead_days(df), PURCHASES, purchase_measures(), labels, group_cols
    )


def sales_entries(
    df: DataFrame, labels: Sequence[str] = ALL_LABELS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert sales lines to entries keyed by vendor, brand and class."""
    return _brand_entries(
        with_vendor_number(df), SALES, sales_measures(), labels, group_cols
    )


def invoice_entries(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Convert invoices to entries keyed by vendor and order."""
    return df.select(
        *group_cols,
        *ORDER_KEY,
        line_labels(INVOICES, NAME_ONLY),
        to_amount("Freight").alias("FreightCost"),
        to_amount("Dollars").alias("InvoiceValue"),
    )


def stock_entries(df: DataFrame, prefix: str) -> DataFrame:
    """Convert an inventory snapshot to entries keyed by brand and description. `prefix` is Beginning or Ending."""
    return coerce_numbers(df).select(
        "Brand",
        to_label("Description").alias("Description"),
        col("onHand").alias(f"{prefix}InventoryUnits"),
        (col("onHand") * col("Price")).alias(f"{prefix}InventoryRetailValue"),
    )


def purchase_totals(purchases_df: DataFrame) -> DataFrame:
    """Sum quantity, cost, line count and lead time per vendor, brand and class."""
    return resolve_labels(combine_totals([purchase_entries(purchases_df)], BRAND_KEY))


def sales_totals(sales_df: DataFrame) -> DataFrame:
    """Sum units, revenue and excise tax per vendor, brand and class."""
    return resolve_labels(combine_totals([sales_entries(sales_df)], BRAND_KEY)).drop(
        "SalesLineCount"
    )


def trade_totals(
    purchases_df: DataFrame,
    sales_df: DataFrame,
    labels: Sequence[str] = ALL_LABELS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate purchases and sales for every vendor, brand and class in either feed. Labels are left unresolved."""
    entry_dfs = [
        purchase_entries(purchases_df, labels, group_cols),
        sales_entries(sales_df, labels, group_cols),
    ]
    return combine_totals(entry_dfs, [*group_cols, *BRAND_KEY])


def price_totals(prices_df: DataFrame, labels: Sequence[str] = ALL_LABELS) -> DataFrame:
    """Aggregate the price list per vendor, brand and class. Means are stored as sums and a count to stay exact."""
    measures = {
        "ListRetailSum": to_amount("Price"),
        "ListCostSum": to_amount("PurchasePrice"),
        "ListVolumeSum": to_amount("Volume"),
        "ListEntries": lit(1),
    }
    return resolve_labels(
        combine_totals(
            [_brand_entries(prices_df, PRICE_LIST, measures, labels)], BRAND_KEY
        )
    )


def list_prices() -> dict[str, Column]:
    """Return the means from `price_totals`, or 0 for unlisted brands. Unparseable values count as 0 in the mean."""
    return {
        "ReferenceRetailPrice": ratio("ListRetailSum", "ListEntries"),
        "ReferencePurchasePrice": ratio("ListCostSum", "ListEntries"),
        "VolumeML": ratio("ListVolumeSum", "ListEntries"),
    }


def reference_prices(prices_df: DataFrame) -> DataFrame:
    """Compute mean retail price, purchase price and volume per vendor, brand and class."""
    return (
        price_totals(prices_df)
        .withColumns(list_prices())
        .select(*BRAND_KEY, *ALL_LABELS, *PRICE_MEASURES)
    )


def freight_totals(entries_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate `invoice_entries` into freight, invoice value and distinct order count per vendor."""
    totals_df = entries_df.groupBy(*group_cols, "VendorNumber").agg(
        F.min("Labels").alias("Labels"),
        F.sum("FreightCost").alias("FreightCost"),
        F.sum("InvoiceValue").alias("InvoiceValue"),
        count_distinct("PONumber").alias("InvoiceCount"),
    )
    return resolve_labels(totals_df)


def inventory_snapshots(beginning_df: DataFrame, ending_df: DataFrame) -> DataFrame:
    """Sum beginning and ending inventory units and retail value per brand and description."""
    return combine_totals(
        [stock_entries(beginning_df, "Beginning"), stock_entries(ending_df, "Ending")],
        STOCK_KEY,
    )


def resolve_labels(totals_df: DataFrame) -> DataFrame:
    """Flatten the `Labels` struct, if present, into cleaned label columns."""
    columns = totals_df.columns
    if "Labels" in columns:
        index = columns.index("Labels")
        fields = totals_df.schema["Labels"].dataType.names
        columns[index : index + 1] = [
            to_label(f"Labels.{name}").alias(name)
            for name in ALL_LABELS
            if name in fields
        ]
    return totals_df.select(*columns)


def _brand_entries(
    df: DataFrame,
    feed_priority: int,
    measures: Mapping[str, Column],
    labels: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    entries_df = df.withColumns(dict(measures))
    key_cols = [*group_cols, *brand_key()]
    if not labels:
        return entries_df.select(*key_cols, *measures)
    # Selecting the earliest label forces a sort aggregation. Pre-aggregating by the raw label values
    # uses a hash aggregation and leaves few rows to sort. A streaming query may aggregate only once.
    if not entries_df.isStreaming:
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        entries_df = entries_df.groupBy(*group_cols, *BRAND_KEY, *labels).agg(
            F.min("LineSeq").alias("LineSeq"), *sum_exprs
        )
    return entries_df.select(*key_cols, line_labels(feed_priority, labels), *measures)
