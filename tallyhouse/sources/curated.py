"""Published names, schemas and sort orders of the six curated tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.columns import sort_order

# Columns are doubles unless listed below.
TEXT_COLUMNS = (
    "VendorName",
    "Description",
    "Classification",
    "PerformanceTier",
    "WatchlistReason",
)
INTEGER_COLUMNS = (
    "VendorCount",
    "BrandCount",
    "CategoryCount",
    "PurchaseLineCount",
    "InvoiceCount",
    "LeadDaySum",
    "LeadDayCount",
    "AvgLeadDaysWeightedSum",
    "AvgLeadDaysWeight",
    "PerformanceRank",
    "RiskScore",
)
# Keys are integers unless the feeds use string IDs.
KEY_COLUMNS = ("VendorNumber", "Brand")


def has_text_ids(rows: DataFrame) -> bool:
    """Return whether the vendor or brand key is a string column."""
    return any(name in KEY_COLUMNS and dtype == "string" for name, dtype in rows.dtypes)


def _column_type(name: str, text_ids: bool) -> DataType:
    if name in TEXT_COLUMNS or (text_ids and name in KEY_COLUMNS):
        return StringType()
    return LongType() if name in INTEGER_COLUMNS + KEY_COLUMNS else DoubleType()


@dataclass(frozen=True)
class CuratedTable:
    """The columns and sort order of a published table. In `order`, a leading minus means descending."""

    name: str
    columns: tuple[str, ...]
    order: tuple[str, ...]

    def schema(self, text_ids: bool = False) -> StructType:
        """Return the declared schema."""
        return StructType(
            [StructField(name, _column_type(name, text_ids)) for name in self.columns]
        )

    @property
    def labels(self) -> tuple[str, ...]:
        """The feed label columns included in this table."""
        return tuple(
            name for name in ("VendorName", "Description") if name in self.columns
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns and cast them to their declared types."""
        schema = self.schema(has_text_ids(rows))
        return rows.selectExpr(
            *[
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in schema
            ]
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to this table's schema and apply its sort order."""
        return self.conform(rows).orderBy(*sort_order(*self.order))


# Published table definitions. Dashboards and spreadsheets depend on these column names and positions.
BRAND_PERFORMANCE = CuratedTable(
    "vendor_brand_performance",
    columns=(
        "VendorNumber",
        "VendorName",
        "Brand",
        "Description",
        "Classification",
        "PurchaseQuantity",
        "SalesQuantity",
        "PurchaseCost",
        "Revenue",
        "GrossProfit",
        "GrossMarginPct",
        "AllocatedFreight",
        "AdjustedProfit",
        "AdjustedMarginPct",
        "ExciseTax",
        "AvgUnitCost",
        "AvgUnitRevenue",
        "ReferencePurchasePrice",
        "ReferenceRetailPrice",
        "VolumeML",
        "AvgLeadDays",
        "StockTurnover",
        "SellThroughRate",
        "SalesToPurchaseRatio",
        "BeginningInventoryUnits",
        "EndingInventoryUnits",
        "InventoryChangeUnits",
        "BeginningInventoryRetailValue",
        "EndingInventoryRetailValue",
        "UnsoldQuantity",
        "InventoryAtRisk",
        "PurchaseLineCount",
        "InvoiceCount",
        "InvoiceValue",
        "LeadDaySum",
        "LeadDayCount",
        "FreightCost",
    ),
    order=("-AdjustedProfit", "-Revenue", "VendorNumber", "Brand", "Classification"),
)

VENDOR_ROLLUP_COLUMNS = (
    "VendorNumber",
    "VendorName",
    "BrandCount",
    "CategoryCount",
    "PurchaseQuantity",
    "SalesQuantity",
    "PurchaseCost",
    "Revenue",
    "GrossProfit",
    "AllocatedFreight",
    "AdjustedProfit",
    "ExciseTax",
    "InventoryAtRisk",
    "UnsoldQuantity",
    "BeginningInventoryUnits",
    "EndingInventoryUnits",
    "InventoryChangeUnits",
    "EndingInventoryRetailValue",
    "PurchaseLineCount",
    "InvoiceCount",
    "AvgLeadDaysWeightedSum",
    "AvgLeadDaysWeight",
    "GrossMarginPct",
    "AdjustedMarginPct",
    "StockTurnover",
    "SellThroughRate",
    "SalesToPurchaseRatio",
    "AvgLeadDays",
)

VENDOR_SUMMARY = CuratedTable(
    "vendor_performance_summary",
    columns=(
        *VENDOR_ROLLUP_COLUMNS,
        "RevenueSharePct",
        "CostSharePct",
        "PerformanceScore",
        "PerformanceRank",
        "PerformanceTier",
    ),
    order=("-PerformanceScore", "-AdjustedProfit", "VendorNumber"),
)

VENDOR_CATEGORIES = CuratedTable(
    "vendor_category_performance",
    columns=(
        "VendorNumber",
        "Classification",
        "VendorName",
        "BrandCount",
        "PurchaseCost",
        "Revenue",
        "GrossProfit",
        "AdjustedProfit",
        "InventoryAtRisk",
        "EndingInventoryUnits",
        "AvgLeadDaysWeightedSum",
        "AvgLeadDaysWeight",
        "GrossMarginPct",
        "AdjustedMarginPct",
        "AvgLeadDays",
    ),
    order=("-AdjustedProfit", "-Revenue", "VendorNumber", "Classification"),
)

CATEGORY_SUMMARY = CuratedTable(
    "category_performance_summary",
    columns=(
        "Classification",
        "VendorCount",
        "BrandCount",
        "PurchaseCost",
        "Revenue",
        "GrossProfit",
        "AdjustedProfit",
        "InventoryAtRisk",
        "GrossMarginPct",
    ),
    order=("-AdjustedProfit", "Classification"),
)

VENDOR_WATCHLIST = CuratedTable(
    "vendor_watchlist",
    columns=(*VENDOR_SUMMARY.columns, "RiskScore", "WatchlistReason"),
    order=("-RiskScore", "-InventoryAtRisk", "AdjustedProfit", "VendorNumber"),
)

TIER_SUMMARY = CuratedTable(
    "vendor_tier_summary",
    columns=(
        "PerformanceTier",
        "VendorCount",
        "Revenue",
        "AdjustedProfit",
        "InventoryAtRisk",
        "EndingInventoryUnits",
        "AveragePerformanceScore",
    ),
    order=("-AveragePerformanceScore", "PerformanceTier"),
)

CURATED_TABLES = (
    BRAND_PERFORMANCE,
    VENDOR_SUMMARY,
    VENDOR_CATEGORIES,
    CATEGORY_SUMMARY,
    VENDOR_WATCHLIST,
    TIER_SUMMARY,
)
