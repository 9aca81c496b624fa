"""Group directly or transitively linked vendors using connected components."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
)

from tallyhouse.functions.parsing import UNKNOWN, WHITE_SPACE, to_amount, to_label
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.totals import combine_totals, union_all
from tallyhouse.plans.cleaning import with_vendor_number
from tallyhouse.workspace import materialize


def shared_brand_groups(supply_feeds: Iterable[DataFrame]) -> DataFrame:
    """Group vendors that supply the same brands in any of the given feeds, so competitors are reviewed together.

    GroupId is the group's lowest vendor number.
    """
    vendor_brands = (
        union_all(feed.select("VendorNumber", "Brand") for feed in supply_feeds)
        .dropna()
        .distinct()
    )
    edges = _with_min_vendor(vendor_brands, "Brand")
    vendors = edges.groupBy("VendorNumber").agg(
        count_if(col("Holders") > 1).alias("SharedBrands"),
        # Each brand belongs to exactly one group, so count it once, under its lowest vendor number.
        count_if(col("FirstHolder") == col("VendorNumber")).alias("FirstHeld"),
    )
    vendor_groups = _assign_vendor_groups(vendors, edges, "GroupId")
    group_totals = vendor_groups.groupBy("GroupId").agg(
        count("*").alias("GroupVendors"), F.sum("FirstHeld").alias("GroupBrands")
    )
    return lookup(vendor_groups, group_totals, ["GroupId"]).select(
        "VendorNumber", "GroupId", "GroupVendors", "GroupBrands", "SharedBrands"
    )


def resolve_supplier_identities(
    purchases: DataFrame, other_feeds: Iterable[DataFrame]
) -> DataFrame:
    """Resolve vendor numbers that share a name in any feed to a single supplier, and sum each supplier's spend.

    Names are matched after normalising case and whitespace. SupplierId is the supplier's lowest vendor number.
    """
    name_key = ["VendorNumber", "VendorName"]
    feeds = [purchases.select(*name_key, to_amount("Dollars").alias("PurchaseCost"))]
    feeds += [with_vendor_number(feed).select(*name_key) for feed in other_feeds]
    # Aggregate first so that names are normalised once per distinct spelling, not once per row.
    name_variants = combine_totals(feeds, name_key).filter("VendorNumber IS NOT NULL")
    clean_name = lower(regexp_replace(to_label("VendorName"), f"[{WHITE_SPACE}]+", " "))
    normalised = name_variants.withColumn(
        "VendorName", nullif(clean_name, lit(UNKNOWN.lower()))
    )
    edges = _with_min_vendor(combine_totals([normalised], name_key), "VendorName")

    vendors = edges.groupBy("VendorNumber").agg(
        count("VendorName").alias("NameCount"),
        F.sum("PurchaseCost").alias("PurchaseCost"),
    )
    vendor_groups = _assign_vendor_groups(
        vendors, edges.filter("VendorName IS NOT NULL"), "SupplierId"
    )
    supplier_totals = vendor_groups.groupBy("SupplierId").agg(
        count("*").alias("SupplierVendors"),
        F.sum("PurchaseCost").alias("SupplierPurchaseCost"),
    )
    return lookup(vendor_groups, supplier_totals, ["SupplierId"]).select(
        "VendorNumber",
        "SupplierId",
        "SupplierVendors",
        "NameCount",
        "SupplierPurchaseCost",
    )


def _with_min_vendor(pairs: DataFrame, join_key: str) -> DataFrame:
    """Add each key's vendor count (Holders) and lowest vendor number (FirstHolder) to distinct vendor-key pairs."""
    pairs = materialize(pairs)
    key_stats = pairs.groupBy(join_key).agg(
        F.min("VendorNumber").alias("FirstHolder"), count("*").alias("Holders")
    )
    return lookup(pairs, key_stats, [join_key])


def _assign_vendor_groups(
    vendors: DataFrame, edges: DataFrame, group_col: str
) -> DataFrame:
    endpoints = edges.select("VendorNumber", "FirstHolder")
    return materialize(with_component(vendors, "VendorNumber", endpoints, group_col))
