"""Rebalance each brand's stock across stores in proportion to sales.

A store's target stock is the brand's closing stock prorated by its share of the brand's sales. Stores send their
surplus or receive their deficit in whole units. Sources and destinations are each sorted largest first and assigned
consecutive intervals by cumulative units. Each overlap between a source and a destination interval is a transfer.
This produces fewer transfers than there are stores and avoids a cross join of each brand's stores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.functions.arithmetic import PRORATED_TYPE, prorate
from tallyhouse.functions.parsing import to_amount
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.totals import combine_totals
from tallyhouse.plans.ledger import STORE_BRAND_KEY
from tallyhouse.workspace import materialize


def plan_transfers(sales: DataFrame, closing: DataFrame) -> DataFrame:
    """Return the Units to transfer per Brand, FromStore and ToStore. Brands with no sales are not transferred."""
    measures = {"Place": lit(1), "Through": col("Units")}
    ranked = with_running_totals(
        _imbalances(sales, closing), ["-Units", "Store"], measures, ["Brand", "Gives"]
    )
    stores = materialize(ranked.withColumn("After", col("Through") - col("Units")))

    # Every overlap begins at a source or destination interval's start. Running counts of both identify the pair.
    is_source = col("Gives")
    counters = {
        "GiverPlace": is_source.cast("int"),
        "TakerPlace": (~is_source).cast("int"),
    }
    pairs = with_running_totals(
        stores.select("Brand", "After", "Gives"),
        ["After", "Gives"],
        counters,
        ["Brand"],
    )
    for side, side_df in {
        "Giver": stores.filter(is_source),
        "Taker": stores.filter(~is_source),
    }.items():
        intervals = side_df.selectExpr(
            "Brand", f"Place AS {side}Place", f"struct(Store, After, Through) AS {side}"
        )
        pairs = lookup(pairs, intervals, ["Brand", f"{side}Place"], "inner")

    overlap = "least(Giver.Through, Taker.Through) - greatest(Giver.After, Taker.After) AS Units"
    transfers = pairs.selectExpr(
        "Brand", "Giver.Store AS FromStore", "Taker.Store AS ToStore", overlap
    )
    return transfers.filter("Units > 0")


def _imbalances(sales: DataFrame, closing: DataFrame) -> DataFrame:
    """Return store-brand pairs at least one unit off their target stock. Negative stock or sales count as zero."""
    inputs = [
        sales.select(*STORE_BRAND_KEY, to_amount("SalesQuantity").alias("Sold")),
        closing.select(*STORE_BRAND_KEY, to_amount("onHand").alias("Stock")),
    ]
    clamped = {name: greatest(name, lit(0)) for name in ("Sold", "Stock")}
    positions = materialize(
        combine_totals(inputs, STORE_BRAND_KEY)
        .dropna(subset=STORE_BRAND_KEY)
        .withColumns(clamped)
    )
    brand_totals = positions.groupBy("Brand").agg(
        F.sum("Sold").alias("BrandSold"), F.sum("Stock").alias("BrandStock")
    )
    excess = col("Stock").cast(PRORATED_TYPE) - prorate(
        "BrandStock", "Sold", "BrandSold"
    )
    return (
        lookup(
            positions,
            brand_totals.filter("BrandSold > 0 AND BrandStock > 0"),
            ["Brand"],
            "inner",
        )
        .withColumn("Excess", excess.cast("bigint"))
        .filter("Excess != 0")
        .selectExpr("Brand", "Store", "Excess > 0 AS Gives", "abs(Excess) AS Units")
    )
