"""Predict the product class of price-list entries with naive Bayes.

Brands are hashed into cross-validation folds. The model consists only of per-class feature counts, so
subtracting a fold's counts gives exactly the model trained without it, which then scores that fold. A single
pass yields out-of-fold predictions with no leakage from a brand's own labels, and a valid held-out accuracy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    try_divide,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.functions.parsing import MISSING_MARKERS, WHITE_SPACE, to_class
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.cleaning import coerce_numbers
from tallyhouse.workspace import materialize

# Target classes: spirits and wine.
FIRST_CLASS, SECOND_CLASS = CLASSES = ("1", "2")
# A constant feature present on every entry, so its counts give the class prior.
PRIOR = "#all"
FOLDS = 10


def predict_classes(prices: DataFrame) -> DataFrame:
    """Return each entry's cleaned Classification, its PredictedClass and the probability of the second class."""
    entries = coerce_numbers(prices).withColumn(
        "Classification", to_class("Classification")
    )
    entry_cols = ["LineSeq", "Brand", "Classification"]
    fold = pmod(xxhash64("Brand"), lit(FOLDS))
    features = entries.select(
        *entry_cols, fold.alias("Fold"), explode(_features()).alias("Feature")
    )

    # Each feature seen in other folds contributes the difference between its log-odds and the prior log-odds.
    prior = coalesce(F.max(when(col("Feature") == PRIOR, col("LogOdds"))), lit(0.0))
    logit = exact_sum("LogOdds").cast("double") - (count("LogOdds") - 1) * prior
    scored = (
        lookup(features, _out_of_fold_log_odds(features), ["Fold", "Feature"])
        .groupBy(*entry_cols)
        .agg((1 / (1 + exp(-logit))).alias("Class2Probability"))
    )
    predicted_class = when(col("Class2Probability") >= 0.5, SECOND_CLASS).otherwise(
        FIRST_CLASS
    )
    return scored.select(
        *entry_cols, predicted_class.alias("PredictedClass"), "Class2Probability"
    )


def _out_of_fold_log_odds(features: DataFrame) -> DataFrame:
    """Compute smoothed second-class LogOdds per fold and feature from the other folds; null if unseen there."""
    count_exprs = [
        count_if(col("Classification") == label).alias(f"Own{label}")
        for label in CLASSES
    ]
    fold_counts = materialize(features.groupBy("Fold", "Feature").agg(*count_exprs))
    total_counts = fold_counts.groupBy("Feature").agg(
        *[F.sum(f"Own{label}").alias(f"All{label}") for label in CLASSES]
    )
    class1_count, class2_count = (
        col(f"All{label}") - col(f"Own{label}") for label in CLASSES
    )
    log_odds = when(
        class1_count + class2_count > 0, log((class2_count + 1) / (class1_count + 1))
    )
    return lookup(fold_counts, total_counts, ["Feature"]).select(
        "Fold", "Feature", log_odds.alias("LogOdds")
    )


def _features() -> Column:
    """Build an entry's feature array: distinct description words, volume, and bucketed price and markup."""
    text = lower(upper(btrim("Description", lit(WHITE_SPACE))))
    description = when(
        ~text.isin(*[marker.lower() for marker in MISSING_MARKERS]), text
    ).otherwise("")
    words = array_distinct(regexp_extract_all(description, lit(r"[\p{L}\p{M}]+"), 0))
    buckets = {
        "#volume": col("Volume"),
        "#price": floor(log2("Price")),
        "#markup": floor(log2(try_divide("Price", "PurchasePrice")) * 8),
    }
    bucket_features = [
        concat(lit(prefix), bucket.cast("string")) for prefix, bucket in buckets.items()
    ]
    return concat(words, array_compact(array(lit(PRIOR), *bucket_features)))
