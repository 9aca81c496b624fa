"""Single-row reports of model evaluation metrics on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from tallyhouse.functions.arithmetic import exact_mean


def error_report(
    df: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Compute the mean absolute error of the model and its baseline over rows with a non-null label."""
    errors = df.agg(
        count(label_col).alias("TestedRows"),
        exact_mean(F.abs(col(prediction_col) - col(label_col))).alias("ModelError"),
        exact_mean(F.abs(col(baseline_col) - col(label_col))).alias("BaselineError"),
    )
    return errors.withColumn("ErrorRatio", try_divide("ModelError", "BaselineError"))


def accuracy_report(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute the accuracy of the model and of a majority-class baseline."""
    class_counts = df.groupBy(label_col).agg(
        count("*").alias("Rows"),
        count_if(col(label_col) == col(prediction_col)).alias("Hits"),
    )
    return class_counts.agg(
        coalesce(F.sum("Rows"), lit(0)).alias("TestedRows"),
        (F.sum("Hits") / F.sum("Rows")).alias("Accuracy"),
        (F.max("Rows") / F.sum("Rows")).alias("BaselineAccuracy"),
    )
