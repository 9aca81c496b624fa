"""Forecast next month's units per brand.

Most brands have a few sales lines a month and occasional bulk orders, so sales frequency and line size
are estimated separately. The line rate is exponentially weighted towards recent months to track
launches and delistings. Line size is shrunk towards the global mean until a brand has enough
history. Hyperparameters are selected by backtesting on the last month of the history.
"""

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, when, year

from tallyhouse.functions.arithmetic import TOTAL_TYPE, exact_sum, safe_divide
from tallyhouse.functions.parsing import to_amount, to_month
from tallyhouse.operators.joins import with_group_stats
from tallyhouse.workspace import materialize

# Hyperparameter grid, defaults first: the monthly decay factor, and the number of lines subtracted
# from the mean rate to approximate the median, which minimises absolute error.
DECAYS = (0.6, 0.3, 0.45, 0.75, 0.9)
DEDUCTIONS = (0.5, 0.0, 0.25, 0.75, 1.0)
# Prior strength: at this many lines, a brand's mean line size and the global mean have equal weight.
SIZE_PRIOR_LINES = 50


def forecast_demand(sales: DataFrame, month: dt.date) -> DataFrame:
    """Compute ForecastUnits for `month` (given as its first day) for every brand with earlier sales.

    BaselineUnits is the unweighted historical monthly mean, and ActualUnits is the quantity sold in `month`.
    """
    monthly_sales = materialize(
        sales.filter("Brand IS NOT NULL")
        .groupBy("Brand", to_month("SalesDate").alias("Month"))
        .agg(
            count("*").alias("Lines"), F.sum(to_amount("SalesQuantity")).alias("Units")
        )
    )
    backtest_month = (month - dt.timedelta(days=1)).replace(day=1)
    param_grid = list(product(range(len(DECAYS)), DEDUCTIONS))
    error_exprs = [
        exact_sum(F.abs(_forecast(*params) - col("ActualUnits")), TOTAL_TYPE)
        for params in param_grid
    ]
    backtest_errors = list(
        _build_history_features(monthly_sales, backtest_month).agg(*error_exprs).first()
    )
    best_params = param_grid[backtest_errors.index(min(backtest_errors))]
    return _build_history_features(monthly_sales, month).select(
        "Brand",
        "BaselineUnits",
        "ActualUnits",
        _forecast(*best_params).alias("ForecastUnits"),
    )


def _build_history_features(monthly_sales: DataFrame, month: dt.date) -> DataFrame:
    """Compute Rates (one per decay), LineSize, BaselineUnits and ActualUnits for each brand sold before `month`."""
    is_history = col("Month") < month
    age_months = when(
        is_history,
        (month.year - year("Month")) * 12 + month.month - F.month("Month") - 1,
    )
    months_on_sale = F.max(age_months) + 1

    def compute_rate(decay: float) -> Column:
        weighted_lines = exact_sum(col("Lines") * F.pow(decay, age_months)).cast(
            "double"
        )
        return weighted_lines * (1 - decay) / (1 - F.pow(decay, months_on_sale))

    brand_stats = monthly_sales.groupBy("Brand").agg(
        array(*map(compute_rate, DECAYS)).alias("Rates"),
        F.sum(when(is_history, col("Lines"))).alias("Lines"),
        F.sum(when(is_history, col("Units"))).alias("Units"),
        exact_sum(when(col("Month") == month, col("Units")), TOTAL_TYPE)
        .cast("double")
        .alias("ActualUnits"),
    )
    global_stats = monthly_sales.filter(is_history).agg(
        count_distinct("Month").alias("Months"),
        safe_divide(F.sum("Units"), F.sum("Lines")).alias("UsualSize"),
    )
    smoothed_size = (col("Units") + col("UsualSize") * SIZE_PRIOR_LINES) / (
        col("Lines") + SIZE_PRIOR_LINES
    )
    return with_group_stats(brand_stats.filter("Lines > 0"), global_stats).withColumns(
        {"LineSize": smoothed_size, "BaselineUnits": safe_divide("Units", "Months")}
    )


def _forecast(decay_index: int, deduction: float) -> Column:
    return expr(
        f"greatest(Rates[{decay_index}] - {deduction}, 0) * greatest(LineSize, 0)"
    )
