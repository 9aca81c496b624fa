"""Deterministic arithmetic that does not depend on row order or partitioning.

Ranks, tiers and risk flags compare measures, so even last-bit floating-point error would change business results.
Amounts are therefore summed as decimals, and each measure is converted to a double in a single rounding step,
so that mathematically equal measures produce the same double.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    lit,
    struct,
    transform,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# A sum of amounts.
TOTAL_TYPE = "decimal(28,4)"
# A prorated amount, stored with more precision than a double. It must stay below 1e19.
PRORATED_TYPE = "decimal(37,18)"
# Stock value is a product of amounts and exceeds the precision of a single decimal. It is stored as the
# sum of two fields: `coarse` (whole ten-thousandths) and `fine` (the remainder).
SPLIT_DECIMAL_TYPE = "struct<coarse: decimal(38,4), fine: decimal(19,18)>"

FIXED_POINT_SCALE = 10_000
# Base used to split fixed-point integers into limbs for long multiplication.
LIMB_BASE = 10**12


def to_fixed_point(amount: ColumnOrName) -> Column:
    """Convert an amount to integer ten-thousandths. Spark loses no precision when multiplying by an integer."""
    return (as_column(amount) * FIXED_POINT_SCALE).cast("decimal(32,0)")


def exact_sum(value: ColumnOrName, decimal_type: str = PRORATED_TYPE) -> Column:
    """Aggregate: sum the values as decimals, even if they are doubles. Returns 0 for empty input."""
    return coalesce(F.sum(as_column(value).cast(decimal_type)), lit(0))


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, factor: int = 1
) -> Column:
    """Return `factor * dividend / divisor` as a double, or null if the divisor is 0.

    Scaling turns both amounts into integers, which doubles represent exactly up to 2**53.
    """
    return try_divide(
        try_multiply(dividend, lit(FIXED_POINT_SCALE * factor)).cast("double"),
        try_multiply(divisor, lit(FIXED_POINT_SCALE)).cast("double"),
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: average the non-null values using their exact sum. Returns null if there are none."""
    return safe_divide(exact_sum(value), count(value))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName, factor: int = 1) -> Column:
    """Return the scorecard ratio `factor * dividend / divisor` if the divisor is positive, otherwise 0."""
    divisor = as_column(divisor)
    return when(divisor > 0, safe_divide(dividend, divisor, factor)).otherwise(0.0)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a percentage of `whole` if `whole` is positive, otherwise 0."""
    return ratio(part, whole, factor=100)


def prorate(amount: ColumnOrName, part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the result of `prorate_split_decimal` as a single decimal for further aggregation."""
    return _let(
        prorate_split_decimal(amount, part, whole),
        lambda value: _combine_split_decimal(value).cast(PRORATED_TYPE),
    )


def prorate_split_decimal(
    amount: ColumnOrName, part: ColumnOrName, whole: ColumnOrName
) -> Column:
    """Return `amount * part / whole` as `SPLIT_DECIMAL_TYPE` if `whole` is positive, otherwise 0.

    Uses long division on fixed-point integers and is accurate to 18 decimal places at any magnitude. `part` is split
    into two limbs so that no step overflows for operands below 1e20. Only the final remainder is rounded.
    """

    def div_rem(dividend: Column, divisor: Column | int) -> tuple[Column, Column]:
        """Return the nearest integer quotient and the exact signed remainder. Spark's `%` is much slower."""
        quotient = (dividend / divisor).cast("decimal(34,0)")
        return quotient, dividend - quotient * divisor

    def long_divide(scaled: Column) -> Column:
        high_limb, low_limb = div_rem(scaled["part"], LIMB_BASE)
        high_quotient, carry = div_rem(scaled["amount"] * high_limb, scaled["whole"])

        def finish_division(intermediate: Column) -> Column:
            low_quotient, remainder = div_rem(intermediate[1], scaled["whole"])
            unit = expr(f"{1 / FIXED_POINT_SCALE}BD")
            coarse = (intermediate[0] * LIMB_BASE + low_quotient) * unit
            return struct(
                coarse, (remainder * unit).cast("decimal(24,4)") / scaled["whole"]
            ).cast(SPLIT_DECIMAL_TYPE)

        return _let(
            array(high_quotient, carry * LIMB_BASE + scaled["amount"] * low_limb),
            finish_division,
        )

    operands = {"amount": amount, "part": part, "whole": whole}
    scaled = struct(
        *[
            to_fixed_point(value).cast("decimal(24,0)").alias(name)
            for name, value in operands.items()
        ]
    )
    return when(as_column(whole) > 0, _let(scaled, long_divide)).otherwise(
        expr("struct(0, 0)").cast(SPLIT_DECIMAL_TYPE)
    )


def to_split_decimal(value: ColumnOrName) -> Column:
    """Convert a decimal or a double to `SPLIT_DECIMAL_TYPE`."""
    coarse = as_column(value).cast("decimal(38,4)")
    return struct(
        coarse,
        zeroifnull(
            as_column(value).try_cast(PRORATED_TYPE) - coarse.try_cast(PRORATED_TYPE)
        ),
    ).cast(SPLIT_DECIMAL_TYPE)


def split_decimal_to_double(value: Column) -> Column:
    """Convert a split decimal to the nearest double. From 1e19 on, the fine part is below a double's precision."""
    return when(
        F.abs(value["coarse"]) < 9e18, _combine_split_decimal(value).cast("double")
    ).otherwise(value["coarse"])


def sum_split_decimals(value: Column) -> Column:
    """Aggregate: sum split decimals exactly, then convert to the nearest double. Returns 0 for empty input."""
    return split_decimal_to_double(
        struct(
            *[zeroifnull(F.sum(value[name])).alias(name) for name in ("coarse", "fine")]
        )
    )


def _combine_split_decimal(value: Column) -> Column:
    return value["coarse"].cast(PRORATED_TYPE) + value["fine"]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]
