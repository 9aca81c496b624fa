"""Helpers for referencing, sorting and casting columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, split

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def array_literal(values: Iterable[object], element_type: str = "string") -> Column:
    """Build an array literal from one string to avoid a JVM call per element. Values must not contain commas."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names may contain any character, including dots."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def sort_order(*names: str) -> list[Column]:
    """Build sort keys from column names, where a leading minus means descending. Nulls sort last."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in names
    ]


def cast_for_output(df: DataFrame, *names: str) -> DataFrame:
    """Select columns (all by default), casting decimals to double and ints to bigint."""
    dtypes = dict(df.dtypes)

    def build_cast_expr(name: str) -> str:
        target = (
            "double"
            if dtypes[name].startswith("decimal")
            else "bigint" if dtypes[name] == "int" else None
        )
        return f"CAST(`{name}` AS {target}) AS `{name}`" if target else f"`{name}`"

    return df.selectExpr(*map(build_cast_expr, names or df.columns))
