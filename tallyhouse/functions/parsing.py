"""Parse raw feed text into labels, numbers and dates. Malformed input never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    concat,
    expr,
    extract,
    lit,
    make_dt_interval,
    nullif,
    regexp_replace,
    rint,
    rlike,
    trim,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tallyhouse.functions.arithmetic import FIXED_POINT_SCALE, to_fixed_point
from tallyhouse.functions.columns import ColumnOrName, array_literal, as_column

# Strings that spreadsheets and data tools use for a missing value.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Defaults for a missing name or description, and for a missing product class.
UNKNOWN = "Unknown"
UNCLASSIFIED = "Unclassified"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Spark's casts accept values that are invalid in a feed ("NaN", "2025", "2025-1-5"), so validate with a regex first.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+0*\d{1,4})?\s*+\z"
DATE_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *+\z"
)
# Numbers short enough that the rounding error of a double is far below a ten-thousandth.
SHORT_NUMBER_PATTERN = r"\A-?+\d{1,9}+(?:\.\d{0,4}+)?+\z"

# A line-level quantity or monetary amount: four decimal places, below 1e14.
AMOUNT_TYPE = "decimal(18,4)"


def without_markers(text: ColumnOrName) -> Column:
    """Replace exact matches of `MISSING_MARKERS` with null, leaving other text unchanged."""
    text = as_column(text)
    return when(~array_contains(array_literal(MISSING_MARKERS), text), text)


def trimmed(text: ColumnOrName) -> Column:
    """Trim surrounding whitespace, returning null for a missing-value marker or an empty result."""
    return nullif(btrim(without_markers(text), lit(WHITE_SPACE)), lit(""))


def to_label(text: ColumnOrName) -> Column:
    """Trim a name or description, defaulting to `Unknown`. Case and inner whitespace are preserved."""
    return coalesce(trimmed(text), lit(UNKNOWN))


def to_class(text: ColumnOrName) -> Column:
    """Trim a product class, defaulting to `Unclassified`. It remains a string, so `1` and `1.0` differ."""
    return coalesce(trimmed(text), lit(UNCLASSIFIED))


def is_number(text: ColumnOrName) -> Column:
    """Check whether the text is a plain number such as `12`, `+3`, `.5` or `1.2E+01`."""
    return rlike(text, lit(NUMBER_PATTERN))


def try_parse_amount(text: ColumnOrName) -> Column:
    """Parse a quantity or monetary amount as a decimal, returning null if invalid."""
    text = as_column(text)
    return when(is_number(text), text.try_cast(AMOUNT_TYPE))


def to_amount(text: ColumnOrName) -> Column:
    """Parse a quantity or monetary amount as a decimal, returning 0 if invalid so that the row still counts."""
    return coalesce(try_parse_amount(text), lit(0))


def to_ticks(text: ColumnOrName) -> Column:
    """Return `to_amount` in ten-thousandths as a bigint. A fast path avoids decimal arithmetic for most values."""
    text = as_column(text)
    fast_path = rint(text.try_cast("double") * FIXED_POINT_SCALE).cast("bigint")
    return when(text.rlike(SHORT_NUMBER_PATTERN), fast_path).otherwise(
        to_fixed_point(to_amount(text)).cast("bigint")
    )


def to_id(text: ColumnOrName) -> Column:
    """Parse an integer ID, returning null if invalid. Accepts `12.0`, which is how spreadsheets write ID 12."""
    text = as_column(text)
    return (
        when(text.contains("."), regexp_replace(text, r"\.0*\s*\z", ""))
        .otherwise(text)
        .try_cast("bigint")
    )


def to_standard_date(text: ColumnOrName, pattern: str) -> Column:
    """Text in a Spark pattern such as `M/d/yyyy[ HH:mm:ss]`, rewritten for `to_moment`; null if unreadable."""
    # Parse as UTC to avoid daylight saving gaps in the session time zone.
    instant = try_to_timestamp(concat(trim(text), lit("|Z")), lit(f"{pattern}|X"))
    epoch_offset = make_dt_interval(secs=unix_seconds(instant))
    return (expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_offset).cast("string")


def to_moment(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd` with an optional `HH:mm:ss` as `timestamp_ntz`, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def to_day(text: ColumnOrName) -> Column:
    """Parse text in the `to_moment` format as a date, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_month(text: ColumnOrName) -> Column:
    """Parse text in the `to_moment` format and truncate to the first of the month, returning null if invalid."""
    return trunc(to_day(text), "month")


def full_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods between two `timestamp_ntz` values; null if `end` is before `start`."""
    start, end = as_column(start), as_column(end)
    return when(end >= start, extract(lit("DAY"), end - start).cast("bigint"))
