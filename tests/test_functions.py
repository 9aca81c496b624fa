import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import arithmetic, parsing
from tests.helpers import frame, settings

# Synthetic clean and dirty field values, mapped to their expected parsed results.
LABELS = {
    " Gin\t": "Gin",
    "\xa0Gin\N{IDEOGRAPHIC SPACE}": "Gin",
    "\r\nDry  gin\N{LINE SEPARATOR}\x85": "Dry  gin",
    "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    " N/A": "N/A",
    "none": "none",
    "": "Unknown",
    " \t": "Unknown",
    None: "Unknown",
    "N/A": "Unknown",
    "#N/A N/A": "Unknown",
}
NUMBERS = {
    "12": "12",
    "+3": "3",
    ".5": "0.5",
    "5.": "5",
    "-1.25": "-1.25",
    "1.2E+01": "12",
    "\t7\r\n": "7",
    "1e-00002": "0.01",
    "99999999999999.9999": "99999999999999.9999",
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "Infinity",
    "1,000",
    "$5",
    "(5)",
    "5 pcs",
    "1d",
    "0x10",
    "1e",
    ".",
    "-",
    "1 2",
    "\xa05",
    "５",
    "\x015",
    "1e14",
    "1e999999999",
    "1e-999999999",
]
DATES = {
    "2025-01-05": dt.datetime(2025, 1, 5),
    " 2024-02-29 ": dt.datetime(2024, 2, 29),
    "2025-03-09 02:30:00": dt.datetime(2025, 3, 9, 2, 30),
    "2025-12-31T23:59:59": dt.datetime(2025, 12, 31, 23, 59, 59),
}
INVALID_DATES = [
    None,
    "",
    "pending",
    "today",
    "2025",
    "2025-02-30",
    "2025-1-5",
    "1/5/2025",
    "0000-01-01",
    "\t2025-01-05",
    "2025-01-05\n",
    "2025-01-05 10:00",
    "2025-01-05 24:00:00",
    "2025-01-05 10:00:00Z",
    "2025-01-05 10:00:00.5",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def parse_texts(spark, parser, texts):
    return dict(frame(spark, text=texts).select("text", parser("text")).collect())


def test_parses_labels(spark):
    assert parse_texts(spark, parsing.to_label, LABELS) == LABELS


def test_parses_classes_as_strings(spark):
    classes = {
        "1": "1",
        "1.0": "1.0",
        " 2 ": "2",
        "NULL": "Unclassified",
        None: "Unclassified",
    }
    assert parse_texts(spark, parsing.to_class, classes) == classes


def test_parses_numbers(spark):
    expected = {
        text: Decimal(value) for text, value in NUMBERS.items()
    } | dict.fromkeys(INVALID_NUMBERS, 0)
    assert parse_texts(spark, parsing.to_amount, expected) == expected


def test_to_amount_matches_python_decimal_on_random_text(spark):
    def parse_with_decimal(text):
        try:
            value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        except InvalidOperation:
            return 0
        return value if abs(value) < 10**14 else 0

    # Synthetic strings, most of them deliberately malformed.
    rng = random.Random(4)
    texts = {
        "".join(rng.choices("00112345679..eE+- \t,", k=rng.randrange(1, 9)))
        for _ in range(20_000)
    }
    assert parse_texts(spark, parsing.to_amount, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_to_ticks_returns_amount_in_ten_thousandths(spark):
    # Synthetic strings, many of them deliberately malformed.
    rng = random.Random(5)
    alphabet = "0123456789" * 4 + "....eE+- \t,\x01５"
    texts = {
        "".join(rng.choices(alphabet, k=rng.randrange(1, 17))) for _ in range(10_000)
    }
    texts |= {
        *NUMBERS,
        *INVALID_NUMBERS,
        "9" * 14,
        "9" * 15,
        "-999999999.9999",
        "1.00005",
        "1.2.3",
        "1.5 ",
        "1.-5",
    }
    expected = {
        text: amount * 10_000
        for text, amount in parse_texts(spark, parsing.to_amount, texts).items()
    }
    assert parse_texts(spark, parsing.to_ticks, texts) == expected


def test_parses_ids(spark):
    ids = {"12": 12, " -3 ": -3, "12.0": 12, "9007199254740993": 2**53 + 1}
    ids |= dict.fromkeys(["12.5", "x", "", None, "9" * 20])
    assert parse_texts(spark, parsing.to_id, ids) == ids


def test_parses_timestamps_and_dates(spark):
    timestamps = DATES | dict.fromkeys(INVALID_DATES)
    assert parse_texts(spark, parsing.to_moment, timestamps) == timestamps
    assert parse_texts(spark, parsing.to_day, timestamps) == {
        text: ts and ts.date() for text, ts in timestamps.items()
    }


def test_lead_time_counts_full_24_hour_periods(spark):
    cases = {
        ("2025-01-01 23:00:00", "2025-01-02 01:00:00"): 0,
        ("2025-01-01 12:00:00", "2025-01-01 11:00:00"): None,
        ("2025-01-01", "2025-01-01"): 0,
        ("2025-01-01", "2026-02-05"): 400,
        ("2025-01-01", "soon"): None,
        # The session time zone skips an hour on 9 March, when daylight saving time starts.
        ("2025-03-08 03:00:00", "2025-03-09 02:30:00"): 0,
        ("2025-03-09 02:30:00", "2025-03-10 02:30:00"): 1,
    }
    ordered, received = zip(*cases)
    lead_days = parsing.full_days_between(
        parsing.to_moment("ordered"), parsing.to_moment("received")
    )
    rows = frame(spark, ordered=ordered, received=received).select(lead_days).collect()
    assert [row[0] for row in rows] == list(cases.values())


def test_percent_and_prorate_match_rational_arithmetic(spark):
    rng = random.Random(1)
    amounts = {
        name: [Decimal(rng.randint(-(10**6), 10**8)) / 10_000 for _ in range(500)]
        for name in "abc"
    }
    amounts["c"][0] = Decimal(0)
    df = frame(spark, **amounts).select(
        *[col(name).cast("decimal(38,4)") for name in "abc"]
    )
    result_df = df.select(
        "*", arithmetic.percent("a", "c"), arithmetic.prorate("a", "b", "c")
    )
    for *operands, percent, share in result_df.collect():
        a, b, c = map(Fraction, operands)
        assert percent == (float(100 * a / c) if c > 0 else 0)
        assert abs(Fraction(share) - (a * b / c if c > 0 else 0)) < Fraction(1, 10**18)


def test_prorate_rounds_correctly_across_magnitudes(spark):
    rng = random.Random(3)

    def generate_amount(digits: int) -> Decimal:
        return Decimal(rng.randint(-(10**digits), 10**digits)).scaleb(-4)

    cases = [
        (
            generate_amount(rng.randint(1, 22)),
            generate_amount(digits),
            abs(generate_amount(digits)) + 1,
        )
        for digits in [*range(1, 23)] * 20
    ]
    cases = [(a, b, c) for a, b, c in cases if abs(a * b / c) < 10**18]
    df = spark.createDataFrame(
        cases, "a decimal(38,4), b decimal(38,4), c decimal(38,4)"
    )
    for *operands, share in df.select("*", arithmetic.prorate("a", "b", "c")).collect():
        a, b, c = map(Fraction, operands)
        assert abs(Fraction(share) - a * b / c) <= Fraction(1, 2 * 10**18)


def test_parses_dates_in_custom_format(spark):
    dates = {
        "1/5/2025": "2025-01-05 00:00:00",
        " 3/9/2025 02:30:00": "2025-03-09 02:30:00",
    }
    dates |= dict.fromkeys(["2/30/2025", "2025-01-05", "1/5/25", "", None])
    assert (
        parse_texts(
            spark,
            lambda text: parsing.to_standard_date(text, "M/d/yyyy[ HH:mm:ss]"),
            dates,
        )
        == dates
    )


def test_prorate_does_not_overflow_on_large_amounts(spark):
    large_amount = lit(Decimal(9 * 10**17)).cast("decimal(38,4)")
    assert (
        spark.range(1)
        .select(arithmetic.prorate(large_amount, large_amount, large_amount * 2))
        .first()[0]
        == 45 * 10**16
    )


def test_exact_sum_cancels_to_zero(spark):
    df = frame(spark, value=[0.1, 0.2, -0.3, 1e9, -1e9])
    assert df.agg(arithmetic.exact_sum("value")).first()[0] == 0
