"""Property-based tests comparing column expressions with Python's decimal and datetime arithmetic."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillworks.functions.dates import (
    truncate_to_month,
    seconds_between,
    time_bucket,
    truncate_to_week,
)
from tillworks.functions.money import average_money, to_money, total
from tillworks.functions.text import label, normalize_url_path
from tillworks.session import create_local_dataframe

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

half_cent_amounts = st.integers(-(10**12), 10**12).map(
    lambda cents: float(Decimal(2 * cents + 1) / 200)
)
amounts = st.lists(
    half_cent_amounts | st.floats(-1e4, 1e4) | st.floats(), min_size=40, max_size=80
)
sorted_timestamps = st.lists(
    st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1)), min_size=40, max_size=80
).map(sorted)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


@few_examples
@given(amounts)
def test_money_functions_match_decimal_arithmetic(spark, values):
    expected = [
        (
            round_to_cents(Decimal(repr(v)))
            if math.isfinite(v) and abs(v) < 9999999999.995
            else None
        )
        for v in values
    ]
    money_df = create_local_dataframe(spark, zip(values), "amount double").select(
        to_money("amount").alias("amount")
    )
    assert [row.amount for row in money_df.collect()] == expected
    expected_total = sum(amount for amount in expected if amount is not None)
    assert money_df.agg(
        total("amount"), average_money(total("amount"), F.lit(8))
    ).first() == (expected_total, round_to_cents(expected_total / 8))


@few_examples
@given(sorted_timestamps)
@example(
    [
        datetime(2025, 3, 9, 1, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
    ]
)
def test_date_functions_use_wall_clock_time_regardless_of_time_zone(spark, values):
    df = create_local_dataframe(
        spark,
        [(values[0], time) for time in values],
        "start timestamp_ntz, time timestamp_ntz",
    )
    result_df = df.select(
        truncate_to_week("time"),
        truncate_to_month("time"),
        time_bucket("time", 30),
        seconds_between("start", "time"),
    )
    assert result_df.collect() == [
        (
            time.date() - timedelta(time.weekday()),
            time.date().replace(day=1),
            (time - datetime(1970, 1, 1)) // timedelta(minutes=30),
            (time - values[0]) // timedelta(seconds=1),
        )
        for time in values
    ]


def test_text_normalization_only_lowercases_trims_and_strips_query_strings(spark):
    df = create_local_dataframe(
        spark, zip([" ÉTÉ ", "\tA", "  ", None, "/Cart?a=B?c"]), "text string"
    )
    assert df.select(label("text"), normalize_url_path("text")).collect() == [
        ("été", " été "),
        ("\ta", "\ta"),
        ("(none)", "  "),
        ("(none)", None),
        ("/cart?a=b?c", "/cart"),
    ]


def test_total_is_exact_when_cents_exceed_int64(spark):
    amounts_df = spark.range(10_000_000).selectExpr("9999999999.99 AS amount")
    assert amounts_df.agg(total("amount")).first()[0] == Decimal("99999999999900000.00")
