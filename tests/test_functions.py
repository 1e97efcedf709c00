"""Cell typing and label formatting on hand-picked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mandatelens.functions.cells import lenient_date, null_tokens
from mandatelens.functions.labels import grouped_int, round_binary, signed_delta, signed_delta_one_decimal, slug, slug_text
from mandatelens.operators import periods


def one(spark, expr, value, typ):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,want",
    [
        ("2023-5-4", dt.date(2023, 5, 4)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-30", None),
        ("2024/03/15", None),
        ("31/01/2023", None),
        ("TBD", None),
        (" 2023-01-01", None),
        ("2023-01-01 10:00", None),
        ("02024-01-01", None),
        ("2023-01-01\n", None),
        (None, None),
    ],
)
def test_lenient_date(spark, text, want):
    assert one(spark, lenient_date, text, "string") == want


@pytest.mark.parametrize("text,want", [("NA", None), ("", None), ("<NA>", None), (" NA", " NA"), ("na", "na"), ("EMEA ", "EMEA ")])
def test_tokens_are_exact(spark, text, want):
    assert one(spark, null_tokens, text, "string") == want


@pytest.mark.parametrize("x,want", [(0.15, 0.1), (0.25, 0.2), (0.35, 0.3), (30.25, 30.2), (2.675, 2.7), (-0.05, -0.1)])
def test_python_style_rounding(spark, x, want):
    assert one(spark, lambda c: round_binary(c, 1), x, "double") == want == round(x, 1)


@pytest.mark.parametrize("x,want", [(1234.6, "1 235"), (-1234.4, "-1 234"), (999.5, "1 000"), (0.5, "0"), (1234567.0, "1 234 567")])
def test_grouped_int(spark, x, want):
    assert one(spark, grouped_int, x, "double") == want


def test_signed_delta_keeps_sign_of_raw_value(spark):
    assert one(spark, lambda c: signed_delta(c, c, " d"), -0.3, "double") == "-0 d"
    assert one(spark, lambda c: signed_delta(c, c, ""), 0.0, "double") == "+0"


def test_slug(spark):
    for v in (None, "", "all", "Energy, Power & Utilities", "EMEA"):
        assert one(spark, slug, v, "string") == slug_text(v if v != "all" else None) or v == "all"
    assert slug_text("Energy, Power & Utilities") == "energy,-power-&-utilities"


def test_bounds_from_month_ends(spark):
    anchor = spark.createDataFrame([(dt.date(2024, 3, 31),)], "anchor_date date")
    got = {r.timeframe: (r.cur_start, r.prev_start) for r in periods.all_timeframe_bounds(anchor).collect()}
    assert got == {
        "week": (dt.date(2024, 3, 24), dt.date(2024, 3, 17)),
        "month": (dt.date(2024, 2, 29), dt.date(2024, 1, 31)),
        "quarter": (dt.date(2023, 12, 31), dt.date(2023, 9, 30)),
        "year": (dt.date(2023, 3, 31), dt.date(2022, 3, 31)),
    }
    with pytest.raises(ValueError):
        periods.check_timeframe("annual")


@pytest.mark.parametrize("x,want", [(1234.56, "+1 234.6"), (2.0, "+2"), (-0.04, "-0"), (-12.25, "-12.2"), (0.15, "+0.1")])
def test_one_decimal_delta(spark, x, want):
    assert one(spark, lambda c: signed_delta_one_decimal(c, c, ""), x, "double") == want
