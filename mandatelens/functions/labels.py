"""Number formatting and rounding expressions used by the report's labels.

Three roundings appear in the report and they are not interchangeable:

* whole numbers round half to even (`bround`);
* one- or two-decimal display values round the exact binary double, ties to
  even, the way Python's `round(x, n)` does (0.15 is stored as 0.1499..., so
  it gives 0.1): `format_number` with a decimal pattern does exactly that;
* durations in whole days floor (a mean of -0.5 days is -1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_whole(x: Column) -> Column:
    """Half-to-even rounding to a whole number, as a double."""
    return F.bround(x.cast("double"), 0)


def round_binary(x: Column, decimals: int) -> Column:
    """Round the exact binary double to `decimals` places, ties to even."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", x.cast("double"), F.lit(pattern)).cast("double")


def grouped_int(x: Column) -> Column:
    """Whole number with a space between thousands groups: 1234.6 -> '1 235'."""
    whole = F.bround(x.cast("double"), 0).cast("long")
    return F.translate(F.format_number(whole, 0), ",", " ")


def signed_delta(delta: Column, magnitude: Column, suffix: str) -> Column:
    """'+' or '-' from the sign of `delta`, then the grouped `magnitude`.

    A delta of -0.3 gives '-0': the sign comes from the unrounded value.
    """
    sign = F.when(delta >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.concat(sign, grouped_int(F.abs(magnitude)), F.lit(suffix))


def signed_delta_one_decimal(delta: Column, magnitude: Column, suffix: str) -> Column:
    """Like `signed_delta` with one decimal, a trailing '.0' dropped and
    space-grouped thousands: 1234.56 -> '+1 234.6', 2.0 -> '+2'."""
    sign = F.when(delta >= 0, F.lit("+")).otherwise(F.lit("-"))
    body = F.call_function("format_number", F.abs(magnitude).cast("double"), F.lit("#,##0.#"))
    return F.concat(sign, F.translate(body, ",", " "), F.lit(suffix))


def slug(value: Column) -> Column:
    """File-name part of a slice value: lower case, spaces as '-', and 'all'
    when the value is missing or empty."""
    text = F.when(value.isNull() | (value == ""), F.lit("all")).otherwise(value)
    return F.replace(F.lower(text), F.lit(" "), F.lit("-"))


def slug_text(value: str | None) -> str:
    """Python twin of `slug` for names built on the driver."""
    return (value or "all").lower().replace(" ", "-")
