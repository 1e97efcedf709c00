"""Column expressions that turn exported text cells into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import FEE_TYPE, MISSING_TOKENS

# A date cell is exactly: four-digit year, '-', one- or two-digit month, '-',
# one- or two-digit day. The parser below then rejects days that do not exist.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_FORMAT = "yyyy-M-d"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The cell as text, or null when it exactly equals a missing-value token.
    Cells that have a type already, as in tables written by a job, pass through."""
    c = _col(c).cast("string")
    return F.when(~c.isin(list(tokens)), c)


def lenient_date(c: str | Column) -> Column:
    """Date of a `yyyy-M-d` cell naming a real day, else null; never fails."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, DATE_FORMAT))


def strict_date(c: str | Column, name: str = "date") -> Column:
    """Like `lenient_date`, but a present cell that is not a date fails the job."""
    c = _col(c)
    parsed = lenient_date(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {name} value: '"), c, F.lit("'"))).cast("date"),
    ).otherwise(parsed)


def is_date_or_null(c: str | Column, name: str = "date") -> Column:
    """True for a null cell or a date; any other cell fails the job."""
    c = _col(c)
    return F.when(c.isNull() | lenient_date(c).isNotNull(), True).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {name} value: '"), c, F.lit("'"))).cast("boolean")
    )


def decimal_fee(c: str | Column) -> Column:
    """Fee text as decimal(18,2), null when it is not a number."""
    return _col(c).try_cast(FEE_TYPE)


def whole_number(c: str | Column) -> Column:
    """Integer text as bigint, null when it is not a whole number."""
    return _col(c).try_cast("bigint")
