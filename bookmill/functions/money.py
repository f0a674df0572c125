"""Exact monetary arithmetic. Amounts use decimal types from parsing through aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from bookmill.functions import ColumnOrName, as_column
from bookmill.layouts import AMOUNT_DIGITS
from bookmill.schemas import AMOUNT_TYPE, TOTAL_TYPE


def is_amount(raw: ColumnOrName) -> Column:
    """Check that the text is exactly `AMOUNT_DIGITS` ASCII digits, with no sign, decimal point or padding."""
    return as_column(raw).rlike(rf"\A[0-9]{{{AMOUNT_DIGITS}}}\z")


def parse_amount(raw: ColumnOrName, scale: int) -> Column:
    """Parse an amount with `scale` implied decimal places, rounding half up to cents. Return null if invalid."""
    raw = as_column(raw)
    unscaled = raw.try_cast("bigint").try_cast(f"decimal({AMOUNT_DIGITS},0)")
    return when(is_amount(raw), (unscaled * expr(f"1E-{scale}BD")).cast(AMOUNT_TYPE))


def total_or_zero(total: ColumnOrName) -> Column:
    """Cast a sum of amounts to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(total, lit(0)).cast(TOTAL_TYPE)
