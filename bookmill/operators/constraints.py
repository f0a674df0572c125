"""Validation of not-null, maximum length and unique constraints, which Parquet does not enforce."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when

from bookmill.operators.distinct import count_in_blocks
from bookmill.schemas import Table


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


class Check(NamedTuple):
    """A single-column constraint and the SQL predicate that identifies violating rows."""

    column_name: str
    rule: str
    broken: str


def build_row_checks(table: Table) -> list[Check]:
    return [
        *(Check(name, "NOT_NULL", f"{name} IS NULL") for name in table.required),
        *(
            Check(name, "MAX_LENGTH", f"ifnull(length({name}), 0) > {width}")
            for name, width in table.widths.items()
        ),
    ]


def is_valid(table: Table) -> Column:
    """Return a non-null boolean column indicating whether a row passes all row checks."""
    return expr(
        f"NOT ({' OR '.join(check.broken for check in build_row_checks(table))})"
    )


def violations(table: Table) -> Column:
    """Return each row's failed checks as a comma-separated string."""
    violation_exprs = (
        f"if({check.broken}, '{check.column_name} {check.rule}', NULL)"
        for check in build_row_checks(table)
    )
    return expr(f"concat_ws(', ', {', '.join(violation_exprs)})")


def enforce_row_checks(df: DataFrame, table: Table) -> DataFrame:
    """Add inline validation that fails the write on the first invalid row, without an extra pass over the data."""
    error_expr = raise_error(
        concat(lit(f"a row of {table.name} violates "), violations(table))
    )
    # Embed the check in a column expression. A filter would be pushed down, computing every value twice.
    first_col = df.columns[0]
    return df.withColumn(
        first_col, when(is_valid(table), col(first_col)).otherwise(error_expr)
    )


def count_unique(df: DataFrame, table: Table) -> int:
    """Return the row count, raising `ConstraintViolation` if the table's key has duplicates."""
    *leading_keys, last_key = table.key
    if table.columns[last_key] == "int":
        counts = count_in_blocks(df, leading_keys, last_key)
    else:
        counts = df.groupBy(*table.key).agg(
            expr("count(*) AS rows"), expr("1 AS numbers")
        )
    row_count, key_count = counts.selectExpr(
        "ifnull(sum(rows), 0)", "ifnull(sum(numbers), 0)"
    ).collect()[0]
    if row_count != key_count:
        raise ConstraintViolation(
            f"some keys of {table.name} have several rows: {row_count} rows for {key_count} keys"
        )
    return row_count
