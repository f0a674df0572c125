"""Null-safe column-by-column comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def diff_struct_fields(left: str, right: str, field_names: Iterable[str]) -> Column:
    """Return the fields that differ between two structs as an array of (name, left_value, right_value) strings."""
    diff_exprs = ", ".join(
        f"if({left}.{name} <=> {right}.{name}, NULL, "
        f"struct('{name}' AS name, string({left}.{name}) AS left_value, string({right}.{name}) AS right_value))"
        for name in field_names
    )
    return expr(f"array_compact(array({diff_exprs}))")
