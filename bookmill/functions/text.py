"""Parse values from fixed-width text. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    sha2,
    trim,
    when,
)

from bookmill.functions import ColumnOrName, as_column

# Padding characters. NUL, U+0085 and the no-break space are treated as data.
PADDING = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing padding."""
    # Nearly all padding is spaces, which trim removes far faster than btrim does.
    return btrim(trim(text), lit(PADDING))


def blank_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with optional sign and padding as a 32-bit integer. Return null if invalid or out of range."""
    stripped = strip(text)
    return when(stripped.rlike(r"\A[+-]?[0-9]+\z"), stripped.try_cast("int"))


def valid_date(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd date. Return null if it is invalid or before 1900."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(19|[2-9][0-9])[0-9]{6}\z"), iso_date.try_cast("date"))


def client_token(file_name: ColumnOrName) -> Column:
    """Extract CLIENT from a file name of the form `CLIENT_REST.txt`. Return null for any other name."""
    return blank_to_null(regexp_extract(file_name, r"(?s)\A([^_]+)_.+\.txt\z", 1))


def folder_name(value: ColumnOrName) -> Column:
    """Return a portable folder name: the value if it is 1-63 ASCII letters, digits or hyphens, else its SHA-256."""
    value = as_column(value)
    return when(value.rlike(r"\A[A-Za-z0-9-]{1,63}\z"), value).otherwise(
        sha2(value, 256)
    )
