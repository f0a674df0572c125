"""Split books into records and records into fields, using a single-byte encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    decode,
    instr,
    lit,
    octet_length,
    split,
    substring,
    substring_index,
    when,
)

from bookmill.functions import ColumnOrName, as_column
from bookmill.layouts import CHARSET, DETAIL_LENGTHS, HEADER_LENGTH, KNOWN_LENGTHS, Span

_LINE_PROBE_BYTES = 512


def ends_with_newline(content: ColumnOrName) -> Column:
    return substring(content, -1, 1) == lit(b"\n")


def split_lines(content: ColumnOrName) -> Column:
    """Split bytes into records on 0x0A only. The trailing newline is optional; empty content yields no records."""
    size = octet_length(content)
    unterminated = substring(content, 1, size - ends_with_newline(content).cast("int"))
    return when(size > 0, split(decode(unterminated, CHARSET), "\n")).otherwise(array())


def drop_header(lines: ColumnOrName) -> Column:
    """Drop a book's first record, leaving its detail records."""
    return F.filter(lines, lambda _, index: index > 0)


def header_bytes(content: ColumnOrName) -> Column:
    """Return a book's first `HEADER_LENGTH` bytes, which contain all header fields if `has_header` is true."""
    return substring(content, 1, HEADER_LENGTH)


def has_header(content: ColumnOrName) -> Column:
    """Check whether the first record is long enough to be a header, without decoding the rest of the book."""
    return decode(header_bytes(content), CHARSET).rlike(rf"\A[^\n]{{{HEADER_LENGTH}}}")


def first_line_length(content: ColumnOrName) -> Column:
    """Return the first line's length in bytes. Decode the full content only if the probed prefix has no newline."""
    newline_pos = instr(decode(substring(content, 1, _LINE_PROBE_BYTES), CHARSET), "\n")
    return when(newline_pos > 0, newline_pos - 1).otherwise(
        F.length(substring_index(decode(content, CHARSET), "\n", 1))
    )


def extract_field(record: ColumnOrName, span: Span) -> Column:
    """Extract a field from a string or binary record, preserving the input type."""
    return substring(record, span.start + 1, span.width)


def decode_field(record_bytes: ColumnOrName, span: Span) -> Column:
    """Extract and decode a field. Slicing bytes takes constant time, while slicing a string scans from its start."""
    return decode(extract_field(record_bytes, span), CHARSET)


def is_known_length(length: ColumnOrName) -> Column:
    return as_column(length).isin(*KNOWN_LENGTHS)


def known_lengths() -> Column:
    return lit(list(KNOWN_LENGTHS))


def detail_layout(length: ColumnOrName) -> Column:
    """Return the name of the detail layout with this record length, or null if none matches."""
    length = as_column(length)
    return coalesce(
        *(when(length == size, name) for name, size in DETAIL_LENGTHS.items())
    )
