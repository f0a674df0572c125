"""Operations on pieces: chunks of consecutive records, tagged with their start position in a book.

A piece is a row with `lines`, an array of records, and `first_index` and `first_offset`, the index and byte
offset of its first record. A record's index depends only on its position in the book, so results are independent
of how pieces are split or partitioned. All other columns pass through every step.

An oversized record is truncated and stored as its own piece, with the number of dropped bytes in `omitted`.
That column is 0 for other pieces and only exists if a record was truncated, in which case lengths are 64-bit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    exists,
    expr,
    get,
    when,
)

from bookmill.functions.money import is_amount
from bookmill.functions.records import (
    drop_header,
    extract_field,
    known_lengths,
    split_lines,
)
from bookmill.layouts import CHARSET, DETAIL_FIELDS, HEADER_LENGTH
from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups, running_sum

PIECE_RECORDS = 1024
_PIECE_COLUMNS = ("first_index", "first_offset", "lines")


def _passthrough_columns(pieces: DataFrame) -> list[str]:
    return [name for name in pieces.columns if name not in _PIECE_COLUMNS]


def omitted_column(pieces: DataFrame) -> list[str]:
    """Return `["omitted"]` if the pieces or ranges have that column, otherwise an empty list."""
    return [name for name in pieces.columns if name == "omitted"]


def original_length_sql(pieces: DataFrame, length_expr: str) -> str:
    """Return SQL for the length before truncation: `length_expr`, plus `omitted` if that column exists."""
    return " + ".join([length_expr, *omitted_column(pieces)])


def _byte_length_sql(lines_expr: str) -> str:
    """Return SQL for the total byte length of an array of records, including one newline per record."""
    return f"aggregate({lines_expr}, 0L, (total, line) -> total + length(line) + 1)"


def files_to_ranges(files: DataFrame) -> DataFrame:
    """Treat each book's `content` as a single range starting at record index 0 and byte offset 0."""
    return files.selectExpr("*", "0L AS first_index", "0L AS first_offset")


def ranges_to_pieces(ranges: DataFrame) -> DataFrame:
    """Convert each range to one piece. Its `content` must consist of complete records."""
    return ranges.withColumn("lines", split_lines("content")).drop("content")


def files_to_pieces(files: DataFrame) -> DataFrame:
    """Convert each book's `content` to a single piece."""
    return ranges_to_pieces(files_to_ranges(files))


def measure_pieces(pieces: DataFrame) -> DataFrame:
    """Add each piece's record count (`records`) and byte length including newlines (`bytes`)."""
    return pieces.selectExpr(
        "*", "size(lines) AS records", f"{_byte_length_sql('lines')} AS bytes"
    )


def assign_piece_offsets(
    measured_pieces: DataFrame, book_window: OrderedGroups
) -> DataFrame:
    """Compute the start index and byte offset of independently read pieces from the sizes of the preceding pieces."""
    with_totals = book_window.annotate(
        measured_pieces,
        end_index=running_sum("records"),
        end_offset=running_sum("bytes"),
    )
    return with_totals.selectExpr(
        "* EXCEPT (records, bytes, end_index, end_offset)",
        "end_index - records AS first_index",
        "end_offset - bytes AS first_offset",
    )


def split_pieces(pieces: DataFrame) -> DataFrame:
    """Split pieces at record indices divisible by `PIECE_RECORDS`, so large books can be processed in parallel."""
    parts_expr = f"""transform(
        sequence(1 - int(first_index % {PIECE_RECORDS}), greatest(size(lines), 1), {PIECE_RECORDS}),
        start -> slice(lines, greatest(start, 1), {PIECE_RECORDS} + least(start - 1, 0))
    ) AS parts"""
    explode_expr = f"""inline(transform(parts, (part, i) -> struct(
        greatest(first_index, (first_index DIV {PIECE_RECORDS} + i) * {PIECE_RECORDS}) AS first_index,
        aggregate(slice(sizes, 1, i), first_offset, (total, size) -> total + size) AS first_offset,
        part AS lines
    )))"""
    return (
        pieces.selectExpr("*", parts_expr)
        .selectExpr(
            "*",
            f"transform(slice(parts, 1, size(parts) - 1), part -> {_byte_length_sql('part')}) AS sizes",
        )
        .selectExpr(*_passthrough_columns(pieces), explode_expr)
    )


def explode_records(pieces: DataFrame) -> DataFrame:
    """Explode pieces into one row per record, with `record_index`, `record_length` and `record_text`."""
    passthrough_cols = _passthrough_columns(pieces)
    length_expr = original_length_sql(pieces, "length(record_text)")
    # Use an outer explode: otherwise Spark infers a filter on the array and splits every book twice.
    return (
        pieces.selectExpr(
            *passthrough_cols,
            "first_index",
            "posexplode_outer(lines) AS (i, record_text)",
        )
        .filter("record_text IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "first_index + i AS record_index",
            f"{length_expr} AS record_length",
            "record_text",
        )
    )


def explode_records_with_offsets(pieces: DataFrame) -> DataFrame:
    """Explode already split pieces like `explode_records`, adding each record's `byte_offset`.

    Only pieces with variable-length records need a prefix sum.
    """
    offsets_expr = """if(
        size(array_distinct(slice(lengths, 2, size(lengths)))) <= 1,
        transform(lengths, (length, i) -> lengths[0] + (i - 1L) * length),
        transform(lengths, (length, i) -> aggregate(slice(lengths, 1, i), 0L, (total, earlier) -> total + earlier))
    ) AS offsets"""
    return (
        pieces.selectExpr(
            "*",
            f"transform(lines, line -> {original_length_sql(pieces, 'length(line)')}) AS lengths",
        )
        .selectExpr("*", offsets_expr)
        .selectExpr(
            "*", "posexplode(arrays_zip(offsets, lengths, lines)) AS (i, record)"
        )
        .selectExpr(
            *_passthrough_columns(pieces),
            "first_index + i AS record_index",
            "first_offset + record.offsets + i AS byte_offset",
            "record.lengths AS record_length",
            "record.lines AS record_text",
        )
    )


def profile_pieces(pieces: DataFrame) -> DataFrame:
    """Add the per-piece statistics needed for validation, without a shuffle.

    `header` (binary) and `header_length` are null unless the piece contains its book's first record. `lengths` and
    the remaining `BOOK_PROFILE_AGGREGATES` columns describe its detail records.
    """
    is_first_piece = expr("first_index = 0")
    with_details = pieces.select(
        "*",
        when(is_first_piece, expr("get(lines, 0)")).alias("_header"),
        when(is_first_piece, drop_header("lines"))
        .otherwise(col("lines"))
        .alias("_details"),
    ).selectExpr(
        "*",
        f"transform(_details, line -> {original_length_sql(pieces, 'length(line)')}) AS lengths",
    )
    return with_details.select(
        "*",
        expr(f"encode(left(_header, {HEADER_LENGTH}), '{CHARSET}') AS header"),
        expr(f"{original_length_sql(pieces, 'length(_header)')} AS header_length"),
        expr("bigint(size(lengths)) AS details"),
        expr("array_min(lengths) AS min_length"),
        expr("array_max(lengths) AS max_length"),
        expr("get(lengths, 0) AS first_length"),
        get(array_intersect("lengths", known_lengths()), 0).alias("first_known_length"),
        get(array_except("lengths", known_lengths()), 0).alias("first_unknown_length"),
        exists(
            "_details",
            lambda line: ~is_amount(extract_field(line, DETAIL_FIELDS["amount"])),
        ).alias("has_bad_amount"),
        expr("false AS unreadable"),
    ).drop("_header", "_details")


# Aggregate expressions that merge per-piece profiles into a book-level profile.
BOOK_PROFILE_AGGREGATES = {
    "header": "max(header)",
    "header_length": "max(header_length)",
    "details": "sum(details)",
    "min_length": "min(min_length)",
    "max_length": "max(max_length)",
    **{
        name: f"min_by({name}, first_index) FILTER (WHERE {name} IS NOT NULL)"
        for name in ("first_length", "first_known_length", "first_unknown_length")
    },
    "has_bad_amount": "bool_or(has_bad_amount)",
    "unreadable": "bool_or(unreadable)",
}


def merge_profiles(
    piece_profiles: DataFrame, book: Sequence[str] = ("input_file",), **extra_aggs: str
) -> DataFrame:
    """Aggregate piece profiles into one profile per book, including any `extra_aggs`."""
    return piece_profiles.groupBy(*book).agg(
        *(
            expr(f"{agg_expr} AS {name}")
            for name, agg_expr in (BOOK_PROFILE_AGGREGATES | extra_aggs).items()
        )
    )


def share_profiles(pieces: DataFrame) -> DataFrame:
    """Join each piece to its book's profile. The join keys are all passthrough columns except `omitted`."""
    book_keys = _passthrough_columns(pieces.drop("omitted"))
    return skew_join(
        pieces, merge_profiles(profile_pieces(pieces), book_keys), book_keys
    )
