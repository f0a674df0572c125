"""Invariance checks on real books: splitting, header padding and route must not change the loaded data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    floor,
    lit,
    octet_length,
    size,
    substr,
    when,
)

from bookmill.functions.identity import entry_line, line_checksum
from bookmill.functions.records import (
    extract_field,
    first_line_length,
    has_header,
    is_known_length,
)
from bookmill.layouts import DETAIL_FIELDS, HEADER_LENGTH
from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups
from bookmill.operators.parsing import (
    entries_of,
    parse_entries,
    parse_headers,
    select_parseable_details,
)
from bookmill.operators.pieces import (
    BOOK_PROFILE_AGGREGATES,
    PIECE_RECORDS,
    ranges_to_pieces,
    split_pieces,
    measure_pieces,
    omitted_column,
    assign_piece_offsets,
    profile_pieces,
    explode_records,
    files_to_pieces,
)
from bookmill.operators.validation import apply_rules
from bookmill.scratch import materialize
from bookmill.session import get_shuffle_partitions
from bookmill.sources.books import Books
from bookmill.sources.tables import read_books

# Detail fields that should be identical between a payments book and its paired collections book.
SHARED_FIELDS = (
    "record_type",
    "end_to_end",
    "creditor_account",
    "currency",
    "branch_code",
    "debtor_name",
    "debtor_account",
    "acc_type_seq",
)


def read_in_ranges(given: DataFrame, ranges: int) -> DataFrame:
    """Split each input range into equal parts, extend each part to the next record boundary, and reindex them."""
    size_bytes = octet_length("content").cast("bigint")

    def get_range_end(n: int) -> Column:
        split_offset = floor(size_bytes * n / ranges)
        return split_offset + first_line_length(substr("content", split_offset + 1)) + 1

    range_bytes_sql = f"transform(sequence(1, {ranges}), n -> substring(content, ends[n - 1] + 1, ends[n] - ends[n - 1]))"
    order_columns = ["given_offset", "range"]
    subranges = given.withColumn(
        "ends", array(lit(0), *map(get_range_end, range(1, ranges)), size_bytes)
    ).selectExpr(
        "input_file",
        "first_offset AS given_offset",
        f"posexplode({range_bytes_sql}) AS (range, content)",
    )
    return assign_piece_offsets(
        measure_pieces(ranges_to_pieces(subranges)),
        OrderedGroups(["input_file"], order_columns),
    ).drop(*order_columns)


def compare_readings(
    books: Books,
    ranges: int = 5,
    reader: Callable[[DataFrame, int], DataFrame] = read_in_ranges,
) -> DataFrame:
    """Return two rows per book, read as is and split by `reader`, each counting entries missing from the other."""
    # An oversized record is not an entry, and neither is its truncated prefix.
    source_ranges = books.ranges().drop("omitted")
    baseline_pieces = ranges_to_pieces(source_ranges).withColumn("is_whole", lit(True))
    subrange_pieces = reader(source_ranges, ranges).withColumn("is_whole", lit(False))
    # Co-locate both reads of each book segment in one partition, so comparing entries needs no further shuffle.
    partitioned_pieces = (
        split_pieces(baseline_pieces.unionByName(subrange_pieces))
        .withColumn("stretch", expr(f"first_index DIV {PIECE_RECORDS}"))
        .repartition(
            get_shuffle_partitions(baseline_pieces.sparkSession),
            "input_file",
            "stretch",
        )
    )
    totals = (
        entries_of(partitioned_pieces)
        .groupBy("input_file", "stretch", entry_line().alias("line"))
        .agg(expr("count_if(is_whole) AS whole"), expr("count_if(NOT is_whole) AS cut"))
        .withColumn("checksum", line_checksum("line"))
        .groupBy("input_file")
        .agg(
            _reading_totals("whole", other="cut"), _reading_totals("cut", other="whole")
        )
    )
    return (
        books.names()
        .join(totals, "input_file", "left")
        .selectExpr(
            "input_file", f"stack(2, 1, whole, {ranges}, cut) AS (ranges, reading)"
        )
        .select("input_file", "ranges", "reading.*")
        .fillna(0, ["entries", "checksum", "unmatched"])
    )


def _reading_totals(count_column: str, other: str) -> Column:
    return expr(
        f"struct(sum({count_column}) AS entries, sum({count_column} * checksum) AS checksum, "
        f"sum(greatest({count_column} - {other}, 0)) AS unmatched) AS {count_column}"
    )


def generate_padding_variants(profiled_pieces: DataFrame) -> DataFrame:
    """Emit each piece of a book with a header twice: header BARE, and PADDED to the first detail's length."""
    variants_sql = f"""if(header_length >= {HEADER_LENGTH}, array(
        struct('BARE' AS variant, {HEADER_LENGTH} AS width),
        struct('PADDED' AS variant, greatest(first_length, {HEADER_LENGTH}) AS width)
    ), NULL)"""
    stored_width_sql, omitted_exprs = "width", []
    if omitted_column(profiled_pieces):
        # A header before an oversized detail is alone in its piece, so its padding can be counted, not materialized.
        stored_width_sql = f"int(if(size(lines) = 1, {HEADER_LENGTH}, width))"
        omitted_exprs = [
            f"if(first_index = 0, width - {stored_width_sql}, omitted) AS omitted"
        ]
    padded_lines_sql = f"array_prepend(slice(lines, 2, size(lines)), rpad(left(lines[0], {HEADER_LENGTH}), {stored_width_sql}, ' '))"
    lines_sql = f"if(first_index = 0, {padded_lines_sql}, lines) AS lines"
    return profiled_pieces.selectExpr("*", f"inline({variants_sql})").selectExpr(
        "input_file",
        "variant",
        "first_index",
        "first_offset",
        lines_sql,
        *omitted_exprs,
    )


def load_variants(books: Books) -> DataFrame:
    """Validate and parse both padding variants of each book independently."""
    required_columns = (
        "input_file",
        "variant",
        "first_index",
        "first_offset",
        "lines",
        *BOOK_PROFILE_AGGREGATES,
    )
    variants = books.with_profiler(
        lambda df, profiler: profiler(generate_padding_variants(profiler(df))).select(
            *required_columns
        )
    )
    group_columns = ["input_file", "variant", "header_length", "status", "reason"]
    # Keep only the header of a variant that is not accepted, so it still has a row in the result.
    lines_sql = (
        "if(status = 'ACCEPTED', lines, slice(lines, 1, int(first_index = 0))) AS lines"
    )
    pieces = apply_rules(
        variants.selectExpr("*", "string(NULL) AS original_name")
    ).selectExpr(*group_columns, "first_index", "first_offset", lines_sql)
    records = explode_records(
        books.spread(split_pieces(pieces), "input_file", "variant")
    )
    is_detail = col("sequence") > 0
    return (
        parse_entries(records.withColumnRenamed("record_index", "sequence"))
        .groupBy(*group_columns)
        .agg(
            count_if(is_detail).alias("entries"),
            F.sum(when(is_detail, line_checksum(entry_line())).otherwise(0)).alias(
                "checksum"
            ),
        )
    )


def match_book_pairs(files: DataFrame) -> DataFrame:
    """Pair each collections book with a payments book on client and message ID, and include both detail counts."""
    books = materialize(
        parse_headers(
            profile_pieces(files_to_pieces(files.filter(has_header("content"))))
        ).select(
            "input_file",
            "route",
            "client_dir",
            "msg_id_raw",
            size(F.filter("lengths", is_known_length)).cast("bigint").alias("readable"),
        )
    )
    payments = (
        books.filter("route = 'payments'")
        .groupBy("client_dir", "msg_id_raw")
        .agg(
            expr("min(input_file) AS payments_file"),
            expr("min_by(readable, input_file) AS payments_details"),
        )
    )
    return skew_join(
        books.filter("route = 'collections'"),
        payments,
        ["client_dir", "msg_id_raw"],
        "inner",
    ).selectExpr(
        "input_file AS collections_file",
        "readable AS collections_details",
        "payments_file",
        "payments_details",
    )


def compare_book_pairs(books: Books) -> DataFrame:
    """Compare the detail records of paired books. A payments book is read once, even if it is in several pairs."""
    pairs = materialize(match_book_pairs(books.files))

    def read_details(route: str, file_keys: DataFrame) -> DataFrame:
        return select_parseable_details(books.pieces_for(file_keys)).select(
            *(name for name in file_keys.columns if name != "input_file"),
            "sequence",
            concat(
                *(
                    extract_field("record_text", DETAIL_FIELDS[name])
                    for name in SHARED_FIELDS
                )
            ).alias(f"{route}_shared"),
            extract_field("record_text", DETAIL_FIELDS["amount"]).alias(
                f"{route}_amount"
            ),
        )

    collections = read_details(
        "collections",
        pairs.selectExpr(
            "collections_file AS input_file", "collections_file", "payments_file"
        ),
    )
    payments = read_details(
        "payments",
        pairs.selectExpr("payments_file AS input_file", "payments_file").distinct(),
    )
    comparison_stats = (
        skew_join(collections, payments, ["payments_file", "sequence"], "inner")
        .groupBy("collections_file")
        .agg(
            expr("count(*) AS compared"),
            expr("count_if(collections_shared != payments_shared) AS differing"),
            expr(
                "min(sequence) FILTER (WHERE collections_shared != payments_shared) AS first_differing"
            ),
            expr("count_if(collections_amount != payments_amount) AS other_amounts"),
        )
    )
    return (
        pairs.join(comparison_stats, "collections_file", "left")
        .fillna(0, ["compared", "differing", "other_amounts"])
        .selectExpr(
            "collections_file",
            "payments_file",
            "compared",
            "differing",
            "first_differing",
            "payments_details - compared AS only_payments",
            "collections_details - compared AS only_collections",
            "other_amounts",
        )
    )


def partition_invariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that reading a book as one range or as five produces the same sequences, references and hashes."""
    return compare_readings(read_books(spark, data_dir))


def header_padding_invariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a book loads identically whether or not its header is padded to the detail record length."""
    return load_variants(read_books(spark, data_dir))


def route_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paired books to check that payments and collections share the same physical layout."""
    return compare_book_pairs(read_books(spark, data_dir))
