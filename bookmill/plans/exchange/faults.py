"""Record-level diagnostics. Book validation reports only the first fault; these checks report all of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    decode,
    encode,
    inline,
    lit,
    regexp_count,
    regexp_instr,
    regexp_like,
    struct,
    when,
)

from bookmill.functions.money import is_amount
from bookmill.functions.records import extract_field, is_known_length
from bookmill.functions.text import integer, strip
from bookmill.layouts import (
    CHARSET,
    DETAIL_FIELDS,
    DETAIL_LENGTHS,
    HEADER_FIELDS,
    HEADER_LENGTH,
)
from bookmill.operators.parsing import select_parseable_details
from bookmill.operators.pieces import omitted_column, explode_records
from bookmill.scratch import new_scratch_path, write_and_read
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sources.books import Books
from bookmill.sources.tables import read_books

_UNPRINTABLE_PATTERN = r"[^\x20-\x7E]"


def find_invalid_records(
    books: Books, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every invalid record with its first matching fault and its original bytes."""
    required_columns = (
        "input_file",
        "first_index",
        "lines",
        "details",
        "first_known_length",
    )
    pieces = books.with_profiler(
        lambda df, profiler: profiler(df).select(*required_columns, *omitted_column(df))
    )
    length = col("record_length")
    v1_disabled = lit(not settings.v1_enabled)
    version = integer(extract_field("record_text", HEADER_FIELDS["layout_version"]))
    declared_count = integer(extract_field("record_text", HEADER_FIELDS["tx_count"]))
    header_fault = (
        when(length < HEADER_LENGTH, "SHORT_HEADER")
        .when(version.isNull(), "BAD_VERSION")
        .when(v1_disabled & (version == 1), "LEGACY_VERSION")
        .when(declared_count.isNull(), "BAD_COUNT")
        .when(declared_count != col("details"), "WRONG_COUNT")
    )
    detail_fault = (
        when(~is_known_length(length), "UNKNOWN_LENGTH")
        .when(v1_disabled & (length == DETAIL_LENGTHS["V1"]), "LEGACY_LAYOUT")
        .when(length != col("first_known_length"), "UNEVEN_LENGTH")
        .when(
            ~is_amount(extract_field("record_text", DETAIL_FIELDS["amount"])),
            "BAD_AMOUNT",
        )
    )
    return (
        explode_records(pieces)
        .select(
            "input_file",
            "record_index",
            when(col("record_index") == 0, header_fault)
            .otherwise(detail_fault)
            .alias("fault"),
            "record_length",
            encode("record_text", CHARSET).alias("record_bytes"),
        )
        .filter("fault IS NOT NULL")
    )


def quarantine_faults(
    books: Books, folder: str | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write invalid records to a new quarantine table and read them back, decoded as text."""
    folder = folder or new_scratch_path(books.files.sparkSession, "record-quarantine")
    quarantined_records = write_and_read(find_invalid_records(books, settings), folder)
    return quarantined_records.withColumn(
        "record_text", decode("record_bytes", CHARSET)
    ).drop("record_bytes")


def unprintable_fields(books: Books) -> DataFrame:
    """Return every detail field containing a byte outside printable ASCII, as both hex and stored text."""
    field_structs = (
        struct(lit(name), lit(span.start), extract_field("record_text", span))
        for name, span in DETAIL_FIELDS.items()
    )
    pattern = lit(_UNPRINTABLE_PATTERN)
    return (
        select_parseable_details(books.pieces())
        .filter(regexp_like("record_text", pattern))
        .select(
            "input_file",
            "sequence",
            inline(array(*field_structs)).alias("field_name", "start", "raw"),
        )
        .filter(regexp_like("raw", pattern))
        .select(
            "input_file",
            "sequence",
            "field_name",
            regexp_count("raw", pattern).alias("odd_bytes"),
            (col("start") + regexp_instr("raw", pattern) - 1).alias("first_offset"),
            F.hex(encode("raw", CHARSET)).alias("field_hex"),
            strip("raw").alias("field_text"),
        )
    )


def faulty_record_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine every invalid record, so that a sender can fix all errors in a file at once."""
    return quarantine_faults(read_books(spark, data_dir), folder)


def byte_transparency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit bytes outside printable ASCII to show that each decodes to one character and shifts no field offsets."""
    return unprintable_fields(read_books(spark, data_dir))
