"""Pre-launch triage: report each book's profile, validation result and faults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookmill.operators.validation import apply_rules
from bookmill.plans.exchange.faults import quarantine_faults
from bookmill.plans.exchange.profiles import compute_book_metrics
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sources.books import Books
from bookmill.sources.folder import BookFolder


def triage(
    books: Books,
    quarantine_folder: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate and profile every book, quarantine its invalid records, and summarise them from the quarantine table.

    An unreadable book is marked FAILED, with no profile and no invalid records.
    """
    fault_summary = (
        quarantine_faults(books, quarantine_folder, settings)
        .groupBy("input_file")
        .agg(
            expr("count(*) AS faulty_records"),
            expr("min(record_index) AS first_faulty"),
            expr("max(record_index) AS last_faulty"),
            expr("min_by(fault, record_index) AS first_fault"),
        )
    )
    profiles = books.with_unreadable(compute_book_metrics(books)).selectExpr(
        "*", "string(NULL) AS original_name"
    )
    return (
        apply_rules(profiles, settings)
        .join(fault_summary, "input_file", "left")
        .selectExpr(
            "input_file AS path",
            "size_bytes",
            "details",
            "unknown_details",
            "min_length",
            "max_length",
            "status",
            "reason",
            "ifnull(faulty_records, 0) AS faulty_records",
            "first_faulty",
            "last_faulty",
            "first_fault",
        )
    )


def triage_folder(
    spark: SparkSession, folder: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Run `triage` on every file under a folder, regardless of name or size."""
    return triage(BookFolder(spark, folder).open(), quarantine_folder)
