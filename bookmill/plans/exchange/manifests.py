"""Load sender manifests and reconcile the books against them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, isnull, struct, when

from bookmill.functions.compare import diff_struct_fields
from bookmill.functions.text import blank_to_null, strip
from bookmill.operators.parsing import entries_of
from bookmill.operators.upsert import latest_per_key
from bookmill.schemas import BOOK_MANIFESTS
from bookmill.scratch import new_scratch_path
from bookmill.sources.books import Books
from bookmill.sources.manifests import parse_valid_payments, parse_manifest_lines
from bookmill.sources.tables import read_books, read_table

_COMPARED_TEXT_COLUMNS = ("e2e", "creditor_account", "contract_ref", "currency")
_KEY = ("input_file", "sequence")


def load_manifests(manifests: DataFrame, folder: str) -> DataFrame:
    """Write the `table=payments` and `table=quarantine` partitions under `folder` in one pass, and return all rows."""
    lines = parse_manifest_lines(manifests)
    routed_lines = lines.selectExpr(
        "*", "if(well_formed, 'payments', 'quarantine') AS table"
    )
    routed_lines.write.partitionBy("table").parquet(folder)
    return (
        manifests.sparkSession.read.schema(lines.schema)
        .parquet(folder)
        .select(*lines.columns)
    )


def _compared_values() -> Column:
    return struct(
        *(blank_to_null(strip(name)).alias(name) for name in _COMPARED_TEXT_COLUMNS),
        "amount",
    )


def reconcile_manifests(manifests: DataFrame, books: Books) -> DataFrame:
    """Return one row per payment missing from the manifest or the book, and one row per mismatched value."""
    lines = parse_valid_payments(manifests).withColumnsRenamed(
        {"detail_seq": "sequence", "e2e_ref": "e2e"}
    )
    manifest_payments = latest_per_key(
        lines.select(*_KEY, "csv_line", _compared_values().alias("listed")),
        _KEY,
        "-csv_line",
    )
    book_payments = entries_of(books.pieces_for(manifests.select("input_file"))).select(
        *_KEY, _compared_values().alias("sent")
    )

    def build_unmatched_finding(label: str) -> Column:
        return expr(
            f"array(struct('{label}' AS name, NULL AS left_value, NULL AS right_value))"
        )

    findings = (
        when(isnull("sent"), build_unmatched_finding("ONLY_MANIFEST"))
        .when(isnull("listed"), build_unmatched_finding("ONLY_BOOK"))
        .otherwise(
            diff_struct_fields("listed", "sent", (*_COMPARED_TEXT_COLUMNS, "amount"))
        )
    )
    return (
        manifest_payments.join(book_payments, list(_KEY), "full")
        .filter("NOT listed <=> sent")
        .select(
            *_KEY, inline(findings).alias("finding", "manifest_value", "book_value")
        )
    )


def manifest_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load manifests into a typed table using their declared schema, and quarantine malformed lines."""
    return load_manifests(
        read_table(spark, data_dir, BOOK_MANIFESTS),
        folder or new_scratch_path(spark, "manifests"),
    )


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each book with its manifest, if it has one, and report missing payments and mismatched values."""
    return reconcile_manifests(
        read_table(spark, data_dir, BOOK_MANIFESTS), read_books(spark, data_dir)
    )
