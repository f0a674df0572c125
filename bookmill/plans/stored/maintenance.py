"""Validate and repair the entry table's derived columns, `amount` and `content_hash`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from bookmill.functions.identity import HASHED_COLUMNS, content_hash
from bookmill.functions.money import is_amount, parse_amount
from bookmill.functions.text import strip
from bookmill.schemas import TX_ENTRY
from bookmill.scratch import new_scratch_path, write_and_read
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sinks.store import Changes, Snapshot, Store
from bookmill.sources.tables import read_raw_table, read_table

_CANDIDATE_SCALES = range(5)
_UNTRIMMED_HASH_COLUMNS = ("amount_raw", "currency")


def find_amount_mismatches(
    entries_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return entries whose amount differs from `amount_raw` at the configured scale, with the implied scale if any."""
    amount = col("amount")
    implied_scale = coalesce(
        *(
            when(parse_amount("amount_raw", scale) == amount, scale)
            for scale in _CANDIDATE_SCALES
        )
    )
    problem_expr = """CASE
        WHEN expected_amount IS NULL THEN 'BAD_DIGITS'
        WHEN implied_scale IS NULL THEN 'MISMATCH'
        ELSE 'OTHER_SCALE'
    END AS problem"""
    return (
        entries_df.withColumn(
            "expected_amount", parse_amount("amount_raw", settings.amount_scale)
        )
        .filter("NOT amount <=> expected_amount")
        .withColumn("implied_scale", implied_scale)
        .selectExpr(
            *TX_ENTRY.key,
            problem_expr,
            "amount_raw",
            "amount",
            "expected_amount",
            "implied_scale",
        )
    )


def rescale_amounts(entries_df: DataFrame, settings: Settings) -> DataFrame:
    """Recompute `amount` from `amount_raw`, keeping the existing amount if the raw value cannot be parsed."""
    return entries_df.withColumn(
        "amount", coalesce(parse_amount("amount_raw", settings.amount_scale), "amount")
    )


def recompute_hashes(entries_df: DataFrame) -> DataFrame:
    """Recompute `content_hash` from normalized values. Unlike parsed values, stored ones may be null or padded."""
    hash_inputs = (
        coalesce(name if name in _UNTRIMMED_HASH_COLUMNS else strip(name), lit(""))
        for name in HASHED_COLUMNS
    )
    return entries_df.withColumn("content_hash", content_hash(*hash_inputs))


def repair_store(store: Store, settings: Settings | None = None) -> None:
    """Recompute a store's hashes and, if `settings` is given, its amounts. Unchanged files are not rewritten."""

    def plan_changes(snapshot: Snapshot) -> Changes:
        rehashed_df = recompute_hashes(
            snapshot.read(TX_ENTRY).selectExpr(
                "*", "struct(amount, content_hash) AS old"
            )
        )
        repaired_df = (
            rescale_amounts(rehashed_df, settings) if settings else rehashed_df
        )
        return {TX_ENTRY: repaired_df.filter("old != struct(amount, content_hash)")}

    store.transact(plan_changes)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored amount against `amount_raw` at scale 2 and classify the mismatches."""
    return find_amount_mismatches(read_table(spark, data_dir, TX_ENTRY))


def amount_rescale(
    spark: SparkSession, data_dir: str, amount_scale: int = 3, folder: str | None = None
) -> DataFrame:
    """Write a copy of the entry table at a new amount scale, and report the old and new amounts."""
    entries_df = read_raw_table(spark, data_dir, TX_ENTRY)
    rescaled_df = write_and_read(
        rescale_amounts(entries_df, Settings(amount_scale)),
        folder or new_scratch_path(spark, "rescaled"),
    )
    return rescaled_df.join(
        entries_df.selectExpr("id", "amount AS old_amount"), "id"
    ).select(
        *TX_ENTRY.key,
        is_amount("amount_raw").alias("parsed"),
        "old_amount",
        "amount",
        expr("amount != old_amount AS changed"),
    )


def content_hash_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a copy of the entry table with recomputed hashes, so that duplicate detection covers every row."""
    entries_df = read_raw_table(spark, data_dir, TX_ENTRY)
    rehashed_df = write_and_read(
        recompute_hashes(entries_df), folder or new_scratch_path(spark, "rehashed")
    )
    action_expr = "CASE WHEN old_hash IS NULL THEN 'FILLED' WHEN old_hash = content_hash THEN 'KEPT' ELSE 'REPLACED' END"
    return rehashed_df.join(
        entries_df.selectExpr("id", "content_hash AS old_hash"), "id"
    ).selectExpr(*TX_ENTRY.key, "content_hash", f"{action_expr} AS action")
