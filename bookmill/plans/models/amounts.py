"""Baseline amounts per payee, for detecting anomalies in incoming payments.

Medians are used because the training data also contains the outliers being detected. A payee without history
falls back to the median payee amount for its currency, and an unknown currency to the median across all payees.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from bookmill import filesystem
from bookmill.operators.joins import skew_join
from bookmill.operators.parsing import entries_of
from bookmill.schemas import TX_ENTRY
from bookmill.scratch import new_scratch_path, write_and_read
from bookmill.sources.tables import read_books, read_table

_PAYEE_KEY = ["creditor_account", "currency"]
_DEFAULT_EXPECTED_AMOUNT = 1.0


def _median(amount_column: str) -> Column:
    """Approximate the median. Even counts use the middle pair's geometric mean, as amounts are compared by ratio."""
    middle_two = (
        f"percentile_approx(double({amount_column}), array(0.5, 0.500001), 1000)"
    )
    return expr(f"sqrt({middle_two}[0] * {middle_two}[1])")


def train_amount_model(entries: DataFrame, folder: str) -> None:
    payee_medians = (
        entries.filter("amount > 0")
        .groupBy(*_PAYEE_KEY)
        .agg(_median("amount").alias("payee_amount"))
    )
    payees = write_and_read(payee_medians, f"{folder}/payees")
    currency_medians = payees.groupBy("currency").agg(
        _median("payee_amount").alias("currency_amount")
    )
    currency_medians.write.parquet(f"{folder}/currencies")
    global_median = payees.agg(_median("payee_amount")).collect()[0][0]
    filesystem.write_json(
        entries.sparkSession,
        f"{folder}/overall.json",
        {"amount": global_median or _DEFAULT_EXPECTED_AMOUNT},
    )


def score_amounts(details: DataFrame, folder: str) -> DataFrame:
    """Score each detail with a positive amount by its absolute log ratio to the expected amount (2.3 is tenfold)."""
    spark = details.sparkSession
    payees = spark.read.parquet(f"{folder}/payees").filter("creditor_account != ''")
    currencies = spark.read.parquet(f"{folder}/currencies")
    global_median = filesystem.read_json(spark, f"{folder}/overall.json")["amount"]
    return (
        skew_join(
            skew_join(details.filter("amount > 0"), payees, _PAYEE_KEY),
            currencies,
            "currency",
        )
        .withColumn(
            "expected_amount",
            coalesce("payee_amount", "currency_amount", lit(global_median)),
        )
        .selectExpr(
            "input_file",
            "sequence",
            "amount",
            "payee_amount IS NOT NULL AS has_history",
            "expected_amount",
            "abs(ln(double(amount) / expected_amount)) AS score",
        )
    )


def unusual_amount_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Learn baseline amounts from stored payments and score incoming ones, to catch misplaced decimal points."""
    folder = folder or new_scratch_path(spark, "amount-model")
    train_amount_model(read_table(spark, data_dir, TX_ENTRY), folder)
    return score_amounts(entries_of(read_books(spark, data_dir).pieces()), folder)
