"""Approximate distinct counts, quantiles and heavy hitters using Spark's built-in sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bookmill.operators.parsing import entries_of
from bookmill.plans.stored.entries import with_header_columns
from bookmill.schemas import AMOUNT_TYPE, TX_ENTRY, TX_HEADER
from bookmill.scratch import new_scratch_path, write_and_read
from bookmill.sources.tables import read_books, read_tables

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Gives a rank error of about 0.035% with 99% confidence.
_KLL_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Keeps the count error below 0.035% of all rows.
_TRACKED_ACCOUNTS = 10_000
_MERGE_GROUPS = 256


def build_daily_summaries(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Build one row of HLL sketches per client and business date. Summaries of new entries can be appended."""

    def hll_sketch_sql(column: str, condition: str) -> str:
        return f"hll_sketch_agg(if({condition}, xxhash64({column}), NULL), {_HLL_LOG_REGISTERS})"

    return (
        with_header_columns(entries, headers, "initg_pty", "business_date")
        .groupBy("initg_pty", "business_date")
        .agg(
            expr("count(*) AS entries"),
            expr(hll_sketch_sql("content_hash", "content_hash IS NOT NULL")).alias(
                "hashes"
            ),
            expr(hll_sketch_sql("creditor_account", "creditor_account != ''")).alias(
                "creditors"
            ),
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into estimates per business date, per client and overall, without rescanning the entries."""
    levels_sql = "stack(3, 'DAY', business_date, 'CLIENT', initg_pty, 'ALL', 'ALL') AS (level, group_key)"
    return (
        summaries.selectExpr(levels_sql, "entries", "hashes", "creditors")
        .groupBy("level", "group_key")
        .agg(
            expr("sum(entries) AS entries"),
            expr("hll_sketch_estimate(hll_union_agg(hashes)) AS distinct_hashes"),
            expr("hll_sketch_estimate(hll_union_agg(creditors)) AS distinct_creditors"),
        )
    )


def estimate_amount_quantiles(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Estimate quantiles per client and currency, and per currency by merging the clients' KLL sketches.

    The sketches store integer cents, so every estimate is an observed amount, with no precision loss on large values.
    """
    by_client = (
        with_header_columns(entries, headers, "initg_pty")
        .groupBy("currency", expr("initg_pty AS client"))
        .agg(
            expr("count(*) AS entries"),
            expr("min(amount) AS least"),
            expr("max(amount) AS most"),
            expr(f"kll_sketch_agg_bigint(bigint(amount * 100), {_KLL_SIZE}) AS cents"),
        )
    )
    quantile_exprs = (
        f"cast(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS {AMOUNT_TYPE}) AS {name}"
        for name, rank in _QUANTILES.items()
    )
    return (
        by_client.selectExpr(
            "*", "stack(2, 'CLIENT', client, 'CURRENCY', NULL) AS (level, initg_pty)"
        )
        .groupBy("level", "currency", "initg_pty")
        .agg(
            expr("sum(entries) AS entries"),
            expr("min(least) AS min_amount"),
            expr("max(most) AS max_amount"),
            expr(f"kll_merge_agg_bigint(cents, {_KLL_SIZE}) AS cents"),
        )
        .selectExpr(
            "level",
            "currency",
            "initg_pty",
            "entries",
            "min_amount",
            *quantile_exprs,
            "max_amount",
        )
    )


def find_heavy_hitter_accounts(
    details: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find debtor and creditor accounts whose estimated share of their role's detail records is at least `min_share`.

    Only sketches are shuffled. They are merged in two stages so that no task receives a sketch from every partition.
    """
    roles_sql = "stack(2, 'DEBTOR', debtor_account, 'CREDITOR', creditor_account) AS (role, account)"
    top_k = int(2 / min_share)
    return (
        details.selectExpr(roles_sql)
        .filter("account != ''")
        .selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("role", "merge_group")
        .agg(
            expr("count(*) AS details"),
            expr(f"approx_top_k_accumulate(account, {_TRACKED_ACCOUNTS}) AS sketch"),
        )
        .groupBy("role")
        .agg(
            expr("sum(details) AS role_details"),
            expr(f"approx_top_k_combine(sketch, {_TRACKED_ACCOUNTS}) AS sketch"),
        )
        .selectExpr(
            "role",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (account, estimated_details)",
            "role_details",
        )
        .filter(col("estimated_details") >= col("role_details") * min_share)
    )


def approx_distinct_payments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct payments and payees per day, per client and overall, from persisted summaries."""
    summaries = build_daily_summaries(
        *read_tables(spark, data_dir, TX_ENTRY, TX_HEADER)
    )
    return merge_summaries(
        write_and_read(summaries, folder or new_scratch_path(spark, "daily-summaries"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per currency and client, to set approval thresholds."""
    return estimate_amount_quantiles(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in the incoming books: all above 0.5% of detail records, none below 0.4%."""
    return find_heavy_hitter_accounts(entries_of(read_books(spark, data_dir).pieces()))
