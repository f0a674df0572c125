"""Account history reports. Entries are ordered by the time they were stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from bookmill.functions.clock import DAY, MICROS_PER_SECOND
from bookmill.operators.ordered import (
    OrderedGroups,
    first,
    lead_value,
    row_position,
    lag_value,
    running_sum,
)
from bookmill.plans.stored.entries import with_header_columns
from bookmill.schemas import TOTAL_TYPE, TX_ENTRY, TX_HEADER
from bookmill.scratch import materialize
from bookmill.sources.tables import read_table, read_tables


def compute_funding_totals(entries: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Return each payment with its debtor account's running total and trailing window total.

    The trailing total is a running sum of deltas: each timestamp's total is added just before that timestamp's
    payments and subtracted one window later. Both totals can then be computed in a single sorted pass.
    """
    account_key = ["debtor_account", "currency"]
    payments = entries.filter("debtor_account != ''").selectExpr(
        *account_key,
        "unix_micros(created_at) AS moment",
        "1 AS is_payment",
        *TX_ENTRY.key,
        "amount",
        "0 AS change",
    )
    window_deltas = (
        payments.groupBy(*account_key, expr("moment AS stored"))
        .agg(expr("sum(amount) AS total"))
        .selectExpr(
            *account_key,
            f"stack(2, stored, total, stored + {window_seconds * MICROS_PER_SECOND}, -total) AS (moment, change)",
            "0 AS is_payment",
            "0 AS amount",
        )
    )
    return (
        OrderedGroups.sized_for(
            payments, account_key, ["moment", "is_payment", *TX_ENTRY.key]
        )
        .annotate(
            payments.unionByName(window_deltas, allowMissingColumns=True),
            payment_no=running_sum("is_payment"),
            so_far=running_sum("amount"),
            in_window=running_sum("change"),
        )
        .filter("is_payment = 1")
        .selectExpr(
            *TX_ENTRY.key,
            *account_key,
            "payment_no",
            f"cast(so_far AS {TOTAL_TYPE}) AS running_amount",
            f"cast(in_window AS {TOTAL_TYPE}) AS day_amount",
        )
    )


def compute_account_periods(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per run of a contract's consecutive payments to the same account (SCD Type 2)."""
    contract_key = ["initg_pty", "contract_ref"]
    order_cols = ["created_at", *TX_ENTRY.key]
    payments = materialize(
        with_header_columns(
            entries.filter("contract_ref != '' AND creditor_account != ''"),
            headers,
            "initg_pty",
        ).select(*contract_key, *order_cols, "creditor_account")
    )
    by_contract = OrderedGroups.sized_for(payments, contract_key, order_cols)
    period_ends = by_contract.annotate(
        payments,
        payment_no=row_position(),
        opened_at=first("created_at"),
        next=lead_value(struct("creditor_account", "created_at")),
    ).filter("NOT next.creditor_account <=> creditor_account")
    period_end = expr(
        "struct(creditor_account, payment_no, next.created_at AS valid_to)"
    )
    return by_contract.annotate(
        period_ends, period_no=row_position(), before=lag_value(period_end)
    ).selectExpr(
        *contract_key,
        "int(period_no) AS period_no",
        "creditor_account",
        "before.creditor_account AS previous_account",
        "ifnull(before.valid_to, opened_at) AS valid_from",
        "next.created_at AS valid_to",
        "payment_no - ifnull(before.payment_no, 0) AS entries",
    )


def debtor_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the debtor account's cumulative and trailing 24-hour funding totals for every payment."""
    return compute_funding_totals(read_table(spark, data_dir, TX_ENTRY))


def contract_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contract's creditor account history, to detect redirected payments."""
    return compute_account_periods(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))
