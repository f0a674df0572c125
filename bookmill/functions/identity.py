"""Hashes and keys that identify payments, rows and launches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    overlay,
    sha2,
    substring,
)

from bookmill.functions import ColumnOrName

# Entry columns that identify a payment, in hash input order.
HASHED_COLUMNS = (
    "creditor_account",
    "debtor_account",
    "branch_code",
    "amount_raw",
    "currency",
    "contract_ref",
)


def content_hash(*values: ColumnOrName) -> Column:
    """Return the SHA-256 of the non-null `HASHED_COLUMNS` values. A payment resent with a new e2e keeps its hash."""
    return sha2(concat_ws("|", *values), 256)


def entry_line() -> Column:
    """Return `sequence|e2e|content_hash` for comparing two loads of a book, or null if any part is null."""
    return expr("concat(sequence, '|', e2e, '|', content_hash)")


def line_checksum(line: ColumnOrName) -> Column:
    """Return the first 32 bits of a line's SHA-256. Sum these for a checksum independent of order and partitioning."""
    return conv(substring(sha2(line, 256), 1, 8), 16, 10).cast("bigint")


def row_id(table_name: str, *key_columns: str) -> Column:
    """Derive a deterministic UUID-formatted id from the business key, so that task retries produce the same id."""
    id_col = md5(concat_ws("|", lit(table_name), *key_columns))
    for position in (21, 17, 13, 9):
        id_col = overlay(id_col, lit("-"), position, 0)
    return id_col


def launch_identity() -> Column:
    """Return `identity`, a composite key of arrival id and attempt in which null attempts compare equal."""
    return expr("struct(arrival_id, attempt) AS identity")


def outcome_name(id_column: str) -> Column:
    """Return a run's outcome name: its job name, falling back to `local-<id>`."""
    return expr(f"coalesce(job_name, concat('local-', {id_column}))")
