"""Validation, upsert and change auditing of staged entry rows, which are passed directly to the writer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from bookmill.functions.clock import fixed_timestamp
from bookmill.functions.compare import diff_struct_fields
from bookmill.operators.constraints import (
    Check,
    ConstraintViolation,
    is_valid,
    build_row_checks,
    violations,
)
from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups, lag_value
from bookmill.operators.upsert import latest_per_key, upsert
from bookmill.operators.wanted import KeyFilter
from bookmill.plans import create_working_store
from bookmill.schemas import (
    ENTRY_VALUE_COLUMNS,
    STAGED_ENTRIES,
    TOTAL_TYPE,
    TX_ENTRY,
    Table,
)
from bookmill.sinks.store import Changes, Snapshot, Store
from bookmill.sources.tables import read_table, read_tables

WRITE_QUARANTINE = Table(
    "write_quarantine", {**STAGED_ENTRIES.columns, "violations": "string"}
)

_KEY = list(TX_ENTRY.key)
_VALUES_STRUCT_SQL = f"struct({', '.join(ENTRY_VALUE_COLUMNS)})"


def build_constraint_report(writes: DataFrame) -> DataFrame:
    """Return one row per entry table constraint, with its violation count and the first violating write."""
    checks = [
        *build_row_checks(TX_ENTRY),
        Check(",".join(_KEY), "UNIQUE", "write_id > first_of_key"),
    ]
    write_id_bounds = (
        writes.dropna(subset=_KEY)
        .groupBy(*_KEY)
        .agg(
            expr("min(write_id) AS first_of_key"), expr("max(write_id) AS last_of_key")
        )
    )
    violation_mask = " | ".join(
        f"if({check.broken}, {1 << bit}L, 0L)" for bit, check in enumerate(checks)
    )
    counts_by_mask = (
        skew_join(writes, write_id_bounds.filter("first_of_key < last_of_key"), _KEY)
        .groupBy(expr(f"{violation_mask} AS broken"))
        .agg(
            expr("count(DISTINCT write_id) AS writes"),
            expr("min(write_id) AS write_id"),
        )
    )
    report_rows = (
        f"struct('{check.column_name}' AS column_name, '{check.rule}' AS rule, ifnull(sum(writes), 0) AS checked, "
        f"ifnull(sum(writes * getbit(broken, {bit})), 0) AS violations, "
        f"min(if(getbit(broken, {bit}) = 1, write_id, NULL)) AS first_write_id)"
        for bit, check in enumerate(checks)
    )
    return counts_by_mask.selectExpr(
        f"array({', '.join(report_rows)}) AS report"
    ).selectExpr("inline(report)")


def apply_writes(store: Store, writes: DataFrame, strict: bool = False) -> None:
    """Upsert valid writes into the entry table and quarantine the invalid ones.

    The highest write_id wins for each key, even across calls, so the upsert is idempotent and order-independent.

    Raises:
        ConstraintViolation: if `strict` is set and any write violates a constraint. Nothing is written.
    """
    if strict:
        failed_checks = (
            build_constraint_report(writes).filter("violations > 0").collect()
        )
        if failed_checks:
            raise ConstraintViolation(
                "; ".join(
                    f"{r.column_name} {r.rule}: {r.violations} writes"
                    for r in failed_checks
                )
            )

    key_filter = KeyFilter(writes.select("arrival_id").distinct())
    is_valid_write = is_valid(TX_ENTRY)
    latest_writes = latest_per_key(
        writes.filter(is_valid_write).drop("staged_at"), TX_ENTRY.key, "write_id"
    )
    invalid_writes = (
        writes.filter(~is_valid_write)
        .dropDuplicates(["write_id"])
        .withColumn("violations", violations(TX_ENTRY))
    )

    def build_changes(snapshot: Snapshot) -> Changes:
        stored = snapshot.read_for(TX_ENTRY, key_filter, "arrival_id")
        return {
            TX_ENTRY: upsert(
                stored,
                latest_writes,
                TX_ENTRY,
                ENTRY_VALUE_COLUMNS,
                fixed_timestamp(),
                order="write_id",
            ),
            WRITE_QUARANTINE: invalid_writes.join(
                snapshot.read(WRITE_QUARANTINE), "write_id", "left_anti"
            ),
        }

    store.transact(build_changes)


def build_change_log(writes: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each valid write with the previous write for its key, or with the stored row if there is none."""
    valid_writes = (
        writes.filter(is_valid(TX_ENTRY))
        .selectExpr("write_id", *_KEY, f"{_VALUES_STRUCT_SQL} AS new")
        .distinct()
    )
    with_previous = OrderedGroups.sized_for(writes, _KEY, ["write_id"]).annotate(
        valid_writes, earlier=lag_value("new")
    )
    return (
        skew_join(
            with_previous,
            entries.selectExpr(*_KEY, f"{_VALUES_STRUCT_SQL} AS stored"),
            _KEY,
        )
        .withColumn("old", coalesce("earlier", "stored"))
        .withColumn(
            "changes", diff_struct_fields("old", "new", sorted(ENTRY_VALUE_COLUMNS))
        )
        .selectExpr(
            "write_id",
            *_KEY,
            "CASE WHEN old IS NULL THEN 'INSERT' WHEN old = new THEN 'REPLAY' ELSE 'CHANGE' END AS kind",
            "if(old != new, array_join(changes.name, ','), NULL) AS changed_columns",
            f"cast(new.amount - ifnull(old.amount, 0) AS {TOTAL_TYPE}) AS amount_delta",
        )
    )


def staged_entry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows into the entry table on their business key, so that replays never create duplicates."""
    store = create_working_store(spark, data_dir, TX_ENTRY)
    apply_writes(store, read_table(spark, data_dir, STAGED_ENTRIES))
    return store.read(TX_ENTRY).selectExpr(
        *_KEY,
        "id",
        *ENTRY_VALUE_COLUMNS,
        "version",
        "write_id",
        "ifnull(action, 'KEPT') AS action",
    )


def staged_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staged rows against the entry table's not-null, width and unique constraints before writing."""
    return build_constraint_report(read_table(spark, data_dir, STAGED_ENTRIES))


def staged_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail that an upsert loses: each write's kind (insert, replay or change) and changed columns."""
    return build_change_log(*read_tables(spark, data_dir, STAGED_ENTRIES, TX_ENTRY))
