"""Helpers for building test books and tables and comparing results. All clients, accounts and payments are synthetic."""

import hashlib
import io
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bookmill import schemas
from bookmill.sources.books import BookTable

INPUT_TABLES = (
    schemas.BOOK_FILES,
    schemas.ARRIVALS,
    schemas.TX_HEADER,
    schemas.TX_ENTRY,
    schemas.STAGED_ENTRIES,
    schemas.JOB_RUNS,
    schemas.OUTCOMES,
    schemas.BOOK_MANIFESTS,
    schemas.RECORD_LAYOUTS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.AMOUNT_TYPE: pa.decimal128(18, 2),
}
# Columns added by the store; imported tables do not have them.
_STORE_ONLY_COLUMNS = {
    "tx_entry": ("launch_id", "write_id", "action"),
    "tx_header": ("launch_id", "action"),
    "job_runs": ("launch_id",),
    "outcomes": ("launch_id", "reason"),
}

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}
START_TIME = datetime(2025, 3, 3, 8, tzinfo=timezone.utc)


def timestamp_at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def make_header_record(
    count,
    *,
    version="02",
    client="ACME01",
    date="20250303",
    sender="ACMEPY",
    length=109,
) -> str:
    record = f"0000{sender:6}20250303080000{version:2}{'':26}{str(count).rjust(14, '0')}{client:35}{date:8}"
    return record.ljust(length)[:length]


def make_detail_record(
    e2e="E1",
    amount=12345,
    *,
    creditor="7001",
    debtor="4001",
    name="ACME",
    currency="ZAR",
    contract="C1",
    mandate="",
    length=169,
) -> str:
    padded_amount = str(amount).rjust(15, "0")
    record = f"01{e2e:35}{creditor:23}{contract:14}{currency:3}{padded_amount}{'250':11}{name:35}{debtor:23}CHQ MNTH{mandate:35}"
    return record.ljust(length)[:length]


def make_detail_records(count: int, tag: str = "E", **fields) -> list[str]:
    return [
        make_detail_record(f"{tag}{n}", 100 * n, **fields) for n in range(1, count + 1)
    ]


def payment_hash(record: str) -> str:
    accounts_and_branch = [
        record[37:60].strip(),
        record[138:161].strip(),
        record[92:103].strip(),
    ]
    hash_input = "|".join(
        [*accounts_and_branch, record[77:92], record[74:77], record[60:74].strip()]
    )
    return hashlib.sha256(hash_input.encode()).hexdigest()


def sum_line_checksums(records: list[str]) -> int:
    lines = (
        f"{n}|{record[2:37].strip()}|{payment_hash(record)}"
        for n, record in enumerate(records, 1)
    )
    return sum(int(hashlib.sha256(line.encode()).hexdigest()[:8], 16) for line in lines)


def encode_records(*records: str, end: str = "\n") -> bytes:
    return ("\n".join(records) + end).encode("latin-1")


def make_valid_book(count: int, tag: str = "E", **header_fields) -> bytes:
    return encode_records(
        make_header_record(count, **header_fields), *make_detail_records(count, tag)
    )


def make_launch_row(
    launch_id: int, arrival_id: str, input_file: str | None, **columns
) -> dict:
    return {
        "launch_id": launch_id,
        "arrival_id": arrival_id,
        "input_file": input_file,
        "requested_at": START_TIME,
    } | columns


def make_entry_row(arrival_id: str, sequence: int, **columns) -> dict:
    """Build a stored entry row. With a `write_id`, it is also a valid staged entry."""
    return {
        "id": f"{arrival_id}/{sequence}",
        "arrival_id": arrival_id,
        "sequence": sequence,
        "record_type": "01",
        "e2e_raw": f"S{sequence}",
        "e2e": f"S{sequence}",
        "creditor_account": "7001",
        "debtor_account": "4001",
        "currency": "ZAR",
        "amount_raw": "000000000000100",
        "amount": Decimal("1.00"),
        "version": 0,
        "created_at": START_TIME,
        "updated_at": START_TIME,
        "staged_at": START_TIME,
        **columns,
    }


def make_header_row(arrival_id: str, tx_count: int, **columns) -> dict:
    return {
        "id": f"header/{arrival_id}",
        "arrival_id": arrival_id,
        "msg_id_raw": "ACMEPY2025030308000002",
        "msg_id": "ACMEPY2025030308000002",
        "created_ts": "20250303080000",
        "tx_count": tx_count,
        "initg_pty": "ACME01",
        "business_date": "20250303",
        "layout_version": 2,
        "version": 0,
        "created_at": START_TIME,
        "updated_at": START_TIME,
        **columns,
    }


def make_arrow_table(table: schemas.Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_df(spark, table: schemas.Table, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_exchange(spark, books: dict[str, bytes]) -> BookTable:
    rows = [{"input_file": name, "content": content} for name, content in books.items()]
    return BookTable(lambda: make_df(spark, schemas.BOOK_FILES, rows))


def write_files(root: Path, books: dict[str, bytes]) -> str:
    for name, content in books.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def write_data_folder(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(
            table, rows_by_table.get(table.name, [])
        ).drop_columns(list(_STORE_ONLY_COLUMNS.get(table.name, ())))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted in ascending order."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def _normalize_value(value):
    return (
        float(f"{value:.10g}")
        if isinstance(value, float) and math.isfinite(value)
        else value
    )


def _count_row_occurrences(table: pa.Table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_counts = _count_row_occurrences(actual)
    expected_counts = _count_row_occurrences(expected)
    assert (
        actual_counts == expected_counts
    ), f"extra: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\ndiffers from\n{expected.schema}"
