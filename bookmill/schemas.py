"""Declared schemas, keys and constraints of the tables that the jobs read and write."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Attributes:
        columns: ordered mapping of column name to Spark SQL type.
        key: the upsert key columns. A table without a key is append-only.
        required: columns that must be non-null in new rows.
        widths: maximum length in characters per column for new rows.
        indexed: whether a store maintains an index from each value of the first key column to its data files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    indexed: bool = False

    @property
    def index(self) -> "Table":
        return Table(
            f"{self.name}_files",
            {self.key[0]: self.columns[self.key[0]], "file": "string"},
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def only(self, *names: str) -> "Table":
        """Return a copy of this table definition projected to the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that Spark's optimizer recognizes as empty."""
        null_columns = ", ".join(
            f"NULL::{dtype} AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def complete(self, df: DataFrame) -> DataFrame:
        """Add any missing optional columns as nulls, then apply `conform`."""
        missing_columns = self.columns.keys() - {*df.columns, *self.required}
        return self.conform(
            df.selectExpr("*", *(f"NULL AS {name}" for name in missing_columns))
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        source_types = dict(df.dtypes)
        return df.selectExpr(
            *(
                name if source_types[name] == dtype else f"{name}::{dtype} AS {name}"
                for name, dtype in self.columns.items()
            )
        )


HEADER_VALUE_COLUMNS = {
    "msg_id_raw": "string",
    "msg_id": "string",
    "created_ts": "string",
    "tx_count": "int",
    "initg_pty": "string",
    "business_date": "string",
    "client_token": "string",
    "layout_version": "int",
}

ENTRY_VALUE_COLUMNS = {
    "record_type": "string",
    "e2e_raw": "string",
    "e2e": "string",
    "creditor_account": "string",
    "contract_ref": "string",
    "currency": "string",
    "amount_raw": "string",
    "amount": AMOUNT_TYPE,
    "branch_code": "string",
    "debtor_name": "string",
    "debtor_account": "string",
    "acc_type_seq": "string",
    "mandate_ref": "string",
    "content_hash": "string",
}

# Set when a row is inserted and never changed by an update.
_AUDIT_COLUMNS = {
    "version": "bigint",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}

# The latest queued launch and staged write that wrote the row, and the latest upsert action.
# Imported tables may lack these columns.
_HEADER_LINEAGE_COLUMNS = {"launch_id": "bigint", "action": "string"}
ENTRY_LINEAGE_COLUMNS = {**_HEADER_LINEAGE_COLUMNS, "write_id": "bigint"}

# The two stored tables, with the not-null and length constraints that their consumers rely on.
TX_HEADER = Table(
    "tx_header",
    {
        "id": "string",
        "arrival_id": "string",
        **HEADER_VALUE_COLUMNS,
        **_AUDIT_COLUMNS,
        **_HEADER_LINEAGE_COLUMNS,
    },
    key=("arrival_id",),
    required=(
        "arrival_id",
        *(name for name in HEADER_VALUE_COLUMNS if name != "client_token"),
    ),
    widths={
        "msg_id_raw": 35,
        "msg_id": 35,
        "created_ts": 14,
        "initg_pty": 35,
        "business_date": 8,
        "client_token": 16,
    },
)

TX_ENTRY = Table(
    "tx_entry",
    {
        "id": "string",
        "arrival_id": "string",
        "sequence": "int",
        **ENTRY_VALUE_COLUMNS,
        **_AUDIT_COLUMNS,
        **ENTRY_LINEAGE_COLUMNS,
    },
    key=("arrival_id", "sequence"),
    required=(
        "arrival_id",
        "sequence",
        "record_type",
        "e2e_raw",
        "e2e",
        "creditor_account",
        "currency",
        "amount_raw",
        "amount",
    ),
    widths={
        "record_type": 2,
        "e2e_raw": 35,
        "e2e": 35,
        "creditor_account": 23,
        "contract_ref": 14,
        "currency": 3,
        "amount_raw": 15,
        "branch_code": 11,
        "debtor_name": 35,
        "debtor_account": 23,
        "acc_type_seq": 8,
        "mandate_ref": 35,
        "content_hash": 64,
    },
    indexed=True,
)

# Only the runs of queued launches have a launch_id.
JOB_RUNS = Table(
    "job_runs",
    {
        "run_id": "bigint",
        "arrival_id": "string",
        "attempt": "int",
        "input_file": "string",
        "original_name": "string",
        "job_name": "string",
        "status": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "last_updated": "timestamp",
        "exit_message": "string",
        "launch_id": "bigint",
    },
    key=("run_id",),
)

# Imported outcomes may lack launch_id and reason.
OUTCOMES = Table(
    "outcomes",
    {
        "job_name": "string",
        "verdict": "string",
        "written_at": "timestamp",
        "launch_id": "bigint",
        "reason": "string",
    },
)

# The first terminal status of each queued launch, including refused ones. Logged launches are not dequeued again.
LAUNCH_LOG = Table(
    "launch_log",
    {
        "launch_id": "bigint",
        "arrival_id": "string",
        "attempt": "int",
        "input_file": "string",
        "job_name": "string",
        "layout_version": "int",
        "status": "string",
        "fault": "string",
        "reason": "string",
        "entries_written": "bigint",
    },
)

ARRIVALS = Table(
    "arrivals",
    {
        "launch_id": "bigint",
        "arrival_id": "string",
        "attempt": "int",
        "input_file": "string",
        "original_name": "string",
        "job_name": "string",
        "requested_at": "timestamp",
    },
    required=("launch_id", "arrival_id"),
)

BOOK_FILES = Table(
    "book_files",
    {
        "input_file": "string",
        "client_dir": "string",
        "route": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
)

STAGED_ENTRIES = Table(
    "staged_entries",
    {
        "write_id": "bigint",
        "arrival_id": "string",
        "sequence": "int",
        **ENTRY_VALUE_COLUMNS,
        "staged_at": "timestamp",
    },
)

BOOK_MANIFESTS = Table("book_manifests", {"input_file": "string", "csv_text": "string"})

RECORD_LAYOUTS = Table(
    "record_layouts",
    {
        "layout": "string",
        "field_name": "string",
        "record_length": "int",
        "start_pos": "int",
        "end_pos": "int",
    },
)
