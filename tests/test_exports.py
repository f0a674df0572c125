import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bookmill import filesystem
from bookmill.operators import texts
from bookmill.plans.ingest.job import ingest
from bookmill.plans.ingest.verdicts import rejection_notices
from bookmill.plans.stored.columns import SchemaMismatch, check_schema
from bookmill.plans.stored.exports import (
    export_books,
    ordered_entry_export,
    publish_entries,
)
from bookmill.plans.stored.maintenance import amount_rescale, content_hash_backfill
from bookmill.schemas import ARRIVALS, OUTCOMES, TX_ENTRY, TX_HEADER
from bookmill.sinks.outcomes import read_outcome_files, write_outcome_files
from bookmill.sinks.store import Store
from bookmill.sources.folder import BookFolder
from tests.support import (
    encode_records,
    make_detail_records,
    make_entry_row,
    make_exchange,
    make_df,
    make_header_record,
    make_launch_row,
    make_valid_book,
    make_header_row,
    collect_sorted_tuples,
)

BOOKS = {
    "long": make_valid_book(1500),
    "bare": make_valid_book(0),
    "accented": encode_records(
        make_header_record(2, version="03"),
        *make_detail_records(2, name="Caf\xe9\xff", mandate="M1", length=204),
    ),
}


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("ingested")))
    launches_df = make_df(
        spark,
        ARRIVALS,
        [make_launch_row(n, name, name) for n, name in enumerate(BOOKS)],
    )
    ingest(store, launches_df, make_exchange(spark, BOOKS))
    return store.read(TX_HEADER), store.read(TX_ENTRY)


@pytest.mark.parametrize(
    "mounted", [True, False], ids=["from the tasks", "through Hadoop"]
)
def test_exported_books_match_ingested_bytes(
    spark, ingested, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(filesystem, "is_mounted", lambda *_: mounted)
    monkeypatch.setattr(texts, "CHUNK_LINES", 100)
    report_df = export_books(
        *ingested, BookFolder(spark, str(tmp_path / "out"), range_bytes=10_000)
    )
    exported_files = [
        (file.parent.name, file.read_bytes())
        for file in (tmp_path / "out").glob("*/part-*")
    ]
    assert sorted(exported_files) == sorted(
        (f"book={name}", content) for name, content in BOOKS.items()
    )
    assert collect_sorted_tuples(report_df) == sorted(
        (name, content.count(b"\n"), len(content), hashlib.sha256(content).hexdigest())
        for name, content in BOOKS.items()
    )


def test_export_does_not_overwrite_existing_folder(spark, ingested, tmp_path):
    with pytest.raises(FileExistsError):
        export_books(*ingested, BookFolder(spark, str(tmp_path)))


def test_ordered_entry_export_is_sorted_by_key(spark, sample_dir, tmp_path):
    ordered_entry_export(spark, sample_dir, str(tmp_path / "out"))
    rows = [
        row
        for file in sorted(tmp_path.glob("out/part-*"))
        for row in pq.read_table(file).to_pylist()
    ]
    keys = [(row["arrival_id"], row["sequence"]) for row in rows]
    assert len(keys) > 1000 and keys == sorted(keys)


def test_republishing_overwrites_only_affected_date_partition(spark, tmp_path):
    headers_df = make_df(
        spark,
        TX_HEADER,
        [make_header_row("a", 2), make_header_row("b", 1, business_date="20250304")],
    )

    def publish(*entry_rows):
        return publish_entries(
            headers_df, make_df(spark, TX_ENTRY, list(entry_rows)), str(tmp_path)
        )

    def get_other_partition_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("date_key=20250304/*")
        }

    publish(make_entry_row("a", 1), make_entry_row("a", 2), make_entry_row("b", 1))
    original_mtimes = get_other_partition_mtimes()
    republished_df = publish(make_entry_row("a", 3))
    assert collect_sorted_tuples(republished_df, "date_key", "sequence") == [
        ("20250303", 3),
        ("20250304", 1),
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "id") == [
        ("a/3",),
        ("b/1",),
    ]
    assert pq.read_table(tmp_path).num_rows == 2
    assert original_mtimes and get_other_partition_mtimes() == original_mtimes


def test_publish_rejects_folder_with_unrelated_content(spark, ingested, tmp_path):
    (tmp_path / "date_key=20250303").mkdir()
    with pytest.raises(FileExistsError):
        publish_entries(*ingested, str(tmp_path))


def test_writes_one_outcome_file_per_job_name_without_overwriting(spark, tmp_path):
    job_names = [
        "plain",
        "Plain ",
        "é_.x",
        ".hidden",
        "",
        ".",
        "..",
        "../up",
        "a/b",
        "a\nb",
        "%41",
        "x" * 300,
    ]

    def make_outcomes_df(verdict):
        return make_df(
            spark,
            OUTCOMES,
            [
                {"job_name": name, "verdict": f"{verdict}{n}"}
                for n, name in enumerate(job_names)
            ],
        )

    folder = tmp_path / "outcomes"
    assert [
        write_outcome_files(make_outcomes_df(verdict), str(folder)) for verdict in "AB"
    ] == [len(job_names), 0]
    assert (
        len(list(tmp_path.rglob("*")))
        == len(list(folder.iterdir())) + 1
        == len(job_names) + 1
    )
    assert (folder / "Plain ").read_text() == "A1\n"
    assert collect_sorted_tuples(
        read_outcome_files(make_outcomes_df("B"), str(folder))
    ) == collect_sorted_tuples(make_outcomes_df("A"), "job_name", "verdict")


def test_rejection_notices_are_written_idempotently_by_client(
    spark, sample_dir, tmp_path
):
    rejection_notices(spark, sample_dir, str(tmp_path))
    notices_df = rejection_notices(spark, sample_dir, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path))
    assert notices_df.count() > 0
    assert collect_sorted_tuples(
        written_df, "client", "launch_id", "reason"
    ) == collect_sorted_tuples(notices_df, "client_dir", "launch_id", "reason")


@pytest.mark.parametrize(
    ("repair", "column"),
    [(amount_rescale, "amount"), (content_hash_backfill, "content_hash")],
)
def test_repair_is_idempotent_and_changes_only_target_column(
    spark, awkward_dir, tmp_path, repair, column
):
    report_df = repair(spark, awkward_dir, folder=str(tmp_path / "tx_entry.parquet"))
    repair(spark, str(tmp_path), folder=str(tmp_path / "again"))
    paths = (
        Path(awkward_dir, "tx_entry.parquet"),
        tmp_path / "tx_entry.parquet",
        tmp_path / "again",
    )
    original_df, first_run_df, second_run_df = (
        spark.read.parquet(str(path)) for path in paths
    )
    assert collect_sorted_tuples(first_run_df.drop(column)) == collect_sorted_tuples(
        original_df.drop(column)
    )
    assert collect_sorted_tuples(
        first_run_df, *TX_ENTRY.key, column
    ) == collect_sorted_tuples(report_df, *TX_ENTRY.key, column)
    assert (
        collect_sorted_tuples(second_run_df)
        == collect_sorted_tuples(first_run_df)
        != collect_sorted_tuples(original_df)
    )


def test_check_schema_rejects_missing_column_and_extra_flow_column(ingested):
    headers_df, _ = ingested
    check_schema(headers_df, TX_HEADER)
    with pytest.raises(SchemaMismatch, match="lacks msg_id"):
        check_schema(headers_df.drop("msg_id"), TX_HEADER)
    with pytest.raises(SchemaMismatch, match="flow"):
        check_schema(headers_df.selectExpr("*", "'payments' AS Flow"), TX_HEADER)
