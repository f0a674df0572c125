import pyarrow.parquet as pq
import pytest

from bookmill.catalog import REPORTS
from bookmill.cli import main
from bookmill.schemas import ARRIVALS, OUTCOMES, TX_ENTRY
from bookmill.sources.folder import BookFolder
from tests.support import (
    make_arrow_table,
    make_entry_row,
    make_launch_row,
    make_valid_book,
    collect_sorted_tuples,
    write_data_folder,
    write_files,
)


@pytest.fixture
def loading(store, tmp_path):
    books_dir = write_files(
        tmp_path / "books",
        {"good.txt": make_valid_book(2), "old.txt": make_valid_book(1, version="01")},
    )
    return [
        "--store",
        store.root,
        "--book-folder",
        books_dir,
        "--outcome-folder",
        str(tmp_path / "outcomes"),
    ]


def test_exit_codes_distinguish_business_outcomes_from_failures(
    store, loading, tmp_path, capsys
):
    def run_launch(arrival_id, input_file, *options):
        book_args = ["--arrival-id", arrival_id, "--input-file", input_file]
        exit_code = main(["launch", *loading, *book_args, *options])
        return exit_code, capsys.readouterr().out.strip()

    assert run_launch("a", "absent.txt", "--job-name", "one") == (
        1,
        "FAILED: missing_file",
    )
    rejection_message = "FILE_FATAL: V1 layout fails closed in production (A-2)"
    assert run_launch("a", "old.txt", "--job-name", "two") == (0, rejection_message)
    assert run_launch("a", "good.txt") == (3, "REFUSED: already_complete")
    assert run_launch(
        "a", "old.txt", "--attempt", "2", "--v1-enabled", "--job-name", "two"
    ) == (0, "ACCEPTED: 1 entries")
    assert collect_sorted_tuples(store.read(OUTCOMES), "job_name", "verdict") == [
        ("two", "BUSINESS_FILE_FATAL")
    ]
    assert {
        file.name: file.read_text() for file in tmp_path.glob("outcomes/[!.]*")
    } == {"two": "BUSINESS_FILE_FATAL\n"}


def test_store_lifecycle_from_adopt_to_report(spark, store, loading, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data",
        tx_entry=[make_entry_row("adopted", 1)],
        staged_entries=[make_entry_row("staged", 1, write_id=1)],
        arrivals=[make_launch_row(1, "queued", "good.txt")],
        job_runs=[
            {
                "run_id": 7,
                "arrival_id": "resumed",
                "input_file": "good.txt",
                "status": "STARTED",
            }
        ],
    )
    (tmp_path / "queue").mkdir()
    pq.write_table(
        make_arrow_table(ARRIVALS, [make_launch_row(2, "streamed", "good.txt")]),
        tmp_path / "queue" / "1.parquet",
    )
    commands = [
        ["adopt", "--store", store.root, "--data", data_dir],
        ["ingest", *loading, "--launches", f"{data_dir}/arrivals.parquet"],
        [
            "stream",
            *loading,
            "--launches",
            str(tmp_path / "queue"),
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        ],
        ["resume", *loading],
        [
            "apply-writes",
            "--store",
            store.root,
            "--writes",
            f"{data_dir}/staged_entries.parquet",
            "--strict",
        ],
        ["repair", "--store", store.root, "--amount-scale", "1"],
        ["compact", "--store", store.root],
        [
            "report",
            "entry_count_reconciliation",
            "--data",
            store.root,
            "--out",
            str(tmp_path / "report"),
        ],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert len(store.snapshot().folders(TX_ENTRY)) == 1
    assert set(
        collect_sorted_tuples(
            store.read(TX_ENTRY).selectExpr("amount", "length(content_hash) AS n")
        )
    ) == {(10, 64), (20, 64)}
    entry_counts = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "report")), "arrival_id", "entries"
        )
    )
    assert entry_counts == {
        "adopted": 1,
        "queued": 2,
        "resumed": 2,
        "staged": 1,
        "streamed": 2,
    }
    assert sorted(file.name for file in tmp_path.glob("outcomes/*")) == [
        "local-1",
        "local-2",
        "local-7",
    ]


def test_diagnostics_run_on_folder_with_large_book(spark, tmp_path):
    large_book = make_valid_book(30_000) + b"cut short on purpose"
    source_args = [
        "--book-folder",
        write_files(tmp_path / "books", {"_large.txt": large_book}),
    ]
    assert len(large_book) > BookFolder.range_bytes

    def run_and_read_output(*command):
        assert main([*command, *source_args, "--out", str(tmp_path / command[-1])]) == 0
        return spark.read.parquet(str(tmp_path / command[-1]))

    assert collect_sorted_tuples(
        run_and_read_output("report", "faulty_record_quarantine"), "record_index"
    ) == [(0,), (30_001,)]
    assert collect_sorted_tuples(
        run_and_read_output("report", "book_length_profile"), "size_bytes", "v2_details"
    ) == [(len(large_book), 30_000)]
    assert collect_sorted_tuples(run_and_read_output("triage"), "path", "status") == [
        ("_large.txt", "FILE_FATAL")
    ]
    with pytest.raises(SystemExit, match="data folder"):
        main(["report", "book_diff", *source_args])


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.splitlines())
