"""Write stored arrivals as books, in the fixed-width format that the ingest job reads."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby, islice, starmap
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    left,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
)

from bookmill import filesystem
from bookmill.functions.records import split_lines
from bookmill.functions.text import folder_name
from bookmill.layouts import CHARSET, DETAIL_FIELDS, DETAIL_LENGTHS, HEADER_FIELDS, Span
from bookmill.operators.joins import skew_join
from bookmill.operators.pieces import ranges_to_pieces, explode_records
from bookmill.operators.texts import assemble_texts, digest_lines
from bookmill.scratch import materialize
from bookmill.session import configured
from bookmill.sources.books import Books
from bookmill.sources.folder import BookFolder

_HEADER_POSITION = -(2**32)
_HEADER_RECORD_TYPE = "0000"
# Each row is an entire book or a large chunk of one, so cap Arrow batches in bytes to bound Python worker memory.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * 1024 * 1024
}
# Maps a layout field to the entry column holding its raw value, where the two names differ.
_RAW_COLUMNS = {"end_to_end": "e2e_raw", "amount": "amount_raw"}
# A line feed would end the record early, and characters above U+00FF cannot be encoded in ISO-8859-1.
_UNWRITABLE_CHAR_PATTERN = r"[^\x00-\x09\x0B-\xFF]"


def _format_fixed_width_record(field_exprs: Mapping[Span, str]) -> Column:
    """Concatenate SQL expressions, given in span order, padding or truncating each and filling gaps with spaces."""
    parts, position = [], 0
    for span, expr in field_exprs.items():
        parts.append(
            f"space({span.start - position}), rpad(ifnull({expr}, ''), {span.width}, ' ')"
        )
        position = span.end
    return regexp_replace(
        F.expr(f"concat({', '.join(parts)})"), _UNWRITABLE_CHAR_PATTERN, "?"
    )


def render_books(headers_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Render one book per header as (`position`, `line`) rows. The header sorts first and holds the actual count."""
    count_span = HEADER_FIELDS["tx_count"]
    header_record = _format_fixed_width_record(
        {
            Span(0, len(_HEADER_RECORD_TYPE)): f"'{_HEADER_RECORD_TYPE}'",
            HEADER_FIELDS["msg_id"]: "msg_id_raw",
            count_span: f"lpad(string(ifnull(count, 0)), {count_span.width}, '0')",
            HEADER_FIELDS["destination_id"]: "initg_pty",
            HEADER_FIELDS["business_date"]: "business_date",
        }
    )
    header_lines_df = headers_df.join(
        entries_df.groupBy("arrival_id").count(), "arrival_id", "left"
    ).select(
        "arrival_id",
        lit(_HEADER_POSITION).alias("position"),
        header_record.alias("line"),
    )

    full_detail_record = _format_fixed_width_record(
        {span: _RAW_COLUMNS.get(name, name) for name, span in DETAIL_FIELDS.items()}
    )
    length_expr = "CASE layout_version WHEN 1 THEN {V1} WHEN 3 THEN {V3} ELSE {V2} END".format_map(
        DETAIL_LENGTHS
    )
    detail_lines_df = skew_join(
        entries_df,
        headers_df.select("arrival_id", "layout_version"),
        "arrival_id",
        "inner",
    ).select("arrival_id", "sequence", left(full_detail_record, F.expr(length_expr)))
    return header_lines_df.union(detail_lines_df)


def extract_book_name(input_file: str) -> Column:
    """Extract the book name from an output file path. The name is empty for marker, checksum and temporary files."""
    return regexp_extract(input_file, "book=([^/]+)/part-", 1).alias("book")


def write_books(
    headers_df: DataFrame, entries_df: DataFrame, target: BookFolder
) -> DataFrame:
    """Write one file per header into a new folder, under `book=<name>/`, and read them back.

    The result has one row per file, with `book`, `records`, `size_bytes` and `sha256`.
    """
    spark = target.spark
    filesystem.create_folder(spark, target.root)
    book_col = folder_name("arrival_id").alias("book")
    line_counts_df = (
        entries_df.groupBy("arrival_id")
        .count()
        .select(book_col, F.expr("count + 1 AS count"))
    )
    texts = assemble_texts(
        render_books(headers_df, entries_df).select(book_col, "position", "line"),
        "book",
        CHARSET,
        line_counts_df,
    )
    chunk_dfs = [df for df in texts if df is not None]
    if filesystem.is_mounted(spark, target.root):
        folder = filesystem.absolute_path(spark, target.root)
        with configured(spark, _SMALL_ARROW_BATCH_CONF):
            return materialize(
                reduce(
                    DataFrame.union, (_write_to_mount(df, folder) for df in chunk_dfs)
                )
            )
    for df in chunk_dfs:
        # The text writer copies a string's bytes unchanged, so the cast lets it write ISO-8859-1.
        df.selectExpr("book", "string(bytes)").write.mode("append").partitionBy(
            "book"
        ).text(target.root)
    return _summarize_book_files(target.open())


def _write_to_mount(chunks_df: DataFrame, folder: str) -> DataFrame:
    """Write and checksum the files on the executors, so that the driver does not have to commit or list them.

    Each file is written to a temporary path and then renamed atomically, so failed or retried tasks are safe.
    """

    def write_file(book: str, rows: Iterable[tuple[str, bytes]]) -> dict:
        temp_path = Path(folder, f"book={book}", f".{uuid.uuid4().hex}")
        temp_path.parent.mkdir(exist_ok=True)
        with temp_path.open("wb") as file:
            file.writelines(chunk + b"\n" for _, chunk in rows)
        digest, record_count = hashlib.sha256(), 0
        with temp_path.replace(temp_path.with_name("part-00000.txt")).open(
            "rb"
        ) as file:
            while block := file.read(1 << 20):
                digest.update(block)
                record_count += block.count(b"\n")
            return {
                "book": book,
                "records": record_count,
                "size_bytes": file.tell(),
                "sha256": digest.hexdigest(),
            }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["book"].to_pylist(), batch["bytes"].to_pylist())
        )
        file_stats = starmap(write_file, groupby(rows, itemgetter(0)))
        while stats_batch := list(islice(file_stats, 1000)):
            yield pa.RecordBatch.from_pylist(stats_batch)

    return chunks_df.mapInArrow(
        write_partition, "book string, records bigint, size_bytes bigint, sha256 string"
    )


def _summarize_book_files(books: Books) -> DataFrame:
    summary_df = books.files.select(
        "input_file",
        size(split_lines("content")).cast("bigint").alias("records"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )
    if books.split is not None:
        lines_df = explode_records(ranges_to_pieces(books.split)).selectExpr(
            "*", "record_index AS position", "record_text AS line"
        )
        sizes_df = lines_df.groupBy("input_file").agg(
            F.expr("count(*) AS records"),
            F.expr("sum(record_length + 1) AS size_bytes"),
        )
        summary_df = summary_df.unionByName(
            sizes_df.join(digest_lines(lines_df, "input_file", CHARSET), "input_file")
        )
    return summary_df.select(
        extract_book_name("input_file"), "records", "size_bytes", "sha256"
    ).filter("book != ''")
