"""Read and write single-line outcome files on the executors, for orchestrators that cannot read Parquet."""

import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, octet_length, sha2, when

from bookmill import filesystem
from bookmill.sources.files import repartition_for_file_io, flat_map_files


def outcome_file_name() -> Column:
    """Build the `file` column: the job name if it is a valid file name, otherwise `%` followed by its SHA-256 hash."""
    job_name = col("job_name")
    is_valid_name = job_name.rlike(r"\A(?!\.\.?\z|%)[^/:\\\p{Cntrl}]+\z") & (
        octet_length(job_name) <= 255
    )
    return (
        when(is_valid_name, job_name)
        .otherwise(concat(lit("%"), sha2(job_name, 256)))
        .alias("file")
    )


def write_outcome_files(outcomes_df: DataFrame, folder: str) -> int:
    """Atomically write one verdict file per job name, skipping existing files, and return the number written."""

    def write_outcome(
        fs: FileSystem, root: str, file: str, verdict: str
    ) -> Iterator[dict]:
        if fs.get_file_info(f"{root}/{file}").type == FileType.NotFound:
            temp_path = f"{root}/%draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(f"{verdict}\n".encode())
            fs.move(temp_path, f"{root}/{file}")
            yield {"file": file}

    filesystem.create_folder(outcomes_df.sparkSession, folder, exist_ok=True)
    files_df = repartition_for_file_io(
        outcomes_df.select(outcome_file_name(), "verdict"), "file"
    )
    return flat_map_files(files_df, folder, write_outcome, "file string").count()


def read_outcome_files(runs_df: DataFrame, folder: str) -> DataFrame:
    """Read the `verdict` for each distinct `job_name` in `runs_df` that has an outcome file."""

    def read_outcome(
        fs: FileSystem, root: str, job_name: str, file: str
    ) -> Iterator[dict]:
        if fs.get_file_info(f"{root}/{file}").is_file:
            with fs.open_input_file(f"{root}/{file}") as stream:
                yield {
                    "job_name": job_name,
                    "verdict": stream.read().decode().removesuffix("\n"),
                }

    job_names_df = repartition_for_file_io(
        runs_df.select("job_name").distinct(), "job_name"
    )
    return flat_map_files(
        job_names_df.select("job_name", outcome_file_name()),
        folder,
        read_outcome,
        "job_name string, verdict string",
    )
