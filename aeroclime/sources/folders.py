"""Folder listings as DataFrames with one row per file, so that joins can select which files to open."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aeroclime.sources.fileio import Folder

TASK_BYTES = 32 << 20
OPEN_COST_BYTES = 64 << 10


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the file_name, n_bytes and modified_ns of every file directly in `folder`, including empty files.

    The listing is taken eagerly, so all downstream steps and retries see the same files.
    """
    source = Folder(folder)
    if not source.has():
        raise FileNotFoundError(f"There is no folder at {source.address}")
    files = [entry for entry in source.entries() if entry.is_file]
    listing = {
        "file_name": pa.array([file.base_name for file in files], pa.string()),
        "n_bytes": pa.array([file.size for file in files], pa.int64()),
        "modified_ns": pa.array([file.mtime_ns for file in files], pa.int64()),
    }
    return spark.createDataFrame(pa.table(listing))


def compute_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Return the number of tasks needed to use every core and bound the bytes read per task."""
    n_tasks_by_size = (n_bytes + n_files * OPEN_COST_BYTES) // TASK_BYTES
    return max(1, n_tasks_by_size, min(n_files, spark.sparkContext.defaultParallelism))


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition `files` based on the row count and the total `n_bytes` to read."""
    n_files, n_bytes = files.selectExpr("count(*)", "coalesce(sum(n_bytes), 0)").first()
    return files.repartition(compute_task_count(files.sparkSession, n_files, n_bytes))


def run_for_side_effects(df: DataFrame) -> None:
    """Execute a plan whose tasks write their own files, discarding its output with the noop sink."""
    df.write.format("noop").mode("append").save()


def unpack_files(df: DataFrame, content_col: str, folder: str) -> str:
    """Write each row's `content_col` to a file in `folder` named by its file_name column, and return `folder`."""
    target = Folder(folder)
    target.make()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                with target.create(file_name.as_py()) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    files = df.selectExpr("file_name", f"CAST({content_col} AS BINARY) AS content")
    run_for_side_effects(files.mapInArrow(write_files, "file_name string"))
    return folder
