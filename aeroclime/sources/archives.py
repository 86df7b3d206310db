"""Verify and read the download folder, which holds one gzip archive of raw records per station and year.

Archives are loaded all or nothing. Spark's text reader would emit the lines preceding any corruption, so a first pass
verifies the archives and a second reads only the valid ones. Both passes stream the data, regardless of file size.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeroclime.functions.records import FIXED_WIDTH
from aeroclime.sources.fileio import Folder, decompress_gzip, align_chunks_to_lines
from aeroclime.sources.folders import compute_task_count

LARGE_ARCHIVE_RECORDS = 100_000
ARCHIVE_NAME = "concat(usaf, '-', wban, '-', year, '.gz')"
HAS_ARCHIVE_NAME = r"file_name RLIKE r'^[A-Z0-9]{6}-\d{5}-\d{4}\.gz\z'"
FILE_KEYS = ("usaf", "wban", "year")
KEYS_FROM_NAME = (
    "substr(file_name, 1, 6) AS usaf",
    "substr(file_name, 8, 5) AS wban",
    "try_cast(substr(file_name, 14, 4) AS INT) AS year",
)


def verify_archives(
    files: DataFrame, folder: str | None = None, is_archive: str = HAS_ARCHIVE_NAME
) -> DataFrame:
    """Assign each file a status: 'damaged', 'empty' or 'sound' if it matches `is_archive`, otherwise 'ignored'.

    `files` must have file_name and n_bytes columns. Content is read from `folder` if given, otherwise from a
    file_bytes column. Intact files also get n_records and n_short_lines. Storage errors fail the task so that Spark
    retries it, instead of marking the file as damaged.
    """
    source = None if folder is None else Folder(folder)
    passthrough_cols = [column for column in files.columns if column != "file_bytes"]
    counts_type = pa.struct([("n_records", pa.int64()), ("n_short_lines", pa.int64())])

    def count_lines(batch: pa.RecordBatch, row_index: int) -> dict[str, int] | None:
        if not batch["is_archive"][row_index].as_py():
            return None
        file_name = batch["file_name"][row_index].as_py()
        n_records = n_lines = 0
        with (
            source.open(file_name)
            if source
            else pa.BufferReader(batch["file_bytes"][row_index].as_buffer())
        ) as stream:
            try:
                for block in align_chunks_to_lines(decompress_gzip(stream)):
                    newline_offsets = np.flatnonzero(
                        np.frombuffer(block, np.uint8) == ord("\n")
                    )
                    line_lengths = (
                        np.diff(newline_offsets, prepend=-1, append=len(block)) - 1
                    )
                    n_lines += np.count_nonzero(line_lengths)
                    n_records += np.count_nonzero(line_lengths >= FIXED_WIDTH)
            except zlib.error:
                return None
        return {"n_records": n_records, "n_short_lines": n_lines - n_records}

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_counts = pa.array(
                [count_lines(batch, row_index) for row_index in range(batch.num_rows)],
                counts_type,
            )
            yield batch.select([*passthrough_cols, "is_archive"]).append_column(
                "found", line_counts
            )

    flagged_files = files.selectExpr("*", f"{is_archive} AS is_archive")
    null_counts_expr = (
        "CAST(NULL AS STRUCT<n_records: BIGINT, n_short_lines: BIGINT>) AS found"
    )
    checked_files = flagged_files.mapInArrow(
        verify_partition,
        flagged_files.selectExpr(
            *passthrough_cols, "is_archive", null_counts_expr
        ).schema,
    )
    status_expr = """
        CASE WHEN NOT is_archive THEN 'ignored'
             WHEN found IS NULL THEN 'damaged'
             WHEN found.n_records = 0 THEN 'empty'
             ELSE 'sound' END AS status"""
    return checked_files.selectExpr(
        "file_name", status_expr, "* EXCEPT (file_name, is_archive, found)", "found.*"
    )


def _read_blocks(
    files: DataFrame, folder: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    source = Folder(folder)
    column_names = list(passthrough_cols)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, file_name in enumerate(batch["file_name"].to_pylist()):
                file_metadata = batch.select(column_names).take([row_index])
                first_line = 1
                with source.open(file_name) as stream:
                    for block in align_chunks_to_lines(decompress_gzip(stream)):
                        yield file_metadata.append_column(
                            "first_line", [first_line]
                        ).append_column("block", [block])
                        first_line += block.count(b"\n")

    schema = files.selectExpr(
        *passthrough_cols, "0L AS first_line", "binary('') AS block"
    ).schema
    return files.selectExpr(
        *dict.fromkeys(["file_name", *passthrough_cols])
    ).mapInArrow(read_partition, schema)


def read_lines(
    files: DataFrame,
    folder: str,
    passthrough_cols: Sequence[str],
    large_records: int = LARGE_ARCHIVE_RECORDS,
    numbered: bool = False,
) -> DataFrame:
    """Read each line of the archives that passed `verify_archives` as `record_text`, with its file's `passthrough_cols`.

    Gzip is not splittable, so one task decompresses each file. Blocks from files with more than `large_records` records
    are then repartitioned, since decoding costs far more than decompression. `numbered` adds a `line_number` column.
    """
    spark = files.sparkSession
    is_large = f"n_records > {large_records}"
    n_files, n_bytes, n_large_files, n_large_records = files.selectExpr(
        "count(*)",
        "coalesce(sum(n_bytes), 0)",
        f"count_if({is_large})",
        f"sum(n_records) FILTER (WHERE {is_large})",
    ).first()
    blocks = _read_blocks(
        files.filter(f"NOT {is_large}").repartition(
            compute_task_count(spark, n_files, n_bytes)
        ),
        folder,
        passthrough_cols,
    )
    if n_large_files:
        large_file_blocks = _read_blocks(
            files.filter(is_large).repartition(n_large_files), folder, passthrough_cols
        )
        n_partitions = max(
            n_large_records // large_records, spark.sparkContext.defaultParallelism
        )
        blocks = blocks.unionByName(
            large_file_blocks.repartition(n_partitions, *passthrough_cols, "first_line")
        )
    lines = blocks.selectExpr(
        "*",
        r"posexplode(split(decode(block, 'ISO-8859-1'), '\n')) AS (place, record_text)",
    )
    return lines.selectExpr(
        *passthrough_cols,
        *(["first_line + place AS line_number"] if numbered else []),
        "record_text",
    )
