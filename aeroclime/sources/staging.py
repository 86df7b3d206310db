"""The staging folder: one CSV file of cleaned reports per airport and year, named `<icao>_<year>.csv`."""

import itertools
import operator
import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aeroclime.functions.text import MISSING, comma_join, literal
from aeroclime.measures import MEASURE_NAMES
from aeroclime.operators.frames import summarize
from aeroclime.operators.staged import IS_CSV, STAGED_COLUMNS
from aeroclime.session import new_scratch_folder
from aeroclime.sources.fileio import (
    BLOCK_BYTES,
    Folder,
    qualify_path,
    read_to_line_end,
    slices_by,
)
from aeroclime.sources.folders import (
    list_files,
    run_for_side_effects,
    repartition_by_size,
)
from aeroclime.sources.outputs import CSV_OPTIONS

RANGE_BYTES = 4 * BLOCK_BYTES
PART_ROWS = 250_000
# Sentinel part number for a file that is written by a single task.
WHOLE_FILE_PART = -1
HEADER = (",".join(STAGED_COLUMNS) + "\n").encode()

# Percent-encode ICAO codes that would produce a hidden file or a path outside the folder.
_ESCAPED_ICAO = r"if(icao RLIKE r'^[._]|[/:%\p{Cntrl}]', regexp_replace(hex(icao), '..', '%$0'), icao)"
STAGED_NAME = f"concat(coalesce({_ESCAPED_ICAO}, '{MISSING}'), '_', year, '.csv')"


def _read_ranges(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Read each byte range, aligning both ends to the next line start and prepending the file's header."""
    source_dir = Folder(folder)

    def read_range(file_name: str, start: int, n_bytes: int, is_csv: bool) -> bytes:
        if not is_csv:
            return b""
        with source_dir.open(file_name) as stream:
            header = read_to_line_end(stream, 0)
            start_pos, end_pos = (
                offset + len(read_to_line_end(stream, offset))
                for offset in (start, start + n_bytes)
            )
            stream.seek(start_pos)
            return header + stream.read(end_pos - start_pos)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield pa.record_batch(
                    {
                        "file_name": [split["file_name"]],
                        "content": [read_range(**split)],
                    }
                )

    splits_df = repartition_by_size(
        ranges_df.selectExpr("file_name", "start", "n_bytes", f"{IS_CSV} AS is_csv")
    )
    contents_df = splits_df.mapInArrow(
        read_partition, "file_name string, content binary"
    )
    return contents_df.selectExpr(
        "file_name", "make_valid_utf8(CAST(content AS STRING)) AS file_text"
    )


def read_texts(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the folder's files as (file_name, file_text) rows.

    Schemas vary between files, so each line needs its own file's header, which Spark's CSV reader does not expose.
    A large file is split across tasks into multiple rows, each holding the header and a range of complete lines.
    """
    start_expr = f"explode(sequence(0, if({IS_CSV}, greatest(n_bytes - 1, 0), 0), {range_bytes})) AS start"
    files_df = list_files(spark, folder).selectExpr("file_name", "n_bytes", start_expr)
    ranges_df = files_df.selectExpr(
        "file_name", "start", f"least(n_bytes - start, {range_bytes}) AS n_bytes"
    )
    return _read_ranges(ranges_df, folder)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_texts`, but read only the headers, which is enough to detect unreadable files."""
    return _read_ranges(
        list_files(spark, folder).selectExpr("file_name", "0 AS start", "0 AS n_bytes"),
        folder,
    )


def read_uniform_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written entirely by `write_files`, including each row's icao and year.

    The files share one schema, so Spark's CSV reader can be used. The read fails on a mismatched header.
    """
    schema = ", ".join(
        [
            "date date",
            "time string",
            "icao string",
            *(f"{name} double" for name in MEASURE_NAMES),
        ]
    )
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, enforceSchema=False, pathGlobFilter="*.csv", lineSep="\n"
    )
    year_expr = (
        r"CAST(regexp_extract(_metadata.file_name, r'_(\d+)\.csv\z') AS INT) AS year"
    )
    return reader.csv(qualify_path(folder)).selectExpr(
        "icao", year_expr, "date", "time", *MEASURE_NAMES
    )


def _write_parts(lines: DataFrame, target_dir: Folder, parts_dir: Folder) -> DataFrame:
    """Write lines, pre-grouped by file_name and part, and return those keys. Unsplit files go to `target_dir`."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name, part), group in itertools.groupby(
            slices_by(batches, ["file_name", "part"]), operator.itemgetter(0)
        ):
            with (
                target_dir.create(name)
                if part == WHOLE_FILE_PART
                else parts_dir.create(f"{name}.{part}")
            ) as stream:
                stream.write(HEADER if part == WHOLE_FILE_PART else b"")
                for _, batch in group:
                    stream.write(b"".join(batch["line"].to_pylist()))
            yield pa.record_batch({"file_name": [name], "part": [part]})

    return lines.mapInArrow(write_partition, "file_name string, part bigint")


def _concatenate_parts(
    files_df: DataFrame, target_dir: Folder, parts_dir: Folder
) -> None:
    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with target_dir.create(file["file_name"]) as output_stream:
                    output_stream.write(HEADER)
                    for part in file["parts"]:
                        with parts_dir.open(
                            f"{file['file_name']}.{part}"
                        ) as part_stream:
                            shutil.copyfileobj(part_stream, output_stream, BLOCK_BYTES)
            yield batch.select(["file_name"])

    run_for_side_effects(files_df.mapInArrow(concatenate, "file_name string"))


def write_files(
    df: DataFrame, airport_years_df: DataFrame, folder: str, part_rows: int = PART_ROWS
) -> None:
    """Stage `df` as one file per icao and year, overwriting only the matching files.

    Both DataFrames must have `n_records`, an upper bound on the airport-year's row count. Airport-years above
    `part_rows` are range-partitioned by time, sorted and written in parallel, then concatenated into a file that is
    byte-identical to a single-task write. A file gets its final name only once it is complete.
    """
    spark = df.sparkSession
    target_dir = Folder(folder)
    parts_dir = Folder(new_scratch_folder(spark, "staged-parts"))
    target_dir.make()
    is_large = f"n_records > {part_rows}"
    n_rows, n_large_rows, n_large_files = airport_years_df.selectExpr(
        "coalesce(sum(n_records), 0)",
        f"sum(n_records) FILTER (WHERE {is_large})",
        f"count_if({is_large})",
    ).first()
    staged_df = df.selectExpr("*", f"{STAGED_NAME} AS file_name")
    sort_cols = ("file_name", *STAGED_COLUMNS)
    options_sql = comma_join(
        literal(str(item)) for option in CSV_OPTIONS.items() for item in option
    )
    line_expr = rf"binary(concat(to_csv(struct({comma_join(STAGED_COLUMNS)}), map({options_sql})), '\n')) AS line"

    def sort_and_write(partitioned_df: DataFrame, part_expr: str | int) -> DataFrame:
        lines = partitioned_df.sortWithinPartitions(*sort_cols).selectExpr(
            "file_name", f"{part_expr} AS part", line_expr
        )
        return _write_parts(lines, target_dir, parts_dir)

    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // PART_ROWS)
    run_for_side_effects(
        sort_and_write(
            staged_df.filter(f"NOT {is_large}").repartition(n_partitions, "file_name"),
            WHOLE_FILE_PART,
        )
    )
    if n_large_files:
        large_df = staged_df.filter(is_large).repartitionByRange(
            n_large_rows // part_rows + 1, *sort_cols
        )
        sorted_parts_expr = "sort_array(collect_list(part)) AS parts"
        files_df = summarize(
            sort_and_write(large_df, "spark_partition_id()"),
            ["file_name"],
            sorted_parts_expr,
        )
        _concatenate_parts(files_df.repartition(n_large_files), target_dir, parts_dir)
