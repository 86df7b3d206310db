"""Publish job results.

Each run writes to a new numbered folder (`run-000001` and so on), and the latest complete run is the current result.
Readers therefore never see partial output, a failed run leaves the last successful one intact, and nothing is deleted.
"""

import re

from pyspark.sql import DataFrame

from aeroclime.functions.text import MISSING
from aeroclime.sources.fileio import Folder

# Standard CSV with a header, quotes escaped by doubling, NA for null and no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": MISSING,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
COMPLETE_MARKER = "_COMPLETE"


def _list_run_numbers(folder: Folder) -> list[int]:
    matches = (
        re.fullmatch(r"run-(\d+)", entry.base_name) for entry in folder.entries()
    )
    return sorted(int(match[1]) for match in matches if match)


def _format_run_name(number: int) -> str:
    return f"run-{number:06d}"


def get_latest_complete_run(folder: str) -> str | None:
    """Return the URI of the latest complete run in `folder`, or None if no run has completed."""
    output_dir = Folder(folder)
    complete_runs = (
        run_name
        for run_name in map(_format_run_name, reversed(_list_run_numbers(output_dir)))
        if output_dir.has(f"{run_name}/{COMPLETE_MARKER}")
    )
    return next(
        (f"{output_dir.address}/{run_name}" for run_name in complete_runs), None
    )


def _publish(
    df: DataFrame, folder: str, file_format: str, **options: object
) -> DataFrame:
    output_dir = Folder(folder)
    run_name = _format_run_name(max(_list_run_numbers(output_dir), default=0) + 1)
    df.write.save(f"{output_dir.address}/{run_name}", file_format, **options)
    output_dir.system.open_output_stream(
        f"{output_dir.path}/{run_name}/{COMPLETE_MARKER}"
    ).close()
    return df.sparkSession.read.load(
        f"{output_dir.address}/{run_name}", file_format, df.schema, **options
    )


def publish_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as CSV part files whose names sort in row order, and read it back. Empty input writes only a header."""
    return _publish(df, folder, "csv", **CSV_OPTIONS)


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet and read it back, so that downstream steps do not recompute it."""
    return _publish(df, folder, "parquet")
