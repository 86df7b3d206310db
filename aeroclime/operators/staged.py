"""Validate, parse and aggregate staged CSV files, whose schemas vary due to older runs and manual edits.

The input has the columns file_name and file_text. A large file may be split across several rows, each starting with
the file's header line.
"""

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import complete_decimal_mean
from aeroclime.functions.text import (
    split_csv_line,
    parse_decimal,
    comma_join,
    literal,
    null_if_missing,
)
from aeroclime.functions.times import parse_hour, hour_label, parse_iso_date, pad_time
from aeroclime.measures import MEASURE_NAMES, MEASURES
from aeroclime.operators.frames import with_column_exprs, summarize

STAGED_COLUMNS = ("date", "time", "icao", *MEASURE_NAMES)
IS_CSV = "endswith(file_name, '.csv')"

_MISSING_COLUMNS = (
    f"array_except(array({comma_join(map(literal, STAGED_COLUMNS))}), header)"
)
_LINES = r"split(replace(file_text, '\r\n', '\n'), '\n')"


def _with_header(files: DataFrame) -> DataFrame:
    first_line = r"regexp_replace(substring_index(file_text, '\n', 1), r'\r\z', '')"
    return with_column_exprs(
        with_column_exprs(files, header=first_line), header=split_csv_line("header")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each file as 'ignored' (no .csv extension), 'unreadable' (missing required columns) or 'usable'.

    Unreadable files report missing_columns. Usable files report n_rows, the count of non-empty lines after the header.
    """
    file_stats = summarize(
        _with_header(files),
        [
            "file_name",
            f"CASE WHEN {IS_CSV} THEN array_join({_MISSING_COLUMNS}, ',') END AS lacking",
        ],
        f"sum(size(array_remove({_LINES}, '')) - 1) AS n_rows",
    )
    return file_stats.selectExpr(
        "file_name",
        "CASE WHEN lacking IS NULL THEN 'ignored' WHEN lacking <> '' THEN 'unreadable' ELSE 'usable' END AS status",
        "nullif(lacking, '') AS missing_columns",
        "CASE WHEN lacking = '' THEN n_rows END AS n_rows",
    )


def parse_staged_rows(files: DataFrame) -> DataFrame:
    """Parse usable files into typed rows, mapping columns by each file's header. Malformed values become null."""
    column_indices = comma_join(
        f"CAST(array_position(header, {literal(name)}) - 1 AS INT)"
        for name in STAGED_COLUMNS
    )
    usable_files = with_column_exprs(
        _with_header(files).filter(f"{IS_CSV} AND size({_MISSING_COLUMNS}) = 0"),
        places=f"array({column_indices})",
    )
    lines = usable_files.selectExpr(
        "file_name", "places", f"posexplode({_LINES}) AS (line_number, line)"
    )
    split_lines = with_column_exprs(
        lines.filter("line_number > 0 AND line <> ''"), cells=split_csv_line("line")
    )
    raw_rows = with_column_exprs(
        split_lines,
        **{
            name: f"get(cells, places[{index}])"
            for index, name in enumerate(STAGED_COLUMNS)
        },
    )
    return raw_rows.selectExpr(
        "file_name",
        f"{parse_iso_date('date')} AS date",
        f"{pad_time(null_if_missing('time'))} AS time",
        f"{null_if_missing('icao')} AS icao",
        *(f"{parse_decimal(name)} AS {name}" for name in MEASURE_NAMES),
    )


def hourly_means(df: DataFrame) -> DataFrame:
    """Average `parse_staged_rows` output per file, date, airport and hour. A mean is null if any input is null."""
    mean_exprs = [
        f"{complete_decimal_mean(measure.name)} AS {measure.hourly}"
        for measure in MEASURES
    ]
    hourly = summarize(
        df,
        ["file_name", "date", "icao", f"{parse_hour('time')} AS time_utc"],
        *mean_exprs,
    )
    return with_column_exprs(hourly, time_utc=hour_label("time_utc"))
