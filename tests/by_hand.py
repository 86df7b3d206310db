"""Single-node reference implementation that computes the expected results of the archive jobs.

SQL cannot decompress gzip, so plain Python extracts the archives into the input tables for the SQL statements.
"""

import re
import zlib

import pyarrow as pa

from aeroclime.plans.statements import build_statement
from tests.builders import STAGED_HEADER
from tests.comparing import connect

MEASURE_COLUMNS = STAGED_HEADER.split(",", 3)[3]
DISTINCT_VERSIONS_SQL = (
    f"list_sort(list(DISTINCT [{MEASURE_COLUMNS}, wind_direction]::VARCHAR))"
)


def read_gzip_lines(content: bytes) -> list[str] | None:
    """Return the lines of a gzip file, or None if it is corrupt or truncated."""
    decompressed = b""
    while True:
        decompressor = zlib.decompressobj(wbits=31)
        try:
            decompressed += decompressor.decompress(content)
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        if not (content := decompressor.unused_data):
            return decompressed.decode("latin-1").split("\n")


def _validate_archive(file_name: str, content: bytes) -> dict:
    result = {"file_name": file_name, "status": "ignored", "n_bytes": len(content)}
    result |= {"n_records": None, "n_short_lines": None}
    if not re.fullmatch(r"[A-Z0-9]{6}-[0-9]{5}-[0-9]{4}\.gz", file_name):
        return result
    if (lines := read_gzip_lines(content)) is None:
        return {**result, "status": "damaged"}
    n_records = sum(len(line) >= 105 for line in lines)
    n_short = sum(0 < len(line) < 105 for line in lines)
    return {
        **result,
        "status": "sound" if n_records else "empty",
        "n_records": n_records,
        "n_short_lines": n_short,
    }


def _format_csv(rows: list[tuple]) -> str:
    # The SQL statement cannot parse quoted fields. Replacing commas and quotes is safe because
    # a time value that contains them has no valid hour either way.
    lines = [
        ",".join(
            re.sub('[,"]', "?", "NA" if cell is None else str(cell)) for cell in row
        )
        for row in rows
    ]
    return "\n".join([STAGED_HEADER, *lines])


def archive_results(data_dir: str) -> dict[str, pa.Table]:
    """Return the expected result of every query that reads archives, keyed by query name."""
    conn, results = connect(data_dir), {}

    def register_result(name: str, source: str | pa.Table) -> None:
        results[name] = (
            conn.sql(source).to_arrow_table() if isinstance(source, str) else source
        )
        conn.register(name, results[name])

    register_result("fetched", build_statement("parse_observations"))
    archives = dict(
        conn.sql("SELECT file_name, file_bytes FROM station_archives").fetchall()
    )
    validations = [
        _validate_archive(name, content) for name, content in archives.items()
    ]
    register_result("check_archives", pa.Table.from_pylist(validations))
    valid_files = [
        validation["file_name"]
        for validation in validations
        if validation["status"] == "sound"
    ]
    lines = [
        {"file_name": name, "record_text": line}
        for name in valid_files
        for line in read_gzip_lines(archives[name])
    ]
    register_result(
        "record_feed",
        pa.Table.from_pylist(
            [{"line_id": index, **line} for index, line in enumerate(lines)]
        ),
    )
    register_result(
        "raw_observations",
        f"""SELECT line_id AS report_id, file_name[1:6] AS usaf_station, file_name[8:12] AS wban_station,
                   file_name[14:17]::INT AS source_year, '' AS report_type, '' AS temperature_quality,
                   TIMESTAMP '2025-01-01' AS received_at, * EXCLUDE (usaf_station, wban_station)
            FROM record_feed JOIN ({build_statement("decode_mandatory_fields")}) USING (line_id)
                             JOIN ({build_statement("decode_optional_groups")}) USING (line_id)""",
    )
    register_result(
        "load_archives",
        f"""SELECT usaf_station AS usaf, wban_station AS wban, source_year AS year, utc_time, {MEASURE_COLUMNS}, wind_direction
            FROM ({build_statement("parse_observations")})""",
    )
    register_result(
        "reconcile_archives",
        f"""WITH a AS (SELECT usaf, wban, year, utc_time, {DISTINCT_VERSIONS_SQL} AS archived FROM load_archives GROUP BY ALL),
                 t AS (SELECT usaf_station AS usaf, wban_station AS wban, source_year AS year, utc_time,
                              {DISTINCT_VERSIONS_SQL} AS tabled FROM fetched GROUP BY ALL),
                 slots AS (FROM a FULL JOIN t USING (usaf, wban, year, utc_time) WHERE utc_time IS NOT NULL),
                 files AS (SELECT file_name[1:6] AS usaf, file_name[8:12] AS wban, file_name[14:17]::INT AS year, status
                           FROM check_archives WHERE status <> 'ignored')
            SELECT usaf, wban, year, coalesce(status, 'absent') AS archive_status,
                   count(archived) FILTER (tabled IS NULL) AS n_archive_only,
                   count(tabled) FILTER (archived IS NULL) AS n_table_only,
                   count(*) FILTER (archived = tabled) AS n_equal, count(*) FILTER (archived <> tabled) AS n_different
            FROM (SELECT usaf, wban, year FROM t UNION SELECT usaf, wban, year FROM files)
            LEFT JOIN files USING (usaf, wban, year) LEFT JOIN slots USING (usaf, wban, year) GROUP BY ALL""",
    )
    register_result(
        "stream_archive_ingest",
        """SELECT usaf, wban, year, utc_time::DATE AS utc_date, count(*) AS n_records,
                  min(temperature) AS min_temperature, max(temperature) AS max_temperature
           FROM load_archives GROUP BY ALL""",
    )
    register_result("stations", build_statement("select_stations"))
    register_result(
        "ingest_status",
        """SELECT station_order, usaf, wban, icao, year,
                  CASE a.status WHEN 'sound' THEN 'saved' WHEN 'empty' THEN 'empty' ELSE 'failed' END AS status,
                  CASE WHEN a.status IS NULL THEN 'absent' WHEN a.status = 'damaged' THEN 'damaged' END AS reason,
                  coalesce(n_records, 0) AS n_records,
                  station_order IS NOT DISTINCT FROM
                      max(station_order) FILTER (a.status = 'sound') OVER (PARTITION BY icao, year) AS staged
           FROM (SELECT *, unnest([2023, 2024]) AS year FROM stations)
           LEFT JOIN check_archives a ON file_name = format('{}-{}-{}.gz', usaf, wban, year)""",
    )
    register_result(
        "scan_station_years",
        f"""SELECT station_order, icao, year, fixed.* EXCLUDE (line_id), optional.* EXCLUDE (line_id)
            FROM ingest_status JOIN record_feed ON file_name = concat_ws('-', usaf, wban, year) || '.gz'
            JOIN ({build_statement("decode_mandatory_fields")}) fixed USING (line_id)
            JOIN ({build_statement("decode_optional_groups")}) optional USING (line_id)""",
    )
    register_result(
        "daily_weather_job",
        f"""SELECT row_number() OVER (ORDER BY station_order, year, date NULLS LAST) AS position, station_order,
                   d.* EXCLUDE (usaf_station, wban_station)
            FROM ({build_statement("daily_weather")}) d JOIN stations ON usaf = usaf_station AND wban = wban_station""",
    )
    register_result("corrected_weather_job", build_statement("daily_weather_corrected"))
    register_result("stage_station_years", build_statement("distinct_observations"))

    def register_hourly_averages(name: str, files: dict[str, str]) -> None:
        register_result(
            "staged_files",
            pa.table({"file_name": list(files), "file_text": list(files.values())}),
        )
        position_expr = "row_number() OVER (ORDER BY file_name, date NULLS LAST, icao NULLS LAST, time_utc) AS position"
        register_result(
            name,
            f"SELECT {position_expr}, * FROM ({build_statement('hourly_from_staged_files')})",
        )

    old_files = dict(
        conn.sql("SELECT file_name, file_text FROM staged_files").fetchall()
    )
    rows_by_file = conn.sql(
        f"SELECT icao, year, list(({STAGED_HEADER})) FROM stage_station_years GROUP BY ALL"
    )
    new_files = {
        f"{icao or 'NA'}_{year}.csv": _format_csv(rows)
        for icao, year, rows in rows_by_file.fetchall()
    }
    register_hourly_averages("fresh_hours", new_files)
    register_hourly_averages("hourly_weather_job", {**old_files, **new_files})
    row_counts = conn.sql(
        f"SELECT file_name, n_rows FROM ({build_statement('check_staged_files')})"
    ).to_arrow_table()
    outcomes = [
        ("replaced" if name in old_files else "added") if name in new_files else "kept"
        for name in row_counts[0].to_pylist()
    ]
    register_result(
        "refresh_staging_folder",
        row_counts.add_column(1, "outcome", pa.array(outcomes)),
    )
    register_result(
        "weather_run_summary",
        """SELECT (SELECT count(*) FROM stations) AS n_stations, count(*) FILTER (status = 'saved') AS n_saved,
                  count(*) FILTER (status = 'empty') AS n_empty, count(*) FILTER (status = 'failed') AS n_failed,
                  sum(n_records)::BIGINT AS n_records, (SELECT count(*) FROM fresh_hours) AS n_hourly_rows,
                  (SELECT count(*) FROM daily_weather_job) AS n_daily_rows,
                  (SELECT count(DISTINCT station_order) FROM daily_weather_job) AS n_daily_stations,
                  NOT EXISTS (FROM daily_weather_job) AS daily_is_empty
           FROM ingest_status""",
    )
    return results
