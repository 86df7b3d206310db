"""Jobs that load the raw reports table from downloaded archives, run quality checks, and reconcile it with the archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeroclime.functions.times import EPOCH
from aeroclime.jobs.loading import (
    read_archive_observations,
    verify_archive_folder,
    reload_archives,
)
from aeroclime.measures import STATION_KEYS, WEATHER_FIELDS
from aeroclime.operators import decoding, quality_control
from aeroclime.operators.cleaning import convert_units, parse_readings, untimed
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.session import materialize, new_scratch_folder
from aeroclime.sources import archives
from aeroclime.sources.outputs import publish_table
from aeroclime.sources.stored import VersionedTable
from aeroclime.sources.tables import SCHEMAS

REPORT_FILE_KEYS = (*STATION_KEYS, "source_year")
# A report_id stores the file number in its high bits and the line number in its low LINE_BITS bits.
LINE_BITS = 28


def _with_file_numbers(files: DataFrame, registry: VersionedTable) -> DataFrame:
    """Add each file's `file_number` from the registry, registering new file names first.

    The number is a hash of the file name, so it does not depend on which other files are loaded. The exception is a
    rare hash collision, in which case the new name is rehashed with the next salt.
    """
    if not registry.version():
        registry.add(files.filter("false").selectExpr("file_name", "0L AS file_number"))
    salt = 0
    while not (
        new_files := files.join(registered := registry.read(), "file_name", "left_anti")
    ).isEmpty():
        number_expr = f"shiftrightunsigned(xxhash64(file_name, {salt}), {LINE_BITS + 1}) AS file_number"
        candidates = new_files.selectExpr("file_name", number_expr).join(
            registered, "file_number", "left_anti"
        )
        registry.add(
            summarize(
                candidates, ["file_number"], "min(file_name) AS file_name"
            ).select(registered.columns)
        )
        salt += 1
    return files.join(registered, "file_name")


def load_reports(
    spark: SparkSession,
    archive_dir: str,
    data_dir: str,
    landings: DataFrame | None = None,
) -> DataFrame:
    """Load the records of all valid archives, as string fields, into the raw_observations table under `data_dir`.

    Returns that table, including each report's file_name and line_number. Reloading an archive overwrites its rows,
    and each line keeps its report_id. received_at is the file's landed_at in `landings`, falling back to its
    modification time. Corrupt files are listed in `damaged_archives` and leave the table unchanged.
    """
    archive_status = verify_archive_folder(spark, archive_dir, data_dir)
    valid_files = archive_status.filter("status = 'sound'").selectExpr(
        "*", *archives.KEYS_FROM_NAME
    )
    received_at = f"{EPOCH} + INTERVAL 1 MICROSECOND * (modified_ns DIV 1000)"
    if landings is not None:
        valid_files = valid_files.join(
            landings.select("file_name", "landed_at"), "file_name", "left"
        )
        received_at = f"coalesce(landed_at, {received_at})"
    numbered_files = _with_file_numbers(
        valid_files, VersionedTable(spark, f"{data_dir}/file_numbers")
    )
    files = with_column_exprs(
        numbered_files, received_at=received_at
    ).withColumnsRenamed(dict(zip(archives.FILE_KEYS, REPORT_FILE_KEYS)))

    passthrough_cols = ["file_name", "file_number", *REPORT_FILE_KEYS, "received_at"]
    lines = archives.read_lines(
        materialize(files), archive_dir, passthrough_cols, numbered=True
    )
    columns = StructType.fromDDL(SCHEMAS["raw_observations"]).names
    fields = [name for name in columns if name not in ("report_id", *passthrough_cols)]
    line_expr = f"if(line_number < {1 << LINE_BITS}, line_number, raise_error(concat(file_name, ' has too many lines')))"
    reports = with_column_exprs(
        decoding.decode(lines, [*passthrough_cols, "line_number"], fields),
        report_id=f"shiftleft(file_number, {LINE_BITS}) + {line_expr}",
        report_type="rtrim(report_type)",
    )
    output_rows = reports.select("file_name", "line_number", *columns)
    return reload_archives(
        output_rows, archive_status, f"{data_dir}/raw_observations", REPORT_FILE_KEYS
    ).read()


def run_quality_checks(raw_reports: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return `checked_reports`: the current version of each report, with failed values set to null.

    Failed values are written to `removed_values` with their report_id and check. Reports without a valid date and time
    are written to `untimed_reports`.
    """
    publish_table(untimed(raw_reports).distinct(), f"{output_dir}/untimed_reports")
    versions = quality_control.current_versions(raw_reports).drop("received_at")
    current_reports = publish_table(
        versions, new_scratch_folder(raw_reports.sparkSession, "current-versions")
    )
    failures = publish_table(
        quality_control.find_failed_checks(current_reports),
        f"{output_dir}/removed_values",
    )
    return publish_table(
        quality_control.nullify_failed_values(current_reports, failures),
        f"{output_dir}/checked_reports",
    )


def reconcile(raw_reports: DataFrame, archive_dir: str, output_dir: str) -> DataFrame:
    """Count matching and mismatched timestamps between the archives and the reports table, per station and year.

    A timestamp matches if both sources have the same set of weather readings for it. The sources are unioned and
    aggregated instead of joined, so duplicates are combined before the shuffle and no set is ever collected.
    """
    archive_status = verify_archive_folder(
        raw_reports.sparkSession, archive_dir, output_dir
    )
    file_keys = archives.FILE_KEYS
    table_rows = convert_units(
        parse_readings(
            raw_reports,
            [f"{name} AS {key}" for name, key in zip(REPORT_FILE_KEYS, file_keys)],
            WEATHER_FIELDS,
        ),
        WEATHER_FIELDS,
    )
    archive_rows = with_column_exprs(
        read_archive_observations(archive_status, archive_dir), is_archived="true"
    )
    distinct_readings = summarize(
        archive_rows.unionByName(with_column_exprs(table_rows, is_archived="false")),
        [*file_keys, "utc_time", *(field.name for field in WEATHER_FIELDS)],
        "bool_or(is_archived) AS in_archive",
        "bool_or(NOT is_archived) AS in_table",
    )
    outcome_expr = """
        CASE WHEN utc_time IS NULL THEN NULL
             WHEN NOT bool_or(in_table) THEN 'archive_only'
             WHEN NOT bool_or(in_archive) THEN 'table_only'
             WHEN bool_and(in_archive AND in_table) THEN 'equal'
             ELSE 'different' END AS outcome"""
    files = archive_status.filter("status <> 'ignored'").selectExpr(
        *archives.KEYS_FROM_NAME, "status"
    )
    totals = summarize(
        summarize(
            distinct_readings, [*file_keys, "utc_time"], outcome_expr
        ).unionByName(files, allowMissingColumns=True),
        file_keys,
        "coalesce(max(status), 'absent') AS archive_status",
        *(
            f"count_if(outcome = '{name}') AS n_{name}"
            for name in ("archive_only", "table_only", "equal", "different")
        ),
    )
    return publish_table(totals, f"{output_dir}/reconciliation")
