"""End-to-end jobs that build the hourly and daily CSV tables from airport lists and downloaded archives."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aeroclime.functions.text import normalize_cell, comma_join
from aeroclime.functions.times import US_DST_SEASONS, Seasons
from aeroclime.jobs.ingest import read_raw_reports, publish_ingest_status
from aeroclime.jobs.inputs import InputFolder
from aeroclime.jobs.staging import read_staged_rows, stage_archives
from aeroclime.measures import YEARS
from aeroclime.operators import classic, corrected, staged
from aeroclime.operators.frames import with_column_exprs, in_order, sorted_by
from aeroclime.operators.lookup import Lookup
from aeroclime.operators.zones import resolve_airport_zones, with_timezone
from aeroclime.session import materialize
from aeroclime.sources.outputs import publish_csv
from aeroclime.sources.staging import STAGED_NAME

HOURLY_OUTPUT = "hourly_weather"
DAILY_OUTPUT = "daily_weather"
DAILY_GROUP_KEYS = ("station_order", "year")

log = logging.getLogger(__name__)


def publish_hourly(
    means: DataFrame, output_dir: str, numbered: bool = False
) -> DataFrame:
    """Publish the staged-file means as the sorted hourly table and return them, with `position` if `numbered`."""
    ordered = (in_order if numbered else sorted_by)(
        means, "file_name", "date", "icao", "time_utc"
    )
    publish_csv(ordered.drop("position", "file_name"), f"{output_dir}/{HOURLY_OUTPUT}")
    return ordered if numbered else means


def _publish_daily(
    daily: DataFrame, output_dir: str, numbered: bool = False
) -> DataFrame:
    ordered = (in_order if numbered else sorted_by)(daily, *DAILY_GROUP_KEYS, "date")
    published = publish_csv(
        ordered.drop("position", *DAILY_GROUP_KEYS), f"{output_dir}/{DAILY_OUTPUT}"
    )
    result = ordered if numbered else published
    if result.isEmpty():
        log.warning(
            "The daily table has no rows; see %s/ingest_status for what was read.",
            output_dir,
        )
    return result


def _aggregate_local_days(
    reports: DataFrame,
    inputs: InputFolder,
    stations: DataFrame,
    years: Sequence[int],
    dst_seasons: Seasons,
) -> DataFrame:
    if years_without_dst := [
        year
        for year in years
        if not any(int(start[:4]) <= year <= int(end[:4]) for start, end in dst_seasons)
    ]:
        log.warning(
            "There are no daylight-saving dates for %s, so standard time is used all year.",
            comma_join(years_without_dst),
        )
    offsets = classic.get_airport_offsets(
        with_timezone(stations, inputs.zone_polygons()), inputs.zone_offsets(max(years))
    )
    return classic.compute_daily_extremes(
        Lookup(classic.collect_offsets_by_airport(offsets)).join(reports, ["icao"]),
        DAILY_GROUP_KEYS,
        dst_seasons,
    )


def average_staging(
    spark: SparkSession, staging_dir: str, output_dir: str, numbered: bool = False
) -> DataFrame:
    """Average every valid file in the staging folder by UTC hour and publish the hourly table.

    Returns the hourly rows with their source file name and, if `numbered`, their position in the table.
    """
    return publish_hourly(
        staged.hourly_means(read_staged_rows(spark, staging_dir, output_dir)),
        output_dir,
        numbered,
    )


def run_hourly_job(
    inputs: InputFolder,
    staging_dir: str,
    output_dir: str,
    years: Sequence[int] = YEARS,
    numbered: bool = False,
) -> DataFrame:
    """Stage the requested archives into the existing staging folder, then run `average_staging` on the whole folder.

    Files from earlier runs are retained and included, so a failed download falls back to its last good version.
    """
    status = publish_ingest_status(
        inputs.stations(), inputs.archives, output_dir, years
    )
    stage_archives(status, inputs.archives, staging_dir)
    return average_staging(inputs.spark, staging_dir, output_dir, numbered)


def run_daily_job(
    inputs: InputFolder,
    output_dir: str,
    years: Sequence[int] = YEARS,
    dst_seasons: Seasons = US_DST_SEASONS,
    numbered: bool = False,
) -> DataFrame:
    """Compute extremes per local day for each requested archive and publish the daily table, even if it is empty.

    `dst_seasons` holds the first and last days of daylight saving time; a warning is logged for years it does not
    cover. Returns the published rows, with their position, station_order and archive year if `numbered`.
    """
    stations = materialize(inputs.stations())
    status = publish_ingest_status(stations, inputs.archives, output_dir, years)
    passthrough_cols = [*DAILY_GROUP_KEYS, "icao"]
    reports = classic.clean_reports(
        read_raw_reports(status, inputs.archives, passthrough_cols), passthrough_cols
    )
    return _publish_daily(
        _aggregate_local_days(reports, inputs, stations, years, dst_seasons),
        output_dir,
        numbered,
    )


def run_both_jobs(
    inputs: InputFolder,
    output_dir: str,
    years: Sequence[int] = YEARS,
    dst_seasons: Seasons = US_DST_SEASONS,
) -> DataFrame:
    """Decode the archives once, publish the hourly and daily tables, and return one row of totals.

    Staging is skipped: the hourly table matches the output of `run_hourly_job` with an initially empty staging folder.
    """
    stations = materialize(inputs.stations())
    status = publish_ingest_status(stations, inputs.archives, output_dir, years)
    passthrough_cols = [*DAILY_GROUP_KEYS, "icao", "staged"]
    reports = materialize(
        classic.clean_reports(
            read_raw_reports(status, inputs.archives, passthrough_cols),
            passthrough_cols,
        )
    )

    deduplicated = classic.drop_duplicate_readings(
        reports.filter("staged").drop("station_order", "staged")
    )
    means = materialize(
        classic.hourly_means(
            with_column_exprs(deduplicated, time=normalize_cell("time"))
        )
    )
    hourly = publish_hourly(
        means.selectExpr(f"{STAGED_NAME} AS file_name", "* EXCEPT (year)"), output_dir
    )
    daily = materialize(
        _aggregate_local_days(reports, inputs, stations, years, dst_seasons)
    )
    _publish_daily(daily, output_dir)
    return _compute_totals(status, hourly, daily)


def _compute_totals(
    status: DataFrame, hourly: DataFrame, daily: DataFrame
) -> DataFrame:
    counts = status.selectExpr(
        "count(DISTINCT station_order) AS n_stations",
        *(
            f"count_if(status = '{outcome}') AS n_{outcome}"
            for outcome in ("saved", "empty", "failed")
        ),
        "coalesce(sum(n_records), 0) AS n_records",
    )
    for table_counts in (
        hourly.selectExpr("count(*) AS n_hourly_rows"),
        daily.selectExpr(
            "count(*) AS n_daily_rows",
            "count(DISTINCT station_order) AS n_daily_stations",
        ),
    ):
        counts = counts.unionByName(table_counts, allowMissingColumns=True)
    totals = counts.selectExpr(*(f"max({name}) AS {name}" for name in counts.columns))
    return with_column_exprs(totals, daily_is_empty="n_daily_rows = 0")


def run_corrected_job(
    inputs: InputFolder, output_dir: str, years: Sequence[int] = YEARS
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the hourly table (with actual local time) and the daily table, using the corrected rules."""
    stations = materialize(inputs.stations(nulls_match=False))
    status = publish_ingest_status(stations, inputs.archives, output_dir, years)
    zones = Lookup(resolve_airport_zones(stations, inputs.zone_polygons()))
    readings = materialize(
        corrected.deduplicate_airport_readings(
            read_raw_reports(status, inputs.archives, ["icao"])
        )
    )

    hourly = corrected.localize_hourly(corrected.hourly_means(readings), zones)
    daily = corrected.daily_extremes(
        corrected.with_local_date(zones.join(readings, ["icao"]))
    )
    publish_csv(
        hourly.orderBy("icao", "utc_date_time"),
        f"{output_dir}/{HOURLY_OUTPUT}_corrected",
    )
    publish_csv(daily.orderBy("icao", "date"), f"{output_dir}/{DAILY_OUTPUT}_corrected")
    return hourly, daily
