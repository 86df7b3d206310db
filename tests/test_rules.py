"""Test the classic and corrected rules against hand-calculated expected results."""

import pytest

from aeroclime.operators import classic, cleaning
from aeroclime.plans import audits, observations, stations
from tests.builders import (
    make_airport_dimensions,
    make_dataframe,
    make_report,
    make_station,
    write_dataset,
)
from tests.comparing import rows

SEATTLE, PHOENIX, ST_JOHNS, BERLIN = 1, 2, 3, 4
REPORTS = [
    make_report(SEATTLE, "20230115", "1205", "+0100"),
    make_report(SEATTLE, "20230115", "1205", "+0100", wind_direction="190"),
    make_report(SEATTLE, "20230115", "1253", "+0111"),
    make_report(SEATTLE, "20230115", "1305", "+9999"),
    make_report(SEATTLE, "20230115", "1353", "-0050"),
    make_report(SEATTLE, "20230312", "730", "+0060"),
    make_report(SEATTLE, "20231105", "2000", "+0120"),
    make_report(SEATTLE, "20231231", "2000", "+0080"),
    make_report(SEATTLE, "20240101", "0300", "+0020"),
    make_report(SEATTLE, "20250101", "0300", "+0020"),
    make_report(PHOENIX, "20230115", "2200", "+0180"),
    make_report(PHOENIX, "20230701", "2200", "+0440"),
    make_report(ST_JOHNS, "20230115", "0300", "-0020"),
    make_report(BERLIN, "20230320", "2230", "+0070"),
]
# Airport, UTC hour, classic temperature and local time, corrected temperature and local time.
HOURS = [
    ("CYYT", "2023-01-15 03:00", -2.0, "2023-01-14 23:30", -2.0, "2023-01-14 23:30"),
    ("EDDB", "2023-03-20 22:00", 7.0, "2023-03-21 00:00", 7.0, "2023-03-20 23:00"),
    ("KPHX", "2023-01-15 22:00", 18.0, "2023-01-15 15:00", 18.0, "2023-01-15 15:00"),
    ("KPHX", "2023-07-01 22:00", 44.0, None, 44.0, "2023-07-01 15:00"),
    ("KSEA", "2023-01-15 12:00", 10.55, "2023-01-15 04:00", 10.55, "2023-01-15 04:00"),
    ("KSEA", "2023-01-15 13:00", None, "2023-01-15 05:00", -5.0, "2023-01-15 05:00"),
    ("KSEA", "2023-03-12 07:00", 6.0, "2023-03-12 00:00", 6.0, "2023-03-11 23:00"),
    ("KSEA", "2023-11-05 20:00", 12.0, "2023-11-05 13:00", 12.0, "2023-11-05 12:00"),
    ("KSEA", "2023-12-31 20:00", 8.0, "2023-12-31 12:00", 8.0, "2023-12-31 12:00"),
    ("KSEA", "2024-01-01 03:00", 2.0, "2023-12-31 19:00", 2.0, "2023-12-31 19:00"),
]
HOUR_COLUMNS = (
    "icao",
    "left(utc_date_time, 16)",
    "temperature_c",
    "left(local_date_time, 16)",
)
DAY_COLUMNS = ("icao", "string(date)", "min_temperature", "max_temperature")
COMMON_DAILY_ROWS = [
    ("KSEA", "2023-01-15", -5.0, 11.1),
    ("KSEA", "2023-11-05", 12, 12),
    ("KPHX", "2023-01-15", 18, 18),
]


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("scenario"),
        **make_airport_dimensions(),
        raw_observations=REPORTS
    )


def test_select_stations_excludes_placeholder_ids_and_unlisted_airports(
    spark, scenario
):
    assert rows(stations.select_stations(spark, scenario), "wban", "timezone") == [
        ("00001", "America/Los_Angeles"),
        ("00002", "America/Phoenix"),
        ("00003", "America/St_Johns"),
        ("00004", "Europe/Berlin"),
    ]


def test_classic_hourly_weather(spark, scenario):
    assert rows(observations.hourly_weather_local(spark, scenario), *HOUR_COLUMNS) == [
        hour[:4] for hour in HOURS
    ]


def test_corrected_hourly_weather(spark, scenario):
    actual = rows(
        observations.hourly_weather_local_corrected(spark, scenario), *HOUR_COLUMNS
    )
    assert actual == [hour[:2] + hour[4:] for hour in HOURS]


def test_classic_daily_weather_drops_some_time_zones_and_splits_at_year_boundary(
    spark, scenario
):
    classic_rows = [
        ("KSEA", "2023-03-12", 6, 6),
        ("KSEA", "2023-12-31", 8, 8),
        ("KSEA", "2023-12-31", 2, 2),
    ]
    classic_rows += [("EDDB", "2023-03-21", 7, 7)]
    assert rows(observations.daily_weather(spark, scenario), *DAY_COLUMNS) == sorted(
        COMMON_DAILY_ROWS + classic_rows
    )


def test_corrected_daily_weather_keeps_all_time_zones(spark, scenario):
    corrected_rows = [
        ("KSEA", "2023-03-11", 6, 6),
        ("KSEA", "2023-12-31", 2, 8),
        ("KPHX", "2023-07-01", 44, 44),
    ]
    corrected_rows += [("CYYT", "2023-01-14", -2, -2), ("EDDB", "2023-03-20", 7, 7)]
    assert rows(
        observations.daily_weather_corrected(spark, scenario), *DAY_COLUMNS
    ) == sorted(COMMON_DAILY_ROWS + corrected_rows)


def test_only_classic_tables_scale_ceiling_and_visibility(spark, scenario):
    columns = ("ceiling_height_m", "visibility_m")
    assert set(rows(observations.hourly_weather(spark, scenario), *columns)) == {
        (61.0, 1609.3)
    }
    assert set(
        rows(observations.hourly_weather_corrected(spark, scenario), *columns)
    ) == {(610.0, 16093.0)}


def test_loss_audit_explains_missing_days(spark, scenario):
    losses_df = audits.daily_loss_audit(spark, scenario).filter("n_kept < n_rows")
    assert rows(losses_df, "icao", "n_no_offset", "n_fractional") == [
        ("CYYT", 0, 1),
        ("KPHX", 1, 0),
    ]


def test_multiple_stations_per_airport(spark, tmp_path):
    tables = make_airport_dimensions()
    tables["station_catalog"].append(make_station(8, "KSEA", 47.4, -122.3))
    reports = [
        make_report(1, "20230115", "1200", "+0100"),
        make_report(8, "20230115", "1230", "+0200"),
    ]
    data_dir = write_dataset(
        tmp_path,
        **tables,
        raw_observations=[*reports, make_report(1, "20240115", "1200", "+0300")]
    )
    assert rows(
        observations.hourly_weather(spark, data_dir), "year", "temperature_c"
    ) == [(2023, 20.0), (2024, 30.0)]
    assert (
        rows(observations.hourly_weather_local(spark, data_dir), "temperature_c")
        == [(20.0,)] * 2 + [(30.0,)] * 2
    )
    assert rows(observations.daily_weather(spark, data_dir), "max_temperature") == [
        (10.0,),
        (20.0,),
        (30.0,),
    ]
    assert rows(
        observations.hourly_weather_corrected(spark, data_dir), "temperature_c"
    ) == [(15.0,), (30.0,)]


def test_duplicate_catalog_entries_do_not_duplicate_reports(spark):
    catalog_df = make_dataframe(
        spark,
        "station_catalog",
        [make_station(1, "KSEA"), make_station(1, "KSEA", station_order=2)],
    )
    assert (
        classic.airport_reports(
            make_dataframe(spark, "raw_observations", REPORTS[:1]), catalog_df
        ).count()
        == 1
    )


def test_allows_missing_optional_columns_and_extra_columns(spark):
    raw_df = (
        make_dataframe(spark, "raw_observations", REPORTS[:1])
        .drop("aa1_depth", "ga1_coverage_code")
        .selectExpr("*", "1 AS x")
    )
    cleaned_df = classic.format_reports(
        classic.airport_reports(
            raw_df, make_dataframe(spark, "station_catalog", [make_station(1, "KSEA")])
        )
    )
    assert rows(cleaned_df, "temperature", "precip_mm", "sky_cover_percent") == [
        (10.0, None, None)
    ]


def test_each_field_has_its_own_sentinel(spark):
    sentinel_widths = {
        "temperature_dewpoint": 4,
        "wind_speed": 4,
        "aa1_depth": 4,
        "elevation": 4,
        "wind_direction": 3,
    }
    sentinel_widths |= {
        "ceiling_height": 5,
        "air_pressure": 5,
        "latitude": 5,
        "visibility_distance": 6,
        "longitude": 6,
    }
    sentinel_report = make_report(
        1,
        "20230115",
        "1200",
        "+9999",
        ga1_coverage_code="99",
        **{k: "9" * n for k, n in sentinel_widths.items()}
    )
    non_sentinel_report = make_report(
        1,
        "20230115",
        "1300",
        "-9999",
        air_pressure="09999",
        visibility_distance="099999",
    )
    first, second = cleaning.typed_observations(
        make_dataframe(
            spark, "raw_observations", [sentinel_report, non_sentinel_report]
        )
    ).collect()
    assert set(first[5:]) == {None}
    assert (second.temperature, second.air_pressure, second.visibility_distance) == (
        -999.9,
        999.9,
        99999,
    )
