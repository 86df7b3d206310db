"""Test scalar and aggregate expressions against plain Python reference implementations."""

import csv
import itertools
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from aeroclime.functions import numbers, text, times
from aeroclime.measures import CEILING, TEMPERATURE
from aeroclime.operators.cleaning import with_utc_time_columns
from aeroclime.operators.frames import summarize
from tests.comparing import rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def compute_group_means(spark, agg_expr, groups, column_ddl):
    df = spark.createDataFrame(
        [(key, v) for key, group in enumerate(groups) for v in group],
        f"key int, {column_ddl}",
    )
    return [mean for _, mean in rows(summarize(df, ["key"], agg_expr))]


def test_parse_integer_accepts_only_optional_sign_and_up_to_nine_digits(spark):
    values = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("07+-. \t\n\x7fe٣", repeat=n)
    ]
    values += ["999999999", "-999999999", " +000000001 ", "1000000000", "0000000001"]
    expected = [
        int(value) if re.fullmatch(r" *[+-]?[0-9]{1,9} *", value) else None
        for value in values
    ]
    assert evaluate_expression(spark, text.parse_integer("v"), values) == expected


def test_parse_decimal_is_stricter_than_cast(spark):
    valid = ["1", "-1.5", "+.5", "2.", "1e3", "1.5E-2", "-0"]
    invalid = [
        "",
        ".",
        "NA",
        "NaN",
        "Inf",
        "-Infinity",
        "1d",
        "1f",
        "0x1p3",
        "0X1P3",
        "1e999",
        "1\r",
        "1,5",
        "1e",
        None,
    ]
    assert evaluate_expression(spark, text.parse_decimal("v"), valid + invalid) == [
        *map(float, valid),
        *[None] * len(invalid),
    ]


def test_parse_compact_date_accepts_only_valid_dates(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = list(
        itertools.product(
            [0, 1, 1900, 2000, 2023, 2024, 9999], range(14), [*range(33), 99]
        )
    )
    compact_dates = [
        year * 10000 + month * 100 + day for year, month, day in date_parts
    ]
    assert evaluate_expression(
        spark, times.parse_compact_date("v"), compact_dates, "int"
    ) == [date_or_none(*parts) for parts in date_parts]


def test_parses_report_date_and_time_to_utc(spark):
    cases = {
        ("20240229", "5"): datetime(2024, 2, 29, 0, 5),
        ("19691231", "2359"): datetime(1969, 12, 31, 23, 59),
        ("20230312", "0230"): datetime(2023, 3, 12, 2, 30),
        **{
            ("20230115", obs_time): None
            for obs_time in ["2400", "0060", "00000", "", " 100", "+100", "1x0", None]
        },
        **{
            (obs_date, "1200"): None
            for obs_date in [
                "2023115",
                "+2023011",
                "2023011 ",
                "202301150",
                "2023-1-1",
                None,
            ]
        },
    }
    parsed_df = with_utc_time_columns(
        spark.createDataFrame(list(cases), "obs_date string, obs_time string")
    )
    assert [
        row[0]
        for row in parsed_df.selectExpr(
            times.minute_to_timestamp("utc_minute")
        ).collect()
    ] == list(cases.values())


def test_pad_time_never_truncates_and_hours_may_exceed_23(spark):
    raw_times = ["5", "53", "1253", "12345", "2500", "1x00", " 100", None]
    padded = ["0005", "0053", "1253", "12345", "2500", "1x00", " 100", None]
    labels = ["00:00", "00:00", "12:00", "12:00", "25:00", "NA:00", "NA:00", "NA:00"]
    assert evaluate_expression(spark, times.pad_time("v"), raw_times) == padded
    assert (
        evaluate_expression(spark, times.hour_label(times.parse_hour("v")), raw_times)
        == labels
    )


def test_pre_epoch_minutes_round_down(spark):
    assert evaluate_expression(
        spark, times.minute_to_timestamp(times.truncate_to_hour("v")), [-1], "bigint"
    ) == [datetime(1969, 12, 31, 23)]
    assert evaluate_expression(spark, times.minute_to_date("v"), [-1, 0], "bigint") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_dst_season_bounds_are_inclusive(spark):
    dates = [
        date(2023, 3, 11),
        date(2023, 3, 12),
        date(2023, 11, 5),
        date(2023, 11, 6),
        date(2025, 7, 1),
        None,
    ]
    assert evaluate_expression(spark, times.in_dst_season("v"), dates, "date") == [
        False,
        True,
        True,
        False,
        False,
        None,
    ]


def test_timezone_validation_requires_exact_match(spark):
    valid = ["Europe/Berlin", "UTC", "Etc/GMT+5", "US/Pacific"]
    invalid = [
        "europe/berlin",
        "Europe/Berlin ",
        "+02:00",
        "UTC+2",
        "PST",
        "nowhere",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, times.valid_zone_or_null("v"), valid + invalid
    ) == valid + [None] * len(invalid)


def test_utc_to_local_minute_matches_zoneinfo(spark):
    minutes = range(27_900_000, 28_500_000, 30)
    for zone in ("America/St_Johns", "Australia/Lord_Howe"):
        expected = [
            datetime.fromtimestamp(minute * 60, ZoneInfo(zone)).replace(tzinfo=None)
            for minute in minutes
        ]
        assert (
            evaluate_expression(
                spark,
                times.minute_to_timestamp(times.utc_to_local_minute("v", f"'{zone}'")),
                minutes,
                "bigint",
            )
            == expected
        )


def test_timestamp_to_minute_round_trip(spark):
    timestamps = [
        datetime(1901, 1, 1) + timedelta(minutes=999_983 * step) for step in range(100)
    ]
    assert (
        evaluate_expression(
            spark,
            times.minute_to_timestamp(times.timestamp_to_minute("v")),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_measure_means_round_half_to_even(spark):
    groups = [
        [total] + [0] * (size - 1)
        for total in range(-250, 450)
        for size in (3, 4, 8, 40)
    ]
    for field, mean_fn in itertools.product(
        (TEMPERATURE, CEILING), (numbers.rounded_mean, numbers.complete_mean)
    ):
        expected = [
            float(round(Fraction(sum(group), len(group) * field.divisor), 2))
            for group in groups
        ]
        actual = compute_group_means(spark, mean_fn(field), groups, f"{field.name} int")
        assert list(map(repr, actual)) == list(map(repr, expected))


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-99999, 99999), st.decimals(-99, 99, places=9)),
        min_size=40,
    )
)
def test_decimal_means_are_exact_at_and_near_rounding_ties(spark, cases):
    ties = [
        (Decimal(hundredths) / 100 + Decimal("0.005"), spread)
        for hundredths, spread in cases
    ]
    groups = [
        [tie - spread, tie + spread + Decimal(epsilon)]
        for tie, spread in ties
        for epsilon in ("0", "1e-9", "-1e-9")
    ]
    actual = compute_group_means(
        spark,
        numbers.complete_decimal_mean("v"),
        [map(float, group) for group in groups],
        "v double",
    )
    assert actual == [float(round(sum(group) / 2, 2)) for group in groups]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\té', max_size=5), min_size=1, max_size=5), min_size=60
    )
)
def test_split_csv_line_parses_csv_writer_output(spark, records):
    class EchoBuffer:
        write = staticmethod(str)

    lines = [
        csv.writer(EchoBuffer, lineterminator="").writerow(fields) for fields in records
    ]
    assert evaluate_expression(spark, text.split_csv_line("v"), lines) == [
        [field.strip(" \t") for field in fields] for fields in records
    ]
