"""Optional group layouts for the Integrated Surface Database (ISD) format.

A group is a tag (two letters and a digit) followed by fixed-width fields. Groups are not delimited, so the only safe
way to parse a record is to advance from tag to tag using these widths, accepting a tag only if its fields match the
expected patterns.
"""

import re
from collections.abc import Mapping

from aeroclime.functions.text import identifier

# Tag -> column name -> pattern, in field order. In a pattern, 9 is a digit, S a sign and X any character.
Layouts = Mapping[str, Mapping[str, str]]

# Groups from the ISD specification: tag prefix, allowed digit suffixes, and fields as name:width.
# Fields of width 1 accept any character; wider fields are numeric. The prefix s marks a signed number, x free text.
# A trailing + adds a one-character quality code after the field; ++ also adds a one-character flag.
_GROUP_FAMILIES = (
    # Precipitation and snow
    ("AA", "1234", "period_hours:2 depth:4 condition:1 quality:1"),
    ("AB", "1", "monthly_depth:5 condition:1 quality:1"),
    ("AC", "1", "duration_code:1 characteristic:1 quality:1"),
    (
        "AD",
        "1",
        "greatest_daily_depth:5 condition:1 dates_1:4 dates_2:4 dates_3:4 quality:1",
    ),
    ("AE", "1", "days_001_inch:2+ days_010_inch:2+ days_050_inch:2+ days_100_inch:2+"),
    ("AG", "1", "discrepancy_code:1 estimated_depth:3"),
    ("AH", "123456", "period_minutes:3 depth:4 condition:1 ending:6 quality:1"),
    ("AI", "123456", "period_minutes:3 depth:4 condition:1 ending:6 quality:1"),
    (
        "AJ",
        "1",
        "snow_depth:4 snow_condition:1 snow_quality:1 water_depth:6 water_condition:1 water_quality:1",
    ),
    ("AK", "1", "greatest_snow_depth:4 condition:1 dates:6 quality:1"),
    ("AL", "1234", "period_hours:2 snowfall:3 condition:1 quality:1"),
    (
        "AM",
        "1",
        "greatest_daily_snowfall:4 condition:1 dates_1:4 dates_2:4 dates_3:4 quality:1",
    ),
    ("AN", "1", "period_hours:3 snowfall:4 condition:1 quality:1"),
    ("AO", "1234", "period_minutes:2 depth:4 condition:1 quality:1"),
    ("AP", "1234", "gauge_value:4 condition:1 quality:1"),
    # Present and past weather
    ("AT", "12345678", "source:2 weather_type:2 abbreviation:x4 quality:1"),
    (
        "AU",
        "123456789",
        "intensity:1 descriptor:1 precipitation:2 obscuration:1 other:1 combination:1 quality:1",
    ),
    ("AW", "1234", "weather_code:2 quality:1"),
    ("AX", "123456", "weather_code:2+ period_hours:2+"),
    ("AY", "12", "weather_code:1+ period_hours:2+"),
    ("AZ", "12", "weather_code:1+ period_hours:2+"),
    # Climate station instruments
    ("CB", "12", "period_minutes:2 depth:s6++"),
    ("CF", "123", "fan_speed:4++"),
    ("CG", "123", "depth:s6++"),
    ("CH", "12", "period_minutes:2 temperature:s5++ humidity:4++"),
    (
        "CI",
        "1",
        "min_temperature:s5++ max_temperature:s5++ temperature_deviation:5++ humidity_deviation:5++",
    ),
    ("CN", "1", "battery_voltage:4++ full_load_voltage:4++ logger_voltage:4++"),
    ("CN", "2", "panel_temperature:s5++ inlet_temperature:s5++ door_open_minutes:2++"),
    ("CN", "3", "resistance:6++ signature:6++"),
    (
        "CN",
        "4",
        "gauge_heater:1++ gauge_bits:4++ heater_watts:3++ second_heater_watts:3++",
    ),
    ("CO", "1", "climate_division:2 utc_offset:s3"),
    ("CO", "23456789", "element:x3 time_offset:s5"),
    ("CR", "1", "logger_version:5++"),
    ("CT", "123", "temperature:s5++"),
    ("CU", "123", "temperature:s5++ deviation:4++"),
    (
        "CV",
        "123",
        "min_temperature:s5++ min_time:4++ max_temperature:s5++ max_time:4++",
    ),
    ("CW", "1", "wetness_1:5++ wetness_2:5++"),
    ("CX", "123", "depth:s6++ frequency:4++ min_frequency:4++ max_frequency:4++"),
    # Runway visual range
    ("ED", "1", "direction:2 runway:1 visibility:4 quality:1"),
    # Clouds, sunshine, radiation and hail
    ("GA", "123456", "coverage_code:2+ base_height:s6+ cloud_type:2+"),
    ("GD", "123456", "coverage_code:1 coverage_oktas:2+ height:s6+ characteristic:1"),
    (
        "GE",
        "1",
        "convective_cloud:1 vertical_datum:x6 base_height_upper:s6 base_height_lower:s6",
    ),
    (
        "GF",
        "1",
        "coverage:2 opaque:2+ lowest_cover:2+ low_genus:2+ lowest_base:5+ mid_genus:2+ high_genus:2+",
    ),
    ("GG", "123456", "coverage_code:2+ top_height:5+ cloud_type:2+ top_code:2+"),
    ("GH", "1", "radiation:5++ min_radiation:5++ max_radiation:5++ deviation:5++"),
    ("GJ", "1", "sunshine_minutes:4 quality:1"),
    ("GK", "1", "sunshine_percent:3 quality:1"),
    ("GL", "1", "monthly_sunshine_minutes:5 quality:1"),
    (
        "GM",
        "1",
        "period_minutes:4 global:4 global_code:2+ direct:4 direct_code:2+ diffuse:4 diffuse_code:2+ uvb:4+",
    ),
    (
        "GN",
        "1",
        "period_minutes:4 upward:4+ downward_infrared:4+ upward_infrared:4+ photosynthetic:4+ zenith:3+",
    ),
    ("GO", "1", "period_minutes:4 net_solar:x4+ net_infrared:x4+ net_radiation:x4+"),
    (
        "GP",
        "1",
        "period_minutes:4 global:4 global_model:5 direct:4 direct_model:5 diffuse:4 diffuse_model:5",
    ),
    ("GQ", "1", "period_minutes:4 zenith:4+ azimuth:4+"),
    ("GR", "1", "period_minutes:4 horizontal:4+ normal:4+"),
    ("HL", "1", "hail_size:3 quality:1"),
    # Ground surface
    ("IA", "1", "ground_code:2 quality:1"),
    ("IA", "2", "period:3 min_temperature:s5 quality:1"),
    (
        "IB",
        "1",
        "temperature:s5++ min_temperature:s5++ max_temperature:s5++ deviation:4++",
    ),
    ("IB", "2", "housing_temperature:s5++ deviation:4++"),
    # Temperature
    ("KA", "1234", "period:3 code:1 temperature:s5 quality:1"),
    ("KB", "123", "period_hours:3 code:1 temperature:s5 quality:1"),
    ("KC", "12", "code:1 condition:1 temperature:s5 dates:6 quality:1"),
    ("KD", "12", "period_hours:3 code:1 degree_days:4 quality:1"),
    ("KE", "1", "days_max_32f:2+ days_max_90f:2+ days_min_32f:2+ days_min_0f:2+"),
    ("KF", "1", "temperature:s5 quality:1"),
    ("KG", "12", "period_hours:3 code:1 temperature:s5 derived:1 quality:1"),
    # Pressure
    ("MA", "1", "altimeter:5+ station_pressure:5+"),
    ("MD", "1", "tendency:1+ change_3h:3+ change_24h:s4+"),
    ("ME", "1", "isobaric_level:1 height:4 quality:1"),
    ("MF", "1", "mean_station_pressure:5+ mean_sea_level_pressure:5+"),
    ("MG", "1", "mean_station_pressure:5+ min_sea_level_pressure:5+"),
    ("MH", "1", "mean_station_pressure:5+ mean_sea_level_pressure:5+"),
    (
        "MK",
        "1",
        "max_pressure:5 max_time:6 max_quality:1 min_pressure:5 min_time:6 min_quality:1",
    ),
    # Manually observed weather
    ("MV", "1234567", "vicinity_code:2 quality:1"),
    ("MW", "1234567", "weather_code:2 quality:1"),
    # Wind
    ("OA", "123", "type:1 period_hours:2 speed:4 quality:1"),
    (
        "OB",
        "12",
        "period_minutes:3 gust_speed:4++ gust_direction:3++ speed_deviation:5++ direction_deviation:5++",
    ),
    ("OC", "1", "gust_speed:4 quality:1"),
    ("OD", "123", "type:1 period_hours:2 speed:4 quality:1 direction:3"),
    ("OE", "123", "type:1 period_hours:2 speed:5 direction:3 time:4 quality:1"),
    # Humidity, sea, soil and ice
    ("RH", "123", "period_hours:3 code:1 percent:3 derived:1 quality:1"),
    ("SA", "1", "sea_temperature:s4 quality:1"),
    ("ST", "1", "type:1 soil_temperature:s5+ depth:4+ cover:2+ plot:1+"),
    ("UA", "1", "method:1 wave_period:2 wave_height:3+ sea_state:2+"),
    ("UG", "12", "swell_period:2 swell_height:3 direction:3 quality:1"),
    ("WA", "1", "source:1 ice_thickness:3 tendency:1 quality:1"),
)

TAG_WIDTH = 3
_CHARACTER_CLASSES = {"9": r"\d", "S": "[+-]", "X": "."}


def _parse_layout(tag: str, layout: str) -> dict[str, str]:
    patterns = {}
    for name, field_type, width, suffix in re.findall(
        r"(\w+):([sx]?)(\d+)(\+*)", layout
    ):
        fill_char = "X" if field_type == "x" or width == "1" else "9"
        patterns[name] = ("S" if field_type == "s" else "").ljust(int(width), fill_char)
        patterns |= {
            f"{name}_{code}": "X" for code in ("quality", "flag")[: len(suffix)]
        }
    return {f"{tag.lower()}_{name}": pattern for name, pattern in patterns.items()}


GROUPS: Layouts = {
    prefix + digit: _parse_layout(prefix + digit, layout)
    for prefix, digits, layout in _GROUP_FAMILIES
    for digit in digits
}


def group_pattern(layouts: Layouts) -> str:
    """Build a regex that matches one complete, well-formed group. It branches on the first letter to fail fast."""
    branches = {}
    for tag, fields in layouts.items():
        fields_regex = "".join(
            _CHARACTER_CLASSES[symbol] for symbol in "".join(fields.values())
        )
        branches.setdefault(re.escape(tag[0]), []).append(
            re.escape(tag[1:]) + fields_regex
        )
    return "(?s)" + (
        "|".join(
            f"{prefix}(?:{'|'.join(suffixes)})" for prefix, suffixes in branches.items()
        )
        or "(?!)"
    )


def group_columns(group: str, fields: Mapping[str, str]) -> list[str]:
    """Return one column expression per field, extracted from the `group` string using the `fields` layout."""
    columns, start = [], TAG_WIDTH + 1
    for name, pattern in fields.items():
        columns.append(
            f"substr({group}, {start}, {len(pattern)}) AS {identifier(name)}"
        )
        start += len(pattern)
    return columns
