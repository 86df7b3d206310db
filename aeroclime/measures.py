"""Numeric weather report fields: their source columns, units and output column names.

Stations report scaled integers, such as tenths of a degree. These *readings* stay integers during deduplication and
aggregation, which is exact and halves the shuffle size, and are divided by their scale factor only for output.
"""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A numeric report field: its typed column, raw string column, missing-value sentinel and scale factor."""

    name: str
    source: str
    sentinel: int
    divisor: int


@dataclass(frozen=True)
class Measure(Field):
    """An aggregated field, with its hourly column name and the suffix of its daily min_ and max_ columns."""

    hourly: str
    daily: str


# Sentinels and scale factors of the Integrated Surface Database (ISD) format, in output column order.
TEMPERATURE = Measure(
    "temperature", "temperature", 9999, 10, "temperature_c", "temperature"
)
DEWPOINT = Measure(
    "temperature_dewpoint", "temperature_dewpoint", 9999, 10, "dewpoint_c", "dewpoint"
)
WIND_SPEED = Measure(
    "wind_speed", "wind_speed", 9999, 10, "wind_speed_ms", "wind_speed"
)
CEILING = Measure(
    "ceiling_height", "ceiling_height", 99999, 1, "ceiling_height_m", "ceiling_height"
)
VISIBILITY = Measure(
    "visibility_distance",
    "visibility_distance",
    999999,
    1,
    "visibility_m",
    "visibility_distance",
)
PRESSURE = Measure(
    "air_pressure", "air_pressure", 99999, 10, "air_pressure_", "air_pressure"
)
PRECIPITATION = Measure("precip_mm", "aa1_depth", 9999, 10, "precip_mm", "precip_mm")
SKY_COVER = Measure(
    "sky_cover_percent",
    "ga1_coverage_code",
    99,
    1,
    "sky_cover_percent",
    "sky_cover_percent",
)
WIND_DIRECTION = Field("wind_direction", "wind_direction", 999, 1)
PRECIPITATION_PERIOD = Field("precip_period_hours", "aa1_period_hours", 99, 1)
LATITUDE = Field("latitude", "latitude", 99999, 1000)
LONGITUDE = Field("longitude", "longitude", 999999, 1000)
ELEVATION = Field("elevation", "elevation", 9999, 1)

MEASURES = (
    TEMPERATURE,
    DEWPOINT,
    WIND_SPEED,
    CEILING,
    VISIBILITY,
    PRESSURE,
    PRECIPITATION,
    SKY_COVER,
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
WEATHER_FIELDS = (*MEASURES, WIND_DIRECTION)
POSITION_FIELDS = (LATITUDE, LONGITUDE, ELEVATION)

# The classic tables report ceiling and visibility in tens of metres.
CLASSIC_MEASURES = tuple(
    replace(m, divisor=10) if m in (CEILING, VISIBILITY) else m for m in MEASURES
)

# Composite key: neither id uniquely identifies a station on its own.
STATION_KEYS = ("usaf_station", "wban_station")

# The years that jobs process by default.
YEARS = (2023, 2024)
