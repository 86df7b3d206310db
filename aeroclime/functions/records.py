"""Raw record layout for the Integrated Surface Database (ISD) format.

A record is one line: 105 characters of fixed-width fields, then optional groups after 'ADD', then free text.
"""

from aeroclime.functions.text import parse_digits

FIXED_WIDTH = 105

# Start position (1-based) and length of each fixed field.
FIXED_FIELDS = {
    "usaf_station": (5, 6),
    "wban_station": (11, 5),
    "obs_date": (16, 8),
    "obs_time": (24, 4),
    "latitude": (29, 6),
    "longitude": (35, 7),
    "elevation": (47, 5),
    "wind_direction": (61, 3),
    "wind_speed": (66, 4),
    "ceiling_height": (71, 5),
    "visibility_distance": (79, 6),
    "temperature": (88, 5),
    "temperature_dewpoint": (94, 5),
    "air_pressure": (100, 5),
}
# Start position and length of the report metadata codes.
CODE_FIELDS = {"report_type": (42, 5), "temperature_quality": (93, 1)}
ALL_FIXED_FIELDS = FIXED_FIELDS | CODE_FIELDS

# Optional fields used by the jobs. Each regex matches the entire group and captures the field.
OPTIONAL_FIELDS = {
    "aa1_period_hours": r"AA1(\d{2})\d{4}..",
    "aa1_depth": r"AA1\d{2}(\d{4})..",
    "ga1_coverage_code": r"GA1(\d{2}).[+-]\d{5}....",
}

# Remarks, element quality data and original observations: free text that can falsely match a group pattern.
FREE_TEXT_MARKERS = ("REM", "EQD", "QNN")


def is_record(line: str) -> str:
    """Check whether the line is long enough to contain the fixed fields."""
    return f"length({line}) >= {FIXED_WIDTH}"


def has_stated_length(line: str) -> str:
    """Check whether the line has a four-digit length prefix equal to the character count after the fixed fields."""
    return f"({parse_digits(f'substr({line}, 1, 4)', 4, 4)} <=> length({line}) - {FIXED_WIDTH})"


def fixed_field(line: str, name: str) -> str:
    """Extract the raw string value of a field in `ALL_FIXED_FIELDS`."""
    start, length = ALL_FIXED_FIELDS[name]
    return f"substr({line}, {start}, {length})"


def optional_section(line: str) -> str:
    """Extract the section between 'ADD' and the free text, or return null if the record has no optional groups."""
    section = f"substr({line}, {FIXED_WIDTH + 4})"
    for marker in FREE_TEXT_MARKERS:
        section = f"substring_index({section}, '{marker}', 1)"
    return f"CASE WHEN substr({line}, {FIXED_WIDTH + 1}, 3) = 'ADD' THEN {section} END"


def optional_field(section: str, name: str) -> str:
    """Extract a field in `OPTIONAL_FIELDS` from its first complete group, or return null if there is none."""
    return f"nullif(regexp_extract({section}, r'(?s){OPTIONAL_FIELDS[name]}'), '')"
