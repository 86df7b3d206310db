"""Parse numbers and CSV cells from dirty text. Malformed input returns null instead of raising an error."""

from collections.abc import Iterable

WHOLE_NUMBER = r"^ *+[+-]?+\d{1,9}+ *+\z"
DECIMAL_NUMBER = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
CSV_CELL = r',([ \t]*+"(?:[^"]++|"")*+"[ \t]*+(?=,|\z)|[^,]*+)'
QUOTED_CELL = r'(?s)^[ \t]*"(.*)"[ \t]*\z'

# Null marker used in CSV files.
MISSING = "NA"


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote and escape `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def comma_join(items: Iterable[object]) -> str:
    """Join the items into a comma-separated string."""
    return ", ".join(str(item) for item in items)


def _is_unpadded(text: str, min_first_char: str) -> str:
    """Check whether `text` starts with a character from `min_first_char` to '9' and ends in a digit.

    A cast validates such strings correctly because there is no padding for it to silently trim. This check costs a
    third as much as a regex match and filters out most malformed input before the cast, which is slow to fail.
    """
    last_byte = f"substr(binary({text}), -1)"
    return f"{text} >= '{min_first_char}' AND {text} < ':' AND {last_byte} >= binary('0') AND {last_byte} <= binary('9')"


def parse_digits(text: str, min_digits: int, max_digits: int) -> str:
    """Parse a string of `min_digits` to `max_digits` ASCII digits, with no sign or whitespace, as an integer."""
    has_valid_length = (
        f"octet_length({text}) >= {min_digits} AND octet_length({text}) <= {max_digits}"
    )
    return f"try_cast(if({has_valid_length} AND {_is_unpadded(text, '0')}, {text}, NULL) AS INT)"


def parse_integer(text: str) -> str:
    """Parse an optionally signed integer of one to nine ASCII digits, ignoring leading and trailing spaces."""
    is_fast_path = f"octet_length({text}) <= 9 AND {_is_unpadded(text, '+')}"
    return f"try_cast(if({is_fast_path} OR {text} RLIKE r'{WHOLE_NUMBER}', {text}, NULL) AS INT)"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number as a double. A plain cast would also accept 'NaN', 'Inf' and '1d'."""
    value = f"try_cast({text} AS DOUBLE)"
    return (
        f"CASE WHEN {text} RLIKE r'{DECIMAL_NUMBER}' THEN {finite_or_null(value)} END"
    )


def finite_or_null(value: str) -> str:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing spaces and tabs."""
    return rf"btrim({text}, ' \t')"


def null_if_missing(cell: str) -> str:
    """Replace empty strings and the `MISSING` marker with null."""
    return f"CASE WHEN {cell} NOT IN ('', '{MISSING}') THEN {cell} END"


def normalize_cell(text: str) -> str:
    """Trim spaces and tabs from a CSV cell and convert empty or 'NA' values to null."""
    return null_if_missing(trim_whitespace(text))


def split_csv_line(line: str) -> str:
    """Split a CSV line into an array, unquoting and trimming each cell. Lines that need neither use a plain split."""
    unquoted_cell = f"""replace(regexp_extract(cell, r'{QUOTED_CELL}'), '""', '"')"""
    cleaned_cell = trim_whitespace(
        f"if(cell RLIKE r'{QUOTED_CELL}', {unquoted_cell}, cell)"
    )
    return rf"""
        CASE WHEN contains({line}, '"') OR contains({line}, ' ') OR contains({line}, '\t')
             THEN transform(regexp_extract_all(concat(',', {line}), r'{CSV_CELL}'), cell -> {cleaned_cell})
             ELSE split({line}, ',') END"""
