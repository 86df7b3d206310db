"""Tests for decoding raw records into fields."""

import random
import re
import string

from aeroclime.functions.optional_groups import GROUPS
from aeroclime.functions.records import ALL_FIXED_FIELDS
from aeroclime.operators.decoding import decode, decode_typed_records
from aeroclime.operators.wide_records import (
    read_layouts,
    find_group_tags,
    decode_wide_records,
)
from aeroclime.plans import records
from aeroclime.sources.tables import read_table
from tests.builders import make_dataframe, record
from tests.comparing import assert_same_rows, rows

PLACEHOLDER_CHARS = {"9": string.digits, "S": "+-", "X": string.digits + "+- AG"}


def make_record_feed(spark, *suffixes):
    lines = [
        {"line_id": index, "record_text": record(rest=suffix)}
        for index, suffix in enumerate(suffixes)
    ]
    return make_dataframe(spark, "record_feed", lines)


def test_decodes_typed_values_in_physical_units(spark):
    (row,) = decode_typed_records(
        make_record_feed(spark, "ADDAA101000595GA1075+006105999"), ["usaf_station"]
    ).collect()
    assert (row.usaf_station, str(row.utc_time)) == ("700001", "2023-01-15 12:05:00")
    assert row[2:] == (10.0, 7.2, 4.6, 610.0, 16093.0, 1013.2, 0.5, 7.0, 180.0)


def test_decodes_only_complete_groups_in_optional_section(spark):
    cases = {
        "": (None, None),
        "REMMET011AA101009995": (None, None),
        "ADDGA1075+006105999REMAA101009995": (None, "07"),
        "ADDAA1010005REM": (None, None),
        "ADDAA1xx000595AA106001295GA1075+00610599": ("0012", None),
        "addAA101000595": (None, None),
    }
    decoded_df = decode(
        make_record_feed(spark, *cases), ["line_id"], ["aa1_depth", "ga1_coverage_code"]
    )
    assert [row[1:] for row in rows(decoded_df)] == list(cases.values())


def test_all_optional_groups_round_trip(spark):
    rng, tags = random.Random(1), list(GROUPS)
    rng.shuffle(tags)
    groups_by_line = [
        {
            tag: {
                name: "".join(
                    rng.choice(PLACEHOLDER_CHARS[placeholder])
                    for placeholder in pattern
                )
                for name, pattern in GROUPS[tag].items()
            }
            for tag in tags[start::9]
        }
        for start in range(9)
    ]
    suffixes = [
        "ADD"
        + "".join(tag + "".join(fields.values()) for tag, fields in groups.items())
        for groups in groups_by_line
    ]
    for row in decode_wide_records(
        make_record_feed(spark, *suffixes), ["line_id"]
    ).collect():
        actual = {
            name: value
            for name, value in row.asDict().items()
            if name[:3].upper() in GROUPS and value
        }
        assert actual == {
            name: value
            for fields in groups_by_line[row.line_id].values()
            for name, value in fields.items()
        }
        assert row.undecoded is None


def test_wide_decoding_parses_groups_sequentially(spark):
    feed_df = make_record_feed(
        spark,
        "ADDOC101475ZZ9xxAA101000595",
        "ADDAA1OC101475GA107",
        "ADDMW1025MW1615REMKA1",
        "",
    )
    assert find_group_tags(feed_df) == ["AA1", "MW1", "OC1"]
    assert rows(
        decode_wide_records(feed_df, ["line_id"]),
        "line_id",
        "oc1_gust_speed",
        "mw1_weather_code",
        "undecoded",
    ) == [
        (0, "0147", None, "ZZ9xx"),
        (1, "0147", None, "AA1GA107"),
        (2, None, "02", None),
        (3, None, None, None),
    ]


def test_decoding_resumes_after_unknown_or_malformed_groups(spark):
    cases = {
        "CO199-08": None,
        "ZQ199-08": "ZQ199-08",
        "ga1": "ga1",
        "KA1240M+01": "KA1240M+01",
        "MA1x": "MA1x",
    }
    feed_df = make_record_feed(
        spark, *(f"ADDAA101000595{text}GA1075+006105999OC101475" for text in cases)
    )
    wide_df = decode_wide_records(feed_df, ["line_id"])
    actual = rows(
        wide_df,
        "line_id",
        "aa1_depth",
        "ga1_base_height",
        "oc1_gust_speed",
        "undecoded",
    )
    assert actual == [
        (line_id, "0005", "+00610", "0147", undecoded)
        for line_id, undecoded in enumerate(cases.values())
    ]
    assert rows(
        wide_df.filter("line_id = 0"), "co1_climate_division", "co1_utc_offset"
    ) == [("99", "-08")]


def test_wide_table_matches_narrow_table(spark, data_dir):
    wide_df = records.decode_all_optional_groups(spark, data_dir)
    narrow_df = records.decode_optional_groups(spark, data_dir)
    assert {"aa2_depth", "ga2_base_height", "oc1_gust_speed"} <= set(wide_df.columns)
    assert_same_rows(wide_df.select(narrow_df.columns), narrow_df)


def decode_record_naively(line: str, layouts: dict) -> dict:
    """Scan a record's optional section character by character and return its fields and any undecoded text."""
    remaining = re.split("REM|EQD|QNN", line[108:])[0] if line[105:108] == "ADD" else ""
    decoded, undecoded = {}, ""
    while remaining:
        fields = layouts.get(remaining[:3], {})
        placeholders = "".join(fields.values())
        if (
            placeholders
            and len(remaining) >= 3 + len(placeholders)
            and all(
                p == "X" or c in PLACEHOLDER_CHARS[p]
                for p, c in zip(placeholders, remaining[3:])
            )
        ):
            remaining = remaining[3:]
            for name, pattern in fields.items():
                decoded.setdefault(name, remaining[: len(pattern)])
                remaining = remaining[len(pattern) :]
        else:
            undecoded, remaining = undecoded + remaining[0], remaining[1:]
    return decoded | ({"undecoded": undecoded} if undecoded else {})


def test_decodes_detailed_records_using_layout_table(spark, data_dir):
    layouts = read_layouts(read_table(spark, data_dir, "group_fields"))
    lines = rows(
        read_table(spark, data_dir, "detailed_records").filter(
            "length(record_text) >= 105"
        )
    )
    expected = {
        line_id: decode_record_naively(text, layouts) for line_id, text, _ in lines
    }
    actual = (
        records.decode_detailed_records(spark, data_dir)
        .drop(*ALL_FIXED_FIELDS)
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(lines)
    for row in actual:
        assert expected[row.pop("line_id")] == {
            name: value for name, value in row.items() if value is not None
        }
