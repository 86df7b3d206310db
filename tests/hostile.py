"""A small, fully synthetic test dataset dominated by malformed records, ties and boundary values."""

import gzip
import random
from datetime import datetime, timedelta

from tests.builders import (
    STAGED_HEADER,
    make_archive_row,
    make_box,
    offsets,
    gzip_lines,
    record,
    make_report_at,
    make_ring,
    make_staged_file_row,
    make_station,
)

TIME_ZONES = [
    "America/Los_Angeles",
    "America/Phoenix",
    "Australia/Lord_Howe",
    "Asia/Kathmandu",
    "nowhere",
    "europe/berlin",
]
PERIOD_STARTS = [
    datetime(2023, 3, 11, 20),
    datetime(2023, 11, 5, 3),
    datetime(2023, 12, 31, 9),
    datetime(2024, 3, 10, 22),
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "x",
    "+",
    "-",
    "1.5",
    "1e2",
    "\t12",
    "12\n",
    "1 2",
    "+-1",
    "١٢",
    "0000000012",
    " 12 ",
    "-0",
]
BOUNDARY_VALUES = {
    "temperature_dewpoint": ["+0072", "-0300", "+9999", "-9999"],
    "wind_speed": [
        "0000",
        "0029",
        "0030",
        "0060",
        "0100",
        "0900",
        "0901",
        "-001",
        "9999",
    ],
    "wind_direction": ["000", "014", "015", "344", "345", "360", "361", "999"],
    "ceiling_height": [
        "00151",
        "00152",
        "00305",
        "00914",
        "00915",
        "22000",
        "22000",
        "99999",
    ],
    "visibility_distance": [
        "000200",
        "000999",
        "001000",
        "001609",
        "004828",
        "008047",
        "008048",
        "999999",
    ],
    "air_pressure": ["08599", "08600", "09999", "10132", "10901", "99999"],
    "aa1_depth": ["0000", "0005", "0013", "9999", None],
    "aa1_period_hours": ["01", "01", " 1", "06", "99"],
    "ga1_coverage_code": ["00", "07", "09", "99", "+099"],
    "temperature_quality": ["1", "5", "5", "2", "7", " 3", None],
    "report_type": ["FM-15", "FM-15", "FM-15 ", None],
    "elevation": ["+0113"] * 6 + ["+0114", "+9999"],
}


def _make_dimensions() -> dict[str, list[dict]]:
    airport_codes = [
        "AAA",
        " BBB\t",
        "CCC",
        "DDD",
        "EEE",
        "FFF",
        "AAA",
        "aaa",
        "NA",
        "GGG",
        "HHH",
        "III",
        "JJJ",
        "KKK",
    ]
    icao_lookup = [
        ("AAA", "KAAA"),
        ("BBB", " KBBB"),
        ("CCC", "KCCC"),
        ("DDD", "KDDD"),
        ("EEE", "KEEE"),
        ("FFF", "KFFF"),
    ]
    icao_lookup += [
        ("AAA", "KBBB"),
        (None, "KNUL"),
        ("GGG", "NA"),
        ("HHH", "KHHH"),
        ("III", "KIII"),
        ("JJJ", "KJJJ"),
    ]
    polygons = [
        [make_box(10 * index, 0, 10 * index + 10, 10)]
        for index in range(len(TIME_ZONES))
    ]
    polygons[0].append(make_box(1, 1, 2, 2))
    polygons[5] = [make_ring((50, 0), (60, 0), (60, 10), (55, 12), (50, 10))]
    return {
        "airport_dim": [
            {
                "airport_code": code,
                "city_name": f'Town "{index}", É\nUp\\',
                "country": ["XB", " XA", "NA"][index % 3],
            }
            for index, code in enumerate(airport_codes)
        ],
        "airports": [
            {
                "code": code,
                "icao": icao,
                "name": f"#{index}, Field",
                "latitude": 5.1,
                "longitude": 5.0 + 10 * index,
            }
            for index, (code, icao) in enumerate(icao_lookup)
        ],
        "station_catalog": [
            *(
                make_station(index + 1, f"K{letter * 3}", 5.0, 5.0 + 10 * index)
                for index, letter in enumerate("ABCDEF")
            ),
            make_station(7, "KAAA", 5.0, 10.0, station_name="NA"),
            make_station(8, "KAAA", 5.02, 5.01, station_name=" padded "),
            make_station(9, None, 5.0, 5.0, station_name=""),
            make_station(10, "KNUL", 5.3, 5.2),
            make_station(11, "", 1.5, 1.5),
            make_station(12, "KHHH", 0.0, 0.0, wban="99999"),
            make_station(13, "KIII", None, 5.0),
            make_station(14, "kaaa", float("nan"), 5.0),
            make_station(15, "KBBB", 95.0, 15.0, usaf=None),
        ],
        "zone_polygons": [
            {"polygon_id": index, "tz_name": zone, "rings": rings}
            for index, (zone, rings) in enumerate(zip(TIME_ZONES, polygons))
        ],
        "zone_offsets": [
            *offsets(
                America__Los_Angeles=(-8, -7, -6),
                America__Phoenix=(-7,),
                Australia__Lord_Howe=(10.5, 11),
            ),
            *offsets(America__Phoenix=(-7,), Asia__Kathmandu=(5.75,)),
        ],
    }


def _generate_reports(rng: random.Random) -> list[dict]:
    rows = []
    for station_id in [*range(1, 13), 99]:
        for event_time in PERIOD_STARTS[: 3 if station_id == 8 else None]:
            temp_tenths = rng.randint(-60, 60)
            for _ in range(120 if station_id == 1 else 30):
                event_time += timedelta(
                    minutes=rng.choice(
                        [0, 0, 1, 29, 30, 60, 60, 90, 180, 180, 181, 420]
                    )
                )
                temp_tenths += rng.choice([0] * 9 + [1, 80, -80, 81, -81])
                delay = rng.choice(
                    [0, 0, 0, 90, 6 * 3600, 86400, 86400.5, -60, 400 * 86400]
                )
                values = {
                    name: rng.choice(options)
                    for name, options in BOUNDARY_VALUES.items()
                }
                row = make_report_at(
                    station_id,
                    event_time,
                    temp_tenths,
                    received_at=event_time + timedelta(seconds=delay),
                    **values,
                )
                if rng.random() < 0.3:
                    row[
                        rng.choice(
                            ["temperature", "latitude", *list(BOUNDARY_VALUES)[:9]]
                        )
                    ] = rng.choice(MALFORMED_VALUES)
                if rng.random() < 0.1:
                    row["obs_time"] = rng.choice(
                        [
                            row["obs_time"].lstrip("0"),
                            "2400",
                            "1260",
                            "12345",
                            "+120",
                            None,
                        ]
                    )
                if rng.random() < 0.04:
                    row["obs_date"] = rng.choice(
                        [
                            "20230229",
                            "20230431",
                            "2023011",
                            "+2023011",
                            "20230100",
                            None,
                        ]
                    )
                rows += [row] * rng.choice([1] * 9 + [3])
                if rng.random() < 0.1:
                    rows.append(
                        {
                            **row,
                            "report_id": -row["report_id"],
                            "received_at": datetime(2024, 1, 1),
                        }
                    )
    rng.shuffle(rows)
    return rows


def _generate_record_line(rng: random.Random, station_id: int, year: int) -> str:
    date = rng.choice(
        [
            f"{year}0312",
            f"{year}0312",
            f"{year}0101",
            f"{year}1231",
            "20230229",
            "2024////",
        ]
    )
    time = rng.choice(
        ["0005", "0053", "0730", "2359", "2400", "////", "  53", "    ", 'a,"b']
    )
    optional_groups = rng.choice(
        [
            "",
            "ADDAA101000595GA1075+006105999",
            "ADDAA1xx000595AA106001295GA107",
            "ADDGA1995-000615999REMAA101009995",
            "ADDAA10100059EQD",
            "REMMET011ADDAA101009995 é",
            "ADDOC101475QNNGA1045+000305999",
        ]
    )
    line = record(
        station_id,
        date,
        time,
        rng.choice(["+0100", "+0101", "-0001", "+9999", " 12  ", "+01O0"]),
        optional_groups,
    )
    return rng.choice([line] * 9 + [line[:104], line[:105], line + line, ""])


def _generate_archives(rng: random.Random) -> list[dict]:
    def make_valid_archive(station_id: int, year: int) -> bytes:
        return gzip_lines(
            *(_generate_record_line(rng, station_id, year) for _ in range(60))
        )

    files = {
        (station_id, year): make_valid_archive(station_id, year)
        for station_id in range(1, 13)
        for year in (2022, 2023, 2024)
    }
    files[1, 2023] += make_valid_archive(1, 2023)
    files[2, 2023] = gzip.compress(record(2).encode())
    files[8, 2023] = files[8, 2023][:-1]
    files[8, 2024] = gzip_lines("short")
    files[7, 2024] += b"\0"
    files[5, 2023] = b""
    del files[6, 2024]
    rows = [
        make_archive_row(station_id, year, content)
        for (station_id, year), content in files.items()
    ]
    rows += [
        {**rows[0], "file_name": name}
        for name in ("700001-00001-2023.gz.tmp", "a00001-00001-2023.gz", "_x y.gz")
    ]
    return [
        {**row, "landed_at": row["landed_at"] + timedelta(hours=rng.randrange(99))}
        for row in rows
    ]


def _generate_staged_files(rng: random.Random) -> list[dict]:
    def generate_csv(header: str, line_ending: str = "\n") -> str:
        values_by_column = {
            "date": ["2023-01-15"] * 6 + ["2023-02-30", "2023-1-5", "NA"],
            "time": ["5", "0053", " 1253", "2500", "12345", "x", ""],
            "icao": ["KAAA"] * 6 + ["NA", "KÉ"],
        }
        numeric_values = ["10", "10.1", "-0.05", "1e1", ".125", "+3.", " 7\t"] * 5 + [
            "NA",
            "",
            "x",
            "Inf",
            "NaN",
            "1e999",
        ]
        columns = header.replace(" ", "").split(",")
        lines = [
            ",".join(
                rng.choice(values_by_column.get(column, numeric_values))
                for column in columns
            )
            for _ in range(40)
        ]
        return line_ending.join(
            [
                header,
                *lines,
                "",
                " ",
                lines[0],
                lines[0] + ",1,2",
                header,
                lines[1][:20],
            ]
        )

    return [
        make_staged_file_row("KAAA_2023.csv", generate_csv(STAGED_HEADER)),
        make_staged_file_row(
            "kaaa_2024.csv",
            generate_csv(" , ".join(reversed(STAGED_HEADER.split(","))), "\r\n"),
        ),
        make_staged_file_row(
            "KEEE_2023.csv", generate_csv(f"extra,{STAGED_HEADER},temperature")
        ),
        make_staged_file_row("_old [1] é:%20.csv", generate_csv(STAGED_HEADER)),
        make_staged_file_row(
            "KBBB_2023.csv", generate_csv(STAGED_HEADER.replace("time,", "Time,"))
        ),
        make_staged_file_row(
            "blank_first_line.csv", "\n" + generate_csv(STAGED_HEADER)
        ),
        make_staged_file_row("KAAA_2022.CSV", generate_csv(STAGED_HEADER)),
        make_staged_file_row("header_only.csv", STAGED_HEADER),
        make_staged_file_row("empty.csv", ""),
    ]


def generate_input_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    feed = [
        {
            "line_id": line_id,
            "record_text": (
                _generate_record_line(rng, rng.choice([1, 2, 99]), 2023)
                if line_id % 50
                else None
            ),
            "received_at": datetime(2023, 1, 1) + timedelta(days=rng.randrange(90)),
        }
        for line_id in range(400)
    ]
    return {
        **_make_dimensions(),
        "raw_observations": _generate_reports(rng),
        "record_feed": feed + feed[::7],
        "station_archives": _generate_archives(rng),
        "staged_files": _generate_staged_files(rng),
    }
