"""Test readers and writers. The corrupt files are synthetic test data."""

import gzip
import io
import json
import os
import zlib
from pathlib import Path

import pytest

from aeroclime.operators import staged
from aeroclime.sources import archives, fileio, staging
from aeroclime.sources.folders import list_files, unpack_files
from aeroclime.sources.lists import read_list, write_list
from aeroclime.sources.outputs import get_latest_complete_run, publish_table
from aeroclime.sources.stored import MAX_LAYERS, VersionedTable
from tests.builders import (
    STAGED_HEADER,
    make_dataframe,
    gzip_lines,
    record,
    make_staged_file_row,
    make_station,
)
from tests.comparing import assert_same_rows, rows

VALID_ARCHIVE = gzip_lines(record(), "short")
CORRUPT_ARCHIVES = {
    "zero bytes": b"",
    "cut short": VALID_ARCHIVE[:-9],
    "no trailer": VALID_ARCHIVE[:-8],
    "wrong checksum": VALID_ARCHIVE[:-8] + bytes(4) + VALID_ARCHIVE[-4:],
    "wrong length": VALID_ARCHIVE[:-4] + bytes(4),
    "padded": VALID_ARCHIVE + b"\0",
    "second member cut": VALID_ARCHIVE + VALID_ARCHIVE[:20],
    "error page": b"<html>Not found</html>",
}


@pytest.mark.parametrize("fault", CORRUPT_ARCHIVES)
def test_corrupt_gzip_raises_error(fault):
    with pytest.raises(zlib.error):
        list(fileio.decompress_gzip(io.BytesIO(CORRUPT_ARCHIVES[fault])))


@pytest.mark.parametrize("block_bytes", [1, 7, 4096])
def test_multi_member_gzip_yields_bounded_chunks_and_line_aligned_blocks(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(fileio, "BLOCK_BYTES", block_bytes)
    members = [b"first\nsec", b"", b"ond\n" + b"x" * 20000 + b"\nunended"]
    chunks = list(
        fileio.decompress_gzip(io.BytesIO(b"".join(map(gzip.compress, members))))
    )
    blocks = list(fileio.align_chunks_to_lines(chunks))
    assert max(map(len, chunks)) <= block_bytes
    assert b"".join(blocks) == b"".join(members)
    assert all(block.endswith(b"\n") for block in blocks[:-1])


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    lines = [record(rest=f"REM{index}") for index in range(60_000)]
    (tmp_path / "large.gz").write_bytes(gzip_lines(*lines))
    (tmp_path / "small.gz").write_bytes(VALID_ARCHIVE)
    verified_df = archives.verify_archives(
        list_files(spark, str(tmp_path)), str(tmp_path), is_archive="true"
    )
    lines_df = archives.read_lines(
        verified_df, str(tmp_path), ["file_name"], large_records=10_000
    )
    actual = rows(
        lines_df.filter("record_text <> ''"),
        "record_text",
        "file_name",
        "spark_partition_id()",
    )
    assert [line for line, _, _ in actual] == sorted([*lines, record(), "short"])
    assert (
        len({partition_id for _, name, partition_id in actual if name == "large.gz"})
        > 1
    )


def test_file_write_is_atomic(tmp_path):
    (tmp_path / "a.csv").write_text("old")
    with pytest.raises(OSError, match="disk full"), fileio.Folder(str(tmp_path)).create(
        "a.csv"
    ) as stream:
        stream.write(b"half")
        raise OSError("disk full")
    assert [path.read_text() for path in tmp_path.iterdir() if path.is_file()] == [
        "old"
    ]


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="is not a file name"):
        unpack_files(
            make_dataframe(
                spark, "staged_files", [make_staged_file_row("../outside", "x")]
            ),
            "file_text",
            str(tmp_path / "in"),
        )
    assert not (tmp_path / "outside").exists()


def test_csv_round_trip_preserves_text(spark, tmp_path):
    names = [
        None,
        "",
        "NA",
        " padded\t",
        'a "b", c',
        '"',
        "two\nlines",
        "back\\slash\\",
        "#",
        "é",
        "null",
        "a\r\nb",
    ]
    stations = [
        make_station(n, name, lat=0.1 + n / 3, lon=float("nan"), station_name=name)
        for n, name in enumerate(names)
    ]
    catalog_df = make_dataframe(spark, "station_catalog", stations)
    write_list(catalog_df, str(tmp_path), "station_catalog")
    assert_same_rows(
        read_list(spark, str(tmp_path), "station_catalog"), catalog_df, tolerance=0
    )


def test_csv_round_trip_preserves_blank_and_comment_like_rows(spark, tmp_path):
    expected_df = make_dataframe(
        spark,
        "airport_dim",
        [{"airport_code": code} for code in (None, "", " ", "#SEA", "airport_code")],
    )
    write_list(expected_df, str(tmp_path), "airport_dim")
    assert_same_rows(read_list(spark, str(tmp_path), "airport_dim"), expected_df)


def test_published_catalog_columns_are_mapped_by_header(spark, tmp_path):
    (tmp_path / "station_catalog.csv").write_bytes(
        b'"WBAN","USAF","STATION NAME","STATE","ICAO","LAT","LON","ELEV(M)","BEGIN"\r\n'
        b'"00002","700009","B","WA","KBBB","+47.445","-122.314","+0112.8","19480101"\r\n'
        b'"00001","007001","A","","","","x","",20000101\r\n'
    )
    catalog_df = read_list(spark, str(tmp_path), "station_catalog")
    assert rows(
        catalog_df,
        "station_order",
        "usaf",
        "wban",
        "icao",
        "lon",
        "elev_m",
        "begin_date",
        "ctry",
    ) == [
        (1, "700009", "00002", "KBBB", -122.314, 112.8, "19480101", None),
        (2, "007001", "00001", "", None, None, "20000101", None),
    ]


def test_read_list_rejects_missing_required_column(spark, tmp_path):
    (tmp_path / "airports.csv").write_text("code,name\nSEA,Seattle\n")
    with pytest.raises(ValueError, match="icao"):
        read_list(spark, str(tmp_path), "airports")


@pytest.mark.parametrize("range_bytes", [1, 30, 136, 10**6])
def test_staged_rows_do_not_depend_on_split_size(spark, tmp_path, range_bytes):
    lines = [
        STAGED_HEADER,
        *(f"2023-01-15,{hour}00,KÉ,{hour}" for hour in range(12)),
        "",
        STAGED_HEADER,
        "NA",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    texts_df = staging.read_texts(spark, str(tmp_path), range_bytes)
    assert rows(staged.validate_files(texts_df)) == [("a.csv", "usable", None, 14)]
    expected = [(None, None), *(("KÉ", hour) for hour in range(12)), ("icao", None)]
    assert rows(staged.parse_staged_rows(texts_df), "icao", "temperature") == expected


def test_parses_quoted_fields_in_staged_files(spark):
    header = ",".join(f'"{name}"' for name in ["note", *STAGED_HEADER.split(",")])
    texts_df = make_dataframe(
        spark,
        "staged_files",
        [
            make_staged_file_row(
                "a.csv", f'{header}\n"a, ""b""","2023-01-15","5","K,1","1.5"\n'
            )
        ],
    )
    assert rows(
        staged.parse_staged_rows(texts_df),
        "string(date)",
        "time",
        "icao",
        "temperature",
    ) == [("2023-01-15", "0005", "K,1", 1.5)]


def test_failed_publish_preserves_latest_complete_run(spark, tmp_path):
    output_dir = str(tmp_path)
    assert get_latest_complete_run(output_dir) is None
    publish_table(spark.range(3), output_dir)
    with pytest.raises(Exception, match="lost"):
        publish_table(
            spark.range(3).selectExpr("if(id = 2, raise_error('lost'), id) AS id"),
            output_dir,
        )
    assert spark.read.parquet(get_latest_complete_run(output_dir)).count() == 3
    publish_table(spark.range(5), output_dir)
    assert spark.read.parquet(get_latest_complete_run(output_dir)).count() == 5


def test_versioned_table_preserves_partitioning_and_history_and_commits_atomically(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id div 10")
    initial_files = set(table.add(spark.range(30)).inputFiles())
    VersionedTable(spark, str(tmp_path), partition="id + 7").add(spark.range(1))
    assert table.read_around(spark.range(5, 6)).count() == 11
    with pytest.raises(Exception, match="lost"):
        table.add(
            spark.range(30).selectExpr("if(id = 29, raise_error('lost'), id) AS id")
        )
    assert [row[0] for row in rows(table.read())] == [0, *range(30)]
    assert initial_files < set(table.read().inputFiles())
    assert table.read(version=1).count() == 30
    with pytest.raises(ValueError, match="other columns"):
        table.add(spark.range(1).selectExpr("id", "1 AS extra"))


def test_compaction_bounds_layer_count_without_rewriting_base_files(spark, tmp_path):
    table, expected = VersionedTable(spark, str(tmp_path), keys=["id"]), {}
    base_files = set(
        table.add(
            spark.range(100_000).selectExpr("id", "xxhash64(id) AS value")
        ).inputFiles()
    )
    for step in range(2 * MAX_LAYERS + 3):
        upserted_id = step * 3 % 7
        deleted_id = (step * 3 + 1) % 7
        table.add(
            spark.sql(f"SELECT {upserted_id}L AS id, {step}L AS value"),
            spark.range(deleted_id, deleted_id + 1),
        )
        expected |= {upserted_id: step, deleted_id: None}
    assert rows(table.read().filter("id < 7")) == sorted(
        item for item in expected.items() if item[1] is not None
    )
    assert table.version() == 2 * MAX_LAYERS + 4 and base_files < set(
        table.read().inputFiles()
    )
    layers_per_version = [
        json.loads(file.read_text())["layers"]["part=all"]
        for file in tmp_path.glob("version-*.json")
    ]
    assert max(map(len, layers_per_version)) == MAX_LAYERS
    active_layers = {file.rsplit("/", 3)[1] for file in table.read().inputFiles()}
    superseded_layers = {
        folder.rsplit("/", 2)[1] for folder in table.superseded_folders()
    }
    assert superseded_layers and active_layers ^ superseded_layers == {
        path.name for path in tmp_path.glob("layer=*")
    }


def test_relative_paths_and_uris_resolve_to_same_folder(tmp_path):
    locations = (
        str(tmp_path),
        os.path.relpath(tmp_path),
        f"file:{tmp_path}",
        f"file://{tmp_path}/",
    )
    assert {Path(fileio.Folder(location).path) for location in locations} == {tmp_path}
