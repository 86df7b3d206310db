import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeroclime.llm import queries
from aeroclime.llm.relations import BROADCAST_IDS_SETTING
from aeroclime.llm.warc import read_archives, write_archives
from aeroclime.llm.warc_format import (
    CorruptRange,
    Record,
    digest,
    serialize_record,
    scan_records,
)
from aeroclime.session import setting
from tests.llm.corpora import collect_by_id, read_sample_table

PAGES_SCHEMA = "page_id long, url string, html string, payload int, refers_to string"


def make_warc_record(record_id, block, compress):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"},
        block,
        compress,
    )


def scan(data, max_record_bytes=1 << 20):
    entries = list(scan_records(io.BytesIO(data), max_record_bytes))
    assert [entry.start for entry in entries] + [len(data)] == [0] + [
        entry.end for entry in entries
    ]
    return entries


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 5),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=30),
)
def test_corrupt_record_does_not_affect_other_records(
    compress, corrupt_index, relative_offset, n_deleted, inserted_bytes
):
    blocks = [
        random.Random(i).randbytes(9000 * i) + b"\x1f\x8b\x08 WARC/1.1\r\n"
        for i in range(6)
    ]
    records = [make_warc_record(i, block, compress) for i, block in enumerate(blocks)]
    offset = int(relative_offset * len(records[corrupt_index]))
    records[corrupt_index] = (
        records[corrupt_index][:offset]
        + inserted_bytes
        + records[corrupt_index][offset + n_deleted :]
    )
    actual = [
        entry.block for entry in scan(b"".join(records)) if isinstance(entry, Record)
    ]
    assert actual in (blocks, blocks[:corrupt_index] + blocks[corrupt_index + 1 :])


def test_reports_corrupt_range_and_reason_for_each_validation_failure():
    uncompressed, compressed = (
        make_warc_record(1, b"some text", compress) for compress in (False, True)
    )
    # Deliberately corrupted records.
    corrupt_records = {
        "no version line": b"<html>not found</html>",
        "wrong digest": uncompressed.replace(b"some", b"same"),
        "wrong length": uncompressed.replace(b"Length: 9", b"Length: 3"),
        "missing field": uncompressed.replace(b"Length: 9", b"Length: x"),
        "malformed header": uncompressed[: uncompressed.index(b"WARC-Block")],
        "corrupt member": compressed[:-6] + b"\0\0" + compressed[-4:],
        "record too large": make_warc_record(2, bytes(2 << 20), True),
    }
    for reason, data in corrupt_records.items():
        first, corrupt_range, last = scan(compressed + data + uncompressed)
        assert corrupt_range == CorruptRange(
            len(compressed), len(compressed) + len(data), reason
        )
        assert first.block == last.block == b"some text"
    assert scan(compressed[:-3]) == [
        CorruptRange(0, len(compressed) - 3, "member cut short")
    ]
    assert scan(b"") == []


@pytest.mark.parametrize(("compress", "broadcast_ids"), [(True, "1000"), (False, "0")])
def test_round_trip_with_edge_case_pages_and_many_duplicates(
    spark, tmp_path, compress, broadcast_ids
):
    embedded_record = make_warc_record(9, b"inner", False).decode()
    pages = [(1, None, None), (2, "http://a/ b\r\nX: y", ""), (3, "u", "é🙂" * 500_000)]
    pages += [(-4, "u", embedded_record), (None, "u", "")]
    pages += [
        (5, "u", "twice"),
        (5, "u", "twice"),
        *((page_id, "u", "copy") for page_id in range(10, 400)),
    ]
    with setting(spark, BROADCAST_IDS_SETTING, broadcast_ids):
        pages_df = spark.createDataFrame(
            [(*page, 0, "x") for page in pages], PAGES_SCHEMA
        )
        write_archives(pages_df, str(tmp_path), compress=compress)
    records_df, corrupt_ranges_df = read_archives(spark, str(tmp_path))
    actual = {row.page_id: row for row in records_df.collect()}
    assert corrupt_ranges_df.count() == 0 and records_df.count() == len(pages)
    for page_id, _, html in pages:
        row, payload = actual[page_id], (html or "").encode()
        original_id = (
            2 if page_id == 1 else 399 if html == "copy" and page_id != 399 else None
        )
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (
            len(payload),
            digest(payload),
            original_id,
        )
        assert (row.record_type, row.payload) == (
            ("revisit", None) if original_id else ("response", payload)
        )
    assert (actual[1].url, actual[2].url) == (
        "about:blank",
        "http://a/%20b%0D%0AX:%20y",
    )


def test_recovers_records_after_corruption_and_reports_corrupt_range(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "small", 0, "") for n in range(20)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=6)
    (file,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()).count(b"WARC-Type: response\r\n") == 20
    target_record = (
        read_archives(spark, str(tmp_path)).records.filter("page_id = 7").first()
    )
    file.write_bytes(
        file.read_bytes()[: target_record.start + 50]
        + file.read_bytes()[target_record.end :]
    )
    (tmp_path / "empty.warc").touch()
    records_df, corrupt_ranges_df = read_archives(spark, str(tmp_path))
    assert set(collect_by_id(records_df, "page_id")) == set(range(20)) - {7}
    assert [row[:3] for row in corrupt_ranges_df.collect()] == [
        (file.name, target_record.start, target_record.start + 50)
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert [df.count() for df in read_archives(spark, str(tmp_path))] == [0, 0]


def test_round_trip_query_on_sample_data(spark, data_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_sample_table(data_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    actual = collect_by_id(queries.warc_round_trip(spark, data_dir), "page_id")
    for page_id, payload in payloads.items():
        type_and_reference = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        assert actual[page_id][1:] == (
            len(payload),
            digest(payload),
            *type_and_reference,
        )
