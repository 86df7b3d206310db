"""Write web pages to WARC archives with payload deduplication, and read archives that may be corrupt."""

import base64
import re
import uuid
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from aeroclime.llm.arrays import SLICE_BYTES, Batches, split_batches
from aeroclime.llm.relations import broadcast_if_small, stored, with_group_totals
from aeroclime.llm.warc_format import (
    BLANK_LINE,
    CorruptRange,
    Record,
    digest,
    serialize_record,
    scan_records,
)
from aeroclime.sources.fileio import Folder
from aeroclime.sources.folders import (
    list_files,
    run_for_side_effects,
    repartition_by_size,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t\r]*$")
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
PAGE_ID = re.compile(r"-?[0-9]{1,19}")
ROW_OVERHEAD_BYTES = 1024

ENTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class SalvageResult(NamedTuple):
    """The valid records recovered from a set of archives, and the corrupt byte ranges between them."""

    records: DataFrame
    gaps: DataFrame


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page: a response with its payload, or a revisit. Deduplication shuffles only digests."""
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    content_hash = "unhex(sha2(payload, 256)) AS content"
    digests = pages.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    ).selectExpr(
        "page_id",
        "url",
        content_hash,
        "unhex(sha1(payload)) AS sha1",
        "length(payload) AS n_bytes",
    )
    grouped = with_group_totals(
        stored(digests, "digests"),
        "content",
        "page_id",
        {"refers_to": ("max", "page_id")},
    )
    revisits = stored(grouped.where("page_id <> refers_to"), "revisits")
    join_keys = ["page_id", "content"]
    responses = pages.selectExpr("*", content_hash).join(
        broadcast_if_small(revisits.select(join_keys)), join_keys, "left_anti"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("content")


def _record_id(page_id: int | str, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _serialize_page(page: dict, fallback_id: str, date: str, compress: bool) -> bytes:
    is_revisit = page["refers_to"] is not None
    payload = page["payload"] or b""
    payload_digest = (
        base64.b32encode(page["sha1"]).decode() if is_revisit else digest(payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            fallback_id if page["page_id"] is None else page["page_id"], payload_digest
        ),
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], payload_digest)
        fields["Refers-To-Page-ID"] = page["refers_to"]
    http_header = HTTP_HEAD.format(page["n_bytes"] if is_revisit else len(payload))
    return serialize_record(fields, http_header.encode() + payload, compress)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    compress: bool = True,
) -> None:
    """Write one record per (page_id, url, html) row to a new or empty `output_dir`, one file per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest page_id is written as the response
    and the others as revisits that refer to it. A page with a null id is always a response, and duplicate rows produce
    duplicate records. Null html becomes an empty payload, a null url becomes `about:blank`, and spaces and control
    characters in a url are percent-encoded. Long pages are not truncated. Other columns are ignored, and empty input
    produces no files.
    """
    target = Folder(output_dir)
    if target.entries():
        raise FileExistsError(f"{target.address} is not empty")
    target.make()

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():08d}.warc{'.gz' if compress else ''}"
        with target.create(file_name) as stream:
            for row_idx, page in enumerate(chain([first_row], rows)):
                stream.write(
                    _serialize_page(page, f"{file_name}/{row_idx}", date, compress)
                )
        yield pa.record_batch({"file_name": [file_name]})

    run_for_side_effects(
        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "file_name string"
        )
    )


def _parse_page_id(text: str) -> int | None:
    return (
        int(text) if PAGE_ID.fullmatch(text) and -(2**63) <= int(text) < 2**63 else None
    )


def _extract_record_columns(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    columns = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
    }
    if fields["warc-type"] != "revisit":
        return columns | {
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "payload": payload,
        }
    length_match = HTTP_LENGTH.search(http_header)
    return columns | {
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]
        or None,
    }


def scan_archives(
    spark: SparkSession,
    input_dir: str,
    with_payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Return one row per valid record or corrupt range in the .warc and .warc.gz files in `input_dir`.

    See ENTRY_SCHEMA for the columns. A record is valid if it passes the gzip checksum, header, length and block digest
    checks. Anything else, including a record larger than `max_record_bytes`, is reported as a corrupt range from byte
    `start` to `end`, with the failed check in `damage`. Scanning resumes at the next valid gzip member or version line.
    A revisit reports the size and digest of the payload it refers to. Files are streamed one record at a time.
    """
    source = Folder(input_dir)
    schema = (
        ENTRY_SCHEMA
        if with_payloads
        else ENTRY_SCHEMA.remove(ENTRY_SCHEMA.get_field_index("payload"))
    )

    def scan_partition(batches: Batches) -> Batches:
        rows, n_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            with source.open(file_name) as stream:
                for entry in scan_records(stream, max_record_bytes):
                    columns = (
                        {"damage": entry.reason}
                        if isinstance(entry, CorruptRange)
                        else _extract_record_columns(entry)
                    )
                    rows.append(
                        {
                            "file_name": file_name,
                            "start": entry.start,
                            "end": entry.end,
                            **columns,
                        }
                    )
                    n_bytes += ROW_OVERHEAD_BYTES + len(columns.get("payload", b""))
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = list_files(spark, input_dir).where(
        "endswith(file_name, '.warc') OR endswith(file_name, '.warc.gz')"
    )
    return repartition_by_size(files).mapInArrow(
        scan_partition, from_arrow_schema(schema)
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> SalvageResult:
    """Scan the archives once into shared storage and return valid records and quarantined corrupt ranges separately."""
    entries = stored(scan_archives(spark, input_dir, with_payloads), "warc-entries")
    corrupt_ranges = entries.where("damage IS NOT NULL").select(
        "file_name", "start", "end", "damage"
    )
    return SalvageResult(entries.where("damage IS NULL").drop("damage"), corrupt_ranges)
