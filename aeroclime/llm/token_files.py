"""Read and write token ids as Huffman-coded binary files, sorted by ascending doc_id.

All files share one Huffman code, built from corpus-wide token counts. Each file is self-contained and uses the
following little-endian layout:

    header    magic, vocabulary size, ids per block, then one code length byte per id
    segments  each: document count, block count, encoded size, CRC-32 of the body; then 64-bit arrays of doc_ids, id
              counts and byte counts per document, and block checkpoints; then the encoded bytes
    trailer   segment count, id count, magic
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroclime.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    flatten,
    split_batches,
)
from aeroclime.llm.huffman import CanonicalCode, code_lengths
from aeroclime.llm.tokens import ID_DTYPE
from aeroclime.operators.frames import summarize
from aeroclime.session import materialize
from aeroclime.sources.fileio import Folder
from aeroclime.sources.folders import (
    list_files,
    run_for_side_effects,
    repartition_by_size,
)

MAGIC = b"TOKHUF01"
SUFFIX = ".huf"
HEADER = "<8sII"
SEGMENT = "<QQQI"
TRAILER = "<QQ8s"
NUMBER = np.dtype("<i8")
MAX_VOCABULARY = 1 << 22
ENCODE_BATCH_BYTES = 512 << 10
FILE_BYTES = 8 << 20


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. Task output and the collected result are bounded by the vocabulary size."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(MAX_VOCABULARY, np.int64)
        for batch in split_batches(batches, "ids"):
            ids, _ = flatten(batch["ids"], ID_DTYPE)
            if ids.max(initial=0) >= MAX_VOCABULARY:
                raise ValueError(f"Token ids must be below {MAX_VOCABULARY}.")
            batch_counts = np.bincount(ids)
            counts[: len(batch_counts)] += batch_counts
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    totals = summarize(
        tokens.select("ids").mapInArrow(count_partition, "id bigint, n bigint"),
        ["id"],
        "sum(n) AS n",
    ).toArrow()
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_file_boundaries(tokens: DataFrame, n_files: int) -> np.ndarray:
    """Return the inclusive doc_id upper bound of every file except the last.

    `repartitionByRange` would recompute its whole input to find these bounds, encoding every document twice.
    """
    quantiles = [(file_index + 1) / n_files for file_index in range(n_files)]
    (upper_bounds,) = tokens.select(
        F.percentile_approx("doc_id", quantiles, 100 * n_files)
    ).first()
    return np.array(upper_bounds or [], np.int64)[:-1]


def _encode_tokens(
    tokens: DataFrame, code: CanonicalCode, file_boundaries: np.ndarray
) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids", ENCODE_BATCH_BYTES):
            ids, offsets = flatten(batch["ids"], ID_DTYPE)
            data, byte_offsets, checkpoints = code.encode(ids, offsets)
            yield pa.record_batch(
                {
                    "file": np.searchsorted(
                        file_boundaries, batch["doc_id"].to_numpy()
                    ).astype(np.int32),
                    "doc_id": batch["doc_id"],
                    "n_ids": np.diff(offsets),
                    "checkpoints": to_binary_array(
                        checkpoints.astype(NUMBER), code.block_bounds(np.diff(offsets))
                    ),
                    "data": to_binary_array(data, byte_offsets),
                }
            )

    return tokens.mapInArrow(
        encode_partition,
        "file int, doc_id bigint, n_ids bigint, checkpoints binary, data binary",
    )


def _serialize_segment(batch: pa.RecordBatch) -> bytes:
    data, byte_offsets = flatten(batch["data"])
    checkpoints, _ = flatten(batch["checkpoints"], NUMBER)
    index = np.concatenate(
        [batch["doc_id"], batch["n_ids"], np.diff(byte_offsets), checkpoints],
        dtype=NUMBER,
    )
    body = index.tobytes() + data.tobytes()
    return (
        struct.pack(SEGMENT, len(batch), len(checkpoints), len(data), zlib.crc32(body))
        + body
    )


def write_token_files(
    tokens: DataFrame, folder: str, max_bits: int = 18, ids_per_block: int = 256
) -> None:
    """Write rows of doc_id and packed ids to a new or empty `folder`, one file per doc_id range.

    `tokens` is read more than once, so it should be materialized. Ids are encoded before the shuffle and sort. Null ids
    are treated as empty. Rows with duplicate doc_ids are all written, ordered by their encoded bytes. Rows with a null
    doc_id cannot be ordered and are dropped. Long documents simply span more blocks. Other columns are ignored, and
    empty input produces no files.
    """
    target = Folder(folder)
    if target.entries():
        raise FileExistsError(f"{target.address} is not empty")
    target.make()
    tokens = tokens.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    counts = _count_ids(tokens)
    code = CanonicalCode(code_lengths(counts, max_bits), ids_per_block)
    n_cores = tokens.sparkSession.sparkContext.defaultParallelism
    n_files = max(int(counts @ code.lengths) // (8 * FILE_BYTES) + 1, n_cores)

    def write_partition(batches: Batches) -> Batches:
        segments = split_batches(batches, "data")
        if (first_segment := next(segments, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():08d}{SUFFIX}"
        n_segments = 0
        n_ids = 0
        with target.create(file_name) as stream:
            stream.write(
                struct.pack(HEADER, MAGIC, len(code.lengths), ids_per_block)
                + code.lengths.tobytes()
            )
            for batch in chain([first_segment], segments):
                stream.write(_serialize_segment(batch))
                n_segments, n_ids = n_segments + 1, n_ids + batch["n_ids"].sum().as_py()
            stream.write(struct.pack(TRAILER, n_segments, n_ids, MAGIC))
        yield pa.record_batch({"file_name": [file_name]})

    encoded = _encode_tokens(tokens, code, _compute_file_boundaries(tokens, n_files))
    ordered = encoded.repartitionById(n_files, "file").sortWithinPartitions(
        "doc_id", "data", "n_ids"
    )
    run_for_side_effects(ordered.mapInArrow(write_partition, "file_name string"))


def _read_trailer(stream: BinaryIO, file_name: str) -> tuple[int, int]:
    stream.seek(max(stream.size() - struct.calcsize(TRAILER), 0))
    n_segments, n_ids, magic = struct.unpack(
        TRAILER, stream.read().ljust(struct.calcsize(TRAILER))
    )
    if magic != MAGIC:
        raise ValueError(f"{file_name} is not a complete token file")
    return n_segments, n_ids


def _decode_segments(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each segment's doc_ids, per-document token counts and decoded token ids."""
    n_segments, _ = _read_trailer(stream, file_name)
    stream.seek(0)
    _, vocab_size, ids_per_block = struct.unpack(
        HEADER, stream.read(struct.calcsize(HEADER))
    )
    code = CanonicalCode(
        np.frombuffer(stream.read(vocab_size), np.uint8), ids_per_block
    )
    for _ in range(n_segments):
        n_docs, n_blocks, n_bytes, checksum = struct.unpack(
            SEGMENT, stream.read(struct.calcsize(SEGMENT))
        )
        index = stream.read((3 * n_docs + n_blocks) * NUMBER.itemsize)
        data = stream.read(n_bytes)
        if zlib.crc32(data, zlib.crc32(index)) != checksum:
            raise ValueError(f"{file_name} has a damaged segment")
        doc_ids, n_ids, sizes, checkpoints = np.split(
            np.frombuffer(index, NUMBER), np.arange(1, 4) * n_docs
        )
        yield doc_ids, n_ids, code.decode(
            data, sizes_to_offsets(sizes), checkpoints, n_ids
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's doc_id, `start` (its global token offset), n_tokens and packed ids.

    Each file's starting offset is derived from the trailers, so files decode in parallel. A corrupt file fails the read.
    """
    source = Folder(folder)

    def read_token_counts(batches: Batches) -> Batches:
        for batch in batches:
            token_counts = []
            for file_name in batch["file_name"].to_pylist():
                with source.open(file_name) as stream:
                    token_counts.append(_read_trailer(stream, file_name)[1])
            yield batch.append_column("n_ids", pa.array(token_counts, pa.int64()))

    def decode_partition(batches: Batches) -> Batches:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = file["start"]
            with source.open(file["file_name"]) as stream:
                for doc_ids, n_ids, ids in _decode_segments(stream, file["file_name"]):
                    offsets = sizes_to_offsets(n_ids)
                    yield pa.record_batch(
                        [
                            doc_ids,
                            start + offsets[:-1],
                            n_ids,
                            to_binary_array(ids, offsets),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    start += offsets[-1]

    files = (
        list_files(spark, folder)
        .filter(f"endswith(file_name, '{SUFFIX}')")
        .select("file_name", "n_bytes")
    )
    files_with_counts = repartition_by_size(files).mapInArrow(
        read_token_counts, "file_name string, n_bytes bigint, n_ids bigint"
    )
    files_with_offsets = materialize(
        files_with_counts.selectExpr(
            "*", "sum(n_ids) OVER (ORDER BY file_name) - n_ids AS start"
        )
    )
    return repartition_by_size(files_with_offsets).mapInArrow(
        decode_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
