"""Byte-level file I/O inside tasks, working around three limitations of Spark's built-in file sources.

They cannot verify a gzip file before emitting its lines, they skip empty files, and they cannot write a file with
a specific name. This module handles only raw bytes; splitting and parsing happen in Spark.

A location is either a URI supported by Arrow (file, hdfs, s3, gs, abfs) or a plain path mounted on every node.
"""

import os
import re
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

BLOCK_BYTES = 1 << 20
UNFINISHED_FOLDER = "_unfinished"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Pickle this module by value in task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def qualify_path(path: str) -> str:
    """Return `path` with a URI scheme so that Spark and Arrow resolve it to the same location."""
    return (
        path.rstrip("/")
        if re.match(r"[a-z][a-z0-9]*:/", path)
        else f"file:{os.path.abspath(path)}"
    )


class Folder:
    """A folder on any supported file system."""

    def __init__(self, path: str):
        self.address = qualify_path(path)
        if self.address.startswith("file:"):
            (
                self.system,
                self.path,
            ) = fs.LocalFileSystem(), "/" + self.address.removeprefix("file:").lstrip(
                "/"
            )
        else:
            self.system, self.path = fs.FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", self.address)
            )

    def _inside(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def entries(self, subfolder: str = "") -> list[fs.FileInfo]:
        """List the folder or a subfolder non-recursively, sorted by name. Return an empty list if it does not exist."""
        selector = fs.FileSelector(self._inside(subfolder), allow_not_found=True)
        return sorted(
            self.system.get_file_info(selector), key=lambda entry: entry.base_name
        )

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return (
            self.system.get_file_info(self._inside(name)).type != fs.FileType.NotFound
        )

    def make(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder if it does not exist."""
        self.system.create_dir(self._inside(subfolder))

    def open(self, name: str) -> BinaryIO:
        """Open a file for reading as a seekable binary stream."""
        return self.system.open_input_file(self._inside(name))

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Write to a temporary file and rename it to `name` on success, replacing any existing file."""
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is not a file name")
        self.make(UNFINISHED_FOLDER)
        temp_path = self._inside(f"{UNFINISHED_FOLDER}/{uuid.uuid4().hex}")
        with self.system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self.system.move(temp_path, self._inside(name))


def decompress_gzip(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress a gzip stream into chunks of bounded size.

    Raises `zlib.error` unless the stream consists solely of one or more complete members with valid checksums.
    """
    decompressor = None
    while compressed := stream.read(BLOCK_BYTES):
        while compressed:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(compressed, BLOCK_BYTES)
            compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is None or not decompressor.eof:
        raise zlib.error("the gzip stream ends early")


def align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup chunks into blocks that end on line boundaries, so each block can be split independently."""
    partial_line = bytearray()
    for chunk in chunks:
        lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield bytes(partial_line + lines + newline)
            partial_line.clear()
        partial_line += remainder
    if partial_line:
        yield bytes(partial_line)


def read_to_line_end(stream: BinaryIO, offset: int) -> bytes:
    """Read from `offset` up to and including the next newline, or to the end of the stream."""
    stream.seek(offset)
    line = bytearray()
    while not line.endswith(b"\n") and (chunk := stream.read(4096)):
        line += b"".join(chunk.partition(b"\n")[:2])
    return bytes(line)


def slices_by(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever a key changes and yield (key values, slice) pairs. The `keys` columns must be non-null."""
    for batch in filter(len, batches):
        key_changed = np.any(
            [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]
