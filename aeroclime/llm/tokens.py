"""Tokenize documents. Each document's token ids are packed into one binary value of little-endian 32-bit integers."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from aeroclime.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    flatten,
    split_batches,
)
from aeroclime.llm.relations import select_id_and_text

ID_DTYPE = np.dtype("<u4")
TOKENS_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"

TOKENIZE_BATCH_BYTES = 6 << 20
CHUNK_CACHE_BYTES = 12 << 20
WORDS_PER_STRING = 64
STRINGS_PER_CALL = 64
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
PUNCTUATION = b"!#$%&*,.:;?"
PROBE_TEXT = "It's  one of the\n\n 12 345 naïve , tests \t. Mr. X, e.g. a.m., etc.; C# and http://a.com? Yes! No:\xa0 y "

ChunkEncoder = Callable[[list[str]], list[list[int]]]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. It is shipped with the tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts in chunks, caching the token ids of each distinct chunk.

    Texts are split before a space followed by a visible character, and between a letter and a punctuation mark,
    since common pre-tokenizers always split there. If chunking changes the token ids of a probe text, texts are
    encoded whole instead. `encode_chunks` encodes uncached chunks and defaults to the tokenizer itself.
    """

    def __init__(self, tokenizer: Tokenizer, encode_chunks: ChunkEncoder | None = None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.encode_chunks = encode_chunks
        self._forget()
        added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.follows_space = np.arange(256) > ord(" ")
        self.follows_space[
            [*UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        self.follows_letter = np.isin(
            np.arange(256), list(set(PUNCTUATION).difference(*added_tokens))
        )
        self.token_bytes = _token_sizes(tokenizer)
        probe_matches = (
            self.encode(pa.array([PROBE_TEXT]))[0].tolist()
            == self._ids([PROBE_TEXT])[0]
        )
        if not probe_matches or any(b" " in token for token in added_tokens):
            self.follows_space[:] = self.follows_letter[:] = False
            self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. If given, `end_id` is appended to every text."""
        data, text_offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = 1 + np.flatnonzero(data[1:-1] < ord("A"))
        prev_byte = data[positions - 1] | 0x20
        byte = data[positions]
        next_byte = data[positions + 1]
        is_word_start = (byte == ord(" ")) & self.follows_space[next_byte]
        is_boundary[positions] = (
            is_word_start
            | (prev_byte >= ord("a"))
            & (prev_byte <= ord("z"))
            & self.follows_letter[byte]
        )
        # Ignore the lookahead at a text's last byte, since it reads into the next text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, chunk_offsets = flatten(
            self._packed(to_binary_array(data, boundaries)), ID_DTYPE
        )
        offsets = chunk_offsets[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self.known_chunks = self.known_ids = pa.array([], pa.binary())

    def _packed(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's packed ids. Cached chunks keep their dictionary indices, so new chunks come last."""
        if self.known_chunks.nbytes > CHUNK_CACHE_BYTES:
            self._forget()
        n_cached = len(self.known_chunks)
        dict_encoded = pa.concat_arrays([self.known_chunks, chunks]).dictionary_encode()
        self.known_chunks = dict_encoded.dictionary
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._encoded(dict_encoded.dictionary[n_cached:])]
        )
        return self.known_ids.take(dict_encoded.indices[n_cached:])

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, concatenating words when token sizes can recover their boundaries, which halves the cost."""
        data, offsets = flatten(chunks)
        is_word = (
            (np.diff(offsets) > 1)
            & (data[offsets[:-1]] == ord(" "))
            & (self.token_bytes is not None)
        )
        is_word[is_word] = self.follows_space[data[offsets[:-1][is_word] + 1]]
        non_word_ids = to_binary_array(*self._flat_ids(chunks.filter(~is_word)))
        if not is_word.any():
            return non_word_ids
        data, offsets = flatten(chunks.filter(is_word))
        ids, _ = self._flat_ids(
            to_binary_array(data, np.append(offsets[:-1:WORDS_PER_STRING], offsets[-1]))
        )
        word_ids = to_binary_array(
            ids,
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets).clip(
                max=len(ids)
            ),
        )
        return pa.concat_arrays([non_word_ids, word_ids]).take(
            np.argsort(np.argsort(is_word, kind="stable"), kind="stable")
        )

    def _flat_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = array("I")
        sizes = []
        encode_chunks = self.encode_chunks or self._ids
        for start in range(0, len(texts), STRINGS_PER_CALL):
            for chunk_ids in encode_chunks(
                texts[start : start + STRINGS_PER_CALL].view(pa.string()).to_pylist()
            ):
                ids.fromlist(chunk_ids)
                sizes.append(len(chunk_ids))
        return np.array(ids, ID_DTYPE), sizes_to_offsets(sizes)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer may not preserve the input bytes."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def encode_with(
    docs: DataFrame,
    encoder_factory: Callable[[], TextEncoder],
    end_id: int | None = None,
) -> DataFrame:
    """Return doc_id, n_tokens and ids for each document. Each task builds its own encoder with `encoder_factory`."""

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches(batches, n_bytes=TOKENIZE_BATCH_BYTES):
            encoder = encoder or encoder_factory()
            ids, offsets = encoder.encode(batch["text"], end_id)
            packed_ids = to_binary_array(ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": packed_ids,
                }
            )
            pa.default_memory_pool().release_unused()

    return select_id_and_text(docs).mapInArrow(encode_batches, TOKENS_SCHEMA)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Tokenize documents into doc_id, n_tokens and ids with the tokenizers library, appending `end_id` if given."""
    definition = read_definition(tokenizer_path)
    return encode_with(
        docs, lambda: TextEncoder(Tokenizer.from_str(definition)), end_id
    )
