"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges of a tokenizer file.

Both operations are map-only and need no shuffle. Words are prepared by the file's own normalizer and pre-tokenizer, so
the Unicode tables match those used to train the vocabulary. Merging and decoding are implemented here.
"""

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aeroclime.llm.arrays import Batches, sizes_to_offsets, flatten, split_batches
from aeroclime.llm.tokens import ID_DTYPE, TextEncoder, encode_with, read_definition

MERGED_SENTINEL = -1
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

Merges = dict[tuple[int, int], tuple[int, int]]


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges by ascending rank, leftmost first. `merges` maps a pair of ids to its rank and merged id.

    Symbols are stored in a doubly linked list and candidate merges in a min-heap. Entries invalidated by an adjacent
    merge are discarded lazily when popped. Runs in O(n log n) for a word of n symbols.
    """
    n = len(symbols)
    heap = [
        (*merges[pair], index, pair)
        for index, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]
    heapify(heap)
    # One sentinel marks both ends: it follows the last symbol and, as index -1, precedes the first.
    symbols = [*symbols, MERGED_SENTINEL]
    prev_links = list(range(-1, n))
    next_links = list(range(1, n + 2))
    while heap:
        _, merged_id, left, pair = heappop(heap)
        right = next_links[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        symbols[left], symbols[right] = merged_id, MERGED_SENTINEL
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (pair := (symbols[prev_index], merged_id)) in merges:
            heappush(heap, (*merges[pair], prev_index, pair))
        if (pair := (merged_id, symbols[next_index])) in merges:
            heappush(heap, (*merges[pair], left, pair))
    return [symbol for symbol in symbols if symbol != MERGED_SENTINEL]


class MergeEncoder:
    """Encodes text chunks into token ids using `merge_symbols`."""

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges: Merges = {
            (self.vocabulary[left], self.vocabulary[right]): (
                rank,
                self.vocabulary[left + right],
            )
            for rank, (left, right) in enumerate(pairs)
        }
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer

    def __call__(self, chunks: list[str]) -> list[list[int]]:
        return list(map(self._ids, chunks))

    def _ids(self, text: str) -> list[int]:
        ids = []
        for part in self.added_pattern.split(text):
            if part in self.added:
                ids.append(self.added[part])
                continue
            normalized = (
                self.normalizer.normalize_str(part)
                if self.normalizer is not None
                else part
            )
            for word, _ in self.splitter.pre_tokenize_str(normalized):
                symbols = map(
                    self.vocabulary.get, [*word[:-1], word[-1] + self.word_end]
                )
                ids += merge_symbols(
                    [symbol for symbol in symbols if symbol is not None], self.merges
                )
        return ids


def _parse_tokenizer_spec(tokenizer_json: str) -> dict:
    spec = json.loads(tokenizer_json)
    if spec["model"]["type"] != "BPE" or not spec["pre_tokenizer"]:
        raise ValueError("The tokenizer must be a BPE model with a word splitter.")
    unsupported = [name for name in UNSUPPORTED_OPTIONS if spec["model"].get(name)]
    unsupported += [
        name
        for name in UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in spec["added_tokens"])
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}")
    return spec


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document and return its doc_id, n_tokens and packed ids.

    No tokens are added, and texts are neither truncated nor padded. Special-token strings map to their token ids,
    out-of-vocabulary characters are dropped, and null or empty text produces no ids. Rows are encoded independently,
    including duplicates. Merges of equal rank are applied leftmost first. A null doc_id is preserved, other columns
    are ignored, and empty input produces an empty result.
    """
    tokenizer_json = read_definition(tokenizer_path)
    _parse_tokenizer_spec(tokenizer_json)

    def make_encoder() -> TextEncoder:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return TextEncoder(
            tokenizer, MergeEncoder(json.loads(tokenizer_json), tokenizer)
        )

    return encode_with(docs, make_encoder)


def _char_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes keep their code point; the rest count up from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _token_bytes(spec: dict) -> list[bytes | None]:
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    char_to_byte = _char_to_byte_map() if spec["decoder"] else {}
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token_id, token in id_to_token.items()
    }
    return [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed token ids and return each row's doc_id, ids and `text`.

    With a byte-level decoder, tokens are concatenated as bytes and invalid UTF-8 is replaced with U+FFFD. Without a
    decoder, tokens are joined with spaces. Special tokens are kept, unknown ids are skipped, and null `ids` are
    treated as empty.
    """
    spec = _parse_tokenizer_spec(read_definition(tokenizer_path))
    vocab_bytes = pa.array([*_token_bytes(spec), None], pa.binary())
    in_vocab = vocab_bytes.is_valid().to_numpy(zero_copy_only=False)
    separator = b"" if spec["decoder"] else b" "

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            ids, offsets = flatten(batch["ids"], ID_DTYPE)
            is_known = in_vocab[np.minimum(ids, len(vocab_bytes) - 1)]
            token_lists = pa.LargeListArray.from_arrays(
                sizes_to_offsets(is_known)[offsets], vocab_bytes.take(ids[is_known])
            )
            texts = [
                text.decode(errors="replace")
                for text in pc.binary_join(token_lists, separator).to_pylist()
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    encoded_docs = tokens.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return encoded_docs.mapInArrow(
        decode_batches, "doc_id bigint, ids binary, text string"
    )
