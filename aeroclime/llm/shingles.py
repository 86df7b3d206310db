"""Vectorized word shingle hashing, MinHash signatures and exact Jaccard similarity for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from aeroclime.llm.arrays import (
    sizes_to_offsets,
    count_distinct_pairs,
    parent_indices,
    places,
    split_words,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COMPARISON_BATCH_WORDS = 1 << 20


def _padded_words(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, flat 1-based word IDs, shingle starts in those IDs, and per-text offsets into the starts.

    A text with fewer than `shingle_size` words is zero-padded to produce exactly one shingle.
    """
    words, word_offsets = split_words(texts)
    words = words.dictionary_encode()
    padded_offsets = sizes_to_offsets(np.maximum(np.diff(word_offsets), shingle_size))
    word_ids = np.zeros(padded_offsets[-1], np.int32)
    word_ids[padded_offsets[parent_indices(word_offsets)] + places(word_offsets)] = (
        words.indices.to_numpy() + 1
    )
    offsets = sizes_to_offsets(np.diff(padded_offsets) - shingle_size + 1)
    return (
        words.dictionary,
        word_ids,
        np.arange(offsets[-1]) + (shingle_size - 1) * parent_indices(offsets),
        offsets,
    )


def minhash_digits(
    texts: pa.Array, shingle_size: int, multipliers: np.ndarray
) -> np.ndarray:
    """Compute each text's MinHash signature: a 16-bit fingerprint of the minimum hash per odd 32-bit multiplier."""
    vocab, word_ids, starts, offsets = _padded_words(texts, shingle_size)
    word_hashes = np.array(
        [0, *map(xxhash.xxh3_64_intdigest, vocab.cast(pa.binary()).to_pylist())],
        np.uint64,
    )[word_ids]
    hashes = np.ones(len(word_ids) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        hashes = (
            hashes ^ (hashes >> np.uint64(29)) ^ word_hashes[i : i + len(hashes)]
        ) * HASH_MULTIPLIER
    shingle_hashes = (hashes[starts] >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(shingle_hashes)
    min_hashes = [
        np.minimum.reduceat(
            np.multiply(shingle_hashes, factor, out=permuted), offsets[:-1]
        )
        for factor in multipliers
    ]
    return (
        (np.stack(min_hashes, axis=1).astype(np.uint64) * HASH_MULTIPLIER)
        >> np.uint64(48)
    ).astype("<u2")


class ShingleSets:
    """Shingle sets for a batch of texts, compared exactly by their words rather than by hashes.

    Only shingles found in multiple texts can be in an intersection, so each text stores a bitset over just those.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        _, word_ids, starts, offsets = _padded_words(texts, shingle_size)
        windows = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(word_ids, shingle_size)[starts]
        )
        shingle_bytes = pa.Array.from_buffers(
            pa.binary(shingle_size * windows.itemsize),
            len(windows),
            [None, pa.py_buffer(windows)],
        )
        text_indices, shingle_ids, _ = count_distinct_pairs(
            parent_indices(offsets),
            shingle_bytes.dictionary_encode().indices.to_numpy(),
        )
        self.sizes = np.bincount(text_indices)
        is_shared = np.bincount(shingle_ids) > 1
        text_indices = text_indices[is_shared[shingle_ids]]
        bit_indices = sizes_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
        self.bits = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        masks = np.uint64(1) << (bit_indices & 63).view(np.uint64)
        np.add.at(
            self.bits.reshape(-1),
            text_indices * self.bits.shape[1] + (bit_indices >> 6),
            masks,
        )

    def jaccard(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the Jaccard similarity for each pair of text indices."""
        intersection_sizes = np.zeros(len(left_indices), np.int64)
        batch_size = COMPARISON_BATCH_WORDS // self.bits.shape[1] + 1
        for i in range(0, len(left_indices), batch_size):
            intersection = (
                self.bits[left_indices[i : i + batch_size]]
                & self.bits[right_indices[i : i + batch_size]]
            )
            intersection_sizes[i : i + batch_size] = np.bitwise_count(intersection).sum(
                axis=1
            )
        return intersection_sizes / (
            self.sizes[left_indices] + self.sizes[right_indices] - intersection_sizes
        )
