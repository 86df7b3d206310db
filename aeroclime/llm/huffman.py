"""Canonical, length-limited Huffman codes over token ids."""

import numpy as np

from aeroclime.llm.arrays import sizes_to_offsets, parent_indices, places

MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. When counts are tied, the lower id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths, with codes assigned sequentially by length, then id.

    Each encoded document is byte-aligned and split into blocks of `block_ids` ids. A block's checkpoint is its bit
    offset within the document, which allows the block to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        self.width = int(lengths.max(initial=1))
        self.ids_in_order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ].astype(np.uint32)
        self.spans = 1 << (self.width - lengths[self.ids_in_order].astype(np.int64))
        # Each code is left-aligned in a 64-bit word.
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.ids_in_order] = sizes_to_offsets(self.spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.width)

    def block_bounds(self, n_ids: np.ndarray) -> np.ndarray:
        """Return each document's offsets into the list of blocks, given the number of ids per document."""
        return sizes_to_offsets(-(-n_ids // self.block_ids))

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode all documents and return the bytes, the per-document byte offsets and the block checkpoints."""
        n_ids = np.diff(offsets)
        unpadded_offsets = sizes_to_offsets(self.lengths[ids])
        byte_offsets = sizes_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) >> 3)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], n_ids
        )

        # A code spans at most two consecutive 32-bit words.
        word_indices = bit_offsets >> 5
        word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(
            self.codes[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[word_starts]] = word_pairs >> np.uint64(32)
        words[word_indices[word_starts] + 1] |= word_pairs.astype(np.uint32)

        block_offsets = self.block_bounds(n_ids)
        doc_starts = offsets[parent_indices(block_offsets)]
        checkpoints = (
            unpadded_offsets[doc_starts + places(block_offsets) * self.block_ids]
            - unpadded_offsets[doc_starts]
        )
        return words.astype(">u4").view(np.uint8), byte_offsets, checkpoints

    def decode(
        self,
        data: bytes,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        n_ids: np.ndarray,
    ) -> np.ndarray:
        """Decode the token ids of all documents. This is the inverse of `encode`."""
        block_offsets = self.block_bounds(n_ids)
        doc_indices = parent_indices(block_offsets)
        sizes = np.minimum(
            n_ids[doc_indices] - places(block_offsets) * self.block_ids, self.block_ids
        )
        return self.decode_blocks(
            data, 8 * byte_offsets[doc_indices] + checkpoints, sizes
        )

    def decode_blocks(
        self, data: bytes, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks, given each block's starting bit offset and number of ids.

        The next `width` bits index lookup tables for the id and its code length. Decoding is vectorized across blocks,
        one id per iteration.
        """
        id_table = np.repeat(self.ids_in_order, self.spans)
        length_table = self.lengths[id_table]
        windows = np.ndarray(
            len(data) + 1, ">u4", data + bytes(4), strides=(1,)
        ).astype(np.uint32)
        longest_first = np.argsort(-sizes, kind="stable")
        bit_cursors = bit_offsets[longest_first]
        output_offsets = sizes_to_offsets(sizes)[longest_first]
        ids = np.empty(sizes.sum(), "<u4")
        n_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        for step, n in enumerate(n_active):
            active_cursors = bit_cursors[:n]
            entries = (
                windows[active_cursors >> 3] >> (32 - self.width - (active_cursors & 7))
            ) & ((1 << self.width) - 1)
            ids[output_offsets[:n] + step] = id_table[entries]
            active_cursors += length_table[entries]
        return ids
