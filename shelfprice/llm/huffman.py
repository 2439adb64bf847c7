"""Length-limited canonical Huffman coding for token ids."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from shelfprice.llm.arrays import run_offsets, run_ranges, run_sums

# The decoder reads 32 bits at a time, of which up to 7 precede the current code.
MAX_CODE_BITS = 25


class EncodedDocuments(NamedTuple):
    """Concatenated Huffman-encoded documents, each starting on a byte boundary.

    ``checkpoints`` holds the bit offset of each block, relative to the start of its document.
    """

    stream: np.ndarray
    n_bytes: np.ndarray
    n_ids: np.ndarray
    checkpoints: np.ndarray


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits``, with 0 for unused ids.

    Uses the package-merge algorithm of Larmore and Hirschberg. Among ids with equal counts, a
    smaller id never gets a shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given lengths. Codes are ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_ids = block_ids
        self.width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ranked = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        # Each code covers all full-width bit patterns that have it as a prefix.
        self._patterns = 1 << (self.width - self.lengths[self._ranked].astype(np.int64))
        first_patterns = run_offsets(self._patterns)[:-1].astype(np.uint64)
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[self._ranked] = first_patterns << (64 - self.width)

    def block_counts(self, n_ids: np.ndarray) -> np.ndarray:
        return -(-n_ids // self.block_ids)

    def encode(self, ids: np.ndarray, n_ids: np.ndarray) -> EncodedDocuments:
        """Encode documents, most significant bit first. Each must contain at least one id."""
        doc_offsets = run_offsets(n_ids)
        code_bits = self.lengths[ids].astype(np.int64)
        doc_bits = run_sums(code_bits, n_ids)
        code_bits[doc_offsets[1:] - 1] += -doc_bits % 8
        bit_offsets = run_offsets(code_bits)[:-1]

        # Codes are shorter than 64 bits, so at least one starts in each word and only the last can
        # spill into the next word.
        codes = self._left_aligned[ids]
        shifts = (bit_offsets & 63).view(np.uint64)
        first_in_word = np.flatnonzero(np.diff(bit_offsets >> 6, prepend=-1))
        last_in_word = np.append(first_in_word[1:], len(ids)) - 1
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, first_in_word), np.uint64(0)
        )
        words[1:] |= codes[last_in_word] << (63 - shifts[last_in_word]) << 1

        n_blocks = self.block_counts(n_ids)
        doc_starts = np.repeat(doc_offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[doc_starts + run_ranges(0, n_blocks) * self.block_ids]
            - bit_offsets[doc_starts]
        )
        if checkpoints.max() >> 32:
            raise ValueError("a document takes more than 2**32 bits")
        n_bytes = (doc_bits + 7) // 8
        stream = words.astype(">u8").view(np.uint8)[: n_bytes.sum()]
        return EncodedDocuments(stream, n_bytes, n_ids, checkpoints.astype("<u4"))

    def decode(self, encoded: EncodedDocuments) -> np.ndarray:
        """Decode the ids of all documents, vectorized across blocks with one table lookup per id."""
        n_blocks = self.block_counts(encoded.n_ids)
        cursors = (
            np.repeat(8 * run_offsets(encoded.n_bytes)[:-1], n_blocks)
            + encoded.checkpoints
        )
        n_remaining = (
            np.repeat(encoded.n_ids, n_blocks)
            - run_ranges(0, n_blocks) * self.block_ids
        )

        # Decoding a partial block reads past its end; the extra ids are masked out on return.
        padded = np.append(encoded.stream, np.zeros(4 * self.block_ids + 4, np.uint8))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        lookup_table = self._table
        ids = np.empty((self.block_ids, len(cursors)), "<u4")
        for step in range(self.block_ids):
            lookahead = windows[cursors >> 3] << (cursors & 7).astype(np.uint32)
            ids[step] = lookup_table[lookahead >> (32 - self.width)]
            cursors += self.lengths[ids[step]]
        return ids.T[np.arange(self.block_ids) < n_remaining[:, None]]

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each full-width bit pattern to its token id."""
        lookup_table = np.repeat(self._ranked.astype("<u4"), self._patterns)
        return np.pad(lookup_table, (0, (1 << self.width) - len(lookup_table)))
