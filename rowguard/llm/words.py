"""Vectorized word splitting for batches of texts. Delimiters are space, tab and the four ASCII line breaks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowguard.llm.arrays import (
    as_binary,
    concatenate_groups,
    distinct,
    lengths_to_offsets,
    pack,
    concatenate_ranges,
    mix64,
    unpack,
)

_SPACE = ord(" ")
_PHRASES_PER_BATCH = 8192
_NOTHING, _ONE_SPACE = pa.array([b"", b" "], pa.large_binary())


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data, text_offsets: the concatenated text bytes, with a space after each text, and the text offsets.
        starts, ends: the byte offsets of each word in `data`.
        offsets: the index of each text's first word, followed by the total word count.
        spelled: each word with one trailing space.
        vocabulary, codes: the dictionary encoding of `spelled`: its distinct values and each word's index into them.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = unpack(
            pc.binary_join_element_wise(as_binary(texts), _NOTHING, _ONE_SPACE)
        )
        word_mask = (self.data != _SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

        word_mask[self.ends] = True
        word_bytes = self.data[word_mask]
        word_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        word_bytes[word_offsets[1:] - 1] = _SPACE
        self.spelled = pack(word_bytes, word_offsets)
        self.vocabulary, self.codes = distinct(self.spelled)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every n-gram that lies within a single text."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concatenate_ranges(self.offsets[:-1], ngram_counts), np.repeat(
            np.arange(len(ngram_counts)), ngram_counts
        )

    def hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word. N-grams are truncated at the end of their text."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]
        last_word_indices = self.offsets[1:][self.counts > 0] - 1
        hashes = word_hashes
        for _ in range(ngram_size - 1):
            next_hashes = np.roll(hashes, -1)
            next_hashes[last_word_indices] = 0
            hashes = word_hashes + mix64(next_hashes)
        return hashes

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Concatenate each (start, length) span of words into one string, with a space after every word."""
        split_points = np.arange(_PHRASES_PER_BATCH, len(starts), _PHRASES_PER_BATCH)
        batches = zip(np.split(starts, split_points), np.split(lengths, split_points))
        joined = [
            concatenate_groups(
                self.spelled.take(concatenate_ranges(batch_starts, counts)),
                lengths_to_offsets(counts),
            )
            for batch_starts, counts in batches
        ]
        return pa.concat_arrays(joined)

    def covered(self, ngram_starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given n-grams."""
        mask = np.zeros(len(self), bool)
        for offset in range(ngram_size):
            mask[ngram_starts + offset] = True
        return mask
