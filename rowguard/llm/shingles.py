"""Build document shingle sets and group them into candidate components by shared rare shingles.

Unrelated texts are all at Jaccard distance 1 from each other, so pivots cannot separate them. The metric join therefore
runs only on candidate sets, one component at a time. This blocking step has no false negatives: with shingles sorted
by ascending frequency, two similar sets must share a shingle in their prefixes (the prefix and positional filters of
Xiao et al., 2008). A set whose prefix shingles occur nowhere else cannot match any other set.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.llm.arrays import (
    changes,
    distinct,
    lengths_to_offsets,
    pack,
    concatenate_ranges,
    run_offsets,
    segment_sums,
    unpack,
)
from rowguard.llm.blocks import Blocks
from rowguard.llm.tables import ScratchSpace
from rowguard.llm.words import Words
from rowguard.operators.clusters import connected_components
from rowguard.operators.joins import lookup_join

# Counts are quantized to one-byte levels as 8 * log2(count). Level 0 means the shingle occurs once.
_LEVELS_PER_DOUBLING = 8


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and the per-text offsets.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = words.hashes(width)[concatenate_ranges(words.offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = changes(hashes, np.repeat(np.arange(len(counts)), counts))
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def profile_documents(
    docs: DataFrame, width: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return `docs` with `text` replaced by the size (`n_shingles`) and `digest` of each row's shingle set.

    For each candidate set, at least one row also has `shingles` (the hashes), `anchors` (the prefix shingles that also
    occur in other documents) and `typicality` (the mean frequency level of the prefix shingles).
    """
    blocks = Blocks(docs, block_bytes)
    return blocks.inquire(
        _ShingleCounts(width, threshold_pct, blocks.parts_for(blocks.n_bytes))
    )


def find_candidate_components(
    sets: DataFrame, threshold_pct: int, scratch: ScratchSpace
) -> DataFrame:
    """Return `set_no` and component id (`island`) for the profiled sets that share an anchor.

    Similar sets are always in the same component.
    """
    size = F.col("n_shingles")
    # The suffix starting at the last anchor is exactly as long as the minimum overlap required for a match.
    suffix_length = (
        F.expr(f"(n_shingles * {threshold_pct} + 99) DIV 100")
        + F.col("n_anchors")
        - 1
        - F.col("place")
    )
    set_anchors = sets.select(
        "set_no", size, F.size("anchors").alias("n_anchors"), "anchors"
    )
    postings = set_anchors.select(
        "set_no", size, "n_anchors", F.posexplode("anchors").alias("place", "anchor")
    )
    postings = postings.select(
        "anchor", "set_no", size, suffix_length.alias("from_here")
    )
    anchor_stats = postings.groupBy("anchor").agg(
        F.min("set_no").alias("low"),
        F.max("set_no").alias("last"),
        F.min(size).alias("smallest"),
    )
    positional_filter = F.col("from_here") * (100 + threshold_pct) >= threshold_pct * (
        size + F.col("smallest")
    )
    candidates = lookup_join(
        postings, anchor_stats.filter("low < last"), ["anchor"]
    ).filter(positional_filter)
    edges = scratch.keep(
        candidates.select(F.col("set_no").alias("high"), "low")
        .filter("high > low")
        .distinct()
    )
    endpoints = F.explode(F.array("high", "low")).alias("set_no")
    return (
        connected_components(edges)
        .select(endpoints, F.col("low").alias("island"))
        .distinct()
    )


@dataclass(frozen=True)
class _ShingleCounts:
    """Block query that computes the document frequency of each shingle.

    Only 32 bits of each shingle hash are sent to its bucket. Collisions overestimate frequencies, which can add
    comparisons but never causes a missed match.
    """

    width: int
    percent: int
    n_buckets: int

    parcel_columns = ("keys", "counts")
    result_schema = "n_shingles bigint, digest binary, shingles binary, anchors array<bigint>, typicality double"

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket id in the high 32 bits and the truncated hash in the low 32 bits."""
        return (((hashes >> 32) % self.n_buckets) << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def ask(self, block: pa.Table) -> tuple[np.ndarray, list[pa.Array]]:
        keys, counts = np.unique(
            self._keys(shingle_sets(block["text"], self.width)[0]), return_counts=True
        )
        request_offsets = run_offsets(changes(keys >> 32))
        payloads = [keys.astype("<u4"), np.minimum(counts, 255).astype(np.uint8)]
        return keys[request_offsets[:-1]] >> 32, [
            pack(values, request_offsets) for values in payloads
        ]

    def answer(self, requests: pa.Table) -> pa.Array:
        keys, offsets = unpack(requests["keys"], "<u4")
        _, codes = distinct(keys)
        totals = np.bincount(codes, unpack(requests["counts"])[0])
        levels = np.minimum(_LEVELS_PER_DOUBLING * np.log2(totals), 255).astype(
            np.uint8
        )
        return pack(levels[codes], offsets)

    def conclude(self, block: pa.Table, responses: pa.ChunkedArray) -> list:
        hashes, offsets = shingle_sets(block["text"], self.width)
        keys = self._keys(hashes)
        levels = unpack(responses)[0][np.unique(keys, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        prefix_lengths = sizes - (sizes * self.percent + 99) // 100 + 1
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        candidate_rows = np.flatnonzero(
            (sizes > 0) & (segment_sums(levels == 0, offsets) < prefix_lengths)
        )

        shingles = [None] * len(sizes)
        anchors = [None] * len(sizes)
        mean_levels = np.zeros(len(sizes))
        for row in {digests[row]: row for row in candidate_rows}.values():
            doc_slice = slice(offsets[row], offsets[row + 1])
            prefix = (
                doc_slice.start
                + np.lexsort((keys[doc_slice], levels[doc_slice]))[
                    : prefix_lengths[row]
                ]
            )
            shingles[row], anchors[row] = (
                hashes[doc_slice].tobytes(),
                keys[prefix[levels[prefix] > 0]],
            )
            mean_levels[row] = levels[prefix].mean()
        return [
            sizes,
            digests,
            pa.array(shingles, pa.binary()),
            pa.array(anchors, pa.list_(pa.int64())),
            mean_levels,
        ]
