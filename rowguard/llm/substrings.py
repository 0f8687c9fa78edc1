"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the minimum hash of its word trigrams. Identical
windows share a minimiser, as do most adjacent windows. A run of windows with the same minimiser (a super-k-mer) is
therefore sent to that minimiser's bucket as a single string, so the shuffle is about three times the text size instead
of the window width times the text size. Each bucket sorts windows by their words. Hashes are used for partitioning
but never to confirm a match, so collisions cannot cause false positives.

Each bucket is split into groups (`piles`) that are sorted one at a time, which keeps requests large enough to compress
well while limiting memory use. To handle skew, a first pass measures shuffle volume by minimiser. Windows whose
minimiser would overload its group are partitioned individually by their own hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.llm.arrays import (
    changes,
    concatenate_groups,
    distinct,
    lengths_to_offsets,
    pack,
    concatenate_ranges,
    run_offsets,
    mix64,
    iter_slices,
    segment_sums,
    unpack,
)
from rowguard.llm.blocks import BLOCK_BYTES, Blocks
from rowguard.llm.tables import pack_other_columns, restore_columns
from rowguard.llm.words import Words

WINDOW_WORDS = 13

_MINIMISER_WORDS = 3
_MAX_RUN_WINDOWS = 64
_TRAFFIC_PER_BYTE = 3
# Shuffle volume is measured in this many hash slots per group, so few normal minimisers share a slot with a hot key.
_SLOTS_PER_GROUP = 16
_MAX_GROUPS_PER_BUCKET = 8
_SLICES_PER_SUM = 32
_MAX_DOC_ID = np.iinfo(np.int64).max


def find_repeats(
    docs: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and the deduplicated `text` for each row of `docs`.

    A word and its trailing whitespace are removed if the word is in a `width`-word window that also occurs in a
    document with a smaller `doc_id`. Windows are matched against the original input. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Texts with fewer than `width` words, including null and
    empty texts, are unchanged.
    """
    return _remove_repeated_windows(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")),
        width,
        block_bytes,
    )


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate the text of `docs` as in `find_repeats`, update `n_chars`, and drop rows with all words removed."""
    df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        pack_other_columns(docs),
    )
    deduped = _remove_repeated_windows(df, width, block_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped.select(restore_columns(docs, F.col("n_removed") > 0))


def _remove_repeated_windows(df: DataFrame, width: int, block_bytes: int) -> DataFrame:
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = Blocks(df, block_bytes)
    n_groups = blocks.parts_for(_TRAFFIC_PER_BYTE * blocks.n_bytes)
    groups_per_bucket = min(
        math.ceil(n_groups / blocks.n_tasks), _MAX_GROUPS_PER_BUCKET
    )
    query = _DuplicateWindowQuery(
        width, math.ceil(n_groups / groups_per_bucket), groups_per_bucket
    )
    slot_bytes = blocks.rows.select("text").mapInArrow(
        query.weigh, "slot bigint, n_bytes bigint"
    )
    # Safe to collect: there are at most two hot slots per group's worth of shuffle data.
    hot_slots = (
        slot_bytes.groupBy("slot")
        .agg(F.sum("n_bytes").alias("load"))
        .filter(F.col("load") > block_bytes / 2)
    )
    return blocks.inquire(
        replace(query, hot_slots=hot_slots.select("slot").toArrow()["slot"].to_numpy())
    )


@dataclass(frozen=True)
class _DuplicateWindowQuery:
    """Block query that flags windows also found in a document with a smaller id. Responses use one byte per window."""

    width: int
    n_buckets: int
    piles_per_bucket: int
    hot_slots: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    parcel_columns = ("strings", "n_bytes", "n_windows", "piles", "doc_ids")
    result_schema = "n_words bigint, n_removed bigint, text string"

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Estimate the shuffle bytes that a task's texts would send to each slot."""
        loads = (
            self._loads(Words(batch["text"][rows]))
            for batch in batches
            for rows in iter_slices(batch["text"])
        )
        while chunk := list(islice(loads, _SLICES_PER_SUM)):
            yield from _sum_bytes_by_slot(pa.concat_tables(chunk)).to_batches()

    def _loads(self, words: Words) -> pa.Table:
        starts, n_windows, slots = self.runs(words)
        n_bytes = words.ends[starts + n_windows + self.width - 2] - words.starts[starts]
        return _sum_bytes_by_slot(pa.table({"slot": slots, "n_bytes": n_bytes}))

    def runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, window count and hash slot of each super-k-mer."""
        starts, text_indices = words.windows(self.width)
        ngram_size = min(_MINIMISER_WORDS, self.width)
        ngram_hashes = words.hashes(ngram_size)
        ngrams_per_window = self.width - ngram_size + 1
        minimisers = ngram_hashes.copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(
                minimisers[:-shift], ngram_hashes[shift:], out=minimisers[:-shift]
            )
        slots = self._slots(minimisers[starts])

        hot_windows = np.flatnonzero(np.isin(slots, self.hot_slots))
        window_hashes = np.zeros(len(hot_windows), np.uint64)
        for shift in range(ngrams_per_window):
            window_hashes = mix64(
                window_hashes + ngram_hashes[starts[hot_windows] + shift]
            )
        slots[hot_windows] = self._slots(window_hashes)

        lengths = np.diff(run_offsets(changes(slots, text_indices)))
        bounds = run_offsets(
            concatenate_ranges(0 * lengths, lengths) % _MAX_RUN_WINDOWS == 0
        )
        return starts[bounds[:-1]], np.diff(bounds), slots[bounds[:-1]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hashes % (self.n_buckets * self.piles_per_bucket * _SLOTS_PER_GROUP)
        ).astype(np.int64)

    def ask(self, block: pa.Table) -> tuple[np.ndarray, list[pa.Array]]:
        runs = _BlockRuns(block, self)
        unique_runs = runs.sent
        strings = runs.strings.take(unique_runs)
        request_offsets = run_offsets(changes(runs.buckets[unique_runs]))
        payloads = [
            concatenate_groups(strings, request_offsets),
            pack(np.diff(unpack(strings)[1]).astype("<u4"), request_offsets),
            pack(runs.n_windows[unique_runs].astype(np.uint8), request_offsets),
            pack(runs.piles[unique_runs].astype(np.uint8), request_offsets),
            pack(runs.doc_ids[unique_runs], request_offsets),
        ]
        compress = zstandard.ZstdCompressor(level=2).compress
        return runs.buckets[unique_runs[request_offsets[:-1]]], [
            _map_binary(compress, column) for column in payloads
        ]

    def answer(self, requests: pa.Table) -> pa.Array:
        def decode_column(
            column: str, dtype: str = "u1"
        ) -> tuple[np.ndarray, np.ndarray]:
            return unpack(
                _map_binary(zstandard.ZstdDecompressor().decompress, requests[column]),
                dtype,
            )

        strings = pack(
            decode_column("strings")[0],
            lengths_to_offsets(decode_column("n_bytes", "<u4")[0]),
        )
        n_windows = decode_column("n_windows")[0].astype(np.int64)
        doc_ids = decode_column("doc_ids", "<i8")[0]
        (groups, request_offsets), offsets = decode_column("piles"), lengths_to_offsets(
            n_windows
        )
        is_duplicate = np.zeros(offsets[-1], np.uint8)
        for group in np.unique(groups):
            runs = np.flatnonzero(groups == group)
            counts = n_windows[runs]
            starts = concatenate_ranges(
                lengths_to_offsets(counts + self.width - 1)[:-1], counts
            )
            windows = sliding_window_view(Words(strings.take(runs)).codes, self.width)[
                starts
            ]
            is_duplicate[concatenate_ranges(offsets[runs], counts)] = _seen_earlier(
                windows, np.repeat(doc_ids[runs], counts)
            )
        return pack(is_duplicate, offsets[request_offsets])

    def conclude(self, block: pa.Table, responses: pa.ChunkedArray) -> list:
        runs = _BlockRuns(block, self)
        words = runs.words
        response_offsets = np.zeros(len(runs.starts), np.int64)
        response_offsets[runs.sent] = lengths_to_offsets(runs.n_windows[runs.sent])[:-1]
        global_dups = unpack(responses, "?")[0][
            concatenate_ranges(response_offsets[runs.first_copy], runs.n_windows)
        ]
        local_dups = np.repeat(
            runs.doc_ids[runs.first_copy] < runs.doc_ids, runs.n_windows
        )
        removed = words.covered(
            concatenate_ranges(runs.starts, runs.n_windows)[global_dups | local_dups],
            self.width,
        )
        deduped = pc.if_else(
            block["text"].is_valid(),
            _remove_words(words, removed).view(pa.large_string()),
            None,
        )
        return [words.counts, segment_sums(removed, words.offsets), deduped]


class _BlockRuns:
    """The super-k-mers of a block. Among duplicates, only `first_copy`, which has the smallest id, is in `sent`."""

    def __init__(self, block: pa.Table, query: _DuplicateWindowQuery):
        self.words = words = Words(block["text"])
        self.starts, self.n_windows, slots = query.runs(words)
        self.buckets, self.piles = np.divmod(
            slots // _SLOTS_PER_GROUP, query.piles_per_bucket
        )
        rows = np.searchsorted(words.offsets, self.starts, "right") - 1
        self.doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[rows]

        self.strings = words.phrases(self.starts, self.n_windows + query.width - 1)
        _, codes = distinct(self.strings)
        first_indices = np.flatnonzero(changes(np.maximum.accumulate(codes)))
        self.first_copy = first_indices[codes]
        self.sent = first_indices[
            np.argsort(self.buckets[first_indices], kind="stable")
        ]


def _sum_bytes_by_slot(loads: pa.Table) -> pa.Table:
    by_slot = loads.group_by("slot", use_threads=False)
    return by_slot.aggregate([("n_bytes", "sum")]).rename_columns(
        {"n_bytes_sum": "n_bytes"}
    )


def _map_binary(
    function: Callable[[bytes], bytes], items: pa.Array | pa.ChunkedArray
) -> pa.Array:
    return pa.array((function(item.as_buffer()) for item in items), pa.large_binary())


def _seen_earlier(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows (rows of word codes) that also occur with a smaller document id."""
    # Sort by hash first to cheaply exclude windows with a unique hash, then sort the remaining candidates word by word.
    hashes = windows.astype(np.uint64) @ mix64(
        np.arange(1, windows.shape[1] + 1, dtype=np.uint64)
    )
    hash_order = np.argsort(hashes)
    counts = np.diff(run_offsets(changes(hashes[hash_order])))
    candidates = hash_order[np.repeat(counts > 1, counts)]
    candidates = candidates[np.lexsort((doc_ids[candidates], *windows[candidates].T))]
    offsets = run_offsets(changes(*windows[candidates].T))
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[candidates] = (
        np.repeat(doc_ids[candidates[offsets[:-1]]], np.diff(offsets))
        < doc_ids[candidates]
    )
    return is_duplicate


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Return the texts with the flagged words and their trailing whitespace removed."""
    removed_indices = np.flatnonzero(remove_mask)
    starts = words.starts[removed_indices]
    text_ends = words.text_offsets[np.searchsorted(words.text_offsets, starts, "right")]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices + 1], text_ends
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concatenate_ranges(starts, ends - starts)] = False
    keep_mask[words.text_offsets[1:] - 1] = False
    return pack(
        words.data[keep_mask],
        words.text_offsets
        - np.searchsorted(np.flatnonzero(~keep_mask), words.text_offsets),
    )
