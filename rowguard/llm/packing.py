"""Best-fit packing of documents into training sequences, in bulk-synchronous steps.

Document pieces and gaps (the free space in each sequence) are range-sorted by descending size and ranked. A sweep over
the sizes matches each piece length to the smallest gaps that fit it. Pieces competing for gaps of the same size are
assigned by rank. Executors then join each piece to its gap, and the remaining gaps are sorted again for the next step.
The sweep only tracks counts per size, so its state is bounded by the sequence length regardless of corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.arrays import (
    lengths_to_offsets,
    pack,
    concatenate_ranges,
    iter_slices,
)
from rowguard.llm.tables import ScratchSpace, keep, with_global_rank, text_or_empty
from rowguard.llm.tokens import SharedTokenizer, library_encoder

SEQUENCE_LENGTH = 2048

# For this many initial steps, open a sequence only for a piece that fits nowhere. This packs tightest but can be slow.
_MAX_DEFERRAL_STEPS = 4
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


class Run(NamedTuple):
    """A run of `count` pieces or gaps of the same `size`, with consecutive ranks starting at `first`."""

    size: int
    first: int
    count: int


class Match(NamedTuple):
    """An assignment of `n_pieces` pieces, `per_gap` to each gap, starting at ranks `first_piece` and `first_gap`."""

    length: int
    first_piece: int
    n_pieces: int
    first_gap: int
    per_gap: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each text, append `end_id`, and bin-pack the results into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split; the first piece may be shorter and the rest are full-length.
    Returns one row per piece: `doc_id`, `piece`, `start` in its document, `length`, `ids_crc32`, `sequence_id`,
    `offset` in the sequence, and `ids` as little-endian uint32 values. A null or empty text is encoded as just
    `end_id`. Duplicate rows are each packed.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized = _tokenize_into_pieces(
        docs, SharedTokenizer(docs.sparkSession, tokenizer_path), end_id, capacity
    )
    pieces = keep(tokenized.withColumn("piece_no", F.monotonically_increasing_id()))
    packed = pieces.join(
        best_fit(pieces, capacity, ties=("doc_id", "piece", "ids_crc32")), "piece_no"
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence with `ids` and per-piece `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return packed.groupBy("sequence_id").agg(pieces).withColumns(columns).drop("pieces")


def best_fit(
    pieces: DataFrame, capacity: int, ties: Sequence[str] = ("piece_no",)
) -> DataFrame:
    """Return a `sequence_id` and `offset` per `piece_no`. Requires unique `piece_no`s and `length` <= `capacity`."""
    with ScratchSpace(pieces.sparkSession) as scratch:
        projected = pieces.select(
            "piece_no", F.col("length").cast("bigint"), F.struct(*ties).alias("ties")
        )
        ranked = with_global_rank(projected, F.desc("length"), "ties", scratch=scratch)
        pending = _collect_runs(ranked, "length")
        if pending and not (
            pending[0].size <= capacity and (pending[-1].size or 0) > 0
        ):
            raise ValueError(f"lengths must be from 1 to {capacity}")
        gaps = ranked.select(
            "rank", F.col("rank").alias("sequence_id"), F.col("length").alias("free")
        ).limit(0)
        step_results, n_sequences = [], 0
        while pending or not step_results:
            gaps = gaps.filter(
                F.col("free") >= min((run.size for run in pending), default=0)
            )
            gap_runs = _collect_runs(gaps, "free")
            n_gaps = sum(run.count for run in gap_runs)
            min_new = (
                _min_new_sequences(pending, gap_runs, capacity)
                if len(step_results) >= _MAX_DEFERRAL_STEPS
                else 0
            )
            matches, pending, n_opened = _match_pieces_to_gaps(
                pending, gap_runs, capacity, min_new
            )
            filled = _apply_matches(
                gaps, ranked, matches, capacity, n_sequences - n_gaps
            )
            gaps = (
                with_global_rank(filled, F.desc("free"), "sequence_id", scratch=scratch)
                if pending
                else filled
            )
            step_results.append(gaps.select("sequence_id", F.inline("taken")))
            n_sequences += n_opened
        offset = F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy("rank")
        ) - F.col("length")
        return keep(
            reduce(DataFrame.union, step_results).select(
                "piece_no", "sequence_id", offset.alias("offset")
            )
        )


def _match_pieces_to_gaps(
    pieces: list[Run], gaps: list[Run], capacity: int, min_new: int
) -> tuple[list[Match], list[Run], int]:
    """Return one step's matches, the deferred pieces, and the number of new sequences, which rank after the gaps.

    Runs must be sorted by descending size. A piece that fits no gap is deferred to the next step, unless it exceeds
    the largest leftover gap or fewer than `min_new` sequences have been opened.
    """
    n_gaps = sum(run.count for run in gaps)
    undersized_gaps = list(reversed(gaps))
    candidate_gaps = []
    matches = []
    deferred = []
    n_opened = 0
    max_leftover = 0
    for length, first_rank, count in pieces:
        while undersized_gaps and undersized_gaps[-1].size >= length:
            candidate_gaps.append(undersized_gaps.pop())
        while count:
            if not candidate_gaps:
                n_new = -(-count // (capacity // length))
                n_new = (
                    n_new if length > max_leftover else min(n_new, min_new - n_opened)
                )
                if n_new <= 0:
                    deferred.append(Run(length, first_rank, count))
                    break
                candidate_gaps.append(Run(capacity, n_gaps + n_opened, n_new))
                n_opened += n_new
            best = candidate_gaps.pop()
            per_gap = min(best.size // length, count)
            n_used = min(best.count, count // per_gap)
            matches.append(
                Match(length, first_rank, n_used * per_gap, best.first, per_gap)
            )
            first_rank = first_rank + n_used * per_gap
            count = count - n_used * per_gap
            if n_used < best.count:
                candidate_gaps.append(
                    Run(best.size, best.first + n_used, best.count - n_used)
                )
            if (leftover := best.size - per_gap * length) >= length:
                candidate_gaps.append(Run(leftover, best.first, n_used))
            else:
                max_leftover = max(max_leftover, leftover)
    return matches, deferred, n_opened


def _min_new_sequences(
    pieces: Sequence[Run], gaps: Sequence[Run], capacity: int
) -> int:
    """Return a lower bound on the new sequences needed, given that a piece only fits gaps of at least its size."""
    surplus = np.zeros(capacity + 1, np.int64)
    for sign, runs in ((1, pieces), (-1, gaps)):
        for size, _, count in runs:
            surplus[size] += sign * size * count
    return -(-int(np.cumsum(surplus[::-1]).max()) // capacity)


def _collect_runs(ranked: DataFrame, size_col: str) -> list[Run]:
    """Collect the runs of equal size from a DataFrame ranked by descending `size_col`."""
    counts = sorted(
        ranked.groupBy(size_col).count().collect(), key=lambda row: -(row[0] or 0)
    )
    first_ranks = lengths_to_offsets([count for _, count in counts]).tolist()
    return [
        Run(size, first_rank, count)
        for (size, count), first_rank in zip(counts, first_ranks)
    ]


def _apply_matches(
    gaps: DataFrame,
    pieces: DataFrame,
    matches: list[Match],
    capacity: int,
    id_offset: int,
) -> DataFrame:
    """Return each sequence's newly assigned pieces (`taken`) and `free` space. New ids are rank plus `id_offset`."""
    schema = pa.schema(dict.fromkeys(Match._fields, pa.int64()))
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([match._asdict() for match in matches], schema)
    )
    assignments = (
        pieces.join(F.broadcast(plan), "length")
        .filter("rank >= first_piece AND rank < first_piece + n_pieces")
        .select(
            F.expr("first_gap + (rank - first_piece) DIV per_gap").alias("rank"),
            F.struct("rank", "piece_no", "length").alias("bid"),
        )
    )
    by_gap = (
        gaps.select("rank", "sequence_id", "free")
        .unionByName(assignments, allowMissingColumns=True)
        .groupBy("rank")
    )
    return by_gap.agg(
        F.coalesce(F.max("sequence_id"), F.col("rank") + id_offset).alias(
            "sequence_id"
        ),
        (
            F.coalesce(F.max("free"), F.lit(capacity))
            - F.coalesce(F.sum("bid.length"), F.lit(0))
        ).alias("free"),
        F.collect_list("bid").alias("taken"),
    ).drop("rank")


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, capacity: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = tokenizer.tool(library_encoder).with_end(
                    batch["text"][row_slice], end_id
                )
                n_extra_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
                row_index = np.repeat(
                    np.arange(len(n_extra_pieces)), n_extra_pieces + 1
                )
                piece_index = concatenate_ranges(0 * n_extra_pieces, n_extra_pieces + 1)
                end = remainder[row_index] + 1 + piece_index * capacity
                length = np.minimum(end, capacity)
                packed = pack(ids, lengths_to_offsets(length)).cast(pa.binary())
                pieces = {
                    "doc_id": batch["doc_id"][row_slice].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids_crc32": [
                        zlib.crc32(token_ids.as_buffer()) for token_ids in packed
                    ],
                    "ids": packed,
                }
                yield pa.record_batch(pieces)

    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(tokenize, _PIECE_SCHEMA)
