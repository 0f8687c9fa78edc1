"""Store a corpus as a single array of token ids, with Elias-Fano encoded document boundaries.

Documents are concatenated in `doc_id` order and stored in segments of about 1-2 MB. Each segment is a Parquet row, so
Spark handles commits on any file system and task retries do not create duplicates.

`segments/` has one row per segment: `ids`, little-endian unsigned integers of `id_bytes` bytes (2 if they fit, else 4);
`boundaries`, each document's start offset plus the final end offset, encoded with `elias_fano`; `doc_ids`, ranging from
`first_id` to `last_id`; and `start`, the segment's token offset within its `part` (the partition written by one task).
`parts/` holds each partition's token count and is written last. A boundary takes about 2 + log2(mean document length)
bits, compared with 64 in a plain offset table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm import elias_fano
from rowguard.llm.arrays import (
    lengths_to_offsets,
    pack,
    concatenate_ranges,
    iter_slices,
)
from rowguard.llm.tables import range_sort, totals_before, text_or_empty, write_table
from rowguard.llm.tokens import ID_TYPE, SharedTokenizer, library_encoder

SEGMENT_TEXT_BYTES = 2 << 20

_SEGMENT_SCHEMA = """part int, start bigint, n_tokens bigint, doc_ids array<bigint>, first_id bigint, last_id bigint,
    id_bytes int, ids binary, boundaries binary"""
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_RANGES_PER_SCAN = 32


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each row's text, append `end_id`, and write all token ids to a new directory.

    Null or empty text is encoded as just `end_id`. Null document ids sort first, ties are broken by text hash, and
    duplicate rows are preserved. Documents are never split, so a very long document produces an oversized segment.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for rows in iter_slices(batch["text"], segment_text_bytes):
                ids, boundaries = tokenizer.tool(library_encoder).with_end(
                    batch["text"][rows], end_id
                )
                stored_ids = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                doc_ids = batch["doc_id"][rows]
                segment = {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "first_id": pa.array([pc.min(doc_ids)], pa.int64()),
                    "last_id": pa.array([pc.max(doc_ids)], pa.int64()),
                    "id_bytes": pa.array([stored_ids.itemsize], pa.int32()),
                    "ids": [stored_ids.tobytes()],
                    "boundaries": [elias_fano.encode(boundaries)],
                }
                yield pa.record_batch(segment)
                start += len(ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sorted_texts = range_sort(texts, "doc_id", F.xxhash64("text"))
    segments = write_table(
        sorted_texts.mapInArrow(encode_segments, _SEGMENT_SCHEMA),
        f"{store_dir}/segments",
    )
    write_table(
        segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")),
        f"{store_dir}/parts",
    )


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (global token offset), `n_tokens`, and `ids` as uint32.

    If `doc_ids` is given, only those documents are returned and only their boundaries are decoded. Predicate pushdown
    skips row groups outside the requested id ranges.
    """
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{store_dir}/segments")
    if doc_ids is not None:
        has_requested_id = F.arrays_overlap(
            "doc_ids", F.lit(list(doc_ids)).cast("array<bigint>")
        )
        segments = segments.filter(_segment_may_contain(doc_ids) & has_requested_id)
    partition_offset = totals_before(
        spark.read.parquet(f"{store_dir}/parts"), F.col("part"), F.col("n_tokens")
    )
    with_global_offsets = segments.withColumn(
        "start", partition_offset + F.col("start")
    )
    return with_global_offsets.mapInArrow(
        partial(_to_documents, doc_ids), _DOCUMENT_SCHEMA
    )


def _segment_may_contain(doc_ids: Sequence[int]) -> Column:
    """Build a predicate for segments that overlap any of a few ranges covering `doc_ids`, split at the largest gaps."""
    ids = sorted(set(doc_ids) - {None})
    split_indices = sorted(range(1, len(ids)), key=lambda i: ids[i - 1] - ids[i])[
        : _RANGES_PER_SCAN - 1
    ]
    bounds = sorted({0, *split_indices, len(ids)})
    overlaps = (
        (F.col("last_id") >= ids[i]) & (F.col("first_id") <= ids[j - 1])
        for i, j in zip(bounds, bounds[1:])
    )
    return reduce(or_, overlaps, F.lit(False))


def _to_documents(
    wanted: Sequence[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    wanted = wanted and set(wanted)
    for batch in batches:
        for row in range(batch.num_rows):
            (segment,) = batch.slice(row, 1).to_pylist()
            doc_ids = segment["doc_ids"]
            doc_indices = np.flatnonzero(
                [wanted is None or doc_id in wanted for doc_id in doc_ids]
            )
            boundaries = elias_fano.EliasFano(segment["boundaries"])
            starts = boundaries.take(doc_indices)
            lengths = boundaries.take(doc_indices + 1) - starts
            ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
                concatenate_ranges(starts, lengths)
            ]
            documents = {
                "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
                "start": segment["start"] + starts,
                "n_tokens": lengths,
                "ids": pack(ids.astype(ID_TYPE), lengths_to_offsets(lengths)).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(documents)
