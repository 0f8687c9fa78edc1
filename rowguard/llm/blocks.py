"""Run corpus-wide lookups for every document without shuffling one row per word.

Documents are partitioned into blocks of a few megabytes. Each block sends each bucket one batched request, with the
lookup keys deduplicated across the block's documents. A bucket processes all its requests together and responds in
key order, so positions never need to be shuffled. This also limits skew: however frequent a key is, a bucket receives
it at most once per block.

Block assignment depends only on row content, so a retried task sends the same requests.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowguard.llm.tables import content_hash, use_small_batches, text_or_empty
from rowguard.operators.joins import repeat_rows

BLOCK_BYTES = 4 << 20

_ROW_BYTES = 100


class BucketQuery(Protocol):
    """Request/response protocol between blocks and buckets. A block is a table sorted by `doc_id`, nulls last."""

    n_buckets: int
    parcel_columns: Sequence[str]
    result_schema: str

    def ask(self, block: pa.Table) -> tuple[np.ndarray, Sequence[pa.Array]]:
        """Build a block's requests: ascending bucket ids and, for each of `parcel_columns`, one payload per bucket."""

    def answer(self, requests: pa.Table) -> pa.Array:
        """Return one binary response for each request sent to a bucket."""

    def conclude(
        self, block: pa.Table, responses: pa.ChunkedArray
    ) -> Sequence[pa.Array | np.ndarray]:
        """Compute a block's `result_schema` columns from the responses to its requests."""


class Blocks:
    """Rows with `doc_id`, `text` and passthrough columns, partitioned into blocks of about `block_bytes` of text."""

    def __init__(self, df: DataFrame, block_bytes: int = BLOCK_BYTES):
        use_small_batches(df.sparkSession)
        self.block_bytes = block_bytes
        self._cores = df.sparkSession.sparkContext.defaultParallelism
        self.n_tasks = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), self._cores
        )
        row_hash = content_hash(df)
        row_size = F.octet_length(text_or_empty()).cast("bigint") + _ROW_BYTES
        sizes_df = df.groupBy(row_hash).agg(
            F.max(row_size).alias("once"),
            (F.sum(row_size) - F.max(row_size)).alias("again"),
        )
        self.n_bytes, max_duplicate_bytes = (
            total or 0 for total in sizes_df.agg(F.sum("once"), F.max("again")).first()
        )
        if max_duplicate_bytes > block_bytes:
            # Exact duplicate rows would skew one block, so collapse them into one row with a count first.
            grouped = df.groupBy("doc_id", row_hash, F.sha2(text_or_empty(), 256))
            deduplicated_df = grouped.agg(
                F.first(F.struct(*df.columns)).alias("row"),
                F.count("*").alias("copies"),
            )
            self.rows = deduplicated_df.select("row.*", "copies")
        else:
            self.rows = df
        self._n_blocks = self.parts_for(self.n_bytes)
        self._block = F.pmod(
            F.xxhash64("doc_id", row_hash), F.lit(self._n_blocks)
        ).cast("int")

    def parts_for(self, n_bytes: float) -> int:
        """Return the number of blocks or buckets needed for `n_bytes` of data."""
        return max(math.ceil(n_bytes / self.block_bytes), self._cores)

    def inquire(self, query: BucketQuery) -> DataFrame:
        """Run `query` and return one row per input row, with `text` dropped and the result columns appended."""
        request_schema = StructType.fromDDL("block int, bucket int")
        response_schema = StructType.fromDDL("block int, bucket int, answer binary")
        for name in query.parcel_columns:
            request_schema.add(name, "binary")
        passthrough_schema = self.rows.drop("text").schema
        output_schema = StructType(
            passthrough_schema.fields + StructType.fromDDL(query.result_schema).fields
        )
        request_pa_schema, response_pa_schema, output_pa_schema = map(
            to_arrow_schema, (request_schema, response_schema, output_schema)
        )

        def build_requests(block: pa.Table) -> pa.Table:
            buckets, payloads = query.ask(_sort_block(block))
            return _table(
                [np.full(len(buckets), block["block"][0].as_py()), buckets, *payloads],
                request_pa_schema,
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            return _table(
                [requests["block"], requests["bucket"], query.answer(requests)],
                response_pa_schema,
            )

        def build_output(block: pa.Table, responses: pa.Table) -> pa.Table:
            block = _sort_block(block)
            result_columns = query.conclude(
                block, responses.sort_by("bucket")["answer"]
            )
            return _table(
                [*block.select(passthrough_schema.names).columns, *result_columns],
                output_pa_schema,
            )

        # Both passes over the blocks reuse the same shuffle output.
        blocks = self._dealt(
            self.rows.withColumn("block", self._block), "block", self._n_blocks
        )
        responses_df = self._dealt(
            blocks.applyInArrow(build_requests, request_schema),
            "bucket",
            query.n_buckets,
        ).applyInArrow(build_responses, response_schema)
        output_df = blocks.cogroup(
            self._dealt(responses_df, "block", self._n_blocks)
        ).applyInArrow(build_output, output_schema)
        return (
            repeat_rows(output_df, F.col("copies")).drop("copies")
            if "copies" in passthrough_schema.names
            else output_df
        )

    def _dealt(self, df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
        """Assign equal-sized groups to partitions round-robin. Hash partitioning would heavily skew some tasks."""
        return df.repartitionById(min(n_groups, self.n_tasks), group_col).groupBy(
            group_col
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build a task's output table, first releasing unused Arrow pool memory because NumPy cannot reuse it."""
    pa.default_memory_pool().release_unused()
    return pa.table(list(columns), names=schema.names).cast(schema)
