"""Predefined jobs that run each operator on a directory's `documents` table. Large outputs are reported as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm import quality, secret_scan
from rowguard.llm.bpe import BytePairCodec
from rowguard.llm.jaccard import JaccardJoin
from rowguard.llm.packing import pack_documents
from rowguard.llm.sharding import assign_shards
from rowguard.llm.substrings import find_repeats
from rowguard.llm.tables import read_documents, text_or_empty
from rowguard.llm.token_store import read_token_store, write_token_store
from rowguard.llm.tokens import tokenizer_file
from rowguard.session import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability, and whether it passes the quality filter."""
    scored = quality.score_documents(read_documents(spark, data_dir))
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored.select(
        *leading, *(name for name in scored.columns if name not in leading)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file(WORD_TOKENIZER))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        F.expr("length(trip.ids) DIV 4").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    return JaccardJoin().components(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with a new ledger and return each document's `kind:start:end` findings, plus base-rule counts and digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_versions(
        read_documents(spark, data_dir), scratch_folder(spark, "ledger")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in its packed training sequence."""
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER), BYTE_END_ID
    ).drop("ids")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so `grown_shard` is always null."""
    return assign_shards(read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's offset, token count and checksum."""
    store_dir = scratch_folder(spark, "tokens")
    write_token_store(
        read_documents(spark, data_dir),
        store_dir,
        tokenizer_file(WORD_TOKENIZER),
        WORD_END_ID,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the rest joined by spaces."""
    single_spaced = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x09-\x0D]\s*| \s+", " ")
    )
    deduped = find_repeats(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )
