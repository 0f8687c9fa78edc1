"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every stage except the
last preserves the input columns. See each stage's operator for how it handles nulls, ties and duplicate rows. All
stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.llm.jaccard import JaccardJoin
from rowguard.llm.packing import pack_documents
from rowguard.llm.quality import filter_by_quality
from rowguard.llm.queries import BYTE_END_ID, BYTE_TOKENIZER
from rowguard.llm.secret_scan import redact_secrets
from rowguard.llm.substrings import remove_repeats
from rowguard.llm.tables import ScratchSpace, keep, read_documents
from rowguard.llm.tokens import tokenizer_file
from rowguard.session import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or likely junk. Null or empty text counts as too short."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each group."""
    return JaccardJoin().drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop fully duplicated documents."""
    return remove_repeats(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No documents are dropped."""
    return redact_secrets(docs, scratch_folder(spark, "ledger"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), BYTE_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
