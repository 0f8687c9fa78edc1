"""Incremental secret scanning that scans each distinct text once per rule version.

Each file version is content-addressed by the SHA-256 of its text (its *blob*). A ledger records the rule versions
applied to each blob and their findings. A run scans only the (blob, rule version) pairs missing from the ledger, then
joins the findings back to every row with that blob. Duplicate and unchanged files are therefore only hashed, and
adding or editing a rule triggers a rescan with only that rule.

The ledger stores match offsets, never the secrets themselves. It is append-only and each row is self-contained, so
runs are safe to interrupt or retry.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.tables import (
    ScratchSpace,
    keep,
    pack_other_columns,
    restore_columns,
    use_small_batches,
    text_or_empty,
    write_table,
)
from rowguard.operators.joins import lookup_join
from rowguard.session import Limit
from rowguard.sources.filesystem import HadoopDirectory

PLACEHOLDER = "[REDACTED]"

_BLOB_BYTES = 96
_MATCHES_TYPE = "array<struct<version: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, found {_MATCHES_TYPE}"
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """Reports the leftmost, non-overlapping matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Fingerprint of the fields that affect what the rule matches."""
        return hashlib.sha256(
            repr((self.pattern, self.min_length, self.group)).encode()
        ).hexdigest()[:12]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{15,}"),
)
# The base rules plus the published formats of PEM private keys, JWTs, GitHub tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w\s+/=]+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{6,128}@"),
)


def scan_versions(
    versions: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and return every row of `versions` with a `findings` column added or replaced.

    Only `text` is scanned; other columns, such as paths, commits or ids, pass through unchanged. Findings are
    `(kind, start, end)` in code points, sorted by start and then by rule order. Null text is treated as empty and has
    no findings.
    """
    update_ledger(versions, ledger_dir, rules)
    ledger = read_ledger(versions.sparkSession, ledger_dir)
    active_rules = F.array(
        *(
            F.struct(F.lit(r.version).alias("version"), F.lit(r.kind).alias("kind"))
            for r in rules
        )
    )
    matches_by_blob = (
        ledger.select("blob", F.inline("found"))
        .select("*", F.posexplode(active_rules).alias("rule_no", "rule"))
        .filter("rule.version = version")
        .groupBy("blob")
        .agg(
            F.array_sort(
                F.collect_set(F.struct("start", "rule_no", "rule.kind", "end"))
            ).alias("found")
        )
    )
    findings = F.transform(
        "found",
        lambda x: F.struct(*(x[name].alias(name) for name in ("kind", "start", "end"))),
    )
    rows = versions.select(_blob_hash().alias("blob"), F.struct("*").alias("row"))
    return lookup_join(rows, keep(matches_by_blob), ["blob"], "left").select(
        *(
            F.col("row")[name].alias(name)
            for name in versions.columns
            if name.lower() != "findings"
        ),
        F.coalesce(findings, F.array().cast(_FINDINGS_TYPE)).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger, which has one row per blob scan with the rule `versions` applied and the matches `found`."""
    HadoopDirectory(spark, ledger_dir).create()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def update_ledger(
    versions: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> None:
    """Scan each blob in `versions` with the rule versions not yet applied to it, and append results to the ledger."""
    use_small_batches(versions.sparkSession)
    rules_by_version = {rule.version: rule for rule in rules}

    @F.udf(returnType=_MATCHES_TYPE, useArrow=True)
    def scan(text: str, pending_versions: list[str]) -> list[tuple[str, int, int]]:
        return [
            (version, *span)
            for version in pending_versions
            for span in rules_by_version[version].spans(text)
        ]

    ledger = read_ledger(versions.sparkSession, ledger_dir)
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("versions")).alias("seen")
    )

    def filter_pending(blobs: DataFrame) -> DataFrame:
        pending_versions = F.array_except(
            F.lit(list(rules_by_version)), F.coalesce("seen", F.array())
        )
        return (
            blobs.join(scanned, "blob", "left")
            .withColumn("versions", pending_versions)
            .filter(F.size("versions") > 0)
        )

    texts = versions.select(_blob_hash().alias("blob"), text_or_empty().alias("text"))
    with ScratchSpace(versions.sparkSession) as scratch:
        if not ledger.isEmpty():
            # Usually few blobs are pending, so a broadcast semi-join avoids shuffling already scanned texts.
            pending_hashes = scratch.keep(
                filter_pending(texts.select("blob").distinct()).select("blob")
            )
            if pending_hashes.count() * _BLOB_BYTES <= Limit.BROADCAST_BYTES.of(
                versions.sparkSession
            ):
                texts = texts.join(F.broadcast(pending_hashes), "blob", "left_semi")
        # Partial aggregation deduplicates blobs before the shuffle, and the ledger join reuses that partitioning.
        blobs = filter_pending(texts.groupBy("blob").agg(F.first("text").alias("text")))
        write_table(
            blobs.select("blob", "versions", scan("text", "versions").alias("found")),
            ledger_dir,
            "append",
        )


def redact_secrets(
    docs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace each group of overlapping findings in `docs` with `PLACEHOLDER` and update `n_chars` to match.

    No rows are dropped. Rows without findings, including those with null text, are unchanged.
    """
    scanned = scan_versions(
        docs.select("text", pack_other_columns(docs)), ledger_dir, rules
    )
    has_findings = F.size("findings") > 0
    # Only texts that need redaction are sent to the Python worker.
    redact = F.udf(_redact_text, "string", useArrow=True)
    text = F.coalesce(
        redact(F.when(has_findings, F.col("text")), "findings.start", "findings.end"),
        "text",
    )
    return scanned.withColumn("text", text).select(restore_columns(docs, has_findings))


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _redact_text(
    text: str | None, starts: Sequence[int], ends: Sequence[int]
) -> str | None:
    """Redact all spans in a single pass over the text. Spans must be sorted by start offset."""
    if text is None:
        return None
    fragments, cursor = [], 0
    for start, end in zip(starts, ends):
        if start >= cursor:
            fragments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*fragments, text[cursor:]])
