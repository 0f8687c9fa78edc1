"""Policy sync: load a delivery of rule sheets, validate it, and publish its policies to the catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowguard.functions.naming import policy_name
from rowguard.operators.audit import (
    batch_snapshot,
    diff_snapshots,
    diff_snapshots_by_hash,
)
from rowguard.operators.catalog import to_catalog_rows, name_collisions, revoke_policies
from rowguard.operators.compiler import (
    compile_legacy_policies,
    compile_policies,
    effective_rules,
)
from rowguard.operators.validate import HALF_PAIR, INVALID_PREDICATE, OK, validate_rules
from rowguard.plans.inbox import number_rules
from rowguard.plans.policy_store import (
    CATALOG,
    CHANGES,
    RULES,
    PolicyStore,
    deprecate_below,
    last_batch_id,
    log_batch,
    read_recent_audit,
)
from rowguard.schemas import DEFAULT_PAIRS, GRANT_KEY, POLICY_COLUMNS, TABLE_KEY
from rowguard.session import run_concurrently, materialize_with_total
from rowguard.sources.files import DEFAULT_DELIVERY_DATE, read_folder
from rowguard.sources.sheets import STATUS_ACCEPTED, SheetReadResult, read_sheets
from rowguard.sources.store import Transaction, Store
from rowguard.sources.warehouse import Namespaces, discover_tables

# Report tables written by a sync. Each reflects the latest run that reached the step that writes it.
REJECTED_FILES = "rejected_files"
RULE_PROBLEMS = "rule_problems"
NAME_COLLISIONS = "name_collisions"
UNLISTED_POLICIES = "unlisted_policies"
KNOWN_TABLES = "known_tables"
UNREADABLE_TABLES = "unreadable_tables"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOptions:
    """Configuration for a sync run.

    * `scope`: `listed` replaces the policies on tables referenced by the sheet; `all` also revokes all other policies.
    * `strict`: also reject the run if it has rejected files, incomplete condition pairs or name collisions.
    * `allow_empty`: accept a delivery that produces no policies and record an empty batch.
    * `report_changes`: write the changes table.
    * `deprecate`: mark older batches as deprecated on read.
    * `legacy`: stay compatible with legacy audit logs: last-rule hashes, a hash-only diff, and no predicate validation.
    * `n_pairs`: the number of condition pairs in a sheet.
    """

    scope: Literal["listed", "all"] = "listed"
    strict: bool = False
    allow_empty: bool = False
    report_changes: bool = True
    deprecate: bool = False
    legacy: bool = False
    n_pairs: int = DEFAULT_PAIRS

    def __post_init__(self) -> None:
        if self.scope not in ("listed", "all"):
            raise ValueError(f"scope must be 'listed' or 'all', got {self.scope!r}")


DAILY = SyncOptions()
ON_REQUEST = SyncOptions(report_changes=False, deprecate=True)


@dataclass(frozen=True)
class SyncReport:
    """The result of a sync run. A rejected run has no `batch_id` and lists the reasons in `refusals`."""

    n_rejected_files: int
    n_rules: int
    n_invalid: int
    n_half_pair: int
    n_policies: int
    n_colliding_policies: int
    refusals: tuple[str, ...] = ()
    batch_id: int | None = None

    def __str__(self) -> str:
        if self.refusals:
            return f"refused: {'; '.join(self.refusals)}"
        return f"batch {self.batch_id}: {self.n_policies} policies from {self.n_rules} rules"


class SyncResponse(NamedTuple):
    """The result of an on-demand sync. For a rejected run, `succeeded` is False and `error` is None."""

    succeeded: bool
    message: str
    error: Exception | None = None


def get_latest_delivery(files: DataFrame) -> DataFrame:
    """Return the files with the latest delivery date, regardless of upload time."""
    return files.filter(F.col("delivery") == files.agg(F.max("delivery")).first()[0])


def get_earliest_delivery(files: DataFrame) -> DataFrame:
    """Return the files with the earliest delivery date."""
    return files.filter(F.col("delivery") == files.agg(F.min("delivery")).first()[0])


def sync(
    files: DataFrame,
    tables: DataFrame,
    store: PolicyStore,
    run_at: datetime | None = None,
    options: SyncOptions = DAILY,
) -> SyncReport:
    """Sync the latest delivery in an inbox. Undated files are rejected if a dated delivery exists.

    The catalog, audit batch and changes table are committed atomically, so an interrupted run is safe to retry.
    A rejected run writes the rules and its reports but leaves the policies unchanged.
    """
    txn = store.create().begin()
    latest_date = files.agg(F.max("delivery")).first()[0]
    sheets = read_sheets(
        files.filter(F.col("delivery") == latest_date), options.n_pairs
    )
    if latest_date != DEFAULT_DELIVERY_DATE:
        sheets = sheets.with_strays(
            files.filter(F.col("delivery") == DEFAULT_DELIVERY_DATE)
        )
    report = prepare_sync(
        txn,
        sheets.materialized(),
        tables,
        run_at or datetime.now(timezone.utc),
        options,
    )
    txn.commit()
    _log.info("sync of %s: %s", store.root, report)
    return report


def store_table_list(store: Store, namespaces: Namespaces) -> DataFrame:
    """Discover tables in `namespaces`, write the readable and unreadable lists, and return the stored readable list."""
    txn = store.begin()
    discovered = discover_tables(store.spark, namespaces)
    txn.replace(UNREADABLE_TABLES, discovered.unreadable.coalesce(1))
    tables = txn.replace(KNOWN_TABLES, discovered.tables.coalesce(1))
    txn.commit()
    return tables


def sync_sheet(
    path: str,
    namespaces: Namespaces,
    store: PolicyStore,
    lookups: Mapping[str, DataFrame],
    run_at: datetime | None = None,
    options: SyncOptions = DAILY,
) -> SyncReport:
    """Sync one sheet against the tables in Spark's catalogs, registering `lookups` as temp views for row filters."""
    for name, df in lookups.items():
        df.createOrReplaceTempView(name)
    return sync(
        read_folder(store.spark, path),
        store_table_list(store, namespaces),
        store,
        run_at,
        options,
    )


def sync_on_request(
    files: DataFrame,
    tables: DataFrame,
    store: PolicyStore,
    run_at: datetime | None = None,
) -> SyncResponse:
    """Sync and deprecate older batches. Exceptions are logged and returned in the response instead of raised."""
    try:
        report = sync(files, tables, store, run_at, ON_REQUEST)
    except Exception as error:
        _log.exception("sync of %s failed", store.root)
        return SyncResponse(False, f"failed: {error}", error)
    return SyncResponse(not report.refusals, str(report))


def load_rules(txn: Transaction, sheets: SheetReadResult) -> tuple[int, int]:
    """Overwrite the rejected files and rules tables from one delivery and return their row counts."""
    (n_rejected,), (n_rules,) = run_concurrently(
        txn.spark,
        lambda: _replace_and_count(txn, REJECTED_FILES, sheets.rejected),
        lambda: _replace_and_count(txn, RULES, number_rules(sheets)),
    )
    return n_rejected, n_rules


def _replace_and_count(
    txn: Transaction, table: str, df: DataFrame, *conditions: Column
) -> list[int]:
    """Overwrite a table, counting rows during the write: one count per condition, or the total if none are given."""
    observation = Observation()
    txn.replace(
        table, df.observe(observation, *map(F.count_if, conditions or [F.lit(True)]))
    )
    return list(observation.get.values())


def prepare_sync(
    txn: Transaction,
    sheets: SheetReadResult,
    tables: DataFrame,
    run_at: datetime,
    options: SyncOptions = DAILY,
) -> SyncReport:
    """Stage all writes for a sync. Nothing is visible to readers until the caller commits the transaction."""
    load_counts = load_rules(txn, sheets)
    rules = txn.read(RULES)
    (n_invalid, n_half_pair), (policies, n_policies, n_colliding), previous_id = (
        run_concurrently(
            txn.spark,
            lambda: (0, 0) if options.legacy else _report_problems(txn, rules, tables),
            lambda: _compile(txn, rules, tables, options),
            lambda: last_batch_id(txn),
        )
    )
    report = SyncReport(*load_counts, n_invalid, n_half_pair, n_policies, n_colliding)
    if rejection_reasons := _get_rejection_reasons(report, options):
        return replace(report, refusals=rejection_reasons)

    batch_id = previous_id + 1
    diff_fn = diff_snapshots_by_hash if options.legacy else diff_snapshots
    previous_batch = batch_snapshot(read_recent_audit(txn), previous_id)
    changes = diff_fn(
        policies.select(*previous_batch.columns), previous_batch, batch_id, run_at
    )
    write_tasks = [
        lambda: _install_policies(txn, rules, policies, options),
        lambda: log_batch(txn, policies, batch_id, run_at),
    ]
    if options.report_changes:
        write_tasks.append(lambda: txn.replace(CHANGES, changes, unless_empty=True))
    run_concurrently(txn.spark, *write_tasks)
    if options.deprecate:
        deprecate_below(txn, batch_id)
    return replace(report, batch_id=batch_id)


def _report_problems(
    txn: Transaction, rules: DataFrame, tables: DataFrame
) -> list[int]:
    status = F.col("status")
    problems = validate_rules(rules, tables).filter(status != OK)
    return _replace_and_count(
        txn, RULE_PROBLEMS, problems, status == INVALID_PREDICATE, status == HALF_PAIR
    )


def _compile(
    txn: Transaction, rules: DataFrame, tables: DataFrame, options: SyncOptions
) -> tuple[DataFrame, int, int]:
    compiled = (compile_legacy_policies if options.legacy else compile_policies)(
        rules, tables
    )
    policies, n_policies = materialize_with_total(compiled, F.lit(1))
    return (
        policies,
        n_policies,
        *_replace_and_count(txn, NAME_COLLISIONS, name_collisions(policies)),
    )


def _get_rejection_reasons(report: SyncReport, options: SyncOptions) -> tuple[str, ...]:
    checks = {
        f"{report.n_invalid} rules have an invalid predicate": report.n_invalid,
        "no policy results": not (report.n_policies or options.allow_empty),
        f"{report.n_rejected_files} files were rejected": options.strict
        and report.n_rejected_files,
        f"{report.n_half_pair} rules have a half-filled pair": options.strict
        and report.n_half_pair,
        f"{report.n_colliding_policies} policies share a name": options.strict
        and report.n_colliding_policies,
    }
    return tuple(reason for reason, failed in checks.items() if failed)


def _install_policies(
    txn: Transaction, rules: DataFrame, policies: DataFrame, options: SyncOptions
) -> None:
    """Write the catalog. Policies on tables missing from the sheet are reported, then kept or revoked per `scope`."""
    unlisted = txn.replace(
        UNLISTED_POLICIES,
        revoke_policies(txn.read(CATALOG), rules).select(*POLICY_COLUMNS),
    )
    incoming = to_catalog_rows(
        policies, ["written_user" if options.legacy else "usuario"]
    )
    txn.replace(
        CATALOG, incoming if options.scope == "all" else incoming.unionByName(unlisted)
    )


def preflight(
    files: DataFrame, tables: DataFrame, n_pairs: int = DEFAULT_PAIRS
) -> DataFrame:
    """Report the issues that would block a normal or strict sync of each delivery, without writing to the store."""
    sheets = read_sheets(files, n_pairs).materialized()
    status = F.col("status")
    file_stats = sheets.files.groupBy("delivery").agg(
        F.count_if(status != STATUS_ACCEPTED).alias("n_rejected_files"),
        F.sum("n_rules").alias("n_rules"),
    )
    rule_stats = (
        validate_rules(sheets.rules, tables)
        .groupBy("delivery")
        .agg(
            F.count_if(status == INVALID_PREDICATE).alias("n_invalid"),
            F.count_if(status == HALF_PAIR).alias("n_half_pair"),
        )
    )
    policy_stats = (
        effective_rules(sheets.rules, tables)
        .groupBy("delivery", *TABLE_KEY, policy_name(*GRANT_KEY))
        .agg(F.countDistinct("usuario").alias("n"))
        .groupBy("delivery")
        .agg(
            F.sum("n").alias("n_policies"),
            F.count_if(F.col("n") > 1).alias("n_collisions"),
        )
    )
    return (
        file_stats.join(rule_stats, "delivery", "left")
        .join(policy_stats, "delivery", "left")
        .fillna(0)
        .withColumn("passes", F.expr("n_policies > 0 AND n_invalid = 0"))
        .withColumn(
            "passes_strict",
            F.expr("passes AND n_rejected_files + n_half_pair + n_collisions = 0"),
        )
    )
