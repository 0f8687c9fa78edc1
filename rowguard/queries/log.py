"""Jobs that write the audit log and query policy history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators import audit, containment, history, requests
from rowguard.plans import maintenance
from rowguard.queries.company import RUN_AT, Company

MONTH_STARTS = [datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3, 4)]


def _write_and_read_back(company: Company, name: str, df: DataFrame) -> DataFrame:
    output_dir = company.scratch(name)
    df.write.parquet(output_dir)
    return company.spark.read.schema(df.schema).parquet(output_dir)


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the compiled policies as the next batch, retry the idempotent append, and return the stored batch."""
    company = Company(spark, data_dir)
    store = company.site()
    batch_id = maintenance.append_batch(store, company.policies, RUN_AT)
    maintenance.append_batch(store, company.policies, RUN_AT, batch_id)
    return store.audit().filter(F.col("batch_id") == batch_id)


def diff_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the new, removed and unchanged policies of the latest batch."""
    store = Company(spark, data_dir).site()
    maintenance.replace_changes(store, audit.diff_batches(store.audit(), RUN_AT))
    return store.changes()


def diff_batches_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy change report, which uses the policy hash as its only join key."""
    return audit.diff_batches(
        Company(spark, data_dir)["policy_audit"], RUN_AT, by_hash=True
    )


def deprecate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecate all batches except the latest and return the audit log with deprecation applied."""
    store = Company(spark, data_dir).site()
    maintenance.deprecate_older_batches(store)
    return store.audit()


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch to identify gaps, reused IDs and retried appends."""
    return history.summarize_batches(Company(spark, data_dir)["policy_audit"])


def policy_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged filter edits, flagging those where the stored hash did not change."""
    return history.policy_edits(Company(spark, data_dir)["policy_audit"])


def policy_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether each logged edit widened, narrowed or preserved access, using only the filter text."""
    company = Company(spark, data_dir)
    return containment.policy_containment(
        company["policy_audit"], company["warehouse_tables"]
    )


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, removed and unchanged policies per batch and project."""
    return history.summarize_change_history(Company(spark, data_dir)["policy_audit"])


def policy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return policy versions with validity intervals derived from the audit log."""
    company = Company(spark, data_dir)
    return _write_and_read_back(
        company, "versions", history.build_policy_versions(company["policy_audit"])
    )


def policies_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policies in effect at the start of each month from January to April 2025."""
    return history.get_policies_as_of(
        Company(spark, data_dir)["policy_audit"], MONTH_STARTS
    )


def migrate_legacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the audit log, write it to a new location, and return the result."""
    company = Company(spark, data_dir)
    return _write_and_read_back(
        company, "migrated-audit", audit.migrate_legacy_audit(company["policy_audit"])
    )


def approx_audit_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct principal and filter counts per dataset and project across the full audit log."""
    return history.estimate_audit_cardinality(Company(spark, data_dir)["policy_audit"])


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged read request had a matching grant at request time."""
    company = Company(spark, data_dir)
    decisions = requests.authorize_requests(
        company["read_requests"], company["policy_audit"]
    )
    return decisions.select("request_id", "batch_id", "granted")


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live policies that were not used in the 30 days before April 2025."""
    company = Company(spark, data_dir)
    return requests.find_unused_grants(
        company["live_policies"], company["read_requests"], MONTH_STARTS[-1]
    )
