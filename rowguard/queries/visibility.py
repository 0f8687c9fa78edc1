"""Jobs that report on row visibility across all principals, policies and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators import entitlements as reports
from rowguard.operators import rule_usage
from rowguard.operators.audit import batch_pair
from rowguard.operators.requests import compute_read_exposure
from rowguard.plans.entitlement_table import EntitlementTable
from rowguard.plans.extracts import write_extracts
from rowguard.queries.company import ACCOUNTS, INVOICES, Company

_INVOICE_VERSION = ["invoice_id", "status", "received_at"]


def entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (principal, invoice row) pair in which the principal can see the row."""
    company = Company(spark, data_dir)
    return reports.entitlements(company["invoices"], company.access(INVOICES)).select(
        "usuario", *_INVOICE_VERSION
    )


def principal_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract of visible accounts per principal, overwrite them in a rerun, and return its manifest."""
    company = Company(spark, data_dir)
    store = company.new_store()
    accounts = company["accounts"]
    access = company.access(ACCOUNTS)
    write_extracts(store, accounts, access)
    measures = [
        F.sum("credit_cents").alias("total_credit_cents"),
        F.min("account_id").alias("min_account_id"),
        F.max("account_id").alias("max_account_id"),
    ]
    return write_extracts(store, accounts, access, *measures).fillna(
        0, ["total_credit_cents"]
    )


def visible_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each principal's visible invoices into dashboard totals."""
    company = Company(spark, data_dir)
    totals = reports.visible_totals(
        company["invoices"], company.access(INVOICES), "account_id", "amount_cents"
    )
    return totals.withColumnsRenamed(
        {"n_entities": "n_accounts", "total": "total_cents"}
    )


def secure_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal's top five accounts by total visible invoice amount."""
    company = Company(spark, data_dir)
    ranked = reports.top_entities(
        company["invoices"], company.access(INVOICES), "account_id", "amount_cents", 5
    )
    return ranked.withColumnRenamed("total", "total_cents")


def row_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by market and by the number of principals that can see them."""
    company = Company(spark, data_dir)
    exposure = reports.row_exposure(
        company["invoices"], company.access(INVOICES), "market", "amount_cents"
    )
    return exposure.withColumnRenamed("total", "total_cents")


def access_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between principals' visible invoices for separation-of-duties checks."""
    company = Company(spark, data_dir)
    return reports.access_overlap(company["invoices"], company.access(INVOICES))


def refresh_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the previous batch's entitlements, refresh them to the latest, and return the added and removed rows."""
    company = Company(spark, data_dir)
    audit_log = company["policy_audit"]
    current_batch_id, previous_batch_id = batch_pair(audit_log).first()
    table = EntitlementTable(
        company.new_store(), INVOICES, company["invoices"], _INVOICE_VERSION
    )
    table.build(audit_log, previous_batch_id)
    return table.advance(audit_log, current_batch_id)


def sync_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the invoice access that each principal would gain, lose and keep under the loaded rules."""
    company = Company(spark, data_dir)
    current_policies = company["live_policies"].filter(INVOICES.matches())
    proposed_policies = company.invoice_rules.withColumnRenamed(
        "rule_text", "condiciones"
    )
    return reports.access_impact(
        company["invoices"], current_policies, proposed_policies
    )


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices that each rule grants access to, in total and exclusively."""
    company = Company(spark, data_dir)
    return rule_usage.count_rule_hits(company["invoices"], company.invoice_rules)


def bare_or_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules where an unparenthesized OR in one condition bypasses the other, and report the leaked invoices."""
    company = Company(spark, data_dir)
    leaks = rule_usage.find_or_precedence_leaks(
        company["invoices"], company.invoice_rules, "amount_cents"
    )
    return leaks.withColumnRenamed("leaked_total", "leaked_cents")


def greedy_rule_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use greedy set cover to select a small subset of each principal's rules that preserves their invoice access."""
    company = Company(spark, data_dir)
    return rule_usage.compute_greedy_rule_cover(
        company["invoices"], company.invoice_rules
    )


def approx_policy_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many invoices each live policy exposes, to detect overly broad grants."""
    company = Company(spark, data_dir)
    return reports.policy_selectivity(
        company["invoices"], company["live_policies"].filter(INVOICES.matches())
    )


def approx_visible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts in each principal's visible invoices, per month and overall."""
    company = Company(spark, data_dir)
    month = F.trunc(F.to_date("received_at"), "month")
    estimates = reports.estimate_visible_entities(
        company["invoices"], company.access(INVOICES), "account_id", month
    )
    return estimates.withColumnsRenamed(
        {"period": "month_start", "est_entities": "est_accounts"}
    )


def cross_table_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each principal's visible invoices that an inner join would drop due to a hidden or missing account."""
    company = Company(spark, data_dir)
    invoices, accounts = (
        (company[table.tabla], company.access(table)) for table in (INVOICES, ACCOUNTS)
    )
    gaps = reports.cross_table_gaps(*invoices, *accounts, "account_id", "amount_cents")
    return gaps.withColumnsRenamed(
        {"n_hidden_parents": "n_hidden_accounts", "hidden_total": "hidden_cents"}
    )


def logged_read_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of the invoices visible to each logged read at request time."""
    company = Company(spark, data_dir)
    logs = company["read_requests"], company["policy_audit"]
    exposure = compute_read_exposure(
        *logs, INVOICES, company["invoices"], "received_at", "amount_cents"
    )
    return exposure.withColumnRenamed("total", "total_cents")
