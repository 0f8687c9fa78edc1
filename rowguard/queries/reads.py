"""Jobs that read protected tables with a principal's row filters applied."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.naming import normalize_principal
from rowguard.operators import enforce
from rowguard.operators.compiler import filter_existing_tables
from rowguard.operators.entitlements import sum_or_zero
from rowguard.operators.validate import get_valid_rules
from rowguard.plans.views import PrincipalSession
from rowguard.queries.company import ACCOUNTS, INVOICES, Company, employee_principal
from rowguard.session import run_concurrently

ZONE_REPORT = """
    SELECT zone_name, segment, count(*) AS n_rows, coalesce(sum(amount_cents), 0) AS total_cents
    FROM invoices
    JOIN accounts USING (account_id)
    LEFT JOIN markets ON markets.market = invoices.market
    GROUP BY zone_name, segment
"""

CREDIT_REPORT = """
    WITH billed AS (SELECT account_id, sum(amount_cents) AS billed_cents FROM invoices GROUP BY account_id)
    SELECT market_name, count(*) AS n_accounts, count(*) FILTER (WHERE billed_cents > credit_cents) AS n_over_limit
    FROM accounts
    LEFT JOIN billed USING (account_id)
    LEFT JOIN markets USING (market)
    GROUP BY market_name
"""


def secure_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices visible to Nerea."""
    company = Company(spark, data_dir)
    return enforce.secure_read(
        company["invoices"],
        company["live_policies"],
        INVOICES,
        employee_principal("nerea"),
    )


def secure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Nerea's loaded rules to the invoices and return the row count and total amount per market."""
    company = Company(spark, data_dir)
    principal_rules = company["access_rules"].filter(
        normalize_principal(F.col("usuario")) == employee_principal("nerea")
    )
    valid_rules = get_valid_rules(
        principal_rules, company["warehouse_tables"], INVOICES
    )
    visible = enforce.allowed_rows(company["invoices"], valid_rules, "rule_text")
    return visible.groupBy("market").agg(
        F.count("*").alias("n_rows"), sum_or_zero("amount_cents").alias("total_cents")
    )


def secure_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL report for four principals, each against their own row-filtered views."""
    company = Company(spark, data_dir)

    def run_report(principal: str) -> DataFrame:
        session = PrincipalSession(
            company.registry(INVOICES, ACCOUNTS), company["live_policies"], principal
        )
        return session.spark.sql(ZONE_REPORT).select(
            F.lit(principal).alias("usuario"), "*"
        )

    report_tasks = (
        partial(run_report, employee_principal(name))
        for name in ("nerea", "fenna", "maro", "dunia")
    )
    return reduce(DataFrame.union, run_concurrently(spark, *report_tasks))


def secure_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = CREDIT_REPORT,
    principal: str = employee_principal("nerea"),
) -> DataFrame:
    """Run an ad hoc query as a principal. It may reference only the invoices, accounts and markets tables.

    Policies on tables missing from `warehouse_tables` are ignored.
    """
    company = Company(spark, data_dir)
    policies = filter_existing_tables(
        company["live_policies"], company["warehouse_tables"]
    )
    return PrincipalSession(
        company.registry(INVOICES, ACCOUNTS), policies, principal
    ).sql(statement)


def secure_read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts visible to Olmo, whose row filter has a subquery on the markets lookup table."""
    company = Company(spark, data_dir)
    visible = enforce.secure_read(
        company["accounts"],
        company["live_policies"],
        ACCOUNTS,
        employee_principal("olmo"),
    )
    return visible.select(
        "account_id", "account_name", "market", "segment", "contact", "tags"
    )


def secure_read_large_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts visible to Tavi, whose row filter lists each account explicitly."""
    company = Company(spark, data_dir)
    visible = enforce.secure_read(
        company["accounts"],
        company["live_policies"],
        ACCOUNTS,
        employee_principal("tavi"),
    )
    return visible.select("account_id", "account_code", "branch", "credit_cents")


def secure_read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices visible to Nerea as of 15 February 2025."""
    company = Company(spark, data_dir)
    as_of = datetime(2025, 2, 15, tzinfo=timezone.utc)
    visible = enforce.secure_read_as_of(
        company["invoices"],
        company["policy_audit"],
        INVOICES,
        employee_principal("nerea"),
        as_of,
        "received_at",
    )
    return visible.select(
        "batch_id", "invoice_id", "market", "status", "amount_cents", "received_at"
    )
