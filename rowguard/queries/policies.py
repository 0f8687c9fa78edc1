"""Jobs that update and report on the live policy catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.functions.ddl import drop_ddl
from rowguard.operators import catalog, inspection, validate
from rowguard.plans import maintenance
from rowguard.queries.company import RUN_AT, TIMESHEETS, Company
from rowguard.schemas import POLICY_KEY


def list_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live policies on the timesheets table."""
    return catalog.list_policies(Company(spark, data_dir)["live_policies"], TIMESHEETS)


def policies_to_revoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live policies that syncing the loaded rules would revoke, with their DROP statements."""
    company = Company(spark, data_dir)
    to_revoke = catalog.policies_to_revoke(
        company["live_policies"], company["access_rules"]
    )
    return to_revoke.select(*POLICY_KEY, "usuario", drop_ddl().alias("ddl"))


def revoke_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revoke the policies on all tables referenced by the rules and return the stored catalog."""
    store = Company(spark, data_dir).site()
    maintenance.revoke_policies(store, store.rules())
    return store.catalog()


def upsert_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the compiled policies without revoking any others and return the stored catalog."""
    company = Company(spark, data_dir)
    store = company.site()
    maintenance.upsert_policies(store, company.policies)
    return store.catalog()


def rollback_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest sync and return the stored catalog."""
    store = Company(spark, data_dir).site()
    maintenance.roll_back(store, RUN_AT)
    return store.catalog()


def rebuild_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the catalog from the audit log and return the stored result."""
    company = Company(spark, data_dir)
    store = company.site()
    maintenance.rebuild_catalog(store, company["warehouse_tables"])
    return store.catalog()


def leftover_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned policies that remain live because their table was removed from the rule sheet."""
    company = Company(spark, data_dir)
    return catalog.leftover_policies(
        company["live_policies"], company["access_rules"], company["policy_audit"]
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies that were added, dropped or edited outside the sync."""
    company = Company(spark, data_dir)
    return catalog.catalog_drift(company["live_policies"], company["policy_audit"])


def protection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each warehouse table is covered by rules and live policies."""
    company = Company(spark, data_dir)
    return catalog.protection_coverage(
        company["warehouse_tables"], company["access_rules"], company["live_policies"]
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live policies that reference each column."""
    company = Company(spark, data_dir)
    return inspection.count_column_dependencies(
        company["live_policies"], company["warehouse_tables"]
    )


def decompile_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each live policy's filter into its OR-separated rules."""
    return inspection.decompile_policies(Company(spark, data_dir)["live_policies"])


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live policy on an existing table, with any part of its filter that is invalid for that table."""
    company = Company(spark, data_dir)
    return validate.validate_policies(
        company["live_policies"], company["warehouse_tables"]
    )


def principal_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled principals, whose policies do not apply to any user."""
    return inspection.find_principal_variants(Company(spark, data_dir)["live_policies"])
