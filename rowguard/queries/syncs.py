"""End-to-end sync jobs that read the inbox and update the catalog, audit log and change table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators.catalog import planned_actions
from rowguard.plans.policy_store import CATALOG, PolicyStore, last_batch_id
from rowguard.plans.sync import (
    SyncOptions,
    get_earliest_delivery,
    get_latest_delivery,
    preflight,
    prepare_sync,
    store_table_list,
    sync,
    sync_on_request,
    sync_sheet,
)
from rowguard.queries.company import RUN_AT, Company
from rowguard.schemas import TABLE_KEY
from rowguard.sources.files import write_folder
from rowguard.sources.sheets import read_sheets
from rowguard.streaming.inbox import InboxWatcher, make_grace_period_cutoff
from rowguard.streaming.replay import TableReplay

_ENDING = r"\.[A-Za-z0-9]+\z"


def sync_with_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily sync on the latest delivery and return the diff against the previous batch."""
    company = Company(spark, data_dir)
    site = company.site()
    sync(company["rule_files"], company["warehouse_tables"], site, RUN_AT)
    return site.changes()


def sync_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an on-demand sync and return the full audit log, with the new batch current and all others deprecated."""
    company = Company(spark, data_dir)
    site = company.site()
    response = sync_on_request(
        company["rule_files"], company["warehouse_tables"], site, RUN_AT
    )
    if response.error:
        raise response.error
    return site.audit()


def sync_with_legacy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the earliest and then the latest delivery in legacy mode, and return the second run's change table."""
    company = Company(spark, data_dir)
    site = company.new_site()
    files = company["rule_files"]
    for inbox in (get_earliest_delivery(files), files):
        sync(
            inbox,
            company["warehouse_tables"],
            site,
            RUN_AT,
            SyncOptions(legacy=True, allow_empty=True),
        )
    return site.changes()


def sync_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a site from the earliest delivery and return its change table, in which every policy is new."""
    company = Company(spark, data_dir)
    site = company.new_site()
    sync(
        get_earliest_delivery(company["rule_files"]),
        company["warehouse_tables"],
        site,
        RUN_AT,
    )
    return site.changes()


def sync_full_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the catalog from the latest delivery, including tables no longer in the sheet, and return it."""
    company = Company(spark, data_dir)
    site = company.site()
    sync(
        company["rule_files"],
        company["warehouse_tables"],
        site,
        RUN_AT,
        SyncOptions(scope="all"),
    )
    return site.catalog()


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the billing tables in the Spark catalog, store their schemas, and return one row per table column."""
    company = Company(spark, data_dir)
    with company.billing_namespace() as namespaces:
        tables = store_table_list(company.new_store(), namespaces)
    columns = tables.select(
        *TABLE_KEY, F.posexplode("table_columns").alias("place", "column")
    )
    return columns.select(
        *TABLE_KEY, (F.col("place") + 1).alias("column_no"), "column.*"
    )


def sync_named_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the latest delivery's first sheet against the Spark catalog's tables and return the policies."""
    company = Company(spark, data_dir)
    site = company.site()
    sheet_dir = company.scratch("sheet")
    first_sheet = (
        get_latest_delivery(company["rule_files"]).orderBy("file_path").limit(1)
    )
    renamed_sheet = first_sheet.withColumn(
        "file_path", F.concat(F.lit("rules"), F.regexp_extract("file_path", _ENDING, 0))
    )
    for (file_name,) in (
        write_folder(renamed_sheet, sheet_dir).select("file_path").collect()
    ):
        with company.billing_namespace() as namespaces:
            sync_sheet(
                f"{sheet_dir}/{file_name}",
                namespaces,
                site,
                {"markets": company["markets"]},
                RUN_AT,
            )
    return site.catalog()


def sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a sync failing before commit and return the committed catalog after the failure and after a rerun."""
    company = Company(spark, data_dir)
    site = company.site()
    files = company["rule_files"]
    tables = company["warehouse_tables"]

    def read_committed_catalog(phase: str) -> DataFrame:
        snapshot = site.snapshot()
        batch_id = F.lit(last_batch_id(snapshot)).cast("bigint")
        return snapshot.read(CATALOG).select(
            F.lit(phase).alias("phase"), batch_id.alias("batch_id"), "*"
        )

    prepare_sync(
        site.begin(),
        read_sheets(get_latest_delivery(files)).materialized(),
        tables,
        RUN_AT,
    )
    catalog_after_failure = read_committed_catalog("stopped")
    sync(files, tables, PolicyStore(spark, site.root), RUN_AT)
    return catalog_after_failure.union(read_committed_catalog("finished"))


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox by upload time, restarting halfway, and return the audit rows of the accepted deliveries.

    The delivery cutoff is based on replay time, with a grace period equal to the inbox's longest upload delay in days.
    """
    company = Company(spark, data_dir)
    site = company.site()
    files = company["rule_files"]
    previous_batch_id = last_batch_id(site.snapshot())
    grace_days = max(
        files.agg(F.max(F.datediff("modified_at", "delivery"))).first()[0] or 0, 0
    )
    replay = TableReplay(files, "modified_at", company.scratch("inbox"))
    for replay_time in replay.waves():
        InboxWatcher(
            site,
            company["warehouse_tables"],
            make_grace_period_cutoff(grace_days, lambda: replay_time),
        ).catch_up(replay.stream)
    return site.audit().filter(F.col("batch_id") > previous_batch_id)


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policies that syncing the loaded rules would create, replace, keep or drop."""
    company = Company(spark, data_dir)
    return planned_actions(
        company["live_policies"], company["access_rules"], company.policies
    )


def sync_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the issues that would block a normal or a strict sync of each pending delivery."""
    company = Company(spark, data_dir)
    return preflight(company["rule_files"], company["warehouse_tables"])
