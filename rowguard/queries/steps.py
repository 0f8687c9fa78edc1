"""Individual sync steps, each run in isolation over the full tables, for tracing how a policy was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions import ddl, hashing, naming, rule_text
from rowguard.operators import audit, compiler
from rowguard.plans import maintenance
from rowguard.queries.company import RUN_AT, Company
from rowguard.schemas import GRANT_KEY, POLICY_COLUMNS, POLICY_KEY, TABLE_KEY, UNCHANGED


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a site's idempotent table creation and return the catalog with its existing rows."""
    return Company(spark, data_dir).site().create().catalog()


def scan_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored rules table in full."""
    return Company(spark, data_dir).site().rules()


def filter_complete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules whose project, dataset, table and user are all populated."""
    return compiler.filter_complete_keys(Company(spark, data_dir)["access_rules"])


def filter_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that reference an existing warehouse table."""
    company = Company(spark, data_dir)
    return compiler.filter_existing_tables(
        company["access_rules"], company["warehouse_tables"]
    )


def normalize_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rule's user to a principal."""
    principal = naming.normalize_principal(F.col("usuario")).alias("principal")
    return Company(spark, data_dir)["access_rules"].select(
        "rule_no", "usuario", principal
    )


def filter_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition pairs whose dimension and condition are both non-null."""
    pairs = compiler.unpivot_conditions(Company(spark, data_dir)["access_rules"])
    return compiler.filter_complete_pairs(pairs).drop("atom")


def render_atom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each rule's two condition pairs as SQL predicates."""
    atoms = (
        rule_text.render_atom(f"dimension_{n}", f"condicion_{n}").alias(f"atom_{n}")
        for n in (1, 2)
    )
    return Company(spark, data_dir)["access_rules"].select("rule_no", *atoms)


def drop_empty_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rules that have no complete condition pair."""
    return compiler.drop_empty_rules(Company(spark, data_dir)["access_rules"])


def and_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each non-empty rule's conditions with AND into one SQL predicate."""
    return compiler.with_rule_text(Company(spark, data_dir)["access_rules"]).select(
        "rule_no", "rule_text"
    )


def sanitize_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each rule's user for use in a policy name."""
    identifier = naming.sanitize_identifier("usuario").alias("identifier")
    return Company(spark, data_dir)["access_rules"].select(
        "rule_no", "usuario", identifier
    )


def qualified_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully qualified name of each warehouse table."""
    name_col = naming.qualified_name(*TABLE_KEY).alias("qualified_name")
    return Company(spark, data_dir)["warehouse_tables"].select(*TABLE_KEY, name_col)


def policy_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live policy's name and the name a sync would generate. They differ for manually created policies."""
    generated_name = naming.policy_name(*GRANT_KEY).alias("generated_name")
    return Company(spark, data_dir)["live_policies"].select(*POLICY_KEY, generated_name)


def policy_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hash of each live policy."""
    hash_id = hashing.policy_hash(
        "proyecto", "dataset", "usuario", "condiciones"
    ).alias("hash_id")
    return Company(spark, data_dir)["live_policies"].select(*POLICY_KEY, hash_id)


def render_drop_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the DROP statement for each live policy."""
    return Company(spark, data_dir)["live_policies"].select(
        *POLICY_KEY, ddl.drop_ddl().alias("ddl")
    )


def run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compiled policy's grant key with the timestamp shared by the whole run."""
    return Company(spark, data_dir).policies.select(
        *GRANT_KEY, audit.run_timestamp(RUN_AT).alias("fecha")
    )


def next_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of the next audit batch."""
    return audit.next_batch_id(Company(spark, data_dir)["policy_audit"])


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the records that would be appended to the audit log for the compiled policies."""
    company = Company(spark, data_dir)
    return audit.audit_records(
        company.policies,
        audit.next_batch_id(company["policy_audit"]).first()[0],
        RUN_AT,
    )


def batch_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous batch IDs that the change report compares."""
    return audit.batch_pair(Company(spark, data_dir)["policy_audit"])


def batch_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policies in the latest audit batch."""
    audit_log = Company(spark, data_dir)["policy_audit"]
    return audit.batch_snapshot(audit_log, audit.batch_pair(audit_log).first()[0])


def superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows from all batches before the latest."""
    return audit.superseded_rows(Company(spark, data_dir)["policy_audit"])


def _match_latest_batches(audit_log: DataFrame) -> DataFrame:
    return audit.match_snapshots(
        *(
            audit.batch_snapshot(audit_log, batch_id)
            for batch_id in audit.batch_pair(audit_log).first()
        )
    )


def classify_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each policy in the last two batches as new, removed or unchanged."""
    status = audit.classify_change(F.col("current"), F.col("previous")).alias("estado")
    return _match_latest_batches(Company(spark, data_dir)["policy_audit"]).select(
        "hash_id", "tabla", status
    )


def coalesce_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each policy's values across the last two batches, preferring the later batch."""
    matched = _match_latest_batches(Company(spark, data_dir)["policy_audit"])
    return audit.coalesce_sides(matched).select("hash_id", *POLICY_COLUMNS)


def replace_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the changed rows, overwrite them with the full change report, and return the change table."""
    site = Company(spark, data_dir).site()
    changes = audit.diff_batches(site.audit(), RUN_AT)
    for report in (changes.filter(F.col("estado") != UNCHANGED), changes):
        maintenance.replace_changes(site, report)
    return site.changes()
