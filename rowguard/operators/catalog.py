"""Update and report on the catalog of live policies. Policies are keyed by table and policy name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.audit import last_batch_ids
from rowguard.operators.compiler import filter_complete_keys, filter_existing_tables
from rowguard.operators.joins import lookup_join
from rowguard.schemas import POLICY_COLUMNS, POLICY_KEY, TABLE_KEY, TableName

# Sort order that determines which of several audit rows with the same policy key was installed last.
_LOGGED_ORDER = ("fecha", "usuario", "condiciones")


def list_policies(catalog: DataFrame, table: TableName) -> DataFrame:
    """Return the live policies on a table."""
    return catalog.filter(table.matches()).select(
        "policy_name", "usuario", "condiciones"
    )


def referenced_tables(rules: DataFrame) -> DataFrame:
    """Return the distinct tables referenced by the rules, including rules with no user or conditions."""
    return filter_complete_keys(rules, TABLE_KEY).select(*TABLE_KEY).distinct()


def policies_to_revoke(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Return all live policies on tables referenced by the rules, regardless of who created them."""
    return lookup_join(catalog, referenced_tables(rules), TABLE_KEY, "left_semi")


def revoke_policies(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the catalog with `policies_to_revoke` removed."""
    return lookup_join(catalog, referenced_tables(rules), TABLE_KEY, "left_anti")


def deduplicate_policies(
    policies: DataFrame, order_by: Sequence[str] = ("usuario",)
) -> DataFrame:
    """Keep the last policy per table and name, sorted by `order_by`. `n_replaced` counts the dropped duplicates."""
    other_cols = [
        name for name in policies.columns if name not in (*POLICY_KEY, *order_by)
    ]
    return (
        policies.groupBy(*POLICY_KEY)
        .agg(
            F.max(F.struct(*order_by, *other_cols)).alias("last"),
            (F.count("*") - 1).alias("n_replaced"),
        )
        .select(*POLICY_KEY, "last.*", "n_replaced")
    )


def to_catalog_rows(
    policies: DataFrame, order_by: Sequence[str] = ("usuario",)
) -> DataFrame:
    """Convert `policies` to catalog rows, keeping the last per table and name when sorted by `order_by`."""
    required_cols = dict.fromkeys([*POLICY_COLUMNS, *order_by])
    return deduplicate_policies(policies.select(*required_cols), order_by).select(
        *POLICY_COLUMNS
    )


def upsert_policies(catalog: DataFrame, policies: DataFrame) -> DataFrame:
    """Upsert `policies` into the catalog, leaving all other policies unchanged."""
    existing = catalog.select(*POLICY_COLUMNS, F.lit(False).alias("is_new"))
    incoming = policies.select(*POLICY_COLUMNS, F.lit(True).alias("is_new"))
    return to_catalog_rows(existing.union(incoming), ["is_new", "usuario"])


def name_collisions(policies: DataFrame) -> DataFrame:
    """Find policies of different principals with the same table and name. `survives` flags the one installed."""
    collisions = (
        policies.groupBy(*POLICY_KEY)
        .agg(F.count("*").alias("n_principals"), F.max("usuario").alias("survivor"))
        .filter("n_principals > 1")
    )
    survives = (F.col("usuario") == F.col("survivor")).alias("survives")
    return lookup_join(policies, collisions, POLICY_KEY).select(
        *POLICY_KEY, "usuario", "n_principals", survives
    )


def planned_actions(
    catalog: DataFrame, rules: DataFrame, policies: DataFrame
) -> DataFrame:
    """Plan a sync from the rules and their compiled policies: `create`, `replace`, `keep` or `drop` per policy."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *POLICY_KEY,
            *(F.col(name).alias(prefix + name) for name in ("usuario", "condiciones")),
        )

    old = prefix_columns(policies_to_revoke(catalog, rules), "old_")
    new = prefix_columns(to_catalog_rows(policies), "new_")
    action = (
        F.when(F.col("old_usuario").isNull(), "create")
        .when(F.col("new_usuario").isNull(), "drop")
        .when(
            F.expr("old_usuario = new_usuario AND old_condiciones = new_condiciones"),
            "keep",
        )
        .otherwise("replace")
    )
    return old.join(new, POLICY_KEY, "full").select(
        *POLICY_KEY,
        action.alias("planned_action"),
        "old_usuario",
        "old_condiciones",
        "new_usuario",
        "new_condiciones",
    )


def leftover_policies(
    catalog: DataFrame, rules: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return policies that a sync leaves live because their table is not in the sheet, with their last audit time."""
    last_logged = (
        revoke_policies(audit, rules)
        .groupBy(*POLICY_KEY)
        .agg(
            F.max("batch_id").alias("last_batch_id"),
            F.max("fecha").alias("last_logged_at"),
        )
    )
    unmanaged = revoke_policies(catalog, rules).join(last_logged, POLICY_KEY, "left")
    return unmanaged.select(*POLICY_COLUMNS, "last_batch_id", "last_logged_at")


def catalog_drift(catalog: DataFrame, audit: DataFrame) -> DataFrame:
    """Report drift between the catalog and the latest audit batch as `not_logged`, `not_live` or `altered`."""
    join_keys = [*POLICY_KEY, "usuario"]
    latest_batch = audit.filter(F.col("batch_id").isin(last_batch_ids(audit, 1)))
    logged = latest_batch.select(
        *join_keys, F.col("condiciones").alias("logged")
    ).distinct()
    live = catalog.select(*join_keys, F.col("condiciones").alias("live_condiciones"))
    drift = (
        F.when(F.col("logged_condiciones").isNull(), "not_logged")
        .when(F.col("live_condiciones").isNull(), "not_live")
        .otherwise("altered")
    )
    return (
        live.join(logged, join_keys, "full")
        .groupBy(*join_keys, "live_condiciones")
        .agg(
            F.max("logged").alias("logged_condiciones"),
            F.expr("bool_or(logged <=> live_condiciones) AS agrees"),
        )
        .filter(~F.col("agrees"))
        .select(
            *join_keys, drift.alias("drift"), "live_condiciones", "logged_condiciones"
        )
    )


def protection_coverage(
    tables: DataFrame, rules: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Label tables `managed` (rules and policies), `pending` (rules only), `unmanaged` (policies only) or `none`."""
    policy_stats = catalog.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("n_policies"),
        F.countDistinct("usuario").alias("n_principals"),
        F.max(F.length("condiciones")).alias("longest_filter"),
    )
    has_rules = F.col("n_rules") > 0
    has_policies = F.col("n_policies") > 0
    coverage = (
        F.when(has_rules & has_policies, "managed")
        .when(has_rules, "pending")
        .when(has_policies, "unmanaged")
        .otherwise("none")
    )
    return (
        tables.select(*TABLE_KEY)
        .join(
            rules.groupBy(*TABLE_KEY).agg(F.count("*").alias("n_rules")),
            TABLE_KEY,
            "left",
        )
        .join(policy_stats, TABLE_KEY, "left")
        .fillna(0, ["n_rules", "n_policies", "n_principals"])
        .withColumn("coverage", coverage)
    )


def logged_policies(audit_rows: DataFrame) -> DataFrame:
    """Return the catalog rows produced by replaying the audit rows in log order."""
    return to_catalog_rows(audit_rows, _LOGGED_ORDER)


def exclude_tables(catalog: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the policies whose table does not appear in `excluded`."""
    return lookup_join(
        catalog, excluded.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_anti"
    )


def rebuild_catalog(audit: DataFrame, tables: DataFrame) -> DataFrame:
    """Rebuild the catalog from each existing table's latest audit batch, equivalent to replaying every logged sync."""
    latest_batches = audit.groupBy(*TABLE_KEY).agg(F.max("batch_id").alias("batch_id"))
    batches_to_replay = filter_existing_tables(latest_batches, tables)
    return logged_policies(
        lookup_join(audit, batches_to_replay, [*TABLE_KEY, "batch_id"], "left_semi")
    )
