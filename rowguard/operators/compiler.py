"""Compile rules into policies, with one row filter per table and principal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.hashing import list_literal, policy_hash
from rowguard.functions.naming import normalize_principal, policy_name
from rowguard.functions.rule_text import (
    all_non_empty,
    and_conditions,
    atoms_by_header,
    condition_pairs,
    or_rules,
    render_atom,
    rule_atoms,
)
from rowguard.operators.joins import lookup_join
from rowguard.schemas import GRANT_KEY, POLICY_COLUMNS, TABLE_KEY


def filter_complete_keys(
    rules: DataFrame, keys: Sequence[str] = tuple(GRANT_KEY)
) -> DataFrame:
    """Keep rules whose key columns are all non-null and non-empty."""
    return rules.filter(all_non_empty(keys))


def filter_existing_tables(df: DataFrame, tables: DataFrame) -> DataFrame:
    """Keep rules or policies whose table is listed in `tables`."""
    return lookup_join(df, tables.select(*TABLE_KEY), TABLE_KEY, "left_semi").select(
        *df.columns
    )


def unpivot_conditions(rules: DataFrame) -> DataFrame:
    """Unpivot to one row per rule and dimension/condition pair, dropping all-null pairs.

    `atom` is null for an incomplete pair.
    """
    pairs = [
        F.struct(
            F.lit(pair_no).alias("pair_no"),
            dimension.alias("dimension"),
            condition.alias("condicion"),
        )
        for pair_no, (dimension, condition) in enumerate(
            condition_pairs(rules.columns), 1
        )
    ]
    return (
        rules.select("rule_no", F.inline(F.array(*pairs)))
        .dropna(how="all", subset=["dimension", "condicion"])
        .withColumn("atom", render_atom("dimension", "condicion"))
    )


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Keep unpivoted pairs that have both a dimension and a condition."""
    return pairs.dropna(subset=["dimension", "condicion"])


def drop_empty_rules(rules: DataFrame) -> DataFrame:
    """Drop rules with no atoms. An empty rule grants no access; it is never treated as allowing all rows."""
    return rules.filter(
        F.coalesce(
            *(render_atom(*pair) for pair in condition_pairs(rules.columns))
        ).isNotNull()
    )


def with_rule_text(rules: DataFrame) -> DataFrame:
    """Drop empty rules, add `atoms` and `rule_text`, and normalize `usuario` to its prefixed form."""
    return (
        drop_empty_rules(rules)
        .withColumns(
            {
                "usuario": normalize_principal(F.col("usuario")),
                "atoms": rule_atoms(rules.columns),
            }
        )
        .withColumn("rule_text", and_conditions("atoms"))
    )


def effective_rules(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the rules that contribute to a policy, with their `atoms` and `rule_text`."""
    return with_rule_text(filter_existing_tables(filter_complete_keys(rules), tables))


def _filter_in_sheet_order(rule_text: Column) -> Column:
    """Combine a group's rule texts with OR in sheet order. Only text that ends up in the result is collected."""
    numbered_rule = F.when(
        rule_text.isNotNull(), F.struct("rule_no", rule_text.alias("text"))
    )
    return or_rules(F.sort_array(F.collect_list(numbered_rule))["text"]).alias(
        "condiciones"
    )


def compile_policies(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Compile one named, hashed policy per table and principal by combining their rules with OR in sheet order.

    A user written with or without the `user:` prefix is the same principal. Filter text is not validated here; see
    `validate_rules`.
    """
    return (
        effective_rules(rules, tables)
        .groupBy(*GRANT_KEY)
        .agg(_filter_in_sheet_order(F.col("rule_text")))
        .withColumn("policy_name", policy_name(*GRANT_KEY))
        .select(
            *POLICY_COLUMNS,
            policy_hash("proyecto", "dataset", "usuario", "condiciones").alias(
                "hash_id"
            ),
        )
    )


def compile_legacy_policies(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Compile policies in the legacy format, for comparison with older audit logs.

    Each spelling of a user (`written_user`) gets its own policy, and `hash_id` covers only the atoms of the last
    rule, even if that rule is empty. Editing an earlier rule therefore does not change the hash.
    """
    rule_text = F.when(F.size("atoms") > 0, and_conditions("atoms"))
    last_rule_hash = policy_hash(
        "proyecto", "dataset", "usuario", list_literal(F.col("last_atoms"))
    )
    return (
        filter_existing_tables(filter_complete_keys(rules), tables)
        .withColumn("atoms", rule_atoms(rules.columns))
        .groupBy(*TABLE_KEY, F.col("usuario").alias("written_user"))
        .agg(
            _filter_in_sheet_order(rule_text),
            F.max_by("atoms", "rule_no").alias("last_atoms"),
        )
        .filter(F.col("condiciones") != "")
        .withColumn("usuario", normalize_principal(F.col("written_user")))
        .withColumn("policy_name", policy_name(*GRANT_KEY))
        .select(
            *TABLE_KEY,
            "written_user",
            "usuario",
            "policy_name",
            "condiciones",
            last_rule_hash.alias("hash_id"),
        )
    )


def compile_wide_records(records: DataFrame) -> DataFrame:
    """Build rule texts from the output of `read_wide_sheets`, where each file has its own dimension/condition pairs."""
    return (
        records.withColumn("atoms", atoms_by_header(F.col("header"), F.col("cells")))
        .select(
            "file_path",
            "row_no",
            F.size("atoms").alias("n_atoms"),
            and_conditions("atoms").alias("rule_text"),
        )
        .filter("n_atoms > 0")
    )
