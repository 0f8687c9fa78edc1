"""Static analysis of rule and filter text, without reading protected data."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.filter_text import (
    parse_allowed_values,
    split_disjuncts,
    ascii_lower,
    extract_words,
    parse_column_name,
)
from rowguard.functions.naming import normalize_principal
from rowguard.functions.rule_text import condition_pairs, render_atom
from rowguard.operators.compiler import effective_rules
from rowguard.operators.joins import lookup_join
from rowguard.schemas import GRANT_KEY, POLICY_KEY, TABLE_KEY
from rowguard.session import repartition_if_small


def diff_rules(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two rule sheets, with `n_before` and `n_after`."""
    combined = before.withColumn("_after", F.lit(False)).unionByName(
        after.withColumn("_after", F.lit(True))
    )
    return (
        combined.groupBy(*before.columns)
        .agg(
            F.count_if(~F.col("_after")).alias("n_before"),
            F.count_if("_after").alias("n_after"),
        )
        .filter("n_before <> n_after")
    )


def find_redundant_rules(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Find rules that duplicate an earlier rule in their policy or are subsumed by one with a subset of their atoms.

    Each rule has few atom subsets, and each subset is joined to the first rule with exactly those atoms. This avoids
    pairwise comparison in large policies. Rules with a bare OR are skipped, as they are not the AND of their atoms.
    """
    n_pairs = len(condition_pairs(rules.columns))
    conjunctions = (
        effective_rules(rules, tables)
        .filter(~F.array_join("atoms", "|").rlike("(?i) OR "))
        .select(
            "rule_no",
            *GRANT_KEY,
            F.sort_array(F.array_distinct("atoms")).alias("atoms"),
        )
    )
    first_rules = conjunctions.groupBy(*GRANT_KEY, F.col("atoms").alias("subset")).agg(
        F.min("rule_no").alias("first_rule_no")
    )
    index_sets = [
        indices
        for size in range(1, n_pairs + 1)
        for indices in combinations(range(n_pairs), size)
    ]
    subsets = (
        F.when(
            F.size("atoms") > indices[-1],
            F.array(*(F.get("atoms", i) for i in indices)),
        )
        for indices in index_sets
    )
    kind = F.when(F.bool_or(F.size("subset") < F.col("n_atoms")), "subsumed").otherwise(
        "duplicate"
    )
    rule_subsets = conjunctions.withColumn("n_atoms", F.size("atoms")).withColumn(
        "subset", F.explode(F.array(*subsets))
    )
    return (
        lookup_join(rule_subsets, first_rules, [*GRANT_KEY, "subset"])
        .filter("first_rule_no <> rule_no")
        .groupBy("rule_no")
        .agg(kind.alias("kind"), F.min("first_rule_no").alias("covered_by"))
    )


def extract_equality_grants(rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Extract allowed values per table, principal and column from rules that are a single equality or IN list."""
    complete_pairs = (
        F.when(
            render_atom(dimension, condition).isNotNull(), F.array(dimension, condition)
        )
        for dimension, condition in condition_pairs(rules.columns)
    )
    return (
        effective_rules(rules, tables)
        .filter(F.size("atoms") == 1)
        .withColumn("pair", F.coalesce(*complete_pairs))
        .select(
            *GRANT_KEY,
            parse_column_name(F.col("pair")[0]).alias("column_name"),
            F.explode(parse_allowed_values(F.col("pair")[1])).alias("allowed_value"),
        )
        .dropna(subset=["column_name"])
        .distinct()
    )


def count_column_dependencies(catalog: DataFrame, tables: DataFrame) -> DataFrame:
    """Count the live policies and principals that renaming or dropping each table column would affect."""
    reference_counts = (
        repartition_if_small(catalog)
        .select(*GRANT_KEY, F.explode(extract_words("condiciones")).alias("word"))
        .groupBy(*TABLE_KEY, "word")
        .agg(
            F.count("*").alias("n_policies"),
            F.countDistinct("usuario").alias("n_principals"),
        )
    )
    column_names = F.array_compact(F.array_distinct("table_columns.column_name"))
    return (
        tables.select(*TABLE_KEY, F.explode(column_names).alias("column_name"))
        .withColumn("word", ascii_lower("column_name"))
        .join(reference_counts, [*TABLE_KEY, "word"], "left")
        .drop("word")
        .fillna(0, ["n_policies", "n_principals"])
    )


def find_principal_variants(catalog: DataFrame) -> DataFrame:
    """Find principals that differ from their `canonical` form by case, extra whitespace or a repeated prefix.

    Principals are matched exactly, so these policies grant nothing to the intended user. `canonical_has_policies`
    indicates whether that user has other policies under the canonical name.
    """
    stripped = F.regexp_replace(F.lower("usuario"), r"^(?:\s*user:)*\s*|\s+\z", "")
    canonical = F.when(stripped.startswith("group:"), stripped).otherwise(
        normalize_principal(stripped)
    )
    principals = catalog.groupBy("usuario").agg(F.count("*").alias("n_policies"))
    existing = principals.select(
        F.col("usuario").alias("canonical"), F.lit(True).alias("canonical_has_policies")
    )
    variants = principals.withColumn("canonical", canonical).filter(
        "usuario <> canonical"
    )
    joined = lookup_join(variants, existing, ["canonical"], "left").fillna(False)
    return joined.select("usuario", "canonical", "n_policies", "canonical_has_policies")


def decompile_policies(catalog: DataFrame) -> DataFrame:
    """Split live filters into one rule per disjunct, numbered from 1, for export to a rule sheet."""
    disjuncts = F.posexplode(split_disjuncts(F.col("condiciones"))).alias(
        "piece_no", "rule_text"
    )
    numbered = repartition_if_small(catalog).select(*POLICY_KEY, "usuario", disjuncts)
    return numbered.withColumn("piece_no", F.col("piece_no") + 1)
