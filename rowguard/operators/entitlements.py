"""Entitlement reports across all principals, each computed in a single pass over the protected table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.operators.access import AUDIENCE, TableAccess
from rowguard.operators.history import SKETCH_BITS
from rowguard.operators.joins import lookup_join
from rowguard.session import materialize

_AUDIENCES_PER_BLOCK = 256


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def expand_to_holders(access: TableAccess, audience_metrics: DataFrame) -> DataFrame:
    """Join each audience's metrics to its members, filling missing metrics with 0."""
    return (
        lookup_join(access.members, audience_metrics, [AUDIENCE], "left")
        .drop(AUDIENCE)
        .fillna(0)
    )


def entitlements(
    df: DataFrame, access: TableAccess, principal: str = "usuario"
) -> DataFrame:
    """Return one row per principal and source row visible to them, with the `principal` column added."""
    return access.to_holders(access.visible(df), principal)


def _aggregate_by_entity(
    df: DataFrame, access: TableAccess, entity_col: str, amount_col: str
) -> DataFrame:
    grouped = access.visible(df).groupBy(AUDIENCE, entity_col)
    return grouped.agg(
        F.count("*").alias("n_rows"), sum_or_zero(amount_col).alias("total")
    )


def visible_totals(
    df: DataFrame, access: TableAccess, entity_col: str, amount_col: str
) -> DataFrame:
    """Return each principal's visible `n_rows`, distinct `n_entities`, `total` amount and `row_share` of the table."""
    totals = (
        _aggregate_by_entity(df, access, entity_col, amount_col)
        .groupBy(AUDIENCE)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count(entity_col).alias("n_entities"),
            F.sum("total").alias("total"),
        )
    )
    n_table_rows = df.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    return expand_to_holders(access, totals).withColumn(
        "row_share", F.col("n_rows") / n_table_rows
    )


def top_entities(
    df: DataFrame, access: TableAccess, entity_col: str, amount_col: str, top_n: int
) -> DataFrame:
    """Return each principal's `top_n` entities by visible `total`, breaking ties by ascending entity."""
    rank_window = Window.partitionBy(AUDIENCE).orderBy(F.desc("total"), entity_col)
    ranked = (
        _aggregate_by_entity(
            df.dropna(subset=[entity_col]), access, entity_col, amount_col
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return access.to_holders(ranked).select(
        access.holder, "place", entity_col, "n_rows", "total"
    )


def cross_table_gaps(
    df: DataFrame,
    access: TableAccess,
    parent_df: DataFrame,
    parent_access: TableAccess,
    join_key: str,
    amount_col: str,
) -> DataFrame:
    """Report, per principal, how their visible rows join to the rows of `parent_df` visible to them.

    A row counts as `n_joined` if its parent is visible, `n_hidden` if its parent exists but is hidden, or `n_unmatched`
    if it has no parent. For the `n_hidden` rows, `n_hidden_parents` counts their parents and `hidden_total` sums their
    amounts. `join_key` must be unique in `parent_df`.
    """
    audience_cols = [AUDIENCE, "parent_audience"]
    members = access.members.join(
        parent_access.members.withColumnRenamed(*audience_cols), access.holder, "left"
    )
    per_parent = _aggregate_by_entity(df, access, join_key, amount_col)
    per_parent = lookup_join(
        per_parent,
        parent_df.select(join_key, F.lit(True).alias("exists")),
        [join_key],
        "left",
    )
    visible_parents = parent_access.visible(parent_df).select(
        join_key, F.col(AUDIENCE).alias(audience_cols[1]), F.lit(True).alias("seen")
    )
    with_parent_audience = lookup_join(
        per_parent, members.select(*audience_cols).distinct(), [AUDIENCE]
    )
    is_hidden = F.col("exists") & F.isnull("seen")
    gaps = (
        lookup_join(
            with_parent_audience, visible_parents, [join_key, audience_cols[1]], "left"
        )
        .groupBy(F.struct(*audience_cols).alias("pair"))
        .agg(
            F.sum(F.when(F.col("seen"), F.col("n_rows"))).alias("n_joined"),
            F.sum(F.when(is_hidden, F.col("n_rows"))).alias("n_hidden"),
            F.sum(F.when(F.isnull("exists"), F.col("n_rows"))).alias("n_unmatched"),
            F.count_if(is_hidden).alias("n_hidden_parents"),
            F.sum(F.when(is_hidden, F.col("total"))).alias("hidden_total"),
        )
    )
    member_audiences = members.select(
        access.holder, F.struct(*audience_cols).alias("pair")
    )
    return lookup_join(member_audiences, gaps, ["pair"], "left").drop("pair").fillna(0)


def estimate_visible_entities(
    df: DataFrame, access: TableAccess, entity_col: str, period: Column
) -> DataFrame:
    """Estimate distinct visible entities per principal and `period`. Rows with a null `period` cover all periods.

    Only bounded-size theta sketches are shuffled, and the overall estimate comes from their union.
    """
    entity_hash = F.when(F.col(entity_col).isNotNull(), F.xxhash64(entity_col))
    estimates = (
        access.visible(df)
        .groupBy(AUDIENCE, period.alias("period"))
        .agg(F.theta_sketch_agg(entity_hash, SKETCH_BITS).alias("sketch"))
        .groupingSets([[AUDIENCE, "period"], [AUDIENCE]], AUDIENCE, "period")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "est_entities"
            )
        )
    )
    return access.to_holders(estimates).select(access.holder, "period", "est_entities")


def policy_selectivity(
    df: DataFrame, policies: DataFrame, fraction: float = 1.0, seed: int = 0
) -> DataFrame:
    """Count the rows exposed by each policy on a table, extrapolating from a sample if `fraction` is below 1.

    Each row is checked only against policies indexed under its values, so a full count costs little more than the scan.
    """
    access = TableAccess(policies, df, holder="policy_name")
    sample = df if fraction >= 1 else df.sample(fraction=fraction, seed=seed)
    estimate = (
        F.rint(F.count("*") / min(fraction, 1.0)).cast("bigint").alias("est_rows")
    )
    counts = expand_to_holders(
        access, access.visible(sample).groupBy(AUDIENCE).agg(estimate)
    )
    return policies.select("policy_name", "usuario").join(counts, "policy_name")


def row_exposure(
    df: DataFrame, access: TableAccess, group_col: str, amount_col: str
) -> DataFrame:
    """Return the row count and `total` amount by `group_col` and viewer count, including rows with no viewers."""
    grouped = access.with_viewer_count(df).groupBy(group_col, "n_viewers")
    return grouped.agg(
        F.count("*").alias("n_rows"), sum_or_zero(amount_col).alias("total")
    )


def access_overlap(df: DataFrame, access: TableAccess) -> DataFrame:
    """Return shared and individual row counts and Jaccard similarity for principal pairs with overlapping access.

    The output is inherently pairwise, so pairs are generated as late as possible: rows with the same viewers are
    counted first, principals with the same filters stay grouped until the end, and pairs are summed map-side.
    """
    overlaps = materialize(_count_shared_rows(access.viewer_sets(df)))
    visible_counts = overlaps.filter("one = other")
    for side in ("one", "other"):
        overlaps = lookup_join(
            overlaps,
            visible_counts.select(side, F.col("n_shared").alias(f"n_{side}")),
            [side],
        )
    for side in ("one", "other"):
        overlaps = access.to_holders(
            overlaps.withColumnRenamed(side, AUDIENCE).hint("rebalance")
        )
        overlaps = overlaps.withColumn(
            side, F.struct(access.holder, F.col(f"n_{side}").alias("n"))
        ).drop(access.holder)
    a = F.least("one", "other")
    b = F.greatest("one", "other")
    return overlaps.filter(
        ~F.col("same_audience") | (F.col("one") < F.col("other"))
    ).select(
        a[access.holder].alias(f"{access.holder}_a"),
        b[access.holder].alias(f"{access.holder}_b"),
        "n_shared",
        a.n.alias("n_a"),
        b.n.alias("n_b"),
        (F.col("n_shared") / (a.n + b.n - F.col("n_shared"))).alias("jaccard"),
    )


def _count_shared_rows(viewer_sets: DataFrame) -> DataFrame:
    """Count shared rows per audience pair, with `one <= other`.

    Long viewer lists are split into blocks to distribute pair generation across tasks.
    """
    audiences = F.col("audiences")
    block_size = _AUDIENCES_PER_BLOCK
    max_start = F.greatest(F.size(audiences), F.lit(1))
    return (
        viewer_sets.withColumn(
            "i", F.explode(F.sequence(F.lit(1), max_start, F.lit(block_size)))
        )
        .withColumn("j", F.explode(F.sequence("i", max_start, F.lit(block_size))))
        .select(
            "n",
            F.slice(audiences, "i", block_size).alias("one"),
            F.slice(audiences, "j", block_size).alias("other"),
        )
        .hint("rebalance")
        .withColumn("one", F.explode("one"))
        .withColumn("other", F.explode("other"))
        .filter("one <= other")
        .groupBy("one", "other")
        .agg(F.sum("n").alias("n_shared"))
        .withColumn("same_audience", F.col("one") == F.col("other"))
    )


def access_impact(df: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows each principal would gain, lose and keep if the `after` grants replaced the `before` grants."""
    access = TableAccess.comparing(before, after, df)
    counts = (
        F.count_if(F.col("movement") == status).alias(f"n_{status}")
        for status in ("gained", "lost", "kept")
    )
    return expand_to_holders(
        access, access.movements(df).groupBy(AUDIENCE).agg(*counts)
    )


def entitlement_changes(
    df: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the rows each principal `gained` or `lost`. Only principals whose filter texts changed are evaluated."""
    old, new = (grants.select("usuario", "condiciones") for grants in (before, after))
    changed_grants = (
        old.distinct()
        .union(new.distinct())
        .groupBy("usuario", "condiciones")
        .count()
        .filter("count = 1")
    )
    changed_principals = materialize(changed_grants.select("usuario").distinct())
    old, new = (
        lookup_join(grants, changed_principals, ["usuario"], "left_semi")
        for grants in (old, new)
    )
    access = TableAccess.comparing(old, new, df)
    return access.to_holders(access.movements(df).filter(F.col("movement") != "kept"))
