"""Find principals with access to nearly the same tables, using an exact set-similarity join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.hashing import group_digest, row_digest
from rowguard.operators.joins import lookup_join
from rowguard.schemas import TABLE_KEY
from rowguard.session import materialize

_PERCENTILE_ACCURACY = 1000


def find_similar_principals(
    catalog: DataFrame, threshold: Fraction = Fraction(4, 5), min_tables: int = 3
) -> DataFrame:
    """Return every pair of principals whose table sets have a Jaccard similarity of at least `threshold`.

    Identical sets are deduplicated first. Two sets that meet the threshold must share one of their rarest
    few tables (prefix filtering; Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007), so only those
    tables are joined, and a table that nearly everyone can access generates no candidate pairs.
    """
    user_tables = catalog.select(
        "usuario", row_digest(*TABLE_KEY).alias("item")
    ).distinct()
    user_sets = materialize(
        user_tables.groupBy("usuario")
        .agg(group_digest("item").alias("set_id"), F.count("*").alias("size"))
        .filter(F.col("size") >= min_tables)
    )
    items = materialize(
        lookup_join(user_tables, user_sets, ["usuario"]).drop("usuario").distinct()
    )
    pairs = _find_similar_sets(items, threshold)
    for side in ("one", "other"):
        principals = user_sets.select(
            F.col("set_id").alias(side), F.col("usuario").alias(f"{side}_user")
        )
        pairs = lookup_join(pairs.hint("rebalance"), principals, [side])
    return pairs.filter("one <> other OR one_user < other_user").select(
        F.least("one_user", "other_user").alias("usuario_a"),
        F.greatest("one_user", "other_user").alias("usuario_b"),
        "n_shared",
        (F.col("n_shared") / F.col("n_either")).alias("jaccard"),
    )


def _find_similar_sets(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets (`one <= other`) that meet the threshold, including self-pairs."""

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "item", F.col("set_id").alias(side), F.col("size").alias(f"{side}_size")
        )

    def meets_threshold(numerator, denominator):
        return numerator * threshold.denominator >= denominator * threshold.numerator

    prefixes = _select_rarest_items(items, 1 - threshold)
    size_cols = ["one_size", "other_size"]
    candidates = (
        lookup_join(
            alias_side(prefixes, "one"), alias_side(prefixes, "other"), ["item"]
        )
        .filter(
            (F.col("one") <= F.col("other"))
            & meets_threshold(F.least(*size_cols), F.greatest(*size_cols))
        )
        .select("one", "other")
        .distinct()
    )
    candidate_items = lookup_join(candidates, alias_side(items, "one"), ["one"])
    return (
        lookup_join(candidate_items, alias_side(items, "other"), ["other", "item"])
        .groupBy("one", "other", *size_cols)
        .agg(F.count("*").alias("n_shared"))
        .withColumn("n_either", F.expr("one_size + other_size - n_shared"))
        .filter(meets_threshold(F.col("n_shared"), F.col("n_either")))
    )


def _select_rarest_items(items: DataFrame, fraction: Fraction) -> DataFrame:
    """Select at least the `floor(fraction * size) + 1` rarest items of each set, using one global ordering.

    The cutoff is an approximate percentile padded past its error bound, to avoid sorting a very large set in one task.
    """
    tie_break = F.pmod(F.xxhash64("item"), F.lit(1 << 20)) / (1 << 20)
    ranked = lookup_join(
        items,
        items.groupBy("item").agg((F.count("*") + tie_break).alias("rank")),
        ["item"],
    )
    percentile = min(1.0, float(fraction) + 2 / _PERCENTILE_ACCURACY)
    cutoffs = ranked.groupBy("set_id").agg(
        F.percentile_approx("rank", percentile, _PERCENTILE_ACCURACY).alias("cut")
    )
    return lookup_join(ranked, cutoffs, ["set_id"]).filter("rank <= cut")
