"""Analyze which rows of a table each rule grants. `rules` is the output of `get_valid_rules`."""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.hashing import row_digest
from rowguard.functions.rule_text import and_conditions_parenthesized
from rowguard.operators.access import AUDIENCE, SLOTS, TableAccess
from rowguard.operators.entitlements import sum_or_zero
from rowguard.operators.joins import lookup_join, with_preceding_sum
from rowguard.session import Limit, materialize

_RULE_KEY = [AUDIENCE, "slot"]
_PATTERN_KEY = [AUDIENCE, "pattern"]


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rule texts per principal, adding a `slot` in sheet order, `first_rule_no` and a `copies` count."""
    deduped = rules.groupBy("usuario", F.col("rule_text").alias("condiciones"))
    deduped = deduped.agg(
        F.min("rule_no").alias("first_rule_no"), F.count("*").alias("copies")
    )
    return materialize(
        with_preceding_sum(deduped, "first_rule_no", F.lit(1), "slot", per=["usuario"])
    )


def _count_match_patterns(rows: DataFrame, access: TableAccess) -> DataFrame:
    """Count the rows (`n`) that match each combination of an audience's rules."""
    return (
        access.visible_by_slot(rows)
        .groupBy(AUDIENCE, SLOTS)
        .agg(F.count("*").alias("n"))
    )


def count_rule_hits(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows each rule grants (`n_rows`) and those that no other rule of its principal grants (`n_only`)."""
    rules = materialize(rules)
    distinct_rules = _deduplicate_rules(rules)
    access = TableAccess(distinct_rules, rows)
    hits = (
        _count_match_patterns(rows, access)
        .select(
            AUDIENCE,
            "n",
            F.when(F.size(SLOTS) == 1, F.col("n")).alias("alone"),
            F.explode(SLOTS).alias("slot"),
        )
        .groupBy(*_RULE_KEY)
        .agg(F.sum("n").alias("n_rows"), F.sum("alone").alias("alone"))
    )
    hits_by_text = distinct_rules.join(
        access.to_holders(hits), ["usuario", "slot"], "left"
    )
    n_only = F.when(F.col("copies") == 1, F.col("alone")).alias("n_only")
    return (
        lookup_join(
            rules.withColumnRenamed("rule_text", "condiciones"),
            hits_by_text,
            ["usuario", "condiciones"],
        )
        .select("rule_no", "usuario", "half_pair", "n_rows", n_only)
        .fillna(0, ["n_rows", "n_only"])
    )


def find_or_precedence_leaks(
    rows: DataFrame, rules: DataFrame, amount: str
) -> DataFrame:
    """Find rules where an unparenthesized OR bypasses the other conditions, with the leaked rows' count and sum."""
    candidates = materialize(
        rules.filter((F.size("atoms") > 1) & F.col("rule_text").rlike(r"(?i)\bOR\b"))
    )
    access = TableAccess.comparing(
        candidates.withColumn("condiciones", and_conditions_parenthesized("atoms")),
        candidates.withColumn("condiciones", F.col("rule_text")),
        rows,
        holder="rule_no",
    )
    leaks = (
        access.movements(rows)
        .filter(F.col("movement") == "gained")
        .groupBy(AUDIENCE)
        .agg(F.count("*").alias("n_leaked"), sum_or_zero(amount).alias("leaked_total"))
    )
    return candidates.select("rule_no", "usuario").join(
        access.to_holders(leaks), "rule_no"
    )


def compute_greedy_rule_cover(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a greedy set cover per principal: pick the rule that adds the most rows until no rule adds any.

    Rows are first aggregated by the combination of rules they match. Once every audience's combinations fit in a task,
    each cover is finished in one task. Until then, rules are picked in distributed iterations: a rule that outranks
    every rule it shares an uncovered row with is guaranteed to be picked with its current gain, so each iteration picks
    all such rules at once. Ordering the picks by gain, then by rule, gives exactly the sequential algorithm's result.
    """
    distinct_rules = _deduplicate_rules(rules)
    access = TableAccess(distinct_rules, rows)
    uncovered = materialize(
        _count_match_patterns(rows, access)
        .withColumn("pattern", row_digest(SLOTS))
        .select(*_PATTERN_KEY, "n", F.explode(SLOTS).alias("slot"))
    )
    picks = []
    exceeds_limit = F.col("count") > Limit.PATTERNS_PER_TASK.of(rows.sparkSession)
    while not uncovered.groupBy(AUDIENCE).count().filter(exceeds_limit).isEmpty():
        picks.append(materialize(_find_dominant_rules(uncovered)))
        covered = lookup_join(uncovered, picks[-1], _RULE_KEY, "left_semi").select(
            *_PATTERN_KEY
        )
        uncovered = materialize(uncovered.join(covered, _PATTERN_KEY, "left_anti"))
    pick_schema = f"{AUDIENCE} BIGINT, slot BIGINT, n_added BIGINT"
    picks.append(
        materialize(
            uncovered.groupBy(AUDIENCE).applyInArrow(
                _compute_sequential_cover, pick_schema
            )
        )
    )
    all_picks = reduce(DataFrame.union, picks).withColumn(
        "turn", F.struct(-F.col("n_added"), "slot")
    )
    ranked_picks = access.to_holders(
        with_preceding_sum(all_picks, "turn", F.lit(1), "n_earlier", per=[AUDIENCE])
    )
    pick_no = (F.col("n_earlier") + 1).cast("int").alias("pick_no")
    rule_no = F.col("first_rule_no").alias("rule_no")
    return ranked_picks.join(distinct_rules, ["usuario", "slot"]).select(
        "usuario", pick_no, rule_no, "n_added"
    )


def _compute_sequential_cover(patterns: pa.Table) -> pa.Table:
    """Compute one audience's lazy greedy cover. Gains never increase, so only the top heap entry is recomputed."""
    uncovered_counts = {}
    patterns_by_slot = defaultdict(list)
    for pattern, n_rows, slot in zip(
        *(patterns[name].to_pylist() for name in ("pattern", "n", "slot"))
    ):
        uncovered_counts[pattern] = n_rows
        patterns_by_slot[slot].append(pattern)

    def get_priority(slot: int) -> tuple[int, int]:
        return (
            -sum(uncovered_counts[pattern] for pattern in patterns_by_slot[slot]),
            slot,
        )

    heap = sorted(map(get_priority, patterns_by_slot))
    picks = []
    while heap and heap[0][0]:
        if (priority := get_priority(heap[0][1])) != heap[0]:
            heapq.heapreplace(heap, priority)
            continue
        negated_gain, slot = heapq.heappop(heap)
        picks.append(
            {
                AUDIENCE: patterns[AUDIENCE][0].as_py(),
                "slot": slot,
                "n_added": -negated_gain,
            }
        )
        uncovered_counts.update(dict.fromkeys(patterns_by_slot[slot], 0))
    return pa.Table.from_pylist(picks)


def _find_dominant_rules(uncovered: DataFrame) -> DataFrame:
    """Return the rules that rank first for every uncovered row they grant, with their gain as `n_added`."""
    gains = uncovered.groupBy(*_RULE_KEY).agg(F.sum("n").alias("n_added"))
    return (
        lookup_join(uncovered, gains, _RULE_KEY)
        .groupBy(*_PATTERN_KEY, "n")
        .agg(F.min(F.struct(-F.col("n_added"), "slot", "n_added")).alias("best"))
        .groupBy(AUDIENCE, "best.slot", "best.n_added")
        .agg(F.sum("n").alias("n_won"))
        .filter("n_won = n_added")
        .drop("n_won")
    )
