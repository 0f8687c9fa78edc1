"""Determine whether each logged edit widened or narrowed access, without reading the table's data.

The filters before and after an edit are exploded into one row per clause. Only a clause missing from the other filter
can change access. If it restricts the edit's highest-cardinality column to a value, only clauses that allow that value
can cover it. Likewise, a range or prefix can only be covered by clauses that overlap it. Joins therefore split an edit
into many small, independent containment checks, one per changed value and cell of neighbouring ranges.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.clauses import Test
from rowguard.functions.containment import (
    DAY,
    INSTANT,
    INTEGER_TYPES,
    PREFIX_PATTERN,
    allows_more,
)
from rowguard.functions.hashing import row_digest
from rowguard.operators.filter_index import split_clauses, explode_once
from rowguard.operators.history import policy_edits
from rowguard.operators.joins import lookup_join, with_preceding_sum
from rowguard.operators.predicates import literal_text
from rowguard.operators.validate import TYPE_NAMES, find_invalid_filters
from rowguard.schemas import GRANT_KEY, TABLE_KEY
from rowguard.session import materialize, repartition_if_small

_SIDES = {"before": "condiciones_before", "after": "condiciones_after"}
_QUESTION = ["pair", "is_after", "value", "first"]
_FROM = (">", ">=", "LIKE", "IN")
_UP_TO = ("<", "<=", "LIKE", "IN")
# Affects only the size of each containment check, not its result.
_ENDS_PER_CELL = 128


def policy_containment(audit: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each edit with `gains`, `loses` and a `verdict`: `widened`, `narrowed`, `kept`, `shifted` or `unknown`.

    `gains` is true if some possible row is allowed only after the edit, and `loses` if one was allowed only before it.
    Each is null when the result depends on a function, a subquery or a column that no longer exists. An invalid
    filter allows no rows.
    """
    gains, loses = F.col("gains"), F.col("loses")
    verdict = (
        F.when(gains & loses, "shifted")
        .when(gains & ~loses, "widened")
        .when(~gains & loses, "narrowed")
        .when(~gains & ~loses, "kept")
        .otherwise("unknown")
    )
    edits = materialize(policy_edits(audit))
    invalid = find_invalid_filters(
        edits.withColumn("condiciones", F.explode(F.array(*_SIDES.values()))), tables
    )
    edits = repartition_if_small(edits)
    for side, filter_col in _SIDES.items():
        edits = lookup_join(
            edits,
            invalid.withColumnRenamed("condiciones", filter_col),
            [*TABLE_KEY, filter_col],
            "left",
        )
        edits = edits.withColumn(
            side, F.nvl2("faulty_part", F.lit("FALSE"), filter_col)
        ).drop("faulty_part")
    compared = compare_filters(lookup_join(edits, tables, TABLE_KEY, "left"))
    return compared.select(
        "batch_id", *GRANT_KEY, *_SIDES.values(), gains, loses, verdict.alias("verdict")
    )


def compare_filters(edits: DataFrame) -> DataFrame:
    """Add `gains` and `loses` to rows with two valid filters, `before` and `after`, and their `table_columns`."""
    edits = materialize(
        edits.withColumns(
            {
                "pair": row_digest("before", "after", "table_columns"),
                "types": _column_types(),
            }
        )
    )
    pairs = edits.select("pair", "before", "after", "types").dropDuplicates(["pair"])
    sides = pairs.select(
        "pair", "types", F.stack(F.lit(2), F.lit(False), "before", F.lit(True), "after")
    )
    clauses = explode_once(
        sides.toDF("pair", "types", "is_after", "text"), split_clauses("text"), "clause"
    )
    clauses = materialize(
        clauses.select("pair", "is_after", "clause", _equalities().alias("equalities"))
    )

    types = pairs.select("pair", "types")
    with_bounds = (
        lookup_join(_explode_by_key_value(clauses), types, ["pair"])
        .withColumn("bounds", _bounds())
        .drop("types")
    )
    checks = lookup_join(
        _containment_candidates(
            materialize(_with_cell_range(materialize(with_bounds)))
        ),
        types,
        ["pair"],
    )
    check_results = checks.withColumn("answer", _answer("mine", "theirs", "types"))

    def any_allows_more(on_side: Column) -> Column:
        any_true = F.bool_or(on_side & F.col("answer").eqNullSafe(True))
        return F.when(any_true | ~F.bool_or(on_side & F.isnull("answer")), any_true)

    outcomes = F.struct(
        any_allows_more(F.col("is_after")).alias("gains"),
        any_allows_more(~F.col("is_after")).alias("loses"),
    )
    with_outcomes = lookup_join(
        edits,
        check_results.groupBy("pair").agg(outcomes.alias("outcome")),
        ["pair"],
        "left",
    )
    outcome_cols = {
        name: F.nvl2("outcome", F.col("outcome")[name], F.lit(False))
        for name in ("gains", "loses")
    }
    return with_outcomes.withColumns(outcome_cols).drop("pair", "types", "outcome")


def _column_types() -> Column:
    """Normalize each entry of `table_columns` to a lowercase `name` and an uppercase Spark SQL `type`."""
    type_map = F.create_map(
        *(F.lit(name) for pair in TYPE_NAMES.items() for name in pair)
    )

    def normalize_column(column: Column) -> Column:
        sql_type = F.coalesce(
            F.try_element_at(type_map, F.upper(column.data_type)),
            F.upper(column.data_type),
        )
        return F.struct(
            F.lower(column.column_name).alias("name"), sql_type.alias("type")
        )

    return F.coalesce(F.transform("table_columns", normalize_column), F.array())


def _equalities() -> Column:
    """Return a clause's required IN predicates on string or integer columns."""

    def is_required_in_list(pred: Column) -> Column:
        def matches_operand(column: Column) -> Column:
            kind = F.when(column["type"] == "STRING", "text").when(
                column["type"].isin(INTEGER_TYPES), "integer"
            )
            return (column["name"] == pred.operand) & (kind == pred.kind)

        return (
            (pred.op == "IN")
            & (F.size(pred.skips) == 0)
            & F.exists("types", matches_operand)
        )

    return F.filter("clause", is_required_in_list)


def _explode_by_key_value(clauses: DataFrame) -> DataFrame:
    """Explode each distinct clause into one row per `value` it allows in its filter pair's key column.

    Each output clause is restricted to that value, and `sides` records which filters contain it.
    """
    in_values = clauses.select("pair", F.inline("equalities")).withColumn(
        "one", F.explode("literals")
    )
    cardinalities = in_values.groupBy("pair", "operand").agg(
        F.countDistinct("one").alias("n_values")
    )
    keys = cardinalities.groupBy("pair").agg(
        F.max(F.struct("n_values", "operand"))["operand"].alias("key")
    )
    key_pred = F.col("on_key")
    literal = F.col("literal")
    narrowed = F.array_prepend(
        F.array_remove("clause", key_pred),
        key_pred.withField("literals", F.array(literal)),
    )
    value = F.when(
        key_pred.kind == "integer", literal.try_cast("bigint").cast("string")
    ).otherwise(literal_text(literal))
    return (
        lookup_join(clauses, keys, ["pair"], "left")
        .withColumn(
            "on_key",
            F.get(F.filter("equalities", lambda pred: pred.operand == F.col("key")), 0),
        )
        .withColumn("literal", F.explode_outer(key_pred.literals))
        .groupBy(
            "pair",
            value.alias("value"),
            F.nvl2(key_pred, narrowed, F.col("clause")).alias("clause"),
        )
        .agg(F.collect_set("is_after").alias("sides"))
    )


def _bounds() -> Column:
    """Return `low` and `high` for each predicate that bounds a column, treated as inclusive and null if unbounded."""

    def extract_bounds(pred: Column) -> Column:
        sql_type = F.get(
            F.filter("types", lambda column: column["name"] == pred.operand), 0
        )["type"]
        is_number = sql_type.isin(INTEGER_TYPES) & (pred.kind == "integer")
        is_number |= (sql_type == "DOUBLE") & pred.kind.isin("integer", "decimal")
        is_text = (sql_type == "STRING") & (pred.kind == "text")

        def make_sort_key(
            number: Column | float = 0.0, text: Column | str = ""
        ) -> Column:
            return F.struct(F.lit(number).alias("number"), F.lit(text).alias("text"))

        def parse_sort_key(text: Column) -> Column:
            timestamp = text.try_cast("timestamp_ntz").cast("string")
            is_temporal = (sql_type == "DATE") & text.rlike(rf"\A{DAY.pattern}\z")
            is_temporal |= sql_type.isin("TIMESTAMP", "TIMESTAMP_NTZ") & text.rlike(
                rf"\A{INSTANT.pattern}\z"
            )
            return (
                F.when(is_number, make_sort_key(number=text.try_cast("double")))
                .when(is_text, make_sort_key(text=text))
                .when(
                    is_temporal & (pred.kind == "text") & timestamp.isNotNull(),
                    make_sort_key(text=timestamp),
                )
            )

        pattern = literal_text(F.get(pred.literals, 0))
        stem = F.left(pattern, F.length(pattern) - 2)
        last_char_code = F.ascii(F.substring(pattern, -2, 1))
        prefix_bounds = F.array(
            *(
                make_sort_key(text=F.concat(stem, F.char(last_char_code + offset)))
                for offset in (0, 1)
            )
        )
        values = F.when(
            pred.op != "LIKE",
            F.transform(
                pred.literals, lambda literal: parse_sort_key(literal_text(literal))
            ),
        )
        values = values.when(
            is_text & pattern.rlike(rf"\A{PREFIX_PATTERN.pattern}\z"), prefix_bounds
        )
        is_known = F.forall(values, lambda value: value.isNotNull())
        return F.struct(
            pred.operand.alias("operand"),
            (is_known & (pred.op != "IN")).alias("is_range"),
            F.when(is_known & pred.op.isin(*_FROM), F.array_min(values)).alias("low"),
            F.when(is_known & pred.op.isin(*_UP_TO), F.array_max(values)).alias("high"),
        )

    return F.transform(
        F.filter(
            "clause",
            lambda pred: pred.op.isin(*_FROM, *_UP_TO) & (F.size(pred.skips) == 0),
        ),
        extract_bounds,
    )


def _with_cell_range(clauses: DataFrame) -> DataFrame:
    """Add the `first` and `last` cell each clause spans on the column where its filter pair has the most ranges.

    A cell groups consecutive sorted endpoints of that column, so clauses that share no cell cannot match the same row.
    """
    ranges = clauses.select("pair", F.inline("bounds")).filter("is_range").distinct()
    range_counts = ranges.groupBy("pair", "operand").agg(F.count("*").alias("n_ranges"))
    axes = range_counts.groupBy("pair").agg(
        F.max(F.struct("n_ranges", "operand"))["operand"].alias("axis")
    )
    axis_bounds = F.filter("bounds", lambda bound: bound.operand == F.col("axis"))
    tightest_bounds = {
        "low": F.array_max(axis_bounds.low),
        "high": F.array_min(axis_bounds.high),
    }
    bounded = materialize(
        lookup_join(clauses, axes, ["pair"], "left")
        .withColumns(tightest_bounds)
        .drop("bounds", "axis")
    )

    endpoints = (
        bounded.select("pair", F.explode(F.array("low", "high")).alias("end"))
        .filter(F.isnotnull("end"))
        .distinct()
    )
    ranked = with_preceding_sum(endpoints, "end", F.lit(1), "n_lower", ["pair"])
    cells = ranked.select(
        "pair", "end", F.expr(f"n_lower DIV {_ENDS_PER_CELL} AS cell")
    )
    for bound_col, cell_col in (("low", "first"), ("high", "last")):
        bounded = lookup_join(
            bounded,
            cells.toDF("pair", bound_col, cell_col),
            ["pair", bound_col],
            "left",
        )
    bounded = lookup_join(
        bounded, cells.groupBy("pair").agg(F.max("cell").alias("top")), ["pair"], "left"
    )
    first = F.coalesce("first", F.lit(0))
    last = F.greatest(first, F.coalesce("last", "top"))
    return bounded.select(
        "pair", "value", "clause", "sides", first.alias("first"), last.alias("last")
    )


def _containment_candidates(clauses: DataFrame) -> DataFrame:
    """Build one containment check per side, value and cell.

    `mine` holds the clauses unique to that side, and `theirs` holds the other side's clauses that might cover them.
    """
    changed = clauses.filter(F.size("sides") == 1).withColumn(
        "is_after", F.col("sides")[0]
    )
    checks = changed.groupBy(*_QUESTION).agg(
        F.collect_list("clause").alias("mine"), F.max("last").alias("last")
    )
    cell = F.explode(F.sequence("first", "last")).alias("cell")
    other_side = clauses.withColumn("side", F.explode("sides")).withColumn(
        "is_after", ~F.col("side")
    )
    other_side = other_side.select(
        "pair", "is_after", "value", "clause", F.col("first").alias("their_first"), cell
    )
    check_keys = checks.select(*_QUESTION, cell)
    is_wildcard = F.isnull("value")
    join_keys = ["pair", "is_after", "cell"]
    candidates = (
        check_keys.join(other_side, [*join_keys, "value"])
        .unionByName(
            check_keys.filter(~is_wildcard).join(
                other_side.filter(is_wildcard).drop("value"), join_keys
            )
        )
        .unionByName(
            check_keys.filter(is_wildcard).join(other_side.drop("value"), join_keys)
        )
        .filter(F.col("cell") == F.greatest("first", "their_first"))
    )
    grouped = candidates.unionByName(checks, allowMissingColumns=True).groupBy(
        *_QUESTION
    )
    return grouped.agg(
        F.first("mine", ignorenulls=True).alias("mine"),
        F.collect_list("clause").alias("theirs"),
    )


def _answer(mine: str, theirs: str, types: str) -> Column:
    def to_clauses(raw_clauses: list[list[dict]]) -> list[list[Test]]:
        fields = ([pred.values() for pred in clause] for clause in raw_clauses)
        return [
            [
                Test(*shape, tuple(literals), tuple(skips))
                for *shape, literals, skips in clause_fields
            ]
            for clause_fields in fields
        ]

    def check_containment(*columns):
        results = (
            allows_more(
                to_clauses(changed),
                to_clauses(candidates),
                {column["name"]: column["type"] for column in schema},
            )
            for changed, candidates, schema in (
                [scalar.as_py() for scalar in row] for row in zip(*columns)
            )
        )
        return pa.array(results, pa.bool_())

    return F.arrow_udf(check_containment, "boolean")(mine, theirs, types)
