"""Evaluate any number of row filters in a single pass over a table.

Evaluating every filter on every row costs rows x filters, and both grow with the organization. However, most filters
restrict a column to a few values, as in `branch IN (...) AND amount_cents > 500`. Executors therefore split filters
into clauses, each clause is indexed by the values of its most selective equality predicate, and rows are *joined* to
the clauses on those values. A range or prefix is treated as an equality on the buckets it covers. A clause's residual
predicates are evaluated by a single expression that reads its literals from the joined data. Only clauses with no
indexable predicate are evaluated on every row.

The query plan contains only the distinct predicate templates, plus a few validated filters that are cheaper to
inline. The table is not shuffled as long as the clauses fit in a broadcast.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowguard.functions.clauses import (
    FAIL,
    NEVER,
    VERBATIM,
    may_hold_subquery,
    split_filter,
)
from rowguard.operators.clause_keys import NO_KEY, index_by_range, key_shape
from rowguard.operators.joins import lookup_join
from rowguard.operators.lookup_values import count_lookups, inline_lookup_values
from rowguard.operators.predicates import (
    Comparison,
    PredicateTemplate,
    literal_text,
    resolve_templates,
)
from rowguard.session import (
    Limit,
    empty_frame,
    materialize,
    materialize_with_total,
    repartition_if_small,
)

MATCHES = "_matches"

_TEST_TYPE = "STRUCT<operand: STRING, op: STRING, kind: STRING, literals: ARRAY<STRING>, skips: ARRAY<INT>>"
# Valid template ids (the `shape` field) start at 1.
_INVALID = 0
# Overhead for offsets, padding and null bits, used to estimate the broadcast size of clauses.
_BYTES_PER_TEST = 96
_BYTES_PER_LITERAL = 16


@dataclass(frozen=True)
class _Lookup:
    """A lookup table of clauses indexed by one join key expression, with their residual comparisons."""

    key: Column
    clauses: DataFrame
    n_bytes: int
    comparisons: dict[int, Comparison]
    has_skips: bool
    key_type: str | None

    def tag(self, df: DataFrame, output_col: str) -> DataFrame:
        # Spark does not allow subqueries inside a lambda, so those predicates are precomputed as columns.
        subquery_cols, template_sql = {}, []
        for template_id, comparison in self.comparisons.items():
            sql = comparison.sql_reading(
                f"_test.{_literal_field(comparison.value_type)}"
            )
            if comparison.op == VERBATIM and may_hold_subquery(comparison.left):
                subquery_cols[f"_test_{template_id}"], sql = (
                    F.expr(sql),
                    f"_test_{template_id}",
                )
            template_sql.append((template_id, sql))
        predicate_sql = _dispatch_by_shape(template_sql) if template_sql else "TRUE"
        clause_sql = f"forall(_clause.tests, _test -> {predicate_sql})"
        if self.has_skips:
            skip_sql = f"IF({predicate_sql}, coalesce(get(_test.skips, 0), 0), coalesce(get(_test.skips, 1), {FAIL}))"
            clause_sql = f"aggregate(_clause.tests, 0, (_skip, _test) -> IF(_skip = 0, {skip_sql}, _skip - 1)) = 0"
        matched_ids = F.expr(f"filter(_clauses, _clause -> {clause_sql}).filter_id")
        return (
            lookup_join(
                df.withColumns({"_key": self.key, **subquery_cols}),
                self.clauses,
                ["_key"],
                "left",
                self.n_bytes,
            )
            .withColumn(
                output_col, F.coalesce(F.concat("_certain", matched_ids), F.array())
            )
            .drop("_key", "_certain", "_clauses", *subquery_cols)
        )

    def implied(self) -> Column:
        """Return a predicate that all matching rows satisfy, simple enough to push down for data skipping."""
        if self.key_type is None:
            return F.lit(True)
        bounds = self.clauses.agg(
            F.min("_key").cast("string"), F.max("_key").cast("string")
        ).first()
        return self.key.between(*(F.lit(bound).cast(self.key_type) for bound in bounds))


def _dispatch_by_shape(branches: list[tuple[int, str]]) -> str:
    """Build SQL that selects the predicate for `_test.shape` by binary search over the sorted template ids."""
    if len(branches) == 1:
        return branches[0][1]
    mid = len(branches) // 2
    return f"IF(_test.shape < {branches[mid][0]}, {_dispatch_by_shape(branches[:mid])}, {_dispatch_by_shape(branches[mid:])})"


@dataclass(frozen=True)
class FilterIndex:
    """Compiled filters for one table, applicable to batch or streaming DataFrames."""

    _written_in: dict[int, list[str]] = field(default_factory=dict)
    _lookups: list[_Lookup] = field(default_factory=list)

    @classmethod
    def build(cls, filters: DataFrame, df: DataFrame) -> FilterIndex:
        """Index `filters`, given as `filter_id BIGINT, condiciones STRING`, for tables with the columns of `rows`.

        Filters that share an id are alternatives. A filter that is invalid over those columns matches nothing.
        """
        schema_df = empty_frame(df.sparkSession, df.schema)
        filters = filters.dropna(subset=["condiciones"])
        collected = _collect_if_small(filters)
        inlined = None if collected is None else _inline_filters(collected, schema_df)
        return cls(*_index(filters, schema_df)) if inlined is None else cls(inlined)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add a `MATCHES` column with the distinct ids of matching filters. No rows are dropped or duplicated."""
        df = repartition_if_small(df) if self._lookups else df
        match_cols = [f"_found_{i}" for i in range(len(self._lookups))]
        for lookup, name in zip(self._lookups, match_cols):
            df = lookup.tag(df, name)
        inline_sql = [
            f"IF({' OR '.join(clauses)}, {filter_id}L, NULL)"
            for filter_id, clauses in self._written_in.items()
        ]
        all_matches = F.concat(
            F.expr(f"CAST(array({', '.join(inline_sql)}) AS ARRAY<BIGINT>)"),
            *match_cols,
        )
        return df.withColumn(
            MATCHES, F.array_except(all_matches, F.array(F.lit(None).cast("bigint")))
        ).drop(*match_cols)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows matching any filter. Inlined filters are pushed down in full, indexed ones as key ranges."""
        inline_condition = F.expr(
            " OR ".join(sum(self._written_in.values(), [])) or "FALSE"
        )
        df = df.filter(
            reduce(
                or_, (lookup.implied() for lookup in self._lookups), inline_condition
            )
        )
        return (
            self.tag(df).filter(F.size(MATCHES) > 0).drop(MATCHES)
            if self._lookups
            else df
        )


def explode_once(df: DataFrame, array_col: Column | str, output_col: str) -> DataFrame:
    """Explode an array, evaluating it once. Plain `explode` adds an emptiness check that recomputes the array."""
    return df.withColumn(output_col, F.explode_outer(array_col)).filter(
        F.col(output_col).isNotNull()
    )


def _collect_if_small(filters: DataFrame) -> list[Row] | None:
    max_filters, max_chars = (
        limit.of(filters.sparkSession)
        for limit in (Limit.INLINE_FILTERS, Limit.INLINE_CHARS)
    )
    length = F.length("condiciones")
    short_text = F.when(length <= max_chars, F.col("condiciones"))
    rows = filters.select(
        "filter_id", short_text.alias("text"), length.alias("length")
    ).take(max_filters + 1)
    return (
        rows
        if len(rows) <= max_filters and sum(row.length for row in rows) <= max_chars
        else None
    )


def _inline_filters(
    filters: list[Row], schema_df: DataFrame
) -> dict[int, list[str]] | None:
    """Render each valid filter's clauses as SQL, or return None if any clause is not a simple conjunction."""
    parsed = [
        (filter_id, split_filter(text)) for filter_id, text, _ in sorted(set(filters))
    ]
    predicates = [
        predicate for _, clauses in parsed for clause in clauses for predicate in clause
    ]
    if any(predicate.skips for predicate in predicates):
        return None
    resolved = resolve_templates(
        schema_df, (PredicateTemplate(*predicate[:3]) for predicate in predicates)
    )
    inlined = defaultdict(list)
    for filter_id, clauses in parsed:
        if all(predicate[:3] in resolved for clause in clauses for predicate in clause):
            inlined[filter_id] += [
                " AND ".join(resolved[p[:3]].sql(p.literals) for p in clause)
                for clause in clauses
            ]
    return dict(inlined)


def _index(
    filters: DataFrame, schema_df: DataFrame
) -> tuple[dict[int, list[str]], list[_Lookup]]:
    spark = filters.sparkSession
    parsed = _rewrite_filters(filters, schema_df)
    templates = _valid_shapes(parsed, schema_df)
    comparisons = dict(enumerate(templates.values(), 1))
    clauses = _numbered_clauses(parsed, list(templates)).withColumn(
        "key_shape", key_shape(comparisons)
    )
    entries = _build_index_entries(clauses, comparisons)

    inline_groups, lookups = [], []
    for group in _group_sizes(entries):
        key = comparisons.get(group.key_shape)
        in_group = F.col("key_shape") == group.key_shape
        is_small = group.n_entries <= Limit.INLINE_FILTERS.of(
            spark
        ) and group.n_bytes <= Limit.INLINE_CHARS.of(spark)
        if is_small and not group.has_skips:
            inline_groups.append(group.key_shape)
        elif group.key_shape == NO_KEY:
            lookups += _lookups(
                entries.filter(in_group).withColumn("_key", F.lit(0)),
                F.lit(0),
                group,
                comparisons,
            )
        elif key.is_key:
            indexed = entries.filter(in_group).withColumn(
                "_key", literal_text(F.col("_key")).try_cast(key.value_type)
            )
            lookups += _lookups(
                indexed, F.expr(key.left), group, comparisons, key.value_type
            )
        else:
            indexed, bucket_by_width = index_by_range(
                clauses.filter(in_group), key.axis, comparisons
            )
            for width_group in _group_sizes(indexed, "width"):
                width_entries = indexed.filter(F.col("width") == width_group.width)
                lookups += _lookups(
                    width_entries,
                    bucket_by_width[width_group.width],
                    width_group,
                    comparisons,
                )
    inlined = defaultdict(list)
    for clause in (
        sorted(clauses.filter(F.col("key_shape").isin(inline_groups)).collect())
        if inline_groups
        else []
    ):
        inlined[clause.filter_id].append(
            " AND ".join(comparisons[p.shape].sql(p.literals) for p in clause.tests)
        )

    # The broadcast limit applies to all lookups combined, so use cumulative sizes, smallest first.
    lookups.sort(key=lambda lookup: lookup.n_bytes)
    cumulative_bytes = accumulate(lookup.n_bytes for lookup in lookups)
    return dict(inlined), [
        replace(lookup, n_bytes=total)
        for lookup, total in zip(lookups, cumulative_bytes)
    ]


def split_clauses(text: Column | str) -> Column:
    """Apply `split_filter` to a column using an Arrow UDF."""
    clauses_type = DataType.fromDDL(f"ARRAY<ARRAY<{_TEST_TYPE}>>")
    arrow_type = to_arrow_type(clauses_type)
    return F.arrow_udf(
        lambda texts: pa.array(map(split_filter, texts.to_pylist()), arrow_type),
        clauses_type,
    )(text)


def _rewrite_filters(filters: DataFrame, schema_df: DataFrame) -> DataFrame:
    """Parse filters into `clauses`, inlining lookup subquery results if there are too many subqueries for the plan."""
    with_clauses = filters.withColumn("clauses", split_clauses("condiciones"))
    parsed, n_lookups = materialize_with_total(
        with_clauses, count_lookups("condiciones")
    )
    if n_lookups <= Limit.INLINE_FILTERS.of(filters.sparkSession):
        return parsed
    inlined = inline_lookup_values(parsed.drop("clauses"), schema_df.sparkSession)
    return materialize(inlined.withColumn("clauses", split_clauses("condiciones")))


def _valid_shapes(
    parsed: DataFrame, schema_df: DataFrame
) -> dict[PredicateTemplate, Comparison]:
    """Resolve the valid predicate templates, ordered by descending cardinality of their literals."""
    predicates = parsed.select(F.inline(F.flatten("clauses")))
    cardinality = {
        PredicateTemplate(*row[:3]): row[3]
        for row in predicates.groupBy(*PredicateTemplate._fields)
        .agg(F.countDistinct("literals"))
        .collect()
    }
    return resolve_templates(
        schema_df,
        sorted(cardinality, key=lambda template: (-cardinality[template], template)),
    )


def _numbered_clauses(
    parsed: DataFrame, templates: list[PredicateTemplate]
) -> DataFrame:
    """Return `filter_id` and `tests` (encoded by template id) per clause, dropping invalid filters and false clauses."""
    template_keys = F.lit([" ".join(template) for template in templates]).cast(
        "array<string>"
    )

    def encode_predicate(predicate: Column) -> Column:
        template_id = F.array_position(
            template_keys,
            F.concat_ws(" ", *(predicate[name] for name in PredicateTemplate._fields)),
        )
        return F.struct(
            template_id.cast("int").alias("shape"),
            predicate.literals.alias("literals"),
            predicate.skips.alias("skips"),
        )

    def can_match(clause: Column) -> Column:
        always_false_ids = [
            template_id
            for template_id, template in enumerate(templates, 1)
            if template == NEVER[:3]
        ]
        return ~F.exists(
            clause, lambda p: p.shape.isin(always_false_ids) & (F.size(p.skips) == 0)
        )

    return (
        parsed.withColumn(
            "clauses",
            F.transform(
                "clauses", lambda clause: F.transform(clause, encode_predicate)
            ),
        )
        .filter(~F.array_contains(F.flatten("clauses")["shape"], _INVALID))
        .select("filter_id", F.explode(F.filter("clauses", can_match)).alias("tests"))
    )


def _build_index_entries(
    clauses: DataFrame, comparisons: dict[int, Comparison]
) -> DataFrame:
    """Return one row per literal (`_key`) of each clause's key equality, with the residual predicates in `tests`.

    A clause without an equality key produces a single row with all its predicates.
    """
    has_equality_key = F.col("key_shape").isin(
        [
            template_id
            for template_id, comparison in comparisons.items()
            if comparison.is_key
        ]
    )
    required_ids = F.transform("tests", lambda p: F.when(F.size(p.skips) == 0, p.shape))
    key_index = F.when(
        has_equality_key,
        F.array_position(required_ids, F.col("key_shape")).cast("int") - 1,
    ).otherwise(-1)
    return clauses.withColumn("key_at", key_index).select(
        "filter_id",
        "key_shape",
        F.explode_outer(
            F.array_distinct(F.get("tests", F.col("key_at"))["literals"])
        ).alias("_key"),
        F.filter("tests", lambda _, i: i != F.col("key_at")).alias("tests"),
    )


def _group_sizes(entries: DataFrame, group_col: str = "key_shape") -> list[Row]:
    """Collect each group's entry count, estimated bytes, maximum entries per key and residual template ids."""
    literals = F.array_append(
        F.flatten(F.col("tests.literals")), F.col("_key").cast("string")
    )
    overhead = _BYTES_PER_LITERAL * F.size(literals) + _BYTES_PER_TEST * (
        F.size("tests") + 1
    )
    entry_stats = {
        "n_bytes": F.octet_length(F.array_join(literals, "")) + overhead,
        "shapes": F.col("tests.shape"),
        "has_skips": F.size(F.flatten("tests.skips")) > 0,
    }
    aggregations = [
        F.sum("n_bytes").alias("n_bytes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("shapes")))).alias(
            "shapes"
        ),
        F.bool_or("has_skips").alias("has_skips"),
    ]
    key_stats = (
        entries.withColumns(entry_stats)
        .groupBy(group_col, "_key")
        .agg(F.count("*").alias("n"), *aggregations)
    )
    group_stats = key_stats.groupBy(group_col).agg(
        F.sum("n").alias("n_entries"), F.max("n").alias("most"), *aggregations
    )
    return sorted(group_stats.collect())


def _literal_field(value_type: str) -> str:
    """Return the name of the struct field that holds an indexed predicate's literals of this type."""
    return "as_" + re.sub(r"\W", "_", value_type)


def _lookups(
    entries: DataFrame,
    join_key: Column,
    group: Row,
    comparisons: dict[int, Comparison],
    key_type: str | None = None,
) -> Iterator[_Lookup]:
    """Build lookup tables on `_key` for one group of entries, splitting hot keys across several lookups."""
    residuals = {template_id: comparisons[template_id] for template_id in group.shapes}
    ids_by_type = defaultdict(list)
    for template_id, comparison in residuals.items():
        if comparison.kind:
            ids_by_type[comparison.value_type].append(template_id)

    def cast_literals(predicate: Column) -> Column:
        texts = F.transform(predicate.literals, lambda literal: literal_text(literal))
        typed_fields = (
            F.when(
                predicate.shape.isin(ids), texts.try_cast(f"array<{value_type}>")
            ).alias(_literal_field(value_type))
            for value_type, ids in ids_by_type.items()
        )
        return F.struct(
            predicate.shape.alias("shape"),
            *typed_fields,
            *[predicate.skips.alias("skips")] * group.has_skips,
        )

    n_shards = math.ceil(group.most / Limit.CLAUSES_PER_KEY.of(entries.sparkSession))
    sharded = entries.select(
        "_key",
        F.struct("filter_id", F.transform("tests", cast_literals).alias("tests")).alias(
            "clause"
        ),
        F.pmod(F.xxhash64("filter_id", "tests"), F.lit(n_shards)).alias("part"),
    )
    is_unconditional = F.size("clause.tests") == 0
    unconditional_ids = F.collect_set(
        F.when(is_unconditional, F.col("clause.filter_id"))
    ).alias("_certain")
    conditional_clauses = F.collect_set(
        F.when(~is_unconditional, F.col("clause"))
    ).alias("_clauses")
    for shard in range(n_shards):
        indexed = (
            sharded.filter(F.col("part") == shard)
            .groupBy("_key")
            .agg(unconditional_ids, conditional_clauses)
        )
        yield _Lookup(
            join_key,
            indexed,
            math.ceil(group.n_bytes / n_shards),
            residuals,
            group.has_skips,
            key_type,
        )
