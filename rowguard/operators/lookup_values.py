"""Replace simple subqueries in filter text by their results.

Each different subquery is an expression of its own in a plan. But those of the form `IN (SELECT a FROM t WHERE b =
'x')`, or with a list of values, differ only in data: one join per `a`, `t` and `b` answers them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.clauses import NO_VALUES
from rowguard.operators.joins import lookup_join
from rowguard.session import materialize

_IDENTIFIER_PATTERN = r"[a-z_][\w.]*+"
_LITERAL_PATTERN = r"'[^'\\]*+'|-?[1-9]\d{0,17}+|0"
_LOOKUP_PATTERN = (
    rf"(?i)\bIN\s*+\(\s*+SELECT\s++({_IDENTIFIER_PATTERN})\s++FROM\s++({_IDENTIFIER_PATTERN})\s++WHERE\s++({_IDENTIFIER_PATTERN})"
    rf"(\s*+=\s*+(?:{_LITERAL_PATTERN})|\s++IN\s*+\(\s*+(?:{_LITERAL_PATTERN})(?:\s*+,\s*+(?:{_LITERAL_PATTERN}))*+\s*+\))\s*+\)"
)
# Quoted text is passed over, and so is everything after a comment or a raw string.
_TOKEN_PATTERN = rf"""(?s){_LOOKUP_PATTERN}|(?:--|/\*|\br['"]).*|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*+`|\w++|."""
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_LOOKUP_TEMPLATE_KEY = ["result", "source", "compared"]


def count_lookups(text: Column | str) -> Column:
    """At least the number of subqueries in a filter that `with_lookup_values` would replace."""
    return F.regexp_count(text, F.lit(_LOOKUP_PATTERN))


def inline_lookup_values(filters: DataFrame, session: SparkSession) -> DataFrame:
    """`filter_id` and `condiciones` with the same meaning, where the tables are those of `session`."""
    tokens = F.regexp_extract_all("condiciones", F.lit(_TOKEN_PATTERN), 0)
    tokens = (
        F.when(count_lookups("condiciones") > 0, tokens)
        .otherwise(F.array("condiciones"))
        .alias("tokens")
    )
    split = materialize(
        filters.select(
            "filter_id", F.monotonically_increasing_id().alias("row_no"), tokens
        )
    )
    uses = split.select("row_no", F.explode(F.array_distinct("tokens")).alias("lookup"))
    uses = uses.filter(F.col("lookup").rlike(rf"\A{_LOOKUP_PATTERN}"))
    parts = {
        name: F.regexp_extract("lookup", _LOOKUP_PATTERN, group)
        for group, name in enumerate([*_LOOKUP_TEMPLATE_KEY, "wanted"], 1)
    }
    lookups = uses.select("lookup").distinct().withColumns(parts)

    results = [
        _resolve_lookups(lookups, session, *form)
        for form in lookups.select(*_LOOKUP_TEMPLATE_KEY).distinct().collect()
    ]
    if not any(results):
        return filters
    answered = lookup_join(
        uses, reduce(DataFrame.union, filter(None, results)), ["lookup"]
    )
    by_lookup = F.map_from_entries(F.collect_list(F.struct("lookup", "list")))
    lists = answered.groupBy("row_no").agg(by_lookup.alias("lists"))
    replaced = F.transform(
        "tokens", lambda token: F.coalesce(F.try_element_at("lists", token), token)
    )
    return split.join(lists, "row_no", "left").select(
        "filter_id", F.array_join(replaced, "").alias("condiciones")
    )


def _resolve_lookups(
    lookups: DataFrame, session: SparkSession, result: str, source: str, compared: str
) -> DataFrame | None:
    """Each `lookup` of one form with its `list`. None unless both columns exist and hold text or whole numbers."""
    try:
        table = session.table(source).select(
            F.col(result).alias("found"), F.col(compared).alias("value")
        )
    except AnalysisException:
        return None
    types = dict(table.dtypes)
    if not set(types.values()) <= {"string", *_INTEGER_TYPES}:
        return None
    pairs = table.select(
        [_as_literal(name, sql_type).alias(name) for name, sql_type in types.items()]
    ).distinct()
    values = F.regexp_extract_all("wanted", F.lit(_LITERAL_PATTERN), 0)
    needs_no_cast = F.forall(
        values, lambda value: value.startswith("'") == (types["value"] == "string")
    )
    own = lookups.filter(
        (F.array(*_LOOKUP_TEMPLATE_KEY) == F.lit([result, source, compared]))
        & needs_no_cast
    )
    joined = lookup_join(
        own.select("lookup", F.explode(values).alias("value")), pairs, ["value"], "left"
    )
    found = F.nullif(
        F.array_join(F.array_sort(F.collect_set("found")), ", "), F.lit("")
    )
    return joined.groupBy("lookup").agg(
        F.format_string("IN (%s)", F.coalesce(found, F.lit(NO_VALUES))).alias("list")
    )


def _as_literal(name: str, sql_type: str) -> Column:
    quoted = F.concat(F.lit("'"), F.regexp_replace(name, r"['\\]", r"\\$0"), F.lit("'"))
    return F.coalesce(
        quoted if sql_type == "string" else F.col(name).cast("string"), F.lit("NULL")
    )
