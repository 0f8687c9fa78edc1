"""Validate filter text and resolve its operand types using Spark's analyzer, without triggering a job.

Subqueries in a filter resolve against the session, so register public lookup tables as views first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from logging import LogRecord
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowguard.functions.clauses import QUOTING, SLOT, VERBATIM, may_hold_subquery

_THREADS = 16
_THREAD_NAME = "rowguard-analysis"
# Maps each literal kind to its SQL storage type and a sample value.
_LITERALS = {
    "text": ("string", "''"),
    "integer": ("bigint", "0"),
    "decimal": ("decimal(38,18)", "0.5"),
    "boolean": ("boolean", "TRUE"),
    "date": ("date", "DATE '2000-01-01'"),
    "timestamp": ("timestamp", "TIMESTAMP '2000-01-01'"),
}
_READ_FROM_TEXT = (DateType, TimestampType, TimestampNTZType, BooleanType)
# Matches a column reference, optionally wrapped in functions that never raise.
_NEVER_FAILS = re.compile(
    r"(?:(?:not|lower|upper|[lr]?trim|length) ?\( ?)*(?:[\w.]|`[^`]*`)+(?: ?\))*",
    re.IGNORECASE,
)


def _is_unexpected(record: LogRecord) -> bool:
    return not record.threadName.startswith(_THREAD_NAME)


def are_predicates(candidates: Sequence[tuple[DataFrame, str]]) -> list[bool]:
    """Check whether each SQL string is a single complete boolean expression over its DataFrame's columns."""
    # Validation failures are expected here, so suppress them in PySpark's error log.
    PySparkLogger.getLogger("SQLQueryContextLogger").addFilter(_is_unexpected)
    with ThreadPoolExecutor(_THREADS, _THREAD_NAME) as pool:
        return list(pool.map(lambda candidate: _is_predicate(*candidate), candidates))


def _is_predicate(df: DataFrame, text: str) -> bool:
    """Validate `text` as is, to reject `a) OR (b`, and in parentheses, to reject a trailing word parsed as an alias."""
    try:
        df.filter(f"({text})").filter(text)
    except PySparkException:
        return False
    return True


class PredicateTemplate(NamedTuple):
    """A predicate without its literals. A table has few templates, regardless of its number of principals."""

    operand: str
    op: str
    kind: str

    def sample(self) -> str:
        """Return sample SQL that is valid if and only if predicates with this template are valid."""
        if self.op == VERBATIM:
            return _fill_placeholders(
                self.operand,
                [f"CAST(NULL AS {sql_type})" for sql_type in self.kind.split()],
            )
        return f"{self.operand} {self.op}" + (
            f" ({_LITERALS[self.kind][1]})" if self.kind else ""
        )


class SortKey(NamedTuple):
    """An expression whose sort order is consistent with a set of comparisons, and its SQL type."""

    position: str
    sql_type: str


class Comparison(NamedTuple):
    """A validated predicate template with resolved types.

    Strings compared with another type follow Spark's coercion rules, except that a failed cast returns null instead
    of raising. A malformed date therefore grants nothing and does not fail other principals' reads. Likewise, a
    predicate does not match a row on which its evaluation fails.

    It supports an equi-join if `is_key` is true, and a range join if `axis` is set.
    """

    left: str
    op: str
    kind: str
    value_type: str = "string"
    is_key: bool = False
    axis: SortKey | None = None

    def sql(self, literals: Sequence[str]) -> str:
        """Render the predicate as SQL with its literals inlined."""
        if self.op == VERBATIM or not self.kind:
            predicate = f"({_fill_placeholders(self.left, literals)} {self.op})"
            return (
                _try_is_not_null_sql(f"IF({predicate}, '', NULL)")
                if _needs_guard(self.left)
                else predicate
            )
        if self.value_type != _LITERALS[self.kind][0]:
            literals = [
                f"try_cast({literal} AS {self.value_type})" for literal in literals
            ]
        return f"{self.left} {self.op} ({', '.join(literals)})"

    def sql_reading(self, array_expr: str) -> str:
        """Render the predicate as SQL that reads its literals from `array_expr`, an array of `value_type`."""
        if self.op == VERBATIM or not self.kind:
            return self.sql(
                [
                    f"CAST({array_expr}[{i}] AS {sql_type})"
                    for i, sql_type in enumerate(self.kind.split())
                ]
            )
        if self.op.endswith("IN"):
            return f"{self.op.removesuffix('IN')} `exists`({array_expr}, _value -> {self.left} = _value)"
        return f"{self.left} {self.op} {array_expr}[0]"


def _fill_placeholders(operand: str, values: Sequence[str]) -> str:
    return "".join(
        part + value
        for part, value in zip(operand.split(SLOT, len(values)), [*values, ""])
    )


def _needs_guard(expression: str) -> bool:
    """Return whether the expression may raise a catchable error. Subqueries become joins, which cannot be guarded."""
    return not _NEVER_FAILS.fullmatch(expression) and not may_hold_subquery(expression)


def _try_is_not_null_sql(expression: str) -> str:
    """Build SQL that is true unless a string expression is null or raises an error.

    `try_to_binary` also catches errors raised by its argument. The lambda stops subexpression elimination from
    evaluating parts of the argument outside that guard, and the IF stops a failing constant from aborting optimization.
    """
    return f"`exists`(array(TRUE), _tried -> try_to_binary(IF(_tried, {expression}, NULL), 'utf-8') IS NOT NULL)"


def _null_on_error(expression: str) -> str:
    return f"IF({_try_is_not_null_sql(f'CAST(array({expression}) AS STRING)')}, {expression}, NULL)"


def literal_text(literal: Column) -> Column:
    """Return a predicate literal's value as a string, with quotes and escapes removed."""
    return F.regexp_replace(literal, QUOTING, "$1")


def resolve_templates(
    df: DataFrame, shapes: Iterable[PredicateTemplate]
) -> dict[PredicateTemplate, Comparison]:
    """Map each template that is valid for the schema of `df` to its `Comparison`, preserving input order."""
    templates = list(dict.fromkeys(shapes))
    results = are_predicates([(df, template.sample()) for template in templates])
    valid = [template for template, is_valid in zip(templates, results) if is_valid]
    operands = sorted(
        {
            template.operand
            for template in valid
            if template.kind and template.op != VERBATIM
        }
    )
    types = {
        name: field.dataType
        for name, field in zip(operands, df.selectExpr(*operands).schema)
    }
    return {
        template: _build_comparison(template, types.get(template.operand))
        for template in valid
    }


def _build_comparison(
    template: PredicateTemplate, operand_type: DataType | None
) -> Comparison:
    left, op, kind = template
    if op == VERBATIM or not kind:
        return Comparison(*template)
    left = _null_on_error(left) if _needs_guard(left) else left
    value_type = _LITERALS[kind][0]
    is_integral = isinstance(operand_type, IntegralType)
    if kind == "text" and isinstance(operand_type, StringType):
        value_type = operand_type.simpleString()
    elif kind == "text" and not op.endswith("LIKE"):
        if isinstance(operand_type, NumericType):
            value_type = "bigint" if is_integral else "double"
        elif isinstance(operand_type, _READ_FROM_TEXT):
            value_type = operand_type.simpleString()
    elif kind != "text" and isinstance(operand_type, StringType):
        left = f"try_cast({left} AS {'double' if kind == 'decimal' else value_type})"
    same_type = operand_type.simpleString() == value_type or (
        is_integral and value_type == "bigint"
    )
    return Comparison(
        left,
        op,
        kind,
        value_type,
        op == "IN" and same_type,
        _get_sort_key(left, op, value_type, same_type),
    )


def _get_sort_key(
    left: str, op: str, value_type: str, same_type: bool
) -> SortKey | None:
    if value_type == "string":
        return (
            SortKey(left, value_type)
            if same_type and op in ("<", "<=", ">", ">=", "LIKE")
            else None
        )
    if op not in ("<", "<=", ">", ">="):
        return None
    if value_type.startswith(("bigint", "decimal", "double")):
        return SortKey(f"try_cast({left} AS DOUBLE)", "double")
    return (
        SortKey(left, value_type)
        if value_type.startswith(("date", "timestamp"))
        else None
    )
