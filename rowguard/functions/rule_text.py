"""Build SQL predicates from the cells of a rule sheet.

A *pair* is a dimension cell and a condition cell. A complete pair forms an *atom*, a single predicate such as
`market = 'ALV'`. A *rule* is the AND of one row's atoms.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header prefixes of the two columns in a pair.
DIMENSION_PREFIX = "dimension_"
CONDITION_PREFIX = "Condicion_"


def all_non_empty(keys: Sequence[str]) -> Column:
    """Return true if none of the columns is null or empty. The result is never null."""
    return reduce(
        operator.and_, (F.col(key).isNotNull() & (F.col(key) != "") for key in keys)
    )


def condition_pairs(columns: Sequence[str]) -> list[tuple[Column, Column]]:
    """Return all (dimension, condition) pairs in column order. A missing condition column is treated as null."""
    names_by_lowercase = {name.lower(): name for name in columns}
    pairs = []
    for name in columns:
        if name.lower().startswith(DIMENSION_PREFIX):
            condition_col = names_by_lowercase.get(
                (CONDITION_PREFIX + name.rpartition("_")[2]).lower()
            )
            pairs.append(
                (
                    F.col(name),
                    (
                        F.col(condition_col)
                        if condition_col
                        else F.lit(None).cast("string")
                    ),
                )
            )
    if not pairs:
        raise ValueError(
            f"rules need at least one {DIMENSION_PREFIX}N column, got {list(columns)}"
        )
    return pairs


def render_atom(dimension: Column | str, condition: Column | str) -> Column:
    """Join a dimension and a condition with a space. Returns null if either is null."""
    return F.concat(dimension, F.lit(" "), condition)


def rule_atoms(columns: Sequence[str]) -> Column:
    """Return the atoms of a row in the rules table, in column order."""
    # Atoms are never empty, so "" is a safe placeholder. Unlike `array_compact`, `array_remove` supports codegen.
    atoms = (
        F.coalesce(render_atom(*pair), F.lit("")) for pair in condition_pairs(columns)
    )
    return F.array_remove(F.array(*atoms), "")


def atoms_by_header(header: Column, cells: Column) -> Column:
    """Return a record's atoms, using the header of its source sheet to locate the pairs.

    Dimension headers are matched case-insensitively; condition headers must match exactly.
    """

    def build_atom(name: Column, index: Column) -> Column:
        condition_pos = F.array_position(
            header, F.concat(F.lit(CONDITION_PREFIX), F.substring_index(name, "_", -1))
        )
        text = render_atom(
            F.get(cells, index), F.get(cells, (condition_pos - 1).cast("int"))
        )
        return F.when(F.lower(name).startswith(DIMENSION_PREFIX), text)

    return F.array_compact(F.transform(header, build_atom))


def and_conditions(atoms: Column | str) -> Column:
    """Join atoms with AND into a rule. Atoms are not parenthesized, so a top-level OR in one can bypass the others."""
    return F.concat(F.lit("("), F.array_join(atoms, " AND "), F.lit(")"))


def and_conditions_parenthesized(atoms: Column | str) -> Column:
    """Join atoms with AND, parenthesizing each to get the precedence the rule's author most likely intended."""
    return F.concat(F.lit("("), F.array_join(atoms, ") AND ("), F.lit(")"))


def or_rules(rules: Column | str) -> Column:
    """Join rules with OR into a policy filter."""
    return F.array_join(rules, " OR ")
