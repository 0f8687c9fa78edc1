"""Tests that static filter containment checks match DuckDB evaluation over an exhaustive set of rows."""

import random
from datetime import date, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rowguard.operators import containment
from tests.support.filters import (
    SIMPLE_PREDICATES,
    ROWS,
    COLUMN_TYPES,
    generate_random_filter,
)
from tests.support.model import to_duckdb_dialect

ALL_ROWS_RELATION = duckdb.from_arrow(pa.table(dict(zip(COLUMN_TYPES, zip(*ROWS)))))


def compare_on_spark(spark, edits):
    schema = "before STRING, after STRING, table_columns ARRAY<STRUCT<column_name: STRING, data_type: STRING>>"
    result_df = containment.compare_filters(
        spark.createDataFrame(
            [(*edit, [*COLUMN_TYPES.items()]) for edit in edits], schema
        )
    )
    results_by_edit = {
        (row.before, row.after): (row.gains, row.loses) for row in result_df.collect()
    }
    return [results_by_edit[edit] for edit in edits]


def compare_on_duckdb(before, after):
    old, new = (f"(({to_duckdb_dialect(text)}) IS TRUE)" for text in (before, after))
    return ALL_ROWS_RELATION.aggregate(
        f"bool_or({new} AND NOT {old}), bool_or({old} AND NOT {new})"
    ).fetchall()[0]


def test_splitting_edits_into_subproblems_preserves_results(spark):
    rng = random.Random(9)
    edits = [
        tuple(generate_random_filter(rng, SIMPLE_PREDICATES) for _ in range(2))
        for _ in range(400)
    ]
    groups = [
        [
            f"({generate_random_filter(rng, SIMPLE_PREDICATES, 1)} OR n = {n % 4})"
            for n in range(12)
        ]
        for _ in range(30)
    ]
    edits += [(" AND ".join(group), " AND ".join(group[1:])) for group in groups] + [
        ("n = 1", "(n = 01)")
    ]
    assert compare_on_spark(spark, edits) == [
        compare_on_duckdb(*edit) for edit in edits
    ]


def test_decides_containment_for_large_policies_when_every_rule_changes(spark):
    def build_widening_edit(rules):
        return " OR ".join(f"({rule} AND b = TRUE)" for rule in rules), " OR ".join(
            rules
        )

    edits = [
        build_widening_edit([f"s = 'A{n}'" for n in range(count)])
        for count in (3000, 30_000)
    ]
    edits.append(
        build_widening_edit([f"n BETWEEN {3 * n} AND {3 * n + 1}" for n in range(1000)])
    )
    assert compare_on_spark(spark, edits) == [(True, False)] * 3


def test_splits_range_and_prefix_predicates_into_small_subproblems(spark, monkeypatch):
    def solve_with_size_limit(left, right, types, solve=containment._answer):
        return F.when(F.size(left) + F.size(right) <= 400, solve(left, right, types))

    monkeypatch.setattr(containment, "_answer", solve_with_size_limit)
    days = [date(2020, 1, 1) + timedelta(3 * n) for n in range(600)]
    policies = [
        [f"n BETWEEN {3 * n} AND {3 * n + 1}" for n in range(-300, 300)],
        [f"d BETWEEN '{day}' AND '{day + timedelta(1)}'" for day in days],
        [f"s LIKE 'a{n:03d}%'" for n in range(600)],
    ]
    edits = [
        (" OR ".join(f"({rule} AND b = TRUE)" for rule in rules), " OR ".join(rules))
        for rules in policies
    ]
    assert compare_on_spark(spark, edits) == [(True, False)] * 3


def test_minimum_cell_size_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(containment, "_ENDS_PER_CELL", 1)
    rng = random.Random(10)
    predicate_sets = [
        SIMPLE_PREDICATES,
        *(
            [atom for atom in SIMPLE_PREDICATES if atom.startswith(column)]
            for column in "nsd"
        ),
    ]
    edits = [
        tuple(generate_random_filter(rng, atoms) for _ in range(2))
        for atoms in predicate_sets
        for _ in range(100)
    ]
    assert compare_on_spark(spark, edits) == [
        compare_on_duckdb(*edit) for edit in edits
    ]
