"""Tests that every filter evaluation strategy matches evaluating each filter directly in Spark."""

import random
from datetime import date, timedelta
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql import functions as F
from rowguard.operators.filter_index import MATCHES, FilterIndex
from rowguard.session import Limit
from tests.support.compare import assert_rows, collect_rows
from tests.support.filters import (
    OTHER_PREDICATES,
    SIMPLE_PREDICATES,
    ROWS,
    SCHEMA,
    generate_random_filter,
)

STRATEGIES = {
    "written in": {Limit.INLINE_FILTERS: 10**6, Limit.INLINE_CHARS: 10**9},
    "mixed": {},
    "broadcast": {Limit.INLINE_FILTERS: 0},
    "shuffled in parts": {
        Limit.INLINE_FILTERS: 0,
        Limit.BROADCAST_BYTES: 0,
        Limit.CLAUSES_PER_KEY: 60,
    },
}


@pytest.fixture(params=STRATEGIES)
def tag(request, spark, setting):
    for limit, value in STRATEGIES[request.param].items():
        setting(limit.setting, value)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)

    def tag_rows(df, conditions):
        filters_df = spark.createDataFrame(
            list(enumerate(conditions)), "filter_id BIGINT, condiciones STRING"
        )
        return (
            FilterIndex.build(filters_df, df)
            .tag(df)
            .withColumn(MATCHES, F.sort_array(MATCHES))
        )

    return tag_rows


def evaluate_filters_directly(df, conditions):
    matches = F.array(
        *(F.when(F.expr(sql), filter_id) for filter_id, sql in enumerate(conditions))
    )
    return collect_rows(df.withColumn(MATCHES, F.array_compact(matches)))


def test_random_filters_match_direct_evaluation(spark, tag):
    rng = random.Random(3)
    conditions = (
        [
            generate_random_filter(rng, SIMPLE_PREDICATES + OTHER_PREDICATES)
            for _ in range(100)
        ]
        + SIMPLE_PREDICATES
        + OTHER_PREDICATES
    )
    df = spark.createDataFrame(ROWS + ROWS[:9], SCHEMA)
    assert_rows(tag(df, conditions), evaluate_filters_directly(df, conditions))


def test_subqueries_nested_fields_and_other_types(spark, tag):
    spark.createDataFrame(
        [("a",), ("a",), (None,)], "code STRING"
    ).createOrReplaceTempView("codes")
    df = spark.createDataFrame(
        [
            ("a", ("x",), Decimal("1.10"), nan, "A"),
            ("b", None, None, -0.0, "b"),
            (None, (None,), None, 0.1, None),
        ],
        "s STRING, c STRUCT<city: STRING>, m DECIMAL(9,2), f DOUBLE, `k y` STRING COLLATE UTF8_LCASE",
    )
    conditions = [
        "s IN (SELECT code FROM codes)",
        "s NOT IN (SELECT code FROM codes)",
        "c.city = 'x' OR c IS NULL",
    ]
    conditions += ["s = 'b' AND NOT EXISTS (SELECT 1 FROM codes WHERE code = s)"]
    conditions += ["m = 1.1", "m > 1", "f > 5", "f IN (0, 0.1)"]
    conditions += [
        "NOT (f > 0 AND s IN (SELECT code FROM codes WHERE code > ''))",
        "`k y` = 'a'",
    ]
    expected = [
        (row.s, filter_id)
        for filter_id, sql in enumerate(conditions)
        for row in df.filter(sql).collect()
    ]
    assert_rows(tag(df, conditions).select("s", F.explode(MATCHES)), expected)


def test_range_filters_across_widths_and_numeric_types(spark, tag):
    rng = random.Random(6)
    edges = [
        sign * (2**bits + offset)
        for sign in (-1, 1)
        for bits in (0, 4, 8, 20, 51, 59)
        for offset in (-1, 0, 1)
    ]
    templates = [
        "{0} BETWEEN {1} AND {2}",
        "{0} < {2} AND {0} > {1}",
        "NOT ({0} < {1} OR {0} >= {2})",
    ]
    bounds = [
        (edge, edge + rng.choice([-1, 0, 1, 15, 16, 300, 2**30])) for edge in edges * 3
    ]
    conditions = [
        rng.choice(templates).format(rng.choice("nfm"), low, high)
        for low, high in bounds
    ]
    rows = [(edge, edge + 0.5, edge - Decimal("0.01")) for edge in edges] + [
        (None, nan, None)
    ]
    rows = spark.createDataFrame(rows, "n BIGINT, f DOUBLE, m DECIMAL(30,2)")
    assert_rows(
        tag(rows, conditions).select("n", MATCHES),
        [(row[0], row[-1]) for row in evaluate_filters_directly(rows, conditions)],
    )


def test_invalid_filter_matches_no_rows_even_with_true_disjunct(spark, tag):
    invalid = [
        "nope = 1",
        "n + 1",
        "n > 0 junk",
        "n = 1) OR (1=1",
        "n = 'x",
        "n IN (1,)",
        "",
        "(n = 1]",
        "n BETWEEN 1",
    ]
    conditions = ["n = 1", *invalid, *(f"n = 1 OR {sql}" for sql in invalid)]
    assert_rows(tag(spark.createDataFrame([(1,)], "n INT"), conditions), [(1, [0])])


def test_type_mismatch_does_not_match_or_fail_query(spark, tag):
    df = spark.createDataFrame([ROWS[-1]], SCHEMA)
    conditions = [
        "d >= '2025-02-30'",
        "s = 5",
        "s <> 5",
        "n = 'x'",
        "n NOT IN ('x')",
        "n IN ('x', '5')",
    ]
    assert_rows(tag(df, conditions).select(MATCHES), [([5],)])


def test_expression_error_does_not_match_or_fail_query(spark, tag):
    df = spark.createDataFrame([(0, "x"), (2, "7")], "n INT, s STRING")
    second_row_only = [
        "10 / n > 1",
        "10 / n > 2",
        "NOT (10 / n > 9)",
        "n < s",
        "CAST(s AS INT) = 7",
        "CAST(s AS INT) > 5",
    ]
    second_row_only += [
        "CAST(s AS INT) NOT IN (1, 2)",
        "CAST(s AS INT) IS NOT NULL",
        "element_at(array(1, 2), n) = 2",
    ]
    no_match = [
        "CAST(s AS INT) IS NULL",
        "n > 1 / 0",
        "1 / 0 = 1",
        "n + 2147483647 + 1 > 0",
        "isnull(raise_error(s))",
    ]
    tagged_df = tag(df, ["10 / n > 1 OR s = 'x'", *second_row_only, *no_match])
    assert_rows(
        tagged_df.select("n", MATCHES),
        [(0, [0]), (2, list(range(len(second_row_only) + 1)))],
    )


def test_no_filters(spark, tag):
    assert_rows(tag(spark.range(1), []), [(0, [])])


def test_type_mismatch_handling_is_independent_of_filter_size(spark, tag):
    mismatched_sql = "(d >= '2025-02-30' OR s IN ('z', 7))"
    conditions = [
        "(n = 5 OR b) AND " * count + mismatched_sql for count in (0, 3, 4, 12)
    ]
    conditions += [
        "(" * depth + mismatched_sql + ")" * depth for depth in (50, 62, 2000)
    ]
    df = spark.createDataFrame([ROWS[-1]], SCHEMA)
    assert_rows(
        tag(df, [*conditions, "s IN ('y', 7)", "s NOT IN ('y', 7)"]).select(MATCHES),
        [(list(range(7)),)],
    )


def test_range_and_prefix_filters_on_datetimes_and_strings(spark, tag):
    rng = random.Random(8)
    words = ["".join(rng.choices("ab_%é", k=rng.randint(0, 4))) for _ in range(60)]
    days = [date(2025, 1, 1) + timedelta(rng.randrange(300)) for _ in words]
    templates = [
        "s LIKE '{w}%'",
        "s >= '{w}'",
        "s BETWEEN '{w}' AND '{w}b'",
        "d < DATE '{d}'",
    ]
    templates += ["t > TIMESTAMP '{d} 00:00:00'"]
    templates += [
        "d BETWEEN '{d}' AND '{e}'",
        "t BETWEEN DATE '{d}' AND '{e} 12:00'",
        "d > '{e}' AND d <= '{d}'",
    ]
    cases = [
        (word, day, day + timedelta(rng.choice([0, 3, 200])))
        for word, day in zip(words, days[:40])
    ]
    conditions = [
        template.format(w=word, d=day, e=end)
        for word, day, end in cases
        for template in templates
    ]
    df = spark.createDataFrame([*zip(words, days), (None, None)], "s STRING, d DATE")
    df = df.withColumn("t", F.to_timestamp("d"))
    assert_rows(tag(df, conditions), evaluate_filters_directly(df, conditions))


def test_subqueries_differing_only_in_literals(spark, tag):
    zones = [("a", "x", 1), ("it's", "x", 2), ("b", "y", 2), (None, "y", None)]
    spark.createDataFrame(
        zones, "s STRING, zone STRING, n INT"
    ).createOrReplaceTempView("zones")
    where_clauses = [
        "zone = 'x'",
        "zone='y'",
        "zone IN ('x', 'z')",
        "zone = 'none'",
        "n = 2",
        "n = '2'",
    ]
    conditions = [
        f"{c} {op} (SELECT {c} FROM zones WHERE {w})"
        for c in "sn"
        for op in ("IN", "not in")
        for w in where_clauses
    ]
    conditions += [
        's = "IN (SELECT s FROM zones WHERE n = 2)"',
        "s IN (SELECT s FROM zones WHERE b = 'true')",
    ]
    df = spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(ROWS[::14])], f"id INT, {SCHEMA}"
    )
    expected = [
        (row.id, filter_id)
        for filter_id, sql in enumerate(conditions)
        for row in df.filter(sql).collect()
    ]
    conditions.append("s IN (SELECT s FROM nowhere WHERE n = 2)")
    assert_rows(tag(df, conditions).select("id", F.explode(MATCHES)), expected)
