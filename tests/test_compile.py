"""Tests for rule compilation and validation."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rowguard.functions.ddl import create_ddl, drop_ddl
from rowguard.functions.filter_text import split_disjuncts
from rowguard.functions.hashing import list_literal
from rowguard.operators.catalog import to_catalog_rows
from rowguard.operators.compiler import compile_legacy_policies, compile_policies
from rowguard.operators.predicates import are_predicates
from rowguard.operators.validate import validate_rules
from rowguard.sources.warehouse import describe_tables
from tests.support import sheet_model
from tests.support.builders import SALES, STAFF, rules, table, warehouse
from tests.support.compare import assert_rows


def compile_rule_rows(spark, *rows):
    return compile_policies(rules(spark, *rows), warehouse(spark))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_rules_for_same_principal_into_one_policy(spark):
    policies_df = compile_rule_rows(
        spark,
        (*SALES, "user:ana@x.y", "country", "= 'BR'", "amount", "> 5"),
        (*SALES, "ana@x.y", "country", "= 'AR'"),
    )
    name = "rls_demo_1_shop_sales_user_ana_x_y"
    text = "(country = 'BR' AND amount > 5) OR (country = 'AR')"
    assert_rows(
        policies_df,
        [
            (
                *SALES,
                "user:ana@x.y",
                name,
                text,
                sha256(f"demo-1|shop|user:ana@x.y|{text}"),
            )
        ],
    )


def test_ddl_escapes_names(spark):
    create, drop = (
        compile_rule_rows(spark, (*SALES, "o'ñ😀\\", "country", "LIKE '%s'"))
        .select(create_ddl(), drop_ddl())
        .first()
    )
    name = "rls_demo_1_shop_sales_user_o____"
    assert drop == f"DROP ROW ACCESS POLICY `{name}` ON `demo-1.shop.sales`;"
    assert create == (
        f"CREATE OR REPLACE ROW ACCESS POLICY {name} ON `demo-1.shop.sales` "
        "GRANT TO ('user:o\\'ñ😀\\\\') FILTER USING ((country LIKE '%s'));"
    )


def test_blank_and_incomplete_rules_grant_nothing(spark):
    rows = [
        (*SALES, "a"),
        (*SALES, "a", "id"),
        (*SALES, "", "id", "> 0"),
        (*SALES[:2], "Sales", "a", "id", "> 0"),
    ]
    assert compile_rule_rows(spark, *rows).isEmpty()


def test_supports_any_number_of_dimension_condition_pairs(spark):
    extra_cols = {
        "Dimension_10": F.lit("amount"),
        "condicion_10": F.lit("< 9"),
        "dimension_lonely": F.lit("country"),
    }
    wide_df = rules(spark, (*SALES, "a", "id", "> 0", "id", "< 5")).withColumns(
        extra_cols
    )
    assert (
        compile_policies(wide_df, warehouse(spark)).first().condiciones
        == "(id > 0 AND id < 5 AND amount < 9)"
    )
    assert validate_rules(wide_df, warehouse(spark)).first().status == "half_pair"


def test_policy_name_collision_keeps_greatest_principal(spark):
    policies_df = compile_rule_rows(
        spark, *((*SALES, user, "id", "> 0") for user in ("a_b@x", "a.b@x", "group:g"))
    )
    assert_rows(
        to_catalog_rows(policies_df).select("usuario"),
        [("user:a_b@x",), ("user:group:g",)],
    )


def test_legacy_hash_uses_only_last_rule_even_if_blank(spark):
    rules_df = rules(
        spark,
        (*SALES, "a", "id", "> 0"),
        (*SALES, "a"),
        (*SALES, "user:a", "country", "= 'x'", "id", "> 1"),
    )
    assert_rows(
        compile_legacy_policies(rules_df, warehouse(spark)).select("hash_id"),
        [
            (sha256("demo-1|shop|user:a|[]"),),
            (sha256("""demo-1|shop|user:a|["country = 'x'", 'id > 1']"""),),
        ],
    )


def generate_random_texts(tokens, count, token_limit):
    rng = random.Random(1)
    return list(
        {
            "".join(rng.choices(tokens, k=rng.randrange(token_limit))): None
            for _ in range(count)
        }
    )


def test_list_literal_matches_python_repr(spark):
    texts = generate_random_texts(
        "a '\"\\\n\r\t\x00\x7f\xa0\xadñ\u2028\u200b\ue000😀\U000e0001", 500, 6
    )
    lists = [[], *([first, second] for first, second in zip(texts, texts[1:]))]
    df = spark.createDataFrame([(items,) for items in lists], "items ARRAY<STRING>")
    assert_rows(
        df.select(list_literal(F.col("items"))), [(repr(items),) for items in lists]
    )


def test_split_disjuncts_matches_reference_parser(spark):
    texts = generate_random_texts(
        ["(", ")", "(a)", " OR ", " or ", "OR", " ", "'", "\\", "'( OR '", "ñ\n"],
        4000,
        9,
    )
    texts.append(
        " OR ".join(f"(id = {n} AND note = '{'x' * 40}')" for n in range(4000))
    )
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    assert_rows(
        df.select("text", split_disjuncts(F.col("text"))),
        [(text, sheet_model.pieces(text)) for text in texts],
    )


INVALID_CONDITIONS = [
    "+ 1",
    "> 0 junk",
    "= 1) OR (1=1",
    "IN (1",
    "= 'x",
    "5",
    "",
    "= nope",
    "> sum(id)",
    "> 0;",
]


@pytest.mark.parametrize(
    "status, cases",
    {
        "missing_key": [
            (*SALES, None, "id", "> 0"),
            ("", "shop", "sales", "a", "nope", "> 0"),
        ],
        "unknown_table": [("demo-1", "shop", "sales ", "a")],
        "no_conditions": [(*SALES, "a"), (*SALES, "a", "id", None, None, "> 0")],
        "invalid_predicate": [
            (*SALES, "a", "id", condition, "id") for condition in INVALID_CONDITIONS
        ],
        "half_pair": [(*SALES, "a", "id", "> 0", None, "= 1")],
        "ok": [(*SALES, "a", "ID", "= 1 or id = 2", "lower(country) ", "= 'a) OR ('")],
    }.items(),
)
def test_validation_assigns_expected_status(spark, status, cases):
    assert_rows(
        validate_rules(rules(spark, *cases), warehouse(spark)).select("status"),
        [(status,)] * len(cases),
    )


def test_validates_same_predicate_against_each_table_schema(spark):
    expected = {"BOOL": "ok", "boolean": "ok"} | dict.fromkeys(
        ["INT64", "?", None], "invalid_predicate"
    )
    tables_df = table(
        spark,
        "warehouse_tables",
        [("p", "d", str(dtype), [("x", dtype)]) for dtype in expected],
    )
    rules_df = rules(
        spark, *(("p", "d", str(dtype), "a", "x", "AND TRUE") for dtype in expected)
    )
    assert_rows(
        validate_rules(rules_df, tables_df).select("tabla", "status"),
        [(str(k), v) for k, v in expected.items()],
    )


def test_per_template_validation_matches_per_predicate_validation(spark):
    schemas = {
        SALES: "a INT, b INT, s STRING, t STRING, d DATE, `not` INT",
        STAFF: "a ARRAY<INT>, s STRUCT<a: INT>, `ñ b` INT",
    }
    dfs = {name: spark.createDataFrame([], schema) for name, schema in schemas.items()}
    dimensions = ["a", "B ", "`b`", "s", "t", "d", "s.a", "not", "`ñ b`"]
    dimensions += [
        "YEAR(D)",
        "substr(s, 1)",
        "named_struct('x', a).x",
        "named_struct('y', a).x",
    ]
    conditions = [
        "= 1",
        "= -2",
        "=1 1",
        "= 1.5",
        "= 1e999",
        "<= 3",
        "< = 3",
        "= --1",
        "= 1 -- x",
        "= 'x'",
        "= 'x' y",
    ]
    conditions += [
        "= DATE '2025-01-01'",
        "= DATE '2025-13-01'",
        "IN (1,2)",
        "IN (1,,2)",
        "IN (1, 'x')",
        '= "x"',
        "= a",
    ]
    conditions += ["= 'x", "= '' '", "= ''''", '= "x', '= "x" "y"', '= "it\'s"']
    conditions += [
        "= DATE '2025-02-30'",
        "= DATE '2024-02-29'",
        "= date#",
        "> TIMESTAMP'2025-01-01 23:59'",
        "= 'x'#",
    ]
    conditions += [
        "+ 1 > 2 * 3",
        "+ 1 1 > 2",
        "+ INTERVAL -1 DAY > d",
        "+ INTERVAL -99999999999 DAY > d",
    ]
    conditions += ["+ 1 > d", "+ 99999999999 > d"]
    cases = [
        (name, dimension, condition)
        for name in dfs
        for dimension in dimensions
        for condition in conditions
    ]
    expected = are_predicates(
        [
            (dfs[name], f"{dimension} {condition}")
            for name, dimension, condition in cases
        ]
    )
    rules_df = rules(spark, *((*name, "u", *pair) for name, *pair in cases))
    validated_df = validate_rules(rules_df, describe_tables(spark, dfs))
    assert_rows(
        validated_df.select("rule_no", F.col("status") == "ok"), enumerate(expected, 1)
    )
