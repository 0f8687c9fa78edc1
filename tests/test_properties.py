"""Property-based tests for invariants that hold for any rule sheet."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rowguard.operators.access import TableAccess
from rowguard.operators.compiler import compile_policies
from rowguard.operators.enforce import secure_read
from rowguard.operators.entitlements import entitlements
from rowguard.session import materialize
from tests.support.builders import SALES, rules, warehouse
from tests.support.compare import collect_rows
from tests.support.filters import SIMPLE_PREDICATES, ROWS, SCHEMA

CONDITION_PAIRS = st.sampled_from(
    [
        tuple(predicate.split(" ", 1))
        for predicate in SIMPLE_PREDICATES
        if " " in predicate
    ]
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    sheet=st.lists(CONDITION_PAIRS, min_size=2, max_size=4, unique=True),
    extra=CONDITION_PAIRS,
)
def test_sheet_edits_narrow_preserve_or_widen_visibility(spark, sheet, extra):
    variants = {
        "base": sheet,
        "reordered and repeated": sheet[::-1] * 2,
        "one more rule": [*sheet, extra],
        "one more atom": [sheet[0] + extra, *sheet[1:]],
    }
    rules_df = rules(
        spark,
        *(
            (*SALES, user, *rule)
            for user, user_rules in variants.items()
            for rule in user_rules
        ),
    )
    policies_df = materialize(compile_policies(rules_df, warehouse(spark)))
    df = spark.createDataFrame(ROWS, SCHEMA)
    entitlement_rows = collect_rows(
        entitlements(df, TableAccess.on_table(policies_df, SALES, df))
    )
    visible = {
        user: {row[:-1] for row in entitlement_rows if row[-1] == f"user:{user}"}
        for user in variants
    }

    assert (
        visible["one more atom"]
        <= visible["base"]
        == visible["reordered and repeated"]
        <= visible["one more rule"]
    )
    assert visible["base"] == set(
        collect_rows(secure_read(df, policies_df, SALES, "user:base"))
    )
