"""Tests that validating and enforcing unchecked, hand-written filters matches Spark's result for each filter."""

import pytest
from pyspark.sql import functions as F

from rowguard.operators.filter_index import MATCHES, FilterIndex
from rowguard.operators.predicates import are_predicates
from rowguard.operators.validate import validate_policies
from rowguard.queries.company import INVOICES, Company
from tests.support.compare import assert_rows


@pytest.fixture
def company(spark, data_root):
    return Company(spark, str(data_root / "sf0.1"))


@pytest.fixture
def imported(spark, data_root):
    return spark.read.parquet(
        str(data_root / "sf0.1" / "imported_policies.parquet")
    ).filter(INVOICES.matches())


def test_validation_matches_analyzer_on_full_filters(company, imported):
    names, conditions = zip(*imported.select("policy_name", "condiciones").collect())
    invoices_df = company["invoices"]
    is_valid = are_predicates([(invoices_df, sql) for sql in conditions])
    validated_df = validate_policies(imported, company["warehouse_tables"])
    assert set(is_valid) == {True, False}
    assert_rows(validated_df.select("policy_name", "is_valid"), zip(names, is_valid))


def test_filter_index_matches_direct_evaluation(spark, company, imported):
    conditions = [row.condiciones for row in imported.collect()]
    invoices_df = company["invoices"]
    is_valid = are_predicates([(invoices_df, sql) for sql in conditions])
    direct_matches = F.array(
        *(F.when(F.expr(sql), i) for i, sql in enumerate(conditions) if is_valid[i])
    )
    filters_df = spark.createDataFrame(
        list(enumerate(conditions)), "filter_id BIGINT, condiciones STRING"
    )

    def aggregate_by_filter(tagged_df):
        matches_df = tagged_df.select(
            "invoice_id", F.explode_outer(MATCHES).alias("filter_id")
        ).dropna()
        return matches_df.groupBy("filter_id").agg(F.count("*"), F.sum("invoice_id"))

    expected = aggregate_by_filter(
        invoices_df.withColumn(MATCHES, direct_matches)
    ).collect()
    assert_rows(
        aggregate_by_filter(
            FilterIndex.build(filters_df, invoices_df).tag(invoices_df)
        ),
        expected,
    )
