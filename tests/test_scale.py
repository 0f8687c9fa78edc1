"""Tests for query plan properties that affect performance on large and skewed data."""

import random
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rowguard.operators import predicates, validate
from rowguard.operators.access import TableAccess
from rowguard.operators.enforce import secure_read
from rowguard.operators.entitlements import access_overlap, entitlements, visible_totals
from rowguard.operators.joins import lookup_join, repeat_rows, with_preceding_sum
from rowguard.operators.predicates import are_predicates
from rowguard.operators.timeline import Timeline
from rowguard.queries import reads, steps
from rowguard.session import scratch_folder, splits_by_size
from rowguard.sources.warehouse import describe_tables
from tests.support.builders import SALES, catalog, rules, warehouse
from tests.support.compare import assert_rows, get_executed_plan


def sales(spark, n_rows, n_countries):
    """Build a skewed sales DataFrame with at least a third of its rows in country C0."""
    country = F.when(F.col("id") % 3 == 0, 0).otherwise(
        F.floor(F.col("id") / 3) % n_countries
    )
    return spark.range(n_rows, numPartitions=8).withColumn(
        "country", F.concat(F.lit("C"), country)
    )


def test_policy_filter_is_pushed_down(spark, data_root, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_executed_plan(
        reads.secure_read(spark, str(data_root / "sf0.001")).select("invoice_id")
    )
    pushed_filters, read_schema = plan.split("PushedFilters:")[1].split("ReadSchema:")
    assert (
        "EqualTo(status,disputed)" in pushed_filters
        and "note" not in read_schema
        and "Exchange" not in plan
    )


def test_batch_filter_is_pushed_down(spark, data_root):
    assert "EqualTo(batch_id," in get_executed_plan(
        steps.batch_snapshot(spark, str(data_root / "sf0.001"))
    )


def test_denied_read_skips_table_scan(spark):
    assert "Range" not in get_executed_plan(
        secure_read(sales(spark, 9, 3), catalog(spark), SALES, "ana")
    )


def test_plan_size_is_independent_of_principal_count_and_table_is_not_shuffled(spark):
    df = sales(spark, 10**10, 5000)

    def build_plan(n_principals):
        grants = (
            (f"u{n}", f"country = 'C{n}' AND id > {n}") for n in range(n_principals)
        )
        entitlements_df = entitlements(
            df, TableAccess.on_table(catalog(spark, *grants), SALES, df)
        )
        return entitlements_df._jdf.queryExecution().executedPlan().toString()

    small_plan = build_plan(100)
    large_plan = build_plan(5000)
    assert len(large_plan) < 1.1 * len(small_plan)
    assert (
        large_plan.count("Range (") == 1
        and "Exchange" not in large_plan.split("Range (")[0]
    )
    assert "NestedLoop" not in large_plan and "Cartesian" not in large_plan


def test_validation_analyzes_one_rule_per_template(spark, monkeypatch):
    analyzed = []
    monkeypatch.setattr(
        validate,
        "are_predicates",
        lambda cases: analyzed.extend(cases) or are_predicates(cases),
    )
    templates = [
        ("id", "< {}"),
        ("country", 'IN ("{}", "x")'),
        ("SUBSTR(country, 1, 3)", "= '{}'"),
        ("country", "= '{}"),
    ]
    rules_df = rules(
        spark,
        *(
            (*SALES, f"u{n}", left, right.format(n))
            for n in range(2000)
            for left, right in templates
        ),
    )
    status_counts_df = (
        validate.validate_rules(rules_df, warehouse(spark)).groupBy("status").count()
    )
    assert_rows(status_counts_df, [("ok", 6000), ("invalid_predicate", 2000)])
    assert len(analyzed) == len(templates)


def test_large_policy_uses_broadcast_join(spark):
    condition = " OR ".join(
        f"(id = {3 * n} AND country <> 'C{n}')" for n in range(20_000)
    )
    visible_df = secure_read(
        sales(spark, 300_000, 9), catalog(spark, ("ana", condition)), SALES, "ana"
    )
    assert (
        "BroadcastHashJoin" in get_executed_plan(visible_df)
        and visible_df.count() == 19_999
    )


@pytest.mark.parametrize(
    "also, n_pairs", [("TRUE", 3_000_000), ("country = 'C0'", 2_000_000)]
)
def test_range_filters_avoid_nested_loop_join_even_with_hot_key(spark, also, n_pairs):
    df = sales(spark, 3_000_000, 2)
    grants = (
        (f"u{n}", f"{also} AND id BETWEEN {300 * n} AND {300 * n + 299}")
        for n in range(10_000)
    )
    count_df = (
        TableAccess.on_table(catalog(spark, *grants), SALES, df)
        .visible(df)
        .agg(F.count("*"))
    )
    assert (
        "NestedLoop" not in get_executed_plan(count_df)
        and count_df.collect()[0][0] == n_pairs
    )


def test_large_policy_is_pushed_down_as_range_filter(spark, data_root, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_executed_plan(
        reads.secure_read_large_policy(spark, str(data_root / "sf0.1"))
    )
    assert (
        "GreaterThanOrEqual(account_"
        in plan.split("PushedFilters:")[1].split("ReadSchema:")[0]
    )


def timestamp_at_minute(minute):
    return datetime(2025, 1, 1) + timedelta(minutes=minute)


CONDITION_FACTORIES = {
    "closed": lambda n: (
        "made",
        f"BETWEEN '{timestamp_at_minute(n)}' AND '{timestamp_at_minute(n)}'",
    ),
    "open": lambda n: ("made", f">= TIMESTAMP '{timestamp_at_minute(n)}'"),
    "prefix": lambda n: ("country", f"LIKE 'C{n}%'"),
    "subquery": lambda n: (
        "country",
        f"IN (SELECT code FROM regions WHERE zone = 'Z{n}')",
    ),
    "constant": lambda n: (f"id + {n}", f"< 2 * {5 + n % 2}"),
}


@pytest.mark.parametrize(
    "form, n_pairs", list(zip(CONDITION_FACTORIES, [10, 55, 10, 10, 65]))
)
def test_rules_differing_only_in_literals_keep_analysis_and_plan_size_bounded(
    spark, monkeypatch, form, n_pairs
):
    analyzed = []
    for module in (validate, predicates):
        monkeypatch.setattr(
            module,
            "are_predicates",
            lambda cases: analyzed.extend(cases) or are_predicates(cases),
        )
    spark.range(9000).selectExpr(
        "'C' || id AS code", "'Z' || id AS zone"
    ).createOrReplaceTempView("regions")
    df = sales(spark, 10, 5).withColumn(
        "made", F.expr("TIMESTAMP '2025-01-01' + id * INTERVAL 1 MINUTE")
    )
    condition_pairs = list(map(CONDITION_FACTORIES[form], range(10_000)))

    rules_df = rules(spark, *((*SALES, "ana", *pair) for pair in condition_pairs))
    assert (
        validate.validate_rules(rules_df, describe_tables(spark, {SALES: df}))
        .filter("status <> 'ok'")
        .isEmpty()
    )
    grants_df = catalog(
        spark, *((f"u{n}", " ".join(pair)) for n, pair in enumerate(condition_pairs))
    )
    count_df = TableAccess.on_table(grants_df, SALES, df).visible(df).agg(F.count("*"))
    plan = get_executed_plan(count_df)
    assert (
        count_df.collect()[0][0] == n_pairs
        and len(analyzed) <= 4
        and len(plan) < 300_000
    )
    assert form == "constant" or "NestedLoop" not in plan


def test_filter_shared_by_many_principals_is_evaluated_once(spark):
    df = sales(spark, 3_000_000, 1)
    access = TableAccess.on_table(
        catalog(spark, *((f"u{n}", "country = 'C0'") for n in range(20_000))), SALES, df
    )
    assert access.visible(df).count() == 3_000_000
    assert_rows(
        visible_totals(df, access, "country", "id").groupBy("n_rows").count(),
        [(3_000_000, 20_000)],
    )


def test_access_overlap_when_viewer_count_exceeds_block_size(spark):
    df = sales(spark, 5, 1)
    access = TableAccess.on_table(
        catalog(spark, *((f"u{n}", f"id < {5 + n}") for n in range(600))), SALES, df
    )
    assert_rows(
        access_overlap(df, access).groupBy("n_shared", "jaccard").count(),
        [(5, 1.0, 600 * 599 // 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 64)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = sales(spark, 300_000, 5000)
    lookup_df = sales(spark, 9000, 2000).groupBy("country").count()
    joined_df = lookup_join(df, lookup_df, ["country"], how, lookup_bytes=10**12)
    assert "skew=true" in get_executed_plan(joined_df.groupBy("country").sum())


@pytest.mark.parametrize("per", [[], ["team"]], ids=["overall", "per group"])
def test_running_totals_across_range_partitions(spark, setting, per):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None if key % 2 else key % 9, key, key % 7)
        for key in random.Random(1).sample(range(500), 500)
    ]
    totals_df = with_preceding_sum(
        spark.createDataFrame(rows, "team INT, key INT, n INT"),
        "key",
        F.col("n"),
        "before",
        per,
    )
    expected = [
        (
            *row,
            sum(
                n
                for team, key, n in rows
                if key < row[1] and (not per or team == row[0])
            ),
        )
        for row in rows
    ]
    assert_rows(totals_df, expected)
    assert "SinglePartition" not in get_executed_plan(totals_df)


def test_repeat_rows_across_block_boundaries(spark):
    counts = [1, 9_999, 10_000, 25_001]
    df = spark.createDataFrame([(n,) for n in (None, -1, 0, *counts)], "n BIGINT")
    assert_rows(repeat_rows(df, F.col("n")).groupBy("n").count(), zip(counts, counts))


def test_timeline_handles_ten_years_of_daily_batches(spark):
    days = range(3650)
    timeline = Timeline(
        [2 * day for day in days], [day * 86_400_000_000 for day in days]
    )
    active_batch = timeline.in_force(F.timestamp_seconds(F.col("id") * 43_200))
    result_df = (
        spark.range(-1, 8000)
        .withColumn("batch", active_batch)
        .withColumn("at", timeline.position(F.col("batch")))
    )
    assert_rows(
        result_df,
        [
            (-1, None, None),
            *((n, 2 * min(n // 2, 3649), min(n // 2, 3649)) for n in range(8000)),
        ],
    )


@pytest.mark.parametrize("own", [None, "1m"])
def test_splits_by_size_restores_session_config(spark, setting, own):
    config_key = "spark.sql.files.openCostInBytes"
    if own:
        setting(config_key, own)
    with pytest.raises(OSError), splits_by_size(spark):
        assert spark.conf.get(config_key) == (own or "64k")
        raise OSError("a failure made up for the test")
    assert spark.conf.get(config_key, None) == own


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "x")
