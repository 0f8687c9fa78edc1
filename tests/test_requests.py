"""What logged reads exposed. The requests and grants are made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rowguard.operators import requests
from rowguard.operators.joins import totals_before
from tests.support.builders import SALES, at, table
from tests.support.compare import assert_rows, get_executed_plan

ONE_MICROSECOND = timedelta(microseconds=1)
SALES_SCHEMA = "id BIGINT, arrived TIMESTAMP, amount BIGINT"
GRANTS = [
    (1, "ana", "id >= 0"),
    (1, "ana", "id >= 0"),
    (2, "ana", "id >= 5"),
    (2, "ben", "id >= 0"),
]
BATCH_START_TIMES = {1: at(1, 1), 2: at(1, 3)}


def compute_exposure(spark, read_requests, sales_df):
    requests_df = table(
        spark,
        "read_requests",
        [(request_id, user, *SALES, ts) for request_id, user, ts in read_requests],
    )
    audit_df = table(
        spark,
        "policy_audit",
        [(*SALES, user, "p", sql, BATCH_START_TIMES[n], n) for n, user, sql in GRANTS],
    )
    return requests.compute_read_exposure(
        requests_df, audit_df, SALES, sales_df, "arrived", "amount"
    )


def compute_expected_exposure(read_requests, rows):
    min_ids = {(batch, user): int(sql.split()[-1]) for batch, user, sql in GRANTS}
    for request_id, user, ts in set(read_requests):
        batch = max(
            (batch for batch, start in BATCH_START_TIMES.items() if ts and start <= ts),
            default=None,
        )
        min_id = min_ids.get((batch, user), float("inf"))
        amounts = [
            amount or 0
            for row_id, arrived, amount in rows
            if row_id >= min_id and arrived and arrived <= ts
        ]
        yield request_id, user, ts, batch, len(amounts), sum(amounts)


@pytest.mark.parametrize("n_in_a_day", [0, 32, 300])
def test_exposure_handles_ties_day_boundaries_nulls_and_duplicates(spark, n_in_a_day):
    rng = random.Random(1)
    minutes = [at(1, 5) + timedelta(minutes=minute) for minute in range(24 * 60)]
    boundaries = [
        ts + offset * ONE_MICROSECOND
        for ts in (at(1, 1), at(1, 2, 12), at(1, 3))
        for offset in (-1, 0, 1)
    ]
    request_times = [
        *boundaries,
        *rng.sample(minutes, n_in_a_day),
        at(2, 1),
        at(2, 1),
        None,
    ]
    read_requests = [
        (i, user, ts)
        for i, ts in enumerate(request_times)
        for user in ("ana", "ben", "cruz", None)
    ]
    extreme_times = [
        datetime(year, 12, 30, tzinfo=timezone.utc) for year in (1969, 9999)
    ]
    arrival_times = [
        *boundaries,
        *rng.sample(minutes, 200),
        at(1, 20),
        *extreme_times,
        None,
    ]
    rows = [
        (rng.randrange(10), ts, rng.choice([None, -3, 7, 100])) for ts in arrival_times
    ] * 2
    assert_rows(
        compute_exposure(
            spark, read_requests * 2, spark.createDataFrame(rows, SALES_SCHEMA)
        ),
        compute_expected_exposure(read_requests, rows),
    )


@pytest.mark.parametrize(
    "asked, rows", [([], [(1, at(1, 1), 5)]), ([(1, "ana", at(1, 2))], [])]
)
def test_exposure_with_empty_requests_or_rows(spark, asked, rows):
    assert_rows(
        compute_exposure(spark, asked, spark.createDataFrame(rows, SALES_SCHEMA)),
        compute_expected_exposure(asked, rows),
    )


def test_rows_between_requests_are_aggregated_before_sorting(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        requests,
        "totals_before",
        lambda df, *args: captured_dfs.append(df) or totals_before(df, *args),
    )
    arrival_time = F.timestamp_seconds(F.col("id") + int(at(1, 1).timestamp()))
    sales_df = spark.range(2 * 86_400).withColumns(
        {"arrived": arrival_time, "amount": F.lit(2)}
    )
    read_requests = [(hour, "ana", at(1, 1, hour)) for hour in range(24)]
    expected = [
        (hour, user, ts, 1, 3600 * hour + 1, 7200 * hour + 2)
        for hour, user, ts in read_requests
    ]
    assert_rows(compute_exposure(spark, read_requests, sales_df), expected)
    (aggregated_df,) = captured_dfs
    assert aggregated_df.count() == len(read_requests) + 2
    assert "Sort" not in get_executed_plan(aggregated_df)
