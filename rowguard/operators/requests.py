"""Check logged read requests against the grants."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.naming import USER_PREFIX
from rowguard.operators.access import AUDIENCE, TableAccess
from rowguard.operators.audit import run_timestamp
from rowguard.operators.entitlements import sum_or_zero
from rowguard.operators.joins import lookup_join, totals_before
from rowguard.operators.timeline import Timeline
from rowguard.schemas import GRANT_KEY, POLICY_KEY, TableName
from rowguard.session import materialize

_MICROS_PER_DAY = 86_400_000_000


def authorize_requests(
    requests: DataFrame, audit: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return each distinct request with the `batch_id` active at request time and whether that batch `granted` it."""
    timeline = Timeline.of(audit) if timeline is None else timeline
    join_keys = ["batch_id", *GRANT_KEY]
    distinct_requests = requests.select(
        "request_id", *GRANT_KEY, "requested_at"
    ).distinct()
    requests_with_batch = distinct_requests.withColumn(
        "batch_id", timeline.in_force(F.col("requested_at"))
    )
    grants = audit.select(*join_keys).distinct().withColumn("granted", F.lit(True))
    return lookup_join(requests_with_batch, grants, join_keys, "left").fillna(
        False, ["granted"]
    )


def compute_read_exposure(
    requests: DataFrame,
    audit: DataFrame,
    table: TableName,
    rows: DataFrame,
    arrival_col: str,
    amount: str,
) -> DataFrame:
    """Compute the row count (`n_rows`) and `total` amount that each distinct request on a table could have returned.

    A row counts if it had arrived by request time and the batch active at that time allowed it. Rows arriving between
    consecutive requests are pre-aggregated, and running totals are computed once per audience (all principals and
    batches with the same filters). This avoids joining requests to rows or collecting the rows in a single task.
    """
    reader_key = F.concat(F.col("batch_id").cast("string"), F.lit(" "), "usuario")
    reads = (
        requests.filter(table.matches())
        .select("request_id", "usuario", "requested_at")
        .distinct()
    )
    reads = reads.withColumn(
        "batch_id", Timeline.of(audit).in_force(F.col("requested_at"))
    )
    reads = materialize(reads.withColumn("reader", reader_key))
    grants = (
        audit.filter(table.matches())
        .select(reader_key.alias("reader"), "condiciones")
        .distinct()
    )
    access = TableAccess(
        lookup_join(grants, reads.select("reader").distinct(), ["reader"], "left_semi"),
        rows,
        "reader",
    )
    reads = lookup_join(reads, access.members, ["reader"], "left")

    join_keys = [AUDIENCE, "requested_at"]
    arrivals = access.visible(rows.dropna(subset=[arrival_col])).select(
        AUDIENCE, arrival_col, F.lit(False), amount
    )
    read_events = reads.select(
        *join_keys, F.lit(True).alias("is_request"), F.lit(0).alias("amount")
    ).dropna()
    events = _with_prior_read_count(read_events.union(arrivals), read_events)
    intervals = events.groupBy(AUDIENCE, "day", "n_earlier").agg(
        F.max("requested_at").alias("requested_at"),
        F.bool_or("is_request").alias("is_request"),
        F.count_if(~F.col("is_request")).alias("n_new"),
        sum_or_zero("amount").alias("added"),
    )
    totals = totals_before(
        intervals,
        "requested_at",
        {"n_old": F.col("n_new"), "old": F.col("added")},
        [AUDIENCE],
    )
    exposure = totals.filter("is_request").selectExpr(
        *join_keys, "n_old + n_new AS n_rows", "old + added AS total"
    )
    reads_with_exposure = lookup_join(reads, exposure, join_keys, "left").fillna(
        0, ["n_rows", "total"]
    )
    return reads_with_exposure.select(
        "request_id", "usuario", "requested_at", "batch_id", "n_rows", "total"
    )


def _with_prior_read_count(events: DataFrame, reads: DataFrame) -> DataFrame:
    """Add each event's `day` and `n_earlier`, the number of distinct earlier request times for its audience that day.

    Bucketing by day spreads a skewed audience across tasks and keeps its timestamp arrays small.
    """
    day = F.expr(f"unix_micros(requested_at) DIV {_MICROS_PER_DAY}").alias("day")
    daily = materialize(
        reads.groupBy(AUDIENCE, day).agg(
            F.sort_array(F.collect_set("requested_at")).alias("times")
        )
    )
    max_array_size = daily.agg(F.max(F.size("times"))).first()[0] or 0
    # Use a shuffle hash join to stream the events; a sort-merge join would sort them.
    joined = lookup_join(
        events.select("*", day), daily.hint("shuffle_hash"), [AUDIENCE, "day"], "left"
    )
    joined = joined.withColumn("n_earlier", F.lit(0))
    n_earlier = F.col("n_earlier")
    # Unrolled binary search. With a lambda-based one such as `count_at_most`, Spark copies the array into every row.
    for step in (1 << bit for bit in reversed(range(max_array_size.bit_length()))):
        is_earlier = F.get("times", n_earlier + (step - 1)) < F.col("requested_at")
        joined = joined.withColumn(
            "n_earlier", n_earlier + F.when(is_earlier, step).otherwise(0)
        )
    return joined.drop("times")


def find_unused_grants(
    catalog: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    idle_for: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return active user policies with no request in the `idle_for` period before `as_of`.

    Group policies are excluded because group membership is unknown.
    """
    usage = (
        requests.filter(F.col("requested_at") < run_timestamp(as_of))
        .groupBy(*GRANT_KEY)
        .agg(
            F.countDistinct("request_id").alias("n_requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    user_policies = catalog.filter(F.col("usuario").startswith(USER_PREFIX))
    last_requested_at = F.col("last_requested_at")
    return (
        lookup_join(user_policies, usage, GRANT_KEY, "left")
        .filter(
            last_requested_at.isNull()
            | (last_requested_at < run_timestamp(as_of - idle_for))
        )
        .select(*POLICY_KEY, "usuario", "n_requests", last_requested_at)
        .fillna(0, ["n_requests"])
    )
