"""Distributed execution of the recursive `voronoi` join, with one Spark pass per recursion level.

A region too large for one task is partitioned across several, each of which receives all of its pivots and assigns
members to subregions. A region that fits is joined in a single task. If only one side fits, it is joined with each
partition of the other side. If the previous split failed to halve the pair count, both sides are partitioned. As a
result, depth is logarithmic, no task holds more than two partitions, and only pairs ruled out by the triangle
inequality are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.llm.tables import ScratchSpace
from rowguard.llm.voronoi import (
    LEFT,
    N_PIVOTS,
    RIGHT,
    WITH_ITSELF,
    Link,
    Member,
    MetricJoin,
)
from rowguard.operators.joins import lookup_join

PART_SHINGLES = 500_000

# Fixed overhead added to each set's shingle count, which also bounds the number of sets per partition.
_SET_WEIGHT = 2000
_PIVOT = -1
_ROWS_PER_BATCH = 10_000
# Each result row of a level is either a link or a region member for the next level.
_RESULT_COLUMNS = {name: "bigint" for name in (*Link._fields, "set_no", "side")} | {
    "region": "string",
    "limit": "double",
}
_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}


def metric_links(
    sets: DataFrame,
    components: DataFrame,
    join: MetricJoin,
    scratch: ScratchSpace,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Return the distinct `Link`s within each candidate component.

    `sets` has `set_no`, `n_shingles`, `typicality` and `shingles`; `components` has `set_no` and `island`, the
    component id.
    """
    members = components.select(
        "set_no",
        F.lit(WITH_ITSELF).cast("bigint").alias("side"),
        F.col("island").cast("string").alias("region"),
        F.lit(float("inf")).alias("limit"),
    )
    schema = ", ".join(map(" ".join, _RESULT_COLUMNS.items()))
    links = []
    while not links or not members.isEmpty():
        member_stats = lookup_join(
            members, sets.select("set_no", "n_shingles", "typicality"), ["set_no"]
        )
        tasks = _plan_tasks(scratch.keep(member_stats), part_shingles)
        task_inputs = lookup_join(
            tasks, sets.select("set_no", "typicality", "shingles"), ["set_no"]
        )
        sorted_inputs = task_inputs.repartition("region", "task").sortWithinPartitions(
            "region", "task", "set_no"
        )
        results = scratch.keep(
            sorted_inputs.mapInArrow(partial(_run_tasks, join), schema)
        )
        links.append(results.filter("region IS NULL").select(*Link._fields))
        members = results.filter("region IS NOT NULL").drop(*Link._fields)
    return reduce(DataFrame.union, links).distinct()


def _summarize_regions(members: DataFrame, part_shingles: int) -> DataFrame:
    """Return per-side partition counts (`parts`), `pivots` and a `splits` flag for each region with candidate pairs."""
    side_filters = [F.col("side") == side for side in (WITH_ITSELF, LEFT, RIGHT)]
    n_self_join, n_left, n_right = (
        F.count_if(on_side).cast("double") for on_side in side_filters
    )
    weight = F.least(F.col("n_shingles") + _SET_WEIGHT, F.lit(part_shingles))
    part_counts = [
        F.ceil(F.sum(F.when(on_side, weight).otherwise(0)) / part_shingles)
        for on_side in side_filters
    ]
    # Near-duplicates cluster around their original, which has the most common shingles. Other pivots are pseudorandom.
    scores = [
        F.col("typicality"),
        *(F.xxhash64("region", "set_no", F.lit(seed)) for seed in range(1, N_PIVOTS)),
    ]
    regions = members.groupBy("region").agg(
        (n_self_join * (n_self_join - 1) / 2 + n_left * n_right).alias("n_pairs"),
        F.min("limit").alias("limit"),
        F.array(*part_counts).alias("parts"),
        F.array_distinct(
            F.array(
                *(F.max_by("set_no", F.struct(score, "set_no")) for score in scores)
            )
        ).alias("pivots"),
    )
    too_large = (
        F.col("parts")[WITH_ITSELF]
        + F.least(F.col("parts")[LEFT], F.col("parts")[RIGHT])
        > 1
    )
    should_split = too_large & (F.col("n_pairs") <= F.col("limit"))
    return regions.filter("n_pairs > 0").select(
        "region", "n_pairs", "parts", "pivots", should_split.alias("splits")
    )


def _plan_tasks(members: DataFrame, part_shingles: int) -> DataFrame:
    """Assign sets to tasks. Return `region`, `task`, `side`, `set_no` and the region's `n_pairs` per assignment."""

    def index_range(count: Column) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), count - 1)

    def hash_partition(count: Column) -> Column:
        return F.pmod(F.xxhash64("set_no", "region"), count)

    def assign(left_part: Column, right_part: Column, side: Column) -> Column:
        return F.struct(
            F.concat_ws("x", left_part, right_part).alias("task"),
            side.cast("bigint").alias("side"),
        )

    side = F.col("side").cast("int")
    part_counts = F.col("parts")
    n_parts = part_counts[WITH_ITSELF] + part_counts[LEFT] + part_counts[RIGHT]
    pivot_tasks = F.transform(
        index_range(n_parts), lambda part: assign(part, part, F.lit(_PIVOT))
    )
    member_tasks = F.array(
        assign(hash_partition(n_parts), hash_partition(n_parts), side)
    )

    def assign_join_task(other_part: Column) -> Column:
        part = hash_partition(part_counts[side])
        is_left = (side == LEFT) | ((side == WITH_ITSELF) & (part < other_part))
        is_right = (side == RIGHT) | (part > other_part)
        task = F.when(is_left, assign(part, other_part, F.lit(LEFT))).when(
            is_right, assign(other_part, part, F.lit(RIGHT))
        )
        return task.otherwise(assign(part, part, side))

    join_tasks = F.transform(
        index_range(part_counts[(LEFT + RIGHT - side) % 3]), assign_join_task
    )
    is_pivot = F.array_contains("pivots", F.col("set_no"))
    assignments = (
        F.when(~F.col("splits"), join_tasks)
        .when(is_pivot, pivot_tasks)
        .otherwise(member_tasks)
    )
    enriched_members = lookup_join(
        members, _summarize_regions(members, part_shingles), ["region"]
    )
    return enriched_members.select("region", "n_pairs", "set_no", F.inline(assignments))


def _run_tasks(
    join: MetricJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    tasks = groupby(rows, lambda row: (row["region"], row["task"]))
    results = (
        result for _, task_rows in tasks for result in _run_task(join, list(task_rows))
    )
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in _RESULT_COLUMNS.items()}
    )
    while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _run_task(join: MetricJoin, rows: list[dict]) -> Iterator[dict]:
    sets = [
        Member(
            row["set_no"],
            row["side"],
            row["typicality"],
            np.frombuffer(row["shingles"], np.uint64),
        )
        for row in rows
    ]
    pivots = [member for member in sets if member.side == _PIVOT]
    if not pivots:
        yield from (link._asdict() for link in set(join.join(sets)))
        return
    links, placements = join.split(sets, pivots)
    yield from (link._asdict() for link in links)
    region = rows[0]["region"]
    max_pairs = rows[0]["n_pairs"] / 2
    for member_index, subregion, side in zip(*placements):
        yield {
            "set_no": sets[member_index].set_no,
            "side": side,
            "region": f"{region}/{subregion}",
            "limit": max_pairs,
        }
