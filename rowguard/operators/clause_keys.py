"""Choose each clause's join key, and convert range and prefix predicates into equi-joins on grid cells.

The sorted range endpoints on an axis split it into buckets, and each row is assigned a bucket by binary search. The
cells therefore adapt to the rules for numeric, temporal and string values alike. There are up to three grids, each
16 times coarser than the previous one, and a range is indexed on the finest grid where it spans only a few cells.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.arrays import count_at_most
from rowguard.operators.predicates import SortKey, Comparison, literal_text
from rowguard.session import materialize

# The `key_shape` of a clause with no equality or range predicate.
NO_KEY = 0

_CELLS_PER_RANGE = 16
_MAX_BUCKETS = _CELLS_PER_RANGE**3
_MAX_CUT_CHARS = 64
_FROM = (">", ">=", "LIKE")
_UP_TO = ("<", "<=", "LIKE")


def key_shape(comparisons: dict[int, Comparison]) -> Column:
    """Return the lowest shape ID among a clause's equality and bounded-range `tests`, falling back to open ranges.

    All ranges on the same axis use that axis's lowest shape ID.
    """
    shape_by_axis = {
        comp.axis: shape_id
        for shape_id, comp in reversed(comparisons.items())
        if comp.axis
    }
    axis_shapes = F.lit(
        [
            NO_KEY,
            *(shape_by_axis.get(comp.axis, NO_KEY) for comp in comparisons.values()),
        ]
    )
    equalities = _required_tests(
        [shape_id for shape_id, comp in comparisons.items() if comp.is_key]
    )["shape"]
    lower, upper = (
        F.transform(
            _bounding_tests(ops, comparisons), lambda pred: axis_shapes[pred.shape]
        )
        for ops in (_FROM, _UP_TO)
    )
    selective_shapes = F.concat(equalities, F.array_intersect(lower, upper))
    return F.coalesce(
        F.array_min(selective_shapes),
        F.array_min(F.concat(lower, upper)),
        F.lit(NO_KEY),
    )


def index_by_range(
    clauses: DataFrame, axis: SortKey, comparisons: dict[int, Comparison]
) -> tuple[DataFrame, dict[int, Column]]:
    """Index clauses by the grid cells that their ranges span.

    Return one row per clause and cell (`_key`) on the grid given by the clause's `width`, and a mapping from each
    width to the expression that computes a data row's cell.
    """
    ranges = clauses.withColumns(
        _axis_bounds(
            axis,
            {
                shape_id: comp
                for shape_id, comp in comparisons.items()
                if comp.axis == axis
            },
        )
    )
    boundaries = _cuts(ranges, axis)

    def bucketize(value: Column, width: int) -> Column:
        grid_boundaries = boundaries[width - 1 :: width]
        boundary_array = F.from_json(
            F.lit(json.dumps(grid_boundaries)), "array<string>"
        ).cast(f"array<{axis.sql_type}>")
        return count_at_most(boundary_array, len(grid_boundaries), value)

    first, last = F.col("first"), F.col("last")
    widths = [
        math.ceil((len(boundaries) + 1) / _CELLS_PER_RANGE**level)
        for level in (1, 2, 3)
    ]
    width = F.lit(widths[0])
    for finer_width in widths[1:]:
        is_narrow = (
            F.isnotnull("low")
            & F.isnotnull("high")
            & (last - first < finer_width * _CELLS_PER_RANGE)
        )
        width = F.when(is_narrow, finer_width).otherwise(width)
    buckets = {
        "first": bucketize(F.col("low"), 1),
        "last": F.nvl2("high", bucketize(F.col("high"), 1), F.lit(len(boundaries))),
    }
    cells = F.explode_outer(
        F.expr("sequence(first DIV width, greatest(first, last) DIV width)")
    ).alias("_key")
    indexed = (
        ranges.withColumns(buckets)
        .withColumn("width", width)
        .select("filter_id", "tests", "width", cells)
    )
    return materialize(indexed), {
        width: bucketize(F.expr(axis.position), width).cast("bigint")
        for width in widths
    }


def _required_tests(shapes: list[int]) -> Column:
    """Return the predicates with the given shapes that must hold for the clause to be true."""
    return F.filter(
        "tests", lambda pred: pred.shape.isin(shapes) & (F.size(pred.skips) == 0)
    )


def _bounding_tests(ops: tuple[str, ...], comparisons: dict[int, Comparison]) -> Column:
    """Return the required predicates that bound an axis on one side. LIKE patterns need a literal prefix to count."""
    shapes = [
        shape_id
        for shape_id, comp in comparisons.items()
        if comp.axis and comp.op in ops
    ]
    like_shapes = [
        shape_id for shape_id in shapes if comparisons[shape_id].op == "LIKE"
    ]
    return F.filter(
        _required_tests(shapes),
        lambda pred: ~(
            pred.shape.isin(like_shapes) & pred.literals[0].rlike(r"^.[%_\\]")
        ),
    )


def _axis_bounds(
    axis: SortKey, comparisons: dict[int, Comparison]
) -> dict[str, Column]:
    """Return a clause's `low` and `high` bounds on the axis, null where unbounded."""
    like_shapes = [
        shape_id for shape_id, comp in comparisons.items() if comp.op == "LIKE"
    ]

    def extract_bounds(ops: tuple[str, ...], suffix: Column) -> Column:
        def parse_bound(pred: Column, text: Column) -> Column:
            prefix_bound = F.concat(F.regexp_extract(text, r"^[^%_\\]*", 0), suffix)
            return (
                F.when(pred.shape.isin(like_shapes), prefix_bound)
                .otherwise(text)
                .try_cast(axis.sql_type)
            )

        return F.transform(
            _bounding_tests(ops, comparisons),
            lambda pred: parse_bound(pred, literal_text(pred.literals[0])),
        )

    max_suffix = F.repeat(F.lit(chr(0x10FFFF)), _MAX_CUT_CHARS)
    return {
        "low": F.array_max(extract_bounds(_FROM, F.lit(""))),
        "high": F.array_min(extract_bounds(_UP_TO, max_suffix)),
    }


def _cuts(ranges: DataFrame, axis: SortKey) -> list[str]:
    """Return sorted bucket boundaries as strings, using one endpoint per range.

    If there are too many, they are sampled by hash, which only makes the buckets wider.
    """
    endpoint = F.substring(
        F.coalesce("low", "high").cast("string"), 1, _MAX_CUT_CHARS
    ).alias("text")
    sampled = (
        ranges.select(endpoint)
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(_MAX_BUCKETS - 1)
    )
    return [
        row.text for row in sampled.orderBy(F.col("text").cast(axis.sql_type)).collect()
    ]
