"""Compare results as multisets of rows."""

from collections import Counter
from datetime import datetime, timezone


def plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return plain(list(value.values()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(df):
    """Collect a DataFrame's rows as normalized tuples, with timestamps in UTC."""
    return [plain(row) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected):
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(plain, expected))
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} rows too many, such as {list(extra)[:3]}\n"
            f"{missing.total()} rows missing, such as {list(missing)[:3]}"
        )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
