"""Generate random SQL filters over a small table built from the Cartesian product of sample values."""

from datetime import date
from itertools import product

SCHEMA = "n INT, s STRING, d DATE, b BOOLEAN"
COLUMN_TYPES = dict(column.split() for column in SCHEMA.split(", "))

# Values fall on, between and beyond all literals below, so non-equivalent filters differ on at least one row.
ROWS = list(
    product(
        [None, *range(-2, 6)],
        [None, "", "a", "a!", "a OR (b", "a OR (c", "a\0", "b", "c", "it's", "z"],
        [None, *(date(2025, 1, day) for day in (1, 2, 3, 4))],
        [None, True, False],
    )
)

SIMPLE_PREDICATES = [
    *(
        f"n {operator} {value}"
        for operator in ("=", "<>", "<", "<=", ">", ">=")
        for value in (-1, 2, 3)
    ),
    "n BETWEEN 0 AND 3",
    "N not between 1 and 2",
    "n IN (1, 02, 4)",
    "n NOT IN(3,4)",
    "n IS NULL",
    "s = 'a'",
    "s=='b'",
    "s != 'it\\'s'",
    "s IN ('a OR (b', 'b')",
    "s >= 'b'",
    "s LIKE 'a%'",
    "s NOT LIKE 'a%'",
    "s IS NOT NULL",
    "d >= '2025-01-02'",
    "d = '2025-01-03'",
    "b = TRUE",
    "b <> false",
    "b IS NOT TRUE",
    "b IS FALSE",
    "TRUE",
    "FALSE",
]
OTHER_PREDICATES = [
    "b",
    "n % 2 = 0",
    "2 < n",
    "(n + 1) * 0.25 > -0.05 + 1",
    "n -1 = 2",
    "d + INTERVAL 1 DAY > DATE'2025-01-03' - 1",
    "n NOT IN (1, NULL)",
    "n IN (1, 2.0, '3')",
    "n > 1.5",
    "n = '2'",
    "n IN (1, NULL)",
    "n <=> 2",
    "n IS DISTINCT FROM 1",
    "(n = 1 OR NULL)",
    "upper(s) = 'A'",
    "substr(s, 1, 1) IN ('a', 'z')",
    "s LIKE '%_s'",
    's = "a"',
    """`s` IN ("it's", 'b', "\\"")""",
    "s = 'it''s'",
    "s <> r'\\'",
    "d < DATE '2025-01-03'",
    "n = 1 /* OR */",
    "array(n, 1)[0] = 1",
    "CASE WHEN n > 1 OR b THEN s = 'a' AND b ELSE TRUE END",
    "exists(array(1, 2), x -> x = n OR x = 5)",
]


def generate_random_filter(rng, predicates, depth=3):
    if depth == 0 or rng.random() < 0.25:
        return rng.choice(["{}"] * 6 + ["NOT {}", "not not ({})"]).format(
            rng.choice(predicates)
        )
    left, right = (generate_random_filter(rng, predicates, depth - 1) for _ in range(2))
    return rng.choice(["{}", "({})", "({})", "NOT ({})"]).format(
        f"{left} {rng.choice(['AND', 'or'])} {right}"
    )
