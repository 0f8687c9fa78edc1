"""A small company with everything awkward. All users, rules and damaged files here are made up for the tests."""

import random
from datetime import date, timedelta

from rowguard.queries.company import ACCOUNTS, INVOICES, TIMESHEETS, employee_principal
from tests.support.builders import HEADER, at, build_csv_sheet, workbook

SPECIAL_CHARS_TABLE = ("pro`ject\\", "Año", "t😀")
MISSING_TABLE = ("corp-dw", "old", "invoices")
EMPLOYEE_PRINCIPALS = [
    employee_principal(name)
    for name in ("nerea", "fenna", "maro", "dunia", "olmo", "tavi", "iñés")
]
PRINCIPALS = [
    *EMPLOYEE_PRINCIPALS,
    "user:a.b@x",
    "user:a_b@x",
    "user:A.b@x",
    "user:o'h\\a@x",
    "group:g@x",
    "user:￮",
    "user:😀",
]
BRANCHES = [f"B{number}" for number in range(8)]

INVOICE_CONDITIONS = [
    *(("branch", f"= '{branch}'") for branch in BRANCHES),
    ("BRANCH ", "in('B1',\n'B2', 'B1')"),
    ("branch", "= 'B3' OR market = 'BRU'"),
    ("branch", "= 'B4' or branch = 'B5'"),
    ("market", "IS NULL"),
    ("market", "NOT IN ('ALV', 'CEN')"),
    ("market", "IN (SELECT market FROM markets WHERE zone_name = 'north')"),
    ("UPPER(TRIM(market))", "= 'ALV'"),
    ("NOT (market", "= 'ALV' AND amount_cents > 10)"),
    ("channel", "IN ('kiosk OR app', 'mail (bulk)', 'a, \"b\"')"),
    ("channel", "LIKE '%ai_ (%'"),
    ("note", "= 'it\\'s \\\\'"),
    ("status", "<> 'void'"),
    ("account_id", "IN (1, 2, 03)"),
    ("amount_cents", "BETWEEN -5 AND 40"),
    ("amount_cents", "NOT BETWEEN 10 AND 90"),
    ("amount_cents", ">= 49.5"),
    ("amount_cents", "% 2 = 0"),
    ("issued_at", ">= '2025-02-01'"),
]
ACCOUNT_CONDITIONS = [
    *INVOICE_CONDITIONS[:14],
    ("contact.city", "= 'San Orvél'"),
    ("opened_on", "< '2024-06-01'"),
    ("credit_cents", "IS NOT NULL"),
]
OTHER_CONDITIONS = [
    ("score", "> 1"),
    ("Note", "= 'a\t\xa0\u200b\"'"),
    ("note", "IN ( 'x, y' ,-7 )"),
    ("note", "= ''"),
]
INVALID_CONDITIONS = [
    ("nope", "= 1"),
    ("account_id", "+ 1"),
    ("account_id", "> 0 junk"),
    ("account_id", "= 1) OR (1=1"),
    ("market", "= 'BRU"),
    ("market", " "),
    ("", ""),
]
CONDITIONS_BY_TABLE = {INVOICES: INVOICE_CONDITIONS, ACCOUNTS: ACCOUNT_CONDITIONS}
WEIGHTED_TABLES = (
    [INVOICES] * 6 + [ACCOUNTS] * 3 + [TIMESHEETS, SPECIAL_CHARS_TABLE, MISSING_TABLE]
)


def tables(seed):
    rng = random.Random(seed)
    return {
        "rule_files": _generate_rule_files(rng),
        "access_rules": [
            (3 * n, *rule)
            for n, rule in enumerate(_generate_rules(rng, 260, invalid=True))
        ][::-1],
        "warehouse_tables": _build_warehouse_tables(),
        "live_policies": [
            (*policy[:4], f"p`{n}\\", policy[5])
            for n, policy in enumerate(_policies(rng, 110))
        ],
        "policy_audit": _generate_audit_rows(rng),
        "read_requests": _generate_requests(rng),
        "invoices": _generate_invoices(rng),
        "accounts": _generate_accounts(rng),
        "markets": [
            ("ALV", "Alvessa", "north"),
            ("BRU", "Brumora", "south"),
            ("CEN", "Cendria", None),
        ],
    }


def _build_warehouse_tables():
    def parse_columns(schema):
        return [tuple(column.split(" ", 1)) for column in schema.split("; ")]

    shared_schema = "account_id BIGINT; branch STRING; market STRING"
    invoice_schema = "channel STRING; status STRING; amount_cents BIGINT; issued_at TIMESTAMP; note STRING"
    account_schema = "credit_cents BIGINT; opened_on DATE; contact STRUCT<email: STRING, city: STRING>; city STRING"
    other_columns = [
        *parse_columns("Score DOUBLE; note STRING; note STRING"),
        (None, "INT"),
    ]
    return [
        (*INVOICES, parse_columns(f"{shared_schema}; {invoice_schema}")),
        (*ACCOUNTS, parse_columns(f"{shared_schema}; {account_schema}")),
        (*TIMESHEETS, other_columns),
        (*SPECIAL_CHARS_TABLE, other_columns),
        ("corp-dw", "billing", "unused", []),
    ]


def _generate_rules(rng, count, invalid=False):
    rules = []
    for _ in range(count):
        table = rng.choice(WEIGHTED_TABLES)
        conditions = CONDITIONS_BY_TABLE.get(table, OTHER_CONDITIONS)
        incomplete_conditions = [(None, None)] * 8 + [("market", None), (None, "= 1")]
        first_condition = rng.choice(
            INVALID_CONDITIONS
            if invalid and rng.random() < 0.08
            else conditions * 4 + incomplete_conditions[-4:]
        )
        principal = rng.choice(PRINCIPALS)
        principal = rng.choice(
            [principal, principal.removeprefix("user:")] * 12 + [None, ""]
        )
        table_keys = [rng.choice([key] * 60 + [None, ""]) for key in table]
        rules += [
            (
                *table_keys,
                principal,
                *first_condition,
                *rng.choice(conditions + incomplete_conditions),
            )
        ] * rng.choice([1] * 9 + [2])
    return rules


def _policies(rng, count):
    policies = []
    for _ in range(count):
        table = rng.choice([*WEIGHTED_TABLES, ("corp-dw", "billing", "unused")])
        conditions = (
            CONDITIONS_BY_TABLE.get(table, OTHER_CONDITIONS) * 8 + INVALID_CONDITIONS
        )
        disjuncts = [
            " AND ".join(map(" ".join, rng.sample(conditions, 3)))
            for _ in range(rng.randint(1, 3))
        ]
        filter_sql = rng.choice([" OR ", " or "]).join(
            rng.choice(["({})", "{}"]).format(disjunct) for disjunct in disjuncts
        )
        filter_sql = rng.choice(["{}"] * 6 + ["({})", "({}) AND TRUE", " {} "]).format(
            filter_sql
        )
        principals = rng.sample(PRINCIPALS, rng.choice([1] * 12 + [2]))
        policies += [
            (*table, principal, f"p{rng.randrange(12)}", filter_sql)
            for principal in principals
        ]
    allow_all_policies = [
        (*table, f"user:twin{n}", "twin", "TRUE")
        for table in (INVOICES, ACCOUNTS, TIMESHEETS)
        for n in range(3)
    ]
    return (
        policies
        + allow_all_policies
        + [(*table, "user:blind", "blind", "FALSE") for table in (INVOICES, ACCOUNTS)]
    )


def _generate_audit_rows(rng):
    """Generate audit rows where batch 3 is purged, batch 5 starts after batch 6, and a later run reuses batch ID 1."""
    policy_pool = [(*policy, f"h{rng.randrange(90)}") for policy in _policies(rng, 120)]
    runs = [
        (1, at(1, 5)),
        (2, at(2, 1)),
        (4, at(2, 10)),
        (1, at(2, 12)),
        (6, at(3, 1)),
        (5, at(3, 5)),
        (7, at(3, 20)),
    ]
    statuses = [None, "VIGENTE"]
    rows = [
        (
            *policy[:6],
            started_at + timedelta(minutes=rng.randrange(3)),
            batch_id,
            policy[6],
            rng.choice(statuses),
        )
        for batch_id, started_at in runs
        for policy in rng.sample(policy_pool, 100)
    ]
    late_arriving_row = (
        *INVOICES,
        EMPLOYEE_PRINCIPALS[0],
        "late",
        "TRUE",
        at(3, 30),
        1,
        "late",
        None,
    )
    return [*rows, *rng.sample(rows, 40), late_arriving_row]


def _generate_requests(rng):
    rows = []
    for request_id in range(900):
        base_time = rng.choice([at(1, 2), at(2, 1), at(3, 1, 23, 55), at(4, 1)])
        requested_at = base_time + timedelta(
            minutes=rng.choice([0, 1, 2, 3, 4] * 9 + [-1, 5, 10])
        )
        table = rng.choice(
            [*WEIGHTED_TABLES, (None, "billing", "invoices"), ("x", "y", "z")]
        )
        principal = rng.choice([*PRINCIPALS, None])
        rows.append(
            (
                request_id,
                principal,
                *table,
                requested_at,
                requested_at + timedelta(rng.randrange(90)),
            )
        )
    return rows + rng.sample(rows, 90)


def _generate_invoices(rng):
    def choose_nullable(values):
        return rng.choice([*values, None])

    rows = [
        (
            rng.randrange(500),
            choose_nullable(range(14)),
            choose_nullable(BRANCHES + ["B0"] * 4),
            choose_nullable(["ALV", "BRU", "CEN", "alv ", "ZZZ"]),
            choose_nullable(["web", "kiosk OR app", "mail (bulk)", 'a, "b"']),
            choose_nullable(["paid", "void"]),
            choose_nullable(range(-10, 100, 5)),
            choose_nullable([at(1, 31, 23, 59), at(2, 1), at(3, 9)]),
            rng.choice([at(1, 2), at(1, 20), at(2, 1), at(2, 15), at(3, 6), at(3, 25)]),
            choose_nullable(["it's \\", "", "x" * 3000]),
        )
        for _ in range(600)
    ]
    return rows + rng.sample(rows, 60)


def _generate_accounts(rng):
    return [
        (
            account_id,
            f"A{account_id}",
            "Same name",
            rng.choice([*BRANCHES, None]),
            rng.choice(["ALV", "BRU", "CEN", None]),
            rng.choice(["retail", "Retail", None]),
            rng.choice([0, 500, None]),
            rng.choice([date(2024, 5, 31), date(2024, 6, 1), None]),
            rng.choice([None, (None, None), ("a@x", "San Orvél")]),
            rng.choice([None, [], ["b", None, "a"]]),
        )
        for account_id in range(1, 120)
    ]


def _generate_rule_files(rng):
    wide_header = [
        *HEADER,
        "DIMENSION_10",
        "Condicion_10",
        "Condicion_3",
        "dimension_x_3",
        "Dimension_4",
        "condicion_4",
        None,
    ]
    wide_row = (
        "p",
        None,
        "t",
        "u",
        "a",
        "= 1",
        None,
        "= 2",
        "b",
        "= 3",
        "= 4",
        "c",
        "d",
        "= 5",
        "e",
    )
    deliveries = {
        1: {
            "a.csv": build_csv_sheet(*_generate_rules(rng, 60)),
            "b.xlsx": workbook(*_generate_rules(rng, 30)),
        },
        2: {"a.csv": build_csv_sheet(), "b.xlsx": workbook()},
        3: {"a.csv": build_csv_sheet(*_generate_rules(rng, 90, invalid=True))},
        4: {"readme": b"no sheets today"},
        6: {
            "Z año+100%.CSV": b"\xef\xbb\xbf\r\n"
            + build_csv_sheet(*_generate_rules(rng, 50), (), newline="\r\n"),
            "_hidden/.a:b[1].csv": build_csv_sheet(
                *_generate_rules(rng, 20), header=list("abcdefgh")
            ).rstrip(),
            "../same.xlsx": workbook(*_generate_rules(rng, 20)),
            "../same.XLSX": workbook(*_generate_rules(rng, 20), ()),
            "empty.csv": b"",
            "latin.csv": build_csv_sheet(("año",)).decode().encode("latin-1"),
            "cut.csv": build_csv_sheet(*_generate_rules(rng, 3))
            + b'a,b,c,d,e,f,g,"IN (1,',
            "ragged.csv": build_csv_sheet(*_generate_rules(rng, 3)) + b"a,b\n",
            "wide.csv": build_csv_sheet((), wide_row, header=wide_header),
            "wide.xlsx": workbook(wide_row),
            "cut.xlsx": workbook(*_generate_rules(rng, 3))[:300],
            "old.XLS": b"\xd0\xcf",
            "copy.csv.bak": build_csv_sheet(*_generate_rules(rng, 3)),
            "dotted.dir/..csv": build_csv_sheet(*_generate_rules(rng, 3)),
        },
    }
    return [
        (
            f"in/{day}/{name}",
            date(2025, 4, day),
            at(4, day + 3 * name.endswith("b.xlsx") * (day == 2)),
            content,
        )
        for day, files in deliveries.items()
        for name, content in files.items()
    ]
