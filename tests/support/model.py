"""Expected results for the jobs that cannot be expressed as a single SQL statement.

Everything is computed by brute force in memory, and DuckDB evaluates each filter separately. A public method of
`Model` named after a job returns that job's expected rows.
"""

import copy
import re
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, time
from functools import cache, cached_property, reduce
from itertools import combinations

import duckdb

from rowguard.queries.company import (
    ACCOUNTS,
    INVOICES,
    RUN_AT,
    SCHEMAS,
    employee_principal,
)
from tests.support import sheet_model
from tests.support.compare import plain
from tests.support.sheet_model import (
    atoms,
    compile_expected_policies,
    principal,
    rule_text,
)

Rule = namedtuple("Rule", "number user text atoms half")


def to_duckdb_dialect(text):
    """Convert backslash escapes in SQL string literals to DuckDB syntax."""

    def requote(literal):
        return "'" + re.sub(r"\\(.)", r"\1", literal[1]).replace("'", "''") + "'"

    return re.sub(r"'((?:[^'\\]|\\.)*)'", requote, text)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def compute_invoice_totals(invoices):
    return len(invoices), sum(invoice.amount_cents or 0 for invoice in invoices)


def version(invoice):
    return invoice.invoice_id, invoice.status, invoice.received_at


class Tables:
    """A folder of Parquet tables loaded into DuckDB, with helpers shared by the reference models."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.db = duckdb.connect()
        self.db.execute("SET timezone = 'UTC'; SET explain_output = 'all'")
        for name in SCHEMAS:
            self.db.execute(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")

    @cache
    def rows(self, table):
        relation = self.db.sql(f"FROM {table} ORDER BY rowid")
        row_type = namedtuple("Row", relation.columns)
        return [row_type(*plain(values)) for values in relation.fetchall()]

    @cached_property
    def warehouse(self):
        return {row[:3]: row.table_columns for row in self.rows("warehouse_tables")}

    @cache
    def is_valid(self, source, predicate):
        try:
            result = self.db.sql(
                f"SELECT ({to_duckdb_dialect(predicate)}) FROM {source}"
            )
        except duckdb.Error:
            return False
        if (
            result.types != ["BOOLEAN"]
            or sheet_model.compute_paren_depths(predicate) is None
        ):
            return False
        # DuckDB implicitly casts numeric and string operands of AND to BOOLEAN, which standard SQL does not allow.
        plans = self.db.execute(
            f"EXPLAIN (FORMAT JSON) FROM {source} WHERE {to_duckdb_dialect(predicate)}"
        ).fetchall()
        return not re.search(r"[^'] AS BOOLEAN", dict(plans)["logical_plan"])

    def stand_in(self, table):
        """Build a placeholder subquery with the registered schema of a warehouse table."""
        types = {
            name: dtype.replace("ARRAY<STRING>", "STRING[]")
            for name, dtype in self.warehouse[table]
            if name
        }
        columns = (
            f"NULL::{dtype.translate(str.maketrans('<>:', '() '))} AS {name}"
            for name, dtype in types.items()
        )
        return f"(SELECT 1, {', '.join(columns)})"

    def status(self, rule):
        if not all(rule[:4]):
            return "missing_key"
        if rule[:3] not in self.warehouse:
            return "unknown_table"
        if not atoms(rule):
            return "no_conditions"
        if not all(
            self.is_valid(self.stand_in(rule[:3]), atom) for atom in atoms(rule)
        ):
            return "invalid_predicate"
        return (
            "half_pair" if 1 in (rule[4:6].count(None), rule[6:8].count(None)) else "ok"
        )

    @cache
    def passing(self, table, predicate):
        """Return the IDs of the rows that match a predicate."""
        if not self.is_valid(table, predicate):
            return frozenset()
        matches = self.db.sql(
            f"SELECT rowid FROM {table} WHERE {to_duckdb_dialect(predicate)}"
        ).fetchall()
        return frozenset(row_id for (row_id,) in matches)

    def seen(self, table, policies=None):
        """Return the visible row IDs for each principal with a policy on the table."""
        visible_ids = defaultdict(set)
        for policy in self.rows("live_policies") if policies is None else policies:
            if policy[:3] == table:
                visible_ids[policy.usuario] |= self.passing(
                    table.tabla, policy.condiciones
                )
        return visible_ids

    def pick(self, row_ids, table=INVOICES):
        rows = self.rows(table.tabla)
        return [rows[row_id] for row_id in row_ids]

    @cache
    def visible(self, table):
        return {
            user: self.pick(row_ids, table)
            for user, row_ids in self.seen(table).items()
        }

    @cached_property
    def batches(self):
        return dict(group_by(self.rows("policy_audit"), lambda row: row.batch_id))

    @cached_property
    def starts(self):
        return {
            batch_id: min(row.fecha for row in rows)
            for batch_id, rows in self.batches.items()
        }

    def in_force(self, as_of):
        return max(
            (batch_id for batch_id, start in self.starts.items() if start <= as_of),
            default=None,
        )

    def grants(self, batch_id):
        return {row[:4] for row in self.batches.get(batch_id, [])}

    @cached_property
    def usable(self):
        invoice_rules = sorted(
            (row[0], row[1:])
            for row in self.rows("access_rules")
            if row[1:4] == INVOICES
        )
        return [
            Rule(
                rule_no,
                principal(rule[3]),
                rule_text(rule),
                atoms(rule),
                self.status(rule) == "half_pair",
            )
            for rule_no, rule in invoice_rules
            if self.status(rule) in ("ok", "half_pair")
        ]

    @cached_property
    def files(self):
        """`(path, delivery, status, rules)` for each rule file, sorted by path."""
        return [
            (*row[:2], *sheet_model.load(row.file_path, row.content))
            for row in sorted(self.rows("rule_files"))
        ]

    @cached_property
    def deliveries(self):
        """The rules of each delivery, oldest first."""
        files_by_day = group_by(self.files, lambda file: file[1])
        return {
            day: [rule for file in files_by_day[day] for rule in file[3]]
            for day in sorted(files_by_day)
        }

    def delivered(self, index):
        """Return the rules of the first (0), last (-1) or second-to-last (-2) delivery."""
        return next(iter(list(self.deliveries.values())[index : index + 1 or None]), [])

    def accepted(self, rules):
        """Return a delivery's compiled policies, or an empty list if a sync would reject it."""
        return (
            []
            if "invalid_predicate" in map(self.status, rules)
            else compile_expected_policies(rules, self.warehouse)
        )


class InboxModel(Tables):
    def _read(self, extension):
        files = (file for file in self.files if file[0].lower().endswith(extension))
        return [
            (path, row_no, *rule)
            for path, _, _, rules in files
            for row_no, rule in enumerate(rules, 1)
        ]

    def read_rules_csv(self):
        return self._read(".csv")

    def read_workbooks(self):
        return self._read(".xlsx")

    export_rules_csv = read_workbooks

    def replace_rules(self):
        return [(rule_no, *rule) for rule_no, rule in enumerate(self.delivered(-1), 1)]

    def compile_wide_sheets(self):
        for file in self.rows("rule_files"):
            header, *records = (
                file.file_path.lower().endswith(".csv")
                and sheet_model.parse_csv_records(file.content)
                or [()]
            )
            if len(header) <= 8 or any(
                len(record) != len(header) for record in records
            ):
                continue
            column_pairs = {
                index: header.index(condition_col)
                for index, name in enumerate(header)
                if re.match("(?i)dimension_", name or "")
                and (condition_col := re.sub(".*_", "Condicion_", name)) in header
            }
            for row_no, record in enumerate(records, 1):
                if predicates := [
                    f"{record[a]} {record[b]}"
                    for a, b in column_pairs.items()
                    if record[a] and record[b]
                ]:
                    yield file.file_path, row_no, len(
                        predicates
                    ), f"({' AND '.join(predicates)})"

    def delivery_rule_diff(self):
        before = Counter(self.delivered(-2))
        after = Counter(self.delivered(-1))
        return [
            (*rule, before[rule], after[rule])
            for rule in before | after
            if before[rule] != after[rule]
        ]

    def validate_rules(self):
        return [
            (row.rule_no, self.status(row[1:])) for row in self.rows("access_rules")
        ]

    def policy_validity(self):
        policies = (
            policy
            for policy in self.rows("live_policies")
            if policy[:3] in self.warehouse
        )
        return [
            (
                *p[:3],
                p.policy_name,
                p.usuario,
                self.is_valid(self.stand_in(p[:3]), p.condiciones),
            )
            for p in policies
        ]

    def decompile_policies(self):
        for policy in self.rows("live_policies"):
            for numbered_disjunct in enumerate(
                sheet_model.pieces(policy.condiciones), 1
            ):
                yield *policy[
                    :3
                ], policy.policy_name, policy.usuario, *numbered_disjunct


class SyncModel(Tables):
    @property
    def _last(self):
        return max(self.batches, default=0)

    @cached_property
    def _policies(self):
        return self.accepted(self.delivered(-1))

    def _catalog(self, keep_unlisted):
        if not self._policies:
            return self.rows("live_policies")
        listed_tables = {rule[:3] for rule in self.delivered(-1) if all(rule[:3])}
        retained = [
            row
            for row in self.rows("live_policies")
            if keep_unlisted and row[:3] not in listed_tables
        ]
        return retained + list(
            {
                (policy[:3], policy[4]): policy[:6] for policy in sorted(self._policies)
            }.values()
        )

    def sync_with_diff(self):
        audit_rows = [
            (*row[:6], row.hash_id)
            for row in self.batches.get(self._last, [])
            if self._policies
        ]
        old, new = (
            {(row[6], row[2]): row[:6] for row in sorted(rows)[::-1]}
            for rows in (audit_rows, self._policies)
        )
        for key, policy in (old | new).items():
            state = (
                "NUEVA"
                if key not in old
                else "EXISTENTE" if key in new else "ELIMINADA"
            )
            yield self._last + 1, key[0], state, RUN_AT, *policy

    def sync_with_status(self):
        history = [
            row._replace(estado="DEPRECADO") if self._policies else row
            for row in self.rows("policy_audit")
        ]
        return history + [
            (*policy[:6], RUN_AT, self._last + 1, policy[6], "VIGENTE")
            for policy in self._policies
        ]

    def sync_with_legacy_diff(self):
        old, new = (
            compile_expected_policies(self.delivered(i), self.warehouse, legacy=True)
            for i in (0, -1)
        )
        before, after = (
            Counter(policy[6] for policy in policies) for policies in (old, new)
        )
        states = [
            (policy, state)
            for policy in new
            for state in ["EXISTENTE"] * before[policy[6]] or ["NUEVA"]
        ]
        states += [(policy, "ELIMINADA") for policy in old if not after[policy[6]]]
        return [(2, policy[6], state, RUN_AT, *policy[:6]) for policy, state in states]

    def sync_first_run(self):
        return [
            (1, policy[6], "NUEVA", RUN_AT, *policy[:6])
            for policy in self.accepted(self.delivered(0))
        ]

    def sync_full_scope(self):
        return self._catalog(keep_unlisted=False)

    def discover_tables(self):
        replacements = {
            "varchar[]": "array<string>",
            "varchar": "string",
            " with time zone": "",
            ", ": ",",
            " ": ":",
        }
        for table in ("invoices", "accounts", "markets"):
            for ordinal, (name, dtype, *_) in enumerate(
                self.db.sql(f"DESCRIBE {table}").fetchall(), 1
            ):
                dtype = reduce(
                    lambda text, pair: text.replace(*pair),
                    replacements.items(),
                    dtype.lower(),
                )
                yield *INVOICES[:2], table, ordinal, name, dtype.translate(
                    str.maketrans("()", "<>")
                )

    def sync_named_sheet(self):
        model = copy.copy(self)
        schemas = group_by(self.discover_tables(), lambda column: column[:3])
        model.warehouse = {
            table: [(col[4], col[5].upper()) for col in columns]
            for table, columns in schemas.items()
        }
        latest_files = [file for file in self.files if file[1] == max(self.deliveries)]
        model.deliveries = {day: rules for _, day, _, rules in latest_files[:1]}
        model._policies = model.accepted(model.delivered(-1))
        return model._catalog(keep_unlisted=True)

    def sync_restart(self):
        finished = [
            ("finished", self._last + bool(self._policies), *row)
            for row in self._catalog(keep_unlisted=True)
        ]
        return [
            ("stopped", self._last, *row) for row in self.rows("live_policies")
        ] + finished

    def sync_stream(self):
        runs = [
            (day, policies)
            for day, rules in self.deliveries.items()
            if (policies := self.accepted(rules))
        ]
        for run_no, (day, policies) in enumerate(runs, 1):
            state = "VIGENTE" if run_no == len(runs) else "DEPRECADO"
            for policy in policies:
                yield *policy[:6], datetime.combine(
                    day, time()
                ), self._last + run_no, policy[6], state

    def sync_preflight(self):
        for day, rules in self.deliveries.items():
            n_rejected = sum(
                file[1] == day and file[2] != "accepted" for file in self.files
            )
            statuses, policies = Counter(
                map(self.status, rules)
            ), compile_expected_policies(rules, self.warehouse)
            n_invalid = statuses["invalid_predicate"]
            n_half_pairs = statuses["half_pair"]
            n_collisions = sum(
                n > 1
                for n in Counter(
                    (policy[:3], policy[4]) for policy in policies
                ).values()
            )
            passes = bool(policies) and not n_invalid
            passes_strict = passes and not n_rejected + n_half_pairs + n_collisions
            yield day, n_rejected, len(rules), n_invalid, n_half_pairs, len(
                policies
            ), n_collisions, passes, passes_strict


class ReadModel(Tables):
    def _own(self, name, table=INVOICES):
        return self.visible(table).get(employee_principal(name), [])

    def secure_read(self):
        return self._own("nerea")

    def secure_stream(self):
        return self._own("iñés")

    def secure_read_lookup(self):
        return [
            (a.account_id, a.account_name, a.market, a.segment, *a[-2:])
            for a in self._own("olmo", ACCOUNTS)
        ]

    def secure_read_large_policy(self):
        return [
            (a.account_id, a.account_code, a.branch, a.credit_cents)
            for a in self._own("tavi", ACCOUNTS)
        ]

    def secure_summary(self):
        row_ids = set().union(
            *(
                self.passing("invoices", r.text)
                for r in self.usable
                if r.user == employee_principal("nerea")
            )
        )
        return [
            (market, *compute_invoice_totals(rows))
            for market, rows in group_by(
                self.pick(row_ids), lambda row: row.market
            ).items()
        ]

    def secure_views(self):
        zones = {row.market: row.zone_name for row in self.rows("markets")}
        for name in ("nerea", "fenna", "maro", "dunia"):
            segments = {
                account.account_id: account.segment
                for account in self._own(name, ACCOUNTS)
            }
            matched = [row for row in self._own(name) if row.account_id in segments]
            for key, rows in group_by(
                matched, lambda row: (zones.get(row.market), segments[row.account_id])
            ).items():
                yield employee_principal(name), *key, *compute_invoice_totals(rows)

    def cross_table_gaps(self):
        existing_ids = {account.account_id for account in self.rows("accounts")}
        for user, invoices in self.visible(INVOICES).items():
            visible_ids = {
                account.account_id for account in self.visible(ACCOUNTS).get(user, [])
            }
            hidden = [
                row
                for row in invoices
                if row.account_id in existing_ids and row.account_id not in visible_ids
            ]
            n_joined = sum(row.account_id in visible_ids for row in invoices)
            n_accounts = len({row[1] for row in hidden})
            yield user, n_joined, len(hidden), len(invoices) - n_joined - len(
                hidden
            ), n_accounts, compute_invoice_totals(hidden)[1]

    def logged_read_exposure(self):
        visible_by_batch = {
            batch_id: self.seen(INVOICES, policies)
            for batch_id, policies in self.batches.items()
        }
        for request in {
            request
            for request in self.rows("read_requests")
            if request[2:5] == INVOICES
        }:
            batch_id = self.in_force(request.requested_at)
            allowed = self.pick(
                visible_by_batch.get(batch_id, {}).get(request.usuario, [])
            )
            received = [
                row for row in allowed if row.received_at <= request.requested_at
            ]
            yield *request[:2], request.requested_at, batch_id, *compute_invoice_totals(
                received
            )

    def secure_adhoc_sql(self):
        names = {row.market: row.market_name for row in self.rows("markets")}
        invoices = [row for row in self._own("nerea") if row.amount_cents is not None]
        invoices_by_account = group_by(invoices, lambda row: row.account_id)
        for name, accounts in group_by(
            self._own("nerea", ACCOUNTS), lambda account: names.get(account.market)
        ).items():
            comparable = [
                a
                for a in accounts
                if a.account_id in invoices_by_account and a.credit_cents is not None
            ]
            yield name, len(accounts), sum(
                compute_invoice_totals(invoices_by_account[a.account_id])[1]
                > a.credit_cents
                for a in comparable
            )

    def _under(self, batch_id, predicate):
        rows = self.pick(
            self.seen(INVOICES, self.batches.get(batch_id, []))[
                employee_principal("nerea")
            ]
        )
        return [
            (batch_id, r.invoice_id, r.market, r.status, r.amount_cents, r.received_at)
            for r in rows
            if predicate(r)
        ]

    def secure_read_as_of(self):
        as_of = datetime(2025, 2, 15)
        return self._under(self.in_force(as_of), lambda row: row.received_at <= as_of)

    def secure_stream_live_policies(self):
        for batch_id in self.batches:
            yield from self._under(
                batch_id, lambda row: self.in_force(row.received_at) == batch_id
            )


class VisibilityModel(Tables):
    def entitlements(self):
        return [
            (user, *version(row))
            for user, rows in self.visible(INVOICES).items()
            for row in rows
        ]

    def visible_totals(self):
        for user, rows in self.visible(INVOICES).items():
            n_accounts = len({row.account_id for row in rows} - {None})
            yield user, len(rows), n_accounts, compute_invoice_totals(rows)[1], len(
                rows
            ) / max(len(self.rows("invoices")), 1)

    def secure_top_accounts(self):
        for user, rows in self.visible(INVOICES).items():
            by_account = group_by(
                (row for row in rows if row.account_id is not None),
                lambda row: row.account_id,
            )
            ranked = sorted(
                by_account,
                key=lambda account: (
                    -compute_invoice_totals(by_account[account])[1],
                    account,
                ),
            )
            yield from (
                (user, rank, account, *compute_invoice_totals(by_account[account]))
                for rank, account in enumerate(ranked[:5], 1)
            )

    def entitlements_stream(self):
        for user, rows in self.visible(INVOICES).items():
            for day, group in group_by(
                rows, lambda row: row.issued_at and row.issued_at.date()
            ).items():
                yield user, day, *compute_invoice_totals(group)

    def row_exposure(self):
        rows = self.rows("invoices")
        viewer_counts = Counter(
            row_id for row_ids in self.seen(INVOICES).values() for row_id in row_ids
        )
        groups = group_by(
            range(len(rows)),
            lambda row_id: (rows[row_id].market, viewer_counts[row_id]),
        )
        return [
            (*key, *compute_invoice_totals(self.pick(row_ids)))
            for key, row_ids in groups.items()
        ]

    def access_overlap(self):
        for (user_a, a), (user_b, b) in combinations(
            sorted(self.seen(INVOICES).items()), 2
        ):
            if n_shared := len(a & b):
                yield user_a, user_b, n_shared, len(a), len(b), n_shared / (
                    len(a) + len(b) - n_shared
                )

    def refresh_entitlements(self):
        latest = max(self.batches, default=0)
        old, new = (
            self.seen(INVOICES, self.batches.get(batch_id, []))
            for batch_id in (latest - 1, latest)
        )
        for user in {*old, *new}:
            for change_type, row_ids in (
                ("gained", new[user] - old[user]),
                ("lost", old[user] - new[user]),
            ):
                yield from (
                    (user, change_type, *version(row)) for row in self.pick(row_ids)
                )

    def approx_policy_selectivity(self):
        policies = (
            policy for policy in self.rows("live_policies") if policy[:3] == INVOICES
        )
        return [
            (p.policy_name, p.usuario, len(self.passing("invoices", p.condiciones)))
            for p in policies
        ]

    def _granted(self, rules):
        return set().union(*(self.passing("invoices", rule.text) for rule in rules))

    def sync_impact_preview(self):
        current_access = self.seen(INVOICES)
        rules_by_user = group_by(self.usable, lambda rule: rule.user)
        for user in {*current_access, *rules_by_user}:
            old = current_access[user]
            new = self._granted(rules_by_user[user])
            yield user, len(new - old), len(old - new), len(old & new)

    def rule_hit_counts(self):
        for rule in self.usable:
            hits = self._granted([rule])
            other_hits = self._granted(
                other
                for other in self.usable
                if other.user == rule.user and other != rule
            )
            yield rule.number, rule.user, rule.half, len(hits), len(hits - other_hits)

    def bare_or_leaks(self):
        for rule in self.usable:
            intended_ids = frozenset.intersection(
                *(self.passing("invoices", atom) for atom in rule.atoms)
            )
            if leaked_ids := self._granted([rule]) - intended_ids:
                yield rule.number, rule.user, *compute_invoice_totals(
                    self.pick(leaked_ids)
                )

    def greedy_rule_cover(self):
        for user, rules in group_by(self.usable, lambda rule: rule.user).items():
            uncovered, pick_no = self._granted(rules), 0
            while uncovered:
                best_rule = max(
                    rules, key=lambda rule: len(uncovered & self._granted([rule]))
                )
                yield user, (pick_no := pick_no + 1), best_rule.number, len(
                    uncovered & self._granted([best_rule])
                )
                uncovered -= self._granted([best_rule])


class Model(InboxModel, SyncModel, ReadModel, VisibilityModel):
    """All expected results for one folder of tables."""
