"""Tests for every registered job against its reference SQL, a brute-force model, or its invariants."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowguard.queries.company import ACCOUNTS, INVOICES
from rowguard.queries.registry import JOBS, sql_of
from rowguard.session import materialize
from tests.support.compare import assert_rows, collect_rows
from tests.support.model import Model, group_by

WITH_SQL = [name for name, job in JOBS.items() if sql_of(job)]
WITH_MODEL = [name for name in JOBS if hasattr(Model, name)]


@pytest.fixture(scope="module")
def run(request, spark, model):
    """Yield a function that returns a job's result by name.

    Small jobs leave most cores idle, so the selected batch jobs are submitted to a thread pool up front.
    """
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    )
    names = dict.fromkeys(
        test.callspec.params.get("name", test.originalname.removeprefix("test_"))
        for test in tests
    )

    def run_job(name):
        return materialize(JOBS[name](spark, model.folder))

    pool = ThreadPoolExecutor(3)
    futures = {
        name: pool.submit(run_job, name) for name in names if "stream" not in name
    }
    yield lambda name: futures[name].result() if name in futures else run_job(name)
    pool.shutdown(cancel_futures=True)


def test_every_job_has_a_test():
    assert [
        name
        for name in JOBS
        if name not in WITH_SQL + WITH_MODEL and f"test_{name}" not in globals()
    ] == []


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(run, model, name):
    result_df = run(name)
    expected = model.db.sql(sql_of(JOBS[name]))
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", WITH_MODEL)
def test_job_matches_brute_force_model(run, model, name):
    assert_rows(run(name), getattr(model, name)())


def test_check_rule_files(run, model):
    result_df = run("check_rule_files")
    assert_rows(
        result_df.drop("reason"), [(*file[:3], len(file[3])) for file in model.files]
    )
    assert all(row.reason for row in result_df.collect())


def test_validate_policies(run, model):
    assert_rows(run("validate_policies").drop("faulty_part"), model.policy_validity())


def test_principal_extracts(run, model):
    manifest_df = run("principal_extracts")
    expected = []
    for user, accounts in model.visible(ACCOUNTS).items():
        ids = [a.account_id for a in accounts]
        credit = sum(a.credit_cents or 0 for a in accounts)
        expected.append(
            (user, len(ids), credit, min(ids, default=None), max(ids, default=None))
        )
    assert_rows(manifest_df.drop("folder"), expected)
    assert len({row.folder.lower() for row in manifest_df.collect()}) == len(expected)


def assert_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - exact) <= 0.05 * exact
        for key, exact in exact_counts.items()
    )


def test_approx_visible_accounts(run, model):
    exact_counts = {}
    for user, rows in model.visible(INVOICES).items():
        periods = group_by(
            rows, lambda row: row.received_at.date().replace(day=1)
        ) | group_by(rows, lambda row: None)
        exact_counts |= {
            (user, month): len({row.account_id for row in group} - {None})
            for month, group in periods.items()
        }
    assert_close(
        {row[:2]: row[2] for row in collect_rows(run("approx_visible_accounts"))},
        exact_counts,
    )


def test_approx_audit_reach(run, model):
    exact_counts = model.db.sql(
        """SELECT proyecto, dataset, count(DISTINCT usuario), count(DISTINCT condiciones)
           FROM policy_audit GROUP BY ROLLUP (proyecto, dataset) HAVING count(*) > 0"""
    ).fetchall()
    estimates = collect_rows(run("approx_audit_reach"))
    for column in (2, 3):
        assert_close(
            *(
                {row[:2]: row[column] for row in rows}
                for rows in (estimates, exact_counts)
            )
        )


def test_policy_containment(run, model):
    containment_df = run("policy_containment")
    edits = model.db.sql(sql_of(JOBS["policy_edits"])).fetchall()
    assert_rows(
        containment_df.drop("gains", "loses", "verdict"), [edit[:-1] for edit in edits]
    )
    for edit in containment_df.collect():
        if edit[1:4] in (INVOICES, ACCOUNTS):
            before, after = (model.passing(edit.tabla, sql) for sql in edit[5:7])
            assert edit.gains is not False or after <= before
            assert edit.loses is not False or before <= after


def test_mine_roles(run, model):
    roles = dict(collect_rows(run("mine_roles")))
    grants = {(policy.usuario, policy[:3]) for policy in model.rows("live_policies")}
    assert roles.keys() == {user for user, _ in grants} and None not in roles.values()
    role_sizes = Counter(roles.values())
    grant_counts = Counter((roles[user], table) for user, table in grants)
    assert len(role_sizes) <= math.ceil(len(roles) / 5)
    majority_grants = [
        (n, role_sizes[role])
        for (role, _), n in grant_counts.items()
        if 2 * n > role_sizes[role]
    ]
    if len(roles) >= 100:
        assert (
            2
            * sum(n for n, _ in majority_grants)
            / (sum(size for _, size in majority_grants) + len(grants))
            >= 0.75
        )


def get_last_two_batch_grants(model):
    """Return the grants of the previous batch and the latest batch, in that order."""
    return map(model.grants, [None, None, *sorted(model.batches)][-2:])


def test_predict_revocations(run, model):
    previous_grants, latest_grants = get_last_two_batch_grants(model)
    predictions_df = run("predict_revocations")
    assert_rows(
        predictions_df.drop("score"),
        [(*grant, grant not in latest_grants) for grant in previous_grants],
    )
    assert all(0 <= row.score <= 1 for row in predictions_df.collect())


def test_suggest_grants(run, model):
    previous_grants, _ = get_last_two_batch_grants(model)
    users = {grant[3] for grant in previous_grants}
    tables = {grant[:3] for grant in previous_grants}
    for user, rows in group_by(
        sorted(collect_rows(run("suggest_grants"))), lambda row: row[0]
    ).items():
        assert (
            user in users
            and [row[1] for row in rows]
            == [1, 2, 3, 4, 5][: len({row[2:5] for row in rows})]
        )
        assert all(
            row[2:5] in tables and (*row[2:5], user) not in previous_grants
            for row in rows
        )
        assert [row[5] for row in rows] == sorted(
            (row[5] for row in rows), reverse=True
        )


def test_outlier_grants(run, model):
    scored_df = run("outlier_grants")
    assert_rows(
        scored_df.select(scored_df.columns[:4]),
        [(*row[:3], row.policy_name) for row in model.rows("live_policies")],
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
