"""Tests for policy enforcement in views, user-supplied SQL, extracts and stored entitlements."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowguard.operators.access import TableAccess
from rowguard.operators.enforce import secure_read
from rowguard.operators.entitlements import entitlements, policy_selectivity
from rowguard.plans.entitlement_table import EntitlementTable
from rowguard.plans.extracts import EXTRACTS, SUPERSEDED, read_extract, write_extracts
from rowguard.plans.views import PrincipalSession, Registry, StatementRejectedError
from rowguard.sources.store import Transaction, Store
from tests.support.builders import SALES, STAFF, at, catalog, table
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def sales_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("enforcement") / "sales")
    rows = [(1, "AR"), (1, "AR"), (2, "BR"), (3, "CL"), (4, None)]
    spark.createDataFrame(rows, "id INT, country STRING").write.parquet(path)
    return path


@pytest.fixture(scope="module")
def sales(spark, sales_path):
    return spark.read.parquet(sales_path)


@pytest.fixture(scope="module")
def sessions(spark, sales, sales_path):
    sales.createOrReplaceTempView("raw")
    sales.createOrReplaceGlobalTempView("raw")
    spark.range(1).createOrReplaceGlobalTempView("small")
    registry = Registry(
        protected={"sales": (SALES, lambda session: session.read.parquet(sales_path))},
        public={"south": lambda session: session.sql("SELECT 'CL' AS code")},
    )
    policies_df = catalog(
        spark, ("ana", "country = 'AR'"), ("ben", "country IN (SELECT code FROM south)")
    )
    return {
        user: PrincipalSession(registry, policies_df, user)
        for user in ("ana", "ben", "dee")
    }


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_combines_policies_with_or_and_preserves_duplicates(spark, sales):
    policies_df = catalog(
        spark,
        ("ana", "country = 'AR'"),
        ("ana", "country <> 'CL'"),
        ("ana", "oops"),
        ("Ana", "TRUE"),
    )
    assert ids(secure_read(sales, policies_df, SALES, "ana")) == [1, 1, 2]


def test_missing_policy_returns_no_rows_and_preserves_schema(spark, sales):
    visible_df = secure_read(
        sales, catalog(spark, ("ana", "TRUE"), on=STAFF), SALES, "ana"
    )
    assert visible_df.isEmpty() and visible_df.schema == sales.schema


def test_views_are_isolated_per_principal(spark, sessions):
    visible_ids = {
        user: ids(session.sql("SELECT * FROM sales"))
        for user, session in sessions.items()
    }
    assert visible_ids == {"ana": [1, 1], "ben": [3], "dee": []}
    assert not spark.catalog.tableExists("sales")


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT (SELECT max(id) FROM SALES);",
        "WITH raw AS (SELECT DISTINCT id FROM sales) SELECT * FROM raw",
        "SELECT n FROM VALUES (1), (2) AS t(n) WHERE n IN (SELECT id FROM IDENTIFIER('sa' || 'les'))",
    ],
)
def test_filters_every_table_reference(sessions, statement):
    assert ids(sessions["ana"].sql(statement)) == [1]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM raw",
        "SELECT * FROM global_temp.raw",
        "SELECT * FROM global_temp.small",
        "SELECT * FROM parquet.`{path}`",
        "SELECT * FROM sales WHERE EXISTS (SELECT 1 FROM IDENTIFIER('global_temp.raw'))",
        "WITH x AS (SELECT (SELECT max(id) FROM global_temp.raw)) SELECT * FROM x",
        "SELECT CASE WHEN id > 0 THEN (SELECT max(id) FROM global_temp.raw) END FROM sales",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.name')",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'user.name')",
        "SELECT TRANSFORM (id) USING 'cat' FROM sales",
        "DROP VIEW sales",
        "SET spark.sql.runSQLOnFiles = true",
        "INSERT OVERWRITE DIRECTORY '{path}-copy' USING parquet SELECT * FROM sales",
        "FROM sales INSERT OVERWRITE DIRECTORY '{path}-copy' USING parquet SELECT *",
        "EXECUTE IMMEDIATE 'SELECT * FROM global_temp.raw'",
        "SELECT 1; DROP VIEW sales",
    ],
)
def test_rejects_disallowed_statements(sessions, sales_path, statement):
    with pytest.raises(StatementRejectedError):
        sessions["ana"].sql(statement.format(path=sales_path))
    assert not Path(f"{sales_path}-copy").exists()


@pytest.mark.parametrize(
    "policy",
    [
        "country = 'CL'",
        "country IN (SELECT code FROM south)",
        " OR ".join(
            f"(country = '{code}' AND id > 0)"
            for code in ["CL", *(f"A{n}" for n in range(1000))]
        ),
    ],
    ids=["short", "subquery", "long"],
)
def test_user_expressions_are_not_evaluated_on_hidden_rows(spark, sales_path, policy):
    registry = Registry(
        protected={"sales": (SALES, lambda session: session.read.parquet(sales_path))},
        public={"south": lambda session: session.range(1).selectExpr("'CL' AS code")},
    )
    session = PrincipalSession(registry, catalog(spark, ("ana", policy)), "ana")
    for probe in ("raise_error(country) IS NULL", "CAST(country AS INT) > 0"):
        for statement in (
            "SELECT id FROM sales WHERE IF(id = 2, {}, TRUE)",
            "SELECT id FROM sales JOIN VALUES (2), (3) t(n) ON id = n AND IF(id = 2, {}, TRUE)",
            "SELECT n FROM VALUES (2), (3) t(n), LATERAL (SELECT 1 FROM sales WHERE id = n AND IF(id = 2, {}, TRUE))",
            "SELECT id FROM sales a WHERE EXISTS (SELECT 1 FROM sales WHERE id = a.id AND IF(id = 2, {}, TRUE))",
        ):
            assert ids(session.sql(statement.format(probe))) == [3]


def test_policy_evaluation_errors_do_not_leak_hidden_values(spark, sales):
    policies_df = catalog(
        spark, ("ana", "CAST(country AS INT) > 0 OR 6 / (id - 1) = 3")
    )
    assert ids(secure_read(sales, policies_df, SALES, "ana")) == [3]


def test_rewritten_extracts_exclude_revoked_principals(spark, sales, tmp_path):
    store = Store(spark, str(tmp_path))

    def write_and_count(*grants):
        manifest_df = write_extracts(
            store, sales, TableAccess.on_table(catalog(spark, *grants), SALES, sales)
        )
        return {row.usuario: row.n_rows for row in manifest_df.collect()}

    assert write_and_count(("a.b", "id = 1"), ("A_b", "id > 1"), ("../c", "FALSE")) == {
        "a.b": 2,
        "A_b": 3,
        "../c": 0,
    }
    assert_rows(read_extract(store, "a.b"), [(1, "AR"), (1, "AR")])
    assert write_and_count(("A_b", "id = 4")) == {"A_b": 1}
    assert (ids(read_extract(store, "a.b")), ids(read_extract(store, "A_b"))) == (
        [],
        [4],
    )
    (superseded,), (current,) = (
        store.read(SUPERSEDED).collect(),
        store.snapshot().folders[EXTRACTS],
    )
    assert [
        len(list((tmp_path / folder).glob("extract_for=*")))
        for folder in (superseded.folder, current)
    ] == [2, 1]


def test_extracts_handle_nulls_duplicates_and_shared_grants(spark, sales, tmp_path):
    store = Store(spark, str(tmp_path))
    grants = [("ana", "id <> 2"), ("Ana", "id <> 2"), ("", "id = 4"), ("ben", None)]
    access = TableAccess.on_table(
        catalog(spark, *grants, *grants, (None, "id = 2")), SALES, sales
    )
    manifest_df = write_extracts(store, sales, access)
    assert_rows(
        manifest_df.drop("folder"),
        [("ana", 4), ("Ana", 4), ("", 1), ("ben", 0), (None, 0)],
    )
    assert manifest_df.select(F.lower("folder")).distinct().count() == 5
    assert_rows(
        read_extract(store, "Ana"), [(1, "AR"), (1, "AR"), (3, "CL"), (4, None)]
    )
    assert_rows(
        write_extracts(store, sales.limit(0), access).select("n_rows"), [(0,)] * 5
    )


def test_extracts_shuffle_once_before_computing_folder_name(
    spark, tmp_path, monkeypatch
):
    plans, original_replace = [], Transaction.replace

    def capture_plan(transaction, name, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replace(transaction, name, df, **options)

    monkeypatch.setattr(Transaction, "replace", capture_plan)
    n_rows = 4000 * spark.sparkContext.defaultParallelism
    spark.range(n_rows).selectExpr(
        "id % 100 AS branch", "md5(string(id)) AS note"
    ).write.parquet(f"{tmp_path}/sales")
    df = spark.read.parquet(f"{tmp_path}/sales")
    access = TableAccess.on_table(
        catalog(spark, *((f"u{n}", f"branch = {n}") for n in range(100))), SALES, df
    )
    manifest_df = write_extracts(Store(spark, f"{tmp_path}/store"), df, access)
    assert_rows(
        manifest_df.drop("folder"), [(f"u{n}", n_rows // 100) for n in range(100)]
    )
    assert len(list((tmp_path / "store" / EXTRACTS).rglob("*.parquet"))) == 100
    after_shuffle, before_shuffle = plans[0].split("REBALANCE")
    assert (
        "sha2(" in after_shuffle
        and "sha2(" not in before_shuffle
        and "RoundRobin" not in before_shuffle
    )


def test_handles_name_collision_with_principal_column(spark, sales, tmp_path):
    df = sales.withColumnRenamed("country", "Usuario")
    store = Store(spark, str(tmp_path))
    access = TableAccess.on_table(catalog(spark, ("ana", "usuario = 'BR'")), SALES, df)
    write_extracts(store, df, access)
    assert_rows(read_extract(store, "ana"), [(2, "BR")])
    with pytest.raises(ValueError, match="another name"):
        entitlements(df, access)


def test_stored_entitlements_update_incrementally_per_batch(spark, sales, tmp_path):
    audit_rows = [
        (1, "ana", "id <= 2"),
        (1, "ben", "id = 3"),
        (1, "cruz", "id = 4"),
        (2, "ana", "id IN (2, 3)"),
    ]
    audit_rows += [(2, "ben", "country = 'CL'"), (2, "dee", "id = 1")]
    audit_df = table(
        spark,
        "policy_audit",
        [
            (*SALES, user, "p", text, at(1, 1), batch_id)
            for batch_id, user, text in audit_rows
        ],
    )
    entitlement_table = EntitlementTable(
        Store(spark, str(tmp_path)), SALES, sales, ["id"]
    )
    entitlement_table.build(audit_df, 1)
    expected_changes = [("ana", "lost", 1), ("dee", "gained", 1)] * 2 + [
        ("ana", "gained", 3),
        ("cruz", "lost", 4),
    ]
    assert_rows(entitlement_table.advance(audit_df, 2), expected_changes)
    assert entitlement_table.advance(audit_df, 2).isEmpty()
    assert_rows(
        entitlement_table.read(),
        [("ana", 2), ("ana", 3), ("ben", 3), ("dee", 1), ("dee", 1)],
    )


def test_estimates_selectivity_from_sample(spark):
    df = spark.range(200_000).withColumn("part", F.col("id") % 4)
    estimates_df = policy_selectivity(
        df, catalog(spark, ("some", "part = 1"), ("none", "part = 9")), fraction=0.1
    )
    assert {row.usuario: row.est_rows for row in estimates_df.collect()} == {
        "some": pytest.approx(50_000, 0.1),
        "none": 0,
    }
