"""End-to-end tests that sync two versions of a CSV rule sheet and check results against independently computed values."""

import pytest

from rowguard.operators.access import TableAccess
from rowguard.operators.enforce import secure_read
from rowguard.plans.policy_store import AUDIT, CATALOG, PolicyStore
from rowguard.plans.sync import RULE_PROBLEMS, SyncOptions, sync
from rowguard.schemas import TableName
from rowguard.sources.warehouse import describe_tables
from tests.support.builders import at, inbox
from tests.support.compare import assert_rows

# The users are fictitious.
FIRST_SHEET_LINES = (
    """Proyecto,Dataset,Tabla,Usuario,Dimension_1,Condicion_1,Dimension_2,Condicion_2
demo-1,tpch,orders,ana@example.com,o_orderstatus,= 'F',o_totalprice,> 250000
demo-1,tpch,orders,ana@example.com,o_orderpriority,= '1-URGENT',,
demo-1,tpch,orders,user:ben@example.com,o_orderpriority,"IN ('2-HIGH', '3-MEDIUM')",,
demo-1,tpch,customer,ana@example.com,c_mktsegment,= 'BUILDING',c_acctbal,
demo-1,tpch,customer,ben@example.com,,,c_nationkey,BETWEEN 5 AND 9
demo-1,tpch,lineitem,cruz@example.com,l_shipdate,>= '2000-01-01',l_returnflag,<> 'R'
demo-1,tpch,events,iñaki@example.com,event_type,LIKE 'p%',,
demo-1,tpch,documents,cruz@example.com,doc_id,< 100,,
demo-1,tpch,labels,cruz@example.com,doc_id,< 100,,
demo-1,tpch,orders,dee@example.com,,,,
demo-1,tpch,no_such_table,ana@example.com,x,= 1,,
demo-1,tpch,orders,,o_orderstatus,= 'O',,
,tpch,orders,ana@example.com,o_orderstatus,= 'P',,""".splitlines()
)
SECOND_SHEET_LINES = [
    line.replace("250000", "300000")
    for i, line in enumerate(FIRST_SHEET_LINES)
    if i not in (3, 6)
]
SECOND_SHEET_LINES.append("demo-1,tpch,supplier,dee@example.com,s_acctbal,> 5000,,")


def make_table_name(table):
    return TableName("demo-1", "tpch", table)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    names = "orders customer lineitem supplier events documents labels".split()
    return {
        make_table_name(name): spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in names
    }


def sync_both_sheets(spark, tables, store_path, **options):
    """Sync both sheets in order and return the policy store and its snapshot after the first sync."""
    policy_store = PolicyStore(spark, str(store_path))
    snapshots = []
    for day, lines in enumerate([FIRST_SHEET_LINES, SECOND_SHEET_LINES], 1):
        files_df = inbox(spark, {"rules.csv": "\n".join(lines).encode()})
        sync(
            files_df,
            describe_tables(spark, tables),
            policy_store,
            at(1, day),
            SyncOptions(**options),
        )
        snapshots.append(policy_store.snapshot())
    return policy_store, snapshots[0]


@pytest.fixture(scope="module")
def synced(spark, tables, tmp_path_factory):
    return sync_both_sheets(
        spark, tables, tmp_path_factory.mktemp("site"), deprecate=True
    )


def test_reports_rule_validation_statuses(synced):
    expected_statuses = {
        4: "half_pair",
        10: "no_conditions",
        11: "unknown_table",
        12: "missing_key",
        13: "missing_key",
    }
    assert_rows(
        synced[1].read(RULE_PROBLEMS).select("rule_no", "status"),
        expected_statuses.items(),
    )


def test_policy_hashes_and_visible_row_counts(synced, tables):
    first_snapshot, actual = synced[1], set()
    for policy in first_snapshot.read(AUDIT).collect():
        visible_df = secure_read(
            tables[make_table_name(policy.tabla)],
            first_snapshot.read(CATALOG),
            make_table_name(policy.tabla),
            policy.usuario,
        )
        actual.add((policy.tabla, policy.hash_id[:12], visible_df.count()))
    assert actual == {
        ("orders", "f22603a22b04", 4953),
        ("orders", "07d47a9c5bdd", 6006),
        ("customer", "337a1cae991b", 302),
        ("customer", "2d0776a139b8", 262),
        ("lineitem", "4eb399799adb", 10596),
        ("events", "1c4cb196dddd", 1981),
        ("documents", "67f43292dfcc", 100),
        ("labels", "67f43292dfcc", 38),
    }


def test_counts_viewers_per_order(synced, tables):
    orders_df = tables[make_table_name("orders")]
    viewer_counts_df = TableAccess.on_table(
        synced[1].read(CATALOG), make_table_name("orders"), orders_df
    ).with_viewer_count(orders_df)
    assert_rows(
        viewer_counts_df.groupBy("n_viewers").count(), [(0, 5018), (1, 9005), (2, 977)]
    )


def test_second_sync_updates_diff_audit_log_and_catalog(synced):
    policy_store = synced[0]
    assert_rows(
        policy_store.changes().groupBy("estado").count(),
        [("NUEVA", 2), ("ELIMINADA", 3), ("EXISTENTE", 5)],
    )
    assert_rows(
        policy_store.audit().groupBy("estado").count(),
        [("DEPRECADO", 8), ("VIGENTE", 7)],
    )
    assert policy_store.catalog().count() == 8


def test_legacy_diff_misses_update_and_duplicates_rows_with_shared_hash(
    spark, tables, tmp_path
):
    policy_store, _ = sync_both_sheets(spark, tables, tmp_path, legacy=True)
    assert_rows(
        policy_store.changes().groupBy("estado").count(),
        [("NUEVA", 1), ("ELIMINADA", 2), ("EXISTENTE", 8)],
    )
