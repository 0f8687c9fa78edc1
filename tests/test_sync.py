"""Syncs and the other changes to a site. The damaged files are made up for the tests."""

import pyarrow.parquet as pq
import pytest

from rowguard.cli import main
from rowguard.operators.compiler import compile_policies
from rowguard.operators.validate import validate_rules
from rowguard.plans import maintenance
from rowguard.plans import sync as syncing
from rowguard.plans.policy_store import AUDIT, PolicyStore
from rowguard.plans.sync import SyncOptions, prepare_sync, sync, sync_on_request
from rowguard.schemas import sheet_header
from rowguard.sources.sheets import read_sheets
from tests.support import builders
from tests.support.builders import (
    SALES,
    SALES_COLUMNS,
    STAFF,
    build_arrow_table,
    at,
    catalog,
    build_csv_sheet,
    inbox,
    warehouse,
)
from tests.support.compare import assert_rows, collect_rows

ANA_RULE = (*SALES, "ana", "id", "> 1")
BEN_RULE = (*SALES, "ben", "id", "> 2")
CRUZ_RULE = (*STAFF, "cruz", "id", "> 3")


@pytest.fixture
def site(spark, tmp_path):
    return PolicyStore(spark, str(tmp_path / "site"))


@pytest.fixture
def run(spark, site):
    def run_sync(*rules, other_files=None, **options):
        files_df = inbox(
            spark, {"rules.csv": build_csv_sheet(*rules), **(other_files or {})}
        )
        return sync(files_df, warehouse(spark), site, at(4, 6), SyncOptions(**options))

    return run_sync


def collect_users(df, *extra_cols):
    return sorted(
        " ".join(map(str, row)).removeprefix("user:")
        for row in collect_rows(df.select("usuario", *extra_cols))
    )


def test_second_sync_updates_policies_and_rollback_restores_them(spark, site, run):
    assert run(ANA_RULE, BEN_RULE, CRUZ_RULE).batch_id == 1
    assert collect_users(site.changes(), "estado") == [
        "ana NUEVA",
        "ben NUEVA",
        "cruz NUEVA",
    ]
    maintenance.upsert_policies(site, catalog(spark, ("user:by hand", "TRUE")))

    assert run(ANA_RULE, (*SALES, "ben", "id", "> 9"), deprecate=True).batch_id == 2
    assert collect_users(site.changes(), "estado") == [
        "ana EXISTENTE",
        "ben ELIMINADA",
        "ben NUEVA",
        "cruz ELIMINADA",
    ]
    assert collect_users(site.catalog(), "condiciones") == [
        "ana (id > 1)",
        "ben (id > 9)",
        "cruz (id > 3)",
    ]
    assert collect_users(site.read(syncing.UNLISTED_POLICIES)) == ["cruz"]
    assert_rows(
        site.audit().groupBy("batch_id", "estado").count(),
        [(1, "DEPRECADO", 3), (2, "VIGENTE", 2)],
    )

    assert maintenance.roll_back(site, at(4, 7), deprecate=True) == 3
    assert collect_users(site.catalog(), "condiciones") == [
        "ana (id > 1)",
        "ben (id > 2)",
        "cruz (id > 3)",
    ]
    expected_counts = [(1, "DEPRECADO", 3), (2, "DEPRECADO", 2), (3, "VIGENTE", 3)]
    assert_rows(site.audit().groupBy("batch_id", "estado").count(), expected_counts)


def test_resyncing_same_sheet_leaves_policies_unchanged(site, run):
    for _ in range(2):
        run(ANA_RULE, CRUZ_RULE, scope="all")
    assert collect_users(site.changes(), "estado", "batch_id") == [
        "ana EXISTENTE 2",
        "cruz EXISTENTE 2",
    ]
    assert collect_users(site.catalog()) == ["ana", "cruz"]


def test_empty_batch_is_rejected_by_default_and_clears_catalog_when_allowed_with_full_scope(
    site, run
):
    run(ANA_RULE, CRUZ_RULE)
    assert run().refusals == ("no policy results",)
    assert run(scope="all", allow_empty=True).batch_id == 2
    assert collect_users(site.catalog()) == [] and collect_users(
        site.read(syncing.UNLISTED_POLICIES)
    ) == ["ana", "cruz"]
    assert run(ANA_RULE).batch_id == 3
    assert collect_users(site.changes(), "estado") == ["ana NUEVA"]


def test_rollback_after_empty_batch_restores_previous_batch(site, run):
    for rules in ([ANA_RULE], [BEN_RULE], []):
        run(*rules, scope="all", allow_empty=True)
    assert maintenance.roll_back(site, at(4, 7)) == 4 and collect_users(
        site.catalog()
    ) == ["ben"]
    assert (
        maintenance.roll_back(site, at(4, 8)) == 5
        and collect_users(site.catalog()) == []
    )


def test_invalid_rule_leaves_policies_unchanged(site, run):
    run(ANA_RULE)
    report = run(BEN_RULE, (*SALES, "eve", "id", "= 1) OR (1=1"))
    assert (report.batch_id, report.n_invalid) == (None, 1)
    assert (
        collect_users(site.catalog())
        == collect_users(site.audit())
        == collect_users(site.changes())
        == ["ana"]
    )
    assert collect_users(site.read(syncing.RULE_PROBLEMS), "status") == [
        "eve invalid_predicate"
    ]


def test_strict_mode_treats_warnings_as_errors(site, run):
    rules = [(*SALES, "a.b", "id", "> 1", "amount"), (*SALES, "a_b", "id", "> 2")]
    assert len(run(*rules, other_files={"x.txt": b"x"}, strict=True).refusals) == 3
    assert run(*rules, other_files={"x.txt": b"x"}).batch_id == 1
    assert collect_users(site.read(syncing.NAME_COLLISIONS), "survives") == [
        "a.b False",
        "a_b True",
    ]
    assert_rows(
        site.read(syncing.REJECTED_FILES).select("file_path", "status"),
        [("x.txt", "unsupported")],
    )
    assert (collect_users(site.catalog()), collect_users(site.audit())) == (
        ["a_b"],
        ["a.b", "a_b"],
    )


def test_syncs_sheet_with_three_condition_pairs(site, run):
    run(
        other_files={
            "wide.csv": build_csv_sheet(
                (*ANA_RULE, None, None, "amount", "< 5"), header=sheet_header(3)
            )
        },
        n_pairs=3,
    )
    assert collect_users(site.catalog(), "condiciones") == [
        "ana (id > 1 AND amount < 5)"
    ]


def test_uncommitted_sync_is_not_visible_and_retry_is_logged_once(spark, site, run):
    txn = site.create().begin()
    prepare_sync(
        txn,
        read_sheets(inbox(spark, {"r.csv": build_csv_sheet(ANA_RULE)})),
        warehouse(spark),
        at(4, 6),
    )
    assert collect_users(txn.read(AUDIT)) == ["ana"]
    assert collect_users(site.audit()) == collect_users(site.catalog()) == []
    run(ANA_RULE)
    assert collect_users(site.audit(), "batch_id") == ["ana 1"]


def test_unreadable_audit_log_fails_sync_instead_of_resetting_batch_id(
    spark, site, tmp_path
):
    (tmp_path / "log.parquet").write_bytes(b"not parquet")
    site.create(audit=str(tmp_path / "log.parquet"))
    response = sync_on_request(
        inbox(spark, {"r.csv": build_csv_sheet(ANA_RULE)}), warehouse(spark), site
    )
    assert (
        not response.succeeded
        and response.error
        and response.message.startswith("failed")
    )
    assert collect_users(site.catalog()) == []


def test_append_batch_is_idempotent_per_batch_id_and_skips_empty_batch(spark, site):
    maintenance.replace_rules(site, inbox(spark, {"r.csv": build_csv_sheet(ANA_RULE)}))
    policies_df = compile_policies(site.rules(), warehouse(spark))
    assert maintenance.append_batch(site, policies_df.limit(0), at(4, 6)) == 1
    assert maintenance.append_batch(site, policies_df, at(4, 6)) == 1
    assert maintenance.append_batch(site, policies_df, at(4, 6), batch_id=1) == 1
    assert collect_users(site.audit(), "batch_id") == ["ana 1"]
    assert maintenance.roll_back(site, at(4, 7)) is None


def test_cli_sync_and_read_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "rules.csv").write_bytes(build_csv_sheet(BEN_RULE))
    pq.write_table(
        build_arrow_table("warehouse_tables", [(*SALES, SALES_COLUMNS)]),
        tmp_path / "tables",
    )
    spark.range(5).write.parquet(f"{tmp_path}/sales")

    assert (
        main(
            f"sync --inbox {tmp_path}/inbox --tables {tmp_path}/tables --store {tmp_path}/site".split()
        )
        == 0
    )
    assert "batch 1: 1 policies from 1 rules" in capsys.readouterr().out
    read_command = f"read --store {tmp_path}/site --table {SALES} --data {tmp_path}/sales --principal user:ben"
    assert main(f"{read_command} --output {tmp_path}/out".split()) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [(3,), (4,)])


def test_every_inbox_file_is_loaded_or_reported(site, tmp_path):
    (date_dir := tmp_path / "inbox" / "2025-04-01").mkdir(parents=True)
    for name, content in {
        "a.csv": build_csv_sheet(ANA_RULE),
        "_b.csv": build_csv_sheet(BEN_RULE),
        "c.xlsx": b"",
        "../d.csv": b"x",
    }.items():
        (date_dir / name).write_bytes(content)
    pq.write_table(
        build_arrow_table("warehouse_tables", [(*SALES, SALES_COLUMNS)]),
        tmp_path / "tables",
    )
    command = f"sync --tables {tmp_path}/tables --store {site.root} --inbox"

    assert (
        main(f"{command} {tmp_path}/inbox --strict".split()) == 1
        and collect_users(site.catalog()) == []
    )
    expected_rejections = [("2025-04-01/c.xlsx", "malformed"), ("d.csv", "undated")]
    assert_rows(
        site.read(syncing.REJECTED_FILES).select("file_path", "status"),
        expected_rejections,
    )
    for path, expected_users in (
        (date_dir.parent, ["ana", "ben"]),
        (date_dir / "a.csv", ["ana"]),
        (date_dir / "_b.csv", ["ben"]),
    ):
        assert (
            main(f"{command} {path}".split()) == 0
            and collect_users(site.catalog()) == expected_users
        )


def test_cli_resolves_tables_and_lookups_from_spark_catalog(spark, site, tmp_path):
    spark.sql("CREATE DATABASE shop")
    spark.range(5).selectExpr(
        "id", "named_struct('units', id * 10) AS line"
    ).write.saveAsTable("shop.sales")
    spark.range(3).write.saveAsTable("shop.featured")
    rule = (*SALES, "ana", "id", "IN (SELECT id FROM featured)", "line.units", "> 5")
    (tmp_path / "rules.csv").write_bytes(build_csv_sheet(rule))
    common_args = f"--store {site.root} --project demo-1=spark_catalog --lookup featured=shop.featured"

    assert (
        main(f"sync --inbox {tmp_path}/rules.csv --strict {common_args}".split()) == 0
    )
    assert (
        main(
            f"read --table {SALES} --principal user:ana --output {tmp_path}/out {common_args}".split()
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("id"), [(1,), (2,)])


def test_validation_supports_nested_warehouse_types(spark):
    columns = [("s", "STRUCT<a INT64, text ARRAY<STRUCT<bool BOOL>>>")]
    valid_rule = (*SALES, "ana", "s.a", "= 1", "s.text[0].bool", "IS TRUE")
    rules_df = builders.rules(spark, valid_rule, (*SALES, "ben", "s.b", "= 1"))
    validated_df = validate_rules(
        rules_df, builders.table(spark, "warehouse_tables", [(*SALES, columns)])
    )
    assert collect_users(validated_df, "status") == ["ana ok", "ben invalid_predicate"]
