"""Tests that store commits are atomic and failed writes cause no data loss."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowguard.session import Limit
from rowguard.sources.merged_table import MergedTable, append_and_compact
from rowguard.sources.store import ConcurrentModificationError, Store
from tests.support.compare import assert_rows


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    txn = store.begin()
    txn.replace("a", spark.range(1))
    txn.append("b", spark.range(1))
    txn.commit()
    return store


def get_row_counts(snapshot):
    return snapshot.read("a").count(), snapshot.read("b").count()


def test_transaction_is_atomic_and_isolated(spark, store):
    old_snapshot = store.snapshot()
    txn = store.begin()
    txn.replace("a", txn.read("a").union(spark.range(2)))
    txn.append("b", spark.range(4))
    assert (get_row_counts(txn), get_row_counts(store.snapshot())) == ((3, 5), (1, 1))
    txn.commit()
    assert (
        get_row_counts(old_snapshot),
        get_row_counts(Store(spark, store.root).snapshot()),
    ) == ((1, 1), (3, 5))


def test_failed_write_leaves_table_unchanged(spark, store):
    txn = store.begin()
    with pytest.raises(PySparkException):
        txn.replace("a", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    txn.commit()
    assert get_row_counts(store.snapshot()) == (1, 1)


def test_second_concurrent_commit_is_rejected(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    second_txn.replace("a", spark.range(7))
    first_txn.commit()
    with pytest.raises(ConcurrentModificationError):
        second_txn.commit()
    assert get_row_counts(store.snapshot()) == (1, 1)


def test_ensure_keeps_existing_data_and_replace_respects_unless_empty(spark, store):
    store.ensure("a", spark.range(0).schema)
    txn = store.begin()
    txn.replace("a", spark.range(0), unless_empty=True)
    txn.replace("b", spark.range(0))
    txn.commit()
    assert get_row_counts(store.snapshot()) == (1, 0)


def test_snapshot_returns_latest_version(store):
    txn = store.begin()
    for version in range(2, 20):
        txn.commit()
        assert store.snapshot().version == version


def test_merged_table_aggregates_and_compacts(spark, store, setting):
    setting(Limit.PARTS_BEFORE_COMPACTION.setting, 3)
    merged_table = MergedTable("m", ["k"], {"n": "sum", "top": "max"}, keep="n <> 0")
    txn = store.begin()
    for rows in (
        [("a", 1, 5), (None, 1, 1)],
        [("a", 2, 3), ("b", 1, 1)],
        [("b", -1, 1), (None, 1, 2)],
    ):
        merged_table.merge(
            txn, spark.createDataFrame(rows, "k STRING, n BIGINT, top INT")
        )
    assert_rows(merged_table.read(txn), [("a", 3, 5), (None, 2, 2)])
    assert len(txn.folders["m"]) == 1


def test_appends_use_tiered_compaction(spark, store, setting):
    setting(Limit.PARTS_BEFORE_COMPACTION.setting, 2)
    txn = store.begin()
    for count in range(1, 7):
        append_and_compact(txn, "log", spark.range(1))
        assert (txn.read("log").count(), len(txn.folders["log"])) == (
            count,
            count.bit_count(),
        )


def test_copied_store_reads_from_new_root(spark, store, tmp_path, tmp_path_factory):
    copy = Store(
        spark, shutil.copytree(tmp_path, tmp_path_factory.mktemp("moved") / "store")
    )
    assert get_row_counts(copy.snapshot()) == (1, 1) and copy.snapshot().locations("a")[
        0
    ].startswith(copy.root)
