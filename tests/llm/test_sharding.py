import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from rowguard.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import create_documents_df, make_edge_case_rows, assert_same_rows


@given(st.integers(1, 3000), st.integers(-5, 2**70))
def test_permutation_is_invertible_for_any_size(size, seed):
    permutation = Permutation(size, seed)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert (np.sort(positions) == row_numbers).all() and (
        permutation.row_numbers(positions) == row_numbers
    ).all()


def test_large_permutation_needs_no_lookup_table_and_decorrelates_adjacent_rows():
    permutation = Permutation(10**12 + 7)
    row_numbers = np.arange(5000)
    positions = permutation.positions(row_numbers)
    assert (
        permutation.row_numbers(positions) == row_numbers
    ).all() and positions.max() < permutation.size
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def test_shards_are_balanced_contiguous_and_independent_of_input_layout(spark):
    rows = make_edge_case_rows()
    extra_columns = ["shard", "slot", "rank", "row", "content", "position"]
    columns = ["doc_id", "text", "shard", "slot"]
    sharded_rows = (
        assign_shards(create_documents_df(spark, rows, extra_columns), 7)
        .select(columns)
        .collect()
    )
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert sorted(7 * row.slot + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert_same_rows(
        assign_shards(
            create_documents_df(spark, rows[::-1], extra_columns).repartition(5), 7
        )
        .select(columns)
        .collect(),
        sharded_rows,
    )
    assert set(
        assign_shards(create_documents_df(spark, rows, extra_columns), 7, seed=1)
        .select(columns)
        .collect()
    ) != set(sharded_rows)


def test_shard_files_contain_rows_in_permutation_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, [(n, "same") for n in range(300)]), 4),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == Permutation(300).row_numbers(np.arange(3, 300, 4)).tolist()


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
