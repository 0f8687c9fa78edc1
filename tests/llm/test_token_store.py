import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rowguard.llm.elias_fano import EliasFano, encode
from rowguard.llm.queries import WORD_TOKENIZER
from rowguard.llm.token_store import read_token_store, write_token_store
from rowguard.llm.tokens import tokenizer_file
from tests.llm.brute_force import pack_token_ids
from tests.llm.corpus import create_documents_df, make_edge_case_rows, assert_same_rows
from tests.support.compare import get_executed_plan


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**45), min_size=1), st.integers(1, 40)
)
def test_elias_fano_supports_random_access(gaps, repetitions):
    values = np.cumsum(gaps * repetitions)
    indices = np.arange(len(values))[::-1]
    assert (EliasFano(encode(values)).take(indices) == values[indices]).all()


def test_encoded_offset_size_is_near_theoretical_minimum():
    offsets = np.cumsum(np.random.default_rng(9).geometric(1 / 1000, 10_000))
    assert 8 * len(encode(offsets)) / len(offsets) < np.log2(1000) + 2.6


def test_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano(encode([1, 2])).take([2])


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_round_trip(spark, tmp_path, end_id):
    rows = make_edge_case_rows()
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    store_dir = str(tmp_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_token_store(
        create_documents_df(spark, rows, ["ids", "start", "part"]),
        store_dir,
        tokenizer_path,
        end_id,
        segment_text_bytes=2000,
    )
    stored_rows = read_token_store(spark, store_dir).orderBy("start").collect()
    expected_ids = [
        pack_token_ids(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        )
        for _, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored_rows],
        zip([doc_id for doc_id, _ in rows], expected_ids),
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in stored_rows[:-1]]),
    ]
    assert_same_rows(
        read_token_store(spark, store_dir, [3, 20, 999]).collect(),
        [row for row in stored_rows if row.doc_id in (3, 20)],
    )


def test_lookup_handles_any_id_count_and_pushes_down_filter(spark, tmp_path, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    docs_df = create_documents_df(
        spark, [(doc_id, "some words") for doc_id in range(500)]
    )
    store_dir = str(tmp_path)
    write_token_store(
        docs_df, store_dir, tokenizer_file(WORD_TOKENIZER), 1, segment_text_bytes=50
    )
    for doc_ids in ([], [7], list(range(0, 500, 7))):
        actual_df = read_token_store(spark, store_dir, doc_ids).select(
            "doc_id", "start"
        )
        assert_same_rows(
            actual_df.collect(), [(doc_id, 3 * doc_id) for doc_id in doc_ids]
        )
    assert "GreaterThanOrEqual(last_id,7)" in get_executed_plan(
        read_token_store(spark, store_dir, [7])
    )


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []), str(tmp_path), tokenizer_file(WORD_TOKENIZER), 1
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_store(
            create_documents_df(spark, []),
            str(tmp_path),
            tokenizer_file(WORD_TOKENIZER),
            1,
        )
