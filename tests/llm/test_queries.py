"""Test the built-in jobs against brute-force and SQL reference implementations on the sample documents."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rowguard.llm import queries, queries_sql
from rowguard.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def ids(texts, library):
    return {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def run_sql(folder, statement):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    return db.sql(statement).fetchall()


def test_quality_scores_agree_with_held_out_labels(spark, folder, texts):
    scores_df = queries.quality_scores(spark, folder)
    expected = [
        (doc_id, *brute_force.compute_base_counts(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in scores_df.collect()], expected)
    labeled_df = scores_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99


def test_bpe_round_trip(spark, folder, ids, library):
    expected = [
        (
            doc_id,
            len(token_ids),
            digest(brute_force.pack_token_ids(token_ids)),
            digest(library.decode(token_ids, skip_special_tokens=False)),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder).collect(), expected)


def test_near_duplicate_components(spark, folder, texts):
    actual = queries.near_duplicate_components(spark, folder).collect()
    assert_same_rows(actual, brute_force.components(list(texts.items())))
    assert_same_rows(actual, run_sql(folder, queries_sql.NEAR_DUPLICATE_COMPONENTS))


def test_secret_findings(spark, folder, texts):
    def build_expected_row(doc_id, findings):
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        return doc_id, *counts, digest(serialized), serialized

    expected = [
        build_expected_row(doc_id, brute_force.find_base_secrets(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.secret_findings(spark, folder).collect(), expected)


def test_packed_pieces(spark, folder, texts):
    pieces = queries.packed_pieces(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == set(texts)
    n_baseline_sequences = brute_force.best_fit_decreasing(
        [piece.length for piece in pieces], 2048
    )
    assert len({piece.sequence_id for piece in pieces}) <= n_baseline_sequences + 1


def test_shuffled_shards(spark, folder, texts):
    rows = queries.shuffled_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert sorted(40 * row.slot + row.shard for row in rows) == list(range(len(texts)))


def test_stored_tokens(spark, folder, ids):
    ids_with_eos = {doc_id: [*token_ids, 1] for doc_id, token_ids in ids.items()}
    offsets = accumulate(map(len, ids_with_eos.values()), initial=0)
    expected = [
        (
            doc_id,
            next(offsets),
            len(token_ids),
            zlib.crc32(brute_force.pack_token_ids(token_ids)),
        )
        for doc_id, token_ids in ids_with_eos.items()
    ]
    assert_same_rows(queries.stored_tokens(spark, folder).collect(), expected)


def test_repeated_passages(spark, folder, texts):
    expected = [
        (*counts, digest(" ".join(kept_words)))
        for *counts, kept_words in brute_force.remove_duplicate_substrings(
            texts.items()
        )
    ]
    actual = queries.repeated_passages(spark, folder).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(folder, queries_sql.REPEATED_PASSAGES))
