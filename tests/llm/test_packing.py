import random
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from rowguard.llm.packing import assemble_sequences, best_fit, pack_documents
from rowguard.llm.queries import BYTE_TOKENIZER
from rowguard.llm.tokens import tokenizer_file
from tests.llm.brute_force import best_fit_decreasing, pack_token_ids
from tests.llm.corpus import create_documents_df, make_edge_case_rows, assert_same_rows

LENGTH_DISTRIBUTIONS = {
    "skewed": lambda rng: min(int(rng.lognormvariate(4, 0.9)) + 1, 256),
    "mostly_one": lambda rng: rng.choice([1, 1, rng.randint(1, 256)]),
    "tiny": lambda rng: rng.randint(1, 12),
    "thirds": lambda rng: 86,
}


def validate_and_count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within `capacity`."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, shape):
    rng = random.Random(8)
    lengths = [LENGTH_DISTRIBUTIONS[shape](rng) for _ in range(2000)]
    pieces_df = spark.createDataFrame(list(enumerate(lengths)), ["piece_no", "length"])
    packed_pieces = pieces_df.join(best_fit(pieces_df, 256), "piece_no").collect()
    assert sorted(piece.piece_no for piece in packed_pieces) == list(range(2000))
    assert (
        validate_and_count_sequences(packed_pieces, 256)
        <= 1.005 * best_fit_decreasing(lengths, 256) + 1
    )


def test_piece_and_sequence_tokens_match_reference_tokenizer(spark):
    rows = make_edge_case_rows() + [(50, " a" * 63), (51, " a" * 64)]
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -64))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_bytes := pack_token_ids(ids[start:end])),
                    token_bytes,
                )
            )
    packed_df = pack_documents(
        create_documents_df(spark, rows, ["piece", "length", "rank"]),
        tokenizer_file(BYTE_TOKENIZER),
        0,
        64,
    )
    pieces = packed_df.collect()
    assert_same_rows([(*piece[:5], piece.ids) for piece in pieces], expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(pieces, 64)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        best_fit(
            spark.createDataFrame(
                [(1, 3), (2, length)], "piece_no bigint, length bigint"
            ),
            8,
        )


def test_empty_table(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), tokenizer_file(BYTE_TOKENIZER), 0
        ).collect()
        == []
    )
