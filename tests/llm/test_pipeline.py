import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rowguard.llm.queries import BYTE_TOKENIZER
from rowguard.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    create_documents_df,
    generate_prose,
)

CONFLICTING_COLUMNS = ["key", "row", "others", "findings", "kept", "block", "length"]


def run(spark, data_dir, rows):
    create_documents_df(spark, rows, CONFLICTING_COLUMNS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_applies_every_stage_and_preserves_clean_text(spark, tmp_path):
    rng = random.Random(11)
    clean, passage, first, second, third, null_id_text = (
        generate_prose(rng, 150) for _ in range(6)
    )
    rows = [
        (1, clean),
        (1, clean),
        (2, make_near_duplicate(rng, clean, 1)),
        (3, f"{first} {passage}"),
        (4, f"{passage} {second}"),
    ]
    # This credential is a dummy value for the test.
    rows += [
        (5, f"{third} password=notarealpassword"),
        (None, null_id_text),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    pieces = run(spark, tmp_path, rows)
    texts = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    }
    assert texts == {
        1: clean,
        3: f"{first} {passage}",
        4: second,
        5: f"{third} [REDACTED]",
        None: null_id_text,
    }
    assert len(pieces) == 5 and len({piece.sequence_id for piece in pieces}) == 2


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
