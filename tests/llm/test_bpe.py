import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowguard.llm.bpe import BytePairCodec, merge_words
from rowguard.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rowguard.llm.tokens import library_encoder, tokenizer_file
from tests.llm.brute_force import pack_token_ids
from tests.llm.corpus import create_documents_df, make_edge_case_rows

FRAGMENTS = [
    *"aAsStT'.,!?<>|09 \n\t\r\x1c\x85  　̸́​éΣİßあ中😀",
    *[
        "  ",
        " the",
        "ll",
        "'re",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]


def generate_edge_case_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rows = make_edge_case_rows() + list(enumerate(generate_edge_case_texts(3000)))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    codec = BytePairCodec(spark, tokenizer_file(name))
    encoded_df = create_documents_df(spark, rows, ["ids"]).select(
        "text", codec.encode("text").alias("ids")
    )
    result = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(result) == len(rows)
    for text, ids, decoded in result:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (ids, decoded) == (
            pack_token_ids(expected),
            tokenizer.decode(expected, skip_special_tokens=False),
        )
    assert (
        create_documents_df(spark, [])
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "change"),
    [
        (WORD_TOKENIZER, {}),
        (BYTE_TOKENIZER, {}),
        (BYTE_TOKENIZER, {"normalizer": {"type": "Prepend", "prepend": "x"}}),
    ],
)
def test_chunking_and_caching_preserve_token_ids(name, change):
    definition = json.loads(Tokenizer.from_file(tokenizer_file(name)).to_str()) | change
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encoder = library_encoder(definition)
    texts = generate_edge_case_texts(6000)
    for batch in (texts[:4000], texts[2000:], texts[:10], [""], []):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in batch
        ]
        assert encoder(pa.array(batch, pa.string())).to_pylist() == expected


def test_merges_lowest_rank_first_and_overlapping_pairs_left_to_right():
    assert merge_words([[1, 1, 1], [], [1]], {(1, 1): (0, 2)}) == [[2, 1], [], [1]]
    assert merge_words([[1, 1, 1, 1]], {(2, 1): (0, 3), (1, 1): (1, 2)}) == [[3, 1]]


def test_rejects_non_bpe_models(spark, tmp_path):
    (path := tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "Unigram"}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="plain BPE"):
        BytePairCodec(spark, str(path))
