"""Byte-pair encoding (BPE) using an inverted index of pair positions, and the matching decoder.

Each task concatenates the words it has not seen before and indexes the positions of every mergeable pair. Merges are
then applied in rank order across all those words at once, and only the pairs adjacent to a merge are reindexed. The
`tokenizers` library handles normalization and pre-tokenization, so its Unicode tables apply, but performs no merges.
No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from rowguard.llm.arrays import map_strings, unpack
from rowguard.llm.tokens import ID_TYPE, SharedTokenizer, TextEncoder

Merges = dict[tuple[int, int], tuple[int, int]]

_NO_SYMBOL = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """Column functions for a tokenizer file. Raises ValueError unless it is plain BPE (end-of-word suffix optional)."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._tokenizer = SharedTokenizer(spark, tokenizer_path)
        _check_supported(self._tokenizer.definition)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids packed as little-endian uint32. Null or empty text produces no ids.

        Matches `encode(text, add_special_tokens=False)` in `tokenizers`, so a special token that appears literally in
        the text is encoded as its id.
        """
        return map_strings(
            text, partial(self._tokenizer.tool, _build_encoder), "binary"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, matching `decode(ids, skip_special_tokens=False)` in `tokenizers`.

        Null or empty input produces an empty string. An out-of-vocabulary id fails the job.
        """
        return map_strings(ids, partial(self._tokenizer.tool, _build_decoder), "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text into a struct of `ids` and `decoded`, using one Python worker per task, not two."""
        tokenizer = self._tokenizer

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = tokenizer.tool(_build_encoder)(texts)
            return pa.StructArray.from_arrays(
                [ids, tokenizer.tool(_build_decoder)(ids)], ["ids", "decoded"]
            )

        return map_strings(
            text, lambda: encode_and_decode, "struct<ids: binary, decoded: string>"
        )


def merge_words(words: Iterable[Sequence[int]], merges: Merges) -> list[list[int]]:
    """Apply BPE merges to all words at once. `merges` maps a symbol pair to its rank and merged symbol."""
    symbols, offsets = [_NO_SYMBOL], [1]
    for word in words:
        symbols += word
        symbols.append(_NO_SYMBOL)
        offsets.append(len(symbols))
    prev_links = list(range(-1, len(symbols) - 1))
    next_links = list(range(1, len(symbols) + 1))
    pair_positions: dict[tuple[int, int], list[int]] = {}
    merge_heap: list[tuple[int, int, int, int]] = []

    def index_pair(pair: tuple[int, int], position: int) -> None:
        if pair in pair_positions:
            pair_positions[pair].append(position)
        elif pair in merges:
            pair_positions[pair] = [position]
            heapq.heappush(merge_heap, merges[pair] + pair)

    for position, pair in enumerate(zip(symbols, symbols[1:])):
        index_pair(pair, position)
    while merge_heap:
        rank, merged, left, right = merge_heap[0]
        pending_positions = pair_positions[left, right]
        pending_positions.sort(reverse=True)
        if not pending_positions:
            heapq.heappop(merge_heap)
            del pair_positions[left, right]
        # A merge can create a pair with a lower rank, which then takes priority.
        while pending_positions and merge_heap[0][0] == rank:
            position = pending_positions.pop()
            right_pos = next_links[position]
            if symbols[position] == left and symbols[right_pos] == right:
                prev_pos = prev_links[position]
                next_pos = next_links[right_pos]
                symbols[position], symbols[right_pos] = merged, _NO_SYMBOL
                next_links[position], prev_links[next_pos] = next_pos, position
                index_pair((symbols[prev_pos], merged), prev_pos)
                index_pair((merged, symbols[next_pos]), position)
    return [
        [symbol for symbol in symbols[start:end] if symbol != _NO_SYMBOL]
        for start, end in zip(offsets, offsets[1:])
    ]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        flag
        for flag in _UNSUPPORTED_FLAGS
        if any(token[flag] for token in definition["added_tokens"])
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"only plain BPE tokenizers are supported; this is {model['type']} with {unsupported}"
        )


def _build_pre_tokenizer(definition: dict) -> Tokenizer:
    """Build a `Tokenizer` with this definition's text processing components and an empty vocabulary."""
    return Tokenizer.from_str(
        json.dumps(definition | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
    )


class _ChunkEncoder:
    """Splits text chunks into special tokens and words, then applies BPE merges to the distinct words in one batch."""

    def __init__(self, definition: dict):
        model = definition["model"]
        tokenizer = _build_pre_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._vocabulary = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        special_token_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_token_pattern or '(?!)'})").split

    def __call__(self, chunks: list[str]) -> Iterator[list[int]]:
        word_to_index: dict[tuple[int, ...], int] = {}
        word_indices = [
            [
                word_to_index.setdefault(word, len(word_to_index))
                for word in self._words(chunk)
            ]
            for chunk in chunks
        ]
        merged_words = merge_words(word_to_index, self._merges)
        return (
            [token for index in chunk for token in merged_words[index]]
            for chunk in word_indices
        )

    def _words(self, chunk: str) -> Iterator[tuple[int, ...]]:
        for part in self._around_special(chunk):
            if part in self._special:
                yield (self._special[part],)
            elif normalized := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                for word, _ in (
                    self._splitter.pre_tokenize_str(normalized)
                    if self._splitter
                    else [(normalized, None)]
                ):
                    symbols = map(
                        self._vocabulary.get, [*word[:-1], word[-1] + self._word_end]
                    )
                    yield tuple([symbol for symbol in symbols if symbol is not None])


def _build_encoder(definition: dict) -> TextEncoder:
    return TextEncoder(definition, _ChunkEncoder(definition))


def _build_decoder(definition: dict) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps ids to tokens and joins them with the tokenizer's decoder, or spaces if it has none."""
    id_to_token = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_token |= {
        token["id"]: token["content"] for token in definition["added_tokens"]
    }
    tokens = pa.array(
        [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)],
        pa.large_string(),
    )
    decoder = _build_pre_tokenizer(definition).decoder

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack(packed_ids, ID_TYPE)
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.take(ids))
        if decoder is None:
            return pc.binary_join(token_lists, pa.scalar(" ", pa.large_string()))
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.large_string())

    return decode_batch
