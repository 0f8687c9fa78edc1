"""Tokenize texts using a tokenizer file from the `tokenizers` library.

Token ids are stored as one byte string of little-endian uint32 values per text. Most words repeat across texts, so
each worker splits texts at guaranteed token boundaries and encodes each distinct chunk only once.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowguard.llm.arrays import (
    byte_lookup_table,
    concatenate_groups,
    distinct,
    lengths_to_offsets,
    pack,
    unpack,
)
from rowguard.llm.tables import use_small_batches

ID_TYPE = "<u4"

T = TypeVar("T")

_CACHE_BYTES = 64 << 20
_CHUNKS_PER_CALL = 128

# Pre-tokenizers and normalizers for which `Chunker` is known to split only at token boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_PRE_TOKENIZERS = [
    _BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
]
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A local tokenizer file, broadcast to the executors with truncation and padding disabled."""

    def __init__(self, spark: SparkSession, path: str):
        use_small_batches(spark)
        definition = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self._shared = spark.sparkContext.broadcast((json.dumps(definition), {}))

    @property
    def definition(self) -> dict:
        """The parsed tokenizer definition."""
        return json.loads(self._shared.value[0])

    def tool(self, factory: Callable[[dict], T]) -> T:
        """Return `factory(definition)`, built once per Python worker and cached across tasks."""
        cache = self._shared.value[1]
        if factory.__qualname__ not in cache:
            cache[factory.__qualname__] = factory(self.definition)
        return cache[factory.__qualname__]


class Chunker:
    """Splits texts before a word's leading space, and between a letter and a punctuation mark.

    Unrecognized tokenizer configurations might produce tokens that span these boundaries, so each text is then kept
    as a single chunk.
    """

    def __init__(self, definition: dict):
        normalizer = definition["normalizer"] or {"normalizers": []}
        added_tokens = definition["added_tokens"]
        reserved_bytes = "".join(token["content"] for token in added_tokens).encode()
        self._cuts = (
            definition["pre_tokenizer"] in _LOCAL_PRE_TOKENIZERS
            and all(
                step in _LOCAL_NORMALIZERS
                for step in normalizer.get("normalizers", [normalizer])
            )
            and not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            and b" " not in reserved_bytes
        )
        self._letters = byte_lookup_table(string.ascii_letters.encode())
        self._marks = byte_lookup_table(
            string.punctuation.encode()
        ) & ~byte_lookup_table(reserved_bytes)
        self._word_leads = ~byte_lookup_table(
            _WHITESPACE_LEAD_BYTES
            + bytes(token["content"].encode()[0] for token in added_tokens)
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of chunks and the offsets that delimit each text's chunks."""
        data, offsets = unpack(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if self._cuts:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_start[spaces[self._word_leads[data[spaces + 1]]]] = True
            before_punctuation = np.flatnonzero(self._marks[data[1:]])
            is_start[
                before_punctuation[self._letters[data[before_punctuation]]] + 1
            ] = True
        starts = np.flatnonzero(is_start)
        return pack(data, starts), np.searchsorted(starts, offsets)


class TextEncoder:
    """Encodes arrays of texts using a bounded chunk cache, calling `encode_chunks` only for cache misses."""

    def __init__(
        self,
        definition: dict,
        encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]],
    ):
        self._chunker = Chunker(definition)
        self._encode_chunks = encode_chunks
        self._cache = pa.schema(
            {"chunk": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = self._chunker.cut(texts)
        unique_chunks, codes = distinct(chunks)
        return concatenate_groups(self._ids_of(unique_chunks).take(codes), offsets)

    def with_end(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` appended to each text, and the text offsets."""
        ids, offsets = unpack(self(texts), ID_TYPE)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._cache.nbytes > _CACHE_BYTES:
            self._cache = self._cache.schema.empty_table()
        chunk_indices = pc.index_in(self._cache["chunk"], chunks)
        hits = chunk_indices.drop_null().to_numpy()
        cached_ids = self._cache["ids"].filter(chunk_indices.is_valid())
        misses = np.delete(np.arange(len(chunks)), hits)
        new_chunks = chunks.take(misses)
        new_ids = self._encode(new_chunks)
        if len(misses):
            self._cache = pa.concat_tables(
                [self._cache, pa.table({"chunk": new_chunks, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _encode(self, chunks: pa.Array) -> pa.Array:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encoded = list(map(tuple, self._encode_chunks(texts)))
        return pack(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE),
            lengths_to_offsets(list(map(len, encoded))),
        )


def library_encoder(definition: dict) -> TextEncoder:
    """Build an encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    tokenizer = Tokenizer.from_str(json.dumps(definition))

    def encode_chunks(chunks: list[str]) -> Iterable[list[int]]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            yield from [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

    return TextEncoder(definition, encode_chunks)
