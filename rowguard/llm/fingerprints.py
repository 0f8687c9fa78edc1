"""Document fingerprints that can be subtracted: invertible Bloom lookup tables over paragraphs.

Every paragraph's digest is added to three cells of a small table. Subtracting the tables of two versions cancels the
paragraphs they share, however many. What remains is peeled: a cell that holds a single digest gives it away, and
removing that digest from its other cells frees more (Goodrich and Mitzenmacher, 2011). If the versions differ in too
many paragraphs for the table, peeling stalls and is tried again with larger tables.

A paragraph is a line that is not blank, without the white space around it. Repeated paragraphs count each time, and
their order is ignored. No text is shuffled: two versions of a corpus meet as sketches.
"""

from __future__ import annotations

import base64
import struct
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.llm.tables import ScratchSpace, keep, use_small_batches
from rowguard.operators.joins import lookup_join

DEFAULT_N_CELLS = 24

# A retry across the cluster costs a pass, so there the tables grow faster than by doubling.
_GROWTH_PER_PASS = 4
_KEY_BYTES = 64
_CELLS_PER_DIGEST = 3
_CELL_FORMAT = "<iQI"
_PLACEMENT_FORMAT = "<4I"
_DIFFERENCE_TYPE = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, n_cells: int>"


class Difference(NamedTuple):
    """The paragraph digests that only one version has, the Jaccard likeness, and the table size that revealed them."""

    removed: list[int]
    added: list[int]
    likeness: float
    n_cells: int


class Sketch:
    """Each cell holds the number of its digests, their XOR, and the XOR of their checksums."""

    def __init__(self, cells: Iterable[Iterable[int]]):
        self.cells = [list(cell) for cell in cells]

    @classmethod
    def of(cls, digests: Iterable[int], n_cells: int) -> Sketch:
        """A table of `n_cells` cells that holds `digests`."""
        sketch = cls([(0, 0, 0)] * n_cells)
        for digest in digests:
            sketch._add(digest, 1)
        return sketch

    @classmethod
    def parse(cls, fingerprint: str) -> Sketch:
        """The reverse of `str`."""
        return cls(struct.iter_unpack(_CELL_FORMAT, base64.b64decode(fingerprint)))

    def __str__(self) -> str:
        return base64.b64encode(
            b"".join([struct.pack(_CELL_FORMAT, *cell) for cell in self.cells])
        ).decode()

    def difference(self, newer: Sketch) -> Difference | None:
        """Subtract a sketch of the same size and peel the rest. None if the tables are too small for it."""
        pairs = zip(self.cells, newer.cells, strict=True)
        rest = Sketch(
            (old[0] - new[0], old[1] ^ new[1], old[2] ^ new[2]) for old, new in pairs
        )
        peeled: dict[int, int] = {}
        waiting = list(rest.cells)
        while waiting:
            count, digest, checksum = waiting.pop()
            if (
                count in (1, -1)
                and digest not in peeled
                and checksum == _placement(digest)[0]
            ):
                peeled[digest] = count
                waiting += rest._add(digest, -count)
        if any(map(any, rest.cells)):
            return None
        removed, added = (
            sorted(digest for digest in peeled if peeled[digest] == side)
            for side in (1, -1)
        )
        n_old = sum(cell[0] for cell in self.cells) // _CELLS_PER_DIGEST
        n_either = n_old + len(added)
        return Difference(
            removed,
            added,
            (n_old - len(removed)) / n_either if n_either else 1.0,
            len(self.cells),
        )

    def _add(self, digest: int, count: int) -> list[list[int]]:
        """Add a digest to one cell in each third of the table, and return those cells."""
        checksum, *places = _placement(digest)
        third = len(self.cells) // _CELLS_PER_DIGEST
        cells = [
            self.cells[number * third + place % third]
            for number, place in enumerate(places)
        ]
        for cell in cells:
            cell[0] += count
            cell[1] ^= digest
            cell[2] ^= checksum
        return cells


def paragraph_digests(text: bytes | None) -> list[int]:
    """A 63-bit digest of each paragraph of a UTF-8 text, seeded with the number of equal paragraphs before it."""
    paragraphs = Counter(
        filter(None, map(bytes.strip, bytes(text or b"").split(b"\n")))
    )
    return [
        xxhash.xxh3_64_intdigest(own, seed) >> 1
        for own, times in paragraphs.items()
        for seed in range(times)
    ]


def fingerprint(text: Column | str, n_cells: int = DEFAULT_N_CELLS) -> Column:
    """The sketch of a text in base 64, of one length for all texts. Null, empty and blank texts have the same."""
    _check_size(n_cells)
    return _udf(lambda own: str(Sketch.of(paragraph_digests(own), n_cells)), "string")(
        _utf8(text)
    )


def subtract_fingerprints(old: Column | str, new: Column | str) -> Column:
    """The `Difference` of two stored fingerprints of one size. Null if either is null or they are too small for it."""
    return _udf(
        lambda a, b: a and b and Sketch.parse(a).difference(Sketch.parse(b)),
        _DIFFERENCE_TYPE,
    )(old, new)


def compare_texts(
    old: Column | str, new: Column | str, n_cells: int = DEFAULT_N_CELLS
) -> Column:
    """The `Difference` of two texts, from sketches of `n_cells` cells that are doubled until they peel.

    Two texts without paragraphs, null ones included, have likeness 1.
    """
    _check_size(n_cells)

    def compare(old_text: bytes | None, new_text: bytes | None) -> Difference:
        old_digests = paragraph_digests(old_text)
        new_digests = paragraph_digests(new_text)
        size = n_cells
        while not (
            found := Sketch.of(old_digests, size).difference(
                Sketch.of(new_digests, size)
            )
        ):
            size *= 2
        return found

    return _udf(compare, _DIFFERENCE_TYPE)(_utf8(old), _utf8(new))


def fingerprint_documents(docs: DataFrame, n_cells: int = DEFAULT_N_CELLS) -> DataFrame:
    """Every row of `docs` with the column `fingerprint` added or replaced."""
    return docs.withColumn("fingerprint", fingerprint("text", n_cells))


def compare_versions(
    old: DataFrame, new: DataFrame, n_cells: int = DEFAULT_N_CELLS
) -> DataFrame:
    """Per `doc_id` of either version of a corpus, the columns of its `Difference`.

    Only sketches are shuffled, and larger ones only for the documents that did not peel, so the traffic follows the
    changes rather than the length of the texts. A document that one version lacks is empty there, as is a null text.
    Null ids are one document. Of rows that share an id, the text with the greatest hash counts.
    """
    _check_size(n_cells)
    use_small_batches(old.sparkSession)
    with ScratchSpace(old.sparkSession) as scratch:
        waiting = digests = scratch.keep(
            _paragraph_digests(old, "old").union(_paragraph_digests(new, "new"))
        )
        peeled = []
        while True:
            tried = scratch.keep(_subtract_sketches(waiting, n_cells))
            peeled.append(
                tried.filter("difference IS NOT NULL").select(
                    "key.doc_id", "difference.*"
                )
            )
            stalled = tried.filter("difference IS NULL").select("key")
            if not (n_stalled := stalled.count()):
                return keep(reduce(DataFrame.union, peeled))
            waiting = lookup_join(
                digests, stalled, ["key"], "left_semi", n_stalled * _KEY_BYTES
            )
            n_cells *= _GROWTH_PER_PASS


def _paragraph_digests(docs: DataFrame, version: str) -> DataFrame:
    return docs.select(
        F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("key"),
        F.lit(version).alias("version"),
        F.xxhash64("text").alias("content"),
        _udf(paragraph_digests, "array<bigint>")(_utf8("text")).alias("digests"),
    )


def _subtract_sketches(digests: DataFrame, n_cells: int) -> DataFrame:
    """Per `key`, the `difference` that sketches of this size reveal, or null."""

    def sketch_in(version: str) -> Column:
        chosen = F.max_by(
            "sketch", F.when(F.col("version") == version, F.col("content"))
        )
        return F.coalesce(chosen, F.lit("")).alias(version)

    def subtract(*printed: str) -> Difference | None:
        old, new = (
            Sketch.parse(one) if one else Sketch.of((), n_cells) for one in printed
        )
        return old.difference(new)

    sketches = digests.withColumn(
        "sketch", _udf(lambda own: str(Sketch.of(own, n_cells)), "string")("digests")
    )
    met = sketches.groupBy("key").agg(sketch_in("old"), sketch_in("new"))
    return met.select(
        "key", _udf(subtract, _DIFFERENCE_TYPE)("old", "new").alias("difference")
    )


def _placement(digest: int) -> tuple[int, int, int, int]:
    """A digest's checksum, and three numbers that choose its cells."""
    return struct.unpack(
        _PLACEMENT_FORMAT, xxhash.xxh3_128_digest(digest.to_bytes(8, "little"))
    )


def _check_size(n_cells: int) -> None:
    if n_cells <= 0 or n_cells % _CELLS_PER_DIGEST:
        raise ValueError(f"n_cells must be a positive multiple of {_CELLS_PER_DIGEST}")


def _utf8(text: Column | str) -> Column:
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def _udf(function, returns: str):
    return F.udf(function, returns, useArrow=True)
