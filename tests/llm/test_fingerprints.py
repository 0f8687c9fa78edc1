from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowguard.llm.fingerprints import (
    DEFAULT_N_CELLS,
    Sketch,
    compare_texts,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    paragraph_digests,
    subtract_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, make_edge_case_rows

DIGESTS = st.sets(st.integers(0, 2**63 - 1), max_size=40)


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip(" \t\v\f\r") for line in (text or "").split("\n")))
    )


def make_paragraphs(start, end):
    return "\n".join(f"paragraph {number}" for number in range(start, end))


@given(DIGESTS, DIGESTS, DIGESTS, st.sampled_from([3, 24, 300]))
def test_sketch_difference_is_exact_or_returns_none(shared, old, new, n_cells):
    old, new = old | shared, new | shared
    diff = Sketch.parse(str(Sketch.of(old, n_cells))).difference(
        Sketch.of(new, n_cells)
    )
    assert diff is None or (diff.removed, diff.added) == (
        sorted(old - new),
        sorted(new - old),
    )


def test_similarity_equals_paragraph_jaccard_index(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "line",
        make_paragraphs(0, 400),
        make_paragraphs(100, 700),
    ]
    pairs_df = spark.createDataFrame(
        [(old, new) for old in texts for new in texts], "old string, new string"
    )
    for old, new, diff in pairs_df.select(
        "old", "new", compare_texts("old", "new")
    ).collect():
        before = count_paragraphs(old)
        after = count_paragraphs(new)
        assert (len(diff.removed), len(diff.added)) == (
            (before - after).total(),
            (after - before).total(),
        )
        assert diff.likeness == (
            (before & after).total() / (before | after).total()
            if before or after
            else 1
        )


def test_small_diffs_decode_and_large_diffs_retry_with_larger_sketch(spark):
    rows = [
        (make_paragraphs(0, 5000), make_paragraphs(1, 5001)),
        (make_paragraphs(0, 500), make_paragraphs(250, 750)),
    ]
    fingerprint_diff = subtract_fingerprints(fingerprint("old"), fingerprint("new"))
    pairs_df = spark.createDataFrame(rows, "old string, new string")
    (small_diff, _), (failed_diff, retried_diff) = pairs_df.select(
        fingerprint_diff, compare_texts("old", "new")
    ).collect()
    assert (small_diff.removed, small_diff.added) == (
        paragraph_digests(b"paragraph 0"),
        paragraph_digests(b"paragraph 5000"),
    )
    assert (
        failed_diff is None
        and retried_diff.n_cells > DEFAULT_N_CELLS
        and retried_diff.likeness == 1 / 3
    )


def test_compare_versions_grows_sketches_only_where_needed(spark):
    old = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        None: "a\nb",
        100: make_paragraphs(0, 5000),
        101: make_paragraphs(0, 80),
        102: "dropped",
    }
    new = {
        **dict(enumerate(EDGE_CASE_TEXTS[::-1])),
        None: "b",
        100: make_paragraphs(1, 5001),
        101: make_paragraphs(40, 120),
        103: "added",
    }
    versions = (
        create_documents_df(
            spark, 2 * list(texts.items()), ["key", "version", "sketch"]
        )
        for texts in (old, new)
    )
    rows = compare_versions(*versions).collect()
    assert Counter(row.doc_id for row in rows) == Counter(old.keys() | new.keys())
    for row in rows:
        before, after = (
            set(paragraph_digests((texts.get(row.doc_id) or "").encode()))
            for texts in (old, new)
        )
        assert (row.removed, row.added) == (
            sorted(before - after),
            sorted(after - before),
        )
    sketch_sizes = {row.doc_id: row.n_cells for row in rows}
    assert sketch_sizes[100] == DEFAULT_N_CELLS < sketch_sizes[101]


def test_compare_versions_handles_duplicate_ids_and_empty_input(spark):
    rows = [(1, "one"), (1, "two"), (1, None)]
    (diff,) = compare_versions(
        create_documents_df(spark, rows), create_documents_df(spark, rows[::-1])
    ).collect()
    assert (diff.removed, diff.added, diff.likeness) == ([], [], 1)
    assert (
        compare_versions(
            create_documents_df(spark, []), create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_equal_texts_have_equal_fingerprints(spark):
    rows = fingerprint_documents(
        create_documents_df(spark, make_edge_case_rows(), ["fingerprint"])
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert len({(row.text or "", row.fingerprint) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_rejects_sketch_size_not_divisible_by_three(spark):
    with pytest.raises(ValueError):
        fingerprint("text", 16)
