import random

import pytest

from rowguard.llm.substrings import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    make_near_duplicate,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    assert_same_rows,
    split_words,
)

CONFLICTING_COLUMNS = ["block", "others", "copies", "n_words", "n_removed", "a.b"]


def make_overlapping_rows():
    """Build rows with a widely shared passage, near duplicates, small-vocabulary texts and exact duplicates."""
    rng = random.Random(10)
    passage = generate_prose(rng, 60)
    original = generate_prose(rng, 300)
    texts = [
        f"{generate_prose(rng, rng.randint(0, 30))} {passage}\n{generate_prose(rng, rng.randint(0, 30))}"
        for _ in range(150)
    ]
    texts += [make_near_duplicate(rng, original, 12) for _ in range(10)]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(20)] + [
        "again " * 12,
        "again\n" * 13,
    ]
    rng.shuffle(texts)
    return (
        make_edge_case_rows()
        + list(enumerate(texts, 100))
        + [(99, f"{original} {original}")] * 9
    )


@pytest.mark.parametrize(
    ("width", "block_bytes"),
    [(13, 1 << 20), (13, 8000), (50, 30_000), (2, 30_000), (1, 30_000)],
)
def test_removal_matches_brute_force(spark, width, block_bytes):
    rows = make_overlapping_rows()
    actual = find_repeats(
        create_documents_df(spark, rows, CONFLICTING_COLUMNS), width, block_bytes
    ).collect()
    assert_same_rows(
        [(*row[:3], split_words(row.text)) for row in actual],
        brute_force.remove_duplicate_substrings(rows, width),
    )


def test_preserves_non_duplicate_text(spark):
    passage = " ".join("abcdefghijklm")
    unchanged_rows = [
        (1, f" {passage}\n\n{passage} "),
        (1, passage),
        (5, passage.upper()),
        (6, None),
        (7, " "),
    ]
    rows_with_repeats = [
        (2, f"Dear  é,\n{passage}\nbye\t"),
        (None, f"x {passage}\n"),
        (4, passage),
    ]
    docs_df = create_documents_df(
        spark, unchanged_rows + rows_with_repeats, CONFLICTING_COLUMNS
    ).selectExpr("*", "-1L AS n_chars", "map('k', 1) AS meta")
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        *((*row, -1) for row in unchanged_rows),
        (2, "Dear  é,\nbye\t", 13),
        (None, "x ", 2),
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_chars").collect(), expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_null_input(spark, rows):
    assert_same_rows(remove_repeats(create_documents_df(spark, rows)).collect(), rows)
