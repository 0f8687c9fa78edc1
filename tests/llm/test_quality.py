import random

import numpy as np
import pytest

from rowguard.llm.quality import (
    Rule,
    fit_label_model,
    filter_by_quality,
    score_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    assert_same_rows,
    split_words,
)

CONFLICTING_COLUMNS = ["n_words", "kept", "row", "counts", "p_good", "a.b"]


def test_counts_match_brute_force(spark):
    rows = make_edge_case_rows()
    expected_counts = [
        (doc_id, *brute_force.compute_base_counts(text)) for doc_id, text in rows
    ]
    scored_df = score_documents(create_documents_df(spark, rows, CONFLICTING_COLUMNS))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        scored_df.select(columns).collect(),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_counts],
    )
    assert scored_df.filter("kept AND base_failed").isEmpty()


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    rng = random.Random(2)
    clean_texts = [generate_prose(rng, 200) for _ in range(60)]
    duplicate_lines_text = generate_prose(rng, 200) + "\nOh." * 12
    # Deliberately corrupted text.
    low_quality_texts = [
        " ".join(
            word + rng.choice("#*$") * 3
            for word in split_words(generate_prose(rng, 200))
        )
        for _ in range(8)
    ]
    low_quality_texts += [
        " ".join(str(rng.randrange(10**9)) for _ in range(100)) for _ in range(8)
    ]
    docs_df = create_documents_df(
        spark,
        list(enumerate([*clean_texts, duplicate_lines_text, *low_quality_texts, None])),
        CONFLICTING_COLUMNS,
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.collect(), docs_df.filter("doc_id <= 60").collect())
    duplicate_lines_row = score_documents(docs_df).filter("doc_id = 60").first()
    assert (
        duplicate_lines_row.n_dup_lines > 0.3 * duplicate_lines_row.n_lines
        and duplicate_lines_row.kept
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    assert (
        filter_by_quality(
            create_documents_df(
                spark, [(n, generate_prose(rng, 60 + 9 * n)) for n in range(80)]
            )
        ).count()
        == 80
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(4)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.9]
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(votes.tolist(), list("abcde")).selectExpr(
        "*", "99 n_words", "0 n_repeat_words"
    )
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} = 1", f"{name} = -1") for name in "abcde"]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_empty_table(spark):
    assert (
        score_documents(create_documents_df(spark, [])).collect()
        == filter_by_quality(create_documents_df(spark, [])).collect()
        == []
    )
