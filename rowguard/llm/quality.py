"""Document quality scoring with weak supervision.

Each rule is a labeling function that checks one ratio and votes good, votes bad, or abstains. No labels are needed:
each rule's accuracy on good and bad documents is estimated from the agreement between rules, using
expectation-maximisation (Dawid and Skene, 1979). Documents are kept based on their posterior probability of being
good, so a single negative vote does not necessarily reject one.

Documents are aggregated by vote pattern, so the model is fitted to the whole corpus from at most
3 ** len(rules) counts. No text is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.llm.arrays import (
    byte_lookup_table,
    distinct,
    map_strings,
    segment_sums,
    unpack,
)
from rowguard.llm.tables import keep, use_small_batches, text_or_empty
from rowguard.llm.words import Words

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_distinct_words",
    "n_plain_words",
    "n_short_words",
    "n_letterless_words",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_MAX_RULES = 12
_REPEAT_WIDTH = 3
# Matches letters surrounded only by ordinary punctuation. Vocabulary entries have a trailing space.
_PLAIN_WORD = r"""^[("'\p{Pi}¿¡]?\pL[\pL\pM'’-]*[)"'\p{Pf}]?[.,;:!?]?["\p{Pf}]? $"""
_SHORT_WORD = r"^\pL{1,3}[.,;:]? $"
# Prior accuracy of each rule, and the strength of that prior as a pseudo-count of documents.
_PRIOR_ACCURACY, _PRIOR_DOCUMENTS = 0.8, 10
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by the `good` and `bad` SQL predicates over `SIGNALS`."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad, or 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", good="n_symbols < 0.03 * n_words", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "plain_words",
        good="n_plain_words > 0.8 * n_words",
        bad="n_plain_words < 0.6 * n_words",
    ),
    Rule(
        "letterless_words",
        good="n_letterless_words < 0.05 * n_words",
        bad="n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "function_words",
        good="n_short_words > 0.15 * n_words",
        bad="n_short_words < 0.08 * n_words",
    ),
    Rule(
        "word_length",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    Rule(
        "capitals",
        good="n_capitals < 0.1 * word_chars",
        bad="n_capitals > 0.3 * word_chars",
    ),
    Rule(
        "digits",
        good="n_digits < 0.05 * word_chars",
        bad="n_digits > 0.25 * word_chars",
    ),
    Rule(
        "repeated_phrases",
        good="n_repeat_words < 0.2 * n_words",
        bad="n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "repeated_lines",
        good="n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "variety",
        good="n_distinct_words > 5 * sqrt(n_words)",
        bad="n_distinct_words < 2.5 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents (the class prior) and each rule's accuracy on good and bad documents."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of being good, and each rule's log-likelihood ratios for votes -1, 0 and 1.

        A rule that performs worse than chance gets zero weight instead of being inverted.
        """
        on_good = np.array(self.accuracy_on_good)
        on_bad = np.array(self.accuracy_on_bad)
        weights = np.column_stack(
            [
                np.log((1 - on_good) / on_bad),
                0 * on_good,
                np.log(on_good / (1 - on_bad)),
            ]
        )
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            weights * (on_good + on_bad > 1)[:, None],
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its `SIGNALS`."""
        prior, weights = self.log_odds()
        evidence = sum(
            F.lit(rule_weights.tolist())[rule.vote() + 1]
            for rule, rule_weights in zip(self.rules, weights)
        )
        return 1 / (1 + F.exp(-evidence - prior))


def compute_signals(docs: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return the `passthrough` columns and the `SIGNALS` counts, which are all 0 for a null or blank text.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_dup_lines` non-blank lines that
    duplicate an earlier line, and `n_repeat_words` the words in any trigram that occurs more than once in the text.
    """
    use_small_batches(docs.sparkSession)
    fields = ", ".join(f"{name} bigint" for name in SIGNALS)
    signals = docs.select(
        *passthrough,
        map_strings(text_or_empty(), lambda: _count, f"struct<{fields}>").alias(
            "counts"
        ),
    )
    return signals.select("*", "counts.*").drop("counts")


def base_failed() -> Column:
    """Return whether a text fails the baseline checks by being too short or too repetitive."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the output of `compute_signals`. With no documents, fall back to the prior."""
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(
            f"give 1 to {_MAX_RULES} rules, so that the patterns of votes stay few"
        )
    pattern_counts = (
        signals.filter(~base_failed())
        .groupBy(F.array(*(rule.vote() for rule in rules)))
        .count()
    )
    patterns = sorted(pattern_counts.collect())
    votes = np.array([pattern for pattern, _ in patterns], np.int64).reshape(
        -1, len(rules)
    )
    return _expectation_maximisation(
        tuple(rules), votes, np.array([count for _, count in patterns], float)
    )


def score_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `SIGNALS`, `base_failed`, `p_good` and `kept` for each row of `docs`.

    A document is kept unless `base_failed` is true or `p_good` is below `threshold`; null and empty texts are too
    short. Duplicate rows are each counted, and null ids get no special treatment. Other columns are dropped.
    """
    signals = keep(compute_signals(docs, "doc_id"))
    return _apply_label_model(signals, fit_label_model(signals, rules), threshold)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `score_documents` keeps, unchanged. Texts are read twice to avoid a shuffle."""
    model = fit_label_model(compute_signals(docs), rules)
    return (
        _apply_label_model(
            compute_signals(docs, F.struct("*").alias("row")), model, threshold
        )
        .filter("kept")
        .select("row.*")
    )


def _apply_label_model(
    signals: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    scored = signals.withColumns(
        {"base_failed": base_failed(), "p_good": model.probability()}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )


def _expectation_maximisation(
    rules: tuple[Rule, ...], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    def estimate_accuracy(class_counts: np.ndarray, label: int) -> tuple[float, ...]:
        n_correct = class_counts @ (votes == label) + _PRIOR_ACCURACY * _PRIOR_DOCUMENTS
        return tuple(
            (n_correct / (class_counts @ (votes != 0) + _PRIOR_DOCUMENTS)).tolist()
        )

    # Even a bad document passes most rules, so initialize from the number of negative votes, not the majority vote.
    p_good = 0.5 ** ((votes < 0).sum(axis=1) ** 2)
    for _ in range(_MAX_ITERATIONS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        good_share = (n_good.sum() + _PRIOR_DOCUMENTS / 2) / (
            counts.sum() + _PRIOR_DOCUMENTS
        )
        model = LabelModel(
            rules,
            float(good_share),
            estimate_accuracy(n_good, 1),
            estimate_accuracy(n_bad, -1),
        )
        prior, weights = model.log_odds()
        evidence = weights[np.arange(len(rules)), votes + 1].sum(axis=1)
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-prior - evidence))
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def _count(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    vocab_bytes, vocab_offsets = unpack(words.vocabulary)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[words.codes], words.offsets)

    def count_chars(charset: str) -> np.ndarray:
        return sum_per_text(
            segment_sums(
                byte_lookup_table(charset.encode())[vocab_bytes], vocab_offsets
            )
        )

    def count_matching_words(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(
            words.vocabulary.view(pa.large_string()), pattern
        )
        return sum_per_text(matches.to_numpy(zero_copy_only=False))

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]
    n_distinct_words, n_repeat_words = _count_repetitions(words)
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(
            segment_sums(vocab_bytes & 0xC0 != 0x80, vocab_offsets) - 1
        ),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": n_repeat_words,
        "n_lines": list(map(len, lines_per_text)),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
        "n_distinct_words": n_distinct_words,
        "n_plain_words": count_matching_words(_PLAIN_WORD),
        "n_short_words": count_matching_words(_SHORT_WORD),
        "n_letterless_words": words.counts - count_matching_words(r"\pL"),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], SIGNALS
    )


def _count_repetitions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text counts of distinct words and of words covered by a repeated n-gram."""
    n_texts = len(words.counts)
    base = np.int64(max(len(words.vocabulary), 1))
    text_word_keys, text_word_codes = distinct(
        np.repeat(np.arange(n_texts), words.counts) * base + words.codes
    )
    starts, _ = words.windows(_REPEAT_WIDTH)
    ngram_codes = text_word_codes[starts]
    for shift in range(1, _REPEAT_WIDTH):
        _, ngram_codes = distinct(ngram_codes * base + words.codes[starts + shift])
    is_repeated = words.covered(
        starts[np.bincount(ngram_codes)[ngram_codes] > 1], _REPEAT_WIDTH
    )
    return np.bincount(
        text_word_keys.to_numpy() // base, minlength=n_texts
    ), segment_sums(is_repeated, words.offsets)
