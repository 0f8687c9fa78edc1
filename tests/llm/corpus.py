"""Small test corpora. All text is synthetic."""

import random
import re

SCHEMA = "doc_id bigint, text string"

# Each text is an edge case for at least one operator.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " One  two\tTHREE\n",
    "a b c d e",
    "A B C D E",
    "É é x y \x1c z\x85",
    "😀 𝒳 ünï 中文 " * 9,
    "line\nline\n\n \nline\r\nline",
    "#*$%&|<> <|endoftext|> \x00",
    "again " * 3000,
    "x" * 50_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudowords mixed with stop words."""
    words = []
    for _ in range(n_words):
        pseudoword = "".join(
            rng.choice("bdklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else pseudoword
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [86, 5, 5, 4])[0])
    return "".join(words).strip()


def make_near_duplicate(
    rng: random.Random, text: str, n_edits: int, choices: int = 10**9
) -> str:
    """Apply `n_edits` random word substitutions, each drawn from `choices` possible replacements."""
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


def make_edge_case_rows(n_prose: int = 20):
    """Build rows of edge-case texts and prose, with null, negative, very large and duplicate ids and a duplicate row."""
    rng = random.Random(1)
    prose_texts = [generate_prose(rng, rng.randint(20, 300)) for _ in range(n_prose)]
    rows = list(enumerate(EDGE_CASE_TEXTS + prose_texts))
    return [
        *rows,
        rows[-1],
        (None, prose_texts[0]),
        (None, None),
        (-5, prose_texts[1]),
        (2**62 + 1, prose_texts[2]),
        (3, "two"),
    ]


def create_documents_df(spark, rows, extra_columns=()):
    """Create a documents DataFrame with up to three partitions and a placeholder column for each of `extra_columns`."""
    docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=repr) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row == expected_row
        ), f"{actual_row!r:.300} instead of {expected_row!r:.300}"
