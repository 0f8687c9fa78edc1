"""Expressions that parse SQL filter text without evaluating it.

The regexes use possessive quantifiers, so they run in linear time and constant stack space on filters of any length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowguard.functions.arrays import bind

_QUOTED = r"(?s:'(?:[^'\\]++|\\.)*+')"
# Matches a single- or double-quoted string, or captures the opening quote of an unterminated one.
_ANY_QUOTED = rf"""{_QUOTED}|(?s:"(?:[^"\\]++|\\.)*+"|(').*)"""
_QUOTED_OR_UNTERMINATED = r"(?s:'(?:[^'\\]++|\\.?)*+(?:'|\z))"
_LEADING_CALL = rf"\A\s*+\w++\((?:[\w\s,.]++|{_QUOTED})*+\)\s*+"
_WORD = r"(?<![\w.])\w++"

# Dates and times that are valid in every year, which excludes February 29.
_DATE = r"\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_TIME = r"(?: (?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)?"
# Matches a quoted string (group 1) or a typed literal that is known to be valid (type in group 2).
_VALID_TYPED_LITERAL = rf"""({_QUOTED}|(?s:"(?:[^"\\]++|\\.)*+"))|(?<![\w.])(?i:(DATE|TIMESTAMP))\s*+'{_DATE}{_TIME}'"""

_WHITESPACE = r"[ \t\r\n]*+"
_PLAIN_LITERAL = r"(?:-?[0-9]++|'[^'\\]*+')"
_PLAIN_LIST = rf"\({_WHITESPACE}{_PLAIN_LITERAL}(?:{_WHITESPACE},{_WHITESPACE}{_PLAIN_LITERAL})*+{_WHITESPACE}\)"
_PLAIN_EQUALITY = rf"\A{_WHITESPACE}(?:={_WHITESPACE}{_PLAIN_LITERAL}|(?i:IN){_WHITESPACE}{_PLAIN_LIST}){_WHITESPACE}\z"

_OR = " [Oo][Rr] "
_DISJUNCT_TOKEN = rf"{_QUOTED}|{_OR}|[()']|(?:(?!{_OR})[^()'])++"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str) -> Column:
    """Return a filter's distinct words in lowercase, excluding quoted strings and field names after a dot."""
    words = F.regexp_extract_all(
        F.regexp_replace(text, _QUOTED_OR_UNTERMINATED, " "), F.lit(_WORD), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def parse_column_name(dimension: Column) -> Column:
    """Return the lowercased name if a dimension cell is a single column name, otherwise null."""
    return F.nullif(
        F.lower(
            F.regexp_extract(dimension, rf"\A{_WHITESPACE}(\w++){_WHITESPACE}\z", 1)
        ),
        F.lit(""),
    )


def parse_allowed_values(condition: Column) -> Column:
    """Return the unquoted values if the entire condition cell is `= literal` or `IN (literals)`, otherwise null."""
    literals = F.regexp_extract_all(condition, F.lit(_PLAIN_LITERAL), 0)
    return F.when(
        condition.rlike(_PLAIN_EQUALITY),
        F.transform(literals, lambda text: F.btrim(text, F.lit("'"))),
    )


def mask_literals(atom: Column) -> Column:
    """Lowercase an atom and mask its comparison literals: `Market IN ('A', 'B')` becomes `market in('')`.

    Atoms with the same masked form are either all valid or all invalid. A leading function call is kept verbatim
    because its arguments can affect validity. Returns null if any other literal could affect validity (such as an
    interval or a possibly invalid date), or if the text contains comments or unusual identifiers.
    """
    return F.concat(
        F.regexp_extract(atom, _LEADING_CALL, 0),
        _mask_literals(F.regexp_replace(atom, _LEADING_CALL, "")),
    )


def _mask_literals(atom: Column) -> Column:
    # Replace each valid typed literal with its type plus `#`. The second pass strips that marker from quoted strings.
    masked = F.regexp_replace(
        F.regexp_replace(atom, _VALID_TYPED_LITERAL, "$1$2#"),
        f"(?:{_ANY_QUOTED})#?",
        "''$1",
    )
    masked = F.regexp_replace(
        masked, r"(?<![\w.])-?\d{1,18}(?:(\.)\d{1,18})?(?![\w.])", "0$1"
    )
    masked = F.trim(F.regexp_replace(ascii_lower(masked), r"\s++", " "))
    # Whitespace around punctuation is insignificant, except between two operators: `< =` is not `<=`.
    masked = F.regexp_replace(
        masked, r"(?<=[(),]) |(?<=[=<>!]) (?![=<>!])|(?<=[\w']) (?=[(),=<>!])", ""
    )
    masked = F.regexp_replace(masked, r"\bin\((''|0\.?)(?:,\1)*+\)", "in($1)")

    def nullify_if_unsafe(text: Column) -> Column:
        remainder = F.regexp_replace(
            text,
            r"(?:[=<>]|\b(?:like|between|and) |\bin\()(?:'{3}\z|''|0\b)|`[a-z_]\w*+`",
            " ",
        )
        # Outside function calls, a small number in arithmetic or at the start is as safe to mask as a compared one.
        without_operands = F.regexp_replace(remainder, r"(?<![^-+*/%(]) ?0\b", " ")
        is_value_sensitive = text.rlike(
            r"\b(?!(?:and|or|not|in)\()\w++ ?\(|\binterval\b"
        ) | atom.rlike(r"\d{10}")
        remainder = F.when(is_value_sensitive, remainder).otherwise(without_operands)
        has_no_marker = ~F.regexp_replace(atom, _ANY_QUOTED, "").contains("#")
        return F.when(
            ~remainder.rlike(r"""['"`]|\b0\b|/\*|[^ -~]""")
            & ~atom.contains("--")
            & has_no_marker,
            text,
        )

    return bind(masked, nullify_if_unsafe)


def split_disjuncts(text: Column) -> Column:
    """Split a filter on each unquoted top-level ` OR ` and strip one pair of outer parentheses from each disjunct.

    A filter with unbalanced quotes or parentheses is returned unchanged as a single element.
    """

    def split_tokens(tokens: Column) -> Column:
        def finish_scan(scan: Column) -> Column:
            def extract_disjunct(end: Column, index: Column) -> Column:
                start = F.coalesce(F.get(scan.cuts, index - 1), F.lit(0))
                return bind(
                    F.slice(tokens, start + 1, end - start - 1),
                    _strip_outer_parentheses,
                )

            is_balanced = scan.sound & (scan.depth == 0)
            return F.when(
                is_balanced,
                F.transform(F.array_append(scan.cuts, scan.at), extract_disjunct),
            ).otherwise(F.array(text))

        return F.aggregate(
            tokens,
            _scan(F.lit(1), F.lit(0), F.lit(True), F.array().cast("array<int>")),
            _advance_scan,
            finish_scan,
        )

    return bind(F.regexp_extract_all(text, F.lit(_DISJUNCT_TOKEN), 0), split_tokens)


def _depth_change(token: Column) -> Column:
    return F.when(token == "(", 1).when(token == ")", -1).otherwise(0)


def _scan(
    position: Column, depth: Column, is_valid: Column, split_points: Column
) -> Column:
    return F.struct(
        position.alias("at"),
        depth.alias("depth"),
        is_valid.alias("sound"),
        split_points.alias("cuts"),
    )


def _advance_scan(scan: Column, token: Column) -> Column:
    depth = scan.depth + _depth_change(token)
    is_top_level_or = (scan.depth == 0) & token.rlike(rf"\A{_OR}\z")
    split_points = F.when(
        is_top_level_or, F.array_append(scan.cuts, scan.at)
    ).otherwise(scan.cuts)
    return _scan(
        scan.at + 1, depth, scan.sound & (depth >= 0) & (token != "'"), split_points
    )


def _strip_outer_parentheses(tokens: Column) -> Column:
    inner_tokens = F.slice(tokens, 2, F.greatest(F.size(tokens) - 2, F.lit(0)))
    depth = F.aggregate(
        inner_tokens,
        F.lit(0),
        lambda acc, token: F.when(acc >= 0, acc + _depth_change(token)),
    )
    is_parenthesized = (
        (F.get(tokens, 0) == "(")
        & (F.get(tokens, F.size(tokens) - 1) == ")")
        & (depth == 0)
    )
    return F.array_join(F.when(is_parenthesized, inner_tokens).otherwise(tokens), "")
