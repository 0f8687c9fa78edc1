"""Hash expressions for policies, rows and groups of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"
_SHORT_ESCAPES = {"\n": r"\n", "\r": r"\r", "\t": r"\t"}
_HEX_DIGITS_PER_WORD = 15


def policy_hash(
    project: Column | str,
    dataset: Column | str,
    principal: Column | str,
    text: Column | str,
) -> Column:
    """Return the SHA-256 of the four values joined by `|`. The table is excluded to match existing audit logs."""
    return F.sha2(F.concat_ws("|", project, dataset, principal, text), 256)


def list_literal(items: Column) -> Column:
    """Format a string array like the `repr` of a Python list, which is the format hashed in legacy logs."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(items, _string_literal), ", "), F.lit("]")
    )


def _string_literal(text: Column) -> Column:
    quote = F.when(text.contains("'") & ~text.contains('"'), '"').otherwise("'")
    body = F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), quote, F.concat(F.lit("\\"), quote)
    )
    escaped = F.array_join(
        F.transform(F.regexp_extract_all(body, F.lit("(?s)."), 0), _escape_unprintable),
        "",
    )
    return F.concat(
        quote, F.when(text.rlike(_UNPRINTABLE), escaped).otherwise(body), quote
    )


def _escape_unprintable(character: Column) -> Column:
    code_point = F.ascii(character)
    escaped = F.when(~character.rlike(_UNPRINTABLE), character)
    for raw_char, escape in _SHORT_ESCAPES.items():
        escaped = escaped.when(character == raw_char, escape)
    return (
        escaped.when(code_point <= 0xFF, F.format_string(r"\x%02x", code_point))
        .when(code_point <= 0xFFFF, F.format_string(r"\u%04x", code_point))
        .otherwise(F.format_string(r"\U%08x", code_point))
    )


def row_digest(*columns: Column | str) -> Column:
    """Return the SHA-256 of the given columns, a compact key to shuffle instead of long text."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def group_digest(digest: Column | str) -> Column:
    """Aggregate `row_digest` values into an order-independent digest of the group.

    Sums 120 bits of each digest, so a group of any size is combined map-side in constant space.
    """
    words = (
        F.substring(digest, start, _HEX_DIGITS_PER_WORD)
        for start in (1, 1 + _HEX_DIGITS_PER_WORD)
    )
    return F.concat_ws(
        ":",
        *(
            F.sum(F.conv(word, 16, 10).cast("decimal(28,0)")).cast("string")
            for word in words
        ),
    )
