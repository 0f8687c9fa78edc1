"""Expressions that build principal, table and policy names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes for user principals and policy names, and a pattern for characters not allowed in identifiers.
USER_PREFIX = "user:"
POLICY_PREFIX = "rls"
NON_IDENTIFIER_CHAR = "[^a-zA-Z0-9_]"


def normalize_principal(user: Column) -> Column:
    """Add the `user:` prefix if it is missing. The check is case-sensitive."""
    return F.when(user.startswith(USER_PREFIX), user).otherwise(
        F.concat(F.lit(USER_PREFIX), user)
    )


def sanitize_identifier(text: Column | str) -> Column:
    """Replace each code point other than an ASCII letter or digit with one underscore."""
    return F.regexp_replace(text, NON_IDENTIFIER_CHAR, "_")


def qualified_name(
    project: Column | str, dataset: Column | str, table: Column | str
) -> Column:
    """Build the fully qualified table name, `project.dataset.table`."""
    return F.concat_ws(".", project, dataset, table)


def policy_name(
    project: Column | str,
    dataset: Column | str,
    table: Column | str,
    principal: Column | str,
) -> Column:
    """Build the name of a principal's policy on a table. Names collide if principals differ only in punctuation."""
    return sanitize_identifier(
        F.concat_ws("_", F.lit(POLICY_PREFIX), project, dataset, table, principal)
    )
