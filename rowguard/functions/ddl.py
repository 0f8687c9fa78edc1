"""DDL to create and drop policies in a warehouse with native row access policies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowguard.functions.naming import qualified_name
from rowguard.schemas import TABLE_KEY

# DDL statement templates.
CREATE_STATEMENT = (
    "CREATE OR REPLACE ROW ACCESS POLICY %s ON `%s` GRANT TO ('%s') FILTER USING (%s);"
)
DROP_STATEMENT = "DROP ROW ACCESS POLICY `%s` ON `%s`;"


def _escape(text: Column | str, quote: str) -> Column:
    return F.regexp_replace(text, rf"[\\{quote}]", r"\\$0")


def create_ddl() -> Column:
    """Build the CREATE statement for a policy row. Table and principal are escaped; the filter is inserted verbatim."""
    table = _escape(qualified_name(*TABLE_KEY), "`")
    return F.format_string(
        CREATE_STATEMENT, "policy_name", table, _escape("usuario", "'"), "condiciones"
    )


def drop_ddl() -> Column:
    """Build the DROP statement for a policy row."""
    return F.format_string(
        DROP_STATEMENT,
        _escape("policy_name", "`"),
        _escape(qualified_name(*TABLE_KEY), "`"),
    )
