"""Names, keys and schemas of the policy tables.

Stored column names and status values are in Spanish for compatibility with existing sheets and logs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TABLE_KEY = ["proyecto", "dataset", "tabla"]
GRANT_KEY = [*TABLE_KEY, "usuario"]
POLICY_KEY = [*TABLE_KEY, "policy_name"]

POLICY_COLUMNS = [*GRANT_KEY, "policy_name", "condiciones"]
AUDIT_COLUMNS = [*POLICY_COLUMNS, "fecha", "batch_id", "hash_id", "estado"]
CHANGE_COLUMNS = ["batch_id", "hash_id", "estado", "fecha", *POLICY_COLUMNS]

# Values of `estado`: the first two in the audit log, the other three in the change table.
CURRENT = "VIGENTE"
DEPRECATED = "DEPRECADO"
NEW = "NUEVA"
REMOVED = "ELIMINADA"
UNCHANGED = "EXISTENTE"

DEFAULT_PAIRS = 2


class TableName(NamedTuple):
    """The three-part name of a warehouse table."""

    proyecto: str
    dataset: str
    tabla: str

    @classmethod
    def parse(cls, qualified_name: str) -> TableName:
        """Parse a `project.dataset.table` name. Only the project part may contain dots."""
        parts = qualified_name.rsplit(".", 2)
        if len(parts) != 3 or not all(parts):
            raise ValueError(f"expected project.dataset.table, got {qualified_name!r}")
        return cls(*parts)

    def matches(self) -> Column:
        """Return a predicate that selects the rules, policies or audit rows with this exact table key."""
        project, dataset, table = (
            F.col(key) == part for key, part in zip(TABLE_KEY, self)
        )
        return project & dataset & table

    def __str__(self) -> str:
        return ".".join(self)


def sheet_header(n_pairs: int = DEFAULT_PAIRS) -> list[str]:
    """Return the header row of a sheet with `n_pairs` condition pairs."""
    pair_columns = [
        f"{prefix}_{pair_no}"
        for pair_no in range(1, n_pairs + 1)
        for prefix in ("Dimension", "Condicion")
    ]
    return [key.capitalize() for key in GRANT_KEY] + pair_columns


def rule_cell_columns(n_pairs: int = DEFAULT_PAIRS) -> list[str]:
    """Return the names of the rules table columns that are loaded from a sheet."""
    return [name.lower() for name in sheet_header(n_pairs)]


def _build_schema(column_names: list[str]) -> StructType:
    column_types = {
        "rule_no": LongType(),
        "batch_id": LongType(),
        "fecha": TimestampType(),
    }
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names
        ]
    )


def rules_schema(n_pairs: int = DEFAULT_PAIRS) -> StructType:
    """Return the rules table schema: the rule's position in the sheet, followed by the sheet columns as strings."""
    return _build_schema(["rule_no", *rule_cell_columns(n_pairs)])


CATALOG_SCHEMA = _build_schema(POLICY_COLUMNS)
AUDIT_SCHEMA = _build_schema(AUDIT_COLUMNS)
CHANGES_SCHEMA = _build_schema(CHANGE_COLUMNS)
TABLES_SCHEMA = _build_schema(TABLE_KEY).add(
    "table_columns", ArrayType(_build_schema(["column_name", "data_type"]))
)
