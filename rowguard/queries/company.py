"""Input tables and shared parameters for the predefined jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rowguard.operators.access import TableAccess
from rowguard.operators.compiler import compile_policies
from rowguard.operators.validate import get_valid_rules
from rowguard.plans.policy_store import PolicyStore
from rowguard.plans.views import Registry
from rowguard.schemas import (
    AUDIT_SCHEMA,
    CATALOG_SCHEMA,
    TABLES_SCHEMA,
    TableName,
    rules_schema,
)
from rowguard.session import configure, scratch_folder
from rowguard.sources.filesystem import HadoopDirectory
from rowguard.sources.store import Store
from rowguard.sources.warehouse import Namespaces

INVOICES = TableName("corp-dw", "billing", "invoices")
ACCOUNTS = TableName("corp-dw", "billing", "accounts")
TIMESHEETS = TableName("corp-dw", "people", "timesheets")

# A fixed run timestamp keeps job results reproducible.
RUN_AT = datetime(2025, 4, 6, tzinfo=timezone.utc)

SCHEMAS = {
    "rule_files": "file_path STRING, delivery DATE, modified_at TIMESTAMP, content BINARY",
    "access_rules": rules_schema(),
    "warehouse_tables": TABLES_SCHEMA,
    "live_policies": CATALOG_SCHEMA,
    "policy_audit": AUDIT_SCHEMA,
    "read_requests": """request_id BIGINT, usuario STRING, proyecto STRING, dataset STRING, tabla STRING,
        requested_at TIMESTAMP, received_at TIMESTAMP""",
    "invoices": """invoice_id BIGINT, account_id BIGINT, branch STRING, market STRING, channel STRING, status STRING,
        amount_cents BIGINT, issued_at TIMESTAMP, received_at TIMESTAMP, note STRING""",
    "accounts": """account_id BIGINT, account_code STRING, account_name STRING, branch STRING, market STRING,
        segment STRING, credit_cents BIGINT, opened_on DATE, contact STRUCT<email: STRING, city: STRING>,
        tags ARRAY<STRING>""",
    "markets": "market STRING, market_name STRING, zone_name STRING",
}


def employee_principal(username: str) -> str:
    """Return the principal identifier for a company user."""
    return f"user:{username}@corp.example"


class Company:
    """Loads the `SCHEMAS` tables from `data_dir/NAME.parquet` and registers `markets` as a view for filter lookups."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self._data_dir = data_dir
        self["markets"].createOrReplaceTempView("markets")

    def __getitem__(self, table: str) -> DataFrame:
        return self.load(table, self.spark)

    def load(self, table: str, spark: SparkSession) -> DataFrame:
        """Read a table using its declared schema."""
        return spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    @cached_property
    def policies(self) -> DataFrame:
        """The policies compiled from the access rules."""
        return compile_policies(self["access_rules"], self["warehouse_tables"])

    @cached_property
    def invoice_rules(self) -> DataFrame:
        """The valid rules for the invoices table."""
        return get_valid_rules(self["access_rules"], self["warehouse_tables"], INVOICES)

    def access(self, table: TableName) -> TableAccess:
        """Build a TableAccess from all live policies on a protected table."""
        return TableAccess.on_table(self["live_policies"], table, self[table.tabla])

    def registry(self, *protected: TableName) -> Registry:
        """Build a registry of the given protected tables and the public `markets` table, keyed by unqualified name."""
        return Registry(
            protected={
                table.tabla: (table, partial(self.load, table.tabla))
                for table in protected
            },
            public={"markets": partial(self.load, "markets")},
        )

    @contextmanager
    def billing_namespace(self) -> Iterator[Namespaces]:
        """Create a temporary database of external tables over the billing data, and drop it on exit."""
        database = f"billing_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE DATABASE {database} LOCATION {self.scratch('database')!r}"
        )
        try:
            for table in ("invoices", "accounts", "markets"):
                location = HadoopDirectory(self.spark, self._path(table)).path
                self.spark.catalog.createTable(
                    f"{database}.{table}", location, "parquet"
                )
            yield {INVOICES[:2]: database}
        finally:
            self.spark.sql(f"DROP DATABASE {database} CASCADE")

    def scratch(self, label: str) -> str:
        """Return a new scratch path on shared storage."""
        return scratch_folder(self.spark, label)

    def new_store(self) -> Store:
        """Return an empty store at a new scratch path."""
        return Store(self.spark, self.scratch("store"))

    def new_site(self) -> PolicyStore:
        """Return a policy store whose tables have not been created yet."""
        return PolicyStore(self.spark, self.scratch("site"))

    def site(self) -> PolicyStore:
        """Seed a new policy store with the company's rules, catalog and audit log. Source data is never modified."""
        return self.new_site().create(
            *map(self._path, ("access_rules", "live_policies", "policy_audit"))
        )

    def _path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"
