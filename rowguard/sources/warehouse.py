"""Discover the warehouse tables that rules can reference, along with their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rowguard.schemas import TABLES_SCHEMA, TableName

# Maps each (project, dataset) pair to its Spark namespace (`catalog.database`).
Namespaces = Mapping[tuple[str, str], str]

_UNREADABLE_SCHEMA = "proyecto STRING, dataset STRING, tabla STRING, reason STRING"
_MAX_CONCURRENT_LOOKUPS = 16


class DiscoveryResult(NamedTuple):
    """Table metadata for a sync's `tables` argument, plus the tables whose schema lookup failed and why."""

    tables: DataFrame
    unreadable: DataFrame


def describe_tables(
    spark: SparkSession, tables: Mapping[TableName, DataFrame]
) -> DataFrame:
    """Build a sync's `tables` argument from existing DataFrames. Large warehouses keep this metadata in a table."""
    return spark.createDataFrame(
        [(*name, df.dtypes) for name, df in tables.items()], TABLES_SCHEMA
    )


def list_namespaces(spark: SparkSession, catalogs: Mapping[str, str]) -> Namespaces:
    """List the databases in each project's Spark catalog, treating each as a dataset of the same name."""
    return {
        (project, database.strip("`")): f"{quoted(catalog)}.{database}"
        for project, catalog in catalogs.items()
        for (database,) in spark.sql(f"SHOW NAMESPACES IN {quoted(catalog)}").collect()
    }


def discover_tables(spark: SparkSession, namespaces: Namespaces) -> DiscoveryResult:
    """Fetch the schema of every table and permanent view in the given namespaces. No rows are read."""
    qualified_names = {
        TableName(*dataset, table.tableName): f"{namespace}.{quoted(table.tableName)}"
        for dataset, namespace in namespaces.items()
        for table in spark.sql("SHOW TABLES IN IDENTIFIER(?)", [namespace]).collect()
        if not table.isTemporary
    }
    table_schemas, failures = [], []

    def fetch_schema(name: TableName) -> None:
        try:
            table_schemas.append((*name, spark.table(qualified_names[name]).dtypes))
        except (PySparkException, Py4JJavaError) as error:
            failures.append((*name, str(error).splitlines()[0]))

    with ThreadPoolExecutor(_MAX_CONCURRENT_LOOKUPS) as pool:
        list(pool.map(fetch_schema, qualified_names))
    return DiscoveryResult(
        spark.createDataFrame(table_schemas, TABLES_SCHEMA),
        spark.createDataFrame(failures, _UNREADABLE_SCHEMA),
    )


def quoted(name: str) -> str:
    """Quote and escape `name` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
