"""Jobs that read, validate and convert the rule sheets in the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators.compiler import compile_wide_records
from rowguard.operators.inspection import diff_rules
from rowguard.plans import maintenance
from rowguard.plans.inbox import (
    export_workbooks,
    quarantine_rejects,
    read_sheets_and_report_rejects,
)
from rowguard.plans.sync import get_latest_delivery
from rowguard.queries.company import Company
from rowguard.schemas import rule_cell_columns
from rowguard.sources.files import write_folder
from rowguard.sources.sheets import (
    CSV,
    XLSX_EXTENSION,
    has_extension,
    read_sheets,
    read_wide_sheets,
    route_files,
)


def format_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each inbox file by extension: load, convert or reject."""
    return route_files(Company(spark, data_dir)["rule_files"])


def _read_as_folder(company: Company, extension: str) -> DataFrame:
    files = write_folder(
        company["rule_files"].filter(has_extension(extension)), company.scratch("inbox")
    )
    return read_sheets_and_report_rejects(files, company.scratch("refused")).rules.drop(
        "delivery"
    )


def read_rules_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inbox's CSV files in a directory, read their rules, and report rejected files."""
    return _read_as_folder(Company(spark, data_dir), CSV)


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inbox's workbooks in a directory, read the first worksheet of each, and report rejected files."""
    return _read_as_folder(Company(spark, data_dir), XLSX_EXTENSION)


def export_rules_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook to CSV and return the rules from the exported files."""
    company = Company(spark, data_dir)
    return export_workbooks(
        company["rule_files"], company.scratch("export")
    ).rules.drop("delivery")


def replace_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the rules table with the latest delivery and return the updated table."""
    company = Company(spark, data_dir)
    store = company.site()
    maintenance.replace_rules(store, get_latest_delivery(company["rule_files"]))
    return store.rules()


def check_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inbox files and copy those that cannot be loaded safely to a quarantine directory."""
    company = Company(spark, data_dir)
    return quarantine_rejects(company["rule_files"], company.scratch("quarantine"))


def compile_wide_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile rule predicates from sheets whose headers define more than two condition pairs."""
    return compile_wide_records(
        read_wide_sheets(Company(spark, data_dir)["rule_files"])
    )


def delivery_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules added or removed between the last two deliveries."""
    files = Company(spark, data_dir)["rule_files"]
    latest_dates = [
        row.delivery
        for row in files.select("delivery")
        .distinct()
        .orderBy(F.desc("delivery"))
        .take(2)
    ]
    before, after = (
        read_sheets(files.filter(F.col("delivery").isin(dates))).rules
        for dates in (latest_dates[1:], latest_dates[:1])
    )
    return diff_rules(
        before.select(*rule_cell_columns()), after.select(*rule_cell_columns())
    )
