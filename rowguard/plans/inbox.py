"""Merge, validate and convert an inbox of rule sheets. The inbox itself is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.joins import lookup_join, with_preceding_sum
from rowguard.schemas import DEFAULT_PAIRS, rule_cell_columns
from rowguard.session import run_concurrently, materialize, splits_by_size
from rowguard.sources.files import write_folder
from rowguard.sources.sheets import (
    STATUS_ACCEPTED,
    CSV,
    SheetReadResult,
    convert_workbooks,
    read_sheets,
)


def number_rules(sheets: SheetReadResult) -> DataFrame:
    """Merge one delivery's files into a rules table, assigning `rule_no` from 1 in path order, then row order."""
    rule_counts = sheets.files.filter("n_rules > 0").select("file_path", "n_rules")
    offsets = with_preceding_sum(
        rule_counts, "file_path", F.col("n_rules"), "rules_before"
    ).drop("n_rules")
    rule_no = (F.col("rules_before") + F.col("row_no")).alias("rule_no")
    return lookup_join(sheets.rules, offsets, ["file_path"]).select(
        rule_no, *rule_cell_columns(sheets.n_pairs)
    )


def read_sheets_and_report_rejects(
    files: DataFrame, report_folder: str, n_pairs: int = DEFAULT_PAIRS
) -> SheetReadResult:
    """Read the sheets, and write each rejected file's path and reason as JSON Lines to a new folder."""
    with splits_by_size(files.sparkSession):
        sheets = read_sheets(files, n_pairs).materialized()
    sheets.rejected.write.json(report_folder)
    return sheets


def quarantine_rejects(
    files: DataFrame, folder: str, n_pairs: int = DEFAULT_PAIRS
) -> DataFrame:
    """Copy rejected files to `folder/files`, write the reasons to `folder/reasons`, and return every file's status."""
    file_statuses = materialize(read_sheets(files, n_pairs).files)
    rejected = file_statuses.filter(F.col("status") != STATUS_ACCEPTED).drop("n_rules")
    run_concurrently(
        files.sparkSession,
        lambda: write_folder(
            files.join(rejected, "file_path", "left_semi"), f"{folder}/files"
        ),
        lambda: rejected.write.json(f"{folder}/reasons"),
    )
    return file_statuses


def export_workbooks(
    files: DataFrame, folder: str, n_pairs: int = DEFAULT_PAIRS
) -> SheetReadResult:
    """Write each accepted workbook as a CSV sheet in a new folder, then read the sheets back and return them.

    `.csv` is appended to the full file name, so `a.xlsx` and `a.XLSX` do not collide. Paths in the result refer to
    the source workbooks.
    """
    converted = convert_workbooks(files, n_pairs).withColumn(
        "file_path", F.concat("file_path", F.lit(CSV))
    )
    written = read_sheets(write_folder(converted, folder), n_pairs)
    source_path = F.left("file_path", F.length("file_path") - len(CSV))
    return SheetReadResult(written.parsed.withColumn("file_path", source_path), n_pairs)
