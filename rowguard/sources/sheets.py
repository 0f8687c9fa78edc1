"""Read an inbox of rule sheets in parallel, one file at a time per task.

Spark's CSV reader validates rows rather than files: it would partially load a truncated sheet, or drop a third
condition and thereby widen access. This module accepts or rejects each file as a whole, and an invalid file never
blocks the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowguard.schemas import DEFAULT_PAIRS, rule_cell_columns, sheet_header
from rowguard.session import materialize, repartition_if_small
from rowguard.sources.csv_sheet import MalformedSheetError, Record, read_csv, write_csv
from rowguard.sources.workbook import read_workbook

# File extensions of the sheet formats.
CSV = ".csv"
XLSX_EXTENSION = ".xlsx"
XLS_EXTENSION = ".xls"

STATUS_ACCEPTED = "accepted"

_ROWS_PER_BATCH = 4096
_FILES_PER_BATCH = 16


def has_extension(*extensions: str) -> Column:
    """Return a case-insensitive predicate matching files with any of the given extensions."""
    return F.lower(F.regexp_extract("file_path", r"\.[^.]*\z", 0)).isin(*extensions)


def route_files(files_df: DataFrame) -> DataFrame:
    """Route each file by extension: `load` it, `convert` it to CSV first, or `reject` it."""
    path = F.col("file_path")
    extension = F.col("extension")
    file_name = F.regexp_replace(F.substring_index(path, "/", -1), r"^\.+", "")
    is_csv = extension == CSV
    is_workbook = extension.isin(XLSX_EXTENSION, XLS_EXTENSION)
    return files_df.select(
        path, F.lower(F.regexp_extract(file_name, r"\.[^.]*\z", 0)).alias("extension")
    ).withColumns(
        {
            "route": F.when(is_csv, "load")
            .when(is_workbook, "convert")
            .otherwise("reject"),
            "csv_path": F.when(is_csv, path).when(
                is_workbook, F.regexp_replace(path, r"\.[^.]*\z", CSV)
            ),
        }
    )


@dataclass(frozen=True)
class SheetReadResult:
    """The result of reading an inbox. In `parsed`, `row_no` 0 holds each file's status and its rules start at 1."""

    parsed: DataFrame
    n_pairs: int = DEFAULT_PAIRS

    def materialized(self) -> SheetReadResult:
        """Materialize the result so that using both `files` and `rules` does not read the input twice."""
        return SheetReadResult(materialize(self.parsed), self.n_pairs)

    def with_strays(self, files_df: DataFrame) -> SheetReadResult:
        """Add an `undated` status row for each given file. These are outside the delivery directories and not parsed."""
        status_exprs = [
            "0L AS row_no",
            "'undated' AS status",
            "0L AS n_rules",
            "'it is in no YYYY-MM-DD folder' AS reason",
        ]
        undated_df = files_df.selectExpr("file_path", "delivery", *status_exprs)
        return SheetReadResult(
            self.parsed.unionByName(undated_df, allowMissingColumns=True), self.n_pairs
        )

    @property
    def files(self) -> DataFrame:
        """Each file's status (`accepted`, `malformed`, `legacy_workbook`, `unsupported` or `undated`) and reason."""
        return self.parsed.filter("row_no = 0").select(
            "file_path", "delivery", "status", "n_rules", "reason"
        )

    @property
    def rejected(self) -> DataFrame:
        """The files that were not accepted."""
        return self.files.filter(F.col("status") != STATUS_ACCEPTED).drop("n_rules")

    @property
    def rules(self) -> DataFrame:
        """One row per rule in the accepted files. Cells map to columns by position, ignoring header names."""
        cell_cols = (
            F.col("cells")[index].alias(name)
            for index, name in enumerate(rule_cell_columns(self.n_pairs))
        )
        return self.parsed.filter("row_no > 0").select(
            "file_path", "delivery", "row_no", *cell_cols
        )


def read_sheets(files_df: DataFrame, n_pairs: int = DEFAULT_PAIRS) -> SheetReadResult:
    """Parse CSV files and workbooks using a fixed all-string schema with `n_pairs` condition pairs."""
    n_columns = len(rule_cell_columns(n_pairs))

    def parse_rows(file_path: str, content: bytes) -> Iterator[tuple]:
        status, reason, rules = _parse_file(file_path, content, n_columns)
        yield 0, None, status, len(rules), reason
        yield from (
            (row_no, cells, None, None, None) for row_no, cells in enumerate(rules, 1)
        )

    schema_ddl = "row_no BIGINT, cells ARRAY<STRING>, status STRING, n_rules BIGINT, reason STRING"
    return SheetReadResult(_flat_map_files(files_df, parse_rows, schema_ddl), n_pairs)


def read_wide_sheets(files_df: DataFrame) -> DataFrame:
    """Return records from CSV sheets with more columns than the standard schema, each with its file's `header`."""
    n_standard_columns = len(rule_cell_columns())

    def parse_rows(_: str, content: bytes) -> Iterator[tuple]:
        try:
            header, *records = read_csv(content) or [[]]
        except MalformedSheetError:
            return
        if len(header) > n_standard_columns and all(
            len(record) == len(header) for record in records
        ):
            yield from (
                (row_no, header, cells) for row_no, cells in enumerate(records, 1)
            )

    return _flat_map_files(
        files_df.filter(has_extension(CSV)),
        parse_rows,
        "row_no BIGINT, header ARRAY<STRING>, cells ARRAY<STRING>",
    )


def convert_workbooks(files_df: DataFrame, n_pairs: int = DEFAULT_PAIRS) -> DataFrame:
    """Return the accepted workbooks with their `content` converted to CSV."""
    header = sheet_header(n_pairs)

    def convert_to_csv(file_path: str, content: bytes) -> Iterator[tuple]:
        status, _, rules = _parse_file(file_path, content, len(header))
        if status == STATUS_ACCEPTED:
            yield (write_csv([header, *rules]),)

    return _flat_map_files(
        files_df.filter(has_extension(XLSX_EXTENSION)),
        convert_to_csv,
        "content BINARY",
        _FILES_PER_BATCH,
    )


def _parse_file(
    file_path: str, content: bytes, n_columns: int
) -> tuple[str, str, list[Record]]:
    """Parse and validate a file, returning `(status, reason, rules)`."""
    lower_path = file_path.lower()
    if lower_path.endswith(XLS_EXTENSION):
        return (
            "legacy_workbook",
            f"binary workbooks are not read; save the sheet as {XLSX_EXTENSION} or {CSV}",
            [],
        )
    if not lower_path.endswith((CSV, XLSX_EXTENSION)):
        return "unsupported", f"a rule sheet must end in {CSV} or {XLSX_EXTENSION}", []
    try:
        records = (
            read_csv(content)
            if lower_path.endswith(CSV)
            else read_workbook(content, n_columns)
        )
    except MalformedSheetError as error:
        return "malformed", str(error), []
    for record_no, record in enumerate(records, 1):
        if len(record) != n_columns:
            return (
                "malformed",
                f"record {record_no} has {len(record)} cells instead of {n_columns}",
                [],
            )
    return STATUS_ACCEPTED, "the file is well formed", records[1:]


def _flat_map_files(
    files_df: DataFrame,
    map_fn: Callable[[str, bytes], Iterable[tuple]],
    schema_ddl: str,
    batch_size: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Flat-map `map_fn(file_path, content)` over the files, prepending `file_path` and `delivery` to each row."""
    schema = StructType.fromDDL(f"file_path STRING, delivery DATE, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            [cell.as_py() for cell in file_row]
            for batch in batches
            for file_row in zip(*batch.columns)
        )
        output_rows = (
            (path, delivery, *row)
            for path, delivery, content in input_rows
            for row in map_fn(path, content)
        )
        while chunk := list(islice(output_rows, batch_size)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return (
        repartition_if_small(files_df)
        .select("file_path", "delivery", "content")
        .mapInArrow(map_partition, schema)
    )
