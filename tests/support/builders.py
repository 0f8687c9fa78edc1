"""Builders for small CSV sheets, XLSX workbooks and tables used in tests."""

import csv
import io
import zipfile
from datetime import date, datetime, timezone
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from rowguard.queries.company import SCHEMAS
from rowguard.schemas import TableName, sheet_header

HEADER = sheet_header()
SALES = TableName("demo-1", "shop", "sales")
STAFF = TableName("demo-1", "shop", "staff")
SALES_COLUMNS = [("id", "INT"), ("country", "STRING"), ("amount", "BIGINT")]
DAY = date(2025, 1, 1)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_TABLE_FIELDS = dict(proyecto=_TEXT, dataset=_TEXT, tabla=_TEXT)
_POLICY_FIELDS = dict(
    _TABLE_FIELDS, usuario=_TEXT, policy_name=_TEXT, condiciones=_TEXT
)
ARROW_SCHEMAS = {
    "rule_files": dict(
        file_path=_TEXT, delivery=pa.date32(), modified_at=_TIME, content=pa.binary()
    ),
    "access_rules": dict(rule_no=_LONG) | {name.lower(): _TEXT for name in HEADER},
    "warehouse_tables": dict(
        _TABLE_FIELDS,
        table_columns=pa.list_(pa.struct(dict(column_name=_TEXT, data_type=_TEXT))),
    ),
    "live_policies": _POLICY_FIELDS,
    "policy_audit": dict(
        _POLICY_FIELDS, fecha=_TIME, batch_id=_LONG, hash_id=_TEXT, estado=_TEXT
    ),
    "read_requests": dict(
        request_id=_LONG,
        usuario=_TEXT,
        **_TABLE_FIELDS,
        requested_at=_TIME,
        received_at=_TIME,
    ),
    "invoices": dict(
        invoice_id=_LONG,
        account_id=_LONG,
        branch=_TEXT,
        market=_TEXT,
        channel=_TEXT,
        status=_TEXT,
    )
    | dict(amount_cents=_LONG, issued_at=_TIME, received_at=_TIME, note=_TEXT),
    "accounts": dict(
        account_id=_LONG,
        account_code=_TEXT,
        account_name=_TEXT,
        branch=_TEXT,
        market=_TEXT,
    )
    | dict(segment=_TEXT, credit_cents=_LONG, opened_on=pa.date32())
    | dict(contact=pa.struct(dict(email=_TEXT, city=_TEXT)), tags=pa.list_(_TEXT)),
    "markets": dict(market=_TEXT, market_name=_TEXT, zone_name=_TEXT),
}


def at(month, day, hour=0, minute=0):
    return datetime(2025, month, day, hour, minute, tzinfo=timezone.utc)


def build_arrow_table(table_name, rows):
    columns = ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def table(spark, table_name, rows):
    """Create a DataFrame with the named company table's schema, padding short rows with nulls."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def rules(spark, *rows):
    """Create an `access_rules` DataFrame with rules numbered in input order."""
    return table(
        spark, "access_rules", [(rule_no, *row) for rule_no, row in enumerate(rows, 1)]
    )


def warehouse(spark):
    return table(
        spark, "warehouse_tables", [(*SALES, SALES_COLUMNS), (*STAFF, SALES_COLUMNS)]
    )


def catalog(spark, *grants, on=SALES):
    """Create a `live_policies` DataFrame from `(principal, filter)` pairs."""
    return table(
        spark,
        "live_policies",
        [
            (*on, principal, f"p{n}", filter_sql)
            for n, (principal, filter_sql) in enumerate(grants)
        ],
    )


def inbox(spark, files, delivery_date=DAY):
    return table(
        spark,
        "rule_files",
        [(path, delivery_date, at(1, 1), content) for path, content in files.items()],
    )


def write_tables(output_dir, rows_by_table):
    """Write every company table to Parquet. Tables missing from `rows_by_table` are written empty."""
    for table_name in ARROW_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return output_dir


def build_csv_sheet(*rows, header=HEADER, newline="\n"):
    buffer = io.StringIO()
    padded_rows = ([*row, *[None] * (len(header) - len(row))] for row in rows)
    csv.writer(buffer, lineterminator=newline).writerows([header, *padded_rows])
    return buffer.getvalue().encode()


def workbook(*rows, header=HEADER):
    """Build an XLSX workbook mixing shared, inline and rich-text strings, skipping null cells and odd row numbers."""
    shared_strings, xml_rows = [], []
    for row_index, row in enumerate([header, *rows]):
        cells = []
        for column_index, value in enumerate(row):
            cell_ref = f"{chr(ord('A') + column_index)}{2 * row_index + 2}"
            if value is not None and (row_index + column_index) % 2:
                cells.append(
                    f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                cells.append(
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(
                    f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>"
                )
        xml_rows.append(f'<row r="{2 * row_index + 2}">{"".join(cells)}</row>')
    return build_workbook_from_xml("".join(xml_rows), "".join(shared_strings))


def build_workbook_from_xml(rows_xml, shared_strings_xml=""):
    """Build an XLSX workbook with the given rows in its first worksheet, which is stored as `sheet2.xml`."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def build_relationships_xml(*relationships):
        elements = (
            f'<Relationship Id="r{n}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets>'
        "</workbook>",
        "xl/sheet1.xml": f'<worksheet {main_xmlns}><sheetData><row><c r="Z1"><v>1</v></c></row></sheetData></worksheet>',
        "xl/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
