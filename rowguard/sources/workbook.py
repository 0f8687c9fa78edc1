"""Parse the first worksheet of an `.xlsx` workbook into records.

XML tags are matched by their `}name` suffix because the namespace differs between editions of the format.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

from rowguard.sources.csv_sheet import MalformedSheetError, Record

# Exceptions raised by the ZIP and XML readers on corrupt or encrypted input.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
# Workbooks use `_xHHHH_` to escape control characters and any underscore that could be mistaken for an escape.
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def read_workbook(content: bytes, n_columns: int) -> list[Record]:
    """Return the non-empty rows, header first, padded to `n_columns` cells. Missing and empty cells become None."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = [row for row in _iter_first_worksheet_rows(archive) if row]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise MalformedSheetError(f"not a readable workbook: {error}") from error
    if any(max(row) >= n_columns for row in rows):
        raise MalformedSheetError(
            f"the first tab has values beyond its first {n_columns} columns"
        )
    return [
        [row.get(column_index) for column_index in range(n_columns)] for row in rows
    ]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts referenced by `part`, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag_suffix: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _iter_first_worksheet_rows(archive: zipfile.ZipFile) -> Iterator[dict[int, str]]:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    sheet_rel_ids = [
        value
        for sheet in _iter_elements(archive, workbook_part, "}sheet")
        for key, value in sheet.items()
        if key.endswith("}id")
    ]
    strings_part = relationships.get("sharedStrings")
    shared_strings = (
        [_extract_text(item) for item in _iter_elements(archive, strings_part, "}si")]
        if strings_part
        else []
    )
    for row in _iter_elements(archive, relationships[sheet_rel_ids[0]], "}row"):
        values, column_index = {}, -1
        for cell in row:
            column_index = (
                _parse_column_index(cell.attrib["r"])
                if "r" in cell.attrib
                else column_index + 1
            )
            if value := _parse_cell_value(cell, shared_strings):
                values[column_index] = value
        yield values


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        column_number = 26 * column_number + ord(letter) - ord("A") + 1
    return column_number - 1


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate and unescape plain text and rich text runs, excluding phonetic guides."""
    nodes = (
        node
        for child in element
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
