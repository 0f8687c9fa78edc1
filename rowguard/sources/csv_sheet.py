"""Parse and serialize a single CSV sheet."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable

Record = list[str | None]

# Lone surrogates cannot occur in text decoded from UTF-8, so they are safe to use as sentinels.
_EOF_SENTINEL = "\ud800"
_BARE_CR_SENTINEL = "\ud801"
_MAX_FIELD_SIZE = 2**31 - 1


class MalformedSheetError(ValueError):
    """Raised when a file cannot be loaded safely. The message is intended for the file's owner."""


def read_csv(content: bytes) -> list[Record]:
    """Parse UTF-8 CSV bytes into records, header first. Empty lines are skipped and empty cells become None."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise MalformedSheetError(
            f"not UTF-8 at byte {error.start}; save the sheet as CSV UTF-8"
        ) from error
    text = text.replace("\r", _BARE_CR_SENTINEL).replace(
        _BARE_CR_SENTINEL + "\n", "\r\n"
    )
    csv.field_size_limit(_MAX_FIELD_SIZE)
    *records, last_record = csv.reader(
        io.StringIO(f"{text}\n{_EOF_SENTINEL}", newline="")
    )
    if last_record != [_EOF_SENTINEL]:
        raise MalformedSheetError(
            "the file ends inside a quoted cell; it may have been cut off"
        )
    return [
        [cell.replace(_BARE_CR_SENTINEL, "\r") or None for cell in record]
        for record in records
        if record
    ]


def write_csv(records: Iterable[Record]) -> bytes:
    """Serialize records to UTF-8 CSV bytes that round-trip through `read_csv`."""
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)
    return buffer.getvalue().encode("utf-8")
