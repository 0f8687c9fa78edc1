"""Naive reference implementations of the sheet reader and rule compiler that share no code with the library."""

import hashlib
import html
import io
import re
import zipfile
from collections import defaultdict


def parse_csv_records(content):
    """Return all CSV records, or None if the file is not UTF-8 or has an unterminated quoted field."""
    try:
        text = content.decode("utf-8").removeprefix("\ufeff") + "\n"
    except UnicodeDecodeError:
        return None
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*)"|(?!")([^,\n]*?))(,|\r?\n)')
    records, record, position = [], [], 0
    while position < len(text):
        if not (match := field_pattern.match(text, position)):
            return None
        record.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if match[3] != ",":
            if len(record) > 1 or match[2] != "":
                records.append(tuple(value or None for value in record))
            record = []
        position = match.end()
    return records


def parse_workbook_records(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def read_part(target):
        return archive.read(
            target[1:] if target.startswith("/") else f"xl/{target}"
        ).decode()

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)))

    rels_xml = read_part("_rels/workbook.xml.rels")
    first_sheet_id = re.search(r'r:id="(\w+)"', read_part("workbook.xml"))[1]
    shared_strings = re.findall(
        r"(?s)<si>.*?</si>",
        read_part(re.search(r'sharedStrings" Target="(.*?)"', rels_xml)[1]),
    )
    records = []
    for row in re.findall(
        r"(?s)<row .*?</row>",
        read_part(re.search(rf'Id="{first_sheet_id}".*?Target="(.*?)"', rels_xml)[1]),
    ):
        cells = {
            ord(letter)
            - ord("A"): extract_text(
                shared_strings[int(body[3:-4])] if cell_type == "s" else body
            )
            for letter, cell_type, body in re.findall(
                r'(?s)<c r="([A-Z])\d+" t="(\w+)">(.*?)</c>', row
            )
        }
        if populated_columns := [column for column, value in cells.items() if value]:
            records.append(
                tuple(
                    cells.get(column) or None
                    for column in range(max(7, *populated_columns) + 1)
                )
            )
    return records


def load(path, content):
    """Parse a rule file and return its status and rules."""
    extension = path.lower().rpartition(".")[2] if "." in path else ""
    if extension not in ("csv", "xlsx"):
        return "legacy_workbook" if extension == "xls" else "unsupported", []
    records = (
        parse_csv_records(content)
        if extension == "csv"
        else parse_workbook_records(content)
    )
    if records is None or any(len(record) != 8 for record in records):
        return "malformed", []
    return "accepted", records[1:]


def principal(user):
    return user if user[:5] == "user:" else "user:" + user


def atoms(rule):
    return [" ".join(pair) for pair in (rule[4:6], rule[6:8]) if None not in pair]


def rule_text(rule):
    return f"({' AND '.join(atoms(rule))})"


def compile_expected_policies(rules, tables, legacy=False):
    """Compile rules into `(*table, principal, name, filter, hash)` policy tuples."""
    groups = defaultdict(list)
    for rule in rules:
        if all(rule[:4]) and rule[:3] in tables:
            groups[(*rule[:3], principal(rule[3])), legacy and rule[3]].append(rule)
    policies = []
    for (grant, _), group in groups.items():
        if filter_text := " OR ".join(rule_text(rule) for rule in group if atoms(rule)):
            name = "".join(
                c if c.isascii() and c.isalnum() else "_"
                for c in "_".join(["rls", *grant])
            )
            hash_input = "|".join(
                [
                    grant[0],
                    grant[1],
                    grant[3],
                    repr(atoms(group[-1])) if legacy else filter_text,
                ]
            )
            policies.append(
                (
                    *grant,
                    name,
                    filter_text,
                    hashlib.sha256(hash_input.encode()).hexdigest(),
                )
            )
    return policies


def compute_paren_depths(text):
    """Return the parenthesis depth after each character (None inside quotes), or None if the text is unbalanced."""
    depths = []
    depth = 0
    quoted = False
    escaped = False
    for character in text:
        if quoted:
            quoted = escaped or character != "'"
            escaped = not escaped and character == "\\"
        else:
            quoted = character == "'"
            depth = depth + (character == "(") - (character == ")")
        if depth < 0:
            return None
        depths.append(None if quoted else depth)
    return None if quoted or depth else depths


def pieces(text):
    """Split a filter into its top-level disjuncts."""
    if (depths := compute_paren_depths(text)) is None:
        return [text]
    masked = "".join(
        character if depth == 0 else "#" for character, depth in zip(text, depths)
    )
    offsets = [
        0,
        *(
            offset
            for match in re.finditer("(?i) or ", masked)
            for offset in match.span()
        ),
        len(text),
    ]
    parts = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
    return [
        (
            part[1:-1]
            if part.startswith("(") and 0 not in compute_paren_depths(part)[:-1]
            else part
        )
        for part in parts
    ]
