"""Parse a workbook's first sheet as text. Runs on executors using only the standard library."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = {
    "14",
    "15",
    "16",
    "17",
    "18",
    "19",
    "20",
    "21",
    "22",
    "45",
    "46",
    "47",
}

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row_number, {column_number: text})`` per row, skipping empty cells and rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        ns = workbook.tag.removesuffix("workbook")
        parts = _read_relationships(archive)
        string_items = _iter_elements(archive, parts.get("sharedStrings"), ns + "si")
        shared_strings = [_extract_text(item, ns) for item in string_items]
        date_styles = _read_date_styles(archive, parts.get("styles"), ns)
        properties = workbook.find(ns + "workbookPr")
        from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        first_sheet = workbook.find(f"{ns}sheets/{ns}sheet")
        sheet_rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )

        row_number, value_tag = 0, ns + "v"
        for row in _iter_elements(archive, parts[sheet_rel_id], ns + "row"):
            row_number, column, cells = int(row.get("r", row_number + 1)), 0, {}
            for cell in row:
                address, cell_type = cell.get("r"), cell.get("t", "n")
                column = _parse_column_number(address) if address else column + 1
                if cell_type == "inlineStr":
                    value = _extract_text(cell.find(ns + "is"), ns)
                elif not (value := cell.findtext(value_tag)):
                    continue
                elif cell_type == "s":
                    value = shared_strings[int(value)]
                elif cell_type == "n" and cell.get("s", "0") in date_styles:
                    value = _serial_to_timestamp(value, from_1904)
                elif cell_type == "d":
                    value = value[:19].replace("T", " ")
                if value:
                    cells[column] = value
            if cells:
                yield row_number, cells


def _read_relationships(archive: zipfile.ZipFile) -> dict[str, str]:
    """Return the paths of the workbook's parts, keyed by both relationship ID and type."""
    parts = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("xl", rel.get("Target"))).lstrip("/")
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = path
    return parts


def _iter_elements(archive: zipfile.ZipFile, path: str | None, tag: str) -> Iterator:
    """Stream the elements matching ``tag`` from a part without keeping its full tree in memory."""
    if path is None:
        return
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element | None, ns: str) -> str:
    """Concatenate an item's plain text and rich text runs, ignoring phonetic hints."""
    if item is None:
        return ""
    text = item.findtext(ns + "t", "")
    for run in item.findall(ns + "r"):
        text += run.findtext(ns + "t", "")
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _read_date_styles(archive: zipfile.ZipFile, path: str | None, ns: str) -> set[str]:
    """Return the indices of the cell styles that format a number as a date or time."""
    if path is None:
        return set()
    styles = ElementTree.fromstring(archive.read(path))
    format_ids = DATE_FORMAT_IDS | {
        custom_format.get("numFmtId")
        for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt")
        if re.search(
            "(?i)[dmyhs]", _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        )
    }
    cell_styles = enumerate(styles.iterfind(f"{ns}cellXfs/{ns}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in format_ids
    }


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _serial_to_timestamp(serial: str, from_1904: bool) -> str:
    """Format an Excel serial date to the nearest second; return invalid values unchanged."""
    try:
        days = Decimal(serial)
        # The 1900 date system includes the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        seconds = int((days * 86400).to_integral_value(ROUND_HALF_UP))
        return (epoch + timedelta(seconds=seconds)).isoformat(" ")
    except (ArithmeticError, ValueError):
        return serial
