"""Helpers for building small .xlsx files in tests."""

import io
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

DATE = 1
DATE_TIME = 2
MONEY = 3
CUSTOM_DATE = 4
CUSTOM_NUMBER = 5
STYLES_XML = (
    f'<styleSheet xmlns="{MAIN_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;dias&quot;"/></numFmts><cellXfs>'
    + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 22, 4, 164, 165))
    + "</cellXfs></styleSheet>"
)

HEADER = ["DATA", "DOCUMENTO", "CONTA", "CIDADE APÓS RATEIO", "TOTAL RE"]


@dataclass(frozen=True)
class Cell:
    """A raw XML cell. In a row, plain strings become shared strings and None skips a cell."""

    body: str
    attributes: str = ""


def number_cell(raw_value: str, style: int = 0) -> Cell:
    return Cell(f"<v>{raw_value}</v>", f's="{style}"')


def inline_string_cell(*runs: str) -> Cell:
    body = "".join(f'<r><t xml:space="preserve">{escape(run)}</t></r>' for run in runs)
    return Cell(f"<is>{body}<rPh><t>hint</t></rPh></is>", 't="inlineStr"')


def _cell_address(column_index: int, row_number: int) -> str:
    high, low = divmod(column_index, 26)
    return f"{chr(64 + high) if high else ''}{chr(65 + low)}{row_number}"


def build_workbook(
    *rows: list | None, from_1904: bool = False, cut_short: bool = False
) -> bytes:
    """Build a workbook with the rows in its first sheet, stored after the second (notes) sheet."""
    shared_strings, row_elements = [], []
    for row_number, row in enumerate(rows, 1):
        cell_elements = []
        for column_index, cell in enumerate(row or []):
            if isinstance(cell, str):
                shared_strings.append(
                    f'<si><t xml:space="preserve">{escape(cell)}</t></si>'
                )
                cell = Cell(f"<v>{len(shared_strings) - 1}</v>", 't="s"')
            if cell is not None:
                address = _cell_address(column_index, row_number)
                cell_elements.append(
                    f'<c r="{address}" {cell.attributes}>{cell.body}</c>'
                )
        if row is not None:
            row_elements.append(f'<row r="{row_number}">{"".join(cell_elements)}</row>')

    sheet_template = (
        f'<worksheet xmlns="{MAIN_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    sheet_xml = sheet_template.format("".join(row_elements))
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    relationships = [
        f'<Relationship Id="rId{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets, 1)
    ]
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Razão" sheetId="2" r:id="rId2"/>'
            '<sheet name="Notas" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="2"><c r="A2"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_xml[:-5] if cut_short else sheet_xml,
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
