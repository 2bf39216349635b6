"""Packs rows into one ``.xlsx`` file inside a task."""

import io
import re
from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import chain
from math import isfinite
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

# The fixed members of a workbook with one sheet (ECMA-376).
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships"><Relationship Id="rId1" '
    f'Type="{_OOXML_BASE_URI}/officeDocument/2006/relationships/{{kind}}" Target="{{target}}"/></Relationships>'
)
_SPREADSHEET_MIME_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STATIC_ZIP_ENTRIES = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_SPREADSHEET_MIME_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_SPREADSHEET_MIME_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main" '
        f'xmlns:r="{_OOXML_BASE_URI}/officeDocument/2006/relationships">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}

# Characters that XML cannot carry are written as _xHHHH_, as is an underscore that would read as one.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})")


def serialize_workbook(header: Sequence[str], rows: Iterable[Sequence]) -> bytes:
    """A workbook with one sheet. Numbers stay numbers, nulls are empty cells, and the rest is text."""
    letters = [_column_letters(place) for place in range(len(header))]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in _STATIC_ZIP_ENTRIES.items():
            archive.writestr(name, text)
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(
                f'<worksheet xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"><sheetData>'
            )
            for number, row in enumerate(chain([header], rows), 1):
                cells = "".join(
                    _cell_xml(f"{letter}{number}", value)
                    for letter, value in zip(letters, row)
                )
                sheet.write(f'<row r="{number}">{cells}</row>')
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()


def _cell_xml(address: str, value) -> str:
    if value is None:
        return ""
    if type(value) in (int, float, Decimal) and isfinite(value):
        return f'<c r="{address}"><v>{value}</v></c>'
    text = escape(
        _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value))
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _column_letters(place: int) -> str:
    higher, last = divmod(place, 26)
    return (_column_letters(higher - 1) if higher else "") + chr(ord("A") + last)
