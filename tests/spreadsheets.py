"""Helpers that build and parse XLSX workbooks with string operations, independently of the library code."""

import html
import io
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zipfile import BadZipFile, ZipFile

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    rows_xml: str, shared_strings: list[str] = (), from_1904: bool = False
) -> bytes:
    """Build a workbook with ``rows_xml`` in its first sheet, which is stored after an empty second sheet."""

    def build_rels_xml(*entries: tuple[str, str, str]) -> str:
        items = [
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    members = {
        "_rels/.rels": build_rels_xml(("book", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("c", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_row_xml(*values) -> str:
    """Build the XML for a row of inline strings and numbers, without cell references."""
    cells = [
        (
            f'<c t="inlineStr"><is><t>{value}</t></is></c>'
            if isinstance(value, str)
            else f"<c><v>{value}</v></c>"
        )
        for value in values
    ]
    return f"<row>{''.join(cells)}</row>"


def read_sheet_cells(content: bytes) -> dict[int, dict[str, str | Decimal]]:
    """Return the first sheet's non-empty cells, keyed by row number and column letter."""
    with ZipFile(io.BytesIO(content)) as archive:
        members = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', members["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="(?:/xl/)?([^"]+)"',
        members["xl/_rels/workbook.xml.rels"],
    )[1]

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "(?s)<si>(.*?)</si>", members.get("xl/sharedStrings.xml", "")
        )
    ]
    rows = {}
    cells = re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', members[f"xl/{target}"]
    )
    for letter, row_number, attributes, xml in cells:
        value_match = re.search("<v>(.*)</v>", xml)
        value = (
            extract_text(xml)
            if not value_match
            else (
                shared_strings[int(value_match[1])]
                if 't="s"' in attributes
                else Decimal(value_match[1])
            )
        )
        rows.setdefault(int(row_number), {})[letter] = value
    return rows


def read_sheet_values(content: bytes) -> list[tuple]:
    rows = read_sheet_cells(content)
    return [tuple(row.get(letter) for letter in rows[1]) for row in rows.values()]


def expected_upload_rows(
    uploads: list[dict], kind: str, headers: list[str]
) -> list[tuple]:
    """Return the rows expected from scanning the uploads of the given kind."""
    expected = []
    for upload in (upload for upload in uploads if upload["kind"] == kind):
        try:
            rows = read_sheet_cells(upload["content"])
        except BadZipFile:
            continue
        workbook_xml = ZipFile(io.BytesIO(upload["content"])).read("xl/workbook.xml")
        epoch = (
            date(1904, 1, 1) if b'date1904="1"' in workbook_xml else date(1899, 12, 30)
        )
        column_by_header = {header: letter for letter, header in rows.pop(1).items()}
        for row_number, row in (
            rows.items() if set(headers) <= set(column_by_header) else ()
        ):
            if any(column_by_header[header] in row for header in headers):
                values = [
                    _convert_cell(header, row.get(column_by_header[header]), epoch)
                    for header in headers
                ]
                expected.append((upload["workbook_id"], row_number, *values))
    return expected


def _convert_cell(header: str, value: str | Decimal | None, epoch: date):
    if header == "Name":
        return (value or "").strip(" \t") or None
    if header.endswith("Date") and isinstance(value, str):
        return (
            date.fromisoformat(value[:10])
            if re.match(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    if not isinstance(value, Decimal):
        return None
    if header.endswith("Date"):
        return epoch + timedelta(int(value))
    return (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if header == "Donation Amount"
        else int(value)
    )
