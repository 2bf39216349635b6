"""Extract raw cell values from one ``.xlsx`` file within a task. Type casting is left to Spark."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from lzma import LZMAError
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# A cell's raw text and whether it is numeric.
Cell = tuple[str, bool]

# Exceptions raised when decompressing or parsing a corrupt file.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)
_MAX_EXCEL_ROWS = 1_048_576
_ESCAPED_CHARACTER = re.compile("_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


class Sheet(NamedTuple):
    """A parsed sheet: row numbers with their selected cells, or the reason parsing failed."""

    rows: Sequence[tuple[int, list[Cell | None]]] = ()
    dates_from_1904: bool = False
    problem: str | None = None


def read_first_sheet(content: bytes, headers: Sequence[str]) -> Sheet:
    """Read the first sheet's rows that have a value in any ``headers`` column. Row 1 must contain every header."""
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return _read_archive(archive, headers)
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return Sheet(problem=f"unreadable: {error}")


def _read_archive(archive: ZipFile, headers: Sequence[str]) -> Sheet:
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    ns = workbook.tag.removesuffix("workbook")
    parts = _read_relationships(archive, workbook_path)
    sheet_attrs = {
        name.rpartition("}")[2]: value
        for name, value in workbook.findall(f"*/{ns}sheet")[0].items()
    }
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _extract_text(item, ns)
            for item in _iter_elements(archive, parts["sharedStrings"], f"{ns}si")
        ]
    rows = _iter_rows(
        _iter_elements(archive, parts[sheet_attrs["id"]], f"{ns}row"),
        ns,
        shared_strings,
    )

    row_number, header_cells = next(rows, (0, {}))
    header_to_column = {
        text: column
        for column, (text, _) in reversed(header_cells.items())
        if row_number == 1
    }
    if missing := [header for header in headers if header not in header_to_column]:
        return Sheet(problem=f"missing column: {', '.join(missing)}")
    selected_columns = [header_to_column[header] for header in headers]
    projected_rows = (
        (row_number, [cells.get(column) for column in selected_columns])
        for row_number, cells in rows
    )
    uses_1904_epoch = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.iter(f"{ns}workbookPr")
    )
    return Sheet([row for row in projected_rows if any(row[1])], uses_1904_epoch)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and the last segment of the relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _extract_text(item: Element, ns: str) -> str:
    """Extract plain text or concatenated rich text runs, excluding phonetic guides."""
    text = "".join(
        element.findtext(f"{ns}t", "") for element in [item, *item.findall(f"{ns}r")]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_rows(
    elements: Iterator[Element], ns: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and non-empty cells by column. A missing row or cell reference means the next position."""
    row_number, seen_row_numbers = 0, set()
    for row in elements:
        row_number = int(row.get("r", row_number + 1))
        if row_number in seen_row_numbers or not 0 < row_number <= _MAX_EXCEL_ROWS:
            raise ValueError(f"row number {row_number} is impossible")
        seen_row_numbers.add(row_number)
        cells, column = {}, 0
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext(f"{ns}v")
            if cell_type == "inlineStr":
                text = "".join(
                    _extract_text(item, ns) for item in cell.findall(f"{ns}is")
                )
            elif cell_type == "s" and text:
                text = shared_strings[int(text)]
            if text:
                cells[column] = (text, cell_type == "n")
        yield row_number, cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
