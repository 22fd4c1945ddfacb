"""A minimal XLSX writer, and a naive reference reader used to verify the library's reader."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from xml.sax.saxutils import escape, quoteattr

import numpy as np

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [
    first + second
    for first in ("", "A", "B")
    for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
]


@dataclass(frozen=True)
class XmlCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


Cell = str | float | XmlCell | None


def _cell(address: str, value: Cell) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        value = XmlCell(
            't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        )
    elif not isinstance(value, XmlCell):
        value = XmlCell("", f"<v>{value}</v>")
    return f'<c r="{address}" {value.attributes}>{value.content}</c>'


def _build_sheet_xml(rows: Sequence[Sequence[Cell]]) -> str:
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            _cell(f"{column}{row_no}", value)
            for column, value in zip(_COLUMN_LETTERS, row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
        if row
    )


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence[Cell]] | str],
    shared_strings: Sequence[str] = (),
    number_formats: Sequence[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file from sheets given as rows of cells or raw XML.

    Style 1 is the built-in date format; styles for ``number_formats`` start at index 2.
    """
    # Number the sheet parts in reverse to catch readers that infer sheet order from file names.
    sheet_ids = {name: len(sheets) - position for position, name in enumerate(sheets)}
    relationships = [
        (f"s{n}", "worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_ids.values()
    ]
    relationships += [
        ("a", "styles", "styles.xml"),
        ("b", "sharedStrings", "sharedStrings.xml"),
    ]
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
        + "".join(
            f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="s{n}"/>'
            for name, n in sheet_ids.items()
        )
        + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        + "</Relationships>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>"
        + "".join(f"<si>{item}</si>" for item in shared_strings)
        + "</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}><numFmts>"
        + "".join(
            f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
            for n, code in enumerate(number_formats, 164)
        )
        + "</numFmts><cellXfs>"
        + "".join(
            f'<xf numFmtId="{n}"/>'
            for n in (0, 14, *range(164, 164 + len(number_formats)))
        )
        + "</cellXfs></styleSheet>",
    }
    for name, rows in sheets.items():
        sheet_xml = rows if isinstance(rows, str) else _build_sheet_xml(rows)
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def _extract_text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"(?s)<t(?: [^>]*)?>(.*?)</t>", xml)))


def reference_read_workbook(
    content: bytes,
) -> dict[str, dict[int, list[str | None]]] | None:
    """Return raw cells by sheet name and row number, or None if unreadable. Styles 1 to 3 are treated as dates."""
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: package.read(name).decode() for name in package.namelist()}
    shared_strings = [
        _extract_text(item)
        for item in re.findall(
            r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )

    def parse_cell(attributes: str, body: str) -> str | None:
        if "inlineStr" in attributes:
            return _extract_text(body)
        value = re.search(r"(?s)<v>(.*)</v>", body)
        if not value or 't="e"' in attributes:
            return None
        for type_attribute, parse in {
            't="s"': lambda v: shared_strings[int(v)],
            't="b"': lambda v: str(v == "1"),
            't="str"': str,
        }.items():
            if type_attribute in attributes:
                return parse(html.unescape(value[1]))
        if re.search('s="[123]"', attributes):
            return str(epoch + timedelta(days=int(float(value[1]))))
        return np.format_float_positional(float(value[1]) + 0.0, trim="-")

    sheets = {}
    sheet_files = dict(
        re.findall(
            r'Id="(\w+)"[^>]*(sheet\d+\.xml)', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]* r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        rows = sheets[html.unescape(name)] = {}
        cells = re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/worksheets/{sheet_files[rel_id]}"],
        )
        for column, row_no, attributes, body in cells:
            if (text := parse_cell(attributes, body)) is not None:
                row_values = rows.setdefault(int(row_no) - 1, [])
                row_values += [None] * (
                    _COLUMN_LETTERS.index(column) - len(row_values)
                ) + [text]
    return sheets
