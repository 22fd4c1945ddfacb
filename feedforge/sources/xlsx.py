"""Just enough of the XLSX format (ECMA-376) to stream a sheet's cells as text inside a task."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

# What reading a damaged or foreign file can raise.
FORMAT_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# The built-in number formats that show a date, and the most columns that a sheet can have.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_MAX_COLUMNS = 16_384
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].')


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _is_date_format(format_code: str) -> bool:
    """Whether a number format has a day, month or year in it; ``m`` beside a time means minutes."""
    letters = set(_FORMAT_LITERALS.sub("", format_code.lower()).partition(";")[0])
    return bool(letters & {"d", "y"}) or ("m" in letters and not letters & {"h", "s"})


def _parse_string_item(item: Element) -> str:
    """A string item's text, with rich-text runs joined and phonetic hints left out."""
    runs = (
        piece
        for child in item
        for piece in (child if _local_name(child.tag) == "r" else [child])
    )
    return "".join(piece.text or "" for piece in runs if _local_name(piece.tag) == "t")


def _parse_column_index(address: str) -> int:
    position = 0
    for letter in address.rstrip("0123456789").upper():
        position = position * 26 + ord(letter) - ord("A") + 1
    if not 0 < position <= _MAX_COLUMNS:
        raise ValueError(f"bad cell address {address!r}")
    return position - 1


class Workbook:
    """An XLSX file's sheets. Only its shared strings are held in memory."""

    def __init__(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        main = (
            self._first_of("officeDocument", self._relations("")) or "xl/workbook.xml"
        )
        book = fromstring(self._zip.read(main))
        relations = self._relations(main)
        sheets = [
            {_local_name(k): v for k, v in sheet.items()}
            for sheet in book.iterfind("{*}sheets/{*}sheet")
        ]
        if not sheets:
            raise ValueError("the file has no sheets")
        self.sheet_names = [sheet["name"] for sheet in sheets]
        self._sheet_parts = [relations[sheet["id"]][1] for sheet in sheets]
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in book.iterfind("{*}workbookPr")
        )

        strings = self._first_of("sharedStrings", relations)
        styles = self._first_of("styles", relations)
        self._strings = (
            [_parse_string_item(item) for item in self._stream(strings, "sst", "si")]
            if strings
            else []
        )
        self._date_styles = self._read_date_styles(styles) if styles else set()

    def rows(self, sheet_no: int) -> Iterator[tuple[int, list[str | None]]]:
        """Each non-empty row's number from 0, and its cells from column A to the last filled one."""
        row_no = -1
        for row in self._stream(self._sheet_parts[sheet_no], "sheetData", "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            if not 0 <= row_no < 2**31:
                raise ValueError(f"bad row number {row_no + 1}")
            filled, column = {}, -1
            for cell in row:
                column = (
                    _parse_column_index(cell.get("r")) if cell.get("r") else column + 1
                )
                if (text := self._text_of(cell)) is not None:
                    filled[column] = text
            if filled:
                yield row_no, [
                    filled.get(position) for position in range(max(filled) + 1)
                ]

    def _text_of(self, cell: Element) -> str | None:
        kind = cell.get("t", "n")
        children = {_local_name(child.tag): child for child in cell}
        if kind == "inlineStr" and "is" in children:
            return _parse_string_item(children["is"])
        value = children["v"].text if "v" in children else None
        if value is None or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(value)]
        if kind == "b":
            return str(value.strip() in ("1", "true"))
        if kind == "d":
            return value[:10]
        if kind != "n":
            return value
        if not math.isfinite(number := float(value)):
            return None
        if cell.get("s", "0") in self._date_styles:
            return self._date_of(math.floor(number))
        return format(Decimal(repr(number + 0.0)).normalize(), "f")

    def _date_of(self, serial: int) -> str | None:
        # The 1900 system counts a 29 February 1900, which shifts all serials after it by a day.
        epoch = (
            date(1904, 1, 1)
            if self._from_1904
            else date(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return (epoch + timedelta(days=serial)).isoformat()
        except OverflowError:
            return None

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """The parts that ``part`` refers to: id to type and path."""
        folder, name = posixpath.split(part)
        listing = posixpath.join(folder, "_rels", f"{name}.rels")
        if listing not in self._zip.namelist():
            return {}
        return {
            link.attrib["Id"]: (
                link.attrib["Type"].rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join(folder, link.attrib["Target"])
                ).lstrip("/"),
            )
            for link in fromstring(self._zip.read(listing))
        }

    def _first_of(self, kind: str, relations: dict[str, tuple[str, str]]) -> str | None:
        present = self._zip.namelist()
        return next(
            (
                path
                for found, path in relations.values()
                if found == kind and path in present
            ),
            None,
        )

    def _read_date_styles(self, part: str) -> set[str]:
        styles = fromstring(self._zip.read(part))
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
            is_date[int(custom.attrib["numFmtId"])] = _is_date_format(
                custom.get("formatCode", "")
            )
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if is_date.get(int(style.get("numFmtId", 0)))
        }

    def _stream(self, part: str, parent_name: str, item_name: str) -> Iterator[Element]:
        """The items of a large XML part, each let go once it has been used."""
        with self._zip.open(part) as source:
            parent = item_tag = None
            for event, element in iterparse(source, ("start", "end")):
                if parent is None and _local_name(element.tag) == parent_name:
                    parent, item_tag = (
                        element,
                        element.tag.removesuffix(parent_name) + item_name,
                    )
                elif element.tag == item_tag and event == "end":
                    yield element
                    del parent[:]
