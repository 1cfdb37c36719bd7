"""A minimal xlsx parser that reads numeric and text cells from a workbook's first sheet."""

import io
import math
import posixpath
from collections.abc import Iterator
from typing import IO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

Cell = float | str | None


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each stored row's number and its cells keyed by column number. Both numbers are 1-based."""
    with ZipFile(io.BytesIO(content)) as archive:
        relationships = list(fromstring(archive.read("xl/_rels/workbook.xml.rels")))
        part_names = {
            rel.get("Id"): _resolve_part_name(rel.get("Target"))
            for rel in relationships
        }
        shared_strings = [
            _extract_text(item)
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
            for item in _elements(archive.open(part_names[rel.get("Id")]), "si")
        ]
        sheet = fromstring(archive.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
        [rel_id] = [value for name, value in sheet.items() if name.endswith("}id")]
        row_number = 0
        for row in _elements(archive.open(part_names[rel_id]), "row"):
            row_number = int(row.get("r", row_number + 1))
            yield row_number, _parse_cells(row, shared_strings)


def _resolve_part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _elements(part: IO[bytes], tag: str) -> Iterator[Element]:
    """Stream the XML elements with the given tag, clearing each one after use."""
    for _, element in iterparse(part):
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _parse_cells(row: Element, shared_strings: list[str]) -> dict[int, Cell]:
    cells, column = {}, 0
    for cell in row:
        address = cell.get("r")
        column = _parse_column_number(address) if address else column + 1
        cells[column] = _value(cell, shared_strings)
    return cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _value(cell: Element, shared_strings: list[str]) -> Cell:
    """Return a finite float for a numeric cell, a string for a text cell, and None for blanks, booleans and errors."""
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is")))
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)]
    if cell_type == "n" and raw_value:
        try:
            number = float(raw_value)
        except ValueError:
            return None
        return number if math.isfinite(number) else None
    return raw_value if cell_type == "str" else None


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    return "".join(
        node.text or "" for node in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )
