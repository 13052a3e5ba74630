"""Extract the visible text of web pages, formatted as in a text-based browser."""

import re
import unicodedata
from collections.abc import Container, Iterator
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from orderlake.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    Element,
    parse_visible_tree,
)

_WHITE_SPACE_PATTERN = re.compile(r"[ \t\n\f]+")
_INDENTS = {"blockquote": "    ", "dd": "    "}
_CELL_GAP = 2
# Cap padding at this position so that one huge cell or nested table cannot inflate every row.
_MAX_ALIGNED_WIDTH = 400
_MAX_COLUMN_SPAN = 1000
# Roman numerals by value, and the fraction of a cell's padding placed on the left per alignment.
_ROMAN_NUMERALS = {
    1000: "m",
    900: "cm",
    500: "d",
    400: "cd",
    100: "c",
    90: "xc",
    50: "l",
    40: "xl",
    10: "x",
    9: "ix",
    5: "v",
    4: "iv",
    1: "i",
}
_ALIGNMENTS = {"center": 0.5, "right": 1.0}


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract visible text from `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Pages are rendered without a shuffle. Null or empty HTML produces an empty string. Malformed,
    deeply nested and very long markup is accepted. Rows with null or duplicate ids are each
    rendered, other columns are ignored, and empty input returns no rows.
    """
    rendered = pages.select("page_id", "url", visible_text("html").alias("text"))
    return rendered.withColumn("n_chars", length("text").cast("bigint"))


def visible_text(html: Column | str) -> Column:
    """Apply `render` to an HTML column using an Arrow UDF."""

    @arrow_udf("string")
    def render_pages(pages: pa.Array) -> pa.Array:
        return pa.array([render(page.as_py() or "") for page in pages], pa.string())

    return render_pages(html)


def render(html: str) -> str:
    """Render the visible content of a page as plain text.

    Blocks start a new line and paragraphs follow a blank line. List items get bullets or numbers
    with a hanging indent, table cells are aligned in columns, and preformatted text is preserved.
    """
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    return "\n".join(_render_element(parse_visible_tree(html)))


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    alignment: float


class _ListNumbering:
    """Generates ascending or descending list markers: numbers, letters or Roman numerals."""

    def __init__(self, ordered_list: Element):
        self._style = ordered_list.attributes.get("type", "1")
        self._step = -1 if "reversed" in ordered_list.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in ordered_list.children
        )
        self._number = _get_int_attribute(
            ordered_list, "start", n_items if self._step < 0 else 1
        )

    def next_marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._number)
        label = ""
        self._number = number + self._step
        if self._style in ("a", "A") and number > 0:
            while number:
                number, letter_index = divmod(number - 1, len(ascii_lowercase))
                label = ascii_lowercase[letter_index] + label
        elif self._style in ("i", "I") and 0 < number < 4000:
            for value, numeral in _ROMAN_NUMERALS.items():
                count, number = divmod(number, value)
                label += count * numeral
        else:
            label = str(number)
        return f"{label.upper() if self._style.isupper() else label}. "


class _TextFlow:
    """Accumulates rendered lines as elements are added in document order."""

    def __init__(self, in_list_item: bool, preformatted: bool):
        self.lines: list[str] = []
        self._inline: list[str] = []
        self._blank_line_due = False
        self._in_item = in_list_item
        self._preformatted = preformatted
        self._numbering: _ListNumbering | None = None

    def add_children(self, element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                self._inline.append(child)
            elif child.tag in BLOCKS or child.styled_as_block:
                self._add_block(child)
            elif child.tag != "br":
                self.add_children(child)
            elif self._preformatted:
                self._inline.append("\n")
            elif not self.end_line():
                self._blank_line_due = True

    def end_line(self) -> bool:
        """Flush the current line and return whether it contained non-whitespace text."""
        text, self._inline = "".join(self._inline), []
        if not text or text.isspace():
            return False
        if self._preformatted:
            self._add_lines(text.strip("\n").split("\n"))
        elif text.isprintable() and "  " not in text:
            self._add_lines([text.strip(" ")])
        else:
            self._add_lines(
                [_WHITE_SPACE_PATTERN.sub(" ", text).strip(" ").replace("\xa0", " ")]
            )
        return True

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            self.lines += ["", *lines] if self._blank_line_due and self.lines else lines
            self._blank_line_due = False

    def _add_block(self, block: Element) -> None:
        needs_blank_line = block.tag in PARAGRAPHS and not (
            self._in_item and block.tag in LISTS
        )
        self.end_line()
        self._blank_line_due |= needs_blank_line
        if block.tag == "table":
            self._add_lines(_render_table(block))
        elif block.tag == "li":
            marker = self._numbering.next_marker(block) if self._numbering else "* "
            self._add_hanging(marker, _render_element(block, True, self._preformatted))
        elif block.tag in _INDENTS:
            self._add_hanging(
                _INDENTS[block.tag], _render_element(block, False, self._preformatted)
            )
        elif block.tag in LISTS:
            outer_numbering = self._numbering
            self._numbering = _ListNumbering(block) if block.tag == "ol" else None
            self.add_children(block)
            self._numbering = outer_numbering
        elif block.preformatted:
            self._add_lines(_render_element(block))
        else:
            self.add_children(block)
        self.end_line()
        self._blank_line_due |= needs_blank_line

    def _add_hanging(self, marker: str, lines: list[str]) -> None:
        continuation_lines = [line and " " * len(marker) + line for line in lines[1:]]
        self._add_lines([marker + line for line in lines[:1]] + continuation_lines)


def _render_element(
    element: Element, in_list_item: bool = False, preformatted: bool = False
) -> list[str]:
    flow = _TextFlow(in_list_item, preformatted or element.preformatted)
    flow.add_children(element)
    flow.end_line()
    return flow.lines


def _render_table(table: Element) -> list[str]:
    """Render a table, preceded by its caption and any other content outside its cells."""
    non_cell_content = Element("div")
    rows = _place_cells(
        [
            list(_iter_table_parts(row, CELLS, non_cell_content))
            for row in _iter_table_parts(table, {"tr"}, non_cell_content)
        ]
    )
    widths: dict[int, list[tuple[int, int]]] = {}
    for cell in (cell for row in rows for cell in row):
        width = max(map(_display_width, cell.lines)) + _CELL_GAP
        widths.setdefault(cell.first_column, [])
        widths.setdefault(cell.end_column, []).append((cell.first_column, width))
    column_offsets, offset = {}, 0
    for column in sorted(widths):
        offset = max(
            [
                offset,
                *(column_offsets[first] + width for first, width in widths[column]),
            ]
        )
        column_offsets[column] = min(offset, _MAX_ALIGNED_WIDTH)
    return _render_element(non_cell_content) + [
        line for row in rows for line in _render_row(row, column_offsets)
    ]


def _iter_table_parts(
    parent: Element, tags: Container[str], non_cell_content: Element
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, including those inside wrappers such as forms."""
    for child in parent.children:
        if isinstance(child, str) or child.tag == "table":
            non_cell_content.children.append(child)
        elif child.tag in tags:
            yield child
        else:
            non_cell_content.children.append(
                wrapper := Element(child.tag, child.attributes)
            )
            yield from _iter_table_parts(child, tags, wrapper)


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign columns to each non-empty cell, skipping those occupied by an earlier `rowspan`."""
    grid, rowspans = [], {}
    for row_index, row in enumerate(rows):
        column = 0
        grid.append([])
        for cell in row:
            while column in rowspans and rowspans[column][0] > row_index:
                column = rowspans[column][1]
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            rowspans[column] = row_index + _get_int_attribute(cell, "rowspan", 1), end
            if lines := _render_element(cell):
                alignment = _ALIGNMENTS.get(
                    cell.attributes.get("align", "").lower(), 0.0
                )
                grid[-1].append(_Cell(column, end, lines, alignment))
            column = end
    return grid


def _render_row(row: list[_Cell], column_offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    widths = [0] * height
    for cell in row:
        cell_width = (
            column_offsets[cell.end_column]
            - column_offsets[cell.first_column]
            - _CELL_GAP
        )
        for line_index, line in enumerate(cell.lines):
            text = line.lstrip(" ")
            indent = len(line) - len(text)
            width = _display_width(text)
            indent += int(cell.alignment * max(cell_width - indent - width, 0))
            start = min(column_offsets[cell.first_column] + indent, _MAX_ALIGNED_WIDTH)
            gap = max(
                start - widths[line_index], _CELL_GAP if widths[line_index] else 0
            )
            lines[line_index] += [" " * gap, text]
            widths[line_index] += gap + width
    return ["".join(line).rstrip() for line in lines]


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_chars
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(
        r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""), re.ASCII
    )
    return int(digits[0]) if digits else default
