"""Plain-text layout of running text, lists and tables.

A ``Flow`` sets blocks below each other; a ``Grid`` sets the cells of a table, each a flow of its
own, in columns.  Indents and padding are bounded, so the text grows with what it is made from.
"""

from __future__ import annotations

import re
from collections import defaultdict
from heapq import heappop, heappush

LIST_LEVELS = 8  # lists nested deeper keep their marks but are not indented further
COLUMN_CHARS = 60  # a longer cell doesn't widen its column
PADDING_CHARS = 80  # most blanks before one cell

WHITE = re.compile(r"[ \t\r\n\f]+")


class Flow:
    """Blocks of text below each other, with empty lines between spaced ones."""

    def __init__(self) -> None:
        self._out: list[str] = []
        self._line: list[str] = []
        self._after_white = True
        self._gap = 0
        self._indents = [""]
        self._mark = ""

    def add(self, text: str, kept: bool = False) -> None:
        """Continue the current line; runs of white space count as one blank unless ``kept``."""
        if not kept:
            text = WHITE.sub(" ", text)
            if self._after_white:
                text = text.lstrip(" ")
        if text:
            self._line.append(text)
            self._after_white = text[-1] in " \n"

    def line_break(self) -> None:
        self._line.append("\n")
        self._after_white = True

    def end_line(self, gap: int = 1) -> None:
        """End the current block; the next one starts at least ``gap`` lines below."""
        text = "".join(self._line)
        self._line.clear()
        self._after_white = True
        if text.strip():
            self.add_block("\n".join(line.rstrip(" ") for line in text.split("\n")).strip("\n"))
        if not self._mark:  # nothing comes between an item's mark and its text
            self._gap = max(self._gap, gap)

    def add_block(self, text: str) -> None:
        """Lines to stand as they are, but for the indent."""
        if self._out:
            self._out.append("\n" * max(self._gap, 1))
        indent, self._gap = self._indents[-1], 0
        first = indent[:max(len(indent) - len(self._mark), 0)] + self._mark
        self._out.append(first + (text.replace("\n", "\n" + indent) if indent else text))
        self._mark = ""

    def open_item(self, mark: str) -> None:
        """Start a list item; ``mark`` stands before its first line and the others are indented."""
        self._mark += mark
        deeper = " " * len(mark) if len(self._indents) <= LIST_LEVELS else ""
        self._indents.append(self._indents[-1] + deeper)

    def close_item(self) -> None:
        self.end_line()
        self._indents.pop()
        self._mark, self._gap = "", 1

    def text(self) -> str:
        self.end_line()
        return "".join(self._out)


class Grid:
    """The cells of one table, placed as ``colspan`` and ``rowspan`` ask."""

    def __init__(self) -> None:
        self._rows: list[list[tuple[int, bool, str]]] = []
        self._free: list[tuple[int, float]] = [(0, float("inf"))]
        self._held: list[tuple[float, int, float]] = []  # (row from which it is free again, columns)

    def open_row(self) -> None:
        self._rows.append([])
        while self._held and self._held[0][0] < len(self._rows):
            heappush(self._free, heappop(self._held)[1:])

    def end_group(self) -> None:
        """End a group of rows; no cell reaches beyond it."""
        self._free, self._held = [(0, float("inf"))], []

    def add(self, text: str, columns: int = 1, rows: int = 1) -> None:
        """Set a cell in the row's first free column; 0 ``rows`` reach to the end of the group."""
        if not self._rows:
            self.open_row()
        until = len(self._rows) - 1 + rows if rows else float("inf")
        at = self._free[0][0]
        taken: list[tuple[int, float]] = []
        while self._free[0][0] < at + columns:
            start, end = heappop(self._free)
            if end > at + columns:
                heappush(self._free, (at + columns, end))
                end = at + columns
            if taken and taken[-1][1] == start:
                start = taken.pop()[0]
            taken.append((start, end))
        for start, end in taken:
            heappush(self._held, (until, start, end))
        self._rows[-1].append((at, columns == 1, text))

    def _offsets(self) -> dict[int, int]:
        """Where each column begins: right of the widest cells of those before it."""
        widths: dict[int, int] = defaultdict(int)
        for at, single, text in (cell for row in self._rows for cell in row):
            width = max(map(len, text.split("\n")))
            widths[at] = max(widths[at], width if single and width <= COLUMN_CHARS else 0)
        offsets, offset = {}, 0
        for at in sorted(widths):
            offsets[at] = offset
            offset += widths[at] + 2 if widths[at] else 0
        return offsets

    def text(self) -> str:
        """Rows below each other.  Cells stand side by side, line by line; where one of them holds
        several lines and a long one, as on pages laid out with tables, they follow each other."""
        offsets, out = self._offsets(), []
        for row in self._rows:
            cells = [(offsets[at], text.split("\n")) for at, _, text in row if text]
            if any(len(lines) > 1 for _, lines in cells) and any(
                    len(line) > COLUMN_CHARS for _, lines in cells for line in lines):
                out += ["\n".join(lines) for _, lines in cells]
                continue
            beside: list[list[str]] = [[] for _ in range(max((len(lines) for _, lines in cells), default=0))]
            filled = [0] * len(beside)
            for offset, lines in cells:
                for i, line in enumerate(lines):
                    if line:
                        blanks = min(max(offset - filled[i], 2 if filled[i] else 0), PADDING_CHARS)
                        beside[i] += [" " * blanks, line]
                        filled[i] += blanks + len(line)
            out += ["".join(parts) for parts in beside]
        return "\n".join(out)
