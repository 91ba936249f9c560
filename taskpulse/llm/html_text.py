"""The visible text of web pages, laid out as a browser would show it.

Tags open and close elements on a stack, with the end tags that HTML lets
authors leave out put in.  Hidden elements give no text.  Blocks stand on their
own lines, paragraphs and headings apart, list items get their markers, and the
cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object audio video canvas datalist".split())
#: Elements that are hidden only inside a formula or a drawing.
HIDDEN_IN = {
    **dict.fromkeys("annotation annotation-xml mphantom".split(), "math"),
    **dict.fromkeys("clippath defs desc marker mask metadata pattern symbol".split(), "svg"),
}
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table ul".split()
)
#: What can stand in a head; anything else ends it.
HEADERS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
APART = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
#: Elements that an opening tag ends, and the elements beyond which none is ended.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
    **dict.fromkeys(("input", "select", "textarea"), ({"select"}, set())),
}
SCOPES = frozenset("table td th caption button".split())
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
#: Input fields that show no text of theirs, and what buttons say by themselves.
TEXTLESS = frozenset("checkbox color file hidden image password radio range".split())
BUTTONS = {"submit": "Submit", "reset": "Reset"}
MOST_SPANNED = 1000
SPACE = re.compile(r"[ \t\n\r\f]+")
WIDEST_COLUMN = 40
#: Newer versions of the parser know by themselves that tags in a text field are text.
KNOWS_LITERAL = hasattr(HTMLParser, "RCDATA_CONTENT_ELEMENTS")


class Flow:
    """Text that grows by words and line ends."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = 0
        self.space = False
        self.prefix = ""

    def lines(self, count: int) -> None:
        """At least so many line ends before the next text."""
        self.gap, self.space = max(self.gap, count), False

    def add(self, text: str) -> None:
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        elif self.space and self.parts:
            self.parts.append(" ")
        if self.prefix:
            text, self.prefix = self.prefix + text, ""
        self.parts.append(text)
        self.gap, self.space = 0, False

    def text(self) -> str:
        return "".join(self.parts)


class Cell(NamedTuple):
    text: str
    columns: int = 1
    rows: int = 1


def placed(rows: list[list[Cell]]) -> list[dict[int, Cell]]:
    """The cells of each row by column, past those that cells of earlier rows reach into."""
    taken: dict[int, int] = {}
    found = []
    for row in rows:
        column, own, reach = 0, {}, {}
        for cell in row:
            while taken.get(column):
                column += 1
            own[column] = cell
            reach.update(dict.fromkeys(range(column, column + cell.columns), cell.rows))
            column += cell.columns
        taken = {k: n - 1 for k, n in (taken | reach).items() if n > 1}
        found.append(own)
    return found


def aligned(rows: list[list[Cell]]) -> str:
    """Rows of cells in columns; a cell of several lines makes its row as high, and wide cells don't stretch a column."""
    grid = [row for row in placed(rows) if any(cell.text for cell in row.values())]
    widths: defaultdict[int, int] = defaultdict(int)
    for row in grid:
        for k, cell in row.items():
            if cell.columns == 1:
                widths[k] = max([widths[k], *(len(x) for x in cell.text.split("\n") if len(x) <= WIDEST_COLUMN)])
    starts = [0]
    for k in range(max((k + c.columns for row in grid for k, c in row.items()), default=0)):
        starts.append(starts[-1] + widths[k] + 2)
    made = []
    for row in grid:
        split = {k: cell.text.split("\n") for k, cell in row.items()}
        for n in range(max(map(len, split.values()))):
            line, end = "", 0
            for k, cell in split.items():
                # A cell wider than its columns moves the rest of its line.
                line += " " * (starts[k] - end) + (cell[n] if n < len(cell) else "").ljust(starts[k + row[k].columns] - starts[k] - 2)
                end = starts[k + row[k].columns] - 2
            made.append(line.rstrip())
    return "\n".join(made)


class Choices:
    """The options of a select element.  A list box shows all of them, any other the chosen one."""

    def __init__(self, given: dict[str, str | None]) -> None:
        size = (given.get("size") or "").strip()
        self.listed = "multiple" in given or bool(re.fullmatch(r"0*([2-9]|[1-9][0-9]+)", size))
        self.options: list[tuple[str, bool, bool]] = []
        self.given: dict[str, str | None] = {}
        self.off = False

    def group(self, given: dict[str, str | None]) -> None:
        self.off = "disabled" in given
        self.options.append((given.get("label") or "", False, True))

    def add(self, text: str) -> None:
        text = self.given.get("label") or SPACE.sub(" ", text)
        self.options.append((text, "selected" in self.given, self.off or "disabled" in self.given))

    def text(self) -> str:
        if self.listed:
            return "\n".join(text for text, _, _ in self.options if text)
        chosen = [text for text, selected, _ in self.options if selected][-1:]
        return "".join(chosen or [text for text, _, off in self.options if not off][:1])


class Element(NamedTuple):
    tag: str
    hides: bool
    #: Whether text around the element is invisible, which text inside can be exempt from.
    veiled_before: bool
    #: Only the summary of closed details is shown.
    closed: bool
    spans: tuple[int, int]


def _span(value: str | None) -> int:
    return min(MOST_SPANNED, max(1, int(value))) if value and re.fullmatch(r"\s*[0-9]{1,9}\s*", value) else 1


class PageText(HTMLParser):
    """Reads a page that is fed whole; what its end cuts off, such as a tag or a comment, is no text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        #: Where in ``open`` the elements of each name are.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.hidden = 0
        self.veiled = False
        self.pre = 0
        self.pre_begins = False
        self.flows = [Flow()]
        self.tables: list[list[list[Cell]]] = []
        self.lists: list[int | None] = []
        self.selects: list[Choices] = []

    def _whole(self, end: int) -> int:
        return len(self.rawdata) if end < 0 else end

    def parse_starttag(self, i: int) -> int:
        return self._whole(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._whole(super().parse_endtag(i))

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self._whole(super().parse_comment(i, report))

    def parse_html_declaration(self, i: int) -> int:
        return self._whole(super().parse_html_declaration(i))

    def parse_pi(self, i: int) -> int:
        return self._whole(super().parse_pi(i))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEADERS:
            self._end_head()
        if tag in BLOCKS:
            self._end({"p"}, SCOPES)
        if tag in IMPLIED:
            self._end(*IMPLIED[tag])
        if tag in VOID:
            if not self.hidden:
                self._void(tag, dict(attrs))
            return
        given = dict(attrs)
        hides = tag in HIDDEN or self._hides(tag, given)
        self.places[tag].append(len(self.open))
        closed = tag == "details" and "open" not in given
        self.open.append(Element(tag, hides, self.veiled, closed, (_span(given.get("colspan")), _span(given.get("rowspan")))))
        self.hidden += hides
        visibility = VISIBILITY.search(given.get("style") or "")
        if visibility or (self.places["svg"] and given.get("visibility")):
            self.veiled = (visibility[1] if visibility else given["visibility"]).lower() != "visible"
        if tag == "textarea" and not KNOWS_LITERAL:
            self.set_cdata_mode(tag)
        if self.hidden:
            return
        self._space(tag)
        self.pre_begins = tag == "pre"
        if tag == "pre":
            self.pre += 1
        elif tag in ("ul", "ol", "menu"):
            start = given.get("start") or "1"
            self.lists.append(int(start) if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 1 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            self.flows[-1].prefix = "  " * min(20, max(0, len(self.lists) - 1)) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
        elif tag == "select":
            # Text between options is not shown, so it goes to a flow that is dropped.
            self.selects.append(Choices(given))
            self.flows.append(Flow())
        elif tag == "optgroup" and self.selects:
            self.selects[-1].group(given)
        elif tag == "option" and self.selects:
            self.selects[-1].given = given
            self.flows.append(Flow())

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_startendtag(tag, attrs)
        if tag == "textarea":
            self.clear_cdata_mode()

    def _hides(self, tag: str, given: dict[str, str | None]) -> bool:
        """Whether an element is hidden by its attributes or by where it stands."""
        if tag in ("option", "optgroup") and self.selects and not self.selects[-1].listed:
            return False  # A chosen option shows even if the list leaves it out.
        if tag in HIDDEN_IN and self.places[HIDDEN_IN[tag]]:
            return True
        if (tag == "svg" or self.places["svg"]) and given.get("display") == "none":
            return True
        if (tag == "dialog" and "open" not in given) or (tag != "summary" and self.open and self.open[-1].closed):
            return True
        return "hidden" in given or bool(NOT_DISPLAYED.search(given.get("style") or ""))

    def _box(self, text: str) -> None:
        """Text of a form element, which stands apart from the words around it."""
        if text and not self.veiled:
            self.flows[-1].space = True
            self.flows[-1].add(text)
            self.flows[-1].space = True

    def _end_head(self) -> None:
        """Close a head that nothing inside is open in, as its end tag can be left out."""
        if self.open and self.open[-1].tag == "head":
            self._close()

    def _void(self, tag: str, given: dict[str, str | None]) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.lines(min(2, flow.gap + 1))
        elif tag == "hr":
            flow.lines(1)
        elif tag == "input" and "hidden" not in given and not NOT_DISPLAYED.search(given.get("style") or ""):
            kind = (given.get("type") or "text").strip().lower()
            if kind not in TEXTLESS:
                self._box(given.get("value") or BUTTONS.get(kind, ""))

    def _space(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flows[-1].lines(2 if tag in APART and not (tag in ("ul", "ol", "menu") and self.lists) else 1)
        elif tag == "text" and self.places["svg"]:
            self.flows[-1].lines(1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, set() if tag in SCOPES else {"td", "th", "table"} - {tag}, whole=True)

    def _end(self, tags: set[str], beyond: set[str], whole: bool = False) -> None:
        """Close the nearest open element of ``tags`` and all inside it, or for ``whole=False`` every one within ``beyond``."""
        bound = max((self.places[t][-1] for t in beyond if self.places[t]), default=-1)
        inside = [p for t in tags if (p := self.places[t]) and p[-1] > bound]
        if inside:
            last = max(p[-1] for p in inside) if whole else min(p[bisect_right(p, bound)] for p in inside)
            while len(self.open) > last:
                self._close()

    def _close(self) -> None:
        tag, hides, self.veiled, _, spans = self.open.pop()
        self.places[tag].pop()
        if not self.hidden:
            if tag in ("td", "th") and self.tables:
                self.tables[-1][-1].append(Cell(self.flows.pop().text(), *spans))
            elif tag == "table":
                text = aligned(self.tables.pop())
                if text:
                    self.flows[-1].lines(2)
                    self.flows[-1].add(text)
            elif tag in ("ul", "ol", "menu"):
                self.lists.pop()
            elif tag == "pre":
                self.pre -= 1
                self.flows[-1].gap = 0
            elif tag == "li":
                self.flows[-1].prefix = ""
            elif tag == "option" and self.selects:
                self.selects[-1].add(self.flows.pop().text())
            elif tag == "optgroup" and self.selects:
                self.selects[-1].off = False
            elif tag == "select":
                self.flows.pop()
                self._box(self.selects.pop().text())
            self._space(tag)
        self.hidden -= hides

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        if self.hidden or self.veiled or (self.open and self.open[-1].closed):
            return
        if self.open and self.open[-1].tag == "textarea":
            self._box((data if KNOWS_LITERAL else unescape(data)).strip("\r\n"))
            return
        flow = self.flows[-1]
        if self.pre:
            self._preformatted(flow, data.replace("\r\n", "\n").replace("\r", "\n"))
            return
        words = SPACE.sub(" ", data)
        if words.startswith(" ") and not flow.gap:
            flow.space = True
        if words != " " and words:
            flow.add(words.strip(" "))
            flow.space = words.endswith(" ")

    def _preformatted(self, flow: Flow, data: str) -> None:
        """Text with its own line ends, but for one right after the start tag and those at the end."""
        if self.pre_begins:
            data, self.pre_begins = data.removeprefix("\n"), False
        text = data.rstrip("\n")
        if text:
            flow.add(text)
        flow.gap += len(data) - len(text)

    def result(self) -> str:
        self.close()
        if self.cdata_elem == "textarea":
            self.handle_data(self.rawdata)
        while self.open:
            self._close()
        return self.flows[0].text()


def visible_text(html: str) -> str:
    page = PageText()
    page.feed(html)
    return page.result()


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text``, the visible text of each page.  A null or empty page has an empty text.

    A column of that name is replaced.
    """
    rest = pages if html_col == text_col else pages.drop(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                at = batch.schema.get_field_index(html_col)
                texts = pa.array([visible_text(v.as_py() or "") for v in rows.column(at)], pa.string())
                kept = [(n, c) for n, c in zip(batch.schema.names, rows.columns) if n != text_col]
                yield pa.RecordBatch.from_arrays([*(c for _, c in kept), texts], [*(n for n, _ in kept), text_col])

    schema = rest.drop(text_col).withColumn(text_col, F.lit(None).cast("string")).schema
    return rest.mapInArrow(work, schema)
