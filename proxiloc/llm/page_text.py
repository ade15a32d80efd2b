"""The visible text of HTML pages, laid out as a browser would: blocks, lists and aligned table cells.

A tree builder adds the end tags that HTML allows to be left out. Rendering skips what is hidden, puts
blocks on lines of their own, marks list items and pads table cells to columns. All visible text is kept,
menus and footers too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements below this depth become siblings, so that rendering needs a bounded stack.
DEPTH = 200

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object audio video canvas datalist title".split())
#: Elements of a drawing whose text isn't shown, besides the ones above.
UNDRAWN = frozenset("desc defs metadata symbol clippath mask marker pattern".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer form header html legend li main nav option section summary".split()
)
ROWS = frozenset(("tr",))
CELLS = frozenset(("td", "th"))
#: A start tag on the left ends an open element on the right, unless one of the last ones lies between.
ENDS = {
    **dict.fromkeys(BLOCKS - {"html", "body", "li", "dd", "dt", "option", "caption"}, (frozenset(("p",)), frozenset(("button", "td", "th", "caption", "object")))),
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    **dict.fromkeys(("dd", "dt"), (frozenset(("dd", "dt")), frozenset(("dl",)))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    **dict.fromkeys(("td", "th"), (CELLS, frozenset(("tr", "table")))),
    "tr": (ROWS | {"caption"}, frozenset(("table",))),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(("tbody", "thead", "tfoot", "caption")), frozenset(("table",)))),
    "body": (frozenset(("head",)), frozenset()),
}
#: Elements whose content has no tags, up to their own end tag.
RAW = {x: re.compile(rf"</{x}(?=[\s/>])", re.IGNORECASE) for x in ("script", "style", "textarea", "title", "iframe", "noscript", "xmp")}
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: An attribute with its value, which may be in quotes; a quote left open runs to the end of the page.
ATTRIBUTE = re.compile(r"""[\s/]*(?:([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>"'][^\s>]*)?))?)?""")
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.IGNORECASE)
SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    inside: list[Element | str] = field(default_factory=list)

    @property
    def hidden(self) -> bool:
        return (
            self.name in UNSEEN
            or "hidden" in self.attributes
            or (self.name == "dialog" and "open" not in self.attributes)
            or bool(HIDDEN_STYLE.search(self.attributes.get("style", "")))
        )


class TreeBuilder:
    """Builds a tree of elements from any text, however broken."""

    def __init__(self) -> None:
        self.root = Element("html")
        self.open = [self.root]

    def feed(self, html: str) -> None:
        """Reads a whole page once from start to end. A tag or comment that never ends hides what follows it."""
        at, end = 0, len(html)
        while at < end:
            mark = html.find("<", at)
            mark = end if mark < 0 else mark
            if mark > at:
                self.add_text(unescape(html[at:mark]))
            tag = TAG.match(html, mark)
            if tag:
                at = self._tag(html, tag)
            elif html.startswith("<!--", mark):
                stop = html.find("-->", mark + 2)
                at = end if stop < 0 else stop + 3
            elif html.startswith(("<!", "<?", "</"), mark):
                stop = html.find(">", mark)
                at = end if stop < 0 else stop + 1
            else:
                self.add_text(html[mark : mark + 1])
                at = mark + 1

    def _tag(self, html: str, tag: re.Match) -> int:
        name, at, attributes = tag[2].lower(), tag.end(), {}
        while at < len(html) and html[at] != ">":
            found = ATTRIBUTE.match(html, at)
            if found[1]:
                attributes.setdefault(found[1].lower(), unescape(found[2] or found[3] or found[4] or ""))
            at = max(found.end(), at + 1)
        if at >= len(html):
            return at
        if tag[1]:
            self.end(name)
            return at + 1
        # Only drawings have elements that end with their own start tag.
        outer = next((x.name for x in reversed(self.open) if x.name in ("svg", "foreignobject")), "") if html[at - 1] == "/" else ""
        closed = html[at - 1] == "/" and "svg" in (name, outer)
        self.start(name, attributes, closed)
        if name in RAW and not closed:
            stop = RAW[name].search(html, at)
            stop = stop.start() if stop else len(html)
            self.add_text(unescape(html[at + 1 : stop]))
            return stop
        return at + 1

    def start(self, tag: str, attributes: dict[str, str], closed: bool = False) -> None:
        if tag == "html":
            return
        ended, bounds = ENDS.get(tag, (frozenset(), frozenset()))
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name in bounds:
                break
            if self.open[i].name in ended:
                del self.open[i:]
                break
        element = Element(tag, attributes)
        self.open[-1].inside.append(element)
        if tag not in VOID and not closed and len(self.open) < DEPTH:
            self.open.append(element)

    def end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == tag:
                del self.open[i:]
                return
            if self.open[i].name in CELLS and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return

    def add_text(self, text: str) -> None:
        self.open[-1].inside.append(text)


class Page:
    """Lines of text as they are laid out; ``gap`` is the number of line breaks due before further text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.start = 0, False, ""

    def write(self, text: str) -> None:
        """Adds text, its white space already as it should be, after any breaks, marks or space that are due."""
        if not text:
            return
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        elif self.space and self.parts and not self.parts[-1].endswith("\n"):
            self.parts.append(" ")
        self.parts += [self.start, text]
        self.gap, self.space, self.start = 0, False, ""

    def flow(self, text: str) -> None:
        """Adds running text with its white space folded."""
        folded = SPACES.sub(" ", text)
        self.space |= folded.startswith(" ")
        self.write(folded.strip(" "))
        self.space |= folded.endswith(" ")

    def break_line(self, lines: int = 1) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def text(self) -> str:
        return "".join(self.parts)


def _shown(part: Element | str) -> bool:
    """Whether a part of a drawing is shown."""
    if isinstance(part, str):
        return True
    look = part.attributes
    return not (part.hidden or part.name in UNDRAWN or look.get("display") == "none" or look.get("visibility") in ("hidden", "collapse"))


def _labels(drawing: Element) -> Iterator[Element]:
    """The elements of a drawing that show text; text elsewhere in it isn't shown."""
    for part in filter(_shown, drawing.inside):
        if isinstance(part, str):
            continue
        if part.name in ("text", "foreignobject"):
            yield Element(part.name, part.attributes, list(filter(_shown, part.inside)))
        else:
            yield from _labels(part)


def _render(element: Element, page: Page, indent: str = "", kept: bool = False) -> None:
    """Writes what is visible inside ``element``. ``kept``: white space stays as written."""
    number = int(start) if (start := element.attributes.get("start", "")).lstrip("-").isdecimal() else 1
    for part in element.inside:
        if isinstance(part, str):
            page.write(part) if kept else page.flow(part)
        elif part.hidden:
            continue
        elif part.name == "br":
            page.gap, page.space = page.gap + 1, False
        elif part.name == "svg":
            for label in _labels(part):
                page.space = True
                _render(label, page, indent)
                page.space = True
        elif part.name == "table":
            page.break_line(2)
            page.write(_table(part))
            page.break_line(2)
        elif part.name == "li":
            mark = f"{number}. " if element.name == "ol" else "- "
            number += 1
            page.break_line()
            page.start = indent + mark
            _render(part, page, indent + "  ", kept)
            page.start = ""
            page.break_line()
        else:
            lines = 0 if part.name not in BLOCKS else 2 if part.name in PARAGRAPHS and not (part.name in ("ul", "ol") and indent) else 1
            page.break_line(lines) if lines else None
            _render(part, page, indent, kept or part.name in ("pre", "textarea"))
            page.break_line(lines) if lines else None


def _table(table: Element) -> str:
    """The table's captions and other text, then its rows with cells padded to columns two spaces apart."""
    above, rows, waiting = Page(), [], [table]
    while waiting:
        part = waiting.pop(0)
        for x in part.inside:
            if isinstance(x, str):
                above.flow(x)
            elif x.hidden:
                continue
            elif x.name in ROWS:
                rows.append([c for c in x.inside if isinstance(c, Element) and c.name in CELLS and not c.hidden])
                loose = Element("div", inside=[c for c in x.inside if isinstance(c, str) or c.name not in CELLS])
                _render(loose, above)
            elif x.name in ("tbody", "thead", "tfoot"):
                waiting.append(x)
            else:
                above.break_line()
                _render(Element("div", inside=[x]), above)
                above.break_line()
    lines = []
    for row in rows:
        cells = []
        for cell in row:
            page = Page()
            _render(cell, page)
            cells.append(SPACES.sub(" ", page.text()))
        lines.append(cells)
    widths: dict[int, int] = {}
    for cells in lines:
        for i, text in enumerate(cells[:-1]):
            widths[i] = max(widths.get(i, 0), len(text))
    # One very long cell doesn't push the others of its column apart.
    padded = ("  ".join(x.ljust(min(widths.get(i, 0), 40)) for i, x in enumerate(cells)).rstrip() for cells in lines)
    return "\n".join(x for x in (above.text(), *padded) if x)


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty one."""
    builder = TreeBuilder()
    builder.feed(html or "")
    page = Page()
    _render(builder.root, page)
    return page.text()


def render_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with column ``text``, the visible text of column html, in place of html.

    Null and empty pages give an empty text. Styles count only where an element carries them itself. A
    column named text gives way to the new one.
    """
    pages = pages.drop("text")
    others = [x for x in pages.schema if x.name != "html"]

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = pa.array([visible_text(x.as_py()) for x in batch.column("html")], pa.string())
                yield pa.record_batch([*(batch.column(x.name) for x in others), texts], [*(x.name for x in others), "text"])

    return pages.mapInArrow(rendered, ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in others), "text string"]))
