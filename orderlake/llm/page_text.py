"""The visible text of HTML pages, laid out as a reader sees it.

Tags are put into place as a browser does: paragraphs, list items, rows and cells end where the
next one begins, and a cell without a row or table gets one. What a page hides is left out. Blocks
stand on lines of their own, lists keep their marks, and the cells of a table line up.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table

#: Comments, declarations, and tags with their attributes. A quote counts only right after an equals
#: sign. What is not closed runs to the end of the page, as in a browser.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
    r"""((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)""", re.S)

#: An attribute's name and, if it has one, its value with any quotes.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")

#: Style declarations that take an element away with all that it holds, or set whether its own text is seen.
REMOVING = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(\w+)", re.I)

#: Elements that can stand in a head. Any other one, or text, ends it.
IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}

#: Elements whose content is not shown, and of those the ones whose content is not markup.
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "audio", "video", "datalist",
          "defs", "desc", "metadata"}
RAW = {"script", "style", "title", "iframe"}

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements that stand on lines of their own, and of those the ones set off by an empty line.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "ul",
}
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}

#: Which open elements a start tag ends, and the elements beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
} | {tag: ({"p"}, {"td", "th", "table", "li", "button"}) for tag in BLOCKS - {"li", "dt", "dd", "body", "html"}}


def read_attributes(text: str) -> dict[str, str]:
    """A tag's attributes by name. Of those with the same name the first counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape(value[1:-1] if value[:1] in ("'", '"') else value))
    return found


class Flow:
    """Text that fills lines; white space is collapsed except in preformatted parts."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.space = self.gap = False

    def add(self, text: str, as_is: bool = False) -> None:
        if as_is:
            first, *more = text.split("\n")
            self._append(first)
            for line in more:
                self.end_line(True)
                self._append(line)
            return
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        if (self.space or text[0].isspace()) and self.parts:
            self.parts.append(" ")
        self._append(" ".join(words))
        self.space = text[-1].isspace()

    def _append(self, text: str) -> None:
        if text:
            if self.gap and self.lines and not self.parts:
                self.lines.append("")
            self.gap = False
            self.parts.append(text)

    def end_line(self, always: bool = False, gap: bool = False) -> None:
        if self.parts or always:
            self.lines.append("".join(self.parts))
        self.parts, self.space = [], False
        self.gap = self.gap or gap

    def add_lines(self, lines: list[str]) -> None:
        self.end_line()
        if lines and self.gap and self.lines:
            self.lines.append("")
        self.gap = self.gap and not lines
        self.lines += lines

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


class Element:
    """An open element: its tag, whether it is there and seen, and where its text goes."""

    def __init__(self, tag: str, there: bool, seen: bool, flow: Flow, as_is: bool = False, span: int = 1):
        self.tag, self.there, self.seen, self.flow, self.as_is, self.span = tag, there, seen, flow, as_is, span
        self.items = 0
        self.rows: list[list[tuple[list[str], int]]] = []


def _table_lines(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Rows of cells, each with its lines and the columns that it spans, as text with aligned columns."""
    columns = max(map(len, rows), default=0)
    widths, placed = [0] * (columns + 1), []
    for row in rows:
        at, cells = 0, []
        for lines, span in row:
            end = max(at + 1, min(at + span, columns))
            cells.append((at, end, lines))
            if end == at + 1 and len(cells) < len(row):
                widths[min(at, columns)] = max(widths[min(at, columns)], max(map(len, lines), default=0))
            at = end
        placed.append(cells)
    out = []
    for cells in placed:
        for level in range(max((len(lines) for _, _, lines in cells), default=0)):
            texts = [lines[level] if level < len(lines) else "" for _, _, lines in cells]
            padded = [t.ljust(sum(widths[at:end]) + 3 * (end - at - 1)) for t, (at, end, _) in zip(texts, cells[:-1])]
            out.append(" | ".join([*padded, texts[-1]]).rstrip())
    return out


class Page:
    """Builds the tree of open elements and writes what is shown."""

    def __init__(self):
        self.open = [Element("", True, True, Flow())]
        self.places: dict[str, list[int]] = {}  # where elements of each tag are open

    def last(self, *tags: str) -> int:
        """Where the innermost open element with one of these tags is; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close(len(self.open) - 1)
        ended, limits = ENDS.get(tag, ((), ()))
        if self.last(*ended) > self.last(*limits):
            self.close(self.last(*ended))
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.start("tr", "")
        if tag == "tr" and not self.last("table"):
            self.start("table", "")
        top = self.open[-1]
        if tag in BLOCKS:
            top.flow.end_line(gap=tag in SPACED)
        if tag == "br":
            top.flow.end_line(True)
        if tag in VOID:
            return
        found = read_attributes(attributes) if attributes else {}
        style = found.get("style", "")
        there = top.there and tag not in UNSEEN and "hidden" not in found and not REMOVING.search(style)
        visibility = VISIBILITY.findall(style)
        seen = visibility[-1].lower() not in ("hidden", "collapse") if visibility else top.seen
        span = re.match(r"\s*0*([1-9]\d{0,3})", found.get("colspan", ""))
        own_flow = tag in ("li", "td", "th", "table", "blockquote")
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(Element(
            tag, there, seen, Flow() if own_flow else top.flow, tag in ("pre", "textarea") or top.as_is, int(span[1]) if span else 1))

    def end(self, tag: str) -> None:
        inside = () if tag in ("tr", "table", "tbody", "thead", "tfoot", "body", "html") else ("td", "th", "table")
        if self.last(tag) and self.last(tag) >= self.last(*inside):
            self.close(self.last(tag))

    def close(self, down_to: int) -> None:
        while len(self.open) > down_to:
            done = self.open.pop()
            self.places[done.tag].pop()
            into = self.open[-1].flow
            if done.tag in ("td", "th"):
                if done.there and self.last("tr"):
                    self.open[self.last("tr")].rows.append((done.flow.finished(), done.span))
            elif done.tag == "tr":
                if done.rows and self.last("table"):
                    self.open[self.last("table")].rows.append(done.rows)
            elif done.tag == "table":
                into.add_lines(done.flow.finished() + _table_lines(done.rows))
            elif done.tag == "li":
                lines = done.flow.finished()
                if lines:
                    parent = self.open[self.last("ul", "ol") or -1]
                    parent.items += 1
                    mark = f"{parent.items}. " if parent.tag == "ol" else "- "
                    into.add_lines([mark + lines[0]] + [" " * len(mark) + x if x else x for x in lines[1:]])
            elif done.tag == "blockquote":
                into.add_lines(["> " + x if x else ">" for x in done.flow.finished()])
            if done.tag in BLOCKS:
                into.end_line(gap=done.tag in SPACED)

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip():
            self.close(len(self.open) - 1)
        top = self.open[-1]
        if top.there and top.seen and text:
            top.flow.add(unescape(text), top.as_is)


def visible_text(html: str | None) -> str:
    """Lay out the visible text of a page. A null or empty page has none.

    Time grows with the length of the page, however its tags are nested or left open.
    """
    page, at, html = Page(), 0, html or ""
    while tag := MARKUP.search(html, at):
        page.text(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name and tag[1]:
            page.end(name)
        elif name:
            page.start(name, tag[3])
            if name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*>|\Z", re.I).search(html, at)
                at = end.end()
                page.end(name)
    page.text(html[at:])
    page.close(1)
    return "\n".join(page.open[0].flow.finished())


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the visible ``text`` of ``html`` (replacing a column of that name) to pages.

    Every row is laid out on its own, so repeated rows give repeated results.
    """

    @F.pandas_udf("string")
    def render(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.withColumn("text", render(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")
