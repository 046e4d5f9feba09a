"""HTML text extraction: render all of a page's visible text as a text browser would.

Each page is parsed into a tree, inserting omitted optional tags and repairing misnested ones as a browser would.
A single traversal of the displayed elements then lays out blocks, lists and tables. Pages are rendered in Arrow
batches within their existing partitions, so no shuffle is needed.
"""

import html
import re
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.llm.batches import Columns, apply_text_udf

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
_ROW_GROUPS = frozenset("thead tbody tfoot".split())
_TABLE_PARTS = _ROW_GROUPS | CELL_TAGS | {"caption", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
# Inline elements that are reopened after an enclosing element closes.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = frozenset("math svg".split())
# Tags that are always implied and do not affect the rendered text.
_IMPLIED_TAGS = frozenset("body colgroup head html".split())
# Scope boundaries: an explicit or implied end tag cannot close elements outside these.
_SCOPE = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})
# Block elements are also scope boundaries for inline end tags.
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
# These may only contain table parts. Other content is moved before the table (foster parenting).
_TABLE_STRUCTURE_TAGS = _ROW_GROUPS | {"table", "tr"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, _SCOPE | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, {"select"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    "tr": ({"caption", "tr"}, _TABLE_SCOPE),
    "table": ({"table"}, CELL_TAGS | {"caption", "template"}),
    **dict.fromkeys(
        _ROW_GROUPS | {"caption"}, (_ROW_GROUPS | {"caption"}, _TABLE_SCOPE)
    ),
}

# Every alternative can match to the end of the input, so malformed markup is never rescanned.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_STYLE = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+(\w+)")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{20,};?")

COLUMN_GAP = 2

_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
# CSS display values that force block or inline layout.
_BLOCK_DISPLAYS = frozenset({"block", "flex", "flow", "grid", "list", "table"})
_INLINE_DISPLAYS = frozenset({"contents", "inline"})
_INDENTED_TAGS = frozenset({"blockquote", "dd", "li"})
_SPACES = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


# Tree construction


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``display`` and ``visibility`` come from its own markup and are empty when unset."""

    tag: str
    attributes: dict[str, str]
    display: str = ""
    visibility: str = ""
    children: list["Element | str"] = field(default_factory=list)

    @classmethod
    def of(cls, tag: str, attributes: dict[str, str]) -> "Element":
        """Create an element from a start tag and its attributes."""
        style = dict(_STYLE.findall(attributes.get("style", "").lower()))
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = (
            "none"
            if tag in _HIDDEN_TAGS
            else style.get("display", "none" if is_hidden else "")
        )
        return cls(tag, attributes, display, style.get("visibility", ""))

    def shown_children(self) -> list["Element | str"]:
        """Return the children that take part in layout. A closed ``<details>`` shows only its summary."""
        children = [
            child
            for child in self.children
            if isinstance(child, str) or child.display != "none"
        ]
        if self.tag == "details" and "open" not in self.attributes:
            return [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ]
        return children

    def walk(self) -> Iterator[tuple["Element | str", bool]]:
        """Yield ``(node, True)`` for each displayed node in document order, and ``(element, False)`` on exit."""
        stack, visible = [(self, True)], [True]
        while stack:
            node, entering = event = stack.pop()
            if isinstance(node, str):
                # Invisible text still separates the surrounding words.
                yield event if visible[-1] else (" ", True)
                continue
            yield event
            if entering:
                inherits = node.visibility not in ("visible", "hidden", "collapse")
                visible.append(
                    visible[-1] if inherits else node.visibility == "visible"
                )
                stack.append((node, False))
                stack.extend((child, True) for child in reversed(node.shown_children()))
            else:
                visible.pop()


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexed by tag to avoid linear searches under deep nesting."""

    def __init__(self) -> None:
        self.root = Element("body", {})
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        # Styled formatting elements that were implicitly closed, keyed by scope element (such as a table cell).
        self._interrupted: dict[Element, list[Element]] = defaultdict(list)

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _scope(self) -> Element:
        return self._stack[self._innermost(_SCOPE)]

    def _forget(self, tag: str) -> None:
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]

    def _pop(self) -> Element:
        element = self._stack.pop()
        if element.tag:
            self._forget(element.tag)
        return element

    def _end_within(self, depth: int) -> None:
        while len(self._stack) > depth + 1:
            element = self._pop()
            if element.tag in _FORMATTING_TAGS and (
                element.display or element.visibility
            ):
                self._interrupted[self._scope()].append(element)

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost element matching ``tags`` and its descendants. Return False if none is in scope."""
        if self._stack[-1].tag not in tags:
            depth = self._innermost(tags)
            if not depth or depth < self._innermost(scope):
                return False
            self._end_within(depth)
        self._pop()
        return True

    def _close_formatting(self, tag: str) -> None:
        """Close a formatting element. Blocks opened inside it stay open, but no longer inherit its formatting."""
        pending = self._interrupted.get(self._scope(), []) if self._interrupted else []
        if element := next(
            (element for element in pending if element.tag == tag), None
        ):
            pending.remove(element)
        elif not self._close({tag}, _INLINE_SCOPE) and (
            depth := self._innermost({tag})
        ) > self._innermost(_SCOPE):
            self._end_within(self._innermost(BLOCK_TAGS))
            element = self._stack[depth]
            if element.display or element.visibility:
                self._move_blocks_out(depth)
            else:
                # The element does not affect the text, so it can remain as an anonymous wrapper around the blocks.
                self._forget(tag)
                element.tag = ""

    def _move_blocks_out(self, depth: int) -> None:
        formatting, *descendants = chain = [
            self._pop() for _ in range(len(self._stack) - depth)
        ][::-1]
        for parent, element in pairwise(chain):
            if element.tag in BLOCK_TAGS:
                parent.children.pop()
        for element in descendants:
            if element.tag in BLOCK_TAGS:
                element.children = [replace(formatting, children=element.children)]
                self._open(element)
            elif element.tag in _FORMATTING_TAGS:
                self._open(replace(element, children=[]))

    def _attach(self, node: Element | str, tag: str = "") -> None:
        parent = self._stack[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and tag not in _TABLE_PARTS:
            self._stack[self._innermost({"table"}) - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _open(self, element: Element) -> None:
        self._attach(element, element.tag)
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _resume_formatting(self) -> None:
        if self._interrupted:
            for element in reversed(self._interrupted.pop(self._scope(), [])):
                self._open(replace(element, children=[]))

    def text(self, text: str) -> None:
        """Add text to the innermost open element."""
        if text and not (
            self._stack[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._resume_formatting()
            self._attach(text)

    def _prepare_table_part(self, tag: str) -> None:
        self._end_within(self._innermost(_TABLE_STRUCTURE_TAGS | {"template"}))
        if tag == "tr" and self.is_in("table"):
            self.start("tbody", {})
        if tag in CELL_TAGS and not self.is_in("tr"):
            self.start("tr", {})

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        """Open an element, first applying any implied end and start tags."""
        if tag in _IMPLIED_TAGS or (
            tag in _TABLE_PARTS and "table" not in self._depths
        ):
            return
        if tag == "a" and ("a" in self._depths or self._interrupted):
            self._close_formatting(tag)
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _TABLE_PARTS:
            self._prepare_table_part(tag)
        elif tag not in BLOCK_TAGS:
            self._resume_formatting()

        self._open(Element.of(tag, attributes))
        if tag in _VOID_TAGS or (self_closing and self._innermost(_FOREIGN_TAGS)):
            self._pop()

    def end(self, tag: str) -> None:
        """Close an element. Unmatched end tags are ignored, except ``</p>`` and ``</br>``, which create elements."""
        if tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "template":
            self._close({tag}, ())
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE)
        elif tag in _FORMATTING_TAGS:
            self._close_formatting(tag)
        elif tag not in _IMPLIED_TAGS:
            scope = _SCOPE if tag in _INLINE_SCOPE else _INLINE_SCOPE
            if not self._close({tag}, scope) and tag in ("br", "p"):
                self.start(tag, {})
                self._close({tag}, scope)

    def is_in(self, tag: str) -> bool:
        """Return whether the innermost open element has the given tag."""
        return self._stack[-1].tag == tag


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def build_tree(page: str) -> tuple[Element, str | None]:
    """Parse a page and return its root element and title. Any string is accepted."""
    builder, title, position = _TreeBuilder(), None, 0
    page = (
        page.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(page, position):
        builder.text(_decode_entities(page[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closes"]:
            builder.end(tag)
        elif tag:
            raw_attributes = reversed(_ATTRIBUTE.findall(markup["attributes"]))
            attributes = {
                name.lower(): "".join(value) for name, *value in raw_attributes
            }
            builder.start(
                tag, attributes, self_closing=markup["attributes"].endswith("/")
            )
            if tag in _RAW_TEXT_TAGS and builder.is_in(tag):
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
                    .search(page, position)
                    .start()
                )
                content, position = page[position:end], end
                if tag == "title" and title is None:
                    title = " ".join(_decode_entities(content).split())
                builder.text(
                    _decode_entities(content) if tag == "textarea" else content
                )
    builder.text(_decode_entities(page[position:]))
    return builder.root, title


# Text layout


class _TextFlow:
    """Text buffer that defers breaks, spaces and list markers until the next write so that they collapse."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.indents = [0]
        self._wait_for_nothing()

    def _wait_for_nothing(self) -> None:
        self.block_breaks, self.line_breaks, self.space, self.marker = 0, 0, False, ""

    def write(self, text: str) -> None:
        """Append text verbatim. It must not contain line breaks."""
        if not text:
            return
        n_breaks = max(self.block_breaks, self.line_breaks) if self.parts else 0
        if n_breaks or not self.parts:
            self.parts.append("\n" * n_breaks + self.marker.rjust(self.indents[-1]))
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self._wait_for_nothing()

    def write_lines(self, lines: list[str]) -> None:
        """Append lines verbatim."""
        for i, line in enumerate(lines):
            self.line_breaks += i > 0
            self.write(line)

    def write_collapsed(self, text: str) -> None:
        """Append text, collapsing each run of whitespace to a single space."""
        text = _SPACES.sub(" ", text)
        self.space |= text.startswith(" ")
        self.write(text.strip(" "))
        self.space |= text.endswith(" ")


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_list_numbering(ordered_list: Element) -> tuple[int, int]:
    """Return the ``(start, step)`` numbering of an ordered list."""
    if "reversed" not in ordered_list.attributes:
        return _get_int_attribute(ordered_list, "start", 1), 1
    n_items = sum(
        isinstance(child, Element) and child.tag == "li"
        for child in ordered_list.shown_children()
    )
    return _get_int_attribute(ordered_list, "start", n_items), -1


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
    )


@dataclass
class _Cell:
    lines: list[str]
    first_column: int
    end_column: int
    right_aligned: bool


@dataclass
class _Table:
    rows: list[list[_Cell]] = field(default_factory=lambda: [[]])
    # (first column, end column, last row) for each cell with rowspan > 1.
    tall_cells: list[tuple[int, int, int]] = field(default_factory=list)

    def start_row(self) -> None:
        """Begin a new row."""
        self.rows.append([])
        self.tall_cells = sorted(
            cell for cell in self.tall_cells if cell[2] >= len(self.rows)
        )

    def add(self, element: Element, text: str) -> None:
        """Append a cell to the current row, skipping columns occupied by a rowspan from an earlier row."""
        row = self.rows[-1]
        start = row[-1].end_column if row else 0
        for span_start, span_end, _ in self.tall_cells:
            if span_start <= start < span_end:
                start = span_end
        end = start + max(_get_int_attribute(element, "colspan", 1), 1)
        if (rowspan := _get_int_attribute(element, "rowspan", 1)) > 1:
            self.tall_cells.append((start, end, len(self.rows) + rowspan - 1))
        row.append(
            _Cell(
                text.split("\n"),
                start,
                end,
                element.attributes.get("align", "").lower() == "right",
            )
        )

    def _edges(self) -> dict[int, int]:
        """Return the horizontal offset of each column boundary where a cell starts or ends."""
        cells_by_end: dict[int, list[_Cell]] = {}
        for cell in (cell for row in self.rows for cell in row):
            cells_by_end.setdefault(cell.first_column, [])
            cells_by_end.setdefault(cell.end_column, []).append(cell)
        offsets, offset = {}, 0
        for column in sorted(cells_by_end):
            for cell in cells_by_end[column]:
                if width := max(map(_display_width, cell.lines)):
                    offset = max(
                        offset, offsets[cell.first_column] + width + COLUMN_GAP
                    )
            offsets[column] = offset
        return offsets

    def lines(self) -> Iterator[str]:
        """Yield the lines of each non-empty row, with cells aligned in columns."""
        offsets = self._edges()
        for row in self.rows:
            height = max(
                (len(cell.lines) for cell in row if any(cell.lines)), default=0
            )
            parts = [[] for _ in range(height)]
            widths = [0] * height
            for cell in row:
                for i, text in ((i, text) for i, text in enumerate(cell.lines) if text):
                    start = offsets[cell.first_column]
                    if cell.right_aligned:
                        start = max(
                            start,
                            offsets[cell.end_column]
                            - COLUMN_GAP
                            - _display_width(text),
                        )
                    padding = max(start - widths[i], COLUMN_GAP if parts[i] else 0)
                    parts[i].append(" " * padding + text)
                    widths[i] += padding + _display_width(text)
            yield from map("".join, parts)


class _Layout:
    """Lays out a tree in one traversal. Each table cell is buffered separately and positioned when the table closes.

    Captions are written to the enclosing text flow, so they appear before the table.
    """

    def __init__(self) -> None:
        self._flows = [_TextFlow()]
        self._tables: list[_Table] = []
        # (next item number, step) for each open list, or None for unordered lists.
        self._counters: list[tuple[int, int] | None] = [None]
        self._preformatted = 0

    def render(self, root: Element) -> str:
        """Render the tree as plain text."""
        for node, entering in root.walk():
            if isinstance(node, Element):
                (self._begin if entering else self._end)(node)
            elif self._preformatted:
                self._flows[-1].write_lines(node.split("\n"))
            else:
                self._flows[-1].write_collapsed(node)
        return "".join(self._flows[0].parts).replace("\N{NO-BREAK SPACE}", " ")

    def _separate(self, element: Element) -> None:
        """Queue a line break for a block, or a blank line for a paragraph outside lists and table cells."""
        tag, display = element.tag, element.display
        if display in _BLOCK_DISPLAYS or (
            tag in _LINE_BREAK_TAGS and display not in _INLINE_DISPLAYS
        ):
            is_compact = len(self._counters) > 1 or len(self._flows) > 1
            flow = self._flows[-1]
            flow.block_breaks = max(
                flow.block_breaks, 2 if tag in _PARAGRAPH_TAGS and not is_compact else 1
            )

    def _marker(self, item: Element) -> str:
        if self._counters[-1] is None:
            return "- "
        default_number, step = self._counters[-1]
        number = _get_int_attribute(item, "value", default_number)
        self._counters[-1] = number + step, step
        return f"{number}. "

    def _begin(self, element: Element) -> None:
        tag, flow = element.tag, self._flows[-1]
        self._separate(element)
        self._preformatted += tag in _PREFORMATTED_TAGS
        if tag == "br":
            flow.line_breaks += 1
        elif tag in LIST_TAGS:
            self._counters.append(_get_list_numbering(element) if tag == "ol" else None)
        elif tag == "li":
            flow.marker = self._marker(element)
            flow.indents.append(flow.indents[-1] + len(flow.marker))
        elif tag in _INDENTED_TAGS:
            flow.indents.append(flow.indents[-1] + 2)
        elif tag == "table":
            self._tables.append(_Table())
        elif tag == "tr":
            self._tables[-1].start_row()
        elif tag in CELL_TAGS:
            self._flows.append(_TextFlow())

    def _end(self, element: Element) -> None:
        tag, flow = element.tag, self._flows[-1]
        self._preformatted -= tag in _PREFORMATTED_TAGS
        if tag in LIST_TAGS:
            self._counters.pop()
        elif tag in _INDENTED_TAGS:
            flow.indents.pop()
            flow.marker = ""
        elif tag == "table":
            flow.write_lines(list(self._tables.pop().lines()))
        elif tag in CELL_TAGS:
            self._tables[-1].add(element, "".join(self._flows.pop().parts))
        self._separate(element)


def render_page(page: str) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    root, title = build_tree(page)
    return title, _Layout().render(root)


def _render_pages(pages: list[bytes]) -> Columns:
    titles, texts = zip(*(render_page(page.decode()) for page in pages), strict=True)
    return {"title": titles, "text": texts}


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``title`` and visible ``text`` for each ``(page_id, url, html)`` row.

    Paragraphs are separated by a blank line and other blocks by a line break. List items get a marker and an indent,
    table cells are padded into columns, and preformatted text keeps its whitespace. Menus and footers are retained
    because they are visible. Scripts, templates, closed dialogs and details, and content hidden by a ``hidden``
    attribute or inline style are excluded. Stylesheets are not applied.

    Markup may be malformed, truncated or arbitrarily nested, and the same layout rules apply at any depth or width.
    A null or empty page has a null title and empty text. Rows are rendered independently, including duplicates and
    rows with null IDs. Empty input returns no rows, and extra columns are ignored.
    """
    rendered = apply_text_udf("html", _render_pages, "title string, text string").alias(
        "rendered"
    )
    return pages.select("page_id", "url", rendered).select(
        "page_id", "url", "rendered.*"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = spark.read.parquet(f"{input_dir}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
