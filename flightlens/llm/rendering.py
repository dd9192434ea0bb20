"""Text of web pages as a reader sees it.

A small tree builder closes elements that HTML lets authors leave open, and visibility
rules drop what browsers do not show. All other text is written out: blocks on lines of
their own, paragraphs apart, list items marked, and table cells aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]{0,99})|<[!?][^>]*(?:>|$)|[^<]+|<", re.S)
#: What can end a tag, or begin a value in which its end cannot stand.
TAG_SIGN = re.compile("[>\"']")
#: Elements without content, elements whose content is no markup, and elements never shown.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
HIDDEN = frozenset("head script style title noscript iframe template datalist object".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tr ul""".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Elements that can stand in a head; text and any other element end it.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: What a start tag closes if it is open, up to the elements that stop the search.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}
#: Parts of a table, each with the parts that stay open around it when it starts.
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
PARTS = {"td": SECTIONS | {"tr"}, "th": SECTIONS | {"tr"}, "tr": SECTIONS, **dict.fromkeys((*SECTIONS, "caption", "colgroup"), frozenset())}
STOPS = {"button", "td", "th", "table", "div", "section", "article", "li", "body"}
#: An attribute's name, and its value in double, single or no quotes.
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")


#: Marks, of the private-use characters, where a block and a paragraph begin or end.
BLOCK, PARAGRAPH = "\ue000", "\ue001"
EDGES = re.compile(f" *[{BLOCK}{PARAGRAPH}][ {BLOCK}{PARAGRAPH}]*")


class Node:
    """An element with its children: texts and elements in order."""

    __slots__ = ("name", "seen", "children")

    def __init__(self, name: str, seen: bool = True):
        self.name, self.seen, self.children = name, seen, []


def shown(attributes: str) -> bool:
    """Whether browsers show an element with these attributes: a ``display`` style overrides ``hidden``."""
    low = attributes.lower()
    if "hidden" not in low and "style" not in low:
        return True
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(low):
        values.setdefault(name, html.unescape("".join(value)))
    style = {"display": "none"} if "hidden" in values else {}
    for declared in re.sub(r"/\*.*?\*/", "", values.get("style", ""), flags=re.S).split(";"):
        name, _, value = declared.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    return style.get("display") != "none" and style.get("visibility") not in ("hidden", "collapse")


class TagEnds:
    """Finds where tags end. Each stretch of a page is searched once, however many tags are left open."""

    def __init__(self, page: str):
        self.page, self.sign, self.open = page, -1, set()

    def find(self, at: int) -> int:
        """The place of the ``>`` that ends the tag whose name ends at ``at``, or -1."""
        passed = []
        while True:
            if self.sign < at or passed:
                match = TAG_SIGN.search(self.page, at)
                place = match.start() if match else len(self.page)
                if not passed:
                    self.sign = place
            else:
                place = self.sign
            if self.page[place:place + 1] == ">":
                return place
            passed.append(place)
            close = -1 if place in self.open or place == len(self.page) else self.page.find(self.page[place], place + 1)
            if close < 0:
                self.open.update(passed)
                return -1
            at = close + 1


def parse(page: str) -> Node:
    """The tree of a page."""
    root, ends = Node("#"), TagEnds(page)
    path, at = [root], 0
    while at < len(page):
        match = PIECE.match(page, at)
        at = match.end()
        name, text = (match[2] or "").lower(), match[0]
        if name:
            end = ends.find(at)
            if end < 0:
                # A tag without an end is text.
                name, text, at = "", "<", match.start() + 1
            else:
                attributes, at = page[at:end], end + 1
        if not name:
            if not text.startswith(("<!", "<?")):
                if path[-1].name == "head" and text.strip():
                    path.pop()
                path[-1].children.append(html.unescape(text))
            continue
        if match[1]:
            # An end tag within a cell does not close what is around the table.
            stops = () if name == "table" else ("table",) if name in PARTS else ("table", "td", "th", "caption")
            for i in range(len(path) - 1, 0, -1):
                if path[i].name == name:
                    del path[i:]
                    break
                if path[i].name in stops:
                    break
            continue
        if path[-1].name == "head" and name not in HEAD:
            path.pop()
        table = next((i for i in range(len(path) - 1, 0, -1) if path[i].name == "table"), 0) if name in PARTS else 0
        if table:
            end = table + 1
            while end < len(path) and path[end].name in PARTS[name]:
                end += 1
            del path[end:]
            if name in ("td", "th") and path[-1].name != "tr":
                row = Node("tr")
                path[-1].children.append(row)
                path.append(row)
        closed, stops = CLOSES.get(name, ({"p"}, STOPS) if name in BLOCKS else (set(), set()))
        for i in range(len(path) - 1, 0, -1):
            if path[i].name in stops:
                break
            if path[i].name in closed:
                del path[i:]
                if name in ("li", "p") or name not in CLOSES:
                    break
        node = Node(name, name not in HIDDEN and shown(attributes))
        path[-1].children.append(node)
        if name in RAW:
            end = re.compile(f"</{name}\\s*>", re.I).search(page, at)
            content = page[at:end.start() if end else len(page)]
            node.children.append(html.unescape(content) if name == "textarea" else content)
            at = end.end() if end else len(page)
        elif name not in VOID:
            path.append(node)
    return root


def _table(node: Node) -> list[str]:
    """Text outside the cells, which browsers show above a table, then its captions and its rows."""
    rows, captions, loose, waiting = [], Node("#"), Node("#"), list(reversed(node.children))
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            loose.children += [item] if item.strip() else []
        elif item.name == "caption":
            captions.children += [BLOCK, item, BLOCK]
        elif item.name == "tr" and item.seen:
            is_cell = [isinstance(c, Node) and c.name in ("td", "th") for c in item.children]
            rows.append([render(c).replace("\n", " ") for c, cell in zip(item.children, is_cell) if cell and c.seen])
            waiting += [c for c, cell in zip(item.children, is_cell) if not cell][::-1]
        elif item.name in SECTIONS and item.seen:
            waiting += reversed(item.children)
        elif item.name not in PARTS:
            loose.children.append(item)
    width = [max((len(r[i]) for r in rows if i < len(r)), default=0) for i in range(max(map(len, rows), default=0))]
    lines = ("  ".join(c.ljust(w) for c, w in zip(r, width)).rstrip() for r in rows if r)
    return [render(loose), PARAGRAPH, render(captions), BLOCK, "\n".join(lines)]


def _first_block(item: Node) -> Node:
    """Where a list item's text begins: in the item, or in a block such as a paragraph that it begins with."""
    while True:
        first = next((c for c in item.children if isinstance(c, Node) or c.strip()), None)
        if not isinstance(first, Node) or not first.seen or first.name not in BLOCKS - {"ul", "ol", "dl", "table", "hr"}:
            return item
        item = first


def render(root: Node) -> str:
    """The visible text below a node."""
    out: list[str] = []
    # Entries are texts to write, or nodes with the numbering of their list; no recursion, as pages nest deeply.
    waiting: list = [(c, None) for c in reversed(root.children)]
    while waiting:
        item, plain = waiting.pop()
        if isinstance(item, str):
            out.append(item if plain else re.sub(r"\s+", " ", item))
        elif not item.seen:
            continue
        elif item.name == "br":
            out.append("\n")
        elif item.name == "table":
            out += [PARAGRAPH, *_table(item), PARAGRAPH]
        else:
            edge = PARAGRAPH if item.name in SPACED else BLOCK if item.name in BLOCKS else ""
            children = [(c, plain or item.name == "pre") for c in item.children]
            if item.name in ("ul", "ol"):
                number, marked = 0, []
                for child, flag in children:
                    if isinstance(child, Node) and child.name == "li" and child.seen:
                        number += 1
                        _first_block(child).children.insert(0, f"{number}. " if item.name == "ol" else "- ")
                    marked.append((child, flag))
                children = marked
            waiting += [(edge, True), *reversed(children), (edge, True)]
    return EDGES.sub(lambda m: "\n\n" if PARAGRAPH in m[0] else "\n", "".join(out)).strip()


def page_text(pages: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """The key and visible ``text`` of every page; null and empty pages have empty text.

    Pages of any length are read whole, and broken markup takes no longer than other text. Every
    row gives one row, repeated or not; an empty table gives none.
    """
    schema = StructType([pages.schema[key]]).add("text", "string")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(parse(p)) if p else "" for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return pages.select(key, page).mapInArrow(draw, schema)
