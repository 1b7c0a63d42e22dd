"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and commas and passes them to its ancestors, half
as many to each further one.  An element's score is discounted by its link density.  Menus,
footers, adverts and the like are dropped by element and by name before scoring.  The best
container then gives the text: its article or main element if it has one, with other such elements
that continue it, else the container and all beside it and its ancestors that is not mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from sheaf.llm.text_arrays import slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never part of an article.
DROPPED = frozenset(
    "script style noscript template title nav footer aside button select textarea iframe svg canvas object dialog menu".split()
)
BLOCKS = frozenset(
    "html body main article section div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address hr details summary fieldset form".split()
)
STRUCTURE = BLOCKS | DROPPED
#: Their opening tags end an open paragraph.
AFTER_PARAGRAPH = BLOCKS | {"nav", "footer", "aside", "dialog", "menu"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th".split())
#: An opening tag ends open elements of these kinds: items end at the next item, cells at the next cell or row.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "caption"}, "th": {"td", "th", "caption"},
    "tr": {"tr", "td", "th", "caption"}, **dict.fromkeys(("thead", "tbody", "tfoot"), TABLE_PARTS), **dict.fromkeys(HEADINGS, HEADINGS),
}
SIDE_WORD = (
    "ads?|advert[a-z0-9]*|banner|sponsor[a-z0-9]*|promo[a-z0-9]*|nav[a-z0-9]*|menu|breadcrumbs?|sidebar|side|aside|footer|masthead|header|"
    "cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|signup|share|sharing|social|related|recommend[a-z0-9]*|"
    "toolbar|pagination|search|login|complementary|contentinfo"
)
TALK_WORD = "comments?|commentlist|disqus|replies|respond"
#: Words that say where a named part lies or what shape it has, not what is in it.
PLACE_WORD = "site|user|global|top|bottom|left|right"
SHAPE_WORD = "bar|box|block|slot|area|unit|container|wrapper|widget|section|list|links|buttons|form|posts|articles|items"
#: Classes, ids or roles, whole or joined by hyphens, that mark an element as not belonging to the article.
SIDE_NAME = re.compile(
    rf"(?<!\S)(?:(?:{PLACE_WORD}|{SIDE_WORD})[-_]+)*(?:{SIDE_WORD}|(?P<talk>{TALK_WORD}))"
    rf"(?:[-_]+(?:{SHAPE_WORD}|{SIDE_WORD}|{TALK_WORD}))*(?!\S)",
    re.I,
)
#: Elements that such a name does not take out of an article.
NAMED_FREELY = HEADINGS | {"article", "main", "thead", "tr", "th"}
SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "parent", "dropped", "parts", "score", "points", "total", "linked", "size")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.score = tag, parent, dropped, 0.0
        self.parts: list[Element | str] = []


class TreeBuilder(HTMLParser):
    """Elements and text of a page.

    Dropped elements open and end like all others, so one without an end tag takes nothing after
    it along, but they and their text are in no element's ``parts``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.sides: list[tuple[Element, bool, str]] = []  # whether readers' comments, and the id if only that names it

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            if tag == "body":
                self.end_dropped()
            return
        if tag in AFTER_PARAGRAPH:
            self.close_open({"p"})
        if tag in ENDS:
            self.close_open(ENDS[tag])
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        element = Element(tag, self.at, self.at.dropped or hidden or tag in DROPPED)
        if not element.dropped:
            if tag == "br":
                self.at.parts.append(" ")
            self.at.parts.append(element)
            own_id = next((v for k, v in attrs if k == "id" and v), "")
            name = SIDE_NAME.search(" ".join(v for k, v in attrs if k in ("class", "role") and v))
            by_id = None if name else SIDE_NAME.fullmatch(own_id)
            talk = bool((name or by_id) and (name or by_id)["talk"])
            if tag == "form" or tag == "header" and not _inside_article(element):
                self.sides.append((element, talk, ""))
            elif (name or by_id) and (tag not in NAMED_FREELY or tag == "article" and talk):
                self.sides.append((element, talk, own_id if by_id else ""))
        if tag not in VOID:
            self.at = element

    def end_dropped(self) -> None:
        while self.at.dropped and self.at.parent:
            self.at = self.at.parent

    def close_open(self, tags: Set[str]) -> None:
        """End the open elements of ``tags`` unless a container stands between."""
        through = tags | {"div", "p", "address"} if tags & {"li", "dd"} else tags
        node, last = self.at, None
        while node.parent and (node.tag in through or node.tag not in STRUCTURE or tags <= TABLE_PARTS and node.tag != "table"):
            if node.tag in tags:
                last = node
            node = node.parent
        if last:
            self.at = last.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "head":
            self.end_dropped()
        same = HEADINGS if tag in HEADINGS else {tag}
        node = self.at
        while node.parent and node.tag not in same:
            if tag not in STRUCTURE and node.tag in STRUCTURE:
                return
            if not node.dropped and (node.tag == "table" or node.tag in TABLE_PARTS and tag not in TABLE_PARTS and tag != "table"):
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.parts.append(data)


def _measure(root: Element) -> list[Element]:
    """All elements in page order, with ``points`` of paragraphs, ``total`` and ``linked`` characters and ``size`` of each subtree."""
    found, stack = [], [(root, False)]
    while stack:
        node, link = stack.pop()
        link = link or node.tag == "a"
        found.append(node)
        node.total = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.linked = node.total * link
        node.points, node.size = _points(node), 1
        stack.extend((p, link) for p in reversed(node.parts) if isinstance(p, Element))
    for node in reversed(found[1:]):
        up = node.parent
        up.total, up.linked = up.total + node.total, up.linked + node.linked
        up.points, up.size = up.points + node.points, up.size + node.size
    return found


def _points(node: Element) -> float:
    """Points of the text that lies in ``node`` and in no block below it."""
    own = "".join(_inline(node)) if node.tag in BLOCKS else ""
    return 1 + own.count(",") + min(len(own) / 100, 3) if own.strip() else 0


def _drop_sides(builder: TreeBuilder) -> None:
    """Take out forms, page headers and elements named as menus, adverts and the like, but not what such a name does not describe.

    That is a section whose id is its heading, a header that stands among the paragraphs of a
    container, and an element with most of the page's points unless an article stands elsewhere.  Comments may outweigh the article, so they stay only
    if they hold the page's main heading.
    """
    found = _measure(builder.root)
    place = {id(node): i for i, node in enumerate(found)}
    articles = [i for i, node in enumerate(found) if node.tag in ("article", "main") and node.points]
    for element, talk, own_id in builder.sides:
        first = place[id(element)]
        end = first + element.size
        if element.tag == "header" and element.parent.parent and any(isinstance(p, Element) and p.tag == "p" for p in element.parent.parts):
            continue
        if own_id and not talk and element.linked <= 0.3 * element.total:
            heading = next((n for n in found[first:end] if n.tag in HEADINGS), None)
            if heading and re.sub(r"\W", "", "".join(_inline(heading))).lower() == own_id.lower():
                continue
        if element.points > builder.root.points / 2:
            if talk:
                kept = any(n.tag == "h1" for n in found[first:end])
            else:
                kept = all(first < i < end or i < first < i + found[i].size for i in articles)
            if kept:
                continue
        element.dropped = True
    for node in found:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.dropped]


def blocks_of(element: Element) -> Iterator[str]:
    """Text of each block under ``element`` in page order, white space made single."""
    open_text: list[str] = []
    stack: list[Element | str | None] = [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            open_text.append(part)
            continue
        if part is None or part.tag in BLOCKS:  # None: a block ends
            text = SPACE.sub(" ", "".join(open_text)).strip()
            open_text = []
            if text:
                yield text
        if part is not None:
            if part.tag in BLOCKS:
                stack.append(None)
            stack.extend(reversed(part.parts))
    text = SPACE.sub(" ", "".join(open_text)).strip()
    if text:
        yield text


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by blank lines, empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    if builder.sides:
        _drop_sides(builder)
    scored: dict[int, Element] = {}
    for node in _measure(builder.root):
        points = _points(node)
        if not points:
            continue
        holder = node.parent if node.tag not in ("div", "section", "article", "main", "td") and node.parent else node
        while holder:
            holder.score += points
            scored[id(holder)] = holder
            holder, points = holder.parent, points / 2
    if not scored:
        return ""
    for node in scored.values():
        node.score *= 1 - node.linked / max(node.total, 1)
    best = max(scored.values(), key=lambda e: e.score)
    while best.parent and best.parent.parent and best.tag not in ("article", "main") and _inside_article(best):
        best = best.parent
    if best.tag in ("article", "main"):
        parts = [n for n in _measure(builder.root) if n is best or n.tag in ("article", "main") and _continues(n)]
        return "\n\n".join(block for part in parts for block in blocks_of(part))
    if best.parent is None:
        return "\n\n".join(blocks_of(_without_link_lists(best, None, best)))
    whole = best
    while best.parent:  # an article may be dealt over containers at any height
        whole, best = _without_link_lists(best.parent, best, whole), best.parent
    return "\n\n".join(blocks_of(whole))


def _continues(node: Element) -> bool:
    """Whether an article element holds a further part of the page's article, not a teaser whose heading or text is a link."""
    if _inside_article(node) or node.linked > 0.5 * node.total:
        return False
    stack = [node]
    while stack:
        part = stack.pop()
        if part.tag in HEADINGS and part.linked > 0.5 * part.total:
            return False
        stack.extend(p for p in part.parts if isinstance(p, Element))
    return True


def _without_link_lists(node: Element, inner: Element | None, instead: Element) -> Element:
    """``node`` with ``instead`` in the place of its part ``inner``, and without parts that are mostly links.

    Text and inline elements side by side count as one part, which stays if it has a word outside
    links; paragraphs and headings always stay.
    """
    out = Element(node.tag, None)
    for is_block, run in groupby(node.parts, lambda p: isinstance(p, Element) and (p is inner or p.tag in BLOCKS)):
        if is_block:
            for part in run:
                if part is inner:
                    out.parts.append(instead)
                elif part.tag == "p" or part.tag in HEADINGS or part.linked <= 0.5 * part.total:
                    out.parts.append(part)
            continue
        parts = list(run)
        if any(re.search(r"\w", text) for text in _unlinked(parts)):
            out.parts.extend(parts)
    return out


def _unlinked(parts: list[Element | str]) -> Iterator[str]:
    stack = list(parts)
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        elif part.tag != "a":
            stack.extend(part.parts)


def _inline(node: Element) -> Iterator[str]:
    """Text of ``node`` that lies in no block below it."""
    stack: list[Element | str] = list(reversed(node.parts))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        elif part.tag not in BLOCKS:
            stack.extend(reversed(part.parts))


def _inside_article(node: Element) -> bool:
    up = node.parent
    while up:
        if up.tag in ("article", "main"):
            return True
        up = up.parent
    return False


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (from its whole ``html``).

    A null or empty page, and one without an article, gives an empty text; repeated rows keep
    a row each; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(h or "") for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
