"""Main text of web pages by scoring the containers of their paragraphs.

Every paragraph earns points for its length and its commas, less the share of
it that is link text. It passes them to its parent and, halved at each step, to
the ancestors above. The container with most points holds the article, or a
part of it if an article or main element surrounds it, which is then kept whole
but for lists of links. Siblings that score or read like a part are kept too.
Menus, forms, adverts, notices and comments never take part.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.text import in_small_batches

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)>",
                 re.DOTALL)
RAW_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
           for name in ("script", "style", "textarea", "noscript", "template", "iframe", "title", "xmp")}
#: Elements within a line whose content isn't text to read. They don't end the paragraph around them.
SKIPPED_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("svg", "canvas", "object", "audio", "video", "button", "select")}
#: A whole attribute, so that nothing within a value counts as a name.
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are never part of an article.
DROPPED = {"head", "nav", "footer", "aside", "dialog", "menu"}
#: What a class, id or role says of an element that isn't part of an article.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|"
    r"notice|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|"
    r"comments?|disqus|respond|reply|replies|discussion|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|"
    r"footer|foot|masthead|toolbar|pagination|pager|search|skip|complementary|contentinfo|alert|form)(?:$|[\s_-])",
    re.IGNORECASE)
#: Those of them that stand for what readers write, which can be longer than the article. "has-comments" tells of a wrapper.
DISCUSSION = re.compile(r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:comments?|disqus|respond|reply|replies|discussion)"
                        r"(?:$|[\s_-])(?!(?:open|closed|enabled|disabled)\b)", re.IGNORECASE)
#: An open element of the key ends where one of these begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: An implied end never reaches beyond these.
SCOPES = {"ul", "ol", "table", "dl", "blockquote", "article", "section", "main", "div", "body", "html"}


class Node:
    __slots__ = ("name", "parent", "dropped", "unwanted", "discussion", "score", "blocks")

    def __init__(self, name: str, parent: Node | None, attributes: str = ""):
        self.name, self.parent = name, parent
        self.dropped = name in DROPPED or bool(parent and parent.dropped)
        # A form can hold the whole page, and a header the title of an article.
        self.unwanted = name == "form" or (name == "header" and not any(up.name in ("article", "main") for up in (parent.upwards() if parent else ())))
        self.discussion = False
        self.score = 0.0
        self.blocks: list[int] = []
        for key, value in ATTRIBUTE.findall(attributes) if attributes else ():
            key, value = key.lower(), value.strip("\"'")
            if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
                self.dropped = True
            if key in ("class", "id", "role") and name not in ("html", "body", "article", "main") and UNWANTED.search(value):
                self.unwanted = True
                self.discussion |= bool(DISCUSSION.search(value))

    def upwards(self) -> Iterator[Node]:
        """The element and those around it."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_blocks(source: str) -> list[tuple[str, int, Node]]:
    """The page's text blocks in order: text, length of the link text in it, and the element that holds it."""
    root = Node("html", None)
    node, blocks, parts, linked, links = root, [], [], 0, 0
    inline: list[str] = []

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and not node.dropped:
                blocks.append((text, min(linked, len(text)), node))
            parts.clear()
        linked = 0

    at, end = 0, len(source)
    while at < end:
        tag = TAG.search(source, at)
        text = source[at:tag.start() if tag else end]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        if tag[1] is not None:
            parts.append(html.escape(tag[1], quote=False))
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        if not closing and name in RAW_END:
            stop = RAW_END[name].search(source, at)
            at = stop.end() if stop else end
        elif not closing and name in SKIPPED_END:
            stop = SKIPPED_END[name].search(source, at)
            at = stop.end() if stop and not tag[4].rstrip().endswith("/") else at
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        elif name in BLOCKS or name in DROPPED:
            flush()
            if closing:
                up = node
                while up.parent and up.name != name:
                    up = up.parent
                if up.parent:
                    node = up.parent
                links = 0
            elif name not in VOID:
                up = node
                while up.parent and up.name not in SCOPES:
                    if name in CLOSED_BY.get(up.name, ()):
                        node = up.parent
                    up = up.parent
                if up.name in SCOPES and name in CLOSED_BY.get(up.name, ()) and up.parent:
                    node = up.parent
                node = Node(name, node, tag[4])
    flush()
    return blocks


def paragraph_points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text)) if len(text) >= 25 else 0.0


def without_unwanted(blocks: list[tuple[str, int, Node]]) -> list[tuple[str, int, Node]]:
    """The blocks outside forms, site headers and elements whose class, id or role names something else than an article.

    Such a word can also stand on a wrapper around the article. So an element
    stays if it holds main, the page's largest article or most of its points;
    the last doesn't help an element beside a main or article, since an advert
    can be longer than a short article. What readers write doesn't count for
    any of this, unless the page has no other text than links.
    """
    around = [[node for node in holder.upwards() if node.unwanted] for _, _, holder in blocks]
    if not any(around):
        return blocks
    said = [any(node.discussion for node in nodes) for nodes in around]
    if all(by_readers or 2 * linked >= len(text) for (text, linked, _), by_readers in zip(blocks, said)):
        said = [False] * len(blocks)
    total, points = 0.0, defaultdict(float)
    for (text, linked, holder), by_readers in zip(blocks, said):
        if not by_readers:
            # Short texts have no points, but tell which article is the largest.
            worth = paragraph_points(text, linked) + len(text) / 1e6
            total += worth
            for node in holder.upwards():
                points[node] += worth
    largest = max((node for node in points if node.name == "article"), key=points.get, default=None)
    known = [node for node in points if node is largest or node.name == "main"]
    stay = {node for node in points if 2 * points[node] > total and (not known or any(up in known for up in node.upwards()))}
    for node in known:
        stay.update(node.upwards())
    return [block for block, nodes in zip(blocks, around) if stay.issuperset(nodes)]


def main_text(source: str | None) -> str:
    """The article's blocks joined by line feeds; empty if the page has no text."""
    blocks = without_unwanted(parse_blocks(source or ""))
    if not blocks:
        return ""
    nodes: dict[int, Node] = {}
    for k, (text, linked, holder) in enumerate(blocks):
        points = paragraph_points(text, linked)
        # Bare text of a container is a paragraph of that container.
        up = holder.parent if holder.name in {"p", "pre", "td", "li"} | HEADINGS else holder
        share = 1.0
        while up:
            up.score += points * share
            nodes[id(up)] = up
            share /= 2
            up = up.parent
        up = holder
        while up:
            up.blocks.append(k)
            nodes[id(up)] = up
            up = up.parent
    total_length = lambda n: sum(len(blocks[k][0]) for k in n.blocks)
    density_of = lambda n: sum(blocks[k][1] for k in n.blocks) / max(1, total_length(n))
    best = max(nodes.values(), key=lambda n: (n.score * (1 - density_of(n)), -n.blocks[0]))
    if best.score == 0:
        return "\n".join(text for text, linked, _ in blocks if 2 * linked < len(text))
    kept = set(best.blocks)
    around = [node for node in best.upwards() if node.name == "article"] or [node for node in best.upwards() if node.name == "main"]
    whole = around[-1] if around else best
    kept.update(k for k in whole.blocks if 2 * blocks[k][1] < len(blocks[k][0]) or blocks[k][2].name in {"p"} | HEADINGS)
    for part in {best, whole}:
        for sibling in nodes.values():
            if sibling.parent is part.parent and sibling is not part and part.parent is not None:
                dense = density_of(sibling)
                if (sibling.score * (1 - dense) >= max(10.0, best.score / 5)
                        or (sibling.name == "p" and total_length(sibling) > 80 and dense < 0.25)
                        or (sibling.name == "h1" and dense == 0 and sibling.blocks[-1] < part.blocks[0])):
                    kept.update(sibling.blocks)
    return "\n".join(blocks[k][0] for k in sorted(kept))


def text_of(source: Column) -> Column:
    """The main text of an HTML column; NULL gives an empty text."""
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array((main_text(p.as_py()) for p in pages), pa.string(), size=len(pages))

    return F.arrow_udf(extract, "string")(source)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of column html in column text, and its length in code points in n_chars.

    Columns of ``pages`` with those names are replaced. Every row is returned,
    repeated ones too; an empty table gives an empty result.
    """
    return in_small_batches(pages).withColumn("text", text_of(F.col("html"))).withColumn("n_chars", F.length("text").cast("bigint"))
