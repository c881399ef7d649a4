"""Extracts the main text of web pages by the text-to-tag ratios of their tag paths.

A page is a list of text nodes, each with the path of tags from the root. Per path the text length and the
punctuation of its nodes are added up; the content of a page shares few paths, which carry long, punctuated text.
Both ratios are smoothed over the paths in page order, fused by their product and compared with the mean of the page.
No selected text is left out: the result is every article or main element that holds some, and the innermost block
around all that stands outside of these, so short paragraphs and headings between stay. A title or lead paragraph beside
that block belongs to it. Menus, forms and other elements that hold no article text never count. Parts whose class, id or
role names a notice, advert, menu or the like do not count outside of the article. Inside it, comments, notices, adverts and
sidebars never count either. Other named parts do if a block of their text passes the ratios, since a section on social
impact may be named like a row of share buttons. Lists of links do not count where no path of theirs passes.

Rows: a null, empty or text-free page gives an empty text. Repeated rows give repeated results. Other columns are
ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
_HIDDEN = frozenset("script style template noscript svg math iframe object canvas audio video head title".split())
#: Elements that hold no article text.
_ASIDE = frozenset("nav header footer aside form button select option textarea dialog menu fieldset label".split())
#: Elements that stand inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Words in class, id or role of parts that are not the article.
_ASIDE_NAME = re.compile(
    r"(?:^|(?<=[\s_-]))(ads?|advert\w*|adslot|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
    r"nav\w*|menu|breadcrumbs?|sidebar|widget|footer|masthead|topbar|toolbar|header|share|sharing|social|subscribe|newsletter|"
    r"signup|login|related|recommend\w*|comments?|disqus|replies|respond|pagination|pager|search|complementary|contentinfo|"
    r"navigation|hidden)(?=$|[\s_-])",
    re.I,
)
#: Names of parts that are never text of an article, wherever they stand.
_BESIDE_NAME = re.compile(
    r"(?:^|(?<=[\s_-]))(ads?|advert\w*|adslot|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|sidebar|"
    r"subscribe|newsletter|signup|login|comments?|disqus|replies|respond|pagination|pager|breadcrumbs?)(?=$|[\s_-])",
    re.I,
)
#: Names that tell how a part is laid out, such as that it has a sidebar beside it.
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|without|hide)[_-][\w-]+|\b[a-z]+[_-](?:left|right|none|open|closed|enabled|disabled)\b", re.I)
#: Start tags that end an open element of these kinds.
_CLOSES = {
    **dict.fromkeys("p div h1 h2 h3 h4 h5 h6 ul ol dl table section article header footer nav aside form pre blockquote hr "
                    "address figure main details fieldset".split(), ("p",)),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",),
}
#: A start tag looks for these no further than the nearest of these elements.
_SCOPE = frozenset("ul ol dl table tbody thead tfoot select div section article main body".split())
#: Elements are nested no deeper than this; those further in stand beside each other, as browsers have it.
_DEEPEST = 512
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*(?:>|\Z)"
    r"|(?P<open>)<(?=/?[a-zA-Z])",
    re.S | re.I,
)
#: The same for the rest of a page after a quotation mark without its partner: there, tags end at the next bracket.
_PLAIN_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN_STATE = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_TITLE_NAME = re.compile(r"\b(?:article|post|entry|story)[_-]header\b", re.I)
_HIDDEN_CLASS = re.compile(r"\bclass\s*=\s*(?:\"(?:[^\"]*\s)?hidden[\s\"]|'(?:[^']*\s)?hidden[\s']|hidden(?:\s|$))", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | {"p", "blockquote"}
_ARTICLE = frozenset(("article", "main"))
_LISTS = frozenset("ul ol div".split())
_PAGE = frozenset(("", "html", "body"))
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？؟،]")


class _Node:
    """An open element: its path, its block and whether its text can belong to the article.

    ``part`` is the innermost element around it, or itself, that is named like something beside an article.
    """

    __slots__ = ("article", "aside", "block", "depth", "linked", "parent", "part", "path", "tag")

    def __init__(self, tag: str, parent: _Node | None, aside: bool, paths: dict[tuple[int, str], int], named: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.depth = parent.depth + 1 if parent else 0
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.article = tag in _ARTICLE or bool(parent and parent.article)
        self.part = self if named else parent and parent.part
        self.path = paths.setdefault((parent.path if parent else -1, tag), len(paths))  # equal paths have equal numbers
        self.block = parent.block if parent and tag in _INLINE else self


def _names(tag: str, attributes: str) -> str:
    """Class, role and id of an element; ids of sections are anchors."""
    return " ".join("".join(values) for name, *values in _NAMES.findall(attributes) if tag != "section" or name.lower() != "id")


def _is_beside(tag: str, attributes: str) -> bool:
    """Whether a part is named like one that no article has."""
    return bool(_BESIDE_NAME.search(_LAYOUT_NAME.sub("", _names(tag, attributes))))


def _is_named_aside(tag: str, parent: _Node, attributes: str) -> bool:
    """Whether class, id or role name an element like a part beside the article. Ids of headings and sections are anchors."""
    if tag in _HEADINGS or parent.block.tag in _HEADINGS:
        return False
    names = _names(tag, attributes)
    if parent.article:
        return any(m[1].lower() != "header" for m in _ASIDE_NAME.finditer(names))
    return bool(_ASIDE_NAME.search(_TITLE_NAME.sub("", names)))


def _tokens(page: str) -> Iterator[re.Match]:
    """The tags, comments and raw elements of a page."""
    for match in _TOKEN.finditer(page):
        if match["open"] is not None:
            yield from _PLAIN_TOKEN.finditer(page, match.start())
            return
        yield match


def text_nodes(page: str) -> Iterator[tuple[str, _Node, int]]:
    """Each visible text node with its element and a number that grows at every block border."""
    paths: dict[tuple[int, str], int] = {}
    node, at, line = _Node("", None, False, paths), 0, 0
    for match in _tokens(page):
        if match.start() > at:
            yield html.unescape(page[at : match.start()]), node, line
        at, tag = match.end(), (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            line += 1
        if tag in _VOID:
            continue
        if match["end"]:
            open_node = node
            while open_node.parent and open_node.tag != tag:
                open_node = open_node.parent
            node = open_node.parent or node
            continue
        open_node, closes = node, _CLOSES.get(tag, ())
        while closes and open_node.parent and open_node.tag not in _SCOPE:
            if open_node.tag in closes:
                node = open_node.parent
            open_node = open_node.parent
        attributes = match["attributes"]
        # The header of an article has its title.
        aside = node.aside or tag in _HIDDEN or (tag in _ASIDE and not (tag == "header" and node.article))
        named = False
        if not aside and attributes and tag not in _PAGE and tag not in _ARTICLE:
            aside = bool(_HIDDEN_STATE.search(attributes) or _HIDDEN_CLASS.search(attributes))
            named = not aside and _is_named_aside(tag, node, attributes)
            aside = aside or (named and node.article and _is_beside(tag, attributes))
        node = _Node(tag, node if node.depth < _DEEPEST else node.parent, aside, paths, named)
    if at < len(page):
        yield html.unescape(page[at:]), node, line


def _around(node: _Node | None) -> Iterator[_Node]:
    """A node and all elements around it, from the inside."""
    while node:
        yield node
        node = node.parent


def _parts(node: _Node) -> Iterator[_Node]:
    """The named parts around a node."""
    part = node.part
    while part:
        yield part
        part = part.parent.part


def _kept_parts(nodes: list[tuple[str, _Node, int]], least: float) -> set[_Node]:
    """The named parts with a block of text, links aside, whose length and punctuation reach ``least``."""
    blocks: dict[tuple[_Node, int], list[int]] = defaultdict(lambda: [0, 1])
    for text, node, line in nodes:
        if node.part and not node.linked:
            for part in _parts(node):
                blocks[part, line][0] += len("".join(text.split()))
                blocks[part, line][1] += len(_PUNCTUATION.findall(text))
    return {part for (part, _), (length, marks) in blocks.items() if length * marks >= least}


def _link_lists(nodes: list[tuple[str, _Node, int]], telling: set[int]) -> set[_Node]:
    """The lists and divisions inside an article with three links or more, hardly any other text and no path that passes."""
    if sum(node.linked and node.article for _, node, _ in nodes) < 3:
        return set()
    sums: dict[_Node, list[int]] = defaultdict(lambda: [0, 0, 0])
    kept = set()
    for text, node, _ in nodes:
        if length := len("".join(text.split())) if node.article else 0:
            for around in _around(node):
                if around.tag in _LISTS:
                    if node.path in telling:
                        kept.add(around)
                    found = sums[around]
                    found[0] += 1 if node.linked else 0
                    found[1] += length if node.linked else 0
                    found[2] += length
    return {n for n, (links, length, total) in sums.items() if n not in kept and links >= 3 and 10 * length >= 9 * total}


def _content(selected: list[_Node]) -> tuple[set[_Node], set[_Node]]:
    """The elements that hold all ``selected`` text, and those around the one that is not marked as an article."""
    content, shared = set(), None
    for node in set(selected):
        if article := next((n for n in _around(node) if n.tag in _ARTICLE), None):
            content.add(article)
            continue
        holder = node.block if node.block.tag in _PAGE else node.block.parent
        around = dict.fromkeys(_around(holder))
        shared = list(around) if shared is None else [n for n in shared if n in around]
    if not shared:
        return content, set()
    return content | {shared[0]}, set(shared[1:])


def main_text(page: str | None) -> str:
    """The article of a page; white space inside a block becomes one space, blocks are joined by one space."""
    nodes = [(t, n, line) for t, n, line in text_nodes(page or "") if not n.aside]
    plain = [x for x in nodes if not x[1].part]
    if not any(text.strip() for text, _, _ in plain):
        plain = [x for x in nodes if x[1].article]
    paths: dict[int, list] = defaultdict(lambda: [0, 0, 0])
    for text, node, _ in plain:
        if words := len("".join(text.split())):
            ratio = paths[node.path]
            ratio[0] += 1
            ratio[1] += words
            ratio[2] += len(_PUNCTUATION.findall(text))
    if not paths:
        return ""
    ratios = [(length / n, (marks + 1) / n) for n, length, marks in paths.values()]
    smooth = [[sum(r[k] for r in ratios[max(0, i - 1) : i + 2]) / len(ratios[max(0, i - 1) : i + 2]) for k in (0, 1)] for i in range(len(ratios))]
    fused = {path: a * b for path, (a, b) in zip(paths, smooth, strict=True)}
    least = sum(fused.values()) / len(fused)
    passing = {path: paths[path] for path, ratio in fused.items() if ratio >= least}
    # Next to long texts, smoothing also lifts logos and links. Only what is text by itself decides where the article is.
    total = sum(length for _, length, _ in passing.values())
    linked = {node.path for _, node, _ in plain if node.linked}
    telling = {
        path for path, (n, length, marks) in passing.items()
        if 4 * length * (marks + 1) >= least * n * n or (path not in linked and 20 * length >= total)
    }
    content, above = _content([node for _, node, _ in plain if node.path in (telling or passing)])
    kept = _kept_parts(nodes, least)
    article = {n for n in content if n.tag not in _PAGE}
    nodes = [x for x in nodes if not x[1].part or (kept.issuperset(_parts(x[1])) and not article.isdisjoint(_around(x[1])))]
    lists = _link_lists(nodes, telling)
    nodes = [x for x in nodes if lists.isdisjoint(_around(x[1]))] if lists else nodes
    titled = any(node.block.tag == "h1" and content & set(_around(node)) for _, node, _ in nodes)
    started = False
    blocks: list[list[str]] = [[]]
    last = -1
    for text, node, line in nodes:
        inside = not content.isdisjoint(_around(node))
        started = started or inside
        block = node.block
        beside = block.tag in _PARAGRAPHS and block.parent in above and not (started and block.parent.tag in _PAGE)
        if inside or beside or (block.tag == "h1" and not titled):
            if line != last:
                blocks.append([])
            blocks[-1].append(text)
            last = line
    return " ".join(words for b in blocks if (words := " ".join("".join(b).split())))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): page_id, url, text."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": batch["html"].map(main_text)})

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string")
