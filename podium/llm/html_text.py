"""Main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a row of text blocks. A small classifier gives each block a cost
for either label, from its containers, links and length, and each container one
for how much prose it holds. Neighbouring blocks pay for differing labels, and so do
blocks that differ from their container; a heading pays most for parting from what
it heads. Blocks in a container with a doubtful name share a cost for staying. The
labelling with the lowest total cost is a minimum cut, found by maximum flow: what
stays connected to the source is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One piece of markup at a time: comment, declaration, tag (quoted values may hold ">"), text, or a lone "<".
_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'])(class|id|role|hidden|aria-hidden|itemprop)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)

# Elements whose content is never text of the page; up to their end tag it isn't markup either.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "noembed", "noframes", "xmp"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var".split())
_NEVER = set("select button svg math object canvas audio video map datalist option head".split())
_BOILERPLATE = set("nav footer aside form header menu dialog fieldset".split())
_ARTICLE = {"article", "main"}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

# Suspect containers that often wrap a whole page; others may hold articles that aren't the page's own, such as comments.
_WRAPPERS = set("header form fieldset".split())
_LISTING_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|widget\w*|related|recommend\w*|comments?|commentlist|disqus|"
                           r"replies|reply|respond|discussion)(?:$|[\s_-])", re.I)
# What a form holds only if it wraps a page.
_LANDMARKS = set("article main nav header footer h1".split())

_BAD_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|footer|header|masthead|"
    r"side-?bar|widget\w*|related|recommend\w*|comments?|commentlist|disqus|replies|reply|respond|discussion|cookies?|consent|gdpr|"
    r"notices?|popup|modal|newsletter|subscri\w*|sign-?up|login|share|sharing|toolbar|pagination|pager|"
    r"copyright|disclaimer|skip|hidden|paywall|byline-?links?)(?:$|[\s_-])", re.I)
# Words that name parts of a page as well as the topics of articles.
_DOUBTFUL_NAME = re.compile(r"(?:^|[\s_-])(?:alert|search|social|legal|tags?)(?:$|[\s_-])", re.I)
_GOOD_NAME = re.compile(r"(?:^|[\s_-])(?:article\w*|post|entry|story\w*|content|body|main|text|prose)(?:$|[\s_-])", re.I)
_BAD_ROLE = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "menu", "menubar", "dialog", "alert", "toolbar"}

#: Costs of the classifier, in units of one: what speaks for (plus) or against (minus) a block being content.
IN_ARTICLE, IN_BOILERPLATE, GOOD_NAME, IN_WRAPPER = 6.0, -40.0, 1.5, -2.0
START, PER_WORD, MOST_WORDS, LINKED = -1.5, 0.12, 4.0, -6.0

#: What speaks for a container: each word of prose in it beyond the first few.
PER_PROSE_WORD, FIRST_WORDS = 0.3, 20

#: What speaks once against all that lies in a container with a doubtful name.
DOUBTFUL = -6.0

#: Costs of differing labels: between neighbours, between a block and its container (less if it is a link), and between a
#: container and the next one around it.
NEIGHBOURS, HELD, HELD_LINK, NESTED = 0.3, 1.8, 0.3, 0.5

#: Cost of parting a heading from the block that it heads.
HEADED = 4.0


@dataclass
class _Element:
    tag: str
    outer: _Element | None = None
    article: bool = False
    good: bool = False
    never: bool = False
    opens: bool = False  # whether it is an article itself
    suspect: bool = False  # whether it looks like a container of boilerplate itself
    listing: bool = False  # whether it may hold articles that aren't the page's own
    doubt: _Element | None = None  # the outermost container with a doubtful name around it, or itself
    boilerplate: bool = False
    wrapped: bool = False  # whether an article inside a suspect container lifted the suspicion
    listed: int = 0  # how many of the containers that were lifted may hold other articles
    around: int = 0  # how many such containers are around it since the last article

    def settle(self) -> None:
        """Take over what the element around it passes on, once that is settled."""
        outer = self.outer
        self.boilerplate, self.wrapped, self.listed, self.around = outer.boilerplate, outer.wrapped, outer.listed, outer.around
        if self.opens and not self.suspect:
            self.wrapped, self.listed = outer.wrapped or outer.boilerplate, outer.listed + outer.around
            self.boilerplate, self.around = False, 0
        elif self.suspect:
            self.boilerplate, self.around = True, outer.around + self.listing


@dataclass
class Block:
    """A run of text between two block-level tags."""

    parent: _Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def follows(self) -> bool:
        """Whether this is a heading that goes with what it heads; within an article, headings speak for themselves."""
        return self.parent.tag in _HEADINGS and not self.parent.article and not self.parent.boilerplate

    def lean(self) -> float:
        """How strongly the block by itself looks like content (above 0) or boilerplate."""
        if self.parent.boilerplate:
            return IN_BOILERPLATE
        words = self.text.count(" ") + 1
        share = min(1.0, self.linked / len(self.text))
        return (START * (not self.follows) + min(MOST_WORDS, PER_WORD * words) + LINKED * share + IN_ARTICLE * self.parent.article
                + GOOD_NAME * self.parent.good + IN_WRAPPER * self.parent.wrapped)


def _opened(tag: str, attributes: str, outer: _Element) -> _Element:
    """A new element with what it takes over from the one around it."""
    names, role, hidden = "", "", False
    if attributes and not attributes.isspace():
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name in ("class", "id"):
                names += " " + value
            elif name == "role":
                role = value
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                hidden = True
    article = tag in _ARTICLE or role in ("main", "article")
    good = bool(names and _GOOD_NAME.search(names))
    bad = (tag in _BOILERPLATE and not (tag == "header" and outer.article) or role in _BAD_ROLE or hidden
           or bool(names and not article and tag not in ("body", "html") and _BAD_NAME.search(names)))
    listing = bad and (tag in _BOILERPLATE - _WRAPPERS or role in _BAD_ROLE - {"form"} or hidden or bool(_LISTING_NAME.search(names)))
    element = _Element(tag, outer, outer.article or article, outer.good or good, outer.never or tag in _NEVER, article, bad, listing, outer.doubt)
    if names and not element.doubt and not article and tag not in ("body", "html") and _DOUBTFUL_NAME.search(names):
        element.doubt = element
    return element


def page_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space joined."""
    stack = [_Element("")]
    elements = []
    block = Block(stack[0])
    blocks = []
    inside: Counter[str] = Counter()  # how many elements of each tag are open
    place = 0

    def close() -> None:
        nonlocal block
        if block.pieces:
            block.text = " ".join("".join(block.pieces).split())
            if block.text:
                blocks.append(block)
        block = Block(next(e for e in reversed(stack) if e.tag not in _INLINE))

    def pop() -> str:
        tag = stack.pop().tag
        inside[tag] -= 1
        return tag

    def leave_head() -> None:
        """The end tag of head may be left out: anything that can't be in it ends it."""
        nonlocal block
        while pop() != "head":
            pass
        block = Block(next(e for e in reversed(stack) if e.tag not in _INLINE))

    while place < len(page):
        match = _PIECE.match(page, place)
        place = match.end()
        tag = match[2]
        if tag is None:
            text = match[0]
            if text[:2] in ("<!", "<?"):
                continue
            if inside["head"] and not text.isspace():
                leave_head()
            if stack[-1].never:
                continue
            text = html.unescape(text) if "&" in text else text
            block.pieces.append(text)
            if inside["a"]:
                block.linked += len(text.strip())
            continue
        tag = tag.lower()
        if match[1]:  # an end tag closes what is open inside its element; without one it means nothing
            if inside[tag]:
                if tag not in _INLINE:
                    close()
                while pop() != tag:
                    pass
                if tag not in _INLINE:
                    block = Block(next(e for e in reversed(stack) if e.tag not in _INLINE))
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, place)
            place = end.start() if end else len(page)
            continue
        if inside["head"] and tag not in ("base", "link", "meta"):
            leave_head()
        if tag in _VOID:
            if tag == "hr":
                close()
            elif tag == "br":
                block.pieces.append(" ")
            continue
        if tag not in _INLINE:
            close()
            block_level = next(e for e in reversed(stack) if e.tag not in _INLINE)
            if block_level.tag == "p":  # a block ends an open paragraph and what is in it
                while pop() != "p":
                    pass
            if tag in ("li", "tr", "td", "th", "dt", "dd") and stack[-1].tag == tag:
                pop()
        if tag in _LANDMARKS and inside["form"]:
            for element in stack:
                if element.tag == "form":
                    element.suspect = False
        stack.append(_opened(tag, match[3], stack[-1]))
        elements.append(stack[-1])
        inside[tag] += 1
        if tag not in _INLINE:
            block = Block(stack[-1])
    close()
    for element in elements:
        element.settle()
    # Articles among comments or in side bars count only if nothing outside looks like content.
    fewest = min((b.parent.listed for b in blocks if not b.parent.boilerplate and b.lean() > 0), default=0)
    for element in elements:
        element.boilerplate |= element.listed > fewest
    return blocks


def minimum_cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut separates it from the sink.

    leans[i] above 0 is the capacity from the source to node i, below 0 that from
    node i to the sink. Edges have the same capacity both ways. Of several cheapest cuts, the one with
    the fewest nodes on the source's side is taken. Costs are rounded to thousandths.

    Each round measures how far every node is from the source and fills all
    shortest ways to the sink together, so the work grows little faster than the page.
    """
    source, sink = len(leans), len(leans) + 1
    ends: list[int] = []  # where each arc leads; arc k ^ 1 leads back
    room: list[int] = []
    arcs: list[list[int]] = [[] for _ in range(len(leans) + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            arcs[start].append(len(ends))
            ends.append(end)
            room.append(round(1000 * capacity))

    for node, lean in enumerate(leans):
        if lean > 0:
            connect(source, node, lean, 0)
        elif lean < 0:
            connect(node, sink, -lean, 0)
    for a, b, capacity in edges:
        connect(a, b, capacity, capacity)

    while True:
        far = [-1] * len(arcs)
        far[source] = 0
        reached = [source]
        for node in reached:
            for arc in arcs[node]:
                if room[arc] and far[ends[arc]] < 0:
                    far[ends[arc]] = far[node] + 1
                    reached.append(ends[arc])
        if far[sink] < 0:
            return [distance >= 0 for distance in far[:-2]]
        tried = [0] * len(arcs)  # arcs of each node that lead nowhere in this round
        way: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[arc] for arc in way)
                full = None
                for place, arc in enumerate(way):
                    room[arc] -= flow
                    room[arc ^ 1] += flow
                    if full is None and not room[arc]:
                        full = place
                node = ends[way[full] ^ 1]
                del way[full:]
                continue
            while tried[node] < len(arcs[node]):
                arc = arcs[node][tried[node]]
                if room[arc] and far[ends[arc]] == far[node] + 1:
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = ends[way.pop() ^ 1]
                tried[node] += 1
                continue
            way.append(arc)
            node = ends[arc]


def _groups(blocks: list[Block]) -> Iterator[list[int]]:
    """Neighbouring blocks that are all in boilerplate containers, as one node; every other block by itself."""
    group: list[int] = []
    for i, block in enumerate(blocks):
        if group and not (block.parent.boilerplate and blocks[group[-1]].parent.boilerplate):
            yield group
            group = []
        group.append(i)
    if group:
        yield group


#: Elements that only shape text; what holds them is the container of their text.
_TEXT_PARTS = _INLINE | _HEADINGS | set("p li ul ol dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th".split())


def _container(element: _Element | None) -> _Element | None:
    while element is not None and element.tag in _TEXT_PARTS:
        element = element.outer
    return element


def _inside(element: _Element | None, container: _Element) -> bool:
    while element is not None and element is not container:
        element = element.outer
    return element is container


def _headings(blocks: list[Block]) -> Iterator[tuple[int, int]]:
    """Each heading and the block that it belongs to.

    This is the next one outside boilerplate, unless the heading's own container holds nothing but boilerplate after it.
    """
    following = None  # the next block outside boilerplate
    for i in range(len(blocks) - 1, -1, -1):
        if blocks[i].follows and i + 1 < len(blocks):
            outer = blocks[i].parent.outer
            if following is None or (following > i + 1 and _inside(blocks[i + 1].parent, outer) and not _inside(blocks[following].parent, outer)):
                yield i, i + 1
            else:
                yield i, following
        if not blocks[i].parent.boilerplate:
            following = i


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    blocks = page_blocks(page)
    groups = list(_groups(blocks))
    leans = [sum(blocks[i].lean() for i in group) for group in groups]
    edges = [(node - 1, node, NEIGHBOURS) for node in range(1, len(groups))]
    node_of = {i: node for node, group in enumerate(groups) for i in group}
    edges += [(node_of[i], node_of[headed], HEADED) for i, headed in _headings(blocks)]

    # Containers and doubtful names are nodes too.
    node_of_element: dict[tuple[str, int], int] = {}
    prose: Counter[int] = Counter()

    def node(kind: str, element: _Element, lean: float) -> int:
        key = kind, id(element)
        if key not in node_of_element:
            node_of_element[key] = len(leans)
            leans.append(lean)
            outer = _container(element.outer) if kind == "container" else None
            if outer is not None and not outer.boilerplate:
                edges.append((node_of_element[key], node(kind, outer, 0.0), NESTED))
        return node_of_element[key]

    for place, group in enumerate(groups):
        block = blocks[group[0]]
        container = _container(block.parent)
        if block.parent.boilerplate or container is None:
            continue
        held_by = node("container", container, 0.0)
        edges.append((place, held_by, HELD_LINK if 2 * block.linked > len(block.text) else HELD))
        if not block.linked:
            words = block.text.count(" ") + 1
            prose[held_by] += words
            outer = _container(container.outer)  # paragraphs may have wrappers of their own
            if outer is not None and not outer.boilerplate:
                prose[node("container", outer, 0.0)] += words
        if block.parent.doubt:
            edges.append((place, node("doubt", block.parent.doubt, DOUBTFUL), -2 * DOUBTFUL))
    for held_by, words in prose.items():
        leans[held_by] = PER_PROSE_WORD * max(0, words - FIRST_WORDS)
    return "\n\n".join(blocks[i].text for group, stays in zip(groups, minimum_cut(leans, edges)) if stays for i in group)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text (main text, empty if there is none) and n_chars of every page.

    `pages` has page_id, url and html; other columns are ignored and every row
    counts. NULL html reads as an empty page. Pages are read whole.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())

    extract.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    texts = pages.select("page_id", "url", F.arrow_udf(extract, "string")(F.col("html").cast("string")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
