"""Main text of web pages by rules on blocks, in two passes.

A page is cut into blocks at block-level tags; parts that are never article
text (menus, forms, adverts, comments and the like, by element or by the words
in class, id and role) are left out, but not one that only wraps the page.
The first pass decides the clear blocks from their length, the share of stop
words and the share of linked text. The second gives an undecided block the
label of the nearest decided block in the same box of the page. An `article` or
`main` element is a hint: if it holds most of the page's text, blocks inside need
less to be kept and blocks outside need more.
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
from pyspark.sql import types as T

from sitelens.llm.common_words import COMMON_WORDS
from sitelens.llm.pretokens import small_batches

STOP_WORDS = frozenset(word for words in COMMON_WORDS.values() for word in words)
MIN_WORDS, MIN_STOP_SHARE, MAX_LINK_SHARE = 10, 0.2, 0.5
#: Words that a block needs outside the element with most of the text.
MIN_WORDS_OUTSIDE = 30

#: Elements whose content is not markup, or never text to read.
RAW = frozenset("script style title textarea noscript template iframe xmp noembed noframes svg math canvas object select datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
LEFT_OUT = frozenset("nav footer aside form button menu dialog fieldset".split())
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar"
    " navigation newsletter notice notification pagination popup promo promotion related respond share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
ARTICLE = frozenset(("article", "main"))
#: Elements that only a part with the main text holds.
PAGE_MARKS = frozenset(("main", "h1"))
HEADINGS = frozenset(f"h{i}" for i in range(1, 7))
#: Elements within a text; all other blocks are boxes with a text of their own.
TEXT_PARTS = HEADINGS | frozenset("p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption hr".split())

#: Elements that a slash at the end of their first tag closes.
SELF_CLOSED = frozenset(("svg", "math"))

TAG_START = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
#: The rest of a tag. A `>` inside a quoted value does not end it.
TAG_REST = re.compile(r"""((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?+""")
#: Only tags with these letters can have an attribute that is looked at.
TELLING = re.compile(r"class|id|role|hidden|style", re.I)
INVISIBLE = re.compile(r"display\s*+:\s*+none", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Part:
    """An element that is left out unless it turns out to wrap the page.
    `sure` if its kind or a whole name says that it holds no article text.
    `held` counts the text in it that no surely left-out part holds."""

    sure: bool
    outer: Part | None = None
    page_mark: bool = False
    lost: bool = False
    held: int = 0
    long: bool = False
    kept: bool = False


@dataclass
class Block:
    """Text between two block boundaries, and the innermost part it is in."""

    section: int
    in_article: bool
    part: Part | None = None
    box: int = 0
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    text: str = ""


def attributes_of(source: str) -> dict[str, str]:
    """Values by lower-case name; the first of repeated ones counts."""
    found: dict[str, str] = {}
    for name, double, single, plain in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), double or single or plain)
    return found


def is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return tag != "body" and ("hidden" in attributes or bool(INVISIBLE.search(attributes.get("style", ""))))


def left_out_part(tag: str, attributes: dict[str, str], in_article: bool) -> Part | None:
    """The part that an element begins if its kind or names speak against
    article text."""
    if tag in ("html", "body", "main"):
        return None
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return Part(tag != "form")
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role")).split()
    if not names:
        return None
    known = LEFT_OUT_WORDS if in_article else LEFT_OUT_WORDS | {"header"}
    words = [{word.lower() for word in NAME_WORDS.findall(name)} for name in names]
    sure = any(some and some <= known for some in words)
    if tag == "article":  # a comment may be one, but so is the main text
        return Part(False) if sure else None
    return Part(sure) if any(not known.isdisjoint(some) for some in words) else None


def without_left_out(blocks: list[Block], parts: list[Part]) -> list[Block]:
    """The blocks outside left-out parts. A part that holds a long block and most
    of the text outside the surely left-out ones wraps the page and stays.
    `parts` lists outer parts before those inside them."""
    total = 0
    for part in parts:
        part.lost = part.sure or (part.outer is not None and part.outer.lost)
    for block in blocks:
        part = block.part
        if part is None or not part.lost:
            total += len(block.text)
        if part is not None and not part.lost:
            part.held += len(block.text)
            part.long = part.long or (len(block.text.split()) >= MIN_WORDS and not mostly_links(block))
    for part in reversed(parts):
        if part.outer is not None:
            part.outer.held += part.held
            part.outer.long = part.outer.long or part.long
    for part in parts:
        part.kept = part.long and 2 * part.held > total and (part.outer is None or part.outer.kept)
    return [block for block in blocks if block.part is None or block.part.kept]


def tags_of(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, lower-case name, whether it closes an element, and attributes
    of each tag; comments and declarations have no name. The content of elements
    that hold no markup belongs to their first tag.

    Each character is read a fixed number of times, also on broken pages: after a
    tag that quotes keep open to the end of the page, quotes count no more."""
    at, last, quotes = 0, page.rfind(">"), True
    while start := TAG_START.search(page, at):
        name, closing = (start[2] or "").lower(), bool(start[1])
        if start[0] == "<!--":
            end = page.find("-->", start.end())
            at = len(page) if end < 0 else end + 3
            yield start.start(), at, "", False, ""
            continue
        if start.end() > last:  # no tag ends any more
            return
        rest = TAG_REST.match(page, start.end()) if name and quotes else None
        quotes = quotes and (rest is not None or not name)
        at = rest.end() if rest else page.index(">", start.end()) + 1
        attributes = page[start.end() : at - 1]
        if name in RAW and not closing and not (name in SELF_CLOSED and attributes.endswith("/")):
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(page, at)
            at = page.find(">", close.end()) + 1 if close else 0
            at = at or len(page)
        yield start.start(), at, name, closing, attributes


def blocks_of(page: str) -> list[Block]:
    """Blocks with text, in page order, without the parts left out."""
    blocks = [Block(0, False)]
    open_tags: list[tuple[str, bool, int, bool, Part | None, int]] = []  # tag, hidden; section, in article, part and box around it
    open_names: Counter[str] = Counter()
    parts: list[Part] = []
    inner: Part | None = None
    box = boxes = 0
    hidden, section, sections, in_article, in_link = 0, 0, 0, False, False
    at = 0

    def add(text: str) -> None:
        if hidden or not text:
            return
        text = html.unescape(text) if "&" in text else text
        blocks[-1].pieces.append(text)
        if in_link:
            blocks[-1].linked += len(text.strip())

    def close() -> str:
        nonlocal hidden, section, in_article, inner, box
        name, out, section, in_article, inner, box = open_tags.pop()
        open_names[name] -= 1
        hidden -= out
        return name

    for start, end, tag, closing, source in tags_of(page):
        add(page[at:start])
        at = end
        if not tag or (tag in RAW and not closing):
            continue
        if tag == "br":
            add("\n")
            continue
        if tag == "a":
            in_link = not closing
            blocks[-1].links += in_link and not hidden
        if tag in VOID and tag != "hr":
            continue
        inline = tag in INLINE
        if closing:
            while open_names[tag] and close() != tag:
                pass
        elif tag != "hr":
            if not inline and open_tags and open_tags[-1][0] == "p":  # a block ends an open paragraph
                close()
            if tag in PAGE_MARKS:
                part = inner
                while part is not None and not part.page_mark:
                    part.page_mark, part.sure, part = True, False, part.outer
            attributes = attributes_of(source) if source and TELLING.search(source) else {}
            out, part = is_hidden(tag, attributes), left_out_part(tag, attributes, in_article)
            if out or part or not inline:
                open_tags.append((tag, out, section, in_article, inner, box))
                open_names[tag] += 1
                hidden += out
                if part:
                    part.outer, inner = inner, part
                    parts.append(part)
                if tag in ARTICLE or tag == "section" or out or part:
                    sections += 1
                    section = sections
                if not inline and tag not in TEXT_PARTS:
                    boxes += 1
                    box = boxes
                in_article = in_article or tag in ARTICLE
        if not inline:
            in_link = False
        if not inline or blocks[-1].part is not inner:
            blocks.append(Block(section, in_article, inner, box, tag in HEADINGS and not closing))
    add(page[at:])
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return without_left_out([block for block in blocks if block.text], parts)


def mostly_links(block: Block) -> bool:
    return block.links > 1 and block.linked > MAX_LINK_SHARE * len(block.text)


def stop_share(block: Block) -> float | None:
    """Share of stop words; None for a short block."""
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words) if len(words) >= MIN_WORDS else None


def first_labels(blocks: list[Block]) -> tuple[list[bool | None], bool]:
    """For each block True for article text, False for other text and None if
    unclear; and whether `article` and `main` elements hold most of the text."""
    linked = [mostly_links(block) for block in blocks]
    shares = [None if link else stop_share(block) for block, link in zip(blocks, linked)]
    sizes = [0 if share is None else len(block.text) for block, share in zip(blocks, shares)]
    # Stop words tell nothing about a page whose language is not among the known ones.
    known = 2 * sum(size for size, share in zip(sizes, shares) if size and share >= MIN_STOP_SHARE) >= sum(sizes)
    if any(sizes):
        hinted = 2 * sum(size for size, block in zip(sizes, blocks) if block.in_article) > sum(sizes)
    else:
        hinted = any(block.in_article for block in blocks)

    def label(block: Block, link: bool, share: float | None) -> bool | None:
        if link:
            return False
        if hinted and block.in_article:
            return True if share is not None and share >= MIN_STOP_SHARE else None
        if hinted:
            return share is not None and (share >= MIN_STOP_SHARE or not known) and len(block.text.split()) >= MIN_WORDS_OUTSIDE
        if share is None:
            return False if block.linked > MAX_LINK_SHARE * len(block.text) and not block.heading else None
        return True if not known or share >= MIN_STOP_SHARE else None

    return [label(*each) for each in zip(blocks, linked, shares)], hinted


def nearest_labels(labels: list[bool | None], places: list[int]) -> dict[int, bool]:
    """The label of the nearest decided block for each of the places."""
    nearest: dict[int, tuple[int, bool]] = {}
    for order in (range(len(places)), range(len(places) - 1, -1, -1)):
        last = None
        for k in order:
            label = labels[places[k]]
            if label is not None:
                last = k, label
            if last is not None:
                near = abs(k - last[0]), not last[1]
                nearest[places[k]] = min(nearest.get(places[k], near), near)  # on a tie, article text
    return {place: not other for place, (_, other) in nearest.items()}


def main_text(page: str | None) -> str:
    """The article text of a page: blocks joined by one space."""
    blocks = blocks_of(page or "")
    labels, hinted = first_labels(blocks)
    groups: dict[tuple[bool, int], list[int]] = {}
    for i, block in enumerate(blocks):
        inside = hinted and block.in_article
        groups.setdefault((inside, block.section if inside else block.box), []).append(i)
    near: dict[int, bool] = {}
    for places in groups.values():
        near |= nearest_labels(labels, places)
    # In a box without a decided block, short blocks are text between two texts,
    # or as the heading of one. Long ones have too few stop words.
    before, after, last = [False] * len(blocks), [False] * len(blocks), False
    for i, label in enumerate(labels):
        before[i] = last
        last = last if label is None else label
    last = False
    for i in range(len(blocks) - 1, -1, -1):
        after[i] = last
        last = last if labels[i] is None else labels[i]
    no_text = True not in labels

    def keep(i: int) -> bool:
        if i in near:
            return near[i]
        if no_text or (hinted and blocks[i].in_article):
            return True
        return after[i] and (before[i] or blocks[i].heading) and len(blocks[i].text.split()) < MIN_WORDS

    return " ".join(block.text for i, block in enumerate(blocks) if keep(i))


def extract_text(df: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row for each input row: id, url, `text` (empty if the page has no
    article text or is NULL) and `n_chars`, its code points. Each page is read
    whole; rows with NULL or repeated ids are handled like any other."""

    def extract(batches):
        for batch in small_batches(batches):
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=[id_column, url_column, "text"])

    rows = df.select(F.col(id_column), F.col(url_column), F.col(html_column).cast("string").alias("html"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("text", T.StringType())])
    return rows.mapInArrow(extract, schema).withColumn("n_chars", F.char_length("text").cast("long"))
