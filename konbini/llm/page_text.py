"""The main text of a web page by a probabilistic model of its element tree.

Every block element of a page is either part of the main text (or holds a
part of it) or boilerplate. The model has a potential for each parent and
child, and one for what an element looks like: its tag, known words in its
class, id and role, how much of its text is linked, and whether it holds most
of the page's text. Names that the model has never seen count for nothing. Sum-product
messages go up the tree and down again, which gives the exact chance of each
element. Text in elements that are likelier main text is kept.

The potentials are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from konbini.llm.page_examples import LABEL, labelled_pages

#: A comment, a declaration or a tag. Quotes count only behind an equals sign, and what is never closed runs to the end
#: of the page, so no part of a page is read twice.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements whose content is never page text: those that hold plain characters up to their end tag, and those that hold elements.
_RAW = frozenset("script style title iframe textarea".split())
_UNSEEN = frozenset("template noscript svg object select option".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var button".split()
)
#: What an open element ends before a new one of these tags begins.
_ENDS = {tag: {tag} for tag in ("li", "tr", "p")} | {t: {"td", "th"} for t in ("td", "th")} | {t: {"dt", "dd"} for t in ("dt", "dd")}
#: Elements that stand for anything; only their names and what they hold say more.
_PLAIN = frozenset("div section".split())
_HOLDS = frozenset("table ul ol dl td th body article section div main aside nav footer header form blockquote".split())


@dataclass
class Block:
    """An element of a page that isn't inline, with the text right inside it."""

    tag: str
    parent: int
    hints: frozenset[str] = frozenset()
    labelled: bool = False
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    """The blocks of a page, parents first, and its pieces of text as ``(block, text)`` in page order."""

    blocks: list[Block]
    texts: list[tuple[int, str]]


def parse_page(html: str) -> Page:
    """Reads any text as HTML; open elements end where a browser would end them, more or less."""
    page = Page([Block("html", -1)], [])
    open_tags, open_blocks = ["html"], [0]
    buffer: list[str] = []
    links = at = 0
    open_count: Counter[str] = Counter()
    unseen = 0  # the place in open_tags of the outermost unseen element, if one is open

    def flush() -> None:
        text = " ".join(unescape("".join(buffer)).split())
        if text:
            page.texts.append((open_blocks[-1], text))
            page.blocks[open_blocks[-1]].chars += len(text)
        buffer.clear()

    def add(text: str) -> None:
        if text and not unseen:
            buffer.append(text)
            if links:
                page.blocks[open_blocks[-1]].linked += len(text)

    def close(depth: int) -> None:
        nonlocal links, unseen
        while len(open_tags) > depth:
            tag = open_tags.pop()
            open_count[tag] -= 1
            if unseen:
                unseen = unseen if len(open_tags) > unseen else 0
                continue
            links -= tag == "a"
            if tag not in _INLINE:
                flush()
                open_blocks.pop()

    while found := _TOKEN.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        ending, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if ending:
            if open_count[tag]:
                depth = len(open_tags) - 1
                while open_tags[depth] != tag:
                    depth -= 1
                close(depth)
            continue
        if open_tags[-1] == "option" and tag not in _INLINE:
            close(len(open_tags) - 1)  # an option holds no blocks, and its end tag may be left out
        if found[3].endswith("/") and (tag == "svg" or unseen and "svg" in open_tags):
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag in _VOID:
            buffer.append(" " if tag in ("br", "hr") and not unseen else "")
        elif unseen or tag in _UNSEEN:
            unseen = unseen or len(open_tags)
            open_tags.append(tag)
            open_count[tag] += 1
        else:
            if tag not in _INLINE:
                ends = _ENDS.get(tag, set()) | {"p"}
                for depth in range(len(open_tags) - 1, 0, -1):
                    if open_tags[depth] in ends:
                        close(depth)
                        break
                    if open_tags[depth] in _HOLDS:
                        break
                flush()
                names = " ".join("".join(m) for m in _ATTRIBUTE.findall(found[3]))
                hints = frozenset(w.lower() for w in _NAME_WORD.findall(names))
                page.blocks.append(Block(tag, open_blocks[-1], hints, LABEL in found[3]))
                open_blocks.append(len(page.blocks) - 1)
            links += tag == "a"
            open_tags.append(tag)
            open_count[tag] += 1
    add(html[at:])
    close(0)
    return page


def _looks(blocks: list[Block]) -> list[list[str]]:
    """What each block looks like, with the text of everything inside it.

    A plain block that is all its parent of the same tag holds adds nothing to what the parent looks like.
    """
    chars, linked = [b.chars for b in blocks], [b.linked for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        chars[blocks[i].parent] += chars[i]
        linked[blocks[i].parent] += linked[i]
    looks, holders = [], {b.parent for b in blocks}
    for i, (place, block) in enumerate(zip(_places(blocks), blocks)):
        if place == ALONE and not block.hints and block.tag == blocks[block.parent].tag:
            looks.append([])
            continue
        look = [f"links {min(3, 4 * linked[i] // max(1, chars[i]))}", *(f"name {w}" for w in block.hints)]
        if block.tag not in _PLAIN:
            look.append(f"tag {block.tag}")
        if place == OUTER and i in holders:
            look.append("most text" if 2 * chars[i] >= chars[block.parent] else "less text")
        elif place == OUTER:
            look.append(f"outer {block.tag}")
        looks.append(look)
    return looks


def _scaled(off: float, on: float) -> tuple[float, float]:
    total = off + on
    return (off / total, on / total) if total else (0.5, 0.5)


#: Where a block stands: as all that its parent holds, among the parts that make up the page, or within one of them.
ALONE, OUTER, INNER = range(3)


def _places(blocks: list[Block]) -> list[int]:
    children = Counter(b.parent for b in blocks)
    places, frames = [], []  # frames tells which blocks hold the whole page
    for b in blocks:
        alone = b.parent < 0 or (children[b.parent] == 1 and not blocks[b.parent].chars)
        frames.append(b.tag == "body" or b.parent < 0 or (alone and frames[b.parent]))
        places.append(ALONE if alone else OUTER if frames[b.parent] else INNER)
    return places


class PageModel:
    """Potentials counted on labelled pages. States: 0 boilerplate, 1 main text.

    ``moves[place][parent][child]`` is the chance of a child's state by where
    the child stands.
    ``looks`` has the log odds of main text by look.
    """

    def __init__(self, pages: list[str], smoothing: float = 0.5):
        seen = (Counter(), Counter())
        moves = [[[smoothing / 50] * 2 for _ in range(2)] for _ in range(3)]
        for html in pages:
            blocks = parse_page(html).blocks
            places = _places(blocks)
            state = [int(b.labelled) for b in blocks]
            for i in range(len(blocks) - 1, 0, -1):
                state[blocks[i].parent] |= state[i]
            for i, looks in enumerate(_looks(blocks)):
                seen[state[i]].update([*looks, ""])  # "" counts the blocks
                if i:
                    moves[places[i]][state[blocks[i].parent]][state[i]] += 1
        self.moves = [[[n / sum(row) for n in row] for row in kind] for kind in moves]

        def chance(state: int, look: str) -> float:
            return (seen[state][look] + smoothing) / (seen[state][""] + 1)

        self.looks = {look: log(chance(1, look) / chance(0, look)) for look in seen[0] | seen[1]}

    def chances(self, blocks: list[Block]) -> list[float]:
        """The chance of every block to be main text or to hold some."""
        n, moves = len(blocks), [self.moves[place] for place in _places(blocks)]
        odds = [sum(self.looks.get(x, 0.0) for x in looks) for looks in _looks(blocks)]
        # What a block and all inside it say about its state, and what it tells its parent.
        below, sent = [_scaled(1.0, exp(max(-30.0, min(30.0, x)))) for x in odds], [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            (off, on), ((off_off, off_on), (on_off, on_on)) = below[i], moves[i]
            sent[i] = _scaled(off_off * off + off_on * on, on_off * off + on_on * on)
            parent = below[blocks[i].parent]
            below[blocks[i].parent] = _scaled(parent[0] * sent[i][0], parent[1] * sent[i][1])
        whole = [(0.0, 1.0)] * n  # the page itself holds the main text
        for i in range(1, n):
            off, on = (p / max(s, 1e-300) for p, s in zip(whole[blocks[i].parent], sent[i]))
            (off_off, off_on), (on_off, on_on) = moves[i]
            whole[i] = _scaled((off * off_off + on * on_off) * below[i][0], (off * off_on + on * on_on) * below[i][1])
        return [on for _, on in whole]

    def text(self, html: str | None) -> str:
        page = parse_page(html or "")
        chances = self.chances(page.blocks)
        return " ".join(text for block, text in page.texts if chances[block] >= 0.5)


@lru_cache(maxsize=1)
def page_model() -> PageModel:
    """The model learned from ``labelled_pages``, once in each process."""
    return PageModel(labelled_pages())


def main_text(html: Column) -> Column:
    """The main text of an HTML column; empty for null, for empty pages and where there is none.

    Character references are decoded, white space within a block becomes one
    space, and the blocks are joined by a space in page order.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        model = page_model()
        return pa.array([model.text(page.as_py()) for page in pages], pa.string())

    return extract(html)
