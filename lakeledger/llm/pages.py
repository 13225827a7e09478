"""Main text of web pages by a tree-structured graphical model.

The blocks of a page form a tree of hidden variables: each block is content or not. A block's
own traits and its parent's state say how likely each is, and sum-product messages, first from
the leaves up and then from the root down, give every block's marginal probability. The
potentials are counts over pages that label themselves: their markup names the article, the
menus, notices and so on. Pages without such markup are then judged by what the blocks
have in common with labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.textblocks import extended

#: Pages that the model is fitted on at most. Every page is extracted.
SAMPLE_PAGES = 2_000

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
UNSEEN = frozenset("script style noscript template head title iframe svg canvas object "
                   "button select textarea option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters of a paragraph that make a form with a heading more than controls with captions.
LONG_PARAGRAPH = 200
ASIDE = frozenset("nav footer aside header menu dialog".split())
MAIN = frozenset(("article", "main"))
ASIDE_NAMES = re.compile(
    r"\b(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|"
    r"modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)\b")
MAIN_NAMES = re.compile(r"\b(?:article|content|main|post|entry|story|body)\b")


@dataclass
class Block:
    tag: str
    parent: int
    named: str
    text: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0
    children: int = 0


class _Tree(HTMLParser):
    """Collects blocks and their text; inline elements belong to the block around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("", -1, "")]
        self.open = [0]
        self.links = 0
        self.order = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self.order += 1
        self.links = 0
        if tag in VOID:
            return
        top = self.blocks[self.open[-1]].tag
        if top == "p" or top == tag and tag in ("li", "td", "th", "tr", "dt", "dd"):
            self.open.pop()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        names = names.replace("-", " ").replace("_", " ")
        named = "aside" if ASIDE_NAMES.search(names) else "main" if MAIN_NAMES.search(
            names) else ""
        self.blocks[self.open[-1]].children += 1
        self.blocks.append(Block(tag, self.open[-1], named))
        self.open.append(len(self.blocks) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.order += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.blocks[self.open[depth]].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        block = self.blocks[self.open[-1]]
        block.text.append((self.order, data))
        block.linked += len(data) if self.links else 0


    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![if IE]>``, known or not, up to the next ``>``."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def page_blocks(html: str | None) -> list[Block]:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.blocks


def traits(block: Block) -> tuple[str, ...]:
    """What the model sees of a block: its tag and names, its length, and its share of links."""
    size = sum(len(text) for _, text in block.text)
    share = block.linked / size if size else 0.0
    return (f"tag {block.tag}", f"named {block.named}",
            f"length {min(size, 1000).bit_length() // 2}", f"links {math.ceil(2 * share)}")


def unseen(blocks: list[Block]) -> list[bool]:
    """Which blocks can hold no main text, whatever the model says of them.

    A page may stand in one form as a whole. Such a form is outside any article and holds one, or a
    heading with a long paragraph; all others are hidden.
    """
    article = [block.tag in MAIN for block in blocks]
    heading = [block.tag in HEADINGS for block in blocks]
    prose = [sum(len(text) for _, text in block.text) >= LONG_PARAGRAPH for block in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        for holds in (article, heading, prose):
            holds[blocks[i].parent] |= holds[i]
    hidden: list[bool] = []
    within: list[bool] = []
    for i, block in enumerate(blocks):
        above = block.parent >= 0 and within[block.parent]
        page = not above and (article[i] or heading[i] and prose[i])
        within.append(above or block.tag in MAIN)
        hidden.append(block.tag in UNSEEN or block.tag == "form" and not page
                      or block.parent >= 0 and hidden[block.parent])
    return hidden


def declared(blocks: list[Block]) -> list[bool] | None:
    """States that a page's own markup gives its blocks; None if it names no main part."""
    if not any(b.tag in MAIN for b in blocks):
        return None
    states: list[bool] = []
    barred: list[bool] = []
    for block, hidden in zip(blocks, unseen(blocks)):
        inside = block.parent >= 0 and states[block.parent]
        below = block.parent >= 0 and barred[block.parent]
        off = below or hidden or block.named == "aside" or (
            block.tag in ASIDE and not (inside and block.tag == "header"))
        barred.append(off)
        states.append(not off and (inside or block.tag in MAIN))
    return states


@dataclass
class TreeModel:
    """Log potentials: traits given the state, and the state given the parent's."""

    trait: dict[str, tuple[float, float]]
    unknown: tuple[float, float]
    pair: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Probability that each block is content, by two passes of messages over the tree."""
        own = []
        for block in blocks:
            seen = [self.trait.get(t, self.unknown) for t in traits(block)]
            own.append([sum(s[0] for s in seen), sum(s[1] for s in seen)])
        upward: list[tuple[float, float]] = [(0.0, 0.0)] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):
            upward[i] = tuple(_add(self.pair[above][0] + own[i][0], self.pair[above][1] + own[i][1])
                              for above in (0, 1))
            own[blocks[i].parent][0] += upward[i][0]
            own[blocks[i].parent][1] += upward[i][1]
        belief = own
        belief[0][1] -= 50.0   # the page as a whole is not content
        for i in range(1, len(blocks)):
            above = belief[blocks[i].parent]
            rest = above[0] - upward[i][0], above[1] - upward[i][1]
            for state in (0, 1):
                belief[i][state] += _add(rest[0] + self.pair[0][state],
                                         rest[1] + self.pair[1][state])
            least = max(belief[i])
            belief[i] = [belief[i][0] - least, belief[i][1] - least]
        return [1 / (1 + math.exp(min(700.0, b[0] - b[1]))) for b in belief]


def _add(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def fit_pages(counts: dict[str, int]) -> TreeModel:
    """Potentials from counts of ``state|trait`` and ``parent state>state``, smoothed."""
    names = {key[2:] for key in counts if key[1] == "|"}
    total = [1 + sum(counts.get(f"{s}|{n}", 0) for n in names) for s in (0, 1)]
    trait = {n: tuple(math.log((counts.get(f"{s}|{n}", 0) + 0.5) / total[s]) for s in (0, 1))
             for n in names}
    even = math.log(0.5 / max(total))
    pair = tuple(tuple(math.log((counts.get(f"{above}>{s}", 0) + 0.5) / (
        counts.get(f"{above}>0", 0) + counts.get(f"{above}>1", 0) + 1)) for s in (0, 1))
        for above in (0, 1))
    return TreeModel(trait, (even, even), pair)


def train_pages(pages: DataFrame, sample: int = SAMPLE_PAGES) -> TreeModel:
    """Count potentials over at most ``sample`` pages whose markup names a main part."""
    # Only ids are sorted; the pages themselves are read where they lie.
    draw = F.xxhash64("url", "page_id").alias("draw")
    drawn = (pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select(draw).distinct()
             .orderBy("draw").limit(sample))
    chosen = pages.select("html", draw).join(F.broadcast(drawn), "draw").select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html)
                states = declared(blocks)
                for block, state in zip(blocks, states or ()):
                    seen.update(f"{int(state)}|{trait}" for trait in traits(block))
                    if block.parent >= 0:
                        seen[f"{int(states[block.parent])}>{int(state)}"] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
            ["what", "n"])

    rows = chosen.mapInArrow(count, "what string, n long").groupBy("what").agg(F.sum("n")).collect()
    return fit_pages(dict(map(tuple, rows)))


def main_text(html: str | None, model: TreeModel) -> str:
    """Text of the content blocks in page order, one line each."""
    blocks = page_blocks(html)
    hidden = unseen(blocks)
    lines: dict[tuple[int, int], list[str]] = {}
    for i, (block, chance) in enumerate(zip(blocks, model.marginals(blocks))):
        if not hidden[i] and chance >= 0.5:
            for order, text in block.text:
                lines.setdefault((order, i), []).append(text)
    joined = (" ".join("".join(lines[key]).split()) for key in sorted(lines))
    return "\n".join(line for line in joined if line)


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Every input row with its ``main_text`` appended; empty for null or contentless pages."""
    kept = pages.drop("main_text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, model) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "main_text"])

    return kept.mapInArrow(extract, extended(kept, "main_text string"))
