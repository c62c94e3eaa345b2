"""The main text of web pages, chosen block by block with a conditional random field.

A page is read as a chain of leaf blocks, the runs of text between block
elements.  Each block is described by its ancestors' tags, classes and ids and
by its text; the field weighs these descriptions and how labels follow each
other, and Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.tables import corpus_table

# Elements that stand inside a line of text and do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements without an end tag, and elements whose text is never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript textarea select option button svg title iframe".split())
# Elements that end an open one of their own kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

# The only elements that may stand in a page's head; any other one ends it.
IN_HEAD = frozenset("head html title meta link base style script noscript template".split())
# Names of parts that are no main text wherever they stand, also inside an article.
APART = frozenset("form nav aside footer comment comments reply replies discussion ad ads advert sponsored promo newsletter "
                  "signup related share social cookie notice banner".split())

_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text with the names of its ancestors, outermost first."""

    text: str
    path: tuple[str, ...]
    linked: int = 0


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.hidden = self.links = self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(Block(text, tuple(name for _, name in self.open), self.linked))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.links += tag == "a"
        if tag not in IN_HEAD and any(t == "head" for t, _ in self.open[:3]):
            self._close(next(k for k, (t, _) in enumerate(self.open) if t == "head"))
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in SIBLINGS and self.open and self.open[-1][0] == tag:
            self._close(len(self.open) - 1)
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            self.open.append((tag, " ".join([tag, *_NAME.findall(names)])))
            self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break

    def _close(self, at: int) -> None:
        self.hidden -= sum(t in HIDDEN for t, _ in self.open[at:])
        del self.open[at:]
        self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space evened out."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def path_features(path: tuple[str, ...]) -> list[str]:
    """The tags and names of all ancestors, and the innermost two with their place."""
    words = {w for name in path for w in name.split()}
    return [f"in {w}" for w in words] + [f"{k} {name.split()[0]}" for k, name in enumerate(reversed(path[-2:]))]


def text_features(block: Block) -> list[str]:
    """Length, share of links, and how the text begins and ends."""
    size = len(block.text)
    return [f"size {min(8, size.bit_length())}", f"links {min(3, 4 * block.linked // size)}",
            f"stop {block.text[-1] in '.!?…:»”'}", f"mark {block.text[0] in '©®™→«»|'}"]


@dataclass
class Field:
    """A chain of two labels: feature weights for "main text" and a weight for each step between labels."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, blocks: list[Block], paths: dict[tuple[str, ...], float]) -> list[float]:
        """The weight of each block for the main text; ``paths`` remembers those of the ancestors."""
        found = []
        for b in blocks:
            if b.path not in paths:
                paths[b.path] = sum(self.weights.get(f, 0.0) for f in path_features(b.path))
            found.append(paths[b.path] + sum(self.weights.get(f, 0.0) for f in text_features(b)))
        return found

    def decode(self, scores: list[float]) -> list[int]:
        """The best labelling of a page (Viterbi)."""
        best, back = [0.0, 0.0], []
        for k, score in enumerate(scores):
            choice = [max((0, 1), key=lambda p: best[p] + self.steps[p][y]) if k else 0 for y in (0, 1)]
            best = [best[choice[y]] + (self.steps[choice[y]][y] if k else 0) + y * score for y in (0, 1)]
            back.append(choice)
        label, labels = int(best[1] > best[0]), []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return labels[::-1]

    def marginals(self, scores: list[float]) -> tuple[list[float], list[list[float]]]:
        """The probability of "main text" for each block, and how often each step is expected."""
        def normal(pair: list[float]) -> list[float]:
            total = sum(pair)
            return [v / total for v in pair]

        emit = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in scores]
        step = [[math.exp(v) for v in row] for row in self.steps]
        ahead = [normal(list(emit[0]))]
        for e in emit[1:]:
            ahead.append(normal([e[y] * sum(ahead[-1][p] * step[p][y] for p in (0, 1)) for y in (0, 1)]))
        behind, expected = [1.0, 1.0], [[0.0, 0.0], [0.0, 0.0]]
        chances = [0.0] * len(emit)
        for k in range(len(emit) - 1, -1, -1):
            chances[k] = normal([ahead[k][y] * behind[y] for y in (0, 1)])[1]
            if k:
                joint = [[ahead[k - 1][p] * step[p][y] * emit[k][y] * behind[y] for y in (0, 1)] for p in (0, 1)]
                total = sum(map(sum, joint))
                expected = [[expected[p][y] + joint[p][y] / total for y in (0, 1)] for p in (0, 1)]
                behind = normal([sum(step[p][y] * emit[k][y] * behind[y] for y in (0, 1)) for p in (0, 1)])
        return chances, expected


def fit_field(pages: list[tuple[list[Block], list[int]]], rounds: int = 8, rate: float = 0.3,
              shrink: float = 1e-4) -> Field:
    """Maximise the likelihood of labelled pages by adaptive gradient steps."""
    model, grown = Field(defaultdict(float)), defaultdict(lambda: 1e-6)
    order = random.Random(7)
    for _ in range(rounds):
        for blocks, labels in order.sample(pages, len(pages)):
            if not blocks:
                continue
            chances, expected = model.marginals(model.scores(blocks, {}))
            slope: dict[str, float] = defaultdict(float)
            for b, y, p in zip(blocks, labels, chances):
                for f in (*path_features(b.path), *text_features(b)):
                    slope[f] += y - p
            for f, g in slope.items():
                g -= shrink * model.weights[f]
                grown[f] += g * g
                model.weights[f] += rate * g / math.sqrt(grown[f])
            for before, after in zip(labels, labels[1:]):
                expected[before][after] -= 1
            for p in (0, 1):
                for y in (0, 1):
                    grown[p, y] += expected[p][y] ** 2
                    model.steps[p][y] -= rate * expected[p][y] / math.sqrt(grown[p, y])
    return Field(dict(model.weights), model.steps)


# Page layouts for training.  {main} stands for paragraphs of an article, {item} for a short text in it,
# {side} for other short text of a page, and {talk} for whole sentences that are not part of the article.
LAYOUTS = (
    '<header class="site-header"><p>{side}</p></header><nav><ul><li><a>{side}</a></li><li><a>{side}</a></li></ul></nav>'
    '<main><article>{main}</article></main><aside><h3>{side}</h3><p>{talk}</p></aside><footer>{side}</footer>',
    '<div id="header">{side}</div><div class="menu nav"><a>{side}</a> <a>{side}</a></div><div id="content" class="post '
    'entry">{main}</div><div id="sidebar" class="widget"><p>{talk}</p></div><div id="footer" class="copyright">{side}</div>',
    '<div class="cookie notice banner"><p>{talk}</p></div><article>{main}<div class="ad advert sponsored"><p>{talk}</p>'
    '</div>{main}<section class="comments" id="comments"><div class="comment"><p>{talk}</p></div><div class="comment">'
    '<p>{talk}</p></div></section></article><footer><p>{talk}</p></footer>',
    '<nav class="breadcrumb"><a>{side}</a></nav><article><header><h1>{side}</h1></header>{main}<aside class="related">'
    '<p>{talk}</p></aside>{main}<form class="newsletter signup"><label>{side}</label><p>{talk}</p></form></article>'
    '<div class="share social"><a>{side}</a></div>',
    '<table><tr><td class="navigation"><a>{side}</a></td><td class="main text body">{main}</td><td class="right ads">'
    '{talk}</td></tr></table><div class="legal disclaimer">{talk}</div>',
    '<nav><ul><li><a>{side}</a></li></ul></nav><article><h1>{item}</h1>{main}<ul><li>{item}</li><li>{item}</li><li>{item}</li>'
    '</ul>{main}<blockquote>{item}</blockquote><form><p>{talk}</p><label>{side}</label></form><div class="comments"><h3>{side}</h3>'
    '<ul><li>{talk}</li><li>{side}</li></ul></div></article><footer><ul><li>{side}</li></ul></footer>',
    '<header>{side}</header><main><h2>{item}</h2>{main}<ol><li>{item}</li><li>{item}</li></ol><table><tr><th>{item}</th><td>{item}</td>'
    '</tr></table><div class="ad">{talk}</div>{main}<pre>{item}</pre><section id="comments"><p>{talk}</p><p>{side}</p></section>'
    '</main><aside><ul><li>{side}</li></ul></aside>',
    '<div role="dialog" class="popup modal consent"><p>{talk}</p></div><div role="main" class="story content">{main}</div>'
    '<div role="complementary" class="promo"><p>{talk}</p></div><div class="replies discussion"><p>{talk}</p></div>',
)


def labelled_pages(pages: list[str], seed: int = 11) -> list[tuple[list[Block], list[int]]]:
    """Training pages with a label for each block.

    A page that marks its article with an ``article`` or ``main`` element is
    labelled by it, without the parts inside that are named as something else.  Its paragraphs and other texts also fill one of the
    ``LAYOUTS``, where their roles are known, so that the field learns the
    names under which pages keep their articles, notices and comments.
    """
    order, found = random.Random(seed), []
    for number, html in enumerate(pages):
        blocks = leaf_blocks(html)
        marked = [int(any(n.split()[0] in ("article", "main") for n in b.path) and APART.isdisjoint(" ".join(b.path).split()))
                  for b in blocks]
        main = [b.text for b, y in zip(blocks, marked) if y]
        side = [b.text for b, y in zip(blocks, marked) if not y]
        if not main or not side:
            continue
        found.append((blocks, marked))
        roles: dict[str, int] = {}

        def fill(slot: re.Match) -> str:
            kind = slot[1]
            texts = order.choices(main, k=order.randint(1, 5)) if kind == "main" else [order.choice(side if kind == "side" else main)]
            if kind == "item":
                texts = [" ".join(texts[0].split()[:order.randint(1, 9)])]
            out = []
            for text in texts:
                key = f"{len(roles)} {text}"
                roles[key] = int(kind in ("main", "item"))
                escaped = key.replace("&", "&amp;").replace("<", "&lt;")
                out.append(f"<p>{escaped}</p>" if kind == "main" else escaped)
            return "".join(out)

        page = leaf_blocks(re.sub(r"{(\w+)}", fill, LAYOUTS[number % len(LAYOUTS)]))
        labels = [roles.get(b.text, 0) for b in page]
        for b in page:
            b.text = b.text.partition(" ")[2] or b.text
        found.append((page, labels))
    return found


def extract_main_text(pages: DataFrame, model: Field) -> DataFrame:
    """Add ``text``, the main text of each ``html``, and ``n_chars``, its code points.

    Blocks keep their order and are joined by line feeds.  A null or empty page
    has an empty text, as has one without main text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        field_, paths = shared.value, {}
        for column in batches:
            if len(paths) > 100_000:
                paths.clear()
            texts = []
            for html in column:
                blocks = leaf_blocks(html)
                labels = field_.decode(field_.scores(blocks, paths))
                texts.append("\n".join(b.text for b, y in zip(blocks, labels) if y))
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_sample(pages: DataFrame, max_pages: int = 400, max_length: int = 100_000) -> list[str]:
    """At most ``max_pages`` distinct pages of up to ``max_length`` characters, those whose hashes are smallest.

    They are chosen by hash alone, and only their own html is sent to the driver.
    """
    short = pages.where(F.length("html") <= max_length).select("html", F.xxhash64("html").alias("h"))
    chosen = [r["h"] for r in short.select("h").distinct().orderBy("h").limit(max_pages).collect()]
    found = short.where(F.col("h").isin(chosen)).groupBy("h").agg(F.first("html").alias("html"))
    return [r["html"] for r in sorted(found.collect())]


def page_texts(spark: SparkSession, folder: str, max_pages: int = 400) -> DataFrame:
    """The main text of all pages, with a field trained on at most ``max_pages`` of them."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_field(labelled_pages(page_sample(pages, max_pages)))).drop("html")
