"""Extract the main text of web pages by minimum cut.

A page is read as a list of text blocks. A logistic regression, trained from pages whose main text is
known, gives each block a cost for being called boilerplate and one for being called content;
neighbours on the page and in the document tree have a cost for being labelled differently. The
cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import math
import random
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import table

# Elements that never hold text of the page, and elements without an end tag.
SILENT = frozenset("script style noscript template head title textarea select option button svg math iframe object canvas audio video".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# What the names of elements, classes and ids say about the text in them.
AWAY = regex.compile(r"nav|navbar|navigation|menu|header|masthead|footer|aside|sidebar|complementary|contentinfo|form|dialog|ads?|adverts?|advertisement|banner|sponsor(ed)?|promo|cookies?|consent|notice|comments?|disqus|repl(y|ies)|respond|share|sharing|social|related|breadcrumbs?|pagination|newsletter|subscribe|widgets?|popup|modal|login|search|copyright|legal")
HERE = regex.compile(r"(?<![a-z])(article|main|post|entry|story|content|body-?text)(?![a-z])")
# Words that only say where or what a part of a page is: "site-footer" is a footer, "related-work" need not be boilerplate.
PLACES = frozenset("site page main top bottom left right area list box container wrapper wrap block section inner outer item items bar link links button buttons icons global primary secondary post posts article articles stories content thread text".split())
NAME_WORDS = regex.compile(r"\p{Lu}?\p{Ll}+|\p{Lu}+")
# Elements of running text: a name on them tells how they look rather than what part of the page they are.
PROSE = frozenset("blockquote figure h1 h2 h3 h4 h5 h6 pre".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SPACE = regex.compile(r"\s+")
#: Pages that the classifier is trained on at most.
TRAIN_PAGES = 2_000
#: Costs of labelling two neighbours differently: side by side, and next under the same parent.
SIDE, PARENT = 0.4, 0.8


@dataclass
class Block:
    parent: int
    here: bool
    away: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return SPACE.sub(" ", "".join(self.parts)).strip()


def named_away(tag: str, names: list[str], here: bool) -> int:
    """How surely names tell boilerplate: 2 if one consists of such words, 1 if one merely has such a word, else 0.

    ``here`` says that the element is inside an article, whose own header holds its title.
    """
    sure = 0
    for name in (tag, *names):
        words = [w.lower() for w in NAME_WORDS.findall(name)]
        away = [bool(AWAY.fullmatch(w)) and not (here and w == "header") for w in words]
        if any(away):
            sure = max(sure, 2 if all(a or w in PLACES for a, w in zip(away, words)) else 1)
    return min(sure, 1) if tag in PROSE else sure


class _Reader(HTMLParser):
    """Collects blocks; unclosed and stray tags are taken as browsers do in the common cases."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: tag, number, whether content is named on the way, how surely boilerplate is, whether silent.
        self.open: list[tuple[str, int, bool, int, bool]] = [("", 0, False, 0, False)]
        self.seen = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "br" and self.blocks:
                self.handle_data(" ")
            self.fresh |= tag not in INLINE
            return
        if tag in CLOSES_P and any(o[0] == "p" for o in self.open):
            self.handle_endtag("p")
        if tag in ("li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1][0] == tag:
            self.open.pop()
        _, _, here, away, silent = self.open[-1]
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
        within = here or away < 2 and bool(HERE.search(" ".join([tag, *names]).lower().replace("_", "-")))
        if tag not in ("body", "html", "article", "main"):
            away = max(away, named_away(tag, names, here))
        self.seen += 1
        hidden = any(k == "hidden" or k == "style" and v and "display:none" in v.replace(" ", "") for k, v in attrs)
        self.open.append((tag, self.seen, within, away, silent or hidden or tag in SILENT))
        self.fresh |= tag not in INLINE

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
        self.fresh |= tag not in INLINE

    def handle_data(self, data: str) -> None:
        _, _, here, away, silent = self.open[-1]
        if silent or self.fresh and not data.strip():
            return
        if self.fresh:
            outer = next(o for o in reversed(self.open) if o[0] not in INLINE)
            holder = self.open[max(0, self.open.index(outer) - 1)]
            self.blocks.append(Block(holder[1], here, away, outer[0] in ("h1", "h2", "h3", "h4", "h5", "h6")))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if any(o[0] == "a" for o in self.open):
            self.blocks[-1].linked += len(data)


def read_blocks(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return [b for b in reader.blocks if b.text()]


def features(block: Block) -> list[float]:
    """Named as content, surely and perhaps named as boilerplate, share of linked text outside and inside of an article, size, heading, ends like a sentence."""
    text = block.text()
    size = min(4.0, math.log1p(len(text) / 40))
    linked = min(1.0, block.linked / len(text))
    return [
        float(block.here), float(block.away == 2), float(block.away == 1), 0.0 if block.here else linked, linked if block.here else 0.0,
        size, float(block.heading), float(text[-1] in ".!?…。"),
    ]


# Markup around the parts of made pages.
MADE_ARTICLES = ["<article>{}</article>", "<main>{}</main>", '<div class="post-body">{}</div>', "<div>{}</div>", "<div>{}</div>"]
MADE_TEXTS = [
    "<p>{}.</p>", "<p>{}.</p>", "<p>{}!</p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}.</blockquote>", '<p>{}, <a href="/x">as told</a>.</p>',
    '<section class="related-work"><p>{}.</p></section>', '<blockquote class="social">{}.</blockquote>', '<h2 class="legal">{}</h2>',
]
# Text that is one link belongs to an article if the article is named as such.
MADE_LINKS = ['<p><a href="/x">{}</a></p>', '<ul><li><a href="/x">{}</a></li></ul>', '<p><a href="/x">{}</a>.</p>']
MADE_REST = [
    "<nav>{}</nav>", '<div class="menu">{}</div>', "<header>{}</header>", "<footer>{}.</footer>", "<aside>{}.</aside>", '<div class="ad">{}!</div>',
    '<div id="comments"><p>{}.</p></div>', '<div class="cookie-notice">{}.</div>', "<form><p>{}</p></form>", '<nav><ul><li><a href="/x">{}</a></li></ul></nav>',
]
MADE_LOOSE = ['<div><a href="/x">{}</a></div>', '<ul><li><a href="/x">{}</a></li></ul>', '<div class="spring-promo"><a href="/x">{}</a></div>']


def example_page(number: int) -> tuple[str, str]:
    """Markup and main text of a page made by rule, for use where no pages with known text exist."""
    pick = random.Random(number)
    count = iter(range(10_000))

    def words(most: int) -> str:
        return " ".join(f"{'word' * pick.randint(1, 2)}{number}x{next(count)}" for _ in range(pick.randint(1, most)))

    def rest(most: int, kinds: list[str]) -> str:
        return "".join(pick.choice(kinds).format(words(pick.choice((4, 30)))) for _ in range(pick.randint(1, most)))

    around = pick.choice(MADE_ARTICLES)
    texts = MADE_TEXTS if around == "<div>{}</div>" else MADE_TEXTS + MADE_LINKS
    article = "<h1>" + words(9) + "</h1>" + "".join(pick.choice(texts).format(words(pick.choice((6, 60, 60)))) for _ in range(pick.randint(2, 9)))
    text = "\n".join(b.text() for b in read_blocks(article))
    # Articles hold boilerplate too, but never the article's own header.
    inner = rest(1, [r for r in MADE_REST if "header" not in r]) if pick.random() < 0.3 else ""
    return f"<body>{rest(4, MADE_REST + MADE_LOOSE)}{around.format(article + inner)}{rest(4, MADE_REST + MADE_LOOSE)}</body>", text


def example_pages(spark: SparkSession, rows: int = 400) -> DataFrame:
    """Pages (html, text) made by rule."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([example_page(int(i)) for i in batch["id"]], columns=["html", "text"])

    return spark.range(rows).mapInPandas(made, "html string, text string")


def train(examples: DataFrame, max_pages: int = TRAIN_PAGES) -> list[float]:
    """Weights of the features, and the constant last, fitted on at most ``max_pages`` pages (html, text).

    ``text`` is a page's known main text with one line for each block; blocks that are no line of it are boilerplate.
    """

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for html, text in zip(batch["html"], batch["text"]):
                lines = set((text or "").split("\n"))
                rows += [(features(b), float(b.text() in lines)) for b in read_blocks(html or "")]
            yield pd.DataFrame(rows, columns=["found", "label"])

    blocks = examples.select("html", "text").limit(max_pages).mapInPandas(labelled, "found array<double>, label double")
    model = LogisticRegression(regParam=0.002, maxIter=50).fit(blocks.select(array_to_vector("found").alias("features"), "label"))
    return [*model.coefficients.toArray().tolist(), model.intercept]


def content_score(block: Block, weights: list[float]) -> float:
    """How much speaks for content, less what speaks for boilerplate: the log of the odds."""
    return weights[-1] + sum(w * v for w, v in zip(weights, features(block)))


def source_side(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes at the least cost, by maximum flow.

    A node with gain g costs g if it is not taken (g > 0) or -g if it is; each edge (a, b, cost)
    costs that much if only one end is taken. Returns which nodes are taken.
    """
    source, sink = len(gains), len(gains) + 1
    near: list[list[int]] = [[] for _ in range(len(gains) + 2)]
    to: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, there: float, back: float) -> None:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, gain in enumerate(gains):
        connect(*((source, i) if gain > 0 else (i, sink)), abs(gain), 0.0)
    for a, b, cost in edges:
        connect(a, b, cost, cost)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in near[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(len(gains))]
        tried = [0] * len(near)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[full] ^ 1]
                del path[full:]
            while tried[at] < len(near[at]):
                e = near[at][tried[at]]
                if room[e] > 1e-9 and level.get(to[e], -1) == level[at] + 1:
                    break
                tried[at] += 1
            else:
                if not path:
                    break
                at = to[path.pop() ^ 1]
                tried[at] += 1
                continue
            path.append(e)
            at = to[e]


def main_text(html: str | None, weights: list[float]) -> str:
    """Main text of a page: one line for each block of the article; empty for an empty or null page."""
    blocks = read_blocks(html or "")
    last: dict[int, int] = {}
    edges = [(i - 1, i, SIDE) for i in range(1, len(blocks)) if blocks[i].away == blocks[i - 1].away]
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, PARENT))
        last[block.parent] = i
    taken = source_side([content_score(b, weights) for b in blocks], edges)
    return "\n".join(b.text() for b, t in zip(blocks, taken) if t)


def extract(pages: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Return (page_id, url, text) for each page of (page_id, url, html).

    ``examples`` are pages (html, text) with known main text to train from; by default they are made by rule.
    A page without an article has an empty text. Repeated rows stay repeated; other columns are ignored.
    """
    weights = train(examples if examples is not None else example_pages(pages.sparkSession))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].astype({"page_id": "Int64"}).assign(text=[main_text(h, weights) for h in batch["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(texts, "page_id bigint, url string, text string")


def run_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract(table(spark, sf_dir, "pages")).selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
