"""Main-text extraction by labelling a page's blocks in context.

A page is read as the sequence of its text blocks. Each has a vector made of its
tag path (element names, class and id words) and of its hashed words; a
bidirectional LSTM over the whole sequence decides which blocks are main text.
"""

from __future__ import annotations

import html
import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm import lstm
from hearth.llm.tasks import Shared, extended
from hearth.llm.training import sample_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A comment or a tag. A quote opens a value only after an equals sign; a stray one is part of
# the tag.
TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)"""
                   r"""((?:[^>=]++|=(?:\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+)>"""
                   r"""|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"\w+")

# Elements whose content is never text of the page. A head is not among them: its end tag
# may be left out, and all that can stand in it is hidden or empty.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "select", "button",
          "textarea", "object", "canvas", "annotation", "annotation-xml", "noembed", "noframes"}
# Those whose content is plain text up to their end tag, whatever it looks like.
RAW_TEXT = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes"}
# Elements that run within a line of text; all others begin a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del",
          "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle",
          "mpadded", "mphantom", "merror", "menclose", "maction", "mfrac", "msqrt", "mroot",
          "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts",
          "mprescripts", "mtable", "mtr", "mtd"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}

PATH_BUCKETS = 2048
WORD_BUCKETS = 1024
UNITS = 16

# Pages that the model learns from, and their largest number of characters.
TRAINING_PAGES = 300
LONGEST_PAGE = 100_000

# Names that page authors give to parts beside the main text, and to the main text.
ASIDE_NAMES = """nav menu navbar breadcrumb header banner masthead topbar footer bottom copyright
sidebar aside widget related recommended popular tags share social cookie consent notice alert
popup modal ad ads advert advertisement sponsor promo newsletter subscribe signup form search login
comment comments reply replies respond disqus discussion pagination pager toolbar author-bio
""".split()
MAIN_NAMES = """article content main post entry story text body article-body post-content
entry-content main-content page-content""".split()

# Pages to learn from beside those of the table, which may mark none. Made up.
BUILT_IN_PAGES = ["""<body><nav><a href=/>Home</a> <a href=/a>News</a> <a href=/b>Sport</a></nav>
<article><h1>Ferry line reopens</h1><p>After two winters of repairs the ferry across the sound runs
again. The first boat left at dawn with forty passengers.<p>The harbour office expects twice as many
by summer, when the school on the far shore opens.</article>
<aside><h3>Most read</h3><ul><li><a href=/c>Bridge tolls rise</a><li><a href=/d>Storm warning</a></ul>
</aside><footer>Copyright. All rights reserved. <a href=/t>Terms</a></footer></body>""",
                  """<body><header>Kitchen notes</header><div class=cookie>We use cookies.</div>
<main><h2>Bean soup</h2><p>Soak the beans overnight.</p><ul><li>500 g of beans<li>two onions</ul>
<p>Boil them slowly for two hours, then add salt, oil and a little vinegar to taste.</p>
<div class=comments><p>Lovely recipe, thanks!</p><p>Mine needed three hours.</p></div></main>
<form>Subscribe to our newsletter</form><footer>Contact Privacy</footer></body>""",
                  """<body><div class=banner>Sale: half price today only</div>
<article><p>The committee met on Tuesday to discuss the budget.</p><blockquote>We can't spend what we
don't have, said the treasurer.</blockquote><p>A vote is due next month.</p></article>
<div class=related>You may also like</div><div class=share>Share this page</div></body>"""]


@dataclass
class Block:
    """A run of text between two block elements, with its ancestors' names."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order: character references decoded, white
    space made single spaces, blocks without text left out."""
    page = page or ""
    out: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    in_link = links = 0
    hidden = ""
    at = 0

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, tuple(s for s in stack if s[0] not in INLINE),
                             min(1.0, links / len(text))))
        parts.clear()
        links = 0

    while tag := TOKEN.search(page, at):
        if not hidden and tag.start() > at:
            parts.append(page[at:tag.start()])
            links += (tag.start() - at) * bool(in_link)
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW_TEXT and not tag[1]:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
        if not name or hidden and not (tag[1] and name == hidden):
            continue
        if tag[1]:
            if hidden:
                hidden = ""
                continue
            if name == "a":
                in_link = 0
            if name not in INLINE:
                close()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name in HIDDEN and (name in RAW_TEXT or not tag[3].endswith("/")):
            close()
            hidden = name
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close()
            # A paragraph ends where the next block begins.
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p" or stack[i][0] == name == "li":
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        if name == "a":
            in_link = 1
        if name not in VOID and name != "head" and not tag[3].endswith("/"):
            names = " ".join(a or b or c for a, b, c in NAMES.findall(tag[3])) if tag[3] else ""
            stack.append((name, *(w.lower() for w in NAME_WORD.findall(names))))
    if not hidden and at < len(page):
        parts.append(page[at:])
    close()
    return out


class _Buckets(dict):
    """Bucket numbers of words, remembered up to a bound."""

    def __init__(self, first: int, many: int):
        super().__init__()
        self.first, self.many = first, many

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self.first + zlib.crc32(word.encode("utf-8", "surrogatepass")) % self.many
        self[word] = value
        return value


PATHS, WORDS = _Buckets(0, PATH_BUCKETS), _Buckets(PATH_BUCKETS, WORD_BUCKETS)


def vectors(page: list[Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of a page's blocks ``(ids, weights, block of each)`` and
    dense ones: length, share of links, place on the page."""
    ids, weights, owner = [], [], []
    for i, block in enumerate(page):
        path = {name for element in block.path for name in element}
        last = block.path[-1][0] if block.path else ""
        own = [PATHS[n] for n in sorted(path)] + [PATHS["/" + last]]
        words = WORD.findall(block.text.lower())
        ids += own
        ids += map(WORDS.__getitem__, words)
        weights += [1.0] * len(own) + [0.3 / max(1, len(words))] * len(words)
        owner += [i] * (len(own) + len(words))
    dense = np.array([[np.log1p(len(b.text)) / 8, b.linked, i / max(1, len(page) - 1), 1]
                      for i, b in enumerate(page)], np.float32).reshape(-1, 4)
    return np.array(ids, np.int64), np.array(weights, np.float32), np.array(owner, np.int64), dense


@dataclass
class BlockLabeller:
    """Weights of the feature table, the two directions and the output."""

    weights: dict[str, np.ndarray]

    def run(self, pages: list[list[Block]], grad: np.ndarray | None = None):
        """Probability of main text for every block (pages, longest page); with
        the true labels (NaN where none) the gradients instead."""
        w = self.weights
        longest = max(map(len, pages))
        x = np.zeros((longest, len(pages), 8 * UNITS), np.float32)
        real = np.zeros((longest, len(pages)), np.float32)
        made = [vectors(p) for p in pages]
        for j, (ids, weight, owner, dense) in enumerate(made):
            n = len(dense)
            real[:n, j] = 1
            rows = w["features"][ids] * weight[:, None]
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            x[:n, j] = np.add.reduceat(rows, firsts) + dense @ w["dense"]
        half = 4 * UNITS
        ahead, kept = lstm.forward(x[:, :, :half], w["ahead"], real)
        back, kept_back = lstm.forward(x[::-1, :, half:], w["back"], real[::-1])
        both = np.concatenate([ahead, back[::-1], np.ones((*real.shape, 1), np.float32)], 2)
        p = lstm.sigmoid(both @ w["out"])
        if grad is None:
            return p.T
        miss = np.where(np.isnan(grad), 0, p - np.nan_to_num(grad)).astype(np.float32)
        miss /= max(1, (~np.isnan(grad)).sum())
        dboth = miss[:, :, None] * w["out"]
        dx, dahead = lstm.backward(dboth[:, :, :UNITS], kept)
        dx_back, dback = lstm.backward(dboth[::-1, :, UNITS:2 * UNITS], kept_back)
        dx = np.concatenate([dx, dx_back[::-1]], 2)
        features, dense_grad = np.zeros_like(w["features"]), np.zeros_like(w["dense"])
        for j, (ids, weight, owner, dense) in enumerate(made):
            np.add.at(features, ids, dx[owner, j] * weight[:, None])
            dense_grad += dense.T @ dx[:len(dense), j]
        return {"features": features, "dense": dense_grad, "ahead": dahead, "back": dback,
                "out": np.einsum("tbk,tb->k", both, miss)}


def _marked(page: list[Block]) -> list[bool] | None:
    """Which blocks are main text where the page says so itself: inside its
    article or main element and in no part named otherwise; None if it has none."""
    aside = set(ASIDE_NAMES)
    inside = [any(e[0] in ("article", "main") for e in b.path) for b in page]
    return [m and not any(n in aside for e in b.path for n in e)
            for b, m in zip(page, inside)] if any(inside) else None


def _rearranged(page: list[Block], main: list[bool], rng: np.random.Generator
                ) -> tuple[list[Block], list[float]]:
    """The page as another site might build it: its parts renamed, and pieces of
    its text repeated in further parts beside, before, behind and inside the main
    text, so that names and places tell the parts apart and not their words."""
    def names(words: list[str], tags: list[str]) -> tuple[str, ...]:
        return (str(rng.choice(tags)), *str(rng.choice(words)).split("-"))

    wrap = names(MAIN_NAMES, ["div", "section", "article", "main", "td"])
    out: list[Block] = []
    labels: list[float] = []

    def aside(prefix: tuple = ()) -> None:
        name = str(rng.choice(ASIDE_NAMES))
        part = (name,) if name in ("nav", "header", "footer", "aside", "form") \
            and rng.random() < 0.5 else (str(rng.choice(["div", "section", "ul", "p", "aside"])),
                                         *name.split("-"))
        for _ in range(int(rng.integers(1, 5))):
            source = page[int(rng.integers(len(page)))]
            words = source.text.split()
            text = " ".join(words[:int(rng.integers(1, 60))])
            inner = (str(rng.choice(["p", "li", "div", "h3"])),)
            out.append(Block(text, (("html",), ("body",), *prefix, part, inner),
                             float(rng.random() < 0.3)))
            labels.append(0.0)

    for _ in range(int(rng.integers(0, 4))):
        aside()
    for block, is_main in zip(page, main):
        if is_main:
            last = block.path[-1] if block.path else ("p",)
            if last[0] in ("article", "main"):
                last = wrap
            out.append(Block(block.text, (("html",), ("body",), wrap, last), block.linked))
            labels.append(1.0)
            if rng.random() < 0.1:
                aside((wrap,))
    for _ in range(int(rng.integers(0, 4))):
        aside((wrap,) if rng.random() < 0.3 else ())
    return out, labels


def train(pages: list[str], epochs: int = 12, seed: int = 3) -> BlockLabeller:
    """Learn from ``pages`` that mark their main text, and from the built-in ones."""
    rng = np.random.default_rng(seed)
    width = 8 * UNITS

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    model = BlockLabeller({"features": start(PATH_BUCKETS + WORD_BUCKETS, width),
                           "dense": start(4, width), "ahead": start(UNITS, 4 * UNITS),
                           "back": start(UNITS, 4 * UNITS), "out": start(2 * UNITS + 1)})
    read = [(b, m) for b in map(blocks, [*pages, *BUILT_IN_PAGES])
            if b and (m := _marked(b))]
    adam = lstm.Adam(model.weights, 0.01)
    for _ in range(epochs):
        # Few pages are read several times, each time rearranged in another way.
        order = np.resize(rng.permutation(len(read)), max(len(read), TRAINING_PAGES))
        for at in range(0, len(order), 30):
            batch = [(read[i][0], [float(m) for m in read[i][1]]) if rng.random() < 0.3
                     else _rearranged(*read[i], rng) for i in order[at:at + 30]]
            batch = [b for b in batch if b[0]]
            truth = np.full((max(len(p) for p, _ in batch), len(batch)), np.nan)
            for j, (_, labels) in enumerate(batch):
                truth[:len(labels), j] = labels
            adam.update(model.run([p for p, _ in batch], truth))
    return model


def main_text(model: BlockLabeller, pages: list[str | None]) -> list[str]:
    """The main text of each page."""
    read = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(read) if b), key=lambda i: len(read[i]))
    at = 0
    while at < len(order):
        # Pages of similar length together; a bounded number of blocks at once.
        many = max(1, min(256, 20_000 // len(read[order[at]])))
        own = order[at:at + many]
        if len(read[own[-1]]) > 2 * len(read[own[0]]) + 20:
            own = [i for i in own if len(read[i]) <= 2 * len(read[own[0]]) + 20]
        at += len(own)
        for i, p in zip(own, model.run([read[i] for i in own])):
            out[i] = "\n\n".join(b.text for b, q in zip(read[i], p) if q >= 0.5)
    return out


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``pages`` (``html`` and any other columns) with ``html`` replaced by
    ``text``, the main text: blocks in page order, joined by an empty line.

    A page that is null, empty or has no main text gets an empty text. Repeated rows
    get the same text each; a column named ``text`` is replaced.
    """
    shared = Shared(pages.sparkSession.sparkContext, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = main_text(shared.value, part.column("html").to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {n: part.column(n) for n in part.schema.names if n != "html"}
                    | {"text": pa.array(texts, pa.string())})

    pages = pages.drop("text")
    return pages.mapInArrow(run, extended(pages.drop("html").schema, "text string"))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, by a model that learns from
    ``TRAINING_PAGES`` of them that mark their main text."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[\\s>]"))
    sample = sample_texts(marked, "html", TRAINING_PAGES, LONGEST_PAGE)
    found = extract(pages.select("page_id", "url", "html"), train(sample))
    return found.withColumn("n_chars", F.length("text").cast("long"))
