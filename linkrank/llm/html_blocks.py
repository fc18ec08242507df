"""Extract the main text of web pages by labelling their blocks in context.

A page is a sequence of text blocks.  A bidirectional LSTM reads for each block its
tag path (tags, classes and ids of the elements around it) and hashed words, and
labels it as main text or not with the whole page in view.

The network is small, written in numpy, and trained at the start of a job on a
bounded sample of the pages.  Pages that mark their article by name label
themselves; copies of them with other names for the article, and with menus,
adverts, notices, forms and reader comments put between and around its blocks,
teach it layouts that the sample doesn't have.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Training takes so many pages at most, of up to this many characters.
SAMPLE_PAGES = 300
SAMPLE_LENGTH = 40_000
EPOCHS = 12
HIDDEN = 12
PATH_SIZE, WORD_SIZE = 256, 32
BATCH_PAGES = 64

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is no text of the page.
HIDDEN_ELEMENTS = frozenset("script style title noscript template iframe textarea svg object".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
CLOSED_BY_SAME = frozenset("p li dt dd tr td th option".split())

ARTICLE_NAMES = frozenset("article main articlebody post entry story content".split())
OTHER_NAMES = frozenset(
    "nav navbar menu header footer aside sidebar ad ads advert advertisement sponsored promo banner cookie notice consent "
    "popup modal form login signup subscribe newsletter comment comments respond reply related recommended share social "
    "breadcrumb breadcrumbs pagination widget toolbar copyright".split()
)


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    link: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = [x for value in NAMES.findall(attributes) for x in re.findall(r"[a-z]+", value.lower())] if attributes else []
    return (tag, *found)


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order, with white space as single spaces."""
    html = html or ""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            out.append(Block(tuple(x for _, names in stack for x in names), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while m := TAG.search(html, at):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        ends, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN_ELEMENTS:
            if not ends and not attributes.endswith("/"):
                over = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = over.end() if over else len(html)
            parts.append(" ")
        elif tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not ends
        else:
            close()
            if ends:
                depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag not in VOID and not attributes.endswith("/"):
                if stack and tag in CLOSED_BY_SAME and stack[-1][0] == tag:
                    stack.pop()
                stack.append((tag, _names(tag, attributes)))
    parts.append(html[at:])
    close()
    return out


def label_by_name(blocks: list[Block]) -> np.ndarray | None:
    """Main-text labels of a page that names its article, else None."""
    labels = np.array([bool(ARTICLE_NAMES & set(b.path)) and not OTHER_NAMES & set(b.path) for b in blocks], bool)
    return labels if labels.any() else None


ARTICLE_PATHS = (("article",), ("main",), ("div", "content"), ("div", "post", "body"), ("section", "entry"), ("div", "story", "text"), ("div", "article"))
OTHER_PATHS = tuple((tag, name) for name in sorted(OTHER_NAMES) for tag in ("div", "section", "ul")) + (
    ("nav",), ("header",), ("footer",), ("aside",), ("form",),
)


def varied(blocks: list[Block], labels: np.ndarray, random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The page with another name for its article, and other blocks put in between."""
    article = ARTICLE_PATHS[random.integers(len(ARTICLE_PATHS))]
    shared = tuple(x for x in ("html", "body") if all(x in b.path for b in blocks))  # what says nothing about a block
    pages: list[tuple[Block, bool]] = []
    for block, label in zip(blocks, labels, strict=True):
        while random.random() < 0.2:
            other = blocks[random.integers(len(blocks))].text.split()
            path = OTHER_PATHS[random.integers(len(OTHER_PATHS))]
            around = (*shared, *(article if random.random() < 0.5 else ()), *path, "p"[: random.integers(2)])
            pages.append((Block(tuple(x for x in around if x), " ".join(other[: random.integers(1, 40)]), float(random.random() < 0.3)), False))
        inner = tuple(x for x in block.path if x not in ARTICLE_NAMES)
        pages.append((Block((*inner, *article) if label else block.path, block.text, block.link), bool(label)))
    return [b for b, _ in pages], np.array([x for _, x in pages])


@lru_cache(maxsize=100_000)
def _place(name: str, size: int) -> int:
    return zlib.crc32(b"name " + name.encode("utf-8", "replace")) % size


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    out[[_place(name, PATH_SIZE) for name in path] or [0]] = 1
    return out


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block: tag path, hashed words, length and share of link text."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 2), np.float32)
    for row, b in zip(out, blocks, strict=True):
        row[:PATH_SIZE] = _path_vector(b.path)
        places = [_place(word, WORD_SIZE) for word in b.text.split()]
        row[PATH_SIZE:-2] = np.bincount(places, minlength=WORD_SIZE) / len(places)
        row[-2:] = np.log1p(len(b.text)) / 8, b.link
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, size: int = PATH_SIZE + WORD_SIZE + 2, hidden: int = HIDDEN, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": draw(2 * hidden, 1), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            start = np.zeros(4 * hidden, np.float32)
            start[hidden : 2 * hidden] = 1  # remember at first
            self.weights |= {f"x{way}": draw(size, 4 * hidden), f"h{way}": draw(hidden, 4 * hidden), f"b{way}": start}
        self.hidden = hidden

    def _read(self, way: str, x: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of ``x`` (steps, pages, size); unused steps keep the state."""
        w, n = self.weights, self.hidden
        ahead = x @ w[f"x{way}"] + w[f"b{way}"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, steps = [], []
        for t in range(len(x)):
            gates = ahead[t] + h @ w[f"h{way}"]
            i, f, o = (_sigmoid(gates[:, k * n : (k + 1) * n]) for k in range(3))
            g = np.tanh(gates[:, 3 * n :])
            on = used[t][:, None]
            c_new = np.where(on, f * c + i * g, c)
            squashed = np.tanh(c_new)
            h_new = np.where(on, o * squashed, h)
            steps.append((i, f, o, g, c, squashed, h, on))
            h, c = h_new, c_new
            states.append(h)
        return np.array(states), steps

    def _learn(self, way: str, x: np.ndarray, steps: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, self.hidden
        dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
        gates, recurrent = np.zeros((*x.shape[:2], 4 * n), np.float32), np.zeros_like(w[f"h{way}"])
        for t in reversed(range(len(x))):
            i, f, o, g, c, squashed, h, on = steps[t]
            dh = dh + slope[t]
            inner = np.where(on, dc + dh * o * (1 - squashed**2), 0)
            d = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * squashed * o * (1 - o) * on, inner * i * (1 - g**2)], 1)
            gates[t] = d
            recurrent += h.T @ d
            dh, dc = np.where(on, 0, dh) + d @ w[f"h{way}"].T, np.where(on, inner * f, dc)
        return {f"x{way}": np.einsum("tpi,tpj->ij", x, gates, optimize=True), f"h{way}": recurrent, f"b{way}": gates.sum((0, 1))}

    def _run(self, pages: list[np.ndarray]) -> tuple:
        steps = max(map(len, pages))
        x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
        used = np.zeros((steps, len(pages)), bool)
        for k, page in enumerate(pages):
            x[: len(page), k], used[: len(page), k] = page, True
        forward, steps_f = self._read("f", x, used)
        backward, steps_b = self._read("b", x[::-1], used[::-1])
        states = np.concatenate([forward, backward[::-1]], 2)
        return x, used, states, _sigmoid(states @ self.weights["out"] + self.weights["bias"])[..., 0], steps_f, steps_b

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Of main text, for the blocks of each page."""
        out = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        for at in range(0, len(order), BATCH_PAGES):
            some = order[at : at + BATCH_PAGES]
            p = self._run([pages[k] for k in some])[3]
            for column, k in enumerate(some):
                out[k] = p[: len(pages[k]), column]
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, rate: float = 0.01) -> None:
        """Adam on the log loss of all blocks."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        random, step = np.random.default_rng(7), 0
        by_length = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        batches = [by_length[k : k + 16] for k in range(0, len(by_length), 16)]
        for _ in range(epochs):
            for b in random.permutation(len(batches)):
                x, used, states, p, steps_f, steps_b = self._run([pages[k] for k in batches[b]])
                wanted = np.zeros_like(p)
                for column, k in enumerate(batches[b]):
                    wanted[: len(labels[k]), column] = labels[k]
                error = (np.where(used, p - wanted, 0) / used.sum())[..., None].astype(np.float32)
                slope, n = error @ self.weights["out"].T, self.hidden
                found = {"out": np.einsum("tpi,tpj->ij", states, error), "bias": error.sum((0, 1))}
                found |= self._learn("f", x, steps_f, slope[..., :n]) | self._learn("b", x[::-1], steps_b, slope[::-1, :, n:])
                step += 1
                for k, g in found.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * change).astype(np.float32)


def fit(pages: list[str]) -> Labeller:
    """Train on the pages that name their article, each as it is and varied, the more often the fewer there are."""
    copies = max(2, min(20, 4 * SAMPLE_PAGES // max(1, len(pages))))
    random = np.random.default_rng(11)
    examples = []
    for html in pages:
        blocks = blocks_of(html)
        labels = label_by_name(blocks)
        if labels is not None:
            examples += [(blocks, labels)] + [varied(blocks, labels, random) for _ in range(copies)]
    model = Labeller()
    if not examples:  # without any page to learn from, a plain one
        parts = [("nav", "Home"), ("article", "Some text of an article."), ("footer", "Contact")] * 3
        blocks = [Block(("html", "body", tag), text, 0.0) for tag, text in parts]
        examples = [varied(blocks, label_by_name(blocks), random) for _ in range(SAMPLE_PAGES)]
    model.train([vectors(b) for b, _ in examples], [y for _, y in examples])
    return model


def _sample(pages: DataFrame) -> list[str]:
    """The different pages with the smallest hashes, ``SAMPLE_PAGES`` at most; only they reach the driver."""
    hashed = pages.where(F.length("html") <= SAMPLE_LENGTH).select("html", F.xxhash64("html").alias("h"))
    least = [r.h for r in hashed.select("h").distinct().orderBy("h").limit(SAMPLE_PAGES).collect()]
    chosen = hashed.where(F.col("h").isin(least)).groupBy("h").agg(F.min("html").alias("html"))
    return [r.html for r in chosen.orderBy("h").collect()]


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page, and its main ``text``: one line for each block.

    ``pages`` needs ``html`` and ``url``.  Character references are decoded, and
    white space in a block is one space.  A null, empty or broken page gives the
    text that it has, or an empty one.  Every row gives a row, repeated ones too.
    """
    model = fit(_sample(pages))
    kept = pages.select(*keep)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4 * BATCH_PAGES):
                rows = batch.slice(first, 4 * BATCH_PAGES)
                found = [blocks_of(x) for x in rows.column(len(keep)).to_pylist()]
                chosen = model.probabilities([vectors(b) for b in found])
                texts = ["\n".join(b.text for b, x in zip(page, p, strict=True) if x >= 0.5) for page, p in zip(found, chosen, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return pages.select(*keep, F.col("html").alias("_page_html")).mapInArrow(extracted, f"{columns}, text string")
