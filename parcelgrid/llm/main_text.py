"""Main text of web pages: a recurrent network labels every block of a page."""

from __future__ import annotations

import html
import re
import zlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is no text of the page.
RAW = frozenset("script style title textarea noscript template iframe svg select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
# Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a new one of their kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

PATH_SIZE, WORD_SIZE = 24, 8
WORD_VECTORS = np.random.default_rng(11).normal(0, 1, (4096, WORD_SIZE)).astype(np.float32)
# Pages whose texts fill the made-up training pages, at most.
SAMPLE_PAGES = 200
# Blocks that are labelled together, those that fill up shorter pages included.
BATCH_BLOCKS = 50_000


def closes_itself(name: str, attributes: str) -> bool:
    """Whether a tag is a whole svg element; a slash that ends an unquoted value does not close it."""
    return name == "svg" and attributes.endswith("/") and not re.search(r"=\s*[^\s\"]+$", QUOTED.sub('"', attributes))


def blocks_of(page: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """Blocks in page order: path of open elements, text, and share of it within links.

    Character references are decoded and white space becomes single spaces.
    Unclosed and stray tags are taken as browsers take them.
    """
    page = page or ""
    stack: list[tuple[str, str]] = []
    blocks, parts, linked = [], [], 0
    path: tuple[str, ...] = ()

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((path, text, min(1.0, linked / len(text))))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked, path
        if not parts:
            path = tuple(element for name, element in stack if name not in INLINE)
        parts.append(text)
        if any(name == "a" for name, _ in stack):
            linked += len(text)

    at = 0
    while tag := TAG.search(page, at):
        if tag.start() > at:
            add(page[at: tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif closes_itself(name, tag[3]):
            continue
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name in SELF_CLOSING:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == name:
                        del stack[depth:]
                        break
                    if stack[depth][0] not in INLINE and stack[depth][0] not in SELF_CLOSING:
                        break
            names = " ".join(NAMES.findall(tag[3])) if tag[3] else ""
            stack.append((name, f"{name} {names}".lower()))
    if at < len(page):
        add(page[at:])
    flush()
    return blocks


class WordPlaces(dict):
    """Hashed place of each word among the word vectors, remembered once seen."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = place = zlib.crc32(word.encode("utf-8", "replace")) % len(WORD_VECTORS)
        return place


PLACES = WordPlaces()


@cache
def token_vector(token: str) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(token.encode("utf-8", "replace"))).normal(0, 1, PATH_SIZE).astype(np.float32)


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Sum of fixed random vectors of the path's tag, class and id words.

    The page's outermost elements, which fragments lack, do not count.
    """
    tokens = {t for element in path for t in re.findall(r"[a-z]+[1-6]?", element)} - {"html", "body", "class", "id", "role"}
    return sum(map(token_vector, sorted(tokens)), np.zeros(PATH_SIZE, np.float32)) / 2


def inputs_of(blocks: list[tuple[tuple[str, ...], str, float]], paths: dict) -> np.ndarray:
    """One vector per block: tag path, mean hashed word, length and share of links."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 2), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        if path not in paths:
            if len(paths) > 50_000:
                paths.clear()
            paths[path] = path_vector(path)
        words = text.split(" ")
        places = np.fromiter(map(PLACES.__getitem__, words), np.int64, len(words))
        row[:PATH_SIZE] = paths[path]
        row[PATH_SIZE:-2] = WORD_VECTORS[places].mean(axis=0)
        row[-2:] = np.log1p(len(text)) / 5, linked
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs read a page's blocks forwards and backwards; a linear unit labels each."""

    def __init__(self, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 2 + hidden + 1
        self.hidden = hidden
        self.weights = [rng.normal(0, size**-0.5, (size, 4 * hidden)).astype(np.float32) for _ in range(2)]
        for w in self.weights:
            w[-1, hidden: 2 * hidden] = 1
        self.head = rng.normal(0, 0.2, 2 * hidden + 1).astype(np.float32)

    def read(self, steps: np.ndarray, there: np.ndarray, weights: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what learning needs of each step if asked to ``keep`` it.

        ``there`` is zero before a shorter page begins.
        """
        n, size = steps.shape[1], self.hidden
        h, c, kept = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32), []
        states = np.empty((len(steps), n, size), weights.dtype)
        for own, x, on in zip(states, steps, there):
            joined = np.concatenate([x, h, np.ones((n, 1), np.float32)], axis=1)
            gates = joined @ weights
            i, f, o = (sigmoid(gates[:, k * size: (k + 1) * size]) for k in range(3))
            g = np.tanh(gates[:, 3 * size:])
            before, c = c, (f * c + i * g) * on[:, None]
            own[:] = h = o * np.tanh(c)
            if keep:
                kept.append((joined, i, f, o, g, before, c, on))
        return states, kept

    def learn_read(self, back: np.ndarray, kept: list, weights: np.ndarray) -> np.ndarray:
        """Gradient of one direction's weights, given that of its hidden states."""
        size, total = self.hidden, np.zeros_like(weights)
        dh, dc = np.zeros_like(back[0]), np.zeros_like(back[0])
        for own, (joined, i, f, o, g, before, c, on) in zip(back[::-1], kept[::-1]):
            dh = dh + own
            squashed = np.tanh(c)
            dc = (dc + dh * o * (1 - squashed**2)) * on[:, None]
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            total += joined.T @ gates
            dh = (gates @ weights.T)[:, -1 - size: -1]
            dc = dc * f
        return total

    def odds(self, pages: list[np.ndarray], keep: bool = False):
        """Log-odds of each block being main text, by step and page."""
        length = max(map(len, pages))
        steps = np.zeros((length, len(pages), pages[0].shape[1]), np.float32)
        there = np.zeros((length, len(pages)), np.float32)
        for n, page in enumerate(pages):
            steps[: len(page), n], there[: len(page), n] = page, 1
        onward, first = self.read(steps, there, self.weights[0], keep)
        backward, second = self.read(steps[::-1], there[::-1], self.weights[1], keep)
        states = np.concatenate([onward, backward[::-1]], axis=2)
        odds = states @ self.head[:-1] + self.head[-1]
        return (odds, there, states, first, second) if keep else odds

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 4, batch: int = 32, rate: float = 0.01) -> None:
        rng = np.random.default_rng(0)
        weights = [*self.weights, self.head]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), batch):
                own = order[at: at + batch]
                step += 1
                for w, g, m, v in zip(weights, self.gradients([pages[i] for i in own], [labels[i] for i in own]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        odds, there, states, first, second = self.odds(pages, keep=True)
        target = np.zeros_like(odds)
        for n, own in enumerate(labels):
            target[: len(own), n] = own
        error = (sigmoid(odds) - target) * there / there.sum()
        head = np.append(np.einsum("tn,tnh->h", error, states), error.sum())
        back = error[..., None] * self.head[:-1]
        onward = self.learn_read(back[..., : self.hidden], first, self.weights[0])
        backward = self.learn_read(back[::-1, :, self.hidden:], second, self.weights[1])
        return [onward, backward, head]


# Containers of made-up training pages, by what they hold.
MAIN = ["article", "main", "div class=content", "div class=post-body", "div class=entry", "div id=main", "section class=story", "div class=article-text", "div"]
ASIDE = [
    "nav", "div class=menu", "ul class=navbar", "header", "div class=site-header", "aside", "div class=sidebar", "div class=ad", "div class=advert",
    "div class=sponsored", "div class=promo", "div class=banner", "div class=notice", "div class=cookie-notice", "div role=alert", "form", "div class=newsletter",
    "footer", "div class=footer", "div class=comments", "section class=comments", "div id=comment", "div class=related", "div class=share", "div class=breadcrumbs",
]
AFTER = ["footer", "div class=footer", "div class=comments", "section id=comments", "div class=related", "form", "aside", "div class=ad"]


def made_page(rng: np.random.Generator, texts: list[str]) -> tuple[str, list[int]]:
    """A made-up page and, for each of its blocks, whether it is main text.

    Lists and tables stand in the main text and beside it.  On some pages class
    names tell nothing; what stands beside their main text are lists of links.
    """
    labels: list[int] = []
    telling = rng.random() < 0.8

    def element(opening: str, inner: str) -> str:
        name = opening.split()[0]
        if not telling and "=" in opening:
            opening = f"{name} class=css-{rng.integers(1 << 30):x}"
        return f"<{opening}>{inner}</{name}>"

    def text(short: bool) -> str:
        words = texts[rng.integers(len(texts))].split(" ")
        return html.escape(" ".join(words[: rng.integers(1, 12)] if short else words))

    def row(names: list[str], short: bool, label: int) -> str:
        """One block per name."""
        labels.extend([label] * len(names))
        return "".join(f"<{name}>{text(short)}</{name}>" for name in names)

    def aside(kinds: list[str]) -> str:
        opening, count = kinds[rng.integers(len(kinds))], int(rng.integers(1, 7))
        short = rng.random() < 0.7
        if not telling or rng.random() < 0.5:
            labels.extend([0] * count)
            inner = "".join(f"<li><a href=/>{text(short or not telling)}</a></li>" for _ in range(count))
            return element(opening, inner if opening.startswith("ul") else f"<ul>{inner}</ul>")
        if rng.random() < 0.2:
            return element(opening, listed(0))
        return element(opening, row(["p"] * count, short, 0))

    def listed(label: int) -> str:
        """A list, table, figure or list of terms."""
        kind, count, short = rng.integers(6), int(rng.integers(1, 6)), rng.random() < 0.7
        if kind < 3:
            return element("ol" if kind == 2 else "ul", row(["li"] * count, short, label))
        if kind == 3:
            width = int(rng.integers(1, 4))
            rows = [["th"] * width] * int(rng.random() < 0.7) + [["td"] * width] * count
            return element("table", "".join(f"<tr>{row(names, True, label)}</tr>" for names in rows))
        if kind == 4:
            return element("figure", f"<img src=/>{row(['figcaption'], short, label)}")
        return element("dl", "".join(row(["dt"], True, label) + row(["dd"], short, label) for _ in range(count)))

    parts = [aside(ASIDE) for _ in range(rng.integers(0, 4))]
    inner = []
    if rng.random() < 0.8:
        inner.append(row(["h1"], True, 1))
    for _ in range(rng.integers(1, 12)):
        kind = ["p", "p", "p", "p", "li", "h2", "blockquote", "pre"][rng.integers(8)]
        inner.append(listed(1) if rng.random() < 0.15 else row([kind], rng.random() < 0.3, 1))
        if rng.random() < 0.08:
            inner.append(aside(ASIDE[5:]))
    if rng.random() < 0.2:
        inner.append(aside(AFTER))
    parts.append(element(MAIN[rng.integers(len(MAIN))], "".join(inner)))
    parts += [aside(AFTER) for _ in range(rng.integers(0, 3))]
    return f"<html><body>{''.join(parts)}</body></html>", labels


def fit_labeller(pages: DataFrame, html_column: str = "html", made_pages: int = 2500) -> BlockLabeller:
    """Fit on made-up pages that carry texts of at most ``SAMPLE_PAGES`` real ones.

    Containers and texts are drawn independently, so the network learns what
    surrounds the main text and not what one site writes.  The real pages are
    those with the smallest hashes, so only hashes are sorted; copies count once.
    """
    hashed = pages.select(F.xxhash64(html_column).alias("hash"), F.col(html_column).alias("page")).dropna()
    chosen = [row[0] for row in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).collect()]
    sample = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("page").alias("page")).orderBy("hash").select("page").collect()
    texts = [text for row in sample for _, text, _ in blocks_of(row[0])[:200]] or ["some words"]
    rng, paths = np.random.default_rng(5), {}
    made = [made_page(rng, texts) for _ in range(made_pages)]
    model = BlockLabeller()
    model.fit([inputs_of(blocks_of(page), paths) for page, _ in made], [np.array(own, np.float32) for _, own in made])
    return model


def extract(model: BlockLabeller, pages: list[str | None], paths: dict) -> list[str]:
    """Main text of each page: its blocks labelled so, joined by blank lines.

    Pages of similar length are labelled together, as many as fit into
    ``BATCH_BLOCKS``; a longer page is labelled alone.
    """
    blocks = [blocks_of(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((n for n, own in enumerate(blocks) if own), key=lambda n: len(blocks[n]), reverse=True)
    while order:
        count = min(128, max(1, BATCH_BLOCKS // len(blocks[order[0]])))
        own, order = order[:count], order[count:]
        odds = model.odds([inputs_of(blocks[n], paths) for n in own])
        for column, n in enumerate(own):
            out[n] = "\n\n".join(text for (_, text, _), o in zip(blocks[n], odds[:, column]) if o > 0)
    return out


def main_text(model: BlockLabeller, page: Column) -> Column:
    """Main text of a column of web pages; empty for null, empty or textless ones.

    Pages are read whole.  Within a block, white space becomes one space.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series(extract(model, list(pages), PATHS), dtype=object)

    return extracted(page)


# Each Python worker's own memory of tag paths.
PATHS: dict = {}


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    ship_package(spark)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text(fit_labeller(pages), F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
