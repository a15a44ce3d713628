"""Main text of web pages by a linear-chain conditional random field over their blocks.

Each leaf block of a page is article text or not.  The model scores a block
by its ancestors and its text, and neighbours by their labels; Viterbi picks
the best labelling of the whole page.  It is trained on labelled pages, by
default on made-up ones in many layouts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.htmlblocks import Block, blocks


@dataclass
class Chain:
    """Weights of a two-label chain: for each feature and label, and for each pair of neighbouring labels."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, page: list[Block]) -> np.ndarray:
        return np.array([self.weights[[self.features[f] for f in b.features if f in self.features]].sum(axis=0) for b in page]).reshape(-1, 2)

    def decode(self, page: list[Block]) -> list[bool]:
        """The most probable labels: whether each block is article text."""
        if not page:
            return []
        moves, back = self.moves.tolist(), []
        best = None
        for here in self.scores(page).tolist():
            if best is None:
                best = here
                continue
            come = [int(best[1] + moves[1][k] > best[0] + moves[0][k]) for k in (0, 1)]
            best = [here[k] + best[come[k]] + moves[come[k]][k] for k in (0, 1)]
            back.append(come)
        label = int(best[1] > best[0])
        out = [label]
        for come in reversed(back):
            label = come[label]
            out.append(label)
        return [bool(x) for x in reversed(out)]


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(x, axis=axis)


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Chain:
    """Fit a chain to labelled pages by stochastic gradients of their conditional likelihood."""
    features: dict[str, int] = {}
    for page, _ in pages:
        for block in page:
            for f in block.features:
                features.setdefault(f, len(features))
    model = Chain(features, np.zeros((len(features), 2)), np.zeros((2, 2)))
    seen_w, seen_m = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    order = random.Random(3)
    for _ in range(rounds):
        for page, labels in order.sample(pages, len(pages)):
            if not page:
                continue
            score, truth = model.scores(page), np.array(labels, int)
            ahead, behind = score.copy(), np.zeros_like(score)
            for k in range(1, len(page)):
                ahead[k] += _sum(ahead[k - 1][:, None] + model.moves, 0)
            for k in range(len(page) - 2, -1, -1):
                behind[k] = _sum(model.moves + (score[k + 1] + behind[k + 1])[None, :], 1)
            total = _sum(ahead[-1], 0)
            miss = -np.exp(ahead + behind - total)
            miss[np.arange(len(page)), truth] += 1
            pairs = ahead[:-1, :, None] + model.moves + (score[1:] + behind[1:])[:, None, :] - total
            step = -np.exp(pairs).sum(axis=0)
            np.add.at(step, (truth[:-1], truth[1:]), 1)
            rows = np.concatenate([[features[f] for f in b.features] for b in page])
            gain = np.zeros_like(model.weights)
            np.add.at(gain, rows, np.repeat(miss, [len(b.features) for b in page], axis=0))
            gain -= decay * model.weights
            seen_w += gain**2
            seen_m += step**2
            model.weights += rate * gain / np.sqrt(seen_w)
            model.moves += rate * step / np.sqrt(seen_m)
    return model


#: Layout words of real pages: what wraps an article, and what wraps the rest.
ARTICLE = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post entry">', '<section class="story">', '<div class="article-body">', '<main><article class="post">', "<div>"]
BESIDE = ['<div class="ad">', '<div class="ads banner">', '<aside class="sidebar">', '<div id="sidebar">', '<div class="cookie notice">', '<div class="consent" role="dialog">', '<div class="promo">', '<div class="newsletter">', '<div class="share social">', '<form class="search">', '<form>', '<aside>', '<div class="related links">', '<div class="breadcrumbs">', '<div class="advert">']
COMMENTS = ['<section id="comments">', '<div class="comments">', '<ol class="comment-list">', '<div class="comment reply">']


def sample_page(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """Blocks and labels of a page made up of random words in a random layout."""
    main: set[str] = set()

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) + ("," if rng.random() < 0.07 else "") for _ in range(rng.randint(low, high)))
        return text.capitalize()

    def wrap(start: str, body: str) -> str:
        tags = [t.split()[0].strip("<>") for t in start.replace("><", ">\n<").split("\n")]
        return start + body + "".join(f"</{t}>" for t in reversed(tags))

    def text(tag: str, low: int, high: int, stop: str = ".") -> str:
        body = words(low, high) + stop
        main.add(body)
        return f"<{tag}>{body}</{tag}>" if rng.random() < 0.9 or tag != "p" else f"<p><b>{body}<br>"

    def links() -> str:
        return wrap(rng.choice(["<nav>", "<ul>", '<ul class="menu">', "<nav><ul>"]), "".join(f'<li><a href="/{k}">{words(1, 3)}</a></li>' for k in range(rng.randint(2, 8))))

    def beside() -> str:
        body = words(2, 30) + rng.choice(["", "."])
        return wrap(rng.choice(BESIDE), rng.choice([body, f"<p>{body}</p>", f'<a href="/x">{body}</a>']))

    article = [text("h1", 1, 14, rng.choice(["", "."]))] if rng.random() < 0.9 else []
    for _ in range(rng.randint(0, 12)):
        kind = rng.random()
        article.append(text("h2", 1, 7, "") if kind < 0.08 else text("li", 2, 20, rng.choice(["", "."])) if kind < 0.13 else beside() if kind < 0.2 else text("p", 1, rng.choice([6, 60, 150])))
    comments = wrap(rng.choice(COMMENTS), "".join(f"<p>{words(2, 40)}.</p>" for _ in range(rng.randint(1, 6)))) if rng.random() < 0.4 else ""
    inside = rng.random() < 0.3
    body = wrap(rng.choice(ARTICLE), "".join(article) + comments * inside) + comments * (not inside)
    head = wrap("<header>", rng.choice([words(1, 5), f"<p>{words(1, 9)}</p>", links()])) if rng.random() < 0.5 else ""
    foot = wrap(rng.choice(["<footer>", '<div class="footer">', '<div id="footer">']), f"&copy; {words(2, 25)}" + rng.choice(["", "."])) if rng.random() < 0.9 else ""
    parts = [head, links() if rng.random() < 0.8 else "", *[beside() for _ in range(rng.randint(0, 2))], body, *[beside() for _ in range(rng.randint(0, 2))], foot]
    found = blocks("<html><body>" + "".join(parts) + "</body></html>")
    return found, [b.text in main for b in found]


def default_model(pages: int = 400, seed: int = 1) -> Chain:
    """A chain trained on ``pages`` made-up pages."""
    rng = random.Random(seed)
    return train([sample_page(rng) for _ in range(pages)])


def main_text(page: str | None, model: Chain) -> str:
    """The article of a page, a line for each block; empty for null and empty pages."""
    found = blocks(page or "")
    return "\n".join(b.text for b, good in zip(found, model.decode(found), strict=True) if good)


def extract(pages: DataFrame, keep: list[str], html: str = "html", model: Chain | None = None) -> DataFrame:
    """The columns ``keep`` of every row as the struct ``row``, and the ``text`` of its page."""
    model = model or default_model()
    rows = pages.select(F.col(html).alias("html"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array([main_text(h.as_py(), model) for h in part.column(0)], pa.string())], ["row", "text"])

    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    out = extract(spark.read.parquet(f"{data_dir}/pages.parquet"), ["page_id", "url"])
    return out.select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))
