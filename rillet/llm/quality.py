"""Quality filter from weak rules whose accuracies are learned without labels.

Each rule looks at one property of a text and votes ``good``, ``bad`` or
abstains.  No rule has to be right: expectation-maximisation over the vote
patterns of all documents estimates how often each rule is right on good and
on bad texts, and the posterior probability of a pattern decides its texts.
Only the counts of distinct patterns (at most 3 ** 7) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.storage import settled
from rillet.llm.textarrays import SPACE, Hashes, Slab, mix, slabs, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
LOWER_CASE = np.isin(np.arange(256), list(range(ord("a"), ord("z") + 1)))
MARKS = np.isin(np.arange(256), list(b"!?"))
WINDOW = 5

#: For each rule: a count, what it is divided by, the share up to which it votes good (None: it never does),
#: and the share from which it votes bad.  Most rules know one defect, whose absence says little, and so abstain without it.
RULES = {
    "odd_characters": ("n_odd", "word_chars", 0.02, 0.05),
    "repeated_words": ("n_repeat_words", "n_words", 0.02, 0.3),
    "capitals": ("upper", "letters", None, 0.5),
    "symbols": ("n_symbols", "n_words", None, 0.25),
    "shouting": ("marks", "n_words", None, 0.5),
    "repeated_lines": ("n_dup_lines", "n_lines", None, 0.4),
    "same_word_again": ("n_stutters", "n_words", None, 0.2),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters", "upper", "letters", "marks", "n_odd"]


def measure(slab: Slab) -> dict[str, np.ndarray]:
    """The counts behind the rules, one value for each text of the slab."""
    data, words = slab.data, words_of(slab)
    solid = ~SPACE[data]
    out = {
        "n_words": np.diff(words.first),
        "word_chars": slab.per_row(solid & ((data & 0xC0) != 0x80)),
        "n_symbols": slab.per_row(SYMBOLS[data]),
        "upper": slab.per_row(UPPER[data]),
        "letters": slab.per_row(UPPER[data] | LOWER_CASE[data]),
        "marks": slab.per_row(MARKS[data]),
        "n_odd": slab.per_row(SYMBOLS[data] | MARKS[data]),
    }
    same = (words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])
    out["n_stutters"] = np.bincount(words.row[1:][same], minlength=slab.rows)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([slab.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    row = np.searchsorted(slab.bounds, starts, side="right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], slab.bounds[row + 1])
    filled = np.concatenate([[0], np.cumsum(solid)])
    full = filled[ends] > filled[starts]
    starts, ends, row = starts[full], ends[full], row[full]
    _, first = np.unique(mix(Hashes(data).of(starts, ends) + row.astype(np.uint64)), return_index=True)
    out["n_lines"] = np.bincount(row, minlength=slab.rows)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(row[first], minlength=slab.rows)

    at, grams = words.grams(WINDOW)
    _, group, count = np.unique(mix(grams + words.row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[count[group] > 1]
    cover = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(words.row[np.cumsum(cover[:-1]) > 0], minlength=slab.rows)
    return out


def with_measures(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` as the struct ``row``, and the counts of each whole text as the struct ``measures``.

    A null text counts as an empty one.  A text that is kept goes to the task's Python process once, inside its row.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    rows = docs.select(row) if text in keep else docs.select(row, F.col(text).alias("text"))
    counts = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(keep.index(text)) if text in keep else batch.column(1)
            for slab in slabs(texts):
                found = measure(slab)
                struct = pa.StructArray.from_arrays([pa.array(found[m], pa.int64()) for m in MEASURES], MEASURES)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(slab.first_row, slab.rows), struct], ["row", "measures"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("measures", counts)]))


def votes() -> dict[str, Column]:
    """Each rule's vote on the column ``measures``: 1 good, -1 bad, 0 where it abstains.  Texts without words get no votes."""
    out = {}
    for name, (count, of, good, bad) in RULES.items():
        share = F.col(f"measures.{count}") / F.greatest(F.col(f"measures.{of}"), F.lit(1))
        vote = F.when(F.col("measures.n_words") == 0, 0).when(share >= bad, -1)
        out[name] = (vote if good is None else vote.when(share <= good, 1)).otherwise(0)
    return out


@dataclass(frozen=True)
class Judgement:
    """Log odds of a good text: before any vote, and what a good or a bad vote of each rule adds."""

    prior: float
    weights: dict[str, tuple[float, float]]

    def probability(self) -> Column:
        """Posterior probability that the text behind ``measures`` is good."""
        odds = F.lit(self.prior)
        for name, vote in votes().items():
            good, bad = self.weights[name]
            odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Judgement:
    """Expectation-maximisation over vote patterns (rows of 1, 0, -1) and how many texts have each.

    Every rule starts out as right in 4 of 5 votes; estimates stay between
    0.55 and 0.99, so that a rule can't turn against its meaning.
    """
    good, bad = patterns == 1, patterns == -1
    right = np.full((2, patterns.shape[1]), 0.8)  # of the votes on good texts, and on bad ones
    prior = 0.8
    for _ in range(rounds):
        gain, loss = np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1])
        chance = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + good @ gain + bad @ loss)))
        is_good, is_bad = chance * counts, (1 - chance) * counts
        right = np.clip(np.array([(is_good @ good + 4) / (is_good @ (good | bad) + 5), (is_bad @ bad + 4) / (is_bad @ (good | bad) + 5)]), 0.55, 0.99)
        prior = float(np.clip((is_good.sum() + 4) / (counts.sum() + 5), 0.05, 0.95))
    gain, loss = np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1])
    return Judgement(float(np.log(prior / (1 - prior))), {name: (float(g), float(b)) for name, g, b in zip(RULES, gain, loss, strict=True)})


def learn(measured: DataFrame) -> Judgement:
    """Estimate the rules' accuracies from all rows of ``with_measures``."""
    rows = measured.select(*[vote.alias(name) for name, vote in votes().items()]).groupBy(*RULES).count().collect()
    table = np.array([list(r) for r in sorted(rows)], dtype=np.int64).reshape(-1, len(RULES) + 1)
    return estimate(table[:, :-1], table[:, -1])


def base_failed() -> Column:
    """Too short, or over a fifth of the words in passages that the text repeats."""
    return (F.col("measures.n_words") < 10) | (100 * F.col("measures.n_repeat_words") > 20 * F.col("measures.n_words"))


def kept(model: Judgement, threshold: float = 0.5) -> Column:
    return ~base_failed() & (model.probability() >= threshold)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with good texts, all columns unchanged; null, empty and very short texts go."""
    model = learn(with_measures(docs, [], text))
    return with_measures(docs, docs.columns, text).where(kept(model)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every row of ``documents`` with the counts behind it and the probability that the text is good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = settled(with_measures(docs, ["doc_id"]), "quality")
    model = learn(measured)
    counts = [F.col(f"measures.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.select("row.doc_id", *counts, base_failed().alias("base_failed"), kept(model).alias("kept"), model.probability().alias("good_probability"))
