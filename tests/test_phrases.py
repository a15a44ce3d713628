"""Phrases in texts against a search of every text, and the live watch across a restart."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

from rillet.operators.phrases import containing, filed_phrases, phrase_filter, possible_phrases
from rillet.sources.tables import SCHEMAS
from rillet.streaming import watch, wordcount

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "b", "a\t", "", "é"], k=rng.randint(0, 40))) for _ in range(150)] + [None, "", "  "]
    phrases = [" ".join(rng.choices(["a", "b", "a\t", "", "é"], k=rng.randint(0, 9))) for _ in range(150)] + [None, "b " * 70]
    texts.append("a " + "b " * 71)
    filed = filed_phrases(spark.createDataFrame([(p,) for p in phrases], "p string"), "p")
    rows = spark.createDataFrame([*enumerate(texts)], "id int, t string")
    got = [tuple(r) for r in containing(rows, ["id"], "t", filed, [1, 2, 4, 8, 16, 32, 64]).collect()]

    def words(text):
        return [w for w in text.split(" ") if w] if text else []

    plain = {" ".join(words(p)) for p in phrases} - {""}
    expected = {(k, p) for k, t in enumerate(texts) for p in plain if f" {p} " in f" {' '.join(words(t))} "}
    assert sorted(got) == sorted(expected)


def test_hardly_anything_but_phrases_leaves_a_text(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=17)) for _ in range(400)]
    texts.append(" ".join(rng.choices(words, k=3000)))
    parts = [text.split(" ")[k % 9 : k % 9 + 1 + k % 8] for k, text in enumerate(texts)]
    parts += [texts[-1].split(" ")[k : k + 300] for k in range(5)]
    filed = filed_phrases(spark.createDataFrame([(" ".join(p),) for p in parts], "p string"), "p")
    rows = spark.createDataFrame([*enumerate(texts)], "id int, t string")
    sent = {tuple(r) for r in possible_phrases(rows, ["id"], "t", phrase_filter(filed), [1, 2, 4, 8, 256]).collect()}
    plain = {" ".join(p) for p in parts}
    expected = {(k, p) for k, t in enumerate(texts) for p in plain if f" {p} " in f" {t} "}
    assert expected <= sent and len(sent) < 1.2 * len(expected)


def _land(spark, folder, rows):
    spark.createDataFrame([(0, i, T0 + timedelta(seconds=s), None, line) for i, s, line in rows], SCHEMAS["word_msgs"]).write.mode("append").parquet(folder)


def test_watch_counts_each_record_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-watch-")
    src, out, cp = (os.path.join(base, name) for name in ("in", "out", "cp"))
    phrases = spark.createDataFrame([("to be",), (" to  be ",), ("or not",), ("never",), (None,)], "p string")
    _land(spark, src, [(0, 50, "to be to be"), (1, 60, "to  be or")])
    watch.phrase_stream(spark, src, phrases, "p", out, cp)
    _land(spark, src, [(0, 50, "to be to be"), (2, 10, "to be or not"), (3, 70, None)])
    watch.phrase_stream(spark, src, phrases, "p", out, cp)
    rows = {r.phrase: (r.records, r.first_ts and r.first_ts.second, r.last_ts and r.last_ts.second) for r in watch.read_sightings(spark, out, phrases, "p").collect()}
    assert rows == {"to be": (3, 10, 0), "or not": (1, 10, 10), "never": (0, None, None)}


def test_histogram_moves_words_to_their_new_totals(spark):
    base = tempfile.mkdtemp(prefix="run-histogram-")
    src, out, cp = (os.path.join(base, name) for name in ("in", "out", "cp"))
    _land(spark, src, [(0, 0, "a b c"), (1, 1, "a")])
    wordcount.count_histogram_stream(spark, src, out, cp)
    assert dict(wordcount.read_count_histogram(spark, out).collect()) == {1: 2, 2: 1}
    _land(spark, src, [(1, 1, "a"), (2, 2, "b c d"), (3, 3, None), (4, 4, "")])
    wordcount.count_histogram_stream(spark, src, out, cp)
    assert dict(wordcount.read_count_histogram(spark, out).collect()) == {1: 2, 2: 3}
