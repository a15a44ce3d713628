"""Near-duplicate search moves only texts that may have a near copy, and loses none of these."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import jaccard
from rillet.llm.keyfilter import BITS, could_match


def _words(seed: int, count: int) -> list[str]:
    return ["".join(random.Random(f"{seed} {k}").choices("abcdefghij", k=6)) for k in range(count)]


def test_only_texts_with_a_possible_copy_are_stored(spark, monkeypatch):
    stored, write = {}, jaccard.settled

    def count(df, job):
        out = write(df, job)
        stored[job] = stored.get(job, 0) + out.count()
        return out

    monkeypatch.setattr(jaccard, "settled", count)
    texts = [" ".join(_words(-1 - k // 2, 216) + _words(k, 48)) for k in range(20)]  # each two share 69 % of their shingles
    docs = spark.createDataFrame([*enumerate(texts), (20, texts[0] + " end")], "doc_id int, text string")
    group = {r["row"]["doc_id"]: r["group_id"] for r in jaccard.near_duplicates(docs, ["doc_id"]).collect()}
    assert group[0] == group[20] and len(set(group.values())) == 20
    assert stored["jaccard-tried"] >= 10
    assert stored["jaccard-texts"] == 2


@pytest.mark.parametrize("size", [1, 60, 64, 65, 500, 5000])
def test_sketches_never_differ_more_than_their_sets(size):
    rng = np.random.default_rng(size)
    value = rng.integers(0, 2**63, 3 * size).astype(np.uint64)
    sets = [value[:size], value[: size + size // 5], value[size // 10 : size], value[size:]]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    sketches = jaccard.parities(row, np.concatenate(sets), np.array([len(s) for s in sets]))
    for a, x in zip(sets, sketches, strict=True):
        for b, y in zip(sets, sketches, strict=True):
            apart = len(np.setxor1d(a, b))
            least = jaccard.least_difference(x, y)
            assert least <= apart and (apart - least) % 2 == 0
    assert jaccard.least_difference(sketches[0], sketches[3]) > 0.2 * size


def test_key_filter_passes_every_key_and_few_others(spark):
    keys = spark.range(-500, 500).select(F.xxhash64("id").alias("key")).union(spark.range(BITS - 1, BITS + 2))
    every = keys.union(spark.range(10**6, 10**6 + 5000).select(F.xxhash64("id")))
    passed = every.where(could_match(keys, F.col("key"))(F.col("key")))
    assert passed.join(keys, "key", "left_semi").count() == 1003
    assert passed.count() < 1050


def test_one_of_each_group_leaves_other_rows_unshuffled(spark):
    texts = [" ".join(_words(k, 30)) for k in range(6)]
    rows = [(None, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[1]), (3, texts[2]), (4, None), (4, None), (None, texts[3])]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([rows[k] for k in (1, 2, 4, 5, 6, 7)], kept.schema).collect()))
