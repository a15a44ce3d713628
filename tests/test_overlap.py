import os
import random

import pytest
from pyspark.sql import functions as F

from rillet.plans import overlap


def brute(a, b):
    if a is None or b is None:
        return None
    best = ""
    for i in range(len(b)):
        for j in range(i + len(best) + 1, len(b) + 1):
            if b[i:j] in a:
                if j - i > len(best):
                    best = b[i:j]
            else:
                break
    return best


@pytest.mark.parametrize(
    "a, b, lcs",
    [("marble", "garbled", "arble"), ("pq-rst", "rst+pq-", "rst"), ("a", "a", "a"), ("abc", "xyz", ""), ("", "a", ""),
     (None, "a", None), ("x😀yz", "😀y", "😀y"), ("Abc", "abc", "bc")],
)
def test_lcs_fixture(spark, a, b, lcs):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    row = df.select(overlap.longest_common_substring(F.col("a"), F.col("b")).alias("s")).first()
    assert row.s == lcs


def test_lcs_matches_brute_force_on_odd_pairs(spark, odd_dir):
    got = {r.pair_id: r.lcs for r in overlap.longest_common_substring_pairs(spark, odd_dir).collect()}
    rows = spark.read.parquet(os.path.join(odd_dir, "text_pairs.parquet")).collect()
    for r in rows:
        assert got[r.pair_id] == brute(r.left_text, r.right_text)


def test_length_is_symmetric(spark, odd_dir):
    pairs = spark.read.parquet(os.path.join(odd_dir, "text_pairs.parquet"))
    f = overlap.longest_common_substring
    both = pairs.select(F.length(f(F.col("left_text"), F.col("right_text"))).alias("x"),
                        F.length(f(F.col("right_text"), F.col("left_text"))).alias("y"))
    assert both.where(~F.col("x").eqNullSafe(F.col("y"))).count() == 0


def test_overlap_jobs_match_brute_force_at_small_scale(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "text_pairs.parquet")).collect()
    expected = {r.pair_id: brute(r.left_text, r.right_text) for r in rows}
    lengths = {r.pair_id: r.len for r in overlap.common_substring_length(spark, sf_small).collect()}
    assert lengths == {k: (None if v is None else len(v)) for k, v in expected.items()}
    long_pairs = {r.pair_id: (r.lcs, r.len) for r in overlap.long_overlap_pairs(spark, sf_small, min_len=10).collect()}
    assert long_pairs == {k: (v, len(v)) for k, v in expected.items() if v is not None and len(v) >= 10}


def test_shared_passages_match_brute_force(spark, tmp_path, odd_dir):
    rng = random.Random(21)
    runs = ["".join(rng.choices("abcdé😀 ", k=rng.randint(6, 30))) for _ in range(12)]

    def text():
        return "".join(rng.choices(runs, k=rng.randint(0, 5))) if rng.random() < 0.95 else None

    rows = [(k, text(), text()) for k in range(90)]
    rows += [(90 + k, rows[k][1], rows[k][2]) for k in range(10)]  # repeated texts
    path = tmp_path / "made_up"
    spark.createDataFrame(rows, "pair_id long, left_text string, right_text string").write.parquet(str(path / "text_pairs.parquet"))

    def longest(a, b):
        ends, best = [0] * (len(a) + 1), (0, 0)
        for j, y in enumerate(b, 1):
            ends = [0] + [ends[i] + 1 if x == y else 0 for i, x in enumerate(a)]
            best = max(best, (max(ends), -j))
        return b[-best[1] - best[0] : -best[1]]

    for min_len in (8, 25):
        expected = {(i, j): p for i, a, _ in rows for j, _, b in rows if a and b and len(p := longest(a, b)) >= min_len}
        got = overlap.shared_passages(spark, str(path), min_len).collect()
        assert len(got) == len(expected)
        assert {(r.left_id, r.right_id): r.passage for r in got} == expected
        assert all(r.len == len(r.passage) for r in got)


def test_shared_passages_hold_those_of_the_given_pairs(spark, odd_dir):
    own = {(r.left_id, r.passage) for r in overlap.shared_passages(spark, odd_dir).where("left_id = right_id").collect()}
    assert own == {(r.pair_id, r.lcs) for r in overlap.long_overlap_pairs(spark, odd_dir, 25).collect()}
