"""Nearest names against comparing every pair."""

import random

import pytest

from rillet.operators.spelling import nearest_names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_nearest_names_match_brute_force(spark, most):
    rng = random.Random(most)
    made_up = [["".join(rng.choices("abé😀", k=rng.randint(0, 9))) for _ in range(count)] for count in (150, 60)]
    names, known = made_up[0] + ["a" * 900, None, "ab"], made_up[1] + ["a" * 899 + "b", None, "", "ab", "ab"]
    frames = [spark.createDataFrame([(v,) for v in values], "name string") for values in (names, known)]
    got = {r[0]: (r[2], r[1]) for r in nearest_names(frames[0], "name", frames[1], "name", most).collect()}
    best = {n: min((_edits(n, k), k) for k in set(known) - {None}) for n in set(names) - {None}}
    assert got == {n: b for n, b in best.items() if b[0] <= most}


def test_no_known_names(spark):
    names = spark.createDataFrame([("a",)], "name string")
    assert nearest_names(names, "name", names.where("false"), "name").collect() == []
