"""SimHash fingerprints and their links against brute force, on rows made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from rillet.llm import simhash


def _fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + size]), 42) for k in range(max(1, len(words) - size + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values: list[int], limit: int = 3) -> list[int]:
    """Least value that links reach, for each value."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in root:
            low = min(root[b] for b in root if (a ^ b).bit_count() <= limit)
            if low < root[a]:
                root[a], changed = low, True
    return [root[v] for v in values]


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdeé漢", k=4)) for _ in range(300)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one  two\t", "É é", "a b c d " * 5000]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 200))
        texts += [" ".join(base), " ".join([*base, "end"]), "\n".join(base).upper()]
    return [*enumerate(texts, 5), (None, "one two"), (6, "again"), (6, "again")]


@pytest.mark.parametrize("sizes", [{}, {"SHARD": 8, "SAMPLED": 4, "LEAF": 4}])
def test_documents_match_brute_force(spark, tmp_path, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(simhash, name, value)
    texts = _texts()
    spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id bigint, text string, fingerprint int").write.parquet(str(tmp_path / "documents.parquet"))
    got = simhash.fingerprinted_documents(spark, str(tmp_path)).collect()
    values = [_fingerprint(t) for _, t in texts]
    groups = _groups(values)
    first = {g: min((i for (i, _), h in zip(texts, groups, strict=True) if h == g and i is not None), default=None) for g in groups}
    expected = [(i, f"{v:016x}", first[g]) for (i, _), v, g in zip(texts, values, groups, strict=True)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_no_close_pair_is_lost_between_shards():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64) for _ in range(4)]
    crowd = np.uint64(77) ^ (rng.integers(0, 2**12, 700, dtype=np.uint64) << np.uint64(26))
    values = np.unique(np.concatenate([seeds, seeds ^ flips[0] ^ flips[1] ^ flips[2], seeds ^ flips[3], crowd]))
    far = np.bitwise_count(values[:, None] ^ values)
    expected = {(int(values[a]), int(values[b])) for a, b in zip(*np.nonzero(far <= 3), strict=True) if a < b}
    found = set()
    for mask in simhash.HALVES:
        tree = simhash.UpperTree.fit(values[::9], mask, 1, 4)
        which, shard, home = tree.deal(values)
        assert np.sort(which[home]).tolist() == list(range(len(values)))
        for k in range(16):
            here = shard == k
            for a, b in simhash.close_pairs(values[which[here & home]], values[which[here & ~home]], mask, 1, 3):
                found |= {(int(min(p)), int(max(p))) for p in zip(a, b, strict=True)}
    assert found == expected


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert simhash.fingerprinted_documents(spark, str(tmp_path)).collect() == []
