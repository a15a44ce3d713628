"""Corpus queries over small whole tables, against plain versions of what they return; all rows are made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillet.llm import jaccard, mixing, repeats, sharding, tokenfiles, warc
from rillet.llm.htmlblocks import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(31)
    words = ["".join(rng.choices("abcdefgé漢", k=rng.randint(2, 8))) for _ in range(500)]
    passage = " ".join(rng.choices(words, k=120))
    texts = [None, "", "  \n", "one", "two words", "<|endoftext|> in a text<|endoftext|>.", "tab\tand  　wide spaces \r\n", "long " * 9000]
    for k in range(40):
        own = " ".join(rng.choices(words, k=rng.randint(5, 150)))
        texts += [own, f"{own} {passage[:500]} {own[:40]}" if k % 4 == 0 else own + " end", *[own.upper()] * (k % 3)]
    return [(7 * k % 1009, text, rng.choice(["web", "books", "Éa", None, "code"])) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id bigint, text string, source string"
    spark.createDataFrame(_documents(), schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{path}/empty/documents.parquet")
    return path


@pytest.mark.parametrize("query", [tokenfiles.document_tokens, repeats.repeated_passages, mixing.mixed_documents, jaccard.similar_documents, sharding.sharded_documents])
def test_empty_tables(spark, folder, query):
    assert query(spark, f"{folder}/empty").collect() == []


def test_token_files_hold_what_the_tokenizer_gives(spark, folder):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = [], 0
    for doc_id, text, _ in sorted(_documents(), key=lambda d: d[0]):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows = tokenfiles.document_tokens(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, rows)) == expected


def test_repeated_passages_are_those_of_every_repeated_string(spark, folder):
    data = {i: (text or "").encode() for i, text, _ in _documents()}
    count = Counter(d[k : k + 400] for d in data.values() for k in range(len(d) - 399))
    expected = []
    for doc_id, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 399):
            if count[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((doc_id, len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    rows = repeats.repeated_passages(spark, folder).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert any(r["n_removed"] for r in rows)


def test_mix_meets_its_targets_and_repeats_itself(spark, folder):
    docs = _documents()
    rows = mixing.mixed_documents(spark, folder).collect()
    source_of, size_of = {i: s for i, _, s in docs}, {i: len(WORD.findall(t or "")) for i, t, _ in docs}
    assert {r["doc_id"]: r["size"] for r in rows} == size_of
    sizes, target, taken = Counter(), {}, Counter()
    for r in rows:
        source = source_of[r["doc_id"]]
        sizes[source] += r["size"]
        target[source] = r["target"]
        taken[source] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    # weights 1, 2, 3, 1, 2 in code point order; what a source cannot take goes to the others
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight, left, open_, expected = {s: k % 3 + 1 for k, s in enumerate(order)}, sum(sizes.values()), set(order), {}
    while full := {s for s in open_ if weight[s] * left / sum(weight[o] for o in open_) > 3 * sizes[s]}:
        expected |= {s: 3 * sizes[s] for s in full}
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full
    expected |= {s: weight[s] * left / sum(weight[o] for o in open_) for s in open_}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 16 for s in order)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixed_documents(spark, folder).collect()))


def test_similar_documents_match_all_pairs(spark, folder):
    sets = {}
    for doc_id, text, _ in _documents():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in range(len(sets)):
        before = dict(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    rows = jaccard.similar_documents(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert {r[0]: r[1:] for r in map(tuple, rows)} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_shards_are_even_and_their_slots_gapless(spark, folder):
    rows = sharding.sharded_documents(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 16 for i, t, _ in _documents()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_columns_avoid_names_in_use(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6), (2, "b", 5, 6)], "doc_id bigint, text string, Shard int, shard_ int")
    assert sharding.with_shards(docs).columns == ["doc_id", "text", "Shard", "shard_", "shard__", "slot"]


def test_archived_pages_revisit_equal_payloads(spark, tmp_path):
    big, large = "<p>é" * 300, "x" * 1000
    pages = [(1, big), (2, None), (3, ""), (4, big), (5, "small"), (6, "small"), (7, large), (8, large), (9, big), (10, large[:-1]), (11, large[:-1])]
    spark.createDataFrame([(i, f"http://a.test/{i}", h) for i, h in pages], "page_id bigint, url string, html string").repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    last = {h: i for i, h in pages if h and len(h.encode()) >= 1000}
    expected = []
    for i, page in pages:
        payload = (page or "").encode()
        first = last.get(page, i)
        expected.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "response" if first == i else "revisit", None if first == i else first))
    rows = warc.archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, rows)) == expected


@pytest.mark.parametrize("tag", ["<p title=Bob's>", "<p title='a > b' data-x=\"it's\">", "<p title=\"never closed>", "<p don't>"])
def test_quotes_in_tags_hide_no_text(tag):
    found = [b.text for b in blocks(f"<div>{tag}First it's here.</p><p>Second isn't lost.</p></div>")]
    assert found == ["First it's here.", "Second isn't lost."]
