"""Corpus jobs against brute force, round trips and held-out pages, on rows made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import decontaminate, extraction, jaccard, quality, sharding, suffixes, tokenfiles, urls
from rillet.llm.textarrays import slabs


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    base = " ".join(rng.choices(words, k=120))
    return [(1, base), (2, base + " end"), (3, " ".join(rng.choices(words, k=90))), (4, None), (5, ""), (None, "one two"), (7, "ONE two"), (7, "ONE two")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in _texts()], "doc_id bigint, text string, row string")


def test_repeated_strings_match_brute_force():
    rng = np.random.default_rng(0)
    text = rng.integers(97, 99, 1500).astype(np.uint8)
    text = np.concatenate([text, text[200:900], np.full(500, 97, np.uint8)])
    starts = np.arange(len(text) - 400)
    count = Counter(text[k : k + 400].tobytes() for k in starts)
    found = suffixes.repeated(text, starts, np.zeros(len(starts), int), 400)
    assert found.tolist() == [count[text[k : k + 400].tobytes()] > 1 for k in starts]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 999).astype(np.uint32)
    assert (tokenfiles.unpack(tokenfiles.pack(ids, bits), len(ids), bits) == ids).all()


def test_edit_distance_to_any_part():
    assert decontaminate.edit_distance(b"kitten", b"xx sitten yy") == 1
    assert decontaminate.edit_distance(b"abc", b"") == 3


def test_near_duplicates_with_odd_rows(docs):
    rows = jaccard.near_duplicates(docs, ["doc_id", "row"]).collect()
    group = {r["row"]["doc_id"]: r["group_id"] for r in rows}
    assert len(rows) == 8
    assert group[1] == group[2] != group[3]
    assert group[4] is None and group[5] is None
    assert group[None] == group[7]


def test_one_of_each_group_stores_no_whole_rows(docs, monkeypatch):
    stored, write = [], jaccard.settled
    monkeypatch.setattr(jaccard, "settled", lambda df, job: stored.append(df.schema.simpleString()) or write(df, job))
    kept = jaccard.one_of_each_group(docs.withColumnRenamed("row", "note"))
    assert kept.columns == ["doc_id", "text", "note"]
    rows = Counter((r["doc_id"], r["text"] and r["text"][-3:], r["note"]) for r in kept.collect())
    third = dict(_texts())[3]
    assert rows == Counter([(2, "end", "kept"), (3, third[-3:], "kept"), (4, None, "kept"), (5, "", "kept"), (7, "two", "kept")])
    assert stored and not any("note" in schema for schema in stored)


def test_quality_keeps_prose_and_all_columns(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3}


def test_shards_keep_equal_texts_together():
    chosen = sharding.pack([(k, 10 + k) for k in range(40)], 4)
    load = Counter()
    for k, shard in chosen.items():
        load[shard] += 10 + k
    assert max(load.values()) - min(load.values()) <= 20


def test_extraction_on_held_out_pages():
    model, rng = extraction.default_model(150), random.Random(77)
    pages = [extraction.sample_page(rng) for _ in range(60)]
    right = sum(a == b for blocks, labels in pages for a, b in zip(model.decode(blocks), labels, strict=True))
    assert right >= 0.97 * sum(len(labels) for _, labels in pages)
    assert extraction.main_text(None, model) == ""


@pytest.mark.parametrize("share", [0.0, 0.05, 0.1])
def test_benchmark_items_with_changed_letters_are_found(spark, share):
    """Items hidden in longer texts, with letters replaced, dropped and doubled; all text is made up here."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=rng.randint(20, 50))) for _ in range(60)]

    def changed(text: str) -> str:
        letters = list(text)
        for at in sorted(rng.sample(range(len(letters)), int(share * len(letters))), reverse=True):
            letters[at : at + 1] = rng.choice([[], [letters[at]] * 2, ["z"]])
        return "".join(letters)

    texts = [" ".join([*rng.choices(words, k=80), changed(item), *rng.choices(words, k=80)]) for item in items]
    clean = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts + clean), (500, None), (501, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (900, None), (901, "not there")], "item_id bigint, text string")
    rows = decontaminate.with_leaks(docs, benchmark, ["doc_id"]).collect()
    found = {(r["row"]["doc_id"], leak["item_id"]) for r in rows for leak in r["leaks"]}
    assert len(rows) == 122
    assert found <= {(k, k) for k in range(60)}
    assert len(found) >= 57


def _items_found(change) -> int:
    """How many of 60 items of 58 words are found in longer texts after ``change`` of their words; all text is made up here."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(3000)]
    items = [rng.choices(words, k=58) for _ in range(60)]
    short = " ".join(rng.choices(words, k=12))
    texts = [" ".join([*rng.choices(words, k=40), *change(item, rng, words), *rng.choices(words, k=40)]) for item in items]
    tables = decontaminate.prepare([*range(60), 60], [*map(" ".join, items), short], 0.2, 0.95)
    found = [here for slab in slabs(pa.array(texts)) for here in decontaminate.search(slab, tables)]
    return sum(k in here for k, here in enumerate(found))


def test_benchmark_items_with_a_replaced_passage_are_found():
    assert _items_found(lambda item, rng, words: [*item[:2], *rng.choices(words, k=8), *item[10:]]) >= 57


def test_benchmark_items_with_a_letter_changed_in_every_second_word_are_found():
    assert _items_found(lambda item, rng, words: [f"{w[:1]}z{w[2:]}" if k % 2 else w for k, w in enumerate(item)]) >= 57


def test_benchmark_blocks_are_searched_one_at_a_time(spark, monkeypatch):
    rng = random.Random(8)
    items = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(7)]
    docs = spark.createDataFrame([(k, f"before {item} after") for k, item in enumerate(items)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    monkeypatch.setattr(type(benchmark), "toLocalIterator", None)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", None)
    rows = decontaminate.with_leaks(docs, benchmark, ["doc_id"], block=2).collect()
    assert sorted((r["row"]["doc_id"], [tuple(leak) for leak in r["leaks"]]) for r in rows) == [(k, [(k, 0)]) for k in range(7)]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "He said: Blue  Whale, twice: blue whale"), (2, "a blue whales"), (3, None), (4, "whale"), (5, "one\ttwo three FOUR")], "doc_id bigint, text string")
    items = [(1, "blue whale"), (2, " BLUE whale "), (3, "whale"), (4, "one two three four"), (5, ""), (6, None), (None, "whale")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontaminate.with_leaks(docs, benchmark, ["doc_id"]).collect()
    assert {r["row"]["doc_id"]: [leak["item_id"] for leak in r["leaks"]] for r in rows} == {1: [1, 2, 3, None], 2: [], 3: [], 4: [3, None], 5: [4]}
    assert decontaminate.without_leaks(docs, benchmark).count() == 5


def test_members_of_a_group_that_are_similar_only_to_each_other_are_linked(spark):
    """Texts with one rare opening and passages that are frequent elsewhere: equal prefixes, but only two of three alike."""
    rng, texts = random.Random(6), []

    def words(count: int) -> list[str]:
        return ["".join(rng.choices("abcdefghij", k=7)) for _ in range(count)]

    for k in range(8):
        opening, start = words(40), words(4)
        one, other = start + words(76), start + words(76)
        changed = [*other[:40], *words(1), *other[41:]]
        texts += [((k, name), " ".join(opening + rest)) for name, rest in (("a", one), ("b", other), ("c", changed))]
        texts += [((k, "else"), " ".join(words(300) + rest)) for rest in (one, other, changed) for _ in range(5)]
    rows = jaccard.near_duplicates(spark.createDataFrame([(*i, t) for i, t in texts], "k int, name string, text string"), ["k", "name"]).collect()
    group = {tuple(r["row"]): r["group_id"] for r in rows}
    assert all(group[k, "b"] == group[k, "c"] != group[k, "a"] for k in range(8))


def test_deep_url_branches_have_their_own_verdicts(spark):
    known = [(f"http://a.test/shop/us/en/at/{kind}/x{k}", kind == "news") for kind in ("ads", "news") for k in range(40)]
    labels = spark.createDataFrame(known, "url string, good boolean")
    pages = spark.createDataFrame([(f"http://a.test/shop/us/en/at/{kind}/new/page",) for kind in ("ads", "news")], "url string")
    rows = urls.judge_urls(pages, labels, ["url"], rules=[]).collect()
    assert {r["row"]["url"].split("/")[7]: r["verdict"] for r in rows} == {"ads": "block", "news": "allow"}
    assert {r["template"].count("/") for r in rows} == {7}


def test_short_headlines_label_their_pages(spark):
    long = "A headline of well over forty letters that goes on"
    pages = spark.createDataFrame([("u1", "<h1>Short one.</h1>"), ("u2", f"<h1>{long} here</h1>"), ("u3", f"<h1>{long} there</h1>")], "url string, html string")
    docs = spark.createDataFrame([(1, "Short  one. And more text follows after it, as it should."), (2, f"{long} here. More.")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id int, quality int, toxic int")
    assert {tuple(r) for r in urls.labelled_urls(pages, docs, labels).collect()} == {("u1", True), ("u2", False)}
