"""Fill-in-the-middle outputs against a plain per-text version, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rillet.llm.infill import fill_in_middle, infilled_documents, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    draws = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draws[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    pieces = ["word", "é", "漢字", "😀", " ", "  ", "\n", "\t", " ", "<P", ">", "<", "S>", "M"]
    texts = ["", None, " ", "one", "one ", " one", "a <P> b", "<M>", "<X>", "<P", "<S", "x " * 30_000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(300)]
    return [*enumerate(texts), (None, "no id at all"), (3, "one"), (3, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in _texts()], "doc_id bigint, text string, form string")


def test_outputs_and_restored_texts(docs):
    out = fill_in_middle(docs, ["doc_id", "text", "form"])
    rows = out.collect()
    got = [(r["row"]["doc_id"], r["row"]["text"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in rows]
    assert sorted(got, key=repr) == sorted([(i, t, *_expected(i, t)) for i, t in _texts()], key=repr)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert {r["row"]["form"] for r in rows} == {"kept"}
    back = restored(out.select("row.text", "output", out.form), ["text"]).collect()
    assert len(back) == len(rows)
    assert all(r["text"] == (r["row"]["text"] or "") for r in back)


def test_digests_and_empty_table(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = infilled_documents(spark, str(tmp_path)).collect()

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [(i, *(e := _expected(i, t))[:4], digest(e[4]), digest(t or "")) for i, t in _texts()]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert infilled_documents(spark, str(tmp_path / "none")).collect() == []
