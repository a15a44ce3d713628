"""Token alignment against a plain per-text version, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm.alignment import aligned_documents, shared_cuts
from rillet.llm.encoding import bpe_encoder, piece_encoder
from rillet.llm.textarrays import slabs

BYTE_BPE, PIECE_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _texts() -> list[str | None]:
    rng = random.Random(2)
    pieces = ["the ", "token", "ization", " of", "  ", "\n", "\t", "é", "漢字", "😀", "ß", "42", "3.14", "...", "<|endoftext|>", "<s>", "'ll", "don't", " ", " 　 ", "&&&", "</s> "]
    texts = [None, "", " ", "a", "already ▁ marked", "ends with space ", "x" * 3000, "=" * 500, "\x00", "word " * 4000]
    return texts + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def whole():
    """Both tokenizers applied to whole texts; gives ids and bytes of each token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECE_BPE)
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in plain)}

    def encode(text: str) -> tuple[list, list]:
        one = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        other = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        return one, other

    return encode


def _spans(tokens: list) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def _expected(texts: list[str | None], encode) -> list[tuple]:
    rows, counts = [], Counter()
    for text in texts:
        one, other = encode(text) if text else ([], [])
        if any(b"".join(d for _, d in side) != (" " + (text or "")).encode() for side in (one, other)):
            rows.append(([], [], ""))
            continue
        one, other = _spans(one), _spans(other)
        links = [(i, j) for i, s, e in one for j, t, f in other if s < f and t < e]
        cuts = sorted({e for _, _, e in one} & {f for _, _, f in other})
        groups = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in (one, other)] for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        rows.append(((one, other, cuts), links, ";".join("|".join(g) for g in groups)))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = []
    for found, links, groups in rows:
        sizes = tuple(map(len, found)) if found else (0, 0, 0)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        out.append((*sizes, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest))
    return out


def test_stretches_encode_like_whole_texts(whole):
    texts = [t for t in _texts() if t]
    for encoder, side in ((bpe_encoder(BYTE_BPE, special=False), 0), (piece_encoder(PIECE_BPE), 1)):
        for slab in slabs(pa.array([" " + t for t in texts])):
            ids, first = encoder.ids(slab)
            for k in range(slab.rows):
                assert ids[first[k] : first[k + 1]].tolist() == [i for i, _ in whole(texts[slab.first_row + k])[side]]


def test_shared_cuts_of_random_ends():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 400):
        ends = [np.unique(np.append(rng.integers(1, 3 * size + 1, size), 3 * size + 1)) for _ in range(2)]
        cuts, cover = shared_cuts(*ends, np.array([0]), np.array([len(ends[0]) - 1]))
        assert ends[0][cuts].tolist() == np.intersect1d(*ends).tolist()
        assert cover.tolist() == np.searchsorted(ends[1], ends[0]).tolist()


def test_alignment_matches_brute_force(spark, whole, tmp_path):
    texts = [t if t is None or len(t) < 5000 else t[:2000] for t in _texts()]
    texts += texts[40:60]
    rows = [(k if k else None, t, "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_a string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((tuple(r) for r in aligned_documents(spark, str(tmp_path)).collect()), key=lambda r: r[0] or 0)
    for row, expected, (k, text, _) in zip(got, _expected(texts, whole), rows, strict=True):
        assert row == (k, *expected), text


def test_alignment_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert aligned_documents(spark, str(tmp_path)).collect() == []
