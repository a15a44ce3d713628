"""Token ids of whole batches of texts, each distinct stretch of text encoded once.

A text may be cut between two bytes wherever its tokenizer never joins what
stands there, for instance before the space after a word.  The stretches
between such cuts repeat a lot, so each is encoded when it first appears, and
the ids of a whole slab are then gathered from those of its stretches in a few
vectorised steps.  Stretches are told apart by 64-bit hashes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from rillet.llm.textarrays import SPACE, Hashes, Slab

STOPS = b""".,;:!?"#$%&*)-/"""
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
# white space outside ASCII, which byte-level vocabularies join with the spaces after it
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[k], starts[k] + 1, ...`` (``sizes[k]`` numbers) for each k, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class TextEncoder:
    """Encodes slabs of texts.

    ``encode`` gives the ids of each string of a list, ``loose[x, y]`` says
    that texts may be cut between the bytes ``x`` and ``y``, and ``tokens``
    holds the bytes that each id stands for.
    """

    KEPT = 400_000  # stretches, and ten times as many ids

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], loose: np.ndarray, tokens: list[bytes]):
        self._encode, self._loose, self.tokens = encode, loose.ravel(), tokens
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], parts: list[str]) -> None:
        found = self._encode(parts)
        self._known.update(zip(hashes, range(len(self._known), len(self._known) + len(parts)), strict=True))
        ends = self._first[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self._ids = np.concatenate([self._ids, np.array([i for ids in found for i in ids], np.uint32)])
        self._first = np.concatenate([self._first, ends])

    def ids(self, slab: Slab) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slab, and where those of each text start and the last ones end."""
        if len(self._known) > self.KEPT or len(self._ids) > 10 * self.KEPT:
            self._forget()
        data, text = slab.data, slab.data.tobytes()
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = self._loose[data[:-1].astype(np.uint16) << 8 | data[1:]]
            cut[[m.end() for m in WIDE_SPACE.finditer(text)]] = False
        cut[slab.bounds] = True
        at = np.flatnonzero(cut)
        starts, ends = at[:-1], at[1:]
        distinct, first, which = np.unique(Hashes(data).of(starts, ends), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self._known]
        if new:
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn([keys[k] for k in new], [text[a:b].decode("utf-8", "replace") for a, b in spans])
        word = np.fromiter(map(self._known.__getitem__, keys), np.int64, len(keys))[which]
        sizes = self._first[word + 1] - self._first[word]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return self._ids[ragged(self._first[word], sizes)], bounds[np.searchsorted(at, slab.bounds)]


def _byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def bpe_encoder(path: str, special: bool = True) -> TextEncoder:
    """Encoder of a ``tokenizers`` vocabulary file; ``special`` tokens in a text count as such, or else as plain text.

    A byte-level vocabulary always cuts a text before white space and between
    a letter and the stops after it.  Texts go in whole with any other kind.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.encode_special_tokens = not special
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    cut = parts.get("pre_tokenizer") or {}
    byte_level = cut.get("type") == "ByteLevel"
    added = parts.get("added_tokens", ())
    loose = np.zeros((256, 256), bool)
    if byte_level and cut.get("use_regex", True) and not (cut.get("add_prefix_space") or parts.get("normalizer") or any(t["lstrip"] or t["rstrip"] for t in added)):
        loose[np.ix_(~SPACE, SPACE)] = True
        loose[np.ix_(LETTERS, list(STOPS))] = True
        for token in (t["content"].encode() for t in added):
            loose[list(token[:-1]), list(token[1:])] = False
    names = [model.id_to_token(k) or "" for k in range(model.get_vocab_size())]
    alphabet = _byte_alphabet()
    tokens = [bytes(alphabet[c] for c in n) if byte_level and all(c in alphabet for c in n) else n.encode() for n in names]
    return TextEncoder(lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)], loose, tokens)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> TextEncoder:
    """Encoder of a ``sentencepiece`` BPE model, for texts that bring the leading space which the model would add.

    Such a model joins only what stands together in one of its pieces, so a
    text may be cut between two bytes that no piece has side by side.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(k) for k in range(size)]
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
    joined = np.zeros((256, 256), bool)
    for token in tokens:
        joined[list(token[:-1]), list(token[1:])] = True
    loose = np.zeros((256, 256), bool)
    loose[:, 0x20] = True
    loose[np.ix_(LETTERS, list(STOPS))] = True
    loose &= ~joined
    loose[:, [b for b in STOPS if not loose[ord("a"), b]]] = False

    # the letter in front takes the space that the model adds; no piece joins it with what follows
    head = len(model.encode("a"))
    return TextEncoder(lambda texts: [ids[head:] for ids in model.encode(["a" + t for t in texts], num_threads=1)], loose, tokens)
