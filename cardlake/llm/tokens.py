"""Token ids of whole texts, for tokenizers that treat white-space-separated words apart."""

from __future__ import annotations

import os
from functools import cache
from itertools import compress, filterfalse, islice
from operator import add

import numpy as np
from tokenizers import Tokenizer

END_ID = 1
#: Words whose ids a task keeps; beyond that only the ones met first stay, which are the frequent ones.
KNOWN_WORDS = 400_000
KEPT_WORDS = 100_000
_GROUP = 64
_MARK = "\x01"
_PUNCTUATION = ".,;:!?"
_SIGMA = "\u03a3"


class WordEncoder:
    """Encode texts with a tokenizer whose ids for a text are those of its words in a row.

    That holds for a tokenizer that drops white space and never joins pieces
    across it.  Each different word is then encoded once and looked up later.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._ids([_MARK])[0]
        self._tails = {t: i.tobytes() for t, i in zip(_PUNCTUATION, np.array(self._ids(list(_PUNCTUATION)), "<u4"), strict=True)}
        self._tails[""] = b""
        self.size = self._tokenizer.get_vocab_size()
        self._ends_word = np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.size)])
        self._known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; those that differ in case or a last punctuation mark only are encoded once."""
        text = b"\n".join(words).decode()
        if _SIGMA in text:  # its small letter depends on its place
            self._learn_marked([w for w in words if _SIGMA.encode() in w])
            words = [w for w in words if _SIGMA.encode() not in w]
            text = b"\n".join(words).decode()
        lower = text.lower().split("\n") if words else []
        tails = [w[-1] if w[-1] in _PUNCTUATION else "" for w in lower]
        heads = [w[:-1] if t else w for w, t in zip(lower, tails, strict=True)]
        letters = [h.isalpha() for h in heads]
        self._learn_marked([w for w, plain in zip(words, letters, strict=True) if not plain])
        known, heads = self._known, [h.encode() for h in compress(heads, letters)]
        self._learn_letters(list(filterfalse(known.__contains__, set(heads))))
        ends = [self._tails[t] for t in compress(tails, letters)]
        known.update(zip(compress(words, letters), map(add, map(known.__getitem__, heads), ends), strict=True))

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode many words of letters in one text; each ends with the only id that ends a word."""
        groups = [words[i: i + _GROUP] for i in range(0, len(words), _GROUP)]
        for group, ids in zip(groups, self._ids([b" ".join(g).decode() for g in groups]), strict=True):
            found = np.array(ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends_word[found]) + 4).tolist()
            if len(ends) != len(group):
                self._learn_marked(group)
                continue
            raw = found.tobytes()
            self._known.update({w: raw[a:b] for w, a, b in zip(group, [0, *ends[:-1]], ends, strict=True)})

    def _learn_marked(self, words: list[bytes]) -> None:
        """Encode any words in one text, with a mark between each two."""
        marked = [w for w in words if _MARK.encode() in w]
        for word, ids in zip(marked, self._ids([w.decode() for w in marked]), strict=True):
            self._known[word] = np.array(ids, "<u4").tobytes()
        words = [w for w in words if _MARK.encode() not in w]
        groups = [words[i: i + _GROUP] for i in range(0, len(words), _GROUP)]
        for group, ids in zip(groups, self._ids([f" {_MARK} ".join(w.decode() for w in g) for g in groups]), strict=True):
            found = np.array(ids, "<u4")
            ends = [*np.flatnonzero(found == self._mark[0]).tolist(), len(found)]
            raw, start = found.tobytes(), 0
            for word, end in zip(group, ends, strict=True):
                self._known[word] = raw[4 * start: 4 * end]
                start = end + 1

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers; NULL reads as empty."""
        if len(self._known) > KNOWN_WORDS:
            self._known = dict(islice(self._known.items(), KEPT_WORDS))
        out, at = [], 0
        while at < len(texts):  # a few hundred texts at a time, so that few words are held twice
            words = [(t or b"").split() for t in texts[at: at + 256]]
            self._learn(list(filterfalse(self._known.__contains__, set().union(*words))))
            out += [b"".join(map(self._known.__getitem__, w)) for w in words]
            at += 256
        return out


@cache
def encoder(definition: str) -> WordEncoder:
    """One encoder per Python process and tokenizer definition (the tokenizer's JSON text)."""
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
