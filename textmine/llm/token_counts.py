"""Exact token counts at every prefix of a word, by dynamic programming.

In byte-pair encoding the last token of a prefix is the one token that ends
there and stands next to the last token of the shorter prefix without a merge
crossing between them. One pass over the end positions therefore gives the
count at every prefix, so truncation and budget questions need no second
encoding. Words are handled in large groups, one array operation for all words
at a time, and remembered by each task. Very long words are walked through one
by one, since an array operation for each of their bytes would serve few words.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from textmine.llm.text_batches import Lookup, pieces

REMEMBERED_WORDS = 500_000
_PIECE_BYTES = 4 << 20
_GROUP_BYTES = 1 << 17
_LONG_WORD = 1024
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_HASH = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself
    where printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts under a BPE definition file with word ends, a lower-casing
    normaliser and a split pattern, as the ``tokenizers`` library writes it."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        ending = model["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        special = [t["content"] for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._split = regex.compile(split)
        self._counts: dict[str, int] = {}

        vocab = model["vocab"]
        size = max(vocab.values()) + 1
        self._left, self._right = np.full(size, -1), np.full(size, -1)
        self._born = np.full(size, -1)
        pairs = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            whole = vocab[a + b]
            self._left[whole], self._right[whole], self._born[whole] = vocab[a], vocab[b], rank
            pairs.setdefault(vocab[a] << 32 | vocab[b], rank)
        self._pairs = Lookup(np.array(list(pairs)), np.array(list(pairs.values())))
        self._ranks = pairs
        self._parts = list(zip(self._left.tolist(), self._right.tolist(), self._born.tolist()))

        by_length: dict[tuple[int, bool], list[tuple[int, int]]] = {}
        for token, number in vocab.items():
            closes = token.endswith(ending) and token != ending
            body = bytes(letters[c] for c in token.removesuffix(ending)) if closes else \
                bytes(letters[c] for c in token if c in letters)
            by_length.setdefault((len(body), closes), []).append((self._hash(body), number))
        self._tokens = {key: Lookup(np.array([h for h, _ in found], dtype=np.uint64),
                                    np.array([n for _, n in found]))
                        for key, found in by_length.items() if key[0]}

    @staticmethod
    def _hash(body: bytes) -> int:
        return sum(int(_BYTE_HASH[b]) * pow(_STEP, i, 1 << 64) for i, b in enumerate(body)) % (1 << 64)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart side by side: no merge of
        a part at the end of one with a part at the start of the other comes
        before both parts have been merged further."""
        a, b = a.copy(), b.copy()
        apart = np.ones(len(a), dtype=bool)
        until_a = until_b = np.full(len(a), 1 << 40)
        open_ = np.arange(len(a))
        while len(open_):
            merged, rank = self._pairs.find(a << 32 | b)
            crossed = np.zeros(len(a), dtype=bool)
            crossed[merged] = (rank < until_a[merged]) & (rank <= until_b[merged])
            apart[open_[crossed]] = False
            born_a, born_b = self._born[a], self._born[b]
            go = ~crossed & ((born_a >= 0) | (born_b >= 0))
            open_, a, b, born_a, born_b = open_[go], a[go], b[go], born_a[go], born_b[go]
            older = born_a >= born_b
            until_a = np.where(older, born_a, until_a[go])
            until_b = np.where(older, until_b[go], born_b)
            a = np.where(older, self._right[a], a)
            b = np.where(older, b, self._left[b])
        return apart

    def _found(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, number and length of every token that occurs in ``data``, and
        whether it ends a word; ``room`` has the bytes left in each byte's word."""
        n = len(data)
        down = np.full(n + 1, _BACK, dtype=np.uint64)
        up = np.full(n + 1, _STEP, dtype=np.uint64)
        down[0] = up[0] = 1
        np.cumprod(down, out=down)
        np.cumprod(up, out=up)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_HASH[data] * up[:n], out=total[1:])

        starts, lengths, tokens, closing = [], [], [], []
        at, keys, done = np.arange(n), total[:0], 0
        for (length, closes), known in sorted(self._tokens.items(), key=lambda x: x[0]):
            if length != done:
                at, done = at[room[at] >= length], length
                keys = (total[at + length] - total[at]) * down[at]
            hit, numbers = known.find(keys)
            starts.append(at[hit])
            tokens.append(numbers)
            lengths.append(np.full(len(hit), length))
            closing.append(np.full(len(hit), closes))
        return tuple(map(np.concatenate, (starts, tokens, lengths, closing)))

    def prefix_counts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every prefix of every non-empty word, taken as a word of
        its own, in one array, and the place of each word's last."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        n = len(data)
        within = np.arange(n) - np.repeat(ends - sizes, sizes)
        start, token, length, closes = self._found(data, np.repeat(ends, sizes) - np.arange(n))
        end = start + length - 1
        order = np.argsort(within[end], kind="stable")
        start, token, end, closes = start[order], token[order], end[order], closes[order]
        cuts = np.searchsorted(within[end], np.arange(sizes.max(initial=0) + 1))

        last, count = np.full(n, -1), np.zeros(n, dtype=np.int64)
        closed = np.zeros(n, dtype=np.int64)
        for a, b in zip(cuts, cuts[1:]):
            s, t, e, c = start[a:b], token[a:b], end[a:b], closes[a:b]
            first = within[s] == 0
            good = first | (last[s - 1] >= 0)
            check = np.flatnonzero(good & ~first)
            good[check] = self._apart(last[s[check] - 1], t[check])
            s, t, e, c, first = s[good], t[good], e[good], c[good], first[good]
            so_far = np.where(first, 0, count[s - 1]) + 1
            last[e[~c]], count[e[~c]] = t[~c], so_far[~c]
            closed[e[c]] = so_far[c]
        return closed, ends - 1

    def _apart_one(self, a: int, b: int) -> bool:
        """The same as ``_apart`` for one pair."""
        until_a = until_b = 1 << 40
        while True:
            rank = self._ranks.get(a << 32 | b)
            if rank is not None and rank < until_a and rank <= until_b:
                return False
            (_, end_a, born_a), (start_b, _, born_b) = self._parts[a], self._parts[b]
            if born_a < 0 and born_b < 0:
                return True
            if born_a >= born_b:
                a, until_a = end_a, born_a
            else:
                b, until_b = start_b, born_b

    def count_long(self, word: bytes) -> int:
        """Tokens of one word of any length, in time that grows with it and with
        memory for a stretch of it."""
        data = np.frombuffer(word, dtype=np.uint8)
        reach = max(length for length, _ in self._tokens)
        ended = {-1: (-1, 0)}  # last token and count of the prefixes that end ahead
        here, before = -1, None
        for a in range(0, len(word), _GROUP_BYTES):
            part = data[a:a + _GROUP_BYTES + reach]
            found = self._found(part, np.arange(len(part), 0, -1))
            start, _, length, closes = found
            kept = np.flatnonzero((start < _GROUP_BYTES) & (~closes | (a + start + length == len(word))))
            kept = kept[np.argsort(start[kept], kind="stable")]
            for at, token, size, last in zip(*(column[kept].tolist() for column in found)):
                if a + at != here:
                    here = a + at
                    before = ended.pop(here - 1, None)
                if before and (before[0] < 0 or self._apart_one(before[0], token)):
                    if last:
                        return before[1] + 1
                    ended[here + size - 1] = token, before[1] + 1
        return 0

    def words(self, text: str) -> tuple[list[str], int]:
        """The words a text splits into, and its number of special tokens."""
        parts = self._special.split(text)
        found: list[str] = []
        for part in parts:
            # One letter at a time, unlike str.lower(), a final sigma stays as others.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += self._split.findall(plain)
        return found, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [self.words(text) for text in texts]
        new = list({w for found, _ in split for w in found}.difference(self._counts))
        if len(self._counts) + len(new) > REMEMBERED_WORDS:
            self._counts.clear()
            new = list({w for found, _ in split for w in found})
        long = {w: self.count_long(w.encode()) for w in new if len(w) > _LONG_WORD}
        new = [w for w in new if w not in long] if long else new
        sizes = np.cumsum([len(w) for w in new]) // _GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(new)] if new else []
        for a, b in zip(cuts, cuts[1:]):
            counts, at = self.prefix_counts([w.encode() for w in new[a:b]])
            self._counts.update(zip(new[a:b], counts[at].tolist()))
        self._counts.update(long)
        counts = [sum(map(self._counts.__getitem__, found)) + n for found, n in split]
        for word in long:  # too large to remember
            del self._counts[word]
        return counts


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    """One counter for all tasks that a Python worker runs."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document, whole texts.

    ``tokenizer`` is the path of a definition file that every executor can
    read. Texts are encoded without begin or end tokens; the text of a special
    token counts as that one token. A null text is an empty one: no tokens.
    """
    def run(batches):
        counter = _counter(tokenizer)
        for piece in pieces(batches, limit=_PIECE_BYTES):
            texts = [t or "" for t in piece.column("text").to_pylist()]
            counts = counter.count(texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "over_limit": pa.array([n > limit for n in counts])})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
