"""Byte-level BPE by merge replay over a whole piece of the corpus.

All distinct words of many texts lie in one array of symbols. An index leads
from the rank of a token pair to the positions where it stands; merges are
applied in rank order, everywhere at once, and only the two neighbours of a
merged pair enter the index anew.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from textmine.llm.text_batches import Lookup, frugal, pieces, widened

REMEMBERED_WORDS = 300_000
_PIECE_BYTES = 4 << 20
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


class MergeReplay:
    """Encodes and decodes texts; remembers the words it has met."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self._split = regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self._pairs = Lookup(np.array(list(pairs)), np.array(list(pairs.values())))
        self.remembered = REMEMBERED_WORDS
        self._known: dict[str, tuple[int, ...]] = {}

    def forget(self) -> None:
        """Drop the words met so far."""
        self._known = {}

    def replay(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each non-empty word."""
        data = np.frombuffer(b"\0".join([b"", *words, b""]), dtype=np.uint8)
        walls = np.cumsum([0, *(len(w) + 1 for w in words)])
        symbols = self._byte[data]
        symbols[walls] = -1
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def enter(left: np.ndarray) -> None:
            """Index the pairs that start at these positions."""
            a, b = symbols[left], symbols[after[left]]
            inside = np.flatnonzero((a >= 0) & (b >= 0))
            hit, ranks = self._pairs.find(a[inside] << 32 | b[inside])
            order = np.argsort(ranks, kind="stable")
            ranks, left = ranks[order], left[inside[hit[order]]]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for i, j in zip(cuts, cuts[1:]):
                if i < j:
                    rank = int(ranks[i])
                    if rank not in index:
                        heapq.heappush(queue, rank)
                    index[rank].append(left[i:j])

        enter(np.arange(len(data) - 1))
        while queue:
            rank = heapq.heappop(queue)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[(symbols[at] >= 0) & (np.diff(at, prepend=-1) > 0)]
            at = at[symbols[after[at]] >= 0]
            # Of these, keep the pairs that no other merge has changed meanwhile.
            hit, now = self._pairs.find(symbols[at] << 32 | symbols[after[at]])
            at = at[hit[now == rank]]
            if (after[at[:-1]] == at[1:]).any():  # overlapping pairs, as in "aaa": leftmost first
                free, taken = -1, []
                for i, j in zip(at.tolist(), after[at].tolist()):
                    if i != free:
                        taken.append(i)
                        free = j
                at = np.array(taken)
            gone = after[at]
            symbols[at], symbols[gone] = rank, -2
            after[at] = after[gone]
            before[after[at]] = at
            enter(np.concatenate((at, before[at])))
        kept = np.flatnonzero(symbols >= 0)
        ids = symbols[kept].tolist()
        cuts = np.searchsorted(kept, walls).tolist()
        return [tuple(ids[a:b]) for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> Iterator[list[tuple[int, ...]]]:
        """Token ids of each text, word by word.

        Words are numbered as they are found, so that only different ones are
        held, and the ids of one text at a time.
        """
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        split = [np.array(list(map(numbers.__getitem__, self._split.findall(text))), dtype=np.int32)
                 for text in texts]
        new = [w for w in numbers if w not in self._known]
        if len(self._known) + len(new) > self.remembered:
            self._known.clear()
            new = list(numbers)
        self._known.update(zip(new, self.replay([w.encode() for w in new])))
        found = list(map(self._known.__getitem__, numbers))
        return (list(map(found.__getitem__, at.tolist())) for at in split)


@lru_cache(maxsize=1)
def _replay(path: str) -> MergeReplay:
    """One vocabulary for all tasks that a Python worker runs."""
    return MergeReplay(read_ranks(path))


@contextmanager
def _encoder(path: str, remembered: int) -> Iterator[MergeReplay]:
    """The encoder of one task, which forgets its words at the end, as the
    worker lives on and may run other work."""
    replay = _replay(path)
    replay.remembered = remembered
    try:
        yield replay
    finally:
        replay.remembered = REMEMBERED_WORDS
        replay.forget()


def encode_texts(docs: DataFrame, ranks: str, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``decoded``, the bytes that
    the ids stand for.

    ``ranks`` is the path of a rank file that every executor can read. Whole
    texts are encoded, without special tokens; null counts as empty. Existing
    columns of these names are replaced. A task remembers up to ``remembered``
    words; fewer take less memory and more time.
    """
    kept = docs.drop("n_tokens", "token_ids", "decoded")

    @frugal
    def run(batches):
        with _encoder(ranks, remembered) as replay:
            table = [replay.tokens.get(i, b"") for i in range(max(replay.tokens) + 1)]
            for piece in pieces(batches):  # small, as ids and decoded bytes are held beside the texts
                encoded = replay.encode([t or "" for t in piece.column("text").to_pylist()])
                ids = [np.fromiter((i for word in words for i in word), dtype=np.int32) for words in encoded]
                ends = np.cumsum([0, *map(len, ids)])
                flat = pa.array(np.concatenate(ids) if ids else [], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                     pa.array([b"".join(map(table.__getitem__, x.tolist())) for x in ids], pa.binary())],
                    [*piece.schema.names, "n_tokens", "token_ids", "decoded"])

    return kept.mapInArrow(run, widened(kept, "n_tokens long, token_ids array<int>, decoded binary"))


def encoding_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document:
    digests of the decimal ids joined by blanks and of the decoded bytes, taken
    inside the tasks so that no ids travel. A null text counts as empty."""
    def run(batches):
        replay = _replay(ranks)
        shown: dict[tuple[int, ...], tuple[str, bytes]] = {}
        for piece in pieces(batches, limit=_PIECE_BYTES):
            rows = []
            for words in replay.encode([t or "" for t in piece.column("text").to_pylist()]):
                for word in set(words).difference(shown):
                    shown[word] = (" ".join(map(str, word)), b"".join(replay.tokens[i] for i in word))
                pairs = list(map(shown.__getitem__, words))
                rows.append((sum(map(len, words)),
                             hashlib.sha256(" ".join([p[0] for p in pairs]).encode()).hexdigest(),
                             hashlib.sha256(b"".join([p[1] for p in pairs])).hexdigest()))
                if len(shown) > REMEMBERED_WORDS:
                    shown.clear()
            counts, ids, decoded = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids), "decoded_sha256": pa.array(decoded)})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
