"""Near-duplicate documents by SetSketch registers.

A register keeps the smallest of a document's exponentially distributed
shingle hashes, truncated to a power of ``BASE``; registers of a union are the
register-wise maxima, and similar sets agree in many. Documents that agree on
a whole band of registers become candidates, a likelihood over all registers
rules out those that cannot be similar enough, and full shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textmine.llm.blocks import block_pairs, in_block_pairs
from textmine.llm.text_batches import WordHasher, frugal, give_back_memory, joined, mix, pieces, word_bounds
from textmine.operators.components import connected_components
from textmine.session import stored

REGISTERS = 512
BASE = 1.02
BANDS, BAND_ROWS = 20, 5
_RATE, _MOST = 20.0, 4095
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Distinct hashes of the word n-grams of each text; fewer words make one
    shingle of them all, no words none."""

    def __init__(self, words: int) -> None:
        self._n, self._hash = words, WordHasher()

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        data, starts, ends = joined(texts)
        begin, end = word_bounds(data)
        words = self._hash(data, begin, end)
        first, last = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
        padded = np.concatenate((words, np.zeros(self._n, dtype=np.uint64)))
        grams = np.zeros(len(words), dtype=np.uint64)
        for k in range(self._n):
            grams += padded[k:k + len(words)] * _PLACES[k]
        grams = mix(grams)
        found = []
        for a, b in zip(first.tolist(), last.tolist()):
            if b - a >= self._n:
                found.append(np.unique(grams[a:b - self._n + 1]))
            else:
                found.append(mix((words[a:b] * _PLACES[:b - a]).sum(keepdims=True))[:b - a])
        return found


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i:i + 512, None] * _FACTORS).min(axis=0), out=least)
    x = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / _RATE
    return np.clip(np.floor(1 - np.log(x) / np.log(BASE)), 0, _MOST).astype(np.int16)


def may_reach(threshold: float, above: np.ndarray, below: np.ndarray, a: np.ndarray,
              b: np.ndarray, slack: float = 10.0) -> np.ndarray:
    """Whether similarity ``threshold`` or more is credible for pairs of sets of
    sizes ``a`` and ``b`` with so many registers larger and smaller: its
    log likelihood is within ``slack`` of the best."""
    u = (a / (a + b))[:, None]
    top = np.minimum(a, b) / np.maximum(a, b)
    j = np.linspace(0, 1, 41)[None, :] * top[:, None]
    j[:, -8:] = np.linspace(np.minimum(threshold, top), top, 8, axis=1)

    def larger(x):
        return -np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = larger(u - (1 - u) * j) + 1e-12, larger(1 - u - u * j) + 1e-12
    same = REGISTERS - above - below
    fit = (above[:, None] * np.log(p) + below[:, None] * np.log(q)
           + same[:, None] * np.log(np.maximum(1 - p - q, 1e-12)))
    return (top >= threshold) & (fit[:, -8:].max(axis=1) >= fit.max(axis=1) - slack)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, sum_a, sum_b, bands, registers``: two sums tell
    sets apart, ``bands`` has a key for each band."""
    @frugal
    def run(batches):
        shingler = Shingler(words)
        for piece in pieces(batches):
            rows = []
            for found in shingler(piece.column("text")):
                if len(found):
                    r = registers(found)
                    of_band = r[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
                    keys = mix(mix((of_band * _PLACES[:BAND_ROWS]).sum(axis=1)) + _PLACES[-BANDS:])
                    rows.append((len(found), found.sum().view(np.int64).item(),
                                 mix(found).sum().view(np.int64).item(),
                                 keys.view(np.int64), r.tobytes()))
                else:
                    rows.append((0, 0, 0, None, None))
            n, a, b, keys, sketches = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                "sum_a": pa.array(a, pa.int64()), "sum_b": pa.array(b, pa.int64()),
                "bands": pa.array(keys, pa.list_(pa.int64())), "registers": pa.array(sketches, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, registers binary")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles`` with every distinct hash."""
    @frugal
    def run(batches):
        shingler = Shingler(words)
        for piece in pieces(batches):
            found = shingler(piece.column("text"))
            ends = np.cumsum([0, *map(len, found)])
            flat = pa.array(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", common.alias("c"), (F.size("x") + F.size("y")).alias("s"))
            .where(F.col("c") * 100 >= percent * (F.col("s") - F.col("c"))).select("a", "b"))


def _open_pairs(mates: DataFrame, sketches: DataFrame, components: DataFrame,
                threshold: float) -> DataFrame:
    """Pairs that share a band but no component yet, where the registers leave
    the threshold credible; each pair from its first common band only."""
    labelled = (mates.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    undecided = (labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                 .where("x != y").select("key"))
    rows = (labelled.join(undecided, "key")
            .join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        regs = np.frombuffer(b"".join(part["registers"]), dtype=np.int16).reshape(-1, REGISTERS)
        ids, label = part["doc_id"].to_numpy(), part["component"].to_numpy()
        size, band = part["n_shingles"].to_numpy(), part["band"].to_numpy()
        out = []
        for left, right, same in block_pairs(part, "key"):
            for i in range(0, len(left), 64):
                some = left[i:i + 64]
                apart = label[some][:, None] != label[right][None, :]
                if same:
                    apart &= ids[some][:, None] < ids[right][None, :]
                x, y = np.nonzero(apart)
                x, y = some[x], right[y]
                for k in range(0, len(x), 8192):
                    a, b = x[k:k + 8192], y[k:k + 8192]
                    ra, rb = regs[a], regs[b]
                    good = may_reach(threshold, (ra > rb).sum(axis=1), (ra < rb).sum(axis=1), size[a], size[b])
                    a, b = a[good], b[good]
                    equal = (regs[a] == regs[b])[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
                    first = equal.all(axis=2).argmax(axis=1) == band[a]
                    out.append(np.stack([ids[a[first]], ids[b[first]]], axis=1))
        found = np.concatenate(out) if out else np.zeros((0, 2), dtype=np.int64)
        return pd.DataFrame({"a": found.min(axis=1, initial=1 << 62), "b": found.max(axis=1, initial=-(1 << 62))})

    def task(part: pd.DataFrame) -> pd.DataFrame:
        found = compare(part)
        give_back_memory()
        return found

    return (in_block_pairs(rows, "key", "mates", "doc_id").groupBy("part")
            .applyInPandas(task, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Two documents are linked when their sets of ``words``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of ``percent`` hundredths or more;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    it. A null text, or one without words, is linked with nothing. Equal sets
    are one node, so copies cost no comparisons. Within a band's bucket every
    member is first compared with the one that shares most buckets, which joins
    most groups; only pairs still in different components are compared after
    that, so the work does not grow with the square of a group of copies. At
    the threshold of 80 a pair shares no band with probability 0.0004, at 85
    with 0.00001.
    """
    sketches = stored(sketch(docs, words), "text_sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    keys = (sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", F.posexplode("bands").alias("band", "key")))
    shared = keys.groupBy("key").agg(F.count("*").alias("mates")).where("mates > 1")
    mates = stored(keys.join(shared, "key"), "band_mates")
    reach = mates.groupBy("doc_id").agg(F.sum("mates").alias("reach"))
    hubs = (mates.join(reach, "doc_id").groupBy("key")
            .agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("hub")))
    pairs = (mates.join(hubs, "key").where("doc_id != hub")
             .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
    # Stored first, so that Spark knows how few they are before it would shuffle texts.
    candidates = stored(mates.select("doc_id").distinct(), "candidate_ids")
    sets = stored(shingle_sets(docs.join(candidates, "doc_id", "left_semi"), words), "shingle_sets")
    links = stored(_confirmed(pairs, sets, percent), "near_links")
    rest = _open_pairs(mates, sketches, connected_components(links), percent / 100)
    components = connected_components(links.unionByName(_confirmed(rest, sets, percent)))
    component = F.coalesce("component", "first", "doc_id")
    return (sketches.select("doc_id", *same).join(classes, same, "left")
            .join(components.withColumnRenamed("id", "first"), "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))
