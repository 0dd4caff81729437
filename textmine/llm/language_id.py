"""Language identification by multilingual mixture inference.

Per language, hashed byte-trigram frequencies are counted over all labelled
texts. A document is then a mixture: each of its words comes from one of the
languages with the likelihood of its trigrams, and expectation-maximisation
estimates the proportions. Languages are added to a document's set, largest
proportion first, while the penalised likelihood improves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from textmine.llm.text_batches import frugal, joined, pieces, widened

UNDETERMINED = "und"
BINS = 1 << 17

# Letters fold to 1-26, bytes of other scripts to 27-154, all else to 0.
_CLASS = np.zeros(256, dtype=np.uint32)
_CLASS[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CLASS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every trigram bin (rows) in every language."""

    languages: list[str]
    log_p: np.ndarray


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin of the trigram around each letter byte, and the letters' positions."""
    c = np.zeros(len(data) + 2, dtype=np.uint32)
    c[1:-1] = _CLASS[data]
    at = np.flatnonzero(c[1:-1])
    key = (c[at] * np.uint32(155) + c[at + 1]) * np.uint32(155) + c[at + 2]
    return (key * np.uint32(2654435761)) >> np.uint32(15), at


def _count_trigrams(batches):
    totals: dict[str, np.ndarray] = {}
    for piece in pieces(batches):
        data, starts, _ = joined(piece.column("text"))
        bins, at = _trigrams(data)
        names, codes = np.unique(np.array(piece.column("lang").to_pylist(), dtype=object),
                                 return_inverse=True)
        of = codes[np.searchsorted(starts, at, side="right") - 1]
        for i, name in enumerate(names):
            counts = np.bincount(bins[of == i], minlength=BINS)
            totals[name] = totals.get(name, 0) + counts
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        if len(used):
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * len(used), pa.string()),
                "bin": pa.array(used, pa.int32()), "n": pa.array(counts[used], pa.int64())})


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows with either null are
    left out. What reaches the driver is at most ``BINS`` counts a language,
    however many texts there are."""
    counts = (labelled.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(_count_trigrams, "lang string, bin int, n long")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts.column("lang").to_pylist()))
    code = {name: i for i, name in enumerate(languages)}
    table = np.full((BINS, len(languages)), smoothing)
    where = np.fromiter((code[x] for x in counts.column("lang").to_pylist()), dtype=np.int64)
    table[counts.column("bin").to_numpy(), where] += counts.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32)
                         if languages else table)


def _mixture(fit: np.ndarray, first: np.ndarray, words: np.ndarray, allowed: np.ndarray,
             steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions over the allowed languages of each document and the log
    likelihood they reach. ``fit`` has a row per word, ``first`` each
    document's first word, ``words`` their number."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    doc = np.repeat(np.arange(len(first)), words)
    for _ in range(steps):
        part = fit * share[doc]
        total = part.sum(axis=1)
        part /= total[:, None]
        share = np.add.reduceat(part, first, axis=0) / words[:, None]
    total = (fit * share[doc]).sum(axis=1)
    return share, np.add.reduceat(np.log(total, dtype=np.float64), first)


def _infer(data, starts, ends, log_p, steps, penalty):
    """Index of the main language (-1: no word) and its share, per document."""
    best, score = np.full(len(starts), -1), np.zeros(len(starts))
    bins, at = _trigrams(data)
    if not len(at) or not log_p.shape[1]:
        return best, score
    begin = np.concatenate(([0], np.flatnonzero(np.diff(at) > 1) + 1))
    fit = np.add.reduceat(log_p[bins], begin, axis=0)
    top = fit.max(axis=1)
    fit = np.exp(np.maximum(fit - top[:, None], -30))
    of = np.searchsorted(starts, at[begin], side="right") - 1
    docs, first, words = np.unique(of, return_index=True, return_counts=True)
    every = np.ones((len(docs), fit.shape[1]), dtype=np.float32)
    share, ceiling = _mixture(fit, first, words, every, steps)
    order = np.argsort(-share, axis=1, kind="stable")
    rows = np.arange(len(docs))
    cost = penalty * np.log(words + 1)
    value = np.add.reduceat(np.log(fit), first, axis=0, dtype=np.float64)[rows, order[:, 0]]
    main, part = order[:, 0].copy(), np.ones(len(docs))
    open_ = np.flatnonzero(ceiling - value > cost)
    for size in range(2, fit.shape[1] + 1):
        if not len(open_):
            break
        pick = np.concatenate([np.arange(a, a + n) for a, n in zip(first[open_], words[open_])])
        allowed = np.zeros((len(open_), fit.shape[1]), dtype=np.float32)
        np.put_along_axis(allowed, order[open_, :size], 1, axis=1)
        new_first = np.concatenate(([0], np.cumsum(words[open_])[:-1]))
        share, reached = _mixture(fit[pick], new_first, words[open_], allowed, steps)
        better = reached - value[open_] > cost[open_]
        open_, share, reached = open_[better], share[better], reached[better]
        value[open_], main[open_], part[open_] = reached, share.argmax(axis=1), share.max(axis=1)
        open_ = open_[ceiling[open_] - reached > cost[open_]]
    best[docs], score[docs] = main, part
    return best, score


def identify(docs: DataFrame, model: LanguageModel, steps: int = 12,
             penalty: float = 2.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the main language's share of
    the words (0 to 1).

    Only column ``text`` is looked at. A null text, one without a letter, and
    any text under a model that has learnt no language get ``und`` and 0.
    ``penalty`` times the logarithm of the word count is what each further
    language must add to the log likelihood. Existing columns of the two
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_p))
    kept = docs.drop("lang_pred", "score")

    @frugal
    def tag(batches):
        languages, log_p = shared.value
        names = pa.array([*languages, UNDETERMINED], pa.string())
        for piece in pieces(batches):
            texts = piece.column("text")
            data, starts, ends = joined(texts)
            best, score = _infer(data, starts, ends, log_p, steps, penalty)
            high = np.add.reduceat(np.concatenate((data >= 128, [False])), starts)
            for i in np.flatnonzero((best >= 0) & (high > 0)):  # such bytes may be no letters
                if not _LETTER.search(texts[i].as_py()):
                    best[i], score[i] = -1, 0
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, names.take(pa.array(best % len(names))), pa.array(score)],
                [*piece.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(tag, widened(kept, "lang_pred string, score double"))


def predict_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document. One fold in
    ``folds``, by the CRC-32 of the id, is held out: it teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    model = train(docs.where(~held_out))
    return (identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
