"""Text scores by logistic mixing of hashed-context bit predictors.

A text is coded word by word. Common words have codes of their own; all others
are spelled, each as its bytes and a blank, bit by bit. Four predictors know the
counts of 0 and 1 after contexts of different length; a gate, set by how much
the two longest have been seen, picks the weights that mix them, and a last
table corrects the mix where it has been off. Weights and corrections are
learned from all spelled training words, each predicted as if it had not been
counted itself. Word frequencies are kept for several voices (the languages of
the training texts), whose weights adapt to a text as it goes on,
as does the weight of words that it has used before.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from textmine.llm.text_batches import mix, pieces
from textmine.session import stored

SLOTS = 1 << 20
COMMON_WORDS = 1 << 18
RECALL = 0.05
_REMEMBERED = 500_000
_ORDERS = (1, 2, 3, 5)  # bytes of context, within the word
_LEVELS, _STEPS = 6, 33
_MOST_ODDS = 15  # weights are learned from log odds rounded to whole numbers up to this
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per bit of the coded words: its slot for each predictor (one row a
    predictor), its value, and per word the number of its bits."""
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    within = np.arange(len(data)) - np.repeat(starts, sizes)
    shift = np.arange(7, -1, -1)
    node = (data[:, None] | np.int64(256)) >> (shift + 1)
    powers = np.cumprod(np.full(len(data) + 1, _PRIME))
    back = np.cumprod(np.full(len(data) + 1, np.uint64(pow(int(_PRIME), -1, 1 << 64))))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:-1])))
    slots = np.empty((len(_ORDERS), len(data) * 8), dtype=np.int32)
    here = np.arange(len(data))
    for i, order in enumerate(_ORDERS):
        first = here - np.minimum(within, order)
        context = mix((total[here] - total[first]) * back[first] + np.uint64(i))
        slots[i] = (((context[:, None] + node.astype(np.uint64)) * _PRIME) >> np.uint64(44)).ravel()
    return slots, ((data[:, None] >> shift) & 1).ravel(), sizes * 8


def _count_words(batches):
    """Words of the training texts with their counts by voice, sent on when
    they are many."""
    def rows():
        for voice, counts in found.items():
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(counts.keys(), pa.binary()),
                "hash": pa.array([_hash(w) for w in counts], pa.int64()),
                "voice": pa.array([voice] * len(counts), pa.int32()),
                "n": pa.array(counts.values(), pa.int64())})
        found.clear()

    found: defaultdict[int, Counter[bytes]] = defaultdict(Counter)
    for piece in pieces(batches):
        for text, voice in zip(piece.column("text").cast(pa.binary()).to_pylist(),
                               piece.column("voice").to_pylist()):
            found[voice].update((text or b"").lower().split())
        if sum(map(len, found.values())) > _REMEMBERED:
            yield from rows()
    yield from rows()


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _count_bits(batches):
    """Zeros and ones after every context, from words with their counts."""
    total = np.zeros((len(_ORDERS), 2 * SLOTS))
    for batch in batches:
        for i in range(0, batch.num_rows, 20_000):
            part = batch.slice(i, 20_000)
            slots, bit, sizes = _bits(part.column("word").to_pylist())
            weight = np.repeat(part.column("n").to_numpy(), sizes)
            for k in range(len(_ORDERS)):
                total[k] += np.bincount(slots[k] * 2 + bit, weights=weight, minlength=2 * SLOTS)
    for k in range(len(_ORDERS)):
        used = np.flatnonzero(total[k])
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array(used + k * 2 * SLOTS), "n": pa.array(total[k][used].astype(np.int64))})


@dataclass(frozen=True)
class MixingModel:
    """``stretch`` holds each predictor's log odds of a one by slot, ``level``
    how much the two longest contexts have been seen; ``weights`` has a row a
    gate and ``correction`` the refined log odds by gate and mixed log odds."""

    stretch: np.ndarray
    level: np.ndarray
    weights: np.ndarray
    correction: np.ndarray

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word with the blank that ends it."""
        if not words:
            return np.zeros(0)
        slots, bit, sizes = _bits(words)
        x = np.stack([self.stretch[k][slots[k]] for k in range(len(_ORDERS))], axis=1)
        gate = self.level[0][slots[-2]] * _LEVELS + self.level[1][slots[-1]]
        mixed = (x * self.weights[gate]).sum(axis=1)
        place = np.clip(np.rint(mixed * 2) + _STEPS // 2, 0, _STEPS - 1).astype(np.int64)
        refined = (mixed + self.correction[gate, place]) / 2
        loss = np.logaddexp(0, np.where(bit == 1, -refined, refined))
        return -np.add.reduceat(loss, np.cumsum(sizes) - sizes) / np.log(10)


def _odds(zeros, ones):
    return np.log((ones + 0.02) / (zeros + 0.02))


def _level(seen):
    return np.minimum(np.log2(seen + 1) / 2, _LEVELS - 1).astype(np.int64)


def _states(counts: np.ndarray) -> np.ndarray:
    """What each predictor adds to the number of a state, by slot and bit: its
    rounded log odds and, for the two longest contexts, how much they have been
    seen. One count of the bit is taken out first. The numbers of all predictors
    add up to a state of the whole mixture (see :func:`fit_mixture`)."""
    result = np.empty((len(_ORDERS), SLOTS, 2), dtype=np.int32)
    width, gates = 2 * _MOST_ODDS + 1, {len(_ORDERS) - 2: _LEVELS, len(_ORDERS) - 1: 1}
    for k, (zeros, ones) in enumerate(np.moveaxis(counts, 2, 1)):
        for bit in (0, 1):
            left = np.maximum(zeros - (1 - bit), 0), np.maximum(ones - bit, 0)
            odds = np.clip(np.rint(_odds(*left)), -_MOST_ODDS, _MOST_ODDS) + _MOST_ODDS
            result[k, :, bit] = odds * width ** k + _level(sum(left)) * gates.get(k, 0) * width ** len(_ORDERS)
    return result.reshape(len(_ORDERS), 2 * SLOTS)


def _count_states(states):
    """Counts zeros and ones by the state of the mixture before them, from words
    with their counts; ``states`` is the broadcast table of :func:`_states`."""
    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 20_000):
                part = batch.slice(i, 20_000)
                slots, bit, sizes = _bits(part.column("word").to_pylist())
                state = sum(table[at * 2 + bit] for table, at in zip(states.value, slots))
                seen = pa.table({"state": state.astype(np.int64) * 2 + bit,
                                 "n": np.repeat(part.column("n").to_numpy(), sizes)})
                yield from (pa.TableGroupBy(seen, "state", use_threads=False).aggregate([("n", "sum")])
                            .select(["state", "n_sum"]).rename_columns(["state", "n"]).to_batches())

    return run


def fit_mixture(counts: np.ndarray, states: np.ndarray, n: np.ndarray) -> MixingModel:
    """Learn weights and corrections. ``counts`` has for each predictor and slot
    the zeros and ones; ``n`` says how often training words had each of
    ``states``, twice its number and one more before a one.

    The weights of each gate are the likeliest ones, found by Newton's method.
    """
    gates, width = _LEVELS * _LEVELS, 2 * _MOST_ODDS + 1
    state, bit = np.divmod(states, 2)
    gate = state // width ** len(_ORDERS)
    x = np.stack([state // width ** k % width - _MOST_ODDS for k in range(len(_ORDERS))]).astype(np.float64)

    def by_gate(values):
        return np.bincount(gate, values, gates)

    usual = np.full((gates, len(_ORDERS)), 0.3)  # for gates that were hardly used
    weights = usual.copy()
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip((x.T * weights[gate]).sum(axis=1), -30, 30)))
        slope = np.stack([by_gate(n * (bit - p) * a) for a in x], axis=1) + usual - weights
        bend = np.stack([np.stack([by_gate(n * p * (1 - p) * a * b) for a in x], axis=1) for b in x], axis=1)
        step = np.linalg.solve(bend + np.eye(len(_ORDERS)), slope[..., None])[..., 0]
        weights += np.clip(step, -0.5, 0.5)
    mixed = (x.T * weights[gate]).sum(axis=1)
    place = np.clip(np.rint(mixed * 2) + _STEPS // 2, 0, _STEPS - 1).astype(np.int64)
    tally = np.bincount((gate * _STEPS + place) * 2 + bit, n, gates * _STEPS * 2).reshape(-1, 2)
    middle = (np.arange(_STEPS) - _STEPS // 2) / 2
    prior = 1 / (1 + np.exp(-np.tile(middle, gates)))
    correction = np.log((tally[:, 1] + 4 * prior) / (tally[:, 0] + 4 * (1 - prior)))
    return MixingModel(_odds(counts[..., 0], counts[..., 1]).astype(np.float32),
                       _level(counts[-2:].sum(axis=2)).astype(np.int8), weights,
                       correction.reshape(gates, _STEPS))


def _adapted(log_p: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log probabilities of a text's words, of which a word's share of the text
    so far makes up ``RECALL``."""
    order = np.argsort(at, kind="stable")
    fresh = np.diff(at[order], prepend=-1) != 0
    before = np.empty(len(at), dtype=np.int64)
    before[order] = np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    result = log_p[at] + np.log10(1 - RECALL)
    again = np.flatnonzero(before)
    recalled = RECALL * before[again] / again
    result[again] = np.log10(10 ** result[again] + recalled[:, None])
    return result


def score_texts(docs: DataFrame, folds: int = 10, smoothing: float = 0.1,
                voices: int = 8) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte`` of every document.

    Tokens are the words (A-Z lower-cased) and one end; a null text has only
    the end. One fold in ``folds``, by the CRC-32 of the id, teaches nothing.
    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of smoothed token counts. Column ``lang`` sets the voices of the training
    texts (the ``voices - 1`` most frequent and one for the rest) and is not
    looked at when scoring. Tasks carry the counts of the ``COMMON_WORDS`` most
    frequent words that occur twice or more; counts of all others are looked up
    by a join, so every count is exact and no task holds the vocabulary.
    """
    spark = docs.sparkSession
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0

    training = docs.where(~held_out)
    named = [r[0] for r in training.where("lang is not null").groupBy("lang").count()
             .orderBy(F.desc("count"), "lang").limit(voices - 1).collect()]
    voice = F.coalesce(F.array_position(F.array(*map(F.lit, named)).cast("array<string>"), F.col("lang")),
                       F.lit(0)).cast("int")
    training = training.select("text", voice.alias("voice"))
    size = len(named) + 1
    texts = np.zeros(size)  # each has one end
    for r in training.groupBy("voice").count().collect():
        texts[r[0]] = r[1]
    by_voice = [F.sum(F.when(F.col("voice") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(size)]
    lexicon = stored(training.mapInArrow(_count_words, "word binary, hash long, voice int, n long")
                     .groupBy("word", "hash").agg(F.sum("n").alias("n"), *by_voice), "lexicon")
    total = lexicon.agg(F.count("*"), *[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(size)]).first()
    words = np.array(total[1:], dtype=np.float64) + texts
    tokens, kinds = int(words.sum()), total[0] + int(texts.any())

    top = (lexicon.where("n > 1").orderBy(F.desc("n"), "hash").limit(COMMON_WORDS)
           .drop("hash").toArrow())
    common = {w: i for i, w in enumerate(top.column("word").to_pylist())}
    table = np.concatenate((np.stack([top.column(f"n{i}").to_numpy() for i in range(size)], axis=1),
                            texts[None, :]))  # the end comes last
    least = min(top.column("n").to_pylist(), default=1)
    rare = lexicon.where(F.col("n") <= least)
    spelled = rare.select("word", "n").mapInArrow(_count_bits, "slot long, n long")
    found = spelled.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    bits = np.zeros(len(_ORDERS) * SLOTS * 2)
    bits[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    bits = bits.reshape(len(_ORDERS), SLOTS, 2)
    states = spark.sparkContext.broadcast(_states(bits))
    seen = (rare.select("word", "n").mapInArrow(_count_states(states), "state long, n long")
            .groupBy("state").agg(F.sum("n").alias("n")).orderBy("state").toArrow())
    model = fit_mixture(bits, seen.column("state").to_numpy(), seen.column("n").to_numpy())
    states.unpersist()

    def frequency(n):
        """Share of counts by voice, with a little of all voices together."""
        own = n / np.maximum(words, 1)
        return np.log10(0.95 * own + 0.05 * n.sum(axis=-1, keepdims=True) / max(tokens, 1) + 1e-12)

    escape = frequency(np.maximum(words - table.sum(axis=0), 1))
    shared = spark.sparkContext.broadcast(
        (model, common, table.sum(axis=1), frequency(table).astype(np.float32), escape))
    prior = np.log10((texts + 1) / (texts + 1).sum())
    scale = tokens + smoothing * (kinds + 1)

    def run(batches):
        model, common, seen, shares, escape = shared.value
        places: dict[bytes, int] = {}
        log_p, n, hashes = np.zeros((0, size)), np.zeros(0), []
        for piece in pieces(batches):
            texts = [(t or b"") for t in piece.column("text").cast(pa.binary()).to_pylist()]
            split = [t.lower().split() for t in texts]
            if len(places) > _REMEMBERED:
                places, log_p, n, hashes = {}, np.zeros((0, size)), np.zeros(0), []
            new = list(set().union(*split).difference(places))
            places.update(zip(new, range(len(places), len(places) + len(new))))
            at = np.array([common.get(w, -1) for w in new], dtype=np.int64)
            own = shares[at].astype(np.float64)
            own[at < 0] = escape + model.log10([w for w, i in zip(new, at) if i < 0])[:, None]
            log_p = np.concatenate((log_p, own))
            n = np.concatenate((n, np.where(at < 0, 0, seen[at])))
            hashes += [_hash(w) if i < 0 else 0 for w, i in zip(new, at)]
            rows = []
            for text, found in zip(texts, split):
                at = np.fromiter(map(places.__getitem__, found), dtype=np.int64, count=len(found))
                by_voice = prior + _adapted(log_p, at).sum(axis=0) + shares[-1]
                top = by_voice.max()
                score = top + np.log10((10 ** (by_voice - top)).sum())
                known = n[at]
                rows.append((len(found) + 1, score, np.log10(known[known > 0] + smoothing).sum(),
                             int((known > 0).sum()), [hashes[i] for i in at[known == 0].tolist()],
                             -score / np.log10(2) / max(len(text), 1)))
            n_tokens, score, base, known, rare, bits = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_tokens": pa.array(n_tokens, pa.int64()),
                "score": pa.array(score), "base": pa.array(base), "known": pa.array(known, pa.int64()),
                "rare": pa.array(rare, pa.list_(pa.int64())), "bits_per_byte": pa.array(bits)})

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, score double, base double, known long, rare array<long>, "
             "bits_per_byte double"), "text_scores")
    looked_up = (scored.select("doc_id", F.explode("rare").alias("hash"))
                 .join(rare.select("hash", "n"), "hash").groupBy("doc_id")
                 .agg(F.sum(F.log10(F.col("n") + smoothing)).alias("more"), F.count("*").alias("found")))
    found = F.coalesce("found", F.lit(0))
    known = F.col("known") + found
    unseen = (F.size("rare") - found) * float(np.log10(smoothing))
    end = float(np.log10(texts.sum() + smoothing))
    return (scored.join(looked_up, "doc_id", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (known + int(texts.any())).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + unseen + end
         - F.col("n_tokens") * float(np.log10(scale))).alias("base_score"), "score", "bits_per_byte"))
