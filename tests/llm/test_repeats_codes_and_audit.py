"""Removal of repeated strings, vector codes and the source audit, each against
a plain version. All texts and vectors are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from textmine.llm import repeated_strings, source_divergence, vector_codes

WORDS = "the ability of straße houses walks über in green a".split()


def by_repr(rows):
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)

    def words(least, most):
        return " ".join(draw.choices(WORDS, k=draw.randint(least, most)))

    passages = [words(5, 40) for _ in range(12)]
    rows = [(i, " ".join(draw.choice(passages) if draw.random() < 0.5 else words(1, 30)
                         for _ in range(draw.randint(0, 6)))) for i in range(120)]
    return rows + [(130, None), (131, ""), (132, "x" * 3000), (133, "x" * 2000), (134, rows[5][1]),
                   (135, rows[6][1][:60]), (7, "x" * 100), (7, "y" * 200), (140, "y" * 49), (141, "y" * 50),
                   (None, passages[0]), (142, "ab" * 300_000)]


def plainly_cut(rows, size):
    def rank(doc):
        return math.inf if doc is None else doc

    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            string = data[i:i + size]
            first[string] = min(first.get(string, math.inf), rank(doc))
    for doc, text in rows:
        data = (text or "").encode()
        gone, reached = bytearray(len(data)), 0
        for i in range(len(data) - size + 1):
            if first[data[i:i + size]] < rank(doc):
                for j in range(max(i, reached), i + size):
                    gone[j] = 1
                reached = i + size
        spans = len(re.findall(b"\1+", bytes(gone)))
        yield doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)


@pytest.mark.parametrize("size, held", [(50, 2_000_000), (50, 500), (18, 2_000_000)])
def test_repeated_strings_equal_a_plain_search(spark, monkeypatch, texts, size, held):
    monkeypatch.setattr(repeated_strings, "_HELD", held)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in texts], "doc_id long, text string, start int, kept string")
    got = [(*r[:4], bytes(r[4])) for r in repeated_strings.without_repeats(docs.repartition(3), size).collect()]
    assert by_repr(got) == by_repr(plainly_cut(texts, size))


def test_repeated_strings_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.without_repeats(docs).collect() == []
    with pytest.raises(ValueError):
        repeated_strings.without_repeats(docs, 17)


def plainly_coded(rows, width, parts=4, entries=256, rounds=4):
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    points = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        points[i, :len(row[1])] = [math.floor(1024 * x) for x in row[1]]
    pieces = np.split(points, parts, axis=1)
    books = [p[:entries].copy() for p in pieces]

    def nearest(piece, book):
        away = ((piece[:, None] - book[None]) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(rounds):
        for piece, book in zip(pieces, books):
            best = nearest(piece, book)[0]
            for entry in set(best.tolist()):
                book[entry] = piece[best == entry].sum(axis=0) // (best == entry).sum()
    codes, errors = zip(*[nearest(p, b) for p, b in zip(pieces, books)])
    error, by_label = sum(errors), Counter()
    for row, e in zip(rows, error):
        by_label[row[2]] += int(e)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return [(row[0], "".join(f"{c[i]:02x}" for c in codes), int(error[i]), by_label[row[2]], digest)
            for i, row in enumerate(rows)]


def test_vector_codes_equal_plain_lloyd_rounds(spark):
    random_ = np.random.default_rng(4)
    middle = random_.standard_normal((40, 16))
    vectors = (middle[random_.integers(0, 40, 1500)] + random_.standard_normal((1500, 16)) * 0.01).astype(np.float32)
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors.tolist())]
    rows += [(2000 + i, vectors[3].tolist(), 1) for i in range(500)]  # copies
    rows += [(2600, None, 1), (2601, [1.0, None] * 8, 1), (2602, [math.nan] * 16, 1), (2603, [math.inf] * 16, 1),
             (5, vectors[9].tolist(), 1), (None, vectors[8].tolist(), 1), (2604, [0.0] * 16, 2), (2605, [], 2),
             (2606, [1.5, -0.001], 2), (2607, [30000.0] * 16, 2)]
    table = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "vec_id long, embedding array<float>, label int, code string").repartition(3)
    got = [tuple(r) for r in vector_codes.code_report(table).collect()]
    assert by_repr(got) == by_repr(plainly_coded(rows, 16))
    few = table.where("vec_id < 40")
    assert by_repr(map(tuple, vector_codes.code_report(few).collect())) == \
        by_repr(plainly_coded([tuple(r)[:3] for r in few.collect()], 16))
    assert vector_codes.code_report(table.limit(0)).collect() == []


def test_whole_subtrees_are_assigned():
    random_ = np.random.default_rng(6)
    entries = random_.integers(-5000, 5000, (20, 4))
    points = entries[random_.integers(0, 20, 4000)] + random_.integers(-20, 20, (4000, 4))
    tree = vector_codes.build_tree(points)
    start, end, entry = vector_codes.assign(tree, entries)
    assert len(start) < 400 and (end - start).sum() == len(points)
    codes, errors = vector_codes._codes(tree, entries)
    away = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (codes == away.argmin(axis=1)).all() and (errors == away.min(axis=1)).all()


def plainly_audited(rows, least, k):
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs_with, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = Counter(w.translate(ascii_lower) for w in
                        re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        counts[lang or "", source or ""] += words
        docs_with[lang or ""].update(words.keys())
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in docs_with[lang].items() if n >= least]
        groups = {source: c for (other, source), c in counts.items() if other == lang}

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (size + 5 * len(kept)) for t in kept}

        usual, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, p in own.items():
            pairs = [(s, sum(abs(p[t] - q[t]) for t in kept)) for s, q in own.items() if s != source]
            terms = [(t, p[t] - usual[t]) for t in kept if groups[source][t] and p[t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, k)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                yield from ((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most]))


@pytest.mark.parametrize("least, k, tile", [(3, 5, 256), (1, 50, 3), (1000, 5, 256)])
def test_source_audit_equals_a_plain_count(spark, monkeypatch, least, k, tile):
    monkeypatch.setattr(source_divergence, "_TILE", tile)
    draw = random.Random(8)
    words = [a + b for a in ("Mo", "mo", "stra", "É", "é", "z") for b in ("ße", "k", "na", "ΑΣ", "")]
    rows = [(" ".join(draw.choices(words[draw.randrange(9):], k=draw.randint(0, 60))) + "\x00x1y-",
             draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", "d", "é", None, ""])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), (None, None, None)]
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows],
                                 "text string, lang string, source string, term string, n int").repartition(3)
    got = [tuple(r) for r in source_divergence.divergence(docs, least, k).collect()]
    assert sorted(got) == sorted(plainly_audited(rows, least, k))
    assert source_divergence.divergence(docs.limit(0)).collect() == []


def test_skyband_holds_every_possible_leader():
    random_ = np.random.default_rng(3)
    here, everywhere = random_.integers(0, 40, 3000), random_.integers(0, 40, 3000)
    place = random_.permutation(3000)
    ahead = [((here >= h) & (everywhere <= e) & (place < p)).sum() for h, e, p in zip(here, everywhere, place)]
    assert set(source_divergence.skyband(here, everywhere, place, 7)) == set(np.flatnonzero(np.array(ahead) < 7))
