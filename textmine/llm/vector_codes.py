"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry of a codebook.

Codebooks are fitted by Lloyd's rounds over cover trees. Every task arranges the
vectors it holds in trees whose nodes know their radius and, by running sums,
the total of their members. A node whose members must all have the same nearest
entry, by the triangle inequality, is assigned as a whole; only where entries are
too close to tell are its children, and at last single vectors, compared. A
round thus sends totals of entries and no vectors. All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from textmine.session import stored

_TREE_ROWS = 4096
_LEAF_ROWS = 16
_SHRINK = 0.8  # radius of a node's children, as a share of its own
_UNITS = 1024  # steps between two whole numbers


@dataclass
class CoverTree:
    """Points in tree order, and nodes as ranges of them: ``start``, ``end``,
    number of a centre, ``radius``, and the range of their children."""

    order: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    below: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two whole-number tables, exact:
    in floating point as long as that holds every value."""
    most = max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))
    if 4 * most * most * a.shape[1] < 1 << 53:
        a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree: the children of a node lie within its radius, cover its
    points at a smaller one and keep that distance from each other."""
    order = np.arange(len(points))
    nodes = [(0, len(points), 0)]
    radius, below = [], []
    for start, end, centre in nodes:  # grows while it is read
        members = order[start:end].copy()
        away = np.sqrt(_squares(points[members], points[centre:centre + 1])[:, 0].astype(np.float64))
        radius.append(away.max())
        first = len(nodes)
        if end - start > _LEAF_ROWS and radius[-1] > 0:
            reach, at = radius[-1] * _SHRINK, start
            while len(members):
                near = away <= reach
                count = int(near.sum())
                order[at:at + count] = members[near]
                nodes.append((at, at + count, centre))
                members, at = members[~near], at + count
                if len(members):
                    centre = members[0]
                    away = np.sqrt(_squares(points[members], points[centre:centre + 1])[:, 0].astype(np.float64))
        below.append((first, len(nodes)))
    start, end, centre = np.array(nodes).T
    points = points[order]
    sums = np.concatenate((np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points, axis=0)))
    return CoverTree(order, points, sums, start, end, np.argsort(order)[centre], np.array(radius), np.array(below))


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges ``start, end`` of points in tree order and the number of their
    nearest entry, ties to the lower number."""
    found, single, nodes = [], [np.zeros(0, dtype=np.int64)], np.zeros(1, dtype=np.int64)
    while len(nodes):
        away = _squares(tree.points[tree.centre[nodes]], entries).astype(np.float64)
        best = away.argmin(axis=1)
        nearest = np.sqrt(away[np.arange(len(nodes)), best])
        away[np.arange(len(nodes)), best] = np.inf
        # The next entry stays farther than the best for every member; the factor covers rounding.
        sure = np.sqrt(away.min(axis=1)) * (1 - 1e-9) - nearest > 2 * tree.radius[nodes]
        sure |= tree.radius[nodes] == 0
        found.append((tree.start[nodes[sure]], tree.end[nodes[sure]], best[sure]))
        first, last = tree.below[nodes[~sure]].T
        leaves = nodes[~sure][first == last]
        single += [np.arange(a, b) for a, b in zip(tree.start[leaves], tree.end[leaves])]
        nodes = np.concatenate([np.zeros(0, dtype=np.int64), *map(np.arange, first, last)])
    alone = np.concatenate(single)
    found.append((alone, alone + 1, _squares(tree.points[alone], entries).argmin(axis=1)))
    start, end, entry = map(np.concatenate, zip(*found))
    return start, end, entry


def _totals(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the points of each entry."""
    start, end, entry = assign(tree, entries)
    order = np.argsort(entry, kind="stable")
    used, cuts = np.unique(entry[order], return_index=True)
    counts, sums = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
    counts[used] = np.add.reduceat((end - start)[order], cuts)
    sums[used] = np.add.reduceat((tree.sums[end] - tree.sums[start])[order], cuts)
    return counts, sums


def _codes(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every point, in the order it came."""
    start, end, entry = assign(tree, entries)
    order = np.argsort(start)
    entry = np.repeat(entry[order], (end - start)[order])
    back = np.argsort(tree.order)
    return entry[back], ((tree.points - entries[entry]) ** 2).sum(axis=1)[back]


def finite(vector: str) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """``floor(1024 * x)`` of every component, shorter vectors filled with
    zeros. Values so large that squared distances would leave 64 bits stop at
    the largest that cannot."""
    sizes = np.diff(vectors.offsets.to_numpy())
    most = math.isqrt((1 << 60) // width)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * _UNITS)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = np.clip(flat, -most, most)
    return out


def _fitted(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round; unused entries stay."""
    def count(batches):
        totals = None
        for batch in batches:
            for packed in batch.column("trees"):
                new = [_totals(tree, book) for tree, book in zip(pickle.loads(packed.as_py()), books)]
                counts, sums = (np.stack(x) for x in zip(*new))
                totals = (counts, sums) if totals is None else (totals[0] + counts, totals[1] + sums)
        if totals is not None:
            counts, sums = (t.reshape(-1, *t.shape[2:]) for t in totals)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"entry": pa.array(used, pa.int32()), "n": pa.array(counts[used]),
                                              "total": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    # At most one row per entry and component comes back, whatever the number of vectors.
    sums = (trees.select("trees").mapInArrow(count, "entry int, n long, total array<long>")
            .select("entry", "n", F.posexplode("total").alias("at", "x"))
            .groupBy("entry", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).toPandas())
    fitted = books.reshape(-1, books.shape[2]).copy()
    fitted[sums["entry"], sums["at"]] = sums["x"].to_numpy() // sums["n"].to_numpy()
    return fitted.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes, error`` of every usable vector, and the
    codebooks they refer to: whole numbers of shape ``parts, entries, width``.

    Rows whose vector is null or holds null or non-finite components are
    dropped. Components become ``floor(1024 * x)`` and vectors are cut into
    ``parts`` equal pieces; shorter vectors, and a length that ``parts`` does
    not divide, are filled up with zeros. Codebooks start from the vectors of
    the smallest ids (null last, equal ids by their components), fewer than
    ``entries`` if the table is smaller. ``error`` is the squared distance
    between the whole numbers and their entries. Without rows there are no
    codebooks.
    """
    valid = vectors.where(finite("embedding")).select("vec_id", "label", "embedding")
    longest = valid.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return valid.select("vec_id", "label", F.array().cast("array<int>").alias("codes"),
                            F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), dtype=np.int64)
    width = max(1, -(-longest // parts)) * parts

    def plant(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _TREE_ROWS):
                block = batch.slice(at, _TREE_ROWS)
                points = whole_numbers(block.column("embedding"), width)
                trees = [build_tree(p) for p in np.split(points, parts, axis=1)]
                rows = pa.StructArray.from_arrays(block.columns[:2], ["vec_id", "label"])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), rows),
                     pa.array([pickle.dumps(trees)], pa.binary())], ["rows", "trees"])

    kind = valid.schema["label"].dataType.simpleString()
    trees = stored(valid.mapInArrow(plant, f"rows array<struct<vec_id: long, label: {kind}>>, trees binary"),
                   "vector_trees")
    first = (valid.orderBy(F.col("vec_id").isNull(), "vec_id", "embedding").limit(entries)
             .select("embedding").toArrow().column(0).combine_chunks())
    books = np.stack(np.split(whole_numbers(first, width), parts, axis=1))
    for _ in range(rounds):
        books = _fitted(trees, books)

    def encode(batches):
        for batch in batches:
            for rows, packed in zip(batch.column("rows"), batch.column("trees")):
                codes, errors = zip(*[_codes(tree, book) for tree, book in zip(pickle.loads(packed.as_py()), books)])
                codes = pa.array(np.stack(codes, axis=1).ravel(), pa.int32())
                ids, labels = rows.values.flatten()
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, parts, dtype=np.int32), codes),
                     pa.array(sum(errors))], ["vec_id", "label", "codes", "error"])

    return trees.mapInArrow(encode, f"vec_id long, label {kind}, codes array<int>, error long"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of the decimal components of all entries, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_report(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable
    vector: two hex digits for each part, the vector's own error and that of all
    vectors with its label (null is a label of its own)."""
    codes, books = compress(vectors)
    codes = stored(codes, "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(codebook_digest(books)).alias("codebooks_sha256")))
