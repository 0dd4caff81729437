"""Removal of byte strings that an earlier document holds already.

The suffixes of all documents are sorted into buckets by identifiers of their
first bytes, and buckets that hold several documents are refined by
identifiers of later offsets, as in a suffix array built by bucket-pointer
refinement. An identifier of a long string is computed from those of its
halves, so every machine gives equal strings equal identifiers and no table of
ranks is needed.

Two rounds suffice. The first sorts one suffix for every stretch of strings
that share their least short identifier, and refines by the whole stretch:
equal stretches are settled together. Stretches that only begin alike are
refined string by string in the second round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from textmine.llm.text_batches import joined, mix, pieces
from textmine.session import stored

_CHUNK = 1 << 18
_HELD = 2_000_000  # suffixes that a task compares before it sends them on
_BUCKET_BYTES = 16 << 20  # text whose suffixes one task of a round compares
_ODD, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
_LOW = np.uint64((1 << 32) - 1)
_LAST = (1 << 63) - 1
_SPAN = 1 << 16  # a stretch travels as its start times this, plus its length

# State of a suffix: to be compared; to be compared, in a bucket known to need
# refinement; needs refinement; repeats an earlier document.
_NEW, _MIXED, _OPEN, _REPEATED = range(4)
_FIELDS = {"key": np.uint64, "tail": np.int32, "doc": np.int64, "tag": np.int32,
           "start": np.int32, "length": np.int16, "state": np.int8}
_ROWS = ", ".join(["bucket int", "key array<int>", "tail array<int>", "doc array<long>", "tag array<int>",
                   "start array<int>", "length array<smallint>", "state array<tinyint>"])

Suffixes = dict[str, np.ndarray]


def identifiers(data: np.ndarray, size: int, odd: np.uint64 = _ODD) -> np.ndarray:
    """An identifier of the ``size`` (8 or more) bytes from each position, by
    refining those of 8 bytes with the identifiers of later offsets."""
    n = max(len(data) - 7, 0)
    found = np.empty(n, dtype=np.uint64)
    for k in range(min(8, n)):
        m = (n - k + 7) // 8
        found[k::8] = np.frombuffer(data[k:k + 8 * m].tobytes(), dtype="<u8")
    found, have = mix(found), 8
    while have < size:
        step = min(have, size - have)
        found = mix(found[:max(len(found) - step, 0)] * odd + found[step:])
        have += step
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:max(len(values) - step, 0)], values[step:])
        have += step
    return values


def _boundaries(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _stretches(piece: pa.RecordBatch, size: int) -> Iterator[Suffixes]:
    """One suffix for each stretch of strings with the same least identifier."""
    data, starts, ends = joined(piece.column("text"))
    docs, tags = piece.column("doc").to_numpy(), piece.column("tag").to_numpy()
    short = size // 2 - 1
    for at in range(0, len(data), _CHUNK):
        part = data[at:at + _CHUNK + size - 1]
        whole = identifiers(part, size)
        least = _least(identifiers(part, short), size - short + 1)
        place = np.arange(at, at + len(whole))
        owner = np.searchsorted(ends, place)
        inside = place + size <= ends[owner]
        whole, least, place, owner = whole[inside], least[inside], place[inside], owner[inside]
        if not len(place):
            continue
        cuts = np.flatnonzero(_boundaries(least, owner))
        run = np.arange(len(place)) - np.repeat(cuts, np.diff(cuts, append=len(place)))
        cuts = np.flatnonzero(run % size == 0)  # a stretch is no longer than a string
        counts = np.diff(cuts, append=len(place))
        tail = mix(whole[cuts] * _ODD + whole[cuts + counts - 1] + counts.astype(np.uint64))
        yield {"key": mix(least[cuts] * _ODD), "tail": tail, "doc": docs[owner[cuts]], "tag": tags[owner[cuts]],
               "start": place[cuts] - starts[owner[cuts]], "length": counts}


def _strings(piece: pa.RecordBatch, size: int) -> Iterator[Suffixes]:
    """Every string of the stretches listed in column ``open``."""
    docs, tags = piece.column("doc").to_numpy(), piece.column("tag").to_numpy()
    for row, (text, spans) in enumerate(zip(piece.column("text"), piece.column("open"))):
        data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
        first, counts = np.divmod(spans.values.to_numpy(), _SPAN)
        order = np.argsort(first)
        first, counts = first[order], counts[order]
        # Neighbouring stretches are read together.
        cuts = np.flatnonzero(np.concatenate(([True], first[1:] > (first + counts)[:-1] + size)))
        for a, b in zip(cuts, np.append(cuts[1:], len(first))):
            base = first[a]
            part = data[base:first[b - 1] + counts[b - 1] + size - 1]
            place = np.repeat(first[a:b] - np.cumsum(counts[a:b]) + counts[a:b], counts[a:b]) + \
                np.arange(counts[a:b].sum())
            found, again = (identifiers(part, size, odd)[place - base] for odd in (_ODD, _OTHER))
            yield {"key": again & ~_LOW | found & _LOW, "tail": found >> np.uint64(32), "doc": np.full(len(found), docs[row]),
                   "tag": np.full(len(found), tags[row]), "start": place,
                   "length": np.ones(len(found), dtype=np.int32)}


def _together(parts: list[Suffixes]) -> Suffixes:
    def typed(column: np.ndarray, kind: type) -> np.ndarray:
        return column.view(np.int64).astype(kind) if column.dtype == np.uint64 else column.astype(kind, copy=False)

    return {name: np.concatenate([typed(p[name], kind) if name in p else np.zeros(len(p["key"]), kind)
                                  for p in parts]) for name, kind in _FIELDS.items()}


def _compare(rows: Suffixes) -> Suffixes:
    """Sort suffixes and set their state: one whose key and tail an earlier
    document has repeats it; others need refinement where several documents
    share a key but not its tail. Comes back sorted by key."""
    order = np.lexsort((rows["doc"], rows["tail"], rows["key"]))
    rows = {name: column[order] for name, column in rows.items()}
    key, tail, doc, state = (rows[c] for c in ("key", "tail", "doc", "state"))
    if not len(key):
        return rows
    bucket, same = _boundaries(key), _boundaries(key, tail)
    heads, first = np.flatnonzero(bucket), np.flatnonzero(same)
    repeated = doc > np.repeat(doc[first], np.diff(first, append=len(doc)))
    several = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
    mixed = (np.add.reduceat(same.astype(np.int64), heads) > 1) & several
    mixed |= np.maximum.reduceat(state, heads) == _MIXED
    state = np.where(np.repeat(mixed, np.diff(heads, append=len(doc))), _OPEN, _NEW).astype(np.int8)
    state[repeated] = _REPEATED
    return {**rows, "state": state}


def _merged(rows: Suffixes) -> Suffixes:
    """The rows with neighbouring strings that repeat an earlier document as one
    stretch, as far as they start in the same 16,384 bytes of a text."""
    done = np.flatnonzero(rows["state"] == _REPEATED)
    if not len(done):
        return rows
    done = done[np.lexsort([rows[name][done] for name in ("start", "tag", "doc")])]
    doc, tag, start, length = (rows[name][done] for name in ("doc", "tag", "start", "length"))
    cuts = np.flatnonzero(_boundaries(doc, tag, start >> 14)
                          | (np.diff(start, prepend=0) != np.concatenate(([0], length[:-1]))))
    rows["length"][done[cuts]] = np.add.reduceat(length, cuts, dtype=np.int16)
    kept = rows["state"] != _REPEATED
    kept[done[cuts]] = True
    return {name: column[kept] for name, column in rows.items()}


def _sent(parts: list[Suffixes], buckets: int) -> pa.RecordBatch:
    """Rows for the next shuffle. What the task can settle by itself is settled:
    of a common key it sends one suffix to be compared, however many it met."""
    rows = _compare(_together(parts))
    lead = _boundaries(rows["key"]) & (rows["state"] == _OPEN)
    rows["state"][lead] = _MIXED
    rows = _merged(rows)
    settled = rows["state"] > _MIXED
    # Half of a key names the bucket, so equal bits grow with the data; the other half travels.
    to = np.where(settled, rows["doc"], (rows["key"] >> np.uint64(32)).astype(np.int64)) % buckets
    rows["key"] = (rows["key"] & _LOW).astype(np.uint32).view(np.int32)
    rows["key"][settled] = rows["tail"][settled] = 0
    order = np.lexsort((rows["start"], rows["doc"], to))
    to = to[order]
    cuts = np.flatnonzero(_boundaries(to))
    offsets = pa.array(np.append(cuts, len(to)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(to[cuts], pa.int32()),
         *[pa.ListArray.from_arrays(offsets, pa.array(rows[name][order])) for name in _FIELDS]],
        ["bucket", *_FIELDS])


def _round(texts: DataFrame, suffixes, size: int, buckets: int) -> DataFrame:
    """``doc, tag, start, length, open``: suffixes that repeat an earlier
    document, and those (``open``) that need refinement."""
    def send(batches):
        parts, held = [], 0
        for piece in pieces(batches):
            for part in suffixes(piece, size):
                parts.append(part)
                held += len(part["key"])
                if held > _HELD:
                    yield _sent(parts, buckets)
                    parts, held = [], 0
        if held:
            yield _sent(parts, buckets)

    def settle(table: pa.Table) -> pa.Table:
        rows = {name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
                for name in _FIELDS}
        ready = rows["state"] > _MIXED
        compared = _compare({name: column[~ready] for name, column in rows.items()})
        rows = _merged({name: np.concatenate((column[ready], compared[name])) for name, column in rows.items()})
        kept = rows["state"] > _MIXED
        return pa.table({**{name: rows[name][kept] for name in ("doc", "tag", "start", "length")},
                         "open": rows["state"][kept] == _OPEN})

    return (texts.mapInArrow(send, _ROWS).groupBy("bucket")
            .applyInArrow(settle, "doc long, tag int, start int, length smallint, open boolean"))


def without_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document.

    Removed is each byte of the UTF-8 text that lies in a string of ``size``
    bytes (18 or more) which also starts in a document with a smaller
    ``doc_id``; strings overlap and are judged on the texts as given. ``kept``
    holds the other bytes, which may begin or end inside a character, and
    ``n_spans`` counts the removed stretches. A null text counts as empty, a
    null ``doc_id`` as the largest id; rows with equal ids do not repeat each
    other. Texts of any length are read in pieces.
    """
    if size < 18:
        raise ValueError("strings must have 18 bytes or more")
    texts = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.hash("text").alias("tag"),
                        F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // _BUCKET_BYTES + 1
    first = stored(_round(texts, _stretches, size, buckets), "repeated_stretches")
    span = F.collect_list(F.col("start").cast("long") * _SPAN + F.col("length"))
    unclear = first.where("open").groupBy("doc", "tag").agg(span.alias("open"))
    second = _round(texts.join(unclear, ["doc", "tag"]), _strings, size, buckets).where("not open")
    removed = first.where("not open").unionByName(second).groupBy("doc", "tag").agg(span.alias("repeats"))

    def cut(batches):
        for piece in pieces(batches):
            data, starts, ends = joined(piece.column("text"))
            repeats = piece.column("repeats")
            sizes = pc.fill_null(pc.list_value_length(repeats), 0).to_numpy(zero_copy_only=False)
            at, length = np.divmod(repeats.flatten().to_numpy(), _SPAN)
            at = at + np.repeat(starts, sizes)
            edges = (np.bincount(at, minlength=len(data) + 1)
                     - np.bincount(at + length + size - 1, minlength=len(data) + 1))
            gone = np.cumsum(edges)[:-1] > 0
            upto = np.concatenate(([0], np.cumsum(gone)))
            begins = np.concatenate(([0], np.cumsum(gone & ~np.concatenate(([False], gone[:-1])))))
            n_removed = upto[ends] - upto[starts]
            left = data[~gone]
            kept = [left[a:b].tobytes() for a, b in zip(starts - upto[starts], ends - upto[ends])]
            yield pa.RecordBatch.from_pydict({
                "doc": piece.column("doc"), "n_bytes": pa.array(ends - starts), "n_removed": pa.array(n_removed),
                "n_spans": pa.array(begins[ends] - begins[starts]), "kept": pa.array(kept, pa.binary())})

    return (texts.join(removed, ["doc", "tag"], "left")
            .mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))
