"""How the vocabulary of each source differs from its language and from the other
sources of that language.

Terms that stand out in a source are found by a dominance skyband: a term that is
used more in the source, less in the language, and sorts earlier than another is
ahead of it whatever the totals are. Each task keeps only terms that fewer than
``k`` others are ahead of, so few reach the exact ranking. Whole distributions
are compared in tiles of sources by slices of the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from textmine.llm.text_batches import joined, lowered, pieces
from textmine.session import stored

_PIECE_BYTES = 4 << 20
_HELD = 400_000  # terms that a task holds before it thins them out
_SLICE_ROWS = 200_000  # counts compared by one task
_TILE = 256  # sources compared at once
_COLUMNS = 2048
_UNITS = 1_000_000_000

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def _words(data: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Start and lower-cased text of each run of ASCII letters and non-ASCII
    characters."""
    inside = np.concatenate(([False], _IN_TERM[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    text = lowered(data[inside[1:-1]])
    return starts, pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in each source
    of a language, and how many of its documents have it."""
    def count(batches):
        for piece in pieces(batches, limit=_PIECE_BYTES):
            data, _, ends = joined(piece.column("text"))
            starts, words = _words(data)
            words = words.dictionary_encode()
            size = max(len(words.dictionary), 1)
            code = words.indices.to_numpy().astype(np.int64)
            pairs, n = np.unique(np.searchsorted(ends, starts) * size + code, return_counts=True)
            groups = pa.StructArray.from_arrays([piece.column("lang"), piece.column("source")], ["lang", "source"])
            known: dict = {}
            group = np.array([known.setdefault(tuple(g.values()), len(known)) for g in groups.to_pylist()])
            keys, at = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
            lang, source = (pa.array([g[i] for g in known], pa.string()).take(pa.array(keys // size)) for i in (0, 1))
            yield pa.RecordBatch.from_pydict({
                "lang": lang, "source": source, "term": words.dictionary.take(pa.array(keys % size)),
                "n": pa.array(np.bincount(at, n, len(keys)).astype(np.int64)),
                "docs": pa.array(np.bincount(at, minlength=len(keys)))})

    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def skyband(here: np.ndarray, everywhere: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the terms that fewer than ``k`` others are ahead of: with a
    count ``here`` no lower, one ``everywhere`` no higher, and an earlier
    ``place``. Only terms of the band itself need to be compared."""
    order = np.lexsort((place, everywhere, -here))
    kept = order[:0]
    for at in range(0, len(order), 512):
        new = order[at:at + 512]
        rivals = np.concatenate((kept, new))
        ahead = ((here[rivals, None] >= here[new]) & (everywhere[rivals, None] <= everywhere[new])
                 & (place[rivals, None] < place[new])).sum(axis=0)
        kept = np.concatenate((kept, new[ahead < k]))
    return kept


def _thinned(rows: pa.Table, k: int) -> pa.Table:
    """The skyband of every source in a table of counts."""
    lang, source, place = (pc.rank(rows[c], tiebreaker="dense").to_numpy().astype(np.int64)
                           for c in ("lang", "source", "term"))
    group = lang * (source.max(initial=0) + 1) + source
    n, total = rows["n"].to_numpy(), rows["total"].to_numpy()
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    return rows.take(pa.array(np.concatenate([part[skyband(n[part], total[part], place[part], k)]
                                              for part in np.split(order, cuts)])))


def _standing_out(counts: DataFrame, k: int) -> DataFrame:
    """Counts without terms that ``k`` others of the source are surely ahead of."""
    def thin(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size > _HELD:
                rows = _thinned(pa.Table.from_batches(held), k)
                held, size = rows.to_batches(), rows.num_rows
                if size > _HELD // 2:  # very many sources
                    yield from held
                    held, size = [], 0
        if size:
            yield from _thinned(pa.Table.from_batches(held), k).to_batches()

    return counts.mapInArrow(thin, counts.schema)


def _share(count: Column | str, total: str, terms: str = "terms") -> Column:
    """Smoothed share of a term in units of 1e-9, rounded down, plus 1; in
    decimals, as the product may exceed 64 bits."""
    count = F.col(count) if isinstance(count, str) else count
    above = (count + 5).cast("decimal(20,0)") * F.lit(_UNITS).cast("decimal(10,0)")
    below = (F.col(total) + 5 * F.col(terms)).cast("decimal(20,0)")
    return F.when(F.col(terms) > 0, F.call_function("div", above, below) + 1).otherwise(1)


def _distances(shares: DataFrame, sources: DataFrame, rows: int) -> DataFrame:
    """``lang, a, b, apart``: for each two sources that share a language, by how
    much their terms lie further apart than terms that neither uses."""
    slices = rows // _SLICE_ROWS + 1
    tiles = F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / _TILE).cast("int"))
    own = F.floor((F.col("k") - 1) / _TILE).cast("int")
    # Each slice meets every source, as one may use none of its terms.
    all_sources = sources.select("lang", "k", "sources", F.lit(None).cast("string").alias("term"),
                                 F.lit(0).cast("long").alias("p"), "unused",
                                 F.explode(F.sequence(*[F.lit(n).cast("long") for n in (0, slices - 1)])).alias("slice"))
    dealt = (shares.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices))).unionByName(all_sources)
             .withColumn("own", own).withColumn("other", F.explode(tiles))
             .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
             .select("lang", "slice", "lo", "hi", "own", "k", "term", "p", "unused"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(part["lo"].iloc[0]), int(part["hi"].iloc[0])
        ks, row = np.unique(part["k"], return_inverse=True)
        unused = np.zeros(len(ks), dtype=np.int64)
        unused[row] = part["unused"]
        term, value = pd.factorize(part["term"])[0], part["p"].to_numpy()  # -1: no term
        left, right = (np.flatnonzero((ks - 1) // _TILE == tile) for tile in (lo, hi))
        apart = np.zeros((len(left), len(right)), dtype=np.int64)
        order = np.argsort(term, kind="stable")
        for at in range(0, term.max() + 1, _COLUMNS):
            some = order[slice(*np.searchsorted(term[order], (at, at + _COLUMNS)))]
            table = np.repeat(unused[:, None], min(_COLUMNS, term.max() + 1 - at), axis=1)
            table[row[some], term[some] - at] = value[some]
            for i, source in enumerate(left):
                apart[i] += np.abs(table[right] - table[source]).sum(axis=1)
        apart -= (term.max() + 1) * np.abs(unused[left, None] - unused[right])
        a, b = (x.ravel() for x in np.meshgrid(ks[left], ks[right], indexing="ij"))
        found = pd.DataFrame({"lang": part["lang"].iloc[0], "a": a, "b": b, "apart": apart.ravel()})
        return found if lo == hi else pd.concat([found, found.rename(columns={"a": "b", "b": "a"})])

    return (dealt.groupBy("lang", "slice", "lo", "hi").applyInPandas(compare, "lang string, a int, b int, apart long")
            .groupBy("lang", "a", "b").agg(F.sum("apart").alias("apart")))


def divergence(docs: DataFrame, least_docs: int = 30, k: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: an audit of every source.

    Terms are runs of ASCII letters, lower-cased, and non-ASCII characters; a
    language keeps those in ``least_docs`` of its documents. A term's share is
    smoothed by five occurrences and counted in units of 1e-9. Part ``term``
    lists the ``k`` terms that a source uses most above its language, part
    ``pair`` all other sources of the language by the difference of all shares;
    the largest value comes first, ties in UTF-8 order. Null text, lang and
    source count as empty. A language without kept terms has pairs of value 0
    and no terms.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs), "term_counts")  # read twice
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).drop("docs"))
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"])
                    .select("lang", "source", "term", "n", "total"), "kept_term_counts")
    vocabulary = (counts.groupBy("lang", "term").agg(F.first("total").alias("total"))
                  .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    by_lang = Window.partitionBy("lang")
    sources = stored(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
        .join(vocabulary, "lang", "left").na.fill(0, ["size", "terms", "lang_size"])
        .withColumn("k", F.row_number().over(by_lang.orderBy("source")))
        .withColumn("sources", F.count("*").over(by_lang)).withColumn("unused", _share(F.lit(0), "size")), "sources")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = (_standing_out(counts, k).join(sources, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (_share("n", "size") - _share("total", "lang_size")).alias("value")).where("value > 0"))
    terms = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "k", "sources", "term", _share("n", "size").alias("p"), "unused")
    other = sources.select("lang", F.col("k").alias("b"), F.col("source").alias("item"),
                           F.col("unused").alias("other_unused"))
    value = F.coalesce("apart", F.lit(0)) + F.col("terms") * F.abs(F.col("unused") - F.col("other_unused"))
    pairs = (sources.withColumnRenamed("k", "a").join(other, "lang").where("a != b")
             .join(_distances(shares, sources, counts.count()), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
             .withColumn("rank", F.row_number().over(order)))
    return terms.unionByName(pairs)
