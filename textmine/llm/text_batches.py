"""Arrow batches of texts as flat byte arrays.

The text operators read whole documents in pieces of about a megabyte, so the
memory of a task depends on its longest document, not on its partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Odd multiplier of the rolling word hash and its inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_HASH = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def give_back_memory() -> None:
    """Return memory that this process holds but no longer uses to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function over a task's batches, giving memory back at the end:
    Python workers live on while later stages run beside them."""
    @wraps(run)
    def task(batches):
        yield from run(batches)
        give_back_memory()  # only now are the local arrays of ``run`` free

    return task


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``limit`` bytes of text; a
    longer document is a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def widened(df: DataFrame, columns: str) -> StructType:
    """Schema of ``df`` with the columns of a DDL string after its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with a line feed after each, and where each text
    starts and ends. Null counts as empty."""
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes + 1) - 1
    texts.append(b"")
    return np.frombuffer(b"\n".join(texts), dtype=np.uint8), ends - sizes, ends


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes outside space and 0x09-0x0D."""
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """64-bit hashes of words, A-Z lower-cased, from one running sum over the
    bytes; keeps its table of powers between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(data)
        if len(self._up) < n + 1:
            size = max(n + 1, PIECE_BYTES + (1 << 16))
            self._up = np.full(size, _STEP, dtype=np.uint64)
            self._down = np.full(size, _BACK, dtype=np.uint64)
            self._up[0] = self._down[0] = 1
            np.cumprod(self._up, out=self._up)
            np.cumprod(self._down, out=self._down)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_HASH[_LOWER[data]] * self._up[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * self._down[starts])


class Lookup:
    """Whole-array lookup of 64-bit keys. A small table of flags turns most
    absent keys away before the binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys, self._values = keys[order].astype(np.uint64), values[order]
        self._shift = np.uint64(64 - max(12, min(20, int(len(keys)).bit_length() + 4)))
        self._flags = np.zeros(1 << (64 - int(self._shift)), dtype=bool)
        self._flags[self._slot(self._keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(_STEP)) >> self._shift

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the keys that are known, and their values."""
        keys = keys.astype(np.uint64, copy=False)
        maybe = np.flatnonzero(self._flags[self._slot(keys)])
        at = np.minimum(np.searchsorted(self._keys, keys[maybe]), len(self._keys) - 1)
        hit = self._keys[at] == keys[maybe]
        return maybe[hit], self._values[at[hit]]
