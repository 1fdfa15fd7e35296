"""Find text that also occurs in an earlier document, in packed exchanges.

Documents are described by 64-bit keys (of chunks or of passages).  All
occurrences of a key have to meet, but a row for each would cost more than the
texts themselves.  So a task packs the keys it found for one destination into
one row of binary columns, and leaves out what it can decide by itself: when
two of its own documents share a key, the later one is known to repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import numbered

SLICE = 1 << 20
# Random odd factor of the polynomial hash, and random values of the 256 bytes.
_FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 2 * SLICE)
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class SubstringHashes:
    """Hashes of any substrings of some bytes from one pass over them."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def batches_of_text(column: pa.Array, size: int = SLICE) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8) in runs of about ``size`` bytes; null is empty."""
    at, held, total = 0, [], 0
    for i, x in enumerate(column):
        held.append(x.as_buffer().to_pybytes() if x.is_valid else b"")
        total += len(held[-1])
        if total >= size or i == len(column) - 1:
            yield at, held
            at, held, total = i + 1, [], 0


def packed(place: np.ndarray, columns: dict[str, np.ndarray], names: list[str], place_name: str = "part") -> pa.RecordBatch:
    """One row per place with the numbers dealt to it, as binary columns; a
    name that is not among ``columns`` is null."""
    order = np.argsort(place, kind="stable")
    place = place[order]
    cuts = np.flatnonzero(np.diff(place)) + 1
    bounds = np.concatenate([[0], cuts, [len(place)]]) if len(place) else np.zeros(1, int)
    out = [pa.array(place[bounds[:-1]].astype(np.int32))]
    for name in names:
        if name in columns:
            values = columns[name][order]
            out.append(pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()))
        else:
            out.append(pa.nulls(len(bounds) - 1, pa.binary()))
    return pa.RecordBatch.from_arrays(out, [place_name, *names])


def unpacked(table: pa.Table, name: str, kind: str | type = np.uint64) -> np.ndarray:
    """All numbers of a binary column, one row after the other."""
    return np.frombuffer(b"".join(x for x in table[name].to_pylist() if x), kind)


def exchange_size(df: DataFrame) -> int:
    """Destinations of a packed exchange: several for each shuffle partition,
    so that one holds a small part of what a task may hold."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def placed_texts(docs: DataFrame, places: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, place, text): every document has a place where its findings meet
    its text."""
    doc = numbered(id_col)
    return docs.select(doc.alias("doc"), F.pmod(F.xxhash64(doc), F.lit(places)).cast("int").alias("place"), F.col(text_col).alias("text"))
