"""Remove passages that an earlier document already has, by chunks.

A gear rolling hash runs over a text's bytes; a chunk ends wherever some bits
of the hash are zero.  The hash depends on the last few bytes only, so the
same passage is cut the same way wherever it stands: an insertion changes the
chunks it touches and no others.  Equal chunks have equal digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.passages import BYTE_VALUES, SubstringHashes, batches_of_text, exchange_size, packed, placed_texts, unpacked
from txnrisk.llm.tables import given, read_table

# A cut depends on this many bytes before it, and occurs at one in 2**CUT_BITS.
GEAR_BYTES, CUT_BITS = 16, 5


def chunks(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start, end and digest of every two neighbouring chunks, and of
    single ones of ``min_bytes`` or more; positions count from the start of the
    first text.  Cuts never split a UTF-8 character."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(data):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    gear = BYTE_VALUES[data] >> np.uint64(64 - GEAR_BYTES)
    step = 1
    while step < GEAR_BYTES:  # doubles the bytes that each value covers
        gear[step:] = gear[step:] + (gear[:-step] << np.uint64(step))
        step *= 2
    top = (gear >> np.uint64(GEAR_BYTES - CUT_BITS)) & np.uint64((1 << CUT_BITS) - 1)
    whole = np.concatenate([(data[1:] & 0xC0) != 0x80, [True]])
    edges = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    ends = np.union1d(np.flatnonzero((top == 0) & whole) + 1, edges[1:][np.diff(edges) > 0])
    starts = np.concatenate([[0], ends[:-1]])
    owner = np.searchsorted(edges, starts, "right") - 1
    pair, long = np.flatnonzero(owner[1:] == owner[:-1]), np.flatnonzero(ends - starts >= min_bytes)
    owner, starts, ends = np.append(owner[pair], owner[long]), np.append(starts[pair], starts[long]), np.append(ends[pair + 1], ends[long])
    return owner, starts, ends, SubstringHashes(data)(starts, ends)


def joined(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The stretches that overlapping spans cover together."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.concatenate([[True], start[1:] >= end[:-1]])) if len(start) else np.empty(0, int)
    return [(int(start[a]), int(end[b - 1])) for a, b in zip(first, [*first[1:], len(start)])]


def drop_repeated_chunks(docs: DataFrame, min_bytes: int = 128, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``removed`` (start and end
    bytes of the runs taken out) and ``kept_text``.

    A run of neighbouring chunks goes if every two next to each other also stand
    so in a document with a smaller id and the run has at least ``min_bytes``;
    shorter runs are everyday phrases.  A null text stays null with nothing removed.  Rows with
    the same id do not count as each other's repeats.
    """
    places = exchange_size(docs)
    texts = placed_texts(docs, places, id_col, text_col)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, homes = batch["doc"].to_numpy(), batch["place"].to_numpy()
            for at, held in batches_of_text(batch["text"]):
                owner, _, _, key = chunks(held, min_bytes)
                doc, home = docs[at + owner], homes[at + owner]
                order = np.lexsort((doc, key))
                key, doc, home = key[order], doc[order], home[order]
                new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.empty(0, bool)
                first = doc[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
                known = doc != first
                names = ["key", "doc", "home", "known_key", "known_doc"]
                yield packed((key[new] % np.uint64(places)).astype(np.int32), {"key": key[new], "doc": doc[new], "home": home[new]}, names)
                yield packed(home[known], {"known_key": key[known], "known_doc": doc[known]}, names)

    def meet(table: pa.Table) -> pa.Table:
        key, doc, home = unpacked(table, "key"), unpacked(table, "doc", np.int64), unpacked(table, "home", np.int32)
        order = np.lexsort((doc, key))
        key, doc, home = key[order], doc[order], home[order]
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.empty(0, bool)
        later = doc != doc[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        found = packed(home[later], {"key": key[later], "doc": doc[later]}, ["key", "doc"], "place")
        known = unpacked(table, "known_key"), unpacked(table, "known_doc", np.int64)
        here = np.full(len(known[0]), table["part"][0].as_py(), np.int32)
        return pa.Table.from_batches([found, packed(here, {"key": known[0], "doc": known[1]}, ["key", "doc"], "place")])

    def apply(texts: pa.Table, found: pa.Table) -> pa.Table:
        key, doc = unpacked(found, "key"), unpacked(found, "doc", np.int64)
        order = np.argsort(doc, kind="stable")
        key, doc = key[order], doc[order]
        out = []
        for i, text in zip(texts["doc"].to_pylist(), texts["text"].to_pylist()):
            data = (text or "").encode()
            _, start, end, own = chunks([data], min_bytes)
            a, b = np.searchsorted(doc, (i, i + 1))
            known = np.isin(own, key[a:b])
            runs = [(x, y) for x, y in joined(start[known], end[known]) if y - x >= min_bytes]
            bounds = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[x:y] for x, y in zip(bounds[::2], bounds[1::2])).decode()
            out.append({"doc": i, "n_bytes": len(data), "removed": [{"start": x, "end": y} for x, y in runs], "kept_text": None if text is None else kept})
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.Table.from_pylist(out, pa.schema([("doc", pa.int64()), ("n_bytes", pa.int64()), ("removed", spans), ("kept_text", pa.string())]))

    asked = texts.mapInArrow(ask, "part int, key binary, doc binary, home binary, known_key binary, known_doc binary")
    found = asked.groupBy("part").applyInArrow(meet, "place int, key binary, doc binary")
    result = texts.groupBy("place").cogroup(found.groupBy("place")).applyInArrow(
        apply, "doc long, n_bytes long, removed array<struct<start:long,end:long>>, kept_text string"
    )
    return result.withColumn("doc", given("doc")).withColumnRenamed("doc", id_col)


def repeated_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to earlier ones, and the text it keeps."""
    found = drop_repeated_chunks(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "removed", "kept_text")
