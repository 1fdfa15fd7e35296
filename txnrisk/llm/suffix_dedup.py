"""Remove every byte that lies in a long string an earlier document also has.

Sorting the suffixes of a whole corpus in one place does not scale, and most
of a corpus occurs once.  So each text is first cut into pieces: neighbouring
windows of ``length`` bytes that share their smallest k-gram.  Equal windows
have the same smallest k-gram, so they meet under its hash.  Where a piece
occurs as a whole in an earlier document nothing has to be sorted.  What is
left are the different pieces around the same k-gram, the edges of repeated
passages: their suffixes are sorted, and neighbours in that order show which
windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.passages import SLICE, SubstringHashes, batches_of_text, exchange_size, packed, placed_texts, unpacked
from txnrisk.llm.suffix_groups import sorted_suffixes
from txnrisk.llm.tables import given, read_table, saved

LENGTH = 50
KGRAM = 20
# Pieces around one k-gram are sorted together up to this number; beyond it
# their windows are dealt out by content, so that no task gets all of them.
TOGETHER = 1000
# Suffixes are sorted in runs of whole k-gram groups of about this many bytes.
SORT_BYTES = 100_000
GAP = 0xFF  # occurs in no UTF-8 text


def runs_of_slices(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text, first byte, bytes) of slices that hold every window once, in runs
    of less than two slices and a window, however long a text is."""
    run, size = [], 0
    for i, x in enumerate(texts):
        for at in range(0, len(x) - length + 1, SLICE):
            run.append((i, at, x[at : at + SLICE + length - 1]))
            size += len(run[-1][2])
            if size >= SLICE:
                yield run
                run, size = [], 0
    if run:
        yield run


def pieces(texts: list[bytes], length: int = LENGTH) -> dict[str, np.ndarray]:
    """The pieces of some texts: ``owner`` (text), ``start`` (first window's
    byte within the text), ``windows`` (their number), ``gram`` (hash of the
    shared k-gram), ``anchor`` (where it stands in the piece) and ``key`` (hash
    of the whole piece)."""
    found = [pieces_of_run(run, length) for run in runs_of_slices(texts, length)]
    if not found:
        none = np.empty(0, np.int64)
        return {"owner": none, "start": none, "windows": none, "anchor": none, "gram": none.view(np.uint64), "key": none.view(np.uint64)}
    return {name: np.concatenate([x[name] for x in found]) for name in found[0]}


def pieces_of_run(slices: list[tuple[int, int, bytes]], length: int) -> dict[str, np.ndarray]:
    """The pieces of one run of slices, see :func:`pieces`."""
    k = min(KGRAM, length)
    data = np.frombuffer(b"".join(x for _, _, x in slices), np.uint8)
    sizes = np.array([len(x) for _, _, x in slices])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    hashes = SubstringHashes(data)
    at = np.arange(len(data) - k + 1)
    grams = hashes(at, at + k)
    low = np.uint64((1 << 24) - 1)  # a run of slices is shorter than this
    least = (grams & ~low) | at.astype(np.uint64)
    count, span, width = len(data) - length + 1, 1, length - k + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span : width - span + count])
    anchor = (least & low).astype(np.int64)
    owner = np.repeat(np.arange(len(slices)), sizes)
    inside = owner[:count] == owner[length - 1 :]
    new = inside & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~inside[:-1]])
    start = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
    own = owner[start]
    texts_of, offsets = np.array([i for i, _, _ in slices]), np.array([at for _, at, _ in slices])
    return {
        "owner": texts_of[own],
        "start": start - edges[own] + offsets[own],
        "windows": stop - start + 1,
        "anchor": anchor[start] - start,
        "gram": grams[anchor[start]],
        "key": hashes(start, stop + length),
    }


def first_rows(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return new


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _reach(sides: list[bytes]) -> list[int]:
    """How far each string agrees with any other: with a neighbour in order."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    reach = [0] * len(sides)
    for i, j in zip(order, order[1:]):
        n = _common(sides[i], sides[j])
        reach[i], reach[j] = max(reach[i], n), max(reach[j], n)
    return reach


def comparable_parts(group: list[dict], length: int) -> list[dict]:
    """Cut different pieces around one k-gram down to what may be common.

    Every window holds the k-gram, so it ends where the text before or after
    the k-gram agrees with no other piece.  Pieces left with less than a window
    go."""
    after = _reach([x["bytes"][x["anchor"] :] for x in group])
    before = _reach([x["bytes"][: x["anchor"]][::-1] for x in group])
    out = []
    for row, left, right in zip(group, before, after):
        if left + right >= length:
            at = row["anchor"] - left
            out.append(row | {"bytes": row["bytes"][at : row["anchor"] + right], "window": row["window"] + at})
    return out


def earlier_windows(found: list[tuple[int, bytes]], length: int) -> Iterator[tuple[int, int]]:
    """(piece, window) of every window that also stands in a piece of a
    document with a smaller id.  ``found`` has each piece's document and bytes."""
    text = np.frombuffer(b"".join(x + bytes([GAP]) for _, x in found), np.uint8)
    ends = np.cumsum([len(x) + 1 for _, x in found])
    order, new = sorted_suffixes(text, length)
    piece = np.searchsorted(ends, order, "right")
    doc = np.array([x for x, _ in found], np.int64)[piece]
    # A window over a gap equals no window within a piece.
    first = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    repeated = (doc > first) & (order + length < ends[piece])
    piece, at = piece[repeated], order[repeated]
    starts = np.concatenate([[0], ends])
    return zip(piece.tolist(), (at - starts[piece]).tolist())


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, as_text: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``removed`` (start and end of
    every maximal run of removed bytes) and ``kept``: the other bytes, or with
    ``as_text`` the text they make, without characters that lost some bytes.

    A byte goes if any ``length``-byte string over it also starts in a document
    with a smaller id, as the documents came in.  Matches never cross
    documents.  Null and short texts keep all they have; rows with the same id
    do not remove each other's text.
    """
    places = exchange_size(docs)
    texts = placed_texts(docs, places, id_col, text_col)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each piece's first document to where its k-gram meets."""
        for batch in batches:
            docs = batch["doc"].to_numpy()
            for at, held in batches_of_text(batch["text"]):
                found = pieces(held, length)
                doc, gram, key = docs[at + found["owner"]], found["gram"], found["key"]
                order = np.lexsort((doc, key, gram))
                gram, key, doc = gram[order], key[order], doc[order]
                new = first_rows(gram, key)
                first = doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
                known = (doc != first) & first_rows(gram, key, doc)
                names = ["gram", "key", "doc", "known_key", "known_doc"]
                yield packed((gram[new] % np.uint64(places)).astype(np.int32), {"gram": gram[new], "key": key[new], "doc": doc[new]}, names)
                spread = (doc[known] % places).astype(np.int32)
                yield packed(spread, {"known_key": key[known], "known_doc": doc[known]}, names)

    def meet(table: pa.Table) -> pa.Table:
        """Pieces that an earlier document has as a whole, and the first
        document of each piece whose k-gram has several pieces."""
        gram, key, doc = unpacked(table, "gram"), unpacked(table, "key"), unpacked(table, "doc", np.int64)
        order = np.lexsort((doc, key, gram))
        gram, key, doc = gram[order], key[order], doc[order]
        new = first_rows(gram, key)
        later = doc != doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        found = [(doc[later], key[later], np.zeros(later.sum(), np.int8))]
        gram, key, doc = gram[new], key[new], doc[new]
        group = np.cumsum(first_rows(gram)) - 1
        count = np.bincount(group)
        several = np.zeros(len(count), bool)
        other = doc != doc[np.maximum.accumulate(np.where(first_rows(gram), np.arange(len(doc)), 0))]
        several[group[other]] = True
        open_ = several[group]
        found.append((doc[open_], key[open_], np.where(count[group[open_]] > TOGETHER, 2, 1).astype(np.int8)))
        known = unpacked(table, "known_doc", np.int64), unpacked(table, "known_key")
        found.append((*known, np.zeros(len(known[0]), np.int8)))
        doc, key, kind = (np.concatenate(x) for x in zip(*found))
        return pa.table({"doc": doc, "key": key.view(np.int64), "kind": kind.astype(np.int32)})

    def gather(rows: DataFrame, *names: str) -> DataFrame:
        """A document's findings as lists in one row."""
        return rows.groupBy("doc").agg(*[F.collect_list(x).alias(x) for x in names])

    asked = texts.mapInArrow(ask, "part int, gram binary, key binary, doc binary, known_key binary, known_doc binary")
    met = saved(asked.groupBy("part").applyInArrow(meet, "doc long, key long, kind int"), "repeated-pieces")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the pieces that have to be sorted."""
        for batch in batches:
            docs, wanted, kinds = batch["doc"].to_pylist(), batch["key"], batch["kind"]
            for at, held in batches_of_text(batch["text"]):
                found = pieces(held, length)
                bounds = np.searchsorted(found["owner"], np.arange(len(held) + 1))
                out: dict[str, list] = {"part": [], "gram": [], "doc": [], "key": [], "window": [], "anchor": [], "bytes": []}
                for i, text in enumerate(held):
                    keys = np.array(wanted[at + i].values.to_numpy()).view(np.uint64)
                    a, b = bounds[i], bounds[i + 1]
                    _, own, theirs = np.intersect1d(found["key"][a:b], keys, return_indices=True)
                    kind = kinds[at + i].values.to_numpy()[theirs]
                    for p, how in zip((own + a).tolist(), kind.tolist()):
                        start, windows = int(found["start"][p]), int(found["windows"][p])
                        gram, key = int(found["gram"][p]), int(found["key"][p].view(np.int64))
                        steps = [(0, windows)] if how == 1 else [(w, 1) for w in range(windows)]
                        for w, n in steps:
                            piece = text[start + w : start + w + n + length - 1]
                            place = gram if how == 1 else hash_of(piece)
                            for name, x in zip(out, (place % places, place & (1 << 62) - 1, docs[at + i], key, w, int(found["anchor"][p]) - w, piece)):
                                out[name].append(x)
                yield pa.RecordBatch.from_pydict(out, pa.schema([("part", pa.int32()), *((x, pa.int64()) for x in ("gram", "doc", "key", "window", "anchor")), ("bytes", pa.binary())]))

    def sort(table: pa.Table) -> pa.Table:
        """The repeated windows of the fetched pieces.  Of equal pieces only
        the first document's is sorted; the others repeat it as a whole."""
        rows = sorted(table.select(["gram", "bytes", "doc", "key", "window", "anchor"]).to_pylist(), key=lambda x: (x["gram"], x["bytes"], x["doc"]))
        out, run, group, size = [], [], [], 0
        for i, row in enumerate(rows):
            after = rows[i + 1] if i + 1 < len(rows) else {"gram": None}
            if group and group[-1]["bytes"] == row["bytes"]:
                if row["doc"] > group[-1]["doc"]:
                    out += [(row["doc"], row["key"], row["window"] + w) for w in range(len(row["bytes"]) - length + 1)]
            else:
                group.append(row)
            if after["gram"] != row["gram"]:
                if len(group) > 1:
                    group = comparable_parts(group, length)
                    run += group
                    size += sum(len(x["bytes"]) for x in group)
                group = []
            if run and (i + 1 == len(rows) or size >= SORT_BYTES and not group):
                for p, w in earlier_windows([(x["doc"], x["bytes"]) for x in run], length):
                    out.append((run[p]["doc"], run[p]["key"], run[p]["window"] + w))
                run, size = [], 0
        doc, key, window = zip(*out) if out else ((), (), ())
        return pa.table({"doc": pa.array(doc, pa.int64()), "key": pa.array(key, pa.int64()), "window": pa.array(window, pa.int32())})

    open_pieces = gather(met.where("kind > 0"), "key", "kind")
    fetched = texts.join(open_pieces, "doc").select("doc", "text", "key", "kind").mapInArrow(
        fetch, "part int, gram long, doc long, key long, window long, anchor long, bytes binary"
    )
    # Sorting takes long for few bytes, so small partitions are not merged into few tasks.
    edges = fetched.repartition(places, "part").groupBy("part").applyInArrow(sort, "doc long, key long, window int")
    whole = met.where("kind = 0").select("doc", "key", F.lit(-1).alias("window"))
    findings = gather(whole.unionByName(edges), "key", "window")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for at, held in batches_of_text(batch["text"]):
                found = pieces(held, length)
                bounds = np.searchsorted(found["owner"], np.arange(len(held) + 1))
                removed, kept = [], []
                for i, text in enumerate(held):
                    runs: list[list[int]] = []
                    if batch["key"][at + i].is_valid:
                        key = np.array(batch["key"][at + i].values.to_numpy()).view(np.uint64)
                        runs = removed_runs({x: y[bounds[i] : bounds[i + 1]] for x, y in found.items()}, key, batch["window"][at + i].values.to_numpy(), length)
                    cuts = [0, *(x for run in runs for x in run), len(text)]
                    removed.append([{"start": a, "end": b} for a, b in runs])
                    parts = [text[a:b] for a, b in zip(cuts[::2], cuts[1::2])]
                    kept.append("".join(x.decode(errors="ignore") for x in parts) if as_text else b"".join(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(at, len(held)), pa.array([len(x) for x in held], pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string() if as_text else pa.binary())],
                    ["doc", "n_bytes", "removed", "kept"],
                )

    result = texts.join(findings, "doc", "left").select("doc", "text", "key", "window").mapInArrow(
        apply, f"doc long, n_bytes long, removed array<struct<start:long,end:long>>, kept {'string' if as_text else 'binary'}"
    )
    return result.withColumn("doc", given("doc")).withColumnRenamed("doc", id_col)


def hash_of(piece: bytes) -> int:
    data = np.frombuffer(piece, np.uint8)
    return int(SubstringHashes(data)(np.array([0]), np.array([len(data)]))[0])


def removed_runs(found: dict[str, np.ndarray], key: np.ndarray, window: np.ndarray, length: int) -> list[list[int]]:
    """Maximal runs of bytes under the repeated windows of one text.  A window
    of -1 stands for all windows of the pieces with that key."""
    whole = np.isin(found["key"], key[window < 0])
    starts = [np.stack([found["start"][whole], found["start"][whole] + found["windows"][whole] + length - 1], axis=1)]
    single = window >= 0
    if single.any():
        order = np.argsort(key[single], kind="stable")
        keys, windows = key[single][order], window[single][order]
        low, high = np.searchsorted(keys, found["key"]), np.searchsorted(keys, found["key"], "right")
        for p in np.flatnonzero(high > low):
            at = found["start"][p] + windows[low[p] : high[p]].astype(np.int64)
            starts.append(np.stack([at, at + length], axis=1))
    spans = np.concatenate(starts)
    runs: list[list[int]] = []
    for a, b in spans[np.argsort(spans[:, 0], kind="stable")].tolist():
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], b)
        else:
            runs.append([a, b])
    return runs


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to earlier ones in matches of 50 bytes."""
    found = drop_repeated_strings(read_table(spark, sf_dir, "documents"))
    lost = (F.col("n_bytes") - F.length("kept")).cast("long")
    return found.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
