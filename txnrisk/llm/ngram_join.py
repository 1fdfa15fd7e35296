"""Link documents whose sets of word n-grams overlap almost wholly.

The n-grams of a set are hashed into groups; the groups' counts are a point.
Two sets share at most the sum, over the groups, of the smaller count.  An
R-tree over the points keeps the largest count of each group below a node, so
one such sum rules out a whole subtree; only pairs that pass are verified.

A tree serves one page of documents, and no link may cross pages.  Two linked
sets of known sizes differ in at most d n-grams.  Split into more than d parts
by hash, they have equal parts, so documents that share a part (and documents
connected through such) belong to one page.  Two linked sets have several equal
parts, so a document can do without its most common parts (a phrase that many
texts have, or no n-gram at all), all but one of that number: a rarer one remains.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from txnrisk.llm.components import components
from txnrisk.llm.passages import SLICE, SubstringHashes, batches_of_text, exchange_size, mixed, packed, unpacked
from txnrisk.llm.tables import WorkingTables, given, numbered, read_table, saved

# A point has a group for every four n-grams, within these limits.
GROUPS = (64, 4096)
FANOUT = 32
TAG_BITS = np.uint64(1023)
# A part that more documents have than this says little by itself.
CROWD = 4
# Pages above this many documents are joined block against block.
BLOCK = 2000


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word, in order; words over ``SLICE`` bytes are hashed
    one by one, all others from one pass over the text."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    out, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        first = start[at]
        to = int(np.searchsorted(end, first + SLICE, "right"))
        if to > at:
            out[at:to] = SubstringHashes(data[first : end[to - 1]])(start[at:to] - first, end[at:to] - first)
        else:
            to = at + 1
            out[at] = xxh3_64_intdigest(text[first : end[at]])
        at = to
    return out


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word sequences; of the
    whole sequence if it is shorter.  A-Z count as a-z, and only ASCII white
    space separates words."""
    one = word_hashes(text.lower())
    if not len(one):
        return one
    width = min(words, len(one))
    out = np.full(len(one) - width + 1, width, np.uint64)
    for i in range(width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + one[i : len(one) - width + 1 + i])
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


@lru_cache(maxsize=None)
def _class_start(c: int, percent: int) -> int:
    return math.ceil((100 / percent) ** (2 * c) - 1e-9)


@lru_cache(maxsize=None)
def split_of(tag: int, percent: int) -> tuple[int, int]:
    """How many parts the sets of a size class have, and how many of these
    are equal, at least, in two linked sets; no parts if linked sets of this
    size are equal as a whole."""
    most = 2 * (_class_start(tag + 1, percent) - 1)
    differ = most * (100 - percent) // (100 + percent)
    spare = 2 + differ // 8
    return (differ + spare, spare) if differ else (0, 0)


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """A key for each part of a set, for its size class and, if it may link
    with larger sets of the next class, for that one; the class is in the
    key's last ten bits."""
    n, keys = len(hashes), [np.empty(0, np.uint64)]
    if not n:
        return keys[0]
    c = int(math.log(n) / (2 * math.log(100 / percent)))
    while _class_start(c + 1, percent) <= n:
        c += 1
    while _class_start(c, percent) > n:
        c -= 1
    for tag in (c, c + 1):
        parts, _ = split_of(tag, percent)
        if parts and (tag == c or 100 * n >= percent * _class_start(tag, percent)):
            part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            sums = np.arange(parts, dtype=np.uint64) + np.uint64(tag << 40)
            np.add.at(sums, part, mixed(hashes))
            keys.append((mixed(sums) & ~TAG_BITS) | np.uint64(tag))
    return np.concatenate(keys)


class CountTree:
    """An R-tree over count vectors, packed in order of set size."""

    def __init__(self, points: np.ndarray):
        """``points`` in ascending order of set size."""
        sizes = points.sum(axis=1)
        self.levels = [(points, sizes, sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            top, low, high = self.levels[-1]
            cuts = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Positions of all sets that may link with a set of this point."""
        found = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            bound = np.minimum(top[found], point).sum(axis=1)
            fine = (bound * (100 + percent) >= percent * (size + low[found])) & (100 * high[found] >= percent * size) & (100 * size >= percent * low[found])
            found = found[fine]
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return found


def point_of(hashes: np.ndarray) -> np.ndarray:
    """A set's number of n-grams in each group.  Larger sets have more groups, as
    the counts of few groups are much alike in all of them."""
    groups = min(max(1 << (len(hashes) // 4).bit_length(), GROUPS[0]), GROUPS[1])
    return np.bincount((hashes % np.uint64(groups)).astype(np.int64), minlength=groups).astype("<u4")


def aligned(points: list[np.ndarray]) -> np.ndarray:
    """Points side by side; groups are joined until all have as many as the
    coarsest."""
    groups = min(len(x) for x in points)
    return np.stack([x.reshape(-1, groups).sum(axis=0, dtype=np.int64) for x in points])


def with_near_points(points: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have another one that their points allow a link with; with
    two sides, one on the other side."""
    order = np.argsort(points.sum(axis=1), kind="stable")
    points, side = points[order], side[order]
    split = side.min() < side.max()
    inner = np.flatnonzero(side == side.max())
    tree, found = CountTree(points[inner]), np.zeros(len(points), bool)
    for i in np.flatnonzero(side == side.min()):
        # Within one side, what a set already found is near to finds it in turn.
        if not found[i]:
            near = inner[tree.search(points[i], int(points[i].sum()), percent)]
            near = near[near != i]
            found[near] = True
            found[i] = len(near) > 0
    out = np.empty(len(points), bool)
    out[order] = found
    return out


def connecting_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents which any links connect.

    Pairs that earlier links have already connected are passed over.  With two
    sides, only links between them are looked for.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    ids, sets, side = ids[order], [sets[i] for i in order], side[order]
    split = len(np.unique(side)) > 1
    inner = np.flatnonzero(side == side.max())
    points = aligned([point_of(x) for x in sets])
    tree = CountTree(points[inner])
    group, links = np.arange(len(ids)), []
    for i in np.flatnonzero(side == side.min()) if split else range(len(ids)):
        near = inner[tree.search(points[i], len(sets[i]), percent)]
        near = near[group[near] != group[i]]
        while len(near):
            j, near = near[0], near[1:]
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
                near = near[group[near] != group[i]]
    return links


def join_ngrams(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to.

    Two documents link if ``percent`` hundredths of their distinct
    ``words``-word sequences are common to both.  A text without words (or
    null) has no n-grams and links with nothing.  Rows with the same id are
    returned each, with the component of any of them.  Rows without an id are
    taken for one with the smallest id; their component may be null.
    """
    places, working = exchange_size(docs), WorkingTables()
    texts = docs.select(numbered(id_col).alias("doc"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, held in batches_of_text(batch["text"]):
                sets = [shingles(x, words) for x in held]
                digest = [np.array([mixed(x).sum(), mixed(~x).sum()], np.uint64).tobytes() for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(at, len(held)), pa.array([len(x) for x in sets], pa.int64()), pa.array(digest, pa.binary()), pa.array([part_keys(x, percent).tobytes() for x in sets], pa.binary()), pa.array([point_of(x).tobytes() for x in sets], pa.binary())],
                    ["doc", "n", "digest", "keys", "counts"],
                )

    sets = working.saved(texts.mapInArrow(describe, "doc long, n long, digest binary, keys binary, counts binary"), "ngram-sets")
    classes = sets.where("n > 0").groupBy("digest", "n").agg(F.min("doc").alias("first"))
    classes = saved(sets.select("doc", "n", "digest").join(classes, ["digest", "n"], "left").select("doc", "n", F.coalesce("first", "doc").alias("first")), "ngram-classes")
    distinct = sets.join(classes.where("n > 0 and doc = first").select("doc").distinct(), "doc", "left_semi")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, np.uint64) for x in batch["keys"].to_pylist()]
            key, doc = np.concatenate(found), np.repeat(batch["doc"].to_numpy(), [len(x) for x in found])
            yield packed((key % np.uint64(places)).astype(np.int32), {"key": key, "doc": doc}, ["key", "doc"])

    def meet(table: pa.Table) -> pa.Table:
        """The pairs of documents with the same part, or the part's key if a
        crowd has it."""
        key, doc = unpacked(table, "key"), unpacked(table, "doc", np.int64)
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
        sizes = np.diff(np.append(starts, len(key)))
        crowd = np.repeat(sizes > CROWD, sizes)
        rare_key, rare_doc = key[~crowd], doc[~crowd]
        pairs = np.concatenate([np.stack([rare_doc[:-k], rare_doc[k:]])[:, rare_key[:-k] == rare_key[k:]] for k in range(1, CROWD)], axis=1)
        pairs = np.unique(pairs, axis=1)
        a, b = np.concatenate([pairs[0], doc[crowd]]), np.concatenate([pairs[1], key[crowd].view(np.int64)])
        return pa.table({"a": a, "b": b, "crowded": np.arange(len(a)) >= len(pairs[0])})

    asked = distinct.select("doc", "keys").mapInArrow(ask, "part int, key binary, doc binary")
    met = working.saved(asked.groupBy("part").applyInArrow(meet, "a long, b long, crowded boolean"), "ngram-parts")
    crowded = met.where("crowded").select(F.col("a").alias("doc"), F.col("b").alias("key"), F.col("b").bitwiseAND(int(TAG_BITS)).alias("tag"))
    tags = list(itertools.takewhile(lambda t: _class_start(t, percent) < 1 << 31, range(int(TAG_BITS))))
    equal = F.get(F.array(*[F.lit(split_of(t, percent)[1]) for t in tags]), F.col("tag").cast("int"))
    # Of the parts that two linked sets share, the rarest is not among the most
    # frequent ones of either that they can do without.
    common = crowded.groupBy("key").agg(F.count("*").alias("docs"))
    rank = F.row_number().over(Window.partitionBy("doc", "tag").orderBy(F.desc("docs"), "key"))
    ranked = crowded.join(common, "key").withColumn("rank", rank)
    crowded = working.saved(ranked.where(F.col("rank") >= equal).select("doc", "key"), "ngram-crowds")
    first = crowded.groupBy("key").agg(F.min("doc").alias("b"))
    more = crowded.join(first, "key").select(F.col("doc").alias("a"), "b")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs whose points allow a link."""
        for batch in batches:
            both = (aligned([np.frombuffer(x, "<u4") for x in pair]) for pair in zip(batch["one"].to_pylist(), batch["other"].to_pylist()))
            may = [bool(x.min(axis=0).sum() * (100 + percent) >= percent * x.sum()) for x in both]
            yield batch.select(["a", "b"]).filter(pa.array(may, pa.bool_()))

    points = distinct.select("doc", "counts")
    pairs = met.where("not crowded").select("a", "b").distinct()
    pairs = pairs.join(points.select(F.col("doc").alias("a"), F.col("counts").alias("one")), "a").join(points.select(F.col("doc").alias("b"), F.col("counts").alias("other")), "b")
    pages = components(pairs.mapInArrow(near, "a long, b long").unionByName(more))

    # Linked sets are of one size class or of two neighbouring ones, so a page is
    # taken class by class, with those below that may link with a larger set.
    starts = F.array(*[F.lit(_class_start(t, percent)) for t in tags])
    own = (F.size(F.filter(starts, lambda x: x <= F.col("n"))) - 1).cast("int")
    above = F.get(starts, own + 1) * percent <= F.col("n") * 100
    classed = pages.join(distinct.select(F.col("doc").alias("node"), "n"), "node")
    classed = classed.withColumn("tag", F.explode(F.when(above, F.array(own, own + 1)).otherwise(F.array(own))))
    pages = classed.select("node", F.xxhash64("component", "tag").alias("component"))
    sizes = pages.groupBy(F.col("component").alias("page")).agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = pages.select(F.col("node").alias("doc"), F.col("component").alias("page")).join(sizes, "page").withColumn("blocks", blocks)
    mine = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, mine).alias("i"), F.greatest(x, mine).alias("j"))))
    dealt = placed.withColumn("pair", pairs).select(
        "doc", "page", F.col("pair.i").alias("i"), F.col("pair.j").alias("j"), mine.alias("side"),
        F.when(F.col("blocks") > 1, F.col("page")).otherwise(F.pmod(F.xxhash64("page"), F.lit(places))).alias("task"), (F.col("blocks") > 1).alias("large"),
    )

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("page")
        page, ids, side = (table[x].to_numpy() for x in ("page", "doc", "side"))
        cuts = np.concatenate([np.flatnonzero(np.concatenate([[True], page[1:] != page[:-1]])), [len(page)]])
        links: list[tuple[int, int]] = []
        for a, b in zip(cuts, cuts[1:]):
            found = [shingles((x or "").encode(), words) for x in table["text"].slice(a, b - a).to_pylist()]
            links += connecting_links(ids[a:b], found, side[a:b], percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def promising(table: pa.Table) -> pa.Table:
        """The documents of a page whose points allow a link in it."""
        table = table.sort_by("page")
        page, side = table["page"].to_numpy(), table["side"].to_numpy()
        counts = [np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()]
        cuts = np.concatenate([np.flatnonzero(np.concatenate([[True], page[1:] != page[:-1]])), [len(page)]])
        may = np.concatenate([with_near_points(aligned(counts[a:b]), side[a:b], percent) for a, b in zip(cuts, cuts[1:])])
        return table.drop_columns("counts").filter(pa.array(may))

    # A page is first searched by points alone, as these are far smaller than
    # texts; only documents that may link in it send their text there.
    # A task's work follows the pairs in it, not its bytes, so small partitions are not merged into few tasks.
    cell = ["large", "task", "i", "j"]
    placed = dealt.join(points.hint("merge"), "doc").repartition(places, *cell).groupBy(*cell)
    dealt = saved(placed.applyInArrow(promising, dealt.schema).distinct(), "ngram-cells")
    working.remove()
    links = dealt.join(texts, "doc").repartition(places, *cell).groupBy(*cell).applyInArrow(link, "a long, b long")
    linked = components(links).select(F.col("node").alias("first"), "component")
    result = classes.join(linked, "first", "left")
    result = result.withColumn("component_id", F.coalesce("component", "first"))
    return result.select(given("doc").alias(id_col), F.col("n").alias("n_shingles"), given("component_id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word sequences."""
    return join_ngrams(read_table(spark, sf_dir, "documents"), words=3, percent=90)
