"""Language identification with one bit-sliced Bloom filter for all languages.

A slot of the filter holds one bit per language.  Looking up an n-gram ANDs
the slots its hashes point to, which gives the set of all languages that
contain the n-gram at once.  A text's n-grams are counted per language, each
count is corrected for the filter's false positives, and the largest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import read_table

UNDETERMINED = "und"
GRAM = 4
SLOTS_LOG2 = 20
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# Texts are read in stretches of this many characters, which bounds memory.
STRETCH = 100_000
BATCH = 500


def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


_LETTERS: list[np.ndarray] = []


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams and the number of the text each comes from.

    Texts are lower-cased; every run of other characters than letters counts
    as one blank, and a text begins and ends with a blank.
    """
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    codes = np.frombuffer("".join(f" {x.lower()} " for x in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(x.lower()) + 2 for x in texts])
    letter = _LETTERS[0][codes]
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    keep = letter | np.concatenate([[True], letter[:-1]]) | first
    codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint64), owner[keep]
    n = len(codes) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        mixed = (mixed ^ codes[i : n + i]) * np.uint64(0x100000001B3)
        mixed ^= mixed >> np.uint64(29)
    whole = owner[:n] == owner[GRAM - 1 :]
    return mixed[whole], owner[:n][whole]


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for factor in HASHES:
        yield (hashes * np.uint64(factor)) >> np.uint64(64 - SLOTS_LOG2)


@dataclass
class LanguageFilter:
    """The fitted filter: ``masks`` has a row of 64-bit words per slot."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, language: np.ndarray) -> LanguageFilter:
        masks = np.zeros(((len(languages) + 63) // 64, 1 << SLOTS_LOG2), np.uint64)
        bits = np.left_shift(np.uint64(1), (language % 64).astype(np.uint64))
        for slots in _slots(hashes):
            for word in range(len(masks)):
                own = language // 64 == word
                np.bitwise_or.at(masks[word], slots[own], bits[own])
        filled = [((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
        return cls(languages, masks, np.array(filled, float) ** len(HASHES))

    def counts(self, texts: list[str]) -> np.ndarray:
        """Corrected count of each language's n-grams per text."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        hashes, owner = grams(texts)
        if len(hashes):
            slots = list(_slots(hashes))
            for word in range(len(self.masks)):
                found = np.bitwise_and.reduce([self.masks[word][s] for s in slots])
                for i in range(word * 64, min(word * 64 + 64, len(self.languages))):
                    bit = (found >> np.uint64(i % 64)) & np.uint64(1)
                    hits[:, i] = np.bincount(owner, bit, len(texts))
            total = np.bincount(owner, minlength=len(texts)).astype(float)
        return np.maximum(0, (hits - total[:, None] * self.false_rate) / (1 - self.false_rate))


def fit_languages(
    labelled: DataFrame, docs_per_language: int = 2000, grams_per_language: int = 20_000, lead: float = 0.5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageFilter:
    """Learn the filter from labelled texts.

    About ``docs_per_language`` rows of each language are read, chosen by a
    hash of their id.  An n-gram belongs to every language in which its share
    of all n-grams is at least ``lead`` times its largest share in any, and a
    language keeps its ``grams_per_language`` most frequent ones, so the
    filter's size does not depend on the corpus.  Rows without text or
    language are left out; without any labelled row no language is known.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = {x.lang: x["count"] for x in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter.build([], np.empty(0, np.uint64), np.empty(0, np.int64))
    share = F.create_map(*[F.lit(y) for x in languages for y in (x, min(1.0, docs_per_language / sizes[x]))])
    draw = F.pmod(F.xxhash64(F.lit("fit"), F.col("id")), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                hashes, owner = grams(part["text"].to_pylist())
                codes = np.array([languages.index(x) for x in part["lang"].to_pylist()])
                for code in np.unique(codes):
                    found, n = np.unique(hashes[codes[owner] == code], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": np.full(len(n), code), "gram": found.view(np.int64), "n": n})

    seen = sample.mapInArrow(count, "lang long, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    seen = seen.where("n > 1").persist()
    totals = {x.lang: x.n for x in seen.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        seen.unpersist()
        return LanguageFilter.build(languages, np.empty(0, np.uint64), np.empty(0, np.int64))
    rate = F.col("n") / F.create_map(*[F.lit(y) for x in totals.items() for y in x])[F.col("lang")]
    per_gram = seen.groupBy("gram").agg(F.collect_list(F.struct("lang", "n", rate.alias("rate"))).alias("in"))
    leading = per_gram.select("gram", F.array_max("in.rate").alias("top"), F.explode("in").alias("x")).where(F.col("x.rate") >= lead * F.col("top"))
    hashes, owners = [], []
    for code in totals:
        best = leading.where(F.col("x.lang") == code).orderBy(F.desc("x.n"), "gram").limit(grams_per_language).select("gram").toArrow()
        hashes.append(best["gram"].to_numpy().view(np.uint64))
        owners.append(np.full(len(best), code))
    seen.unpersist()
    return LanguageFilter.build(languages, np.concatenate(hashes), np.concatenate(owners))


def classify(model: LanguageFilter, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of every whole text, read in stretches.

    The score is the winner's part of the sum of all corrected counts.  A text
    that is null or has no letter is ``und`` with score 0.  A text with letters
    but no known n-gram gets the first language by name, with score 0, and so
    do ties.
    """
    texts = [x or "" for x in texts]
    known = np.array([any(map(str.isalpha, x)) for x in texts], bool) & bool(model.languages)
    counts = np.zeros((len(texts), len(model.languages)))
    pending: list[tuple[int, str]] = []
    size = 0
    stretches = [(i, x[at : at + STRETCH]) for i, x in enumerate(texts) for at in range(0, len(x), STRETCH)]
    for k, (i, x) in enumerate(stretches, 1):
        pending.append((i, x))
        size += len(x)
        if size >= STRETCH or k == len(stretches):
            np.add.at(counts, [i for i, _ in pending], model.counts([x for _, x in pending]))
            pending, size = [], 0
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    total = counts.sum(axis=1)
    score = np.where(known & (total > 0), counts.max(axis=1) / np.where(total > 0, total, 1), 0.0)
    return [model.languages[b] if k else UNDETERMINED for b, k in zip(counts.argmax(axis=1), known)], score


def predict_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (see
    :func:`classify`)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                names, score = classify(shared.value, part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(names, pa.string()), pa.array(score, pa.float64())], [id_col, "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageFilter, min_score: float = 0.0, text_col: str = "text") -> DataFrame:
    """The rows whose text is in a language of the model, all columns kept.

    Texts without letters go, and texts that score less than ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        kept = []
        for at in range(0, len(texts), BATCH):
            names, score = classify(shared.value, texts.slice(at, BATCH).to_pylist())
            kept.append((np.array(names) != UNDETERMINED) & (score >= min_score))
        return pa.array(np.concatenate(kept) if kept else [], pa.bool_())

    return docs.where(known(F.col(text_col)))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
