"""Group words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Every word asks a Bloom filter of the vocabulary whether its edits
are words.  Nearly all of them are not, so only few edits are shuffled to meet
the vocabulary itself, which sorts out the filter's false positives.

Words are runs of the letters a-z and U+00C0 to U+00FF, one byte each in
Latin-1, so the edits of many words are made and hashed at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.passages import BYTE_VALUES, mixed
from txnrisk.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"

# A filter is a list of blocks of 64 bits; a word sets BITS bits of one block.
BITS, WORDS_A_BLOCK = 5, 5
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5, text_col: str = "text", held: int = 300_000) -> DataFrame:
    """(word, n) for the words of whole texts, A-Z in lower case, that have at
    least ``min_letters`` letters and occur ``min_count`` times or more.  A
    null text has no words.  A task adds up ``held`` words at a time before
    they are shuffled."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                # Lower-casing bytes changes the letters A-Z alone.
                counts.update(run_of_letters.findall(text.as_py().lower().decode()))
                if len(counts) > held:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    counted = texts.mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _matrices(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers of the words, their letters) for the words of each length."""
    lengths = np.array([len(x) for x in words])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        data = "".join([words[i] for i in own]).encode("latin-1")
        yield own, np.frombuffer(data, np.uint8).reshape(len(own), length)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _FACTOR, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that words set in their block."""
    spread, out = mixed(hashes), np.zeros(len(hashes), np.uint64)
    for i in range(BITS):
        out |= np.uint64(1) << ((spread >> np.uint64(6 * i)) & np.uint64(63))
    return out


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each word, of ``blocks`` blocks."""
    return (((hashes * np.uint64(_INVERSE)) >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


class WordFilter:
    """Blocked Bloom filters of a vocabulary, one for each length of word."""

    def __init__(self, shards: dict[int, np.ndarray]):
        self.shards = shards

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Which of some words of one length may be in the vocabulary."""
        if length not in self.shards:
            return np.zeros(len(hashes), bool)
        blocks, bits = self.shards[length], _bits(hashes)
        return blocks[_block(hashes, len(blocks))] & bits == bits


def build_filter(words: DataFrame, sizes: dict[int, int]) -> WordFilter:
    """A filter of a table's words; ``sizes`` has their number by length.

    Every task makes the blocks of its own words, and blocks with the same
    number are joined before they reach the driver, which receives the filter
    itself and nothing else.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _matrices(batch["word"].to_pylist()):
                length = letters.shape[1]
                hashes = (BYTE_VALUES[letters] * _powers(length)).sum(axis=1, dtype=np.uint64)
                block = _block(hashes, -(-sizes[length] // WORDS_A_BLOCK)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"length": np.full(len(block), length), "block": block, "bits": _bits(hashes).view(np.int64)})

    filled = words.select("word").mapInArrow(fill, "length long, block long, bits long")
    shards = {n: np.zeros(-(-size // WORDS_A_BLOCK), np.uint64) for n, size in sizes.items()}
    table = filled.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table[x].to_numpy() for x in ("length", "block", "bits"))
    for n, shard in shards.items():
        shard[block[length == n]] = bits[length == n].view(np.uint64)
    return WordFilter(shards)


def edits(letters: np.ndarray, alphabet: np.ndarray, held: WordFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers of words, their edits) that the filter may hold, for words of
    one length.

    The edits are every deletion, and every replacement by a letter that comes
    later in the alphabet: of two near words, one has the other among them.
    """
    count, length = letters.shape
    values, powers = BYTE_VALUES[letters], _powers(length)
    terms = values * powers
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros(count, np.uint64)
    for at in range(length):
        after = total - before - terms[:, at]
        if length > 1:
            own = np.flatnonzero(held.may_hold(length - 1, before + after * np.uint64(_INVERSE)))
            if at:  # deleting either of two equal neighbours gives the same word
                own = own[letters[own, at] != letters[own, at - 1]]
            yield own, np.delete(letters[own], at, axis=1)
        word, new = np.nonzero(alphabet[None, :] > letters[:, at, None])
        hashes = (total - terms[:, at])[word] + BYTE_VALUES[alphabet[new]] * powers[at]
        found = held.may_hold(length, hashes)
        changed = letters[word[found]]
        changed[:, at] = alphabet[new[found]]
        yield word[found], changed
        before += terms[:, at]


def near_words(vocabulary: DataFrame, filter_words: int = 20_000_000, at_once: int = 2000) -> DataFrame:
    """(word, near, near_n): every two near words of ``vocabulary`` (word, n),
    in both directions.

    A filter takes 13 bits a word.  It is sent to all tasks, so it holds at
    most about ``filter_words`` words: a larger vocabulary is dealt by hash to
    several filters, which are asked one after the other.
    """
    spark = vocabulary.sparkSession
    sizes = {x.length: x.n for x in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    codes = F.explode(F.array_distinct(F.split("word", "")))
    alphabet = sorted(ord(x[0]) for x in vocabulary.select(codes.alias("letter")).where("letter <> ''").distinct().collect())
    letters_of_all = np.array(alphabet, np.uint8)
    parts = max(1, -(-sum(sizes.values()) // filter_words))
    pairs = None
    for part in range(parts):
        own = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        # Words are dealt evenly, so a part has its share of every length.
        held = spark.sparkContext.broadcast(build_filter(own, {n: -(-size // parts) for n, size in sizes.items()}))

        def probe(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, at_once):
                    rows = batch.slice(at, at_once)
                    for number, letters in _matrices(rows["word"].to_pylist()):
                        for which, made in edits(letters, letters_of_all, held.value):
                            if len(which):
                                found = [x.tobytes().decode("latin-1") for x in made]
                                few = rows.take(pa.array(number[which]))
                                yield pa.RecordBatch.from_arrays([few["word"], few["n"], pa.array(found, pa.string())], ["word", "n", "near"])

        made = vocabulary.mapInArrow(probe, "word string, n long, near string")
        found = made.join(own.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        pairs = found if pairs is None else pairs.unionByName(found)
    there = pairs.select("word", "near", "near_n")
    return there.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_spellings(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word of ``vocabulary`` (word, n; a word once) with its usual
    spelling.

    ``form`` is the most frequent near word (of equal ones, the first in
    code-point order) if it is at least ``ratio`` times as frequent as the word,
    else null; ``root`` is where the forms lead in the end, the word itself
    without a form.  ``n_near`` counts the near words and ``form_n`` is the
    form's count.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in circles")
    vocabulary = saved(vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    words = saved(words, "spellings")
    # Each round doubles the steps that a root is away.  Counts grow with every
    # step, so there are few steps.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
