"""Find short licence notices, also with a few typing errors.

Texts are compared by their words in lower case, one space apart.  A notice
that occurs with at most k errors, cut into k + 1 parts, has one part without
any error (the pigeonhole principle).  So plain substring search for the parts
finds every place worth a look, and only there fuzzy matching counts errors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import read_table

# Bytes that are no part of a word become spaces; A-Z become a-z.  All bytes of
# letters outside ASCII belong to words.
_WORDS = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x > 127 else 32 for x in range(256))


@dataclass(frozen=True)
class Notice:
    """A notice: its label, its words in lower case, how many errors (bytes
    inserted, deleted or replaced) it may have, and the words that have to
    stand exactly, as they tell it from other licences' notices."""

    label: str
    phrase: str
    errors: int = 0
    exact: tuple[str, ...] = ()


NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache-2", "apache license version 2", 3, ("2",)),
    Notice("apache-2", "apache license 2", 2, ("2",)),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 4),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 4),
    Notice("gpl-2", "gnu general public license version 2", 3, ("gnu", "2")),
    Notice("gpl-3", "gnu general public license version 3", 3, ("gnu", "3")),
    Notice("lgpl-3", "gnu lesser general public license version 3", 3, ("gnu", "3")),
    Notice("agpl-3", "gnu affero general public license version 3", 3, ("gnu", "3")),
    Notice("mpl-2", "mozilla public license version 2", 3, ("2",)),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
)


@dataclass(frozen=True)
class Place:
    """Where a notice stands in a text of words one space apart."""

    notice: Notice
    start: int
    end: int
    errors: int


class NoticeFinder:
    """Finds all places of some notices in texts."""

    def __init__(self, notices: Sequence[Notice]):
        self.searches = []
        for notice in notices:
            phrase = notice.phrase.encode()
            bounds = [len(phrase) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
            seeds = [(a, phrase[a:b]) for a, b in zip(bounds, bounds[1:])]
            fuzzy = regex.compile(b"(?b)(?:%s){e<=%d}(?= )" % (regex.escape(phrase), notice.errors))
            self.searches.append((notice, phrase, seeds, fuzzy, {x.encode() for x in notice.exact}))

    def places(self, words: bytes) -> list[Place]:
        """All places of all notices in words that have a space before, between
        and after them.

        Every exact occurrence counts.  One with errors counts if no better
        one of the same notice overlaps it (fewer errors, then further left).
        """
        out = []
        for notice, phrase, seeds, fuzzy, exact in self.searches:
            found, seen = [], -1
            for start in self._starts(words, seeds, notice.errors):
                if start == seen:
                    continue
                seen = start
                if words.startswith(phrase + b" ", start):
                    found.append(Place(notice, start, start + len(phrase), 0))
                elif notice.errors:
                    match = fuzzy.match(words, start, start + len(phrase) + notice.errors + 1)
                    if match and exact <= set(match[0].split(b" ")):
                        found.append(Place(notice, start, match.end(), sum(match.fuzzy_counts)))
            out += _best(found)
        return out

    @staticmethod
    def _starts(words: bytes, seeds: list[tuple[int, bytes]], errors: int) -> list[int]:
        """Starts of words where an occurrence may begin, ascending."""
        starts = []
        for offset, seed in seeds:
            at = words.find(seed)
            while at >= 0:
                low, high = max(0, at - offset - errors - 1), at - offset + errors
                space = words.find(b" ", low, high) if high > 0 else -1
                while space >= 0:
                    starts.append(space + 1)
                    space = words.find(b" ", space + 1, high)
                at = words.find(seed, at + 1)
        return sorted(starts)


def _best(found: list[Place]) -> list[Place]:
    """All exact places and those others that no better one overlaps."""
    kept: list[Place] = []
    group: list[Place] = []
    reach = -1
    for place in [*found, None]:
        if place is None or place.start > reach:  # nothing before overlaps it
            chosen: list[Place] = []
            for x in sorted(group, key=lambda x: (x.errors, x.start)):
                if not x.errors or all(x.end < y.start or y.end < x.start for y in chosen):
                    chosen.append(x)
            kept += chosen
            group = []
        if place:
            group.append(place)
            reach = max(reach, place.end)
    return kept


PLACES = "array<struct<label:string,phrase:string,errors:int,first_word:long,last_word:long,start_byte:long,end_byte:long>>"


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words`` and ``notices``, the
    places of all notices in its whole text.

    A place has its label, the notice's phrase, the number of errors, the
    numbers of its first and last word, and its first byte and the byte after
    its last in the text's UTF-8 form.  A null text is empty; a text without a
    notice has no places.  Every row is judged by itself, repeated ones too,
    and without any shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            counts, places = [], []
            for text in batch["text"].cast(pa.binary()):
                plain = text.as_py().translate(_WORDS)
                words = b" " + re.sub(b"  +", b" ", plain).strip(b" ") + b" "
                counts.append(words.count(b" ") - 1 if len(words) > 2 else 0)
                places.append(_described(finder.places(words), words, plain))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(places, _PLACES)], [id_col, "n_words", "notices"])

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return columns.mapInArrow(run, f"`{id_col}` {id_type}, n_words long, notices {PLACES}")


_PLACES = pa.list_(
    pa.struct(
        [("label", pa.string()), ("phrase", pa.string()), ("errors", pa.int32())]
        + [(x, pa.int64()) for x in ("first_word", "last_word", "start_byte", "end_byte")]
    )
)


def _described(places: list[Place], words: bytes, plain: bytes) -> list[dict]:
    """Places with the numbers of their words and their bytes in the text."""
    if not places:
        return []
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    inside = np.concatenate([[0], (np.frombuffer(plain, np.uint8) != 32).astype(np.int8), [0]])
    edges = np.flatnonzero(np.diff(inside))  # start and end of every word in the text
    out = []
    for x in places:
        first, last = int(np.searchsorted(spaces, x.start)) - 1, int(np.searchsorted(spaces, x.end)) - 1
        span = {"first_word": first, "last_word": last, "start_byte": int(edges[2 * first]), "end_byte": int(edges[2 * last + 1])}
        out.append({"label": x.notice.label, "phrase": x.notice.phrase, "errors": x.errors, **span})
    return out


# Notices whose places are counted when they stand word for word.
PLAIN_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names, and where the plain notices
    stand.  ``score`` is the share of its letters that the best match has
    right, 0 without a match."""
    found = find_notices(read_table(spark, sf_dir, "documents"))
    plain = F.filter("notices", lambda x: (x["errors"] == 0) & x["phrase"].isin(*PLAIN_PHRASES))
    starts = F.transform("plain", lambda x: x["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    right = F.transform("notices", lambda x: 1 - x["errors"] / F.length(x["phrase"]))
    return found.withColumn("plain", plain).select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("plain").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
        "notices",
    )
