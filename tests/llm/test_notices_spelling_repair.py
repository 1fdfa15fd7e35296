"""Licence notices, spelling variants and conversation repair against
brute-force versions.  All texts and turns are made up for the tests; many are
damaged on purpose."""

import functools
import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import conversation_repair, license_notices, spelling_variants
from txnrisk.llm.license_notices import Notice

# ---------------------------------------------------------------- licence notices

TEXTS = [
    "Released under the MIT License.",
    "UNDER  the\nMIT-licence! under the mit license; under the mit license",
    "Apache License, Version 2.0 or Apache Licence Version 1.0",
    "cc by nc, CC-BY-NC 4.0, cc by nd",
    "é under the mit license",
    "under the mpl license, under the mit licensee",
    None,
    "",
    " .,! ",
    "word " * 200_000 + "undr the mit license",
]


def errors_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_notices_are_found_with_errors(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {x.doc_id: x for x in license_notices.find_notices(table).collect()}
    places = {i: [(p.label, p.errors, p.first_word, p.last_word) for p in x.notices] for i, x in found.items()}
    assert places[0] == [("mit", 0, 1, 4)]
    assert places[1] == [("mit", 1, 0, 3), ("mit", 0, 4, 7), ("mit", 0, 8, 11)]
    assert places[2] == [("apache-2", 0, 0, 3)]
    assert places[3] == [("cc-by-nc", 0, 0, 2), ("cc-by-nc", 0, 3, 5)]
    assert places[4] == [("mit", 0, 1, 4)] and places[5] == [("mit", 1, 4, 7)]
    assert places[6] == places[7] == places[8] == [] and found[8].n_words == 0
    assert places[9] == [("mit", 1, 200_000, 200_003)] and found[9].n_words == 200_004
    span = found[4].notices[0]
    assert TEXTS[4].encode()[span.start_byte : span.end_byte] == b"under the mit license"
    assert license_notices.find_notices(table.limit(0)).count() == 0


def test_seeds_miss_no_match():
    """Every word at which the phrase starts with few enough errors is covered."""
    phrase, limit, draw = "ab cab ba", 2, random.Random(5)
    finder = license_notices.NoticeFinder([Notice("x", phrase, limit)])
    for _ in range(400):
        words = " " + " ".join("".join(draw.choices("abc", k=draw.randint(1, 3))) for _ in range(12)) + " "
        starts, ends = ([m.start() + d for m in re.finditer(" ", words)] for d in (1, 0))
        best = {s: min((errors_between(words[s:e], phrase) for e in ends if e > s), default=99) for s in starts}
        hits = {s: e for s, e in best.items() if e <= limit}
        found = {x.start: x.errors for x in finder.places(words.encode())}
        assert all(hits[s] == e for s, e in found.items())
        assert {s for s, e in hits.items() if e == 0} <= set(found)
        assert bool(found) == bool(hits)


def test_document_licenses(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {x.doc_id: x for x in license_notices.document_licenses(spark, str(tmp_path)).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels, rows[1].score) == (2, 4, 8, "mit", 1)
    assert (rows[9].n_base, rows[9].first_word, rows[9].base_labels, rows[9].labels) == (0, None, "", "mit") and 0 < rows[9].score < 1
    assert (rows[6].n_words, rows[6].labels, rows[6].score) == (0, "", 0)


# ---------------------------------------------------------------- spelling variants


def near(a: str, b: str) -> bool:
    return abs(len(a) - len(b)) < 2 and errors_between(a, b) == 1


def expected_groups(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        close = sorted((x for x in counts if near(word, x)), key=lambda x: (-counts[x], x))
        form = close[0] if close and counts[close[0]] >= 5 * n else None
        out[word] = (form, n, len(close), counts.get(form))
    return out


@pytest.mark.parametrize("filter_words", [20_000_000, 50])
def test_near_words_against_all_pairs(spark, filter_words):
    draw = random.Random(1)
    counts = {"".join(draw.choices("abcÿ", k=draw.randint(1, 6))): draw.randint(1, 400) for _ in range(400)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = [(x.word, x.near) for x in spelling_variants.near_words(table, filter_words).collect()]
    assert sorted(pairs) == sorted((a, b) for a in counts for b in counts if near(a, b))


def test_groups_lead_to_the_last_form(spark):
    counts = {"letter": 5000, "lettar": 900, "lettaar": 100, "lettxaar": 20, "lettxxaar": 4, "banana": 7, "bananas": 30, "z" * 500: 9, "z" * 499: 50}
    rows = spelling_variants.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {x.word: (x.form, x.n, x.n_near, x.form_n) for x in rows} == expected_groups(counts)
    assert {x.word: x.root for x in rows if x.word[0] == "l"} == dict.fromkeys([x for x in counts if x[0] == "l"], "letter")
    assert {x.root for x in rows if x.word[0] == "b"} == {"banana", "bananas"}
    none = spelling_variants.group_spellings(spark.createDataFrame([], "word string, n long"))
    assert none.count() == 0


def test_words_of_whole_texts(spark):
    texts = ["Éclair éclair ÉCLAIR letters LETTERS" * 3, None, "", "letters " * 50_000, "short 123456 letters_letters"]
    table = spark.createDataFrame([(x, 1) for x in texts], "text string, n int")
    expected = Counter(re.findall("[a-zÀ-ÿ]{6,}", " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), x or "") for x in texts)))
    for held in (300_000, 1):
        found = spelling_variants.count_words(table, min_count=2, held=held).collect()
        assert {x.word: x.n for x in found} == {k: n for k, n in expected.items() if n >= 2}


# ---------------------------------------------------------------- conversation repair


def best_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and repaired lines by trying everything."""
    seen, rows = set(), []
    for role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))

    def legal(state: str, initial: str) -> bool:
        return (state, initial) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    @functools.cache
    def rest(at: int, state: str, inserted: int) -> tuple:
        found = [(0, "", ())] if at == len(rows) and state in ("", "a") else []
        options = [("I", "user", "", 2, at, inserted + 1), ("I", "assistant", "", 2, at, inserted + 1)] if inserted < 2 else []
        if at < len(rows):
            role, text, fault = rows[at]
            cost, edits, lines = rest(at + 1, state, 0)
            found.append((cost + 3, "D" + edits, lines))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options += [("K", role, text, extra, at + 1, 0)] + [("R", x, text, 2 + extra, at + 1, 0) for x in ("user", "assistant")]
        for letter, role, text, price, to, count in options:
            if legal(state, role[:1]):
                cost, edits, lines = rest(to, role[0], count)
                found.append((cost + price, letter + edits, (f"{role}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    cost, edits, lines = rest(0, "", 0)
    return cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversations() -> dict[int | None, list[tuple[str, str]]]:
    draw, out = random.Random(7), {}
    for i in range(60):
        texts = ["Hello.", "Is it?", "cut off", " ", "", "Yes! ", "no"]
        out[i] = [(draw.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), draw.choice(texts) + str(k) * draw.randint(0, 1) + ".") for k in range(draw.randint(1, 9))]
        out[i] = [(role, text if draw.random() < 0.6 else draw.choice(texts)) for role, text in out[i]]
    out[60] = [("user", "the same.")] * 40 + [("assistant", "end.")]
    out[61] = list(itertools.chain(*((("user", f"{i}?"), ("assistant", f"{i}.")) for i in range(40))))
    out[None] = [("assistant", "first."), ("user", "second.")]
    return out


@pytest.mark.parametrize("chunk_turns", [100_000, 3, 1])
def test_repairs_are_the_cheapest(spark, chunk_turns):
    rows = [(i, k, role, text) for i, turns in conversations().items() for k, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repaired = conversation_repair.repair_conversations(table, chunk_turns=chunk_turns)
    found = {x.conv_id: x for x in conversation_repair.repair_report(repaired).collect()}
    for i, turns in conversations().items():
        assert (found[i].cost, found[i].audit, found[i].repaired_sha256) == best_repair(turns), i
    assert (found[60].duplicate, found[60].illegal, found[60].cost) == (39, 39, 39 * 3)


def test_turns_without_number_role_or_text(spark):
    rows = [(1, None, "user", "a."), (1, 0, "assistant", "b."), (2, 1, None, None), (2, 1, None, None), (3, 5, "user", "x."), (3, 5, "user", "x.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("chunk", F.lit("clash"))
    found = {x.conv_id: x for x in conversation_repair.repair_report(conversation_repair.repair_conversations(table)).collect()}
    assert [(found[i].audit, found[i].blank, found[i].duplicate) for i in (1, 2, 3)] == [("KK", 0, 0), ("DD", 2, 0), ("KDI", 0, 1)]
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0
