"""Training-data operations against brute-force versions on small rows.

All texts and vectors are made up for the tests; some are odd on purpose.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import chunk_dedup, collision_search, language_id, metric_tree, mixing, ngram_join, packing, suffix_dedup, token_counts, token_files
from txnrisk.llm.encoding import TextEncoder, tokenizer_path
from txnrisk.llm.suffix_groups import sorted_suffixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, page string, copies_ int"
WORDS = [a + b for a in ("ka", "mo", "ri", "tu", "shé") for b in ("lan", "dor", "vit", "s", "nem")]


def words(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def corpus():
    base, shared = words(120, 1), words(60, 2)
    texts = [base, base, base.replace("kalan", "KALAN"), base + " end", words(90, 3) + " " + shared, shared + "\n" + words(40, 4), shared]
    texts += [None, "", "   ", "one", "One", "two words", "x" * 30_000, "12 34 %%", words(9000, 5), words(9000, 5) + " more"]
    texts += [words(40, 10 + i) for i in range(8)]
    sources = ["a", "b", None, "c"]
    return [(i * 3, x, "en" if i % 5 else None, sources[i % 4], len(x or ""), "p", 1) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_equals_the_library():
    texts = [x[1] or "" for x in corpus()] + ["a  b", " a b ", "it's 5'5 x²5.", "foo.\nBar \n baz", "x.\n\nY", "a \x1cb \xa0 c", "<|endoftext|> x"]
    texts += ["ANKARA BELEDİYESİ.", "x \u0958, \u09dc! \u09df?"]  # letters that normalizing turns into a letter and a mark
    texts += ["it's. 'S x's, DON'T", "a.) b.; (c) d\n\n e\n f \ng", "\u0301a e\u0301. \u0130 \u00d7 \u00df? A\u030a", " lead trail ", "\n", "x\n", "..\n..", "12.5, 3 4\t5"]
    draw = random.Random(9)
    texts += ["".join(draw.choices("aBé .,'\n\t-1ß\u0301\u00a0", k=40)) for _ in range(2000)]
    for name, held in (("word_bpe_49k.json", 300_000), ("byte_bpe_50k.json", 300_000), ("byte_bpe_50k.json", 3)):
        encoder = TextEncoder(tokenizer_path(name), held)
        plain = [encoder.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
        assert [x.tolist() for x in encoder.encode_batch(texts)] == plain
        assert [x.tolist() for x in encoder.encode_batch(texts)] == plain  # now from memory


def test_languages_on_held_out_texts(spark, empty):
    def text(lang, i):
        parts = {"xx": ("ka", "lo", "mi", "ra"), "yy": ("sch", "ung", "ein", "er")}[lang]
        r = random.Random(i)
        return " ".join("".join(r.choices(parts, k=3)) for _ in range(30))

    rows = [(i, text("xx" if i % 2 else "yy", i), "xx" if i % 2 else "yy") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 100"))
    found = language_id.predict_languages(table.where("doc_id >= 100"), model)
    assert all(x.lang_pred == ("xx" if x.doc_id % 2 else "yy") and 0 <= x.score <= 1 for x in found.collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "kalo " * 500_000)], "doc_id long, text string")
    assert {x.doc_id: x.lang_pred for x in language_id.predict_languages(odd, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "xx"}
    short = odd.union(spark.createDataFrame([(5, "z"), (6, "qqqqqq")], odd.schema))
    assert {x.doc_id for x in language_id.keep_known_languages(short, model).collect()} == {4, 5, 6}
    nothing = language_id.fit_languages(empty)
    assert {x.lang_pred for x in language_id.predict_languages(odd, nothing).collect()} == {"und"}


def test_section_tokens_add_up(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    found = token_counts.count_section_tokens(docs, path).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    encoder = TextEncoder(path)
    assert {x.doc_id: x.n for x in found} == {x[0]: len(encoder.encode_batch([x[1] or ""])[0]) for x in corpus()}
    assert token_counts.count_section_tokens(empty, path).count() == 0


def test_rules_for_tokens_across_boundaries():
    ends, bounds = np.array([2, 5, 8]), np.array([0, 4, 8])
    expected = {"first": [2, 1], "last": [1, 2], "most": [2, 1], "shared": [1 + 2 / 3, 1 + 1 / 3]}
    for rule, counts in expected.items():
        assert token_counts.attribute_tokens(ends, bounds, rule).tolist() == pytest.approx(counts)


def test_join_finds_all_links(docs, empty):
    for size, percent in ((3, 90), (5, 80)):
        sets = {}
        for i, text, *_ in corpus():
            found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
            sets[i] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
        group = {i: i for i in sets}
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {i: new if g == old else g for i, g in group.items()}
        found = ngram_join.join_ngrams(docs, size, percent).collect()
        assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.join_ngrams(empty).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 2, max_tokens=512, max_segments=4, max_loss=400).collect()
    encoder = TextEncoder(path)
    for i, text, *_ in corpus():
        own = sorted((x for x in rows if x.doc_id == i), key=lambda x: x.start)
        ids = np.append(encoder.encode_batch([text or ""])[0].astype("<u4"), np.uint32(2)).astype("<u4")
        assert b"".join(bytes(x.ids) for x in own) == ids.tobytes()
    for sequence in {x.sequence_id for x in rows}:
        own = sorted((x for x in rows if x.sequence_id == sequence), key=lambda x: x.offset)
        assert [x.offset for x in own] == [sum(y.length for y in own[:k]) for k in range(len(own))]
        assert sum(x.length for x in own) <= 512 and len(own) <= 4 and sum(x.loss_tokens for x in own) <= 400
    assert packing.pack_documents(empty, path, 2).count() == 0


def test_short_documents_fill_their_sequences(spark):
    rows = [(i, " ".join(WORDS[i % 5 : i % 5 + 3])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(table, tokenizer_path("word_bpe_49k.json"), 2, max_tokens=1024).collect()
    assert sum(x.length for x in pieces) > 0.95 * 1024 * (len({x.sequence_id for x in pieces}) - 1)


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "a"), path, 0, shards=4)
    found = {x.doc_id: (x.start, bytes(x.ids)) for x in token_files.read_token_files(spark, str(tmp_path / "a")).collect()}
    encoder, start = TextEncoder(path), 0
    for i, text, *_ in corpus():
        ids = np.append(encoder.encode_batch([text or ""])[0], 0).astype("<u4")
        assert found[i] == (start, ids.tobytes())
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "b"), path, 0)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_suffixes_in_order():
    draw = random.Random(3)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([1, 2, 4])) for _ in range(draw.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_in_order_of_their_first_symbols():
    draw = random.Random(5)
    text = [draw.randint(1, 2) for _ in range(3_000)]
    order, new = sorted_suffixes(np.array(text), 11)
    starts = [text[i : i + 11] for i in order]
    assert sorted(order) == list(range(3_000)) and starts == sorted(starts)
    assert new.tolist() == [True, *(a != b for a, b in zip(starts, starts[1:]))]


def test_repeated_strings_against_brute_force(docs, empty, monkeypatch):
    first, expected = {}, {}
    for i, text, *_ in corpus():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        expected[i] = bytes(x for x, y in zip(data, gone) if not y)
    found = suffix_dedup.drop_repeated_strings(docs).collect()
    assert {x.doc_id: bytes(x.kept) for x in found} == expected
    assert suffix_dedup.drop_repeated_strings(empty).count() == 0


def test_repeated_string_far_into_a_long_text(spark):
    letters = np.random.default_rng(4).integers(97, 123, (1 << 24) + 5000, dtype=np.uint8).tobytes().decode()
    passage, at = words(60, 6), (1 << 24) + 2000
    rows = [(1, passage), (2, letters[:at] + passage + letters[at:])]
    found = suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").select("removed").first()
    assert [(x.start, x.end) for x in found.removed] == [(at, at + len(passage.encode()))]


def test_repeated_chunks(docs, empty):
    found = {x.doc_id: x for x in chunk_dedup.drop_repeated_chunks(docs).collect()}
    assert not found[0].removed and found[3].kept_text == ""
    assert found[21].kept_text is None and found[24].kept_text == ""
    shared = words(60, 2)
    assert len(found[15].kept_text) < len(corpus()[5][1]) - len(shared) / 2
    assert all(not found[x[0]].removed for x in corpus()[-8:])
    assert chunk_dedup.drop_repeated_chunks(empty).count() == 0


def test_vector_searches(spark):
    draw = np.random.default_rng(2)
    v = draw.standard_normal((600, 16))
    v[100:160] = v[0]  # many equal vectors
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(600, None), (620, [None] * 16), (640, [float("nan")] * 16), (660, [0.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = metric_tree.usable_vectors(table, allow_zero=False)
    whole = np.floor(64 * v)
    exact = usable.select("id", F.transform("v", lambda x: F.floor(x * 64).cast("double")).alias("v"))
    found = metric_tree.nearest_by_tree(exact, F.col("id") % 20 == 0, 20).collect()
    close = collision_search.nearest_by_collisions(usable, F.col("id") % 20 == 0, 20).collect()
    hits = 0
    for q in range(0, 600, 20):
        for values, result in ((whole, found), (v, close)):
            scores = values @ values[q]
            best = [i for i in np.lexsort((np.arange(600), -np.round(scores, 9))) if i != q][:20]
            own = [x.vec_id for x in sorted((x for x in result if x.query_id == q), key=lambda x: x["rank"])]
            if values is whole:
                assert own == best
            else:
                hits += len(set(own) & set(best))
    assert hits >= 0.9 * 30 * 20


def test_mix_meets_targets(spark, empty):
    rows = [(i, "abc"[min(i % 7, 2)] if i % 11 else None, i % 50) for i in range(5000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), "size").collect()
    assert len(found) == 5000 and all(0 <= x.copies <= 3 for x in found)
    total = sum(x.size for x in found)
    targets = {x.source: (x.target, x.source_size) for x in found}
    assert sum(x for x, _ in targets.values()) == pytest.approx(total)
    assert all(target <= 3 * size + 1e-6 for target, size in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(x.copies * x.size for x in found if x.source == source) - target) <= 0.05 * target + 50
    assert mixing.mix_sources(empty, "n_chars").count() == 0


def test_digests_of_the_queries(spark, tmp_path):
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {x.doc_id: x for x in token_files.token_file_index(spark, str(tmp_path)).collect()}
    ids = np.append(TextEncoder(tokenizer_path("byte_bpe_50k.json")).encode_batch([corpus()[0][1]])[0], 0).astype("<u4")
    assert rows[0].ids_crc32 == zlib.crc32(ids.tobytes()) and rows[0].n_tokens == len(ids)
    kept = {x.doc_id: x.kept_sha256 for x in suffix_dedup.repeated_strings(spark, str(tmp_path)).collect()}
    assert kept[0] == hashlib.sha256(corpus()[0][1].encode()).hexdigest()


def test_points_tell_large_unrelated_sets_apart():
    """Only documents that may link send their text to a page, at any length."""
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (40, 45, 700, 5000, 5200, 6000, 20000)]
    changed = np.unique(np.concatenate([sets[3][400:], rng.integers(0, 1 << 63, 100, dtype=np.uint64)]))
    points = [ngram_join.point_of(x) for x in (*sets, changed)]
    sides = np.zeros(8, int)
    assert list(np.flatnonzero(ngram_join.with_near_points(ngram_join.aligned(points[3:]), sides[3:], 80))) == [0, 4]
    # Between two sides, a document on the same side does not count.
    sides[[4, 5]] = 1
    assert not ngram_join.with_near_points(ngram_join.aligned(points[3:]), sides[3:], 80).any()
    sides[7] = 1
    assert list(np.flatnonzero(ngram_join.with_near_points(ngram_join.aligned(points[3:]), sides[3:], 80))) == [0, 4]
