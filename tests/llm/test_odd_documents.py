"""Documents without ids, repeated vectors and clashing names, and chunks that
earlier documents have apart.  All rows are made up for the tests."""

import os
import random
import sys
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_llm_operations import words

from txnrisk.llm import chunk_dedup, collision_search, metric_tree, mixing, ngram_join, suffix_dedup, token_files, vector_search
from txnrisk.llm.encoding import tokenizer_path
from txnrisk.llm.tables import saved
from txnrisk.session import shared_dir


@pytest.fixture(scope="module")
def unnamed(spark):
    text = words(80, 3)
    return spark.createDataFrame([(None, text), (None, "other"), (4, text), (5, words(80, 4))], "doc_id long, text string")


def test_documents_without_id(spark, unnamed, tmp_path):
    joined = {(x.doc_id, x.component_id) for x in ngram_join.join_ngrams(unnamed).collect()}
    assert joined == {(None, None), (4, None), (5, 5)}
    for found in (suffix_dedup.drop_repeated_strings(unnamed), chunk_dedup.drop_repeated_chunks(unnamed)):
        assert {(x.doc_id, bool(x.removed)) for x in found.collect()} == {(None, False), (4, True), (5, False)}
    token_files.write_token_files(unnamed, str(tmp_path / "a"), tokenizer_path("byte_bpe_50k.json"), 0)
    read = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [x.doc_id for x in read] == [None, None, 4, 5]


def test_lower_similarity_limits(unnamed):
    assert {x.doc_id: x.component_id for x in ngram_join.join_ngrams(unnamed, 5, 60).collect()}[5] == 5


def test_repeated_vectors_count_once(spark):
    v = np.random.default_rng(1).integers(-9, 9, (60, 8)).astype(float)
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    found = metric_tree.nearest_by_tree(spark.createDataFrame([*rows, *rows, *rows], "id long, v array<double>"), F.col("id") % 20 == 0, 20).collect()
    for q in (0, 20, 40):
        own = [x.vec_id for x in sorted(found, key=lambda x: x["rank"]) if x.query_id == q]
        assert own == [i for i in np.lexsort((np.arange(60), -(v @ v[q]))) if i != q][:20]


def test_mix_of_a_table_with_clashing_names(spark):
    names = ["rate", "offset", "band", "slice", "_rate", "_offset", "place", "in_band"]
    table = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(3).alias("n"), *[F.lit(1).alias(x) for x in names])
    assert mixing.mix_sources(table, "n").agg(F.sum("copies")).first()[0] == 50


def test_chunks_have_to_stand_together_in_an_earlier_document(spark):
    draw = random.Random(2)
    a, b = (["".join(draw.choices("abcdefghij ", k=60)) for _ in range(12)] for _ in range(2))
    woven = "".join(x + y for x, y in zip(a, b))
    table = spark.createDataFrame([(1, "".join(a)), (2, "".join(b)), (3, woven), (4, "new " + "".join(a))], "doc_id long, text string")
    found = {x.doc_id: x for x in chunk_dedup.drop_repeated_chunks(table).collect()}
    assert not found[3].removed and len(found[4].kept_text) < 100


@pytest.mark.parametrize("index,kind", [(metric_tree.MetricTree, "long"), (collision_search.CollisionIndex, "double")])
def test_vector_search_over_several_blocks(spark, index, kind):
    values = np.random.default_rng(3).integers(-4, 5, (900, 6)).astype(float)
    values[100:160] = values[0]  # repeated vectors: ties go to the smaller id
    table = spark.createDataFrame(list(enumerate(values.tolist())), "id long, v array<double>")
    find = lambda rows: vector_search.search_blocks(rows, F.col("id") % 20 == 0, 20, lambda v: index(v).search, kind, block=300, query_block=16)
    found: dict[int, list] = {}
    for r in find(table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 900, 20))
    right = 0
    for q, rows in found.items():
        scores = values @ values[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert all(scores[i] == score for i, score in rows) and len({i for i, _ in rows}) == 20
        right += len(set(best) & {i for i, _ in rows})
        assert kind == "double" or [i for i, _ in rows] == best
    assert right >= 0.9 * 20 * len(found)
    assert find(table.where("id < 0")).count() == 0 and find(table.where("id = 0")).count() == 0


def test_saved_tables_leave_no_shuffle_files(spark):
    def shuffled():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {x for x in found.mkString("\n").splitlines() if "/shuffle_" in x}

    before = shuffled()
    numbers = saved(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(20):  # Spark removes them in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert numbers.count() == 1000


def test_near_copies_leave_only_what_their_result_reads(spark):
    docs = spark.createDataFrame([(i, words(60, i // 2) + " end" * (i % 2)) for i in range(20)], "doc_id long, text string")
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "txnrisk")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    found = ngram_join.join_ngrams(docs)
    left = {x.rsplit("-", 1)[0] for x in set(os.listdir(folder)) - before}
    assert left == {"ngram-classes", "ngram-cells", "components"}
    assert {x.doc_id: x.component_id for x in found.collect()} == {i: i // 2 * 2 for i in range(20)}
