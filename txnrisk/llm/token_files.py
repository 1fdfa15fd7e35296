"""Token ids as flat binary files that training jobs can memory-map.

A data set is a folder.  Every shard has three files of little-endian numbers
without headers: ``tokens-N.bin`` (the ids, in the smallest unsigned type that
holds the vocabulary), ``offsets-N.bin`` (unsigned 64-bit: where each document
starts within the shard, and the shard's end) and ``documents-N.bin`` (signed
64-bit document ids).  ``shards`` is a small Parquet table with each shard's
counts and its base: the number of ids in all shards before it, by prefix sum.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.encoding import text_encoder, tokenizer_path
from txnrisk.llm.tables import given, numbered, read_table
from txnrisk.session import new_work_dir

BATCH = 500


def _located(spark: SparkSession, folder: str) -> str:
    """The folder with its file system, as Spark finds it: a path without a
    scheme lies in the cluster's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; local and mounted
    folders are read through a memory map."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + folder.removeprefix("file:").lstrip("/")
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", shards: int | None = None) -> None:
    """Encode every text, end it with ``end_id`` and write the files in
    ascending order of the integer ``id_col``.

    A null text is empty; rows without an id come first.  Rows with the same id stand next to each other.  A
    task writes under a name of its own and renames the finished files, so a
    task that runs again leaves the same shard.  An empty table gives a data
    set without shards.
    """
    spark = docs.sparkSession
    folder = _located(spark, folder)
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    system, path = _store(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _store(folder)
        encoder, shard, attempt = text_encoder(tokenizer_file), TaskContext.get().partitionId(), uuid.uuid4().hex
        dtype = encoder.dtype
        ids, lengths = [], []
        with system.open_output_stream(f"{path}/tokens-{shard}-{attempt}.part") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH):
                    part = batch.slice(at, BATCH)
                    found = encoder.encode_batch(part["text"].to_pylist())
                    end = np.array([end_id], dtype).tobytes()
                    out.write(b"".join(x for one in found for x in (one.tobytes(), end)))
                    lengths.append(np.array([len(one) + 1 for one in found], np.int64))
                    ids.append(part["id"].to_numpy().astype("<i8"))
        if not ids:
            system.delete_file(f"{path}/tokens-{shard}-{attempt}.part")
            return
        lengths = np.concatenate(lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
        for name, data in (("offsets", offsets), ("documents", np.concatenate(ids))):
            with system.open_output_stream(f"{path}/{name}-{shard}-{attempt}.part") as out:
                out.write(data.tobytes())
        for name in ("tokens", "offsets", "documents"):
            system.move(f"{path}/{name}-{shard}-{attempt}.part", f"{path}/{name}-{shard}.bin")
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "n_docs": [len(lengths)], "n_tokens": [int(offsets[-1])], "width": [dtype.itemsize]}
        )

    ordered = (
        docs.select(numbered(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange(count, "id")
        .sortWithinPartitions("id")
    )
    written = sorted(ordered.mapInArrow(write, "shard long, n_docs long, n_tokens long, width long").collect())
    bases = itertools.accumulate((x.n_tokens for x in written), initial=0)
    table = [(*x, base) for x, base in zip(written, bases)]
    schema = "shard long, n_docs long, n_tokens long, width long, base long"
    spark.createDataFrame(table, schema).coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: its id, the number of ids before it in the whole
    data set, and its ids as little-endian unsigned 32-bit integers."""
    folder = _located(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _store(folder)
        for batch in batches:
            for x in batch.to_pylist():
                tokens, offsets, docs = (
                    np.frombuffer(system.open_input_file(f"{path}/{name}-{x['shard']}.bin").read_buffer(), kind)
                    for name, kind in (("tokens", f"<u{x['width']}"), ("offsets", "<u8"), ("documents", "<i8"))
                )
                bounds = offsets.astype(np.int64)
                for at in range(0, len(docs), BATCH):
                    few = range(at, min(at + BATCH, len(docs)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[at : at + BATCH].astype(np.int64)),
                            pa.array(bounds[at : at + len(few)] + x["base"]),
                            pa.array([tokens[bounds[i] : bounds[i + 1]].astype("<u4").tobytes() for i in few], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    shards = spark.read.parquet(f"{folder}/shards")
    spread = shards.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary").withColumn("doc_id", given("doc_id"))


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token files, read them back and describe them."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    rows = read_token_files(spark, folder)
    return rows.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
