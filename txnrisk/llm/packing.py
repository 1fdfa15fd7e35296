"""Pack examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many
loss-bearing tokens.  Each next example is the one whose needs point most in
the direction of the room that is left (the largest dot product), which keeps
any single limit from filling up while the others stand empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.encoding import text_encoder, tokenizer_path
from txnrisk.llm.tables import read_table

PIECES = (
    "{id} {id_type}, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
)


class SequencePacker:
    """Fills one sequence after another from a pool of examples.

    An example is (key, n tokens, n loss-bearing tokens at its end).  With
    ``cut`` an example may be continued in a later sequence; without it an
    example that exceeds a limit by itself gets a sequence of its own.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, cut: bool):
        self.room = np.array([max_tokens, max_segments, max_loss], float)
        self.cut = cut
        self.sequence = 0
        self.left = self.room.copy()

    def _next_sequence(self) -> None:
        if not np.array_equal(self.left, self.room):
            self.sequence += 1
            self.left = self.room.copy()

    def pack(self, tokens: np.ndarray, loss: np.ndarray) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Yield (example, start, length, loss, sequence, offset) for all
        examples; the last sequence stays open for the next call."""
        needs = np.stack([tokens, np.ones(len(tokens)), loss], axis=1).astype(float)
        totals, done = tokens.astype(np.int64), np.zeros(len(tokens), np.int64)
        weight = needs.mean(axis=0) / self.room**2 if len(needs) else self.room
        waiting = np.arange(len(tokens))
        while len(waiting):
            need = needs[waiting]
            fits = (need <= self.left).all(axis=1)
            if fits.any():
                pick = int(np.argmax(np.where(fits, need @ (weight * self.left), -1.0)))
                i, length = waiting[pick], int(needs[waiting[pick], 0])
            elif self.cut and self.left.min() >= 1:
                pick = int(np.argmax(need[:, 0]))
                i = waiting[pick]
                prompt = int(needs[i, 0] - needs[i, 2])
                length = int(min(needs[i, 0], self.left[0], prompt + self.left[2]))
            elif not np.array_equal(self.left, self.room):
                self._next_sequence()
                continue
            else:
                pick, i = 0, waiting[0]
                length = int(needs[i, 0])
            bearing = int(max(0, length - (needs[i, 0] - needs[i, 2])))
            offset = int(self.room[0] - self.left[0])
            yield int(i), int(done[i]), length, bearing, self.sequence, offset
            self.left -= (length, 1, bearing)
            needs[i] -= (length, 0, bearing)
            done[i] += length
            if done[i] == totals[i]:
                waiting = np.delete(waiting, pick)
            if self.left.min() < 1:
                self._next_sequence()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 4096,
    max_segments: int = 4096,
    max_loss: int = 4096,
    cut: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    pool: int = 2000,
) -> DataFrame:
    """One row per piece of a document: where it lies and its token ids.

    A document is the tokens of its text and ``end_id``; a null text is empty.
    Tokens of ``prompt_col``, if given, stand before the text and bear no
    loss.  ``ids`` holds little-endian unsigned 32-bit integers.  Each
    partition packs its own documents, ``pool`` at a time, without a shuffle,
    and leaves one open sequence at most.  Repeated rows are packed as often
    as they occur.  ``sequence_id`` is unique across partitions.
    """
    columns = [F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")]
    columns.append((F.coalesce(F.col(prompt_col), F.lit("")) if prompt_col else F.lit("")).alias("prompt"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        packer = SequencePacker(max_tokens, max_segments, max_loss, cut)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, pool):
                part = batch.slice(at, pool)
                bodies = encoder.encode_batch(part["text"].to_pylist())
                prompts = encoder.encode_batch(part["prompt"].to_pylist()) if prompt_col else [np.empty(0, "<u4")] * len(bodies)
                ids = [np.concatenate([p, b, [end_id]]).astype("<u4") for p, b in zip(prompts, bodies)]
                tokens, loss = np.array([len(x) for x in ids]), np.array([len(b) + 1 for b in bodies])
                rows = list(packer.pack(tokens, loss))
                i, start, length, bearing, sequence, offset = (np.array(x, np.int64) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"].take(pa.array(i)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([ids[a][b : b + n].tobytes() for a, b, n in zip(i, start, length)], pa.binary()),
                        pa.array(tokens[i].astype(np.int64)),
                        pa.array(bearing),
                        pa.array(first + sequence),
                        pa.array(offset),
                    ],
                    [id_col, "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"],
                )

    return docs.select(*columns).mapInArrow(run, PIECES.format(id=f"`{id_col}`", id_type=id_type))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )
