"""Token counts of a document's sections from one encoding of the whole text.

Encoding sections one by one gives other counts than encoding the document,
since tokens may cross a boundary.  Here every document is encoded once; each
token's span in the text is joined to the sections it touches, and a stated
rule decides who gets a token that touches several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.encoding import text_encoder, tokenizer_path
from txnrisk.llm.tables import read_table

BATCH = 500
RULES = ("first", "last", "most", "shared")


def attribute_tokens(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section.

    ``ends`` are the tokens' ends in bytes; a token starts where the one
    before it ended.  ``bounds`` are the sections' starts and the last one's
    end.  A token that crosses a boundary goes to the section of its ``first``
    or ``last`` byte, to the one with the ``most`` of its bytes (the earlier
    one if equal), or is ``shared`` by bytes.
    """
    starts = np.concatenate([[0], ends[:-1]])
    low = np.searchsorted(bounds, starts, "right") - 1
    high = np.searchsorted(bounds, ends - 1, "right") - 1
    counts = np.bincount(low[low == high], minlength=len(bounds) - 1).astype(float)
    for t in np.flatnonzero(low != high):
        sections = np.arange(low[t], high[t] + 1)
        share = np.minimum(ends[t], bounds[sections + 1]) - np.maximum(starts[t], bounds[sections])
        if rule == "shared":
            counts[sections] += share / share.sum()
        else:
            counts[{"first": sections[0], "last": sections[-1], "most": sections[np.argmax(share)]}[rule]] += 1
    return counts


def count_section_tokens(docs: DataFrame, tokenizer_file: str, rule: str = "most", section_end: str = "\n+", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and section with its bytes and tokens.

    A section ends after each match of ``section_end`` and at the text's end.
    The tokenizer has to be a byte-level one, whose tokens cover the text
    without gaps.  A null or empty text has one empty section without tokens.
    A document's counts add up to the tokens of its whole text.  Repeated rows
    give repeated sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pattern = text_encoder(tokenizer_file), re.compile(section_end.encode())
        widths = encoder.token_bytes()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                texts = part["text"].to_pylist()
                rows, number, start, end, tokens = [], [], [], [], []
                for row, (text, ids) in enumerate(zip(texts, encoder.encode_batch(texts))):
                    data = text.encode()
                    cuts = [m.end() for m in pattern.finditer(data) if 0 < m.end() < len(data)]
                    bounds = np.array([0, *cuts, len(data)])
                    ends = np.cumsum(widths[ids])
                    found = attribute_tokens(ends, bounds, rule) if len(ids) else np.zeros(len(bounds) - 1)
                    rows.append(np.full(len(found), row))
                    number.append(np.arange(len(found)))
                    start.append(bounds[:-1])
                    end.append(bounds[1:])
                    tokens.append(found)
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in (number, start, end)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(np.concatenate(rows))), *columns, pa.array(np.concatenate(tokens))],
                    [id_col, "section", "start_byte", "end_byte", "n_tokens"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return columns.mapInArrow(run, f"`{id_col}` {id_type}, section long, start_byte long, end_byte long, n_tokens double")


def section_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
